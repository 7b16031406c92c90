"""Predefined jobs over the raw tables.

Every job is a function ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables or
models also take an ``output`` directory, which defaults to a new directory in shared storage.
"""
