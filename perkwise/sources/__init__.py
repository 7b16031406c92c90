"""Readers and writers for input tables, catalog files and tables maintained by jobs."""
