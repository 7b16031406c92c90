"""Reference DuckDB SQL queries for some corpus jobs. The tests compare job output against them."""

from pathlib import Path


def load_job_sql(job: str) -> str:
    """Read the reference query ``<job>.sql`` from this module's directory."""
    return Path(__file__).with_name(f"{job}.sql").read_text(encoding="utf-8")
