"""Helpers shared across job modules."""

from pyspark.sql import SparkSession

from perkwise.operators.campaign import Campaign
from perkwise.sources.tables import Tables


def load_campaign(spark: SparkSession, data_dir: str) -> Campaign:
    """Build a ``Campaign`` from the validated catalog and the exposure and purchase logs under ``data_dir``."""
    tables = Tables(spark, data_dir)
    return Campaign.from_logs(tables.offers, tables.exposures, tables.purchases)
