"""Predict buyer churn (lapse) to select the audience for win-back offers."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, when

from perkwise.functions.clock import interval_to_days
from perkwise.functions.numbers import to_cents
from perkwise.models.pipelines import fit_logistic, log_inputs
from perkwise.operators.buyers import filter_positive_purchases, distinct_purchases

LAPSE_INPUTS = log_inputs(
    ["days_idle", "days_known", "n_purchases", "n_last_30", "n_last_60", "spend"]
) | {
    "pace": "ln(n_purchases / (days_known + 14))",
    "missed_visits": "log1p(days_idle * n_purchases / (days_known - days_idle + 14))",
}


def lapse_features(purchases: DataFrame, cutoff: Column) -> DataFrame:
    """Aggregate purchases before the cutoff per buyer, with ``label`` 1 if the buyer has made none since."""
    deduplicated = distinct_purchases(
        filter_positive_purchases(purchases), "user_id", "ts", "amount"
    )
    before_cutoff = col("ts") < cutoff
    age_days = col("age")
    return (
        deduplicated.withColumn(
            "age", when(before_cutoff, interval_to_days(cutoff - col("ts")))
        )
        .groupBy("user_id")
        .agg(
            F.min(age_days).alias("days_idle"),
            F.max(age_days).alias("days_known"),
            count(age_days).alias("n_purchases"),
            count_if(age_days <= 30).alias("n_last_30"),
            count_if(age_days <= 60).alias("n_last_60"),
            (F.sum(when(before_cutoff, to_cents("amount"))) / 100).alias("spend"),
            bool_and(before_cutoff).cast("int").alias("label"),
        )
        .where(col("n_purchases") > 0)
    )


def fit_lapse_model(train: DataFrame) -> PipelineModel:
    """Fit a logistic lapse model on purchase frequency and how overdue the next visit is."""
    return fit_logistic(train, LAPSE_INPUTS)
