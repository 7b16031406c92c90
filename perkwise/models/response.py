"""Offer response models trained on the output of ``features.exposure_features``."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Imputer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from perkwise.functions.terms import CHANNELS, NUMERIC_TERMS
from perkwise.models.features import HISTORY_DAYS, OFFER_FLAGS
from perkwise.models.pipelines import (
    build_pipeline,
    fit_logistic,
    fit_pipeline,
    has_fitted_estimator,
    repartition_deterministically,
    input_column,
    log_inputs,
)
from perkwise.models.preparation import SEED

OFFER_INPUTS = log_inputs(NUMERIC_TERMS) | {flag: flag for flag in OFFER_FLAGS}
BUYER_INPUTS = log_inputs(["prior_count", "prior_spend"]) | {
    "idle": "int(prior_count = 0)"
}

# Expected visits, and spend relative to difficulty, over the offer duration at the buyer's historical rate.
_PERIODS = f"(least(duration, 1e6) / {HISTORY_DAYS})"
PACE_INPUTS = {
    "usual_visits": f"log1p(prior_count * {_PERIODS})",
    "usual_progress": f"log1p(greatest(double(prior_spend), 0) * {_PERIODS} / (difficulty + 1e0))",
}
EXPOSURE_INPUTS = OFFER_INPUTS | BUYER_INPUTS | PACE_INPUTS

# Self-reported attributes; out-of-range values count as missing.
MEMBER_NUMERIC_INPUTS = {
    "age": "CASE WHEN age BETWEEN 1 AND 120 THEN double(age) END",
    "income": "CASE WHEN income > 0 AND income < double('inf') THEN ln(income) END",
}
GENDER_FLAGS = {
    f"gender_{code.lower()}": f"int(upper(trim(gender)) <=> '{code}')" for code in "FMX"
}


def fit_response_model(
    train: DataFrame, inputs: Mapping[str, str] = EXPOSURE_INPUTS, label: str = "label"
) -> PipelineModel:
    """Fit a logistic regression that scores the probability of offer completion."""
    return fit_logistic(train, inputs, label)


def fit_response_forest(train: DataFrame) -> tuple[PipelineModel, dict[str, float]]:
    """Fit a completion random forest with added channel and member features; return it and its feature importances.

    Missing numeric attributes are flagged and imputed with the training median. All-null ones are dropped.
    """
    train = repartition_deterministically(train, "exposure_id")
    numeric_inputs = MEMBER_NUMERIC_INPUTS | {
        "tenure": "double(datediff(start_ts, joined_on))"
    }
    counts = train.agg(*(F.count(expr(sql)) for sql in numeric_inputs.values())).first()
    numeric_inputs = {
        name: sql for (name, sql), count in zip(numeric_inputs.items(), counts) if count
    }
    inputs = (
        EXPOSURE_INPUTS
        | {
            f"shown_by_{name}": f"int(lower(trim(channel)) <=> '{name}')"
            for name in CHANNELS
        }
        | GENDER_FLAGS
        | numeric_inputs
        | {
            f"{name}_missing": f"int(({sql}) IS NULL)"
            for name, sql in numeric_inputs.items()
        }
    )
    impute_cols = [input_column(name) for name in numeric_inputs]
    imputers = (
        [Imputer(strategy="median", inputCols=impute_cols, outputCols=impute_cols)]
        if impute_cols
        else []
    )
    forest = RandomForestClassifier(
        numTrees=24, maxDepth=7, minInstancesPerNode=20, seed=SEED
    )
    model = fit_pipeline(train, build_pipeline(inputs, forest, imputers))
    importances = (
        model.stages[-1].featureImportances.toArray()
        if has_fitted_estimator(model)
        else [0.0] * len(inputs)
    )
    return model, dict(zip(inputs, map(float, importances)))


def fit_spend_model(train: DataFrame, label: str = "log_spend") -> PipelineModel:
    """Fit a ridge regression of spend during an offer, using the single-pass normal equation solver."""
    estimator = LinearRegression(labelCol=label, regParam=1e-3, solver="normal")
    return fit_pipeline(train, build_pipeline(EXPOSURE_INPUTS, estimator))
