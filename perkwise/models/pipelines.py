"""Fit MLlib pipelines that include their own feature preprocessing.

Model inputs are named SQL expressions computed in the first pipeline stage, so a saved model needs
only Spark to score raw feature rows.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from perkwise.sources.storage import checkpoint

# Iterative solvers incur task overhead on every iteration, so small inputs use fewer partitions.
MIN_ROWS_PER_TASK = 16_384
MAX_ROWS_PER_TASK = 1_048_576
USUAL_TASKS = 255


def log_inputs(columns: Iterable[str]) -> dict[str, str]:
    """Map each long-tailed column's name to a SQL expression for ``ln(1 + max(x, 0))``."""
    return {name: f"log1p(greatest(double({name}), 0))" for name in columns}


def input_column(name: str) -> str:
    """Return the pipeline's column name for a model input."""
    return f"input_{name}"


def coalesce_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce according to the row count to avoid undersized partitions."""
    return df.coalesce(min(n_rows // MIN_ROWS_PER_TASK + 1, 2**30))


def repartition_deterministically(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort so the layout depends only on the data, making seeded training reproducible."""
    n_rows = df.count()
    n_partitions = (
        max(min(n_rows // MIN_ROWS_PER_TASK, USUAL_TASKS), n_rows // MAX_ROWS_PER_TASK)
        + 1
    )
    return checkpoint(df.repartition(n_partitions, *keys).sortWithinPartitions(*keys))


def build_pipeline(
    inputs: Mapping[str, str],
    estimator: Estimator,
    preprocessors: Sequence[Estimator] = (),
) -> Pipeline:
    """Build a pipeline that computes the inputs, preprocesses them in place and assembles them for the estimator."""
    expressions = ", ".join(
        f"{sql} AS {input_column(name)}" for name, sql in inputs.items()
    )
    transformer = SQLTransformer(statement=f"SELECT *, {expressions} FROM __THIS__")
    assembler = VectorAssembler(
        inputCols=[input_column(name) for name in inputs], outputCol="features"
    )
    return Pipeline(stages=[transformer, *preprocessors, assembler, estimator])


def build_sql_model(sql: str) -> PipelineModel:
    """Build a model whose prediction is a single SQL expression."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {sql} AS prediction FROM __THIS__")]
    )


def fit_pipeline(train: DataFrame, pipeline: Pipeline) -> PipelineModel:
    """Fit the pipeline. If the label is constant, the model predicts that label, or 0 if ``train`` is empty."""
    label = pipeline.getStages()[-1].getLabelCol()
    n_rows, min_label, max_label = train.agg(
        count("*"), F.min(label), F.max(label)
    ).first()
    if min_label == max_label:
        return build_sql_model(f"double({min_label or 0})")
    return pipeline.fit(coalesce_by_row_count(train, n_rows))


def has_fitted_estimator(model: PipelineModel) -> bool:
    """Return whether the last stage is a fitted estimator rather than the constant fallback."""
    return len(model.stages) > 1


def fit_logistic(
    train: DataFrame, inputs: Mapping[str, str], label: str = "label"
) -> PipelineModel:
    """Fit a logistic regression with light regularization, which MLlib applies on the standardized scale."""
    return fit_pipeline(
        train,
        build_pipeline(
            inputs, LogisticRegression(labelCol=label, regParam=1e-3, tol=1e-4)
        ),
    )


def predict(
    model: PipelineModel, df: DataFrame, output_col: str = "score"
) -> DataFrame:
    """Add a score column: the probability of label 1 if available, otherwise the predicted value."""
    scored = model.transform(df)
    score = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.select(*df.columns, score.alias(output_col))


def margin_contribution(model: PipelineModel, inputs: Mapping[str, str]) -> Column:
    """Return the contribution of the given inputs to a linear model's margin."""
    *_, assembler, linear_model = model.stages
    weights = dict(zip(assembler.getInputCols(), linear_model.coefficients))
    return sum(
        float(weights[input_column(name)]) * expr(sql) for name, sql in inputs.items()
    )
