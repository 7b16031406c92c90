"""Full-precision L2-regularized logistic regression, for interpreting coefficients and tuning the penalty.

MLlib's solver takes dozens of passes per model and stops at about seven digits of precision. With a
handful of inputs, Newton's method converges in about seven passes, each a single aggregation that can
be shared by all folds and penalties.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations_with_replacement, product
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, expr

from perkwise.functions.terms import NUMERIC_TERMS
from perkwise.models.pipelines import build_sql_model, log_inputs
from perkwise.models.preparation import hash_bucket

# The inputs are not scaled, and the intercept is not penalized.
INPUTS = log_inputs([*NUMERIC_TERMS, "prior_count", "prior_spend"]) | {
    "intercept": "1e0"
}
PENALTY_MASK = np.array([name != "intercept" for name in INPUTS], dtype=float)

MAX_ITERATIONS = 100
# Newton's method converges quadratically, so the step after one this small is negligible.
STEP_TOLERANCE = 1e-6


class FitSpec(NamedTuple):
    """A fit minimizing mean log loss plus ``penalty / 2`` times the squared L2 norm, excluding fold ``held_out``."""

    penalty: float
    held_out: int | None = None


class FoldResult(NamedTuple):
    """Validation result for one penalty and fold. ``log_loss`` is ``None`` if the training folds lack a class."""

    penalty: float
    fold: int
    n_exposures: int
    log_loss: float | None


def build_design_matrix(features: DataFrame, n_folds: int = 3) -> DataFrame:
    """Select the inputs and label, and assign all of a user's rows to the same ``fold``."""
    inputs = (expr(sql).alias(name) for name, sql in INPUTS.items())
    return features.select(
        *inputs, "label", hash_bucket("user_id", n_folds).alias("fold")
    )


def _with_margins(df: DataFrame, weights: dict[FitSpec, np.ndarray]) -> DataFrame:
    """Explode each row into one per ``model``, adding ``margin``, ``loss`` and ``is_held_out``."""
    models_sql = ", ".join(
        f"struct({model_id}, int({'NULL' if spec.held_out is None else spec.held_out}), "
        f"array({', '.join(f'{weight:.17e}' for weight in vector)}))"
        for model_id, (spec, vector) in enumerate(weights.items())
    )
    margin_sql = " + ".join(
        f"weights[{index}] * {name}" for index, name in enumerate(INPUTS)
    )
    return df.selectExpr(
        "*", f"inline(array({models_sql})) AS (model, held_out, weights)"
    ).selectExpr(
        "*",
        f"{margin_sql} AS margin",
        "greatest((1 - 2 * label) * margin, 0) + log1p(exp(-abs(margin))) AS loss",
        "fold <=> held_out AS is_held_out",
    )


def _derivative_aggregates() -> list[Column]:
    """Return aggregate expressions for the mean loss, its gradient, and the upper triangle of its Hessian."""
    gradient = (f"avg((chance - label) * {name})" for name in INPUTS)
    hessian = (
        f"avg(chance * (1 - chance) * {a} * {b})"
        for a, b in combinations_with_replacement(INPUTS, 2)
    )
    return [
        avg("loss"),
        *(expr(f"array({', '.join(terms)})") for terms in (gradient, hessian)),
    ]


def solve(df: DataFrame, specs: Sequence[FitSpec]) -> dict[FitSpec, np.ndarray]:
    """Return each spec's optimal coefficients in ``INPUTS`` order. Each training set must contain both classes."""
    active = {spec: np.zeros(len(INPUTS)) for spec in specs}
    best = dict.fromkeys(specs, (math.inf, None))
    converged = {}
    for _ in range(MAX_ITERATIONS):
        if not active:
            return converged
        active_specs = list(active)
        train = _with_margins(df, active).where("NOT is_held_out")
        stats = (
            train.withColumn("chance", expr("1 / (1 + exp(-margin))"))
            .groupBy("model")
            .agg(*_derivative_aggregates())
        )
        for model_id, loss, gradient, hessian_upper in stats.collect():
            spec = active_specs[model_id]
            weights = active.pop(spec)
            penalty = spec.penalty * PENALTY_MASK
            objective = loss + penalty @ weights**2 / 2
            if objective > best[spec][0] + 1e-10:
                # The objective increased, so backtrack by halving the step.
                active[spec] = (weights + best[spec][1]) / 2
                continue
            best[spec] = objective, weights
            step = np.linalg.solve(
                _symmetric_from_triangle(hessian_upper) + np.diag(penalty),
                gradient + penalty * weights,
            )
            (converged if np.abs(step).max() < STEP_TOLERANCE else active)[spec] = (
                weights - step
            )
    raise RuntimeError(
        f"the logistic fit did not converge within {MAX_ITERATIONS} passes"
    )


def _symmetric_from_triangle(triangle: Sequence[float]) -> np.ndarray:
    upper = np.zeros((len(INPUTS), len(INPUTS)))
    upper[np.triu_indices(len(INPUTS))] = triangle
    return upper + np.triu(upper, 1).T


def odds_ratios(df: DataFrame) -> dict[str, float]:
    """Return the completion odds ratio for a one-unit increase in each input.

    Uses a penalty of ``1 / n_rows``. The result is empty unless both classes are present.
    """
    n_rows, n_positives = df.agg(count("*"), count_if(col("label") == 1)).first()
    if n_positives in (0, n_rows):
        return {}
    (weights,) = solve(df, [FitSpec(1 / n_rows)]).values()
    return dict(zip(INPUTS, np.exp(weights).tolist()))


def cross_validate(df: DataFrame, penalties: Sequence[float]) -> list[FoldResult]:
    """Evaluate each penalty on each fold, using a model trained on the remaining folds."""
    counts = df.groupBy("fold", "label").count().collect()
    fold_sizes = {
        fold: sum(n for row_fold, _, n in counts if row_fold == fold)
        for fold, _, _ in sorted(counts)
    }
    valid_folds = [
        fold
        for fold in fold_sizes
        if len({label for row_fold, label, _ in counts if row_fold != fold}) == 2
    ]
    losses = {}
    if fitted := solve(
        df, [FitSpec(*pair) for pair in product(penalties, valid_folds)]
    ):
        mean_losses = dict(
            _with_margins(df, fitted)
            .where("is_held_out")
            .groupBy("model")
            .avg("loss")
            .collect()
        )
        losses = {spec: mean_losses[model_id] for model_id, spec in enumerate(fitted)}
    return [
        FoldResult(*pair, fold_sizes[pair[1]], losses.get(pair))
        for pair in product(penalties, fold_sizes)
    ]


def select_best_penalty(results: Sequence[FoldResult]) -> float | None:
    """Return the penalty with the lowest mean validation loss, or ``None`` if no fold could be evaluated."""
    losses = defaultdict(list)
    for result in results:
        if result.log_loss is not None:
            losses[result.penalty].append(result.log_loss)
    return min(losses, key=lambda penalty: fmean(losses[penalty]), default=None)


def fit(df: DataFrame, penalty: float) -> PipelineModel:
    """Fit on all rows and return a pipeline model that scores response features."""
    (weights,) = solve(df, [FitSpec(penalty)]).values()
    margin_sql = " + ".join(
        f"{weight:.17e} * {sql}" for weight, sql in zip(weights, INPUTS.values())
    )
    return build_sql_model(f"1 / (1 + exp(-({margin_sql})))")
