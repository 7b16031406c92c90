"""Estimate each offer's effect on completion, controlling for the users who were exposed to it.

With ``m`` the mean label, each user gets an effect ``u`` and each offer an effect ``v`` that minimize
``sum((label - m - u - v) ** 2) + penalty * (sum(u ** 2) + sum(v ** 2))``.

There is one coefficient per user and per offer, too many to hold on a single machine. Given the offer
effects, the optimal user effects have a closed form. The remaining linear system in ``v`` is solved
by preconditioned conjugate gradient, with the vectors stored as DataFrame columns.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from perkwise.scale.hot_keys import SALT, find_hot_keys, get_shuffle_partitions
from perkwise.sources.storage import checkpoint

MAX_ITERATIONS = 500


class _Side:
    """The (user, offer) pairs, partitioned by a salted join key and cached to avoid a shuffle per iteration."""

    def __init__(self, pairs: DataFrame, key: str, salt_by: str):
        self._on = [key, SALT]
        self._hot = find_hot_keys(key, pairs)
        self._pairs = self._hot.scattered(pairs, salt_by).repartition(
            get_shuffle_partitions(pairs.sparkSession), *self._on
        )

    def __enter__(self) -> "_Side":
        self._pairs.persist()
        return self

    def __exit__(self, *_) -> None:
        self._pairs.unpersist()

    def join(self, values: DataFrame) -> DataFrame:
        return self._pairs.join(self._hot.copied(values), self._on)


def offer_effects(
    outcomes: DataFrame, penalty: float = 10.0, tolerance: float = 1e-9
) -> DataFrame:
    """Return ``n_exposures``, ``completions`` and ``effect_index`` per offer. An index of 1 is average."""
    n = col("n")
    pairs = checkpoint(
        outcomes.groupBy("user_id", "offer_id").agg(
            count("*").alias("n"), count_if("completed").alias("ones")
        )
    )
    centered_label_sum = col("ones") - n * (
        pairs.agg(F.sum("ones") / F.sum(n)).first()[0] or 0.0
    )

    with _Side(pairs, "offer_id", "user_id") as by_offer, _Side(
        pairs, "user_id", "offer_id"
    ) as by_user:

        def with_user_effects(df: DataFrame, residual: Column) -> DataFrame:
            """Return the pairs with ``u``, the regularized user effect fitted to ``residual``."""
            return by_user.join(
                df.groupBy("user_id").agg(
                    (F.sum(residual) / (F.sum(n) + penalty)).alias("u")
                )
            )

        def compute_user_coupling(directions: DataFrame) -> DataFrame:
            user_effects = with_user_effects(
                by_offer.join(directions), n * col("direction")
            )
            return user_effects.select("offer_id", (n * col("u")).alias("coupling"))

        offers = (
            with_user_effects(pairs, centered_label_sum)
            .groupBy("offer_id")
            .agg(
                F.sum(n).alias("n_exposures"),
                F.sum("ones").alias("completions"),
                (F.sum(n) + penalty).alias("diagonal"),
                F.sum(centered_label_sum - n * col("u")).alias("residual"),
            )
        )
        solved = _solve_conjugate_gradient(offers, compute_user_coupling, tolerance)
    return solved.select(
        "offer_id",
        "n_exposures",
        "completions",
        (1 + col("effect")).alias("effect_index"),
    )


def _solve_conjugate_gradient(
    offers: DataFrame, coupling_fn: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Add the ``effect`` column that solves ``diagonal * effect - coupling(effect) = residual``.

    ``coupling_fn`` maps a ``direction`` per offer to rows whose ``coupling`` is then summed per offer.
    The solver stops once the largest absolute preconditioned residual is below ``tolerance``.
    """
    effect, direction, residual, diagonal, matvec = map(
        col, ("effect", "direction", "residual", "diagonal", "image")
    )
    state = checkpoint(
        offers.withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    )
    for _ in range(MAX_ITERATIONS):
        state = checkpoint(
            state.unionByName(
                coupling_fn(state.select("offer_id", "direction")),
                allowMissingColumns=True,
            )
            .groupBy("offer_id")
            .agg(
                *(F.sum(name).alias(name) for name in (*state.columns[1:], "coupling"))
            )
            .select(
                *state.columns, (diagonal * direction - col("coupling")).alias("image")
            )
        )
        # Compute all inner products in one pass, including those needed for the next residual norm.
        max_residual, residual_norm_sq, curvature, cross_term, matvec_norm_sq = (
            state.agg(
                F.max(F.abs(residual) / diagonal),
                F.sum(residual * residual / diagonal),
                F.sum(direction * matvec),
                F.sum(residual * matvec / diagonal),
                F.sum(matvec * matvec / diagonal),
            ).first()
        )
        if (max_residual or 0.0) < tolerance:
            return state
        alpha = residual_norm_sq / curvature
        beta = 1 + alpha * (alpha * matvec_norm_sq - 2 * cross_term) / residual_norm_sq
        state = state.withColumns(
            {
                "effect": effect + alpha * direction,
                "residual": residual - alpha * matvec,
            }
        )
        state = state.withColumn(
            "direction", residual / diagonal + beta * direction
        ).drop("image")
    raise RuntimeError(
        f"the offer effects did not converge within {MAX_ITERATIONS} steps"
    )
