"""K-means over the full dataset, with sample-based initialization.

A single initialization can converge to a poor local minimum, and restarts on a large table are costly.
Restarts therefore run on a bounded weighted sample, and only the best is refined by Lloyd iterations
over all rows. Each iteration is one aggregation shared by all values of k.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    avg,
    desc,
    expr,
    from_json,
    inline,
    lit,
    shiftrightunsigned,
    xxhash64,
)

SAMPLE_POINTS = 2_048
NUM_INITS = 24
# Convergence threshold for centre movement, in standard deviations.
TOLERANCE = 4e-3


def fit_kmeans(
    df: DataFrame, features: Sequence[Column], k_values: Sequence[int], seed: int
) -> dict[int, tuple[list[list[float]], float]]:
    """Fit k-means on standardized ``features`` and return the centres and inertia for each k."""
    sample, weights = _weighted_sample(df, features, seed)
    active = {
        k: _best_initial_centres(sample, weights, k, np.random.default_rng(seed))
        for k in k_values
    }
    converged = {}
    while active:
        for k, (non_empty, means, inertia) in _lloyd_iteration(
            df, features, active
        ).items():
            centres = active.pop(k)[non_empty]
            if np.abs(means - centres).max() < TOLERANCE:
                converged[k] = centres.tolist(), inertia
            else:
                active[k] = means
    return dict(sorted(converged.items()))


def _weighted_sample(
    df: DataFrame, features: Sequence[Column], seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw a priority sample that oversamples outliers, with weights that correct the sampling bias."""
    importance = 1 + sum(z * z for z in features) / len(features)
    uniform = (shiftrightunsigned(xxhash64(lit(seed), *df.columns), 11) + 1) / float(
        1 << 53
    )
    ranked = df.select(
        (importance / uniform).alias("priority"), importance, *features
    ).orderBy(desc("priority"))
    top_rows = np.array(ranked.take(SAMPLE_POINTS + 1))
    sample = top_rows[:SAMPLE_POINTS]
    threshold = top_rows[SAMPLE_POINTS:, 0].sum()
    return sample[:, 2:], np.maximum(1, threshold / sample[:, 1])


def _best_initial_centres(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centres of the best k-means++ run; fewer than ``k`` if there are too few distinct points."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum((x - c[:, None]) ** 2 for x, c in zip(points.T, centres.T))

    def run_kmeans() -> np.ndarray:
        centres, sampling_weights = points[:0], weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=0)
        while True:
            membership = (
                squared_distances(centres).argmin(axis=0)
                == np.arange(len(centres))[:, None]
            ) * weights
            non_empty = membership.any(axis=1)
            means = (
                membership[non_empty]
                @ points
                / membership[non_empty].sum(axis=1, keepdims=True)
            )
            if np.abs(means - centres[non_empty]).max() < TOLERANCE:
                return means
            centres = means

    return min(
        (run_kmeans() for _ in range(NUM_INITS)),
        key=lambda centres: weights @ squared_distances(centres).min(axis=0),
    )


def _lloyd_iteration(
    df: DataFrame, features: Sequence[Column], models: dict[int, np.ndarray]
) -> dict[int, tuple[np.ndarray, np.ndarray, float]]:
    """Run one Lloyd iteration and return each model's non-empty cluster indices, cluster means and inertia."""
    # Pass the centres as one JSON literal so the generated code stays the same across iterations.
    models_json = json.dumps(
        [{"k": k, "centres": centres.tolist()} for k, centres in models.items()]
    )
    model_cols = inline(
        from_json(
            lit(models_json), "array<struct<k int, centres array<array<double>>>>"
        )
    )
    z_names = [f"z{axis}" for axis in range(len(features))]
    distances_sql = ", ".join(
        " + ".join(
            f"pow({z} - get(centres, {cluster})[{axis}], 2)"
            for axis, z in enumerate(z_names)
        )
        for cluster in range(max(models))
    )
    exploded = df.select(
        *(z.alias(name) for z, name in zip(features, z_names)), model_cols
    )
    with_distances = exploded.withColumn("distances", expr(f"array({distances_sql})"))
    nearest = array_position("distances", array_min("distances")) - 1
    stats_df = with_distances.groupBy("k", nearest).agg(
        F.sum(array_min("distances")), *map(avg, z_names)
    )
    stats = np.array(sorted(stats_df.collect()))
    stats_by_k = {k: stats[stats[:, 0] == k] for k in models}
    return {
        k: (rows[:, 1].astype(int), rows[:, 3:].round(10), float(rows[:, 2].sum()))
        for k, rows in stats_by_k.items()
    }
