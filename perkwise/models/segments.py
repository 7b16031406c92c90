"""Customer segmentation using k-means on standardized features."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    log,
)

from perkwise.models.kmeans import fit_kmeans
from perkwise.models.preparation import SEED, ScalerStats, fit_scalers
from perkwise.operators.buyers import user_totals
from perkwise.session import map_concurrently
from perkwise.sources.tables import create_literal_df

PURCHASE_FEATURES = ("log_frequency", "log_basket")


def build_purchase_features(purchases: DataFrame) -> DataFrame:
    """Aggregate positive purchases per buyer into count, total spend, log count and log mean amount."""
    return user_totals(purchases.where(col("amount") > 0)).withColumns(
        {
            "log_frequency": log("n_purchases"),
            "log_basket": log(col("spend") / col("n_purchases")),
        }
    )


@dataclass(frozen=True)
class Segmentation:
    """Feature scaling statistics and the segment centres in standardized feature space."""

    scales: Sequence[ScalerStats]
    centres: Sequence[Sequence[float]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the index of each row's nearest centre as ``segment``."""
        z_scores = [scaler.z_score() for scaler in self.scales]
        distances = array(
            *(
                sum((z - c) ** 2 for z, c in zip(z_scores, centre))
                for centre in self.centres
            )
        )
        return df.withColumn(
            "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
        )

    def silhouette(self, df: DataFrame) -> float:
        """Return the silhouette score, from -1 to 1, using squared Euclidean distance."""
        return ClusteringEvaluator(predictionCol="segment").evaluate(
            _with_feature_vector(self.assign(df), self.scales)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one Parquet row per feature, with its scaling statistics and its value at each centre."""
        rows = [
            (*astuple(scaler), list(values))
            for scaler, values in zip(self.scales, zip(*self.centres))
        ]
        schema = "feature string, mean double, deviation double, centres array<double>"
        create_literal_df(spark, rows, schema).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load a segmentation written by ``save``."""
        rows = spark.read.parquet(path).collect()
        return cls(
            [ScalerStats(*row[:3]) for row in rows],
            list(zip(*(row.centres for row in rows))),
        )


class SegmentationFit(NamedTuple):
    """A segmentation and its inertia: the sum of squared distances from training rows to their centres."""

    segmentation: Segmentation
    inertia: float


def _with_feature_vector(df: DataFrame, scalers: Sequence[ScalerStats]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(array(*(scaler.z_score() for scaler in scalers)))
    )


def fit_segmentations(
    df: DataFrame, features: Sequence[str], k_values: Sequence[int], seed: int = SEED
) -> dict[int, SegmentationFit]:
    """Fit k-means on all rows for each k. Segments are numbered in order of their centre's first feature."""
    scalers = fit_scalers(df, features)
    if not any(scaler.deviation for scaler in scalers):
        return dict.fromkeys(
            k_values,
            SegmentationFit(Segmentation(scalers, [[0.0] * len(scalers)]), inertia=0.0),
        )
    clusterings = fit_kmeans(
        df, [scaler.z_score() for scaler in scalers], k_values, seed
    )
    return {
        k: SegmentationFit(Segmentation(scalers, sorted(centres)), inertia)
        for k, (centres, inertia) in clusterings.items()
    }


def segment_users(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = SEED,
    save_to: str | None = None,
) -> DataFrame:
    """Add a k-means ``segment`` from 0 to ``k - 1``. Expects one row per user and no missing feature values."""
    segmentation = fit_segmentations(df, features, [k], seed=seed)[k].segmentation
    if save_to is not None:
        segmentation.save(df.sparkSession, save_to)
    return segmentation.assign(df)


def compare_segment_counts(
    df: DataFrame, features: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Compute inertia and silhouette score for each k that does not exceed the number of distinct points.

    ``chosen`` flags the highest silhouette score, with ties going to the smallest k.
    """
    n_users, n_points = df.agg(count("*"), count_distinct(*features)).first()
    fits = fit_segmentations(df, features, sorted(k for k in k_values if k <= n_points))
    scores = map_concurrently(
        df.sparkSession, lambda fit: fit.segmentation.silhouette(df), fits.values()
    )
    silhouettes = dict(zip(fits, scores))
    best_k = max(silhouettes, key=silhouettes.get, default=None)
    return create_literal_df(
        df.sparkSession,
        (
            (k, n_users, fit.inertia, silhouettes[k], k == best_k)
            for k, fit in fits.items()
        ),
        "k int, n_users bigint, inertia double, silhouette double, chosen boolean",
    )
