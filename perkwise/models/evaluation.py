"""Exact binary classification metrics over the full dataset. Rows missing a label or score are skipped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
)

from perkwise.functions.numbers import sum_or_zero, integer_divide
from perkwise.scale.running import running, total_sum, cumulative_sum
from perkwise.sources.storage import checkpoint


def _select_labels_and_scores(
    df: DataFrame, label_col: str, score_col: str, *extra_cols: str
) -> DataFrame:
    pairs = df.select(
        col(label_col).cast("int").alias("label"),
        col(score_col).alias("score"),
        *extra_cols
    )
    return pairs.dropna(subset=["label", "score"])


def classification_metrics(
    df: DataFrame, label_col: str, score_col: str, thresholds: Sequence[float] = (0.5,)
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per threshold in one pass.

    A score at or above the threshold predicts 1. A ratio with a zero denominator is null.
    """
    actual = col("label") == 1

    def build_confusion_matrix(threshold: float) -> Column:
        predicted = col("score") >= threshold
        return struct(
            lit(threshold).alias("threshold"),
            count_if(predicted & actual).alias("tp"),
            count_if(predicted & ~actual).alias("fp"),
            count_if(~predicted & ~actual).alias("tn"),
            count_if(~predicted & actual).alias("fn"),
        )

    tp, fp, tn, fn = map(col, ("tp", "fp", "tn", "fn"))
    ratios = {
        "accuracy": try_divide(tp + tn, tp + fp + tn + fn),
        "precision": try_divide(tp, tp + fp),
        "recall": try_divide(tp, tp + fn),
        "f1": try_divide(2 * tp, 2 * tp + fp + fn),
    }
    counts = _select_labels_and_scores(df, label_col, score_col).agg(
        array(*map(build_confusion_matrix, thresholds)).alias("counts")
    )
    return counts.select(inline("counts")).withColumns(ratios)


def ranking_metrics(df: DataFrame, label_col: str, score_col: str) -> DataFrame:
    """Return one row with ``n``, ``positives``, ROC AUC (ties count as half) and average precision."""
    by_score = (
        _select_labels_and_scores(df, label_col, score_col)
        .groupBy((-col("score")).alias("best_first"))
        .agg(count("*").alias("n"), F.sum("label").alias("positives"))
    )
    cumulative = running(
        by_score,
        [],
        ["best_first"],
        n_so_far=cumulative_sum("n"),
        found=cumulative_sum("positives"),
    )
    positives = col("positives").cast("double")
    negatives = col("n") - col("positives")
    concordant_pairs = F.sum(negatives * (col("found") - positives / 2))
    precision = col("found") / col("n_so_far")
    return cumulative.agg(
        sum_or_zero("n").alias("n"),
        sum_or_zero("positives").alias("positives"),
        try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)).alias(
            "roc_auc"
        ),
        try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    )


def decile_gains(
    df: DataFrame, label_col: str, score_col: str, tie_break: str
) -> DataFrame:
    """Split rows into exact deciles by descending score and compute each decile's lift and cumulative gain.

    Only distinct scores are ranked, plus the rows of the (at most nine) scores that span a decile boundary.
    """

    def decile(rank: Column) -> Column:
        return (integer_divide(10 * rank, col("total")) + 1).cast("int").alias("decile")

    scored = checkpoint(_select_labels_and_scores(df, label_col, score_col, tie_break))
    by_score = scored.groupBy("score").agg(
        count("*").alias("n"), F.sum("label").alias("positives")
    )
    by_score = by_score.withColumn("best_first", -col("score"))
    cumulative = running(
        by_score, [], ["best_first"], so_far=cumulative_sum("n"), total=total_sum("n")
    )
    first_rank = col("so_far") - col("n")
    in_one_decile = decile(first_rank) == decile(col("so_far") - 1)
    boundary_scores = broadcast(
        checkpoint(
            cumulative.where(~in_one_decile).select(
                "score", first_rank.alias("first"), "total"
            )
        )
    )
    ties = running(
        scored.join(boundary_scores, "score"),
        ["score"],
        [tie_break],
        place=cumulative_sum(lit(1)),
    )
    partials = cumulative.where(in_one_decile).select(
        decile(first_rank), "score", "n", "positives"
    )
    partials = partials.union(
        ties.select(decile(col("first") + col("place") - 1), "score", lit(1), "label")
    )
    deciles = partials.groupBy("decile").agg(
        F.sum("n").alias("n"),
        F.min("score").alias("min_score"),
        F.sum("positives").alias("positives"),
    )
    total_positives, total_rows = (
        F.sum(name).over(Window.partitionBy()) for name in ("positives", "n")
    )
    return deciles.withColumns(
        {
            "lift": try_divide(
                col("positives") / col("n"), total_positives / total_rows
            ),
            "captured_share": try_divide(
                F.sum("positives").over(Window.orderBy("decile")), total_positives
            ),
        }
    )


def calibration_curve(
    df: DataFrame, label_col: str, score_col: str, bands: int = 10
) -> DataFrame:
    """Return the mean predicted probability and observed positive rate for each equal-width score bin."""
    band = least(floor(col("score") * bands) + 1, lit(bands)).cast("int")
    return (
        _select_labels_and_scores(df, label_col, score_col)
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("n"),
            avg("score").alias("mean_score"),
            avg("label").alias("observed_rate"),
        )
        .withColumn("gap", col("observed_rate") - col("mean_score"))
    )
