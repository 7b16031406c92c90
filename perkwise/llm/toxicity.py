"""Score document toxicity from the clauses matched by the abuse grammar.

Training learns two things from labels: additional insult words and stems, and a calibration from
matched clause weight to probability. Scoring is a single pass over the texts with no shuffle.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    left,
    length,
    lit,
    log,
    log1p,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from perkwise.llm.abuse_grammar import (
    STEM_LENGTHS,
    ClauseScorer,
    build_clause_grammar,
    candidate_terms,
)
from perkwise.llm.columns import let, repartition_if_small, text_or_empty
from perkwise.sources.storage import checkpoint

MAX_EXAMPLES = 30_000
SHINGLE_WORDS = 5
SKETCH_HASHES = 4
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a term to be learned as an insult.
MIN_RATE_RATIO = 20
MIN_LOG_LIKELIHOOD_RATIO = 9
MAX_TERMS = 20_000
# Default coefficients when there are no labels: intercept, log clause weight and log clause weight density.
PRIOR = (-5.0, 4.0, 1.0)
PRIOR_STRENGTH = 0.5
DENSITY_TOKENS = 100

_MATCH_SCHEMA = "n_clauses long, clause_weight double, n_tokens long"


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insults (words, or stems ending in ``*``) and calibration coefficients. The defaults need no training."""

    insults: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = PRIOR

    def matches(self, text: Column) -> Column:
        """Match a non-null text and return a struct of ``n_clauses``, total ``clause_weight`` and ``n_tokens``."""
        grammar = build_clause_grammar()
        insults = self.insults

        @arrow_udf(_MATCH_SCHEMA)
        def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = ClauseScorer(grammar, insults)
            result_type = pa.struct(
                {
                    "n_clauses": pa.int64(),
                    "clause_weight": pa.float64(),
                    "n_tokens": pa.int64(),
                }
            )
            for texts in batches:
                results = (scorer.read(value.as_py()) for value in texts)
                yield pa.array(
                    [
                        (len(weights), sum(weights), n_tokens)
                        for weights, n_tokens in results
                    ],
                    result_type,
                )

        return match_clauses(make_valid_utf8(text))

    def probability(self, matches: Column) -> Column:
        """Return the probability that a text with these matches is toxic."""
        logit = sum(
            coefficient * feature
            for coefficient, feature in zip(self.coefficients, _features(matches))
        )
        return 1 / (1 + exp(-logit))


def _features(matches: Column) -> list[Column]:
    density = (
        matches["clause_weight"]
        * DENSITY_TOKENS
        / (matches["n_tokens"] + DENSITY_TOKENS / 10)
    )
    return [lit(1.0), log1p(matches["clause_weight"]), log1p(density)]


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, ``n_clauses`` and ``clause_weight`` for each row.

    The score depends only on the full text, so duplicates get the same score. Null and empty texts are
    scored as having no matches. Null and duplicate ids are passed through.
    """
    matched = repartition_if_small(documents.select("doc_id", "text")).select(
        "doc_id", model.matches(text_or_empty()).alias("m")
    )
    return matched.select(
        "doc_id",
        model.probability(col("m")).alias("score"),
        "m.n_clauses",
        "m.clause_weight",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return repartition_if_small(documents).where(
        model.probability(model.matches(text_or_empty())) < threshold
    )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_examples`` from ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Label rows with nulls and ids with conflicting labels are ignored. Returns the default model if there
    are no usable labels. Sampling uses a hash of the id, so fitting is deterministic.
    """
    toxic = col("toxic").cast("int")
    consistent_labels = (
        labels.where(col("doc_id").isNotNull() & toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("label"), F.min(toxic).alias("lowest"))
        .where("label = lowest")
    )
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = _drop_near_duplicate_examples(
        repartition_if_small(checkpoint(deduplicated))
    )

    model = ToxicityModel(_learn_insults(examples))
    matched = examples.select("label", model.matches(col("text")).alias("m"))
    rows = np.array(
        sorted(matched.select("label", *_features(col("m"))).collect()), float
    )
    return (
        replace(model, coefficients=_calibrate(rows[:, 1:], rows[:, 0]))
        if len(rows)
        else model
    )


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates so that rare words in a heavily duplicated toxic text are not learned as insults.

    An example is kept if, within its label, it has the lowest id for every hash in its bottom-k shingle sketch.
    """

    def build_sketch(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - SHINGLE_WORDS + 1, lit(1)))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, SHINGLE_WORDS))
        )
        return F.slice(sort_array(array_distinct(hashes)), 1, SKETCH_HASHES)

    sketch = explode(array(let(split("text", r"\s+"), build_sketch))).alias("sketch")
    owner = struct("doc_id", size("sketch").alias("n_hashes")).alias("holder")
    doc_hashes = examples.select("doc_id", "label", sketch).select(
        "label", owner, explode("sketch").alias("hash")
    )
    owner_counts = (
        doc_hashes.groupBy("label", "hash")
        .agg(F.min("holder").alias("holder"))
        .groupBy("holder")
        .count()
    )
    canonical_ids = owner_counts.where(col("count") == col("holder.n_hashes")).select(
        "holder.doc_id"
    )
    return examples.join(broadcast(checkpoint(canonical_ids)), "doc_id")


def _learn_insults(examples: DataFrame) -> tuple[str, ...]:
    """Return the words and stems that are significantly overrepresented in toxic examples."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(r"\p{L}+"), 0))
    occurrences = examples.select("label", explode(words).alias("word"))
    by_word = checkpoint(
        occurrences.groupBy("word").agg(
            F.sum("label").alias("n_toxic"), count("*").alias("n_all")
        )
    )
    base_rate = by_word.agg(try_divide(F.sum("n_toxic"), F.sum("n_all"))).first()[0]
    if not base_rate or base_rate == 1:
        return ()

    stems = (
        when(length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in STEM_LENGTHS
    )
    terms = by_word.withColumn("term", explode(array_compact(array("word", *stems))))
    by_term = terms.groupBy("term").agg(
        F.sum("n_toxic").alias("n_toxic"), F.sum("n_all").alias("n_all")
    )
    n_toxic = col("n_toxic")
    n_clean = col("n_all") - col("n_toxic")
    precision = n_toxic / col("n_all")
    clean_llr = when(
        n_clean > 0, n_clean * log((1 - precision) / (1 - base_rate))
    ).otherwise(0.0)
    log_likelihood_ratio = n_toxic * log(precision / base_rate) + clean_llr
    is_overrepresented = n_toxic / base_rate >= MIN_RATE_RATIO * n_clean / (
        1 - base_rate
    )
    significant_terms = by_term.where(
        is_overrepresented & (log_likelihood_ratio >= MIN_LOG_LIKELIHOOD_RATIO)
    )
    top_terms = significant_terms.orderBy(log_likelihood_ratio.desc(), "term").limit(
        MAX_TERMS
    )
    return tuple(
        sorted(_prune_stems(top_terms.select("term", n_toxic - n_clean).collect()))
    )


def _prune_stems(margins: list[tuple[str, int]]) -> Iterator[str]:
    """Keep a stem only if its occurrences not covered by more specific terms are still mostly toxic."""
    covered_margins = Counter()
    for term, margin in sorted(
        margins, key=lambda row: (row[0].endswith("*"), -len(row[0]))
    ):
        if (residual := margin - covered_margins[term]) > 0:
            covered_margins.update(
                dict.fromkeys(candidate_terms(term.rstrip("*"))[1:], residual)
            )
            yield term


def _calibrate(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, L2-regularized toward ``PRIOR``, using Newton's method with step halving."""

    def loss(beta: np.ndarray) -> float:
        logits = features @ beta
        return (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + PRIOR_STRENGTH / 2 * ((beta - PRIOR) ** 2).sum()
        )

    beta, step = np.array(PRIOR), np.ones(len(PRIOR))
    while np.abs(step).max() > 1e-6:
        p = np.exp(-np.logaddexp(0, -features @ beta))
        gradient = features.T @ (p - labels) + PRIOR_STRENGTH * (beta - PRIOR)
        step = np.linalg.solve(
            (features.T * p * (1 - p)) @ features + PRIOR_STRENGTH * np.eye(len(beta)),
            gradient,
        )
        while loss(beta - step) > loss(beta):
            step /= 2
        beta = beta - step
    return tuple(beta.round(6).tolist())
