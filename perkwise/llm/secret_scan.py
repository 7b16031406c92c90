"""Find and redact credentials, with built-in functions only.

Three patterns catch the well-known shapes. Every other token of 16 or more characters is a suspect until the
randomness battery shows that it has structure. Benjamini-Hochberg control over the whole corpus decides which
suspects are cleared, so that random strings make up at most a set share of them. It is applied per
encoding and length band: the many easy verdicts on long tokens must not lower the bar for short ones.

The texts are read twice and never shuffled.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    try_element_at,
    when,
    zip_with,
)

from perkwise.llm.columns import let, prefix_scan, repartition_if_small, text_or_empty
from perkwise.llm.randomness import randomness_battery

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
# In fewer characters than these, the battery cannot tell an ordinary word from a random key.
CANDIDATE_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
# Ordinary words abound below this length. They get a band of their own, or they would lower the bar for longer keys.
SHORT_BAND_END = 20
# In that band the battery is too weak for names like expectedClassName. Under 0.3% of base62 keys have their shape.
JOINED_WORDS_PATTERN = "^[/_-]*+(?:[A-Z]?[a-z]++[/_-]*+)++$"

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
# P-values are rounded up to a grid of this many steps per halving, which bounds their histogram.
GRID_STEPS = 16
GRID_END = 64 * GRID_STEPS
CHUNK_CHARS = 1024

_SPANS_TYPE = "array<struct<start:bigint,order:int,end:bigint>>"


def _grade_token(token: Column) -> Column:
    """A token's ``stratum``, and its p-value as a ``grade`` of the grid: the higher, the more structure."""

    def describe(tests: Column) -> Column:
        band = when(length(token) < SHORT_BAND_END, 0).otherwise(
            length(F.bin(length(token)))
        )
        grade = least(floor(-log2(tests["p_value"]) * GRID_STEPS), lit(GRID_END))
        return struct(
            concat_ws("/", tests["encoding"], band).alias("stratum"),
            grade.alias("grade"),
        )

    return let(randomness_battery(token), describe)


def fit_grade_thresholds(
    documents: DataFrame, false_discovery_rate: float = 0.05
) -> dict[str, int]:
    """Per stratum, the lowest grade that clears a suspect, from all distinct suspects of the corpus.

    Strata in which nothing is cleared are left out. There are at most 31 length bands per encoding.
    """
    suspects = explode(
        regexp_extract_all(text_or_empty(), lit(CANDIDATE_PATTERN), 0)
    ).alias("token")
    tokens = repartition_if_small(documents.select("text")).select(suspects).distinct()
    histogram = (
        tokens.select(inline(array(_grade_token(col("token")))))
        .groupBy("stratum", "grade")
        .count()
    )
    stratum = Window.partitionBy("stratum")
    share = F.sum("count").over(stratum.orderBy(desc("grade"))) / F.sum("count").over(
        stratum
    )
    passing = histogram.withColumn("bar", share * false_discovery_rate).where(
        F.pow(2.0, -col("grade") / GRID_STEPS) <= col("bar")
    )
    return dict(passing.groupBy("stratum").agg(F.min("grade")).collect())


def _find_match_spans(
    text: Column,
    pattern: str,
    kind: str,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """The accepted matches of a pattern. Their places follow from the lengths of matches and gaps."""

    def place(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        steps = zip_with(
            gaps, matches, lambda gap, match: (length(gap) + length(match)).cast("long")
        )

        def span(match: Column, end: Column) -> Column:
            found = struct(end - length(match), lit(KINDS.index(kind)), end)
            return when(accept(match), found) if accept else found

        spans = array_compact(
            zip_with(matches, prefix_scan(steps, lambda a, b: a + b), span)
        ).cast(_SPANS_TYPE)
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return let(regexp_extract_all(text, lit(pattern), 0), place)


def secret_spans(text: Column, grades: Mapping[str, int]) -> Column:
    """The secrets in a non-null text, as structs of ``kind``, ``start`` and ``end`` in code points.

    They are ordered by start, then as in ``KINDS``. Spans of different kinds may overlap, but a random
    token that lies inside a pattern's span is not listed again.
    """
    bars = map_from_arrays(
        lit([*grades]).cast("array<string>"),
        lit([*grades.values()]).cast("array<long>"),
    )

    def has_long_value(match: Column) -> Column:
        return length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_VALUE_LENGTH

    def is_random(token: Column) -> Column:
        cleared = let(
            _grade_token(token),
            lambda e: e["grade"] >= try_element_at(bars, e["stratum"]),
        )
        is_name = (length(token) < SHORT_BAND_END) & token.rlike(JOINED_WORDS_PATTERN)
        return ~is_name & ~coalesce(cleared, lit(False))

    def listed(span: Column, covered_to: Column) -> Column:
        is_news = (span["order"] < len(PATTERN_KINDS)) | (span["end"] > covered_to)
        kind = lit([*KINDS])[span["order"]]
        return when(
            is_news,
            struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            ),
        )

    found = concat(
        _find_match_spans(text, ASSIGNMENT_PATTERN, "assign", has_long_value),
        _find_match_spans(text, ACCESS_KEY_PATTERN, "access"),
        _find_match_spans(text, HEX_STRING_PATTERN, "hex"),
        _find_match_spans(text, CANDIDATE_PATTERN, "random", is_random),
    )
    return let(
        sort_array(found),
        lambda spans: array_compact(zip_with(spans, _running_max_end(spans), listed)),
    )


def _running_max_end(spans: Column) -> Column:
    """How far the earlier spans reach, before each of the sorted spans and after the last."""
    return array_prepend(prefix_scan(spans["end"], greatest), lit(0).cast("long"))


def scan_secrets(documents: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Per row: ``doc_id`` and the ``spans`` of ``secret_spans`` in its whole text.

    Null and empty texts have no spans. Ids are passed through, null or repeated, and a token counts
    once in the false-discovery control however often it occurs.
    """
    spans = secret_spans(
        text_or_empty(), fit_grade_thresholds(documents, false_discovery_rate)
    )
    # As a generator's output, the spans are computed once however many later columns and filters use them.
    return repartition_if_small(documents.select("doc_id", "text")).select(
        "doc_id", explode(array(spans)).alias("spans")
    )


def redact(text: Column, spans: Column, marker: str) -> Column:
    """The text with one marker in the place of each group of overlapping spans, which are sorted by start."""

    def rebuilt(bound: Column, chunks: Column) -> Column:
        # Finding a character in UTF-8 takes a scan, so each piece is cut from just the chunks that hold it.
        def between(start: Column, end: Column) -> Column:
            first = floor(start / CHUNK_CHARS)
            holders = F.slice(
                chunks,
                (first + 1).cast("int"),
                (ceil(end / CHUNK_CHARS) - first).cast("int"),
            )
            return substr(array_join(holders, ""), start % CHUNK_CHARS + 1, end - start)

        def piece(span: Column, resume: Column) -> Column:
            upto_marker = when(
                span["start"] >= resume,
                concat(between(resume, span["start"]), lit(marker)),
            )
            return when(span.isNull(), between(resume, length(text))).otherwise(
                upto_marker
            )

        return array_join(zip_with(bound, _running_max_end(bound), piece), "")

    def edited(bound: Column) -> Column:
        chunks = regexp_extract_all(text, lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0)
        return when(
            size(bound) > 0, let(chunks, lambda parts: rebuilt(bound, parts))
        ).otherwise(text)

    return let(spans, edited)


def redact_secrets(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    marker: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Every row with all its columns, and a marker for each secret in ``text``.

    Rows without a secret, those with a null text among them, stay exactly as they are. In the others,
    ``length_column`` is set to the new number of characters.
    """
    spans = secret_spans(
        text_or_empty(), fit_grade_thresholds(documents, false_discovery_rate)
    )
    redacted = explode(array(redact(col("text"), spans, marker))).alias("redacted")
    edited = col("row").withField("text", col("redacted"))
    if length_column is not None:
        edited = edited.withField(
            length_column,
            length("redacted").cast(documents.schema[length_column].dataType),
        )
    row = when(col("redacted") != col("row.text"), edited).otherwise(col("row"))
    return (
        repartition_if_small(documents)
        .select(struct("*").alias("row"), redacted)
        .select(inline(array(row)))
    )
