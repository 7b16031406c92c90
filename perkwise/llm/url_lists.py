"""Classify captures against the blocklists and allowlists in effect at fetch time.

A list entry has a host, which also matches its subdomains, and an optional path prefix. Timestamped
entries are converted to validity intervals. For each pattern, a capture is joined to the latest interval
starting at or before its fetch time. This as-of join is range-partitioned to handle skew, so neither a
host with a third of all captures nor a pattern with a long history ends up in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    flatten,
    greatest,
    least,
    lit,
    lower,
    regexp_extract,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    try_url_decode,
    when,
)

from perkwise.scale.hot_keys import lookup_join
from perkwise.scale.running import last_before, next_value, running
from perkwise.sources.storage import checkpoint

# In ascending priority: among entries with the same timestamp, the highest priority wins.
ACTIONS = ("remove", "allow", "block")
VERDICT = ("blocked", "list_name", "pattern", "valid_from", "valid_to")

# Matches the scheme, userinfo, host (group 1), port, and path (group 2) up to the query or fragment.
_URL_REGEX = r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//++)?(?:[^/?#]*@)?(\[[^\]/]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"


def _address(url: Column) -> list[Column]:
    """Parse a URL into normalized host ``labels`` and path ``segments``."""

    def decode_group(group: int) -> Column:
        raw = regexp_extract(translate(url, "\\", "/"), _URL_REGEX, group)
        return coalesce(try_url_decode(replace(raw, lit("+"), lit("%2B"))), raw)

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(path, segment))

    labels = F.filter(
        split(lower(decode_group(1)), r"\."), lambda label: ~label.isin("", "*")
    )
    segments = F.filter(
        split(decode_group(2), "/"), lambda segment: ~segment.isin("", ".")
    )
    resolved = aggregate(segments, array().cast("array<string>"), resolve_segment)
    return [
        labels.alias("labels"),
        when(array_contains(segments, ".."), resolved)
        .otherwise(segments)
        .alias("segments"),
    ]


def _build_pattern(n_labels: Column, n_segments: Column) -> Column:
    host = array_join(F.slice("labels", -n_labels, n_labels), ".")
    return concat_ws("/", host, F.slice("segments", 1, n_segments))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to rows of ``list_name``, ``pattern``, ``blocked``, ``valid_from`` and ``valid_to``.

    An entry has ``list_name``, ``pattern``, an ``action`` from ``ACTIONS``, ``listed_at`` and, optionally,
    ``expires_at``. It is valid from ``listed_at`` until the next entry for the same list and pattern, or until
    it expires. ``valid_to`` is exclusive, and null if open-ended. Entries without a host, timestamp or known
    action are ignored, and duplicates count once. ``n_labels`` and ``n_segments`` measure pattern specificity.
    """
    expires_at = col("expires_at") if "expires_at" in entries.columns else lit(None)
    expires_at = expires_at.cast(entries.schema["listed_at"].dataType)
    priority = array_position(lit([*ACTIONS]), lower("action"))
    rule = struct(
        priority.alias("strength"),
        expires_at.isNull().alias("lasts"),
        expires_at.alias("expires_at"),
    )
    parsed = entries.select(
        "list_name", "listed_at", rule.alias("ruling"), *_address(col("pattern"))
    )
    size_cols = {"n_labels": size("labels"), "n_segments": size("segments")}
    changes = (
        parsed.where(
            col("listed_at").isNotNull()
            & (col("ruling.strength") > 0)
            & (size("labels") > 0)
        )
        .withColumns({"pattern": _build_pattern(*size_cols.values()), **size_cols})
        .groupBy(
            "list_name", "pattern", *size_cols, col("listed_at").alias("valid_from")
        )
        .agg(F.max("ruling").alias("ruling"))
    )
    with_next_change = running(
        changes,
        ["list_name", "pattern"],
        ["valid_from"],
        next_change=next_value("valid_from"),
    )
    action = element_at(lit([*ACTIONS]), col("ruling.strength").cast("int"))
    valid_to = least("next_change", "ruling.expires_at")
    intervals = with_next_change.withColumns(
        {"blocked": action == "block", "valid_to": valid_to}
    )
    is_non_empty = coalesce(col("valid_from") < col("valid_to"), lit(True))
    return intervals.where((action != "remove") & is_non_empty).select(
        *VERDICT, *size_cols
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add or replace the ``VERDICT`` columns on rows with ``url`` and ``fetched_at``.

    Among the ``validity_intervals`` active at fetch time, the longest host wins, then the longest path. Ties
    go to a block, then to the list name that sorts last. If no interval is active, or the capture has no
    timestamp or host, ``blocked`` is false and the other verdict columns are null. All rows are preserved,
    including duplicates. Host matching is case-insensitive; path matching is case-sensitive.
    """
    intervals = checkpoint(validity_intervals(entries))
    fetches = captures.select("url", "fetched_at").dropna().distinct()
    key_cols = ["pattern", "list_name"]
    candidates = _with_candidate_patterns(
        fetches, *intervals.agg(F.max("n_labels"), F.max("n_segments")).first()
    )
    listed = checkpoint(
        lookup_join(
            candidates,
            intervals.select(*key_cols).distinct(),
            ["pattern"],
            "inner",
            scatter_by="fetch",
        )
    )

    entry = struct("n_labels", "n_segments", *VERDICT).alias("entry")
    timeline = intervals.select(
        *key_cols, col("valid_from").alias("at"), entry
    ).unionByName(
        listed.withColumn("at", col("fetch.fetched_at")), allowMissingColumns=True
    )
    # Interval rows have a null fetch and nulls sort first, so they precede fetches with the same timestamp.
    as_of = running(timeline, key_cols, ["at", "fetch"], latest=last_before("entry"))
    is_active = col("latest").isNotNull() & coalesce(
        col("at") < col("latest.valid_to"), lit(True)
    )
    matches = as_of.where(col("fetch").isNotNull() & is_active)
    verdicts = matches.groupBy("fetch").agg(F.max("latest").alias("verdict"))

    keyed = captures.drop(*VERDICT).select(
        struct("url", "fetched_at").alias("fetch"), struct("*").alias("row")
    )
    keyed = keyed.withColumn("lot", F.hash(col("row").cast("string")))
    classified = lookup_join(keyed, verdicts, ["fetch"], "left", scatter_by="lot")
    return classified.select("row.*", *(f"verdict.{name}" for name in VERDICT)).fillna(
        False, "blocked"
    )


def _with_candidate_patterns(
    fetches: DataFrame, max_labels: int | None, max_segments: int | None
) -> DataFrame:
    """Explode each ``fetch`` into one row per matching ``pattern``, up to the maximum listed host and path depth."""
    label_counts = sequence(lit(1), least(size("labels"), lit(max_labels or 1)))
    segment_counts = sequence(lit(0), least(size("segments"), lit(max_segments or 0)))
    patterns = flatten(
        transform(
            label_counts,
            lambda n: transform(segment_counts, lambda m: _build_pattern(n, m)),
        )
    )
    parsed = fetches.select(
        struct("url", "fetched_at").alias("fetch"), *_address(col("url"))
    )
    return parsed.select(
        "fetch", explode(when(size("labels") > 0, patterns)).alias("pattern")
    )
