"""Group near-duplicate documents by SimHash, using Golay-code keys to find similar fingerprints.

Fingerprints are deduplicated first. Candidate pairs that share a fuzzy key are verified by Hamming
distance, and each task emits only a spanning forest of the verified edges.
"""

from collections.abc import Iterator, Sequence
from itertools import islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    isnull,
    lit,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from perkwise.llm.arrays import columns_to_numpy, slices_by_size, concat_ranges
from perkwise.llm.columns import as_id, repartition_if_small, text_or_empty, to_utf8
from perkwise.llm.components import (
    FOREST_SCHEMA,
    propagate_component_min,
    build_star_forest,
)
from perkwise.llm.golay import fuzzy_keys
from perkwise.scale.hot_keys import lookup_join
from perkwise.sources.storage import checkpoint

FINGERPRINT_BITS = 64
SEED = 42
DEFAULT_MAX_DISTANCE = 2
MAX_SUPPORTED_DISTANCE = 4
HASH_BATCH_SIZE = 1 << 15
PAIR_BATCH_SIZE = 1 << 21


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of UTF-8 bytes as a long: the bitwise majority of the XXH64 hashes of all word shingles.

    Only ASCII letters are lowercased. A text with too few words forms one shingle; one without words hashes to 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash(text)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    bucket_size: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked when their Hamming distance is at most ``max_distance`` (0 to 4). No link is
    missed, regardless of ``bucket_size``. Null and blank texts have fingerprint 0 and are linked like any
    other, and long texts are not truncated. Duplicate rows each get a result row. Rows with a null id are
    linked too, but ``component_id`` is null only if every id in the component is null.
    """
    grouped = _assign_duplicate_groups(
        documents, shingle_words, max_distance, bucket_size
    )
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row of each group of ``near_duplicate_groups``, with all its columns.

    The row with the smallest id is kept, with nulls sorted last. Ties are broken by content hash.
    """
    digest = xxhash64(text_or_empty()).alias("digest")
    grouped = _assign_duplicate_groups(
        documents, shingle_words, max_distance, tie_breakers=[digest]
    )
    # Plain non-null join keys let the window and the join share one shuffle of the texts.
    id_columns = [
        isnull("doc_id").alias("unnamed"),
        zeroifnull(as_id("doc_id")).alias("number"),
    ]
    join_keys = ["unnamed", "number", "digest"]
    is_representative = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("digest") == col("first.digest")
    )
    representatives = grouped.where(is_representative).select(*id_columns, "digest")
    keyed_rows = documents.select(*id_columns, digest, struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(xxhash64(col("row").cast("string")))
    )
    return (
        keyed_rows.join(representatives, join_keys, "semi")
        .withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )


def _assign_duplicate_groups(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    bucket_size: int | None = None,
    tie_breakers: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's id and fingerprint, with the id and tie breakers of its group's representative in ``first``."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"shingles need at least one word, and the distance must be between 0 and {MAX_SUPPORTED_DISTANCE}"
        )
    simhash = fingerprint(to_utf8(), shingle_words).alias("fingerprint")
    fingerprints = checkpoint(
        repartition_if_small(documents.select("doc_id", "text")).select(
            as_id("doc_id"), *tie_breakers, simhash
        )
    )
    sort_key = struct(
        col("doc_id").isNull().alias("unnamed"), *fingerprints.columns[:-1]
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )

    edges = fingerprint_links(
        distinct_fingerprints.select("fingerprint"), max_distance, bucket_size
    )
    representatives = propagate_component_min(
        distinct_fingerprints, "fingerprint", "first", edges
    )
    return lookup_join(
        fingerprints, representatives, ["fingerprint"], "inner", scatter_by="doc_id"
    )


def fingerprint_links(
    fingerprints: DataFrame,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    bucket_size: int | None = None,
) -> DataFrame:
    """Return edges that span the connected components of distinct fingerprints within ``max_distance`` bits.

    A cluster of near-duplicates can put any number of fingerprints under one Golay key. Fingerprints under
    a hot key, one with more than ``bucket_size``, are re-bucketed by every 64-bit value within half the
    distance. Such a bucket holds at most 65 fingerprints, or 2,081 above distance 2, and that bound is the
    default ``bucket_size``.
    """

    def add_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*fuzzy_keys(*columns_to_numpy(batch, "fingerprint"), max_distance)],
                ["key", "fingerprint"],
            )

    radius = (max_distance + 1) // 2
    bucket_size = bucket_size or sum(
        comb(FINGERPRINT_BITS, n_flips) for n_flips in range(radius + 1)
    )
    keyed = fingerprints.mapInArrow(add_fuzzy_keys, "key long, fingerprint long")
    hot_keys = checkpoint(
        keyed.groupBy("key").count().where(col("count") > bucket_size).select("key")
    )
    hot_key_fingerprints = (
        keyed.join(hot_keys, "key", "semi").select("fingerprint").distinct()
    )

    def build_buckets(df: DataFrame) -> DataFrame:
        buckets = (
            df.repartition("key")
            .groupBy("key")
            .agg(collect_list("fingerprint").alias("members"))
        )
        return buckets.where(size("members") > 1).select("members")

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            for part in slices_by_size(
                np.diff(members.offsets.to_numpy()).astype(np.int64) ** 2,
                PAIR_BATCH_SIZE,
            ):
                yield pa.record_batch(
                    list(_build_verified_forest(members[part], max_distance)),
                    ["node", "root"],
                )

    hamming_buckets = build_buckets(_expand_hamming_ball(hot_key_fingerprints, radius))
    return (
        build_buckets(keyed.join(hot_keys, "key", "anti"))
        .union(hamming_buckets)
        .mapInArrow(verify_pairs, FOREST_SCHEMA)
    )


def _expand_hamming_ball(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Pair each ``fingerprint`` with every ``key`` within Hamming distance ``radius``."""
    neighbors = fingerprints.withColumns(
        {"key": col("fingerprint"), "bit": lit(FINGERPRINT_BITS)}
    )
    for _ in range(radius):
        # Flip bits in descending order so that each key is generated once. Bit -1 means no flip.
        neighbors = neighbors.withColumn(
            "bit", explode(expr("sequence(-1, greatest(bit - 1, -1))"))
        )
        neighbors = neighbors.withColumn(
            "key", expr("if(bit < 0, key, key ^ shiftleft(1L, bit))")
        )
    return neighbors.select("key", "fingerprint")


def _build_verified_forest(
    buckets: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    members = buckets.flatten().to_numpy()
    sizes = np.diff(buckets.offsets.to_numpy())
    next_indices = np.arange(1, len(members) + 1)
    pair_counts = np.repeat(np.cumsum(sizes), sizes) - next_indices
    left = np.repeat(members, pair_counts)
    right = members[concat_ranges(next_indices, pair_counts)]
    is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
    return build_star_forest(left[is_match], right[is_match])
