"""Deduplicate substrings across documents by merging Burrows-Wheeler transforms (BWTs).

A single merge over the whole corpus would need a shuffle per refinement pass. Instead the corpus is
partitioned so that each merge fits in one task and is independent of the others:

1. Documents are hash-partitioned into *shards* (the ``lot`` column) and split into chunks. Equal windows
   get equal anchors.
2. Each anchor maps to a *bucket*, which reports to the shards which of their anchors occur in another shard.
   A chunk whose anchor occurs in no other document cannot contain a duplicate, so it is not shuffled.
3. The remaining chunks are shuffled to their bucket, which builds partial BWTs, merges them, and uses the
   repeated intervals to find the first document that contains each window.
4. Windows that occur outside their first document are sent back to their shards as spans to remove.

Hashes are only used for routing; every removal is verified by comparing bytes. Data exchanged between
shards and buckets is packed into one row per (shard, bucket) pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit, pmod, xxhash64

from perkwise.llm import bwt
from perkwise.llm.anchors import MIN_WINDOW_LENGTH, AnchorChunker, anchor_slots
from perkwise.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
    run_starts,
    to_binary,
)
from perkwise.llm.columns import as_id, to_utf8

MAX_WINDOW_LENGTH = 1024
SHARD_BYTES = 8 << 20
MIN_SHARD_BYTES = 256 << 10
# Approximate per-row overhead in a shard, even for an empty text.
ROW_BYTES = 32
MERGE_GROUP_SYMBOLS = 90_000
WINDOW_BATCH_SIZE = 1 << 20
HOT_ANCHOR_THRESHOLD = 40_000
SAMPLES_PER_HOT_ANCHOR = 200

_MAX_DOC_ID = np.iinfo(np.int64).max
_ANCHOR_SCHEMA = "bucket int, lot int, tags binary"
_REPLY_SCHEMA = "lot int, bucket int, seen_elsewhere binary"
_CHUNK_SCHEMA = "bucket int, lot int, symbols binary, tags binary, n_uses binary, starts binary, doc_ids binary"
_SPAN_SCHEMA = "lot int, starts binary, lengths binary"
_RESULT_SCHEMA = "doc_id long, removed array<struct<start:long,end:long>>, kept binary"


def remove_repeated_spans(
    documents: DataFrame,
    min_length: int = 50,
    lot_bytes: int = SHARD_BYTES,
    crowd: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the maximal ``removed`` byte ranges of its UTF-8 text, and the
    ``kept`` bytes. A removal may split a multi-byte character. Substrings are matched against the original
    input and never cross document boundaries.

    Null text is treated as empty, and long texts are not truncated. Repeats within a document are kept. Rows with
    the same id are not deduplicated against each other, and each gets a result row. Null ids sort last.
    ``lot_bytes`` (the target shard size) and ``crowd`` (the chunk count above which an anchor is hot) only
    affect partitioning, not the result.
    """
    if not MIN_WINDOW_LENGTH <= min_length <= MAX_WINDOW_LENGTH:
        raise ValueError(
            f"min_length must be between {MIN_WINDOW_LENGTH} and {MAX_WINDOW_LENGTH}"
        )
    texts = documents.select(as_id("doc_id"), to_utf8().alias("text"))
    n_bytes = texts.agg(F.sum(length("text").cast("long") + ROW_BYTES)).first()[0] or 1
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        -(-n_bytes // lot_bytes), min(parallelism, n_bytes // MIN_SHARD_BYTES)
    )
    search = _RepeatedSpanSearch(
        AnchorChunker(min_length, _find_hot_slots(texts, min_length, crowd)), n_shards
    )

    def group_by(column: str, df: DataFrame) -> GroupedData:
        return df.repartitionById(n_shards, column).groupBy(column)

    def shard_texts() -> GroupedData:
        # All three calls produce the same plan, so the texts are shuffled only once.
        return group_by(
            "lot",
            texts.withColumn(
                "lot", pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
            ),
        )

    # Wrap the methods in lambdas: Spark inspects a function's parameter count and would include ``self``.
    anchors = shard_texts().applyInArrow(
        lambda key, shard: search.announce_anchors(key, shard), _ANCHOR_SCHEMA
    )
    replies = group_by("bucket", anchors).applyInArrow(
        lambda bucket: search.compare_anchors(bucket), _REPLY_SCHEMA
    )
    cogrouped = shard_texts().cogroup(group_by("lot", replies))
    chunks = cogrouped.applyInArrow(
        lambda key, shard, shard_replies: search.send_stretches(
            key, shard, shard_replies
        ),
        _CHUNK_SCHEMA,
    )
    spans = group_by("bucket", chunks).applyInArrow(
        lambda bucket: search.find_repeats(bucket), _SPAN_SCHEMA
    )
    return (
        shard_texts()
        .cogroup(group_by("lot", spans))
        .applyInArrow(
            lambda shard, shard_spans: search.remove_spans(shard, shard_spans),
            _RESULT_SCHEMA,
        )
    )


def _find_hot_slots(texts: DataFrame, window: int, crowd: int) -> np.ndarray:
    """Estimate the slots of anchors with over ``crowd`` distinct chunks. Sampling error does not affect the output."""
    sample = texts.sample(min(1.0, SAMPLES_PER_HOT_ANCHOR / crowd), seed=0)
    chunks = sample.mapInArrow(
        partial(_extract_chunks, AnchorChunker(window)),
        "anchor long, slot long, symbols binary",
    )
    chunk_counts = chunks.groupBy("anchor", "slot").agg(
        count_distinct(xxhash64("symbols")).alias("size")
    )
    return (
        chunk_counts.where(col("size") > min(crowd, SAMPLES_PER_HOT_ANCHOR))
        .select("slot")
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )


def _extract_chunks(
    cutter: AnchorChunker, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SHARD_BYTES
        ):
            shard = _DocumentShard(pa.table(batch[part]))
            starts, lengths, anchors = cutter.stretches(shard.symbols)
            columns = [
                anchors.view(np.int64),
                anchor_slots(anchors),
                shard.strings(starts, lengths),
            ]
            yield pa.record_batch(columns, ["anchor", "slot", "symbols"])


class _DocumentShard:
    """A shard's documents concatenated into one symbol array, sorted so that every read gives the same offsets."""

    def __init__(self, documents: pa.Table):
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = documents["doc_id"].combine_chunks()
        data, offsets = from_binary(documents["text"].combine_chunks())
        # UTF-8 never uses the byte 255, so adding 1 frees the symbol 0 for use as a terminator.
        self.symbols = np.insert(data + 1, offsets[1:], bwt.END)
        self.offsets = offsets + np.arange(len(offsets))

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def strings(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given chunks as a binary array, with a terminator appended to each."""
        offsets = lengths_to_offsets(lengths + 1)
        symbols = np.empty(offsets[-1], np.uint8)
        for part in slices_by_size(lengths, WINDOW_BATCH_SIZE):
            symbols[offsets[part.start] : offsets[part.stop]] = self.symbols[
                concat_ranges(starts[part], lengths[part] + 1)
            ]
        symbols[offsets[1:] - 1] = bwt.END
        return to_binary(symbols, offsets)


def _unpack_column(
    table: pa.Table, column: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of ``dtype`` and each row's offset into it."""
    data, offsets = from_binary(table[column].combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _addressed(partition_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of the sorted ``partition_ids`` and the offsets that delimit their runs."""
    starts = run_starts(partition_ids)
    return partition_ids[starts].astype(np.int32), np.append(starts, len(partition_ids))


@dataclass(frozen=True)
class _RepeatedSpanSearch:
    """The alternating per-shard and per-bucket stages of the search. There are as many buckets as shards."""

    cutter: AnchorChunker
    n_buckets: int

    def _routes(self, anchors: np.ndarray) -> np.ndarray:
        """Return each anchor's routing key: its bucket in the high 32 bits, its tag within the bucket in the low 32."""
        return (anchors >> 32) % self.n_buckets << 32 | anchors & 0xFFFF_FFFF

    def announce_anchors(self, key: tuple, documents: pa.Table) -> pa.Table:
        """Emit a shard's distinct anchor tags, packed into one row per bucket."""
        routing_keys = np.sort(
            self._routes(self.cutter.stretches(_DocumentShard(documents).symbols)[2])
        )
        routing_keys = routing_keys[run_starts(routing_keys)]
        buckets, offsets = _addressed(routing_keys >> 32)
        tags = to_binary(routing_keys.astype(np.uint32), offsets)
        return pa.table(
            {
                "bucket": buckets,
                "lot": np.full_like(buckets, key[0].as_py()),
                "tags": tags,
            }
        )

    def compare_anchors(self, anchors: pa.Table) -> pa.Table:
        """Flag the anchors in a bucket that occur in more than one shard."""
        tags, offsets = _unpack_column(anchors, "tags", np.uint32)
        _, inverse, shard_counts = np.unique(
            tags, return_inverse=True, return_counts=True
        )
        seen_elsewhere = to_binary((shard_counts > 1)[inverse], offsets)
        return anchors.select(["lot", "bucket"]).append_column(
            "seen_elsewhere", seen_elsewhere
        )

    def send_stretches(
        self, key: tuple, documents: pa.Table, replies: pa.Table
    ) -> pa.Table:
        """Emit a shard's candidate chunks, deduplicated per bucket, each with a list of its occurrences."""
        shard = _DocumentShard(documents)
        shard_id = key[0].as_py()
        starts, lengths, routing_keys, doc_ids = self._suspects(shard, replies)
        encoded = shard.strings(starts, lengths).dictionary_encode()
        codes = encoded.indices.to_numpy()

        # A chunk can occur in any number of documents, so only its first occurrence per shard goes to the anchor's bucket.
        # Later occurrences are compared with the first in the bucket whose id equals the shard id.
        min_doc_ids, max_doc_ids = _group_min_max(codes, doc_ids)
        earliest = np.flatnonzero(doc_ids == min_doc_ids)
        duplicated = np.flatnonzero(min_doc_ids != max_doc_ids)
        target_buckets = np.concatenate(
            [
                (routing_keys[earliest] >> 32).astype(np.int64),
                np.full(len(duplicated), shard_id),
            ]
        )
        occurrences = np.concatenate([earliest, duplicated])
        order = np.lexsort((codes[occurrences], target_buckets))
        occurrences = occurrences[order]
        target_buckets = target_buckets[order]

        group_starts = run_starts(target_buckets, codes[occurrences])
        (buckets, occurrence_offsets), (_, string_offsets) = _addressed(
            target_buckets
        ), _addressed(target_buckets[group_starts])
        symbols, symbol_offsets = from_binary(
            encoded.dictionary.take(codes[occurrences[group_starts]])
        )
        return pa.table(
            {
                "bucket": buckets,
                "lot": np.full_like(buckets, shard_id),
                "symbols": to_binary(symbols, symbol_offsets[string_offsets]),
                "tags": to_binary(
                    routing_keys[occurrences[group_starts]].astype(np.uint16),
                    string_offsets,
                ),
                "n_uses": to_binary(
                    np.diff(group_starts, append=len(occurrences)).astype(np.int32),
                    string_offsets,
                ),
                "starts": to_binary(
                    starts[occurrences].astype(np.uint32), occurrence_offsets
                ),
                "doc_ids": to_binary(doc_ids[occurrences], occurrence_offsets),
            }
        )

    def _suspects(self, shard: _DocumentShard, replies: pa.Table) -> list[np.ndarray]:
        """Return the starts, lengths, routing keys and document ids of chunks whose anchor occurs in another document."""
        starts, lengths, anchors = self.cutter.stretches(shard.symbols)
        routing_keys = self._routes(anchors)
        doc_ids = shard.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[shard.rows_at(starts)]
        key_indices = np.unique(routing_keys, return_inverse=True)[1]
        seen_elsewhere, _ = _unpack_column(
            replies.sort_by("bucket"), "seen_elsewhere", bool
        )
        is_shared = seen_elsewhere[key_indices] | np.not_equal(
            *_group_min_max(key_indices, doc_ids)
        )
        return [
            column[is_shared] for column in (starts, lengths, routing_keys, doc_ids)
        ]

    def find_repeats(self, chunks: pa.Table) -> pa.Table:
        """Find a bucket's windows that also occur in a document with a smaller id, and emit them as spans per shard."""
        symbols = _unpack_column(chunks, "symbols", np.uint8)[0]
        tags = _unpack_column(chunks, "tags", np.uint16)[0]
        doc_ids, row_offsets = _unpack_column(chunks, "doc_ids", np.int64)
        shard_ids = np.repeat(
            chunks["lot"].to_numpy().astype(np.int64), np.diff(row_offsets)
        )
        positions = shard_ids << 32 | _unpack_column(chunks, "starts", np.uint32)[0]
        n_occurrences = _unpack_column(chunks, "n_uses", np.int32)[0]
        occurrence_offsets = lengths_to_offsets(n_occurrences)
        symbol_offsets = np.append(0, np.flatnonzero(symbols == bwt.END) + 1)
        strings = to_binary(symbols, symbol_offsets)

        spans = []
        for members in _split_into_merge_groups(strings, tags):
            encoded = strings.take(members).dictionary_encode()
            occurrences = concat_ranges(
                occurrence_offsets[members], n_occurrences[members]
            )
            codes = np.repeat(encoded.indices.to_numpy(), n_occurrences[members])
            spans += self._later_windows(
                *from_binary(encoded.dictionary),
                codes,
                doc_ids[occurrences],
                positions[occurrences],
            )
        starts, ends = _merge_spans(*map(np.concatenate, zip(*spans)))
        shard_ids, offsets = _addressed(starts >> 32)
        lengths = to_binary((ends - starts).astype(np.uint32), offsets)
        return pa.table(
            {
                "lot": shard_ids,
                "starts": to_binary(starts.astype(np.uint32), offsets),
                "lengths": lengths,
            }
        )

    def _later_windows(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        codes: np.ndarray,
        doc_ids: np.ndarray,
        positions: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the BWTs of the distinct strings, then yield each occurrence's spans that appear in an earlier document."""
        window = self.cutter.window
        lengths = np.diff(offsets)
        parts = slices_by_size(lengths, bwt.SHARD_SYMBOLS // 2)
        merged, lcp = bwt.merge(
            [bwt.transform(symbols[offsets[p.start] : offsets[p.stop]]) for p in parts],
            window,
        )
        min_doc_by_string = np.full(len(lengths), _MAX_DOC_ID)
        np.minimum.at(min_doc_by_string, codes, doc_ids)
        min_doc_by_window = bwt.interval_minima(
            merged, lcp, window, np.repeat(min_doc_by_string, lengths)
        )

        n_windows = lengths[codes] - window
        for part in slices_by_size(n_windows, WINDOW_BATCH_SIZE):
            counts = n_windows[part]
            is_repeat = min_doc_by_window[
                concat_ranges(offsets[codes[part]], counts)
            ] < np.repeat(doc_ids[part], counts)
            repeat_starts = concat_ranges(positions[part], counts)[is_repeat]
            runs = run_starts(repeat_starts - np.arange(len(repeat_starts)))
            yield repeat_starts[runs], repeat_starts[runs] + np.diff(
                runs, append=len(repeat_starts)
            ) + window - 1

    def remove_spans(self, documents: pa.Table, spans: pa.Table) -> pa.Table:
        """Remove the given spans from a shard's documents."""
        shard = _DocumentShard(documents)
        starts = _unpack_column(spans, "starts", np.uint32)[0].astype(np.int64)
        starts, ends = _merge_spans(
            starts, starts + _unpack_column(spans, "lengths", np.uint32)[0]
        )
        doc_starts = shard.offsets[shard.rows_at(starts)]
        span_offsets = np.searchsorted(starts, shard.offsets)
        relative_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )

        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(),
            prepend=0,
            append=len(shard.symbols),
        )
        keep_mask = np.repeat(
            np.arange(len(segment_lengths)) % 2 == 0, segment_lengths
        ) & (shard.symbols != bwt.END)
        kept_offsets = (
            shard.offsets
            - np.arange(len(shard.offsets))
            - lengths_to_offsets(ends - starts)[span_offsets]
        )
        return pa.table(
            {
                "doc_id": shard.doc_ids,
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), relative_spans
                ),
                "kept": to_binary(shard.symbols[keep_mask] - 1, kept_offsets),
            }
        )


def _split_into_merge_groups(strings: pa.Array, tags: np.ndarray) -> list[np.ndarray]:
    """Split a bucket's strings by tag into groups whose distinct strings fit in the CPU cache during a merge."""
    encoded = strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    amortized_sizes = (
        pc.binary_length(encoded.dictionary).to_numpy() / np.bincount(codes)
    )[codes]
    group_ids = (np.cumsum(np.bincount(tags, amortized_sizes)) // MERGE_GROUP_SYMBOLS)[
        tags
    ]
    order = np.argsort(tags, kind="stable")
    return np.split(order, run_starts(group_ids[order])[1:])


def _group_min_max(
    group_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum value of each element's group. Group ids must be contiguous from 0."""
    minima = np.empty_like(values)
    minima[group_ids] = values
    maxima = minima.copy()
    np.minimum.at(minima, group_ids, values)
    np.maximum.at(maxima, group_ids, values)
    return minima[group_ids], maxima[group_ids]


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them sorted by start."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]
