"""Test token IDs against the reference tokenizer, and the packing plan against naive best-fit decreasing."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from perkwise.llm import jobs, tokenizing
from perkwise.llm.packing import assemble_sequences, pack_pieces, plan_slots
from perkwise.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.corpus_data import (
    TEXT_SCHEMA,
    sort_rows,
    random_text,
    table,
    with_clashing_columns,
)

FRAGMENTS = [
    *"aZßÉÿµªİΣ×'s.,<|>1 \t\n\x0b\x1c\x85\xa0̸́ 😀\0",
    "it",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def word_bpe():
    tokenizer_json = Path(resolve_tokenizer_path(jobs.TOKENIZER_FILE)).read_text(
        encoding="utf-8"
    )
    assert tokenizing.is_word_level_bpe(tokenizer_json)
    return tokenizing.WordEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_word_encoder_matches_reference_tokenizer(word_bpe, texts):
    word_encoder, tokenizer = word_bpe
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert word_encoder.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(1, 24), max_size=80))
def test_plan_slots_matches_best_fit_decreasing(lengths):
    expected_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit_size = max(
            (size for size in expected_sizes if size + length <= 24), default=0
        )
        if best_fit_size:
            expected_sizes.remove(best_fit_size)
        expected_sizes.append(best_fit_size + length)
    planned_sizes = Counter()
    for slots in plan_slots(Counter(lengths), 24):
        for slot in range(slots.n_slots):
            sequence_id = slots.first_sequence + slot // slots.per_sequence
            assert (
                planned_sizes[sequence_id]
                == slots.first_offset + slot % slots.per_sequence * slots.length
            )
            planned_sizes[sequence_id] += slots.length
    assert sorted(planned_sizes.values()) == sorted(expected_sizes)


def test_plan_size_is_bounded_for_a_trillion_pieces():
    assert (
        len(
            list(
                plan_slots(
                    {length: 10**12 // length**2 + length for length in range(1, 2049)},
                    2048,
                )
            )
        )
        < 20_000
    )


@pytest.mark.parametrize("vocabulary", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(strained_spark, vocabulary):
    rows = [(n, random_text(n % 40, n % 23)) for n in range(120)]
    rows += [
        (1, None),
        (2, ""),
        (None, "It's <|endoftext|> É"),
        rows[9],
        (3, random_text(3, 3000)),
        (4, "a " * 62 + "a"),
    ]
    documents_df = with_clashing_columns(table(strained_spark, rows, TEXT_SCHEMA))
    packed_df = pack_pieces(
        with_clashing_columns(
            tokenize_into_pieces(documents_df, resolve_tokenizer_path(vocabulary), 64)
        ),
        64,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    stored_ids = (
        np.frombuffer(
            sequences[p.sequence_id].ids, "<u4", p.length, 4 * p.offset
        ).tolist()
        for p in pieces
    )
    assert sort_rows(
        (*piece[:3], ids) for piece, ids in zip(pieces, stored_ids)
    ) == sort_rows(expected)
    assert all(len(sequence.ids) <= 4 * 64 for sequence in sequences.values())
    assert sum(len(sequence.boundaries) for sequence in sequences.values()) == len(
        expected
    )


def test_pieces_with_invalid_length_get_null_sequence_and_offset(spark):
    rows = [(n, 0, length) for n, length in enumerate([None, 0, 9, 8])]
    pieces_df = table(spark, rows, "doc_id long, piece int, length long")
    assert [row[3:] for row in sorted(pack_pieces(pieces_df, 8).collect())] == [
        (None, None)
    ] * 3 + [(0, 0)]


def test_empty_input_returns_no_pieces(spark):
    assert jobs.pack_documents(table(spark, [], TEXT_SCHEMA)).isEmpty()


def test_job_packs_sequences_without_gaps(spark, tiny_dir, word_bpe):
    texts = dict(
        jobs.read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    )
    sequence_sizes = defaultdict(int)
    for piece in sorted(
        jobs.packed_sequences(spark, tiny_dir).collect(), key=lambda piece: piece.offset
    ):
        ids = np.array(
            [*word_bpe[1].encode(texts[piece.doc_id], add_special_tokens=False).ids, 0],
            "<u4",
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + 2048].tobytes()
        )
        assert piece.offset == sequence_sizes[piece.sequence_id]
        sequence_sizes[piece.sequence_id] += piece.length
    assert (
        max(sequence_sizes.values()) <= 2048
        and len(sequence_sizes) <= 1.02 * sum(sequence_sizes.values()) / 2048 + 1
    )
