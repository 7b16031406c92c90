"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from perkwise.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
    to_binary,
)
from perkwise.llm.columns import as_id, repartition_if_small, to_utf8

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
ID_TYPE = np.dtype("<u4")
TEXT_BATCH_BYTES = 1 << 20
ENCODE_BATCH_BYTES = 64 << 10
WORD_CACHE_SIZE = 1 << 18

_LATIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
# Normalization and pre-tokenization steps of a word-level BPE. None of them crosses a whitespace boundary.
_WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def is_word_level_bpe(tokenizer_json: str) -> bool:
    """Return whether the tokenizer is a word-level BPE, meaning each word can be encoded independently."""
    config = json.loads(tokenizer_json)
    pre_tokenizers = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        (config.get("normalizer") or {}).get("normalizers") == _WORD_NORMALIZERS
        and len(pre_tokenizers) == len(_WORD_SPLITTERS)
        and all(
            expected.items() <= actual.items()
            for expected, actual in zip(_WORD_SPLITTERS, pre_tokenizers)
        )
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )


def _to_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = array("I"), array("q", [0])
    for id_list in id_lists:
        ids.extend(id_list)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


class _EncodingCache:
    """Caches the token ids of the first strings seen, which tend to be the most frequent in a corpus."""

    def __init__(self):
        self._strings = pa.array([], pa.string())
        self._ids = _to_list_array([])

    def ids_of(
        self, strings: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of each string, calling ``encode`` only on distinct cache misses."""
        dict_array = strings.dictionary_encode()
        dict_indices = (
            pc.index_in(self._strings, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._strings) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, encode(misses)])
        if len(self._strings) < WORD_CACHE_SIZE:
            self._strings, self._ids = pa.concat_arrays([self._strings, misses]), ids
        return ids.take(cache_indices[dict_array.indices.to_numpy()])


class Encoder:
    """Encodes a column of texts with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        chunks = slices_by_size(
            pc.binary_length(texts).to_numpy() + 1, ENCODE_BATCH_BYTES
        )
        encode_batch = self._tokenizer.encode_batch_fast
        batches = (
            encode_batch(texts[chunk].to_pylist(), add_special_tokens=False)
            for chunk in chunks
        )
        return _to_list_array(encoding.ids for batch in batches for encoding in batch)


class WordEncoder(Encoder):
    """Fast path for a word-level BPE: produces the same ids as ``Encoder``, several times faster.

    Each distinct word is encoded once. Most words are Latin letters with optional trailing punctuation. Those
    letters go directly to the BPE model, with a lookup table replacing normalization and pre-tokenization.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        normalize = self._tokenizer.normalizer.normalize_str
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = re.findall(_LATIN_LETTER, bytes(range(256)).decode("latin-1"))
        self._spelling = {
            ord(letter): split(normalize(letter))[0][0] for letter in letters
        }
        self._known_letters = _EncodingCache()
        self._known_rests = _EncodingCache()

    def encode(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.values.dictionary_encode()
        ids = self._encode_words(dict_array.dictionary).take(dict_array.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(words.offsets), ids.values
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        trimmed = pc.ascii_rtrim(words, string.punctuation)
        letters = pc.if_else(
            pc.match_substring_regex(trimmed, f"^{_LATIN_LETTER}+$"), trimmed, ""
        )
        data, offsets = from_binary(words)
        split_offsets = np.repeat(offsets, 2)[:-1]
        split_offsets[1::2] += pc.binary_length(letters).to_numpy()
        remainders = to_binary(data, split_offsets)[1::2].cast(pa.string())
        letter_ids = self._known_letters.ids_of(
            pc.ascii_lower(letters), self._encode_letters
        )
        segment_ids = pa.concat_arrays(
            [letter_ids, self._known_rests.ids_of(remainders, super().encode)]
        )
        interleaved = segment_ids.take(
            np.arange(len(segment_ids)).reshape(2, -1).T.ravel()
        )
        return pa.LargeListArray.from_arrays(
            interleaved.offsets[::2], interleaved.values
        )

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        tokenize = self._tokenizer.model.tokenize
        word_array = words.to_numpy(zero_copy_only=False)
        return _to_list_array(
            [token.id for token in tokenize(word.translate(self._spelling))]
            for word in word_array
        )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, piece_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text in full, append ``eos_id``, and split it into pieces of at most ``piece_length`` tokens.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, the ``start`` offset in the document,
    ``length``, and ``ids`` as little-endian uint32. A null or empty text yields only the EOS token. Rows with
    null or duplicate ids are tokenized too. The tokenizer file only needs to exist on the driver.
    """
    if piece_length < 1:
        raise ValueError("a piece must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = WordEncoder if is_word_level_bpe(tokenizer_json) else Encoder

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or encoder_cls(tokenizer_json)
            for chunk in slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), TEXT_BATCH_BYTES
            ):
                ids = encoder.encode(batch["text"][chunk].cast(pa.string()))
                with_eos = np.insert(
                    ids.values.to_numpy(), ids.offsets.to_numpy()[1:], eos_id
                ).astype(ID_TYPE, copy=False)
                yield _split_into_pieces(
                    batch["doc_id"][chunk],
                    with_eos,
                    ids.value_lengths().to_numpy() + 1,
                    piece_length,
                )
                # Workers share the executor's memory, and Arrow's allocator would otherwise retain freed memory.
                pa.default_memory_pool().release_unused()

    return repartition_if_small(
        documents.select(as_id("doc_id"), to_utf8().alias("text"))
    ).mapInArrow(tokenize, PIECE_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, piece_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // piece_length)
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    start = piece_idx * piece_length
    length = np.minimum(piece_length, doc_lengths[doc_idx] - start)
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        start,
        length,
        to_binary(ids, lengths_to_offsets(length)),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])
