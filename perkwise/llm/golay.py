"""Generate fuzzy-match blocking keys for 64-bit fingerprints using the perfect binary Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of the code's 4,096 codewords. Decoding a
word and its 23 one-bit neighbours gives at most six codewords. Two words that differ in up to two
bits share a neighbour, and therefore a codeword.
"""

from itertools import combinations

import numpy as np

WORD_BITS = 23
CHECK_BITS = 11
INDEX_BITS = WORD_BITS - CHECK_BITS
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101
FINGERPRINT_BITS = 64
MIN_SEGMENTS = 3

_BIT_MASKS = 1 << np.arange(WORD_BITS, dtype=np.int64)
_FLIP_MASKS = np.concatenate([[0], _BIT_MASKS])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder modulo the generator polynomial."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ ((words >> bit) & 1) * (GENERATOR << (bit - CHECK_BITS))
    return words


def _build_syndrome_table() -> np.ndarray:
    errors = np.array(
        [
            sum(bits)
            for weight in range(4)
            for bits in combinations(_BIT_MASKS.tolist(), weight)
        ]
    )
    return errors[np.argsort(_syndromes(errors))]


_ERRORS_BY_SYNDROME = _build_syndrome_table()
_FLIP_SYNDROMES = _syndromes(_FLIP_MASKS)


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Decode each word and its one-bit neighbours into a sorted row of 12-bit codeword indices."""
    errors = _ERRORS_BY_SYNDROME[_syndromes(words)[:, None] ^ _FLIP_SYNDROMES]
    return np.sort((words[:, None] ^ _FLIP_MASKS ^ errors) >> CHECK_BITS, axis=1)


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to six blocking keys per segment, along with each key's fingerprint.

    Any two fingerprints within Hamming distance ``max_distance`` share a key. A fingerprint is treated as
    a circular bit string with more segments than bit errors. By the cycle lemma, some segment has no
    errors while the next two have at most two. Each key therefore concatenates one exact segment with a
    codeword near the bits that follow. Keys have at least 33 bits up to distance 2, 28 at 3 and 24 at 4.
    """
    n_segments = max(max_distance + 1, MIN_SEGMENTS)
    bounds = [
        FINGERPRINT_BITS * segment // n_segments for segment in range(n_segments + 3)
    ]
    unsigned = fingerprints.view(np.uint64)
    keys = []
    key_fingerprints = []

    def extract_bits(low: int, high: int) -> np.ndarray:
        rotated = (
            unsigned >> low % FINGERPRINT_BITS | unsigned << -low % FINGERPRINT_BITS
        )
        return rotated.view(np.int64) & ((1 << high - low) - 1)

    for segment in range(n_segments):
        start, end, _, limit = bounds[segment : segment + 4]
        indices = nearby_codewords(extract_bits(end, min(end + WORD_BITS, limit)))
        row, column = np.nonzero(np.diff(indices, axis=1, prepend=-1))
        keys.append(
            (segment << WORD_BITS | extract_bits(start, end)[row]) << INDEX_BITS
            | indices[row, column]
        )
        key_fingerprints.append(fingerprints[row])
    return np.concatenate(keys), np.concatenate(key_fingerprints)
