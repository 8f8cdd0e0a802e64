"""Fuzzy hashing with the perfect binary Golay code (Berkovich and El-Qawasmeh, 2000).

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords. A word's fuzzy
indices identify the codewords that it and its 23 neighbours decode to: one, or six if the word is
on the boundary of its Hamming sphere. Words within distance 2 share a neighbour, and so an index.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
MAX_INDICES = 6
NO_INDEX = -1

_CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial (0 for a codeword)."""
    for bit in range(WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


@cache
def _build_syndrome_table() -> np.ndarray:
    error_positions = (
        bits for n in range(4) for bits in combinations(range(WORD_BITS), n)
    )
    error_patterns = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions]
    )
    return error_patterns[np.argsort(compute_syndromes(error_patterns))]


def fuzzy_indices(words: np.ndarray) -> np.ndarray:
    """Return one row of fuzzy indices per word, padded to ``MAX_INDICES`` with ``NO_INDEX``."""
    flip_masks = np.append(0, 1 << np.arange(WORD_BITS))
    error_patterns = _build_syndrome_table()[
        compute_syndromes(words)[:, None] ^ compute_syndromes(flip_masks)
    ]
    indices = np.sort((words[:, None] ^ flip_masks ^ error_patterns) >> _CHECK_BITS)
    indices[:, 1:][indices[:, 1:] == indices[:, :-1]] = NO_INDEX
    return np.sort(indices)[:, -MAX_INDICES:]
