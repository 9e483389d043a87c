"""Fuzzy hash keys for 64-bit fingerprints, based on the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. A segment's *nearby* codewords are those it decodes to after at most one bit flip; there
are either one or six. Segments that differ in at most one bit therefore always share one.

Applying the pigeonhole principle twice extends this to fingerprints that differ in up to three
bits. One of their four 16-bit quarters matches exactly. The other 48 bits contain two segments, one
of which differs in at most one bit. Each key therefore combines an exact quarter with the index of
a codeword near one of the two corresponding segments.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

SEGMENT_BITS = 23
_CHECK_BITS = 11
_INDEX_BITS = SEGMENT_BITS - _CHECK_BITS
_QUARTER_BITS = 16
_MAX_NEARBY_CODEWORDS = 6

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the syndrome of each 23-bit word: its remainder modulo the generator polynomial."""
    for bit in range(SEGMENT_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (
            (words >> bit & 1) * (_GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS))
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a lookup table from syndrome to each nearby codeword's XOR mask, padded with -1."""
    bit_masks = [1 << bit for bit in range(SEGMENT_BITS)]
    errors = np.array(
        [sum(bits) for weight in range(4) for bits in combinations(bit_masks, weight)]
    )
    errors = errors[np.argsort(_compute_syndromes(errors))]
    table = np.full((len(errors), _MAX_NEARBY_CODEWORDS), -1)
    for syndrome, candidates in enumerate(
        errors[_compute_syndromes(errors[:, None] ^ bit_masks)] ^ bit_masks
    ):
        corrections = sorted(set(candidates.tolist()))
        table[syndrome, : len(corrections)] = corrections
    return table


_CORRECTIONS = _build_correction_table()


def find_nearby_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of segment indices and their nearby codewords' 12-bit indices."""
    corrections = _CORRECTIONS[_compute_syndromes(segments)]
    segment_indices, slots = np.nonzero(corrections >= 0)
    return (
        segment_indices,
        (segments[segment_indices] ^ corrections[segment_indices, slots])
        >> _CHECK_BITS,
    )


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprint indices and keys, about 43 keys per fingerprint.

    Fingerprints within `MAX_DISTANCE` bits of each other share at least one key.
    """
    fingerprint_indices, keys = [], []
    rotated = fingerprints.view(np.uint64)
    for _ in range(64 // _QUARTER_BITS):
        bits = rotated.view(np.int64)
        quarters = bits & (2**_QUARTER_BITS - 1)
        for start in (_QUARTER_BITS, _QUARTER_BITS + SEGMENT_BITS):
            segment_indices, codeword_indices = find_nearby_codewords(
                bits >> start & (2**SEGMENT_BITS - 1)
            )
            table_id = len(keys)
            fingerprint_indices.append(segment_indices)
            keys.append(
                (table_id << _QUARTER_BITS | quarters[segment_indices]) << _INDEX_BITS
                | codeword_indices
            )
        rotated = rotated >> _QUARTER_BITS | rotated << (64 - _QUARTER_BITS)
    return np.concatenate(fingerprint_indices), np.concatenate(keys)
