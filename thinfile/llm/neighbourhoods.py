"""Hash-based blocking keys for finding lines within a small word-level edit distance.

An edit inserts, deletes or substitutes one word, and lines within the edit limit are guaranteed to
share a key. Each line uses a polynomial hash over its word hashes, so prefix sums make it cheap to
hash any segment, or the line with any words deleted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, combinations, islice

import numpy as np
import pyarrow as pa
import xxhash

from thinfile.llm.batches import as_bytes, split_words, run_start_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_VARIANTS_PER_BLOCK = 2**16
_DELETION_RANK_BITS = 8


class HashedLines:
    """Precomputed prefix hashes for a batch of lines. All arithmetic is modulo 2^64."""

    def __init__(self, lines: pa.Array) -> None:
        words = split_words(lines)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(words.distinct)), np.uint64
        )
        terms = word_hashes[words.codes] * _powers(_HASH_BASE, len(words.codes))
        self.lengths = words.counts
        self._starts = run_start_offsets(words.counts)
        self._prefixes = np.append(np.uint64(0), np.cumsum(terms))
        self._inverses = _powers(_HASH_BASE_INVERSE, len(words.codes) + 1)

    def segment_keys(self, max_edits: int) -> np.ndarray:
        """Return one row of keys per line; lines within `max_edits` share at least one key.

        If the longer line is split into `max_edits + 1` segments, at least one is unedited and
        appears in the other line at nearly the same position. Each line gets keys for its own
        segments, and for its content at those positions for every possible length of a match.
        """
        keys, num_segments = [], max_edits + 1
        for length_diff in range(num_segments):
            longer_lengths = self.lengths + length_diff
            for segment in range(num_segments):
                segments_after = max_edits - segment
                for shift in range(
                    max(-segment, -length_diff - segments_after),
                    min(segment, segments_after - length_diff) + 1,
                ):
                    low, high = (
                        self._starts
                        + np.clip(
                            longer_lengths * boundary // num_segments + shift,
                            0,
                            self.lengths,
                        )
                        for boundary in (segment, segment + 1)
                    )
                    segment_hashes = (
                        self._prefixes[high] - self._prefixes[low]
                    ) * self._inverses[low]
                    keys.append(
                        segment_hashes.view(np.int64)
                        + longer_lengths * num_segments
                        + segment
                    )
        return np.stack(keys, axis=1)

    def variants(
        self, num_deletions: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all variants with `num_deletions` words deleted, in (line index, hash, gaps) blocks.

        A gap encodes the position in the variant where a word was deleted. The edit distance of two
        lines that share a variant is at most the number of distinct gaps across both.
        """
        order = np.argsort(self.lengths, kind="stable")
        lengths, group_starts = np.unique(self.lengths[order], return_index=True)
        for length, line_indices in zip(lengths, np.split(order, group_starts[1:])):
            deletion_sets = combinations(range(length), num_deletions)
            while block := list(
                islice(deletion_sets, _VARIANTS_PER_BLOCK // len(line_indices) + 1)
            ):
                positions = np.fromiter(chain.from_iterable(block), int).reshape(
                    len(block), num_deletions
                )
                gaps = np.tile(_encode_deletions(positions), (len(line_indices), 1))
                yield np.repeat(line_indices, len(block)), self._without(
                    line_indices, positions
                ).ravel(), gaps

    def _without(self, line_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Hash equal-length lines once per row of `positions`, omitting the words it lists."""
        starts = self._starts[line_indices, None]
        ends = np.broadcast_to(
            starts + self.lengths[line_indices, None],
            (len(line_indices), len(positions)),
        )
        lows = [starts, *(starts + column + 1 for column in positions.T)]
        highs = [*(starts + column for column in positions.T), ends]
        segment_hashes = (
            (self._prefixes[high] - self._prefixes[low])
            * self._inverses[starts + num_deleted]
            for num_deleted, (low, high) in enumerate(zip(lows, highs))
        )
        return sum(segment_hashes).view(np.int64)


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the edit distance between two sequences is at most `max_edits`."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    if first_mismatch is None or not max_edits:
        return first_mismatch is None
    edit_steps = (1, 1), (1, 0), (0, 1)
    return any(
        is_within_edit_distance(
            left[first_mismatch + a :], right[first_mismatch + b :], max_edits - 1
        )
        for a, b in edit_steps
    )


def _encode_deletions(positions: np.ndarray) -> np.ndarray:
    """Encode each deletion as its position in the variant and its rank at that position."""
    num_deletions = positions.shape[1]
    gaps = (positions - np.arange(num_deletions)) << _DELETION_RANK_BITS
    for i in range(1, num_deletions):
        is_adjacent = positions[:, i] == positions[:, i - 1] + 1
        gaps[is_adjacent, i] = gaps[is_adjacent, i - 1] + 1
    return gaps


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)
