"""Vectorized word tokenization of Arrow batches within a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 2**22


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, flattened in text order."""

    distinct: pa.Array
    codes: np.ndarray  # index into `distinct` for each word
    owners: np.ndarray  # index of the source text for each word
    counts: np.ndarray  # word count for each text


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `chunk_bytes` of `text` each, never splitting a text."""
    for batch in filter(len, batches):
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        split_indices = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. Texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    encoded = tokens.values.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_counts = np.diff(np.searchsorted(text_indices, np.arange(len(texts) + 1)))
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, word_counts
    )


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to an array of UTF-8 encoded Python bytes objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def run_start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    return np.repeat(starts - run_start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def rebatch_by_key(batches: Batches, key: str, target_rows: int) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables of about `target_rows`, never splitting a key."""
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            table = pa.Table.from_batches(buffer)
            keys = table[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start:
                yield table.slice(0, last_group_start)
                buffer = table.slice(last_group_start).to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)
