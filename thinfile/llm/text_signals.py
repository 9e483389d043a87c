"""Exact counts over each document's full text, used as inputs to quality rules."""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from thinfile.llm.batches import Words, as_bytes, split_words, iter_text_chunks

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
)


def text_signals(text: Column) -> Column:
    """Compute the `SIGNALS` of a text as a struct of bigints, all zero for null or empty text.

    - `word_chars`: total code points in words.
    - `n_symbols` and `n_capitals`: characters in `SYMBOLS` and in A-Z, respectively.
    - `n_lines`: non-blank lines.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text.
    - `n_letterless_words`: words with no Unicode letter.
    """

    def compute_batch_signals(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield _compute_signals(chunk["text"])

    schema = ", ".join(f"{name} bigint" for name in SIGNALS)
    return F.arrow_udf(compute_batch_signals, schema)(F.coalesce(text, F.lit("")))


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)).astype(np.int64)

    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    n_symbols, n_capitals, n_lines, n_dup_lines = np.array(
        list(map(_scan, as_bytes(texts)))
    ).T
    signals = {
        "n_words": words.counts,
        "word_chars": sum_per_text(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": sum_per_text(_in_repeated_window(words)),
        "n_lines": n_lines,
        "n_capitals": n_capitals,
        "n_letterless_words": sum_per_text(~has_letter[words.codes]),
    }
    return pa.StructArray.from_arrays(
        [pa.array(signals[name]) for name in SIGNALS], SIGNALS
    )


def _scan(text: bytes) -> tuple[int, int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    n_capitals = len(text) - len(text.translate(None, ascii_uppercase.encode()))
    return n_symbols, n_capitals, len(lines), len(lines) - len(set(lines))


def _in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats exactly within their text."""
    covered = np.zeros(len(words.codes), bool)
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.owners[:-last_offset] == words.owners[last_offset:])
    if len(starts):
        windows = np.empty((len(starts), 1 + REPEAT_WINDOW), np.int32)
        windows[:, 0] = words.owners[starts]
        windows[:, 1:] = sliding_window_view(words.codes, REPEAT_WINDOW)[starts]
        key_type = pa.binary(windows[0].nbytes)
        window_keys = pa.Array.from_buffers(
            key_type, len(starts), [None, pa.py_buffer(windows)]
        )
        codes = window_keys.dictionary_encode().indices.to_numpy()
        repeated_starts = starts[np.bincount(codes)[codes] > 1]
        for offset in range(REPEAT_WINDOW):
            covered[repeated_starts + offset] = True
    return covered
