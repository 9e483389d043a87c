"""Corpus word counts and the word-to-token-id mapping used by the language models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.llm.batches import Batches, Words, split_words, iter_text_chunks
from thinfile.llm.corpus import text_or_empty

# BOUNDARY marks the end of each text and pads the context before its first word.
BOUNDARY, RARE, FIRST_WORD = 0, 1, 2

_MAX_WORD_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words in descending count order, with ids starting at `FIRST_WORD`."""

    words: pa.Array
    counts: np.ndarray

    @classmethod
    def most_frequent(cls, word_counts: DataFrame, max_size: int) -> Vocabulary:
        """Build a vocabulary of up to `max_size` of the most frequent words from `count_words`.

        Words must occur at least twice and be at most 64 bytes long. Words with tied counts are
        included or excluded together. The cutoff is derived from a histogram of the counts, which
        avoids merging every partition's top words in a single task.
        """
        is_short = F.octet_length("word") <= _MAX_WORD_LENGTH
        eligible = word_counts.filter(is_short & (F.col("count") > 1))
        histogram = eligible.groupBy("count").agg(F.count("*").alias("words"))
        top_bins = histogram.orderBy(F.desc("count")).limit(max_size + 1).toArrow()
        excluded_counts = top_bins["count"].to_numpy()[
            np.cumsum(top_bins["words"].to_numpy()) > max_size
        ]
        return cls.of(
            eligible.filter(F.col("count") > int(excluded_counts.max(initial=0)))
        )

    @classmethod
    def of(cls, word_counts: DataFrame) -> Vocabulary:
        """Build a vocabulary from `count_words` rows, with no limit on size or word length."""
        table = word_counts.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        return cls(table["word"].combine_chunks(), table["count"].to_numpy())

    def __len__(self) -> int:
        return FIRST_WORD + len(self.words)

    def ids(self, words: pa.Array) -> np.ndarray:
        """Return each word's id, or `RARE` for out-of-vocabulary words."""
        indices = pc.index_in(words, self.words.cast(words.type))
        return indices.fill_null(RARE - FIRST_WORD).to_numpy() + FIRST_WORD


def count_words(docs: DataFrame) -> DataFrame:
    """Return the `count` of each ASCII-lowercased `word` across all documents."""

    def count_per_chunk(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            words = lower_words(chunk)
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch({"word": words.distinct, "count": counts})

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_per_chunk, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def lower_words(chunk: pa.RecordBatch) -> Words:
    """Split a chunk's texts into ASCII-lowercased words."""
    return split_words(pc.ascii_lower(chunk["text"]))


def token_windows(
    ids: np.ndarray, text_lengths: np.ndarray, history: int
) -> np.ndarray:
    """Build a matrix of context windows with one column per token, including end-of-text tokens.

    Row 0 holds the token and row k holds the k-th preceding token. `ids` contains the concatenated
    word ids of the texts, and `text_lengths` gives the number of words in each.
    """
    rows = [np.insert(ids, np.cumsum(text_lengths), BOUNDARY)]
    rows.append(np.roll(rows[0], 1))
    while len(rows) <= history:
        rows.append(np.where(rows[-1] == BOUNDARY, BOUNDARY, np.roll(rows[-1], 1)))
    return np.stack(rows)
