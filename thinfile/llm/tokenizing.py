"""Document tokenization, with token ids split into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thinfile.llm.batches import Batches, as_bytes, iter_text_chunks
from thinfile.llm.corpus import text_or_empty

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_CACHED_WORDS = 2**19
_LONGEST_CACHED_WORD = 48
_WORDS_PER_CALL = 2**10

# A full cache is considered stale (populated from a different kind of text) when its miss rate on a
# chunk's distinct words exceeds this threshold.
_STALE_CACHE_MISS_RATE = 0.75

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)


def tokenize_documents(
    docs: DataFrame,
    max_tokens: int,
    *,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize documents into one row per piece: `doc_id`, `piece`, `start`, `length` and `ids`.

    `end_id` is appended to every document, so a null or empty text has one token. Only documents
    longer than `max_tokens` are split, and every piece after the first has exactly `max_tokens`
    tokens. `ids` holds little-endian uint32 values. Every row is tokenized regardless of its id.

    `tokenizer_file` is a `tokenizers` JSON file and defaults to `DEFAULT_TOKENIZER` under
    `$TOKENIZER_DIR`. It is read on the driver and broadcast to the executors.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(path).read_text("utf-8")}
    )
    eos_bytes = np.array([end_id], ID_TYPE).tobytes()

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["definition"])
        for chunk in iter_text_chunks(batches):
            encoded_docs = [
                ids + eos_bytes
                for ids in state["encoder"].encode(as_bytes(chunk["text"]))
            ]
            yield _split_into_pieces(chunk["doc_id"], encoded_docs, max_tokens)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty())
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


class CachingEncoder:
    """A tokenizer wrapper that caches ids per word and matches the output of full-text encoding.

    A byte-level tokenizer always starts a new token at the last whitespace character before a
    visible character, so it is safe to split there. Other tokenizers receive the texts unsplit.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._starts_word = _word_start_bytes(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: np.ndarray) -> list[bytes]:
        """Return the token ids of each UTF-8 text as packed `ID_TYPE` bytes."""
        content = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        word_offsets = self._cuts(np.frombuffer(content, np.uint8), text_offsets)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = pa.array(self._ids_of(as_bytes(words.dictionary)), pa.large_binary())
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        ids_by_text = pa.LargeListArray.from_arrays(
            first_word_indices, ids.take(words.indices)
        )
        return list(
            as_bytes(pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary())))
        )

    def _cuts(self, content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        separators = np.flatnonzero(
            (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_offsets] = True
        separators = separators[
            self._starts_word[content[separators + 1]] & ~is_boundary[separators + 1]
        ]
        is_boundary[separators] = True
        # A space is part of the following word, but a newline is a separate token.
        is_boundary[separators[content[separators] == ord("\n")] + 1] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        ids_by_word = list(map(self._known.get, words))
        misses = [index for index, ids in enumerate(ids_by_word) if ids is None]
        if len(self._known) >= _CACHED_WORDS and len(
            misses
        ) > _STALE_CACHE_MISS_RATE * len(words):
            self._known.clear()
        for start in range(0, len(misses), _WORDS_PER_CALL):
            batch_indices = misses[start : start + _WORDS_PER_CALL]
            for index, ids in zip(
                batch_indices, self._encode_each(words[batch_indices])
            ):
                ids_by_word[index] = ids
                if (
                    len(self._known) < _CACHED_WORDS
                    and len(words[index]) <= _LONGEST_CACHED_WORD
                ):
                    self._known[words[index]] = ids
        return ids_by_word

    def _encode_each(self, words: np.ndarray) -> list[bytes]:
        strings = [word.decode(errors="replace") for word in words]
        encoded = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, ID_TYPE).tobytes()
        offsets = (
            np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
            * ID_TYPE.itemsize
        )
        return [ids[start:end] for start, end in pairwise(offsets.tolist())]


def _word_start_bytes(definition: dict) -> np.ndarray:
    """Return a mask of the byte values that allow a split at a preceding space or newline."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens", [])
    can_split = np.zeros(256, bool)
    can_split[ord("!") :] = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in added_tokens
        )
    )
    can_split[
        [*_SPACE_LEAD_BYTES, *(token["content"].encode()[0] for token in added_tokens)]
    ] = False
    return can_split


def _split_into_pieces(
    doc_ids: pa.Array, encoded_docs: list[bytes], max_tokens: int
) -> pa.RecordBatch:
    itemsize = ID_TYPE.itemsize
    pieces = []
    for row, ids in enumerate(encoded_docs):
        num_tokens, start = len(ids) // itemsize, 0
        for piece, end in enumerate(
            range((num_tokens - 1) % max_tokens + 1, num_tokens + 1, max_tokens)
        ):
            pieces.append(
                (row, piece, start, end - start, ids[start * itemsize : end * itemsize])
            )
            start = end
    row_indices, piece_indices, starts, lengths, token_ids = zip(*pieces)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(pa.array(row_indices)),
            "piece": pa.array(piece_indices, pa.int32()),
            "start": pa.array(starts),
            "length": pa.array(lengths),
            "ids": pa.array(token_ids),
        }
    )
