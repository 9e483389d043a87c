import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    random_text,
    make_docs_df,
    count_rows_by,
)
from thinfile.llm.packing import (
    FIT_HEURISTICS,
    VectorBestFit,
    assemble_sequences,
    pack_pieces,
    packed_sequences,
    build_packing_manifest,
)
from thinfile.llm.tokenizing import (
    DEFAULT_TOKENIZER,
    CachingEncoder,
    tokenize_documents,
)


def load(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_pieces(tokenizer: Tokenizer, doc_id, text, max_tokens):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    ends = sorted(range(len(ids), 0, -max_tokens))
    for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, piece_index, start, end - start, np.array(
            ids[start:end], "<u4"
        ).tobytes()


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_encoding(name):
    fragments = [*" " * 6, *"\n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000aZé1.<'日🛵"]
    fragments += ["'s", "the", "<|endoftext|>"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    tokenizer = load(name)
    encoder = CachingEncoder(tokenizer.to_str())
    for batch in (texts[:1500], texts[1500:], [""]):
        actual = encoder.encode(np.array([text.encode() for text in batch], object))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in actual] == expected


def test_edge_case_documents_round_trip_through_sequences(spark, rough_cluster):
    docs = [Doc(n, " the" * n) for n in (510, 511, 512, 1023, 1024)] + EDGE_CASE_DOCS
    packer = VectorBestFit(tokens=512)
    packed_df = pack_pieces(
        tokenize_documents(make_docs_df(spark, docs), 512), packer, pool_pieces=50
    ).checkpoint()
    tokenizer = load()
    expected = Counter(
        piece for doc in docs for piece in reference_pieces(tokenizer, *doc[:2], 512)
    )

    sequences = {
        row.sequence_id: bytes(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    )
    assert actual == expected
    assert sum(map(len, sequences.values())) == sum(
        len(piece[4]) for piece in expected.elements()
    )
    assert max(map(len, sequences.values())) == 4 * 512


@pytest.mark.parametrize("rule", FIT_HEURISTICS)
def test_packing_respects_capacities_with_near_minimal_bin_count(rule):
    lengths = np.sort(np.random.default_rng(0).geometric(0.05, 1500).clip(max=70))[::-1]
    packer = VectorBestFit(
        100, documents=6, attention=5000, weights=(1, 1, 1), rule=rule
    )
    bins, offsets = packer.place(lengths)
    loads = np.array([np.bincount(bins, lengths**power) for power in (1, 0, 2)])
    assert (loads.max(axis=1) <= packer.capacities).all()
    assert (loads.max(axis=1) >= 0.98 * packer.capacities).all()
    assert loads.shape[1] <= 1.3 * (loads.sum(axis=1) / packer.capacities).max()
    for bin_id in set(bins):
        assert list(offsets[bins == bin_id]) == [
            0,
            *np.cumsum(lengths[bins == bin_id])[:-1],
        ]


def test_weights_determine_choice_among_feasible_bins():
    lengths = np.array([80, 35, 35, 10])
    token_weighted = VectorBestFit(100, documents=3, weights=(1, 0, 0))
    document_weighted = VectorBestFit(100, documents=3, weights=(0, 1, 0))
    assert list(token_weighted.place(lengths)[0]) == [0, 1, 1, 0]
    assert list(document_weighted.place(lengths)[0]) == [0, 1, 1, 1]
    with pytest.raises(ValueError):
        VectorBestFit(100, attention=2500).place(np.array([51]))


def test_packing_preserves_extra_columns_and_null_length_rows(spark):
    docs_df = make_docs_df(spark, [Doc(1, None), *[Doc(2, random_text(2, 5))] * 40])
    rows = pack_pieces(docs_df.selectExpr("*", "len(text) AS length")).collect()
    assert len(rows) == 41
    assert_extra_columns_preserved(rows)


def test_empty_input_returns_empty_output(spark):
    assert build_packing_manifest(make_docs_df(spark, [])).isEmpty()


def test_query_produces_near_minimal_sequence_count(spark, small_data):
    packed_df = packed_sequences(spark, small_data).checkpoint()
    tokenizer = load()
    docs = spark.read.parquet(f"{small_data}/documents.parquet").collect()
    pieces = [
        piece for doc in docs for piece in reference_pieces(tokenizer, *doc[:2], 2048)
    ]
    expected = Counter((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert (
        count_rows_by(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        len(count_rows_by(packed_df, "sequence_id"))
        <= sum(piece[3] for piece in pieces) / 2048 + 2
    )
