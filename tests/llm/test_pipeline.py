import json
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    random_text,
    make_docs_df,
    prose,
    words,
)
from thinfile.llm.tokenizing import DEFAULT_TOKENIZER, ID_TYPE
from thinfile.sources.tables import create_local_dataframe

FOOTER = prose(5000, 12)
LONG_TEXT = prose(5001, 3000)


def write_corpus_dir(spark, corpus_dir, docs) -> str:
    docs_df = make_docs_df(spark, docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("own") for name in ("kept", "size", "removed_lines")}
    )
    docs_df.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = spark.range(0, 120, 2).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    )
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def expected_ids_for_quota(spark, rows, quota) -> Counter:
    """Count IDs in a source's shuffled epochs, up to the document boundary nearest `quota` words."""
    sizes = [
        (row.doc_id, len(words(row.text)), epoch) for row in rows for epoch in range(3)
    ]
    stream = create_local_dataframe(spark, sizes, "doc_id bigint, size int, epoch int")
    stream = stream.orderBy("epoch", F.xxhash64(F.lit(42), "epoch", "doc_id")).collect()
    boundaries = np.cumsum([0, *(row.size for row in stream)])
    end = min(
        range(len(boundaries)),
        key=lambda index: (abs(boundaries[index] - quota), -index),
    )
    return Counter(row.doc_id for row in stream[:end])


def test_mixing_does_not_truncate_texts(spark):
    docs = [Doc(n, random_text(n, 100), source="abc"[n % 3]) for n in range(11)]
    mixed = corpus_pipeline.mix_sources(
        spark, make_docs_df(spark, docs), "unused"
    ).collect()
    assert [row.doc_id for row in mixed if row.text != docs[row.doc_id].text] == []
    # The per-source targets are 687.5, 275 and 137.5 words.
    assert Counter(row.source for row in mixed) == {"a": 7, "b": 3, "c": 1}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    def make_body(n):
        return f"{prose(n)} {prose(n, 4, f'own{n}')}"

    docs = [
        Doc(n, f"{make_body(n)}\n{FOOTER}", source="abc"[n % 3]) for n in range(120)
    ]
    docs += [Doc(200, random_text(200), source="a"), docs[5]._replace(doc_id=201)]
    docs += [
        Doc(202, LONG_TEXT, source="a"),
        Doc(203, LONG_TEXT.replace(" ", "\n", 3), source="a"),
    ]
    corpus_dir = write_corpus_dir(spark, tmp_path, docs)
    current_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes = current_df.dtypes
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == expected_dtypes
        stage(spark, current_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        current_df = spark.read.parquet(f"{corpus_dir}/{name}")
        stage_outputs.append(current_df.collect())
    quality_filtered, line_deduped, doc_deduped, mixed, packed = stage_outputs

    assert {row.doc_id for row in quality_filtered} == {doc.doc_id for doc in docs} - {
        200
    }
    assert {row.doc_id for row in line_deduped} == {*range(120), 202, 203}
    assert [row.doc_id for row in line_deduped if f"\n{FOOTER}" in row.text] == [0]
    assert {row.doc_id for row in doc_deduped} == {*range(120), 202}
    text_by_id = {row.doc_id: row.text for row in doc_deduped}
    total_words = sum(len(words(row.text)) for row in doc_deduped)
    for row in mixed:
        assert row.text == text_by_id[row.doc_id]
        assert (row.n_chars, row.kept, row.size, row.removed_lines) == (
            len(row.text),
            *["own"] * 3,
        )
    for source, share in {"a": 5 / 8, "b": 2 / 8, "c": 1 / 8}.items():
        source_rows = [row for row in doc_deduped if row.source == source]
        expected = expected_ids_for_quota(
            spark, source_rows, round(share * total_words)
        )
        assert Counter(row.doc_id for row in mixed if row.source == source) == expected
    first_piece_counts = Counter(row.doc_id for row in packed if row.piece == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)
    assert_extra_columns_preserved(mixed)


@pytest.mark.parametrize("docs", [[], EDGE_CASE_DOCS], ids=["empty", "odd"])
def test_pipeline_handles_empty_and_edge_case_inputs(spark, tmp_path, docs):
    packed_df = corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, docs))
    assert packed_df.isEmpty() == (not docs)
    assert {"doc_id", "sequence_id", "offset"} <= set(packed_df.columns)


def test_cli_writes_sequences_that_decode_to_mixed_texts(spark, tmp_path, capsys):
    docs = [Doc(n, prose(n), source="ab"[n % 2]) for n in range(120)]
    output_dir = str(tmp_path / "output")
    corpus_pipeline.main(
        ["--data", write_corpus_dir(spark, tmp_path, docs), "--output", output_dir]
    )
    report = json.loads(capsys.readouterr().out)
    mixed_df, sequences_df = (
        spark.read.parquet(f"{output_dir}/{entry['table']}") for entry in report[-2:]
    )

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    decoded = Counter()
    for row in sequences_df.collect():
        pieces = np.split(np.frombuffer(row.ids, ID_TYPE), row.offsets[1:])
        assert sum(map(len, pieces)) <= 2048 and all(piece[-1] == 0 for piece in pieces)
        decoded.update(
            zip(row.doc_ids, (tokenizer.decode(piece[:-1]) for piece in pieces))
        )
    assert decoded == Counter((row.doc_id, row.text) for row in mixed_df.collect())
    assert report[0]["rows_in"] == 120 and max(decoded.values()) > 1
