import zlib
from collections import Counter

import pandas as pd
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    random_text,
    make_docs_df,
    count_rows_by,
)
from thinfile.llm.sharding import (
    assign_shards,
    document_shards,
    with_shard_keys,
    write_shards,
)


def assert_contiguous_slots(sharded_pdf: pd.DataFrame) -> None:
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_splits_oversized_groups_and_colocates_small_groups(spark, rough_cluster):
    docs = [Doc(n, random_text(n // 2, 5 + n // 2 % 40)) for n in range(2000)]
    docs += [Doc(5000 + n, "a copy " * 30) for n in range(2000)] + [
        Doc(7, "a repeat " * 25)
    ] * 2000
    sharded_df = assign_shards(
        with_shard_keys(make_docs_df(spark, docs)), 10, ranges_per_shard=32
    )
    sharded_pdf = sharded_df.select(
        "doc_id", "text", "size", "group_key", "shard", "slot"
    ).toPandas()

    assert Counter(zip(sharded_pdf.doc_id, sharded_pdf.text)) == Counter(
        doc[:2] for doc in docs
    )
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(10))
    assert (abs(shard_sizes / shard_sizes.mean() - 1) <= 2 / 32).all()
    assert (
        sharded_pdf[sharded_pdf.text.str.startswith("word")]
        .groupby("text")
        .shard.nunique()
        == 1
    ).all()
    assert sharded_pdf.sort_values(["shard", "slot"]).group_key.is_monotonic_increasing
    assert_contiguous_slots(sharded_pdf)
    assert_no_python_udfs(sharded_df)


def test_edge_case_rows_round_trip_through_shard_files(spark, tmp_path):
    write_shards(make_docs_df(spark, EDGE_CASE_DOCS), str(tmp_path / "shards"), 4)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert count_rows_by(stored_df, *Doc._fields) == Counter(EDGE_CASE_DOCS)
    assert all(
        row.size == len((row.text or "").encode()) + 16 for row in stored_df.collect()
    )
    assert_extra_columns_preserved(stored_df.collect())
    assert_contiguous_slots(stored_df.select("shard", "slot").toPandas())


def test_empty_input_returns_empty_output(spark):
    assert assign_shards(with_shard_keys(make_docs_df(spark, [])), 3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(with_shard_keys(make_docs_df(spark, [])), 0)


def test_query_balances_shard_bytes_to_within_one_document(spark, medium_data):
    sharded_pdf = document_shards(spark, medium_data).toPandas()
    sharded_pdf = sharded_pdf.merge(
        pd.read_parquet(f"{medium_data}/documents.parquet"), validate="1:1"
    )
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        abs(shard_sizes - shard_sizes.sum() / 40) <= sharded_pdf["size"].max()
    ).all()
    assert list(sharded_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in sharded_pdf.text
    ]
    assert_contiguous_slots(sharded_pdf)
