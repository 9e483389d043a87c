from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, compute_expected_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    random_text,
    with_read_counter,
    make_docs_df,
    lower,
    count_rows_by,
)
from thinfile.llm.exact_dedup import (
    aggregate_duplicates,
    exact_duplicates,
    mark_exact_duplicates,
)


def test_duplicate_groups_match_brute_force_on_skewed_data(spark, rough_cluster):
    docs = [
        Doc(n, "The SAME text" if n % 3 == 0 else random_text(n % 50))
        for n in range(300)
    ]
    docs += EDGE_CASE_DOCS
    ids_by_text = defaultdict(list)
    for doc in docs:
        ids_by_text[lower(doc.text)].append(doc.doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )

    marked_df = mark_exact_duplicates(
        make_docs_df(spark, docs).withColumn("KEPT", F.lit("stale")), salts=2
    )
    assert (
        count_rows_by(
            marked_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )
        == expected
    )
    assert_extra_columns_preserved(marked_df.collect())
    assert_no_python_udfs(marked_df)


def test_reads_texts_three_times_with_broadcast_disabled(spark, rough_cluster):
    docs, read_counter = with_read_counter(
        make_docs_df(spark, [Doc(n, random_text(n % 3 and n)) for n in range(90)])
    )
    assert sum(row.kept for row in mark_exact_duplicates(docs).collect()) == 61
    assert read_counter.value == 3 * 90


def test_hash_collisions_do_not_merge_different_texts(spark):
    colliding_df = spark.range(0, 12, 1, 4).selectExpr(
        "id AS doc_id", "0 AS digest", "id % 3 AS content"
    )
    groups = count_rows_by(
        aggregate_duplicates(colliding_df, salts=2), "content", "keep_id", "group_size"
    )
    assert groups == Counter([(0, 9, 4), (1, 10, 4), (2, 11, 4)])


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(make_docs_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_data):
    expected = compute_expected_table("exact_duplicates", small_data)
    assert_same_rows(exact_duplicates(spark, small_data), expected)
