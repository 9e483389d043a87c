from collections import Counter

from pyspark.sql import functions as F

from tests.llm.corpora import Doc, random_text, with_read_counter, make_docs_df
from thinfile.llm.corpus import DOC_KEY_COLUMNS, pack_and_join, document_key
from thinfile.operators.lookup import Lookup

DOCS = [Doc(n, random_text(n, 1 + n % 7)) for n in range(200)]


def make_length_lookup(docs):
    return Lookup(
        docs.select(*document_key(), F.length("text").alias("length")).distinct(),
        DOC_KEY_COLUMNS,
    )


def test_large_lookup_join_reads_texts_once(spark, rough_cluster):
    docs, read_counter = with_read_counter(make_docs_df(spark, DOCS))
    rows = (
        pack_and_join(docs, make_length_lookup(make_docs_df(spark, DOCS)))
        .select("row.doc_id", "length")
        .collect()
    )
    assert sorted(rows) == [(doc.doc_id, len(doc.text)) for doc in DOCS]
    assert read_counter.value == len(DOCS)


def test_skewed_key_is_spread_across_partitions(spark, rough_cluster):
    skewed_docs = DOCS + [DOCS[0]] * 100
    docs = make_docs_df(spark, skewed_docs)
    partition_id = F.spark_partition_id().alias("task")
    rows = (
        pack_and_join(docs, make_length_lookup(docs))
        .select("row.doc_id", "length", partition_id)
        .collect()
    )
    assert Counter(row[:2] for row in rows) == Counter(
        (doc[0], len(doc.text)) for doc in skewed_docs
    )
    assert len({row.task for row in rows if row.doc_id == 0}) > 1
