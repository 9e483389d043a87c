import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import settings
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    random_text,
    make_docs_df,
    lower,
    prose,
    words,
)
from thinfile.llm.corpus import DOC_KEY_COLUMNS, document_key
from thinfile.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    compute_perplexities,
    build_request_blocks,
    train_kneser_ney,
)
from thinfile.llm.quality_classifier import (
    classify_quality,
    drop_rejected,
    compute_language_cutoffs,
    quality_verdicts,
    select_trusted_ids,
)
from thinfile.sources.tables import create_local_dataframe


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard Kneser-Ney recursion."""

    def __init__(self, texts, order):
        word_counts = Counter(word for text in texts for word in words(lower(text)))
        self.order = order
        self.listed = {word for word, count in word_counts.items() if count > 1}
        self.unlisted = len(word_counts) - len(self.listed) + 1
        self.followers = defaultdict(Counter)
        self.discounts = {}
        ngram_counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            count_freqs = Counter(ngram_counts.values())
            self.discounts[n] = [0, *FALLBACK_DISCOUNTS]
            if all(count_freqs[count] for count in (1, 2, 3, 4)):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimates = [
                    c - (c + 1) * y * count_freqs[c + 1] / count_freqs[c]
                    for c in (1, 2, 3)
                ]
                if min(estimates) > 0:
                    self.discounts[n] = [0, *estimates]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def grams(self, text):
        tokens = [
            word if word in self.listed else "<rare>" for word in words(lower(text))
        ]
        padded = [None] * (self.order - 1) + tokens + [None]
        return [
            tuple(padded[start : start + self.order])
            for start in range(len(tokens) + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.listed) + 2)
        next_counts = self.followers[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not next_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = next_counts[ngram[-1]]
        backoff_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / next_counts.total()

    def perplexity(self, text):
        ngram_counts = Counter(self.grams(text))
        log_probs = (
            n
            * math.log(
                self.probability(ngram)
                / (self.unlisted if ngram[-1] == "<rare>" else 1)
            )
            for ngram, n in ngram_counts.items()
        )
        return math.exp(-sum(log_probs) / ngram_counts.total())

    def novelty(self, text):
        ngrams = self.grams(text)
        seen_ngrams = [
            ngram for ngram in ngrams if ngram[-1] in self.followers[ngram[:-1]]
        ]
        return 1 - sum(ngram[-1] != "<rare>" for ngram in seen_ngrams) / len(ngrams)


@pytest.mark.parametrize("order, grams_per_shard", [(2, 10_000), (3, 1200), (4, 300)])
def test_sharded_perplexities_match_reference_model(spark, order, grams_per_shard):
    ranks = np.random.default_rng(0).zipf(1.3, (60, 100))
    train_docs = [
        Doc(n, " ".join(f"word{rank}" for rank in row)) for n, row in enumerate(ranks)
    ]
    model = train_kneser_ney(
        make_docs_df(spark, train_docs), order=order, grams_per_shard=grams_per_shard
    )
    assert len(set(model.shard_of_anchor)) > 4

    docs_df = make_docs_df(
        spark,
        [*train_docs[:3], Doc(100, prose(100, kinds=200).upper()), *EDGE_CASE_DOCS],
    )
    rows = (
        docs_df.select("text", *document_key())
        .join(compute_perplexities(docs_df, model), list(DOC_KEY_COLUMNS))
        .collect()
    )
    reference = ReferenceKneserNey([doc.text for doc in train_docs], order)
    assert reference.discounts[2][1:] != list(FALLBACK_DISCOUNTS)
    assert len(rows) == docs_df.count()
    for row in rows:
        assert row.perplexity == pytest.approx(reference.perplexity(row.text), rel=1e-9)
        assert row.novelty == pytest.approx(reference.novelty(row.text))


@pytest.mark.parametrize("order", [3, 4])
def test_models_all_repeated_words_regardless_of_vocabulary_size_or_word_length(
    spark, order
):
    rng = np.random.default_rng(0)
    ranks = np.concatenate(
        [*(rng.permutation(70_000) for _ in "ab"), rng.zipf(1.3, 10_000)]
    )
    texts = [" ".join(f"word{rank}" for rank in row) for row in ranks.reshape(-1, 50)]
    texts.append(f"{'x' * 100} word1 {'x' * 100}")
    train_docs = [Doc(n, text) for n, text in enumerate(texts)]
    model = train_kneser_ney(make_docs_df(spark, train_docs), order=order)
    reference = ReferenceKneserNey(texts, order)
    assert len(model.vocabulary.words) == len(reference.listed) > 70_000

    docs_df = make_docs_df(
        spark,
        [*train_docs[:2], *train_docs[-2:], Doc(-1, random_text(0, kinds=90_000))],
    )
    rows = (
        docs_df.select("text", *document_key())
        .join(compute_perplexities(docs_df, model), list(DOC_KEY_COLUMNS))
        .collect()
    )
    assert len(rows) == 5
    for row in rows:
        assert row.perplexity == pytest.approx(reference.perplexity(row.text), rel=1e-9)
        assert row.novelty == pytest.approx(reference.novelty(row.text))


def test_task_uses_single_lane_across_arrow_batches(spark):
    docs_df = make_docs_df(spark, [Doc(n, prose(n)) for n in range(30)])
    model = train_kneser_ney(docs_df)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        lanes_df = build_request_blocks(docs_df, model, lanes=2).select(
            F.spark_partition_id(), "lane"
        )
        assert sorted(lanes_df.distinct().collect()) == [(0, 0), (1, 1), (2, 0)]


def test_rejects_low_quality_text_and_keeps_prose_in_each_language(
    spark, rough_cluster
):
    small_vocab_docs = [Doc(n, prose(n)) for n in range(150)]
    large_vocab_docs = [
        Doc(n, prose(n, stem="mot", kinds=900), None) for n in range(150, 300)
    ]
    low_quality_docs = [Doc(1000 + n, random_text(n, kinds=40)) for n in range(10)]
    docs = small_vocab_docs + large_vocab_docs + low_quality_docs + EDGE_CASE_DOCS
    trusted_ids_df = spark.range(300).where("id % 3 > 0").toDF("doc_id")
    verdicts_df = classify_quality(
        make_docs_df(spark, docs),
        trusted_ids_df.union(trusted_ids_df),
        training_documents=80,
    )
    rows = verdicts_df.collect()

    assert Counter(row.doc_id for row in rows) == Counter(
        doc.doc_id for doc in set(docs)
    )
    kept_ids = {row.doc_id for row in rows if row.kept}
    assert len(kept_ids & set(range(300))) >= 297
    assert not kept_ids & {*range(1000, 1010), 9001, 9002, 9003}
    cutoffs = {row.lang: row.cutoff for row in rows}
    assert cutoffs["en"] < cutoffs[None] and 9007 in kept_ids

    filtered_rows = drop_rejected(make_docs_df(spark, docs * 2), verdicts_df).collect()
    assert Counter(row.doc_id for row in filtered_rows) == dict.fromkeys(kept_ids, 2)
    assert_extra_columns_preserved(filtered_rows)


def test_cutoff_uses_holdout_quantile_with_fallback_to_all_documents(spark):
    scores = [("a", float(n), n <= 20) for n in range(1, 101)] + [("b", 7.0, False)] * 3
    scores_df = create_local_dataframe(
        spark, scores, "language string, perplexity double, is_held_out boolean"
    )
    scores_df = scores_df.withColumn("novelty", F.lit(1.0))
    cutoffs = dict(
        compute_language_cutoffs(scores_df, quantile=0.9, margin=2.0).collect()
    )
    assert cutoffs == pytest.approx({"a": 36, "b": 14}, rel=0.003)


def test_low_quality_text_does_not_skew_unlabelled_language_cutoff(spark):
    docs = [Doc(n, prose(n), "en" if n < 100 else None) for n in range(170)]
    # Synthetic low-quality text makes up 30% of the unlabelled language.
    docs += [Doc(n, random_text(n, kinds=40), None) for n in range(170, 200)]
    verdicts_df = classify_quality(
        make_docs_df(spark, docs), spark.range(100).toDF("doc_id")
    )
    assert sorted(row.doc_id for row in verdicts_df.collect() if not row.kept) == [
        *range(170, 200)
    ]


def test_training_text_duplicates_do_not_skew_unlabelled_language_cutoff(spark):
    scores = [(2.0, 0.0)] * 80 + [(100.0, 1.0)] * 14 + [(5000.0, 1.0)] * 6
    scores_df = create_local_dataframe(
        spark, scores, "perplexity double, novelty double"
    )
    scores_df = scores_df.withColumns(
        {"language": F.lit("a"), "is_held_out": F.lit(False)}
    )
    cutoffs_df = compute_language_cutoffs(scores_df, quantile=0.95, margin=2.0)
    assert cutoffs_df.first().cutoff == pytest.approx(200, rel=0.003)


def test_small_low_perplexity_holdout_does_not_skew_cutoff(spark):
    columns = (
        "'a' AS language",
        "id * 1D AS perplexity",
        "1D AS novelty",
        "id <= 3 AS is_held_out",
    )
    cutoffs_df = compute_language_cutoffs(
        spark.range(1, 101).selectExpr(*columns), quantile=0.9, margin=2.0
    )
    assert cutoffs_df.first().cutoff == pytest.approx(100, rel=0.003)


def test_large_duplicate_clusters_do_not_cause_false_rejections(spark):
    def make_text(seed):
        return prose(seed, 100, kinds=900)

    docs = [Doc(n, make_text(n), ("exact", "near")[n % 2]) for n in range(40)]
    docs += [Doc(n, make_text(100), "exact") for n in range(100, 700)]
    docs += [Doc(n, f"{make_text(700)} copy{n}", "near") for n in range(700, 1300)]
    docs += [
        Doc(2000, random_text(2000), "exact"),
        Doc(2001, random_text(2001), "near"),
    ]
    verdicts_df = classify_quality(
        make_docs_df(spark, docs), spark.range(1300).toDF("doc_id")
    )
    assert sorted(row.doc_id for row in verdicts_df.collect() if not row.kept) == [
        2000,
        2001,
    ]


def test_conflicting_labels_are_not_trusted(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, None),
    ]
    labels_df = create_local_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )
    assert sorted(select_trusted_ids(labels_df).collect()) == [(1,), (5,)]


def test_keeps_all_documents_with_words_when_trusted_set_is_empty(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS)
    rows = drop_rejected(
        docs_df, classify_quality(docs_df, make_docs_df(spark, []))
    ).collect()
    assert Counter(row[:4] for row in rows) == Counter(
        doc for doc in EDGE_CASE_DOCS if words(doc.text)
    )


def test_empty_input_returns_empty_output(spark):
    assert classify_quality(
        make_docs_df(spark, []), spark.range(5).toDF("doc_id")
    ).isEmpty()


def test_query_separates_documents_by_quality_label(spark, medium_data):
    verdicts_pdf = quality_verdicts(spark, medium_data).toPandas()
    verdicts_pdf = verdicts_pdf.merge(pd.read_parquet(f"{medium_data}/labels.parquet"))
    untrusted_pdf = verdicts_pdf[
        (verdicts_pdf.quality == 0) | (verdicts_pdf.toxic == 1)
    ]
    keep_rates = untrusted_pdf.groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.97 and keep_rates[0] <= 0.25
