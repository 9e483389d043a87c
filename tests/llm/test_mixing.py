from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    random_text,
    make_docs_df,
    count_rows_by,
    words,
)
from thinfile.llm.mixing import (
    SourceMix,
    schedule_blocks,
    allocate_word_budget,
    source_mix,
    tiered_weights,
    with_word_counts,
)

SOURCES = ["web", "Z", "🛵", "ｄ", None]
DOCS = [
    *(Doc(n, random_text(n, 10 + n % 90), source=SOURCES[n % 5]) for n in range(400)),
    Doc(400, " \n a  tiny\tsource ", source="a"),
    Doc(401, None, source="wordless"),
    *EDGE_CASE_DOCS,
]


@pytest.fixture(scope="module")
def mix(spark):
    return SourceMix(
        with_word_counts(make_docs_df(spark, DOCS)), tiered_weights, block_words=100
    )


def test_budget_above_epoch_cap_is_redistributed():
    source_sizes = {"a": 10, "b": 100, "c": 890, "unused": 0}
    targets = allocate_word_budget(
        source_sizes, {"a": 5, "b": 2, "c": 1}, budget=1, max_epochs=3
    )
    assert targets == {"a": 30, "b": 300, "c": 670, "unused": 0}
    assert allocate_word_budget({"a": 10}, {"a": 1}, budget=9, max_epochs=2) == {
        "a": 20
    }


def test_every_schedule_prefix_approximates_source_weights(spark, rough_cluster):
    block_counts = [700, 0, 1, 299, 100]
    slots = schedule_blocks(spark, block_counts).toPandas().sort_values("slot")
    for source_no, count in enumerate(block_counts):
        source_mask = slots.source_no == source_no
        assert list(slots.block[source_mask]) == list(range(count))
        expected_cumulative = np.arange(1, len(slots) + 1) * count / sum(block_counts)
        assert abs(source_mask.cumsum() - expected_cumulative).max() <= 4


def test_each_source_meets_its_word_target(mix):
    rows = mix.usage().collect()
    assert Counter(row[:4] for row in rows) == Counter(DOCS)
    source_sizes = dict.fromkeys(["", "Z", "a", "web", "wordless", "ｄ", "🛵", None], 0)
    sampled_words = Counter()
    for row in rows:
        source_sizes[row.source] += len(words(row.text))
        sampled_words[row.source] += row.taken
    targets = allocate_word_budget(
        source_sizes, dict(zip(source_sizes, [5, 2, 1, 5, 2, 1, 5, 2])), 1, 3
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            targets[row.source],
        )
        epochs = row.target // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert dict(sampled_words) == {
        source: round(target) for source, target in targets.items()
    }
    assert_extra_columns_preserved(rows)


def test_blocks_are_contiguous_and_full_except_last_per_source(mix):
    spans = mix.spans.toPandas().sort_values(["slot", "offset"])
    assert (spans.groupby("slot").words.cumsum() - spans.words == spans.offset).all()
    block_sizes = spans.groupby("slot").words.sum()
    assert block_sizes.max() == 100 and (block_sizes < 100).sum() <= 7


def test_mixed_documents_match_sampled_word_counts(mix):
    remaining_words = Counter()
    for row in mix.usage().collect():
        remaining_words[row.doc_id] += row.taken
    rows = mix.documents().collect()
    for row in rows:
        assert row.size == len(words(row.text)) > 0
        original_texts = (doc.text or "" for doc in DOCS if doc.doc_id == row.doc_id)
        assert any(text.startswith(row.text) for text in original_texts)
        remaining_words[row.doc_id] -= row.size
    assert set(remaining_words.values()) == {0}
    assert_extra_columns_preserved(rows)


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    spark, rough_cluster, mix
):
    docs = with_word_counts(make_docs_df(spark, DOCS[::-1]))
    baseline_spans = count_rows_by(mix.spans, "slot", "offset", "doc_id")
    for seed, should_match in [(42, True), (1, False)]:
        other_mix = SourceMix(docs, tiered_weights, block_words=100, seed=seed)
        assert (
            count_rows_by(other_mix.spans, "slot", "offset", "doc_id") == baseline_spans
        ) == should_match


def test_empty_input_returns_no_rows(spark):
    assert (
        SourceMix(with_word_counts(make_docs_df(spark, [])), tiered_weights)
        .usage()
        .isEmpty()
    )


def test_query_allocates_full_corpus_word_budget(spark, small_data):
    usage = source_mix(spark, small_data).toPandas()
    source_totals = usage.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(usage["size"].sum())
    assert (abs(source_totals.taken - source_totals.target) <= 0.5).all()
