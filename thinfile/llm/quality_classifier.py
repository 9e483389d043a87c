"""Classify document quality by perplexity under an n-gram model trained on trusted text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.llm.corpus import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    pack_and_join,
    document_key,
    read_corpus,
    unpack_row,
    text_or_empty,
)
from thinfile.llm.kneser_ney import compute_perplexities, train_kneser_ney
from thinfile.operators.lookup import Lookup
from thinfile.workspace import checkpoint_dataframe

# Perplexities are bucketed into log-scale bins about 0.25% wide.
_BINS_PER_DECADE = 1000

# Texts with a lower fraction of unseen n-grams are treated as near-duplicates of training text.
_MIN_NOVELTY = 0.2

# With fewer held-out documents, the quantile can fall below most of a language's good text.
_MIN_HELD_OUT_DOCS = 20


def classify_quality(
    docs: DataFrame,
    trusted_df: DataFrame,
    *,
    order: int = 3,
    training_documents: int = 5000,
    quantile: float = 0.95,
    margin: float = 2.0,
) -> DataFrame:
    """Return `DOC_KEY_COLUMNS`, `doc_id`, `lang`, `perplexity`, `cutoff` and `kept` per document.

    `trusted_df` lists the `doc_id` of known-good documents. A 50% hash sample of them, capped at
    `training_documents`, trains a Kneser-Ney model that then scores every text in full. A language's
    cutoff is `margin` times the `quantile` of its held-out trusted documents' perplexities, or times
    the median of all its documents if none are held out. Duplicates of training text cannot lower
    the quantile; see `compute_language_cutoffs`. Null is treated as its own language.

    A text is kept if it contains a word and does not exceed the cutoff, so ties are kept and null or
    empty texts are rejected. Rows are deduplicated by id, text and language. If there are no trusted
    documents, all texts containing words are kept. Perplexity does not detect repetition of a common
    word; the quality rules cover that case.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    trusted_lookup = _build_flag_lookup(trusted_df.select("doc_id"), "trusted")
    matched_ids_df = trusted_lookup.join(docs.select("doc_id"), "left_semi").distinct()
    id_hash = F.xxhash64("doc_id")
    sample_df = (
        matched_ids_df.filter(id_hash % 2 == 0)
        .orderBy(id_hash)
        .limit(training_documents)
    )
    texts_df = Lookup(sample_df, ["doc_id"]).join(
        docs.select("doc_id", text_or_empty()), "left_semi"
    )
    training_df = checkpoint_dataframe(texts_df.select("text").distinct())
    perplexities_df = compute_perplexities(
        docs, train_kneser_ney(training_df, order=order)
    )

    # Wrap the join key in a struct to make the join null-safe.
    language = F.struct("lang").alias("language")
    has_word = text_or_empty().rlike(WORD_PATTERN).alias("has_word")
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    metadata_df = docs.select(*document_key(), "doc_id", language, has_word, text_hash)
    scored_df = checkpoint_dataframe(
        metadata_df.distinct().join(perplexities_df, list(DOC_KEY_COLUMNS))
    )
    flagged_df = _build_flag_lookup(training_df.select(text_hash), "trained").join(
        trusted_lookup.join(scored_df)
    )
    is_held_out = F.col("trusted").isNotNull() & F.col("trained").isNull()
    cutoffs_df = compute_language_cutoffs(
        flagged_df.withColumn("is_held_out", is_held_out), quantile, margin
    )
    is_kept = F.col("has_word") & (F.col("perplexity") <= F.col("cutoff"))
    classified_df = (
        Lookup(cutoffs_df, ["language"]).join(scored_df).withColumn("kept", is_kept)
    )
    return classified_df.select(
        *DOC_KEY_COLUMNS, "doc_id", "language.lang", "perplexity", "cutoff", "kept"
    )


def drop_rejected(docs: DataFrame, classified_df: DataFrame) -> DataFrame:
    """Drop documents rejected in `classified_df`, preserving all other rows, including duplicates."""
    rejected_df = (
        classified_df.filter(~F.col("kept")).select(*DOC_KEY_COLUMNS).distinct()
    )
    return unpack_row(
        pack_and_join(docs, Lookup(rejected_df, DOC_KEY_COLUMNS), "left_anti")
    )


def compute_language_cutoffs(
    scored_df: DataFrame, quantile: float, margin: float
) -> DataFrame:
    """Compute a `cutoff` per `language` from `perplexity`, `novelty` and the `is_held_out` flag.

    Near-duplicates of training text have very low perplexity, so a large cluster of them would set
    a cutoff that rejects all other text. The held-out quantile is therefore computed with and
    without them, and the higher value is used. With fewer than 20 held-out documents, the median of
    all the language's documents is a lower bound.

    With no held-out documents, that median is the baseline: a few low-quality documents can skew a
    high quantile, but only a majority can determine the median. If near-duplicates lower it, the
    median excluding them is used instead. The remaining documents may all be low quality, so that
    value is capped at the highest baseline of any labelled language.

    Each task pre-aggregates its rows into narrow bins, so only bin counts are shuffled.
    """

    def percentile_bin(fraction: float, condition: str = "true") -> Column:
        percentile_sql = f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY bin)"
        return F.expr(f"{percentile_sql} FILTER (WHERE {condition})")

    held_out_count = F.count_if("is_held_out")
    is_novel = f"novelty >= {_MIN_NOVELTY}"
    candidate_bin = F.greatest(
        percentile_bin(quantile, "is_held_out"),
        percentile_bin(quantile, f"is_held_out AND {is_novel}"),
        F.when(held_out_count < _MIN_HELD_OUT_DOCS, percentile_bin(0.5)),
    )
    is_labelled = F.col("held_out") > 0
    max_labelled_bin = F.max(F.when(is_labelled, F.col("chosen"))).over(
        Window.partitionBy()
    )
    baseline_bin = F.greatest(
        "chosen", F.when(~is_labelled, F.least("novel_median", max_labelled_bin))
    )
    return (
        scored_df.withColumn("bin", F.ceil(F.log10("perplexity") * _BINS_PER_DECADE))
        .groupBy("language")
        .agg(
            held_out_count.alias("held_out"),
            candidate_bin.alias("chosen"),
            percentile_bin(0.5, is_novel).alias("novel_median"),
        )
        .select(
            "language",
            (margin * F.pow(10.0, baseline_bin / _BINS_PER_DECADE)).alias("cutoff"),
        )
    )


def select_trusted_ids(labels_df: DataFrame) -> DataFrame:
    """Return the ids of documents with at least one good label and no poor or toxic labels."""
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return doc_labels_df.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity, language cutoff and `kept` flag."""
    trusted_df = select_trusted_ids(read_corpus(spark, data_dir, "labels"))
    return classify_quality(read_corpus(spark, data_dir), trusted_df).drop(
        *DOC_KEY_COLUMNS
    )


def _build_flag_lookup(keys_df: DataFrame, flag_column: str) -> Lookup:
    return Lookup(
        keys_df.distinct().withColumn(flag_column, F.lit(True)), keys_df.columns
    )
