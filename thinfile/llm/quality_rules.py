"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a grid of cutoffs from loose to strict, fixed before any labels are seen. A *level*
selects the same grid index for every rule, so each level rejects everything the previous one does.
For each stratum, levels are tested in order on held-out documents labelled good, using an exact
binomial test, and the last level before the first failure is used. Fixed-sequence testing needs no
multiple-testing correction across levels, and a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.search import literal_array
from thinfile.llm.corpus import read_corpus, unpack_row
from thinfile.llm.text_signals import SIGNALS, text_signals
from thinfile.operators.lookup import Lookup
from thinfile.workspace import checkpoint_dataframe

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LEVELS = 32


@dataclass(frozen=True)
class Rule:
    """A bound on the ratio of two signals: an upper bound if `strict < loose`, else a lower bound."""

    name: str
    numerator: str
    denominator: str
    loose: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Return the cutoff for a level from 1 to `LEVELS`, or null at level 0 (rule disabled)."""
        return F.get(self._ladder(), level - 1)

    def is_broken(self, cutoff: Column) -> Column:
        """Return whether a row's ratio violates the cutoff, or null if either is undefined."""
        ratio = F.try_divide(self.numerator, self.denominator)
        return ratio > cutoff if self.strict < self.loose else ratio < cutoff

    def levels_passed(self) -> Column:
        """Return the strictest level at which a row passes the rule."""
        return LEVELS - F.size(F.filter(self._ladder(), self.is_broken))

    def _ladder(self) -> Column:
        return literal_array(
            np.geomspace(self.loose, self.strict, LEVELS).tolist(), "double"
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", loose=2.0, strict=0.1),
    Rule("capitals", "n_capitals", "word_chars", loose=0.9, strict=0.3),
    Rule("letterless_words", "n_letterless_words", "n_words", loose=0.8, strict=0.2),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", loose=0.95, strict=0.5),
    Rule("long_words", "word_chars", "n_words", loose=200.0, strict=12.0),
    Rule("short_words", "word_chars", "n_words", loose=1.1, strict=3.0),
)


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add the `SIGNALS` columns, computed over the full text, and `text_hash` for deduplication."""
    signals_df = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64("text").alias("text_hash"),
        text_signals(F.col("text")).alias("signals"),
    )
    return unpack_row(
        signals_df.select("row", "text_hash", "signals.*"), "text_hash", *SIGNALS
    )


def calibrate(
    good_df: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Choose each stratum's level from `good_df`, the signals of held-out documents labelled good.

    With the given confidence, simultaneously across all strata, the combined rules reject at most
    `max_false_rejection` of the good documents that pass the base checks. Strata with too few labels
    to establish this even with zero errors are `pooled`, and the guarantee applies to the pool.
    Null is treated as its own stratum. Duplicates are not independent samples, so they count once.

    Returns `stratum`, `pooled`, `level`, the `cutoffs` map, and the test statistics for that level:
    `good_documents`, `false_rejections` and `p_value`.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence must lie between 0 and 1")
    levels_passed = F.array_min(F.array(*(rule.levels_passed() for rule in rules)))
    bins = F.collect_list(F.struct("passed", "count"))
    histograms_df = checkpoint_dataframe(
        good_df.where(~_fails_base_checks())
        .select(
            F.col(stratum).alias("stratum"), "text_hash", levels_passed.alias("passed")
        )
        .distinct()
        .groupBy("stratum", "passed")
        .count()
        .groupBy("stratum")
        .agg(bins.alias("bins"), F.sum("count").alias("rows"))
    )
    significance = (1 - confidence) / max(histograms_df.count(), 1)
    is_pooled = F.col("rows") < math.log(significance) / math.log1p(
        -max_false_rejection
    )
    test_key = F.struct(
        is_pooled.alias("pooled"), F.when(~is_pooled, F.col("stratum")).alias("name")
    )
    strata_df = histograms_df.withColumn("test", test_key)

    def calibrate_group(histogram: pd.DataFrame) -> pd.DataFrame:
        counts = np.bincount(
            histogram["passed"], histogram["count"], LEVELS + 1
        ).astype(np.int64)
        result = find_strictest_safe_level(counts, max_false_rejection, significance)
        return pd.DataFrame([(histogram["test"].iloc[0], counts.sum(), *result)])

    stats_schema = (
        "good_documents bigint, level int, false_rejections bigint, p_value double"
    )
    results_df = (
        strata_df.select("test", F.inline("bins"))
        .groupBy("test", "passed")
        .agg(F.sum("count").alias("count"))
        .groupBy("test")
        .applyInPandas(
            calibrate_group,
            f"test {strata_df.schema['test'].dataType.simpleString()}, {stats_schema}",
        )
    )
    cutoff_entries = (
        item
        for rule in rules
        for item in (F.lit(rule.name), rule.cutoff(F.col("level")))
    )
    return (
        Lookup(results_df, ["test"])
        .join(strata_df)
        .select(
            "stratum",
            "test.pooled",
            "level",
            F.create_map(*cutoff_entries).alias("cutoffs"),
            "good_documents",
            "false_rejections",
            "p_value",
        )
    )


def apply_rules(
    signals_df: DataFrame,
    levels_df: DataFrame,
    *,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add `base_failed`, `kept`, `level` and `broken_rules` to rows with signal columns.

    The base checks reject texts with fewer than 20 words, including null or empty texts, or with
    over 30% of their words in repeated windows. A ratio equal to its cutoff passes. Strata missing
    from `levels_df` (the output of `calibrate`) default to level 0, where only the base checks
    apply. Each row is evaluated independently, regardless of its id or any duplicates.
    """
    stratum_levels_df = levels_df.select(
        F.struct(F.col("stratum").alias("name")).alias("stratum"), "level"
    )
    stratum_key = F.struct(F.col(stratum).alias("name")).alias("stratum")
    keyed_df = signals_df.select(F.struct("*").alias("row"), stratum_key, *SIGNALS)
    violations = (
        F.when(rule.is_broken(rule.cutoff(F.col("level"))), rule.name) for rule in rules
    )
    evaluated_df = (
        Lookup(stratum_levels_df, ["stratum"])
        .join(keyed_df)
        .withColumn("level", F.coalesce("level", F.lit(0)))
        .withColumn("base_failed", _fails_base_checks())
        .withColumn("broken_rules", F.array_compact(F.array(*violations)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
    )
    return unpack_row(evaluated_df, "base_failed", "kept", "level", "broken_rules")


def find_strictest_safe_level(
    counts: np.ndarray, max_false_rejection: float, significance: float
) -> tuple[int, int, float]:
    """Return the strictest level shown to meet `max_false_rejection`, its error count and p-value.

    `counts[k]` good documents pass exactly k levels. Level 0 rejects nothing and needs no test.
    """
    errors = np.cumsum(counts) - counts
    level, p_value = 0, 0.0
    for candidate_level in range(1, len(counts)):
        candidate_p_value = binomial_cdf(
            int(errors[candidate_level]), int(counts.sum()), max_false_rejection
        )
        if candidate_p_value > significance:
            break
        level = candidate_level
        p_value = candidate_p_value
    return level, int(errors[level]), p_value


def binomial_cdf(errors: int, trials: int, rate: float) -> float:
    """Return the exact probability of at most `errors` failures in `trials` at failure `rate`."""
    if not 0 <= errors < trials:
        return float(errors >= trials)
    if errors > trials * rate:
        return 1 - binomial_cdf(trials - errors - 1, trials, 1 - rate)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(errors + 1)
        - math.lgamma(trials - errors + 1)
    )
    term = math.exp(
        log_coefficient
        + errors * math.log(rate)
        + (trials - errors) * math.log1p(-rate)
    )
    total = 0.0
    # Terms decrease monotonically below the mean, so stop once they no longer change the sum.
    while total + term > total:
        total += term
        term *= errors / (trials - errors + 1) * (1 - rate) / rate
        errors -= 1
    return total


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document with rules calibrated per language on all documents labelled good."""
    docs = with_text_signals(read_corpus(spark, data_dir))
    signals_df = checkpoint_dataframe(
        docs.select("doc_id", "lang", "text_hash", *SIGNALS)
    )
    labels_df = read_corpus(spark, data_dir, "labels")
    good_ids_df = (
        labels_df.groupBy("doc_id")
        .agg(F.min("quality").alias("worst"))
        .where("worst = 1")
    )
    good_df = Lookup(good_ids_df.select("doc_id"), ["doc_id"]).join(
        signals_df, "left_semi"
    )
    return apply_rules(signals_df, calibrate(good_df)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "level",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def _fails_base_checks() -> Column:
    word_count = F.col("n_words")
    return (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
