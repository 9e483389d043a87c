import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    assert_extra_columns_preserved,
    random_text,
    make_docs_df,
    words,
)
from thinfile.llm.quality_rules import (
    LEVELS,
    apply_rules,
    binomial_cdf,
    calibrate,
    rule_verdicts,
    find_strictest_safe_level,
    with_text_signals,
)

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_signals(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(seed: int, n_symbols: int) -> str:
    return random_text(seed, 100) + "#" * n_symbols


def test_signals_and_base_checks_match_brute_force(spark, rough_cluster):
    phrase = random_text(1, 15)
    docs = [
        *EDGE_CASE_DOCS,
        Doc(1, f"{phrase} {random_text(2, 70)} {phrase}"),
        Doc(2, f"{phrase} {random_text(2, 69)} {phrase}"),
        Doc(3, random_text(3, 19)),
        Doc(4, random_text(3, 20)),
        Doc(5, "a " * 8),
        Doc(6, "a " * 9),
        Doc(7, f"<b>\n\n<b>\n \n \n<b> \n<B>\n<b>\r\n{phrase} {phrase.upper()}"),
    ]
    signals_df = with_text_signals(make_docs_df(spark, docs))
    rows = apply_rules(signals_df, calibrate(signals_df.limit(0))).collect()
    assert Counter(row[:4] for row in rows) == Counter(docs)
    for row in rows:
        assert tuple(row[name] for name in BASE_SIGNALS) == reference_signals(row.text)
        assert (row.level, row.kept) == (0, not row.base_failed)
    failed_by_id = {row.doc_id: row.base_failed for row in rows}
    assert [failed_by_id[doc_id] for doc_id in (1, 2, 3, 4, 9001)] == [
        False,
        True,
        True,
        False,
        True,
    ]
    assert_extra_columns_preserved(rows)


def test_calibration_selects_strictest_supported_cutoffs_per_stratum(spark):
    def make_docs(lang, count, n_symbols):
        return [
            Doc(n, make_text_with_symbols(n, n_symbols) + "x" * n, lang)
            for n in range(count)
        ]

    good_docs = (
        make_docs("prose", 200, 0) + make_docs("code", 200, 50) + make_docs(None, 70, 0)
    )
    good_docs += make_docs("rare", 70, 0)
    levels_df = calibrate(with_text_signals(make_docs_df(spark, good_docs)))
    by_stratum = {row.stratum: row for row in levels_df.collect()}
    assert by_stratum["prose"].level == LEVELS and not by_stratum["prose"].pooled
    assert 0.5 <= by_stratum["code"].cutoffs["symbols"] < 0.56
    assert by_stratum[None].pooled and by_stratum["rare"].level == LEVELS
    assert all(row.p_value <= 0.05 / 4 for row in by_stratum.values())

    test_docs = [
        Doc(0, make_text_with_symbols(0, 45), lang)
        for lang in ("prose", "code", None, "unlabelled")
    ]
    verdicts = apply_rules(
        with_text_signals(make_docs_df(spark, test_docs)), levels_df
    ).collect()
    violations = {row.lang: row.broken_rules for row in verdicts}
    assert violations == {
        "prose": ["symbols"],
        "code": [],
        None: ["symbols"],
        "unlabelled": [],
    }
    assert all(row.kept == (not row.broken_rules) for row in verdicts)


def test_duplicate_documents_do_not_raise_calibration_level(spark):
    signals_df = with_text_signals(
        make_docs_df(spark, [Doc(n, random_text(1)) for n in range(300)])
    )
    assert calibrate(signals_df).first()["level"] == 0


def test_risk_bound_holds_across_simulated_holdouts():
    probabilities = np.append(np.full(LEVELS, 0.004), 1 - 0.004 * LEVELS)
    holdouts = np.random.default_rng(0).multinomial(500, probabilities, size=1000)
    risks = np.array(
        [
            0.004 * find_strictest_safe_level(counts, 0.05, 0.05)[0]
            for counts in holdouts
        ]
    )
    assert (risks > 0.05).mean() <= 0.05
    assert risks.mean() > 0.03


@pytest.mark.parametrize("errors", [0, 1, 7, 20, 21, 60, 399, 400])
def test_binomial_cdf_matches_exact_value(errors):
    rate = Fraction(1, 20)
    terms = (
        math.comb(400, k) * rate**k * (1 - rate) ** (400 - k) for k in range(errors + 1)
    )
    assert binomial_cdf(errors, 400, 0.05) == pytest.approx(float(sum(terms)), rel=1e-9)


def test_empty_input_returns_empty_output(spark):
    signals_df = with_text_signals(make_docs_df(spark, []))
    assert apply_rules(signals_df, calibrate(signals_df)).isEmpty()


def test_query_rejects_low_quality_text_that_passes_base_checks(spark, medium_data):
    verdicts_pdf = rule_verdicts(spark, medium_data).where("NOT base_failed").toPandas()
    labelled_pdf = verdicts_pdf.merge(pd.read_parquet(f"{medium_data}/labels.parquet"))
    keep_rates = labelled_pdf.groupby("quality").kept.mean()
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
