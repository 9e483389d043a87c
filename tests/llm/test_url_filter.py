"""Tests for URL filtering. All URLs in this module are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    Doc,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    make_docs_df,
)
from thinfile.llm.boosting import BoostingSettings, fit_trees
from thinfile.llm.url_filter import (
    entropy,
    classify_urls,
    label_by_host_words,
    train_url_model,
    url_verdicts,
)
from thinfile.sources.tables import create_local_dataframe

URL_PARSING_CASES = [
    (
        "https://WWW.Example.NET/en/a?b/c#d",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    (
        "http://a.example.com/de/x\ny",
        "a.example.com",
        "/de/x\ny",
        "example.com/de/",
        "block",
    ),
    ("x://org/fr/?u=http://b.net/", "org", "/fr/", "org/fr/", "allow"),
    ("http://example.net", "example.net", "", None, None),
    ("http://example.net?x=/y", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("http://magnet/", "magnet", "/", None, None),
    ("http://É.com#/", "É.com", "", None, None),
    ("http://a.org/" + "x1" * 50_000, "a.org", "/" + "x1" * 50_000, None, None),
    ("example.net/en/", "", "", None, None),
    ("://", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs, labelled blocked if the host is machine-generated or .xyz with 3+ params."""
    rng, urls = random.Random(seed), []
    for _ in range(count):
        is_generated = rng.random() < 0.2
        n_params = rng.randrange(6)
        domain = "".join(
            rng.choices("0123456789ab" if is_generated else "aeinrst", k=10)
        )
        tld = rng.choice(["com", "org", "xyz"])
        url = f"http://{domain}.{tld}/{'p/' * rng.randrange(4)}?{'k=v&' * n_params}"
        urls.append((url, is_generated or (tld == "xyz" and n_params >= 3)))
    return urls


@pytest.fixture(scope="module")
def model(spark):
    rows = [*make_labelled_urls(0, 1500), (None, True), ("http://a.com/", None)]
    labelled_df = create_local_dataframe(spark, rows, "url string, blocked boolean")
    return train_url_model(labelled_df, BoostingSettings(trees=5))


def test_model_classifies_unseen_urls(spark, model):
    unseen_df = create_local_dataframe(
        spark, make_labelled_urls(1, 500), "url string, blocked boolean"
    )
    verdicts_df = classify_urls(unseen_df, model, rules={})
    assert verdicts_df.where("blocked = (verdict = 'block')").count() >= 490
    assert_no_python_udfs(verdicts_df)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    pages_df = make_docs_df(
        spark, [Doc(n, case[0]) for n, case in enumerate(URL_PARSING_CASES)]
    )
    rows = (
        classify_urls(pages_df.withColumnRenamed("text", "url"), model)
        .orderBy("doc_id")
        .collect()
    )
    for row, (*expected_fields, rule_verdict) in zip(
        rows, URL_PARSING_CASES, strict=True
    ):
        assert [row.url, row.host, row.path, row.rule] == expected_fields
        assert row.verdict == (
            rule_verdict or ("block" if row.block_probability > 0.5 else "allow")
        )
    assert_extra_columns_preserved(rows)


def test_entropy_matches_shannon_formula(spark):
    texts = ["", "aaaa", "ab", "http://a.b/🛵🛵é"]
    entropy_df = create_local_dataframe(spark, zip(texts), "text string").select(
        "text", entropy(F.col("text"))
    )
    for text, bits in entropy_df.collect():
        probabilities = [count / len(text) for count in Counter(text).values()]
        assert bits == pytest.approx(-sum(p * math.log2(p) for p in probabilities))


def test_single_stump_matches_hand_computed_newton_step(spark):
    train_df = spark.range(40).selectExpr(
        "id % 2 AS noise", "id DIV 10 AS x", "id >= 20 AS label"
    )
    fitted_model = fit_trees(
        train_df,
        ["noise", "x"],
        "label",
        BoostingSettings(trees=1, depth=1, learning_rate=1),
    )
    assert fitted_model.base == 0 and fitted_model.trees[0].splits == {1: ("x", 1)}
    assert fitted_model.trees[0].values == pytest.approx({2: -10 / 6, 3: 10 / 6})


def test_weak_labels_require_whole_word_match_in_host(spark):
    urls = ["http://my-casino.com/", "http://alphabet.com/casino", "no host", None]
    labels_df = label_by_host_words(
        create_local_dataframe(spark, zip(urls), "url string")
    )
    assert dict(labels_df.collect()) == {urls[0]: True, urls[1]: False}


def test_only_rules_block_urls_when_training_set_is_empty(spark):
    empty_df = create_local_dataframe(spark, [], "url string, blocked boolean")
    untrained_model = train_url_model(empty_df)
    pages_df = create_local_dataframe(
        spark, [("http://a.com/",), ("http://a.net/",)], "url string"
    )
    assert [
        row.verdict for row in classify_urls(pages_df, untrained_model).collect()
    ] == ["allow", "block"]
    assert classify_urls(empty_df, untrained_model).isEmpty()


def test_query_classifies_every_page(spark, small_data):
    verdicts_pdf = url_verdicts(spark, small_data).toPandas()
    assert (
        len(verdicts_pdf) == spark.read.parquet(f"{small_data}/pages.parquet").count()
    )
    assert set(verdicts_pdf.verdict) == {"allow", "block"}


def test_model_generalizes_to_held_out_hosts(spark, medium_data):
    labelled_df = label_by_host_words(
        spark.read.parquet(f"{medium_data}/pages.parquet")
    )
    is_held_out = F.col("url").rlike("pills|bets|//ther")
    fitted_model = train_url_model(labelled_df.where(~is_held_out))
    verdicts_df = classify_urls(labelled_df.where(is_held_out), fitted_model, rules={})
    assert set(verdicts_df.select("blocked", "verdict").collect()) == {
        (True, "block"),
        (False, "allow"),
    }
