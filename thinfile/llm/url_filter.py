"""URL filtering with allow/block rules, falling back to boosted trees on lexical features.

Parsing, feature extraction, training statistics and classification all use DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from thinfile.llm.corpus import ascii_lower, read_corpus, unpack_row
from thinfile.operators.lookup import Lookup
from thinfile.workspace import checkpoint_dataframe

ALLOW, BLOCK = "allow", "block"

# Each rule is a host followed by a path prefix.
RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

# Hostname keywords that indicate gambling, adult, drug-selling, advertising and spam sites.
BLOCKED_HOST_WORDS = (
    *("casino", "poker", "bet", "bets", "betting", "lottery"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("ads", "adserver", "tracker"),
    *("spam", "warez"),
)

# Features are binned on a log(1 + x) scale, which bounds the number of bins for any input.
_BINS_PER_LOG_UNIT = 32

# Pseudo-count used to smooth each suffix's block rate towards the global rate.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees and the host suffix statistics from their training data."""

    trees: BoostedTrees
    suffixes: Lookup
    block_rate: float


def train_url_model(
    labelled: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> UrlModel:
    """Train a model on `url` and the boolean `blocked` label, dropping rows with either null."""
    non_null = labelled.select("url", "blocked").dropna()
    binned = checkpoint_dataframe(
        _parse_urls(non_null).select(
            "blocked", "suffix", *_bin_features(lexical_features())
        )
    )
    count_exprs = F.count("*").alias("suffix_urls"), F.count_if("blocked").alias(
        "suffix_blocked"
    )
    suffix_stats = Lookup(binned.groupBy("suffix").agg(*count_exprs), ["suffix"])
    block_rate = (
        suffix_stats.table.agg(F.sum("suffix_blocked") / F.sum("suffix_urls")).first()[
            0
        ]
        or 0.0
    )
    training_data = suffix_stats.join(binned).select(
        "*", *_bin_features(_suffix_features(block_rate))
    )
    feature_names = [*lexical_features(), *_suffix_features(block_rate)]
    return UrlModel(
        fit_trees(training_data, feature_names, "blocked", settings),
        suffix_stats,
        block_rate,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Mapping[str, str] = RULES,
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `block_probability` based on the `url` column.

    The host extends from the first `://` to the next `/`, `?` or `#`, and is ASCII-lowercased. The
    path extends from there to `?` or `#`. Both are empty if the URL is null or has no `://`.

    A rule matches its host and all subdomains when the path starts with the rule's path prefix, and
    the longest matching rule takes precedence. If no rule matches, a URL is blocked when its
    probability exceeds `threshold`. Each row is classified independently.
    """
    urls = _parse_urls(pages.select(F.struct("*").alias("row"), "url"))
    features = _bin_features(lexical_features() | _suffix_features(model.block_rate))
    sorted_rules = sorted(rules, key=lambda rule: (-len(rule), rule))
    matched_rule = F.coalesce(
        *(F.when(_matches_rule(rule), rule) for rule in sorted_rules), F.lit(None)
    )
    block_rules = [rule for rule in rules if rules[rule] == BLOCK]
    is_blocked = F.when(
        F.col("rule").isNull(), F.col("block_probability") > threshold
    ).otherwise(F.col("rule").isin(block_rules))
    classified = (
        model.suffixes.join(urls)
        .select(
            "row", "host", "path", matched_rule.cast("string").alias("rule"), *features
        )
        .withColumn("block_probability", model.trees.probability())
        .withColumn("verdict", F.when(is_blocked, BLOCK).otherwise(ALLOW))
    )
    return unpack_row(
        classified, "host", "path", "rule", "verdict", "block_probability"
    )


def label_by_host_words(
    pages: DataFrame, keywords: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: `blocked` if a word in the host is a keyword.

    The keywords are not model features, so the trees learn the lexical patterns of these URLs and
    generalize to hosts that the list misses. URLs without a host are dropped.
    """
    has_keyword = F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    urls_with_host = _parse_urls(pages.select("url")).filter(F.col("host") != "")
    return urls_with_host.select("url", has_keyword.alias("blocked"))


def lexical_features() -> dict[str, Column]:
    """Return non-negative numeric feature expressions over the components of a parsed URL."""
    return {
        "host_length": F.length("host"),
        "host_depth": _matches("host", r"\."),
        "host_hyphens": _matches("host", "-"),
        "host_digit_ratio": _matches("host", "[0-9]")
        / F.greatest(F.length("host"), F.lit(1)),
        "host_entropy": entropy(F.col("host")),
        "url_length": F.length("url"),
        "url_digit_ratio": _matches("url", "[0-9]")
        / F.greatest(F.length("url"), F.lit(1)),
        "url_entropy": entropy(F.col("url")),
        "path_depth": _matches("path", "[^/]+"),
        "parameters": _matches("query", "[^&;]+"),
        "tracking_parameters": _matches("query", "(?:^|[&;])utm_"),
        "suffix_length": F.length("suffix"),
        "extension_length": F.length(F.regexp_extract("path", r"\.([^./]*)\z", 1)),
    }


def entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a text in bits, or 0 if it is empty."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(text, character)) / F.length(text)
        return acc - probability * F.log2(probability)

    characters = F.array_remove(F.array_distinct(F.split(text, "")), "")
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using a model trained on the crawl's own weakly labelled URLs."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, train_url_model(label_by_host_words(pages))).drop("url")


def _parse_urls(df: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path, query = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)\??([^#]*)", group)
        for group in (1, 2, 3)
    )
    parsed = df.withColumns(
        {"url": url, "host": ascii_lower(host), "path": path, "query": query}
    )
    return parsed.withColumn("suffix", F.substring_index("host", ".", -1))


def _suffix_features(block_rate: float) -> dict[str, Column]:
    num_urls, num_blocked = (
        F.coalesce(name, F.lit(0)) for name in ("suffix_urls", "suffix_blocked")
    )
    smoothed_percent = (
        100 * (num_blocked + _PRIOR_URLS * block_rate) / (num_urls + _PRIOR_URLS)
    )
    return {"suffix_popularity": num_urls, "suffix_block_percent": smoothed_percent}


def _bin_features(features: Mapping[str, Column]) -> list[Column]:
    return [
        F.ceil(F.log1p(value) * _BINS_PER_LOG_UNIT).cast("int").alias(name)
        for name, value in features.items()
    ]


def _matches_rule(rule: str) -> Column:
    host, slash, path_prefix = rule.partition("/")
    host_matches = F.concat(F.lit("."), "host").endswith(f".{host}")
    return host_matches & F.col("path").startswith(slash + path_prefix)


def _matches(column: str, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern))
