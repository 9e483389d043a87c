"""Small test corpora and helpers. All texts, sources and addresses are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.sources.tables import create_local_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "id_key",
        "text_key",
        "count",
        "digest",
        "content",
        "salt",
        "root",
        "first",
    ),
    *(
        "word",
        "weight",
        "range",
        "lines",
        "place",
        "draw",
        "pool",
        "origin",
        "others",
        "a.b",
    ),
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def prose(seed: int, length: int = 60, stem: str = "word", kinds: int = 40) -> str:
    """Generate learnable text from a Markov chain with three possible successors per word."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(kinds)]
    while len(word_ids) < length:
        word_ids.append((word_ids[-1] * 7 + rng.randrange(3)) % kinds)
    return " ".join(f"{stem}{word_id}" for word_id in word_ids)


def random_text(seed: int, length: int = 60, kinds: int = 10_000) -> str:
    """Sample words independently, so that different seeds produce unrelated texts."""
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(kinds)}" for _ in range(length))


EDGE_CASE_DOCS = [
    Doc(9001, None),
    Doc(9002, ""),
    Doc(9003, " \t\n\x0b\x0c\r "),
    Doc(9004, "One"),
    Doc(9005, "Émile İ ΟΔΟΣ no\u00a0break \u2003 wide\x1fgap 🛵 nul\x00", None, None),
    Doc(9006, "émile İ ΟΔΟΣ NO\u00a0BREAK \u2003 wide\x1fgap 🛵 nul\x00", "", ""),
    Doc(9007, random_text(9007, 30_000), "xx"),
    Doc(9008, "x" * 50_000),
    *[Doc(9009, random_text(9009))] * 3,
    Doc(9010, random_text(9010)),
    Doc(9010, random_text(9011)),
    Doc(None, random_text(9012)),
    Doc(None, None, None, None),
    Doc(-(2**63), "Two words"),
    Doc(2**63 - 2, "two WORDS"),
]


def make_docs_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a three-partition DataFrame of documents with extra columns that test name clashes."""
    df = create_local_dataframe(spark, docs, SCHEMA).repartition(3)
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def with_read_counter(docs: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the documents and an accumulator that counts reads of their `text` values."""
    read_counter = docs.sparkSession.sparkContext.accumulator(0)

    def count_read(text):
        read_counter.add(1)
        return text

    return (
        docs.withColumn("text", F.udf(count_read).asNondeterministic()("text")),
        read_counter,
    )


def count_rows_by(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
