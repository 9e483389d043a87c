"""Corpus tables and the document conventions shared by all operators.

A document is a row with a bigint `doc_id` and a string `text`. Null text is treated as empty, and
words are delimited by ASCII whitespace. Ids may be null or duplicated. Extra columns are allowed;
a column added by an operator replaces any existing column of the same name.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.operators.lookup import Lookup, find_hot_keys
from thinfile.sources.tables import repartition_if_small, table_location

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Non-null composite key: rows with the same id and text are the same document.
DOC_KEY_COLUMNS = ("id_key", "text_key")
DOC_KEY_SCHEMA = "id_key bigint, text_key bigint"

NULL_ID_SENTINEL = 2**63 - 1


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels` or `pages` from a data folder."""
    location = table_location(data_dir, name)
    return repartition_if_small(spark.read.parquet(location), location)


def quoted(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def document_key() -> list[Column]:
    """Return the expressions for `DOC_KEY_COLUMNS`. They sort by id, with null ids last."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(NULL_ID_SENTINEL)).alias("id_key"),
        F.xxhash64(doc_id, "text").alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `DOC_KEY_COLUMNS` and the text of each row."""
    return docs.select(*document_key(), text_or_empty())


def pack_and_join(docs: DataFrame, lookup: Lookup, how: str = "left") -> DataFrame:
    """Pack each row of `docs` into a `row` struct and join to `lookup` on `DOC_KEY_COLUMNS`."""
    packed_df = docs.select(*document_key(), F.struct("*").alias("row"))
    return join_by_document(packed_df, lookup, how)


def join_by_document(df: DataFrame, lookup: Lookup, how: str) -> DataFrame:
    """Join rows containing document text to a per-document lookup on `DOC_KEY_COLUMNS`.

    A document key can be hot only if its id is. Ids are cheap to scan, so unless one is hot, the
    text is read only once even when the lookup is too large to broadcast.
    """
    skip_skew_handling = lookup.is_small or find_hot_keys(df, ["id_key"]).isEmpty()
    return lookup.join(df, how, unique=skip_skew_handling)


def unpack_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the `row` struct and append `extra_columns`, replacing fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in fields), *extra_columns
    )
