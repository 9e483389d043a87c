"""Corpus-wide removal of exact and near-duplicate lines.

Exact duplicates are grouped first. Near-duplicates are found with a deletion-neighbourhood join:
two lines within k edits share a variant obtained by deleting up to k words from each. Each line
emits its variants as hashed join keys, and candidate pairs are verified by edit distance.

Most lines share no segment with any other line, so they cannot have a near-duplicate and are pruned
before variant generation. This optimisation does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm.batches import Batches, as_bytes, concat_ranges, iter_text_chunks
from thinfile.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    WORD_PATTERN,
    pack_and_join,
    join_by_document,
    select_keyed_texts,
    read_corpus,
    unpack_row,
)
from thinfile.llm.neighbourhoods import HashedLines, is_within_edit_distance
from thinfile.operators.lookup import Lookup, salted_join
from thinfile.operators.pinning import add_pushdown_barrier
from thinfile.workspace import checkpoint_dataframe

_LINE_POSITION_SCHEMA = f"place struct<{DOC_KEY_SCHEMA}, line_no bigint>"


def remove_duplicate_lines(
    docs: DataFrame, *, max_edits: int = 1, min_words: int = 6
) -> DataFrame:
    """Remove duplicate lines from `text` and list their zero-based numbers in `removed_lines`.

    Lines are split on `\\n` and compared as ASCII-lowercased word sequences. A line is removed if
    any earlier line, ordered by `doc_id` and line number, is identical or within `max_edits` word
    insertions, deletions or substitutions. Lines shorter than `min_words` words only match exactly.

    Lines with no words and null texts are preserved. Null ids sort last, and different texts with
    the same id are ordered deterministically. Rows with the same id and text count as one document
    and get the same result. A line of n words has roughly `n ** max_edits` variants.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and below min_words")
    hash_lines = partial(_hash_lines, max_edits=max_edits, min_words=min_words)
    schema = f"{_LINE_POSITION_SCHEMA}, digest binary, segments array<bigint>"
    lines = checkpoint_dataframe(
        select_keyed_texts(docs).mapInArrow(hash_lines, schema)
    )

    duplicates = _find_exact_duplicates(lines.select("digest", "place"))
    if max_edits:
        candidates = checkpoint_dataframe(
            _fetch_line_texts(docs, _find_segment_candidates(lines))
        )
        duplicates = duplicates.union(_find_near_duplicates(candidates, max_edits))

    annotated = pack_and_join(docs, _group_lines_by_document(duplicates)).withColumn(
        "lines", F.split("row.text", "\n")
    )
    annotated = add_pushdown_barrier(annotated, "lines")
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "line_nos"
    )
    deduplicated_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    output_columns = {
        "text": F.when(F.col("line_nos").isNull(), F.col("row.text")).otherwise(
            deduplicated_text
        ),
        "removed_lines": F.coalesce("line_nos", F.array().cast("array<int>")),
    }
    return unpack_row(annotated.withColumns(output_columns), *output_columns)


def is_emptied() -> Column:
    """Return whether `remove_duplicate_lines` removed all of a row's words."""
    return (F.size("removed_lines") > 0) & ~F.col("text").rlike(WORD_PATTERN)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with duplicates of earlier lines in the corpus removed."""
    deduplicated = remove_duplicate_lines(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("bigint"))


def _hash_lines(
    batches: Batches, max_edits: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the position, 128-bit digest and segment keys of every line with at least one word."""
    for chunk in iter_text_chunks(batches):
        lines_by_doc = pc.split_pattern(pc.ascii_lower(chunk["text"]), "\n")
        doc_keys = chunk.select(list(DOC_KEY_COLUMNS)).take(
            pc.list_parent_indices(lines_by_doc)
        )
        line_nos = concat_ranges(0, pc.list_value_length(lines_by_doc).to_numpy())
        hashed = HashedLines(lines_by_doc.values)
        normalised_lines = (
            b" ".join(line.split()) for line in as_bytes(lines_by_doc.values)
        )
        columns = {
            "place": doc_keys.append_column(
                "line_no", pa.array(line_nos)
            ).to_struct_array(),
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, normalised_lines), pa.binary()
            ),
            "segments": _to_list_array(
                hashed.segment_keys(max_edits), hashed.lengths >= min_words
            ),
        }
        yield pa.record_batch(columns).filter(hashed.lengths > 0)


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    groups = lines.groupBy("digest").agg(
        F.min("place").alias("first"), F.count("*").alias("lines")
    )
    occurrences = salted_join(
        lines, groups.filter(F.col("lines") > 1), ["digest"], "inner"
    )
    return occurrences.filter(F.col("first") < F.col("place")).select("place")


def _find_segment_candidates(lines: DataFrame) -> DataFrame:
    """Return the first position of each distinct line that shares a segment with another."""
    segments = lines.select("digest", "place", F.explode("segments").alias("key"))
    return (
        _filter_shared_keys(segments, "digest")
        .groupBy("digest")
        .agg(F.min("place").alias("place"))
    )


def _fetch_line_texts(docs: DataFrame, positions: DataFrame) -> DataFrame:
    """Look up the `text` of the line at each position."""
    matched_docs = join_by_document(
        select_keyed_texts(docs), _group_lines_by_document(positions), "inner"
    )
    split_docs = add_pushdown_barrier(
        matched_docs.select(
            *DOC_KEY_COLUMNS, "line_nos", F.split("text", "\n").alias("lines")
        ),
        "lines",
    )

    def build_line_struct(line_no: Column) -> Column:
        position = F.struct(*DOC_KEY_COLUMNS, line_no.cast("bigint").alias("line_no"))
        return F.struct(position.alias("place"), F.col("lines")[line_no].alias("text"))

    return split_docs.select(
        F.inline(F.transform("line_nos", build_line_struct))
    ).distinct()


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines within `max_edits` of an earlier line."""
    emit_variants = partial(_emit_variants, max_edits=max_edits)
    variants = lines.mapInArrow(
        emit_variants, f"key bigint, gaps array<bigint>, {_LINE_POSITION_SCHEMA}"
    )
    pairs = _join_variants(
        checkpoint_dataframe(_filter_shared_keys(variants, "place")), max_edits
    )
    pairs_with_text = checkpoint_dataframe(pairs.join(lines, "place")).toDF(
        "later", "place", "later_text"
    )
    verify_pairs = partial(_verify_pairs, max_edits=max_edits)
    return salted_join(pairs_with_text, lines, ["place"], "inner").mapInArrow(
        verify_pairs, _LINE_POSITION_SCHEMA
    )


def _join_variants(variants: DataFrame, max_edits: int) -> DataFrame:
    """Generate candidate (`place`, `other`) pairs that include each line's earliest near-duplicate.

    The edit cost between two lines that share a variant is their total number of deletions, minus
    one per shared gap, which is a substitution. Variants are therefore joined on every subset of
    their gaps. For each join key, the earliest line per deletion count represents all such lines,
    so a row matches at most `max_edits + 1` others no matter how frequent the variant is.
    """
    deletions = F.size("gaps")
    subset_masks = F.explode(F.sequence(F.lit(0), F.pow(2, deletions).cast("int") - 1))
    shared_gaps = F.filter("gaps", lambda _, index: F.bit_get("subset", index) == 1)
    keyed_variants = variants.withColumn("subset", subset_masks).select(
        F.xxhash64("key", shared_gaps).alias("key"),
        "place",
        deletions.alias("deletions"),
        (deletions - F.size(shared_gaps)).alias("own_edits"),
    )
    earliest = keyed_variants.groupBy(
        "key", F.col("deletions").alias("other_edits")
    ).agg(F.min("place").alias("other"))
    within_max_edits = F.col("own_edits") + F.col("other_edits") <= max_edits
    joined = salted_join(keyed_variants, earliest, ["key"], "inner").filter(
        within_max_edits
    )
    return (
        joined.filter(F.col("other") < F.col("place"))
        .select("place", "other")
        .distinct()
    )


def _emit_variants(batches: Batches, max_edits: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        hashed = HashedLines(pc.ascii_lower(chunk["text"]))
        for deletions in range(max_edits + 1):
            for line_indices, keys, gaps in hashed.variants(deletions):
                gap_lists = _to_list_array(gaps, np.ones(len(gaps), bool))
                positions = chunk["place"].take(line_indices)
                yield pa.record_batch(
                    {"key": keys, "gaps": gap_lists, "place": positions}
                )


def _verify_pairs(batches: Batches, max_edits: int) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        pairs = zip(as_bytes(chunk["later_text"]), as_bytes(chunk["text"]))
        within_max_edits = [
            is_within_edit_distance(a.lower().split(), b.lower().split(), max_edits)
            for a, b in pairs
        ]
        yield pa.record_batch({"place": chunk["later"].filter(within_max_edits)})


def _filter_shared_keys(df: DataFrame, id_col: str) -> DataFrame:
    """Keep rows whose `key` occurs with more than one distinct value of `id_col`."""
    is_shared = F.min(F.xxhash64(id_col)) < F.max(F.xxhash64(id_col))
    shared_keys = (
        df.groupBy("key").agg(is_shared.alias("is_shared")).filter("is_shared")
    )
    return Lookup(shared_keys.select("key"), ["key"]).join(df, "left_semi")


def _group_lines_by_document(positions: DataFrame) -> Lookup:
    """Group line positions into a lookup of sorted, distinct `line_nos` per document."""
    line_nos = F.sort_array(F.collect_set(F.col("line_no").cast("int"))).alias(
        "line_nos"
    )
    return Lookup(
        positions.select("place.*").groupBy(*DOC_KEY_COLUMNS).agg(line_nos),
        DOC_KEY_COLUMNS,
    )


def _to_list_array(matrix: np.ndarray, row_mask: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, with empty lists where `row_mask` is false."""
    offsets = np.append(0, np.cumsum(row_mask)) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix[row_mask].ravel())
