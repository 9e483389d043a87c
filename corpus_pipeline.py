"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns.

`spark-submit corpus_pipeline.py --data <folder> --output <folder>` writes the sequences' token ids.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm.corpus import quoted, read_corpus
from thinfile.llm.line_dedup import is_emptied, remove_duplicate_lines
from thinfile.llm.mixing import SourceMix, tiered_weights, with_word_counts
from thinfile.llm.packing import build_packing_manifest, training_sequences
from thinfile.llm.quality_classifier import (
    classify_quality,
    drop_rejected,
    select_trusted_ids,
)
from thinfile.llm.simhash import drop_near_duplicates
from thinfile.llm.staging import run_stages, build_stage_report
from thinfile.workspace import new_run_dir


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    trusted_ids = select_trusted_ids(read_corpus(spark, sf_dir, "labels"))
    return drop_rejected(docs, classify_quality(docs, trusted_ids))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines and drop documents that lose all words as a result."""
    deduped_df = remove_duplicate_lines(_pack_passthrough_columns(docs))
    return _restore_document_columns(deduped_df.filter(~is_emptied()), docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, preserving their ids.

    Texts are never truncated: each source is cut at the document boundary nearest to its target.
    Texts without words contribute nothing.
    """
    mix = SourceMix(
        with_word_counts(_pack_passthrough_columns(docs, "source")), tiered_weights
    )
    return _restore_document_columns(mix.whole_documents(), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including repeats, to a sequence of at most 2,048 tokens."""
    return build_packing_manifest(docs)


def pack_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack like `pack_sequences`, but return one row per sequence with its token ids."""
    return training_sequences(docs)


STAGES = [
    ("quality_classifier", keep_fluent),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared directory."""
    return run_stages(spark, STAGES, sf_dir, new_run_dir(spark, "corpus"))


def main(arguments: Sequence[str] | None = None) -> None:
    """Write a corpus as training sequences, and print each stage's table and row counts."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(arguments)
    builder = SparkSession.builder.appName("corpus-pipeline")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    stages = [*STAGES[:-1], ("training_sequences", pack_token_ids)]
    run_stages(spark, stages, args.data, args.output)
    print(json.dumps(build_stage_report(spark, args.output), indent=2))


def _pack_passthrough_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select an operator's inputs and nest non-text columns in a struct to avoid name clashes."""
    passthrough_columns = [quoted(name) for name in docs.columns if name != "text"]
    return docs.select(
        "doc_id",
        "text",
        *required_columns,
        F.struct(*passthrough_columns).alias("others"),
    )


def _restore_document_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs`, using the updated text and recomputing `n_chars`."""
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast("bigint")
    return packed_df.select(*(column.alias(name) for name, column in columns.items()))


if __name__ == "__main__":
    main()
