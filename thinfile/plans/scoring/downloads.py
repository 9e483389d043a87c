"""Export of one named CSV file per upload, with the original columns and the scores."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from shutil import copyfileobj
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.csv_text import format_csv_line
from thinfile.functions.risk import RESULT_COLUMNS
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model
from thinfile.operators.lookup import Lookup
from thinfile.operators.parsing import with_cells
from thinfile.plans.scoring.prediction_log import PredictionLog
from thinfile.plans.scoring.uploads import score_lines
from thinfile.schema import INPUTS
from thinfile.sources import files
from thinfile.sources.csv_files import read_numbered_lines
from thinfile.sources.tables import read_table
from thinfile.workspace import checkpoint_dataframe, new_run_dir, get_shuffle_partitions

FILE_NAME = "scored_customers.csv"

# Decimal types prevent small probabilities from being written in scientific notation.
_RESULT_WRITE_TYPES = dict(
    zip(RESULT_COLUMNS, ("decimal(5, 4)", "decimal(5, 2)", "string"))
)
_RESULT_READ_TYPES = dict(zip(RESULT_COLUMNS, ("double", "double", "string")))
_WRITE_BUFFER_BYTES = 2**20
_LINE_ORDER = ("upload_id", "line_no")
_PART_SCHEMA = "upload_id bigint, line_no bigint, header_text string, part string"


def export_scored_files(
    lines: DataFrame, model: Model, output_dir: str, log: PredictionLog
) -> None:
    """Score and log uploads, and write or replace `upload_id=.../scored_customers.csv` for each.

    A file has the upload's columns and its accepted lines in order. The three results are appended,
    or take the place of uploaded columns of their names, so a delivered file can be uploaded again.

    Spark's writers cannot name a file. Tasks therefore write ranges of the sorted lines as parts,
    through Arrow's file systems. One task then joins the bytes of an upload's parts into a draft,
    and moves that into place once it is whole.
    """
    column_names = F.concat(
        "header", F.array_except(F.lit(list(RESULT_COLUMNS)), "header")
    )
    scored = checkpoint_dataframe(
        score_lines(lines, model).select(
            "upload_id",
            "line_no",
            *INPUTS,
            *RESULT_COLUMNS,
            format_csv_line(column_names).alias("header_text"),
            format_csv_line(F.zip_with(column_names, "cells", _result_or_cell)).alias(
                "text"
            ),
        )
    )
    spark = lines.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    sorted_lines = (
        scored.select(*_LINE_ORDER, "header_text", "text")
        .repartitionByRange(num_partitions, *_LINE_ORDER)
        .sortWithinPartitions(*_LINE_ORDER)
    )
    with files.staging_folder(spark, output_dir) as staging_dir:
        uri = files.get_qualified_uri(spark, staging_dir)
        parts = checkpoint_dataframe(
            sorted_lines.mapInArrow(partial(_write_parts, staging=uri), _PART_SCHEMA)
        )
        by_upload = parts.repartition(num_partitions, "upload_id").sortWithinPartitions(
            *_LINE_ORDER
        )
        exported = by_upload.mapInArrow(
            partial(_concatenate_parts, staging=uri), "upload_id bigint"
        )
        exported.write.format("noop").mode("append").save()
    log.add_uploads(scored)


def read_scored_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported files as one row per scored line, with typed results and the other `cells`."""
    lines = with_cells(
        read_numbered_lines(spark, export_dir, lineSep="\n", pathGlobFilter=FILE_NAME)
    )
    headers = lines.filter("line_no = 1").select(
        "file_name", F.col("cells").alias("column_names")
    )
    column_names = F.col("column_names")
    return (
        Lookup(headers, ["file_name"])
        .join(lines.filter("line_no > 1"))
        .select(
            F.regexp_extract("file_name", r"upload_id=(-?\d+)", 1)
            .cast("long")
            .alias("upload_id"),
            (F.col("line_no") - 1).alias("row_no"),
            F.substring_index("file_name", "/", -1).alias("file_name"),
            column_names,
            F.filter(
                "cells", lambda _, i: ~column_names[i].isin(*RESULT_COLUMNS)
            ).alias("cells"),
            *(
                F.get("cells", F.array_position(column_names, name) - 1)
                .try_cast(dtype)
                .alias(name)
                for name, dtype in _RESULT_READ_TYPES.items()
            ),
        )
    )


def scored_file_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one scored CSV file per upload, log the predictions, and read the files back."""
    run_dir = new_run_dir(spark, "downloads")
    lines = read_table(spark, data_dir, "upload_lines")
    log = PredictionLog(spark, f"{run_dir}/prediction_log")
    export_scored_files(
        lines, load_saved_scorecard(spark, data_dir), f"{run_dir}/files", log
    )
    return read_scored_files(spark, f"{run_dir}/files")


def _result_or_cell(name: Column, cell: Column) -> Column:
    for result_col, dtype in _RESULT_WRITE_TYPES.items():
        cell = F.when(
            name == result_col, F.col(result_col).cast(dtype).cast("string")
        ).otherwise(cell)
    return cell


def _open_staging(staging: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", staging))


def _iter_upload_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each upload's first row per batch, with its lines concatenated as bytes in `text`."""
    for batch in filter(len, batches):
        offsets = [0, *pc.run_end_encode(batch["upload_id"]).run_ends.to_pylist()]
        lines = pa.ListArray.from_arrays(offsets, batch["text"].cast(pa.binary()))
        first_rows = batch.drop_columns("text").take(offsets[:-1])
        yield from first_rows.append_column(
            "text", pc.binary_join(lines, b"\n")
        ).to_pylist()


def _write_parts(
    batches: Iterable[pa.RecordBatch], staging: str
) -> Iterator[pa.RecordBatch]:
    """Write one part file per upload in a partition, uniquely named so retries cannot collide."""
    fs, staging_dir = _open_staging(staging)
    for _, chunks in groupby(_iter_upload_chunks(batches), itemgetter("upload_id")):
        part_name = uuid4().hex
        with fs.open_output_stream(f"{staging_dir}/{part_name}") as stream:
            for chunk in chunks:
                stream.write(chunk.pop("text") + b"\n")
        # Parts cover disjoint line ranges, so any line number in a part works as its sort key.
        yield pa.RecordBatch.from_pylist([chunk | {"part": part_name}])


def _concatenate_parts(
    batches: Iterable[pa.RecordBatch], staging: str
) -> Iterator[pa.RecordBatch]:
    fs, staging_dir = _open_staging(staging)
    rows = (row for batch in batches for row in batch.to_pylist())
    for (upload_id, header), parts in groupby(
        rows, itemgetter("upload_id", "header_text")
    ):
        temp_path = f"{staging_dir}/{uuid4().hex}"
        with fs.open_output_stream(
            temp_path, buffer_size=_WRITE_BUFFER_BYTES
        ) as stream:
            stream.write(f"{header}\n".encode())
            for row in parts:
                with fs.open_input_stream(
                    f"{staging_dir}/{row['part']}"
                ) as part_stream:
                    copyfileobj(part_stream, stream, _WRITE_BUFFER_BYTES)
        upload_dir = f"{staging_dir.rpartition('/')[0]}/upload_id={upload_id}"
        fs.create_dir(upload_dir)
        fs.move(temp_path, f"{upload_dir}/{FILE_NAME}")
        yield pa.record_batch({"upload_id": [upload_id]})
