"""CSV I/O: line-by-line ingestion of untrusted files, and lossless tables with a header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.functions.csv_text import column_positions, parse_csv_line
from thinfile.operators.lookup import Lookup
from thinfile.operators.ordering import with_presorted_row_numbers, with_previous
from thinfile.schema import HEADER_TEXT, INPUTS, RECORD_COLUMNS
from thinfile.sources import files
from thinfile.sources.tables import is_parquet, read_parquet
from thinfile.workspace import checkpoint_dataframe

# Escape quotes by doubling rather than with backslashes, and keep whitespace, so text round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches the random job UUID that Spark adds to part file names.
_JOB_ID_PATTERN = r"(?<=part-\d{5,9})-\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def read_csv(
    spark: SparkSession, location: str, schema: str | None = None, **options: str | bool
) -> DataFrame:
    """Read trusted CSV with a header. If `schema` is omitted, inferring it costs an extra scan.

    The read fails on a malformed line or a header that does not match the schema.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, **options
    )
    return reader.csv(location, schema=schema, inferSchema=schema is None)


def write_csv(
    df: DataFrame, folder: str, name: str, *, single_file: bool = False
) -> str:
    """Write or overwrite the CSV table `name` in `folder`, and return its location.

    By default the output is a folder of part files, written in parallel. `single_file` writes one
    file with that name for tools that cannot read a folder, sending all rows through a single task.
    """
    location = f"{folder}/{name}"
    if not single_file:
        df.write.options(**_CSV_OPTIONS).csv(location, mode="overwrite")
        return location
    spark = df.sparkSession
    with files.staging_folder(spark, folder) as staging:
        df.coalesce(1).write.options(**_CSV_OPTIONS).csv(staging, mode="append")
        files.publish_file(
            spark, files.find_last_glob_match(spark, f"{staging}/part-*"), location
        )
    return location


def read_applicant_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read raw applicant files as `line_id`, `file_name`, `line_no` and `csv_line`.

    `location` is a CSV file, a folder tree of CSV files, or a `.parquet` table of lines. For CSV
    input, `line_id` is derived from the line number and the file's relative name and content, so
    ids are stable across runs and new content under a reused name gets new ids. CSV input also
    gets a `line_digest` column.

    If a file's header contains all input columns but differs from the expected header (e.g.
    reordered or extra columns), its lines include that `header` and the `positions` of the
    expected columns within it.
    """
    if is_parquet(location):
        return read_parquet(spark, location, "applicant_lines", spread=True)
    lines = _read_file_lines(spark, location)
    line_id = (F.col("file_id") + F.col("line_no")).alias("line_id")
    lines_with_headers = Lookup(_extract_file_headers(lines), ["file_name"]).join(lines)
    digest = F.xxhash64("csv_line").alias("line_digest")
    return lines_with_headers.select(
        line_id, "file_name", "line_no", "csv_line", digest, "header", "positions"
    )


def read_upload_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read uploads as `upload_id`, `line_no` and `csv_line`; each CSV file is one upload.

    See `read_applicant_lines` for supported locations. CSV input also gets a `file_name` column,
    and re-uploading a file under the same name counts as a new upload.
    """
    if is_parquet(location):
        return read_parquet(spark, location, "upload_lines")
    lines = _read_file_lines(spark, location)
    upload_id = file_id("file_name", "modified_at").alias("upload_id")
    return lines.select(upload_id, "line_no", "csv_line", "file_name")


def file_id(*key_cols: str) -> Column:
    """Return an input file's id as a 62-bit hash of its identifying columns."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 2)


def read_numbered_lines(
    spark: SparkSession, location: str, **options: str
) -> DataFrame:
    """Read each file's lines as `file_name`, `modified_at`, `line_no` and `csv_line`.

    The lines are numbered without a shuffle, and large files are read in splits.
    """
    raw_df = spark.read.text(location, recursiveFileLookup=True, **options).select(
        _relative_name(spark, location).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("csv_line"),
    )
    numbered_df = with_presorted_row_numbers(
        checkpoint_dataframe(raw_df), by="file_name", run="split", position="read_order"
    )
    line_no = F.col("rank").cast("int").alias("line_no")
    return numbered_df.select("file_name", "modified_at", line_no, "csv_line")


def _read_file_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read numbered lines and add the `file_id` of their source file."""
    lines = read_numbered_lines(spark, location)
    content_hash = F.bit_xor(F.xxhash64("line_no", "csv_line")).alias("content")
    duplicate_window = Window.partitionBy("plain_name", "content").orderBy("file_name")
    file_ids_df = (
        lines.groupBy("file_name")
        .agg(content_hash, F.count("*").alias("file_lines"))
        .withColumn("plain_name", F.regexp_replace("file_name", _JOB_ID_PATTERN, ""))
        .withColumn("twin", F.row_number().over(duplicate_window))
        .withColumn("file_id", file_id("plain_name", "content", "twin"))
    )
    file_lookup = Lookup(
        file_ids_df.select("file_name", "file_id", "file_lines"), ["file_name"]
    )
    _require_disjoint_id_ranges(file_lookup.table)
    return file_lookup.join(lines)


def _extract_file_headers(lines: DataFrame) -> DataFrame:
    first_lines = lines.filter(
        (F.col("line_no") == 1) & (F.col("csv_line") != HEADER_TEXT)
    )
    headers = first_lines.select(
        "file_name", parse_csv_line(F.col("csv_line")).alias("header")
    )
    has_all_inputs = F.size(F.array_except(F.lit(list(INPUTS)), "header")) == 0
    positions = column_positions(F.col("header"), RECORD_COLUMNS).alias("positions")
    return headers.filter(has_all_inputs).select("file_name", "header", positions)


def _relative_name(spark: SparkSession, location: str) -> Column:
    root = files.get_absolute_path(spark, location)
    if files.get_file_size(spark, location) is not None:
        root = root.rpartition("/")[0]
    encoded_path = F.regexp_replace("_metadata.file_path", r"^[^/]*:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root.rstrip("/")) + 2))


def _require_disjoint_id_ranges(file_ids_df: DataFrame) -> None:
    """Raise in the rare case that two file hashes are so close that their line ids overlap."""
    ranges_df = file_ids_df.withColumn(
        "last_id", F.col("file_id") + F.col("file_lines")
    )
    lagged_df = with_previous(
        ranges_df, "last_id", by=[], order=["file_id", "file_name"]
    )
    overlap = lagged_df.filter(F.col("previous") > F.col("file_id")).first()
    if overlap:
        raise ValueError(
            f"The line ids of {overlap.file_name} meet another file's; rename the file"
        )
