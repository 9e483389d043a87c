"""Build the applicant feature table: impute missing values and add three derived features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.features import analysis_features, derived_features
from thinfile.functions.validation import matching_condition_names
from thinfile.operators.cleaning import (
    clean_applicants,
    compute_exact_medians,
    impute_missing_values,
    compute_approx_medians,
    value_or_null,
)
from thinfile.operators.parsing import parse_applicant_records
from thinfile.schema import (
    AMOUNT,
    DERIVED_TYPES,
    INCOME,
    INPUTS,
    RECORD_COLUMNS,
    RECORD_TYPES,
    TEXT_DEFAULTS,
    UPI,
    to_ddl,
)
from thinfile.sources.csv_files import read_csv, write_csv
from thinfile.sources.tables import read_table
from thinfile.workspace import cached, new_run_dir

FEATURE_TABLE_NAME = "applicant_features"
FEATURE_TABLE_SCHEMA = to_ddl(
    {"applicant_id": "bigint", **RECORD_TYPES, **DERIVED_TYPES}
)


@dataclass(frozen=True)
class FeatureTable:
    """Output locations and row count of a feature table and its warehouse copy."""

    location: str
    warehouse_location: str
    rows: int


def build_feature_table(
    lines: DataFrame,
    output_dir: str,
    warehouse_dir: str,
    *,
    file_name: str | None = None,
) -> FeatureTable:
    """Build the feature table from raw lines and write or overwrite it as CSV in both directories.

    The output is an `applicant_features` directory, or a single file named `file_name` if given.
    """
    with cached(parse_applicant_records(lines)) as records:
        features = impute_missing_values(
            records, compute_approx_medians(records)
        ).withColumns(derived_features())
        name = file_name or FEATURE_TABLE_NAME
        single_file = file_name is not None
        return FeatureTable(
            location=write_csv(features, output_dir, name, single_file=single_file),
            warehouse_location=write_csv(
                features, warehouse_dir, name, single_file=single_file
            ),
            rows=records.count(),
        )


def read_feature_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a feature table written by `build_feature_table`."""
    return read_csv(spark, location, FEATURE_TABLE_SCHEMA, lineSep="\n")


def audit_imputation(applicants: DataFrame) -> DataFrame:
    """Clean applicants, add all features, and list the imputed inputs in `filled_inputs`."""
    medians = compute_exact_medians(applicants)
    fill_values = {**medians, **TEXT_DEFAULTS}
    missing_flags = {
        name: value_or_null(name).isNull()
        for name in INPUTS
        if fill_values[name] is not None
    }
    imputed = impute_missing_values(
        applicants.withColumn("filled_inputs", matching_condition_names(missing_flags)),
        medians,
    )
    features = analysis_features()
    return imputed.withColumns(features).select(
        "applicant_id", *RECORD_COLUMNS, *features, "filled_inputs"
    )


def preview_features(applicants: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return selected cleaned columns for the lowest applicant ids, with the total row count."""
    features = clean_applicants(applicants, (UPI, AMOUNT, INCOME)).withColumns(
        derived_features()
    )
    total_rows = applicants.agg(F.count("*")).scalar().alias("total_rows")
    columns = (
        "applicant_id",
        UPI,
        INCOME,
        "digital_activity_score",
        "is_underbanked",
        total_rows,
    )
    return features.select(*columns).orderBy("applicant_id").limit(num_rows)


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the raw files, publish it, and read it back."""
    run_dir = new_run_dir(spark, "features")
    lines = read_table(spark, data_dir, "applicant_lines", spread=True)
    table = build_feature_table(lines, f"{run_dir}/processed", f"{run_dir}/warehouse")
    return read_feature_table(spark, table.location)


def exact_imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the applicants table and record which inputs were imputed."""
    return audit_imputation(read_table(spark, data_dir, "applicants"))


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show ten cleaned rows and the row count, as a quick check of the features."""
    return preview_features(read_table(spark, data_dir, "applicants"))
