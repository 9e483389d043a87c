"""Preprocessing that converts applicant rows into MLlib feature vectors."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.features import derived_features
from thinfile.functions.numbers import finite
from thinfile.operators.cleaning import Medians, impute_missing_values
from thinfile.operators.lookup import Lookup
from thinfile.operators.ordering import with_row_numbers
from thinfile.schema import LABEL, LOCATION, NUMERIC_FEATURES, OCCUPATION, TEXT_INPUTS
from thinfile.sources import files

FEATURES = "features"
SLOT_COLUMNS = {LOCATION: "location_slot", OCCUPATION: "occupation_slot"}

# MLlib holds a model's coefficients on the driver and broadcasts them to every task.
MAX_VECTOR_WIDTH = 2**20

_CATEGORY_KEY = ("input_name", "category")
_CATEGORY_SCHEMA = "input_name string, category string, slot int"


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation used to standardize numeric columns.

    A constant column has a spread of 1. An all-null column has None for both statistics.
    """

    centers: Mapping[str, float | None]
    spreads: Mapping[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        """Compute the statistics for all columns in a single scan."""
        agg_funcs = (F.avg, F.stddev_pop, F.min, F.max)
        stats = df.agg(
            *(F.array(*(f(name) for f in agg_funcs)) for name in columns)
        ).first()
        centers, spreads = {}, {}
        for name, (mean, stddev, low, high) in zip(columns, stats):
            # Rounding error can give a constant column a tiny stddev, but min and max are exact.
            is_constant = low is not None and (low == high or stddev == 0)
            centers[name], spreads[name] = (low, 1.0) if is_constant else (mean, stddev)
        return cls(centers, spreads)

    def scaled(self) -> dict[str, Column]:
        """Return a z-score expression for each column, which is null where undefined."""
        return {
            name: finite(
                (F.col(name) - F.lit(center).cast("double")) / self.spreads[name]
            )
            for name, center in self.centers.items()
        }


@dataclass(frozen=True)
class Preprocessor:
    """Imputation, scaling and categorical encoding fitted on training data.

    A feature vector holds the scaled numeric features, then the one-hot slots for the training
    locations, then those for the training occupations, each in code point order. Occupation is
    free text, so the slot mapping is stored as a lookup table and joined instead of collected to
    the driver. A category not seen in training has no slot and is encoded as all zeros.
    """

    medians: Medians
    scaling: Scaling
    category_counts: Mapping[str, int]
    categories: Lookup

    @classmethod
    def fit(
        cls, df: DataFrame, medians: Medians, numeric: Sequence[str] = NUMERIC_FEATURES
    ) -> Preprocessor:
        """Fit on `df`, using `medians` for imputation at both fit and transform time."""
        prepared_df = _prepare_features(df, medians)
        categories_df = prepared_df.unpivot([], list(TEXT_INPUTS), *_CATEGORY_KEY)
        ranked_df = with_row_numbers(
            categories_df.distinct(), by=[], order=_CATEGORY_KEY
        )
        slot = (F.col("rank") + len(numeric) - 1).cast("int").alias("slot")
        categories = Lookup(ranked_df.select(*_CATEGORY_KEY, slot), _CATEGORY_KEY)
        counts = dict.fromkeys(TEXT_INPUTS, 0)
        counts.update(categories.table.groupBy("input_name").count().collect())
        return cls(dict(medians), Scaling.fit(prepared_df, numeric), counts, categories)

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return len(self.scaling.centers) + sum(self.category_counts.values())

    def encode(self, df: DataFrame) -> DataFrame:
        """Impute missing values; add the `scaled` array, `location_slot` and `occupation_slot`."""
        encoded_df = _prepare_features(df, self.medians)
        for name, slot in SLOT_COLUMNS.items():
            keyed_df = encoded_df.withColumns(
                {"input_name": F.lit(name), "category": F.col(name)}
            )
            slot_lookup = self.categories.part(F.col("input_name") == name)
            encoded_df = slot_lookup.join(keyed_df).withColumnRenamed("slot", slot)
        scaled = F.array(*self.scaling.scaled().values()).alias("scaled")
        return encoded_df.select(*df.columns, scaled, *SLOT_COLUMNS.values())

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add the MLlib vector `features`; undefined entries are 0."""
        if self.width > MAX_VECTOR_WIDTH:
            raise ValueError(
                f"Too many different texts for one model: {self.category_counts}"
            )
        offset = len(self.scaling.centers)
        numeric_vec = array_to_vector(
            F.transform("scaled", lambda x: F.coalesce(x, F.lit(0.0)))
        )
        feature_cols = [
            numeric_vec.alias("_numbers", metadata=build_vector_metadata(offset))
        ]
        for name, slot in SLOT_COLUMNS.items():
            # Map unseen categories to an extra last index, which the encoder drops.
            count = self.category_counts[name]
            nominal_metadata = {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
            index = F.coalesce(F.col(slot) - offset, F.lit(count)).cast("double")
            feature_cols.append(index.alias(slot, metadata=nominal_metadata))
            offset += count
        indexed_df = self.encode(df).select(*df.columns, *feature_cols)

        slot_cols = list(SLOT_COLUMNS.values())
        one_hot_cols = [f"_{slot}s" for slot in slot_cols]
        encoder = OneHotEncoder(inputCols=slot_cols, outputCols=one_hot_cols).fit(
            indexed_df
        )
        assembler = VectorAssembler(
            inputCols=["_numbers", *one_hot_cols], outputCol=FEATURES
        )
        # Treat all features as continuous: trees evaluate continuous splits much faster than
        # categorical ones, and the two are equivalent for binary features.
        features = F.col(FEATURES).alias(
            FEATURES, metadata=build_vector_metadata(self.width)
        )
        return assembler.transform(encoder.transform(indexed_df)).select(
            *df.columns, features
        )

    def save(self, path: str) -> None:
        """Write or overwrite `statistics.json` and the `categories` table under `path`."""
        categories_df = self.categories.table
        categories_df.write.parquet(f"{path}/categories", mode="overwrite")
        stats = {
            "medians": self.medians,
            "centers": self.scaling.centers,
            "spreads": self.scaling.spreads,
            "category_counts": self.category_counts,
        }
        files.write_json(categories_df.sparkSession, f"{path}/statistics.json", stats)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessor:
        """Load a preprocessor written by `save`."""
        stats = files.read_json(spark, f"{path}/statistics.json")
        if stats is None:
            raise FileNotFoundError(f"No preprocessing has been saved in {path}")
        categories_df = spark.read.schema(_CATEGORY_SCHEMA).parquet(
            f"{path}/categories"
        )
        scaling = Scaling(stats["centers"], stats["spreads"])
        categories = Lookup(categories_df, _CATEGORY_KEY)
        return cls(stats["medians"], scaling, stats["category_counts"], categories)


def count_labels(df: DataFrame) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    return dict(
        enumerate(df.agg(*(F.count_if(F.col(LABEL) == n) for n in (0, 1))).first())
    )


def balanced_class_weight(label_counts: Mapping[int, float]) -> Column:
    """Return a row weight that gives each class half the total weight; null if unlabelled."""
    total = sum(label_counts.values())
    weights = (
        F.when(F.col(LABEL) == label, total / (2 * count))
        for label, count in label_counts.items()
        if count
    )
    return F.coalesce(*weights, F.lit(None).cast("double"))


def _prepare_features(df: DataFrame, medians: Medians) -> DataFrame:
    return impute_missing_values(df, medians).withColumns(derived_features())


def build_vector_metadata(size: int) -> dict[str, dict[str, int]]:
    """Build MLlib column metadata that specifies only the vector size."""
    return {"ml_attr": {"num_attrs": size}}
