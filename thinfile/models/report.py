"""Model evaluation on a shared labelled dataset, and selection of the model to serve."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.metrics import compute_accuracy_and_f1, confusion_counts
from thinfile.schema import LABEL
from thinfile.sources import files
from thinfile.sources.tables import create_local_dataframe

REPORT_NAME = "metrics.json"
REPORT_DECIMALS = 4

_SCHEMA = (
    "model_name string, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, f1 double, "
    "is_best boolean"
)


@dataclass(frozen=True)
class ModelReport:
    """Confusion matrix counts, accuracy and F1 for a few models, in order of preference."""

    models: Sequence[Row]

    @classmethod
    def measure(cls, scored_df: DataFrame, model_names: Sequence[str]) -> ModelReport:
        """Evaluate all models in a single scan.

        `scored_df` must contain the label and one probability column named after each model.
        """
        counts = (
            F.struct(
                F.lit(name).alias("model_name"),
                *confusion_counts(F.col(name), F.col(LABEL)),
            )
            for name in model_names
        )
        counts_df = scored_df.agg(F.array(*counts).alias("models")).select(
            F.inline("models")
        )
        return cls(counts_df.withColumns(compute_accuracy_and_f1()).collect())

    @property
    def best_model(self) -> str:
        """The name of the model with the highest unrounded F1. Ties go to the earlier model."""
        return max(self.models, key=lambda model: model.f1).model_name

    def to_frame(self, spark: SparkSession, *, rounded: bool = False) -> DataFrame:
        """Return one row per model, with `is_best` marking the model to serve."""
        rows = []
        for name, *counts, accuracy, f1 in self.models:
            metrics = (
                round(x, REPORT_DECIMALS) if rounded else x for x in (accuracy, f1)
            )
            rows.append((name, *counts, *metrics, name == self.best_model))
        return create_local_dataframe(spark, rows, _SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write or replace `metrics.json` in `folder`."""
        metrics = {
            model.model_name: {
                metric: round(model[metric], REPORT_DECIMALS)
                for metric in ("accuracy", "f1")
            }
            for model in self.models
        }
        report = {"best_model": self.best_model, "metrics": metrics}
        files.write_json(spark, f"{path}/{REPORT_NAME}", report)
