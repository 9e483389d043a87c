"""Fit, save and apply the three repayment classifiers.

MLlib's tree learners store and scan every one-hot feature of every row, including zeros. For large
training sets, trees are instead fitted on binned rows, using the same algorithms but different
random samples.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.draws import DEFAULT_SEED
from thinfile.models.binned_trees import BinnedTrees
from thinfile.models.binning import BinnedRows, binned_rows
from thinfile.models.boosting import fit_boosted_trees
from thinfile.models.ensembles import BOOSTED_TREES, RANDOM_FOREST
from thinfile.models.forest import fit_forest
from thinfile.models.preprocessing import (
    FEATURES,
    Preprocessor,
    balanced_class_weight,
    count_labels,
)
from thinfile.operators.cleaning import Medians
from thinfile.schema import LABEL
from thinfile.sources import files
from thinfile.workspace import checkpoint_dataframe

LOGISTIC_REGRESSION = "logistic_regression"

# In order of preference: when two models tie, the earlier one is served.
MODEL_NAMES = (LOGISTIC_REGRESSION, RANDOM_FOREST, BOOSTED_TREES)

_Item = TypeVar("_Item")
_Result = TypeVar("_Result")

# Output only the probability column.
_OUTPUT_PARAMS = {
    "probabilityCol": "_chances",
    "rawPredictionCol": "",
    "predictionCol": "",
}
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Small training sets use a few partitions; for large ones, partitions scale with the row count.
_FEW_TASKS = 8
_FEWEST_TASK_ROWS = 2_500
_MOST_TASK_ROWS = 250_000

# Up to this training matrix size (rows * features), MLlib's lower per-pass overhead outweighs the
# cost of scanning zero-valued one-hot features.
MOST_DENSE_ENTRIES = 2**23


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for the three classifiers."""

    seed: int = DEFAULT_SEED
    penalty: float = 1.0
    logistic_iterations: int = 500
    forest_trees: int = 220
    forest_depth: int = 12
    boosting_rounds: int = 250
    boosting_depth: int = 5
    boosting_rate: float = 0.06
    boosting_sample: float = 0.9
    smallest_leaf_rows: int = 5


DEFAULT_SETTINGS = TrainingSettings()


@dataclass(frozen=True)
class TrainedModel:
    """A fitted classifier and the preprocessor used to train it."""

    name: str
    preprocessor: Preprocessor
    classifier: PipelineModel | BinnedTrees

    def with_probability(self, rows: DataFrame, name: str = "probability") -> DataFrame:
        """Impute missing values as in training and add repayment probability as column `name`."""
        vectors = self.preprocessor.vectorize(rows)
        return apply_classifier(self.classifier, vectors, name).drop(FEATURES)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save or overwrite the model in `folder`, marking it complete only after all writes."""
        invalidate_saved_model(spark, folder)
        self.preprocessor.save(f"{folder}/preprocessing")
        manifest = {"complete": True, "name": self.name}
        if isinstance(self.classifier, BinnedTrees):
            ensemble_path = files.generate_folder_path(folder, "ensemble")
            self.classifier.save(spark, ensemble_path)
            manifest["ensemble"] = ensemble_path.rpartition("/")[2]
        else:
            self.classifier.write().overwrite().save(f"{folder}/classifier")
        files.write_json(spark, f"{folder}/model.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrainedModel:
        """Load a model written by `save`."""
        name = read_saved_model_name(spark, folder)
        if name is None:
            raise FileNotFoundError(f"There is no completely saved model in {folder}")
        preprocessor = Preprocessor.load(spark, f"{folder}/preprocessing")
        if ensemble_dir := files.read_json(spark, f"{folder}/model.json").get(
            "ensemble"
        ):
            return cls(
                name, preprocessor, BinnedTrees.load(spark, f"{folder}/{ensemble_dir}")
            )
        return cls(name, preprocessor, PipelineModel.load(f"{folder}/classifier"))


@dataclass(frozen=True)
class Experiment:
    """A labelled dataset with an `in_holdout` flag, vectorized once and reused across fits.

    Preprocessing, class weights and models are fitted only on rows outside the holdout set.
    """

    preprocessor: Preprocessor
    vectors: DataFrame
    label_counts: Mapping[int, int]

    @classmethod
    def prepare(
        cls, rows: DataFrame, medians: Medians, key: str = "applicant_id"
    ) -> Experiment:
        """Fit the preprocessor and checkpoint the key, label, `in_holdout` and `features`."""
        train_df = rows.filter(~F.col("in_holdout"))
        label_counts = count_labels(train_df)
        if not any(label_counts.values()):
            raise ValueError("There are no labelled rows to learn from")
        preprocessor = Preprocessor.fit(train_df, medians)
        vectors = preprocessor.vectorize(rows).select(
            key, LABEL, "in_holdout", FEATURES
        )
        checkpointed_df = checkpoint_for_training(
            vectors, key, sum(label_counts.values())
        )
        return cls(preprocessor, checkpointed_df, label_counts)

    @classmethod
    def without_holdout(cls, rows: DataFrame, medians: Medians) -> Experiment:
        """Prepare an experiment that trains on all labelled rows."""
        return cls.prepare(rows.withColumn("in_holdout", F.lit(False)), medians)

    @property
    def train_rows(self) -> int:
        """The number of rows in the training split."""
        return sum(self.label_counts.values())

    @property
    def is_large(self) -> bool:
        """Whether the training set is large enough to fit trees on binned rows."""
        return self.train_rows * self.preprocessor.width > MOST_DENSE_ENTRIES

    def examples(self, *, holdout: bool = False) -> DataFrame:
        """Return the training or holdout split in MLlib format, with balanced class weights."""
        split_df = self.vectors.filter(F.col("in_holdout") == holdout)
        return to_training_examples(split_df, balanced_class_weight(self.label_counts))

    def binned(self, *, balanced: bool = False) -> AbstractContextManager[BinnedRows]:
        """Bin the training split and cache it for the duration of a `with` block.

        Bins have roughly equal row counts, or roughly equal class-weighted counts if `balanced`.
        """
        examples = (
            self.examples()
            if balanced
            else self.examples().withColumn("weight", F.lit(1.0))
        )
        return binned_rows(examples, self.preprocessor, self.train_rows)

    def fit(
        self, name: str, settings: TrainingSettings = DEFAULT_SETTINGS
    ) -> TrainedModel:
        """Fit one of `MODEL_NAMES`."""
        if name == LOGISTIC_REGRESSION:
            estimator = logistic_regression(settings, self.train_rows)
        elif self.is_large:
            with self.binned(balanced=name == RANDOM_FOREST) as rows:
                return self._grow(name, rows, settings)
        else:
            builders = {
                RANDOM_FOREST: _build_random_forest,
                BOOSTED_TREES: _build_boosted_trees,
            }
            estimator = Pipeline(stages=[builders[name](settings)])
        return TrainedModel(name, self.preprocessor, estimator.fit(self.examples()))

    def fit_all(
        self, settings: TrainingSettings = DEFAULT_SETTINGS
    ) -> dict[str, TrainedModel]:
        """Fit all of `MODEL_NAMES`.

        Large training sets are fitted sequentially. If run concurrently, each short boosting pass
        would wait for the forest's long tasks, and blocks would be cached on whichever executors
        happened to be free.
        """
        if self.is_large:
            return {name: self.fit(name, settings) for name in MODEL_NAMES}
        fit = partial(self.fit, settings=settings)
        return dict(
            zip(
                MODEL_NAMES,
                fit_in_parallel(self.vectors.sparkSession, fit, MODEL_NAMES),
            )
        )

    def predict(self, **models: TrainedModel) -> DataFrame:
        """Score all rows, adding one probability column per model, named after its keyword."""
        scored_df = self.vectors
        for name, model in models.items():
            scored_df = apply_classifier(model.classifier, scored_df, name)
        return scored_df.drop(FEATURES)

    def _grow(
        self, name: str, rows: BinnedRows, settings: TrainingSettings
    ) -> TrainedModel:
        trainers = {
            RANDOM_FOREST: partial(
                fit_forest,
                class_weights=[
                    self.train_rows / (2 * self.label_counts[n] or 1) for n in (0, 1)
                ],
                trees=settings.forest_trees,
                depth=settings.forest_depth,
                features_per_node=math.ceil(math.sqrt(self.preprocessor.width)),
            ),
            BOOSTED_TREES: partial(
                fit_boosted_trees,
                rounds=settings.boosting_rounds,
                depth=settings.boosting_depth,
                rate=settings.boosting_rate,
                share=settings.boosting_sample,
            ),
        }
        common_params = {
            "smallest_leaf_rows": settings.smallest_leaf_rows,
            "seed": settings.seed,
        }
        return TrainedModel(
            name, self.preprocessor, trainers[name](rows, **common_params)
        )


def logistic_regression(settings: TrainingSettings, total_weight: float) -> Pipeline:
    """Build an L2-regularized logistic regression pipeline.

    The objective is the weighted sum of log losses plus `penalty` times half the squared L2 norm.
    MLlib minimizes the weighted mean, so the penalty is divided by the total weight.
    """
    estimator = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=settings.penalty / total_weight,
        standardization=False,
        maxIter=settings.logistic_iterations,
        tol=1e-4,
        **_OUTPUT_PARAMS,
    )
    return Pipeline(stages=[estimator])


def _build_random_forest(settings: TrainingSettings) -> RandomForestClassifier:
    """Build a class-weighted random forest that samples sqrt(num_features) features per split."""
    return RandomForestClassifier(
        weightCol="weight",
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        minInstancesPerNode=settings.smallest_leaf_rows,
        featureSubsetStrategy="sqrt",
        seed=settings.seed,
        # Cache node IDs to avoid traversing from the root, and split many nodes per pass.
        cacheNodeIds=True,
        maxMemoryInMB=512,
        **_OUTPUT_PARAMS,
    )


def _build_boosted_trees(settings: TrainingSettings) -> GBTClassifier:
    """Build an unweighted gradient-boosted tree classifier with log loss."""
    estimator = GBTClassifier(
        maxIter=settings.boosting_rounds,
        maxDepth=settings.boosting_depth,
        minInstancesPerNode=settings.smallest_leaf_rows,
        stepSize=settings.boosting_rate,
        subsamplingRate=settings.boosting_sample,
        featureSubsetStrategy=str(float(settings.boosting_sample)),
        seed=settings.seed,
    )
    # The GBTClassifier constructor does not accept all of the output column params.
    for param_name, column in _OUTPUT_PARAMS.items():
        estimator.set(estimator.getParam(param_name), column)
    return estimator


def to_training_examples(vectors: DataFrame, weight: Column) -> DataFrame:
    """Select the `features`, `label` and `weight` columns that MLlib classifiers expect."""
    label = F.col(LABEL).cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    return vectors.select(FEATURES, label, weight.alias("weight"))


def apply_classifier(
    classifier: PipelineModel | BinnedTrees, vectors: DataFrame, name: str
) -> DataFrame:
    """Score the `features` column and add the probability of label 1 as column `name`."""
    if isinstance(classifier, BinnedTrees):
        return vectors.drop(name).withColumn(name, classifier.probability())
    probability = vector_to_array(F.col(_OUTPUT_PARAMS["probabilityCol"]))[1]
    passthrough_cols = [column for column in vectors.columns if column != name]
    return classifier.transform(vectors).select(
        *passthrough_cols, probability.alias(name)
    )


def checkpoint_for_training(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Repartition by `key`, sort within partitions and checkpoint.

    Partitions are sized for many short passes, using `count` as the approximate row count. MLlib
    sampling depends on partition and row position, so the partitioning is determined only by the
    data, not by the source files or the cluster size.
    """
    base_partitions = min(_FEW_TASKS, math.ceil(count / _FEWEST_TASK_ROWS))
    num_partitions = max(2, base_partitions, math.ceil(count / _MOST_TASK_ROWS))
    return checkpoint_dataframe(
        rows.repartition(num_partitions, key).sortWithinPartitions(key)
    )


def fit_in_parallel(
    spark: SparkSession, fit: Callable[[_Item], _Result], items: Iterable[_Item]
) -> list[_Result]:
    """Run independent fits concurrently, as one alone leaves the cluster idle between jobs."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), item) for item in items
        ]
        return [future.result() for future in futures]


def read_saved_model_name(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the model in `folder`, or None if it is missing or incomplete."""
    manifest = files.read_json(spark, f"{folder}/model.json") or {}
    return manifest["name"] if manifest.get("complete") else None


def invalidate_saved_model(spark: SparkSession, folder: str) -> None:
    """Mark the model in `folder` incomplete so it cannot be loaded while being overwritten."""
    if read_saved_model_name(spark, folder):
        files.write_json(spark, f"{folder}/model.json", {"complete": False})
