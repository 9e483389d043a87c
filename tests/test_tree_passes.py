"""Tests for the per-task logic in each pass of the tree learners."""

import gc
import weakref

import numpy as np

from tests.borrowers import make_labelled_applicants
from tests.building import settings
from thinfile.models import binning, boosting, forest
from thinfile.models.binned_trees import Tree
from thinfile.models.binning import BINS, Binning
from thinfile.models.classifiers import TrainingSettings
from thinfile.plans.training.preparation import prepare_experiment

SAMPLE_BINNING = Binning([list(range(BINS - 1))] * 3, [2, 5])


def random_block(block_id, num_rows):
    """Generate a block of random bin codes and labels, seeded by the block ID."""
    rng = np.random.default_rng(block_id)
    codes = np.array(
        [rng.integers(size, size=num_rows) for size in SAMPLE_BINNING.sizes], np.uint8
    )
    return block_id, codes, rng.integers(2, size=num_rows, dtype=np.int8)


def test_worker_gc_skips_library_objects_but_collects_new_cycles(spark):
    def run_two_passes(_):
        binning.settle_worker()

        class Cyclic:
            pass

        binning.settle_worker()
        cyclic_ref = weakref.ref(Cyclic)
        del Cyclic
        gc.collect()
        return len(gc.get_objects()), cyclic_ref() is None

    [(tracked_count, is_collected)] = (
        spark.sparkContext.parallelize([0], 1).map(run_two_passes).collect()
    )
    assert tracked_count <= binning._MAX_TRACKED_OBJECTS
    assert is_collected


def test_small_forest_counts_shuffle_as_uint8_and_sum_without_overflow():
    block = _, codes, labels = random_block(0, 400)
    active_trees = {0: (Tree.of_leaves([0.5]), np.array([[1, 4]], np.uint8))}
    [(_, counts)] = forest._compute_tree_histograms(
        SAMPLE_BINNING, False, 0, active_trees, [block]
    )
    expected = np.array(
        [
            [
                mask.sum(),
                *np.bincount(codes[1, mask], minlength=BINS),
                codes[3, mask].sum(),
            ]
            for mask in (labels == 0, labels == 1)
        ]
    )
    assert counts.dtype == np.uint8
    assert forest._add_counts(counts, counts).tolist() == (2 * expected).tolist()


def test_small_node_histograms_are_exact_and_use_coalesced_blocks(monkeypatch):
    original_histograms = boosting._histograms
    block_sizes = []

    def histograms_spy(*args):
        block_sizes.append(len(args[-1]))
        return original_histograms(*args)

    monkeypatch.setattr(boosting, "_histograms", histograms_spy)
    monkeypatch.setattr(boosting, "settle_worker", lambda: None)
    blocks = [random_block(block_id, 60_000) for block_id in range(10)]
    stump = Tree(
        1, *np.array([[0, 0, 0], [28, 1, 1], [BINS, 0, 0], [1, 1, 2]]), np.zeros(3)
    )
    scored = [(block, np.zeros(60_000)) for block in blocks]
    [sums] = boosting._compute_residual_histograms(
        SAMPLE_BINNING, 1, 0, 0, [], stump, np.array([2]), scored
    )

    _, codes, labels = map(np.hstack, zip(*blocks))
    in_node = codes[0] >= 28
    for actual, weights in zip(sums[:, 0], (in_node, in_node * (2 * labels - 1))):
        assert actual.tolist() == [
            x for column in codes for x in np.bincount(column, weights)
        ]
    assert len(block_sizes) == 2 and max(block_sizes) <= binning._BLOCK_ROWS


def test_coalescing_arrow_batches_preserves_predictions(
    spark, large_training, monkeypatch
):
    experiment = prepare_experiment(make_labelled_applicants(spark, 500))
    model = experiment.fit("boosted_trees", TrainingSettings(boosting_rounds=2))
    expected = sorted(experiment.predict(probability=model).collect())
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 100)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert sorted(experiment.predict(probability=model).collect()) == expected
