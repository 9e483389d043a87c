"""Test version history edge cases and shuffle behaviour."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.building import BASE_TIMESTAMP, applicant, table
from tests.comparing import assert_same_rows, compute_expected_table
from thinfile.plans.intake.history import VersionHistory, merge_history_updates
from thinfile.sources.keyed_table import KeyedTable
from thinfile.sources.tables import read_table, create_local_dataframe


def update(update_id, applicant_id, offset_secs, is_deleted=False):
    timestamp = (
        None if offset_secs is None else BASE_TIMESTAMP + timedelta(seconds=offset_secs)
    )
    return applicant(
        applicant_id, update_id=update_id, updated_at=timestamp, is_deleted=is_deleted
    )


def get_validity_periods(history_df):
    """Return each version with its validity period in seconds since BASE_TIMESTAMP."""
    start = int(BASE_TIMESTAMP.timestamp())
    bounds = (
        (F.unix_seconds(name) - start).alias(name)
        for name in ("valid_from", "valid_to")
    )
    return history_df.select("applicant_id", "version_no", "update_id", *bounds)


@pytest.fixture
def started(spark, small_data, tmp_path):
    history = VersionHistory(spark, str(tmp_path))
    history.start(read_table(spark, small_data, "applicants"))
    return history


def test_merge_handles_nulls_duplicates_and_empty_batches(spark, tmp_path):
    applicants = table(
        spark, "applicants", map(applicant, [1, 1, 2, 2, 3, 4, None])
    ).coalesce(1)
    updates = [
        update(1, 1, 10),
        update(2, 3, None),
        update(3, 4, 10, None),
        update(4, 4, 20),
    ]
    updates += [update(5, None, 10), update(6, None, 20), update(7, 5, 10, True)]
    updates += [update(None, 6, 10), update(8, 6, 10), update(None, 6, 20)]
    expected = [
        (1, 1, None, None, 10),
        (1, 2, 1, 10, None),
        (2, 1, None, None, None),
        (2, 1, None, None, None),
        (3, 1, 2, None, None),
        (4, 1, None, None, 10),
        (4, 2, 4, 20, None),
        (6, 1, 8, 10, 20),
        (6, 2, None, 20, None),
        (None, 1, None, None, None),
        (None, 1, 5, 10, 20),
        (None, 2, 6, 20, None),
    ]
    for batch in (updates * 2, [], updates):
        history = merge_history_updates(
            applicants, table(spark, "applicant_updates", batch), str(tmp_path)
        )
        actual = get_validity_periods(history)
        assert_same_rows(
            actual,
            create_local_dataframe(spark, expected, actual.schema.simpleString()),
        )


def test_merge_uses_one_shuffle_and_sort_for_ties_periods_and_version_numbers(
    spark, small_data, started, monkeypatch, capsys
):
    monkeypatch.setattr(KeyedTable, "upsert", lambda _, df: df.explain())
    started.merge(read_table(spark, small_data, "applicant_updates"))
    last_stage = capsys.readouterr().out.partition("Exchange")[0]
    assert all(
        expr in last_stage for expr in ("max_by(", "last(valid_from", "sum(versions")
    )
    assert last_stage.count("Sort [") == 1


def test_read_after_single_merge_avoids_shuffle(spark, small_data, started, capsys):
    updates = read_table(spark, small_data, "applicant_updates")
    started.merge(updates.filter("update_id % 2 = 0"))
    started.read().explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out

    started.merge(updates.filter("update_id % 2 = 1"))
    assert_same_rows(
        started.read(), compute_expected_table("applicant_version_history", small_data)
    )
