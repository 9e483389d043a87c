"""Test that every query with a SQL spec returns the same rows as that spec."""

import pytest

from tests.comparing import assert_same_rows, compute_expected_table
from thinfile import sql_specs
from thinfile.queries import QUERIES

pytestmark = pytest.mark.parametrize("name", list(filter(sql_specs.exists, QUERIES)))


def assert_matches_sql(spark, name, data_dir):
    assert_same_rows(
        QUERIES[name](spark, data_dir), compute_expected_table(name, data_dir)
    )


def test_matches_sql_on_sample_tables(spark, small_data, name):
    assert_matches_sql(spark, name, small_data)


@pytest.mark.usefixtures("rough_cluster")
def test_matches_sql_on_edge_case_tables_without_broadcasts(spark, awkward_data, name):
    assert_matches_sql(spark, name, awkward_data)


def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(spark, name, empty_data)
