"""Test that each query with a reference SQL statement returns the same rows as that statement."""

import pytest

from tests import awkward_tables
from tests.builders import write_tables
from tests.comparing import assert_same_rows, run_sql
from vestline.plans.catalogue import named_queries, sql_statements

QUERIES = named_queries()
SQL_STATEMENTS = sql_statements()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, folder, name):
    expected = run_sql(SQL_STATEMENTS[name], folder)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, folder).toArrow(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, tmp_path, name):
    empty_tables_dir = write_tables(
        tmp_path, dict.fromkeys(awkward_tables.EDGE_CASE_TABLES, [])
    )
    expected_row_counts = {"set_up_store": 5, "approx_cashflow_ladder": 150}
    assert len(
        QUERIES[name](spark, empty_tables_dir).collect()
    ) == expected_row_counts.get(name, 0)
