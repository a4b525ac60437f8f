"""Fixtures shared by all tests."""

import os
import re
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests import awkward_tables
from tests.builders import to_sorted_tuples, write_tables
from vestline import scaling
from vestline.session import build_session
from vestline.sources.store import Store

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path to a realistic dataset that is small enough to check by brute force."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write the small edge-case dataset and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.EDGE_CASE_TABLES
    )


@pytest.fixture(params=["sample", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def dying_at_commit(monkeypatch):
    """Return a context manager that simulates a crash just before or after a commit to a table."""

    @contextmanager
    def simulate_crash(table, after=False):
        original_publish = Store.publish

        def publish_with_crash(self, *drafts):
            should_crash = any(draft.table is table and draft.added for draft in drafts)
            if after or not should_crash:
                original_publish(self, *drafts)
            if should_crash:
                raise ConnectionError("simulated crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(Store, "publish", publish_with_crash)
            yield

    return simulate_crash


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def contract_join_widths(spark, monkeypatch, configure, capsys):
    """Disable broadcast joins, limit tasks to ten rows, and record all subsequent joins.

    Returns a function that takes a join type and returns the partition counts of those joins'
    shuffles on ``contract_no`` and ``value_date``.
    """
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(scaling, "MAX_ROWS_HELD", 10)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataframe_cls = type(spark.range(0))
    recorded_joins = []
    original_join = dataframe_cls.join

    def join_and_record(self, other, on=None, how=None):
        joined_df = original_join(self, other, on, how)
        recorded_joins.append((how, joined_df))
        return joined_df

    def get_partition_counts(join_type):
        capsys.readouterr()
        for how, joined_df in recorded_joins:
            if how == join_type:
                joined_df.explain()
        shuffle_pattern = (
            r"Exchange hashpartitioning\(contract_no#\w+, value_date#\w+, (\d+)\)"
        )
        return set(map(int, re.findall(shuffle_pattern, capsys.readouterr().out)))

    monkeypatch.setattr(dataframe_cls, "join", join_and_record)
    return get_partition_counts


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a query on the tables passed by keyword; all others are empty."""

    def run_query(query, *columns, **rows_by_name):
        rows_by_table = {
            table: rows_by_name.pop(table.name, [])
            for table in awkward_tables.EDGE_CASE_TABLES
        }
        assert not rows_by_name
        result = to_sorted_tuples(
            query(spark, write_tables(tmp_path, rows_by_table)), *columns
        )
        return [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in r)
            for r in result
        ]

    return run_query
