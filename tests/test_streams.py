"""Tests that streaming results are independent of file batching, ordering and replay."""

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    MORTALITY_BASIS_ROWS,
    NON_CONVERGING_RATES,
    contract_text,
    make_csv_rows,
    write_inbox_file,
    make_dataframe,
    make_quote_lines,
    to_sorted_tuples,
)
from vestline import tables
from vestline.sources.parquet import TableFolder
from vestline.streaming import cashflows, curves
from vestline.tables import CONTRACT_LINES, CONTRACT_SNAPSHOTS, QUOTE_LINES, SWAP_QUOTES

VALUE_DATE = "2025-12-31"


@pytest.fixture
def given(spark, sample):
    return TableFolder(spark, sample)


@pytest.fixture
def run_roughly(spark, given, tmp_path, dying_at_commit):
    """Stream the files in three interleaved batches, crashing once before and once after a commit."""

    def run(start_stream, source_table, target_table):
        lines = [
            tuple(row.values())
            for row in pq.read_table(given.path(source_table)).to_pylist()
        ]
        file_ids = sorted({line[0] for line in lines})

        def write_batch(batch_index):
            batch_file_ids = set(file_ids[batch_index::3])
            return write_inbox_file(
                spark,
                tmp_path / "inbox",
                [line for line in lines if line[0] in batch_file_ids],
            )

        inbox = write_batch(1)
        with dying_at_commit(target_table):
            start_stream(inbox).awaitTermination()
        with dying_at_commit(target_table, after=True):
            start_stream(inbox).awaitTermination()
        write_batch(2)
        write_batch(0)
        start_stream(inbox).awaitTermination()

    return run


def test_quote_set_is_not_refitted_on_late_quotes(
    spark, store, tmp_path, dying_at_commit
):
    initial_lines = make_quote_lines(VALUE_DATE, "AA", NON_CONVERGING_RATES) + [
        f"{VALUE_DATE};BB2;0.02",
        f"{VALUE_DATE};CC7;0.02",
    ]
    inbox = write_inbox_file(
        spark, tmp_path / "inbox", make_csv_rows(1, *initial_lines)
    )
    with dying_at_commit(tables.CURVE_POINTS, after=True):
        curves.start_curve_build_stream(store, inbox).awaitTermination()
    full_sets = [
        line
        for swap_id in ("AA", "BB", "CC")
        for line in make_quote_lines(VALUE_DATE, swap_id)
    ]
    write_inbox_file(spark, tmp_path / "inbox", make_csv_rows(2, *full_sets))
    curves.start_curve_build_stream(store, inbox).awaitTermination()
    store = store.reopen()
    assert to_sorted_tuples(store.read(tables.CURVE_ATTEMPTS)) == [
        (VALUE_DATE, "AA", 1, 4, None),
        (VALUE_DATE, "BB", 1, 1, 0),
        (VALUE_DATE, "CC", 2, 4, 1),
    ]
    counts = store.read(tables.CURVE_POINTS).groupBy("projection_id").count()
    assert to_sorted_tuples(counts) == [(0, 1801), (1, 1801)]
    assert (
        to_sorted_tuples(store.read(tables.CURVE_HEADERS), "last_updated")
        == [("2026-01-05",)] * 2
    )


def test_cash_flows_use_latest_snapshot_per_contract(spark, store, tmp_path):
    def make_sure_product_line(contract_no, *args, **overrides):
        return contract_text(contract_no, *args, table_code="SURE", **overrides)

    basis = make_dataframe(spark, tables.MORTALITY_BASIS, MORTALITY_BASIS_ROWS)
    for lines in (
        make_csv_rows(
            2,
            make_sure_product_line(1),
            make_sure_product_line(2),
            make_sure_product_line(3),
            make_sure_product_line(4),
        ),
        make_csv_rows(
            3,
            make_sure_product_line(1, guarantee=5),
            make_sure_product_line(2, "2025-11-30", guarantee=5),
            make_sure_product_line(3, sex=None),
        ),
        make_csv_rows(1, make_sure_product_line(1, guarantee=7)),
    ):
        inbox = write_inbox_file(spark, tmp_path / "inbox", lines)
        cashflows.start_cashflow_update_stream(store, inbox, basis).awaitTermination()
    totals = store.reopen().read(tables.CASHFLOWS).groupBy("contract_no").sum("benefit")
    assert to_sorted_tuples(totals) == [(1, 60), (2, 1200), (4, 1200)]


def test_cash_flow_files_are_clustered_by_contract_no(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("vestline.scaling.MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr("vestline.scaling.MAX_ROWS_PER_TASK", 300)
    basis = make_dataframe(spark, tables.MORTALITY_BASIS, MORTALITY_BASIS_ROWS)
    files_per_run = []
    for file_id, contract_nos in enumerate([range(200), range(10)]):
        inbox = write_inbox_file(
            spark,
            tmp_path / "inbox",
            make_csv_rows(file_id, *map(contract_text, contract_nos)),
        )
        cashflows.start_cashflow_update_stream(store, inbox, basis).awaitTermination()
        files_per_run.append(set(store.reopen().read(tables.CASHFLOWS).inputFiles()))
    assert len(files_per_run[0]) >= 8 and len(files_per_run[0] - files_per_run[1]) <= 2
