"""Tests for store commits, upserts and table initialization."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    populate_store,
    make_flat_curve_points,
    make_dataframe,
    make_curve_header,
    snapshot,
    to_sorted_tuples,
)
from vestline import scaling
from vestline.jobs import upkeep
from vestline.session import shared_folder
from vestline.sources.store import (
    Append,
    ConcurrentCommitError,
    Replace,
    Store,
    Upsert,
    read_tables,
)
from vestline.tables import (
    CASHFLOWS,
    CONTRACT_SNAPSHOTS,
    CORE_TABLES,
    CURVE_HEADERS,
    CURVE_POINTS,
)


def make_snapshots_df(spark, *rows):
    return make_dataframe(spark, CONTRACT_SNAPSHOTS, rows)


def count_rows_per_file(store):
    file_counts = store.read(CONTRACT_SNAPSHOTS).groupBy("_metadata.file_path").count()
    return [row["count"] for row in file_counts.collect()]


def get_parquet_size_bytes(folder):
    return sum(file.stat().st_size for file in folder.rglob("*.parquet"))


def test_failed_write_aborts_entire_commit(spark, store):
    points = make_dataframe(spark, CURVE_POINTS, make_flat_curve_points(0, [0]))
    headers = make_dataframe(
        spark, CURVE_HEADERS, [make_curve_header(0, "2025-12-31", "AB")]
    )
    failing_headers = headers.withColumn("alpha", F.raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        store.commit(
            Append(CURVE_POINTS, points), Append(CURVE_HEADERS, failing_headers)
        )
    assert store.reopen().read(CURVE_POINTS).isEmpty()


def test_reader_has_snapshot_isolation_during_replace(spark, store):
    populate_store(store, {CONTRACT_SNAPSHOTS: [snapshot(1)]})
    reader = store.reopen()
    store.commit(Replace(CONTRACT_SNAPSHOTS, make_snapshots_df(spark, snapshot(2))))
    assert to_sorted_tuples(reader.read(CONTRACT_SNAPSHOTS), "contract_no") == [(1,)]
    assert to_sorted_tuples(
        *read_tables(spark, store.root, CONTRACT_SNAPSHOTS), "contract_no"
    ) == [(2,)]


def test_conflicting_concurrent_commit_is_rejected(store):
    other_writer = store.reopen()
    populate_store(store, {CONTRACT_SNAPSHOTS: [snapshot(1)]})
    with pytest.raises(ConcurrentCommitError):
        populate_store(other_writer, {CONTRACT_SNAPSHOTS: [snapshot(2)]})
    assert to_sorted_tuples(store.reopen().read(CONTRACT_SNAPSHOTS), "contract_no") == [
        (1,)
    ]


def test_concurrent_writes_to_unrelated_tables_do_not_conflict(store):
    other_writer = store.reopen()
    populate_store(store, {CONTRACT_SNAPSHOTS: [snapshot(1)]})
    populate_store(other_writer, {CURVE_POINTS: make_flat_curve_points(0, [0])})
    latest = store.reopen()
    assert (
        latest.read(CONTRACT_SNAPSHOTS).count()
        == latest.read(CURVE_POINTS).count()
        == 1
    )


def test_commit_is_rejected_if_input_table_changed_since_read(store):
    other_writer = store.reopen()
    other_writer.read(CURVE_HEADERS)
    populate_store(store, {CURVE_HEADERS: [make_curve_header(0, "2025-12-31", "AB")]})
    with pytest.raises(ConcurrentCommitError, match="curve_headers"):
        populate_store(other_writer, {CURVE_POINTS: make_flat_curve_points(0, [0])})


def test_reopen_loads_latest_version(store):
    for version, table in enumerate(CORE_TABLES, start=1):
        store.create(table)
        assert store.reopen().version == version


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path / "odd name 100% [x]"))
    populate_store(store, {CONTRACT_SNAPSHOTS: [snapshot(1)]})
    untouched_files = set(store.read(CONTRACT_SNAPSHOTS).inputFiles())
    store.commit(
        Append(
            CONTRACT_SNAPSHOTS,
            make_snapshots_df(spark, snapshot(2), snapshot(3)).coalesce(1),
        )
    )
    store.commit(
        Upsert(
            CONTRACT_SNAPSHOTS,
            make_snapshots_df(spark, snapshot(3, sex=None), snapshot(4)),
        )
    )
    merged_df = store.read(CONTRACT_SNAPSHOTS)
    assert to_sorted_tuples(merged_df, "contract_no", "sex") == [
        (1, "M"),
        (2, "M"),
        (3, None),
        (4, "M"),
    ]
    assert untouched_files < set(merged_df.inputFiles())


def test_initialize_creates_typed_tables_and_preserves_existing_rows(spark, store):
    upkeep.initialize_tables(
        store, {CONTRACT_SNAPSHOTS: make_snapshots_df(spark, snapshot(1))}
    )
    upkeep.initialize_tables(
        store,
        {
            CONTRACT_SNAPSHOTS: make_snapshots_df(
                spark, snapshot(1, sex="F"), snapshot(2)
            )
        },
    )
    assert store.create_views() == [table.name for table in CORE_TABLES]
    assert to_sorted_tuples(
        spark.table("contract_snapshots"), "contract_no", "sex"
    ) == [(1, "M"), (2, "M")]
    for table in CORE_TABLES:
        assert dict(spark.table(table.name).dtypes) == table.stored_columns


@pytest.mark.parametrize(
    "rows", [[snapshot(None)], [snapshot(1), snapshot(1), snapshot(2)]]
)
def test_initialize_rejects_null_and_duplicate_keys(spark, store, rows):
    with pytest.raises(upkeep.KeyConstraintError, match="contract_snapshots"):
        upkeep.initialize_tables(
            store, {CONTRACT_SNAPSHOTS: make_snapshots_df(spark, *rows)}
        )
    assert store.reopen().read(CONTRACT_SNAPSHOTS).isEmpty()


def test_compaction_preserves_rows_and_reduces_file_count(store):
    for contract_no in range(3):
        populate_store(store, {CONTRACT_SNAPSHOTS: [snapshot(contract_no)]})
    original_df = store.read(CONTRACT_SNAPSHOTS)
    assert upkeep.find_orphan_files(store, CONTRACT_SNAPSHOTS).isEmpty()
    upkeep.compact_table(store, CONTRACT_SNAPSHOTS)
    assert to_sorted_tuples(store.read(CONTRACT_SNAPSHOTS)) == to_sorted_tuples(
        original_df
    )
    assert len(store.read(CONTRACT_SNAPSHOTS).inputFiles()) == 1
    assert upkeep.find_orphan_files(store, CONTRACT_SNAPSHOTS).count() == len(
        original_df.inputFiles()
    )


def test_smooth_curves_compress_losslessly_below_seven_bytes_per_point(
    spark, store, tmp_path
):
    points = spark.range(0, 50 * 1801, 1, 1).selectExpr(
        "id DIV 1801 AS projection_id",
        "int(id % 1801) AS month",
        "month / 12 AS maturity",
        "CAST(0.0345 - 1 / (50 + projection_id / 7 + maturity) AS decimal(18,12)) AS spot_value",
        "CAST(pow(1 + spot_value, -maturity) AS decimal(18,12)) AS price",
    )
    store.commit(Append(CURVE_POINTS, points))
    assert points.exceptAll(store.read(CURVE_POINTS)).isEmpty()
    assert get_parquet_size_bytes(tmp_path) < 7 * points.count()


def test_cash_flows_compress_losslessly_below_eight_bytes_per_row(
    spark, store, tmp_path
):
    cash_flows = spark.range(0, 90_000, 1, 1).selectExpr(
        "id DIV 301 AS contract_no",
        "DATE '2025-12-31' AS value_date",
        "int(id % 301 + contract_no) AS month",
        "1000 * exp(-id / 1e5) AS benefit",
    )
    store.commit(Replace(CASHFLOWS, cash_flows))
    assert cash_flows.exceptAll(store.read(CASHFLOWS)).isEmpty()
    assert get_parquet_size_bytes(tmp_path) < 8 * cash_flows.count()


def test_initialize_limits_rows_sorted_per_task(spark, store, monkeypatch):
    monkeypatch.setattr(scaling, "MAX_ROWS_HELD", 20)
    upkeep.initialize_tables(
        store,
        {CONTRACT_SNAPSHOTS: make_snapshots_df(spark, *map(snapshot, range(240)))},
    )
    row_counts = count_rows_per_file(store)
    assert sum(row_counts) == 240 and max(row_counts) <= 25


@pytest.mark.parametrize("broadcast_bytes", [scaling.MAX_BROADCAST_BYTES, 0])
def test_upsert_limits_rows_sorted_per_task(spark, store, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(scaling, "MAX_ROWS_HELD", 20)
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", broadcast_bytes)
    existing_df, updates_df = (
        make_snapshots_df(spark, *map(snapshot, ids))
        for ids in (range(200), range(190, 240))
    )
    store.commit(Append(CONTRACT_SNAPSHOTS, existing_df.coalesce(1)))
    store.commit(Upsert(CONTRACT_SNAPSHOTS, updates_df))
    assert to_sorted_tuples(store.read(CONTRACT_SNAPSHOTS), "contract_no") == [
        (n,) for n in range(240)
    ]
    assert max(count_rows_per_file(store)) <= 25


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    # Stub a SparkSession running on a cluster.
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert [shared_folder(session)] == checkpoint_dirs == ["hdfs:///work"]
