"""Streaming jobs, each run on a scratch store until all input in a folder has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestline.operators.curve_versions import next_projection_id, with_point_totals
from vestline.operators.projection import contract_totals
from vestline.scaling import broadcast_if_small
from vestline.sources.inbox import LineTable
from vestline.sources.parquet import TableFolder
from vestline.sources.store import create_scratch_store
from vestline.streaming import cashflows, curves, loads
from vestline.tables import (
    CASHFLOWS,
    CONTRACT_KEY,
    CONTRACT_LINES,
    CONTRACT_SNAPSHOTS,
    CURVE_ATTEMPTS,
    CURVE_HEADERS,
    CURVE_KEY,
    CURVE_PAIRS,
    CURVE_POINTS,
    GOVERNING_CONTRACTS,
    MORTALITY_BASIS,
    QUOTE_LATENESS,
    QUOTE_LINES,
    SHEET_LINES,
    SWAP_QUOTES,
    VERDICT_LOG,
)


def stream_swap_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the quote files into the store and return the quote history."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, SWAP_QUOTES)
    loads.follow_quotes(
        store, LineTable(spark, source.path(QUOTE_LINES))
    ).awaitTermination()
    return store.reopen().read(SWAP_QUOTES)


def stream_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the contract files into the store and return each snapshot with its source file."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CONTRACT_SNAPSHOTS)
    loads.follow_contracts(
        store, LineTable(spark, source.path(CONTRACT_LINES))
    ).awaitTermination()
    return store.reopen().read(CONTRACT_SNAPSHOTS, bookkeeping=True)


def stream_regulator_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sheets into the store and return the points of each delivered regulator curve."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CURVE_HEADERS, CURVE_POINTS)
    first_new_id = next_projection_id(
        store.read(CURVE_HEADERS), store.read(CURVE_POINTS)
    )
    loads.follow_sheets(
        store, LineTable(spark, source.path(SHEET_LINES))
    ).awaitTermination()
    store = store.reopen()
    loaded_headers = store.read(CURVE_HEADERS, bookkeeping=True).where(
        F.col("file_id").isNotNull()
    )
    return (
        store.read(CURVE_POINTS)
        .join(broadcast_if_small(loaded_headers), "projection_id")
        .withColumn("is_new", F.col("projection_id") >= first_new_id)
        .select(*CURVE_KEY, "month", "projection_id", "is_new", "alpha", "spot_value")
    )


def stream_curve_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Build curves in an empty store as the first usable quotes for each set arrive."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source)
    curves.start_curve_build_stream(
        store, LineTable(spark, source.path(QUOTE_LINES))
    ).awaitTermination()
    store = store.reopen()
    built_curves = with_point_totals(
        store.read(CURVE_HEADERS), store.read(CURVE_POINTS)
    )
    return (
        store.read(CURVE_ATTEMPTS)
        .join(built_curves, CURVE_KEY, "left")
        .select(
            *CURVE_KEY,
            "file_id",
            "n_tenors",
            F.col("alpha").cast("double"),
            "price_sum"
        )
    )


def stream_curve_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verify stored model curves and return the log, with one verdict per incoming sheet column."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CURVE_HEADERS, CURVE_POINTS)
    inbox = LineTable(spark, source.path(SHEET_LINES))
    curves.start_curve_verdict_stream(
        store, inbox, source.read(CURVE_PAIRS)
    ).awaitTermination()
    return store.reopen().read(VERDICT_LOG)


def stream_cashflow_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Stream cash-flow updates and return each delivered contract's effective record and totals."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source)
    inbox = LineTable(spark, source.path(CONTRACT_LINES))
    cashflows.start_cashflow_update_stream(
        store, inbox, source.read(MORTALITY_BASIS)
    ).awaitTermination()
    store = store.reopen()
    return (
        store.read(GOVERNING_CONTRACTS)
        .join(contract_totals(store.read(CASHFLOWS)), CONTRACT_KEY, "left")
        .select(*CONTRACT_KEY, "file_id", "n_months", "total_benefit")
        .fillna(0)
    )


def stream_quote_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of malformed and late quote lines per swap id."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source)
    loads.follow_quote_lateness(
        store, LineTable(spark, source.path(QUOTE_LINES))
    ).awaitTermination()
    return store.reopen().read(QUOTE_LATENESS)
