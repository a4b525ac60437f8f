"""End-to-end batch job runs, each on a scratch store seeded from a folder of tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestline.functions.codes import is_regulator_curve
from vestline.jobs import (
    cashflows,
    curves,
    daily,
    learning,
    loads,
    upkeep,
    verification,
)
from vestline.models.representatives import yearly_benefits
from vestline.operators.curve_versions import (
    get_request_statuses,
    with_point_totals,
    join_points,
)
from vestline.operators.projection import contract_totals, select_projectable
from vestline.sources.feeds import CONTRACT_FEED, QUOTE_FEED
from vestline.sources.inbox import LineTable
from vestline.sources.parquet import TableFolder
from vestline.sources.store import Store, create_scratch_store
from vestline.tables import (
    BENEFIT_REPLIES,
    CASHFLOWS,
    CONTRACT_KEY,
    CONTRACT_LINES,
    CONTRACT_SNAPSHOTS,
    CURVE_HEADERS,
    CURVE_KEY,
    CURVE_PAIRS,
    CURVE_POINTS,
    CURVE_REPLIES,
    CURVE_REQUESTS,
    CURVE_VERDICTS,
    KEYED_TABLES,
    MORTALITY_BASIS,
    QUOTE_LINES,
    REPRESENTATIVE_CONTRACTS,
    SHEET_LINES,
    SWAP_QUOTES,
)


def set_up_store(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a store twice from the source tables and return its row and key counts."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source)
    seed_tables = {table: source.read(table) for table in KEYED_TABLES}
    upkeep.initialize_tables(store, seed_tables)
    upkeep.initialize_tables(store, seed_tables)
    return upkeep.compute_table_counts(store)


def scan_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the quote files and return each line, parsed or flagged as malformed."""
    source = TableFolder(spark, folder)
    inbox = LineTable(spark, source.path(QUOTE_LINES))
    return loads.stage_for_review(create_scratch_store(source), inbox, QUOTE_FEED).drop(
        "fault", "path"
    )


def scan_contract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the contract files and return each line, parsed or flagged as malformed."""
    source = TableFolder(spark, folder)
    inbox = LineTable(spark, source.path(CONTRACT_LINES))
    return loads.stage_for_review(
        create_scratch_store(source), inbox, CONTRACT_FEED
    ).drop("fault", "path")


def load_swap_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered quote files and return the quote history."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, SWAP_QUOTES)
    loads.load_quote_files(store, LineTable(spark, source.path(QUOTE_LINES)))
    return store.read(SWAP_QUOTES)


def load_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered contract files and return the contract snapshots."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CONTRACT_SNAPSHOTS)
    loads.load_contract_files(store, LineTable(spark, source.path(CONTRACT_LINES)))
    return store.read(CONTRACT_SNAPSHOTS)


def build_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Build curves for all pending quote sets and return their stored monthly points."""
    store = create_scratch_store(
        TableFolder(spark, folder), SWAP_QUOTES, CURVE_HEADERS, CURVE_POINTS
    )
    new_curves = curves.build_pending_curves(store, datetime.date.today())
    double_casts = {
        name: F.col(name).cast("double") for name in ("alpha", "spot_value", "price")
    }
    return _stored_points(store, new_curves).withColumns(double_casts)


def resume_curve_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a backfill mid-write, restart it and return the curves it added."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, SWAP_QUOTES, CURVE_HEADERS, CURVE_POINTS)

    def is_second_or_only_year(n_completed: int, n_total: int) -> bool:
        return n_completed == 1 or n_total == 1

    curves.backfill_curves(
        store, datetime.date.today(), should_stop=is_second_or_only_year
    )
    store = store.reopen()
    curves.backfill_curves(store, datetime.date.today())
    new_headers = store.read(CURVE_HEADERS).join(
        source.read(CURVE_HEADERS), "projection_id", "left_anti"
    )
    return with_point_totals(new_headers, store.read(CURVE_POINTS)).select(
        "projection_id",
        *CURVE_KEY,
        F.col("alpha").cast("double"),
        "n_points",
        "price_sum",
    )


def rebuild_stale_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Refit curves whose quotes changed and return the new versions with their shifts."""
    store = create_scratch_store(
        TableFolder(spark, folder), SWAP_QUOTES, CURVE_HEADERS, CURVE_POINTS
    )
    return curves.refit_stale_curves(store, datetime.date.today())


def store_curve_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Import curves from an external model's replies and return their points."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, SWAP_QUOTES, CURVE_HEADERS, CURVE_POINTS)
    curves.issue_curve_requests(store)
    new_curves = curves.import_curve_replies(
        store, source.read(CURVE_REPLIES), datetime.date.today()
    )
    return _stored_points(store, new_curves)


def outside_curve_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status of each external model request, with quotes loaded while it is pending."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, SWAP_QUOTES, CURVE_HEADERS, CURVE_POINTS)
    curves.issue_curve_requests(store)
    loads.load_quote_files(store, LineTable(spark, source.path(QUOTE_LINES)))
    replies = source.read(CURVE_REPLIES)
    curves.import_curve_replies(
        store, replies, datetime.date.today(), requested_only=True
    )
    final_tables = CURVE_REQUESTS, CURVE_HEADERS, CURVE_POINTS, SWAP_QUOTES
    return get_request_statuses(*map(store.read, final_tables))


def load_regulator_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered sheets and return the points of all regulator curves."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CURVE_HEADERS, CURVE_POINTS)
    verification.load_sheets(store, LineTable(spark, source.path(SHEET_LINES)))
    regulator_headers = store.read(CURVE_HEADERS).where(is_regulator_curve())
    return join_points(regulator_headers, store.read(CURVE_POINTS))


def verify_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Verify model curves against the delivered sheets and return the verdicts."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CURVE_HEADERS, CURVE_POINTS)
    inbox = LineTable(spark, source.path(SHEET_LINES))
    verification.load_sheets_and_verify(store, inbox, source.read(CURVE_PAIRS))
    return store.read(CURVE_VERDICTS)


def reverify_stored_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Verify all stored curve pairs and return every header with its verification metrics."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CURVE_HEADERS, CURVE_POINTS)
    metrics = verification.verify_stored_curves(store, source.read(CURVE_PAIRS)).select(
        F.col("model_id").alias("projection_id"),
        "n_points",
        "max_abs_bps",
        "n_breaches",
    )
    return (
        store.read(CURVE_HEADERS)
        .join(metrics, "projection_id", "left")
        .select(*metrics.columns, "verified_by")
        .fillna(0, ["n_points", "n_breaches"])
    )


def daily_curve_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline from quote files and sheets to verdicts, and return every header."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, SWAP_QUOTES, CURVE_HEADERS, CURVE_POINTS)
    quotes, sheets = (
        LineTable(spark, source.path(feed)) for feed in (QUOTE_LINES, SHEET_LINES)
    )
    daily.run_market_side(
        store, quotes, sheets, source.read(CURVE_PAIRS), datetime.date.today()
    )
    return with_point_totals(
        store.read(CURVE_HEADERS), store.read(CURVE_POINTS)
    ).select(
        "projection_id",
        *CURVE_KEY,
        F.col("alpha").cast("double"),
        "n_points",
        "verified_by",
    )


def refresh_cashflows(spark: SparkSession, folder: str) -> DataFrame:
    """Project the latest portfolio and return the cash-flow table."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CONTRACT_SNAPSHOTS)
    cashflows.project_latest_portfolio(store, source.read(MORTALITY_BASIS))
    return store.read(CASHFLOWS)


def store_benefit_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Import and return the cash flows from an external model's replies."""
    source = TableFolder(spark, folder)
    return cashflows.import_benefit_replies(
        create_scratch_store(source), source.read(BENEFIT_REPLIES)
    )


def daily_cashflow_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline from contract files to cash flows, and return totals per contract."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CONTRACT_SNAPSHOTS)
    inbox = LineTable(spark, source.path(CONTRACT_LINES))
    daily.run_policy_side(store, inbox, source.read(MORTALITY_BASIS))
    return contract_totals(store.read(CASHFLOWS))


def daily_valuation_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full nightly pipeline and return each product's liability on a trusted curve."""
    source = TableFolder(spark, folder)
    feeds = QUOTE_LINES, SHEET_LINES, CONTRACT_LINES
    return daily.run_valuation(
        create_scratch_store(source, *KEYED_TABLES),
        *(LineTable(spark, source.path(feed)) for feed in feeds),
        source.read(CURVE_PAIRS),
        source.read(MORTALITY_BASIS),
        datetime.date.today(),
    )


def approx_cashflow_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the portfolio's yearly benefits from stored representative contracts."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CONTRACT_SNAPSHOTS)
    basis = source.read(MORTALITY_BASIS)
    learning.store_representatives(store, basis)
    return yearly_benefits(
        select_projectable(store.read(REPRESENTATIVE_CONTRACTS), basis)
    )


def impute_liquid_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each calibration quote from the other tenors in its set, to impute missing values."""
    store = create_scratch_store(TableFolder(spark, folder), SWAP_QUOTES)
    return learning.train_quote_imputation(store).drop("implausible", "fell_back")


def learn_benefit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a surrogate on external model replies and return actual and predicted benefits."""
    source = TableFolder(spark, folder)
    store = create_scratch_store(source, CONTRACT_SNAPSHOTS)
    predictions = learning.train_benefit_surrogate(store, source.read(BENEFIT_REPLIES))
    return predictions.select(*CONTRACT_KEY, "month", "held_out", "actual", "predicted")


def _stored_points(store: Store, new_curves: DataFrame) -> DataFrame:
    headers = store.read(CURVE_HEADERS).join(new_curves, "projection_id", "left_semi")
    curve_metadata = headers.select("projection_id", *CURVE_KEY, "alpha")
    return join_points(curve_metadata, store.read(CURVE_POINTS))
