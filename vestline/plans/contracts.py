"""Reports on contracts and their expected benefits."""

from pyspark.sql import DataFrame, SparkSession

from vestline.models import benefits
from vestline.models.segments import segment_contracts
from vestline.operators import outside_models, portfolio, projection, sketches
from vestline.sources.replies import get_latest_benefit_replies
from vestline.sources.store import read_tables
from vestline.tables import BENEFIT_REPLIES, CONTRACT_SNAPSHOTS, MORTALITY_BASIS

GUARANTEE_PERCENTILES = (1, 25, 50, 75, 99)


def portfolio_summary(spark: SparkSession, location: str) -> DataFrame:
    """Compute control totals per valuation date by product and sex, including all subtotals."""
    return portfolio.control_totals(*read_tables(spark, location, CONTRACT_SNAPSHOTS))


def contract_term_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the periods during which each contract's terms were unchanged."""
    return portfolio.term_periods(*read_tables(spark, location, CONTRACT_SNAPSHOTS))


def portfolio_movements(spark: SparkSession, location: str) -> DataFrame:
    """Report new, ended, changed and unchanged contracts and their guarantees by year."""
    return portfolio.yearly_movements(*read_tables(spark, location, CONTRACT_SNAPSHOTS))


def contracts_left_out(spark: SparkSession, location: str) -> DataFrame:
    """Find contracts with payments still due that are missing from the latest valuation."""
    return portfolio.find_missing_contracts(
        *read_tables(spark, location, CONTRACT_SNAPSHOTS)
    )


def contract_reporting_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find reporting dates on which a contract is missing and thus excluded from the totals."""
    return portfolio.find_reporting_gaps(
        *read_tables(spark, location, CONTRACT_SNAPSHOTS)
    )


def contract_exceptions(spark: SparkSession, location: str) -> DataFrame:
    """List unprojectable or anomalous snapshots with the reasons they were flagged."""
    return portfolio.find_snapshot_anomalies(
        *read_tables(spark, location, CONTRACT_SNAPSHOTS, MORTALITY_BASIS)
    )


def approx_guarantee_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate guarantee percentiles per date to detect unit errors and concentration."""
    (snapshots,) = read_tables(spark, location, CONTRACT_SNAPSHOTS)
    return sketches.estimate_quantiles(
        snapshots, "value_date", "guarantee", GUARANTEE_PERCENTILES
    )


def approx_distinct_contracts(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct contract counts per year and product, with subtotals."""
    return sketches.estimate_distinct_contracts(
        *read_tables(spark, location, CONTRACT_SNAPSHOTS)
    )


def contract_requests(spark: SparkSession, location: str) -> DataFrame:
    """Build a JSON request to the external benefit model for each contract on the latest date."""
    (snapshots,) = read_tables(spark, location, CONTRACT_SNAPSHOTS)
    return portfolio.build_benefit_requests(projection.filter_latest_date(snapshots))


def top_contract_cashflows(spark: SparkSession, location: str) -> DataFrame:
    """Project benefits for the highest-numbered contract on the latest date, as a spot check."""
    snapshots, basis = read_tables(spark, location, CONTRACT_SNAPSHOTS, MORTALITY_BASIS)
    top_contract = projection.top_by_contract_no(
        projection.filter_latest_date(snapshots), 1
    )
    return projection.project_benefits(
        projection.select_projectable(top_contract, basis)
    )


def model_point_groups(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate the latest portfolio into model points with no loss of projection accuracy."""
    return projection.build_model_points(
        _read_latest_portfolio(spark, location).contracts
    )


def cashflow_ladder(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest portfolio's expected benefits by product and future month."""
    return projection.build_cashflow_ladder(_read_latest_portfolio(spark, location))


def cluster_contracts(spark: SparkSession, location: str) -> DataFrame:
    """Cluster the latest portfolio into 20 segments by payment timing."""
    return segment_contracts(_read_latest_portfolio(spark, location).contracts)


def reconcile_benefit_models(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile cash flows from the external and internal benefit models per contract."""
    replies, snapshots, basis = read_tables(
        spark, location, BENEFIT_REPLIES, CONTRACT_SNAPSHOTS, MORTALITY_BASIS
    )
    return outside_models.compare_benefits(
        get_latest_benefit_replies(replies), snapshots, basis
    )


def calibrate_mortality_basis(spark: SparkSession, location: str) -> DataFrame:
    """Calibrate the mortality basis so that projections match the external model's replies."""
    replies, snapshots, basis = read_tables(
        spark, location, BENEFIT_REPLIES, CONTRACT_SNAPSHOTS, MORTALITY_BASIS
    )
    observed_payments = benefits.get_observed_payments(
        get_latest_benefit_replies(replies), snapshots
    )
    return benefits.calibrate_basis(observed_payments, basis)


def _read_latest_portfolio(spark: SparkSession, location: str) -> projection.Portfolio:
    tables = read_tables(spark, location, CONTRACT_SNAPSHOTS, MORTALITY_BASIS)
    return projection.get_latest_portfolio(*tables)
