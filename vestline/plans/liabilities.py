"""Liability valuation reports based on expected benefits."""

from pyspark.sql import DataFrame, SparkSession

from vestline.operators import attribution, scenarios, valuation
from vestline.operators.projection import get_latest_portfolio
from vestline.sources.store import read_tables
from vestline.tables import (
    CONTRACT_SNAPSHOTS,
    CURVE_HEADERS,
    CURVE_PAIRS,
    CURVE_POINTS,
    MORTALITY_BASIS,
    SWAP_QUOTES,
)

_POLICY_TABLES = (CONTRACT_SNAPSHOTS, MORTALITY_BASIS)
_CURVE_TABLES = (CURVE_HEADERS, CURVE_POINTS)


def contract_present_values(spark: SparkSession, location: str) -> DataFrame:
    """Compute each contract's present value and duration on the latest home-market model curve."""
    return valuation.present_values(*_read_contracts_and_curve(spark, location)).drop(
        "table_code"
    )


def largest_liabilities(spark: SparkSession, location: str) -> DataFrame:
    """Return each product's top 100 contracts by present value and their share of its liability."""
    present_values = valuation.present_values(
        *_read_contracts_and_curve(spark, location)
    )
    return valuation.largest_by_product(present_values)


def contract_flat_yields(spark: SparkSession, location: str) -> DataFrame:
    """Solve for the flat discount rate that matches each contract's value on the full curve."""
    return valuation.flat_yields(*_read_contracts_and_curve(spark, location))


def liability_runoff(spark: SparkSession, location: str) -> DataFrame:
    """Project each product's annual reserve runoff, for asset and liquidity planning."""
    return valuation.runoff(*_read_contracts_and_curve(spark, location))


def liability_stress_grid(spark: SparkSession, location: str) -> DataFrame:
    """Value the latest portfolio under combined interest-rate and mortality shocks."""
    return scenarios.stress_grid(*_read_contracts_and_curve(spark, location))


def liability_history(spark: SparkSession, location: str) -> DataFrame:
    """Value every historical snapshot on the curve in effect at its date."""
    return valuation.values_through_time(
        *read_tables(spark, location, *_POLICY_TABLES, *_CURVE_TABLES)
    )


def liability_change_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Attribute the change in each product's liability over the last year to its drivers."""
    return attribution.attribute_value_change(
        *read_tables(spark, location, *_POLICY_TABLES, *_CURVE_TABLES)
    )


def liability_curve_gap(spark: SparkSession, location: str) -> DataFrame:
    """Compute the valuation difference between the home market's model and regulator curves."""
    snapshots, basis, *curves = read_tables(
        spark, location, *_POLICY_TABLES, *_CURVE_TABLES, CURVE_PAIRS
    )
    return scenarios.compare_model_and_regulator_values(
        get_latest_portfolio(snapshots, basis), *curves
    )


def liability_quote_sensitivities(spark: SparkSession, location: str) -> DataFrame:
    """Compute the liability's sensitivity to a 1 bp increase in each swap quote, for hedging."""
    snapshots, basis, quotes = read_tables(
        spark, location, *_POLICY_TABLES, SWAP_QUOTES
    )
    return scenarios.quote_sensitivities(get_latest_portfolio(snapshots, basis), quotes)


def liability_under_past_curves(spark: SparkSession, location: str) -> DataFrame:
    """Value the latest portfolio on the curve of every market and date in the quote history."""
    snapshots, basis, quotes = read_tables(
        spark, location, *_POLICY_TABLES, SWAP_QUOTES
    )
    contracts = get_latest_portfolio(snapshots, basis).contracts
    return scenarios.values_under_quote_history(contracts, quotes)


def _read_contracts_and_curve(
    spark: SparkSession, location: str
) -> tuple[DataFrame, valuation.Curve]:
    snapshots, basis, headers, points = read_tables(
        spark, location, *_POLICY_TABLES, *_CURVE_TABLES
    )
    valuation_date, contracts = get_latest_portfolio(snapshots, basis)
    return contracts, valuation.discount_curve(headers, points, valuation_date)
