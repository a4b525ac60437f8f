"""Reports on the quote history."""

from pyspark.sql import DataFrame, SparkSession

from vestline.models.rate_factors import compute_factor_loadings
from vestline.models.suspect_quotes import score_quote_sets
from vestline.operators import quote_history, term_structure
from vestline.sources.store import read_tables
from vestline.tables import SWAP_QUOTES


def quote_moves(spark: SparkSession, location: str) -> DataFrame:
    """Compute each quote's change from the previous quote and the magnitude of recent changes."""
    return quote_history.compute_quote_moves(*read_tables(spark, location, SWAP_QUOTES))


def quote_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Find quotes that deviate from adjacent tenors and are likely data entry errors."""
    return quote_history.find_outliers(*read_tables(spark, location, SWAP_QUOTES))


def frozen_quote_runs(spark: SparkSession, location: str) -> DataFrame:
    """Find periods in which a ticker's price stopped updating."""
    return quote_history.find_constant_runs(*read_tables(spark, location, SWAP_QUOTES))


def month_end_quotes(spark: SparkSession, location: str) -> DataFrame:
    """Return a quote for each ticker and month end, forward-filling missing values."""
    return quote_history.forward_fill_to_month_ends(
        *read_tables(spark, location, SWAP_QUOTES)
    )


def bootstrap_zero_curves(spark: SparkSession, location: str) -> DataFrame:
    """Bootstrap annual discount factors from all quoted tenors as a model-free check."""
    return term_structure.bootstrap_discount_factors(
        *read_tables(spark, location, SWAP_QUOTES)
    )


def curve_move_factors(spark: SparkSession, location: str) -> DataFrame:
    """Compute the principal components of daily changes in the calibration rates."""
    return compute_factor_loadings(*read_tables(spark, location, SWAP_QUOTES))


def score_suspect_quote_sets(spark: SparkSession, location: str) -> DataFrame:
    """Compute each quote set's anomaly score within its market, for review before curve fitting."""
    return score_quote_sets(*read_tables(spark, location, SWAP_QUOTES))
