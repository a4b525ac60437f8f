"""Reports on stored curves, pending curves and curve reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestline.functions.codes import is_regulator_curve
from vestline.operators import (
    calibration,
    curve_versions,
    fitting,
    outside_models,
    reconciliation,
    sketches,
    term_structure,
)
from vestline.scaling import repartition_lines
from vestline.session import materialize
from vestline.sources.sheets import sheet_columns
from vestline.sources.store import read_tables
from vestline.tables import (
    CURVE_HEADERS,
    CURVE_KEY,
    CURVE_PAIRS,
    CURVE_POINTS,
    SHEET_LINES,
    SWAP_QUOTES,
)

RESIDUAL_PERCENTILES = (50, 90, 95, 99)


def pending_curves(spark: SparkSession, location: str) -> DataFrame:
    """List the quote sets that have no curve yet and flag those that can be fitted."""
    return fitting.find_pending_sets(
        *read_tables(spark, location, SWAP_QUOTES, CURVE_HEADERS)
    )


def curve_requests(spark: SparkSession, location: str) -> DataFrame:
    """Build a JSON request to the external curve model for each pending quote set."""
    return fitting.build_pending_requests(
        *read_tables(spark, location, SWAP_QUOTES, CURVE_HEADERS)
    )


def build_next_curve(spark: SparkSession, location: str) -> DataFrame:
    """Return the monthly points of the oldest pending curve, as built by a single-curve run."""
    quotes, headers = read_tables(spark, location, SWAP_QUOTES, CURVE_HEADERS)
    pending = fitting.filter_without_curve(fitting.build_par_vectors(quotes), headers)
    oldest = pending.orderBy(*CURVE_KEY).limit(1)
    fitted = oldest.withColumn("curve", fitting.fitted_curve()).where(
        F.col("curve").isNotNull()
    )
    points = fitting.evaluate_monthly_points(fitted)
    return points.select(*CURVE_KEY, "curve.alpha", "month", "spot_value", "price")


def current_curve_versions(spark: SparkSession, location: str) -> DataFrame:
    """Return the current curve version for each date and swap id."""
    return curve_versions.summarise_versions(
        *read_tables(spark, location, CURVE_HEADERS)
    )


def latest_curve_spots(spark: SparkSession, location: str) -> DataFrame:
    """Return the spot rates of the latest stored curve for each swap id."""
    return curve_versions.get_latest_spots(
        *read_tables(spark, location, CURVE_HEADERS, CURVE_POINTS)
    )


def curve_store_audit(spark: SparkSession, location: str) -> DataFrame:
    """Check that headers and points are consistent, since no foreign key enforces it."""
    return curve_versions.audit_curves(
        *read_tables(spark, location, CURVE_HEADERS, CURVE_POINTS)
    )


def stale_curves(spark: SparkSession, location: str) -> DataFrame:
    """Find model curves whose quotes were corrected after fitting."""
    tables = read_tables(spark, location, CURVE_HEADERS, SWAP_QUOTES)
    return curve_versions.find_stale_model_curves(*tables).drop("tenors", "rates")


def verification_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Report missing quotes, model curves and sheets for each curve pair and month end."""
    tables = read_tables(spark, location, SWAP_QUOTES, CURVE_HEADERS, CURVE_PAIRS)
    return curve_versions.month_end_coverage(*tables)


def curve_residuals(spark: SparkSession, location: str) -> DataFrame:
    """Compute pointwise residuals between each model curve and its regulator curve."""
    tables = read_tables(spark, location, CURVE_HEADERS, CURVE_POINTS, CURVE_PAIRS)
    return reconciliation.stored_residuals(*tables)


def residual_profile(spark: SparkSession, location: str) -> DataFrame:
    """Summarise the residuals between model and regulator curves by maturity."""
    return reconciliation.profile_by_month(curve_residuals(spark, location))


def approx_residual_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate percentiles of the absolute residuals per year, to assess the tolerance."""
    abs_residuals = curve_residuals(spark, location).select(
        F.year("value_date").alias("year"), F.abs("bps").alias("size")
    )
    return sketches.estimate_quantiles(
        materialize(abs_residuals), "year", "size", RESIDUAL_PERCENTILES
    )


def curve_period_changes(spark: SparkSession, location: str) -> DataFrame:
    """Compute each curve's shift since its previous valuation date."""
    tables = read_tables(spark, location, CURVE_HEADERS, CURVE_POINTS)
    return term_structure.shifts_between_dates(*tables)


def curve_forward_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute annual discount factors and one-year forward rates for all current curves."""
    return term_structure.forward_rates(
        *read_tables(spark, location, CURVE_HEADERS, CURVE_POINTS)
    )


def monthly_regulator_curves(spark: SparkSession, location: str) -> DataFrame:
    """Interpolate the regulator's annual points onto the monthly cash-flow grid."""
    headers, points = read_tables(spark, location, CURVE_HEADERS, CURVE_POINTS)
    regulator_ids = curve_versions.get_current_ids(headers.where(is_regulator_curve()))
    return term_structure.interpolate_discount_factors(
        regulator_ids.select("projection_id"), points
    )


def implied_par_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compare each quote with its curves' implied par rates, to diagnose failed verifications."""
    tables = read_tables(
        spark, location, SWAP_QUOTES, CURVE_HEADERS, CURVE_POINTS, CURVE_PAIRS
    )
    return term_structure.compare_par_rates_to_quotes(*tables)


def refit_with_sheet_settings(spark: SparkSession, location: str) -> DataFrame:
    """Refit each published curve from the stored quotes using the regulator's settings."""
    lines, quotes, pairs = read_tables(
        spark, location, SHEET_LINES, SWAP_QUOTES, CURVE_PAIRS
    )
    return calibration.refit_published_curves(
        sheet_columns(repartition_lines(lines)), quotes, pairs
    )


def reconcile_curve_models(spark: SparkSession, location: str) -> DataFrame:
    """Compare stored model curves with internal fits of the same requests, to vet a model swap."""
    return outside_models.compare_curves(
        *read_tables(spark, location, CURVE_HEADERS, CURVE_POINTS)
    )


def calibrate_curve_alphas(spark: SparkSession, location: str) -> DataFrame:
    """Calibrate the alpha that each quote set needs to converge within 20, 40 and 60 years."""
    return calibration.alphas_by_convergence_year(
        *read_tables(spark, location, SWAP_QUOTES)
    )


def compare_calibration_choices(spark: SparkSession, location: str) -> DataFrame:
    """Compare tenor and credit adjustment variants by their error against regulator curves."""
    tables = read_tables(
        spark, location, SWAP_QUOTES, CURVE_HEADERS, CURVE_POINTS, CURVE_PAIRS
    )
    return calibration.compute_variant_errors(*tables)
