"""Impute a calibration quote from the other tenors in its quote set."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.functions.rates import BPS_PER_UNIT, HORIZON_YEARS
from vestline.operators.fitting import LIQUID_TENORS
from vestline.scaling import broadcast_if_small, scalar
from vestline.session import materialize
from vestline.tables import CURVE_KEY, QUOTE_KEY

_TENOR_KEYS = ["tenor", "near_tenor", "far_tenor"]


@dataclass(frozen=True)
class TrainingLimits:
    """Thresholds for filtering training outliers and accepting a fitted regression.

    An example is excluded if it lies more than ``max_kink_bps`` from the line through its two
    neighbours, or if those are more than ``max_spread_bps`` apart. Either indicates a mistyped
    quote that would skew the least-squares fit. A slope is used only if it is fitted on at least
    ``min_examples`` examples whose spreads have a standard deviation of at least
    ``min_variety_bps``.
    """

    max_kink_bps: float = 15
    max_spread_bps: float = 200
    min_examples: int = 30
    min_variety_bps: float = 0.5


def estimate_quotes(
    quotes: DataFrame,
    tenors: Sequence[int] = LIQUID_TENORS,
    limits: TrainingLimits = TrainingLimits(),
) -> DataFrame:
    """Return estimated and stored values of ``tenors`` in each set with at least two other quotes.

    The estimate is the nearest other tenor's quote plus a multiple of the spread to the second
    nearest. That coefficient captures the typical curvature and is fitted by regression for each
    tenor triple, excluding the latest month's sets, which are marked ``held_out``. Triples with
    too few examples fall back to linear interpolation or extrapolation in log tenor.

    Two columns show the effect of ``limits``: ``implausible`` marks outliers excluded from
    training, and ``fell_back`` marks rows estimated with the linear fallback.
    """
    latest_month = F.lit(scalar(quotes, F.trunc(F.max("value_date"), "month")))
    examples = materialize(
        _build_examples(quotes, tenors).withColumn(
            "held_out", F.col("value_date") >= latest_month
        )
    )
    spread = F.col("far") - F.col("near")
    offset = F.col("value").cast("double") - F.col("near")
    log_target, log_near, log_far = (_log_tenor(F.col(name)) for name in _TENOR_KEYS)
    linear_offset = (
        F.coalesce(F.try_divide(log_target - log_near, log_far - log_near), F.lit(0.5))
        * spread
    )
    exceeds_max_kink = (
        F.abs(offset - linear_offset) * BPS_PER_UNIT > limits.max_kink_bps
    )
    exceeds_max_spread = F.abs(spread) * BPS_PER_UNIT > limits.max_spread_bps
    examples = examples.withColumn(
        "implausible", offset.isNotNull() & (exceeds_max_kink | exceeds_max_spread)
    )
    training_examples = examples.where(
        offset.isNotNull() & ~F.col("held_out") & ~F.col("implausible")
    )
    coefficients = (
        training_examples.groupBy(*_TENOR_KEYS)
        .agg(
            F.regr_slope(offset, spread).alias("slope"),
            F.regr_intercept(offset, spread).alias("intercept"),
            F.count("*").alias("n_examples"),
            (F.stddev(spread) * BPS_PER_UNIT).alias("variety_bps"),
        )
        .where(F.col("n_examples") >= limits.min_examples)
        .where(F.col("variety_bps") >= limits.min_variety_bps)
    )
    predicted_offset = F.col("intercept") + F.col("slope") * spread
    estimate = F.col("near") + F.coalesce(predicted_offset, linear_offset)
    return examples.join(broadcast_if_small(coefficients), _TENOR_KEYS, "left").select(
        *QUOTE_KEY,
        "held_out",
        "value",
        estimate.alias("estimate"),
        "implausible",
        predicted_offset.isNull().alias("fell_back"),
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the median absolute error on held-out quotes."""
    error = F.abs(F.col("estimate") - F.col("value"))
    return estimates.where("held_out").agg(
        F.lit("median absolute error").alias("metric"),
        F.count(error).alias("n_held_out"),
        F.percentile_approx(error, 0.5).alias("error"),
    )


def _build_examples(quotes: DataFrame, tenors: Sequence[int]) -> DataFrame:
    """Build one row per quote set and target tenor, with its value and two nearest neighbours.

    A set has one quote per tenor, so the collected arrays stay small.
    """
    target_tenor = F.col("tenor")

    def with_distance(quote: Column) -> Column:
        distance = F.abs(_log_tenor(quote["tenor"]) - _log_tenor(target_tenor))
        return F.struct(
            distance, quote["tenor"].alias("tenor"), quote["value"].alias("value")
        )

    other_quotes = F.filter("quotes", lambda quote: quote["tenor"] != target_tenor)
    quote_entry = F.when(F.col("value").isNotNull(), F.struct("tenor", "value"))
    nearest = F.get("others", 0)
    second_nearest = F.get("others", 1)
    return (
        quotes.groupBy(*CURVE_KEY)
        .agg(F.collect_list(quote_entry).alias("quotes"))
        .withColumn("tenor", F.explode(F.lit(list(tenors))))
        .withColumn(
            "value", F.try_element_at(F.map_from_entries("quotes"), target_tenor)
        )
        .where(F.size("quotes") - F.col("value").isNotNull().cast("int") >= 2)
        .withColumn("others", F.sort_array(F.transform(other_quotes, with_distance)))
        .select(
            *QUOTE_KEY,
            "value",
            nearest["tenor"].alias("near_tenor"),
            second_nearest["tenor"].alias("far_tenor"),
            nearest["value"].cast("double").alias("near"),
            second_nearest["value"].cast("double").alias("far"),
        )
    )


def _log_tenor(tenor: Column) -> Column:
    """Return the log of the clamped tenor, in which swap curves are approximately linear."""
    return F.log(F.least(F.greatest(tenor, F.lit(0.5)), F.lit(HORIZON_YEARS)))
