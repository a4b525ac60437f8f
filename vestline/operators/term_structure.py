"""Discount factors, forward rates and par rates derived from stored curves and raw quotes."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vestline.functions.rates import (
    HORIZON_MONTHS,
    HORIZON_YEARS,
    discount_factor,
    gap_in_bps,
    is_published_month,
)
from vestline.operators.curve_versions import get_current_ids, map_to_paired_swap_id
from vestline.operators.fitting import CREDIT_ADJUSTMENT
from vestline.operators.quote_history import select_non_null_quotes
from vestline.scaling import (
    broadcast_if_small,
    filter_by_keys,
    checkpoint_with_metrics,
    scalar,
    repartition_for_compute,
)
from vestline.tables import CURVE_KEY, QUOTE_KEY


def forward_rates(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Compute annual discount factors and one-year forward rates for the current curves.

    Missing years are not interpolated, so the forward rate immediately after a gap is null.
    """
    current_ids = get_current_ids(headers).select("projection_id")
    year_window = Window.partitionBy("projection_id").orderBy("year")
    previous_factor = F.when(F.col("year") == 1, 1.0).when(
        F.lag("year").over(year_window) == F.col("year") - 1,
        F.lag("discount_factor").over(year_window),
    )
    return (
        _annual_factors(points)
        .join(current_ids, "projection_id", "left_semi")
        .withColumn(
            "forward_rate", F.try_divide(previous_factor, "discount_factor") - 1
        )
    )


def interpolate_discount_factors(curve_ids: DataFrame, points: DataFrame) -> DataFrame:
    """Interpolate monthly discount factors up to each curve's last valid spot rate.

    Interpolation is log-linear, so the forward rate is constant between stored months.
    """
    month, factor = F.col("month"), F.col("factor")
    ids = checkpoint_with_metrics(curve_ids.select("projection_id"))
    knots = (
        filter_by_keys(points.where((month > 0) & (F.col("spot_value") > -1)), ids)
        .select(
            "projection_id", month, discount_factor(F.col("spot_value"), month / 12)
        )
        .union(ids.rows.select("projection_id", F.lit(0), F.lit(1.0)))
        .toDF("projection_id", "knot", "factor")
    )
    knot_window = Window.partitionBy("projection_id").orderBy("knot")
    weight = (month - F.col("knot")) / (F.col("next_knot") - F.col("knot"))
    interpolated = F.exp(
        (1 - weight) * F.col("log_factor") + weight * F.col("next_log_factor")
    )
    is_knot = month == F.col("knot")
    return (
        repartition_for_compute(
            knots, "projection_id", n_results=ids.n_rows * HORIZON_MONTHS
        )
        .withColumn("log_factor", F.coalesce(F.log(factor), F.lit(float("-inf"))))
        .withColumn(
            "next_knot", F.coalesce(F.lead("knot").over(knot_window), F.col("knot") + 1)
        )
        .withColumn("next_log_factor", F.lead("log_factor").over(knot_window))
        .withColumn("month", F.explode(F.sequence("knot", F.col("next_knot") - 1)))
        .select(
            "projection_id",
            "month",
            F.when(is_knot, factor).otherwise(interpolated).alias("discount_factor"),
            is_knot.alias("is_knot"),
        )
    )


def compare_par_rates_to_quotes(
    quotes: DataFrame,
    headers: DataFrame,
    points: DataFrame,
    pairs: DataFrame,
    credit_adjustment: Decimal = CREDIT_ADJUSTMENT,
) -> DataFrame:
    """Compare each adjusted quote with the par rates implied by the model and regulator curves."""
    current_ids = get_current_ids(headers)
    curves = current_ids.withColumn("side", F.lit("model")).unionByName(
        map_to_paired_swap_id(current_ids, pairs).withColumn("side", F.lit("regulator"))
    )
    swaps = _adjusted_quotes(quotes, credit_adjustment)
    year_window = Window.partitionBy("projection_id").orderBy("year")
    par_rates = (
        _annual_factors(points)
        .where(F.col("year") <= F.lit(scalar(swaps, F.max("tenor"))))
        .withColumn("annuity", F.sum("discount_factor").over(year_window))
        .withColumn("unbroken", F.row_number().over(year_window) == F.col("year"))
        .where("unbroken")
        .withColumn("implied_rate", (1 - F.col("discount_factor")) / F.col("annuity"))
        .withColumnRenamed("year", "tenor")
    )
    return (
        swaps.join(curves, CURVE_KEY)
        .join(par_rates, ["projection_id", "tenor"])
        .select(*QUOTE_KEY, "side", "projection_id", "adjusted_quote", "implied_rate")
    )


def shifts_between_dates(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Find each current curve's largest spot rate move since the previous date for its swap ID."""
    date_window = Window.partitionBy("swap_id").orderBy("value_date")
    curves = get_current_ids(headers).withColumn(
        "previous_id", F.lag("projection_id").over(date_window)
    )
    # A window per maturity shuffles the points once; a self-join would shuffle them twice.
    maturity_window = Window.partitionBy("swap_id", "month").orderBy("value_date")
    shifts = (
        points.where(F.col("spot_value").isNotNull())
        .join(broadcast_if_small(curves), "projection_id")
        .withColumn(
            "before",
            F.lag(F.struct("projection_id", "spot_value")).over(maturity_window),
        )
        .where(F.col("before.projection_id") == F.col("previous_id"))
        .withColumn("bps", gap_in_bps(F.col("spot_value"), F.col("before.spot_value")))
        .groupBy("projection_id")
        .agg(
            F.count("*").alias("n_points"),
            F.min(F.struct(-F.abs("bps"), "month", "bps")).alias("peak"),
        )
    )
    return (
        curves.where(F.col("previous_id").isNotNull())
        .join(shifts, "projection_id", "left")
        .select(
            "projection_id",
            *CURVE_KEY,
            "previous_id",
            F.coalesce("n_points", F.lit(0)).alias("n_points"),
            F.col("peak.month").alias("peak_month"),
            F.col("peak.bps").alias("peak_bps"),
        )
    )


def bootstrap_discount_factors(
    quotes: DataFrame, credit_adjustment: Decimal = CREDIT_ADJUSTMENT
) -> DataFrame:
    """Bootstrap annual discount factors from each quote set.

    Par rates are interpolated linearly between quoted tenors and held flat before the first. Each
    factor depends on all earlier ones, so each set's annual rates are collected into one array,
    bounded by the horizon, and reduced in order.
    """
    tenor_window = Window.partitionBy(*CURVE_KEY).orderBy("tenor")
    year = F.col("year")
    tenor = F.col("tenor")
    start = F.col("start")
    quote = F.col("adjusted_quote")
    # Keep the weighted sum as a decimal so that a rate of exactly -100% is detected.
    weighted_sum = F.col("start_quote") * (tenor - year) + quote * (year - start)

    def append_factor(state: Column, rate: Column) -> Column:
        factor = F.try_divide(1 - rate * state["annuity"], 1 + rate)
        return F.struct(
            (state["annuity"] + factor).alias("annuity"),
            F.concat(state["factors"], F.array(factor)).alias("factors"),
        )

    n_years = scalar(quotes, F.sum(F.least("tenor", F.lit(HORIZON_YEARS)))) or 0
    initial_state = F.struct(
        F.lit(0.0).alias("annuity"), F.array().cast("array<double>").alias("factors")
    )
    return (
        repartition_for_compute(
            _adjusted_quotes(quotes, credit_adjustment), *CURVE_KEY, n_results=n_years
        )
        .withColumn("start", F.lag("tenor", default=0).over(tenor_window))
        .withColumn("start_quote", F.coalesce(F.lag(quote).over(tenor_window), quote))
        .withColumn("year", F.explode(F.sequence(start + 1, tenor)))
        .withColumn("rate", weighted_sum.cast("double") / (tenor - start))
        .groupBy(*CURVE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("year", "rate")))["rate"].alias(
                "rates"
            )
        )
        .select(
            *CURVE_KEY,
            F.posexplode(F.aggregate("rates", initial_state, append_factor)["factors"]),
        )
        .select(
            *CURVE_KEY,
            (F.col("pos") + 1).alias("year"),
            F.col("col").alias("discount_factor"),
        )
    )


def _annual_factors(points: DataFrame) -> DataFrame:
    years = F.col("month") / 12
    return points.where(
        is_published_month(F.col("month")) & (F.col("spot_value") > -1)
    ).select(
        "projection_id",
        years.cast("int").alias("year"),
        discount_factor(F.col("spot_value"), years).alias("discount_factor"),
    )


def _adjusted_quotes(quotes: DataFrame, credit_adjustment: Decimal) -> DataFrame:
    return (
        select_non_null_quotes(quotes)
        .where(F.col("tenor").between(1, HORIZON_YEARS))
        .select(
            *QUOTE_KEY, (F.col("value") - credit_adjustment).alias("adjusted_quote")
        )
    )
