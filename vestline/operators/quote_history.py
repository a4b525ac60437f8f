"""Time series operations and data quality checks for stored quotes.

The table's key bounds the size of every window partition here, regardless of market activity: a
series has at most one row per calendar day, and a quote set has at most one row per tenor.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vestline.functions.rates import BPS_PER_UNIT, gap_in_bps
from vestline.scaling import scalar
from vestline.tables import CURVE_KEY, QUOTE_KEY

SERIES_KEY = ["swap_id", "tenor"]


def select_non_null_quotes(quotes: DataFrame) -> DataFrame:
    """Select the key and value of each non-null quote."""
    return quotes.where(F.col("value").isNotNull()).select(*QUOTE_KEY, "value")


def series_window() -> WindowSpec:
    """Return a window partitioned by quote series and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("value_date")


def compute_quote_moves(
    quotes: DataFrame, lookback: int = 20, min_periods: int = 5
) -> DataFrame:
    """Compute each move from the previous quote and the rolling root mean square of prior moves."""
    window = series_window()
    lookback_window = window.rowsBetween(-lookback, -1)
    move = F.col("move_bps").cast("double")
    rolling_rms = F.when(
        F.count("move_bps").over(lookback_window) >= min_periods,
        F.sqrt(F.avg(move * move).over(lookback_window)),
    )
    return (
        select_non_null_quotes(quotes)
        .select(
            *QUOTE_KEY,
            F.lag("value_date").over(window).alias("previous_date"),
            gap_in_bps(F.col("value"), F.lag("value").over(window)).alias("move_bps"),
        )
        .where(F.col("previous_date").isNotNull())
        .withColumn("usual_bps", rolling_rms)
    )


def find_outliers(
    quotes: DataFrame, threshold_bps: int = 15, window_radius: int = 2
) -> DataFrame:
    """Find quotes that deviate from the rolling median by more than ``threshold_bps``.

    The window includes the quote itself and ``window_radius`` tenors on either side.
    """
    tenor_window = (
        Window.partitionBy(*CURVE_KEY)
        .orderBy("tenor")
        .rowsBetween(-window_radius, window_radius)
    )
    size = F.size("nearby")
    lower, upper = (
        F.get("nearby", F.shiftright(count, 1)) for count in (size - 1, size)
    )
    deviation_bps = (F.col("value") - F.col("local_median")) * BPS_PER_UNIT
    return (
        select_non_null_quotes(quotes)
        .withColumn("nearby", F.sort_array(F.collect_list("value").over(tenor_window)))
        .where(size >= 3)
        .withColumn("local_median", ((lower + upper) / 2).cast("decimal(19,13)"))
        .withColumn("gap_bps", deviation_bps.cast("decimal(20,9)"))
        .where(F.abs("gap_bps") > threshold_bps)
        .drop("nearby")
    )


def find_constant_runs(quotes: DataFrame, min_quotes: int = 5) -> DataFrame:
    """Find runs of consecutive quotes with equal values. Nulls end a run; missing dates do not."""
    window = series_window()
    is_unchanged = F.coalesce(
        F.col("value") == F.lag("value").over(window), F.lit(False)
    )
    return (
        quotes.withColumn("starts_run", ~is_unchanged)
        .withColumn("run", F.count_if("starts_run").over(window))
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("value_date").alias("first_date"),
            F.max("value_date").alias("last_date"),
            F.count("value").alias("n_quotes"),
            F.max("value").alias("value"),
        )
        .where(F.col("n_quotes") >= min_quotes)
        .drop("run")
    )


def forward_fill_to_month_ends(quotes: DataFrame) -> DataFrame:
    """Forward-fill each series to every month end, up to the table's latest month.

    Each month's closing quote is exploded over the months until the next quote, which avoids an
    as-of join against a calendar table.
    """
    quotes = select_non_null_quotes(quotes).withColumn(
        "month", F.trunc("value_date", "month")
    )
    final_month = F.lit(scalar(quotes, F.max("month")))
    next_month = F.lead("month").over(Window.partitionBy(*SERIES_KEY).orderBy("month"))
    return (
        quotes.groupBy(*SERIES_KEY, "month")
        .agg(
            F.max("value_date").alias("quote_date"),
            F.max_by("value", "value_date").alias("value"),
        )
        .withColumn("until", F.coalesce(F.add_months(next_month, -1), final_month))
        .withColumn(
            "month", F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
        )
        .select(
            *SERIES_KEY, F.last_day("month").alias("month_end"), "quote_date", "value"
        )
        .withColumn("age_days", F.datediff("month_end", "quote_date"))
    )
