"""Detect anomalous quote sets by scoring them against their market's history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vestline.functions.rates import BPS_PER_UNIT
from vestline.operators.fitting import LIQUID_TENORS
from vestline.operators.quote_history import (
    SERIES_KEY,
    select_non_null_quotes,
    series_window,
)
from vestline.scaling import broadcast_if_small
from vestline.session import materialize
from vestline.tables import CURVE_KEY, QUOTE_KEY

_IQR_PER_SIGMA = 1.349
_QUARTILE_ACCURACY = 1_000
_BASELINE_KEY = [*SERIES_KEY, "signal"]


@dataclass(frozen=True)
class ScoringConfig:
    """Anomaly scoring parameters. A quote set scoring above ``threshold`` is flagged as suspect.

    A market with fewer than ``min_history`` observations uses the baseline pooled over all markets,
    since a single outlier would shift its own quartiles. Otherwise the pooled scale is blended in
    with a weight of ``prior_weight`` observations. Scales are floored at ``min_scale_bps``. A price
    is considered frozen (stale) after ``frozen_quotes`` consecutive identical quotes.
    """

    threshold: float = 8.0
    min_history: int = 5
    prior_weight: float = 10
    min_scale_bps: float = 1.0
    frozen_quotes: int = 5


def score_quote_sets(
    quotes: DataFrame, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Score every quote set that has a non-null value and identify its most anomalous quote.

    Each quote produces four signals, the first three in basis points:

    - ``shape``: its difference from the median of its set.
    - ``kink``: its deviation from the typical shape, relative to that of neighbouring tenors.
    - ``move``: its change divided by the square root of the elapsed days.
    - ``frozen``: the number of immediately preceding quotes with an identical price.

    Baselines are estimated per market and tenor from medians and quartiles, which are robust to
    outliers. A set's ``score`` is its largest absolute robust z-score. ``affects_curve`` indicates
    whether a calibration tenor is suspect, and ``n_pooled`` counts the signals that used the pooled
    baseline because the market had insufficient history.
    """
    signals = materialize(_compute_signals(quotes))
    z_score = F.abs(F.col("observed") - F.col("centre")) / F.col("scale")
    worst_signal = F.max(
        F.struct(z_score.alias("score"), "tenor", "signal", "observed", "centre")
    )
    affects_curve = (z_score > config.threshold) & F.col("tenor").isin(*LIQUID_TENORS)
    return (
        signals.join(
            broadcast_if_small(_compute_baselines(signals, config)), _BASELINE_KEY
        )
        .groupBy(*CURVE_KEY)
        .agg(
            F.count_if(F.col("signal") == "shape").alias("n_quotes"),
            worst_signal["score"].alias("score"),
            (worst_signal["score"] > config.threshold).alias("suspect"),
            F.bool_or(affects_curve).alias("affects_curve"),
            worst_signal["tenor"].alias("worst_tenor"),
            worst_signal["signal"].alias("signal"),
            worst_signal["observed"].alias("observed"),
            worst_signal["centre"].alias("usual"),
            F.count_if("is_pooled").alias("n_pooled"),
        )
    )


def _compute_signals(quotes: DataFrame) -> DataFrame:
    history_window = series_window()
    level = F.col("level")
    quote_set_window = Window.partitionBy(*CURVE_KEY)

    def scaled_move(lag: int) -> Column:
        days = F.datediff("value_date", F.lag("value_date", lag).over(history_window))
        return (level - F.lag("level", lag).over(history_window)) / F.sqrt(days)

    # Use the smaller of the two moves to avoid flagging a valid quote that follows a mistyped one.
    lag1_move = scaled_move(1)
    lag2_move = scaled_move(2)
    move = F.when(F.abs(lag2_move) < F.abs(lag1_move), lag2_move).otherwise(lag1_move)
    shape_deviation = F.col("shape") - F.median("shape").over(
        Window.partitionBy(*SERIES_KEY)
    )
    neighbour_window = quote_set_window.orderBy("tenor").rowsBetween(-2, 2)
    rolling_median = F.get("nearby", F.shiftright(F.size("nearby"), 1))
    run_start = F.when(
        ~level.eqNullSafe(F.lag("level").over(history_window)), F.col("position")
    )
    n_repeats = F.col("position") - F.max("run_start").over(history_window)
    return (
        select_non_null_quotes(quotes)
        .withColumn("level", (F.col("value") * BPS_PER_UNIT).cast("double"))
        .withColumn("shape", level - F.median("level").over(quote_set_window))
        .withColumn("position", F.row_number().over(history_window))
        .withColumns(
            {"move": move, "departure": shape_deviation, "run_start": run_start}
        )
        .withColumn("frozen", n_repeats.cast("double"))
        .withColumn(
            "nearby", F.sort_array(F.collect_list("departure").over(neighbour_window))
        )
        .withColumn("kink", F.col("departure") - rolling_median)
        .unpivot(QUOTE_KEY, ["shape", "kink", "move", "frozen"], "signal", "observed")
        .where(F.col("observed").isNotNull())
    )


def _compute_baselines(signals: DataFrame, config: ScoringConfig) -> DataFrame:
    """Compute each signal's ``centre`` and ``scale``, using pooled values for sparse markets."""
    quartiles = F.percentile_approx("observed", [0.25, 0.5, 0.75], _QUARTILE_ACCURACY)
    sigma = (quartiles[2] - quartiles[0]) / _IQR_PER_SIGMA
    baseline = F.struct(quartiles[1].alias("centre"), sigma.alias("scale"))
    market_baselines = signals.groupBy(*_BASELINE_KEY).agg(
        F.count("*").alias("n"), baseline.alias("own")
    )
    pooled_baselines = signals.groupBy("tenor", "signal").agg(baseline.alias("pooled"))

    is_sparse = F.col("n") < config.min_history
    weight = F.when(is_sparse, 0).otherwise(F.col("n"))
    weighted_sum = weight * F.col("own.scale") + config.prior_weight * F.col(
        "pooled.scale"
    )
    centre = F.when(is_sparse, F.col("pooled.centre")).otherwise(F.col("own.centre"))
    scale = F.greatest(
        weighted_sum / (weight + config.prior_weight), F.lit(config.min_scale_bps)
    )
    # Use a fixed baseline so that a ticker that is stale for most of its history is still flagged.
    is_frozen = F.col("signal") == "frozen"
    repeats_per_sigma = (config.frozen_quotes - 1.5) / config.threshold
    return market_baselines.join(pooled_baselines, ["tenor", "signal"]).select(
        *_BASELINE_KEY,
        F.when(is_frozen, 0.0).otherwise(centre).alias("centre"),
        F.when(is_frozen, repeats_per_sigma).otherwise(scale).alias("scale"),
        (is_sparse & ~is_frozen).alias("is_pooled"),
    )
