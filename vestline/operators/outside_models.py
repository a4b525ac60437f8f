"""Reliability metrics for external models and reconciliation against internal results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vestline.functions.codes import is_regulator_curve
from vestline.functions.mortality import survival_probability
from vestline.operators.curve_versions import get_current_headers
from vestline.operators.fitting import (
    STANDARD_CURVE,
    CurveSettings,
    fitted_curve,
    with_max_spot_deviation,
)
from vestline.operators.projection import (
    PROFILE,
    expected_payments,
    n_payments,
    select_projectable,
    check_month_overflow,
)
from vestline.scaling import filter_by_keys, scalar, repartition_for_compute
from vestline.session import materialize
from vestline.sources.replies import (
    decode_benefit_replies,
    decode_curve_replies,
    decode_curve_requests,
)
from vestline.tables import CONTRACT_KEY, CURVE_KEY


def summarise_reply_health(
    curve_replies: DataFrame, benefit_replies: DataFrame
) -> DataFrame:
    """Count total replies, unusable replies and unanswered requests per model and day.

    A request is unanswered if it has no usable reply on any day. It is counted on the day of its
    last reply and must be resent.
    """
    curve_counts = _count_daily_outcomes(
        decode_curve_replies(curve_replies), CURVE_KEY, "curve"
    )
    benefit_counts = _count_daily_outcomes(
        decode_benefit_replies(benefit_replies), CONTRACT_KEY, "benefit"
    )
    return curve_counts.unionByName(benefit_counts)


def _count_daily_outcomes(
    decoded_replies: DataFrame, key_cols: Sequence[str], model: str
) -> DataFrame:
    # The window runs after aggregation, on one row per request and day regardless of reply count.
    request_window = Window.partitionBy(*key_cols)
    always_failed = F.bool_and(F.col("n_unusable") == F.col("n_replies")).over(
        request_window
    )
    is_last_day = F.col("received_on") == F.max("received_on").over(request_window)
    return (
        decoded_replies.select(
            *key_cols,
            "reply_id",
            F.to_date("received_at").alias("received_on"),
            "reason"
        )
        .distinct()
        .groupBy(*key_cols, "received_on")
        .agg(F.count("*").alias("n_replies"), F.count("reason").alias("n_unusable"))
        .withColumn("unanswered", always_failed & is_last_day)
        .groupBy(F.lit(model).alias("model"), "received_on")
        .agg(
            F.sum("n_replies").alias("n_replies"),
            F.sum("n_unusable").alias("n_unusable"),
            F.count_if("unanswered").alias("n_unanswered"),
        )
    )


def compare_curves(
    headers: DataFrame, points: DataFrame, settings: CurveSettings = STANDARD_CURVE
) -> DataFrame:
    """Refit each current model curve from its recorded request and compare with the stored curve.

    Both fits use the same input, so differences come from the model rather than quote corrections.
    Requests are skipped if they cannot be parsed, or if their tenors are not strictly increasing
    between 1 and the convergence year.
    """
    tenors = F.col("tenors")
    in_range = (F.array_min(tenors) >= 1) & (
        F.array_max(tenors) <= settings.convergence_year
    )
    fits = materialize(
        decode_curve_requests(
            repartition_for_compute(
                get_current_headers(headers.where(~is_regulator_curve()))
            )
        )
        .select(
            "projection_id",
            *CURVE_KEY,
            F.col("alpha").alias("stored_alpha"),
            "request.*"
        )
        .where(in_range & (tenors == F.sort_array(F.array_distinct(tenors))))
        .withColumn("curve", fitted_curve(settings))
    )
    return with_max_spot_deviation(fits, "projection_id", points, "max_abs_bps").select(
        "projection_id", *CURVE_KEY, "stored_alpha", "curve.alpha", "max_abs_bps"
    )


def repartition_replies(replies: DataFrame) -> DataFrame:
    """Repartition decoded benefit replies, scaling the partition count with the payment count."""
    return repartition_for_compute(
        replies,
        *CONTRACT_KEY,
        n_results=scalar(replies, F.sum(F.size("payments"))) or 0
    )


def filter_snapshots_with_replies(
    snapshots: DataFrame, replies: DataFrame
) -> DataFrame:
    """Filter snapshots to the few contracts with checkpointed replies to avoid shuffling the rest.

    Dates are matched in the next join, because probing on one integer key is several times faster.
    """
    return filter_by_keys(snapshots, replies.select("contract_no"))


def compare_benefits(
    replies: DataFrame, snapshots: DataFrame, basis: DataFrame
) -> DataFrame:
    """Reconcile an external model's ``payments`` for each snapshot with the internal projection.

    Replies are joined to snapshots before payments are exploded, to avoid shuffling monthly rows.
    """
    matched_snapshots = select_projectable(
        filter_snapshots_with_replies(snapshots, replies), basis
    )
    projection_inputs = check_month_overflow(matched_snapshots).select(
        *CONTRACT_KEY, *PROFILE, F.col("guarantee").cast("double").alias("amount")
    )
    month = F.col("month")
    is_due = month.between(F.col("first_month"), F.col("last_month"))
    abs_diff = F.abs(F.col("reply") - F.col("own"))
    return (
        repartition_replies(replies)
        .join(projection_inputs, CONTRACT_KEY, "left")
        .withColumn("own_total", F.col("amount") * expected_payments())
        .select("*", F.inline_outer("payments"))
        .groupBy(*CONTRACT_KEY, "month")
        .agg(
            F.coalesce(F.sum(F.col("benefit").cast("double")), F.lit(0.0)).alias(
                "reply"
            ),
            F.max(F.when(is_due, F.col("amount") * survival_probability(month))).alias(
                "own"
            ),
            F.max(n_payments()).alias("n_own"),
            F.max("own_total").alias("own_total"),
        )
        .groupBy(*CONTRACT_KEY)
        .agg(
            F.count("own").alias("n_both"),
            (F.count("month") - F.count("own")).alias("n_reply_only"),
            (F.max("n_own") - F.count("own")).alias("n_own_only"),
            F.sum("reply").alias("reply_total"),
            F.coalesce(F.max("own_total"), F.lit(0.0)).alias("own_total"),
            F.max(abs_diff).alias("max_abs_gap"),
        )
    )
