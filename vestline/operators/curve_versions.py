"""Which curves are stored, which version of each counts, and what is missing or out of date.

Curves are never replaced, only added. Of the headers with one date and swap id, the one with the
greatest ``projection_id`` is current.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestline.functions.codes import is_regulator_curve
from vestline.functions.rates import (
    HORIZON_MONTHS,
    HORIZON_YEARS,
    gap_in_bps,
    is_published_month,
)
from vestline.operators.fitting import LIQUID_TENORS, build_par_vectors
from vestline.scaling import (
    latest_per_key,
    broadcast_if_small,
    filter_by_keys,
    checkpoint_with_metrics,
    repartition_for_compute,
    filter_by_key_ranges,
)
from vestline.sources.replies import decode_curve_requests
from vestline.tables import CURVE_KEY


def get_current_ids(headers: DataFrame, name: str = "projection_id") -> DataFrame:
    """The id of the current curve of each date and swap id, in a column called ``name``."""
    keyed = headers.dropna(subset=CURVE_KEY)
    return keyed.groupBy(*CURVE_KEY).agg(F.max("projection_id").alias(name))


def get_current_headers(headers: DataFrame) -> DataFrame:
    """The whole header of each current curve."""
    return latest_per_key(
        headers.dropna(subset=CURVE_KEY), CURVE_KEY, ["projection_id"]
    )


def next_projection_id(headers: DataFrame, points: DataFrame) -> int:
    """The first unused id. Points that lost their header still reserve theirs."""

    def greatest_id(rows: DataFrame) -> list[int]:
        newest = rows.select("projection_id").orderBy(F.desc("projection_id")).take(1)
        return [row.projection_id for row in newest]

    last = greatest_id(headers)
    # With this filter, the Parquet footers normally show that no point needs reading.
    beyond = points.where(F.col("projection_id") > last[0]) if last else points
    return max(last + greatest_id(beyond), default=-1) + 1


def map_to_paired_swap_id(regulator_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replace a regulator's ``swap_id`` with the one it checks; unpaired rows are dropped."""
    links = pairs.select("regulator_swap_id", "swap_id")
    renamed = regulator_rows.withColumnRenamed("swap_id", "regulator_swap_id")
    return renamed.join(links, "regulator_swap_id").drop("regulator_swap_id")


def summarise_versions(headers: DataFrame) -> DataFrame:
    """The current header of each date and swap id, and how many versions there are."""
    details = ("alpha", "last_updated", "verified_by")
    return (
        headers.dropna(subset=CURVE_KEY)
        .groupBy(*CURVE_KEY)
        .agg(
            F.max("projection_id").alias("projection_id"),
            F.count("*").alias("n_versions"),
            *(F.max_by(name, "projection_id").alias(name) for name in details),
        )
    )


def get_latest_spots(headers: DataFrame, points: DataFrame) -> DataFrame:
    """The spots of each swap id's current curve at its latest date."""
    keyed = headers.dropna(subset=CURVE_KEY).select(*CURVE_KEY, "projection_id")
    newest = latest_per_key(keyed, ["swap_id"], ["value_date", "projection_id"])
    return points.join(broadcast_if_small(newest), "projection_id").select(
        "swap_id", "value_date", "projection_id", "month", "maturity", "spot_value"
    )


def join_points(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Each point of some curves with its header. Only their range of ids is read.

    Headers that outgrow a broadcast are hashed share by share. A sort-merge join would sort all
    their points as well, and spill them.
    """
    wanted = checkpoint_with_metrics(headers)
    if wanted.is_small:
        held = wanted.for_join()
    else:
        n_points = wanted.n_rows * (HORIZON_MONTHS + 1)
        held = repartition_for_compute(
            wanted.rows, "projection_id", n_results=n_points
        ).hint("shuffle_hash")
    return held.join(
        filter_by_key_ranges(points, wanted.select("projection_id")), "projection_id"
    )


def with_point_totals(headers: DataFrame, points: DataFrame) -> DataFrame:
    """Add control totals to each header: its ``n_points`` and their ``price_sum``."""
    totals = points.groupBy("projection_id").agg(
        F.count("*").alias("n_points"),
        F.sum(F.col("price").cast("double")).alias("price_sum"),
    )
    return headers.join(totals, "projection_id", "left").fillna({"n_points": 0})


def audit_curves(headers: DataFrame, points: DataFrame) -> DataFrame:
    """For every id in either table: what kind of curve it is and how complete its points are."""
    month = F.col("month")
    counts = points.groupBy("projection_id").agg(
        F.count("*").alias("n_points"),
        F.count_if(F.col("spot_value").isNull() | F.col("price").isNull()).alias(
            "n_null"
        ),
        F.count_if(month.between(0, HORIZON_MONTHS)).alias("n_monthly"),
        F.count_if(is_published_month(month)).alias("n_annual"),
    )
    kind = F.when(F.col("swap_id").isNull(), "unknown").when(
        is_regulator_curve(), "regulator"
    )
    described = headers.join(
        broadcast_if_small(get_current_ids(headers, "current_id")), CURVE_KEY, "left"
    ).select(
        "projection_id",
        kind.otherwise("model").alias("kind"),
        (F.col("current_id") > F.col("projection_id")).alias("superseded"),
    )
    n_missing = F.when(
        F.col("kind") == "model", HORIZON_MONTHS + 1 - F.col("n_monthly")
    ).when(F.col("kind") == "regulator", HORIZON_YEARS - F.col("n_annual"))
    return (
        described.join(counts, "projection_id", "full")
        .fillna(0)
        .fillna({"kind": "orphan", "superseded": False})
        .withColumn("n_missing", n_missing)
        .select(
            "projection_id", "kind", "n_points", "n_null", "n_missing", "superseded"
        )
    )


def find_stale_model_curves(
    headers: DataFrame, quotes: DataFrame, tenors: Sequence[int] = LIQUID_TENORS
) -> DataFrame:
    """Current model curves whose recorded request no longer matches the quotes.

    Besides the ``reason`` and the largest change, each row has the present ``tenors`` and
    ``rates``, which may be empty.
    """
    models = headers.where(~is_regulator_curve())
    models = get_current_headers(
        models.select("projection_id", *CURVE_KEY, "request_parameters")
    )
    changes = F.zip_with(
        "request.rates", "rates", lambda old, new: F.abs(gap_in_bps(new, old))
    )
    reason = (
        F.when(F.col("request").isNull(), "unreadable")
        .when(F.col("request.tenors") != F.col("tenors"), "tenors")
        .when(F.exists(changes, lambda change: ~change.eqNullSafe(0)), "rates")
    )
    return (
        decode_curve_requests(models)
        .join(build_par_vectors(quotes, tenors), CURVE_KEY, "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("tenors", "rates")}
        )
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .withColumn(
            "max_change_bps", F.when(F.col("reason") == "rates", F.array_max(changes))
        )
        .select(
            "projection_id", *CURVE_KEY, "reason", "max_change_bps", "tenors", "rates"
        )
    )


def get_request_statuses(
    requests: DataFrame, headers: DataFrame, points: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Each request as it was sent, and whether its curve is unanswered, stale or current."""
    answers = checkpoint_with_metrics(
        get_current_headers(headers.join(requests, requests.columns, "left_semi"))
    )
    stale = find_stale_model_curves(answers.rows, quotes).select(
        "projection_id", "reason"
    )
    own_points = filter_by_keys(points, answers.select("projection_id"))
    curves = with_point_totals(answers.rows, own_points).join(
        stale, "projection_id", "left"
    )
    status = (
        F.when(F.col("projection_id").isNull(), "unanswered")
        .when(F.col("reason").isNotNull(), "stale")
        .otherwise("current")
    )
    return (
        decode_curve_requests(requests)
        .join(curves, CURVE_KEY, "left")
        .select(
            *CURVE_KEY,
            F.col("request.tenors").cast("array<int>").alias("par_maturities"),
            F.col("request.rates").cast("array<double>").alias("par_rates"),
            status.alias("status"),
            "projection_id",
            "alpha",
            "n_points",
        )
    )


def month_end_coverage(
    quotes: DataFrame, headers: DataFrame, pairs: DataFrame
) -> DataFrame:
    """What each pair still waits for at each month end before it can be verified."""
    is_month_end = F.col("value_date") == F.last_day("value_date")
    headers = headers.where(is_month_end)
    quoted = quotes.where(is_month_end).select(
        *CURVE_KEY, F.lit(True).alias("has_quotes")
    )
    published = map_to_paired_swap_id(get_current_ids(headers, "regulator_id"), pairs)
    has_model = F.col("model_id").isNotNull()
    status = (
        F.when(has_model & F.col("regulator_id").isNotNull(), "ready")
        .when(has_model, "awaiting_sheet")
        .when(F.col("has_quotes"), "awaiting_build")
        .otherwise("awaiting_quotes")
    )
    return (
        quoted.unionByName(
            get_current_ids(headers, "model_id"), allowMissingColumns=True
        )
        .unionByName(published, allowMissingColumns=True)
        .groupBy("swap_id", "value_date")
        .agg(
            (F.count("has_quotes") > 0).alias("has_quotes"),
            F.max("model_id").alias("model_id"),
            F.max("regulator_id").alias("regulator_id"),
        )
        .join(pairs, "swap_id", "left_semi")
        .withColumn("status", status)
    )
