"""Streaming jobs that fit and reconcile curves as their input arrives."""

import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vestline.jobs.curves import fit_and_number, new_headers, new_points
from vestline.jobs.intake import ingest_deliveries
from vestline.operators.deliveries import Staged, stage_feed, stage_sheets
from vestline.operators.fitting import (
    STANDARD_CURVE,
    CurveSettings,
    build_par_vectors,
    filter_without_curve,
)
from vestline.operators.reconciliation import column_residuals, verdicts
from vestline.scaling import latest_per_key, checkpoint_with_metrics
from vestline.sources.feeds import QUOTE_FEED
from vestline.sources.inbox import Inbox
from vestline.sources.store import Append, Change, Store
from vestline.streaming.runner import CATCH_UP, Pace, follow
from vestline.tables import (
    COLUMN_KEY,
    CURVE_ATTEMPTS,
    CURVE_HEADERS,
    CURVE_KEY,
    CURVE_POINTS,
    VERDICT_LOG,
)


def start_curve_build_stream(
    store: Store,
    inbox: Inbox,
    pace: Pace = CATCH_UP,
    settings: CurveSettings = STANDARD_CURVE,
    load_date: datetime.date | None = None,
) -> StreamingQuery:
    """Start a stream that fits each quote set once, from its first file with a calibration quote.

    Every attempt is recorded in ``curve_attempts``, so later quotes neither rebuild a curve nor
    retry a set that did not converge. Files should arrive in ``file_id`` order.
    Headers are stamped with ``load_date``, which defaults to the source file's arrival date.
    """
    job = partial(_build_new_curves, settings=settings, load_date=load_date)
    return follow(store, inbox, "curve_builds", job, pace)


def start_curve_verdict_stream(
    store: Store, inbox: Inbox, pairs: DataFrame, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Reconcile stored model curves against each incoming sheet, appending to ``verdict_log``."""
    return follow(
        store, inbox, "curve_verdicts", partial(_log_verdicts, pairs=pairs), pace
    )


def _build_new_curves(
    store: Store, inbox: Inbox, settings: CurveSettings, load_date: datetime.date | None
) -> dict[str, int]:
    def build_changes(staged: Staged) -> list[Change]:
        par_vectors_df = build_par_vectors(
            staged.rows, settings.tenors, [*CURVE_KEY, "file_id"]
        )
        earliest_df = latest_per_key(
            par_vectors_df, CURVE_KEY, [F.bitwise_not("file_id")]
        )
        unattempted_df = filter_without_curve(earliest_df, store.read(CURVE_ATTEMPTS))
        arrivals_df = staged.files.select("file_id", "arrived_at").for_join()
        quote_sets = checkpoint_with_metrics(
            filter_without_curve(unattempted_df, store.read(CURVE_HEADERS)).join(
                arrivals_df, "file_id"
            )
        )
        fitted_curves = fit_and_number(store, quote_sets, settings)
        attempts_df = quote_sets.rows.join(
            fitted_curves.select(*CURVE_KEY, "projection_id"), CURVE_KEY, "left"
        )
        return [
            new_headers(fitted_curves, load_date or F.col("arrived_at")),
            *new_points(store, fitted_curves),
            Append(
                CURVE_ATTEMPTS, attempts_df.withColumn("n_tenors", F.size("tenors"))
            ),
        ]

    return ingest_deliveries(
        store,
        inbox,
        "curve_builds",
        partial(stage_feed, feed=QUOTE_FEED),
        build_changes,
    )


def _log_verdicts(store: Store, inbox: Inbox, pairs: DataFrame) -> dict[str, int]:
    def reconcile_curves(staged: Staged) -> list[Append]:
        headers_df = store.read(CURVE_HEADERS)
        points_df = store.read(CURVE_POINTS)
        residuals_df = column_residuals(staged.rows, headers_df, points_df, pairs)
        return [
            Append(VERDICT_LOG, verdicts(residuals_df, by=[*COLUMN_KEY, "model_id"]))
        ]

    return ingest_deliveries(
        store, inbox, "curve_verdicts", stage_sheets, reconcile_curves
    )
