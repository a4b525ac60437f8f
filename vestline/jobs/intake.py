"""File ingestion workflow shared by all jobs."""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestline.operators.deliveries import Staged
from vestline.sources.inbox import Inbox
from vestline.sources.store import Append, Change, Store, Upsert
from vestline.tables import LOADED, Table, delivery_log_table

_log = logging.getLogger(__name__)


def ingest_deliveries(
    store: Store,
    inbox: Inbox,
    job_name: str,
    stage: Callable[[DataFrame], Staged],
    build_changes: Callable[[Staged], Iterable[Change]],
    report_errors: Callable[[Staged], Iterable[Change]] = lambda staged: (),
    archive_table: Table | None = None,
) -> dict[str, int]:
    """Stage the job's unprocessed deliveries and commit the changes from ``build_changes``.

    The same commit records each file's status in the delivery log, writes the output of
    ``report_errors``, and appends the loaded files to ``archive_table``. Loading and logging a file
    are therefore atomic, so a job that fails at any point is safe to rerun.

    Returns the number of files by status.
    """
    delivery_log = delivery_log_table(job_name)
    new_deliveries = inbox.unread(
        store.read(delivery_log) if delivery_log in store else None
    )
    if new_deliveries is None:
        return {}
    staged = stage(new_deliveries.lines)
    counts = staged.counts
    if not counts:
        return counts
    log_entries = staged.files.rows.join(new_deliveries.paths, "file_id", "left")
    changes = [
        Upsert(delivery_log, log_entries, staged.files.select("file_id")),
        *report_errors(staged),
    ]
    if LOADED in counts:
        changes += build_changes(staged)
        if archive_table is not None:
            archive_names = staged.files.where(F.col("status") == LOADED).select(
                "file_id", "archive_name"
            )
            changes += [
                Append(
                    archive_table,
                    new_deliveries.lines.join(archive_names.for_join(), "file_id"),
                )
            ]
    store.commit(*changes)
    rejected_counts = {
        status: count for status, count in counts.items() if status != LOADED
    }
    if rejected_counts:
        _log.warning(
            "%s: rejected files %s; see table %s",
            job_name,
            rejected_counts,
            delivery_log.name,
        )
    return counts
