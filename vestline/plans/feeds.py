"""Reports on external inputs: delivered files and model replies.

File reports read the line tables in a plain folder or, if provided, ``inboxes`` keyed by feed:
``quotes``, ``contracts`` or ``sheets``. Files from an inbox are listed with their ``path``. A store
alone is not enough, because it only reflects the files that were loaded and already merged.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vestline.operators import deliveries, revisions
from vestline.operators.outside_models import summarise_reply_health
from vestline.scaling import broadcast_if_small
from vestline.sources import sheets
from vestline.sources.feeds import CONTRACT_FEED, QUOTE_FEED
from vestline.sources.inbox import Arrivals, Inbox, LineTable
from vestline.sources.parquet import TableFolder, literal_path
from vestline.sources.store import Store, read_tables
from vestline.tables import (
    BENEFIT_REPLIES,
    CONTRACT_LINES,
    CONTRACT_SNAPSHOTS,
    CURVE_REPLIES,
    QUOTE_LINES,
    SHEET_LINES,
    SWAP_QUOTES,
    delivery_log_table,
)

Inboxes = Mapping[str, Inbox] | None
Report = Callable[[DataFrame], DataFrame]

LINE_TABLES = {
    "quotes": QUOTE_LINES,
    "contracts": CONTRACT_LINES,
    "sheets": SHEET_LINES,
}


class MissingInboxError(LookupError):
    """Raised when a report needs a feed for which no inbox was provided."""


def scan_regulator_sheets(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Unpivot the regulator's wide sheets into one long table of labelled cells."""
    return _DeliveredFiles(spark, location, inboxes).report(
        "sheets", sheets.sheet_cells
    )


def regulator_curve_settings(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Return each named sheet column's curve code and settings, and whether it can be loaded."""
    return (
        _DeliveredFiles(spark, location, inboxes)
        .report("sheets", sheets.sheet_columns)
        .where(F.col("region").isNotNull())
        .withColumn("complete", F.col("reason").isNull())
        .drop("spots", "reason")
    )


def parse_tickers(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Parse each delivered ticker into its swap id and tenor."""
    return _DeliveredFiles(spark, location, inboxes).report(
        "quotes", deliveries.ticker_catalogue
    )


def malformed_lines(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Report the validation error for each malformed line in the quote and contract files."""
    return _DeliveredFiles(spark, location, inboxes).report_by_feed(
        quotes=partial(deliveries.line_faults, feed=QUOTE_FEED),
        contracts=partial(deliveries.line_faults, feed=CONTRACT_FEED),
    )


def quote_key_violations(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Find null, duplicate and conflicting keys within each quote file."""
    find_violations = partial(deliveries.key_violations, feed=QUOTE_FEED)
    return (
        _DeliveredFiles(spark, location, inboxes)
        .report("quotes", find_violations)
        .drop("n_distinct")
    )


def contract_key_violations(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Find null, duplicate and conflicting keys within each contract file."""
    find_violations = partial(deliveries.key_violations, feed=CONTRACT_FEED)
    return _DeliveredFiles(spark, location, inboxes).report(
        "contracts", find_violations
    )


def delivery_log(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Return the load status and archive name of each file in the three feeds."""
    return _DeliveredFiles(spark, location, inboxes).report_by_feed(
        quotes=partial(deliveries.file_statuses, feed=QUOTE_FEED),
        contracts=partial(deliveries.file_statuses, feed=CONTRACT_FEED),
        sheets=deliveries.sheet_statuses,
    )


def resent_deliveries(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Find redelivered files, which revert any corrections received in between."""
    reports = dict.fromkeys(LINE_TABLES, deliveries.resent_files)
    return _DeliveredFiles(spark, location, inboxes).report_by_feed(**reports)


def quote_merge_audit(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Count the quotes that each valid pending file would insert, update or leave unchanged."""

    def audit_merge(lines: DataFrame) -> DataFrame:
        staged = deliveries.stage_feed(lines, QUOTE_FEED)
        return revisions.quote_changes_per_file(
            staged, *read_tables(spark, location, SWAP_QUOTES)
        )

    return _DeliveredFiles(spark, location, inboxes).report(
        "quotes", audit_merge, unread_only=True
    )


def contract_merge_audit(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Preview the keys the next contract load would insert and the attributes it would update."""

    def audit_merge(lines: DataFrame) -> DataFrame:
        (snapshots,) = read_tables(spark, location, CONTRACT_SNAPSHOTS)
        staged = deliveries.stage_feed(lines, CONTRACT_FEED)
        return revisions.preview_contract_load(staged.rows, snapshots)

    return _DeliveredFiles(spark, location, inboxes).report(
        "contracts", audit_merge, unread_only=True
    )


def quote_revision_history(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Return the successive versions of each quote, which the next load will overwrite."""

    def build_history(lines: DataFrame) -> DataFrame:
        staged = deliveries.stage_feed(lines, QUOTE_FEED)
        return revisions.quote_versions(
            staged.rows, *read_tables(spark, location, SWAP_QUOTES)
        )

    return _DeliveredFiles(spark, location, inboxes).report(
        "quotes", build_history, unread_only=True
    )


def regulator_reissues(
    spark: SparkSession, location: str, inboxes: Inboxes = None
) -> DataFrame:
    """Compare each reissued regulator curve with its previous version."""
    return _DeliveredFiles(spark, location, inboxes).report(
        "sheets",
        lambda lines: revisions.reissue_differences(sheets.sheet_columns(lines)),
    )


def model_reply_health(spark: SparkSession, location: str) -> DataFrame:
    """Count failed replies and unanswered requests per external model and day."""
    return summarise_reply_health(
        *read_tables(spark, location, CURVE_REPLIES, BENEFIT_REPLIES)
    )


class _DeliveredFiles:
    """Resolves each feed's input files and runs reports on them."""

    def __init__(self, spark: SparkSession, location: str, inboxes: Inboxes):
        self._store = Store(spark, location)
        self._with_paths = bool(inboxes)
        self._inboxes = inboxes or {}
        if not inboxes and not self._store.version:
            folder = TableFolder(spark, location)
            paths = {
                feed: literal_path(folder.path(table))
                for feed, table in LINE_TABLES.items()
            }
            self._inboxes = {
                feed: LineTable(spark, path) for feed, path in paths.items()
            }

    def report(
        self, feed: str, report_fn: Report, unread_only: bool = False
    ) -> DataFrame:
        if feed not in self._inboxes:
            raise MissingInboxError(f"this report needs the inbox of the {feed}")
        inbox = self._inboxes[feed]
        log_table = delivery_log_table(feed)
        if unread_only and log_table in self._store:
            lines, paths = inbox.unread(self._store.read(log_table)) or Arrivals.none(
                inbox.spark
            )
        else:
            lines, paths = inbox.everything()
        df = report_fn(lines)
        if self._with_paths and "file_id" in df.columns:
            return df.join(broadcast_if_small(paths), "file_id", "left").select(
                *df.columns, "path"
            )
        return df

    def report_by_feed(self, **reports: Report) -> DataFrame:
        feeds = [feed for feed in reports if feed in self._inboxes] or list(reports)
        results = {feed: self.report(feed, reports[feed]) for feed in feeds}
        labelled = (
            df.select(F.lit(feed).alias("feed"), "*") for feed, df in results.items()
        )
        return reduce(DataFrame.unionByName, labelled)
