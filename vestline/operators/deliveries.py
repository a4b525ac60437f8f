"""Validation and staging of delivered files. Each file is accepted or rejected as a whole."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.functions.codes import extract_swap_id, extract_tenor
from vestline.functions.columns import any_null
from vestline.scaling import Measured, broadcast_if_small, checkpoint_with_metrics
from vestline.session import materialize
from vestline.sources.feeds import (
    QUOTE_FEED,
    Feed,
    parse_data_lines,
    parse_lines,
    parse_well_formed_rows,
)
from vestline.sources.sheets import complete_columns, sheet_columns
from vestline.tables import CURVE_KEY, LOADED, STATUSES

# Filename prefixes for archived files.
QUOTE_ARCHIVE_PREFIX = "swaps_"
SHEET_ARCHIVE_PREFIX = "eiopa_"


class Staged(NamedTuple):
    """Deliveries that were parsed once and checkpointed.

    ``files`` holds each file's ``arrived_at``, ``n_lines``, ``status``, ``archive_name`` and
    ``n_keys`` (the number of keys to load).
    """

    files: Measured
    rows: DataFrame

    @classmethod
    def of(cls, files: DataFrame, rows: DataFrame) -> "Staged":
        counts = {status: F.count_if(F.col("status") == status) for status in STATUSES}
        return cls(checkpoint_with_metrics(files, **counts), rows)

    @property
    def counts(self) -> dict[str, int]:
        """The number of files by status."""
        return {status: count for status, count in self.files.figures.items() if count}


def stage_feed(lines: DataFrame, feed: Feed, strict: bool = False) -> Staged:
    """Validate quote or contract files. ``rows`` holds one row per key per valid file.

    A file is rejected if it has a malformed line, a null key, or conflicting rows for a key. With
    ``strict``, exact duplicate rows also cause rejection.
    """
    deduplicated = materialize(_deduplicate_lines(lines, feed))
    staged = Staged.of(
        _summarise_feed_files(deduplicated, feed, strict), deduplicated.where("is_row")
    )
    rejected_ids = staged.files.where(F.col("status") != LOADED).select("file_id")
    valid_rows = staged.rows.join(rejected_ids.for_join(), "file_id", "left_anti")
    return staged._replace(rows=valid_rows.select("file_id", *feed.key, *feed.values))


def stage_sheets(lines: DataFrame, regions: Sequence[str] | None = None) -> Staged:
    """Validate regulator sheets. ``rows`` holds their columns, optionally filtered by ``regions``.

    A sheet is accepted if at least one of the selected columns is complete.
    """
    columns = sheet_columns(lines)
    columns = materialize(
        columns.where(F.col("region").isin(*regions)) if regions else columns
    )
    rejection_status = "not_in_regions" if regions else "malformed"
    return Staged.of(_summarise_sheet_files(lines, columns, rejection_status), columns)


def stage_data_lines(lines: DataFrame) -> Staged:
    """Stage files without validation, for monitoring jobs. ``rows`` excludes header lines."""
    files = lines.groupBy("file_id").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count("*").alias("n_lines"),
        F.lit(LOADED).alias("status"),
        F.lit(None).cast("string").alias("archive_name"),
        F.lit(0).alias("n_keys"),
    )
    return Staged.of(files, lines.where(F.col("line_no") > 1))


def file_statuses(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the validation status of each quote or contract file without loading it."""
    return _summarise_feed_files(_deduplicate_lines(lines, feed), feed).drop("n_keys")


def sheet_statuses(lines: DataFrame) -> DataFrame:
    """Return the validation status of each sheet without loading it."""
    return _summarise_sheet_files(lines, sheet_columns(lines)).drop("n_keys")


def resent_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file's content, along with the original file id.

    Files are compared by a 128-bit fingerprint. Line hashes can be aggregated in any order, so
    no file has to be reassembled in a single task.
    """
    fingerprint_cols = ["n_lines", "upper", "lower"]
    files = materialize(
        lines.groupBy("file_id").agg(
            F.max("arrived_at").alias("arrived_at"),
            F.count("*").alias("n_lines"),
            F.bit_xor(F.xxhash64("line_no", "line")).alias("upper"),
            F.bit_xor(F.xxhash64("line", "line_no")).alias("lower"),
        )
    )
    originals = files.groupBy(*fingerprint_cols).agg(
        F.min("file_id").alias("original_file_id")
    )
    return (
        files.join(broadcast_if_small(originals), fingerprint_cols)
        .where(F.col("file_id") > F.col("original_file_id"))
        .select("file_id", "arrived_at", "n_lines", "original_file_id")
    )


def line_faults(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each malformed line with its first parse error so the sender can correct the file."""
    return (
        parse_data_lines(lines, feed)
        .where(~F.col("well_formed"))
        .select("file_id", "line_no", "fault", "line")
    )


def key_violations(lines: DataFrame, feed: Feed) -> DataFrame:
    """Find keys that contain a null or are duplicated within a file."""
    has_null_key = any_null(feed.key)
    reason = (
        F.when(has_null_key, "null_key")
        .when(F.count("*") > 1, "conflict")
        .otherwise("repeat")
    )
    return (
        parse_well_formed_rows(lines, feed)
        .groupBy("file_id", *feed.key, *feed.values)
        .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("line_no"))
        .groupBy("file_id", *feed.key)
        .agg(
            reason.alias("reason"),
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_distinct"),
            F.min("line_no").alias("first_line_no"),
        )
        .where(has_null_key | (F.col("n_lines") > 1))
    )


def ticker_catalogue(quote_lines: DataFrame) -> DataFrame:
    """List identifiers on well-formed lines with their swap id, tenor and quote date range."""
    identifier = F.col("identifier")
    return (
        parse_well_formed_rows(quote_lines, QUOTE_FEED)
        .where(identifier.isNotNull())
        .groupBy("identifier")
        .agg(
            extract_swap_id(identifier).alias("swap_id"),
            extract_tenor(identifier).alias("tenor"),
            F.count("*").alias("n_lines"),
            F.min("value_date").alias("first_date"),
            F.max("value_date").alias("last_date"),
        )
    )


def count_quote_lateness(lines: DataFrame, allowed_days: int = 7) -> DataFrame:
    """Count total, malformed and late data lines by arrival date and swap id (batch or stream)."""
    delay_days = F.datediff("arrival_date", "value_date")
    return (
        parse_lines(lines, QUOTE_FEED)
        .withColumns(QUOTE_FEED.derive())
        .withColumn("arrival_date", F.col("arrived_at").cast("date"))
        .groupBy("arrival_date", "swap_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(~F.col("well_formed")).alias("n_malformed"),
            F.count_if(delay_days > allowed_days).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def merge_lateness_counts(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """Merge two results of ``count_quote_lateness``."""
    sums = (F.sum(name).alias(name) for name in ("n_lines", "n_malformed", "n_late"))
    grouped = totals.unionByName(counts).groupBy("arrival_date", "swap_id")
    return grouped.agg(*sums, F.max("max_delay_days").alias("max_delay_days"))


def _deduplicate_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate parsed lines per file. Grouping by the value columns as well avoids a sort."""
    is_data_line = F.col("line_no") > 1
    is_row = (is_data_line & F.col("well_formed")).alias("is_row")
    return (
        parse_lines(lines, feed)
        .withColumns(feed.derive())
        .groupBy("file_id", is_row, *feed.key, *feed.values)
        .agg(
            F.count("*").alias("n_lines"),
            F.max("arrived_at").alias("arrived_at"),
            F.bool_or(is_data_line & ~F.col("well_formed")).alias("malformed"),
        )
    )


def _summarise_feed_files(
    deduplicated: DataFrame, feed: Feed, strict: bool = False
) -> DataFrame:
    def any_row(condition: Column) -> Column:
        return F.bool_or(F.col("is_row") & condition)

    status = (
        F.when(F.bool_or("malformed"), "malformed")
        .when(any_row(any_null(feed.key)), "null_key")
        .when(any_row(F.col("n_distinct") > 1), "conflict")
        .when(any_row(F.col("n_lines") > 1) & strict, "repeat")
        .otherwise(LOADED)
    )
    common_aggs = F.max("arrived_at").alias("arrived_at"), F.sum("n_lines").alias(
        "n_lines"
    )
    n_keys = F.when(status == LOADED, F.count_if("is_row")).otherwise(0)
    # Format via a string cast, since date_format would apply the session time zone.
    timestamp_suffix = F.translate(
        F.col("arrived_at").cast("string").substr(1, 19), "- :", "__"
    )
    should_archive = (F.col("status") == LOADED) & (feed is QUOTE_FEED)
    return (
        deduplicated.groupBy("file_id", "is_row", *feed.key)
        .agg(
            *common_aggs,
            F.bool_or("malformed").alias("malformed"),
            F.count("*").alias("n_distinct")
        )
        .groupBy("file_id")
        .agg(*common_aggs, status.alias("status"), n_keys.alias("n_keys"))
        .withColumn(
            "archive_name",
            F.when(should_archive, _csv_name(QUOTE_ARCHIVE_PREFIX, timestamp_suffix)),
        )
    )


def _summarise_sheet_files(
    lines: DataFrame, columns: DataFrame, rejection_status: str = "malformed"
) -> DataFrame:
    latest_date = F.max("value_date")
    # The collected set is bounded: a sheet has at most as many curves as fields per line.
    curve_keys = F.collect_set(
        F.when(F.col("swap_id").isNotNull(), F.struct(*CURVE_KEY))
    )
    return (
        lines.select("file_id", "arrived_at")
        .unionByName(
            complete_columns(columns).select("file_id", *CURVE_KEY),
            allowMissingColumns=True,
        )
        .groupBy("file_id")
        .agg(
            F.max("arrived_at").alias("arrived_at"),
            F.count("arrived_at").alias("n_lines"),
            F.when(latest_date.isNull(), rejection_status)
            .otherwise(LOADED)
            .alias("status"),
            _csv_name(SHEET_ARCHIVE_PREFIX, latest_date.cast("string")).alias(
                "archive_name"
            ),
            F.size(curve_keys).alias("n_keys"),
        )
    )


def _csv_name(prefix: str, suffix: Column) -> Column:
    return F.concat(F.lit(prefix), suffix, F.lit(".csv"))
