"""Track change history across deliveries, since a load retains only the latest value per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestline.functions.columns import get_matching_labels
from vestline.functions.rates import gap_in_bps
from vestline.operators.deliveries import Staged
from vestline.scaling import (
    latest_per_key,
    broadcast_if_small,
    filter_by_keys,
    with_neighbours,
)
from vestline.session import materialize
from vestline.sources.sheets import complete_columns
from vestline.tables import (
    COLUMN_KEY,
    CONTRACT_KEY,
    CONTRACT_SNAPSHOTS,
    CURVE_KEY,
    LOADED,
    QUOTE_KEY,
)


def quote_changes_per_file(staged: Staged, quotes: DataFrame) -> DataFrame:
    """Count inserted, changed and unchanged keys per valid file, applying files in order."""
    history, _ = _build_quote_history(staged.rows, quotes)
    is_inserted = F.col("before").isNull()
    is_unchanged = F.col("value").eqNullSafe(F.col("before.value"))
    outcomes = history.where(F.col("file_id").isNotNull()).select(
        "file_id",
        F.when(is_inserted, "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("changed")
        .alias("outcome"),
        F.when(
            ~is_unchanged, F.abs(gap_in_bps(F.col("value"), F.col("before.value")))
        ).alias("change"),
    )
    # Add a row with a null outcome per file so that files without data rows get zero counts.
    valid_files = staged.files.where(F.col("status") == LOADED).select("file_id").rows
    return (
        outcomes.unionByName(valid_files, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            *(
                F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
                for outcome in ("inserted", "changed", "unchanged")
            ),
            F.max("change").alias("max_change_bps"),
        )
    )


def quote_versions(incoming: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return one version per change in each quote's value, starting with the stored value."""
    history, unaffected_quotes = _build_quote_history(incoming, quotes)
    is_new_version = F.col("before").isNull() | ~F.col("value").eqNullSafe(
        F.col("before.value")
    )
    changes = materialize(
        history.where(is_new_version).select(*QUOTE_KEY, "value", "file_id")
    )
    versions = with_neighbours(changes, QUOTE_KEY, ["file_id"], ["file_id"]).select(
        *QUOTE_KEY,
        F.col("position").cast("int").alias("version"),
        "value",
        "file_id",
        F.col("after.file_id").alias("replaced_by"),
    )
    return versions.unionByName(
        unaffected_quotes.withColumn("version", F.lit(1)), allowMissingColumns=True
    )


def preview_contract_load(incoming: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Preview the upsert action and changed columns for each incoming contract key."""
    attributes = CONTRACT_SNAPSHOTS.attributes
    latest_records = materialize(latest_per_key(incoming, CONTRACT_KEY, ["file_id"]))
    stored = filter_by_keys(snapshots, latest_records.select(*CONTRACT_KEY)).select(
        *CONTRACT_KEY, F.struct(*attributes).alias("stored")
    )
    is_stored = F.col("stored").isNotNull()
    changed_columns = get_matching_labels(
        {
            name: is_stored & ~F.col(name).eqNullSafe(F.col(f"stored.{name}"))
            for name in attributes
        }
    )
    action = (
        F.when(~is_stored, "insert")
        .when(F.size("changed_columns") > 0, "update")
        .otherwise("unchanged")
    )
    return (
        latest_records.join(stored, CONTRACT_KEY, "left")
        .withColumn("changed_columns", changed_columns)
        .select(*CONTRACT_KEY, "file_id", action.alias("action"), "changed_columns")
    )


def reissue_differences(sheet_columns: DataFrame) -> DataFrame:
    """Compare each complete sheet column with the previous version of the same curve."""
    versions = complete_columns(sheet_columns).select(
        *COLUMN_KEY, *CURVE_KEY, "alpha", "spots"
    )
    abs_diffs_bps = F.zip_with(
        "spots", "before.spots", lambda new, old: F.abs(gap_in_bps(new, old))
    )
    return (
        with_neighbours(
            materialize(versions), CURVE_KEY, COLUMN_KEY, ["file_id", "alpha", "spots"]
        )
        .where(F.col("before").isNotNull())
        .withColumn("gaps", abs_diffs_bps)
        .select(
            *COLUMN_KEY,
            *CURVE_KEY,
            F.col("before.file_id").alias("previous_file_id"),
            F.size(F.filter("gaps", lambda diff: diff > 0))
            .cast("bigint")
            .alias("n_changed"),
            F.array_max("gaps").alias("max_abs_bps"),
            (F.col("alpha") - F.col("before.alpha")).alias("alpha_change"),
        )
    )


def _build_quote_history(
    incoming: DataFrame, quotes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Order each incoming key's values, stored value first, with the previous one in ``before``.

    Also returns the stored quotes with no incoming rows. These make up most of the history and do
    not need sorting.
    """
    keys = broadcast_if_small(incoming.select(*QUOTE_KEY).distinct())
    stored = quotes.select(
        *QUOTE_KEY, "value", F.lit(None).cast("bigint").alias("file_id")
    )
    history = stored.join(keys, QUOTE_KEY, "left_semi").unionByName(incoming)
    return (
        with_neighbours(history, QUOTE_KEY, ["file_id"], ["value"]),
        stored.join(keys, QUOTE_KEY, "left_anti"),
    )
