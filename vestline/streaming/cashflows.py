"""Incremental, per-contract cash flow updates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vestline.jobs.intake import ingest_deliveries
from vestline.operators.deliveries import Staged, stage_feed
from vestline.operators.projection import project_benefits, select_projectable
from vestline.scaling import latest_per_key, filter_by_keys, checkpoint_with_metrics
from vestline.sources.feeds import CONTRACT_FEED
from vestline.sources.inbox import Inbox
from vestline.sources.store import Store, Upsert
from vestline.streaming.runner import CATCH_UP, Pace, follow
from vestline.tables import CASHFLOWS, GOVERNING_CONTRACTS

_PRECEDENCE_COLUMNS = ["value_date", "file_id"]


def start_cashflow_update_stream(
    store: Store, inbox: Inbox, basis: DataFrame, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Start a stream that reprojects only the contracts changed by incoming files.

    ``governing_contracts`` stores the latest record for each contract, by value date and then file
    ID. When that record changes, its projected benefits replace all of the contract's cash flows.
    Use this instead of the full refresh; do not run both against the same store.
    """
    return follow(
        store, inbox, "cashflow_updates", partial(_reproject, basis=basis), pace
    )


def _reproject(store: Store, inbox: Inbox, basis: DataFrame) -> dict[str, int]:
    def build_changes(staged: Staged) -> list[Upsert]:
        updates = checkpoint_with_metrics(
            _find_superseding_rows(staged.rows, store.read(GOVERNING_CONTRACTS))
        )
        contract_keys = updates.select("contract_no")
        return [
            Upsert(GOVERNING_CONTRACTS, updates.rows, contract_keys),
            Upsert(
                CASHFLOWS,
                project_benefits(select_projectable(updates.rows, basis)),
                contract_keys,
            ),
        ]

    stage = partial(stage_feed, feed=CONTRACT_FEED)
    return ingest_deliveries(store, inbox, "cashflow_updates", stage, build_changes)


def _find_superseding_rows(incoming_df: DataFrame, current_df: DataFrame) -> DataFrame:
    candidates = checkpoint_with_metrics(
        latest_per_key(incoming_df, ["contract_no"], _PRECEDENCE_COLUMNS)
    )
    current_versions_df = filter_by_keys(
        current_df, candidates.select("contract_no")
    ).select("contract_no", F.struct(*_PRECEDENCE_COLUMNS).alias("held"))
    return (
        candidates.rows.join(current_versions_df, "contract_no", "left")
        .where(
            F.col("held").isNull() | (F.struct(*_PRECEDENCE_COLUMNS) > F.col("held"))
        )
        .drop("held")
    )
