"""Batched processing of many small groups of texts."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from vestline.llm.shingles import CHUNK_BYTES, iter_chunks


def map_text_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func`` with batches of complete groups, each sorted by ``order``, and the group sizes.

    ``keys`` must be non-null integer columns, and the caller must keep every group small. With
    ``applyInArrow``, per-call overhead would dominate on groups as small as two rows. Range
    partitioning balances rows across tasks when group sizes are skewed, but scans ``df`` twice.
    """

    def process_groups(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(starts, append=len(table))
        n_bytes = np.add.reduceat(
            pc.binary_length(table["text"]).to_numpy(), starts, dtype=int
        )
        for chunk in iter_chunks(n_bytes, CHUNK_BYTES):
            groups = table.slice(
                starts[chunk.start], sizes[chunk].sum()
            ).combine_chunks()
            yield from func(groups, sizes[chunk]).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            key_columns = (table[key].to_numpy() for key in keys)
            key_changed = np.any(
                [values[1:] != values[:-1] for values in key_columns], axis=0
            )
            starts = np.flatnonzero(np.append(True, key_changed))
            yield from process_groups(table[: starts[-1]], starts[:-1])
            pending_batches = table[starts[-1] :].to_batches()
        if pending_batches:
            yield from process_groups(
                pa.Table.from_batches(pending_batches), np.array([0])
            )

    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys, *order)
    return sorted_df.mapInArrow(process_partition, schema)
