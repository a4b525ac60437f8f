"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a hash ring. A key is assigned to the next node clockwise whose
shard is not full. This bounds shard loads while keeping key movement close to the minimum when the
number of shards changes.

Keys are inserted in order of their *arc*, the hash range between two adjacent nodes. All keys in an
arc probe the same shards, so the allocation can be computed from per-arc row counts, and each row
only needs its rank within its arc.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vestline.llm.crowds import salt_skewed_groups
from vestline.llm.frames import (
    make_nested_literal,
    bind_once,
    pack_columns,
    unpack_columns,
)
from vestline.scaling import MAX_ROWS_PER_WINDOW

_MOVES_TYPE = (
    "array<struct<arc int, moves array<struct<end long, shard int, shift long>>>>"
)
# Rank each arc in 2 ** _PART_BITS partitions so that no task has to sort an entire arc.
_PART_BITS = 8


@dataclass(frozen=True)
class HashRing:
    """Consistent hash ring that caps each shard at ``1 + slack`` times the average load.

    With zero slack, shard sizes differ by at most one row. More slack means fewer keys overflow.
    """

    n_shards: int
    virtual_nodes: int = 512
    slack: float = 0.0
    seed: int = 0

    def __post_init__(self):
        if self.n_shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "a ring needs a shard, a virtual node and no negative slack"
            )

    def nodes(self) -> list[tuple[int, int]]:
        """Return ``(position, shard)`` for every virtual node, in clockwise order."""

        def hash_node(shard: int, vnode: int) -> int:
            digest = hashlib.blake2b(
                f"{self.seed}:{shard}:{vnode}".encode(), digest_size=8
            )
            return int.from_bytes(digest.digest(), "big", signed=True)

        shards = range(self.n_shards)
        vnodes = range(self.virtual_nodes)
        return sorted(
            (hash_node(shard, vnode), shard) for shard in shards for vnode in vnodes
        )

    def capacities(self, n_rows: int) -> list[int]:
        if self.slack:
            return [
                math.ceil((1 + self.slack) * n_rows / self.n_shards)
            ] * self.n_shards
        base_size, remainder = divmod(n_rows, self.n_shards)
        return [base_size + (shard < remainder) for shard in range(self.n_shards)]


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key_cols: Sequence[str] = ("doc_id",),
    tie_break: Sequence[str] = (),
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index within the shard in pseudorandom order.

    The result is independent of the order and partitioning of ``df``, whose ``key_cols`` and
    ``tie_break`` columns are read twice. Null is treated as a regular key. Rows with the same key
    get separate slots in an order determined by ``tie_break``; rows equal in both are
    interchangeable. Even with skewed keys, only about ``max_rows_per_window`` rows are ranked
    together. Other columns are preserved unless they share a name with an output column.
    """
    nodes = ring.nodes()
    position = F.xxhash64(F.lit(ring.seed), *key_cols)
    keyed_df = pack_columns(
        df,
        arc=bind_once(
            position,
            lambda pos: _count_nodes_before(pos, [node_pos for node_pos, _ in nodes]),
        ),
        turn=F.xxhash64(position, *tie_break),
    ).withColumn("part", F.shiftright("turn", 64 - _PART_BITS))

    keyed_df, partition_sizes = salt_skewed_groups(
        keyed_df, ["arc", "part"], "turn", max_rows_per_window
    )
    arc_sizes = dict(partition_sizes.groupBy("arc").sum("n_rows").collect())
    plan = list(_allocate_arcs([shard for _, shard in nodes], arc_sizes, ring))
    plan_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.inline(make_nested_literal(plan, _MOVES_TYPE))
    )

    partition_cols = ["arc", "part", "piece"]
    running_total = F.sum("n_rows").over(
        Window.partitionBy("arc").orderBy("part", "piece")
    )
    local_rank = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("turn")) - 1
    )
    rank = F.col("rank")
    ranked_df = (
        keyed_df.join(
            partition_sizes.select(
                *partition_cols, (running_total - F.col("n_rows")).alias("before")
            ),
            partition_cols,
        )
        .withColumn("rank", F.col("before") + local_rank)
        .join(F.broadcast(plan_df), "arc")
        .withColumn("move", F.filter("moves", lambda move: rank < move["end"])[0])
    )
    return unpack_columns(
        ranked_df, shard=F.col("move.shard"), slot=rank + F.col("move.shift")
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _count_nodes_before(position: Column, node_positions: list[int]) -> Column:
    nodes = make_nested_literal(node_positions, "array<long>")
    steps = [2**bit for bit in reversed(range(len(node_positions).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(nodes, count + step - 1) < position, count + step
        ).otherwise(count)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _allocate_arcs(
    node_shards: list[int], arc_sizes: Mapping[int, int], ring: HashRing
) -> Iterator[dict]:
    """Allocate each arc's rows to shards.

    Each move assigns the remaining ranks below ``end`` to ``shard``, at slot rank + ``shift``.
    """
    capacities = ring.capacities(sum(arc_sizes.values()))
    loads = [0] * ring.n_shards
    node = 0
    for arc, size in sorted(arc_sizes.items()):
        node, n_assigned, moves = max(node, arc), 0, []
        while n_assigned < size:
            shard = node_shards[node % len(node_shards)]
            if chunk_size := min(size - n_assigned, capacities[shard] - loads[shard]):
                n_assigned += chunk_size
                loads[shard] += chunk_size
                moves.append(
                    {
                        "end": n_assigned,
                        "shard": shard,
                        "shift": loads[shard] - n_assigned,
                    }
                )
            else:
                node += 1
        yield {"arc": arc, "moves": moves}
