"""Bloom filter joins that avoid shuffling a whole corpus when only a few of its rows match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.llm.frames import pack_columns, row_key, unpack_columns

# A Bloom filter has at most 2 ** SLOT_BITS slots, each a 64-bit row. Above MAX_MEMBERS_PER_SLOT,
# its false positive rate is too high to be useful.
SLOT_BITS = 20
MAX_MEMBERS_PER_SLOT = 32


class BloomFilter:
    """A Bloom filter over a 64-bit ``digest`` column, small enough to broadcast at any scale."""

    def __init__(self, members: DataFrame, digest: Column):
        slot = F.shiftrightunsigned(digest, 64 - SLOT_BITS)
        one = F.lit(1).cast("long")
        positions = (
            F.shiftright(digest, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        first_bit, second_bit, third_bit = (
            F.call_function("shiftleft", one, pos) for pos in positions
        )
        mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
        slots = members.groupBy(slot.alias("bloom_slot")).agg(
            F.bit_or(mask).alias("bloom_bits")
        )
        self._slots = F.broadcast(slots)
        self._hit = (slot == F.col("bloom_slot")) & (
            F.col("bloom_bits").bitwiseAND(mask) == mask
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose digest matches the filter, including false positives."""
        return rows.join(self._slots, self._hit, "left_semi")

    def failing(self, rows: DataFrame) -> DataFrame:
        """Return the rows that are definitely not members, the complement of ``passing``."""
        return rows.join(self._slots, self._hit, "left_anti")


def sparse_join(rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join wide ``rows`` to a narrow, staged ``lookup`` table on the ``key`` column.

    Only rows that pass a Bloom filter of the join keys are shuffled, unless the key count exceeds
    the filter's capacity. A shuffle hash join builds on ``lookup``, so the wide rows are never
    sorted. A ``left`` or ``left_anti`` join scans ``rows`` twice.
    """
    build_side = lookup.hint("shuffle_hash")
    if lookup.count() > MAX_MEMBERS_PER_SLOT * 2**SLOT_BITS:
        return rows.join(build_side, "key", how)
    bloom = BloomFilter(lookup, F.xxhash64("key"))
    joined = bloom.passing(rows).join(build_side, "key", how)
    if how in ("left", "left_anti"):
        return joined.unionByName(bloom.failing(rows), allowMissingColumns=True)
    return joined


def anti_join_keys(
    docs: DataFrame, excluded_keys: DataFrame, key: Column | None = None
) -> DataFrame:
    """Drop rows whose ``key`` (default: ``row_key``) is in the staged ``excluded_keys`` table."""
    rows = pack_columns(docs, key=row_key(docs) if key is None else key)
    return unpack_columns(sparse_join(rows, excluded_keys, "left_anti"))
