"""Detect benchmark contamination in training documents, allowing for token substitutions.

A *spaced seed* hashes the tokens at the 1 positions of a mask and ignores those at the 0 positions.
Documents are joined to benchmark items on the seed, and each seed hit is verified by comparing the
surrounding tokens. The masks guarantee that at least one seed per window is unaffected by the
allowed substitutions, so there are no false negatives, even though seeds are much longer than the
longest guaranteed contiguous match.

Tokens are lower-cased runs of letters and digits, or single Chinese and Japanese characters.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.llm.frames import row_key, staged
from vestline.llm.sparse_joins import BloomFilter, anti_join_keys

_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_TOKEN_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_CJK_RANGES}]]]+|[{_CJK_RANGES}]"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches.

    Positions past the end of either text count as mismatches, so a text needs at least
    ``window - substitutions`` tokens to match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "111101011", "11001001111")

    def __post_init__(self):
        if not self.substitutions < self.window <= 31:
            raise ValueError(
                "the window must be longer than the substitutions and at most 31"
            )
        placements = [
            {shift + offset for offset in _get_mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in itertools.combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(positions) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {positions}"
                )

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of its window, in tokens."""
        return self.window - min(map(len, self.masks))


def _get_mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping alignment of a document and a benchmark ``(item_id, text)``.

    ``first_token`` and ``end_token`` give the span of the overlapping windows in the document.
    """
    columns = "key.doc_id", "item_id", "first_token", "end_token"
    return _compute_overlaps(docs, benchmark, rule).select(*columns)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return a contamination summary for every input row.

    The columns are ``doc_id``, ``contaminated``, ``n_items`` (number of overlapping items),
    ``item_id`` (minimum overlapping item id, or null) and ``longest_overlap`` (in tokens).

    Null and empty texts never match. Null ids are treated as regular ids. Duplicate documents each
    get an output row, while duplicate items are counted once. Other columns are ignored.
    """
    overlap_stats = (
        _compute_overlaps(docs, benchmark, rule)
        .groupBy("key", "item_id")
        .agg(F.max(F.col("end_token") - F.col("first_token")).alias("length"))
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.min("item_id").alias("item_id"),
            F.max("length").alias("length"),
        )
    )
    return (
        docs.select(row_key(docs).alias("key"))
        .join(overlap_stats, "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "item_id",
            F.zeroifnull("length").cast("long").alias("longest_overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    return anti_join_keys(
        docs, staged(_compute_overlaps(docs, benchmark, rule).select("key").distinct())
    )


def find_unmatchable_items(
    benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return the benchmark items that are too short to match and need a smaller window."""
    return benchmark.where(F.size(_tokenize()) < rule.window - rule.substitutions)


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_TOKEN_PATTERN), 0
    )


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    item_seeds = _build_spaced_seeds(
        benchmark.select("item_id", "text"), "item_id", rule, padding=0
    )
    item_seeds = staged(
        item_seeds.toDF("item_id", "seed", "item_position", "item_context")
    )
    doc_seeds = _build_spaced_seeds(
        docs.select(row_key(docs).alias("key"), "text"), "key", rule, padding=1
    )
    seed_hits = (
        BloomFilter(item_seeds, F.col("seed"))
        .passing(doc_seeds)
        .join(item_seeds, "seed")
    )

    match_mask = sum(
        F.when(
            F.col("context")[offset] == F.col("item_context")[offset], 2**offset
        ).otherwise(0)
        for offset in reversed(range(rule.reach + rule.window))
    )
    shifted_mask = F.call_function("shiftright", F.col("equal"), F.col("shift"))
    matched_windows = (
        seed_hits.withColumn("equal", match_mask.cast("long"))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(rule.reach))))
        .withColumn("equal", shifted_mask.bitwiseAND(2**rule.window - 1))
        .where(F.bit_count("equal") >= rule.window - rule.substitutions)
    )
    bits = F.col("equal")
    window_start = F.col("position") - rule.reach + F.col("shift")
    alignment = F.col("position") - F.col("item_position")
    return matched_windows.groupBy("key", "item_id", alignment.alias("alignment")).agg(
        F.min(window_start + F.bit_count(bits.bitwiseAND(-bits) - 1)).alias(
            "first_token"
        ),
        F.max(window_start + F.length(F.bin(bits))).alias("end_token"),
    )


def _build_spaced_seeds(
    texts: DataFrame, id_col: str, rule: OverlapRule, padding: int
) -> DataFrame:
    """Return one ``seed`` per mask and token ``position``, with the surrounding token hashes."""
    left_pad, right_pad = (
        F.array_repeat(F.lit(padding), n) for n in (rule.reach, rule.window)
    )
    padded = F.concat(
        left_pad, F.transform(_tokenize(), lambda token: F.xxhash64(token)), right_pad
    )

    hashes = F.col("hashes")
    position = F.col("position")
    last_position = F.greatest(F.size(hashes) - rule.reach - rule.window - 1, F.lit(0))
    seeds = (
        F.xxhash64(
            F.lit(mask_index),
            *(
                hashes[position + (rule.reach + offset)]
                for offset in _get_mask_positions(mask)
            ),
        )
        for mask_index, mask in enumerate(rule.masks)
    )
    context = F.slice(hashes, position + 1, rule.reach + rule.window)
    return (
        texts.select(id_col, padded.alias("hashes"))
        .withColumn("position", F.explode(F.sequence(F.lit(0), last_position)))
        .withColumn("seed", F.explode(F.array(*seeds)))
        .select(id_col, "seed", "position", context.alias("context"))
    )
