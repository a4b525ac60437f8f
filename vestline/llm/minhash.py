"""Find similar word sequences with MinHash LSH and verify them by exact Jaccard similarity.

The pipeline operates on *units*, which are whole documents or paragraphs:

1. ``Matcher.sketch`` computes signatures, and ``deduplicate_units`` collapses exact duplicates.
2. ``assign_buckets`` groups units whose signatures match in a band. Large buckets are split into
   blocks, and each pair of blocks forms a *tile* of bounded size, so buckets are never truncated
   and need not fit in one task. A pair of units is assigned to the first band in which it
   collides, and therefore to exactly one tile from ``build_all_tiles``.
3. ``aggregate_verified_links`` compares the texts within each tile. Pairs are only materialized
   inside tasks: each tile emits at most one row per unit.
4. ``build_clusters`` computes connected components from the links.

Counting every link in a very large near-duplicate cluster takes quadratic time, but finding its
components does not: ``build_spanning_tiles`` connects most units, and ``build_remaining_tiles``
pairs only the unconnected units with all the others. The resulting components are the same.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.llm.components import find_component_roots
from vestline.llm.frames import join_group_aggregates, staged
from vestline.llm.shingles import (
    TokenizedTexts,
    iter_chunks,
    jaccard_similarity,
    splitmix64,
    ragged_indices,
)
from vestline.llm.text_groups import map_text_groups

SKETCH_COLUMNS = "fingerprint binary, n_shingles long, signature binary"

_BUCKET_KEYS = ["band", "bucket"]
_TILE_KEYS = [*_BUCKET_KEYS, "low_block", "high_block"]
_PAIRS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a signature into ``bands`` bands of ``rows`` MinHash values."""

    bands: int
    rows: int

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity do not collide in any band."""
        return (1 - similarity**self.rows) ** self.bands


def tune_banding(threshold: float, miss_rate: float, max_hashes: int) -> Banding:
    """Return the most selective banding that stays within ``miss_rate`` at the threshold."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).miss_rate(threshold) <= miss_rate:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a miss rate of {miss_rate} at {threshold}"
    )


@dataclass(frozen=True)
class Matcher:
    """Similarity criteria and LSH settings for generating and verifying candidate pairs.

    ``hurdles`` holds pruning thresholds ``(n, m)``: a candidate is pruned unless at least ``m`` of
    its first ``n`` MinHash values match. ``block_units`` and ``block_shingles`` limit the expected
    units and shingles per block, which bounds task memory. A bucket with more than
    ``huge_bucket_blocks`` blocks is oversized. These three settings do not affect the result.
    """

    shingle_words: int
    threshold: float
    banding: Banding
    hurdles: tuple[tuple[int, int], ...] = ()
    block_units: int = 256
    block_shingles: int = 500_000
    huge_bucket_blocks: int = 32

    def sketch(
        self, words: TokenizedTexts, first: np.ndarray, end: np.ndarray
    ) -> dict[str, pa.Array]:
        """Compute ``SKETCH_COLUMNS`` for non-empty spans, keeping 16 bits per MinHash value."""
        shingles, counts = words.shingles(first, end, self.shingle_words)
        odd_shingles = shingles.astype(np.uint32) | 1
        offsets = np.cumsum(counts) - counts
        factors = splitmix64(
            np.arange(1, self.banding.n_hashes + 1, dtype=np.uint64)
        ).astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(odd_shingles * factor, offsets)
            for factor in factors | 1
        ]
        signatures = (np.stack(min_hashes, axis=1) >> 1).astype("<u2")
        return {
            "fingerprint": pa.array(words.fingerprints(first, end), pa.binary()),
            "n_shingles": pa.array(counts),
            "signature": pa.array([row.tobytes() for row in signatures], pa.binary()),
        }

    def candidates(
        self, members: pa.Table, tile_sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row index pairs that first collide in their tile's band and pass pruning.

        Each tile's rows must be contiguous in ``members`` and sorted by block.
        """
        signatures = np.frombuffer(b"".join(members["signature"].to_pylist()), "<u2")
        signatures = signatures.reshape(len(members), self.banding.n_hashes)
        keys = np.zeros((self.banding.bands, len(members)), np.uint64)
        for row in range(self.banding.rows):
            keys = splitmix64(keys + signatures[:, row :: self.banding.rows].T)
        band = members["band"].to_numpy()

        for left, right in _iter_tile_pairs(members, tile_sizes):
            for prev_band in range(band[left].max(initial=0)):
                keep = (keys[prev_band][left] != keys[prev_band][right]) | (
                    band[left] <= prev_band
                )
                left, right = left[keep], right[keep]
            collides = keys[band[left], left] == keys[band[left], right]
            left, right = left[collides], right[collides]

            n_compared = 0
            n_matches = np.zeros(len(left), np.int64)
            for n_values, min_matches in self.hurdles:
                values = signatures[:, n_compared:n_values]
                n_matches += (values[left] == values[right]).sum(axis=1)
                passed = n_matches >= min_matches
                n_compared = n_values
                left = left[passed]
                right = right[passed]
                n_matches = n_matches[passed]
            yield left, right

    def matches(
        self, members: pa.Table, tile_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``candidates`` that meet the threshold and their exact Jaccard similarity."""
        left, right = map(np.concatenate, zip(*self.candidates(members, tile_sizes)))
        words = TokenizedTexts(members["text"].to_pylist())
        shingles, counts = words.shingles(
            words.bounds[:-1], words.bounds[1:], self.shingle_words
        )

        tile_bounds, offsets = (
            np.append(0, np.cumsum(sizes)) for sizes in (tile_sizes, counts)
        )
        pair_bounds = np.searchsorted(left, tile_bounds)
        similarity = np.empty(len(left))
        for start, end, pair_slice in zip(
            tile_bounds, tile_bounds[1:], map(slice, pair_bounds, pair_bounds[1:])
        ):
            tile = shingles[offsets[start] : offsets[end]], counts[start:end]
            similarity[pair_slice] = jaccard_similarity(
                *tile, left[pair_slice] - start, right[pair_slice] - start
            )
        is_similar = similarity >= self.threshold
        return left[is_similar], right[is_similar], similarity[is_similar]


def _iter_tile_pairs(
    members: pa.Table, tile_sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row in a tile's low block with the subsequent rows in its high block."""
    block, low, high = (
        members[name].to_numpy() for name in ("block", "low_block", "high_block")
    )
    tile_index, _ = ragged_indices(tile_sizes)
    end = np.cumsum(tile_sizes)[tile_index]
    n_high = np.bincount(tile_index[block == high], minlength=len(tile_sizes))[
        tile_index
    ]
    start = np.maximum(np.arange(len(tile_index)) + 1, end - n_high)
    pair_counts = np.where(block == low, end - start, 0)
    for chunk in iter_chunks(pair_counts, _PAIRS_PER_BATCH):
        row, offset = ragged_indices(pair_counts[chunk])
        yield row + chunk.start, start[chunk][row] + offset


def deduplicate_units(units: DataFrame) -> DataFrame:
    """Deduplicate units by word sequence. Requires a unique ``id``, ``key`` and sketch columns."""
    return staged(
        units.groupBy("fingerprint", "n_shingles", "signature").agg(
            F.min("id").alias("id"),
            F.count("*").alias("n_copies"),
            F.min("key.doc_id").alias("first_doc_id"),
        )
    )


def assign_buckets(distinct_units: DataFrame, matcher: Matcher) -> DataFrame:
    """Return one row per unit and non-singleton LSH bucket, with ``block`` and ``n_blocks``."""
    band_bytes = 2 * matcher.banding.rows
    bands = F.sequence(F.lit(0), F.lit(matcher.banding.bands - 1))
    bucket = F.xxhash64(
        F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    banded = distinct_units.withColumn("band", F.explode(bands)).withColumn(
        "bucket", bucket
    )
    bucket_sizes = banded.groupBy(*_BUCKET_KEYS).agg(
        F.count("*").alias("n_units"), _count_blocks(matcher)
    )
    # Stage the sizes to free their shuffle files before the join shuffles all bands again.
    bucket_sizes = staged(bucket_sizes.where("n_units > 1"))
    assignments = join_group_aggregates(
        banded.select(*_BUCKET_KEYS, "id"), bucket_sizes, _BUCKET_KEYS
    )
    members = staged(assignments).join(distinct_units.hint("merge"), "id")
    return members.withColumn("block", _assign_block("n_blocks"))


def build_all_tiles(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Pair all blocks in each bucket and return one row per tile and unit to verify."""
    return _build_tiles(members, _block_range(F.col("n_blocks")), matcher)


def build_spanning_tiles(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Like ``build_all_tiles``, but pair an oversized bucket's blocks only along a binary tree."""
    block = F.col("block")
    n_blocks = F.col("n_blocks")
    neighbors = F.array(F.floor((block - 1) / 2), block, 2 * block + 1, 2 * block + 2)
    valid_neighbors = F.filter(
        neighbors, lambda neighbor: neighbor.between(0, n_blocks - 1)
    )
    paired_blocks = F.when(n_blocks > matcher.huge_bucket_blocks, valid_neighbors)
    return _build_tiles(
        members, paired_blocks.otherwise(_block_range(n_blocks)), matcher
    )


def build_remaining_tiles(
    members: DataFrame, links: DataFrame, matcher: Matcher
) -> DataFrame | None:
    """Build the tiles that could still merge components, given the spanning tiles' ``links``.

    The largest component in an oversized bucket is its core. Non-core units are assigned to the
    first blocks and paired with each other and with the core. Returns None if no bucket is
    oversized.
    """
    oversized = members.where(F.col("n_blocks") > matcher.huge_bucket_blocks)
    if oversized.isEmpty():
        return None
    roots = find_component_roots(links.select("id", "root"))
    oversized = staged(
        oversized.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    )
    sizes = oversized.groupBy(*_BUCKET_KEYS, "root").count()
    cores = staged(
        sizes.groupBy(*_BUCKET_KEYS).agg(F.max_by("root", "count").alias("core"))
    )
    oversized = oversized.join(cores, _BUCKET_KEYS)
    in_core = F.col("root") == F.col("core")
    non_core_blocks = (
        oversized.where(~in_core)
        .groupBy(*_BUCKET_KEYS)
        .agg(_count_blocks(matcher).alias("n_outer"))
    )

    n_outer = F.col("n_outer")
    n_core = F.col("n_blocks")
    block_cols = {
        "block": F.when(in_core, n_outer + F.col("block")).otherwise(
            _assign_block("n_outer")
        ),
        "n_blocks": F.when(in_core, n_outer).otherwise(n_outer + n_core),
    }
    reassigned = join_group_aggregates(
        oversized, non_core_blocks, _BUCKET_KEYS
    ).withColumns(block_cols)
    return build_all_tiles(reassigned, matcher)


def _count_blocks(matcher: Matcher) -> Column:
    n_units = F.count("*")
    load = F.greatest(
        n_units / matcher.block_units, F.sum("n_shingles") / matcher.block_shingles
    )
    return F.least(F.ceil(load), n_units).alias("n_blocks")


def _assign_block(n_blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks)


def _block_range(end: Column) -> Column:
    return F.sequence(F.lit(0), end - 1)


def _build_tiles(
    members: DataFrame, paired_blocks: Column, matcher: Matcher
) -> DataFrame:
    """Combine each block with its ``paired_blocks`` and keep the units in a candidate pair."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_sizes = np.diff(batch["members"].offsets.to_numpy())
            for chunk in iter_chunks(tile_sizes, 2**14):
                members = pa.Table.from_struct_array(batch["members"][chunk].flatten())
                tile_index, _ = ragged_indices(tile_sizes[chunk])
                for name in _TILE_KEYS:
                    members = members.append_column(
                        name, batch[name][chunk].take(tile_index)
                    )
                is_candidate = np.zeros(len(members), bool)
                for left, right in matcher.candidates(members, tile_sizes[chunk]):
                    is_candidate[left] = is_candidate[right] = True
                yield from members.filter(is_candidate).to_batches()

    tiles = (
        members.groupBy(*_BUCKET_KEYS, "n_blocks", "block")
        .agg(
            F.collect_list(F.struct("block", "id", "n_copies", "signature")).alias(
                "members"
            )
        )
        .withColumn("other", F.explode(paired_blocks))
        .groupBy(
            *_BUCKET_KEYS,
            F.least("block", "other").alias("low_block"),
            F.greatest("block", "other").alias("high_block"),
        )
        .agg(F.flatten(F.sort_array(F.collect_list("members"))).alias("members"))
    )
    schema = (
        "block long, id long, n_copies long, signature binary,"
        " band int, bucket long, low_block long, high_block long"
    )
    return staged(tiles.mapInArrow(filter_candidates, schema))


def verify_pairs(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return all similar pairs ``(id, other_id, similarity)``. Tiles need a binary ``text``."""

    def compute_pairs(members: pa.Table, tile_sizes: np.ndarray) -> pa.Table:
        left, right, similarity = matcher.matches(members, tile_sizes)
        ids = members["id"].to_numpy()
        return pa.table(
            {"id": ids[left], "other_id": ids[right], "similarity": similarity}
        )

    schema = "id long, other_id long, similarity double"
    return map_text_groups(tiles, _TILE_KEYS, compute_pairs, schema, order=["block"])


def aggregate_verified_links(tiles: DataFrame, matcher: Matcher) -> DataFrame:
    """Return partial per-unit counts of verified pairs, with edges that preserve connectivity."""

    def aggregate_links(members: pa.Table, tile_sizes: np.ndarray) -> pa.Table:
        left, right, _ = matcher.matches(members, tile_sizes)
        ids, unit_index = np.unique(members["id"].to_numpy(), return_inverse=True)
        n_copies = members["n_copies"].to_numpy()
        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, unit_index[left], n_copies[right])
        np.add.at(n_links, unit_index[right], n_copies[left])
        root = ids[_find_local_roots(len(ids), unit_index[left], unit_index[right])]
        return pa.table({"id": ids, "root": root, "n_links": n_links}).filter(
            n_links > 0
        )

    schema = "id long, root long, n_links long"
    return staged(
        map_text_groups(tiles, _TILE_KEYS, aggregate_links, schema, order=["block"])
    )


def _find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    root = np.arange(n_nodes)
    while (left != right).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        left, right = root[left], root[right]
    return root


def build_clusters(distinct_units: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each ``fingerprint`` with a duplicate or a link to its connected component.

    Each row has the component id (``root``), the component's minimum document id
    (``first_doc_id``) and the number of other similar units (``n_links``).
    """
    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    members = staged(
        distinct_units.join(link_counts, "id", "left")
        .join(find_component_roots(links.select("id", "root")), "id", "left")
        .select(
            "fingerprint",
            "first_doc_id",
            F.coalesce("root", "id").alias("root"),
            (F.zeroifnull("n_links") + F.col("n_copies") - 1).alias("n_links"),
        )
        .where("n_links > 0")
    )
    min_doc_ids = members.groupBy("root").agg(
        F.min("first_doc_id").alias("first_doc_id")
    )
    return join_group_aggregates(members.drop("first_doc_id"), min_doc_ids, ["root"])
