"""A self-join of documents on the Jaccard similarity of their word n-grams.

Candidates come from MinHash banding. Their MinHash values are then compared a few at a time, and a
pair is dropped as soon as the posterior probability that it reaches the threshold falls below a
tolerance (BayesLSH-Lite; Satuluri and Parthasarathy, 2012). Only the texts of the remaining pairs
are brought together and compared exactly, so every reported link is true.

Words lie between ASCII white space and are compared as they are. A text with fewer words than an
n-gram is one n-gram. A null or blank text is similar to nothing. Every row is a document, also if
its ``doc_id`` is null or repeated, and other columns than ``doc_id`` and ``text`` play no part.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vestline.llm import minhash
from vestline.llm.frames import (
    select_key_and_bytes,
    pack_columns,
    row_key,
    staged,
    unpack_columns,
)
from vestline.llm.minhash import Matcher
from vestline.llm.shingles import split_batches
from vestline.llm.sparse_joins import sparse_join


def compute_match_probability(
    threshold: float, n_agreeing: int, n_compared: int
) -> float:
    """The posterior probability of a similarity of ``threshold`` or more, under a flat prior.

    The posterior is a beta distribution, whose upper tail equals the lower tail of a binomial one.
    """
    n = n_compared + 1
    return sum(
        math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k)
        for k in range(n_agreeing + 1)
    )


def build_bayesian_matcher(
    shingle_words: int = 5,
    threshold: float = 0.8,
    tolerance: float = 1e-7,
    max_hashes: int = 128,
    step: int = 16,
) -> Matcher:
    """Settings that look at the posterior after every ``step`` MinHash values.

    The bands are tuned to miss a pair right at the threshold with probability ``tolerance`` too.
    """
    banding = minhash.tune_banding(threshold, tolerance, max_hashes)
    hurdles = tuple(
        (
            n,
            next(
                (
                    m
                    for m in range(n)
                    if compute_match_probability(threshold, m, n) >= tolerance
                ),
                n,
            ),
        )
        for n in [*range(step, banding.n_hashes, step), banding.n_hashes]
    )
    return Matcher(shingle_words, threshold, banding, hurdles)


DEFAULT_MATCHER = build_bayesian_matcher()


def assign_similarity_classes(
    docs: DataFrame, matcher: Matcher = DEFAULT_MATCHER
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents that are similar to it, copies included. ``class_id`` is
    the least ``doc_id`` that such links lead to, directly or not.
    """
    corpus = _SketchedCorpus(docs, matcher)
    links = corpus.links_within(minhash.build_all_tiles(corpus.members, matcher))
    return corpus.classified(links).select("key.doc_id", "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, matcher: Matcher = DEFAULT_MATCHER
) -> DataFrame:
    """Keep one row of each class with all its columns: that with the least ``doc_id``.

    A tie is decided by a hash of the text. Of rows equal in both, blank ones too, one stays. As no
    links are counted, most pairs within a huge group of near copies need not be compared.
    """
    corpus = _SketchedCorpus(docs, matcher)
    links = corpus.links_within(minhash.build_spanning_tiles(corpus.members, matcher))
    if (
        remaining := minhash.build_remaining_tiles(corpus.members, links, matcher)
    ) is not None:
        links = links.union(corpus.links_within(remaining))
    classified = staged(corpus.classified(links))
    keepers = (
        classified.where(F.col("key.doc_id").eqNullSafe(F.col("class_id")))
        .groupBy("root", "key.doc_id")
        .agg(F.min("key.text_hash").alias("text_hash"))
        .select(
            F.struct("doc_id", "text_hash").alias("key"), F.lit(True).alias("stays")
        )
    )
    fates = classified.groupBy("key").count().join(keepers, "key", "left")
    surplus = staged(fates.where(F.col("stays").isNull() | (F.col("count") > 1)))
    rows = pack_columns(docs, key=row_key(docs))
    repeated = sparse_join(rows, surplus.where("stays"), "left_semi").dropDuplicates(
        ["key"]
    )
    return unpack_columns(sparse_join(rows, surplus, "left_anti").unionByName(repeated))


def find_similar_pairs(
    docs: DataFrame, matcher: Matcher = DEFAULT_MATCHER
) -> tuple[DataFrame, DataFrame]:
    """The links themselves, as ``(doc_id, other_doc_id, similarity)`` and ``(doc_id, copy_of)``.

    Documents with equal words are represented by the least of their ids, which the second table
    gives for every row. The first has each similar pair of representatives once.
    """
    corpus = _SketchedCorpus(docs, matcher)
    tiles = corpus.with_texts(minhash.build_all_tiles(corpus.members, matcher))
    names = corpus.distinct.select("id", "first_doc_id")
    pairs = (
        minhash.verify_pairs(tiles, matcher)
        .join(names, "id")
        .join(names.toDF("other_id", "other_doc_id"), "other_id")
        .withColumn("ends", F.array_sort(F.array("first_doc_id", "other_doc_id")))
        .selectExpr("ends[0] AS doc_id", "ends[1] AS other_doc_id", "similarity")
    )
    copies = corpus.units.join(corpus.distinct, "fingerprint", "left")
    copy_of = F.coalesce("first_doc_id", "key.doc_id").alias("copy_of")
    return pairs, copies.select("key.doc_id", copy_of)


class _SketchedCorpus:
    """Documents after one pass: their signatures, the distinct ones, and who shares a bucket."""

    def __init__(self, docs: DataFrame, matcher: Matcher):
        self._matcher = matcher
        self._texts = select_key_and_bytes(docs)
        sketches = _compute_sketches(self._texts, matcher)
        self.units = staged(sketches.withColumn("id", F.monotonically_increasing_id()))
        self.distinct = minhash.deduplicate_units(
            self.units.where(F.col("fingerprint").isNotNull())
        )
        self.members = minhash.assign_buckets(self.distinct, matcher)

    def with_texts(self, tiles: DataFrame) -> DataFrame:
        ids = tiles.select("id").distinct()
        wanted = self.units.join(ids.hint("merge"), "id").select("id", "key")
        needed = (
            sparse_join(self._texts, staged(wanted)).dropDuplicates(["key"]).drop("key")
        )
        # Near copies compress so well that their files look small enough to broadcast.
        return tiles.join(staged(needed).hint("merge"), "id")

    def links_within(self, tiles: DataFrame) -> DataFrame:
        return minhash.aggregate_verified_links(self.with_texts(tiles), self._matcher)

    def classified(self, links: DataFrame) -> DataFrame:
        clusters = minhash.build_clusters(self.distinct, links)
        return self.units.join(clusters, "fingerprint", "left").select(
            "key",
            F.coalesce("root", "id").alias("root"),
            F.coalesce("first_doc_id", "key.doc_id").alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )


def _compute_sketches(texts: DataFrame, matcher: Matcher) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in split_batches(batches):
            has_words = np.diff(words.bounds) > 0
            first = words.bounds[:-1][has_words]
            end = words.bounds[1:][has_words]
            place = pa.array(np.cumsum(has_words) - 1, mask=~has_words)
            sketches = pa.record_batch(matcher.sketch(words, first, end))
            yield sketches.take(place).append_column("key", batch["key"])

    return texts.mapInArrow(
        sketch, f"{minhash.SKETCH_COLUMNS}, key {dict(texts.dtypes)['key']}"
    )
