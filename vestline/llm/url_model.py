"""Character-level language models for accepted and rejected URLs.

Both are variable-order Markov models with Witten-Bell smoothing: each character is predicted from
the longest known context, interpolated with all shorter contexts.

    P(character | context) = share(n-gram) + (1 - claimed(context)) * P(character | shorter context)

``share`` is an n-gram's discounted probability and ``claimed`` is the sum of the shares within a
context, so ``1 - claimed`` is the backoff weight. Both models are stored in one table that grows
with the corpus. Its most frequent rows are broadcast, and the rest are joined to blocks of URLs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.llm.frames import staged
from vestline.llm.shingles import iter_chunks, splitmix64, ragged_indices

_CLASSES = ("accepted", "rejected")
_SHARE_COLUMNS = tuple(f"{name}_share" for name in _CLASSES)
_CLAIMED_COLUMNS = tuple(f"{name}_claimed" for name in _CLASSES)
_LIKELIHOOD_TYPE = "struct<accepted double, rejected double>"
_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_CHARACTERS_PER_BATCH = 2**19
_CHARACTERS_PER_BLOCK = 2**17


def _iter_ngram_hashes(
    texts: Sequence[str], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-character text indices, context hashes and n-gram hashes for each context length.

    Context lengths range from 0 to ``order``. The end-of-text marker counts as a character, and an
    n-gram hash covers both the character and its context.
    """
    padded = "".join(f"{_START * order}{text}{_END}" for text in texts)
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    text_idx, positions = ragged_indices(
        np.array([order + len(text) + 1 for text in texts])
    )
    is_predicted = positions >= order
    ngram_hashes = np.ones(len(code_points), np.uint64)
    for _ in range(order + 1):
        context_hashes = np.roll(ngram_hashes, 1)
        ngram_hashes = splitmix64(context_hashes + code_points)
        hashes = (
            values[is_predicted].view(np.int64)
            for values in (context_hashes, ngram_hashes)
        )
        yield text_idx[is_predicted], *hashes


def _iter_text_chunks(
    texts: Sequence[str], n_characters: int = _CHARACTERS_PER_BATCH
) -> Iterator[slice]:
    return iter_chunks([len(text) + 1 for text in texts], n_characters)


class _ModelSlice:
    """An in-memory subset of the model table. Missing hashes have zero weights."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("hash")
        self._hashes = np.append(rows["hash"].to_numpy(), np.iinfo(np.int64).max)
        self.absent = len(rows)
        self.shares, self.claims = (
            np.column_stack([np.append(rows[name].to_numpy(), 0.0) for name in names])
            for names in (_SHARE_COLUMNS, _CLAIMED_COLUMNS)
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row index of each hash, or the sentinel ``absent`` if it is not found."""
        row_idx = np.searchsorted(self._hashes, hashes)
        return np.where(self._hashes[row_idx] == hashes, row_idx, self.absent)


def _compute_log_likelihoods(
    texts: Sequence[str], order: int, *model_slices: _ModelSlice
) -> pa.StructArray:
    result = np.empty((len(_CLASSES), len(texts)))
    for chunk in _iter_text_chunks(texts):
        probability = _UNSEEN_PROBABILITY
        for text_idx, context_hashes, ngram_hashes in _iter_ngram_hashes(
            texts[chunk], order
        ):
            share = sum(
                model.shares[model.find(ngram_hashes)] for model in model_slices
            )
            claimed = sum(
                model.claims[model.find(context_hashes)] for model in model_slices
            )
            probability = share + (1 - claimed) * probability
        for class_idx, log_probs in enumerate(np.log(probability).T):
            result[class_idx, chunk] = np.bincount(text_idx, log_probs) / np.bincount(
                text_idx
            )
    return pa.StructArray.from_arrays(list(result), _CLASSES)


@dataclass(frozen=True)
class UrlModels:
    """Trained models, split into in-memory ``frequent`` rows and optional distributed ``rare`` rows."""

    order: int
    frequent: _ModelSlice
    rare: DataFrame | None

    def with_log_likelihood(self, rows: DataFrame) -> DataFrame:
        """Add the mean per-character ``log_likelihood`` of ``text`` under each model."""
        order, frequent = self.order, self.frequent
        if self.rare is not None:
            return rows.join(
                staged(_score_in_blocks(rows, order, frequent, self.rare)), "text"
            )

        # Spark broadcasts large closures automatically, and only a closure ships this code to the
        # executors.
        @F.arrow_udf(_LIKELIHOOD_TYPE)
        def log_likelihood(texts: pa.Array) -> pa.Array:
            return _compute_log_likelihoods(texts.to_pylist(), order, frequent)

        return rows.withColumn("log_likelihood", log_likelihood("text"))


def _score_in_blocks(
    rows: DataFrame, order: int, frequent: _ModelSlice, rare: DataFrame
) -> DataFrame:
    """Score each distinct text, deduplicating n-gram lookups per block to avoid join skew.

    Sorting co-locates URLs from the same host, which share most of their n-grams.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for chunk in _iter_text_chunks(texts, _CHARACTERS_PER_BLOCK):
                yield pa.record_batch({"texts": [texts[chunk]]})

    def find_missing_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            required = np.unique(
                [hashes for _, *hashes in _iter_ngram_hashes(block["texts"], order)]
            )
            missing = required[frequent.find(required) == frequent.absent]
            yield pa.record_batch(
                {"block": np.full(len(missing), block["block"]), "hash": missing}
            )

    def score_block(block: pa.Table, rare_weights: pa.Table) -> pa.Table:
        texts = block["texts"][0].as_py()
        scores = _compute_log_likelihoods(
            texts, order, frequent, _ModelSlice(rare_weights)
        )
        return pa.table({"text": texts, "log_likelihood": scores})

    blocks = (
        rows.select("text")
        .distinct()
        .orderBy("text")
        .mapInArrow(build_blocks, "texts array<string>")
    )
    blocks = staged(blocks.withColumn("block", F.monotonically_increasing_id()))
    rare_weights = blocks.mapInArrow(find_missing_hashes, "block long, hash long").join(
        rare.hint("merge"), "hash"
    )
    cogrouped = blocks.groupBy("block").cogroup(rare_weights.groupBy("block"))
    return cogrouped.applyInArrow(
        score_block, f"text string, log_likelihood {_LIKELIHOOD_TYPE}"
    )


def train_url_models(
    examples: DataFrame, order: int, min_count: int, max_broadcast_grams: int
) -> UrlModels:
    """Train both models on all ``(text, is_rejected)`` rows.

    N-grams seen fewer than ``min_count`` times are pruned, and their probability mass backs off to
    shorter contexts. ``max_broadcast_grams`` limits the number of model rows broadcast to each task
    and does not affect the likelihoods.
    """
    model_table = staged(
        _build_model_rows(staged(_count_ngrams(examples, order)), min_count)
    )
    level = F.col("level")
    weight_columns = ("hash", *_SHARE_COLUMNS, *_CLAIMED_COLUMNS)
    frequent = model_table
    rare = None
    broadcast_budget = max_broadcast_grams
    for cutoff_level, n_rows in sorted(
        model_table.groupBy(level).count().collect(), reverse=True
    ):
        if (broadcast_budget := broadcast_budget - n_rows) < 0:
            frequent = model_table.where(level > cutoff_level)
            rare = model_table.where(level <= cutoff_level).select(*weight_columns)
            break
    return UrlModels(
        order, _ModelSlice(frequent.select(*weight_columns).toArrow()), rare
    )


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            is_rejected = batch["is_rejected"].to_numpy(zero_copy_only=False)
            for chunk in _iter_text_chunks(texts):
                for text_idx, context_hashes, ngram_hashes in _iter_ngram_hashes(
                    texts[chunk], order
                ):
                    unique_hashes, first_idx, inverse_idx = np.unique(
                        ngram_hashes, return_index=True, return_inverse=True
                    )
                    bin_idx = 2 * inverse_idx + is_rejected[chunk][text_idx]
                    counts = (
                        np.bincount(bin_idx, minlength=2 * len(unique_hashes))
                        .reshape(-1, 2)
                        .T
                    )
                    names = ["context", "gram", *_CLASSES]
                    yield pa.record_batch(
                        [context_hashes[first_idx], unique_hashes, *counts], names
                    )

    return (
        examples.select("text", "is_rejected")
        .mapInArrow(
            compute_partial_counts,
            "context long, gram long, accepted long, rejected long",
        )
        .groupBy("context", "gram")
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
    )


def _build_model_rows(counts: DataFrame, min_count: int) -> DataFrame:
    """Build one row per ``hash`` with its n-gram weights, context weights and frequency ``level``.

    The level is ``floor(log2(frequency))``, so there are at most 63 levels.
    """
    frequency = F.col("accepted") + F.col("rejected")
    is_retained = frequency >= min_count

    def smoothed_total(name: str) -> Column:
        return F.greatest(F.sum(name) + F.count_if(F.col(name) > 0), F.lit(1))

    def sum_retained(values: Column) -> Column:
        return F.sum(F.when(is_retained, values))

    contexts = (
        counts.groupBy("context")
        .agg(
            sum_retained(frequency).alias("frequency"),
            *(smoothed_total(name).alias(f"{name}_mass") for name in _CLASSES),
            *(
                (sum_retained(F.col(name)) / smoothed_total(name)).alias(
                    f"{name}_claimed"
                )
                for name in _CLASSES
            ),
        )
        .where(F.col("frequency").isNotNull())
    )
    shares = (
        (F.col(name) / F.col(f"{name}_mass")).alias(f"{name}_share")
        for name in _CLASSES
    )
    ngram_rows = (
        counts.where(is_retained)
        .join(contexts, "context")
        .select(F.col("gram").alias("hash"), frequency.alias("frequency"), *shares)
    )
    context_rows = contexts.select(
        F.col("context").alias("hash"), "frequency", *_CLAIMED_COLUMNS
    )
    return (
        ngram_rows.unionByName(context_rows, allowMissingColumns=True)
        .groupBy("hash")
        .agg(
            F.floor(F.log2(F.max("frequency"))).alias("level"),
            *(
                F.zeroifnull(F.max(name)).alias(name)
                for name in (*_SHARE_COLUMNS, *_CLAIMED_COLUMNS)
            ),
        )
    )
