"""Mix sources by temperature sampling, weighting each by its token share raised to an exponent.

An exponent of 1 keeps the natural distribution and 0 weights all sources equally. Weights are
converted to token quotas, and each source fills its quota over one or more epochs. Documents are
hashed into blocks and each epoch reorders the blocks, so only the block table is permuted and no
source has to be processed by a single task.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from vestline.llm.crowds import salt_skewed_groups
from vestline.llm.frames import (
    pack_columns,
    make_struct,
    row_key,
    staged,
    unpack_columns,
    split_words,
)
from vestline.llm.sparse_joins import anti_join_keys
from vestline.scaling import MAX_ROWS_PER_WINDOW

# The exponent search takes 5 x 4 bisection steps, batched as five per pass over the sources.
_HALVINGS_PER_PASS, _PASSES = 5, 4
_PIECE_KEYS = ["source", "block", "piece"]


@dataclass(frozen=True)
class MixTarget:
    """Entropy target and size constraints for a source mix.

    The exponent is the largest whose weights reach ``entropy``, normalized by the entropy of
    uniform weights. No document is sampled more than ``ceil(max_epochs)`` times.

    Without a ``token_budget``, the budget is the corpus token count times ``min(1, max_epochs)``,
    and the excess weight of a source at its epoch limit is redistributed to the others. If no mix
    of that size meets the entropy target, the budget shrinks as needed, down to ``min_share`` of
    that size. At that lower bound, the mix is as uniform as the epoch limit allows.

    An explicit budget is never reduced; the exponent is raised to meet the epoch limit instead.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    token_budget: int | None = None
    min_share: float = 1.0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0:
            raise ValueError(
                "the entropy must lie in [0, 1] and the epochs must be positive"
            )
        if not 0 < self.min_share <= 1:
            raise ValueError("the least share must lie in (0, 1]")


def count_tokens(text: Column) -> Column:
    """Count the words in a text, plus one for the end-of-document separator."""
    return F.size(split_words(text)).cast("long") + 1


def compute_source_quotas(
    sizes: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``quota`` columns to per-source ``n_tokens`` totals.

    ``sizes`` is scanned several times. Sources without tokens are dropped.
    """
    sizes = sizes.where("n_tokens > 0")
    corpus_tokens = sizes.agg(F.sum("n_tokens")).first()[0]
    if corpus_tokens is None:
        return sizes.withColumns(
            {name: F.lit(0.0) for name in ("exponent", "weight", "quota")}
        )

    def meets_entropy_target(trial: Row) -> bool:
        return trial.entropy >= target.entropy - 1e-12

    budget, max_quota = target.token_budget, F.col("n_tokens") * target.max_epochs
    if budget is None:
        budget = corpus_tokens * min(1, target.max_epochs)
        if target.min_share < 1:
            max_cap = sizes.agg(F.max(max_quota)).first()[0]
            capped_mix, _ = _bisect(
                partial(_evaluate_size_caps, sizes, max_quota, max_cap),
                meets_entropy_target,
            )
            budget = min(budget, max(capped_mix.total, target.min_share * budget))
        max_weight = max_quota / budget
        mix, _ = _bisect(
            partial(_evaluate_exponents, sizes, max_weight), meets_entropy_target
        )
    elif budget > target.max_epochs * corpus_tokens:
        raise ValueError(
            f"{target.max_epochs} epochs of {corpus_tokens} tokens are too few"
        )
    else:
        max_weight = F.lit(1.0)
        evaluate = partial(_evaluate_exponents, sizes, max_weight)
        mix, _ = _bisect(evaluate, meets_entropy_target)
        if budget > target.max_epochs * mix.tokens_per_epoch:
            _, mix = _bisect(
                evaluate,
                lambda trial: budget > target.max_epochs * trial.tokens_per_epoch,
            )

    exponent = F.lit(mix.setting)
    weight = F.least(
        F.pow("n_tokens", exponent) / F.lit(mix.total) * mix.rest, max_weight
    )
    quota = F.least(F.round(weight * budget), max_quota)
    return sizes.withColumns({"exponent": exponent, "weight": weight, "quota": quota})


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    n_tokens: Column | None = None,
    blocks_per_source: int = 4096,
    seed: int = 0,
    max_rows_per_window: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Sample documents to fill each source's quota, returning one row per sampled occurrence.

    Adds a zero-based ``epoch``, the ``weight`` of the document's ``source`` and a ``position`` in
    [0, 1). Sorting by position interleaves the sources evenly.

    A document is included in full if its midpoint falls within the quota, so each source is within
    half a document of its quota. ``n_tokens`` defaults to ``count_tokens`` of the text; null values
    and values below 1 count as 1. A null source is treated as a separate source. Rows with a null
    or duplicate ``doc_id`` are treated as regular documents. Input columns are preserved unless an
    output column has the same name. ``docs`` is scanned twice, or more if a block exceeds
    ``max_rows_per_window`` rows and is split into pieces by salting.
    """
    token_count = F.greatest(
        count_tokens(docs["text"]) if n_tokens is None else n_tokens, F.lit(1)
    )
    rows = (
        pack_columns(
            docs,
            source=make_struct(name=docs["source"]),
            n_tokens=token_count.cast("long"),
        )
        .withColumn("turn", F.xxhash64(F.lit(seed), "row.doc_id", "n_tokens"))
        .withColumn("block", F.pmod("turn", F.lit(blocks_per_source)))
    )
    token_sum = F.sum("n_tokens").alias("n_tokens")
    rows, blocks = salt_skewed_groups(
        rows, ["source", "block"], "turn", max_rows_per_window, token_sum
    )
    quotas = compute_source_quotas(
        staged(blocks.groupBy("source").agg(token_sum)), target
    )
    block_epochs = _compute_block_epochs(
        blocks, quotas.withColumnRenamed("n_tokens", "source_tokens"), seed
    )

    midpoint = F.col("start") + F.col("within_piece") + F.col("n_tokens") / 2
    sampled = (
        rows.join(block_epochs, _PIECE_KEYS)
        .withColumn("within_piece", _sum_preceding_tokens(_PIECE_KEYS, F.col("turn")))
        .select("*", F.inline("visits"))
        .where(midpoint < F.col("quota"))
    )
    position = midpoint / F.col("quota")
    return unpack_columns(
        sampled, epoch=F.col("epoch"), weight=F.col("weight"), position=position
    )


def downsample_sources(
    docs: DataFrame,
    entropy: float = MixTarget.entropy,
    seed: int = 0,
    min_share: float = 0.8,
) -> DataFrame:
    """Rebalance sources by sampling without replacement, using a mix of at most one epoch.

    Large sources are downsampled until the entropy target is met or only ``min_share`` of the
    tokens remain, whichever comes first. A corpus that already meets the target is unchanged.

    The mix runs on token counts rather than texts. Rows with the same ``doc_id`` and ``text`` are
    all kept if any of them is sampled.
    """
    token_count = count_tokens(docs["text"]).alias("n_tokens")
    doc_sizes = staged(
        docs.select(row_key(docs).alias("key"), "doc_id", "source", token_count)
    )
    target = MixTarget(entropy, max_epochs=1, min_share=min_share)
    sampled = mix_sources(doc_sizes, target, F.col("n_tokens"), seed=seed)
    return anti_join_keys(
        docs, staged(doc_sizes.select("key").join(sampled, "key", "left_anti"))
    )


def _bisect(
    evaluate: Callable[[list[float]], list[Row]], predicate: Callable[[Row], bool]
) -> tuple[Row, Row]:
    """Return the mixes that bracket the largest ``setting`` in [0, 1] satisfying ``predicate``."""
    low, high, n_steps = 0.0, 1.0, 2**_HALVINGS_PER_PASS
    for _ in range(_PASSES):
        trials = evaluate(
            [low + (high - low) * k / n_steps for k in range(n_steps + 1)]
        )
        if predicate(trials[-1]):
            return trials[-1], trials[-1]
        while len(trials) > 2:
            mid = len(trials) // 2
            trials = trials[mid:] if predicate(trials[mid]) else trials[: mid + 1]
        low, high = (trial.setting for trial in trials)
    return trials[0], trials[1]


def _evaluate_exponents(
    sizes: DataFrame, max_weight: Column, exponents: list[float]
) -> list[Row]:
    """Compute mix statistics for each exponent, capping source weights at ``max_weight``.

    ``rest`` is the weight left for uncapped sources, whose unnormalized weights sum to ``total``.
    Redistributing it may push more sources over their cap, so this iterates until convergence. If
    no source is capped, ``tokens_per_epoch`` is the mix size at which the most upsampled source
    completes exactly one epoch.
    """
    trials = sizes.select(
        "n_tokens", F.posexplode(F.lit(exponents)).alias("trial", "setting")
    )
    raw_weight, scales = F.pow("n_tokens", "setting"), [0.0] * len(exponents)
    while True:
        is_capped = max_weight / raw_weight < F.lit(scales)[F.col("trial")]
        capped = F.when(is_capped, max_weight)
        uncapped = F.when(~is_capped, raw_weight)
        remaining = 1 - F.zeroifnull(F.sum(capped))
        total = F.sum(uncapped)
        capped_entropy = -F.sum(capped * F.log(capped))
        uncapped_entropy = remaining * (_entropy(uncapped) - F.log(remaining))
        summary = trials.groupBy("setting").agg(
            remaining.alias("rest"),
            total.alias("total"),
            _normalise_entropy(
                F.zeroifnull(capped_entropy) + F.zeroifnull(uncapped_entropy)
            ).alias("entropy"),
            (total * F.min(F.col("n_tokens") / raw_weight)).alias("tokens_per_epoch"),
            F.when(
                remaining / total > F.min(max_weight / uncapped), remaining / total
            ).alias("next_scale"),
        )
        mixes = sorted(summary.collect())
        if not any(mix.next_scale for mix in mixes):
            return mixes
        scales = [mix.next_scale or scale for mix, scale in zip(mixes, scales)]


def _evaluate_size_caps(
    sizes: DataFrame, limit: Column, max_cap: float, fractions: list[float]
) -> list[Row]:
    """Compute mix size and entropy with all sources capped at each fraction of ``max_cap``.

    A uniform cap gives the highest possible entropy for a mix of that size.
    """
    quota = F.least(limit, F.col("setting") * max_cap)
    mixes = (
        sizes.withColumn("setting", F.explode(F.lit(fractions)))
        .groupBy("setting")
        .agg(
            F.sum(quota).alias("total"),
            _normalise_entropy(_entropy(quota)).alias("entropy"),
        )
    )
    return sorted(mixes.collect())


def _entropy(weight: Column) -> Column:
    return F.log(F.sum(weight)) - F.try_divide(
        F.sum(weight * F.log(weight)), F.sum(weight)
    )


def _normalise_entropy(entropy: Column) -> Column:
    return F.coalesce(F.try_divide(entropy, F.log(F.count("*"))), F.lit(1.0))


def _sum_preceding_tokens(partition_by: list[str], *order_by: Column) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n_tokens").over(window) - F.col("n_tokens")


def _compute_block_epochs(blocks: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """List the epochs in which each block piece starts within the quota, with its token offsets."""
    last_epoch = F.floor(F.col("quota") / F.col("source_tokens")).cast("int")
    order_by = (
        F.xxhash64(F.lit(seed), "source", "epoch", "block"),
        F.col("block"),
        F.col("piece"),
    )
    start = F.col("epoch") * F.col("source_tokens") + _sum_preceding_tokens(
        ["source", "epoch"], *order_by
    )
    return staged(
        blocks.join(quotas, "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("start", start)
        .where(F.col("start") < F.col("quota"))
        .groupBy(*_PIECE_KEYS, "weight", "quota")
        .agg(F.collect_list(F.struct("epoch", "start")).alias("visits"))
    )
