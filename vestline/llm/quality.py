"""Rule-based quality filtering with a statistical bound on the false rejection rate.

One third of the labelled texts is used to select rules and cutoffs. The rest is held out for
per-stratum calibration: all cutoffs are relaxed by a shared multiplier (``leeway``) until an exact
binomial test shows that the false rejection rate is within bounds ("Learn then Test"; Angelopoulos
et al., 2021). The significance level is Bonferroni-corrected across strata. Within a stratum the
leeways are nested, so fixed-sequence testing from the loosest down needs no further correction.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.llm.frames import join_group_aggregates, make_struct, row_key, staged
from vestline.llm.sparse_joins import anti_join_keys
from vestline.llm.text_statistics import STATISTIC_COLUMNS, with_statistics

LEEWAY_GRID = tuple(1.25**step for step in range(16))

# Numerator and denominator columns for each rule. A higher ratio suggests lower quality.
QUALITY_RULES = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

# Cutoffs are searched over powers of _GRID_RATIO, with exponents from -_GRID_STEPS to _GRID_STEPS.
_GRID_RATIO, _GRID_STEPS = 1.05, 150


@dataclass(frozen=True)
class QualityPolicy:
    """Settings for rule selection and calibration.

    With probability ``confidence``, no stratum rejects more than ``max_false_rejection`` of the
    good texts that pass the base rules (``min_words`` and ``max_repeated_percent``).

    A rule is selected if its gain is at least ``min_gain``. The gain is the number of newly
    rejected bad texts minus ``false_rejection_cost`` times the number of newly rejected good texts.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    false_rejection_cost: float = 4.0
    min_gain: float = 3.0
    min_words: int = 10
    max_repeated_percent: int = 20


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``base_failed``, ``kept``, stratum ``leeway``
    and ``failed_rules``.

    ``labels`` contains ``doc_id`` and ``quality`` (1 for good, 0 for bad). If a stratum has too few
    good labels for calibration, its leeway is null and only the base rules apply.

    Null text has zero words, and null is a separate stratum. Labels containing nulls are ignored.
    Identical texts are deduplicated into one example, which is good if any of its labels is good.
    Rows with null or duplicate ids are evaluated normally. Other columns are ignored.
    """
    columns = (
        "key.doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "kept",
        "leeway",
        "failed_rules",
    )
    return _compute_verdicts(docs, labels, stratum_col, policy).select(*columns)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    rejected_df = _compute_verdicts(docs, labels, stratum_col, policy).where(
        ~F.col("kept")
    )
    rejected_keys = rejected_df.select(
        F.struct("key", "stratum").alias("key")
    ).distinct()
    return anti_join_keys(
        docs, staged(rejected_keys), F.struct(*_key_and_stratum(docs, stratum_col))
    )


def max_allowed_errors(n_trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(n_trials, rate) <= k) <= alpha, or -1 if none exists."""
    log_odds = math.log(rate / (1 - rate))

    def accumulate_tail(acc: Column, k: Column) -> Column:
        log_term = acc["log_term"] + F.log((n_trials - k) / (k + 1)) + log_odds
        return make_struct(
            log_term=log_term,
            log_tail=log_term + F.log1p(F.exp(acc["log_tail"] - log_term)),
            allowed=F.when(acc["log_tail"] <= math.log(alpha), k).otherwise(
                acc["allowed"]
            ),
        )

    log_p_zero = n_trials * math.log1p(-rate)
    initial = make_struct(
        log_term=log_p_zero, log_tail=log_p_zero, allowed=F.lit(-1).cast("long")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.floor(n_trials * rate)), initial, accumulate_tail
    )["allowed"]


def _key_and_stratum(docs: DataFrame, stratum_col: str) -> tuple[Column, Column]:
    return row_key(docs).alias("key"), make_struct(value=docs[stratum_col]).alias(
        "stratum"
    )


def _compute_verdicts(
    docs: DataFrame, labels: DataFrame, stratum_col: str, policy: QualityPolicy
) -> DataFrame:
    texts = docs.select(*_key_and_stratum(docs, stratum_col), docs["text"])
    is_repetitive = 100 * F.col("n_repeat_words") > policy.max_repeated_percent * F.col(
        "n_words"
    )
    stats_df = staged(with_statistics(texts).drop("text")).withColumn(
        "base_failed", (F.col("n_words") < policy.min_words) | is_repetitive
    )
    is_good = F.bool_or("is_good").alias("is_good")
    valid_labels = labels.select(
        "doc_id", (labels["quality"] == 1).alias("is_good")
    ).dropna()
    base_passed_df = stats_df.where(~F.col("base_failed")).select(
        "key.*", "stratum", *STATISTIC_COLUMNS
    )
    examples = staged(
        join_group_aggregates(
            base_passed_df, valid_labels.groupBy("doc_id").agg(is_good), ["doc_id"]
        )
        .groupBy("text_hash", "stratum", *STATISTIC_COLUMNS)
        .agg(is_good)
    )
    is_held_out = F.pmod("text_hash", F.lit(3)) != 0
    cutoffs = _choose_cutoffs(examples.where(~is_held_out), policy)
    leeways = _calibrate_leeways(
        examples.where(is_held_out & F.col("is_good")), cutoffs, policy
    )
    return (
        stats_df.join(leeways, "stratum", "left")
        .withColumn("failed_rules", _get_failed_rules(cutoffs, F.col("leeway")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = QUALITY_RULES[rule]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))


def _get_failed_rules(cutoffs: Mapping[str, float], leeway: Column) -> Column:
    failed = (
        F.when(_rule_ratio(rule) / cutoff > leeway, rule)
        for rule, cutoff in cutoffs.items()
    )
    return F.array_compact(F.array(*failed).cast("array<string>"))


def _min_passing_leeway(cutoffs: Mapping[str, float]) -> Column:
    """Return the minimum leeway at which a text passes all rules."""
    ratios = (_rule_ratio(rule) / cutoff for rule, cutoff in cutoffs.items())
    return F.array_max(F.array(F.lit(0.0), *ratios))


def _choose_cutoffs(examples: DataFrame, policy: QualityPolicy) -> dict[str, float]:
    """Greedily select rules and cutoffs by their gain on the examples that still pass."""
    cutoffs = {}
    while unused_rules := [rule for rule in QUALITY_RULES if rule not in cutoffs]:
        signals = F.array(
            *(
                make_struct(rule=F.lit(rule), signal=_rule_ratio(rule))
                for rule in unused_rules
            )
        )
        step = F.greatest(F.ceil(F.log(_GRID_RATIO, "signal")), F.lit(-_GRID_STEPS))
        rejection_gain = F.when(
            F.col("is_good"), -policy.false_rejection_cost
        ).otherwise(1)
        histogram = (
            examples.where(_min_passing_leeway(cutoffs) <= 1)
            .select("is_good", F.inline(signals))
            .groupBy("rule", F.least(step, F.lit(_GRID_STEPS)))
            .agg(F.sum(rejection_gain))
        )
        gains = {rule: Counter() for rule in unused_rules}
        for rule, grid_step, gain in histogram.collect():
            gains[rule][grid_step] = gain
        candidates = {rule: _find_best_cutoff(gains[rule]) for rule in unused_rules}
        best_rule = max(unused_rules, key=lambda rule: candidates[rule][0])
        if candidates[best_rule][0] < policy.min_gain:
            break
        cutoffs[best_rule] = candidates[best_rule][1]
    return cutoffs


def _find_best_cutoff(gain_by_step: Counter) -> tuple[float, float]:
    """Return the maximum rejection gain and the midpoint of the cutoff range that achieves it."""
    gains, total = {}, 0.0
    for step in range(_GRID_STEPS, -_GRID_STEPS, -1):
        total += gain_by_step[step]
        gains[step - 1] = total
    upper_step = lower_step = max(gains, key=gains.get)
    while gains.get(lower_step - 1) == gains[upper_step]:
        lower_step -= 1
    return gains[upper_step], (_GRID_RATIO**upper_step + _GRID_RATIO**lower_step) / 2


def _calibrate_leeways(
    good_examples: DataFrame, cutoffs: Mapping[str, float], policy: QualityPolicy
) -> DataFrame:
    error_counts = F.array(
        *(F.count_if(F.col("severity") > leeway) for leeway in LEEWAY_GRID)
    )
    strata = (
        good_examples.withColumn("severity", _min_passing_leeway(cutoffs))
        .groupBy("stratum")
        .agg(F.count("*").alias("n_good"), error_counts.alias("errors"))
    )
    alpha = (1 - policy.confidence) / max(strata.count(), 1)
    max_errors = max_allowed_errors(F.col("n_good"), policy.max_false_rejection, alpha)
    return staged(
        strata.withColumn("allowed", max_errors)
        .select("stratum", "allowed", F.posexplode("errors").alias("step", "n_errors"))
        .where(F.col("n_errors") <= F.col("allowed"))
        .groupBy("stratum")
        .agg(F.lit(list(LEEWAY_GRID))[F.min("step")].alias("leeway"))
    )
