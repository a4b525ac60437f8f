"""URL filtering with allow/block rules and a fallback classifier for unmatched URLs.

URLs labeled by the rules train one character-level language model per verdict. A URL's score is
the difference between its per-character log-likelihoods under the two models. Scores are calibrated
to probabilities on a 20% holdout of the labeled URLs.
"""

import dataclasses
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from vestline.llm.frames import pack_columns, staged, unpack_columns
from vestline.llm.url_model import train_url_models
from vestline.scaling import block_filter_pushdown, broadcast_if_small

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_N_FOLDS = 5
_RULE_MATCH_TYPE = pa.struct(
    dict(rank=pa.int64(), path=pa.string(), rule=pa.string(), verdict=pa.string())
)


@dataclass(frozen=True)
class UrlRule:
    """A rule to ``allow`` or ``block`` a host and its subdomains under the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule can allow or block, but not {self.verdict}")


@dataclass(frozen=True)
class ModelSettings:
    """Parameters for ``train_url_models``. ``order`` is the maximum context length."""

    order: int = 5
    min_count: int = 2
    max_broadcast_grams: int = 500_000


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    min_block_probability: float = 0.9,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``score`` and ``block_probability``.

    The longest rule matching ``url`` applies, with ties resolved in favor of ``block``. Unmatched
    URLs are blocked at or above ``min_block_probability``. If the holdout set is missing either
    class, the probability is null and only rules can block a URL.

    A URL that is null or has no ``://`` gets an empty host and path and is scored as an empty
    string. Identical URLs get identical results and are never split between the training and
    calibration sets. Input columns are preserved unless an output column has the same name.
    """
    url = F.make_valid_utf8(F.coalesce(pages["url"], F.lit("")))
    host, path, suffix = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    urls = pack_columns(
        pages,
        host=F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        path=path,
        rest=suffix,
    )
    urls = _with_best_rule(urls, rules).withColumn(
        "text", F.concat("host", "path", "rest")
    )

    is_rejected = (F.col("ruling.verdict") == "block").alias("is_rejected")
    examples = staged(block_filter_pushdown(urls.select("text", is_rejected)).dropna())
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_N_FOLDS)) == 0
    models = train_url_models(
        examples.where(~is_holdout), **dataclasses.asdict(settings)
    )

    def with_score(df: DataFrame) -> DataFrame:
        score = F.col("log_likelihood.rejected") - F.col("log_likelihood.accepted")
        return models.with_log_likelihood(df).withColumn("score", score)

    probability = _apply_platt_scaling(with_score(examples.where(is_holdout)))
    predicted_verdict = F.when(probability >= min_block_probability, "block").otherwise(
        "allow"
    )
    return unpack_columns(
        with_score(urls),
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("ruling.rule"),
        verdict=F.coalesce("ruling.verdict", predicted_verdict),
        score=F.col("score"),
        block_probability=probability,
    )


def _with_best_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``ruling``, the highest-priority rule matching ``host`` and ``path``, or null if none.

    Rules whose hosts have n labels are joined on the last n labels of each URL's host, so a URL is
    only compared with the rules for its own domains, regardless of the total number of rules.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    rules_by_depth = defaultdict(lambda: defaultdict(list))
    for rank, rule in enumerate(ranked_rules):
        rule_entry = dict(
            rank=rank, path=rule.path, rule=rule.host + rule.path, verdict=rule.verdict
        )
        rules_by_depth[rule.host.count(".") + 1][rule.host].append(rule_entry)

    matching_rules = F.filter(
        "rulings", lambda rule_entry: F.col("path").startswith(rule_entry["path"])
    )
    urls = urls.withColumn(
        "ruling", F.lit(None).cast(from_arrow_type(_RULE_MATCH_TYPE))
    )
    for n_labels, rules_by_host in rules_by_depth.items():
        rule_entries = pa.array(rules_by_host.values(), pa.list_(_RULE_MATCH_TYPE))
        lookup = pa.table({"domain": list(rules_by_host), "rulings": rule_entries})
        urls = (
            urls.withColumn("domain", F.substring_index("host", ".", -n_labels))
            .join(
                broadcast_if_small(urls.sparkSession.createDataFrame(lookup)),
                "domain",
                "left",
            )
            .withColumn("ruling", F.least("ruling", F.array_min(matching_rules)))
            .drop("domain", "rulings")
        )
    return urls.withColumn("ruling", F.col("ruling").dropFields("rank", "path"))


def _apply_platt_scaling(holdout: DataFrame) -> Column:
    """Calibrate ``score`` with Platt scaling, fitted to a histogram of the holdout scores.

    Smoothing bounds score magnitudes to a few hundred, so the histogram is small for any corpus.
    """
    bins = holdout.groupBy(F.round("score", 2), "is_rejected").count().collect()
    score, is_rejected, weight = np.array(sorted(bins), float).reshape(-1, 3).T
    n_rejected = weight @ is_rejected
    n_accepted = weight @ (1 - is_rejected)
    if not n_rejected or not n_accepted:
        return F.lit(None).cast("double")

    target = np.where(
        is_rejected, (n_rejected + 1) / (n_rejected + 2), 1 / (n_accepted + 2)
    )
    design = np.column_stack([score, np.ones_like(score)])

    def log_loss(coefficients: np.ndarray) -> float:
        return weight @ (
            np.logaddexp(0, design @ coefficients) - target * (design @ coefficients)
        )

    params = np.zeros(2)
    for _ in range(50):
        predicted = np.exp(-np.logaddexp(0, -design @ params))
        hessian = design.T * (weight * predicted * (1 - predicted)) @ design
        newton_step = (
            np.linalg.pinv(hessian) @ design.T @ (weight * (target - predicted))
        )
        params = min(
            (params + newton_step / 2**n_halvings for n_halvings in range(8)),
            key=log_loss,
        )
    slope, intercept = params.tolist()
    return 1 / (1 + F.exp(-(slope * F.col("score") + intercept)))
