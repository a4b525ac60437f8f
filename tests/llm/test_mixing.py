"""Tests for temperature-based source weights and the sampling that applies them."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import DOCUMENT_SCHEMA, to_sorted_tuples, make_dataframe
from vestline.llm import queries
from vestline.llm.mixing import (
    MixTarget,
    mix_sources,
    compute_source_quotas,
    downsample_sources,
)

SOURCE_TOKEN_COUNTS = {"web": 900_000, "books": 90_000, None: 10_000}
TOKEN_COUNT_SCHEMA = {
    "doc_id": pa.int64(),
    "source": pa.string(),
    "n_tokens": pa.int64(),
}


def collect_quotas(spark, target, sizes=SOURCE_TOKEN_COUNTS):
    sizes_df = make_dataframe(
        spark, sizes.items(), {"source": pa.string(), "n_tokens": pa.int64()}
    )
    return {
        row.source: row for row in compute_source_quotas(sizes_df, target).collect()
    }


def entropy(weights):
    return -sum(weight * math.log(weight) for weight in weights) / math.log(
        len(weights)
    )


def test_exponent_meets_target_entropy(spark):
    result = collect_quotas(spark, MixTarget(entropy=0.8, max_epochs=100))
    raw_weights = {
        source: size ** result["web"].exponent
        for source, size in SOURCE_TOKEN_COUNTS.items()
    }
    assert entropy([row.weight for row in result.values()]) == pytest.approx(
        0.8, abs=1e-5
    )
    for source, raw_weight in raw_weights.items():
        assert result[source].quota == pytest.approx(
            1e6 * raw_weight / sum(raw_weights.values()), abs=1
        )


def test_max_epochs_increases_exponent_or_caps_quotas(spark):
    with_budget = collect_quotas(
        spark, MixTarget(entropy=1, max_epochs=4, token_budget=1_000_000)
    )
    assert (
        with_budget[None].quota == pytest.approx(40_000, abs=1)
        and with_budget[None].exponent > 0.5
    )
    assert sum(row.quota for row in with_budget.values()) == pytest.approx(
        1_000_000, abs=2
    )
    without_budget = collect_quotas(spark, MixTarget(entropy=1, max_epochs=4))
    assert [without_budget[source].quota for source in SOURCE_TOKEN_COUNTS] == [
        600_000,
        360_000,
        40_000,
    ]
    assert [
        without_budget[source].weight for source in SOURCE_TOKEN_COUNTS
    ] == pytest.approx([0.6, 0.36, 0.04])
    with pytest.raises(ValueError, match="too few"):
        collect_quotas(spark, MixTarget(max_epochs=2, token_budget=2_000_001))


@pytest.mark.parametrize("sizes", [{"only": 70}, {"a": 70, "b": 70, "none": 0}])
def test_balanced_corpus_is_unchanged(spark, sizes):
    result = collect_quotas(spark, MixTarget(), sizes)
    assert {(row.exponent, row.quota) for row in result.values()} == {(1, 70)}


def test_single_document_source_in_skewed_corpus_does_not_shrink_mix(spark):
    sources = ["hot"] * 1900 + [f"site {n}" for n in range(19)] * 200 + [None]
    rows = [(n, "a b c", source) for n, source in enumerate(sources)]
    docs = make_dataframe(spark, rows, DOCUMENT_SCHEMA | {"source": pa.string()})
    input_counts = Counter(sources)

    mixed_counts = Counter(row.source for row in mix_sources(docs).collect())
    assert mixed_counts.total() == pytest.approx(len(rows), abs=len(input_counts))
    assert mixed_counts[None] == 4 and mixed_counts["hot"] < 0.2 * len(rows)

    sampled_counts = Counter(row.source for row in downsample_sources(docs).collect())
    assert (
        set(input_counts - sampled_counts) == {"hot"}
        and not sampled_counts - input_counts
    )
    assert sampled_counts.total() >= 0.8 * len(rows)
    assert entropy(
        [n / sampled_counts.total() for n in sampled_counts.values()]
    ) == pytest.approx(0.95, abs=1e-3)


@pytest.mark.parametrize(
    "sizes, expected",
    [
        ([4_000_000_000, 999_999_600, 400], [3_000_000_000, 999_999_600, 400]),
        ([1100, 1000, 900], [1100, 1000, 900]),
    ],
)
def test_downsampling_respects_min_share_and_preserves_balanced_corpus(
    spark, sizes, expected
):
    result = collect_quotas(
        spark, MixTarget(max_epochs=1, min_share=0.8), dict(zip("abc", sizes))
    )
    assert [result[source].quota for source in "abc"] == expected


def test_quotas_are_filled_epoch_by_epoch(spark):
    sources = ["web"] * 3000 + ["books"] * 400 + [None] * 150
    docs = make_dataframe(
        spark,
        [(n, source, 1 + n % 40) for n, source in enumerate(sources)],
        TOKEN_COUNT_SCHEMA,
    )
    options = {"n_tokens": F.col("n_tokens"), "blocks_per_source": 16}
    result = mix_sources(docs, MixTarget(0.9, 5, 60_000), **options).collect()

    for source, n_docs in Counter(sources).items():
        source_rows = sorted(
            (row for row in result if row.source == source),
            key=lambda row: row.position,
        )
        quota = round(60_000 * source_rows[0].weight)
        tokens_used = 0
        for row in source_rows:
            assert row.position == pytest.approx(
                (tokens_used + row.n_tokens / 2) / quota
            )
            tokens_used += row.n_tokens
        assert abs(tokens_used - quota) <= 20
        epochs = [
            [r.doc_id for r in source_rows if r.epoch == e]
            for e in range(source_rows[-1].epoch + 1)
        ]
        assert all(len(set(epoch)) == len(epoch) for epoch in epochs)
        assert all(len(epoch) == n_docs for epoch in epochs[:-1])
    assert len(epochs) > 2 and epochs[0] != epochs[1]

    repartitioned_result = mix_sources(
        docs.repartition(7), MixTarget(0.9, 5, 60_000), **options
    ).collect()
    assert to_sorted_tuples(
        row[:4] for row in repartitioned_result
    ) == to_sorted_tuples(row[:4] for row in result)


def test_edge_case_rows_are_treated_as_regular_documents(spark):
    rows = [(None, None), (1, ""), (2, "a b"), (2, "a b"), (3, "word " * 100_000)]
    columns = DOCUMENT_SCHEMA | {
        name: pa.string() for name in ("source", "block", "row", "epoch")
    }
    docs = make_dataframe(spark, [(*row, None, *"abc") for row in rows], columns)
    mixed_df = mix_sources(docs)
    assert mixed_df.columns == [*columns, "weight", "position"]
    expected = [(*row, None, "a", "b", 0, 1.0) for row in rows]
    assert to_sorted_tuples(row[:7] for row in mixed_df.collect()) == to_sorted_tuples(
        expected
    )
    assert mix_sources(docs.limit(0)).collect() == []


def test_temperature_mix_preserves_total_token_count(spark, sample):
    texts = queries.read_table(spark, sample, "documents").select("text").collect()
    total_tokens = (
        queries.temperature_mix(spark, sample).agg(F.sum("n_tokens")).first()[0]
    )
    assert total_tokens == pytest.approx(
        sum(len(text.split()) + 1 for text, in texts), rel=0.01
    )
