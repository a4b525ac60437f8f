"""Tests for text statistics and risk-controlled thresholds. Low-quality texts are synthetic."""

import math
import random
from collections import Counter
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_sorted_tuples,
    make_dataframe,
    generate_text,
    split_words,
)
from vestline.llm import queries
from vestline.llm.frames import staged
from vestline.llm.quality import (
    QualityPolicy,
    max_allowed_errors,
    evaluate_quality,
    drop_low_quality,
)

DOCUMENT_WITH_LANGUAGE_SCHEMA = DOCUMENT_SCHEMA | {"lang": pa.string()}
LABEL_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}


def compute_expected_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_text_with_symbols(seed, n_symbols):
    return generate_text(seed, 100) + "#" * n_symbols


def test_statistics_match_reference_implementation(spark, sample, tmp_path):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "\n", " \n", "\t", "\r\n"]
    fragments += ["\x0b", "\xa0", "😀|", "<É> ", "\x85"]
    five_words = generate_text(1, 5)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(150))) for _ in range(300)]
    texts += [None, "", generate_text(2, 9), generate_text(2, 10), "ha " * 60_000]
    texts += [f"{five_words} {generate_text(3, n)} {five_words}" for n in (39, 40)]
    rows = (
        queries.read_table(spark, sample, "documents")
        .select(*DOCUMENT_WITH_LANGUAGE_SCHEMA)
        .collect()
    )
    rows += [(-1 - n, text, None) for n, text in enumerate(texts)]
    make_dataframe(spark, rows, DOCUMENT_WITH_LANGUAGE_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    queries.read_table(spark, sample, "labels").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    result = queries.quality_verdicts(spark, tmp_path).collect()
    assert to_sorted_tuples(row[:7] for row in result) == to_sorted_tuples(
        compute_expected_statistics(*row[:2]) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_max_allowed_errors_matches_exact_binomial_tail(spark):
    def compute_expected_max_errors(n):
        rate, tail = Fraction(1, 20), 0
        for k in range(n + 1):
            tail += math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
            if tail > Fraction(1, 80):
                return k - 1

    sample_sizes = [1, 20, 85, 86, 125, 126, 1000, 3000]
    trials = make_dataframe(
        spark, [(n,) for n in [*sample_sizes, 1_000_000]], {"n": pa.int64()}
    )
    max_errors = dict(
        trials.select("n", max_allowed_errors(F.col("n"), 0.05, 0.0125)).collect()
    )
    assert [max_errors[n] for n in sample_sizes] == [
        compute_expected_max_errors(n) for n in sample_sizes
    ]
    assert 49_505 < max_errors[1_000_000] < 49_517


def test_false_rejection_bound_holds_per_stratum_on_unlabelled_texts(spark):
    rng = random.Random(1)
    doc_specs = [("prose", 1, 0, 4)] * 2400 + [("prose", 0, 6, 90)] * 2400
    doc_specs += [("code", 1, 0, 30)] * 600 + [("code", 0, 60, 90)] * 100
    doc_specs += [("rare", 1, 0, 4)] * 40 + [("rare", 0, 60, 90)] * 40
    rows = [
        (n, make_text_with_symbols(n, rng.randint(*spec[2:])), spec[0])
        for n, spec in enumerate(doc_specs)
    ]
    labels = [(n, doc_specs[n][1]) for n in range(0, len(doc_specs), 2)]
    policy = QualityPolicy(false_rejection_cost=1)
    docs = make_dataframe(spark, rows, DOCUMENT_WITH_LANGUAGE_SCHEMA)
    result = evaluate_quality(
        docs, make_dataframe(spark, labels, LABEL_SCHEMA), policy=policy
    ).collect()

    def compute_rejection_rate(*group_key):
        held_out = [
            row
            for row in result
            if row.doc_id % 2 and doc_specs[row.doc_id][:2] == group_key
        ]
        return sum(not row.kept for row in held_out) / len(held_out)

    leeway = {doc_specs[row.doc_id][0]: row.leeway for row in result}
    assert leeway["prose"] == 1 < leeway["code"] and leeway["rare"] is None
    assert (
        max(compute_rejection_rate("prose", 1), compute_rejection_rate("code", 1))
        <= 0.05
    )
    assert (
        min(compute_rejection_rate("prose", 0), compute_rejection_rate("code", 0))
        >= 0.95
    )
    assert compute_rejection_rate("rare", 0) == compute_rejection_rate("rare", 1) == 0


def test_verdicts_agree_with_held_out_sample_labels(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    verdicts = evaluate_quality(docs.repartition(8), labels.where("doc_id % 4 > 0"))
    held_out = verdicts.join(labels.where("doc_id % 4 = 0"), "doc_id").where(
        "NOT base_failed"
    )
    retention_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_handles_nulls_duplicates_and_conflicting_labels(spark):
    high_quality = [(n, generate_text(n, 30), None) for n in range(200)]
    low_quality = [(n, make_text_with_symbols(n, 80), None) for n in range(200, 240)]
    edge_cases = [
        (None, generate_text(-0.5, 30), None),
        high_quality[0],
        (200, generate_text(-1.5, 30), None),
    ]
    rejected = [
        *low_quality,
        low_quality[0],
        (None, None, None),
        (0, "", "en"),
        (None, low_quality[1][1], None),
    ]
    labels = [(n, int(n < 200)) for n in range(240)] * 2
    labels += [(None, 1), (201, None), (5, 0), (999, 1)]
    schema = DOCUMENT_WITH_LANGUAGE_SCHEMA | {
        name: pa.string() for name in ("key", "kept", "quality")
    }
    docs = make_dataframe(
        spark, [(*row, *"abc") for row in high_quality + edge_cases + rejected], schema
    )
    filtered_docs = drop_low_quality(docs, make_dataframe(spark, labels, LABEL_SCHEMA))
    assert to_sorted_tuples(filtered_docs.collect()) == to_sorted_tuples(
        (*row, *"abc") for row in high_quality + edge_cases
    )


def test_empty_tables(spark):
    docs = make_dataframe(
        spark,
        [(1, make_text_with_symbols(1, 80), "en"), (2, "too short", "en")],
        DOCUMENT_WITH_LANGUAGE_SCHEMA,
    )
    assert [
        row.doc_id
        for row in drop_low_quality(
            docs, make_dataframe(spark, [], LABEL_SCHEMA)
        ).collect()
    ] == [1]
    assert (
        evaluate_quality(
            docs.limit(0), make_dataframe(spark, [(1, 1)], LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_same_text_is_filtered_independently_per_stratum(spark):
    high_quality = [(n, generate_text(n, 30), "en") for n in range(200)]
    low_quality = [(n, make_text_with_symbols(n, 80), "en") for n in range(200, 240)]
    uncalibrated = [(*low_quality[0][:2], "rare"), (*low_quality[1][:2], None)]
    docs = make_dataframe(
        spark, high_quality + low_quality + uncalibrated, DOCUMENT_WITH_LANGUAGE_SCHEMA
    )
    labels = make_dataframe(
        spark, [(n, int(n < 200)) for n in range(240)], LABEL_SCHEMA
    )
    assert to_sorted_tuples(
        drop_low_quality(docs, labels).collect()
    ) == to_sorted_tuples(high_quality + uncalibrated)


def test_hot_key_in_documents_and_labels_does_not_cause_join_explosion(spark):
    duplicate_ids = spark.range(100_000).select(F.lit(7).cast("long").alias("doc_id"))
    docs = staged(
        duplicate_ids.withColumns(
            {"text": F.lit(generate_text(1, 10)), "lang": F.lit("en")}
        )
    )
    assert (
        drop_low_quality(
            docs, staged(duplicate_ids.withColumn("quality", F.lit(1)))
        ).count()
        == 100_000
    )
