"""Tests for URL rules and character n-gram models. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import to_sorted_tuples, make_dataframe
from vestline.llm import queries
from vestline.llm.url_filter import ModelSettings, UrlRule, classify_urls
from vestline.llm.url_model import train_url_models

PAGE_SCHEMA = {"page_id": pa.int64(), "url": pa.string()}
URL_CASES = {
    "https://WWW.Example.ORG/es/1?x=/y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/17#top": (
        "example.org",
        "/en/17",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "://com/fr/a\nb": ("com", "/fr/a\nb", "com/fr/", "allow"),
    "a://É.com/de/b://c.org/": ("É.com", "/de/b://c.org/", "com/de/", "block"),
    "http://example.org": ("example.org", "", None),
    "http://example.org?/es/": ("example.org", "", None),
    "http://example.org:80/es/": ("example.org:80", "/es/", None),
    "http://telecom/de/": ("telecom", "/de/", None),
    "http://a.net/" + "z" * 600_000: ("a.net", "/" + "z" * 600_000, None),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def test_longest_matching_rule_takes_precedence(spark, sample, tmp_path):
    rows = queries.read_table(spark, sample, "pages").select(*PAGE_SCHEMA).collect()
    rows += [(-1 - n, url) for n, url in enumerate(URL_CASES)]
    make_dataframe(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    result = {
        row.page_id: row for row in queries.url_verdicts(spark, tmp_path).collect()
    }
    assert len(result) == len(rows)
    assert {row.verdict for row in result.values()} == {"allow", "block"}
    for n, expected in enumerate(URL_CASES.values()):
        assert result[-1 - n][1 : 1 + len(expected)] == expected


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_address(min_labels):
        labels = rng.choices([*"abcdefghij", "ab", ""], k=rng.randint(min_labels, 5))
        return ".".join(labels), "/" + "".join(rng.choices("xyz", k=rng.randint(2, 4)))

    def find_expected_match(host, path):
        host_rules = (rule for rule in rules if f".{host}".endswith(f".{rule.host}"))
        matching_rules = (rule for rule in host_rules if path.startswith(rule.path))
        best_rule = max(
            matching_rules,
            key=lambda r: (len(r.host + r.path), r.verdict),
            default=None,
        )
        return (
            (best_rule.host + best_rule.path, best_rule.verdict) if best_rule else None
        )

    rules = [
        UrlRule(rng.choice(["allow", "block"]), *generate_address(2))
        for _ in range(20_000)
    ]
    addresses = [generate_address(1) for _ in range(400)]
    pages = make_dataframe(
        spark,
        [(n, "http://" + "".join(address)) for n, address in enumerate(addresses)],
        PAGE_SCHEMA,
    )
    classified_rows = sorted(classify_urls(pages, rules).collect())
    actual = [row.rule and (row.rule, row.verdict) for row in classified_rows]
    assert actual == [find_expected_match(*address) for address in addresses]
    assert 40 < actual.count(None) < 360


def test_unmatched_urls_are_classified_by_model(spark):
    rng = random.Random(0)
    topics = ["library", "history", "garden", "recipe"], ["casino", "bonus", "jackpot"]

    def generate_url(is_spam, tld):
        name, *path = rng.choices(topics[is_spam], k=3)
        return f"https://{name}{rng.randrange(99)}.{tld}/{'-'.join(path)}/{rng.randrange(999)}"

    rows = [
        (None, generate_url(is_spam, "bad" if is_spam else "good"))
        for is_spam in [False, True] * 300
    ]
    rows += [
        (int(is_spam), generate_url(is_spam, "other"))
        for is_spam in [False, True] * 100
    ]
    rules = [UrlRule("allow", "good"), UrlRule("block", "bad")]
    unmatched_rows = (
        classify_urls(make_dataframe(spark, rows, PAGE_SCHEMA), rules)
        .where("rule IS NULL")
        .collect()
    )
    assert len(unmatched_rows) == 200
    assert sum((row.verdict == "block") == row.page_id for row in unmatched_rows) >= 190
    assert all((row.block_probability > 0.5) == row.page_id for row in unmatched_rows)


def compute_witten_bell_scores(training_rows, text, order, min_count):
    def extract_ngrams(sequence):
        padded = "\x02" * order + sequence + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    ngram_counts = [defaultdict(Counter), defaultdict(Counter)]
    for training_text, is_rejected in training_rows:
        for history, character in extract_ngrams(training_text):
            for start in range(order + 1):
                ngram_counts[is_rejected][history[start:]][character] += 1

    def compute_probability(label, history, character):
        backoff_prob = (
            compute_probability(label, history[1:], character) if history else 1 / 256
        )
        class_counts = ngram_counts[label][history]
        total_counts = ngram_counts[0][history] + ngram_counts[1][history]
        retained_counts = Counter(
            {c: n for c, n in class_counts.items() if total_counts[c] >= min_count}
        )
        normalizer = class_counts.total() + len(class_counts)
        return (
            (
                retained_counts[character]
                + (normalizer - retained_counts.total()) * backoff_prob
            )
            / normalizer
            if normalizer
            else backoff_prob
        )

    return [
        np.mean(
            [
                math.log(compute_probability(label, *ngram))
                for ngram in extract_ngrams(text)
            ]
        )
        for label in (0, 1)
    ]


@pytest.mark.parametrize(
    "min_count, broadcast", [(1, 10_000), (3, 10_000), (1, 40), (3, 0)]
)
def test_log_likelihoods_match_reference_model(spark, min_count, broadcast):
    rng = random.Random(1)
    training_rows = [
        ("".join(rng.choices("abc/é", k=rng.randrange(12))), n % 3 == 0)
        for n in range(80)
    ]
    examples = make_dataframe(
        spark, training_rows, {"text": pa.string(), "is_rejected": pa.bool_()}
    )
    models = train_url_models(examples, 3, min_count, max_broadcast_grams=broadcast)
    assert models.frequent.absent <= broadcast
    assert (models.rare is None) == (broadcast == 10_000)

    texts = ["", "abc/é", "abc/é", "zzz😀a", training_rows[0][0]]
    scored = models.with_log_likelihood(make_dataframe(spark, list(enumerate(texts))))
    actual = [
        row.log_likelihood
        for row in sorted(scored.collect(), key=lambda row: row.doc_id)
    ]
    np.testing.assert_allclose(
        actual,
        [
            compute_witten_bell_scores(training_rows, text, 3, min_count)
            for text in texts
        ],
    )


def test_join_fallback_matches_fully_broadcast_models(spark, sample):
    rows = queries.read_table(spark, sample, "pages").select(*PAGE_SCHEMA).collect()
    rows += [(None, url) for url in URL_CASES] + [rows[0]] * 200
    pages = make_dataframe(
        spark, [(*row, 7) for row in rows], PAGE_SCHEMA | {"log_likelihood": pa.int64()}
    )
    broadcast_result, join_result = (
        classify_urls(pages, queries.URL_RULES, settings=settings).collect()
        for settings in (ModelSettings(), ModelSettings(max_broadcast_grams=100))
    )
    assert len(broadcast_result) == len(rows)
    assert to_sorted_tuples(join_result) == to_sorted_tuples(broadcast_result)


def test_only_rules_block_when_a_training_class_is_missing(spark):
    rules = [UrlRule("allow", "a.org", "/x"), UrlRule("block", "org", "/xyz")]
    rows = [(1, "http://a.org/xyz", "t", "v")] * 2 + [(None, "http://b.net/", "t", "v")]
    schema = PAGE_SCHEMA | {"text": pa.string(), "verdict": pa.string()}
    result = classify_urls(make_dataframe(spark, rows, schema), rules)
    assert to_sorted_tuples(
        result.select("page_id", "text", "verdict", "block_probability").collect()
    ) == to_sorted_tuples(
        [(1, "t", "block", None), (1, "t", "block", None), (None, "t", "allow", None)]
    )


def test_no_pages_and_no_rules(spark):
    assert classify_urls(make_dataframe(spark, [], PAGE_SCHEMA), []).collect() == []
