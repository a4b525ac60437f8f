"""Test passage deduplication against a brute-force comparison of paragraphs and word windows."""

import dataclasses
import random
import re
from itertools import groupby

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_sorted_tuples,
    find_connected_components,
    replace_words,
    make_dataframe,
    generate_text,
    find_similar_index_pairs,
)
from vestline.llm import minhash, queries
from vestline.llm.frames import staged
from vestline.llm.repeated_passages import DEFAULT_MATCHER, remove_repeated_passages


def find_word_spans(data):
    return [match.span() for match in re.finditer(rb"[^\x20\x09-\x0D]+", data)]


def compute_expected_texts(rows, min_words=50):
    sort_keys = [float("inf") if doc_id is None else doc_id for doc_id, _ in rows]
    encoded_texts = [(text or "").encode() for _, text in rows]
    paragraphs, windows = [], {}
    for row_idx, text in enumerate(encoded_texts):
        for line in re.finditer(rb"[^\n]+", text):
            if spans := find_word_spans(line[0]):
                paragraphs.append(
                    (row_idx, line.start() + spans[0][0], line.start() + spans[-1][1])
                )
        spans = find_word_spans(text)
        for (start, _), (_, end) in zip(spans, spans[min_words - 1 :]):
            windows.setdefault(b" ".join(text[start:end].split()), []).append(
                (row_idx, start, end)
            )
    edges = find_similar_index_pairs(
        [
            encoded_texts[row_idx][start:end].decode()
            for row_idx, start, end in paragraphs
        ]
    )
    clusters = find_connected_components(range(len(paragraphs)), edges).values()

    def find_later_occurrences(occurrences):
        min_sort_key = min(sort_keys[row_idx] for row_idx, _, _ in occurrences)
        return [span for span in occurrences if sort_keys[span[0]] > min_sort_key]

    duplicate_spans = [
        span
        for occurrences in windows.values()
        for span in find_later_occurrences(occurrences)
    ]
    near_duplicates = {
        span
        for cluster in clusters
        for span in find_later_occurrences([paragraphs[i] for i in cluster])
    }
    for (row_idx, is_duplicate), run in groupby(
        paragraphs, lambda span: (span[0], span in near_duplicates)
    ):
        run = list(run)
        if (
            is_duplicate
            and len(find_word_spans(encoded_texts[row_idx][run[0][1] : run[-1][2]]))
            >= min_words
        ):
            duplicate_spans += run

    removed_offsets = [set() for _ in rows]
    for row_idx, start, end in duplicate_spans:
        removed_offsets[row_idx].update(range(start, end))
    return [
        (
            doc_id,
            text
            and bytes(
                b for i, b in enumerate(text.encode()) if i not in offsets
            ).decode(),
        )
        for (doc_id, text), offsets in zip(rows, removed_offsets)
    ]


def make_corpus():
    rng = random.Random(0)
    passage = generate_text(1, 140).split()
    paragraph = generate_text(2, 90)
    long_text = generate_text(3, 30_000)
    texts = []
    for seed in range(100, 140):
        start = rng.randrange(70)
        excerpt_words = passage[start : start + rng.randint(35, 70)]
        excerpt = "".join(
            word + rng.choice([" "] * 9 + ["\n", "  "]) for word in excerpt_words
        )
        texts.append(
            f"{generate_text(seed, rng.randint(0, 80))} {excerpt}{generate_text(-seed - 0.5, 40)}"
        )
    texts += [
        f"{generate_text(n, 9)}\n {replace_words(paragraph, 44, tag=n)}\r\nend"
        for n in range(200, 215)
    ]
    texts += [long_text, f"{long_text[:90_000]} {generate_text(4, 9)}"] * 2
    texts += ["ha " * 200, "ha " * 70, None, "", "short"] * 2
    rng.shuffle(texts)
    repeated_text = generate_text(5, 60)
    return [
        *enumerate(texts),
        (900, f"{repeated_text}\n{repeated_text}"),
        (900, repeated_text),
        (None, repeated_text),
        (60, texts[60]),
    ]


@pytest.mark.parametrize("block_units", [1, 4, 256])
def test_passage_removal_matches_brute_force(spark, configure, block_units):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = make_corpus()
    matcher = dataclasses.replace(
        DEFAULT_MATCHER, block_units=block_units, huge_bucket_blocks=4
    )
    result = remove_repeated_passages(make_dataframe(spark, rows), matcher=matcher)
    assert to_sorted_tuples(
        result.select("doc_id", "text").collect()
    ) == to_sorted_tuples(compute_expected_texts(rows))


def test_passage_removal_matches_brute_force_on_sample_documents(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = (
        queries.documents_without_repeats(spark, sample_dir)
        .select("doc_id", "text")
        .collect()
    )
    assert (
        to_sorted_tuples(result)
        == to_sorted_tuples(compute_expected_texts(rows))
        != to_sorted_tuples(rows)
    )


def test_removes_consecutive_near_duplicate_paragraphs_reaching_min_words(spark):
    first = generate_text(1, 20)
    second = generate_text(2, 20)
    ten_words = generate_text(3, 10)
    nine_words = generate_text(4, 9)
    near_duplicate = f"{replace_words(first, 19)}\n\n{replace_words(second, 0)}"
    rows = [
        (1, "\n".join([first, second, ten_words, nine_words])),
        (2, f"own start\n{near_duplicate}\n{ten_words}\nown end"),
    ]
    rows += [(3, f"{near_duplicate}\n{nine_words}")] * 2 + [
        (4, f"{near_duplicate}\nown line\n{ten_words}")
    ]
    result = (
        remove_repeated_passages(make_dataframe(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(result) == to_sorted_tuples(
        [rows[0], (2, "own start\n\n\n\n\nown end"), *rows[2:]]
    )


def test_removed_spans_min_words_and_passthrough_columns(spark):
    at_threshold = generate_text(1, 50)
    below_threshold = generate_text(2, 49)
    rows = [
        (1, f"{at_threshold} {generate_text(3, 99)} {below_threshold}"),
        (2, f"é {at_threshold} b {below_threshold} c"),
    ]
    rows += [(3, None)]
    schema = DOCUMENT_SCHEMA | {
        name: pa.string() for name in ("key", "spans", "removed_spans")
    }
    result = remove_repeated_passages(
        make_dataframe(spark, [(*row, *"abc") for row in rows], schema)
    )
    assert result.columns == [*schema, "n_removed_chars"]
    assert sorted(result.collect()) == [
        (*rows[0], "a", "b", [], 0),
        (
            2,
            f"é  b {below_threshold} c",
            "a",
            "b",
            [(3, 3 + len(at_threshold.encode()))],
            len(at_threshold),
        ),
        (3, None, "a", "b", [], 0),
    ]


def test_no_documents(spark):
    assert remove_repeated_passages(make_dataframe(spark, [])).collect() == []


def test_bands_are_exploded_at_most_once_per_staged_plan(spark, monkeypatch, capsys):
    explode_counts = []

    def count_explodes_and_stage(df):
        df.explain()
        explode_counts.append(capsys.readouterr().out.count("Generate explode"))
        return staged(df)

    monkeypatch.setattr(minhash, "staged", count_explodes_and_stage)
    signatures = spark.range(4).selectExpr(
        "id", "1L AS n_shingles", "binary(repeat(string(id % 3), 128)) AS signature"
    )
    bucket_members = minhash.assign_buckets(signatures, DEFAULT_MATCHER)
    assert {row.id for row in bucket_members.collect()} == {0, 3}
    assert max(explode_counts) == 1
