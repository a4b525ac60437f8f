"""Tests for spaced-seed decontamination against a brute-force comparison of all alignments."""

import itertools
import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_sorted_tuples,
    replace_words,
    make_dataframe,
    generate_text,
)
from vestline.llm import queries
from vestline.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
    find_unmatchable_items,
)

BENCHMARK_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def find_expected_overlaps(docs, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    inverted_index = defaultdict(list)
    for item_id, text in items:
        for item_pos, token in enumerate(tokenize(text)):
            inverted_index[token].append((item_id, item_pos))
    for doc_id, text in docs:
        matches_by_alignment = defaultdict(list)
        for doc_pos, token in enumerate(tokenize(text)):
            for item_id, item_pos in inverted_index.get(token, ()):
                matches_by_alignment[item_id, doc_pos - item_pos].append(doc_pos)
        for (item_id, _), positions in matches_by_alignment.items():
            if spans := [
                (first, last)
                for first, last in zip(positions, positions[10:])
                if last - first < 13
            ]:
                yield doc_id, item_id, spans[0][0], spans[-1][1] + 1


def test_flags_two_substitutions_at_any_position_but_never_three(spark):
    item = generate_text(0, 13)
    edits = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    rows = [
        (n, f"{generate_text(n + 1, n % 4)} {replace_words(item, *positions)}")
        for n, positions in enumerate(edits)
    ]
    result = flag_contamination(
        make_dataframe(spark, rows),
        make_dataframe(spark, [(1, item)], BENCHMARK_SCHEMA),
    ).collect()
    assert {row.doc_id: row.contaminated for row in result} == {
        n: len(positions) == 2 for n, positions in enumerate(edits)
    }


def test_overlaps_match_brute_force_without_broadcast_joins(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)

    def make_text(word_limit):
        return " ".join(
            rng.choices(["a", "B", "b,", "é", "É!"], k=rng.randrange(word_limit))
        )

    docs = [(n, make_text(200)) for n in range(60)]
    items = [(n, make_text(40)) for n in range(40)]
    result = find_overlaps(
        make_dataframe(spark, docs), make_dataframe(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        find_expected_overlaps(docs, items)
    )
    assert len(result) > 100


def test_contamination_query_matches_brute_force_on_sample_data(spark, data_dir):
    sf_dir = data_dir / "sf0.001"
    docs = (
        queries.read_table(spark, sf_dir, "documents")
        .select(*DOCUMENT_SCHEMA)
        .collect()
    )
    items = (
        queries.read_table(spark, sf_dir, "benchmark")
        .select(*BENCHMARK_SCHEMA)
        .collect()
    )
    contaminated_ids = {doc_id for doc_id, *_ in find_expected_overlaps(docs, items)}
    result = queries.benchmark_contamination(spark, sf_dir).collect()
    assert contaminated_ids and to_sorted_tuples(
        row[:2] for row in result
    ) == to_sorted_tuples((n, n in contaminated_ids) for n, _ in docs)


def test_handles_edge_case_rows(spark):
    first = generate_text(1, 20)
    second = generate_text(2, 11)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E0F)))
    items = [
        (4, first),
        (4, first),
        (None, second),
        (5, None),
        (6, generate_text(3, 10)),
        (7, cjk_text),
    ]
    long_text = f"{generate_text(4, 60_000)} {first.upper()}. {second}"
    rows = [
        (1, long_text),
        (None, second),
        (2, None),
        (3, ""),
        (1, generate_text(3, 10)),
    ] + [(8, cjk_text)] * 2
    columns = DOCUMENT_SCHEMA | {"key": pa.string(), "item_id": pa.string()}
    rows = [(*row, "a", "b") for row in rows]
    docs = make_dataframe(spark, rows, columns)
    benchmark = make_dataframe(spark, items, BENCHMARK_SCHEMA)
    assert to_sorted_tuples(
        flag_contamination(docs, benchmark).collect()
    ) == to_sorted_tuples(
        [
            (1, True, 2, 4, 20),
            (None, True, 1, None, 11),
            (8, True, 1, 7, 15),
            (8, True, 1, 7, 15),
        ]
        + [(doc_id, False, 0, None, 0) for doc_id in (1, 2, 3)]
    )
    assert to_sorted_tuples(
        drop_contaminated(docs, benchmark).collect()
    ) == to_sorted_tuples(rows[2:5])
    assert sorted(find_unmatchable_items(benchmark).collect()) == items[3:5]


def test_handles_empty_tables(spark):
    docs = [(1, generate_text(1, 20))]
    items = [(1, generate_text(1, 20))]
    assert (
        drop_contaminated(
            make_dataframe(spark, docs), make_dataframe(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == docs
    )
    assert (
        flag_contamination(
            make_dataframe(spark, []), make_dataframe(spark, items, BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("11110111",))
