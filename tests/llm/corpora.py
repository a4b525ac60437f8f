"""Synthetic corpus builders and pure-Python reference implementations of shared logic."""

import random
import re
from itertools import combinations

import pyarrow as pa

DOCUMENT_SCHEMA = {"doc_id": pa.int64(), "text": pa.string()}


def make_dataframe(spark, rows, columns=DOCUMENT_SCHEMA):
    schema = pa.schema(columns)
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_words(text, *positions, tag="x"):
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{tag}{position}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, size=5):
    words = split_words(text)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def find_similar_index_pairs(texts, threshold=0.8):
    shingle_sets = [get_shingles(text) for text in texts]
    return {
        (i, j): similarity
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and (similarity := len(a & b) / len(a | b)) >= threshold
    }


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def to_sorted_tuples(rows):
    """Return rows as a list of tuples, sorted by ``repr`` so that the sort is null-safe."""
    return sorted(map(tuple, rows), key=repr)
