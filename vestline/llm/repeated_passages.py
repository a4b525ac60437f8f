"""Passage-level deduplication: remove long passages that also appear in an earlier document.

Paragraphs of any length are matched by MinHash banding, verified by exact Jaccard similarity and
clustered, which also finds near duplicates. This misses passages that are embedded in another
paragraph or have different line breaks. Every sliding window of ``min_words`` words is therefore
also bucketed by a single MinHash value (its *anchor*) and verified by exact match. Adjacent windows
usually share an anchor and are grouped into one *segment* (stored in the ``stretches`` column).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vestline.llm import minhash
from vestline.llm.frames import (
    join_group_aggregates,
    select_key_and_bytes,
    bind_once,
    pack_columns,
    make_struct,
    row_key,
    staged,
    unpack_columns,
)
from vestline.llm.minhash import Matcher
from vestline.llm.shingles import TokenizedTexts, ragged_indices, split_batches
from vestline.llm.sparse_joins import sparse_join
from vestline.llm.text_groups import map_text_groups

DEFAULT_MATCHER = Matcher(
    5, 0.8, minhash.tune_banding(0.8, miss_rate=0.001, max_hashes=64)
)

_SPAN_COLUMNS = ["key", "start", "end"]


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, matcher: Matcher = DEFAULT_MATCHER
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``n_removed_chars``.

    A line matches if its near-duplicate cluster includes a document with a smaller ``doc_id``.
    Matched lines are removed if they total at least ``min_words`` words, alone or in a run separated
    only by whitespace. Any sequence of ``min_words`` words found in such a document is also removed.
    Spans are UTF-8 byte ranges in the original text; surrounding whitespace is preserved.

    Duplicates within a document are kept. Rows sharing a ``doc_id`` count as one document, and rows
    with a null id count as the last document. Null, empty and short texts are returned unchanged.
    Other columns are preserved unless they share a name with an output column.
    """
    spans = staged(_merge_spans(_find_repeated_spans(docs, min_words, matcher)))
    joined_df = sparse_join(pack_columns(docs, key=row_key(docs)), spans, "left")
    text = F.col("row.text")
    deduped_text = F.when(F.col("spans").isNull(), text).otherwise(
        _remove_spans(text, F.col("spans"))
    )
    return unpack_columns(
        joined_df.withColumn("cut", deduped_text),
        text=F.col("cut"),
        removed_spans=F.coalesce("spans", F.array()),
        n_removed_chars=F.zeroifnull(F.length(text) - F.length("cut")).cast("long"),
    )


def _find_repeated_spans(
    docs: DataFrame, min_words: int, matcher: Matcher
) -> DataFrame:
    texts = select_key_and_bytes(docs)
    sketches = staged(_compute_sketches(texts, min_words, matcher))
    segments = _find_shared_segments(sketches.select("key", F.inline("stretches")))
    candidate_segments = segments.where(~F.col("is_copy"))
    paragraphs = sketches.select("key", F.inline("paragraphs"))
    paragraphs = staged(paragraphs.withColumn("id", F.monotonically_increasing_id()))
    unique_paragraphs = minhash.deduplicate_units(paragraphs)
    spans = paragraphs.select("id", *_SPAN_COLUMNS)
    bucket_members = minhash.assign_buckets(unique_paragraphs, matcher)

    def find_verified_links(tiles: DataFrame, excerpts: DataFrame) -> DataFrame:
        return minhash.aggregate_verified_links(
            tiles.join(excerpts, _SPAN_COLUMNS).drop(*_SPAN_COLUMNS), matcher
        )

    tiles = minhash.build_spanning_tiles(bucket_members, matcher).join(spans, "id")
    excerpts = _fetch_excerpts(
        texts,
        tiles.select(*_SPAN_COLUMNS).union(candidate_segments.select(*_SPAN_COLUMNS)),
    )
    links = find_verified_links(tiles, excerpts)
    if (
        remaining_tiles := minhash.build_remaining_tiles(bucket_members, links, matcher)
    ) is not None:
        remaining_tiles = remaining_tiles.join(spans, "id")
        links = links.union(
            find_verified_links(
                remaining_tiles, _fetch_excerpts(texts, remaining_tiles)
            )
        )
    clustered_df = paragraphs.join(
        minhash.build_clusters(unique_paragraphs, links), "fingerprint"
    )
    return (
        _filter_long_runs(clustered_df.where(_is_later_doc()), min_words)
        .union(segments.where("is_copy").select(*_SPAN_COLUMNS))
        .union(_find_repeated_windows(candidate_segments, excerpts, min_words, matcher))
    )


def _doc_sort_key() -> Column:
    return F.coalesce("key.doc_id", F.lit(2**63 - 1))


def _is_later_doc() -> Column:
    return _doc_sort_key() > F.col("first_doc_id")


def _filter_long_runs(paragraphs: DataFrame, min_words: int) -> DataFrame:
    """Return the spans of paragraphs in consecutive runs of at least ``min_words`` words.

    Gaps and islands: all paragraphs in a run are preceded by the same number of unmatched words.
    """
    matched_words = F.sum("n_words").over(
        Window.partitionBy("key").orderBy("first_word")
    )
    return (
        paragraphs.select(*_SPAN_COLUMNS, "first_word", "n_words")
        .distinct()
        .withColumn("run", F.col("first_word") + F.col("n_words") - matched_words)
        .withColumn(
            "run_words", F.sum("n_words").over(Window.partitionBy("key", "run"))
        )
        .where(F.col("run_words") >= min_words)
        .select(*_SPAN_COLUMNS)
    )


def _with_first_doc_id(
    df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Keep rows whose ``keys`` occur in multiple documents and add the earliest document id."""
    group_stats = df.groupBy(*keys).agg(
        F.min(_doc_sort_key()).alias("first_doc_id"),
        F.max(_doc_sort_key()).alias("last_doc_id"),
        *aggregates,
    )
    return join_group_aggregates(
        df, group_stats.where("first_doc_id < last_doc_id"), keys
    )


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Find segments that duplicate their anchor's first segment or need a per-window comparison."""
    shared_df = _with_first_doc_id(
        segments,
        ["anchor"],
        F.min_by("content", _doc_sort_key()).alias("first_content"),
        (F.min("content") != F.max("content")).alias("has_variants"),
    )
    is_copy = _is_later_doc() & (F.col("content") == F.col("first_content"))
    flagged_df = shared_df.withColumn("is_copy", is_copy).where(
        "is_copy OR has_variants"
    )
    return staged(flagged_df.select(*_SPAN_COLUMNS, "anchor", "is_copy"))


def _compute_sketches(texts: DataFrame, min_words: int, matcher: Matcher) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in split_batches(batches):
            line_bounds = words.line_bounds()
            has_words = np.diff(line_bounds) > 0
            first = line_bounds[:-1][has_words]
            end = line_bounds[1:][has_words]
            text_start = words.bounds[
                np.searchsorted(words.bounds, first, side="right") - 1
            ]
            word_ranges = {"first_word": first - text_start, "n_words": end - first}
            paragraphs = _group_spans_by_text(
                words, first, end, word_ranges | matcher.sketch(words, first, end)
            )
            segments = _build_anchor_segments(words, min_words)
            yield pa.record_batch(
                {"key": batch["key"], "paragraphs": paragraphs, "stretches": segments}
            )

    schema = (
        f"key {dict(texts.dtypes)['key']},"
        " paragraphs array<struct<start long, end long, first_word long, n_words long,"
        f" {minhash.SKETCH_COLUMNS}>>,"
        " stretches array<struct<start long, end long, anchor long, content long>>"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _get_window_starts(
    words: TokenizedTexts, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    text_idx, offset = ragged_indices(
        np.maximum(np.diff(words.bounds) - window_size + 1, 0)
    )
    return text_idx, words.bounds[text_idx] + offset


def _build_anchor_segments(words: TokenizedTexts, window_size: int) -> pa.ListArray:
    """Group each text's consecutive windows into segments by anchor (the minimum n-gram hash)."""
    ngram_size = -(-window_size // 3)
    ngram_starts = np.arange(len(words) - ngram_size + 1)
    min_hashes = words.hashes(ngram_starts, ngram_starts + ngram_size)
    n_covered = 1
    while step := min(n_covered, window_size - ngram_size + 1 - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step

    text_idx, window_starts = _get_window_starts(words, window_size)
    anchor = min_hashes[window_starts]
    is_start = np.ones(len(window_starts), bool)
    is_start[1:] = (anchor[1:] != anchor[:-1]) | (text_idx[1:] != text_idx[:-1])
    first = window_starts[is_start]
    end = window_starts[np.roll(is_start, -1)] + window_size
    hashes = {"anchor": anchor[is_start], "content": words.hashes(first, end)}
    return _group_spans_by_text(
        words, first, end, {name: h.view(np.int64) for name, h in hashes.items()}
    )


def _group_spans_by_text(
    words: TokenizedTexts, first: np.ndarray, end: np.ndarray, fields: dict
) -> pa.ListArray:
    values = [*words.byte_ranges(first, end), *fields.values()]
    spans = pa.StructArray.from_arrays(values, ["start", "end", *fields])
    return pa.ListArray.from_arrays(np.searchsorted(first, words.bounds), spans)


def _find_repeated_windows(
    segments: DataFrame, excerpts: DataFrame, window_size: int, matcher: Matcher
) -> DataFrame:
    """Find duplicate windows among segments that share an anchor, comparing each block in one task.

    Per-window rows are emitted only for anchors that span multiple blocks, and only for the
    earliest occurrences within each block.
    """
    n_bytes = F.sum(F.col("end") - F.col("start"))
    load_factor = F.greatest(
        F.count("*") / matcher.block_units, n_bytes / matcher.block_shingles
    )
    block_counts = segments.groupBy("anchor").agg(F.ceil(load_factor).alias("n_blocks"))
    blocks = (
        join_group_aggregates(segments, block_counts, ["anchor"])
        .join(excerpts, _SPAN_COLUMNS)
        .withColumns(
            {
                "block": F.pmod(F.xxhash64(*_SPAN_COLUMNS), "n_blocks"),
                "order": _doc_sort_key(),
            }
        )
    )

    def compare_windows(members: pa.Table, block_sizes: np.ndarray) -> pa.Table:
        words = TokenizedTexts(members["text"].to_pylist())
        row_idx, first = _get_window_starts(words, window_size)
        start, end = (
            words.byte_ranges(first, first + window_size)
            + members["start"].to_numpy()[row_idx]
        )
        content_hash = words.hashes(first, first + window_size).view(np.int64)
        dedup_key = content_hash + ragged_indices(block_sizes)[0][row_idx]
        _, earliest_idx, inverse_idx = np.unique(
            dedup_key, return_index=True, return_inverse=True
        )
        doc_order = members["order"].to_numpy()[row_idx]
        is_repeat = doc_order > doc_order[earliest_idx[inverse_idx]]

        # Merge adjacent duplicate windows into a single span.
        continues_span = np.append(
            False, is_repeat[1:] & is_repeat[:-1] & (row_idx[1:] == row_idx[:-1])
        )
        is_start = ~continues_span
        is_end = ~np.roll(continues_span, -1)
        spans = {
            name: members[name].take(row_idx[is_start]) for name in ("key", "anchor")
        }
        spans |= {
            "content": content_hash[is_start],
            "start": start[is_start],
            "end": end[is_end],
        }
        is_multi_block = members["n_blocks"].to_numpy()[row_idx] > 1
        output_mask = (is_repeat | is_multi_block)[is_start]
        return pa.table(spans | {"is_repeat": is_repeat[is_start]}).filter(output_mask)

    key_type = dict(segments.dtypes)["key"]
    schema = f"key {key_type}, anchor long, content long, start long, end long, is_repeat boolean"
    block_results = staged(
        map_text_groups(
            blocks, ["anchor", "block"], compare_windows, schema, order=["order"]
        )
    )
    cross_block_matches = _with_first_doc_id(
        block_results.where(~F.col("is_repeat")), ["anchor", "content"]
    )
    duplicates = block_results.where("is_repeat").select(*_SPAN_COLUMNS)
    return duplicates.union(
        cross_block_matches.where(_is_later_doc()).select(*_SPAN_COLUMNS)
    )


def _fetch_excerpts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Fetch the ``text`` of every span in a single pass over the documents."""
    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )

    def extract_excerpts(text: Column) -> Column:
        return F.transform(
            "spans", lambda s: s.withField("text", _slice_bytes(text, s.start, s.end))
        )

    matched_df = sparse_join(texts, staged(spans_by_key)).dropDuplicates(["key"])
    return staged(
        matched_df.select("key", F.inline(bind_once(F.col("text"), extract_excerpts)))
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans.

    Starts and ends are sorted independently; a start greater than the previous end marks a gap.
    """
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
    )
    merged_spans = F.zip_with(
        merged_starts, merged_ends, lambda start, end: make_struct(start=start, end=end)
    )
    return (
        spans.groupBy("key")
        .agg(
            *(
                F.sort_array(F.collect_list(bound)).alias(f"{bound}s")
                for bound in ("start", "end")
            )
        )
        .select("key", merged_spans.alias("spans"))
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_remaining_parts(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        ends = F.array_append(spans["start"], F.length(data).cast("long"))
        return F.zip_with(
            starts, ends, lambda a, b: _slice_bytes(data, a, b).cast("string")
        )

    return F.array_join(bind_once(text.cast("binary"), extract_remaining_parts), "")
