"""WARC round-trip tests. The nested and corrupt archives are synthetic."""

import datetime
import gzip
import hashlib

import pyarrow as pa
import pytest

from tests.llm.corpora import to_sorted_tuples, make_dataframe, generate_text
from vestline.llm import queries
from vestline.llm.warc_reader import CorruptArchiveError, read_warc, with_originals
from vestline.llm.warc_writer import write_warc

PAGE_SCHEMA = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "html": pa.string(),
    "key": pa.string(),
}
CAPTURED_AT = datetime.datetime(2025, 3, 1, 12, tzinfo=datetime.timezone.utc)


def make_warc_record(record_id, block, length=None):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n {record_id}\r\n"
    return (
        f"{header}Content-Length: {length or len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def stored(data):
    return gzip.compress(data, compresslevel=0)


def compute_expected_pages(rows):
    payloads = [(row[0], (row[2] or "").encode()) for row in rows]
    for page_id, payload in payloads:
        matching_ids = (
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        original_id = (
            max(matching_ids, default=None) if len(payload) >= 1000 else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def test_round_trip_resolves_revisit_records(spark, sample, tmp_path):
    rows = [tuple(row) for row in queries.read_table(spark, sample, "pages").collect()]
    html_bodies = (
        ["é" * 500] * 3
        + ["x" * 999] * 2
        + [None, "", "\r\n\r\nWARC/1.1\r\n\0", rows[0][2]]
    )
    rows += [
        (1000 + n, None if n % 2 else "a b\r\nc: d", html)
        for n, html in enumerate(html_bodies)
    ]
    rows += [(None, "", "é" * 500), (None, "", "y" * 1000), rows[-1], rows[0]]
    make_dataframe(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert to_sorted_tuples(
        queries.warc_round_trip(spark, tmp_path).collect()
    ) == to_sorted_tuples(compute_expected_pages(rows))


@pytest.mark.parametrize("level", [None, 3], ids=["plain", "gzip"])
def test_written_files_are_valid_warc_and_readable_with_small_splits(
    spark, tmp_path, level
):
    nested_records = (make_warc_record("<fake>", b"inner") * 30).decode()
    rows = [
        (n, f"http://example.org/{n}", nested_records + generate_text(n % 8, 200))
        for n in range(12)
    ]
    output_dir = tmp_path / "odd [name] 100%"
    write_warc(
        make_dataframe(spark, rows, PAGE_SCHEMA),
        str(output_dir),
        CAPTURED_AT,
        gzip_level=level,
    )

    files = list(output_dir.glob("part-*.warc.gz" if level else "part-*.warc"))
    data = b"".join(
        (gzip.decompress if level else bytes)(file.read_bytes()) for file in files
    )
    assert (
        data.count(b"WARC/1.1\r\nWARC-Type: re")
        == data.count(b"2025-03-01T12:00:00Z")
        == 12
    )

    records = with_originals(read_warc(spark, str(output_dir), split_bytes=1500))
    result = records.selectExpr(
        "url", "string(coalesce(original.payload, payload))"
    ).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(row[1:] for row in rows)


@pytest.mark.parametrize("wrap", [bytes, stored], ids=["plain", "gzip"])
def test_ignores_records_nested_in_payloads(spark, tmp_path, wrap):
    nested_records = wrap(make_warc_record("<fake>", b"inner")) * 25
    end_aligned_record = make_warc_record("<fake>", b"ends where its host ends")[:-4]
    blocks = [
        nested_records,
        b"",
        nested_records + end_aligned_record,
        make_warc_record("<fake>", b"", length=10**17),
        b"last",
    ]
    members = [
        wrap(make_warc_record(f"<{n}>", block)) for n, block in enumerate(blocks)
    ]
    (tmp_path / "nested.warc").write_bytes(b"".join(members))
    (tmp_path / "empty.warc").touch()

    records = read_warc(spark, str(tmp_path), split_bytes=301)
    assert sorted(records.select("offset", "record_id", "payload").collect()) == [
        (sum(map(len, members[:n])), f"<{n}>", block) for n, block in enumerate(blocks)
    ]


def test_partition_count_is_bounded_with_many_splits(spark, tmp_path):
    record_ids = [f"<{n}>" for n in range(1000)]
    for part in range(10):
        members = (
            make_warc_record(record_id, b"payload")
            for record_id in record_ids[part::10]
        )
        (tmp_path / f"{part}.warc").write_bytes(b"".join(members))
    records = read_warc(spark, str(tmp_path), split_bytes=250)
    assert records.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert sorted(row.record_id for row in records.collect()) == sorted(record_ids)


def test_corrupt_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    valid_record = make_warc_record("<0>", b"fine")
    (tmp_path / "cut.warc").write_bytes(
        valid_record
        + make_warc_record("<1>", b"cut", 5)
        + make_warc_record("<2>", b"lost")
    )
    with pytest.raises(
        CorruptArchiveError, match=f"byte {len(valid_record)} of .*cut.warc"
    ):
        read_warc(spark, str(tmp_path))
    salvaged = read_warc(spark, str(tmp_path), salvage=True)
    assert [row.record_id for row in salvaged.collect()] == ["<0>"]


def test_round_trips_record_larger_than_16_mb(spark, tmp_path):
    pages = spark.range(0, 3, 1, 1).selectExpr(
        "id AS page_id", "'u' AS url", "repeat('ab', IF(id = 1, 9000000, 5)) AS html"
    )
    write_warc(pages, str(tmp_path / "out"), CAPTURED_AT)
    sizes = (
        read_warc(spark, str(tmp_path / "out")).selectExpr("length(payload)").collect()
    )
    assert sorted(sizes) == [(10,), (10,), (18_000_000,)]


def test_no_pages(spark, tmp_path):
    make_dataframe(spark, [], PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert queries.warc_round_trip(spark, tmp_path).collect() == []
