"""Write web pages to WARC files, deduplicating identical payloads."""

import datetime
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vestline.filesystem import FilePath
from vestline.llm.frames import join_group_aggregates, staged
from vestline.llm.sparse_joins import sparse_join
from vestline.llm.warc_records import RECORD_END, compress_gzip_member

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime.datetime,
    min_revisit_bytes: int = 1000,
    gzip_level: int | None = 3,
    records_per_file: int = 100_000,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``output_dir``, which must not exist.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id becomes a ``response`` and the others become ``revisit`` records that refer to it. The id is
    stored in the ``WARC-Page-ID`` header. Records are gzipped individually unless ``gzip_level`` is
    None. Spark commits the files, so failed or retried tasks leave no extra records.

    Null html is written as an empty payload, and a null url as ``about:invalid``. URLs have control
    characters removed and spaces percent-encoded. A null id ranks lowest and its header is omitted.
    Duplicate input rows are written as identical records. Other columns are ignored.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    captures = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "key", F.struct("page_id", F.sha1("payload").alias("digest"))
    )
    dedup_candidates = staged(
        captures.where(F.length("payload") >= min_revisit_bytes).select("key", "key.*")
    )
    originals = dedup_candidates.groupBy("digest").agg(
        F.max("page_id").alias("original_id")
    )
    revisits = (
        join_group_aggregates(dedup_candidates, originals, ["digest"])
        .where(~F.col("page_id").eqNullSafe(F.col("original_id")))
        .select("key", "original_id")
        .distinct()
    )

    # The text writer passes bytes through unchanged, but appends a separator to every row.
    record = _build_unterminated_record(captured_at)
    separator = RECORD_END.decode()
    suffix = ".warc"
    if gzip_level is not None:
        record = _gzip_without_trailing_zero(record, gzip_level)
        separator = "\0"
        suffix = ".warc.gz"
    records = sparse_join(captures, staged(revisits), "left").select(
        record.cast("string")
    )
    records.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", separator
    )
    _rename_parts(FilePath(pages.sparkSession, output_dir), suffix)


def _rename_parts(output_dir: FilePath, suffix: str) -> None:
    """Replace the part files' ``.txt`` suffix concurrently, since each rename is a round trip."""
    parts = [file for file in output_dir.children() if file.name.endswith(".txt")]
    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                lambda part: part.rename(part.name.removesuffix(".txt") + suffix), parts
            )
        )


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID so a revisit can reference its response without a lookup."""
    digest = F.md5(F.concat_ws(":", page_id.cast("string"), "key.digest"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_unterminated_record(captured_at: datetime.datetime) -> Column:
    """Serialize a WARC record without its trailing ``RECORD_END``."""
    is_revisit = F.col("original_id").isNotNull()
    http_headers = F.concat(
        F.lit(_HTTP_HEADER_PREFIX),
        F.length("payload").cast("string"),
        F.lit("\r\n\r\n"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    uri = F.replace(F.regexp_replace("url", r"\p{Cntrl}", ""), F.lit(" "), F.lit("%20"))
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(
            f"{captured_at.astimezone(datetime.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(uri, F.lit("about:invalid")),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "key.digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(F.col("original_id"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_headers) + F.length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in headers.items()
    )
    header_text = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_headers
    )
    return F.concat(header_text.cast("binary"), body)


def _gzip_without_trailing_zero(unterminated_record: Column, level: int) -> Column:
    """Terminate and gzip each record, omitting the final zero byte that the writer appends.

    A gzip member ends with the most significant byte of its uncompressed length. If that byte is
    nonzero, an empty member is appended so the output still ends in zero.
    """

    def compress(records: pa.Array) -> pa.Array:
        members = (
            compress_gzip_member(record.as_py() + RECORD_END, level)
            for record in records
        )
        padded = (
            member + compress_gzip_member(b"", level) if member[-1] else member
            for member in members
        )
        return pa.array([member[:-1] for member in padded], pa.binary())

    return F.arrow_udf(compress, "binary")(unterminated_record)
