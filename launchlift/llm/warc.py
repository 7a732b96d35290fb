"""Web archives in WARC format: written once per payload, repeats as revisit records.

Headers alone are shuffled by payload digest to find the record that keeps the payload; the others
refer to it. Payloads follow by page, so a payload that many pages share burdens no task. Archives are text files of records one after another, gzip
by default, written and read by Spark in any store that it reaches.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from launchlift.session import materialize, ship_package

RECORD_ID = "urn:page:"
BLOCK_START = "\r\n\r\n"
#: Digits of Spark's base 32, and those of RFC 4648.
BASE_32 = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

HEADER_COLUMNS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, converted eight digits at a time."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 10 * k + 1, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), *BASE_32)


def payloads(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` with the payload's digest and size; null urls and payloads are empty ones."""
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.select("*", payload_digest(F.col("html")).alias("payload_digest"), F.octet_length("html").cast("long").alias("payload_bytes"))


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``id, digest, refers_to`` of every page whose payload another one keeps.

    Of equal payloads of at least ``min_bytes``, the one with the largest page id is kept. Pages without
    an id refer to one that has one, if there is any; else each keeps its payload.
    """
    large = headers.where(F.col("payload_bytes") >= min_bytes).select(F.col("page_id").alias("id"), F.col("payload_digest").alias("digest"))
    kept = large.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("records")).where("records > 1")
    others = large.distinct().join(kept.drop("records"), "digest")
    return others.where(~F.col("id").eqNullSafe(F.col("refers_to"))).select("id", "digest", "refers_to")


def record_text(date: str) -> Column:
    """A whole record without the two line ends after it; a revisit has the response's header alone."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "payload_bytes", F.lit(BLOCK_START)
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s+", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), "refers_to", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BLOCK_START), block)


def write_archives(
    pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", min_bytes: int = 0, archive_bytes: int = 2**27
) -> None:
    """Write a record per row of ``pages(page_id, url, html)`` into archives in the new folder ``path``.

    Null urls and payloads are written as empty ones. Rows may share an id; those without one have an
    empty record name. ``date`` is that of all records. Archives hold about ``archive_bytes`` of
    payload, before compression, or less.
    """
    rows = payloads(pages)
    headers = materialize(rows.select("page_id", "payload_digest", "payload_bytes"))
    total = headers.agg(F.sum("payload_bytes")).first()[0] or 0
    archives = max(math.ceil(total / archive_bytes), 2 * pages.sparkSession.sparkContext.defaultParallelism)
    revisits = resolve_revisits(headers, min_bytes)
    # The hash of id and digest stands for both, so that rows without an id are spread, and shuffled once.
    revisits = revisits.select(F.xxhash64("id", "digest").alias("page"), "digest", "refers_to")
    spread = rows.withColumn("page", F.xxhash64("page_id", "payload_digest")).repartition(archives, "page")
    joined = spread.join(revisits, "page", "left")
    joined = joined.withColumn("refers_to", F.when(F.col("digest") == F.col("payload_digest"), F.col("refers_to")))
    records = joined.select(record_text(date).alias("record"))
    records.write.option("lineSep", BLOCK_START).option("compression", "gzip").text(path)


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, by the length that its header gives."""
    held = b""
    wanted = 0
    for chunk in chunks:
        held += chunk
        if len(held) < wanted:
            continue
        at = 0
        while (end := held.find(b"\r\n\r\n", at)) >= 0:
            headers = dict(re.findall(r"^([\w-]+): ?(.*?)\r?$", held[at:end].decode(), re.M))
            stop = end + 4 + int(headers["Content-Length"])
            if len(held) < stop + 4:
                wanted = stop + 4 - at
                break
            yield headers, held[end + 4 : stop]
            at, wanted = stop + 4, 0
        held = held[at:]


def unpacked(content: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """The content in pieces, out of any number of gzip members."""
    while content:
        member = zlib.decompressobj(31)
        for start in range(0, len(content), size):
            yield member.decompress(content[start : start + size])
            if member.eof:
                content = member.unused_data + content[start + size :]
                break
        else:
            return


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder, each with its payload; revisits have none of their own."""
    ship_package(spark)
    schema = f"{HEADER_COLUMNS}, html string"
    page = lambda name: int(number) if (number := name.strip("<>").removeprefix(RECORD_ID)) else None

    def read(batches):
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for headers, block in parse_records(unpacked(content.as_py())):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind = headers["WARC-Type"]
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    rows.append(
                        {
                            "page_id": page(headers["WARC-Record-ID"]),
                            "url": headers["WARC-Target-URI"],
                            "record_type": kind,
                            "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                            "payload_bytes": length if kind == "revisit" else len(payload),
                            "refers_to": page(headers.get("WARC-Refers-To", "")),
                            "html": None if kind == "revisit" else payload.decode(),
                        }
                    )
                    size += len(payload)
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    arrow_schema = to_arrow_schema(spark.createDataFrame([], schema).schema)
    return files.mapInArrow(read, schema)
