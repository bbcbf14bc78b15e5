"""Web archives (WARC) without repeated payloads.

Headers are grouped by payload digest. In each group the page with the smallest id
keeps its payload in a response record; the others become revisit records that refer
to it. Spark's text writer writes the archives: a record ends with two line
breaks, which is the writer's line separator, and its text may hold any bytes.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BREAK = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5_000
BATCH_BYTES = 4 << 20


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32: each 40 bits of the hash make eight letters."""
    code = F.sha1(payload)
    groups = (F.lpad(F.conv(F.substring(code, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4))
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(page: Column, row: Column) -> Column:
    code = F.md5(F.concat_ws("-", page.cast("string"), row.cast("string")))
    parts = (F.substring(code, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a null value leaves its line out. Line breaks inside a value become spaces."""
    return F.concat(*(F.coalesce(F.concat(F.lit(f"{name}: "), F.translate(value.cast("string"), BREAK, "  "), F.lit(BREAK)),
                                 F.lit("")) for name, value in fields))


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to gzipped archives in ``folder``, which must not exist.

    Of rows with equal payloads of ``least_bytes`` or more, that with the
    smallest id is the response (null ids last, one of repeated rows). A null
    payload is empty; a null url or id leaves its header out. Read ``pages``
    from files: row numbers tell repeated rows apart and must be the same when a
    lost task runs again.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.monotonically_increasing_id().alias("row"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload"))).withColumn("size", F.octet_length("payload"))
    order = F.struct(F.col("page").isNull().alias("last"), "page", "row", "url")
    first = (rows.select("digest", order.alias("first")).groupBy("digest").agg(F.min("first").alias("first")))
    joined = rows.join(first, "digest")
    response = (F.col("row") == F.col("first.row")) | (F.col("size") < least_bytes)

    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.col("size").cast("string"), F.lit(BREAK * 2))
    length = F.length(http) + F.when(response, F.col("size")).otherwise(0)
    revisit = [("WARC-Refers-To", _record_id(F.col("first.page"), F.col("first.row"))),
               ("WARC-Refers-To-Target-URI", F.col("first.url")), ("WARC-Profile", F.lit(PROFILE))]
    head = F.concat(F.lit(f"WARC/1.1{BREAK}"), _lines(
        ("WARC-Type", F.when(response, "response").otherwise("revisit")),
        ("WARC-Record-ID", _record_id(F.col("page"), F.col("row"))),
        ("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url")), ("Page-ID", F.col("page")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        *((name, F.when(~response, value)) for name, value in revisit),
        ("Content-Type", F.lit("application/http; msgtype=response")), ("Content-Length", length)), F.lit(BREAK), http)
    record = F.concat(head.cast("binary"), F.when(response, F.col("payload")).otherwise(F.lit(b"")))
    (joined.select(record.cast("string").alias("record")).write.option("lineSep", BREAK * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one gzipped archive: headers by lower-case name, and ``payload`` for responses."""
    file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)

    def fields() -> dict[str, str]:
        found = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            found[name.lower()] = value
        return found

    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        record = fields()
        end = file.tell() + int(record["content-length"])
        record["http"] = fields()
        record["payload"] = file.read(end - file.tell())
        yield record


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record under ``folder``: its headers, the full payload's size, and the payload of responses."""
    schema = ("record_id string, record_type string, page_id string, url string, payload_digest string, "
              "refers_to string, payload_bytes long, payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        kinds = pa.schema([(x.split()[0], {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[x.split()[1]])
                           for x in schema.split(", ")])
        for batch in batches:
            for content in batch.column("content"):
                for r in parse_archive(content.as_buffer()):
                    out.append({
                        "record_id": r["warc-record-id"], "record_type": r["warc-type"], "page_id": r.get("page-id"),
                        "url": r.get("warc-target-uri"), "refers_to": r.get("warc-refers-to"),
                        "payload_digest": r["warc-payload-digest"].removeprefix("sha1:"),
                        "payload_bytes": int(r["http"]["content-length"]),
                        "payload": r["payload"] if r["warc-type"] == "response" else None})
                    size += len(r["payload"])
                    if size > BATCH_BYTES or len(out) >= RECORDS_PER_FILE:
                        yield pa.RecordBatch.from_pylist(out, kinds)
                        out, size = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, kinds)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(read, schema)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with ``original_page_id``: for revisits, the page whose response they refer to."""
    originals = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("original_page_id"))
    revisits = records.where("record_type = 'revisit'").join(originals, "refers_to", "left")
    responses = records.where("record_type = 'response'").withColumn("original_page_id", F.lit(None).cast("string"))
    return responses.unionByName(revisits)
