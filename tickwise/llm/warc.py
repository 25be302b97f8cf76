"""A content-addressed web archive: payloads stored once, record headers kept exactly.

An archive is two tables. ``payloads`` holds each distinct payload once under its SHA-256. ``records`` holds
the WARC header of every page as written, with the address of its payload. A record is the header followed by
the payload; a join of the two tables gives it back byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import Workspace

CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record_uri(page_id: F.Column) -> F.Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archive(pages: DataFrame, ws: Workspace, page_id: str = "page_id", url: str = "url", html: str = "html",
                  captured: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 1000) -> None:
    """Writes the tables ``payloads`` and ``records`` for all pages.

    Among pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest id is a
    response and the others revisit it; smaller payloads are always responses. A NULL payload is empty, a
    NULL url is left out of the header, and a page without id revisits any page that has one. Repeated
    rows are written each time. Two payloads with one address but different length or second hash stop the
    job.
    """
    body = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), body.alias("payload"))
    source = source.withColumn("address", F.sha2("payload", 256))
    check = F.concat_ws(":", F.octet_length("payload"), F.xxhash64("payload"))
    stored = source.groupBy("address").agg(
        F.first("payload").alias("payload"), F.max("page_id").alias("newest"),
        F.min(check).alias("low"), F.max(check).alias("high"))
    clash = F.when(F.col("low") != F.col("high"), F.raise_error(F.concat(F.lit("two payloads share "), "address")))
    ws.write(stored.select("address", F.coalesce(clash.cast("binary"), "payload").alias("payload"), "newest",
                           F.octet_length("payload").alias("bytes"), F.sha1("payload").alias("sha1")), "payloads")
    known = ws.read("payloads").drop("payload")
    again = (F.col("bytes") >= revisit_bytes) & ~F.coalesce(F.col("page_id") == F.col("newest"), F.col("newest").isNull())

    def field(name: str, value: F.Column) -> F.Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        field("WARC-Type", F.when(again, F.lit("revisit")).otherwise(F.lit("response"))),
        field("WARC-Record-ID", record_uri(F.col("page_id"))),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", " ")), F.lit("")),
        field("WARC-Date", F.lit(captured)),
        F.when(again, F.concat(field("WARC-Refers-To", record_uri(F.col("newest"))),
                               field("WARC-Profile", F.lit(PROFILE)))).otherwise(F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(again, F.lit(0)).otherwise(F.col("bytes")).cast("string")),
        F.lit(CRLF))
    ws.write(source.drop("payload").join(known, "address").select("address", header.alias("header")), "records")


def header_field(name: str) -> F.Column:
    """A field of a record's header; NULL if it has none."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def restore(ws: Workspace) -> DataFrame:
    """Every WARC record, rebuilt by joining its header with the payload at its ``address``.

    Returns ``address``, ``header``, ``record`` (its full bytes) and ``payload``. The record of a revisit has no payload of
    its own; ``payload`` is that of the response it refers to.
    """
    body = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    end = F.encode(F.lit(CRLF * 2), "UTF-8")
    return ws.read("records").join(ws.read("payloads").select("address", "payload"), "address").select(
        "address", "header", F.concat(F.encode("header", "UTF-8"), body, end).alias("record"), "payload")


def read_records(ws: Workspace) -> DataFrame:
    """What the rebuilt records say of every page.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in hexadecimal), ``record_type`` and
    ``refers_to``. Responses are measured by the bytes between header and end of their record. The job stops if a payload
    no longer has its address or its header's digest.
    """
    page = r"<urn:page:(-?\d+)>"
    number = lambda name: F.regexp_extract(header_field(name), page, 1).try_cast("bigint")
    start = F.octet_length("header")
    block = F.substring("record", start + 1, F.octet_length("record") - start - len(CRLF * 2))
    records = restore(ws).select(
        "address", "header", F.when(header_field("WARC-Type") == "response", block).otherwise(F.col("payload")).alias("payload"))
    digest = F.sha1("payload")
    sound = (F.sha2("payload", 256) == F.col("address")) & (header_field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), digest))
    return records.select(
        number("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(sound, digest).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "address"))).alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"))


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archives the pages in a new folder and reads every record back."""
    ws = Workspace(spark)
    write_archive(pages, ws)
    return read_records(ws)
