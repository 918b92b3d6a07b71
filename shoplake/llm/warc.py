"""A web archive that stores each payload once.

An archive has two tables.  ``payloads`` holds the bytes of each distinct
payload under its SHA-256 digest.  ``records`` holds one row per record: its
exact WARC header block, the digest of its payload, and its type.  Records
with equal payloads are one response and revisits of it.  Reading joins the
two, checks every payload against its digest and rebuilds the record's bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: Column, copy: Column) -> Column:
    """A stable URN from the page's id and the number of its copy."""
    h = F.md5(F.concat_ws("/", F.coalesce(page.cast("string"), F.lit("null")), copy.cast("string")).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value; line breaks can't enter a header."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit(CRLF)), F.lit(""))


def write_archive(pages: DataFrame, path: str, date: str, ids: str = "page_id", url: str = "url", html: str = "html",
                  least_bytes: int = 1000) -> None:
    """Write one record for each row of ``pages``; ``date`` is the records' WARC-Date.

    Of records with equal payloads of at least ``least_bytes`` bytes, that with
    the largest id is the response and the others revisit it; a row that
    occurs twice gives two records, of which one can be the response.  Shorter
    payloads are always responses.  A null payload is empty.  Payloads are
    grouped by digest before any bytes move, so a payload that a third of all
    pages share costs one row per task.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    source = pages.select(F.col(ids).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"))
    digested = source.withColumn("digest", F.sha2("payload", 256))
    digested.groupBy("digest").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")

    rows = (digested.select("page_id", "url", "digest", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                            F.sha1("payload").alias("payload_digest"))
            .groupBy("page_id", "url", "digest", "payload_bytes", "payload_digest").agg(F.count("*").alias("copies")))
    place = F.struct(F.col("page_id"), F.col("url"))
    shared = (rows.filter(F.col("payload_bytes") >= least_bytes).groupBy("digest")
              .agg(F.max(place).alias("top"), F.sum("copies").alias("uses")).filter("uses > 1").select("digest", "top"))
    records = (rows.join(shared, "digest", "left")
               .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
               .withColumn("first", F.col("top").isNull() | (place.eqNullSafe(F.col("top")) & (F.col("copy") == 1)))
               .withColumn("record_id", _record_id(F.col("page_id"), F.concat_ws("/", F.col("copy"), F.md5(F.coalesce("url", F.lit("")).cast("binary")), "digest"))))
    revisit = ~F.col("first")
    top_id = _record_id(F.col("top.page_id"), F.concat_ws("/", F.lit(1), F.md5(F.coalesce("top.url", F.lit("")).cast("binary")), "digest"))
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.col("record_id")),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.upper("payload_digest"))),
        _header("WARC-Refers-To", F.when(revisit, top_id)),
        _header("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _header("X-Page-ID", F.col("page_id")),
        _header("X-Refers-To-Page-ID", F.when(revisit, F.col("top.page_id"))),
        _header("X-Payload-Length", F.col("payload_bytes")),
        _header("Content-Length", F.when(revisit, 0).otherwise(F.col("payload_bytes"))),
        F.lit(CRLF))
    records.select("digest", head.cast("binary").alias("header")).write.option("compression", "zstd").parquet(f"{path}/records")


def _field(name: str) -> Column:
    found = F.regexp_extract(F.col("header").cast("string"), rf"(?:^|\n){name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild all records of an archive.

    Returns ``page_id, url, record_type, refers_to, payload`` (the full payload
    of revisits too), ``payload_bytes, payload_digest`` and ``record``, the
    exact bytes of the WARC record: headers, then the payload of a response.
    All fields come from the stored headers.  A payload that is missing or
    doesn't match its digest fails the read.
    """
    payloads = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    payloads = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
                                   .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")))
    records = spark.read.schema("digest string, header binary").parquet(f"{path}/records")
    joined = records.join(payloads, "digest", "left")
    payload = F.coalesce("payload", F.raise_error(F.concat(F.lit("missing payload "), "digest")).cast("binary"))
    kind = _field("WARC-Type")
    return joined.select(
        _field("X-Page-ID").cast("bigint").alias("page_id"), _field("WARC-Target-URI").alias("url"), kind.alias("record_type"),
        _field("X-Refers-To-Page-ID").cast("bigint").alias("refers_to"), payload.alias("payload"),
        F.octet_length(payload).cast("bigint").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"),
        F.concat(F.col("header"), F.when(kind == "response", payload).otherwise(F.lit(b"")), F.lit(CRLF * 2).cast("binary")).alias("record"))
