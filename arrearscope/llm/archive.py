"""A content-addressed web archive.

Each page becomes a WARC record. An archive is a folder of two tables: `records`
holds every record's exact header and the SHA-256 digest of its payload, and
`payloads` holds each payload once, under its digest. Joining them gives the
records back byte for byte. `export_warc` writes them as WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.storage import join_salted, numbered_rows, written
from arrearscope.session import run_folder

CRLF = "\r\n"
HTTP_HEADER = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF * 2}"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records that one stored payload serves in a task when records are read; a payload with more is sent to several.
SHARE = 100_000


def _field(name: str, value: Column | str) -> Column:
    """One header line, or null (left out) where the value is null."""
    return F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value)


def _urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _header(captured: str) -> Column:
    """The WARC header of a row of page_id, url, digest, n_bytes, revisits and refers_to."""
    revisits = F.col("revisits")
    one_line = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    length = F.lit(len(HTTP_HEADER)) + F.when(revisits, 0).otherwise(F.col("n_bytes"))
    return F.concat_ws(
        CRLF, F.lit("WARC/1.1"), _field("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _urn(F.col("page_id"))), _field("WARC-Date", captured),
        F.when(revisits, _field("WARC-Refers-To", _urn(F.col("refers_to")))),
        F.when(revisits, _field("WARC-Profile", REVISIT_PROFILE)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Target-URI", one_line),
        _field("Content-Type", "application/http; msgtype=response"), _field("Content-Length", length.cast("string")))


def write_archive(pages: DataFrame, folder: str, smallest_revisit: int = 100,
                  captured: str = "1970-01-01T00:00:00Z") -> None:
    """Archive `pages` (page_id, url, html; other columns are ignored) in `folder`.

    The payload is the html in UTF-8, null as empty. Of records with equal
    payloads of at least `smallest_revisit` bytes, that with the smallest
    page_id (null last) is the response and the others revisit it; smaller ones
    are all responses. Repeated ids and rows each get a record. `captured` is
    the capture time that every record states. No pages give an empty archive.
    """
    rows = numbered_rows(pages.select("page_id", "url", "html"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = written(rows.select("_number", "page_id", "url", F.sha2(payload, 256).alias("digest"),
                                  F.octet_length(payload).alias("n_bytes")), "payload-digests")
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "_number"))
    shared = written(digests.groupBy("digest").agg(first.alias("first"), F.count("*").alias("records")).where(
        "records > 1").select("digest", F.col("first.page_id").alias("refers_to"), F.col("first._number").alias("_first"),
                              F.ceil(F.col("records") / SHARE).cast("int").alias("shares")), "shared-payloads")
    repeats = F.coalesce(F.col("_number") != F.col("_first"), F.lit(False))
    placed = written(join_salted(digests, shared, "digest", F.col("_number")).withColumn("repeats", repeats).withColumn(
        "revisits", F.col("repeats") & (F.col("n_bytes") >= smallest_revisit)), "archive-records")
    placed.select(_header(captured).alias("header"), "digest", F.pmod(
        "_number", F.coalesce("shares", F.lit(1))).cast("int").alias("share")).write.parquet(f"{folder}/records")

    # Spark knows the size of these written tables, and moves the pages only if they are large.
    stored = rows.join(written(placed.where("repeats").select("_number"), "repeated-payloads"), "_number", "left_anti")
    stored.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).join(
        shared.where("shares > 1").select("digest", "shares"), "digest", "left").select(
        "digest", F.coalesce("shares", F.lit(1)).alias("shares"), "payload").write.parquet(f"{folder}/payloads")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of an archive: its exact header, payload_digest and whole payload.

    Each stored payload is checked against its digest; a damaged one ends the job.
    """
    records, payloads = spark.read.parquet(f"{folder}/records"), spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "digest")))
    served = payloads.select("digest", intact.alias("payload"), F.explode(
        F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    return records.join(served, ["digest", "share"]).select("header", F.col("digest").alias("payload_digest"), "payload")


def header_field(name: str) -> Column:
    """A field of the header, null where it is absent."""
    found = F.regexp_extract("header", f"\r\n{name}: ([^\r]*)", 1)
    return F.when(found != "", found)


def _page(field: str) -> Column:
    return F.regexp_extract(header_field(field), "^<urn:page:(.*)>$", 1).try_cast("long")


def export_warc(archive: DataFrame, path: str) -> None:
    """Write records from `read_archive` as compressed WARC files. A revisit has no payload there."""
    own = F.when(header_field("WARC-Type") == "response", F.col("payload").cast("string")).otherwise("")
    archive.select(F.concat("header", F.lit(CRLF * 2 + HTTP_HEADER), own)).write.option(
        "lineSep", CRLF * 2).option("compression", "gzip").text(path)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the pages below `base_dir`, and what the archive then says of each."""
    folder = run_folder(spark, "web-archive")
    write_archive(spark.read.parquet(f"{base_dir}/pages.parquet"), folder)
    return read_archive(spark, folder).select(
        _page("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        "payload_digest", header_field("WARC-Type").alias("record_type"), _page("WARC-Refers-To").alias("refers_to"))
