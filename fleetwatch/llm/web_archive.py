"""Write pages as WARC archives, read archives back, and assemble the records of each capture.

A capture is three records: the request, the response, and metadata, tied together by the
``WARC-Concurrent-To`` field. A page whose content is stored already becomes a ``revisit``, which
names the first response instead of repeating the content.

Defined results: null HTML is an empty payload; line breaks in a URL are removed and a null URL is
left out; rows repeated under one page id come back as one capture; an empty table gives an empty
archive; columns other than the named ones are ignored.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.llm.tables import Scratch

VERSION = "WARC/1.1"
BREAK = "\r\n"
#: Shorter payloads are stored again rather than referred to.
MIN_SHARED_BYTES = 100
#: Records of one archive file, which a reader opens as a whole.
RECORDS_PER_FILE = 6000
#: Records that a reader hands on at once.
BATCH = 256

RECORD = "type string, record_id string, concurrent_to string, refers_to string, uri string, digest string, block binary"


def _record(kind: str | Column, record_id: Column, block: Column, **fields: Column) -> Column:
    """A whole record but for the two line breaks that end it. Fields that are null are left out."""
    named = {"WARC-Type": F.lit(kind) if isinstance(kind, str) else kind, "WARC-Record-ID": record_id}
    named |= {"WARC-" + name.replace("_", "-"): value for name, value in fields.items()}
    named["Content-Length"] = F.octet_length(block).cast("string")
    return F.concat(F.concat_ws(BREAK, F.lit(VERSION), *[F.concat(F.lit(f"{k}: "), v) for k, v in named.items()]), F.lit(BREAK * 2), block)


def _name(part: str, page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(f":{part}>"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write compressed archives of all pages into a new folder."""
    scratch = Scratch(pages.sparkSession, "web-archive")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    digest = F.sha2("html", 256)
    digests = scratch.save(rows.filter(F.octet_length("html") >= MIN_SHARED_BYTES).select("id", F.unhex(digest).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    revisits = scratch.save(digests.join(firsts, "digest").filter("id > first").select("id", "first").distinct())

    page, first = F.col("id"), F.col("first")
    uri, response = F.regexp_replace("url", "[\r\n]+", ""), _name("response", F.col("id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK * 2}"), F.when(first.isNull(), F.col("html")).otherwise(""))
    about = F.concat(F.lit("page: "), page.cast("string"), F.lit(f"{BREAK}payload-bytes: "), F.octet_length("html").cast("string"))
    records = F.array(
        _record("request", _name("request", page), F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{BREAK * 2}")), Concurrent_To=response),
        _record(F.when(first.isNull(), "response").otherwise("revisit"), response, http, Target_URI=uri, Payload_Digest=F.concat(F.lit("sha256:"), digest), Refers_To=_name("response", first)),
        _record("metadata", _name("metadata", page), about, Concurrent_To=response),
    )
    lines = rows.join(scratch.small(revisits), "id", "left").select(F.explode(records).alias("value"))
    lines.write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(folder)
    scratch.drop(digests, revisits)


def parse_archive(archive: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one uncompressed archive, in the columns of ``RECORD``."""
    while line := archive.readline():
        if not line.strip():
            continue
        fields = {}
        while line := archive.readline().rstrip(b"\r\n"):
            key, _, value = line.partition(b":")
            fields[key.decode().lower()] = value.strip().decode("utf-8", "replace")
        block = archive.read(int(fields["content-length"]))
        named = ("warc-type", "warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-payload-digest")
        yield *map(fields.get, named), block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the compressed archives in a folder."""

    def records(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in RECORD.split(", ")]
        for file in files:
            for content in file["content"]:
                rows = []
                for row in parse_archive(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    rows.append(row)
                    if len(rows) == BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(records, RECORD)


def captures(records: DataFrame, content: list[str]) -> DataFrame:
    """One row per capture: ``capture`` (the response's id) and the nested ``request``, ``response`` and ``metadata``.

    ``content`` names the columns that each nested record keeps besides its type. Only these are
    shuffled, so reduce blocks to what is needed before.
    """
    capture = F.coalesce("concurrent_to", "record_id")
    nested = F.struct("type", *content)
    return records.groupBy(capture.alias("capture")).agg(
        F.any_value(F.when(F.col("type") == "request", nested), True).alias("request"),
        F.any_value(F.when(F.col("type").isin("response", "revisit"), nested), True).alias("response"),
        F.any_value(F.when(F.col("type") == "metadata", nested), True).alias("metadata"),
    )


def page_captures(records: DataFrame) -> DataFrame:
    """One row per page of ``write_archives``: size and digest of its payload, and the page it refers to."""
    body = F.expr("substring(block, instr(decode(substring(block, 1, 1024), 'ISO-8859-1'), '\\r\\n\\r\\n') + 4)")
    kept = records.select(
        "type", "record_id", "concurrent_to", "refers_to", "digest",
        F.when(F.col("type") == "response", F.sha2(body, 256)).alias("stored"),
        F.when(F.col("type") == "metadata", F.col("block").cast("string")).alias("notes"),
    )
    whole = captures(kept, ["refers_to", "digest", "stored", "notes"])
    return whole.select(
        F.regexp_extract("metadata.notes", "^page: (.*?)\r", 1).cast("long").alias("page_id"),
        F.regexp_extract("metadata.notes", "payload-bytes: ([0-9]+)", 1).cast("long").alias("payload_bytes"),
        F.coalesce("response.stored", F.substring_index("response.digest", ":", -1)).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        F.regexp_extract("response.refers_to", "^<urn:page:(.*):response>$", 1).cast("long").alias("refers_to"),
    )
