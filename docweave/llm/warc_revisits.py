"""Web archives (WARC) that hold each payload once.

Captures whose payload was seen before become ``revisit`` records, which name
the ``response`` record that holds it.  Headers are shuffled by payload digest
to find the first response of each payload, and joined back to the captures;
the archives are then written with new headers.
"""

from __future__ import annotations

import gzip
import io

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.session import fresh_path

SLOTS = 256
BATCH_BYTES = 1 << 24
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_type string, record_id string, uri string, date string, payload_digest string, payload_bytes bigint, refers_to string, payload binary"
ARROW = pa.schema([(name, {"bigint": pa.int64(), "binary": pa.binary()}.get(kind, pa.string())) for name, kind in (c.split() for c in RECORD.split(", "))])
# Digits of base 32 as `conv` writes them, and as RFC 4648 does.
CONV, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32, the form in which archives name payloads."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 40, 5)]
    return F.translate(F.concat(*parts), CONV, BASE32)


def captures(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Pages as records of an archive, dated now.  A null page is empty."""
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    record = F.concat(F.lit("urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    rows = pages.select(F.col(id_col).alias("place"), record.alias("record_id"), F.col(url_col).alias("uri"), now.alias("date"), payload.alias("payload"))
    return rows.withColumn("payload_digest", payload_digest(F.col("payload"))).withColumn("payload_bytes", F.octet_length("payload").cast("long"))


def resolve_revisits(records: DataFrame, order: str = "date", min_bytes: int = 0) -> DataFrame:
    """Decide which records keep their payload.

    Of the records with one payload of at least ``min_bytes`` bytes, the first
    by ``order`` (nulls last), then by ``record_id``, is the ``response``; a
    repeated record counts once.  The others become revisits without a payload
    that refer to it.  Records that come without a payload, such as revisits
    from other archives, are resolved by their ``payload_digest``, and keep
    what they refer to if no response has it.

    A payload may be that of a third of all records, so records meet their
    response in one of 256 slots.
    """
    rank = F.struct(F.col(order).isNull().alias("last"), F.col(order).alias("place"), "record_id", "uri", "date")
    rows = records if "refers_to" in records.columns else records.withColumn("refers_to", F.lit(None).cast("string"))
    rows = rows.withColumn("rank", rank).withColumn("slot", F.pmod(F.xxhash64("record_id"), F.lit(SLOTS)).cast("int"))
    shared, slot = F.coalesce(F.col("payload_bytes") >= min_bytes, F.lit(False)), ["payload_digest", "slot"]
    firsts = rows.groupBy(slot).agg(F.min(F.when(F.col("payload").isNotNull() & shared, F.col("rank"))).alias("first"))
    firsts = firsts.withColumn("first", F.min("first").over(Window.partitionBy("payload_digest")))
    # Payloads that are dropped anyway go before the rows are sorted.
    rows = rows.join(firsts, slot).withColumn("payload", F.when(~shared | (F.col("rank") == F.col("first")), F.col("payload")))
    copy = F.row_number().over(Window.partitionBy(slot).orderBy(F.col("payload").isNull(), "rank"))
    rows = rows.withColumn("copy", copy).withColumn("payload", F.when(~shared | (F.col("copy") == 1), F.col("payload")))
    revisit = F.col("payload").isNull()
    kind = F.when(revisit, "revisit").otherwise("response").alias("record_type")
    refers = [F.when(revisit, F.col(f"first.{c}")) for c in ("record_id", "uri", "date")]
    refers = [F.coalesce(refers[0], F.when(revisit, F.col("refers_to"))).alias("refers_to"), refers[1].alias("refers_to_uri"), refers[2].alias("refers_to_date")]
    return rows.select(kind, "record_id", "uri", "date", "payload_digest", "payload_bytes", *refers, "payload")


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value.  Line breaks are escaped."""
    value = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_archives(records: DataFrame, folder: str, per_archive: int = 2000, compression: str = "gzip") -> None:
    """Write records as WARC 1.1 files of at most ``per_archive`` records.

    Each file is compressed as a whole; tools that seek records need
    ``compression="none"``.
    """
    quoted = lambda c: F.concat(F.lit("<"), F.col(c), F.lit(">"))
    revisit = F.col("record_type") == "revisit"
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _line("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    length = F.octet_length(http) + F.coalesce(F.octet_length("payload"), F.lit(0))
    head = [
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", quoted("record_id")),
        _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("WARC-Profile", F.when(revisit, PROFILE)),
        _line("WARC-Refers-To", quoted("refers_to")),
        _line("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
        _line("WARC-Refers-To-Date", F.col("refers_to_date")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _line("Content-Length", length.cast("string")),
        F.lit("\r\n"),
    ]
    texts = records.select(F.concat(*head, http, F.coalesce(F.col("payload").cast("string"), F.lit(""))))
    texts.write.option("maxRecordsPerFile", per_archive).text(folder, compression=compression, lineSep="\r\n\r\n")


def _fields(stream) -> dict[str, str]:
    """Header lines up to the next blank one, by lower-case name."""
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_archive(content: bytes):
    """The records of one archive, compressed or not, as tuples like RECORD."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a record: {line[:40]!r}")
        head = _fields(stream)
        size = int(head["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"the archive ends within record {head.get('warc-record-id')}")
        kind, web = head["warc-type"], {}
        if head.get("content-type", "").startswith("application/http"):
            inner = io.BytesIO(block)
            inner.readline()
            web, block = _fields(inner), inner.read()
        payload = None if kind == "revisit" else block
        held = len(block) if payload is not None else int(web["content-length"]) if "content-length" in web else None
        name = lambda key: head[key].strip("<>") if key in head else None
        digest = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        yield kind, name("warc-record-id"), head.get("warc-target-uri"), head.get("warc-date"), digest, held, name("warc-refers-to"), payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, one row each, with their
    payload unless ``payloads`` is false."""

    def parse(batches):
        rows, size = [], 0
        for batch in batches:
            for content in batch.column(0):
                for record in parse_archive(content.as_py()):
                    rows.append(record if payloads else (*record[:-1], None))
                    size += 500 + len(rows[-1][-1] or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ARROW.types)], schema=ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ARROW.types)], schema=ARROW)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD)


def page_archives(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the pages in ``folder`` as archives under ``target`` (a new folder
    if none is given), each payload once, and report the records found in
    them.  ``refers_to`` is the page that holds a revisit's payload."""
    target = target or fresh_path(spark, "archives")
    write_archives(resolve_revisits(captures(spark.read.parquet(f"{folder}/pages.parquet")), "place"), target)
    page = lambda c: F.substring_index(F.col(c), ":", -1).try_cast("long")
    records = read_archives(spark, target, payloads=False)
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
