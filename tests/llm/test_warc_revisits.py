"""Archives written and read back, against plain Python versions."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from docweave.llm import warc_revisits as warc
from tests.llm.rows import sentence

# Made-up pages: one imitates the start of a record, one the end of a header.
HTML = [
    "<p>one</p>", None, "", "<p>one</p>", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "\r\n\r\n", "<p>one</p>", "x" * 3_000_000, sentence(1), "\x00", "é", "\n",
]
PAGES = "page_id bigint, url string, html string, record_id string"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected(pages: list[tuple]) -> list[tuple]:
    first, out = {}, []
    for page_id, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        payload = (html or "").encode()
        known = payload in first
        first.setdefault(payload, page_id)
        out.append((page_id, len(payload), _digest(payload), "revisit" if known else "response", first[payload] if known else None))
    return sorted(out, key=repr)


def _write(spark, scratch, pages):
    rows = [(i, None if k % 3 else f"http://example.com/{k}\n", html, "mine") for k, (i, html) in enumerate(pages)]
    spark.createDataFrame(rows, PAGES).repartition(3).write.parquet(f"{scratch}/pages.parquet")


@pytest.mark.parametrize("repeated", [False, True])
def test_every_page_is_found_in_the_archives(spark, scratch, repeated):
    pages = [(100 - i, html) for i, html in enumerate(HTML)] + [(1000 + i, "same") for i in range(700)]
    pages += [(5, "twice"), (5, "twice"), (None, "no id"), (None, "no id"), (None, "same"), (5, "other")] if repeated else []
    _write(spark, scratch, pages)
    got = warc.page_archives(spark, scratch)
    assert got.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, got.collect()), key=repr) == expected(pages)


def test_no_pages(spark, scratch):
    _write(spark, scratch, [])
    assert warc.page_archives(spark, scratch).count() == 0


def test_payloads_survive_and_small_ones_stay(spark, scratch):
    _write(spark, scratch, list(enumerate(HTML)))
    records = warc.resolve_revisits(warc.captures(spark.read.parquet(f"{scratch}/pages.parquet")), "place", min_bytes=5)
    warc.write_archives(records, f"{scratch}/warc", per_archive=2, compression="none")
    files = glob.glob(f"{scratch}/warc/part-*")
    assert len(files) >= 5
    found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/warc").collect()}
    for i, html in enumerate(HTML):
        record = found[f"urn:page:{i}"]
        if i in (3, 6):
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", "urn:page:0", None)
        else:
            assert (record.record_type, bytes(record.payload)) == ("response", (html or "").encode())
    for name in files:
        content = open(name, "rb").read()
        members = b"".join(gzip.compress(part) for part in (content[:50], content[50:]))
        assert list(warc.parse_archive(members)) == list(warc.parse_archive(content))
        with pytest.raises(ValueError):
            list(warc.parse_archive(content[:-20]))


def test_revisits_from_other_archives_are_resolved(spark, scratch):
    page = lambda i, payload: ("response", f"urn:page:{i}", "u", f"2024-01-0{i}", _digest(payload), len(payload), None, payload)
    lost = ("revisit", "urn:page:8", "u", "2023-01-01", _digest(b"gone"), 4, "urn:page:0", None)
    known = ("revisit", "urn:page:7", "u", "2023-01-01", _digest(b"\xff\x00a"), 3, "urn:page:9", None)
    records = spark.createDataFrame([page(1, b"\xff\x00a"), page(2, b"\xff\x00a"), lost, known], warc.RECORD)
    warc.write_archives(warc.resolve_revisits(records), f"{scratch}/merged")
    found = {r.record_id[-1]: (r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archives(spark, f"{scratch}/merged").collect()}
    assert found == {"1": ("response", None, b"\xff\x00a"), "2": ("revisit", "urn:page:1", None), "7": ("revisit", "urn:page:1", None), "8": ("revisit", "urn:page:0", None)}
