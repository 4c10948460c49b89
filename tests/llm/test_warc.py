from __future__ import annotations

import gzip
import hashlib
import re

from leadlens.llm import warc


def test_archives_give_back_every_page(spark, sf0001, tmp_path):
    pages = spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url", "html")
    long, short = "same page " * 200, "short"
    extra = [(9001, "http://a.example/x y\r\n", long), (9003, None, long), (9002, "u", long), (9004, "u", short), (9005, "u", short),
             (9006, "u", None), (None, "u", long), (9007, "é", "é" * 500), (9008, "é", "é" * 500)]
    pages = pages.union(spark.createDataFrame(extra, pages.schema))
    index = warc.write_archives(pages, f"file://{tmp_path}/archives")
    got = {r["page_id"]: r for r in warc.read_records(index, f"file://{tmp_path}/archives", with_payload=True).collect()}
    assert len(got) == pages.count() == index.count()
    revisits = {9001: 9003, 9002: 9003, None: 9003, 9007: 9008}
    for p in pages.collect():
        payload, r = (p["html"] or "").encode(), got[p["page_id"]]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["refers_to"] == revisits.get(p["page_id"])
        assert r["record_type"] == ("revisit" if p["page_id"] in revisits else "response")
        assert r["payload"] == (b"" if p["page_id"] in revisits else payload)
    some = index.where("url LIKE '%example%'")
    assert warc.read_records(some, f"file://{tmp_path}/archives").count() == some.count() > 0


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_records(warc.write_archives(pages, str(tmp_path)), str(tmp_path)).count() == 0


def test_records_have_every_mandatory_header():
    for page_id, refers_to in ((1, None), (1, 2), (None, None)):
        head = gzip.decompress(warc.record(page_id, "u", b"x", "d", refers_to, "2024-01-02T03:04:05Z")).split(b"\r\n\r\n")[0].decode()
        version, *lines = head.split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert {"WARC-Record-ID", "Content-Length", "WARC-Date", "WARC-Type"} <= set(fields)
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", fields["WARC-Date"])
    ids = {warc.parse_record(warc.record(None, "u", b"x", hashlib.sha1(b"x").hexdigest(), None, ""))[0], warc._record_id(None), warc._record_id(None)}
    assert len(ids) == 3 and None in ids


def test_reading_is_spread_by_bytes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "TASK_BYTES", 2000)
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(200)], "page_id long, url string, html string")
    records = warc.read_records(warc.write_archives(pages, str(tmp_path)), str(tmp_path))
    assert records.count() == 200 and records.rdd.getNumPartitions() > 10
