"""Round trips of web pages through seekable WARC bundles."""

from __future__ import annotations

import base64
import glob
import hashlib

import zstandard

from tollgate.llm.archives import fetch_records, read_archives, write_archives

PAGES = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "u", "x\r\n\r\nContent-Length: 9\r\n\r\n" * 500),
         (6, "u", "<p>é</p>"), (None, "u", "<p>é</p>"), (8, "u", "long " * 50_000), (9, "v", "WARC/1.1\r\n")]


def test_round_trip(spark, tmp_out):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    index = write_archives(pages, tmp_out, frame_bytes=2000, bundle_bytes=500)
    rows = read_archives(index, 4).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(PAGES)
    payload = {i if i is None else str(i): (h or "").encode() for i, _, h in PAGES}
    for i, body in payload.items():
        assert got[i].payload_bytes == len(body)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert got[i].payload == (body if got[i].record_type == "response" else None)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {"1": "6", "2": "6", None: "6", "3": "4"}
    for r in fetch_records(index.where("page_id in ('5', '8')")).collect():
        assert r.payload == payload[r.page_id]
    whole = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f, "rb"), read_across_frames=True).read() for f in glob.glob(f"{tmp_out}/*.warc.zst"))
    assert whole.count(b"WARC-Record-ID") == len(PAGES)


def test_small_payloads_stay_responses_and_no_pages(spark, tmp_out):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    kinds = {r.page_id: r.record_type for r in read_archives(write_archives(pages, tmp_out, least_bytes=1), 2).collect()}
    assert kinds["3"] == kinds["4"] == "response" and kinds["1"] == "revisit"
    assert read_archives(write_archives(pages.limit(0), tmp_out), 2).count() == 0
