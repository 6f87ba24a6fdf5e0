"""Exact round trips through archives, read in ranges that cut records anywhere."""

from __future__ import annotations

import gzip
import hashlib
import io
import random

import pytest

from tessera.llm.warc import read_archives, records_in_range, write_archives

SCHEMA = "page_id long, url string, html string, record_type string"


def made_up_pages():
    rng = random.Random(3)
    noise = "".join(chr(rng.randint(32, 0x2FF)) for _ in range(60_000))
    rows = [(i, f"http://site.example/{i}", noise[rng.randint(0, 50_000) :][: rng.randint(0, 9_000)], "clash") for i in range(60)]
    rows += [(100, None, None, None), (101, "a b", "", None), (102, "u", "x" * 99, None), (103, "u", "x" * 99, None)]
    return rows + [(n, "u", "é" * 50, None) for n in (107, 105, 106)] + [(200, "u", "\r\n\r\nWARC/1.1" + "y" * 100, None)]


@pytest.mark.parametrize("range_bytes", [1 << 20, 997])
def test_round_trip(spark, scratch_dir, range_bytes):
    rows = made_up_pages()
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(3), scratch_dir)
    got = {r.record_id: r for r in read_archives(spark, scratch_dir, range_bytes).collect()}
    assert len(got) == len(rows)
    for page_id, _, html, _ in rows:
        r, body = got[f"urn:page:{page_id}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        if page_id in (106, 107):
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "urn:page:105", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, body)


def test_magic_inside_data_and_long_members():
    record = lambda body: b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(body) + body + b"\r\n\r\n"
    inner = gzip.compress(record(b"inner"))
    members = [gzip.compress(record(b), 0, mtime=0) for b in (inner, b"a", inner * 3, b"z" * 3_000_000)]
    data = gzip.compress(b"").join(members)
    for step in (1 << 30, 101_001):
        blocks = [b for at in range(0, len(data), step) for _, b in records_in_range(io.BytesIO(data), at, min(at + step, len(data)))]
        assert [b for b in blocks if b != b"inner"] == [inner, b"a", inner * 3, b"z" * 3_000_000]


def test_no_pages(spark, scratch_dir):
    write_archives(spark.createDataFrame([], SCHEMA), scratch_dir)
    assert read_archives(spark, scratch_dir).count() == 0


def test_one_id_on_several_payloads(spark, scratch_dir):
    rows = [(1, "a" * 200), (5, "a" * 200), (5, "b" * 200), (5, "c"), (5, "a" * 200), (7, "b" * 200)]
    write_archives(spark.createDataFrame([(i, "u", t, None) for i, t in rows], SCHEMA), scratch_dir)
    got = sorted((r.record_id, r.refers_to or "", bytes(r.payload or b"").decode()) for r in read_archives(spark, scratch_dir).collect())
    assert got == [
        ("urn:page:1", "", "a" * 200),
        ("urn:page:5", "", "b" * 200),
        ("urn:page:5", "", "c"),
        ("urn:page:5", "urn:page:1", ""),
        ("urn:page:5", "urn:page:1", ""),
        ("urn:page:7", "urn:page:5", ""),
    ]
