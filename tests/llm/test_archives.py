import hashlib

import pytest

from marquee.llm.archives import arc_records, convert_archives

FIVE = "URL IP-address Archive-date Content-type Archive-length"
TEN = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def archive(records, version=1):
    """An ARC file of (key, url, body) records, made up for the test."""
    more = " 200 - - 0 f.arc" if version == 2 else ""
    block = f"{version} 0 test\n{TEN if version == 2 else FIVE}\n".encode()
    out = f"filedesc://f.arc 0.0.0.0 20200101000000 text/plain{more} {len(block)}\n".encode() + block
    for key, url, body in records:
        content = f"HTTP/1.0 200 OK\r\nX-Record-Key: {key}\r\n\r\n".encode() + body
        out += f"\n{url} 10.0.0.1 20210203040506 text/html{more} {len(content)}\n".encode() + content
    return out


def test_round_trip_with_revisits(spark):
    long, tricky = b"x" * 1000, "é\r\n\r\nWARC/1.1\r\n\n".encode() * 100
    records = [(1, "http://a/1", long), (2, "http://a/2", b"x" * 999), (3, "http://a/3", long), (4, "-", b""),
               (5, "http://a/5", tricky), (6, "http://a/6", b"x" * 999), (7, "http://a/7", tricky), (8, "http://a/8", long)]
    files = [(bytearray(archive(records[:3])),), (bytearray(archive(records[3:], 2)),), (bytearray(archive([])),)]
    got = {r.record_key: r for r in convert_archives(spark.createDataFrame(files, "content binary")).collect()}
    assert len(got) == len(records)
    for key, url, body in records:
        first = max(k for k, _, other in records if other == body) if len(body) >= 1000 else key
        row = got[key]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert (row.record_type, row.refers_to) == (("response", None) if first == key else ("revisit", first))
        assert (row.url, row.warc_date) == (url, "2021-02-03T04:05:06Z")
    assert convert_archives(spark.createDataFrame([], "content binary")).collect() == []


def test_headers_follow_the_declared_version():
    fields, content = next(arc_records(archive([(1, "http://a", b"\n\nbody")], 2)))
    assert fields["Result-code"] == "200" and content.endswith(b"\r\n\r\n\n\nbody")
    with pytest.raises(ValueError):
        list(arc_records(b"something else"))
    with pytest.raises(ValueError):
        list(arc_records(archive([(1, "http://a b", b"x")])))
