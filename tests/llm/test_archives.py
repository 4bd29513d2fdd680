"""ARC archives of both versions, made up for the tests, survive the way to WARC and back."""

import gzip

import pytest
from pyspark.sql import functions as F

from tidelog.llm import archives
from tidelog.session import new_work_dir

LINES = {
    1: (b"URL IP-address Archive-date Content-type Archive-length", b""),
    2: (b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length", b" 200 - - 0 x.arc"),
}


def _arc(version, records):
    fields, rest = LINES[version]
    text = b"%d 0 made-up\n%s\n" % (version, fields)
    out = b"filedesc://x.arc 0.0.0.0 20200102030405 text/plain%s %d\n%s\n" % (rest, len(text), text)
    for url, body in records:
        out += b"%s 192.0.2.1 20200102030405 text/html%s %d\n%s\n" % (url, rest, len(body), body)
    return out


def test_round_trip_of_both_versions(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    payloads = [b"", b"one", b"\r\n\r\n\x00\xff two \n", b"one", b"x" * 300_000]
    first = [(b"http://a.example/%d with space" % k, head + p) for k, p in enumerate(payloads)]
    second = [(b"dns:a.example", b"192.0.2.7"), (b"http://b.example/", head + b"one")]
    rows = [("a.arc", _arc(1, first)), ("b.arc.gz", gzip.compress(_arc(2, second))), ("none", None), ("empty.arc", _arc(2, []))]
    records = archives.convert_arc(spark.createDataFrame(rows, "path string, content binary"))
    path = new_work_dir(spark, "test-warc")
    archives.write_warc(archives.mark_revisits(records, F.col("url")), path)
    found = {r.url: r for r in archives.read_warc(spark, path).collect()}
    assert len(found) == 7
    assert found["dns:a.example"].type == "resource" and found["dns:a.example"].payload == b"192.0.2.7"
    stored = found["http://b.example/"]
    for k, payload in enumerate(payloads):
        own = found[f"http://a.example/{k} with space"]
        assert own.payload_digest == archives.sha1(payload) and own.date == "2020-01-02T03:04:05Z"
        if payload == b"one":
            assert (own.type, own.payload, own.refers_to) == ("revisit", None, stored.record_id)
        else:
            assert (own.type, own.payload, own.refers_to) == ("response", payload, None)


@pytest.mark.parametrize("damaged", [b"no archive 5\nabcde", _arc(1, [(b"u", b"body")])[:-3]])
def test_damaged_archives_end_with_their_place(damaged):
    with pytest.raises(ValueError):
        list(archives.arc_records(damaged))
