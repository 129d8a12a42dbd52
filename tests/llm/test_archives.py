"""ARC to WARC: versions, declared lengths, revisits and bytes that are no text."""
import gzip

from maskframe.llm import archives

V1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version, records):
    extra = b"" if version == 1 else b" 200 - - 0 x.arc"
    about = V1 if version == 1 else V2
    out = b"filedesc://x.arc 0.0.0.0 19970101000000 text/plain" + extra + b" %d\n" % len(about) + about
    for url, date, block in records:
        out += b"\n%s 1.2.3.4 %s text/html%s %d\n" % (url, date, extra, len(block)) + block
    return out


def http(payload, extra=b""):
    return b"HTTP/1.0 200 OK\r\nX: " + extra + b"\r\n\r\n" + payload


def test_round_trip(spark, tmp_path):
    odd = bytes(range(256)) + b"\r\n\r\n\nWARC/1.1\r\n"
    one = [(b"http://a/1", b"19970203040506", http(odd)), (b"http://a/with space", b"19980101000000", http(b"same")),
           (b"http://a/3", b"1999", b"plain text"), (b"http://a/4", b"bad", http(b""))]
    two = [(b"http://b/1", b"20010101000000", http(b"same", b"2")), (b"http://b/2", b"20000101000000", http(b"same", b"3")),
           (b"http://b/3", b"20000101000000", http(b"", b"4"))]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/one.arc").write_bytes(arc(1, one) + b"\nhttp://a/cut 1.2.3.4 19970101000000 text/html 99\nshort")
    (tmp_path / "in/two.arc.gz").write_bytes(gzip.compress(arc(2, two[:1])) + gzip.compress(b"\n" + arc(2, two[1:])))
    rows = {r.url: r for r in archives.read_archives(spark, archives.convert(spark, str(tmp_path / "in")), warc=True).collect()}
    assert {u: r.record_type for u, r in rows.items()} == {
        "http://a/1": "response", "http://a/with space": "revisit", "http://a/3": "resource", "http://a/4": "revisit",
        "http://b/1": "response", "http://b/2": "revisit", "http://b/3": "response"}
    assert bytes(rows["http://a/1"].payload) == odd and rows["http://a/1"].payload_digest == archives.digest(odd)
    assert rows["http://a/1"].date == "1997-02-03T04:05:06Z" and rows["http://a/3"].date == "1999-01-01T00:00:00Z"
    assert bytes(rows["http://a/3"].payload) == b"plain text"
    assert rows["http://a/with space"].refers_to == rows["http://b/2"].refers_to == rows["http://b/1"].record_id
    assert rows["http://b/2"].payload_digest == archives.digest(b"same") and bytes(rows["http://b/2"].payload) == b""
