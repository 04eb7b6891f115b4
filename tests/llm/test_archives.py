"""ARC archives of both versions, made up here, through WARC and back."""

from tableflow.llm.archives import arc_records, convert_arc, read_warc

HEADERS = {
    1: b"1 0 Crawl\nURL IP-address Archive-date Content-type Archive-length\n",
    2: b"2 0 Crawl\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n",
}


def archive(version, records):
    more = b" 200 - - 0 a" if version == 2 else b""
    out = b"filedesc://a%d 0.0.0.0 2008 text/plain%s %d\n%s\n" % (version, more, len(HEADERS[version]), HEADERS[version])
    for uri, date, block in records:
        out += b"%s 192.0.2.1 %s text/html%s %d\n%s\n" % (uri, date, more, len(block), block)
    return out


def http(body):
    return b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n%s" % (len(body), body)


def test_payloads_survive_and_later_copies_refer_to_the_first(spark, tmp_path):
    body = b"\x00\xff line\r\n\r\nWARC/1.1\r\n"
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one").write_bytes(archive(1, [(b"http://a/", b"20080102030405", http(body)), (b"dns:a", b"2008", b"192.0.2.1")]))
    (tmp_path / "arc" / "two").write_bytes(archive(2, [(b"http://b/", b"20070102030405", http(body)), (b"http://c/", b"2009", http(b""))]))
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r.uri: r for r in read_warc(spark, str(tmp_path / "warc")).collect() if r.uri}
    assert got["http://b/"].type == "response" and bytes(got["http://b/"].payload) == body
    assert got["http://b/"].date == "2007-01-02T03:04:05Z"
    assert got["http://a/"].type == "revisit" and got["http://a/"].refers_to == got["http://b/"].record_id
    assert got["http://a/"].payload_bytes == len(body) and got["http://a/"].digest == got["http://b/"].digest
    assert got["dns:a"].type == "resource" and got["http://c/"].payload_bytes == 0


def test_an_empty_archive_has_no_records():
    assert list(arc_records(b"")) == []
