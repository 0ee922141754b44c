from hashlib import sha1

from sondeqc.llm.arc import read_arc, read_warc, records, with_revisits, write_warc


def arc(version, entries):
    fields = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    block = f"{version} 0 Example\n{fields}\n\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 19970101000000 text/plain {len(block)}\n".encode() + block
    for url, content in entries:
        more = "" if version == 1 else "200 - - 0 a.arc "
        out += f"{url} 192.0.2.7 19970203040506 text/html {more}{len(content)}\n".encode() + content + b"\n"
    return out


#: Made-up pages: bytes that aren't text, record separators inside payloads, no headers, nothing at all, copies.
HTTP = b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n"
LARGE = b"\r\n\r\nWARC/1.0\r\n\r\n\xff\x00" * 100
ENTRIES = [("http://a/", HTTP + LARGE), ("http://b/with space", HTTP), ("ftp://c/", b"plain\n\n\r\n\r\n"), ("http://d/", HTTP + b"small"), ("http://e/", HTTP + b"small"), ("http://f/", HTTP + LARGE), ("http://g/", HTTP + LARGE), ("http://h/", b"")]


def test_both_versions_give_the_same_records():
    one, two = (list(read_arc(arc(v, ENTRIES))) for v in (1, 2))
    assert one == two and [r["url"] for r in one] == [u for u, _ in ENTRIES]
    assert one[0]["date"] == "1997-02-03T04:05:06Z" and one[0]["payload"] == LARGE
    assert len({r["record_id"] for r in one}) == len(ENTRIES)


def test_archives_survive_writing_and_reading(spark, tmp_path):
    archives = spark.createDataFrame([(bytearray(arc(1, ENTRIES[:4])),), (bytearray(arc(2, ENTRIES[4:])),), (None,)], "content binary")
    found = records(archives).selectExpr("*", "ascii(substring(url, 8, 1)) as rank")
    write_warc(with_revisits(found, "rank"), str(tmp_path / "warc"))
    read = {r.url: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(read) == len(ENTRIES)
    for url, content in ENTRIES:
        payload, row = content.removeprefix(HTTP), read[url]
        assert row.payload_digest == sha1(payload).hexdigest()
        if url in ("http://a/", "http://f/"):
            assert (row.record_type, row.payload, row.refers_to) == ("revisit", None, read["http://g/"].record_id)
        else:
            assert row.record_type == ("response" if content.startswith(HTTP) else "resource")
            assert (bytes(row.payload), row.refers_to) == (payload, None)
