"""Pages written to web archives come back whole by URL, range by range."""

import glob
import gzip
import hashlib

import pytest

from auditlens.llm import web_archive


def test_pages_come_back_by_url(spark, scratch):
    long, other = "<p>é\r\n\r\n</p>" * 200, "x" * 1000
    urls = ["http://www.example.com/a?b=1#top", "https://example.com/a?b=1", "http://[bad", None, "", "https://sub.example.com:8080/ü\n x", "http://example.com"]
    pages = [(i, urls[i % 7], [long, other, "short", None, "", f"page {i}" * 300][i % 6], i) for i in range(90)] + [(7, "http://example.org/", other[:999], 0)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string, digest int")
    folder = f"{scratch}/archive"
    web_archive.write_archive(docs, folder)

    found = web_archive.look_up(spark, folder, docs)
    rows = web_archive.with_contents(spark, folder, found).collect()
    assert sorted((r["page_id"], r["payload"]) for r in rows) == sorted((i, html or "") for i, _, html, _ in pages)
    largest = {long: 84, other: 85}
    for r in rows:
        data = r["payload"].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert r["refers_to"] == (largest[r["payload"]] if r["payload"] in largest and r["page_id"] != largest[r["payload"]] else None)
        assert r["record_type"] == ("response" if r["refers_to"] is None else "revisit")

    one = web_archive.look_up(spark, folder, spark.createDataFrame([("https://example.com/a?b=1",), ("http://nowhere.example/",)], "url string"))
    assert {r["page_id"] for r in one.collect()} == {i for i in range(90) if i % 7 < 2}
    text = b"".join(gzip.open(name).read() for name in glob.glob(f"{folder}/archives/*.warc.gz"))
    assert text.count(b"WARC/1.1\r\n") == 91 and text.count(b"WARC-Type: revisit\r\n") == 28


def test_no_pages(spark, scratch):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    web_archive.write_archive(empty, f"{scratch}/archive")
    assert web_archive.look_up(spark, f"{scratch}/archive", empty).count() == 0


@pytest.mark.parametrize("url,key", [("http://www.Example.com/A?b#c", "com,example)/A?b"), ("https://a.b.c:81", "c,b,a:81)/"), ("no url", "no url"), (None, "")])
def test_sites_are_kept_together(url, key):
    assert web_archive.url_key(url) == key


def test_keys_on_borders_of_blocks_are_found_in_both():
    ranges = [("a", "c", 1), ("c", "c", 2), ("c", "f", 3), ("h", "k", 4)]
    assert [r[2] for r in web_archive.overlapping(ranges, "c")] == [1, 2, 3]
    assert not web_archive.overlapping(ranges, "g")


def test_damaged_content_is_noticed():
    digest = hashlib.sha1(b"text").hexdigest()
    data = web_archive.record(1, "http://example.com/", b"text", digest, None, "2026-01-01T00:00:00Z")
    assert web_archive.parse_record(data)[3:5] == (4, digest)
    with pytest.raises(ValueError):
        web_archive.parse_record(data.replace(b"text\r\n\r\n", b"tExt\r\n\r\n"))
