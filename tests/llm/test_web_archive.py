"""Archive round trips of small made-up pages."""

import base64
import hashlib
import tempfile

from piiveil.llm.web_archive import build_index, find_captures, read_captures, url_key, write_archive

SCHEMA = "page_id long, url string, html string, file string"


def expected(rows, least=0):
    last, out = {}, {}
    for page, _, html, _ in rows:
        last[html or ""] = max(page, last.get(html or "", page))
    for page, _, html, _ in rows:
        data = (html or "").encode()
        response = last[html or ""]
        again = len(data) >= least and response != page
        out[page] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if again else "response", response if again else None)
    return out


def archive(spark, rows, least=0, block_lines=7):
    folder = "file://" + tempfile.mkdtemp()
    pages = spark.createDataFrame(rows, SCHEMA)
    index = build_index(write_archive(pages, folder + "/warc", least), folder + "/index", block_lines)
    return pages, index


def as_dict(found):
    rows = found.collect()
    assert len({r.page_id for r in rows}) == len(rows)
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}


def test_every_page_comes_back_through_the_index(spark):
    urls = ["http://a.example.com/x?q=1", "https://www.a.example.com/", None, "", "not a url\t\n", "http://[bad", "http://é.example/ü"]
    htmls = ["<p>é\r\n\r\nx</p>", "", None, "same", "same", "WARC/1.1\r\n\r\n" * 9]
    rows = [(i, urls[i % 7], htmls[i % 6] if i % 3 else f"<b>{i}</b>", "x") for i in range(-3, 200)]
    pages, index = archive(spark, rows)
    assert as_dict(read_captures(find_captures(pages, index))) == expected(rows)
    some = pages.where("page_id % 9 = 0 or page_id = 1").unionByName(
        spark.createDataFrame([(5000, "http://a.example.com/x?q=1", "", "")], SCHEMA))
    assert set(as_dict(read_captures(find_captures(some, index)))) == {r[0] for r in rows if r[0] % 9 == 0 or r[0] == 1}


def test_small_payloads_are_never_revisits(spark):
    rows = [(1, "u", "ab", ""), (2, "u", "ab", ""), (3, "u", "long enough", ""), (4, "u", "long enough", "")]
    pages, index = archive(spark, rows, 5)
    assert as_dict(read_captures(find_captures(pages, index))) == expected(rows, 5)


def test_pages_without_an_id_come_back(spark):
    rows = [(None, "u", "ab", ""), (None, "v", "other", ""), (2, "u", "ab", ""), (3, "u", "ab", "")]
    pages, index = archive(spark, rows, block_lines=1)
    found = read_captures(find_captures(pages, index)).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to or 0) for r in found) == [
        (0, 2, "response", 0), (0, 5, "response", 0), (2, 2, "revisit", 3), (3, 2, "response", 0)]


def test_keys_put_pages_of_a_site_together():
    assert url_key("https://www.Example.com:8080/A?b") == "com,example:8080)/a?b"
    assert url_key("http://m.example.com") == "com,example,m)/"


def test_empty_table(spark):
    pages, index = archive(spark, [])
    assert read_captures(find_captures(pages, index)).count() == 0
