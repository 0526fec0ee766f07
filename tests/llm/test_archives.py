"""Round trips of web archives. All pages are made up for the tests."""

import hashlib
import os

import pytest

from verdant.llm import warc

PAGES = "page_id long, url string, html string, record_type string"


def test_pages_come_back_from_their_archives(spark, tmp_path):
    shared, short = "<p>long page \U0001f642</p>\r\n\r\n" * 60, "<p>short</p>"
    rows = [(i, f"http://a.example/{i}", f"<html><title>{i}</title>" + f"<p>paragraph {i}</p>" * 40, "clash") for i in range(300)]
    rows += [(1000, "http://b.example/ x", shared, ""), (1001, None, shared, ""), (1002, "u", shared, ""), (1002, "u", shared, ""), (None, "u", shared, "")]
    rows += [(2000, "u", short, ""), (2001, "u", short, ""), (2002, "u", None, ""), (2003, "u", "", "")]
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, PAGES), folder, "2024-01-01T00:00:00Z")
    expected = []
    for id, _, html, _ in rows:
        payload = (html or "").encode()
        response = 1002 if html == shared and id != 1002 else None
        expected.append((id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if response else "response", response, None if response else payload))
    read = warc.read_archives(spark, folder).drop("url").collect()
    assert sorted(map(repr, (tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in read))) == sorted(map(repr, expected))


def test_damaged_archives_fail(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(i, "u", f"page {i} " * 50, "") for i in range(50)], PAGES).coalesce(1), folder, "2024-01-01T00:00:00Z")
    (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(f"{folder}/{name}", "rb") as file:
        content = file.read()
    records = {warc.parsed_record(r)["page_id"]: r for r in warc.frames(content)}
    assert sorted(records) == list(range(50))
    with pytest.raises(ValueError, match="ends inside"):
        list(warc.frames(content[:-30]))
    # Deliberately corrupted records: a changed payload, a wrong length, another version.
    for old, new in ((b"page 0", b"page X"), (b"Content-Length: 4", b"Content-Length: 5"), (b"WARC/1.1", b"WARC/0.9")):
        with pytest.raises(ValueError):
            warc.parsed_record(records[0].replace(old, new, 1))


def test_dictionary_is_read_from_the_leading_frame():
    import zstandard

    pages = [{"id": i, "url": "u", "payload": (f"<div class='entry'>{i}</div>" * 30).encode(), "digest": "", "response": None} for i in range(100)]
    dictionary = warc.trained_dictionary([p["payload"] for p in pages])
    compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    records = [warc.warc_record(p, "2024-01-01T00:00:00Z") for p in pages]
    for stored in (dictionary, zstandard.ZstdCompressor().compress(dictionary)):
        assert list(warc.frames(warc.skippable_frame(stored) + b"".join(map(compressor.compress, records)))) == records


def test_no_pages(spark, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([], PAGES), folder, "2024-01-01T00:00:00Z")
    assert warc.read_archives(spark, folder).count() == 0
