"""Exact round trips of archives, also through a plain Zstandard decoder."""

import base64
import glob
import hashlib
import os
import random

import zstandard

from marketlane.llm import warc


def expected(rows):
    last = {}
    for i, _, h in rows:
        if i is not None:
            last[h or ""] = max(i, last.get(h or "", i))
    for i, _, h in rows:
        data, original = (h or "").encode(), last.get(h or "")
        again = original is not None and original != i
        yield (i, "revisit" if again else "response", original if again else None,
               base64.b32encode(hashlib.sha1(data).digest()).decode(), len(data), None if again else data)


def check(spark, rows, path):
    df = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, payload int").repartition(3)
    warc.write_archive(df, path)
    got = warc.read_archive(spark, path).drop("url").collect()
    assert sorted(map(str, (tuple(bytes(x) if isinstance(x, bytearray) else x for x in r) for r in got))) == sorted(
        map(str, expected(rows)))


def test_round_trip(spark, scratch_dir):
    page = "<html><head><title>Page {}</title></head><body><nav>Home News About</nav><p>Text number {} é</p></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i % 400, i % 400) * (1 + i % 3)) for i in range(900)]
    rows += [(1000, None, None), (1001, "a\r\nb", ""), (1002, "u", "x\r\n\r\ny" * 100000), (1003, "u", "same"), (1003, "u", "same"),
             (None, "u", "same"), (None, None, "no id")]
    path = os.path.join(scratch_dir, "archive")
    check(spark, rows, path)

    # Any decoder reads a whole file: skippable frames are passed over.
    for name in glob.glob(path + "/part-*"):
        with open(name, "rb") as f:
            data = f.read()
        assert data.startswith(warc.DICTIONARY_MAGIC)
        shared = zstandard.ZstdCompressionDict(data[8:8 + int.from_bytes(data[4:8], "little")])
        text = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(data, read_across_frames=True).read()
        assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


def test_pages_that_hold_the_separator(spark, scratch_dir):
    # Made-up pages that try to end their record early.
    mark = warc.SEPARATOR
    rng = random.Random(2)
    noise = lambda n: "".join(chr(rng.randrange(32, 0x2000)) for _ in range(n))
    rows = [(i, "u", f"<html><p>Page number {i % 300} of the archive</p>{noise(20)}</html>") for i in range(600)]
    rows += [(1000 + i, "u", noise(i) + mark * (1 + i % 3) + noise(i % 50) + mark[i % 8:] + mark) for i in range(200)]
    rows.append((2000, mark, mark))
    check(spark, rows, os.path.join(scratch_dir, "separators"))


def test_few_and_no_pages(spark, scratch_dir):
    check(spark, [(1, "u", "only one")], os.path.join(scratch_dir, "one-page"))
    path = os.path.join(scratch_dir, "no-pages")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archive(spark, path).collect() == []
