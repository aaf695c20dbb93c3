"""Archives read back record by record, and their merged index, on pages made up for these tests."""

from __future__ import annotations

import random
from base64 import b32encode
from hashlib import sha1

import pytest

from tidemark.llm import warc

SCHEMA = "page_id long, url string, html string, page string, digest string"


@pytest.fixture(scope="module")
def pages(spark):
    pick = random.Random(5)
    bodies = ["<p>same</p>", "", None, "ü\r\n\r\nWARC/1.1\r\n\r\n", "x" * 200_000, "other\n"]
    rows = [(i, f"https://{'ab'[i % 2]}.example.org/{pick.randint(0, 40)}#top", bodies[i % 6] if i % 5 else f"own {i}", "p", None) for i in range(300)]
    rows += [(7, rows[7][1], rows[7][2], None, None), (None, None, "<p>same</p>", None, "d"), (900, "http://a b\r\nX: y", "last", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(7)


def test_records_round_trip_and_repeats_refer_to_the_smallest_id(spark, pages, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    index = warc.capture_index(spark, path, shard_rows=20).collect()
    stored = {r.record: bytes(r.payload) for r in warc.read_payloads(spark, path).collect() if r.record_type == "response"}
    rows = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    first = {}
    for i, body in rows:
        first[body] = min(i, first.get(body, i)) if i is not None else first.get(body)
    want = sorted((str(i if i is not None else ""), len(b), b32encode(sha1(b).digest()).decode(), None if first[b] == i else str(first[b])) for i, b in rows)
    assert sorted((r.record, r.payload_bytes, r.payload_digest, r.refers_to) for r in index) == [tuple(w) for w in want]
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in index)
    assert all(stored[str(i)] == b for b, i in first.items())


def test_the_index_is_in_url_order_over_all_shards(spark, pages, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    index = sorted(warc.capture_index(spark, path, shard_rows=20).collect(), key=lambda r: (r.shard, r.place))
    keys = [(r.url_key, r.captured, r.record) for r in index]
    assert keys == sorted(keys) and len({r.shard for r in index}) > 5 and len(keys) == pages.count()


def test_small_payloads_stay_responses(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(i, None, "abc" * (1 + i // 2), None, None) for i in range(4)], SCHEMA), path, min_bytes=4)
    assert {r.record: r.record_type for r in warc.capture_index(spark, path).collect()} == {"0": "response", "1": "response", "2": "response", "3": "revisit"}


def test_an_empty_table_gives_an_empty_index(spark, tmp_path):
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert warc.capture_index(spark, path).count() == 0


def test_merge_order_equals_a_sort():
    pick = random.Random(1)
    for k in range(9):
        runs = [sorted((pick.randint(0, 9),) for _ in range(pick.randint(0, 12))) for _ in range(k)]
        joined = [key for r in runs for key in r]
        assert warc.merge_order(runs) == sorted(range(len(joined)), key=lambda i: joined[i])


def test_url_keys_reverse_the_host():
    assert warc.url_key("HTTPS://user@Blog.Example.org:81/A?b#c") == "org,example,blog:81)/a?b"
    assert warc.url_key("") == ")/"
