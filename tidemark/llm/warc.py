"""WARC archives of web pages, and one index over all their captures in URL and time order.

Pages are written as WARC 1.1 records by Spark's text writer, so archives can lie
on any file system that Spark knows.  A page whose payload an earlier page has
too becomes a revisit record without payload.  Reading gives one run of
captures per archive, sorted by URL key and time.  The runs are cut at common
keys, and a loser tree merges the pieces between two keys into one shard.
"""

from __future__ import annotations

import re
from base64 import b32encode
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name, saved

# About how many bytes an archive holds, how many captures a shard, and how many shards there are at most.
ARCHIVE_BYTES = 16 << 20
SHARD_ROWS = 4096
MAX_SHARDS = 1 << 16

_SLOTS = 1024
_BREAK = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = {
    "url_key": pa.string(), "captured": pa.string(), "record": pa.string(), "url": pa.string(), "offset": pa.int64(),
    "record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.string(),
}
_CAPTURE_SQL = ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in _CAPTURE.items())


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a text in upper-case base32, as WARC headers give it."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _revisits(keys: DataFrame) -> DataFrame:
    """``(page, digest, original)`` for pages whose payload a page with a smaller id has.

    A digest's pages are dealt over slots before they meet their original, so
    a payload that very many pages share doesn't gather in one task.
    """
    slots = keys.groupBy("digest", "slot").agg(F.min("page").alias("original"), F.count(F.lit(1)).alias("n"))
    shared = slots.groupBy("digest").agg(F.min("original").alias("original"), F.sum("n").alias("n")).where("n > 1")
    per_slot = slots.select("digest", "slot").join(shared, "digest")
    found = keys.join(per_slot, ["digest", "slot"]).where("NOT page <=> original")
    return saved(found.select("page", "digest", "original").distinct(), "warc-revisits")


def _lines(**headers: Column) -> Column:
    """WARC header lines; a header whose value is null is left out."""
    lines = [F.concat(F.lit(name.replace("_", "-") + ": "), value, F.lit(_BREAK)) for name, value in headers.items()]
    return F.concat(*[F.coalesce(line, F.lit("")) for line in lines])


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html", captured: str | None = None, min_bytes: int = 0) -> None:
    """Write one WARC record per page to new archives in the folder ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes, the one with
    the smallest id is a response and the others are revisits that refer to it.
    ``captured`` names a timestamp column, by default the time of writing.

    A null page is an empty payload, a null URL leaves out its header, control
    characters and spaces in URLs become ``%20``, pages with a null id revisit
    others but are never referred to, and rows that repeat an id and its payload
    get equal records.
    """
    body = F.coalesce(F.col(html).cast("string"), F.lit(""))
    size = F.octet_length(body)
    sized = pages.select(F.col(id).alias("page"), payload_digest(body).alias("digest"), size.alias("size"))
    sized = saved(sized.withColumn("slot", F.pmod(F.xxhash64("page"), F.lit(_SLOTS))), "warc-pages")
    mean = sized.agg(F.avg("size")).first()[0] or 0
    when = F.current_timestamp() if captured is None else F.col(captured)
    names = [free_name(pages, n) for n in ("page", "digest", "original")]
    page, digest, original = names
    full = pages.select(
        F.col(id).alias(page), payload_digest(body).alias(digest), body.alias("body"),
        F.regexp_replace(F.col(url).cast("string"), r"[\x00-\x20\x7f]", "%20").alias("url"),
        F.date_format(F.to_utc_timestamp(when, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )
    revisits = _revisits(sized.where(F.col("size") >= min_bytes)).toDF(*names)
    joined = full.join(revisits.withColumnsRenamed({page: "p", digest: "d"}), F.col(page).eqNullSafe(F.col("p")) & (F.col(digest) == F.col("d")), "left")
    again = F.col("p").isNotNull() | F.col("d").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("body").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("body")))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    head = _lines(
        WARC_Type=F.when(again, F.lit("revisit")).otherwise(F.lit("response")),
        WARC_Record_ID=urn(F.col(page)),
        WARC_Date=F.col("date"),
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col(digest)),
        WARC_Refers_To=F.when(again, urn(F.col(original))),
        WARC_Profile=F.when(again, F.lit(_PROFILE)),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=F.octet_length("block").cast("string"),
    )
    records = joined.withColumn("block", block).select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit(_BREAK), F.col("block")).alias("value"))
    per_file = max(1, int(ARCHIVE_BYTES / (mean + 500)))
    records.write.option("lineSep", _BREAK * 2).option("maxRecordsPerFile", per_file).text(path)


def _records(data: bytes) -> Iterator[tuple[int, dict[str, str], memoryview]]:
    """Offset, headers and block of every record; a record that is cut short ends the archive."""
    at, view = 0, memoryview(data)
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode(errors="replace").split("\r\n")[1:]
        head = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        stop = start + int(head["content-length"])
        if stop > len(data):
            return
        yield at, head, view[start:stop]
        at = stop + 4


def url_key(url: str) -> str:
    """A URL as an index sorts it: host names from the last to the first, then port and path, without scheme and fragment."""
    _, host, port, path = re.match(r"(?:[a-z][a-z0-9+.-]*://)?([^/?#@]*@)?([^/?#:]*)(:\d+)?([^#]*)", url.lower()).groups()
    return ",".join(reversed(host.split("."))) + (port or "") + ")" + (path or "/")


def _capture(at: int, head: dict[str, str], block: memoryview) -> tuple:
    http, _, payload = bytes(block).partition(b"\r\n\r\n")
    kind, url = head["warc-type"], head.get("warc-target-uri")
    if kind == "response":
        size, digest = len(payload), b32encode(sha1(payload).digest()).decode()
    else:
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        digest = head["warc-payload-digest"].removeprefix("sha1:")
    ids = [name and name.removeprefix("<urn:page:").removesuffix(">") for name in (head["warc-record-id"], head.get("warc-refers-to"))]
    return url_key(url or ""), head["warc-date"], ids[0], url, at, kind, size, digest, ids[1]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive, data in zip(batch.column(0), batch.column(1)):
            captures = sorted((_capture(*r) for r in _records(data.as_py())), key=lambda c: c[:3])
            columns = zip(*captures) if captures else [()] * len(_CAPTURE)
            rows = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _CAPTURE.values())], list(_CAPTURE))
            yield pa.RecordBatch.from_arrays([pa.array([archive.as_py()]), pa.ListArray.from_arrays([0, len(rows)], rows)], ["archive", "captures"])


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(1):
            rows = []
            for at, head, block in _records(data.as_py()):
                payload = bytes(block).partition(b"\r\n\r\n")[2] if head["warc-type"] == "response" else None
                rows.append((_capture(at, head, block)[2], head["warc-type"], payload))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["record", "record_type", "payload"])


def _archives(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``record``, ``record_type`` and the binary ``payload`` (null for revisits) of every record in the archives."""
    return _archives(spark, path).mapInArrow(_payloads, "record string, record_type string, payload binary")


def merge_order(runs: list[list[tuple]]) -> list[int]:
    """Positions in the concatenated sorted runs, in the order of their keys, by a loser tree.

    Every inner node holds the run that lost there, so the next key takes one
    comparison per level.  Equal keys keep the order of their runs.
    """
    k, done = len(runs), (1,)
    first = [0]
    for r in runs:
        first.append(first[-1] + len(r))
    at = [0] * k
    heads = [(0, r[0], i) if r else done for i, r in enumerate(runs)]
    losers: list[int | None] = [None] * max(k, 1)

    def play(i: int) -> None:
        node = (i + k) >> 1
        while node:
            rival = losers[node]
            if rival is None:
                losers[node] = i
                return
            if heads[rival] < heads[i]:
                losers[node], i = i, rival
            node >>= 1
        losers[0] = i

    for i in range(k):
        play(i)
    order = []
    for _ in range(first[-1]):
        i = losers[0]
        order.append(first[i] + at[i])
        at[i] += 1
        heads[i] = (0, runs[i][at[i]], i) if at[i] < len(runs[i]) else done
        play(i)
    return order


def _keys(captures: pa.StructArray) -> list[tuple]:
    return list(zip(*(captures.field(name).to_pylist() for name in ("url_key", "captured", "record"))))


def _merged(pieces: pa.Table) -> pa.Table:
    """All captures of one shard in order."""
    pieces = pieces.sort_by("archive").combine_chunks()
    runs = [row.values for row in pieces["captures"]]
    order = pa.array(merge_order([_keys(r) for r in runs]), pa.int64())
    captures = pa.concat_arrays(runs).take(order)
    archive = pa.array([a for a, r in zip(pieces["archive"].to_pylist(), runs) for _ in range(len(r))], pa.string()).take(order)
    shard = pieces["shard"][0].as_py()
    columns = [pa.array([shard] * len(captures), pa.int32()), pa.array(range(len(captures)), pa.int32()), archive, *captures.flatten()]
    return pa.Table.from_arrays(columns, ["shard", "place", "archive", *_CAPTURE])


def capture_index(spark: SparkSession, path: str, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per record of the archives in the folder ``path``; ``(shard, place)`` is the order by URL key, time and record.

    Columns: ``shard``, ``place``, ``archive``, ``url_key``, ``captured``, ``record`` (the page's id as
    text), ``url``, ``offset`` (of the record in its archive), ``record_type``, ``payload_bytes``,
    ``payload_digest`` and ``refers_to``.  For responses, size and digest are
    taken from the payload that was read.  Empty archives give no rows.
    """
    runs = saved(_archives(spark, path).mapInArrow(_runs, f"archive string, captures array<struct<{_CAPTURE_SQL.replace(' ', ':').replace(',:', ',')}>>"), "warc-runs")
    total = runs.agg(F.sum(F.size("captures"))).first()[0] or 0
    step = max(shard_rows, -(-total // MAX_SHARDS))
    # One key out of every ``step`` captures of a run cuts the shards; short runs take part by chance.
    marked = F.filter("captures", lambda c, i: F.pmod(i + F.crc32(F.col("archive").cast("binary")), F.lit(step)) == 0)
    marks = runs.select(F.explode(marked).alias("c")).select("c.url_key", "c.captured", "c.record")
    cuts = sorted(tuple(r) for r in marks.collect())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, row in zip(batch.column(0), batch.column(1)):
                keys = _keys(row.values)
                edges = [0, *(bisect_left(keys, c) for c in cuts), len(keys)]
                held = [(s, a, b) for s, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                if held:
                    lists = pa.ListArray.from_arrays([held[0][1], *(b for _, _, b in held)], row.values)
                    yield pa.RecordBatch.from_arrays([pa.array([s for s, _, _ in held], pa.int32()), pa.array([archive.as_py()] * len(held)), lists], ["shard", "archive", "captures"])

    pieces = runs.mapInArrow(cut, "shard int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema))
    return pieces.groupBy("shard").applyInArrow(_merged, f"shard int, place int, archive string, {_CAPTURE_SQL}")
