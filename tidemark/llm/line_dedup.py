"""Incremental, reversible removal of lines that repeat across documents.

An index keeps three tables.  ``references`` has every document's line keys and
is exact.  ``filters`` has one cuckoo filter per shard of the keys, which tells
cheaply whether a key may have been seen before.  ``counts`` has the exact number
of references, and the smallest document, of those keys that a filter has found
a second time; most lines occur once and never get there.  Inserting or deleting
documents recounts only the keys they touch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.cuckoo import CuckooFilter, build
from tidemark.llm.tables import free_name, saved, text_or_empty
from tidemark.llm.words import utf8

LAST_ID = 2**63 - 1
WHITE = b" \t\n\x0b\x0c\r"
KEYS_PER_SHARD = 1 << 15
COUNTS = "shard int, high long, low long, refs long, first_doc long"


def line_key(line: bytes, least: int) -> bytes | None:
    """Digest of a line stripped of ASCII white space and with A-Z lower-cased.

    None if fewer than ``least`` characters are left.
    """
    line = line.strip(WHITE)
    if len(line) < least or len(line) < 4 * least and len(line.decode("utf-8", "replace")) < least:
        return None
    return blake2b(line.lower(), digest_size=16).digest()


def line_references(docs: DataFrame, id_column: str, text_column: str, least: int) -> DataFrame:
    """One row per document: its id and, for every line, both halves of its key (0, 0 for a line without one)."""
    no_key = bytes(16)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lines = [t.split(b"\n") for t in utf8(b.column(1))]
            found = np.frombuffer(b"".join(line_key(x, least) or no_key for t in lines for x in t), np.int64).reshape(-1, 2)
            offsets = pa.array(np.cumsum([0, *map(len, lines)]), pa.int32())
            halves = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(found[:, i]))) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([b.column(0), *halves], ["doc_id", "high", "low"])

    plain = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(LAST_ID)).alias("doc_id"), F.col(text_column).cast("string"))
    return plain.mapInArrow(keys, "doc_id long, high array<long>, low array<long>")


def _combined(references: DataFrame, shards: int) -> DataFrame:
    """Partial counts of every key, so that a very common line travels once per batch of documents."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            docs = np.repeat(b.column(0).to_numpy(), b.column(1).value_lengths().to_numpy())
            rows = pd.DataFrame({"high": b.column(1).flatten().to_numpy(), "low": b.column(2).flatten().to_numpy(), "doc": docs})
            rows = rows[(rows["high"] != 0) | (rows["low"] != 0)].groupby(["high", "low"], as_index=False)["doc"].agg(["size", "min"])
            shard = (rows["high"] % shards).astype("int32")
            yield pa.RecordBatch.from_arrays([pa.array(x, from_pandas=True) for x in (shard, rows["high"], rows["low"], rows["size"], rows["min"])], ["shard", "high", "low", "refs", "first_doc"])

    return references.mapInArrow(combine, COUNTS)


def _hashes(rows: pd.DataFrame) -> np.ndarray:
    return rows["low"].to_numpy(np.int64).view(np.uint64)


def _sift(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    """Pass a shard's new keys through its filter.

    Keys seen for the first time enter the filter and need no count.  What the
    filter takes for a repeat is counted exactly; ``older`` marks keys that may
    stand in earlier documents too, and those enter no filter yet.
    """
    shard = int((new if len(new) else old)["shard"].iloc[0])
    sieve = CuckooFilter.from_bytes(old["filter"].iloc[0]) if len(old) else None
    hashes = _hashes(new)
    older = sieve.contains(hashes) if sieve else np.zeros(len(new), bool)
    entry = (sieve or CuckooFilter(len(new))).entry(hashes)
    again = older | pd.Series(entry).duplicated(keep=False).to_numpy() | (new["refs"].to_numpy() > 1)
    exact = new[again].assign(older=older[again]).groupby(["high", "low"], as_index=False).agg({"refs": "sum", "first_doc": "min", "older": "max"})
    first = np.concatenate([hashes[~again], _hashes(exact[~exact["older"].astype(bool)])])
    sieve = _with(sieve, first, old["keys"].iloc[0] if len(old) else 0)
    row = pd.DataFrame({"filter": [sieve.to_bytes() if sieve else None], "keys": [len(first) + (int(old["keys"].iloc[0]) if len(old) else 0)]})
    kinds = {"shard": "int32", "filter": "object", "keys": "Int64", "high": "Int64", "low": "Int64", "refs": "Int64", "first_doc": "Int64", "older": "boolean"}
    return pd.concat([x.assign(shard=shard).reindex(columns=list(kinds)).astype(kinds) for x in (row, exact)])


def _with(sieve: CuckooFilter | None, hashes: np.ndarray, held: int) -> CuckooFilter | None:
    """The filter with more keys; None if they don't fit, and it must be built anew from all keys."""
    if sieve is None:
        return build(hashes, KEYS_PER_SHARD)
    room = sieve.table.size * 0.9 - held
    return sieve if len(hashes) <= room and sieve.insert(hashes) else None


@dataclass(frozen=True)
class LineIndex:
    """The lines of a set of documents; ``insert`` and ``delete`` return a new index."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    least: int = 10

    def insert(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> LineIndex:
        """Add documents; their ids must be new to the index."""
        new = saved(line_references(docs, id_column, text_column, self.least), "line-references")
        sifted = saved(_by_shard(_combined(new, self.shards), self.filters, _sift), "line-counts")
        repeats = sifted.where("high IS NOT NULL")
        references = self.references.unionByName(new)
        older = repeats.where("older").select("shard", "high", "low", "refs")
        if older.isEmpty():
            counts = self.counts.unionByName(repeats.select(self.counts.columns))
            return self._rebuilt(references, counts, sifted.where("keys IS NOT NULL").select("shard", "filter", "keys"))
        total = saved(_recount(references, older), "line-recounts")
        counts = self.counts.join(older, ["high", "low"], "left_anti").select(self.counts.columns)
        counts = counts.unionByName(repeats.where("NOT older").select(self.counts.columns)).unionByName(total)
        fresh = total.join(older.withColumnRenamed("refs", "own"), ["shard", "high", "low"]).where("refs = own").select("shard", "high", "low")
        filters = sifted.where("keys IS NOT NULL").select("shard", "filter", "keys")
        return self._rebuilt(references, counts, _change(filters, fresh, 1))

    def delete(self, ids: DataFrame) -> LineIndex:
        """Take documents out again; ``ids`` has their ids in its first column."""
        gone = ids.select(F.coalesce(F.col(ids.columns[0]).cast("long"), F.lit(LAST_ID)).alias("doc_id")).distinct()
        references = saved(self.references.join(gone, "doc_id", "left_anti"), "line-references")
        touched = saved(_keys(self.references.join(gone, "doc_id", "left_semi"), self.shards).select("shard", "high", "low").distinct(), "line-keys")
        total = saved(_recount(references, touched), "line-recounts")
        counts = self.counts.join(touched, ["high", "low"], "left_anti").select(self.counts.columns).unionByName(total)
        unused = touched.join(total, ["shard", "high", "low"], "left_anti")
        return self._rebuilt(references, counts, _change(self.filters, unused, -1))

    def _rebuilt(self, references: DataFrame, counts: DataFrame, filters: DataFrame) -> LineIndex:
        """The index with these tables; filters that ran full are built anew from their exact keys."""
        filters = saved(filters, "line-filters")
        full = filters.where("filter IS NULL").select("shard")
        if not full.isEmpty():
            keys = _keys(references, self.shards).join(full, "shard", "left_semi").select("shard", "high", "low").distinct()
            anew = keys.groupBy("shard").applyInPandas(lambda k: pd.DataFrame({"shard": k["shard"].iloc[:1], "filter": [build(_hashes(k), 2 * len(k)).to_bytes()], "keys": [len(k)]}), filters.schema)
            filters = saved(filters.where("filter IS NOT NULL").unionByName(anew), "line-filters")
        return LineIndex(references, counts, filters, self.shards, self.least)


def _by_shard(new: DataFrame, old: DataFrame, work: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    schema = "shard int, filter binary, keys long, high long, low long, refs long, first_doc long, older boolean"
    return new.groupBy("shard").cogroup(old.groupBy("shard")).applyInPandas(work, schema)


def _change(filters: DataFrame, keys: DataFrame, by: int) -> DataFrame:
    """The filters with distinct keys added (``by`` 1) or removed (``by`` -1)."""

    def work(old: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        if len(changed) and len(old) and old["filter"].iloc[0] is not None:
            sieve, hashes = CuckooFilter.from_bytes(old["filter"].iloc[0]), _hashes(changed)
            if by < 0:
                sieve.delete(hashes)
            else:
                sieve = _with(sieve, hashes, int(old["keys"].iloc[0]))
            old = old.assign(filter=[sieve.to_bytes() if sieve else None], keys=old["keys"] + by * len(changed))
        return old

    return filters.groupBy("shard").cogroup(keys.groupBy("shard")).applyInPandas(work, filters.schema)


def _keys(references: DataFrame, shards: int) -> DataFrame:
    """One row per line that has a key: shard, high, low, doc_id and position (from 0)."""
    lines = references.select("doc_id", F.posexplode(F.arrays_zip("high", "low")).alias("position", "key"))
    rows = lines.select("doc_id", "position", "key.high", "key.low").where("high != 0 OR low != 0")
    return rows.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))


def _recount(references: DataFrame, keys: DataFrame) -> DataFrame:
    """Exact counts of the given keys over all references; keys without any are left out."""
    lines = references.select("doc_id", F.explode(F.arrays_zip("high", "low")).alias("key")).select("doc_id", "key.high", "key.low")
    found = lines.join(keys.select("shard", "high", "low"), ["high", "low"])
    return found.groupBy("shard", "high", "low").agg(F.count("*").alias("refs"), F.min("doc_id").alias("first_doc"))


def empty_index(docs: DataFrame, shards: int, least: int = 10) -> LineIndex:
    """An index without documents, for keys dealt over ``shards`` filters."""
    make = lambda schema: docs.sparkSession.createDataFrame([], schema)
    return LineIndex(make("doc_id long, high array<long>, low array<long>"), make(COUNTS), make("shard int, filter binary, keys long"), shards, least)


def without_repeats(docs: DataFrame, index: LineIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs``, all of them in the index, with each repeated line only in the smallest id that holds it.

    The text changes in place; ``n_lines`` and ``n_dropped`` follow the other
    columns (with underscores if those names are taken).
    """
    repeats = index.counts.select("high", "low", "first_doc")
    key, lost = free_name(docs, "line_doc_id"), free_name(docs, "lost_lines")
    rows = _keys(index.references, index.shards).select("doc_id", "position", "high", "low")
    dropped = rows.join(repeats, ["high", "low"]).where("doc_id > first_doc").groupBy(F.col("doc_id").alias(key)).agg(F.collect_set("position").alias(lost))
    n_lines, n_dropped, lines = free_name(docs, "n_lines"), free_name(docs, "n_dropped"), free_name(docs, "lines")
    joined = docs.join(dropped, F.coalesce(docs[id_column].cast("long"), F.lit(LAST_ID)) == dropped[key], "left")
    split = joined.withColumn(lines, F.split(text_or_empty(F.col(text_column)), "\n", -1))
    kept = F.concat_ws("\n", F.filter(lines, lambda _, i: ~F.array_contains(lost, i)))
    return split.select(
        *(F.when(F.col(lost).isNull(), text_or_empty(F.col(c))).otherwise(kept).alias(c) if c == text_column else F.col(c) for c in docs.columns),
        F.size(lines).cast("long").alias(n_lines),
        F.coalesce(F.size(lost), F.lit(0)).cast("long").alias(n_dropped),
    )


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 10) -> DataFrame:
    """Remove lines that repeat across documents, in one go.

    A line's key is the line without ASCII white space at its ends and with A-Z
    lower-cased.  Keys of at least ``least`` characters that several documents
    hold stay in the one with the smallest id only; all other lines stay.
    Returns ``docs`` with the new text, ``n_lines`` (before) and ``n_dropped``.

    A null text is one empty line.  A null id counts as the largest.  Rows with
    the same id are one document and keep their lines alike.  An empty table
    gives an empty table.
    """
    least_shards = 1 + docs.select(id_column).count() * 8 // KEYS_PER_SHARD
    return without_repeats(docs, empty_index(docs, least_shards, least).insert(docs, id_column, text_column), id_column, text_column)
