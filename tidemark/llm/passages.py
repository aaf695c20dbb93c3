"""Passages that repeat across documents, by compact windows.

A text is a sequence of five-word shingles.  Under a hash function, all long
stretches with the same smallest hash belong to one node of the Cartesian tree
over the hashes, so a text has only a few such windows.  Windows of two texts
with the same smallest hash may hold a repeated passage.  Joined over several
hash functions, the intervals give candidates, which are compared shingle by
shingle.

A phrase that many documents use is the smallest hash of many windows.  So a
window meets the first document that has its hash, and also the first one that
has the same text half a passage further left or right.  Where that explains
nothing, the window's text is looked up by its rarest shingles in all documents
that have its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved
from tidemark.llm.words import hash_words, mix, shingles, slices, utf8

WIDTH = 5
LEVELS = 10
SAMPLED = 64
CROWD = 4096
MOST_CROWDS = 100_000
PARTS = 1024


def compact_windows(tokens: np.ndarray, counts: np.ndarray, least: int, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of at least ``least`` tokens: centre, first, last (positions in all texts together) and smallest hash.

    A window is the widest stretch in a text whose smallest hash is that of its
    centre, the leftmost if several are equal.
    """
    at = np.arange(len(tokens)) + np.repeat(np.arange(len(counts)), counts) + 1
    size = len(tokens) + len(counts) + 1
    bits = np.uint64(int(size).bit_length())
    hashed = mix(tokens + np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) | np.uint64(1 << 63)
    rows = np.zeros(size + (2 << LEVELS), np.uint64)  # zero ends a text
    rows[at] = (hashed >> bits << bits) | at.astype(np.uint64)
    smallest = [rows]
    for k in range(LEVELS):
        row = smallest[-1].copy()
        np.minimum(row[: -(1 << k)], row[1 << k :], out=row[: -(1 << k)])
        smallest.append(row)
    k = min(LEVELS, least.bit_length() - 1)
    lowest = np.minimum(smallest[k][: size - least + 1], smallest[k][least - (1 << k) : size - (1 << k) + 1]) if size > least else rows[:0]
    centre = np.unique(lowest[lowest > 0] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    own, last, first = rows[centre], centre.copy(), centre.copy()
    for levels in (range(LEVELS, LEVELS + 1), range(LEVELS - 1, -1, -1)):
        for k in levels:
            while True:
                more = smallest[k][last + 1] > own
                last[more] += 1 << k
                if k < LEVELS or not more.any():
                    break
            while True:
                start = first - (1 << k)
                more = (start > 0) & (smallest[k][np.maximum(start, 0)] > own)
                first[more] -= 1 << k
                if k < LEVELS or not more.any():
                    break
    back = np.zeros(size, np.int64)
    back[at] = np.arange(len(tokens))
    return back[centre], back[first], back[last], hashed[back[centre]]


def alike_stretches(own: np.ndarray, other: np.ndarray, least: int, share: float) -> list[tuple[int, int]]:
    """Longest stretches of ``own`` of at least ``least`` tokens of which ``share`` or more occur in ``other``: first, and last + 1.

    Ends that don't occur in ``other`` are left out as far as ``least`` allows.
    """
    found, open_ = [], [(0, len(own))]
    same = np.isin(own, other)
    total = np.concatenate([[0.0], np.cumsum(same - share)])
    while open_:
        start, stop = open_.pop()
        if stop - start < least:
            continue
        part = total[start : stop + 1]
        first = np.searchsorted(-np.minimum.accumulate(part), -part - 1e-6)  # the earliest start for each end
        length = np.arange(len(part)) - first
        last = int(length.argmax())
        if length[last] < least:
            continue
        first, last = start + int(first[last]), start + last
        hits = first + np.flatnonzero(same[first:last])
        if len(hits):
            last = max(int(hits[-1]) + 1, first + least)
            first = min(int(hits[0]), last - least)
        found.append((first, last))
        open_ += [(start, first), (last, stop)]
    return sorted(found)


def surroundings(tokens: np.ndarray, centre: np.ndarray, begin: np.ndarray, end: np.ndarray, reach: int) -> np.ndarray:
    """Half the bits of the token ``reach`` before each centre, then of the one as far behind it; zero outside its text."""
    left, right = centre - reach, centre + reach
    before = np.where(left >= begin, tokens[np.maximum(left, 0)], np.uint64(0))
    behind = np.where(right < end, tokens[np.minimum(right, len(tokens) - 1)], np.uint64(0))
    return (before >> np.uint64(32) << np.uint64(32)) | (behind >> np.uint64(32))


def longest_run(least: int, share: float) -> int:
    """Shingles that two passages have in common in a row, at least, if ``share`` or more of all are.

    Between two such runs a word differs, which takes ``WIDTH - 1`` shingles or more.
    """
    missing = [(n, int((1 - share) * n + 1e-6)) for n in range(least, 2 * least)]
    return max(1, min(-(-(n - m) // (m // (WIDTH - 1) + 1)) for n, m in missing))


def rarest(at: np.ndarray, rank: np.ndarray, least: int, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of the lowest ``rank`` in every run that two passages have in common at least, and which may be in a repeated one.

    ``at`` has the places, in order, of the shingles that other texts have too.
    A repeated passage has so many of them that few others stand between.
    """
    run = longest_run(least, share)
    low = int(at[0]) - least
    rows = np.full(int(at[-1]) - low + least + 1, np.iinfo(np.int64).max)
    rows[at - low] = rank
    known = np.concatenate([[0], np.cumsum(rows < np.iinfo(np.int64).max)])
    dense = np.flatnonzero(known[least:] - known[:-least] >= least - int((1 - share) * (2 * least - 1) + 1e-6))
    inside = np.zeros(len(rows) + 1, np.int64)
    np.add.at(inside, dense, 1)
    np.add.at(inside, dense + least, -1)
    whole = np.flatnonzero(known[run:] - known[:-run] == run)
    taken = np.unique(whole + np.lib.stride_tricks.sliding_window_view(rows, run)[whole].argmin(axis=1))
    return taken + low, np.cumsum(inside)[taken] > 0


def chained(key: np.ndarray, at: np.ndarray, asks: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the same key less than ``gap`` apart as one stretch: key, first, last, and whether any of them ``asks``.

    A text that says one word over and over has the same shingle at every place.
    """
    order = np.lexsort((at, key))
    key, at, asks = key[order], at[order], asks[order]
    new = np.ones(len(at), bool)
    new[1:] = (key[1:] != key[:-1]) | (at[1:] - at[:-1] >= gap)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(at))[: len(begin)]
    asked = np.concatenate([[0], np.cumsum(asks)])
    return key[begin], at[begin], at[end - 1], asked[end] > asked[begin]


def _meetings(found: DataFrame, crowds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every window with the earlier windows that it is compared with, as ``head``, and all windows with a shared value.

    The windows are dealt by value once, and those of a single document go no
    further.  ``crowds`` lists values with so many windows that one task
    shouldn't get them all: these meet within parts of the documents, and then
    the first ones of all parts meet.  In the second table, ``more`` tells that a
    window may have further partners.
    """
    place = F.struct("id", "centre", "first", "last")
    sides = {"left": F.shiftright("context", 32), "right": F.col("context").bitwiseAND(0xFFFFFFFF)}

    def first(*keys: Column) -> Column:
        return F.min(place).over(Window.partitionBy("value", "part", *keys))

    marked = found.join(F.broadcast(crowds.select("value", F.lit(True).alias("crowded"))), "value", "left").withColumn("crowded", F.coalesce("crowded", F.lit(False)))
    marked = marked.withColumn("part", F.when(F.col("crowded"), F.pmod(F.xxhash64("id", "centre"), F.lit(1 << 20))).otherwise(0))
    group = Window.partitionBy("value", "part")
    shared = marked.withColumns({"low": F.min("id").over(group), "high": F.max("id").over(group), "more": F.col("crowded") | (F.count("*").over(group) > 2)}).where("crowded or low < high")
    heads = F.when(~F.col("crowded"), F.array_distinct(F.array(first(), first(sides["left"]), first(sides["right"]))))
    shared = shared.withColumn("heads", heads).select(*found.columns, "crowded", "more", F.posexplode_outer("heads").alias("nth", "head"))
    shared = saved(shared.where("crowded or id > head.id"), "shared-windows")
    keys = [F.xxhash64("value"), *(F.xxhash64("value", F.lit(name), side) for name, side in sides.items())]
    crowded = shared.where("crowded").drop("head").withColumn("key", F.explode(F.array(*keys)))
    crowded = crowded.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    within = crowded.withColumn("head", F.min(place).over(Window.partitionBy("key", "part")))
    across = within.where("id = head.id").withColumn("head", F.min(place).over(Window.partitionBy("key")))
    spread = within.union(across).where("id > head.id")
    return shared.where("not crowded").select(*found.columns, "head").union(spread.select(*found.columns, "head")), shared


def _spans(listed: pa.ListScalar) -> list[tuple[int, int]]:
    return list(zip(*(x.to_pylist() for x in listed.values.flatten()))) if listed.is_valid else []


def around(functions: np.ndarray, first: np.ndarray, last: np.ndarray, size: int, least: int, support: int) -> np.ndarray:
    """At which of ``size`` places ``least`` in a row begin that are all in windows of ``support`` hash functions."""
    covered = np.zeros(size, np.int64)
    for one in np.unique(functions):
        edge = np.zeros(size + 1, np.int64)
        np.add.at(edge, first[functions == one], 1)
        np.add.at(edge, last[functions == one] + 1, -1)
        covered += np.cumsum(edge)[:-1] > 0
    known = np.concatenate([[0], np.cumsum(covered >= support)])
    return known[least:] - known[:-least] == least


def unexplained(value: np.ndarray, centre: np.ndarray, first: np.ndarray, last: np.ndarray, told: list[tuple[int, int]], least: int, function: int, support: int) -> np.ndarray:
    """Which windows of a text may hold a passage outside those ``told``: ``support`` hash functions have windows around it.

    The bits ``function`` of a value tell its hash function.
    """
    free = np.ones(len(value), bool)
    for start, stop in told:
        free &= (centre < start) | (centre > stop)
    whole = np.concatenate([[0], np.cumsum(around(value[free] & function, first[free], last[free], int(last.max()) + 1, least, support))])
    free &= last - first + 1 >= least
    free[free] = whole[last[free] - least + 2] > whole[first[free]]
    return free


def _further_candidates(plain: DataFrame, shared: DataFrame, found: DataFrame, least: int, share: float, function: int, support: int) -> DataFrame:
    """Stretches of text around what no passage in ``found`` covers, with those of all earlier documents that may be alike.

    Only text is looked at where windows of ``support`` hash functions are shared.
    Its shingles are counted, and two documents are compared if they have the
    rarest one of a run in common, as all similar passages do.
    """
    reach = 2 * least - 2
    told = found.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.expr(f"struct(first_word as first, first_word + n_words - {WIDTH} as last)")).alias("told"))
    once = shared.where("crowded or nth = 0")
    near = [F.expr(f"greatest(first, centre - {reach})").alias("first"), F.expr(f"least(last, centre + {reach})").alias("last")]
    texts = once.groupBy("id").agg(F.collect_list(F.struct("value", "centre", *near, F.col("more").cast("int").alias("more"))).alias("windows"))

    def open_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [np.zeros(0, np.int64)]
            for windows, told in zip(b.column(1), b.column(2)):
                value, centre, first, last, more = (x.to_numpy() for x in windows.values.flatten())
                if more.any():
                    rows.append(value[unexplained(value, centre, first, last, _spans(told), least, function, support)])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(rows)))], ["value"])

    values = texts.join(told, "id", "left").mapInArrow(open_values, "value long").distinct()
    places = once.join(values, "value").select(F.col("value").bitwiseAND(function).alias("kind"), F.explode(F.array(F.struct("id", "centre", "first", "last"), "head")).alias("place")).where("place is not null")
    places = places.selectExpr("place.id", "kind", f"greatest(place.first, place.centre - {reach}) as start", f"least(place.last, place.centre + {reach}) as stop")
    places = places.groupBy("id").agg(F.collect_set(F.struct("kind", "start", "stop")).alias("places"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            tokens, counts = _tokens(utf8(b.column(1)))
            begin, edge = np.cumsum(counts) - counts, np.zeros(len(tokens) + 1, np.int64)
            text = np.repeat(np.arange(len(counts)), pc.list_value_length(b.column(2)).to_numpy())
            kind, start, stop = (x.to_numpy() for x in b.column(2).flatten().flatten())
            inside = stop < counts[text]  # rows with the same id may have other texts
            whole = np.flatnonzero(around(kind[inside], (begin[text] + start)[inside], (begin[text] + stop)[inside], len(tokens), least, support))
            np.add.at(edge, whole, 1)
            np.add.at(edge, whole + least, -1)
            at = np.flatnonzero(np.cumsum(edge)[:-1])
            text = np.searchsorted(begin + counts, at, "right")
            yield pa.RecordBatch.from_arrays([pa.array(tokens[at].view(np.int64)), b.column(0).take(pa.array(text)), pa.array((at - begin[text]).astype(np.int32))], ["shingle", "id", "at"])

    group = Window.partitionBy("shingle")
    counted = plain.join(places, "id").mapInArrow(read, "shingle long, id long, at int").withColumns({"low": F.min("id").over(group), "high": F.max("id").over(group), "often": F.count("*").over(group)})
    texts = counted.where("low < high").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "often", "shingle"))).alias("shingles"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = [[np.zeros(0, np.int64)] * 4 + [np.zeros(0, bool)]]
            for i in range(len(b)):
                at, often, shingle = (x.to_numpy().astype(np.int64) for x in b.column(1)[i].values.flatten())
                at, first = np.unique(at, return_index=True)
                shingle = shingle[first]
                taken, asks = rarest(at, (np.minimum(often[first], (1 << 20) - 1) << 42) | (shingle >> 22 & (1 << 42) - 1), least, share)
                for start, stop in _spans(b.column(2)[i]):
                    asks &= (taken < start) | (taken > stop)
                key, first, last, asks = chained(shingle[np.searchsorted(at, taken)], taken, asks, least)
                rows.append([key, np.full(len(key), b.column(0)[i].as_py()), first, last, asks])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], ["shingle", "id", "first", "last", "asks"])

    keys = saved(texts.join(told, "id", "left").mapInArrow(pick, "shingle long, id long, first long, last long, asks boolean"), "rare-shingles")
    met = keys.where("asks").alias("x").join(keys.alias("y").hint("merge"), F.expr("x.shingle = y.shingle and x.id > y.id"))
    met = met.groupBy(F.col("x.id").alias("id"), F.col("y.id").alias("other"), F.expr("round((y.first - x.first) / 16)").alias("way"))
    ends = [F.expr(f"cast({end} as int)").alias(name) for name, end in {
        "start": f"greatest(min(x.first) - {reach}, 0)", "stop": f"max(x.last) + {reach}", "other_start": f"greatest(min(y.first) - {reach}, 0)", "other_stop": f"max(y.last) + {reach}",
    }.items()]
    return saved(met.agg(*ends).drop("way"), "further-candidates")


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    tokens, _, counts = shingles(*hash_words(texts), WIDTH)
    return tokens, counts


def _compared(plain: DataFrame, candidates: DataFrame, least: int, share: float) -> DataFrame:
    """The passages that candidates have in common, compared shingle by shingle.

    Each candidate's own text goes straight to the other document's stretch, which
    is cut once for all who ask for it.
    """
    place = "id long, start int, stop int, other long, other_start int, other_stop int"
    others = candidates.select("other", "other_start", "other_stop").distinct().selectExpr("other as id", "other_start as start", "other_stop as stop", *(f"cast(null as {t}) as {c}" for c, t in (("other", "long"), ("other_start", "int"), ("other_stop", "int"))))
    asked = candidates.select(others.columns).union(others).groupBy("id").agg(F.collect_list(F.struct(*others.columns[1:])).alias("asked"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        names = ["id", "start", "stop", "other", "other_start", "other_stop", "tokens"]
        before = None
        for b in slices(batches, 1):
            texts = utf8(b.column(1))
            tokens, counts = _tokens(texts)
            tokens, begin = (tokens >> np.uint64(32)).astype(np.uint32), np.cumsum(counts) - counts
            rows, size = [], 0
            for i, text, at, n, places in zip(b.column(0).to_pylist(), texts, begin, counts, b.column(2)):
                if (i, text) == before:  # a repeated row
                    continue
                before = i, text
                for start, stop, *other in zip(*(x.to_pylist() for x in places.values.flatten())):
                    rows.append((i, start, stop, *other, tokens[at + start : at + min(stop + 1, n)].tobytes()))
                    size += len(rows[-1][-1])
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    stretches = saved(plain.join(asked, "id").mapInArrow(cut, f"{place}, tokens binary"), "passage-tokens")
    theirs = stretches.where("other is null").selectExpr("id as other", "start as other_start", "stop as other_stop", "tokens as other_tokens")
    both = stretches.where("other is not null").join(theirs, ["other", "other_start", "other_stop"]).select("id", "start", "other", "other_start", "tokens", "other_tokens")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "tokens"):
            rows = []
            for i, start, other, other_start, own, theirs in zip(*(c.to_pylist() for c in b.columns)):
                for first, stop in alike_stretches(np.frombuffer(own, np.uint32), np.frombuffer(theirs, np.uint32), least, share):
                    rows.append((i, start + first, stop - first + WIDTH - 1, other, other_start))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 5)], ["doc_id", "first_word", "n_words", "other_doc_id", "other_first_word"])

    return both.mapInArrow(verify, "doc_id long, first_word long, n_words long, other_doc_id long, other_first_word long").distinct()


def _widest(further: DataFrame, found: DataFrame) -> DataFrame:
    """One row for each passage in ``further`` that is not within another one of the same document, here or in ``found``."""
    place, end = ["doc_id", "first_word", "n_words"], F.col("first_word") + F.col("n_words")
    one = saved(further.groupBy(place).agg(F.min(F.struct("other_doc_id", "other_first_word")).alias("other")), "further-passages")
    known = found.select(*place, F.lit(None).cast("struct<other_doc_id: long, other_first_word: long>").alias("other")).distinct()
    before = Window.partitionBy("doc_id").orderBy("first_word", F.desc("n_words"), F.col("other").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    widest = one.union(known.join(one.select("doc_id").distinct(), "doc_id", "left_semi")).withColumn("reached", F.max(end).over(before))
    return widest.where(F.col("other").isNotNull() & (F.col("reached").isNull() | (F.col("reached") < end))).select(*place, "other.*")


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 50, share: float = 0.8, hashes: int = 4, support: int = 2) -> DataFrame:
    """Passages of at least ``words`` words that also stand, exactly or nearly, in an earlier document.

    Returns doc_id, first_word (from 0), n_words, an earlier document with the
    passage as other_doc_id, and where the compared stretch begins there as
    other_first_word.  At least ``share`` of
    a passage's five-word shingles occur in the other document's stretch.  A pair
    of documents is compared where windows of at least ``support`` of the
    ``hashes`` hash functions agree.  It is first compared with the first documents
    that have its signature, alone and together with what stands half a passage
    before or behind it.  What these don't explain is compared with all other earlier
    documents, so a passage is found or overlaps one that is.

    A null text is empty.  Documents with a null id take no part; rows with the
    same id count as one document.  A document that repeats itself isn't
    reported.  An empty table gives an empty result.
    """
    least = words - WIDTH + 1
    plain = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            tokens, counts = _tokens(utf8(b.column(1)))
            ids, end = b.column(0).to_numpy(), np.cumsum(counts)
            begin = end - counts
            for salt in range(hashes):
                centre, first, last, value = compact_windows(tokens, counts, least, salt + 1)
                if not len(centre):
                    continue
                text = np.searchsorted(end, centre, "right")
                context = surroundings(tokens, centre, begin[text], end[text], (least - 1) // 2)
                places = [(x - begin[text]).astype(np.int32) for x in (centre, first, last)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in ((mix(value + np.uint64(salt)) << bits | np.uint64(salt)).view(np.int64), ids[text], *places, context.view(np.int64))], names)

    bits = np.uint64(hashes.bit_length())  # at the end of a value, for its hash function
    names = ["value", "id", "centre", "first", "last", "context"]
    schema = "value long, id long, centre int, first int, last int, context long"
    sample = plain.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED)) == 0).mapInArrow(windows, schema)
    crowds = sample.groupBy("value").count().where(F.col("count") * SAMPLED >= CROWD).orderBy(F.desc("count"), "value").limit(MOST_CROWDS)
    meetings, shared = _meetings(plain.mapInArrow(windows, schema), crowds)
    pairs = meetings.select(
        "value", "id", F.col("head.id").alias("other"), F.expr("head.centre - centre").alias("shift"),
        F.expr("centre - least(centre - first, head.centre - head.first)").alias("start"), F.expr("centre + least(last - centre, head.last - head.centre)").alias("stop"),
    ).where(F.expr("stop - start + 1") >= least)
    candidates = pairs.groupBy("id", "other", F.round(F.col("shift") / 16).alias("way")).agg(
        F.count_distinct("value").alias("agree"), F.min("start").alias("start"), F.max("stop").alias("stop"), F.min(F.expr("start + shift")).alias("other_start"), F.max(F.expr("stop + shift")).alias("other_stop")
    ).where(F.col("agree") >= support)
    candidates = saved(candidates.drop("way", "agree"), "passage-candidates")
    found = saved(_compared(plain, candidates, least, share), "passages")
    further = _compared(plain, _further_candidates(plain, shared, found, least, share, (1 << int(bits)) - 1, support), least, share)
    return found.union(_widest(further, found))
