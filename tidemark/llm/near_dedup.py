"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A document is its set of five-word shingles, each weighted by how often it
occurs and by how rare its words are.  Improved consistent weighted sampling
picks shingles such that two documents pick alike with the probability of their
weighted Jaccard similarity.  A few picks together make a band; documents that
share a band are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.mixing import numbered
from tidemark.llm.tables import free_name, saved
from tidemark.llm.words import hash_words, mix, shingles, slices, utf8

LEVELS = 12
LEVEL_BITS = 6
LEVEL_MASK = np.uint64((1 << LEVEL_BITS) - 1)
VALUE_MASK = np.uint64((1 << 48) - 1)
CHUNK = 256
HEADS = 8


@dataclass(frozen=True)
class Rarity:
    """How rare words are, from 0 (in every document) to ``LEVELS`` (in fewer than one in ``1 / share``)."""

    words: np.ndarray
    levels: np.ndarray

    def of(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), LEVELS)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.levels[at], LEVELS)


def word_rarity(texts: DataFrame, share: float) -> Rarity:
    """Inverse document frequencies, on a scale, of the words in at least ``share`` of all texts.

    All words of all texts are counted.  At most (mean number of distinct words
    of a text) / ``share`` words are that common, and only they are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 0):
            words, counts = hash_words(utf8(b.column(0)))
            order = np.lexsort((np.repeat(np.arange(len(counts)), counts), words))
            words, text = words[order], np.repeat(np.arange(len(counts)), counts)[order]
            new = np.ones(len(words), bool)
            new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
            word, docs = np.unique(words[new], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(docs)], ["word", "docs"])

    total = texts.count()
    common = texts.mapInArrow(count, "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= total * share).toPandas()
    words, order = np.unique(common["word"].to_numpy(np.int64).view(np.uint64), return_index=True)
    idf = np.log(total / common["docs"].to_numpy(float)[order]) / np.log(1 / share)
    return Rarity(words, np.rint(idf * LEVELS).astype(np.int64))


def weigh(values: np.ndarray) -> np.ndarray:
    """Weight of each shingle entry: occurrences times one half to one by the rarity of its words."""
    return (values >> np.uint64(48)) * (0.5 + (values & LEVEL_MASK) / (2.0 * 5 * LEVELS))


def vectors(texts: list[bytes], rarity: Rarity) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shingle entries of all texts, their number for each, and a digest of each text's words.

    An entry has, from the top, 16 bits of occurrences (at most 65,535), 42 bits
    of the shingle's hash and 6 bits of its rarity.  A text's entries are sorted
    by the lower 48 bits.
    """
    words, counts = hash_words(texts)
    hashed, starts, n = shingles(words, counts, 5)
    rare = np.concatenate([[0], np.cumsum(rarity.of(words))])
    ends = np.minimum(starts + 5, np.repeat(np.cumsum(counts), n))
    text = np.repeat(np.arange(len(texts)), n)
    value = (hashed >> np.uint64(22) << np.uint64(LEVEL_BITS)) | (rare[ends] - rare[starts]).astype(np.uint64)
    order = np.lexsort((value, text)) if len(texts) > 1 << 16 else np.argsort((text.astype(np.uint64) << np.uint64(48)) | value)
    value, text = value[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (text[1:] != text[:-1])])) if len(value) else np.zeros(0, np.int64)
    times = np.minimum(np.diff(np.append(first, len(value))), 0xFFFF).astype(np.uint64)
    place = mix(words + np.arange(len(words), dtype=np.uint64) - np.repeat(np.cumsum(counts) - counts, counts).astype(np.uint64))
    digest = np.stack([_sums(place, counts), _sums(mix(place), counts)], axis=1)
    return value[first] | (times << np.uint64(48)), np.bincount(text[first], minlength=len(texts)), digest


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    end = np.cumsum(counts)
    return total[end] - total[end - counts]


def _samples(values: np.ndarray, starts: np.ndarray, salt: int) -> np.ndarray:
    """One improved consistent weighted sample of every segment of entries."""
    base = mix((values & VALUE_MASK) + np.uint64(salt * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    more = mix(base)
    unit = lambda h, shift, bits: (((h >> np.uint64(shift)) & np.uint64((1 << bits) - 1)) + 0.5) / (1 << bits)
    r = -np.log(unit(base, 0, 32) * unit(base, 32, 32))
    c = -np.log(unit(more, 0, 24) * unit(more, 24, 24))
    beta = unit(more, 48, 16)
    t = np.floor(np.log(weigh(values)) / r + beta)
    rank = np.log(c) - r * (t - beta + 1)
    lowest = np.minimum.reduceat(rank, starts)
    segment = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(values))))
    hit = np.flatnonzero(rank == lowest[segment])
    first = hit[np.unique(segment[hit], return_index=True)[1]]
    return mix((values[first] & VALUE_MASK) + mix(t[first].astype(np.int64).view(np.uint64)))


def band_keys(values: np.ndarray, counts: np.ndarray, bands: int, rows: int, small: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of all texts, and the text of each.

    A text of many shingles is cut into ``bands`` parts by shingle hash, and each
    part gives a band, so every shingle is sampled ``rows`` times only.  A text
    of fewer than ``1.5 * small`` shingles gives every band from all of them;
    from ``small`` on both kinds are made.  Repeats count, as they do for the
    similarity: the lengths of texts that are 0.8 similar differ by a factor of
    1.5 at most, so they share a kind.  A text with much of its weight in one
    part, by a few shingles that repeat often, gives bands from all shingles too.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    part = (((values & VALUE_MASK) >> np.uint64(28)) * np.uint64(bands) >> np.uint64(20)).astype(np.int64)
    length = np.bincount(text, values >> np.uint64(48), len(counts))
    weights = np.bincount(text * bands + part, weigh(values), len(counts) * bands).reshape(-1, bands)
    heaviest = weights.max(axis=1, initial=0) / np.maximum(weights.sum(axis=1), 1e-9)  # differs by 0.2 at most between similar texts
    large = ((length >= small) & (heaviest < 2 / bands + 0.25))[text]
    group, own = (text * bands + part)[large], values[large]
    few = ((length < 1.5 * small) | (heaviest > 2 / bands))[text]
    sets = [(own, group, 0, lambda g: g % bands, lambda g: g // bands)]
    sets += [(values[few], text[few], 1 + i, lambda g, i=i: np.full(len(g), bands + i), lambda g: g) for i in range(bands)]
    for own, group, salt, band, owner in sets:
        if len(own):
            starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
            key = band(group[starts]).astype(np.uint64)
            for row in range(rows):
                key = mix(key * np.uint64(31) + _samples(own, starts, (seed + salt) * rows + row + 1))
            keys.append(key)
            owners.append(owner(group[starts]))
    return np.concatenate(keys), np.concatenate(owners)


def similar(vectors_: list[np.ndarray], least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each vector, the positions of all vectors at least ``least`` similar to it."""
    values = np.concatenate(vectors_)
    weight, owner = weigh(values), np.repeat(np.arange(len(vectors_)), [len(v) for v in vectors_])
    shingle, at = np.unique(values & VALUE_MASK, return_inverse=True)
    size = np.bincount(owner, weight, len(vectors_))
    for i in range(len(vectors_)):
        own = np.zeros(len(shingle))
        own[at[owner == i]] = weight[owner == i]
        common = np.bincount(owner, np.minimum(weight, own[at]), len(vectors_))
        yield i, np.flatnonzero(common >= least * (size + size[i] - common) - 1e-9)


def _links(least: float):
    """Compares the documents of a group; emits a spanning set of the links it finds."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values("id")
        ids = rows["id"].to_numpy(np.int64)
        name = np.arange(len(ids))
        found = []
        for i, near in similar([np.frombuffer(v, np.uint64) for v in rows["entries"]], least):
            others = near[name[near] != name[i]]
            _, one = np.unique(name[others], return_index=True)
            found += [(int(ids[i]), int(ids[j])) for j in others[one]]
            name[np.isin(name, name[others])] = name[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return compare


def _buckets(members: DataFrame, name: str) -> DataFrame:
    """``(id, band)`` of bands with several documents, with their number ``n`` and each one's ``position``."""
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    return saved(numbered(members.join(shared, "band").withColumn("order", F.xxhash64("id", "band")), ["band"], ["order", "id"]), name)


def _groups(buckets: DataFrame) -> DataFrame:
    """``(group, id)``: at most ``CHUNK + HEADS`` documents of a band that are compared with each other.

    A larger band is cut into groups.  Its first documents are in each of them
    and connect what is alike.
    """
    chunk, last = (F.floor(c / CHUNK).cast("long") for c in (F.col("position"), F.col("n") - 1))
    chunks = F.when(F.col("position") < HEADS, F.sequence(F.lit(0).cast("long"), last)).otherwise(F.array(chunk))
    grouped = buckets.select("band", "id", F.explode(chunks).alias("chunk")).groupBy("band", "chunk").agg(F.sort_array(F.collect_set("id")).alias("ids"))
    return grouped.where(F.size("ids") > 1).select("ids").distinct().select(F.xxhash64("ids").alias("group"), F.explode("ids").alias("id"))


def _shingle_counts(crowd: DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """The shingles in at least ``share`` of the texts of a crowd, sorted, and in how many texts each is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 0):
            shingle, docs = np.unique(np.frombuffer(b"".join(b.column(0).to_pylist()), np.uint64) & VALUE_MASK, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(docs)], ["shingle", "docs"])

    counted = crowd.select("entries").mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    common = counted.where(F.col("docs") >= crowd.count() * share).orderBy("shingle").toPandas()
    return common["shingle"].to_numpy(np.int64).view(np.uint64), common["docs"].to_numpy(np.int64)


def _links_between(crowd: DataFrame, least: float, share: float) -> DataFrame:
    """``(a, b)``: the components of ``crowd`` that any two similar texts connect.

    ``crowd`` has id, component and entries.  With the shingles of both texts
    from rare to common, the first one that they share must leave enough weight
    in each of them for the similarity.  So a text is looked up by its rarest
    shingles only, and no pair of similar texts is lost.
    """
    shingles_, docs = _shingle_counts(crowd, share)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 2):
            split = [np.frombuffer(v, np.uint64) for v in b.column(2).to_pylist()]
            values, text = np.concatenate(split), np.repeat(np.arange(len(split)), [len(v) for v in split])
            shingle, often = values & VALUE_MASK, np.zeros(len(values), np.int64)
            if len(shingles_):
                at = np.minimum(np.searchsorted(shingles_, shingle), len(shingles_) - 1)
                often = np.where(shingles_[at] == shingle, docs[at], 0)
            order = np.lexsort((shingle, often, text))
            weight, shingle = weigh(values[order]), shingle[order]
            size = np.bincount(text, weight, len(split))
            left = np.cumsum(size)[text] - np.cumsum(weight) + weight  # of this shingle and all more common ones
            first = np.flatnonzero(left >= least * size[text] - 1e-6)
            ids, component = (b.column(i).take(pa.array(text[first])) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([ids, component, pa.array(shingle[first].view(np.int64)), pa.array(left[first]), pa.array(size[text[first]])], ["id", "component", "shingle", "left", "size"])

    starts = saved(crowd.select("id", "component", "entries").mapInArrow(rarest, "id long, component long, shingle long, left double, size double"), "near-starts")
    parts = starts.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("parts"))
    apart = starts.join(parts.where("parts > 1"), "shingle").where("component != largest").alias("x")
    enough = f"least(x.left, y.left) >= {least / (1 + least)} * (x.size + y.size) - 1e-6"
    met = apart.join(starts.alias("y").hint("merge"), F.expr(f"x.shingle = y.shingle and x.component != y.component and {enough}"))
    pairs = saved(met.selectExpr("least(x.id, y.id) as id", "greatest(x.id, y.id) as other").distinct(), "near-pairs")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 2):
            both = zip(b.column(2).to_pylist(), b.column(3).to_pylist())
            alike = [len(next(similar([np.frombuffer(v, np.uint64) for v in pair], least))[1]) > 1 for pair in both]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1)], ["a", "b"]).filter(pa.array(alike, pa.bool_()))

    others = crowd.toDF("other", "b", "others")
    found = pairs.join(crowd.withColumnRenamed("component", "a"), "id").join(others, "other").select("a", "b", "entries", "others")
    return saved(found.mapInArrow(check, "a long, b long").distinct(), "near-links-between")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = 0.8, bands: int = 14, rows: int = 3, small: int = 96, share: float = 0.001, fine_bands: int = 20, fine_rows: int = 5) -> DataFrame:
    """``(doc_id, class_id, class_size)``: the class of near-duplicates of every document.

    Documents are linked if their weighted Jaccard similarity over five-word
    shingles is at least ``least``; a class is what links connect, named by its
    smallest id.  Upper and lower case A-Z and white space make no difference.
    Two documents that are that similar share a band with a probability of
    ``1 - (1 - least ** rows) ** bands`` or more (0.9999 by default).  Documents
    that share a band are compared.  Those of a band with more than 256 different
    texts are first compared in groups, told apart by ``fine_bands`` bands of
    ``fine_rows`` samples each, which connects most of a large class.  Then any two
    of them that are still in different classes are compared if they share one of
    their rarest shingles, as all similar ones do.  So no link is lost in a crowd.

    A null text counts as empty, and all texts without words are one class.
    Documents with a null id are left out, rows with the same id count once.  An
    empty table gives an empty result.
    """
    plain = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rarity = word_rarity(plain.select("text"), share)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            values, counts, digest = vectors(utf8(b.column(1)), rarity)
            keys, owner = band_keys(values, counts, bands, rows, small)
            order = np.argsort(owner, kind="stable")
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(counts)))])
            listed = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[order].view(np.int64)))
            halves = [pa.array(np.ascontiguousarray(digest[:, i]).view(np.int64)) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([b.column(0), *halves, listed], ["id", "high", "low", "bands"])

    sketches = saved(plain.mapInArrow(sketch, "id long, high long, low long, bands array<long>"), "near-sketches")
    texts = saved(sketches.groupBy("high", "low").agg(F.min("id").alias("text_id"), F.min("bands").alias("bands")), "near-texts")
    members = texts.select(F.col("text_id").alias("id"), F.explode("bands").alias("band"))
    buckets = _buckets(members, "near-buckets")

    def entries_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            values, counts, _ = vectors(utf8(b.column(1)), rarity)
            split = [v.tobytes() for v in np.split(values, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(split, pa.binary())], ["id", "entries"])

    wanted = buckets.select("id").distinct()
    entries = saved(plain.join(wanted.hint("merge"), "id", "left_semi").mapInArrow(entries_of, "id long, entries binary"), "near-entries")

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            split = [np.frombuffer(v, np.uint64) for v in b.column(1).to_pylist()]
            keys, owner = band_keys(np.concatenate(split), np.array([len(v) for v in split]), fine_bands, fine_rows, small, seed=100)
            yield pa.RecordBatch.from_arrays([b.column(0).take(pa.array(owner)), pa.array(keys.view(np.int64))], ["id", "band"])

    crowded = saved(entries.join(buckets.where(F.col("n") > CHUNK).select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "near-crowd")
    fine = _buckets(saved(crowded.mapInArrow(refine, "id long, band long"), "near-fine-bands"), "near-fine-buckets")
    groups = _groups(buckets.where(F.col("n") <= CHUNK)).union(_groups(fine))
    links = saved(groups.join(entries, "id").groupBy("group").applyInPandas(_links(least), "a long, b long"), "near-links")
    grouped = components(links)
    crowd = crowded.join(grouped, "id", "left").select("id", F.coalesce("component", "id").alias("component"), "entries")
    joined = components(_links_between(crowd, least, share)).toDF("linked", "class_id")
    classes = grouped.toDF("text_id", "linked")
    named = sketches.select("id", "high", "low").distinct().join(texts.drop("bands"), ["high", "low"]).join(classes, "text_id", "left")
    named = named.withColumn("linked", F.coalesce("linked", "text_id")).join(joined, "linked", "left")
    named = saved(named.select(F.col("id").alias("doc_id"), F.coalesce("class_id", "linked").alias("class_id")), "near-classes")
    return named.join(named.groupBy("class_id").agg(F.count("*").alias("class_size")), "class_id").select("doc_id", "class_id", "class_size")


def one_per_class(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """``docs`` with only the smallest id of every class of near-duplicates, and its first row only.

    Documents with a null id stay.
    """
    classes, key = near_duplicates(docs, id_column, **options), free_name(docs, "class_id")
    kept = classes.where("doc_id = class_id").select(F.col("doc_id").alias(key))
    known = docs.where(F.col(id_column).isNotNull()).join(kept, F.col(id_column) == F.col(key), "left_semi").dropDuplicates([id_column])
    return known.unionByName(docs.where(F.col(id_column).isNull()))
