"""Document fingerprints that can be subtracted, by invertible Bloom lookup sketches.

A document is the set of digests of its paragraphs.  A sketch has a few cells.  Each digest falls into three of them, and a
cell keeps how many there were, their XOR and the XOR of their checks.  The
difference of two sketches holds only what two documents don't share, and
peeling recovers it: a cell with a single digest shows it, which frees others.
A part of the digests that can't be peeled is tried again with twice the cells.
All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved, text_or_empty

#: A digest has 38 bits of hash below 26 bits that follow from them, which tell a single digest from an XOR of several.
HASH = (1 << 38) - 1
CHECKED = f"(({{0}} & {HASH}L) | shiftleft(xxhash64({{0}} & {HASH}L), 38))"
#: Twenty-four cells, eight for each of three places in which a digest falls by three of its bits.
CELLS = "array(" + ", ".join(f"named_struct('mask', {7 << at}L, 'bits', {i << at}L)" for at in (29, 32, 35) for i in range(8)) + ")"
SKETCH = f"""transform({CELLS}, p -> transform(array(filter({{0}}, d -> (d & p.mask) = p.bits)),
    own -> named_struct('n', size(own), 'k', aggregate(own, 0L, (x, d) -> x ^ d)))[0])"""
SUBTRACT = "zip_with({0}, {1}, (x, y) -> named_struct('n', x.n - y.n, 'k', x.k ^ y.k))"
SINGLE = f"array_distinct(filter(s.cells, (c, i) -> abs(c.n) = 1 AND (c.k & {CELLS}[i].mask) = {CELLS}[i].bits AND c.k = {CHECKED.format('c.k')}))"
PEEL = f"""aggregate(sequence(1, 6), named_struct('cells', {{0}}, 'found', 0), (s, i) -> transform(array({SINGLE}), single -> if(size(single) = 0, s,
    named_struct('cells', zip_with(s.cells, {CELLS}, (c, p) -> aggregate(filter(single, q -> (q.k & p.mask) = p.bits), c,
        (x, q) -> named_struct('n', x.n - q.n, 'k', x.k ^ q.k))), 'found', s.found + size(single))))[0],
    s -> if(forall(s.cells, c -> c.n = 0 AND c.k = 0), s.found, NULL))"""
HALVES = """array(named_struct('a', filter(a, d -> (d & {0}L) = 0), 'b', filter(b, d -> (d & {0}L) = 0)),
    named_struct('a', filter(a, d -> (d & {0}L) != 0), 'b', filter(b, d -> (d & {0}L) != 0)))"""
SMALL = 16
#: A paragraph ends at a line break, or at the end of a sentence whose last letter is one of a to m: about every other one.
PARAGRAPH_END = r"(?<=[a-m][.!?]) |\n"


def paragraph_digests(text: Column) -> Column:
    """Digests of the distinct paragraphs of a text."""
    return F.array_distinct(F.transform(F.split(text, PARAGRAPH_END, -1), _digest))


def _digest(paragraph: Column) -> Column:
    low = F.xxhash64(paragraph).bitwiseAND(F.lit(HASH))
    return low.bitwiseOR(F.shiftleft(F.xxhash64(low), 38))


def fingerprint(digests: str) -> Column:
    """The smallest sketch of a column of digests, as text: count and XOR of each cell."""
    return F.expr(f"concat_ws('.', transform({SKETCH.format(digests)}, c -> concat(hex(c.n), '-', hex(c.k))))")


def differences(pairs: DataFrame) -> DataFrame:
    """``(pair, differing)``: how many digests only one side has, for pairs of digest sets ``a`` and ``b``.

    A pair's digests are split by their bits into parts of ``SMALL`` or fewer, and
    each part gets a sketch.  Parts whose difference doesn't peel are split again,
    so that it gets twice the cells, until all do.
    """
    left, bit = pairs.select("pair", "a", "b"), 0
    for _ in range(6):
        halves = F.expr(f"explode(if(size(a) + size(b) > {SMALL}, {HALVES.format(1 << bit)}, array(named_struct('a', a, 'b', b)))) AS part")
        left, bit = left.select("pair", halves).select("pair", "part.a", "part.b"), bit + 1
    peeled = None
    while True:
        cells = SUBTRACT.format(SKETCH.format("a"), SKETCH.format("b"))
        tried = left.withColumn("differing", F.expr(PEEL.format(cells)))
        tried = saved(tried.select("pair", "differing", *(F.when(F.col("differing").isNull(), F.col(c)).alias(c) for c in "ab")), "sketches")
        done = tried.where("differing IS NOT NULL").select("pair", "differing")
        peeled = done if peeled is None else peeled.union(done)
        failed = tried.where("differing IS NULL")
        if failed.isEmpty():
            return peeled.groupBy("pair").agg(F.sum("differing").alias("differing"))
        halves = F.expr(f"explode({HALVES.format(1 << bit)}) AS part")
        left, bit = failed.select("pair", halves).select("pair", "part.a", "part.b"), bit + 1


def with_next(docs: DataFrame, order: str, values: list[str], buckets: int) -> DataFrame:
    """``docs`` with ``next_<value>``: the values of the row with the next smaller ``order``, for the last row the first's.

    Rows are dealt by ranges of ``order``; each range also gets a copy of the row
    that follows it.
    """
    steps = [i / buckets for i in range(1, buckets)]
    splits = sorted(set(docs.agg(F.percentile_approx(order, steps, 100 * buckets)).first()[0] or [])) if steps else []
    bucket = F.size(F.filter(F.array(*map(F.lit, splits)), lambda s: s < F.col(order))) if splits else F.lit(0)
    placed = docs.withColumn("bucket", bucket)
    tops = sorted(tuple(r) for r in placed.groupBy("bucket").agg(F.max(order)).collect())
    if not tops:
        return docs.select("*", *(F.col(v).alias(f"next_{v}") for v in values))
    follows = docs.sparkSession.createDataFrame([(b, tops[i - 1][1]) for i, (b, _) in enumerate(tops)], "bucket int, top long")
    guests = docs.join(F.broadcast(follows), F.col(order) == F.col("top")).drop("top").dropDuplicates(["bucket"])
    both = placed.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    after = Window.partitionBy("bucket").orderBy("guest", F.desc(order))
    return both.withColumns({f"next_{v}": F.lead(v).over(after) for v in values}).where("NOT guest").drop("guest", "bucket")


def edit_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited version of each, and how alike they are.

    The edited text has its last half (rounded down, in characters) replaced by
    as much from the start of the document with the next smaller id; after the
    smallest comes the largest.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next: 1 less the
    share of paragraphs that only one of both texts has, for the edited text and
    for the next document.

    A null text counts as empty.  A null id counts as the smallest.  Rows with
    the same id follow each other in any order.  A single document is its own
    next one; an empty table gives an empty result.
    """
    lowest = F.lit(-(2**63))
    text = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(id_column).cast("long"), lowest).alias("place"), text_or_empty(F.col(text_column)).alias("text"))
    buckets = min(1024, 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    paired = with_next(text, "place", ["text"], buckets)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    sets = paired.withColumn("edited", edited).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"), paragraph_digests(F.col("edited")).alias("changed"), paragraph_digests(F.col("next_text")).alias("following"),
    )
    sets = saved(sets, "paragraph-digests")
    pairs = sets.select("own", F.expr("explode(array(named_struct('pair', 2 * row, 'b', changed), named_struct('pair', 2 * row + 1, 'b', following))) AS other"))
    found = differences(pairs.select("other.pair", F.col("own").alias("a"), "other.b"))
    by_row = found.groupBy(F.expr("pair div 2").alias("row")).agg(*(F.sum(F.expr(f"if(pair % 2 = {i}, differing, 0)")).alias(n) for i, n in enumerate(("edits", "others"))))
    near = lambda differing, other: 1 - F.col(differing) / (F.size("own") + F.size(other))
    return sets.join(by_row, "row").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint("own").alias("fingerprint"), fingerprint("changed").alias("edited_fingerprint"),
        near("edits", "changed").alias("near_edited"), near("others", "following").alias("near_next"),
    )
