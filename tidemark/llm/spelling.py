"""Spelling variants: the words of a corpus that are one letter apart, found through permuterm rotations.

A word of L letters, marked with a terminator, has L + 1 rotations.  The
rotation that ends in the letter at some place, cut before that letter, is the
word with a gap there: every word that has another letter in the gap shares this
prefix, and so does the word without that letter, whose whole rotation it is.
Sorted by prefix, near words therefore lie side by side.  A gap holds at most
one word per letter of the alphabet, so no group grows with the corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import saved
from tidemark.llm.words import slices, utf8

# A run of letters: a-z and U+00C0 to U+00FF, in lower-cased UTF-8.
RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
_BREAK = re.compile(rb"[^a-z\x80-\xbf\xc3]")
_BLOCK = 1 << 20
_HELD = 200_000
_END = "$"


def _runs(data: bytes) -> Iterator[list[bytes]]:
    """All runs of letters of one text, a block at a time; no block ends inside a run."""
    at = 0
    while at < len(data):
        cut = _BREAK.search(data, at + _BLOCK)
        end = cut.start() if cut else len(data)
        yield RUN.findall(data, at, end)
        at = end


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()

    def flush() -> pa.RecordBatch:
        words = pa.array(list(seen), pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    for batch in slices(batches, 0):
        for text in utf8(batch.column(0)):
            for runs in _runs(text.lower()):
                seen.update(runs)
            if len(seen) > _HELD:
                yield flush()
                seen.clear()
    yield flush()


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)``: words of at least ``min_length`` letters and how often all texts hold them, if ``min_count`` times.

    Words are runs of letters with A-Z lower-cased; accented capitals stay as
    they are.  Null texts hold none.
    """
    found = docs.select(F.col(text).cast("string")).mapInArrow(_counts, "word string, n long")
    return found.where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """``(prefix, letter, word, n)``: every rotation of every word, whole (no letter) and cut before its last letter."""
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    rotation = F.concat(F.expr("substring(word, at + 1)"), F.lit(_END), F.expr("substring(word, 1, at)"))
    turned = turned.select("word", "n", "at", rotation.alias("rotation"))
    whole = F.struct(F.col("rotation").alias("prefix"), F.lit(None).cast("string").alias("letter"))
    gap = F.struct(F.expr("left(rotation, length(word))").alias("prefix"), F.expr("right(rotation, 1)").alias("letter"))
    return turned.select("word", "n", F.inline(F.when(F.col("at") > 0, F.array(whole, gap)).otherwise(F.array(whole))))


def near_words(words: DataFrame) -> DataFrame:
    """Per word of ``(word, n)``: the number of words one letter apart, and the most frequent of them.

    Adds ``n_near`` and ``nearest`` (a struct of ``rank``, which is ``-n``, and
    ``word``; null without near words; ties go to the smaller word).  In each
    group of equal prefixes a word meets the group's most frequent other word
    instead of every other one.
    """
    entry = F.struct((-F.col("n")).alias("rank"), F.col("word"))
    filled = F.col("letter").isNotNull()
    # A letter taken from a run of equal letters leaves the same word at every place; only the run's first counts.
    first_of_run = filled & (F.col("letter") != F.expr("right(prefix, 1)"))
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.col("letter").isNull(), F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    scanned = rotations(words).select(
        "word", "n", filled.alias("filled"), first_of_run.alias("first_of_run"),
        F.nth_value(F.when(filled, entry), 1).over(ranked).alias("top"),
        F.nth_value(F.when(filled, entry), 2).over(ranked).alias("second"),
        F.nth_value(F.when(first_of_run, entry), 1, ignoreNulls=True).over(ranked).alias("top_longer"),
        F.count(F.when(filled, 1)).over(ranked).alias("n_filled"),
        F.count(F.when(first_of_run, 1)).over(ranked).alias("n_longer"),
        F.max(F.when(~filled, entry)).over(ranked).alias("shorter"),
    )
    replaced = F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top"))
    shorter = F.when(F.col("first_of_run"), F.col("shorter"))
    best = F.when(F.col("filled"), F.least(replaced, shorter)).otherwise(F.col("top_longer"))
    count = F.when(F.col("filled"), F.col("n_filled") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("n_longer"))
    met = scanned.select("word", "n", best.alias("best"), count.alias("met"))
    return met.groupBy("word", "n").agg(F.sum("met").alias("n_near"), F.min("best").alias("nearest"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for every word with a form: the last word that its chain of forms leads to.

    Every round replaces a word's root by that word's own root, so a chain of
    n links takes log2(n) rounds.
    """
    ahead = saved(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        after = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = ahead.join(after, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        step = saved(step, "spelling-roots")
        ahead = step.drop("moved")
        if step.where("moved").isEmpty():
            return ahead


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words of a corpus with the spelling that they most likely stand for.

    Returns one row per word: ``word``; ``form``, its most frequent near word if
    that is at least ``ratio`` times as frequent, else null; ``root``, the word
    that its chain of forms ends in (itself without a form); ``n``, its
    occurrences; ``n_near``, its near words; ``form_n``, the form's occurrences.
    Two words are near if one inserted, deleted or replaced letter turns one
    into the other.

    Null and empty texts hold no words, repeated rows count again, ties go to the
    smaller word in code-point order, and an empty table gives no rows.  Only
    the column ``text`` is read, so other columns may have any name.
    """
    words = saved(word_counts(docs, text, min_length, min_count), "spelling-words")
    frequent = -F.col("nearest.rank") >= F.col("n") * ratio
    forms = near_words(words).select(
        "word", F.when(frequent, F.col("nearest.word")).alias("form"), "n", "n_near", F.when(frequent, -F.col("nearest.rank")).alias("form_n")
    )
    forms = saved(forms, "spelling-forms")
    named = forms.join(_last_forms(forms), "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
