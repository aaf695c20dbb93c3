"""Text scores from a hidden Markov language model.

Latent states emit common words as themselves and all other words as a class,
by their last two bytes; a class gives each of its words a share by its count.
Baum-Welch trains the states: every partition adds up expected counts over its
whole texts, and Spark sums them.  A text's score is its exact likelihood by the
scaled forward recursion.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import saved
from tidemark.llm.words import hash_words, mix, per_word, slices, utf8

CLASSES = 1024
END = CLASSES
TOKENS_AT_ONCE = 1 << 20


def _ending(block: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    last = block[stop - 1].astype(np.uint64)
    return mix((last << np.uint64(8)) | np.where(stop - start > 1, block[np.maximum(stop - 2, 0)], 0).astype(np.uint64)) % np.uint64(CLASSES)


@dataclass(frozen=True)
class Vocabulary:
    """Training counts of the words that are common enough to hold everywhere.

    ``symbols`` is a word's own symbol, or its class.  ``class_size`` is what the
    counts of a class, one added for each word and for the unknown word, add up
    to.  ``tokens`` and ``kinds`` are those of the training texts.
    """

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    class_size: np.ndarray
    weights: np.ndarray
    tokens: int
    kinds: int
    texts: int


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, class, n)``: occurrences of every word of the first column, counted by batch and then by Spark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 0):
            data = utf8(b.column(0))
            words, first, n = np.unique(hash_words(data)[0], return_index=True, return_counts=True)
            kind = per_word(data, _ending)[0][first]
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(kind.astype(np.int32)), pa.array(n)], ["word", "class", "n"])

    return texts.mapInArrow(count, "word long, class int, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def vocabulary(counts: DataFrame, texts: int, held: int, own: int) -> Vocabulary:
    """Words with at least 1 / ``held`` of all tokens, which are ``held`` at most; those with 1 / ``own`` get a symbol."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = int(totals[0]) + texts, int(totals[1]) + (texts > 0)
    common = counts.where(F.col("n") * held >= tokens).toPandas()
    order = np.argsort(common["word"].to_numpy(np.int64).view(np.uint64))
    words, n, kind = (common[c].to_numpy(np.int64)[order] for c in ("word", "n", "class"))
    named = n * own >= tokens
    symbols = np.where(named, END + np.cumsum(named), kind)
    by_class = counts.where(F.col("n") * own < tokens).groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas()
    size = np.ones(CLASSES)
    size[by_class["class"].to_numpy(np.int64)] += by_class["n"].to_numpy(float) + by_class["kinds"].to_numpy(float)
    weights = np.concatenate([size, [texts + 1.0], n[named]])
    return Vocabulary(words.view(np.uint64), n, symbols, size, weights / weights.sum(), tokens, kinds, texts)


def _encoded(texts: DataFrame, vocabulary_: Vocabulary) -> DataFrame:
    """Texts as symbols, with what is known of their words' counts and the words still to look up."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary_
        for b in slices(batches, 2):
            data = utf8(b.column(2))
            words, counts = hash_words(data)
            symbols = per_word(data, _ending)[0].astype(np.int64)
            text = np.repeat(np.arange(len(data)), counts)
            at = np.minimum(np.searchsorted(v.words, words), max(len(v.words) - 1, 0))
            found = v.words[at] == words if len(v.words) else np.zeros(len(words), bool)
            symbols[found] = v.symbols[at[found]]
            log_count = np.zeros(len(words))
            log_count[found] = np.log10(v.counts[at[found]] + 1.0)
            by_class = symbols < CLASSES
            share = np.zeros(len(words))
            share[by_class] = log_count[by_class] - np.log10(v.class_size[symbols[by_class]])
            rows = pd.DataFrame({"text": text[~found], "word": words[~found].view(np.int64)}).groupby(["text", "word"], sort=True).size()
            lookup = np.concatenate([[0], np.cumsum(np.bincount(rows.index.get_level_values(0).to_numpy(np.int64), minlength=len(data)))])
            lists = [pa.ListArray.from_arrays(pa.array(lookup, pa.int32()), pa.array(x)) for x in (rows.index.get_level_values(1).to_numpy(np.int64), rows.to_numpy(np.int64))]
            sums = lambda x: pa.array(np.bincount(text, x, len(data)))
            coded = [x.astype(np.uint16).tobytes() for x in np.split(symbols, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), b.column(3), pa.array(counts + 1), pa.array(coded, pa.binary()), sums(found).cast(pa.int64()), sums(log_count), sums(share), *lists],
                ["row", "learn", "doc_id", "n_tokens", "symbols", "known", "log_counts", "shares", "rare", "times"],
            )

    schema = f"row long, learn boolean, doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_tokens long, symbols binary, known long, log_counts double, shares double, rare array<long>, times array<long>"
    return texts.mapInArrow(encode, schema)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Start and transition probabilities of the states, and their emissions, a row for each symbol."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def _steps(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols by position, those of longer texts first; where each position begins; the order of the texts."""
        length = np.array([len(t) for t in texts])
        order = np.argsort(-length, kind="stable")
        active = len(texts) - np.searchsorted(np.sort(length), np.arange(1, length.max(initial=0) + 1))
        begins = np.concatenate([[0], np.cumsum(active)])
        symbols = np.empty(begins[-1], np.int64)
        for i, j in enumerate(order):
            symbols[begins[: length[j]] + i] = texts[j]
        return symbols, begins, order

    def forward(self, texts: list[np.ndarray], keep: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
        """Natural logarithm of every text's probability; if asked, also the scaled states and scales."""
        symbols, begins, order = self._steps(texts)
        states = np.empty((len(symbols), len(self.start))) if keep else None
        scales = np.empty(len(symbols))
        for t, (at, end) in enumerate(zip(begins, begins[1:])):
            now = (self.start if t == 0 else now[: end - at] @ self.moves) * self.emits[symbols[at:end]]
            scale = now.sum(axis=1)
            now = now / scale[:, None]
            scales[at:end] = scale
            if keep:
                states[at:end] = now
        total = np.zeros(len(texts))
        owner = np.arange(len(symbols)) - np.repeat(begins[:-1], np.diff(begins))
        total[order] = np.bincount(owner, np.log(scales), len(texts))
        return total, states, scales

    def expected(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over whole texts."""
        symbols, begins, _ = self._steps(texts)
        _, states, scales = self.forward(texts, keep=True)
        moves, later = np.zeros_like(self.moves), None
        for t in range(len(begins) - 2, -1, -1):
            at, end = begins[t], begins[t + 1]
            back = np.ones((end - at, len(self.start)))
            if later is not None:
                back[: len(later)] = later @ self.moves.T
                moves += states[at : at + len(later)].T @ later
            later = self.emits[symbols[at:end]] * back / scales[at:end, None]
            states[at:end] *= back
        emits = np.stack([np.bincount(symbols, s, len(self.emits)) for s in states.T], axis=1)
        return states[: begins[1]].sum(axis=0) if len(begins) > 1 else self.start * 0, moves * self.moves, emits


def _symbol_lists(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for b in slices(batches, column, 2 * TOKENS_AT_ONCE):
        yield b, [np.append(np.frombuffer(x, np.uint16), END).astype(np.int64) for x in b.column(column).to_pylist()]


def baum_welch(encoded: DataFrame, weights: np.ndarray, states: int, rounds: int, seed: int = 0) -> HiddenMarkovModel:
    """Train on all texts; ``weights`` are the symbols' shares, towards which rare evidence is drawn."""
    random = np.random.default_rng(seed)
    emits = weights[:, None] * random.uniform(0.5, 1.5, (len(weights), states))
    model = HiddenMarkovModel(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emits / emits.sum(axis=0))
    columns = [f"s{i}" for i in range(states)]
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], model: HiddenMarkovModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + states + len(weights), states))
            for _, texts in _symbol_lists(batches, "symbols"):
                starts, moves, emits = model.expected(texts)
                total += np.concatenate([starts[None], moves, emits])
            used = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, i]) for i in range(states))], ["item", *columns])

        parts = encoded.where("learn").select("symbols").mapInArrow(expect, "item long, " + ", ".join(f"{c} double" for c in columns))
        sums = parts.groupBy("item").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
        total = np.zeros((1 + states + len(weights), states))
        total[sums["item"].to_numpy(np.int64)] = sums[columns].to_numpy()
        starts, moves, emits = total[0] + 1, total[1 : 1 + states] + 1, total[1 + states :] + 50 * weights[:, None]
        model = HiddenMarkovModel(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def score_texts(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text", states: int = 6, rounds: int = 5, held: int = 400_000, own: int = 20_000) -> DataFrame:
    """Score every text by a model of the rows for which ``learn`` is true.

    Tokens are a text's words (A-Z lower-cased) and one end.  Returns doc_id,
    learnt, n_tokens, n_known (tokens that occur in the training texts),
    train_tokens, base_score (log10 by training counts alone, one added to each)
    and score (log10 of the probability that the model gives the text).

    A null text is empty and has the end only.  Every row gets its own result,
    rows with equal or null ids too.  Without training rows no word is known.
    ``held`` and ``own`` bound the words that tasks hold and that get a symbol of
    their own; the counts of all others are joined.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_column).cast("string").alias("text"))
    training = rows.where("learn").select("text")
    counts = saved(count_words(training), "word-counts")
    words = vocabulary(counts, training.count(), held, own)
    encoded = saved(_encoded(rows.select(F.monotonically_increasing_id().alias("row"), "learn", "text", "doc_id"), words), "encoded-texts")
    model = baum_welch(encoded, words.weights, states, rounds)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b, texts in _symbol_lists(batches, "symbols"):
            yield pa.RecordBatch.from_arrays([b.column("row"), pa.array(model.forward(texts)[0] / np.log(10))], ["row", "forward"])

    rare = encoded.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), F.col("r.times").alias("times"))
    looked_up = rare.join(counts.select("word", "n"), "word").groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    scored = encoded.select("row", "symbols").mapInArrow(score, "row long, forward double")
    plain = encoded.select("row", "doc_id", "learn", "n_tokens", "known", "log_counts", "shares")
    more, end = F.coalesce("more", F.lit(0.0)), float(np.log10(words.texts + 1))
    base = F.col("log_counts") + more + end - F.col("n_tokens") * float(np.log10(words.tokens + words.kinds + 1))
    return plain.join(scored, "row").join(looked_up, "row", "left").select(
        "doc_id",
        F.col("learn").alias("learnt"),
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(words.texts > 0)).alias("n_known"),
        F.lit(words.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("forward") + F.col("shares") + more).alias("score"),
    )
