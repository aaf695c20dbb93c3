"""Toxicity scores from discounted counts of word stems in toxic and in ordinary texts.

For toxic and for ordinary texts a model gives the probability of a word's stem,
its first eight bytes.  Counts of texts that hold a stem are discounted, in each
class in proportion to its size, and the mass that frees goes to the counts of
both classes together, so an expression that is rare in both says nothing.  The
difference of both log-likelihoods, normalised by length, becomes a probability
through a logistic curve.  Curve and discount come from texts that the counts
they are measured with leave out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import free_name
from tidemark.llm.words import per_word, slices, utf8

DISCOUNTS = (2, 4, 8, 16, 32, 64)
PARTS = 4
ANY_STEM = 0


def _stem(block: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """A word's first eight bytes as a number, zero after its end."""
    padded = np.concatenate([block, np.zeros(8, np.uint8)])
    out = np.zeros(len(start), np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | np.where(start + i < stop, padded[start + i], 0).astype(np.uint64)
    return out


def stems(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The stems of every text, each once, and the position of its text."""
    words, counts = per_word(texts, _stem)
    text = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((words, text))
    words, text = words[order].view(np.int64), text[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (text[1:] != text[:-1])
    return words[new], text[new]


def log_ratios(toxic: np.ndarray, ordinary: np.ndarray, sizes: tuple[float, float], discount: float) -> np.ndarray:
    """log(P(stem | toxic) / P(stem | ordinary)) by the stems' counts, zero for stems that the discount takes whole.

    ``sizes`` are the counts of all stems in both classes.  The smaller class is
    discounted by ``discount``, the other by as much more as it is larger.
    """
    if min(sizes) <= 0:
        return np.zeros(len(toxic))
    shared, logs = (toxic + ordinary + 1) / sum(sizes), []
    for counts, size in zip((toxic, ordinary), sizes):
        left = np.maximum(counts - discount * size / min(sizes), 0)
        freed = size - left.sum()
        logs.append(np.log((left + freed * shared) / freed))
    return logs[0] - logs[1]


def _by_length(ratios: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Per text the log-likelihood ratio by length and by the root of the length."""
    total, length = np.bincount(text, ratios, n), np.bincount(text, minlength=n) + 3.0
    return np.stack([total / length, total / np.sqrt(length)], axis=1)


def _looked_up(known: np.ndarray, ratios: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The ratio of every word, zero for unknown ones."""
    if not len(known):
        return np.zeros(len(words))
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[at] == words, ratios[at], 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted stems with their log ratios, and the logistic curve over both features."""

    known: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        words, text = stems(texts)
        return _logistic(_by_length(_looked_up(self.known, self.ratios, words), text, len(texts)), self.weights)


def _logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, a constant first, by Newton's method with a small penalty."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z, w = np.column_stack([np.ones(len(x)), (x - mean) / scale]), np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = _logistic(z[:, 1:], w)
        w = w - np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + 1e-2 * np.eye(len(w)), z.T @ (p - y) + 1e-2 * w)
    return np.concatenate([[w[0] - (w[1:] * mean / scale).sum()], w[1:] / scale])


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", max_rows: int = 20_000) -> ToxicityModel:
    """Fit a model on labelled documents.

    Learns from at most ``max_rows`` labelled rows, chosen by a hash of their id;
    that bounds the model, which every task holds.  Rows with a null id or a
    label other than 0 and 1 are left out.  The discount is the one of
    ``DISCOUNTS`` that predicts left-out texts best.  Without rows of both labels
    the model gives every text the share of toxic rows (one half if there are
    none).
    """
    usable = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    key = free_name(docs, "labelled_id")
    chosen = usable.select(F.col(id_column).alias(key), F.col(label_column).cast("int").alias("label")).orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(chosen), F.col("id") == F.col(key))
    rows = rows.select(F.expr(f"pmod(xxhash64(text), {PARTS}) * 2 + label").cast("int").alias("slot"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            words, text = stems(utf8(b.column(1)))
            slot = b.column(0).to_numpy()[text]
            found = pd.DataFrame({"stem": np.append(words, np.full(len(words), ANY_STEM)), "slot": np.append(slot, slot)})
            n = found.value_counts().reset_index(name="n")
            yield pa.RecordBatch.from_arrays([pa.array(n[c].to_numpy(np.int64)) for c in ("stem", "slot", "n")], ["stem", "slot", "n"])

    slots = [F.sum(F.when(F.col("slot") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(2 * PARTS)]
    counts = rows.mapInArrow(count, "stem long, slot long, n long").groupBy("stem").agg(*slots, F.sum("n").alias("n")).where(F.col("n") > min(DISCOUNTS)).drop("n").toPandas().sort_values("stem")
    table = counts.drop(columns="stem").to_numpy(float).reshape(-1, PARTS, 2)
    whole = counts["stem"].to_numpy(np.int64) == ANY_STEM
    sizes = table[whole].sum(axis=0)
    class_sizes = sizes.sum(axis=0)
    telling = ~whole & (table.sum(axis=1) * class_sizes.min() > min(DISCOUNTS) * class_sizes).any(axis=1)
    known, table = counts["stem"].to_numpy(np.int64)[telling], table[telling]

    def ratios(discount: float, without: int | None = None) -> np.ndarray:
        used = [p for p in range(PARTS) if p != without]
        n = table[:, used].sum(axis=1)
        return log_ratios(n[:, 1], n[:, 0], tuple(sizes[used].sum(axis=0)[::-1]), discount)

    left_out = np.array([[ratios(d, p) for d in DISCOUNTS] for p in range(PARTS)], np.float32)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, 1):
            words, text = stems(utf8(b.column(1)))
            part = b.column(0).to_numpy()[text] // 2
            features = []
            for i in range(len(DISCOUNTS)):
                found = np.zeros(len(words))
                for p in range(PARTS):
                    found[part == p] = _looked_up(known, left_out[p, i], words[part == p])
                features += list(_by_length(found, text, b.num_rows).T)
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, features)], names)

    names = ["slot", *(f"x{i}" for i in range(2 * len(DISCOUNTS)))]
    seen = rows.mapInArrow(measure, "slot int, " + ", ".join(f"{c} double" for c in names[1:])).toPandas().sort_values(names)
    y, x = seen["slot"].to_numpy() % 2.0, seen[names[1:]].to_numpy()
    if len(np.unique(y)) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        return ToxicityModel(known[:0], np.zeros(0), np.array([np.log(share / (1 - share)), 0.0, 0.0]))
    fits = []
    for i, discount in enumerate(DISCOUNTS):
        weights = _fit(x[:, 2 * i : 2 * i + 2], y)
        p = _logistic(x[:, 2 * i : 2 * i + 2], weights)
        fits.append((float(np.log(np.where(y == 1, p, 1 - p)).sum()), discount, weights))
    _, discount, weights = max(fits, key=lambda fit: fit[:2])
    return ToxicityModel(known, ratios(discount), weights)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic, from 0 to 1, in the column ``score``.

    The whole text counts.  A null or empty text gets the score of a text
    without evidence.  All rows and columns stay; a column named like the score
    is replaced.
    """
    kept = [c for c in docs.columns if c != score]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, text_column):
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), pa.array(model.scores(utf8(b.column(text_column))))], [*kept, score])

    return docs.select(*kept).mapInArrow(add, docs.select(*kept).schema.add(score, "double"))


def in_fold(id_column: Column, fold: int, folds: int = 3) -> Column:
    """True for the ids whose CRC-32, as text, leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds == fold, F.lit(False))
