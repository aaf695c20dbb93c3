"""SentencePiece encoding and decoding by suffix-array matching.

A batch's distinct words are joined to one text, and its suffixes are sorted.
Binary search finds every piece's range of suffixes, and so all places where it
occurs.  These edges, sorted by where they end, are relaxed position by
position: an edge extends the encoding that ends where it begins, unless the
byte-pair merges would have joined characters across that boundary earlier.
What remains is exactly the encoding that the merges give.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from tidemark.llm.words import _hash as hash_ranges
from tidemark.llm.words import slices, utf8

SPACE = "▁"
NEVER = np.iinfo(np.int64).max
GAP = 0x110000
TEXT_AT_ONCE = 6 << 20
MEMORY = 6_000_000


@dataclass(frozen=True)
class Pieces:
    """A byte-pair SentencePiece model, as arrays over piece ids.

    ``rank`` orders the merges.  ``rights`` and ``lefts`` list, from a single
    character up to the piece itself, what stood at its right and left end while
    it was merged.  ``pairs`` and ``merged`` give the piece that two pieces form.
    """

    text: list[str]
    raw: list[bytes]
    ids: dict[str, int]
    byte_ids: np.ndarray
    rank: np.ndarray
    rights: np.ndarray
    lefts: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    sorted_ids: np.ndarray
    letters: np.ndarray

    def merge(self, text: str) -> list[int]:
        """Encode by merging the best pair again and again; unknown characters are -1 - code point."""
        parts = [self.ids.get(c, -1 - ord(c)) for c in text]
        while True:
            best = min(((self.rank[m], i, m) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a >= 0 <= b and (m := self.ids.get(self.text[a] + self.text[b])) is not None), default=None)
            if best is None:
                return parts
            parts[best[1] : best[1] + 2] = [best[2]]


def load_pieces(model: bytes) -> Pieces:
    """Read a SentencePiece model file of the byte-pair kind with byte fallback, which keeps white space as it is."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    if proto.trainer_spec.model_type != 2 or proto.normalizer_spec.name != "identity" or proto.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("only byte-pair models that keep white space as it is are supported")
    text = [p.piece for p in proto.pieces]
    ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == 1}
    if any(SPACE in t.lstrip(SPACE) for t in ids):
        raise ValueError("pieces that go beyond a word are not supported")
    byte_ids = np.array([i for i, p in enumerate(proto.pieces) if p.type == 6])
    raw = [t.replace(SPACE, " ").encode() if t in ids else b"" for t in text]
    for value, i in enumerate(byte_ids):
        raw[i] = bytes([value])
    rank = np.full(len(text), NEVER)
    for i in ids.values():
        rank[i] = int(-proto.pieces[i].score)
    pairs = sorted(((ids[t[:k]] << 32) | ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t)) if t[:k] in ids and t[k:] in ids)
    widest = max(map(len, ids))
    bare = Pieces(text, raw, ids, byte_ids, rank, *[np.zeros(0, np.int64)] * 6)
    rights, lefts = np.full((len(text), widest + 1), -1), np.full((len(text), widest + 1), -1)
    for t, i in sorted(ids.items(), key=lambda x: len(x[0])):
        parts = [ids[c] for c in t if c in ids]
        last = [parts]
        while len(parts) > 1:
            found = [(rank[m], k, m) for k, (a, b) in enumerate(zip(parts, parts[1:])) if (m := ids.get(text[a] + text[b])) is not None]
            if not found:
                break
            _, k, m = min(found)
            parts = [*parts[:k], m, *parts[k + 2 :]]
            last.append(parts)
        for table, end in ((rights, -1), (lefts, 0)):
            spine = list(dict.fromkeys(p[end] for p in last if p))
            table[i, : len(spine)] = spine
    order = sorted(ids.values(), key=lambda i: text[i])
    letters = np.full((len(order), widest), -1, np.int64)
    for row, i in enumerate(order):
        letters[row, : len(text[i])] = [ord(c) for c in text[i]]
    pair_keys, merged = (np.array(x, np.int64) for x in zip(*pairs))
    return Pieces(text, raw, ids, byte_ids, rank, rights, lefts, pair_keys, merged, np.array(order), letters)


def fit_together(p: Pieces, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the merges leave pieces ``a`` and ``b`` side by side, for each pair.

    Both are built up from their single characters in the order of the merges;
    they fit if no merge across the boundary comes first.
    """
    fits, open_ = np.ones(len(a), bool), np.arange(len(a))
    i, j = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    while len(open_):
        left, right = a[open_], b[open_]
        x, y = p.rights[left, i[open_]], p.lefts[right, j[open_]]
        next_x, next_y = p.rights[left, i[open_] + 1], p.lefts[right, j[open_] + 1]
        rank_x, rank_y = np.where(next_x < 0, NEVER, p.rank[next_x]), np.where(next_y < 0, NEVER, p.rank[next_y])
        key = (x << 32) | y
        at = np.minimum(np.searchsorted(p.pairs, key), len(p.pairs) - 1)
        across = np.where(p.pairs[at] == key, p.rank[p.merged[at]], NEVER)
        joined = (across < rank_x) & (across <= rank_y) & (across < NEVER)
        fits[open_[joined]] = False
        i[open_] += rank_x <= rank_y
        j[open_] += rank_y < rank_x
        open_ = open_[~joined & ((next_x >= 0) | (next_y >= 0))]
    return fits


def suffix_order(text: np.ndarray, width: int) -> np.ndarray:
    """Positions of a text, sorted by the ``width`` characters from there on, by doubling the sorted width."""
    rank, done = np.unique(text, return_inverse=True)[1], 1
    while done < width:
        after = np.concatenate([rank[done:], np.zeros(min(done, len(rank)), np.int64)])[: len(rank)]
        rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + after, return_inverse=True)[1]
        done *= 2
    return np.argsort(rank, kind="stable")


def occurrences(p: Pieces, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every occurrence of a piece in the text, and the piece."""
    width = p.letters.shape[1]
    order = suffix_order(text, width)
    padded = np.concatenate([text, np.full(width, GAP)])
    bounds = []
    for upper in (False, True):
        low, high = np.zeros(len(p.letters), np.int64), np.full(len(p.letters), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            there, own = padded[order[middle][:, None] + np.arange(width)], p.letters[open_]
            differs = (there != own) & (own >= 0)
            first = differs.argmax(axis=1)
            rows = np.arange(len(open_))
            less = np.where(differs.any(axis=1), there[rows, first] < own[rows, first], upper)
            low[open_], high[open_] = np.where(less, middle + 1, low[open_]), np.where(less, high[open_], middle)
        bounds.append(low)
    n = bounds[1] - bounds[0]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return order[np.repeat(bounds[0], n) + within], np.repeat(p.sorted_ids, n)


def encode_words(p: Pieces, words: list[str]) -> list[list[int]]:
    """Piece ids of words, each of which starts with its white space, if any."""
    out: list[list[int]] = [[] for _ in words]
    plain = [i for i, w in enumerate(words) if SPACE * 2 not in w]
    for i in set(range(len(words))) - set(plain):
        out[i] = p.merge(words[i])  # runs of spaces tie in rank
    if plain:
        size = np.array([len(words[i]) for i in plain])
        text = np.frombuffer("\n".join([*(words[i] for i in plain), ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        begin = np.cumsum(size + 1) - size - 1
        text[begin + size] = GAP
        start, piece = occurrences(p, text)
        length = np.array([len(t) for t in p.text])[piece]
        place = np.arange(len(text)) - np.repeat(begin, size + 1)
        end = start + length
        # Edges by the place in their word where they end, then by word, the longest first.
        order = np.argsort((place[end - 1] * len(text) + end) * 64 - length)
        start, piece, end = start[order], piece[order], end[order]
        last = np.full(len(text) + 1, -1)  # the piece that ends before a position
        unknown = np.ones(len(text), bool)
        unknown[start[end - start == 1]] = False
        known = last.copy()
        steps = np.searchsorted(place[end - 1], np.arange(size.max(initial=0) + 1))
        known[np.flatnonzero(unknown) + 1] = -2
        last[known == -2] = -2
        for at, stop in zip(steps, steps[1:]):
            s, q, e = start[at:stop], piece[at:stop], end[at:stop]
            left = np.arange(len(s))
            while len(left):
                first = left[np.concatenate([[True], e[left][1:] != e[left][:-1]])]
                before = last[s[first]]
                good = (place[s[first]] == 0) | (before == -2)
                test = np.flatnonzero(~good & (before >= 0))
                pair, back = np.unique((before[test] << 32) | q[first][test], return_inverse=True)
                good[test] = fit_together(p, pair >> 32, pair & 0xFFFFFFFF)[back]
                last[e[first[good]]] = q[first[good]]
                left = np.setdiff1d(left, first, assume_unique=True)
                left = left[last[e[left]] == -1]
        width = np.append(np.array([len(t) for t in p.text]), [1, 1])  # -2 and -1 are one character
        spot, owner, found = begin + size, np.arange(len(plain)), []
        open_ = np.flatnonzero(size > 0)
        while len(open_):
            q = last[spot[open_]]
            found.append((owner[open_], spot[open_], np.where(q < 0, -1 - text[spot[open_] - 1], q)))
            spot[open_] -= width[q]
            open_ = open_[spot[open_] > begin[open_]]
        if found:
            owner, at, ids = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(at)
            ids = np.split(ids[order], np.cumsum(np.bincount(owner, minlength=len(plain)))[:-1])
            for i, x in zip(plain, ids):
                out[i] = x.tolist()
    return [[b for q in x for b in ([q] if q >= 0 else p.byte_ids[list(chr(-1 - q).encode("utf-8", "surrogatepass"))].tolist())] if min(x, default=0) < 0 else x for x in out]


class Encoder:
    """Encodes batches of texts; the words of earlier batches are remembered, up to ``MEMORY`` piece ids."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.keys, self.offset, self.size, self.flat = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _known(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), bool)
        return self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        ids = encode_words(self.pieces, words)
        size = np.array([len(x) for x in ids], np.int64)
        order = np.argsort(np.concatenate([self.keys, keys]))
        self.keys = np.concatenate([self.keys, keys])[order]
        self.offset = np.concatenate([self.offset, len(self.flat) + np.cumsum(size) - size])[order]
        self.size = np.concatenate([self.size, size])[order]
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.int32, int(size.sum()))])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in order, and their number for each text."""
        raw = b"".join(b"\n " + t if t else b"\n" for t in texts) + b"\n"
        data = np.frombuffer(raw, np.uint8)
        line, space = data == 10, data == 32
        begins = line.copy()
        begins[1:] |= line[:-1] | (space[1:] & ~space[:-1])
        start = np.flatnonzero(begins)
        stop = np.append(start[1:], len(data))
        key = np.concatenate([hash_ranges(data[a:b], start[i:j] - a, stop[i:j] - a) for i, j, a, b in _blocks(start, stop)])
        if len(self.flat) > MEMORY:
            self._forget()
        new = np.flatnonzero(~self._known(key))
        if len(new):
            fresh, first = np.unique(key[new], return_index=True)
            self._learn(fresh, [raw[start[i] : stop[i]].decode("utf-8", "replace").replace(" ", SPACE) for i in new[first]])
        text_start = np.searchsorted(start, np.cumsum([0, *(len(t) + 1 + (len(t) > 0) for t in texts)]))
        word = np.searchsorted(self.keys, key)
        size = self.size[word]
        size[text_start] = 0  # the line ends that part the texts
        total = np.concatenate([[0], np.cumsum(size)])
        at = np.repeat(self.offset[word] - total[:-1], size) + np.arange(total[-1])
        return self.flat[at], np.diff(total[text_start])


@lru_cache(maxsize=2)
def encoder(model: bytes) -> Encoder:
    """The encoder of a model file's content, shared by the tasks of a Python worker."""
    return Encoder(load_pieces(model))


def _blocks(start: np.ndarray, stop: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Runs of words that span some hundred kilobytes: first and last word, first and last byte."""
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(stop, start[i] + (1 << 18), "right")))
        yield i, j, int(start[i]), int(stop[j - 1])
        i = j


def decode(p: Pieces, ids: np.ndarray) -> bytes:
    """The text that piece ids stand for, without the space that encoding put in front."""
    return b"".join([p.raw[i] for i in ids.tolist()])[1:]


def with_pieces(docs: DataFrame, model: bytes, text_column: str = "text", ids: str = "piece_ids", same: str = "round_trip") -> DataFrame:
    """``docs`` with the piece ids of each text, and whether decoding them gives the text back.

    ``model`` is the content of a SentencePiece model file.  The whole text is
    encoded, as the SentencePiece library does.  A null text counts as empty and
    has no pieces.  All rows and columns stay; columns named like the new ones
    are replaced.
    """
    kept = [c for c in docs.columns if c not in (ids, same)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(model)
        for b in slices(batches, text_column, TEXT_AT_ONCE):
            texts = utf8(b.column(text_column))
            if texts:
                found, n = coder.encode(texts)
                offsets = np.concatenate([[0], np.cumsum(n)])
                back = [decode(coder.pieces, found[i:j]) == t for i, j, t in zip(offsets, offsets[1:], texts)]
                yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32())), pa.array(back)], [*kept, ids, same])

    schema = docs.select(*kept).schema
    return docs.select(*kept).mapInArrow(add, schema.add(ids, ArrayType(IntegerType())).add(same, "boolean"))
