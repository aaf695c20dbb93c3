"""Near words and their forms against a comparison of every pair of words, on texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tidemark.llm.spelling import spelling_variants

SCHEMA = "text string, word string, n string, form string"


def _edits_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(texts: list[str | None], min_length: int, min_count: int, ratio: int) -> dict[str, tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = Counter(r.translate(lower) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    near = {w: [v for v in counts if _edits_apart(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_forms_equal_a_comparison_of_all_pairs(spark, seed):
    pick = random.Random(seed)
    words = ["".join(pick.choices("abé", k=pick.randint(2, 5))) for _ in range(150)]
    texts = [" ".join(pick.choices(words, weights=[1 / (i + 1) for i in range(150)], k=400)) for _ in range(6)]
    texts += [None, "", "ÀÉà AAB aab, aaab! 中aabĀaab", "x" * 50, texts[0]]
    docs = spark.createDataFrame([(t, "w", None, "f") for t in texts], SCHEMA)
    got = spelling_variants(docs, min_length=2, min_count=2, ratio=2).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == _expected(texts, 2, 2, 2)
    assert len(got) == len({r.word for r in got})


def test_chains_of_forms_end_in_one_root(spark):
    text = " ".join(["spelling"] * 125 + ["speling"] * 25 + ["speing"] * 5)
    got = {r.word: (r.form, r.root) for r in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert got == {"spelling": (None, "spelling"), "speling": ("spelling", "spelling"), "speing": ("speling", "spelling")}


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).count() == 0
