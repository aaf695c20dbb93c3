"""Classes of near-duplicates against a comparison of all pairs, on texts made up for these tests."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from tidemark.llm import near_dedup


def _classes(texts: list[str], rarity: near_dedup.Rarity, least: float) -> dict[int, int]:
    """Every text's class, named by its smallest member, from the similarities of all pairs."""
    values, counts, _ = near_dedup.vectors([t.encode() for t in texts], rarity)
    entries = [dict(zip((v & near_dedup.VALUE_MASK).tolist(), near_dedup.weigh(v).tolist())) for v in np.split(values, np.cumsum(counts)[:-1])]
    sizes = [sum(e.values()) for e in entries]
    name = list(range(len(texts)))
    for i, a in enumerate(entries):
        for j in range(i):
            common = sum(min(w, entries[j].get(s, 0)) for s, w in a.items())
            if name[i] != name[j] and common >= least * (sizes[i] + sizes[j] - common) - 1e-9:
                low, high = sorted((name[i], name[j]))
                name = [low if n == high else n for n in name]
    return dict(enumerate(name))


def _copies_of_one_text() -> list[str]:
    """A text at 700 and 1,500 copies with one other word each, which are similar to that text but hardly to each other."""
    pick = random.Random(5)
    word = lambda: "".join(pick.choices("abdeginorst", k=7))
    base = [word() for _ in range(54)]
    copies = [" ".join([*base[:at], word(), *base[at + 1 :]]) for at in (pick.randrange(4, 50) for _ in range(1500))]
    return [*copies[:700], " ".join(base), *copies[700:]]


def test_a_crowd_of_near_copies_falls_into_the_same_classes_as_all_pairs(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abdeginorst", k=6))
    base, texts = [word() for _ in range(90)], []
    for _ in range(450):
        at = pick.randrange(80)
        texts.append(" ".join([*base[:at], *(word() for _ in range(pick.choice([1, 2, 5, 9]))), *base[at + pick.randint(0, 8) :]]))
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    got = near_dedup.near_duplicates(docs).collect()
    want = _classes(texts, near_dedup.word_rarity(docs.select("text"), 0.001), 0.8)
    assert len(set(want.values())) > 1
    wrong = [r.doc_id for r in got if r.class_id != want[r.doc_id]]
    assert len(got) == len(texts) and len(wrong) <= 2, wrong


def test_copies_that_are_like_one_text_of_a_crowd_only_are_in_its_class(spark):
    texts = _copies_of_one_text()
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    rarity = near_dedup.word_rarity(docs.select("text"), 0.001)
    values, counts, _ = near_dedup.vectors([t.encode() for t in texts], rarity)
    alike = [len(near) for _, near in near_dedup.similar(np.split(values, np.cumsum(counts)[:-1]), 0.8)]
    assert alike[700] == len(texts) and sorted(alike)[len(texts) // 2] == 2
    apart = [r.doc_id for r in near_dedup.near_duplicates(docs).collect() if r.class_id != 0]
    assert not apart


def test_the_pipeline_keeps_one_text_of_a_crowd_of_copies(spark):
    rows = [*enumerate(_copies_of_one_text()), (5000, "an unrelated text of more than five words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_near_duplicate(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == [0, 5000]
