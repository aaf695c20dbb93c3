"""Each operator against brute force or an exact round trip, on small rows made up for these tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, hidden_markov, licenses, line_dedup, mixing, near_dedup, passages, pieces, top_k_search, toxicity
from tidemark.llm.cuckoo import build

SCHEMA = "doc_id long, text string, source string, size string, copies string, lines string"


def _words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abdeginorst", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, empty and long texts, copies, and columns named like results."""
    base = _words(1, 120)
    changed = [*base[:60], "other", *base[61:]]
    texts = [
        " ".join(base), " ".join(changed), " ".join(base), None, "", "A common line here\nfirst own line", "  a COMMON line here \nsecond own line",
        " ".join(_words(2, 30) + base[20:90]), " ".join(_words(3, 20000)), "Released under the MIT license. ñandú 🙂",
    ]
    rows = [(i, t, None if i == 4 else f"s{i % 2}", "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "text without an id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_line_dedup_keeps_a_repeated_line_in_the_smallest_id(docs, empty):
    out = {r.doc_id: r for r in line_dedup.dedup_lines(docs).collect()}
    assert out[5].text == "A common line here\nfirst own line" and out[5].n_dropped == 0
    assert out[6].text == "second own line" and (out[6].n_lines, out[6].n_dropped) == (2, 1)
    assert out[2].text == "" and out[3].text == "" and out[3].n_lines == 1
    assert len(out) == docs.count() and line_dedup.dedup_lines(empty).count() == 0


def test_deleting_documents_undoes_their_insertion(spark):
    make = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    first, second = make((1, "a line that repeats\nalone at first")), make((2, "a line that repeats\nsomething else"), (3, "a line that repeats"))
    index = line_dedup.empty_index(first, 2).insert(first).insert(second)
    held = lambda i: sorted((r.refs, r.first_doc) for r in i.counts.collect() if r.refs > 1)
    assert held(index) == [(3, 1)]
    assert held(index.delete(make((1, "")).select("doc_id"))) == [(2, 2)]
    assert held(index.delete(second.select("doc_id"))) == []


def test_cuckoo_filter_never_forgets_and_deletes():
    import numpy as np

    keys = np.random.default_rng(0).integers(0, 2**63, 5000).astype(np.uint64)
    sieve = build(keys, 0)
    assert sieve.contains(keys).all()
    sieve.delete(keys[:2500])
    assert sieve.contains(keys[2500:]).all() and sieve.contains(keys[:2500]).mean() < 0.05


def test_hidden_markov_base_counts_and_total_probability(docs, empty):
    learn = F.coalesce(F.col("doc_id") != 7, F.lit(True))
    out = hidden_markov.score_texts(docs, learn, states=2, rounds=2).collect()
    texts = [((r.text or "").lower().split(), r.doc_id != 7) for r in docs.collect()]
    counts = Counter(w for words, used in texts if used for w in [*words, None])
    total = sum(counts.values())
    expected = sorted(sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in [*words, None]) for words, _ in texts)
    assert sorted(r.base_score for r in out) == pytest.approx(expected)
    assert all(r.train_tokens == total and r.score < 0 for r in out)
    assert hidden_markov.score_texts(empty, F.lit(True), rounds=1).count() == 0


def test_pieces_equal_the_library_and_round_trip(docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        out = pieces.with_pieces(docs, f.read()).collect()
    assert all(r.round_trip and r.piece_ids == library.encode(r.text or "") for r in out)


def test_near_duplicates_join_copies_and_leave_others_alone(docs, empty):
    out = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()}
    assert out == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}
    assert near_dedup.near_duplicates(empty).count() == 0
    assert near_dedup.one_per_class(docs).columns == docs.columns


def test_near_duplicates_with_repeated_paragraphs_share_bands(spark):
    rarity = near_dedup.Rarity(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for distinct, times, more in ((90, 4, 60), (6, 50, 40), (30, 12, 60)):
        for seed in range(20):
            paragraph = _words(seed, distinct) * times
            texts = [" ".join(paragraph).encode(), " ".join(paragraph + _words(100 + seed, more)).encode()]
            values, counts, _ = near_dedup.vectors(texts, rarity)
            keys, owner = near_dedup.band_keys(values, counts, 14, 3, 96)
            assert np.isin(keys[owner == 0], keys[owner == 1]).any()
    rows = [(1, " ".join(_words(1, 90) * 4)), (2, " ".join(_words(1, 90) * 4 + _words(2, 60)))]
    out = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, out)) == [(1, 1, 2), (2, 1, 2)]


def test_mix_meets_targets_and_repeats_itself(docs, empty):
    out = mixing.mix(docs).collect()
    taken = Counter()
    for r in out:
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix(docs).collect()))
    assert all(taken[r.source] <= r.target + 1 for r in out) and mixing.mix(empty).count() == 0
    assert mixing.source_targets({"a": 10, "b": 1000, None: 90}, (1, 2, 3), 3) == {"a": 30.0, "b": 800.0, None: 270.0}


def test_budget_is_fitted_as_well_as_any_subset_can():
    import numpy as np

    pick = np.random.default_rng(3)
    for _ in range(50):
        lengths = np.unique(pick.integers(1, 50, 5))
        counts = pick.integers(1, 6, len(lengths))
        budget = int(pick.integers(0, (lengths * counts).sum()))
        sums = {0}
        for length, n in zip(lengths.tolist(), counts.tolist()):
            sums = {s + length * k for s in sums for k in range(n + 1)}
        assert (mixing.fit_lengths(lengths, counts, budget) * lengths).sum() == max(s for s in sums if s <= budget)


def test_budget_of_few_long_documents_is_fitted_as_well_as_any_subset_can():
    pick = np.random.default_rng(4)
    cases = [(np.array([80_000, 90_000, 100_000]), 170_000)] + [(np.unique(pick.integers(1, 300_000, 9)), int(pick.integers(70_000, 900_000))) for _ in range(30)]
    for lengths, budget in cases:
        sums = {0}
        for length in lengths.tolist():
            sums |= {s + length for s in sums}
        taken = mixing.fit_lengths(lengths, np.ones(len(lengths), np.int64), budget)
        assert taken.max() <= 1 and (taken * lengths).sum() == max(s for s in sums if s <= budget)
    assert mixing._fit_few(np.arange(100_000, 100_021), np.ones(21, np.int64), 1_000_000) is not None


def test_license_notice_is_found_with_its_span(docs, empty):
    found = licenses.license_notices(docs).collect()
    assert [(r.doc_id, r.license, r.notice) for r in found] == [(9, "MIT", "Released under the MIT license")]
    assert licenses.license_notices(empty).count() == 0


def test_licenses_that_differ_in_a_word_are_told_apart():
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    conditions = f"{licenses._BSD} 1. {licenses._BSD_TWO.replace('disclaimer. ', 'disclaimer. 2. ')}"
    texts = {
        gnu.format("", 2): "GPL-2.0-or-later", gnu.format("", 3): "GPL-3.0-or-later", gnu.format("Lesser ", 3): "LGPL-3.0-or-later", gnu.format("Lesser ", 2.1): "LGPL-2.1-or-later",
        gnu.format("Library ", 2).replace("program", "library"): "LGPL-2.0-or-later", gnu.format("Lesser ", 2.1).replace("program", "library"): "LGPL-2.1-or-later",
        gnu.format("", 2).replace("program", "library"): "GPL-2.0-or-later",
        gnu.format("Affero ", 3): "AGPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only", "It is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0-only",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0", "Licensed under CC BY-NC-ND 3.0.": "CC-BY-NC-ND-3.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Licensed under the Eclipse Public License, Version 2.0.": None, "Released under the BSD License.": None,
        conditions: "BSD-2-Clause", f"{conditions} 3. {licenses._BSD_NAMES}": "BSD-3-Clause", f"{licenses._ISC}.": "0BSD",
    }
    plain = [f"Some words before. {t} Some words after.".encode().translate(licenses.LETTERS_ONLY) for t in texts]
    found = [[] for _ in texts]
    for text, name, *_ in licenses.Templates(licenses.TEMPLATES).scan(plain, 0.8):
        found[text].append(name)
    assert dict(zip(texts, found)) == {t: [name] if name else [] for t, name in texts.items()}
    for name, text in licenses.TEMPLATES:
        assert [x[1] for x in licenses.Templates(licenses.TEMPLATES).scan([text.encode().translate(licenses.LETTERS_ONLY)], 0.8)] == [name]


def test_toxicity_on_held_out_rows(spark, empty):
    pick = random.Random(5)
    rude, usual = ["idiot", "moron", "scum"], [*_words(9, 300), *("ideal idle more most mouse scene school scarf".split() * 5)]
    rows = [(i, " ".join(pick.choices(usual, k=60) + (pick.choices(rude, k=6) if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "toxic"))
    out = toxicity.with_toxicity(docs, model).where("doc_id >= 200").collect()
    assert sum((r.toxicity >= 0.7) == bool(r.toxic) for r in out) >= 0.97 * len(out)
    assert toxicity.with_toxicity(empty, toxicity.train(empty, docs.limit(0))).count() == 0


def test_top_k_search_equals_brute_force(spark):
    pick = random.Random(2)
    rows = [(i, [pick.gauss(0, 1) for _ in range(20)]) for i in range(300)]
    rows += [(300, rows[7][1]), (301, None), (302, [1.0, None]), (303, [float("nan")] * 20), (304, [])]
    got = top_k_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, k=5, block_rows=40).collect()
    from math import floor

    usable = {i: [floor(1024 * x) for x in v] for i, v in rows if i < 301 or i == 304}
    want = []
    for q in (0, 100, 200, 300):
        best = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == want


def test_top_k_search_of_many_queries_makes_no_copies_of_them(spark):
    pick = np.random.default_rng(3)
    vectors = pick.integers(-9, 10, (2500, 6))
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = top_k_search.top_k(table, F.col("vec_id") % 5 == 0, k=3, scale=1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Generate" not in plan and "Broadcast" not in plan
    scores = vectors[::5] @ vectors.T
    want = [(5 * q, n, int(i), int(s[i])) for q, s in enumerate(scores) for n, i in enumerate([i for i in np.lexsort((np.arange(2500), -s)) if i != 5 * q][:3], 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_repeated_passage_is_found_in_the_later_document(docs, empty):
    found = passages.repeated_passages(docs).collect()
    assert {r.doc_id for r in found} == {1, 2, 7} and {r.other_doc_id for r in found} == {0}
    assert any(r.doc_id == 7 and r.first_word == 30 and r.n_words == 70 for r in found)
    assert passages.repeated_passages(empty).count() == 0


def test_passage_with_a_changed_word_anywhere_is_alike():
    for n in range(50, 71):
        shingles = np.arange(n - 4, dtype=np.uint64)
        for changed in range(n):
            own = shingles.copy()
            own[max(0, changed - 4) : changed + 1] += np.uint64(1000)
            around = np.arange(5000, 5030, dtype=np.uint64)
            found = passages.alike_stretches(np.concatenate([around, own, around]), shingles, 46, 0.8)
            assert len(found) == 1 and found[0][1] - found[0][0] >= 46
            first, stop = found[0]
            kept = np.isin(own, shingles).sum()
            assert np.isin(np.concatenate([around, own, around])[first:stop], shingles).sum() == kept >= 0.8 * (stop - first)


def test_repeated_passage_with_a_word_changed_near_its_start(spark):
    passage = _words(21, 60)
    changed = [*passage[:14], "other", *passage[15:]]
    rows = [(1, " ".join(_words(22, 40) + passage + _words(23, 40))), (2, " ".join(_words(24, 40) + changed + _words(25, 40)))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.first_word, r.n_words, r.other_doc_id) for r in found] == [(2, 40, 60, 1)]


def test_repeated_passages_that_hold_a_common_phrase(spark, monkeypatch):
    """Pairs share 60 words, 34 of them a phrase that three unrelated earlier documents have too."""
    texts, later = [], set()
    for n in range(60):
        seed = 1000 * (n + 1)
        phrase = _words(seed, 34)
        passage = _words(seed + 1, 13) + phrase + _words(seed + 2, 13)
        around = [_words(seed + 10 + i, 40) for i in range(10)]
        texts += [" ".join(around[i] + phrase + around[i + 1]) for i in range(0, 6, 2)]
        texts += [" ".join(around[i] + passage + around[i + 1]) for i in range(6, 10, 2)]
        later.add(len(texts) - 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for crowd in (passages.CROWD, 1):
        monkeypatch.setattr(passages, "CROWD", crowd)
        found = {(r.doc_id, r.other_doc_id) for r in passages.repeated_passages(docs).collect()}
        assert found <= {(i, i - 1) for i in later}
        assert len(found) >= 0.95 * len(later)


def test_repeated_passages_whose_parts_all_stand_in_earlier_documents(spark, monkeypatch):
    """Pairs share 60 words, one of them changed; three earlier documents have 39 of these words each, too few for a passage."""
    texts, later = [], set()
    for n in range(30):
        seed = 1000 * (n + 1)
        passage, around = _words(seed, 60), [_words(seed + 10 + i, 40) for i in range(10)]
        changed = [*passage[: 2 * n], "other", *passage[2 * n + 1 :]]
        parts = [passage[:39], passage[21:], passage[10:49], passage, changed]
        texts += [" ".join(around[2 * i] + part + around[2 * i + 1]) for i, part in enumerate(parts)]
        later.add(len(texts) - 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for crowd in (passages.CROWD, 1):
        monkeypatch.setattr(passages, "CROWD", crowd)
        found = passages.repeated_passages(docs).collect()
        assert {(r.doc_id, r.other_doc_id) for r in found} == {(i, i - 1) for i in later}
        assert all(r.n_words >= 50 for r in found)


def test_a_word_repeated_over_and_over_is_looked_up_once(spark, monkeypatch):
    """Texts made up for the test: each says five of eight words 26 times over, in some order."""
    pick, pool = random.Random(4), _words(50, 8)
    texts = [" ".join(w for word in pick.sample(pool, 5) for w in [word] * 26) for _ in range(40)]
    tables, keep = {}, passages.saved
    monkeypatch.setattr(passages, "saved", lambda df, name: tables.setdefault(name, keep(df, name)))
    monkeypatch.setattr(passages, "_compared", lambda plain, candidates, *_: spark.createDataFrame([], "doc_id long, first_word long, n_words long, other_doc_id long, other_first_word long"))
    passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    keys = tables["rare-shingles"]
    assert 0 < keys.count() == keys.select("id", "shingle").distinct().count()


def test_fingerprints_recover_the_differing_paragraphs(spark, empty):
    texts = ["\n".join(_words(s, 40)) for s in range(3)] + [None, "", "a\nb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in fingerprints.edit_fingerprints(docs).collect()}
    for i, text in enumerate(t or "" for t in texts):
        following = texts[i - 1] or ""
        half = len(text) // 2
        own, edited, other = (set(t.split("\n")) for t in (text, text[: len(text) - half] + following[:half], following))
        near = lambda x: 1 - len(own ^ x) / (len(own) + len(x))
        assert (out[i].near_edited, out[i].near_next) == pytest.approx((near(edited), near(other)))
    assert out[3].fingerprint == out[4].fingerprint and fingerprints.edit_fingerprints(empty).count() == 0
