"""Shingle-set groups, collocations and hard negatives against brute force (made-up rows)."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import hyperplane_tree, minhash_bits, phrase_growth

DOCS = "doc_id long, text string, lang string, bucket string, phrase string, label int"


def documents(spark, rows):
    """Rows of (doc_id, text, lang) with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, "x", "y", 3) for row in rows], DOCS)


def varied(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(900)}"
    return words


def made_texts():
    """Families of near copies with 0 to 6 changed words, and odd rows."""
    rng, rows = random.Random(3), []
    for _ in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([3, 5, 40, 90, 120]))]
        rows += [" ".join(varied(rng, base, rng.randrange(7))) for _ in range(25)]
    rows += [rows[0]] * 5 + [rows[30].upper()] * 3 + [None, "", " \n\t", None, "one", "ONE", "one two"]
    return [(i, text, None) for i, text in enumerate(rows)] + [
        (7, "long " * 50_000 + "end", None), (7, "a second text of a repeated id", None),
        (None, "a text without an id", None), (None, "a text without an id", None)]


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


@pytest.mark.parametrize("crowd", [1024, 6])
def test_near_duplicate_sets(spark, monkeypatch, crowd):
    monkeypatch.setattr(minhash_bits, "CROWD", crowd)  # also buckets cut in slots
    rows = made_texts()
    sets = [shingle_set(text) for _, text, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [row[0] for row in rows]
    least = {g: min((i for i, h in zip(ids, group, strict=True) if h == g and i is not None), default=None)
             for g in group}
    want = [(i, len(s), least[g], i == least[g]) for i, s, g in zip(ids, sets, group, strict=True)]
    got = minhash_bits.near_duplicate_sets(documents(spark, rows)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert len({w[2] for w in want}) < len(rows) - 50  # the families are found
    assert minhash_bits.near_duplicate_sets(documents(spark, rows[:1]).limit(0)).count() == 0


def test_similarity_estimate_corrects_chance():
    rng = np.random.default_rng(1)
    smallest = rng.integers(0, 2 ** 63, (3, minhash_bits.MINIMA)).astype(np.uint64)
    smallest[1, :120] = smallest[0, :120]
    bits = minhash_bits.packed_bits(smallest)
    near, far = minhash_bits.estimated(bits[[0, 0]], bits[[1, 2]])
    assert abs(near - 120 / minhash_bits.MINIMA) < 0.12 and abs(far) < 0.2


def plain_collocations(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for piece in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i:i + k] for q, a in phrases.items() for k in range(2, len(q))
                 for i in range(len(q) - k + 1) if 100 * a >= 80 * f[q[i:i + k]]}
        found = []
        for p, a in phrases.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                found.append((-score, -a, b" ".join(p), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [4, 400])
def test_collocations(spark, top):
    rng = random.Random(5)
    vocabulary = [*"abcdefghij", "한국", "Éa", "x y"]
    weights = [2.0 ** -i for i in range(len(vocabulary))]
    rows = []
    for i in range(150):
        words = rng.choices(vocabulary, weights, k=rng.choice([0, 1, 30, 60]))
        for at in range(0, len(words), 9):
            words[at:at] = rng.choice([["New", "York", "City", "Hall"], ["the", "end"], ["la", "la", "la"]])
        rows.append((i, rng.choice([" ", "  ", "\t"]).join(words) + rng.choice([".", "!\n", ""]) + "New york",
                     rng.choice(["en", "en", None, "fr"])))
    rows += [(200, None, "en"), (200, "", None), (201, "la " * 20_000, "de"), *rows[:5]]
    got = phrase_growth.collocations(documents(spark, rows), top, least=5).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, top, 5)
    assert phrase_growth.collocations(documents(spark, rows[:1]).limit(0)).count() == 0


def test_collocation_scores_pass_64_bits(spark):
    counts = spark.createDataFrame([(2 ** 60, 2 ** 62)], "a long, b long")
    assert counts.select(phrase_growth.ratio(counts["a"], counts["b"])).first()[0] == 500_000


def plain_negatives(rows, anchors):
    ids, matrix = np.array([r[0] for r in rows]), np.array([np.floor(256 * np.array(r[1])) for r in rows])
    matrix, labels, out = matrix.astype(np.int64), np.array([r[2] for r in rows]), []
    for i in np.flatnonzero(np.isin(ids, anchors)):
        scores = matrix @ matrix[i]
        order = np.lexsort((ids, -scores))
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            near = [j for j in order if labels[j] != labels[i]
                    and 80 * scores[p] <= 100 * scores[j] <= 100 * scores[p]][:5]
            out += [(ids[i], ids[p], n + 1, ids[j], scores[p], scores[j]) for n, j in enumerate(near)]
    return sorted(out)


def test_hard_negatives(spark):
    rng = np.random.default_rng(8)
    centers = rng.normal(size=(9, 6)) * 2
    rows = [(i, (centers[i % 9] + rng.normal(size=6) * 0.3).round(2).tolist(), int(rng.integers(4)))
            for i in range(1500)]
    rows += [(1500 + i, rows[3][1], i % 3) for i in range(300)]  # equal vectors of several labels
    odd = [(5000, None, 1), (5001, [float("nan")] * 6, 1), (5002, [None] * 6, 1), (5003, rows[0][1], None),
           (None, rows[0][1], 1), (5004, [], 2), rows[7], rows[7]]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd],
                                  "vec_id long, embedding array<double>, label int, block string, score int")
    got = hyperplane_tree.hard_negatives(table, table.where("vec_id % 50 = 0")).collect()
    want = plain_negatives(rows, range(0, 6000, 50))
    assert sorted(map(tuple, got)) == want and len(want) > 200
    assert hyperplane_tree.hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_tree_leaves_out_siblings():
    rng = np.random.default_rng(2)
    matrix = (np.repeat(rng.normal(size=(20, 5)) * 900, 100, axis=0) + rng.normal(size=(2000, 5))).astype(np.int64)
    tree = hyperplane_tree.HyperplaneTree(np.arange(2000), matrix, np.zeros(2000, np.int64))
    seen = []
    tree.matrix = type("Counted", (np.ndarray,), {"__getitem__": lambda self, rows: (
        seen.append(np.size(rows)), np.asarray(self)[rows])[1]})(matrix.shape, np.int64, matrix.copy())
    every = np.array([hyperplane_tree.NONE]), np.array([np.iinfo(np.int64).max])
    ids, _ = tree.search(matrix[:1], np.zeros(1, np.int64), np.zeros(1, np.int64), *every, True, 5)
    assert set(ids[0]) <= set(range(1, 100)) and sum(seen) < 1000
