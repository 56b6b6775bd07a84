"""Item pairs, similarity, components, navigation ranking and models."""

from __future__ import annotations

import collections
import fractions
import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators.graph import damped_rank, group_components
from shoplens.operators.pairs import cooccurrence
from shoplens.operators.similarity import cosine_top_neighbors
from shoplens.plans import items, matrix
from tests import brute


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def _groups(cells, key):
    groups = collections.defaultdict(dict)
    for r in cells:
        groups[tuple(r[k] for k in key)][r["item_id"]] = r["click_count"]
    return groups


def test_pair_cooccurrence(spark, tables_dir):
    cells = matrix.visitor_item_window_counts(spark, tables_dir).collect()
    want = collections.Counter()
    for members in _groups(cells, ["window_start", "visitor_id"]).values():
        for a, b in itertools.combinations(sorted(members), 2):
            want[(a, b)] += 1
    got = {(r["item_a"], r["item_b"]): r["windows"]
           for r in items.item_pair_cooccurrence(spark, tables_dir).collect()}
    assert got == dict(want)


def test_block_split_gives_same_pairs(spark):
    from shoplens.operators.indexing import dense_index
    from shoplens.operators.similarity import pair_products
    rows = [("g1", f"i{k:03d}", k % 3 + 1) for k in range(40)] + \
           [("g2", f"i{k:03d}", 1) for k in range(0, 40, 3)] + [("g3", "i001", 2)]
    df = spark.createDataFrame(rows, "v string, item_id string, c long")
    index = dense_index(df, "item_id", "idx")
    names = {r["idx"]: r["item_id"] for r in index.collect()}
    assert sorted(names) == list(range(40))

    def products(**sizes):
        return {tuple(sorted((names[r["a"]], names[r["b"]]))): r["dot"]
                for r in pair_products(df, index, **sizes).collect()}

    small = products(block_size=4, slice_entries=10)
    large = products(block_size=1000)
    want = collections.Counter()
    by_group = collections.defaultdict(dict)
    for g, i, w in rows:
        by_group[g][i] = w
    for members in by_group.values():
        for a, b in itertools.combinations(sorted(members), 2):
            want[(a, b)] += members[a] * members[b]
    assert small == large == dict(want)
    cells = df.withColumnRenamed("v", "visitor_id").withColumn("window_start", df["c"] * 0)
    assert cooccurrence(cells, block_size=4).count() == len(want)


def test_partners_travel_as_lists(spark):
    from shoplens.operators.similarity import partner_lists
    rows = [("crawler", f"i{k:02d}", 1) for k in range(60)] + [("v", "i03", 2), ("v", "i40", 3)]
    df = spark.createDataFrame(rows, "v string, item_id string, c long")
    index = spark.createDataFrame([(f"i{k:02d}", k) for k in range(60)], "item_id string, idx int")
    for mirrored, pairs in ((False, 60 * 59 // 2), (True, 60 * 59)):
        lists = partner_lists(df, index, block_size=16, slice_entries=5, mirrored=mirrored).collect()
        found = {(r["lo"] * 16 + r["pos"], r["hi"] * 16 + b): dot
                 for r in lists for b, dot in zip(r["partners"], r["dots"])}
        # A row per item and block of partners, not one per pair.
        assert len(lists) <= 60 * 4 and len(found) == pairs
        assert found[3, 40] == 7 and set(found.values()) == {1, 7}


def test_similarity_top10(spark, tables_dir):
    totals = matrix.visitor_item_totals(spark, tables_dir).collect()
    vectors = collections.defaultdict(dict)
    for r in totals:
        vectors[r["item_id"]][r["visitor_id"]] = r["click_count"]
    ss = {i: sum(c * c for c in v.values()) for i, v in vectors.items()}
    want = {}
    for a, va in vectors.items():
        scored = []
        for b, vb in vectors.items():
            if a == b:
                continue
            dot = sum(c * vb.get(v, 0) for v, c in va.items())
            if dot > 0:
                scored.append((-fractions.Fraction(dot * dot, ss[b]), b, dot))
        for rank, (_, b, dot) in enumerate(sorted(scored)[:10], 1):
            want[(a, b)] = (rank, dot / math.sqrt(ss[a] * ss[b]))
    got = {(r["item_id"], r["neighbor_id"]): (r["rank"], r["similarity"])
           for r in items.item_similarity_top10(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for k, (rank, sim) in want.items():
        assert got[k][0] == rank and math.isclose(got[k][1], sim, rel_tol=1e-12)


def test_similarity_blocks_agree(spark, tables_dir):
    totals = matrix.visitor_item_totals(spark, tables_dir)
    small = cosine_top_neighbors(totals, n=10, block_size=64, slice_entries=50)
    whole = items.item_similarity_top10(spark, tables_dir)
    assert small.exceptAll(whole).count() == 0 and whole.exceptAll(small).count() == 0


def test_sums_of_a_block_pair_travel_only_where_tasks_share_it(spark):
    rows = [(f"v{k % 23}", f"i{k * k % 37}", k % 5 + 1) for k in range(300)]
    rows += [("all", f"i{k}", 1) for k in range(37)]
    totals = (spark.createDataFrame(rows, "visitor_id string, item_id string, click_count long")
              .groupBy("visitor_id", "item_id").agg(F.sum("click_count").alias("click_count")))

    def nearest(**sizes):
        found = cosine_top_neighbors(totals, n=4, block_size=8, **sizes)
        steps = found._jdf.queryExecution().executedPlan().toString().count("FlatMapGroupsInPandas")
        return steps, sorted(tuple(r) for r in found.collect())

    steps, whole = nearest()
    assert steps == 1
    assert nearest(slice_entries=20) == (1, whole)
    assert nearest(slice_entries=20, task_entries=30) == (2, whole)


def test_components(spark, tables_dir):
    cells = matrix.visitor_item_window_counts(spark, tables_dir).collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in _groups(cells, ["window_start", "visitor_id"]).values():
        ordered = sorted(members)
        for i in ordered:
            parent.setdefault(i, i)
        for i in ordered[1:]:
            ra, rb = find(ordered[0]), find(i)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(list)
    for i in parent:
        comps[find(i)].append(i)
    want = {i: (min(c), len(c)) for c in comps.values() for i in c}
    got = {r["item_id"]: (r["component_id"], r["component_size"])
           for r in items.item_cooccurrence_components(spark, tables_dir).collect()}
    assert got == want


def test_components_of_a_chain(spark):
    rows = [(g, i) for g, i in [(1, "d"), (1, "c"), (2, "c"), (2, "b"), (3, "b"), (3, "a"),
                                (4, "x"), (5, "y"), (5, "x")]]
    df = spark.createDataFrame(rows, "g int, item_id string")
    got = {r["item_id"]: (r["component_id"], r["component_size"])
           for r in group_components(df, ["g"]).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
                   "x": ("x", 2), "y": ("x", 2)}


def _power_rank(edges, damping=0.85):
    nodes = sorted({s for s, _, _ in edges} | {d for _, d, _ in edges})
    out = collections.defaultdict(float)
    for s, _, w in edges:
        out[s] += w
    n = len(nodes)
    score = {v: 1.0 / n for v in nodes}
    for _ in range(2000):
        dangling = sum(score[v] for v in nodes if out[v] == 0)
        new = {v: (1 - damping) / n + damping * dangling / n for v in nodes}
        for s, d, w in edges:
            new[d] += damping * score[s] * w / out[s]
        diff = sum(abs(new[v] - score[v]) for v in nodes)
        score = new
        if diff < 1e-15:
            break
    return score


def test_damped_rank_small_graph(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("c", "d", 3),
             ("a", "a", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = {r["node"]: r["score"] for r in damped_rank(df).collect()}
    want = _power_rank(edges)
    assert got.keys() == want.keys()
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for k in want:
        assert math.isclose(got[k], want[k], abs_tol=1e-10)


def test_page_transition_rank(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    rows, _ = brute.decoded_rows(f"{tables_dir}/log_messages.parquet")

    def page(u):
        cut = len(u)
        for ch in "?#":
            k = u.find(ch)
            if k >= 0:
                cut = min(cut, k)
        return u[:cut]

    weights = collections.Counter((page(r["referrer_url"]), page(r["url"])) for r in rows
                                  if r["url"] is not None and r["referrer_url"] is not None)
    edges = [(s, d, w) for (s, d), w in weights.items()]
    want = _power_rank(edges)
    inflow = collections.Counter()
    for (_, d), w in weights.items():
        inflow[d] += w
    got = {r["page"]: (r["score"], r["in_views"])
           for r in items.page_transition_rank(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    for p, s in want.items():
        assert math.isclose(got[p][0], s, abs_tol=1e-10)
        assert got[p][1] == inflow[p]


def _auc(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_purchase_propensity_ranks_buyers_higher(spark, data_dir):
    out = items.purchase_propensity(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert all(r["day"] > items.TRAIN_UNTIL and 0 <= r["probability"] <= 1 for r in out)
    assert len({(r["visitor_id"], r["day"]) for r in out}) == len(out)
    assert _auc([(r["probability"], r["label"]) for r in out]) >= 0.65


def test_als_recommendations_shape(spark, small_tables):
    recs = items.item_als_recommendations(spark, small_tables).collect()
    totals = matrix.visitor_item_totals(spark, small_tables).collect()
    known_items = {r["item_id"] for r in totals}
    per_visitor = collections.defaultdict(list)
    for r in recs:
        assert r["item_id"] in known_items
        per_visitor[r["visitor_id"]].append(r["rank"])
    assert set(per_visitor) == {r["visitor_id"] for r in totals}
    for ranks in per_visitor.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) <= 10
