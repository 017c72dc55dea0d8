"""Distributed operators against brute-force versions on small built rows, odd cases included."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from estate.operators.components import connected_components, star_edges
from estate.operators.identity import assign_sequence
from estate.operators.ranking import rank_desc
from estate.operators.running import running_sum
from estate.operators.sampling import keep
from estate.plans.loading import with_repeated_key_flag
from estate.session import side_by_side


def brute_rank(rows, by_idx, val_idx):
    out = []
    for r in rows:
        g = [x for x in rows if tuple(x[i] for i in by_idx) == tuple(r[i] for i in by_idx)]
        if r[val_idx] is None:
            greater = sum(1 for x in g if x[val_idx] is not None)
        else:
            greater = sum(1 for x in g if x[val_idx] is not None and x[val_idx] > r[val_idx])
        out.append((*r, greater + 1))
    return sorted(out, key=repr)


def test_rank_desc_matches_brute_force_with_ties_nulls_and_a_hot_group(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        grp = 0 if i < 300 else rnd.randint(1, 20)  # group 0 holds half the rows
        val = None if rnd.random() < 0.05 else rnd.randint(0, 40)
        rows.append((i, grp, val))
    rows.append((1000, None, 5))
    rows.append((1001, None, None))
    df = spark.createDataFrame(rows, "id long, grp long, val long")
    got = sorted((tuple(r) for r in rank_desc(df, "val", by=["grp"], name="r").collect()), key=repr)
    assert got == brute_rank(rows, [1], 2)
    glob = sorted((tuple(r) for r in rank_desc(df, "val", name="r").collect()), key=repr)
    assert glob == brute_rank(rows, [], 2)


def test_rank_example_totals(spark):
    df = spark.createDataFrame([("a", 90), ("b", 90), ("c", 40)], "k string, v long")
    assert {r.k: r.rank for r in rank_desc(df, "v").collect()} == {"a": 1, "b": 1, "c": 3}


def test_rank_of_empty_input_is_empty(spark):
    df = spark.createDataFrame([], "k string, v long")
    assert rank_desc(df, "v").count() == 0


def brute_running(rows):
    out = []
    for r in rows:
        prior = [x[3] for x in rows if x[1] == r[1] and (x[2], x[0]) <= (r[2], r[0]) and x[3] is not None]
        out.append((*r, sum(prior) if prior else None))
    return sorted(out, key=repr)


def test_running_sum_matches_brute_force_with_a_hot_group_and_nulls(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(800):
        grp = "hot" if i < 400 else rnd.choice(["a", "b", "c", None])  # one group holds half the rows
        val = None if rnd.random() < 0.1 else rnd.randint(-5, 50)
        rows.append((i, grp, rnd.randint(0, 30), val))
    rows.append((900, "only_nulls", 1, None))
    df = spark.createDataFrame(rows, "id long, grp string, day long, val long").repartition(7)
    got = running_sum(df, "val", ["grp"], ["day", "id"], "run")
    assert got.columns == ["id", "grp", "day", "val", "run"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_running(rows)


def test_running_sum_of_empty_input_is_empty(spark):
    df = spark.createDataFrame([], "id long, grp string, val long")
    assert running_sum(df, "val", ["grp"], ["id"], "run").count() == 0


def test_repeated_key_flag_marks_shared_keys_only_when_set(spark):
    rows = [(1, "x", "a"), (1, "x", "b"), (1, "y", "c"), (None, "x", "d"), (None, "x", "e"), (2, None, "f"),
            (2, None, "g")] + [(7, "hot", str(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "p long, e string, payload string")
    got = {r.payload: r.dup for r in with_repeated_key_flag(df, ["p", "e"], "dup").collect()}
    want = {"a": True, "b": True, "c": False, "d": False, "e": False, "f": False, "g": False}
    want.update({str(i): True for i in range(50)})
    assert got == want


def test_assign_sequence_is_dense_under_any_partitioning(spark):
    rows = [(i * 7 % 1001, f"2024-01-{1 + i % 28:02d}") for i in range(1001)]
    base = spark.createDataFrame(rows, "id long, day string")
    for parts in (1, 3, 17):
        got = assign_sequence(base.repartition(parts), ["day", "id"], "n", start=14).collect()
        want = {r[0]: 15 + i for i, r in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
        assert {r.id: r.n for r in got} == want


def test_assign_sequence_distinct_drops_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c")], "id long, k string")
    got = assign_sequence(df, ["k", "id"], "n", distinct=True).collect()
    assert sorted((r.id, r.n) for r in got) == [(1, 1), (2, 2), (3, 3)]


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    rnd = random.Random(11)
    edges = [(rnd.randint(0, 400), rnd.randint(0, 400)) for _ in range(300)]
    edges += [(i, i + 1) for i in range(1000, 1200)]  # a long chain
    edges += [(2000, 2000 + i) for i in range(1, 150)]  # a hub
    edges += [(5, 5)]  # a self loop adds nothing
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def test_star_edges_link_each_member_to_the_smallest(spark):
    df = spark.createDataFrame([(3, "x"), (1, "x"), (2, "x"), (4, None), (5, "y")], "m long, g string")
    got = sorted(tuple(r) for r in star_edges(df, "m", "g").collect())
    assert got == [(2, 1), (3, 1)]


def test_hash_sample_is_reproducible_and_near_its_fraction(spark):
    df = spark.range(200_000).withColumnRenamed("id", "bill_id")
    a = df.filter(keep(["bill_id"], 0.01, 7))
    b = df.repartition(13).filter(keep(["bill_id"], 0.01, 7))
    ids_a = {r.bill_id for r in a.collect()}
    assert ids_a == {r.bill_id for r in b.collect()}
    assert abs(len(ids_a) - 2000) < 300
    other = {r.bill_id for r in df.filter(keep(["bill_id"], 0.01, 8)).collect()}
    assert ids_a != other


def test_side_by_side_keeps_order_and_the_callers_job_group(spark):
    sc = spark.sparkContext
    sc.setJobGroup("estate-test-group", "side by side")
    try:
        got = side_by_side(spark, lambda i: (i, sc.getLocalProperty("spark.jobGroup.id"),
                                      spark.range(i).count()), [3, 1, 2])
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert got == [(3, "estate-test-group", 3), (1, "estate-test-group", 1), (2, "estate-test-group", 2)]
    assert side_by_side(spark, lambda i: i, []) == []
