"""Operators against brute-force Python versions, on generated rows."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlake.operators import exclude_known, first_by_key, sample_with_replacement, slice_rows, with_position
from postlake.operators.components import connected_components
from postlake.sources.tables import range_predicates

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "A", "b ", None]), st.integers(0, 5), st.integers(0, 9)),
                min_size=1, max_size=40))
def test_first_by_key_matches_python(spark, rows):
    df = spark.createDataFrame([(k, t, o, f"{k}-{t}-{o}") for k, t, o in rows], "k string, t int, o int, v string")
    got = {r.k: (r.t, r.o, r.v) for r in first_by_key(df, ["k"], ["t", "o"]).collect()}
    want = {}
    for k, t, o in rows:
        cand = (t, o, f"{k}-{t}-{o}")
        if k not in want or cand < want[k]:
            want[k] = cand
    assert got == want


def test_first_by_key_hot_key_is_combined_before_the_shuffle(spark):
    df = spark.range(100000).select((F.col("id") % 3 == 0).cast("string").alias("k"), F.col("id").alias("t"))
    plan = first_by_key(df, ["k"], ["t"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan


def test_exclude_known_keeps_null_keys_and_repeats(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), ("b", 4), ("B", 5)], "k string, n int")
    known = spark.createDataFrame([("a",), (None,), ("b",), ("b",)], "k string")
    assert sorted(r.n for r in exclude_known(df, known, ["k"]).collect()) == [3, 5]


def test_slice_rows_and_positions(spark):
    df = spark.createDataFrame([(i, str(i)) for i in random.Random(1).sample(range(100), 100)], "i int, s string")
    got = slice_rows(df, ["i"], 37, 5).collect()
    assert [(r.position, r.i) for r in got] == [(p, p) for p in range(37, 42)]
    assert slice_rows(df, ["i"], 98, 5).count() == 2
    pos = with_position(df.repartition(7)).collect()
    assert sorted(r.position for r in pos) == list(range(100))


def test_sample_with_replacement_is_seeded_and_uniform(spark):
    df = spark.range(200).withColumnRenamed("id", "row").repartition(5)
    a = sample_with_replacement(spark, df, 11001, seed=100).collect()
    b = sample_with_replacement(spark, df, 11001, seed=100).collect()
    assert sorted(r.draw for r in a) == list(range(11001))
    assert sorted((r.draw, r.row) for r in a) == sorted((r.draw, r.row) for r in b)
    share = sum(1 for r in a if r.row < 50) / 11001
    assert abs(share - 0.25) < 5 * (0.25 * 0.75 / 11001) ** 0.5 + 1 / 11001


def _components_py(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_via = {}
    for node, via in links:
        find(node)
        by_via.setdefault(via, []).append(node)
    for nodes in by_via.values():
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@SLOW
@given(st.lists(st.tuples(st.sampled_from([f"k{i}" for i in range(12)]), st.sampled_from([f"i{i}" for i in range(8)])),
                min_size=1, max_size=30))
def test_connected_components_match_union_find(spark, links):
    df = spark.createDataFrame(links, "node string, via string")
    got = {r.node: r.component for r in connected_components(spark, df).collect()}
    assert got == _components_py(links)


def test_connected_components_long_chain(spark):
    links = [(f"n{i:03d}", f"v{i}") for i in range(40)] + [(f"n{i + 1:03d}", f"v{i}") for i in range(40)]
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "node string, via string")).collect()}
    assert set(got.values()) == {"n000"} and len(got) == 41


@given(st.integers(-50, 50), st.integers(0, 200), st.integers(1, 20),
       st.lists(st.one_of(st.none(), st.integers(-100, 300)), max_size=30))
def test_range_predicates_cover_every_value_once(lo, width, n, values):
    hi = lo + width
    preds = range_predicates("x", lo, hi, n)

    def holds(pred, x):
        expr = pred.replace("x IS NULL", str(x is None))
        if x is None:
            return "True" in expr and expr.endswith("True")
        return eval(expr.replace("AND", "and").replace("OR", "or").replace("x", str(x)).replace("1 = 1", "True"))

    for x in values:
        assert sum(1 for p in preds if holds(p, x)) == 1, (x, preds)


def test_sample_does_not_depend_on_how_rows_are_split(spark):
    df = spark.range(5_000).selectExpr("id", "id % 7 AS kind")
    one, other = (sample_with_replacement(spark, df.repartition(n), 500, seed=3) for n in (1, 9))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, other.collect()))
