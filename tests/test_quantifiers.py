"""ALL / ANY / NOT IN and the entity questions against brute-force SQL logic.

Many small cases are evaluated in one Spark job: each case has a probe
value and a set (possibly empty, possibly holding nulls); the expected truth
value is computed in Python with SQL three-valued logic.
"""

from __future__ import annotations

import operator

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.quantifiers import (
    edge_roles,
    having_all,
    having_none,
    having_only,
    not_in,
    peers_of,
    quantified_all,
    quantified_any,
)

OPS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


def cmp3(op, x, s):
    if x is None or s is None:
        return None
    return OPS[op](x, s)


def and3(values):
    out = True
    for v in values:
        if v is False:
            return False
        if v is None:
            out = None
    return out


def or3(values):
    out = False
    for v in values:
        if v is True:
            return True
        if v is None:
            out = None
    return out


def summaries(spark, cases):
    """One row per case: probe x and the set summary as a struct column."""
    probes = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(cases)], "case int, x int")
    members = spark.createDataFrame([(i, v) for i, (_, s) in enumerate(cases) for v in s], "case int, v int")
    agg = members.groupBy("case").agg(
        F.count(F.lit(1)).alias("n"), F.count("v").alias("n_values"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    joined = probes.join(agg, "case", "left")
    return joined.select(
        "case", "x",
        F.struct(
            F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_values", F.lit(0)).alias("n_values"),
            F.col("lo"), F.col("hi"),
        ).alias("s"),
    )


values = st.one_of(st.none(), st.integers(-3, 3))
case = st.tuples(values, st.lists(values, max_size=4))


@settings(max_examples=5, deadline=None)
@given(st.lists(case, min_size=1, max_size=40))
def test_all_and_any_match_three_valued_logic(spark, cases):
    df = summaries(spark, cases)
    cols = []
    for name, op in [("gt", ">"), ("ge", ">="), ("lt", "<"), ("le", "<=")]:
        cols.append(quantified_all(F.col("x"), op, F.col("s")).alias(f"all_{name}"))
        cols.append(quantified_any(F.col("x"), op, F.col("s")).alias(f"any_{name}"))
    got = {r["case"]: r for r in df.select("case", *cols).collect()}
    for i, (x, s) in enumerate(cases):
        for name, op in [("gt", ">"), ("ge", ">="), ("lt", "<"), ("le", "<=")]:
            want_all = and3([cmp3(op, x, v) for v in s]) is True
            want_any = or3([cmp3(op, x, v) for v in s]) is True
            assert bool(got[i][f"all_{name}"]) == want_all, (x, s, op)
            assert bool(got[i][f"any_{name}"]) == want_any, (x, s, op)


def test_fixed_edge_cases(spark):
    cases = [
        (None, []),          # empty set: ALL true even for a null probe, ANY false
        (5, []),
        (5, [None]),         # only a null: unknown both ways
        (5, [1, None]),      # ANY true (5 > 1), ALL unknown
        (0, [1, None]),      # ALL false (0 > 1 fails), ANY unknown
        (5, [1, 2]),
        (None, [1]),
        (2, [2, 2]),
    ]
    df = summaries(spark, cases)
    got = {r["case"]: (r["a"], r["y"]) for r in df.select(
        "case", quantified_all(F.col("x"), ">", F.col("s")).alias("a"), quantified_any(F.col("x"), ">", F.col("s")).alias("y")
    ).collect()}
    truth = [(bool(got[i][0]), bool(got[i][1])) for i in range(len(cases))]
    assert truth == [(True, False), (True, False), (False, False), (False, True), (False, False),
                     (True, True), (False, False), (False, False)]


def _not_in_ids(spark, probes, members):
    p = spark.createDataFrame([(i, x) for i, x in enumerate(probes)], "id int, x int")
    m = spark.createDataFrame([(v,) for v in members], "v int")
    return sorted(r["id"] for r in not_in(p, "x", m, "v").collect())


def test_not_in_null_semantics(spark):
    probes = [1, 2, None]
    assert _not_in_ids(spark, probes, []) == [0, 1, 2]           # empty set keeps even the null probe
    assert _not_in_ids(spark, probes, [1]) == [1]                # plain exclusion; null probe unknown
    assert _not_in_ids(spark, probes, [1, None]) == []           # a null member makes every row unknown
    assert _not_in_ids(spark, probes, [3, 3]) == [0, 1]


def test_having_all_only_none(spark):
    # Made-up purchases: (buyer, colour, dealer).
    rows = [("a", "rojo", "D1"), ("a", "blanco", "D1"), ("b", "rojo", "D2"), ("b", None, "D1"),
            ("c", "blanco", "D1"), ("c", "blanco", None), ("d", None, "D1")]
    df = spark.createDataFrame(rows, "dni string, color string, cifc string")
    both = having_all(df, "dni", [F.col("color") == "rojo", F.col("color") == "blanco"])
    assert sorted(r.dni for r in both.collect()) == ["a"]
    only = having_only(df, "dni", F.col("cifc") == "D1")
    assert sorted(r.dni for r in only.collect()) == ["a", "c", "d"]   # an unknown dealer is no counterexample
    people = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "dni string")
    none = having_none(people, df, "dni", F.col("color") == "rojo")
    assert sorted(r.dni for r in none.collect()) == ["c", "d", "e"]


def test_peers_and_edge_roles(spark):
    sales = spark.createDataFrame([("s", 1), ("s", 2), ("p", 2), ("q", 3), ("r", None), ("s", None)], "dni string, m int")
    assert sorted(r.dni for r in peers_of(sales, "dni", "m", F.lit("s")).collect()) == ["p"]
    assert sorted(r.dni for r in peers_of(sales, "dni", "m", F.lit("s"), include_seed=True).collect()) == ["p", "s"]
    assert peers_of(sales, "dni", "m", F.lit("nobody")).count() == 0
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,), (5,)], "id int")
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 5), (1, 9)], "a int, b int")
    roles = {r.id: r.role for r in edge_roles(nodes, edges, "id", "a", "b").collect()}
    assert roles == {1: "sends_only", 2: "both", 3: "receives_only", 4: "neither", 5: "both"}


@settings(max_examples=5, deadline=None)
@given(st.lists(values, max_size=8), st.lists(values, max_size=5))
def test_not_in_matches_three_valued_logic(spark, probes, members):
    got = _not_in_ids(spark, probes, members)
    want = [i for i, x in enumerate(probes) if and3([None if x is None or v is None else x != v for v in members]) is True]
    assert got == want
