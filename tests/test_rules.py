"""Admission, counter upkeep and exactly-one lookups on hand-written rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.rules import Lookup, Rule, admit, apply_count_deltas, count_deltas, lookup_one, with_lookups


def test_first_failing_or_unknown_rule_rejects(spark):
    rows = spark.createDataFrame([(1, 10, 5), (2, 99, 500), (3, 10, 500), (4, None, 5), (5, 10, None)], "id int, dept int, pay int")
    depts = spark.createDataFrame([(10,), (10,), (None,)], "dept int")
    found = with_lookups(rows, [Lookup("known", F.col("dept"), depts, "dept")])
    judged = admit(found, [Rule("no_dept", F.col("known")), Rule("cap", F.col("pay") < 100)], -7)
    assert {(r.id, r.accepted, r.error_code, r.reason) for r in judged.collect()} == {
        (1, True, None, None), (2, False, -7, "no_dept"), (3, False, -7, "cap"), (4, False, -7, "no_dept"), (5, False, -7, "cap")}


def test_counters_follow_moves(spark):
    moves = spark.createDataFrame([(1, 2), (None, 2), (1, None), (3, 3), (2, 9)], "old int, new int")
    parents = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "k int, name string")
    start = spark.createDataFrame([(1, 5), (2, 1)], "k int, n int")
    counted = apply_count_deltas(parents, start, count_deltas(moves, "old", "new", "k"), "k", "n")
    assert {tuple(r) for r in counted.collect()} == {(1, "a", 3), (2, "b", 2), (3, "c", 0), (4, "d", 0)}


def test_lookup_tells_none_one_and_many(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "k string")
    candidates = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2), (None, 3)], "ck string, v int")
    assert {tuple(r) for r in lookup_one(keys, "k", candidates, "ck", "v").collect()} == {
        ("a", "ok", 1), ("b", "many", None), ("c", "none", None), (None, "none", None)}
