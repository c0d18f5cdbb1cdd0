"""Join shapes, group extremes and typed conforming on built rows with odd cases."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.numbers import with_fraction_key
from tessera.operators.aggregates import children_per_parent, groups_above_average, groups_at_extreme, rows_at_extreme
from tessera.operators.constraints import fk_violations
from tessera.operators.joins import natural_join, pairs_sharing, theta_join, with_endpoints, with_parent
from tessera.sources.conform import conform
from tessera.sources.specs import TableSpec


def test_pairs_both_orientations_and_null_groups(spark):
    df = spark.createDataFrame([("a", "X"), ("b", "X"), ("c", "X"), ("d", None), ("e", None), ("f", "Y")], "id string, city string")
    got = sorted((r.id_a, r.id_b) for r in pairs_sharing(df, "city", "id").collect())
    assert got == [("a", "b"), ("a", "c"), ("b", "a"), ("b", "c"), ("c", "a"), ("c", "b")]


def test_parent_lookup_drops_roots_and_orphans(spark):
    emp = spark.createDataFrame([(1, None, 100), (2, 1, 150), (3, 1, None), (4, 9, 10)], "id int, boss int, pay int")
    got = sorted((r.id, r.parent_pay) for r in with_parent(emp, "id", "boss", ["pay"]).collect())
    assert got == [(2, 100), (3, 100)]
    counts = sorted(tuple(r) for r in children_per_parent(emp, "id", "boss", "n").collect())
    assert counts == [(1, 2)]                      # 9 names no row; childless rows are absent


def test_edge_endpoints_keep_repeats_and_drop_missing_ends(spark):
    nodes = spark.createDataFrame([(1, 5), (2, 3), (3, None)], "id int, len int")
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 7), (3, 1)], "s int, d int")
    got = sorted(tuple(r) for r in with_endpoints(edges, nodes, "s", "d", "id", ["len"]).collect())
    assert got == [(1, 2, 5, 3), (1, 2, 5, 3), (3, 1, None, 5)]


def test_natural_and_theta_joins(spark):
    d = spark.createDataFrame([(10, 1, "A"), (20, None, "B")], "dept int, mgr int, name string")
    e = spark.createDataFrame([(100, 1, 10), (101, 2, 10), (102, None, 20)], "emp int, mgr int, dept int")
    got = sorted(tuple(r) for r in natural_join(d, e).select("dept", "mgr", "name", "emp").collect())
    assert got == [(10, 1, "A", 100)]            # both shared columns must match; nulls never do
    left = spark.createDataFrame([(1, "x"), (2, "y")], "k int, c string")
    right = spark.createDataFrame([("x",), ("z",)], "c2 string")
    got = sorted(tuple(r) for r in theta_join(left, right, F.col("c") != F.col("c2")).collect())
    assert got == [(1, "x", "z"), (2, "y", "x"), (2, "y", "z")]


def test_group_extremes_with_ties(spark):
    counts = spark.createDataFrame([(1, 3), (2, 5), (3, 5), (4, 3), (5, 4)], "g int, n int")
    got = sorted(tuple(r) for r in groups_at_extreme(counts, "n").collect())
    assert got == [(1, 3, "fewest"), (2, 5, "most"), (3, 5, "most"), (4, 3, "fewest")]
    same = spark.createDataFrame([(1, 2), (2, 2)], "g int, n int")
    assert sorted(tuple(r) for r in groups_at_extreme(same, "n").collect()) == [
        (1, 2, "fewest"), (1, 2, "most"), (2, 2, "fewest"), (2, 2, "most")]
    prices = spark.createDataFrame([(1, None), (2, 7), (3, 7), (4, 9)], "id int, p int")
    assert sorted(r.id for r in rows_at_extreme(prices, "p").collect()) == [2, 3]
    assert rows_at_extreme(prices.where("p IS NULL"), "p").count() == 0


def test_groups_above_average_is_exact_and_skips_null_groups(spark):
    # Totals 1, 2 and 3 (mean exactly 2): only 3 is strictly above; the all-null group is ignored.
    rows = [("a", Decimal(1)), ("b", Decimal(2)), ("c", Decimal(1)), ("c", Decimal(2)), ("d", None)]
    df = spark.createDataFrame(rows, "k string, q decimal(20,0)")
    got = [(r.k, r.total) for r in groups_above_average(df, ["k"], "q").collect()]
    assert got == [("c", Decimal(3))]


def test_composite_foreign_key_in_another_column_order(spark):
    parent = spark.createDataFrame([("o1", "a1"), ("o2", "a1")], "offer string, agency string")
    child = spark.createDataFrame([(1, "a1", "o1"), (2, "a1", "o3"), (3, None, "o1")], "id int, ag string, of string")
    bad = fk_violations(child, ["ag", "of"], parent, ["agency", "offer"])
    assert [r.id for r in bad.collect()] == [2]   # a partly null key is exempt


def test_conform_casts_and_reports_type_failures(spark):
    spec = TableSpec(
        "t",
        T.StructType([T.StructField("id", T.LongType()), T.StructField("amount", T.DecimalType(4, 2)),
                      T.StructField("code", T.StringType())]),
        required=("id",), lengths={"code": 3},
    )
    # Text input: a number loaded into a text column is kept as text; overflow and junk are rejected.
    raw = spark.createDataFrame([("1", "12.50", "7"), ("x", "1.00", "ab"), ("2", "123.45", "abc"), (None, None, "abcd")],
                                "id string, amount string, code string")
    got = [(r.id, r.amount, r.code, r.reject_reason) for r in conform(raw, spec).collect()]
    assert got == [(1, Decimal("12.50"), "7", None), (None, Decimal("1.00"), "ab", "id_type"),
                   (2, None, "abc", "amount_type"), (None, None, "abcd", "id_null")]


def test_fraction_key_orders_exactly(spark):
    # Pairs whose quotients agree to more than 20 digits, negatives and whole numbers.
    rows = [(1, 10**18 + 1, 10**18), (2, 10**18 + 2, 10**18 + 1), (3, -7, 2), (4, -3, 1), (5, 7, 2), (6, 0, 5),
            (7, 10**17, 3), (8, 10**17 + 1, 3)]
    df = spark.createDataFrame([(i, Decimal(n), d) for i, n, d in rows], "id int, num decimal(38,0), den long")
    got = [r.id for r in with_fraction_key(df, "num", "den", "k").orderBy("k", "id").collect()]
    want = [i for i, _, _ in sorted(rows, key=lambda r: (Fraction(r[1], r[2]), r[0]))]
    assert got == want
