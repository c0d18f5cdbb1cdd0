"""Top-k, ties, paging and row numbering against brute-force Python."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import ranking
from tessera.operators.ranking import SortKey, number_rows, offset_fetch, rank_at_most, skip_take_with_ties, top_k


def brute_rank(values):
    """SQL rank (1 + count strictly greater) of each non-null value."""
    present = [v for v in values if v is not None]
    return [None if v is None else 1 + sum(1 for w in present if w > v) for v in values]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=0, max_size=30), st.integers(1, 6))
def test_rank_at_most_keeps_all_ties(spark, values, k):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.rank for r in rank_at_most(df, "v", k).collect()}
    ranks = brute_rank(values)
    want = {i: r for i, r in enumerate(ranks) if r is not None and r <= k}
    assert got == want


@settings(max_examples=6, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=0, max_size=25), st.integers(0, 4), st.integers(1, 4))
def test_skip_take_with_ties(spark, values, skip, take):
    rows = [(f"b{i:02d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "dni string, n int")
    got = sorted(r.dni for r in skip_take_with_ties(df, "n", "dni", skip, take).collect())
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    ranks = {d: 1 + sum(1 for _, w in rows if w > v) for d, v in rows}
    want = sorted(d for d, _ in ordered[skip:] if ranks[d] <= skip + take)
    assert got == want


def test_ties_on_text_and_dates(spark):
    days = [f"2024-01-0{d}" for d in (1, 2, 2, 3, 3, 3, 4)]
    df = spark.createDataFrame(list(enumerate(days)), "id int, colour string").withColumn("day", F.to_date("colour"))
    for column in ("colour", "day"):
        down = skip_take_with_ties(df, column, "id", 2, 1)
        assert sorted(r.id for r in down.collect()) == [4, 5]
        up = skip_take_with_ties(df, column, "id", 1, 1, descending=False)
        assert sorted(r.id for r in up.collect()) == [1, 2]


def test_top_k_and_page_positions(spark):
    rows = [(i, (i * 7) % 5) for i in range(23)]
    df = spark.createDataFrame(rows, "id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    brute = sorted(rows, key=lambda r: (-r[1], r[0]))
    top = [(r.position, r.id) for r in top_k(df, order, 4).orderBy("position").collect()]
    assert top == [(p + 1, brute[p][0]) for p in range(4)]
    page = [(r.position, r.id) for r in offset_fetch(df, order, 10, 5).orderBy("position").collect()]
    assert page == [(p + 1, brute[p][0]) for p in range(10, 15)]
    assert offset_fetch(df, order, 30, 5).count() == 0


def test_number_rows_across_partitions(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice(["b", "a", None, "c"]), rnd.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, city string, v int").repartition(6)
    numbered = number_rows(df, [F.col("city").asc_nulls_last(), F.col("v").desc(), F.col("id").asc()])
    got = [(r.position, r.id) for r in numbered.orderBy("position").collect()]
    brute = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", -r[2], r[0]))
    assert got == [(p + 1, r[0]) for p, r in enumerate(brute)]


@pytest.mark.parametrize("gathered", [100_000, 3])
def test_pages_with_ties_over_several_columns(spark, monkeypatch, gathered):
    """Every direction and place of nulls, against sorting in Python; with ``gathered`` 3 nearly every page counts as deep."""
    monkeypatch.setattr(ranking, "GATHERED", gathered)
    r = random.Random(1)
    rows = [(i, r.choice([None, "a", "b", "é"]), r.choice([None, 1, 2])) for i in range(40)]
    df = spark.createDataFrame(rows, "id long, name string, n int").repartition(4)
    cases = [(False, False, 0, 3), (True, False, 7, 1), (False, True, 5, 9), (True, True, 38, 2), (False, False, 40, 5), (True, False, 30, 50)]
    for descending, nulls_first, skip, take in cases[:: 1 if gathered > 3 else 2]:
        keys = [SortKey("name", descending, nulls_first), SortKey("n", not descending, nulls_first)]

        def place(v, desc, code):
            return (1 if nulls_first else 3, 0) if v is None else (2, -code(v) if desc else code(v))

        rank = lambda x: (place(x[1], descending, ord), place(x[2], not descending, int))
        ordered = sorted(rows, key=lambda x: (rank(x), x[0]))
        expected = [x for x in ordered[skip:] if sum(rank(y) < rank(x) for y in rows) < skip + take]
        got = ranking.page_with_ties(df, keys, "id", skip, take)
        assert sorted(map(tuple, got.collect())) == sorted(expected), (descending, nulls_first, skip, take)


def test_deep_pages_read_their_ranges(spark, monkeypatch):
    monkeypatch.setattr(ranking, "GATHERED", 10)
    df = spark.range(1000).repartition(5)
    for skip, take in ((0, 20), (500, 3), (995, 20), (1000, 5)):
        page = ranking.offset_fetch(df, [F.desc("id")], skip, take)
        assert [tuple(x) for x in page.orderBy("position").collect()] == [(999 - i, i + 1) for i in range(skip, min(skip + take, 1000))]


def test_running_total(spark):
    r = random.Random(7)
    rows = [(i, r.randrange(9), r.randrange(-3, 4)) for i in range(300)]
    total, expected = 0, {}
    for i, k, n in sorted(rows, key=lambda x: (x[1], x[0])):
        total += n
        expected[i] = total
    got = ranking.running_total(spark.createDataFrame(rows, "id long, k long, n long").repartition(6), [F.col("k"), F.col("id")], "n", "so_far")
    assert {x.id: x.so_far for x in got.collect()} == expected
