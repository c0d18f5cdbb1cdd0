"""Periods against a replay of the changes, ranges against all pairs, covers against sets; all rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tessera.operators import division
from tessera.operators.division import best_covers
from tessera.operators.intervals import as_of, count_containing, validity_periods


def test_periods_match_a_replay_of_the_changes(spark):
    r = random.Random(8)
    start = datetime(2024, 1, 1)
    base = {k: (r.choice("ab"), r.choice([1, None])) for k in range(0, 30, 2)}
    changes = []
    for change in range(400):
        key, op = r.randrange(32), r.choice("IUUUDX")
        changes.append((change, op, key, None if op == "D" else (r.choice("ab"), r.choice([1, 2, None])), start + timedelta(hours=r.randrange(60))))
    changes = r.sample([*changes, *changes[::5]], k=480)
    extract = spark.createDataFrame([(k, *v) for k, v in base.items()], "id long, job string, pay int")
    feed = spark.createDataFrame(changes, "change_id long, op string, id long, after struct<job string, pay int>, at timestamp_ntz").repartition(3)
    periods = validity_periods(extract, feed, "id", ["job", "pay"], "at")
    inserted = {k for _, op, k, *_ in changes if op == "I"}

    def state(key: int, time: datetime):
        seen = [c for c in changes if c[2] == key and c[4] <= time and c[1] in "IUD"]
        if key not in base and key not in inserted:
            return None
        return max(seen, key=lambda c: c[0])[3] if seen else base.get(key)

    times = [start + timedelta(minutes=30 * i) for i in range(-1, 125)]
    lookups = spark.createDataFrame([(k, t) for k in range(33) for t in times], "who long, time timestamp_ntz").withColumnRenamed("who", "id")
    got = {(x.id, x.time): (x.job, x.pay) for x in as_of(lookups, periods, "id", "time").collect()}
    assert got == {(k, t): state(k, t) or (None, None) for k in range(33) for t in times}
    by_key = {}
    for p in periods.collect():
        by_key.setdefault(p.id, []).append(p)
    for own in by_key.values():
        own.sort(key=lambda p: p.valid_from or datetime.min)
        assert all(a.valid_to <= b.valid_from and (a.valid_to < b.valid_from or (a.job, a.pay) != (b.job, b.pay)) for a, b in zip(own, own[1:]))


def test_containing_ranges_match_all_pairs(spark):
    r = random.Random(2)
    bound = lambda: r.choice([None, r.randrange(-5, 50), r.randrange(-5, 50), r.choice([-(10**9), 10**9])])
    ranges = [(r.choice([1, 2, None]), bound(), bound()) for _ in range(300)]
    points = [(i, r.choice([1, 2, 3, None]), r.choice([None, 7, *range(-8, 55)])) for i in range(500)]
    got = count_containing(spark.createDataFrame(points, "id long, year long, price long").repartition(5), "price",
                           spark.createDataFrame(ranges, "year long, low long, high long").repartition(3), "low", "high", "year", "n")
    assert got.columns == ["id", "year", "price", "n"]
    within = lambda y, p, b: y is not None and p is not None and y == b[0] and (b[1] is None or b[1] <= p) and (b[2] is None or p <= b[2]) and not (
        b[1] is not None and b[2] is not None and b[1] > b[2])
    assert sorted(map(tuple, got.collect()), key=lambda x: x[0]) == [(i, y, p, sum(within(y, p, b) for b in ranges)) for i, y, p in points]


def test_best_covers_match_sets(spark):
    r = random.Random(6)
    holdings = [(f"b{r.randrange(40)}", r.choice([None, *range(8)])) for _ in range(150)] + [(None, 1), ("c1", 20), ("c2", 20), ("c2", 20)]
    demands = [(f"d{i}", r.choice([None, *range(9)])) for i in range(12) for _ in range(r.randrange(1, 6))] + [("none", None), ("nobody", 30), ("one", 20)]
    has, wants = {}, {}
    for table, out in ((holdings, has), (demands, wants)):
        for who, item in table:
            if who is not None and item is not None:
                out.setdefault(who, set()).add(item)
    expected = set()
    for d, items in wants.items():
        most = max(len(items & own) for own in has.values())
        expected |= {(d, b, len(items), most) for b, own in has.items() if most and len(items & own) == most}
    got = best_covers(spark.createDataFrame(holdings, "buyer string, item long"), "buyer", spark.createDataFrame(demands, "dealer string, item long"), "dealer", "item")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert {x[1] for x in expected if x[0] == "one"} == {"c1", "c2"}


def test_best_covers_deals_out_more_tasks_for_more_meetings(spark, monkeypatch):
    holdings = spark.createDataFrame([(f"b{i}", j) for i in range(60) for j in {i % 7, i % 11, i % 13}] + [("all", j) for j in range(13)], "buyer string, item long")
    demands = spark.createDataFrame([(f"d{i}", (i + j) % 14) for i in range(20) for j in range(5)], "dealer string, item long")
    written = []
    plain = type(holdings).repartition
    monkeypatch.setattr(type(holdings), "repartition", lambda df, n, *columns: written.append(n) or plain(df, n, *columns))
    for meetings in (1_000_000, 100):
        monkeypatch.setattr(division, "MEETINGS", meetings)
        rows = best_covers(holdings, "buyer", demands, "dealer", "item").collect()
        assert sorted((r.dealer, r.held) for r in rows if r.buyer == "all") == sorted((f"d{i}", 5 - (i >= 9 and i <= 13)) for i in range(20))
    assert set(written[:4]) == {1} and min(written[4:]) > 5
