"""Lines of parents and reach along edges, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import deque

from pyspark.sql import functions as F

from tessera.operators.graphs import lines_to_top, reach


def test_long_lines_circles_and_what_hangs_below_them(spark):
    line = [(i, i - 1 if i else None) for i in range(1001)]
    circle = [(2000, 2002), (2001, 2000), (2002, 2001), (2003, 2001), (2004, 2003), (3000, 3000), (3001, 3000)]
    rows = [*line, *circle, (4000, 9999), (4001, 4000)]
    got = {r.id: (r.top, r.levels) for r in lines_to_top(spark.createDataFrame(rows, "id long, boss long"), "id", "boss").collect()}
    assert got == {i: (0, i) for i, _ in line} | {i: (None, None) for i, _ in circle} | {4000: (4000, 0), 4001: (4000, 1)}
    assert lines_to_top(spark.createDataFrame([], "id long, boss long"), "id", "boss").count() == 0


def test_reach_matches_breadth_first_search(spark):
    r = random.Random(3)
    edges = [(r.randrange(60), r.randrange(60)) for _ in range(75)] + [(100 + i, 101 + i) for i in range(12)] + [(5, 5), (5, 100), (5, 100), (None, 5), (5, None)]
    table = spark.createDataFrame(edges, "a long, b long")
    for seed in (5, 107, 777):
        steps, queue = {seed: 0}, deque([seed])
        while queue:
            at = queue.popleft()
            for a, b in edges:
                if a == at and b is not None and b not in steps:
                    steps[b] = steps[at] + 1
                    queue.append(b)
        assert {x.node: x.steps for x in reach(table, "a", "b", F.lit(seed)).collect()} == steps
    assert reach(table.limit(0), "a", "b", F.lit(None)).count() == 0
