"""The manifest against a plain tree, and what it says of altered rows.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tessera.llm.merkle import fold, manifest, row_digest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 8])) for i in range(0, len(out[-1]), 8)])
    return out


def siblings(tree: list[list[str]], i: int) -> list[tuple[str, str]]:
    out = []
    for nodes in tree[:-1]:
        start = i // 8 * 8
        out.append(("".join(nodes[start:i]), "".join(nodes[i + 1 : start + 8])))
        i //= 8
    return out


def test_proofs_match_a_plain_tree(spark):
    sizes = {None: 9, "": 1, "a": 8, "b": 65, "é": 3, "z": 513, **{f"g{i}": 1 for i in range(5)}}
    rows = [(g, i // 2 if i % 5 else None, f"text {g} {i // 3}", "old") for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "part string, id long, text string, path string").repartition(3)
    leaves = table.withColumn("leaf", row_digest(F.col("id"), F.col("text")))
    got = manifest(leaves, "leaf", "part", ["id", "leaf"])
    assert got.columns == ["part", "id", "text", "leaf", "subroot", "root", "path"]

    of_row = lambda i, t: sha((f"{len(str(i))}:{i}" if i is not None else "-") + f"{len(t.encode())}:{t}")
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    members = {g: sorted(((i is not None, i or 0, of_row(i, t)) for p, i, t, _ in rows if p == g)) for g in groups}
    trees = {g: levels([leaf for *_, leaf in members[g]]) for g in groups}
    top = levels([trees[g][-1][0] for g in groups])
    expected = sorted((str(g), leaf, trees[g][-1][0], top[-1][0], siblings(trees[g], k) + siblings(top, n))
                      for n, g in enumerate(groups) for k, (*_, leaf) in enumerate(members[g]))
    assert sorted((str(r.part), r.leaf, r.subroot, r.root, [tuple(p) for p in r.path]) for r in got.collect()) == expected
    assert got.where(fold(F.col("leaf"), F.col("path")) != F.col("root")).count() == 0
    assert got.where(fold(row_digest(F.col("id"), F.upper("text")), F.col("path")) == F.col("root")).count() == 0


def test_small_tables(spark):
    schema = "part string, leaf string"
    assert manifest(spark.createDataFrame([], schema), "leaf", "part", ["leaf"]).count() == 0
    alone = manifest(spark.createDataFrame([(None, "x")], schema), "leaf", "part", ["leaf"]).first()
    assert (alone.subroot, alone.root, alone.path) == ("x", "x", [])


def test_values_cannot_run_into_each_other(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc"), ("-", "abc")], "a string, b string")
    assert rows.select(row_digest(F.col("a"), F.col("b"))).distinct().count() == 5
