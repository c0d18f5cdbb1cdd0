"""Keys that several documents hold, and the tables that operators leave behind."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import shared_keys
from tessera.llm.decontamination import contaminated
from tessera.llm.ngram_join import similar_groups
from tessera.llm.store import materialise, only_result_stays
from tessera.session import work_root


@pytest.mark.parametrize(("looked_at", "often"), [(16_000, 8), (16_000, 2), (40, 3), (1, 1)])
def test_shared_keys_match_plain_version(spark, monkeypatch, looked_at, often):
    monkeypatch.setattr(shared_keys, "LOOKED_AT", looked_at)
    monkeypatch.setattr(shared_keys, "OFTEN", often)
    # Every third row holds key 0, many rows share small keys, the others are nearly all alone; one id stands twice.
    held = [(i, [i % 3, i % 17 + 10, i // 2 + 1000, i + 5000]) for i in range(300)] + [(300, []), (301, None), (5, [77777]), (5, [77777])]
    holders: dict[int, list[int]] = {}
    for i, keys in held:
        for key in keys or []:
            holders.setdefault(key, []).append(i)
    expected = sorted((i, key, min(ids), len(ids)) for key, ids in holders.items() if min(ids) < max(ids) for i in ids)
    rows = spark.createDataFrame(held, "doc_id long, keys array<long>").repartition(5)
    assert sorted(tuple(r) for r in shared_keys.held_by_several(rows, "keys").collect()) == expected
    assert shared_keys.held_by_several(rows.limit(0), "keys").count() == 0


@pytest.mark.parametrize("groups", [1, 7])
def test_packed_keys_are_small_and_find_the_same(groups):
    random = np.random.default_rng(1)
    keys = random.integers(0, 2**64, 60_000, np.uint64, endpoint=False)
    keys[50_000:] = keys[:10_000]
    keys[[0, -1, 1, -2]] = 0, 0, 2**64 - 1, 2**64 - 1
    ids = np.repeat(np.arange(600), 100) + 2**62
    batches = [shared_keys.pack_keys(ids[at : at + 30_000], keys[at : at + 30_000], groups).to_pylist() for at in (0, 30_000)]
    assert sum(len(row["packed"]) for batch in batches for row in batch) < 7 * len(keys)

    found = []
    for group in range(groups):
        rows = [row for batch in batches for row in batch if row["group"] == group]
        found += shared_keys.shared_of_packed([row["n_keys"] for row in rows], [row["packed"] for row in rows]).to_pylist()
    holders: dict[int, list[int]] = {}
    for i, key in zip(ids.tolist(), (keys >> np.uint64(64 - shared_keys.KEY_BITS)).tolist(), strict=True):
        holders.setdefault(key, []).append(i)
    expected = [(i, key, min(held), len(held)) for key, held in holders.items() if min(held) < max(held) for i in held]
    assert sorted(tuple(row.values()) for row in found) == sorted(expected)
    assert shared_keys.shared_of_packed([], []).num_rows == 0


def test_an_item_of_few_words_is_found_as_a_whole_document(spark):
    docs = spark.createDataFrame([(1, "Paris, of course"), (2, "it is paris, of course not"), (3, "paris,"), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "paris, OF course"), (2, "of course not so much")], "item_id long, text string")
    assert [tuple(r) for r in contaminated(docs, items).collect()] == [(1, 1, 1, 3, 3)]


def folders(spark) -> set[str]:
    return set(os.listdir(work_root(spark).removeprefix("file:")))


def test_operators_leave_their_result_only(spark):
    docs = spark.createDataFrame([(i, f"one two three four five {i % 2}") for i in range(40)], "doc_id long, text string")
    before = folders(spark)
    groups = similar_groups(docs)
    assert len(folders(spark) - before) == 1
    assert {r.component_id for r in groups.collect()} == {0, 1}


def test_tables_of_a_failed_step_go_and_those_of_its_caller_stay(spark):
    @only_result_stays
    def fails(docs):
        materialise(docs, "first")
        raise ValueError("no result")

    @only_result_stays
    def calls(docs):
        kept = materialise(docs, "second")
        with pytest.raises(ValueError, match="no result"):
            fails(docs)
        return kept.select(F.col("id") + 1)

    before = folders(spark)
    assert sorted(r[0] for r in calls(spark.range(3)).collect()) == [1, 2, 3]
    assert len(folders(spark) - before) == 1
