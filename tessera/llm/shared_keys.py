"""Keys, such as hashes of text parts, that several documents hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import materialise

#: Documents that are looked at to learn which keys are frequent, and how many of them must hold such a key.
LOOKED_AT, OFTEN = 16_000, 8
#: Keys that meet in one group, about.
TOGETHER = 1 << 20
#: Bits of a packed key. Different keys that agree on them are rare, and then taken for one.
KEY_BITS = 48


def held_by_several(held: DataFrame, keys: str) -> DataFrame:
    """One row for each document and key, where another document holds the key too.

    ``held`` has ``doc_id`` (long) and ``keys``, an array of numbers.  Returns
    ``doc_id``, ``key``, ``first_id`` (the smallest id that holds the key) and
    ``uses`` (how many rows do).

    All holders of a key meet in one task, which a key of a third of all
    documents would overload.  Keys of about one document in 2000 or more are
    therefore counted where their rows lie, and only the counts move.  Some
    documents, picked at random, tell which keys these are; this decides how rows
    travel, never which ones are returned.  It names at most an eighth as many keys
    as these documents hold, however many others there are.
    """
    def spread(rows: DataFrame) -> DataFrame:
        return rows.select("doc_id", F.explode(keys).alias("key"))

    def shared(rows: DataFrame) -> DataFrame:
        counted = rows.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("uses"))
        return counted.where("first_id < last_id").drop("last_id")

    part = min(1.0, LOOKED_AT / max(1, held.count()))
    looked_at = spread(held.sample(part, seed=1)).groupBy("key").count()
    frequent = F.broadcast(materialise(looked_at.where(F.col("count") >= OFTEN).select("key"), "frequent-keys"))
    counts = materialise(shared(spread(held).join(frequent, "key", "left_semi")), "frequent-counts")
    others = spread(held).join(frequent, "key", "left_anti").repartition("key")
    columns = ["doc_id", "key", "first_id", "uses"]
    return others.join(shared(others).hint("shuffle_hash"), "key").select(columns).union(
        spread(held).join(F.broadcast(counts), "key").select(columns))


def pack_keys(ids: np.ndarray, keys: np.ndarray, groups: int) -> pa.RecordBatch:
    """Random 64-bit ``keys`` and the ids that hold them, as one small row for each of the ``groups`` that keys fall into.

    Sorted keys lie close together and so do the ids of neighbouring documents;
    only the differences are kept, which takes about 5 bytes for both.
    """
    order = np.argsort(keys)
    keys, ids = keys[order] >> np.uint64(64 - KEY_BITS), ids[order]
    edges = np.searchsorted(keys, np.array([-(-(g << KEY_BITS) // groups) for g in range(groups + 1)], np.uint64))
    filled = np.flatnonzero(np.diff(edges))
    packed = []
    for start, end in zip(edges[filled], edges[filled + 1], strict=True):
        least = ids[start:end].min()
        pair = np.stack([np.diff(keys[start:end], prepend=np.uint64(0), append=keys[end - 1]), np.append(ids[start:end] - least, least).view(np.uint64)])
        planes = pair.view(np.uint8).reshape(-1, 8).T  # the high bytes, mostly zero, come together
        packed.append(pa.compress(planes.tobytes(), codec="zstd", asbytes=True))
    sizes = pa.array(np.diff(edges)[filled], pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), sizes, pa.array(packed, pa.binary())], names=["group", "n_keys", "packed"])


def shared_of_packed(n_keys: list[int], packed: list[bytes]) -> pa.Table:
    """What ``held_by_several`` returns, for all rows of one group that ``pack_keys`` made."""
    keys, ids = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for n, row in zip(n_keys, packed, strict=True):
        planes = np.frombuffer(pa.decompress(row, 16 * (n + 1), codec="zstd"), np.uint8).reshape(8, -1)
        steps, places = np.ascontiguousarray(planes.T).view(np.uint64).reshape(2, -1)
        keys.append(np.cumsum(steps[:-1]))
        ids.append(places[:-1].view(np.int64) + places[-1:].view(np.int64))
    keys, ids = np.concatenate(keys), np.concatenate(ids)
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    uses = np.diff(starts, append=len(keys))
    first, last = (f.reduceat(ids, starts) if len(ids) else ids for f in (np.minimum, np.maximum))
    several = np.repeat(first < last, uses)
    columns = [ids, keys.view(np.int64), np.repeat(first, uses), np.repeat(uses, uses)]
    return pa.table([pa.array(c[several], pa.int64()) for c in columns], names=["doc_id", "key", "first_id", "uses"])
