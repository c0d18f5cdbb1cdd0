"""Documents linked by the Jaccard similarity of their word n-gram sets.

Read as a sparse matrix with a row per document and a column per n-gram, the
overlaps of all pairs are the product of the matrix with its transpose.  Only
cells that can reach the similarity are computed:

1. The columns are dealt into blocks by hash.  Two sets whose sizes are known
   can differ in a bounded number of n-grams only; with more blocks than that,
   similar documents agree on some whole block.  Documents are therefore
   gathered by equal blocks, each reduced to one number.
2. Where few documents agree on a block, each is a row to multiply with the
   others, unless the parities of their n-gram counts in groups of columns
   already differ in more places than similar sets can.  Where many do, all that
   hang together are cut into tiles by size and hash, and tiles whose sizes
   exclude the similarity are never multiplied.  If that takes several tiles, each
   document first meets the least one it shares a block with: what this holds
   together isn't multiplied with itself, so near copies of one text cost as much
   as there are, not the square of it.
3. Each remaining pair of tiles is multiplied block of columns by block of
   columns, adding up overlaps; pairs below the overlap that their sizes ask
   for are discarded, and of the others only as many links are kept as hold
   the tile pair's documents together.

Equal sets are one row of the matrix, so copies cost nothing beyond step 1.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.llm.graph import components
from tessera.llm.shared_keys import LOOKED_AT, OFTEN, TOGETHER, pack_keys, shared_of_packed
from tessera.llm.store import materialise, only_result_stays, own_id
from tessera.llm.words import hash_words, mix, shingles, split_words, text_slices

#: Documents on each side of a tile pair, and n-grams multiplied at a time.
TILE, COLUMNS = 512, 4096
#: Documents with an equal block that are compared pair by pair; more are cut into tiles.
FEW = 16
#: An n-gram is common if one document in so many holds it.
COMMON = 300
#: Ids of near copies that are sent to every task, at most.
SENT = 1_000_000
#: Column groups whose parities are kept for a document, at least; a power of two from 64 on.
GROUPS = 512


def size_classes(largest: int, percent: int) -> np.ndarray:
    """Lower bounds of the size classes: similar sets lie in one class or in two neighbouring ones.

    A class spans twice the ratio that similar sets can have (on a log scale),
    so that about half of all sets have every possible partner in their own class.
    """
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100**2 // percent**2)))
    return np.array(bounds)


def _blocks_of_class(bounds: np.ndarray, c: int, percent: int) -> tuple[int, int, int]:
    """Number of column blocks of a size class, how many of them may be ignored when they
    hold few n-grams, and what counts as few.

    Two similar sets with a largest size in the class differ in fewer than
    ``blocks - spare`` n-grams, so they agree on more than ``spare`` blocks.
    """
    largest = int(bounds[c + 1]) - 1
    differing = (100 - percent) * 2 * largest // (100 + percent)
    few = 3 if percent >= 88 else 1
    spare = largest // 50 + 1 if percent >= 88 else largest // 20 + 1
    return differing + 1 + spare, spare, few


def _signatures_of(values: np.ndarray, blocks: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """One number for each column block of sorted n-grams, and how many n-grams it holds."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    inner = np.arange(1, blocks, dtype=np.uint64) * np.uint64((1 << 64) // blocks if blocks > 1 else 0)
    edges = np.concatenate([[0], np.searchsorted(values, inner), [len(values)]])
    names = mix(np.arange(blocks, dtype=np.uint64) * np.uint64(4099) + np.uint64(salt))
    return mix(sums[edges[1:]] - sums[edges[:-1]] + names), np.diff(edges)


def block_signatures(values: np.ndarray, percent: int, bounds: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Numbers of which two similar documents have one in common at least.

    ``values`` are a document's sorted, distinct n-grams.  Leaving the
    ``common`` ones out can't make two sets differ in more, so blocks are taken
    without them.  Blocks that hold few n-grams are left out as well, unless
    there are too many of them to be sure of another equal one; then the blocks
    of the whole set are added.
    """
    if not len(values):
        return values
    own = int(np.searchsorted(bounds, len(values), "right")) - 1
    rare = np.setdiff1d(values, common, assume_unique=True) if len(common) else values
    out = []
    for c in range(own, int(np.searchsorted(bounds, len(values) * 100 // percent, "right"))):
        blocks, spare, few = _blocks_of_class(bounds, c, percent)
        for whole, kept in enumerate((rare, values)):
            signatures, counts = _signatures_of(kept, blocks, 2 * c + whole)
            weak = counts < few
            sure = weak.sum() <= spare
            out.append(signatures if whole and not sure else signatures[~weak])
            if sure:
                break
    return np.concatenate(out)


def parities(values: np.ndarray) -> np.ndarray:
    """Whether each group of columns holds an odd number of the n-grams, as bits of 64-bit numbers.

    Two sets differ in at least as many n-grams as these bits differ.  There
    are at least as many groups as n-grams, and a power of two, so that the
    two halves of a longer sketch combine (by exclusive or) to a shorter one.
    """
    groups = max(GROUPS, 1 << (len(values) - 1).bit_length())
    odd = np.bincount((values & np.uint64(groups - 1)).astype(np.int64), minlength=groups) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _frequent(batches, size: int):
    """N-grams that several of a task's neighbouring documents hold, with their number."""
    for batch in batches:
        for _, texts in text_slices(batch, "text"):
            words = split_words(texts)
            values, splits = shingles(hash_words(words, fold_case=True), words.splits, size, whole_if_short=True)
            row = np.repeat(np.arange(len(texts)), np.diff(splits))
            order = np.lexsort((row, values))
            values, row = values[order], row[order]
            first = np.concatenate([[True], (values[1:] != values[:-1]) | (row[1:] != row[:-1])]) if len(values) else np.zeros(0, bool)
            found, counts = np.unique(values[first], return_counts=True)
            kept = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[kept].view(np.int64)), pa.array(counts[kept])], names=["ngram", "n"])


def common_ngrams(docs: DataFrame, size: int) -> np.ndarray:
    """N-grams that about one document in COMMON or more holds.

    Which ones these are only decides how well candidates are told apart, never
    the result.  There are at most COMMON times as many as an average document has.
    """
    counts = docs.mapInArrow(partial(_frequent, size=size), "ngram long, n long").groupBy("ngram").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") * COMMON >= docs.count()).where("n > 16").select("ngram").toPandas()
    return np.sort(found.ngram.to_numpy(np.int64).view(np.uint64))


def _rows_of(rows, sets: list[np.ndarray], **lists: list[np.ndarray]) -> pa.RecordBatch:
    """A row per document: id, set size, two digests of the set, and the given lists of 64-bit numbers."""
    columns = {
        "doc_id": rows.column("doc_id"),
        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
        "digest": pa.array(np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
        "digest2": pa.array(np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
    }
    for name, kept in lists.items():
        columns[name] = pa.ListArray.from_arrays(np.cumsum([0, *map(len, kept)]).astype(np.int32), pa.array(np.concatenate(kept).view(np.int64)))
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _texts_sets(batches, size: int):
    """Slices of rows, and the set of n-grams of each text in them, sorted."""
    for batch in batches:
        for rows, texts in text_slices(batch, "text"):
            words = split_words(texts)
            values, splits = shingles(hash_words(words, fold_case=True), words.splits, size, whole_if_short=True)
            yield rows, [np.unique(values[i:j]) for i, j in zip(splits[:-1], splits[1:], strict=True)]


def _sets(batches, size: int):
    """A row per document with its n-grams."""
    for rows, sets in _texts_sets(batches, size):
        yield _rows_of(rows, sets, items=sets)


def _signatures(batches, size: int, percent: int, common: np.ndarray):
    """The block signatures of each document, one a row."""
    bounds = size_classes(1 << 32, percent)
    for _, sets in _texts_sets(batches, size):
        found = [block_signatures(s, percent, bounds, common) for s in sets]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["key"])


def _signed(batches, size: int, percent: int, common: np.ndarray, frequent: np.ndarray, groups: int):
    """A row per document with its parities and ``frequent`` block signatures; the other signatures follow in packed rows."""
    bounds = size_classes(1 << 32, percent)
    kinds = {"doc_id": pa.int64(), "n_shingles": pa.int64(), "digest": pa.int64(), "digest2": pa.int64(), "parities": pa.list_(pa.int64()),
             "often": pa.list_(pa.int64()), "group": pa.int64(), "n_keys": pa.int64(), "packed": pa.binary()}

    def filled(batch: pa.RecordBatch) -> pa.RecordBatch:
        have = dict(zip(batch.schema.names, batch.columns, strict=True))
        return pa.RecordBatch.from_arrays([have[c].cast(kind) if c in have else pa.nulls(len(batch), kind) for c, kind in kinds.items()], names=list(kinds))

    for rows, sets in _texts_sets(batches, size):
        known = rows.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        found = [block_signatures(s, percent, bounds, common) if k else s[:0] for s, k in zip(sets, known, strict=True)]
        flat = np.concatenate(found)
        often = np.isin(flat, frequent)
        ends = np.cumsum([len(f) for f in found])
        documents = _rows_of(rows, sets, parities=[parities(s) for s in sets], often=[flat[e - len(f) : e][often[e - len(f) : e]] for e, f in zip(ends, found, strict=True)])
        yield filled(documents.append_column("group", pa.array(np.arange(len(sets)) % groups, pa.int64())))
        ids = np.repeat(rows.column("doc_id").fill_null(0).to_numpy(zero_copy_only=False), [len(f) for f in found])
        if not often.all():
            yield filled(pack_keys(ids[~often], flat[~often], groups))


def _with_shared(group: pa.Table) -> pa.Table:
    """The documents of a group, and after them a row for each document and signature that another one has too."""
    packed = group.column("packed").is_valid()
    keys = group.filter(packed)
    documents = group.filter(pc.invert(packed)).select(["doc_id", *SAME_SET, "parities", "often"])
    shared = shared_of_packed(keys.column("n_keys").to_pylist(), keys.column("packed").to_pylist())
    return pa.concat_tables([documents, shared], promote_options="default")


def _signed_sets(docs: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """A row per document (id, SAME_SET, parities), and one for each document and block that another one has too
    (doc_id, block, leader: the least document that has it, uses: how many have).

    Blocks that very many documents have are counted where these lie, and the
    others travel packed, as they are most of what is moved.
    """
    common = common_ngrams(docs, size)
    part = min(1.0, LOOKED_AT / max(1, docs.count()))
    seen = Observation()
    looked_at = docs.where("doc_id is not null").sample(part, seed=1).mapInArrow(partial(_signatures, size=size, percent=percent, common=common), "key long")
    counts = looked_at.groupBy("key").agg(F.count("*").alias("n")).observe(seen, F.sum("n").alias("keys"))
    frequent = np.sort(counts.where(F.col("n") >= OFTEN).select("key").toPandas().key.to_numpy(np.int64).view(np.uint64))
    groups = max(1, round((seen.get["keys"] or 0) / part / TOGETHER))

    signed = docs.mapInArrow(
        partial(_signed, size=size, percent=percent, common=common, frequent=frequent, groups=groups),
        "doc_id long, n_shingles long, digest long, digest2 long, parities array<long>, often array<long>, group long, n_keys long, packed binary")
    both = materialise(signed.groupBy("group").applyInArrow(
        _with_shared, "doc_id long, n_shingles long, digest long, digest2 long, parities array<long>, often array<long>, key long, first_id long, uses long"), "sets")
    sets = both.where("key is null")
    held = sets.select("doc_id", F.explode("often").alias("key"))
    uses = held.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("uses"))
    uses = materialise(uses.where("first_id < last_id").drop("last_id"), "frequent-blocks")
    columns = ["doc_id", "key", "first_id", "uses"]
    often = materialise(held.join(F.broadcast(uses), "key").select(columns), "frequent-shared")
    shared = both.where("key is not null").select(columns).union(often).withColumnsRenamed({"key": "block", "first_id": "leader"})
    return sets.select("doc_id", *SAME_SET, "parities"), shared


SET_SCHEMA = "doc_id long, n_shingles long, digest long, digest2 long, items array<long>"
SAME_SET = ["n_shingles", "digest", "digest2"]


def _can_be_similar(percent: int) -> Column:
    """Whether the parities of two sets differ in no more places than sets of these sizes may differ in n-grams."""
    width = F.least(F.size("parities"), F.size("other_parities"))
    xor = lambda a, b: a.bitwiseXOR(b)
    cut = lambda c: F.when(F.size(c) > width, F.zip_with(F.slice(c, 1, width), F.slice(c, width + 1, width), xor)).otherwise(F.col(c))
    differing = F.aggregate(F.zip_with(cut("parities"), cut("other_parities"), xor), F.lit(0), lambda n, x: n + F.bit_count(x))
    return differing * (100 + percent) <= (F.col("n_shingles") + F.col("other_n_shingles")) * (100 - percent)


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Overlap counts of two lists of sets, multiplied in blocks of columns."""
    _, column, uses = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    shared = np.cumsum(uses > 1) - 1
    row = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in [*left, *right]])
    row, column = row[uses[column] > 1], shared[column[uses[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.zeros((len(left), len(right)), np.float32)
    at = 0
    while at < len(column):
        first = column[at]
        to = int(np.searchsorted(column, first + COLUMNS))
        block = np.zeros((len(left) + len(right), min(COLUMNS, column[-1] - first + 1)), np.float32)
        block[row[at:to], column[at:to] - first] = 1
        total += block[: len(left)] @ block[len(left) :].T
        at = to
    return total.astype(np.int64)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> list[int]:
    """Indexes of links that hold together what all links (a[i], b[i]) among n nodes do."""
    parent = list(range(n))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
        x, y = root(x), root(y)
        if x != y:
            parent[x] = y
            kept.append(i)
    return kept


def _links_of_tiles(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links between the two sides of each tile pair in the group."""
    found = [np.zeros((0, 2), np.int64)]
    for _, pair in group.groupby(["cluster", "tiles"], sort=False):
        left, right = pair[pair.side != 1], pair[pair.side != 0]
        if len(left) and len(right):
            sizes = left.n_shingles.to_numpy()[:, None] + right.n_shingles.to_numpy()[None, :]
            overlap = _overlaps([x.view(np.uint64) for x in left["items"]], [x.view(np.uint64) for x in right["items"]])
            i, j = np.nonzero(overlap * (100 + percent) >= sizes * percent)
            ids = np.concatenate([left.doc_id.to_numpy(), right.doc_id.to_numpy()])
            nodes, at = np.unique(ids, return_inverse=True)
            a, b = at[i], at[len(left) + j]
            kept = _forest(a, b, len(nodes))
            found.append(np.stack([nodes[a[kept]], nodes[b[kept]]], axis=1))
    return pd.DataFrame(np.concatenate(found), columns=["a", "b"])


def _tile_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Each document once for every tile pair it takes part in.

    ``members``: doc_id, the columns SAME_SET, cluster, its size n, and
    ``joined``, true for documents of one cluster that hang together already and
    needn't meet each other.  ``side``: 0 and 1 for the two sides of a pair, 2 for
    a tile multiplied with itself.
    """
    # A class spans sizes up to 100/percent times its smallest, so similar sets lie at most one class apart.
    level = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(100 / percent)) + 1e-9).cast("int")
    members = members.withColumn("level", level)
    tiles = members.groupBy("cluster", "level", "joined").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles_here"))
    near = tiles.withColumn("other_level", F.explode(F.array(F.col("level") - 1, "level", F.col("level") + 1)))
    others = tiles.select("cluster", F.col("level").alias("other_level"), F.col("joined").alias("other_joined"), F.col("tiles_here").alias("other_tiles"))
    near = materialise(near.join(others, ["cluster", "other_level"]).where("NOT (joined AND other_joined)"), "near-tiles")
    own = F.struct("level", "joined", F.pmod(F.xxhash64("doc_id"), F.col("tiles_here")).cast("int").alias("tile"))
    other = F.struct(F.col("other_level").alias("level"), F.col("other_joined").alias("joined"), F.col("tile").alias("tile"))
    met = members.join(near, ["cluster", "level", "joined"]).withColumn("own", own).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("other_tiles") - 1))).withColumn("other", other)
    first = F.col("own") < F.col("other")
    return met.select("doc_id", *SAME_SET, "cluster", F.to_json(F.array(F.least("own", "other"), F.greatest("own", "other"))).alias("tiles"),
                      F.when(F.col("own") == F.col("other"), 2).otherwise(F.when(first, 0).otherwise(1)).alias("side"), (F.col("n") > TILE // 8).alias("large"))


def _leader_pairs(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Tile pairs of each of ``leaders`` (doc_id, leader) with the documents that follow it, up to TILE of them a pair."""
    following = members.join(leaders, "doc_id").where("doc_id <> leader")
    followers = following.groupBy("leader").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles_here"))
    pair = [F.col("leader").alias("cluster"), F.concat(F.lit("leader "), F.col("tile").cast("string")).alias("tiles")]
    behind = following.join(followers, "leader").withColumn("tile", F.pmod(F.xxhash64("doc_id"), F.col("tiles_here")))
    ahead = members.join(followers, F.col("doc_id") == F.col("leader")).withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles_here") - 1)))
    return ahead.select("doc_id", *SAME_SET, *pair, F.lit(0).alias("side"), F.lit(True).alias("large")).union(
        behind.select("doc_id", *SAME_SET, *pair, F.lit(1).alias("side"), F.lit(True).alias("large")))


@only_result_stays
def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents joined by chains of similar n-gram sets.

    A document's set holds the distinct runs of ``words`` words of its whole
    text (A-Z taken as a-z); a shorter text has its whole word sequence as the
    only member.  Two documents are linked when 100 times the size of the
    intersection is at least ``percent`` times that of the union.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``
    (smallest doc_id reachable by links, itself included), one row per input
    row.  A null text, or one without words, has an empty set and no links.  A
    row without an id is linked with nothing and has a null component.  Rows
    that share an id belong to one group.
    """
    if not 50 <= percent <= 99:
        raise ValueError("percent must lie between 50 and 99")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets, shared = _signed_sets(docs, words, percent)
    linked = sets.where("n_shingles > 0 and doc_id is not null")
    distinct = linked.groupBy(*SAME_SET).agg(F.min("doc_id").alias("first_id"))
    sketched = materialise(linked.join(distinct, SAME_SET).where("doc_id = first_id").select("doc_id", *SAME_SET, "parities").distinct(), "firsts")
    firsts = sketched.drop("parities")

    dense = components(shared.where(F.col("uses") > FEW).select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))
    members = firsts.join(dense.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "doc_id")
    several = materialise(members.groupBy("cluster").agg(F.count("*").alias("n")).where("n > 1"), "clusters")
    members = materialise(members.join(several, "cluster"), "members")

    def multiply(pairs: DataFrame) -> DataFrame:
        """Links between the documents of tile pairs."""
        texts = docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi")
        rows = texts.mapInArrow(partial(_sets, size=words), SET_SCHEMA)
        # Small clusters are multiplied one after another within a task's group, large ones have a group for each tile pair.
        bundles = max(1, -(-pairs.count() // TILE))
        pairs = pairs.withColumn("bundle", F.when(F.col("large"), F.concat_ws("/", "cluster", "tiles")).otherwise(
            F.pmod(F.xxhash64("cluster"), F.lit(bundles)).cast("string"))).drop("large")

        def links_of(group: pd.DataFrame) -> pd.DataFrame:
            return _links_of_tiles(group, percent)

        return pairs.join(rows, ["doc_id", *SAME_SET]).groupBy("bundle").applyInPandas(links_of, "a long, b long")

    # In a cluster of several tiles, documents meet the first one they share a block with; those that this
    # holds together, mostly nearly all, needn't meet each other any more.
    wide = members.where(F.col("n") > TILE)
    members = members.withColumn("joined", F.lit(False))
    early = None
    if not wide.isEmpty():
        leaders = shared.where(F.col("uses") > FEW).groupBy("doc_id").agg(F.min("leader").alias("leader"))
        early = materialise(multiply(materialise(_leader_pairs(wide, leaders), "leader-pairs")), "leader-links")
        together = wide.join(components(early).withColumnRenamed("node", "doc_id"), "doc_id")
        main = together.groupBy("cluster", "component").agg(F.count("*").alias("held")).groupBy("cluster").agg(F.max_by("component", F.struct("held", "component")).alias("component"))
        held = together.join(materialise(main, "held-together"), ["cluster", "component"]).select("doc_id", F.lit(True).alias("held"))
        members = materialise(members.join(held, "doc_id", "left").withColumn("joined", F.coalesce("held", F.lit(False))).drop("held"), "members")
    tiles = _tile_pairs(members, percent)

    rare = shared.where(F.col("uses") <= FEW).select("doc_id", "block").join(firsts.select("doc_id", "n_shingles"), "doc_id")
    renamed = lambda df: df.select([F.col(c).alias(c if c == "block" else f"other_{c}") for c in df.columns])
    holders = rare.groupBy("block").agg(F.collect_list(F.struct("doc_id", "n_shingles")).alias("holders")).where(F.size("holders") > 1)
    met = holders.select("holders", F.inline("holders")).select("doc_id", "n_shingles", F.inline("holders").alias("other_doc_id", "other_n_shingles"))
    met = met.where("doc_id < other_doc_id").where(
        F.least("n_shingles", "other_n_shingles") * 100 >= F.greatest("n_shingles", "other_n_shingles") * percent)
    partners = met.select("doc_id", "other_doc_id").distinct().join(sketched, "doc_id").join(renamed(sketched), "other_doc_id").where(
        _can_be_similar(percent)).drop("parities", "other_parities")
    partners = materialise(partners, "partners")
    star = lambda side, columns: [*columns, F.col("doc_id").alias("cluster"), F.lit("partners").alias("tiles"), F.lit(side).alias("side"), F.lit(False).alias("large")]
    stars = partners.select(*star(0, ["doc_id", *SAME_SET])).distinct().union(
        partners.select(*star(1, [F.col(f"other_{c}").alias(c) for c in ["doc_id", *SAME_SET]])))

    links = multiply(materialise(tiles.union(stars), "pairs"))
    if early is not None:
        links = links.union(early)
    same = linked.join(distinct, SAME_SET).select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")).where("a <> b")
    groups = components(links.union(same))
    return sets.select("doc_id", "n_shingles").join(
        groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by three-word shingle sets with a Jaccard similarity of 0.9 or more."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)


def one_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five words, 0.8).

    Rows without an id are compared like others and come after those with one.
    Of rows that repeat both id and text one stays.  Documents without words are
    near copies of nothing.
    """
    groups = similar_groups(docs.select(own_id().alias("doc_id"), "text"))
    copies = materialise(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct(), "near-copies")
    if copies.count() <= SENT:  # else all texts would move to meet these few ids
        copies = F.broadcast(copies)
    kept = docs.join(copies, own_id() == F.col("copy_id"), "left_anti")
    row = {"own id": own_id(), "own text": F.xxhash64("text")}
    if docs.select(*(value.alias(name) for name, value in row.items())).groupBy(*row).count().where("count > 1").isEmpty():
        return kept  # nearly always; telling rows apart would move all texts
    return kept.withColumns(row).dropDuplicates(list(row)).select(docs.columns)
