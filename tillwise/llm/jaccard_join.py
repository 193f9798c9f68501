"""Near-duplicate texts: an exact Jaccard join of word shingles with count-vector R-trees.

Every shingle is hashed into one of a few groups. A text's counts per group are
a point, and two texts share at most as many shingles as the sum of the
smaller counts. Boxes around points give the same bound for many texts at once,
so an R-tree finds the pairs that may be similar enough; only those are
compared shingle by shingle.

Texts meet where they share one of their rarest shingles. With shingles ordered
from rare to common (by counts over all texts), two texts that share most of
their shingles must also share one among the first few of each, so no pair is
missed. Equal texts are one node throughout. Every shared shingle has a leader:
the text without rare shingles of its own, which in a group of near copies is
the one that the others resemble. All texts that share a shingle with the same
leader form a group, whose points go into one R-tree. The trees are searched
for the leaders first, which joins large groups at little cost, and then for
pairs that are still unconnected.

The place of the first shingle that two texts share also bounds how much they
share: nothing before it is common. So texts that hold the same boilerplate but
too much text of their own are told apart without comparing them in pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage, release_files, ship_package

from .components import connected_components
from .texts import SPACED_WORDS, flat_bytes, mix, shingle_hashes, slices, word_hashes

#: Coordinates of a count vector, and of its coarser form in the R-trees.
GROUPS, TREE_GROUPS = 512, 64
#: Points in a leaf, and children of an inner node, of an R-tree.
FANOUT = 32
_SLOT_BITS, _BLOCKS = 22, 64
_FILTER_BITS = 24
#: Shingle entries that one task matches at once.
_PART_ENTRIES = 1_000_000
#: Points that one task puts into a tree.
_PART_POINTS = 50_000
#: Texts of a group that one tree holds; more are dealt out in blocks.
CROWD = 16_384


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(*flat_bytes(texts), SPACED_WORDS), size)


def shingle_commonness(texts: DataFrame, size: int = 5) -> np.ndarray:
    """How common shingles are over all texts, as a coarse level for each of 2**22 hash slots."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _SLOT_BITS, np.int64)
        waiting = [np.zeros(0, np.int64)]
        for part in slices(batches, "text"):
            hashes, _ = _shingles(part["text"], size)
            waiting.append((hashes >> np.uint64(64 - _SLOT_BITS)).astype(np.int64))
            if sum(map(len, waiting)) >= len(total):
                total += np.bincount(np.concatenate(waiting), minlength=len(total))
                waiting.clear()
        if waiting:
            total += np.bincount(np.concatenate(waiting), minlength=len(total))
        yield pa.record_batch([pa.array(range(_BLOCKS), pa.int32()), pa.array([b.tobytes() for b in np.split(total, _BLOCKS)], pa.binary())], ["block", "counts"])

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.zeros((1 << _SLOT_BITS) // _BLOCKS, np.int64)
        for own in rows["counts"]:
            total += np.frombuffer(own.as_py(), np.int64)
        return pa.table({"block": [key[0].as_py()], "counts": pa.array([total.tobytes()], pa.binary())}, schema=rows.schema)

    schema = "block int, counts binary"
    blocks = texts.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).orderBy("block").toPandas()
    counts = np.frombuffer(b"".join(map(bytes, blocks["counts"])), np.int64) if len(blocks) else np.zeros(1 << _SLOT_BITS, np.int64)
    return np.minimum(255, 4 * np.log2(1 + counts)).astype(np.uint8)


def _ordered_sets(texts: pa.Array, size: int, levels: np.ndarray) -> list[np.ndarray]:
    """Each text's distinct shingles, rarest first."""
    hashes, ends = _shingles(texts, size)
    keys = (levels[hashes >> np.uint64(64 - _SLOT_BITS)].astype(np.uint64) << np.uint64(56)) | (hashes & np.uint64((1 << 56) - 1))
    return [np.unique(keys[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


_MOST = 255


def _group_counts(keys: np.ndarray) -> bytes:
    counts = np.bincount((keys & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
    return np.minimum(counts, _MOST).astype(np.uint8).tobytes()


def _vectors(counts: Iterable[bytes], groups: int = GROUPS) -> np.ndarray:
    """Count vectors as rows; a count too large for a byte bounds nothing."""
    found = np.frombuffer(b"".join(counts), np.uint8).reshape(-1, groups).astype(np.int32)
    found[found == _MOST] = 1 << 20
    return found


def _may_match(points: np.ndarray, sizes: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether the summed smaller counts of points i and j allow the wanted similarity."""
    step, found = (1 << 22) // points.shape[1], np.zeros(len(i), bool)
    for k in range(0, len(i), step):
        a, b = i[k : k + step], j[k : k + step]
        found[k : k + step] = (100 + percent) * np.minimum(points[a], points[b]).sum(axis=1) >= percent * (sizes[a] + sizes[b])
    return found


def describe_sets(texts: DataFrame, levels: np.ndarray, percent: int, size: int = 5) -> DataFrame:
    """Per row ``id, node, n``, the shingles under which it can be found, and its count vector.

    ``node`` is a hash of the whole set, null for an empty one.
    """
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            sets = _ordered_sets(part["text"], size, shared.value)
            nodes = [int(mix(mix(s).sum(dtype=np.uint64)[None] + np.uint64(len(s)))[0] >> np.uint64(1)) if len(s) else None for s in sets]
            first = [s[: len(s) - -(-len(s) * percent // 100) + 1].tobytes() for s in sets]
            yield pa.record_batch(
                [part["id"], pa.array(nodes, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(first, pa.binary()), pa.array([_group_counts(s) for s in sets], pa.binary())],
                ["id", "node", "n", "first", "counts"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(describe, f"id {kind}, node long, n long, first binary, counts binary")


def _reach(n: np.ndarray, place: np.ndarray, percent: int) -> np.ndarray:
    """The largest set that can be similar to one of ``n`` if they share nothing before this place."""
    return (100 + percent) * (n - place) // percent - n


def leader_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``leader, node, reach``: the nodes that share a first shingle, in the group of its leader.

    A leader is in its group too. ``reach`` is the largest set that a node can
    be similar to by the places of the shingles for which it is in the group.
    """
    parts = 1 + int((sets.agg(F.sum(F.octet_length("first"))).first()[0] or 0) // (8 * _PART_ENTRIES))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, rows = np.unique(batch["node"].to_numpy(), return_index=True)
            first, n = batch["first"].take(pa.array(rows)).to_pylist(), batch["n"].to_numpy()[rows]
            counts = np.array([len(f) // 8 for f in first], np.int64)
            keys, of = np.frombuffer(b"".join(first), np.uint64), np.repeat(np.arange(len(rows)), counts)
            begins = np.cumsum(counts) - counts
            spread = mix(keys)
            entries = np.stack([spread & np.uint64(0xFFFFFFFF), keys[begins[of]] >> np.uint64(32), n[of], _reach(n[of], np.arange(len(of)) - begins[of], percent)], axis=1).astype(np.uint32)
            part = ((spread >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            found, starts = np.unique(part[order], return_index=True)
            dealt = [(entries[o].tobytes(), nodes[of[o]].tobytes()) for o in np.split(order, starts[1:])] if len(order) else []
            yield pa.record_batch([pa.array(found, pa.int32()), *(pa.array([d[k] for d in dealt], pa.binary()) for k in (0, 1))], ["part", "entries", "nodes"])

    def lead(key: tuple, rows: pa.Table) -> pa.Table:
        keys, rarest, n, reach = np.frombuffer(b"".join(rows["entries"].to_pylist()), np.uint32).reshape(-1, 4).T
        nodes = np.frombuffer(b"".join(rows["nodes"].to_pylist()), np.int64)
        order = np.lexsort((nodes, rarest, keys))
        keys, n, reach, nodes = keys[order], n[order], reach[order], nodes[order]

        def groups() -> tuple[np.ndarray, np.ndarray]:
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            return starts, np.diff(np.append(starts, len(keys)))

        # A node needs a partner of fitting size, and the smaller of two similar sets reaches its own size.
        starts, members = groups()
        useful = (n <= np.repeat(np.maximum.reduceat(reach, starts), members)) & (reach >= np.repeat(np.minimum.reduceat(n, starts), members))
        useful &= np.repeat(np.logical_or.reduceat(reach >= n, starts) & (np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(nodes, starts)), members)
        keys, reach, nodes = keys[useful], reach[useful], nodes[useful]
        if not len(keys):
            return pa.table({c: pa.array([], pa.int64()) for c in ("leader", "node", "reach")})
        starts, members = groups()
        leaders = np.repeat(nodes[starts + members - 1], members)
        order = np.lexsort((nodes, leaders))
        leaders, nodes = leaders[order], nodes[order]
        starts = np.flatnonzero(np.concatenate([[True], (leaders[1:] != leaders[:-1]) | (nodes[1:] != nodes[:-1])]))
        return pa.table({"leader": leaders[starts], "node": nodes[starts], "reach": np.maximum.reduceat(reach[order], starts).astype(np.int64)})

    dealt = sets.select("node", "n", "first").mapInArrow(deal, "part int, entries binary, nodes binary")
    return dealt.groupBy("part").applyInArrow(lead, "leader long, node long, reach long").groupBy("leader", "node").agg(F.max("reach").alias("reach"))


def tree_pairs(points: np.ndarray, sizes: np.ndarray, reach: np.ndarray, groups: np.ndarray, labels: np.ndarray, sides: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of points of one group, with different labels and sides, whose counts allow the wanted similarity.

    An R-tree packed by group, side, label where many points have the same, and
    size. Each level's boxes hold the largest counts, the smallest size, the
    largest reach and the ranges of groups, labels and sides below them. Pairs
    of boxes are followed only while these allow a pair.
    """
    _, of, members = np.unique(labels, return_inverse=True, return_counts=True)
    order = np.lexsort((sizes, np.where(members[of] > FANOUT, labels, -1), sides == 1, groups))
    levels = [tuple(x[order] for x in (points, sizes, reach, groups, groups, labels, labels, sides, sides))]
    merge = (np.maximum, np.minimum, *(np.maximum, np.minimum) * 3, np.maximum)
    while len(levels[-1][1]) > FANOUT:
        at = np.arange(0, len(levels[-1][1]), FANOUT)
        levels.append(tuple(how.reduceat(x, at) for how, x in zip(merge, levels[-1], strict=True)))

    def follow(depth: int, i: np.ndarray, j: np.ndarray) -> Iterator[np.ndarray]:
        most, least, far, low, high, *ranges = levels[depth]
        kept = (low[i] <= high[j]) & (low[j] <= high[i])
        i, j = i[kept], j[kept]
        kept = (least[i] <= far[j]) & (least[j] <= far[i])
        for low, high in (ranges[:2], ranges[2:]):
            kept &= (low[i] != high[j]) | (low[j] != high[i])
        i, j = i[kept], j[kept]
        kept = _may_match(most, least, i, j, percent)
        i, j = i[kept], j[kept]
        if not depth:
            yield np.stack([order[i], order[j]], axis=1)
            return
        n, below = len(levels[depth - 1][1]), np.arange(FANOUT)
        for k in range(0, len(i), FANOUT**2):
            a, b = np.broadcast_arrays((i[k : k + FANOUT**2, None] * FANOUT + below)[:, :, None], (j[k : k + FANOUT**2, None] * FANOUT + below)[:, None, :])
            inside = (a < n) & (b < n) & (a <= b)
            yield from follow(depth - 1, a[inside], b[inside])

    return np.concatenate([np.zeros((0, 2), np.int64), *follow(len(levels) - 1, *np.triu_indices(len(levels[-1][1])))])


def candidate_pairs(groups: DataFrame, sets: DataFrame, percent: int, labels: DataFrame | None = None, crowd: int = CROWD) -> DataFrame:
    """``a, b``: nodes of one group that may be similar by their counts, found with R-trees.

    Without ``labels`` each tree is searched for its group's leader only, with
    them for all pairs of nodes whose labels differ. Groups of more than
    ``crowd`` nodes are dealt out in blocks.
    """
    size = F.ceil(F.count("*") / crowd).alias("blocks")
    block = F.pmod("node", "blocks")
    if labels is None:
        rows = groups.join(groups.groupBy("leader").agg(size), "leader").withColumn("label", F.col("node"))
        leads = F.col("node") == F.col("leader")
        rows = rows.withColumn("block", F.explode(F.when(leads, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(block))))
        rows = rows.withColumn("side", F.when(leads, 0).otherwise(1).cast("long"))
    else:
        rows = groups.join(labels, "node")
        several = rows.groupBy("leader").agg(size, F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("leader", "blocks")
        rows = rows.join(several, "leader").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        rows = rows.withColumn("side", F.when(block == F.col("other"), F.col("node")).otherwise((block > F.col("other")).cast("long")))
        rows = rows.withColumn("block", F.least(block, "other") * F.col("blocks") + F.greatest(block, "other"))
    rows = cut_lineage(rows.select(F.xxhash64("leader", "block").alias("group"), "node", "reach", "label", "side"))
    parts = 1 + rows.count() // _PART_POINTS

    def search(key: tuple, rows: pa.Table) -> pa.Table:
        nodes, sizes, *others = (rows[c].to_numpy() for c in ("node", "n", "reach", "group", "label", "side"))
        whole = _vectors(rows["counts"].to_pylist())
        pairs = tree_pairs(whole.reshape(len(whole), TREE_GROUPS, -1).sum(axis=2, dtype=np.int32), sizes, *others, percent)
        pairs = np.unique(np.sort(nodes[pairs[_may_match(whole, sizes, *pairs.T, percent)]], axis=1), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    points = rows.join(sets.select("node", "n", "counts"), "node").withColumn("part", F.pmod("group", F.lit(parts)))
    return points.groupBy("part").applyInArrow(search, "a long, b long").distinct()


def _slot_filter(slots: DataFrame) -> np.ndarray:
    """A bitmap of the slots that occur: it has a fixed size and spares most other texts the work."""
    bucket, bit = F.bitmap_bucket_number(F.col("slot") + 1), F.bitmap_bit_position(F.col("slot") + 1)
    found = np.zeros((1 << (_FILTER_BITS - 15), 4096), np.uint8)
    for row in slots.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits")).toLocalIterator():
        found[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def _similar(pairs: DataFrame, sets: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """The pairs whose shingle sets are similar enough, compared shingle by shingle."""

    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(slots.value, bitorder="little")
        wanted_only = (b.filter(pa.array(bits[b["slot"].to_numpy()].astype(bool))) for b in batches)
        for part in slices(wanted_only, "text"):
            hashes, ends = _shingles(part["text"], size)
            yield pa.record_batch([part["id"], pa.array([np.unique(hashes[a:b]).tobytes() for a, b in zip(ends, ends[1:], strict=False)], pa.binary())], ["id", "set"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    wanted = cut_lineage(sets.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select("id", "node"))
    slot = F.pmod(F.xxhash64("id"), F.lit(1 << _FILTER_BITS))
    slots = texts.sparkSession.sparkContext.broadcast(_slot_filter(wanted.select(slot.alias("slot"))))
    shingled = texts.filter("id IS NOT NULL").withColumn("slot", slot).mapInArrow(shingle, f"id {texts.schema['id'].dataType.simpleString()}, set binary")
    known = shingled.join(wanted, "id").dropDuplicates(["node"]).select("node", "set")
    both = pairs.join(known.toDF("a", "set_a"), "a").join(known.toDF("b", "set_b"), "b")
    return cut_lineage(both.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, percent: int = 75, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns ``id, n_shingles, component_id``: one row per input row, with the
    smallest id that can be reached over links, the row's own included. Words
    are runs without ASCII white space, with A-Z in lower case. A text of fewer
    words is one shingle; a text without words (or null) is linked with nothing.
    Rows with a null id get a null component. Of rows that repeat an id each is
    returned.
    """
    ship_package(docs.sparkSession)

    def kept(step: DataFrame) -> DataFrame:
        """A finished step, whose shuffles are of no more use."""
        step = cut_lineage(step)
        release_files(docs.sparkSession)
        return step

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = cut_lineage(describe_sets(texts, shingle_commonness(texts, size), percent, size))
    rows = kept(described.select("id", "node", "n"))
    owners = kept(rows.filter("node IS NOT NULL AND id IS NOT NULL").groupBy("node").agg(F.min("id").alias("id")))
    groups = kept(leader_groups(described.filter("node IS NOT NULL AND id IS NOT NULL"), percent))
    met = groups.select("node").distinct()
    sets = cut_lineage(described.select("id", "node", "n", "counts").join(met.join(owners, "node"), ["node", "id"]).dropDuplicates(["node"]))
    del described  # the largest table here
    release_files(docs.sparkSession)
    links = _similar(kept(candidate_pairs(groups, sets, percent)), sets, texts, percent, size)
    labels = met.join(connected_components(links), "node", "left").select("node", F.coalesce("label", "node").alias("label"))
    links = links.unionAll(_similar(kept(candidate_pairs(groups, sets, percent, labels)), sets, texts, percent, size))
    labels = owners.join(connected_components(links), "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = cut_lineage(labels.select("node", "label").join(labels.groupBy("label").agg(F.min("id").alias("component_id")), "label").select("node", "component_id"))
    found = rows.select("id", "node", F.col("n").alias("n_shingles")).join(smallest, "node", "left")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
