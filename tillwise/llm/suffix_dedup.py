"""Remove passages that repeat across documents, found with merged Burrows-Wheeler transforms.

A byte goes if some string of the given length that covers it also starts in a
document with a smaller id. Equal strings have the same anchor, the smallest
hash among their short substrings. So documents first exchange only anchors;
stretches whose anchor occurs in several documents are then brought together by
anchor, and everything else takes no further part. Where very many texts share
an anchor, as with boilerplate, no task could hold all stretches; their strings
are matched one by one, by hash, which Spark spreads over all tasks.

Each task sorts the suffixes of its stretches shard by shard. The shards'
transforms are merged by refining their interleaving: every round orders all
suffixes by one more character, reading each transform once from start to end.
When as many rounds are done as the wanted length, suffixes that still share an
interval repeat each other, and the smallest document id of the interval is
where the passage came first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage, release_files, ship_package

from .texts import flat_bytes, letter_codes, mix, slices

#: Bytes that an anchor covers. Fewer make longer stretches of one anchor, more make anchors rarer.
ANCHOR_BYTES = 24
#: Anchors, and bytes of stretches, that one task handles at once.
_PART_ANCHORS, _PART_BYTES = 1_000_000, 4_000_000
_SHARD_BYTES = 250_000
#: Groups into which the shared anchors of all texts are gathered.
_GATHERED = 1024
#: Texts with the same anchor whose stretches one task still brings together.
CROWD = 10_000
#: Repeated strings up to this number are sent to all tasks rather than shuffled.
_SENT_STRINGS = 500_000
_BYTES = letter_codes([], fold_case=False)
_END = 255  # no UTF-8 text has this byte


def _string_hashes(raw: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes that start at each place."""
    hashes, size = _BYTES[raw], 1
    while size < length:
        step = min(size, length - size)
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + hashes[step:]
        size += step
    return mix(hashes)


def window_anchors(raw: np.ndarray, length: int) -> np.ndarray:
    """The anchor of the ``length`` bytes that start at each place (texts end to end)."""
    least, width, size = _string_hashes(raw, ANCHOR_BYTES), length - ANCHOR_BYTES + 1, 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[: len(least) - (width - size)], least[width - size :])


def _runs(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of places in one text with the same anchor: first and last place, anchor, text."""
    if len(raw) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    anchors = window_anchors(raw, length)
    edge = np.concatenate([[True], anchors[1:] != anchors[:-1]])
    edge[bounds[:-1][bounds[:-1] < len(edge)]] = True
    for k in bounds[1:]:  # strings must not reach into the next text
        if 0 <= k - length + 1 < len(edge):
            edge[k - length + 1] = True
    first = np.flatnonzero(edge)
    last = np.append(first[1:], len(anchors)) - 1
    text = np.searchsorted(bounds, first, side="right") - 1
    inside = last + length <= bounds[text + 1]
    return first[inside], last[inside], anchors[first[inside]], text[inside]


def _address(anchors: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that handles an anchor, and the 32 bits that tell it from others there.

    Different anchors may share both; then a stretch is only compared in vain.
    """
    anchors = anchors.astype(np.uint64)
    return ((anchors >> np.uint64(32)) % np.uint64(parts)).astype(np.int32), anchors.astype(np.uint32)


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Order of all rotations of some different strings that each close with the end mark."""
    n, size = len(text), 7
    key = sum(np.roll(text, -j).astype(np.int64) << (8 * (size - 1 - j)) for j in range(size))
    while True:
        order = np.argsort(key, kind="stable")
        ranks = np.empty(n, np.int64)
        ranks[order] = np.cumsum(np.concatenate([[0], key[order[1:]] != key[order[:-1]]]))
        if ranks[order[-1]] == n - 1:
            return order
        key = ranks * n + np.roll(ranks, -size)
        size *= 2


def merge_transforms(transforms: list[np.ndarray], rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave sorted suffixes of several shards by their first ``rounds`` characters.

    Returns for the shards' rows, end to end, their place in the merged order,
    and for each place whether a new interval of equal beginnings starts there.
    """
    merged = np.concatenate(transforms)
    shard = np.repeat(np.arange(len(transforms)).astype(np.uint8), [len(t) for t in transforms])
    ends = np.repeat(np.arange(len(transforms)).astype(np.uint8), [int((t == _END).sum()) for t in transforms])
    interval = np.zeros(len(merged), np.int32)
    chars = np.empty_like(merged)
    start = np.zeros(len(merged), bool)
    for _ in range(rounds):
        chars[np.argsort(shard, kind="stable")] = merged
        order = np.argsort(chars, kind="stable")
        shard, chars_in, interval_in = shard[order], chars[order], interval[order]
        shard[len(shard) - len(ends) :] = ends  # end marks keep the order of their strings
        start[0] = True
        start[1:] = (chars_in[1:] != chars_in[:-1]) | (interval_in[1:] != interval_in[:-1])
        start[len(shard) - len(ends) :] = True
        interval = np.cumsum(start, dtype=np.int32)
    return np.argsort(shard, kind="stable"), start


def first_owners(strings: list[bytes], owners: np.ndarray, length: int) -> list[np.ndarray]:
    """For each place in each string: the smallest owner of the ``length`` bytes that start there."""
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8)
    ends = np.cumsum([len(s) + 1 for s in strings])
    of = np.repeat(np.arange(len(strings)), np.diff(ends, prepend=0))
    shards = np.minimum((ends - 1) // max(_SHARD_BYTES, len(text) // 250), 254)
    cuts = [0, *ends[:-1][shards[1:] != shards[:-1]], len(text)]
    rows, transforms = [], []
    for a, b in zip(cuts, cuts[1:], strict=False):
        order = _suffix_order(text[a:b])
        rows.append(order + a)
        transforms.append(text[a:b][order - 1])  # before a string lies the end mark of the one before
    place, start = merge_transforms(transforms, length)
    at = np.empty(len(text), np.int64)
    at[place] = np.concatenate(rows)
    begins = np.flatnonzero(start)
    least = np.repeat(np.minimum.reduceat(owners[of[at]], begins), np.diff(np.append(begins, len(text))))
    found = np.empty(len(text), owners.dtype)
    found[at] = least
    return [found[e - len(s) - 1 : e - length] for s, e in zip(strings, ends, strict=True)]


def _shared_anchors(texts: DataFrame, length: int, crowd: int) -> DataFrame:
    """``node, anchors``: the anchors of each distinct text that other texts have as well.

    The row with a null node lists the anchors of more than ``crowd`` texts.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + int(2 * size / (length - ANCHOR_BYTES + 2) / _PART_ANCHORS)
    plain, counted, sure = range(3)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # a task deals each distinct text once
        for part in slices(batches, "text", 1 << 22):
            new = [not (node in seen or seen.add(node)) for node in part["node"].to_pylist()]
            keys, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for own in slices([part.filter(pa.array(new, pa.bool_()))], "text"):
                _, _, anchors, text = _runs(*flat_bytes(own["text"]), length)
                keys.append(anchors.astype(np.uint64))
                nodes.append(own["node"].to_numpy()[text])
            keys, nodes = np.concatenate(keys), np.concatenate(nodes)
            if not len(keys):
                continue
            order = np.lexsort((nodes, keys))
            keys, nodes = keys[order], nodes[order]
            other = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])
            keys, nodes = keys[other], nodes[other]
            # Two texts prove that an anchor is shared. They stand for the others here, which need no proof and go anywhere.
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            members = np.diff(np.append(starts, len(keys)))
            kind = np.where(np.repeat(members, members) > 2, sure, plain)
            kind[starts] = plain
            last = (starts + members - 1)[members > 2]
            kind[last] = counted
            weights = np.ones(len(keys), np.int64)
            weights[last] = members[members > 2] - 1
            of, codes = _address(keys, parts)
            of = np.where(kind == sure, mix(nodes.view(np.uint64)) % np.uint64(parts), of).astype(np.int32)
            order = np.argsort(of * np.int64(3) + kind, kind="stable")
            found, starts = np.unique((of * np.int64(3) + kind)[order], return_index=True)
            rows = [(codes[o].tobytes(), nodes[o].tobytes(), weights[o].tobytes() if k % 3 == counted else None) for k, o in zip(found, np.split(order, starts[1:]), strict=True)]
            yield pa.record_batch(
                [pa.array((found // 3).astype(np.int32)), pa.array((found % 3).astype(np.int32)), *(pa.array([r[k] for r in rows], pa.binary()) for k in range(3))],
                ["part", "kind", "keys", "nodes", "weights"],
            )

    def share(key: tuple, rows: pa.Table) -> pa.Table:
        def entries(kinds: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            own = rows.filter(pc.is_in(rows["kind"], pa.array(kinds, pa.int32())))
            keys, nodes = (np.frombuffer(b"".join(own[c].to_pylist()), t) for c, t in (("keys", np.uint32), ("nodes", np.int64)))
            weights = [np.ones(len(k) // 4, np.int64) if w is None else np.frombuffer(w, np.int64) for k, w in zip(own["keys"].to_pylist(), own["weights"].to_pylist(), strict=True)]
            return keys, nodes, np.concatenate([np.zeros(0, np.int64), *weights])

        keys, nodes, weights = entries([plain, counted])
        crowded = np.zeros(0, np.uint32)
        if len(keys):
            order = np.argsort(keys)
            keys, nodes = keys[order], nodes[order]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            crowded = keys[starts[np.add.reduceat(weights[order], starts) > crowd]]
            several = np.repeat(np.minimum.reduceat(nodes, starts) != np.maximum.reduceat(nodes, starts), np.diff(np.append(starts, len(keys))))
            keys, nodes = keys[several], nodes[several]
        known = entries([sure])
        keys, nodes = np.concatenate([keys, known[0]]), np.concatenate([nodes, known[1]])
        order = np.lexsort((keys, nodes))
        keys, nodes = keys[order], nodes[order]
        other = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])[: len(keys)]
        keys, nodes = keys[other], nodes[other]
        found, counts = np.unique(nodes, return_counts=True)
        bucket = (mix(found.view(np.uint64)) % np.uint64(_GATHERED)).astype(np.int64)
        # Entries follow their nodes, so both are put in order of the buckets alike.
        order, inner = np.argsort(bucket, kind="stable"), np.argsort(np.repeat(bucket, counts), kind="stable")
        buckets, starts = np.unique(bucket[order], return_index=True)
        own = [(found[o].tobytes(), counts[o].tobytes()) for o in np.split(order, starts[1:])] if len(order) else []
        sizes = np.bincount(np.repeat(bucket, counts), minlength=_GATHERED)[buckets]
        packed = [k.tobytes() for k in np.split(keys[inner], np.cumsum(sizes)[:-1])] if len(order) else []
        rows = [(int(k), *o, p) for k, o, p in zip(buckets, own, packed, strict=True)]
        if len(crowded):
            rows.append((None, b"", b"", crowded.tobytes()))
        return pa.table({name: pa.array([r[k] for r in rows], kind) for k, (name, kind) in enumerate([("bucket", pa.int32()), ("nodes", pa.binary()), ("counts", pa.binary()), ("keys", pa.binary())])})

    def gather(key: tuple, rows: pa.Table) -> pa.Table:
        keys = b"".join(rows["keys"].to_pylist())
        if key[0].as_py() is None:
            return pa.table({"node": pa.array([None], pa.int64()), "anchors": pa.array([[keys]], pa.list_(pa.binary()))})
        nodes, counts = (np.frombuffer(b"".join(rows[c].to_pylist()), np.int64) for c in ("nodes", "counts"))
        order = np.argsort(np.repeat(nodes, counts), kind="stable")
        found, starts = np.unique(np.repeat(nodes, counts)[order], return_index=True)
        anchors = [[k.tobytes()] for k in np.split(np.frombuffer(keys, np.uint32)[order], starts[1:])]
        return pa.table({"node": pa.array(found, pa.int64()), "anchors": pa.array(anchors, pa.list_(pa.binary()))})

    dealt = texts.select("node", "text").mapInArrow(deal, "part int, kind int, keys binary, nodes binary, weights binary")
    # A text's anchors lie in many parts. They travel in bundles, as a row per text and part would grow with the square of the input.
    bundles = dealt.groupBy("part").applyInArrow(share, "bucket int, nodes binary, counts binary, keys binary")
    return bundles.groupBy("bucket").applyInArrow(gather, "node long, anchors array<binary>")


def _crowded_repeats(searched: DataFrame, crowded: np.ndarray, length: int, text_col: str) -> DataFrame:
    """``id, node, spans`` of the strings that have a crowded anchor."""

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices((b.filter(pc.is_valid(b["_anchors"])) for b in batches), text_col):
            raw, bounds = flat_bytes(part[text_col])
            first, last, anchors, text = _runs(raw, bounds, length)
            kept = np.isin(anchors.astype(np.uint64).astype(np.uint32), crowded)
            if not kept.any():
                continue
            first, text, sizes = first[kept], text[kept], (last - first + 1)[kept]
            at = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
            text, codes = np.repeat(text, sizes), np.repeat(anchors[kept].astype(np.uint64).astype(np.uint32).view(np.int32), sizes)
            rows = pa.array(text)
            yield pa.record_batch(
                [pa.array(codes), pa.array(_string_hashes(raw, length)[at].view(np.int64)), part["_id"].take(rows), part["_node"].take(rows), pa.array(at - bounds[text])],
                ["anchor", "string", "id", "node", "start"],
            )

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [np.add.outer(np.array(own, np.int64), [0, length]).tobytes() for own in batch["starts"].to_pylist()]
            yield pa.record_batch([batch["id"], batch["node"], pa.array(spans, pa.binary())], ["id", "node", "spans"])

    rows = searched.mapInArrow(strings, "anchor int, string long, id long, node long, start long")
    owners = cut_lineage(rows.groupBy("anchor", "string").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").drop("last"))
    if owners.count() <= _SENT_STRINGS:
        owners = F.broadcast(owners)
    found = rows.join(owners, ["anchor", "string"]).filter("first < id").groupBy("id", "node").agg(F.collect_list("start").alias("starts"))
    return found.mapInArrow(join, "id long, node long, spans binary")


def _repeats(texts: DataFrame, anchors: DataFrame, crowded: np.ndarray, length: int, text_col: str) -> DataFrame:
    """``id, node, spans``: ranges of bytes (pairs of 64-bit integers) that repeat a text with a smaller id."""
    size = anchors.agg(F.sum(F.aggregate("anchors", F.lit(0).cast("long"), lambda a, b: a + F.octet_length(b)))).first()[0] or 0
    parts = 1 + int(size / 4 * (length + ANCHOR_BYTES) / _PART_BYTES)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = (b.filter(pc.is_valid(b["_anchors"])) for b in batches)
        for part in slices(searched, text_col):
            raw, bounds = flat_bytes(part[text_col])
            first, last, anchors, text = _runs(raw, bounds, length)
            of, codes = _address(anchors, parts)
            known = [np.frombuffer(b"".join(a), np.uint32) + (np.int64(k) << 32) for k, a in enumerate(part["_anchors"].to_pylist())]
            kept = np.isin(codes + (text << 32), np.concatenate(known)) & ~np.isin(codes, crowded)
            first, last, of, codes, text = first[kept], last[kept], of[kept], codes[kept], text[kept]
            data = raw.tobytes()
            strings = [data[a : b + length] for a, b in zip(first.tolist(), last.tolist(), strict=True)]
            at = pa.array(text)
            yield pa.record_batch(
                [pa.array(of), pa.array(codes.view(np.int32)), part["_id"].take(at), part["_node"].take(at), pa.array(first - bounds[text]), pa.array(strings, pa.binary())],
                ["part", "anchor", "id", "node", "start", "string"],
            )

    def find(key: tuple, rows: pa.Table) -> pa.Table:
        ids, nodes, starts, anchors = (rows[c].to_numpy() for c in ("id", "node", "start", "anchor"))
        coded = rows["string"].combine_chunks().dictionary_encode()
        of, strings = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        owners, anchor_of = np.full(len(strings), np.iinfo(np.int64).max), np.zeros(len(strings), np.int64)
        np.minimum.at(owners, of, ids)
        anchor_of[of] = anchors
        _, group, members = np.unique(anchor_of, return_inverse=True, return_counts=True)
        first: list = owners.tolist()  # a stretch that is the only one with its anchor is the same wherever it occurs
        mixed = np.flatnonzero(members[group] > 1)
        if len(mixed):
            for k, found in zip(mixed.tolist(), first_owners([strings[k] for k in mixed], owners[mixed], length), strict=True):
                first[k] = found
        spans: dict[tuple, list] = {}
        for k, own, node, start in zip(of.tolist(), ids.tolist(), nodes.tolist(), starts.tolist(), strict=True):
            if isinstance(first[k], int):
                if first[k] < own:
                    spans.setdefault((own, node), []).append((start, start + len(strings[k])))
            elif (before := first[k] < own).any():
                edges = np.flatnonzero(np.diff(np.concatenate([[False], before, [False]])))
                spans.setdefault((own, node), []).extend((start + a, start + b + length - 1) for a, b in edges.reshape(-1, 2).tolist())
        return pa.table({"id": pa.array([k[0] for k in spans], pa.int64()), "node": pa.array([k[1] for k in spans], pa.int64()), "spans": pa.array([np.array(v, np.int64).tobytes() for v in spans.values()], pa.binary())})

    searched = texts.join(anchors.toDF("_id", "_node", "_anchors"), ["_id", "_node"], "left")
    rows = searched.mapInArrow(cut, "part int, anchor int, id long, node long, start long, string binary")
    found = rows.groupBy("part").applyInArrow(find, "id long, node long, spans binary")
    return found.unionAll(_crowded_repeats(searched, crowded, length, text_col)) if len(crowded) else found


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD) -> DataFrame:
    """Cut passages of ``length`` bytes or more that also occur in a document with a smaller id.

    Returns every row of ``docs`` with its text replaced by what is left (half
    characters at a cut are dropped), ``n_bytes`` of the input,
    ``removed_spans`` (half-open byte ranges, ascending and apart from each
    other) and ``kept_sha256`` of the exact bytes that remain. Documents are
    judged on the input, not on what is left of others. A null text has no
    bytes and stays null. Rows with a null id are never cut, nor do they cut
    others; rows that repeat an id count as one document with several texts.
    ``crowd`` only decides how passages are matched, not which are found.
    """
    ship_package(docs.sparkSession)
    node = F.xxhash64(F.col(text_col), F.lit(length))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), node.alias("node"), F.col(text_col).alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    ids = cut_lineage(texts.select("id", "node", F.octet_length("text").cast("long").alias("size")))
    owners = ids.groupBy("node").agg(F.min("id").alias("first"))
    # Of equal texts only the first is searched; the others go whole.
    copies = ids.join(owners, "node").filter((F.col("id") > F.col("first")) & (F.col("size") >= length)).distinct()
    anchors = cut_lineage(_shared_anchors(texts, length, crowd).join(owners, "node", "left").select(F.col("first").alias("id"), "node", "anchors"))
    release_files(docs.sparkSession)
    crowded = np.frombuffer(b"".join(a for row in anchors.filter("node IS NULL").collect() for a in row["anchors"]), np.uint32)
    anchors = anchors.filter("node IS NOT NULL")
    # The texts are shuffled once: the search and the cut below read the same exchange, so both take all columns and all rows.
    added = ["n_bytes", "removed_spans", "kept_sha256"]
    columns = [c for c in docs.columns if c not in added]
    names = [*columns, *added]
    keyed = docs.select(*columns, F.col(id_col).cast("long").alias("_id"), node.alias("_node")).repartition("_id", "_node")
    spans = _repeats(keyed, anchors, crowded, length, text_col).groupBy("id", "node").agg(F.collect_list("spans").alias("spans"))
    found = copies.select("id", "node", F.col("size").alias("whole"), F.array().cast("array<binary>").alias("spans")).unionByName(spans.withColumn("whole", F.lit(0).cast("long")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text_col):
            texts, sizes, removed, digests = [], [], [], []
            for text, whole, own in zip(part[text_col].to_pylist(), part["_whole"].to_pylist(), part["_spans"].to_pylist(), strict=True):
                data = (text or "").encode()
                ranges: list[list[int]] = [[0, whole]] if whole else []
                for a, b in sorted(np.frombuffer(b"".join(own or []), np.int64).reshape(-1, 2).tolist()):
                    if ranges and a <= ranges[-1][1]:
                        ranges[-1][1] = max(b, ranges[-1][1])
                    else:
                        ranges.append([a, b])
                edges = [0, *(x for r in ranges for x in r), len(data)]
                pieces = [data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)]
                digests.append(sha256(b"".join(pieces)).hexdigest())
                texts.append(text if text is None or not ranges else "".join(p.decode(errors="ignore") for p in pieces))
                sizes.append(len(data))
                removed.append([{"start": a, "stop": b} for a, b in ranges])
            new = {text_col: pa.array(texts, pa.string()), "n_bytes": pa.array(sizes, pa.int64()), "kept_sha256": pa.array(digests)}
            new["removed_spans"] = pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
            yield pa.record_batch([new[c] if c in new else part[c] for c in names], names)

    joined = keyed.join(found.toDF("_id", "_node", "_whole", "_spans"), ["_id", "_node"], "left").select(*columns, "_whole", "_spans")
    schema = docs.select(*columns).withColumns({"n_bytes": F.lit(0).cast("long"), "removed_spans": F.lit(None).cast("array<struct<start:long,stop:long>>"), "kept_sha256": F.lit(None).cast("string")}).schema
    return joined.mapInArrow(cut, schema)
