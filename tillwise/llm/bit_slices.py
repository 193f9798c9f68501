"""Ranked word search with bit-sliced signatures of blocks of documents.

Documents of similar size share a block. Its signatures form a table of bits
with a column per document; a word sets a few bits of each column, chosen by
its hash, and further ones if the document repeats it two or four times. The
index stores the rows of that table, the slices, and beside them the exact
words and their counts.

To search, the slices of a word are joined by AND: the result names all
documents with the word and a few without it. Summed with the words' weights
over a query, and with the most that a document can gain from a word, they
bound its score from above. Only documents whose bound reaches the best scores
found so far are scored exactly, from the stored counts; the rest cannot be in
the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.session import cut_lineage, ship_package

from .texts import LETTER_WORDS, flat_bytes, mix, slices, word_hashes

#: A block is complete with so many documents or distinct words.
BLOCK_DOCUMENTS, BLOCK_WORDS = 2048, 1 << 18
#: Slices per key of the largest document of a block, and slices that a key sets.
ROOM, BITS = 12, 4
#: A word has a key for each of these counts that it reaches in the document.
REPEATS = (1, 2, 4)
#: Words of queries searched in one pass over the index; a longer query has its own pass.
PASS_WORDS = 1 << 16

INDEX = "ids array<long>, lengths array<long>, sizes array<long>, words binary, counts binary, slices binary"


def _places(words: np.ndarray, level: int, height: int) -> np.ndarray:
    """The slices that words set for a number of repeats, a column per bit."""
    seeds = np.arange(1, BITS + 1, dtype=np.uint64) + np.uint64(BITS * level)
    spread = mix(words[:, None] + seeds * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return ((spread * np.uint64(height)) >> np.uint64(32)).astype(np.int64)


def _block(ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, words: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    document = np.repeat(np.arange(len(ids)), sizes)
    keys = sum(np.bincount(document[counts >= n], minlength=len(ids)) for n in REPEATS)
    bits = np.zeros((ROOM * max(1, int(keys.max())), len(ids)), bool)
    for level, n in enumerate(REPEATS):
        often = np.flatnonzero(counts >= n)
        bits[_places(words[often], level, len(bits)), document[often, None]] = True
    kind = "<u1" if counts.max(initial=0) < 256 else "<u4"
    binary = [words.astype("<u8").tobytes(), counts.astype(kind).tobytes(), np.packbits(bits, axis=1).tobytes()]
    return pa.record_batch(
        [*(pa.array([x], pa.list_(pa.int64())) for x in (ids, lengths, sizes)), *(pa.array([x], pa.binary()) for x in binary)],
        ["ids", "lengths", "sizes", "words", "counts", "slices"],
    )


def build_slices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index of all whole texts, a row per block; write it to a table to search it.

    Words are runs of ASCII letters and digits and of any other characters
    beyond ASCII, with A-Z in lower case, known by a 64-bit hash. Texts
    without words, null texts and rows without id are left out. Rows that
    repeat an id are documents of their own. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = defaultdict(list)
        for rows in slices(batches, "text"):
            words, bounds = word_hashes(*flat_bytes(rows["text"]), LETTER_WORDS)
            lengths = np.diff(bounds)
            document = np.repeat(np.arange(len(lengths)), lengths)
            order = np.lexsort((words, document))
            words, document = words[order], document[order]
            first = np.flatnonzero((np.diff(words, prepend=words[:1]) != 0) | (np.diff(document, prepend=-1) != 0))
            counts = np.diff(first, append=len(words))
            words, document = words[first], document[first]
            sizes = np.bincount(document, minlength=len(lengths))
            kinds = np.frexp(sizes.astype(np.float64))[1]
            ids = rows["id"].to_numpy(zero_copy_only=False)
            for kind in np.unique(kinds[sizes > 0]).tolist():
                own = kinds == kind
                held = waiting[kind]
                held.append((ids[own], lengths[own], sizes[own], words[own[document]], counts[own[document]]))
                if sum(len(x[0]) for x in held) >= BLOCK_DOCUMENTS or sum(len(x[3]) for x in held) >= BLOCK_WORDS:
                    yield _block(*map(np.concatenate, zip(*waiting.pop(kind), strict=True)))
        for held in waiting.values():
            yield _block(*map(np.concatenate, zip(*held, strict=True)))

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.filter("id IS NOT NULL").mapInArrow(build, INDEX)


class Block:
    """One row of the index, with views of its numbers."""

    def __init__(self, row: dict):
        self.ids, self.lengths, self.sizes = (np.array(row[c], np.int64) for c in ("ids", "lengths", "sizes"))
        self.words = np.frombuffer(row["words"], "<u8")
        self.counts = np.frombuffer(row["counts"], f"<u{len(row['counts']) // len(self.words)}")
        self.bits = np.frombuffer(row["slices"], np.uint8).reshape(-1, -(-len(self.ids) // 8))
        self.ends = np.cumsum(self.sizes)

    def maybe(self, words: np.ndarray, level: int = 0) -> np.ndarray:
        """For each word and document, whether the word may occur so often."""
        joined = np.bitwise_and.reduce(self.bits[_places(words, level, len(self.bits))], axis=1)
        return np.unpackbits(joined, axis=1, count=len(self.ids))

    def repeats(self, words: np.ndarray, documents: np.ndarray) -> np.ndarray:
        """How often each word occurs in the document beside it."""
        end = self.ends[documents]
        low, high = end - self.sizes[documents], end.copy()
        for _ in range(int(self.sizes.max()).bit_length()):
            middle = (low + high) >> 1
            less = (low < high) & (self.words[np.minimum(middle, len(self.words) - 1)] < words)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, len(self.words) - 1)
        return np.where((low < end) & (self.words[at] == words), self.counts[at], 0).astype(np.int64)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Block(batch.slice(k, 1).to_pylist()[0])


def query_words(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``query, words``: the distinct word hashes of each query; those of rows with the same id are joined."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text"):
            words, bounds = word_hashes(*flat_bytes(rows["text"]), LETTER_WORDS)
            yield pa.record_batch([rows["query"].take(pa.array(np.repeat(np.arange(rows.num_rows), np.diff(bounds)))), pa.array(words.view(np.int64))], ["query", "word"])

    kind = queries.schema[id_col].dataType.simpleString()
    rows = queries.selectExpr(f"`{id_col}` AS query", f"`{text_col}` AS text").filter("query IS NOT NULL")
    return rows.mapInArrow(split, f"query {kind}, word long").distinct().groupBy("query").agg(F.collect_list("word").alias("words"))


def _passes(queries: DataFrame) -> Iterator[list]:
    """Queries in groups whose words fit one pass; the driver holds one group at a time."""
    held, size = [], 0
    for row in queries.toLocalIterator():
        if held and size + len(row["words"]) > PASS_WORDS:
            yield held
            held, size = [], 0
        held.append(row)
        size += len(row["words"])
    if held:
        yield held


def _weights(index: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int, int]:
    """A weight per word from the documents that hold it, the number of documents, and that of all their words."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(words) + 2, np.int64)
        for block in _blocks(batches):
            word, document = np.nonzero(block.maybe(words))
            sure = block.repeats(words[word], document) > 0
            held[:-2] += np.bincount(word[sure], minlength=len(words))
            held[-2:] += len(block.ids), block.lengths.sum()
        used = np.flatnonzero(held)
        yield pa.record_batch([pa.array(used), pa.array(held[used])], ["word", "n"])

    found = np.zeros(len(words) + 2, np.int64)
    for r in index.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        found[r["word"]] = r["n"]
    documents, total = found[-2:].tolist()
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in found[:-2].tolist()], np.int64), documents, total


def _gain(repeats: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """What a word of weight 1 adds to a score; grows with its repeats."""
    return (1_000_000_000 * repeats) // (1000 * repeats + 20 * norms)


def _search(index: DataFrame, queries: list, k: int) -> DataFrame:
    """``query`` (its place in the list), ``id, score``: the best of each task."""
    words, of_pair = np.unique(np.concatenate([np.array(q["words"], np.int64) for q in queries]).view(np.uint64), return_inverse=True)
    sizes = np.array([len(q["words"]) for q in queries])
    starts = np.cumsum(sizes) - sizes
    weights, documents, total = _weights(index, words)
    table = np.zeros((len(queries), len(words)), np.float32)
    table[np.repeat(np.arange(len(queries)), sizes), of_pair] = weights[of_pair]
    #: Covers the rounding of sums in 32 bits.
    slack = 1 + sizes.max() * 2.0**-22
    shared = index.sparkSession.sparkContext.broadcast((words, of_pair, sizes, starts, weights, table))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, of_pair, sizes, starts, weights, table = shared.value
        best = np.zeros((3, 0), np.int64)
        least = np.ones(len(sizes), np.int64)

        def score(block: Block, norms: np.ndarray, possible: np.ndarray, chosen: np.ndarray) -> None:
            """Add exact scores of the chosen queries and documents, and keep the best of each query."""
            nonlocal best
            for part in np.array_split(np.argwhere(chosen), chosen.sum() // 20_000 + 1):
                query, document = part.T
                n = sizes[query]
                pair = np.repeat(np.arange(len(part)), n)
                word = of_pair[np.arange(len(pair)) - np.repeat(np.cumsum(n) - n - starts[query], n)]
                there = possible[word, document[pair]] > 0
                pair, word = pair[there], word[there]
                repeats = block.repeats(words[word], document[pair])
                scores = np.zeros(len(part), np.int64)
                np.add.at(scores, pair, weights[word] * _gain(repeats, norms[document[pair]]))
                found = np.concatenate([best, np.stack([query, scores, block.ids[document]])[:, scores > 0]], axis=1)
                found = found[:, np.lexsort((found[2], -found[1], found[0]))]
                first = np.searchsorted(found[0], np.arange(len(sizes) + 1))
                best = found[:, np.arange(found.shape[1]) - first[found[0]] < k]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(sizes)) == k)
            least[full] = best[1, np.searchsorted(best[0], full, side="right") - 1]

        for block in _blocks(batches):
            norms = 50 + (50 * block.lengths * documents) // total
            most = np.maximum.reduceat(block.counts, block.ends - block.sizes).astype(np.int64)
            possible = block.maybe(words)
            bound, before = 0, 0
            for level in range(len(REPEATS)):
                top = _gain(np.minimum(most, REPEATS[level + 1] - 1) if level + 1 < len(REPEATS) else most, norms)
                bits = block.maybe(words, level) if level else possible
                bound = bound + (table @ bits.astype(np.float32)).astype(np.float64) * (top - before)
                before = top
            bound *= slack
            chosen = bound >= least[:, None]
            if len(block.ids) > k:
                promising = chosen & (bound >= np.partition(bound, -k, axis=1)[:, -k, None])
                score(block, norms, possible, promising)
                chosen &= ~promising & (bound >= least[:, None])
            score(block, norms, possible, chosen)
        yield pa.record_batch([pa.array(best[0]), pa.array(best[2]), pa.array(best[1])], ["query", "id", "score"])

    return index.mapInArrow(search, "query long, id long, score long")


def search_slices(index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` documents with the highest scores for each query, all if fewer score above 0.

    ``index`` holds the rows of :func:`build_slices`. Returns the query's id,
    ``rank`` (from 1), ``id`` and ``score``; equal scores go by id. A word
    adds more the rarer it is, the more often the document has it and the
    shorter the document is; repeats within the query add nothing. Queries
    without words or id have no rows, and neither has an empty index.
    """
    ship_package(index.sparkSession)
    spark, kind = index.sparkSession, queries.schema[id_col].dataType
    found = spark.createDataFrame([], "query long, id long, score long").select(F.lit(None).cast(kind).alias(id_col), "id", "score")
    for group in _passes(query_words(queries, id_col, text_col)):
        names = F.array(*(F.lit(q["query"]) for q in group))
        found = found.unionAll(cut_lineage(_search(index, group, k).select(F.get(names, F.col("query")).alias(id_col), "id", "score")))
    place = Window.partitionBy(id_col).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= k).select(id_col, "rank", "id", "score")
