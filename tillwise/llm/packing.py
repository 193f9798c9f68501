"""Pack tokenised documents into sequences of a fixed length by hierarchical best fit.

Every partition first packs its own pieces: longest first, each into the
fullest bin that still takes it. Bins that are full, or nearly so, are final.
The others become items themselves: a tree merge brings them together in
fewer and fewer groups, and each group packs them again as wholes. A group has
a fixed number of bins, so no task grows with the corpus. The merging ends
with the last single group, or when a round no longer saves bins (as when all
are just over half full).
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import cut_lineage, ship_package

from .texts import slices

#: Words remembered per Python worker; the memory starts afresh when it is full.
REMEMBERED_WORDS = 1_000_000
#: Bins or pieces packed together in one go.
GROUP = 20_000
#: Characters that ``str.split`` drops as white space, but the tokenizer keeps.
_KEPT = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(rf"(?:\S|[{_KEPT}])+")


class WordIds(dict):
    """Maps a word between white space to its token ids, as little-endian 32-bit integers.

    The tokenizer splits at white space before anything else, so a text's ids
    are those of its words, end to end.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
        small = self.tokenizer.normalizer.normalize_str(letters)
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(small)
        #: Whether the tokenizer only puts words of plain letters into lower case.
        self.folds = small == letters.lower() and [part for part, _ in parts] == [small]
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if self.folds and word.isascii() and word.isalpha():
            small = word.lower()
            ids = self[small] if small != word else array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()
        elif len(word) > 1 and word[-1] in ".,!?" and word[-2].isascii() and word[-2].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif any(x in word for x in self.special):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            plain = self.tokenizer.normalizer.normalize_str(word)
            parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)
            ids = array("I", [t.id for part, _ in parts for t in self.tokenizer.model.tokenize(part)]).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = _WORD.findall(text) if any(c in text for c in _KEPT) else text.split()
        return b"".join(map(self.__getitem__, words))


_tables: dict[int, WordIds] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut only those longer than ``capacity``.

    Returns one row per piece: ``id, piece`` (from 0), ``start`` (ids of the
    document before it), ``length, ids_crc32``. A null or empty text is one
    piece holding only ``end_id``. Repeated rows and null ids are kept.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())
    end = array("I", [end_id]).tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tables.get(key := hash(definition.value)) or _tables.setdefault(key, WordIds(definition.value))
        for part in slices(batches, "text"):
            rows, found = [], []
            for row, text in enumerate(part["text"].to_pylist()):
                ids = words.encode(text or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    rows.append(row)
                    found.append((k, at // 4, len(own) // 4, crc32(own)))
            piece, start, length, crc = zip(*found, strict=True)
            yield pa.record_batch(
                [part["id"].take(pa.array(rows)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                ["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("id", id_col)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of each bin: longest first, each into the bin with the least room that suffices."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room r
    for row in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[row])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[at].append(row)
        else:
            room, at = capacity, len(bins)
            bins.append([row])
        with_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def _merge(bins: pa.Table, capacity: int) -> pa.RecordBatch:
    """Pack bins as wholes into new ones; members keep their order and get their new offsets."""
    sizes = bins["fill"].to_numpy()
    packed = best_fit(sizes, capacity)
    order = np.array([row for rows in packed for row in rows], np.int64)
    of = np.repeat(np.arange(len(packed)), [len(rows) for rows in packed])
    fill = np.bincount(of, sizes[order], len(packed)).astype(np.int64)
    before = np.cumsum(sizes[order]) - sizes[order] - (np.cumsum(fill) - fill)[of]
    lists = bins["members"].take(pa.array(order)).combine_chunks()
    counts = lists.value_lengths().to_numpy()
    members = lists.flatten()
    names = [f.name for f in members.type]
    columns = dict(zip(names, members.flatten(), strict=True))
    columns["offset"] = pa.array(columns["offset"].to_numpy() + np.repeat(before, counts))
    ends = np.concatenate([[0], np.cumsum(np.bincount(of, counts, len(packed)))]).astype(np.int32)
    merged = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(list(columns.values()), names))
    return pa.record_batch([pa.array(fill), merged], ["fill", "members"])


def pack_sequences(items: DataFrame, capacity: int = 2048, nearly_full: float = 0.998, length_col: str = "length") -> DataFrame:
    """Place every item in one sequence of at most ``capacity``, using few sequences.

    ``items`` may have any columns; ``length_col`` must lie from 0 to
    ``capacity``. Returns them with ``sequence_id`` (any numbers) and
    ``offset``, the item's place in its sequence, without gaps from 0. Equal
    items are packed one by one. Without items the result is empty. Columns
    named ``sequence_id`` or ``offset`` are replaced.
    """
    ship_package(items.sparkSession)

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, GROUP):
                held.append(batch.slice(at, GROUP))
                if sum(x.num_rows for x in held) >= GROUP:
                    yield _merge(pa.Table.from_batches(held), capacity)
                    held = []
        if any(x.num_rows for x in held):
            yield _merge(pa.Table.from_batches(held), capacity)

    members = F.struct(*(F.col(f"`{c}`") for c in items.columns if c not in ("offset", "sequence_id")), F.lit(0).cast("long").alias("offset"))
    bins = items.select(F.col(length_col).cast("long").alias("fill"), F.array(members).alias("members"))
    schema, least = bins.schema, capacity * nearly_full
    bins = cut_lineage(bins.mapInArrow(fit, schema))
    done = [bins.filter(F.col("fill") >= least)]
    rest = bins.filter(F.col("fill") < least)
    count = rest.count()
    while count:
        groups = -(-count // GROUP)
        bins = cut_lineage(rest.repartition(groups).mapInArrow(fit, schema))
        done.append(bins.filter(F.col("fill") >= least))
        rest, before = bins.filter(F.col("fill") < least), count
        count = rest.count()
        if groups == 1 or count > 0.99 * before:
            done.append(rest)
            break
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionAll(more)
    numbered = packed.select("members", F.monotonically_increasing_id().alias("sequence_id"))
    return numbered.select("sequence_id", F.explode("members").alias("m")).select("m.*", "sequence_id")
