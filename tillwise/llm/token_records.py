"""Tokenised documents as length-delimited binary records with an offset index.

A file is a run of records, each ``length`` (8 bytes), masked checksum of the
length (4), the serialised sequence, masked checksum of the sequence (4), all
little-endian with CRC-32C. The sequence is a protocol buffer of named
features, ``doc_id`` and ``input_ids``, so the usual record readers of
training frameworks open the files as they are.

Documents are range-partitioned by id, and every task writes one file. The
index, a Parquet table beside the files, has a row per record with its file
and place. A file counts only through the index: a task that is lost and run
again writes a new file, and the rows of the first attempt never appear.
Readers fetch records by index row: in order, or shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tillwise.session import ship_package

from .texts import slices

#: Words remembered per Python worker; the memory starts afresh when it is full.
REMEMBERED_WORDS = 1_000_000
#: Bytes fetched from a file in one go, unless a single record is longer.
FETCH_BYTES = 4 << 20

# --- masked CRC-32C of many byte strings at once ---

_POLYNOMIAL, _MASK = 0x82F63B78, 0xA282EAD8
_BLOCK = 64


@cache
def _checksum_tables() -> tuple[np.ndarray, list[np.ndarray]]:
    """What two bytes do to the register, and what 64, 128, 256, ... zero bytes do to it."""
    pairs = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        pairs = (pairs >> 1) ^ np.where(pairs & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    shift = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(_BLOCK // 2):
        shift = pairs[shift & 0xFFFF] ^ (shift >> 16)
    shifts = [shift]
    for _ in range(30):
        shifts.append(_skip(shifts[-1], shifts[-1]))
    return pairs, shifts


def _skip(shift: np.ndarray, register: np.ndarray) -> np.ndarray:
    return shift[0][register & 255] ^ shift[1][(register >> 8) & 255] ^ shift[2][(register >> 16) & 255] ^ shift[3][register >> 24]


def masked_checksums(parts: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each byte string of four bytes or more.

    Blocks of 64 bytes go through the register side by side; each result is
    then moved past the blocks that follow it in its string.
    """
    if not parts:
        return np.zeros(0, np.uint32)
    pairs, shifts = _checksum_tables()
    sizes = np.array([len(p) for p in parts])
    counts = -(-sizes // _BLOCK)
    ends = np.cumsum(counts)
    whole = b"".join([part.rjust(size, b"\0") for part, size in zip(parts, (counts * _BLOCK).tolist(), strict=True)])
    padded = np.frombuffer(bytearray(whole), np.uint8)
    padded[((ends * _BLOCK) - sizes)[:, None] + np.arange(4)] ^= 255
    register = np.zeros(len(padded) // _BLOCK, np.uint32)
    for two in np.ascontiguousarray(padded.view("<u2").reshape(-1, _BLOCK // 2).T):
        register = pairs.take((register ^ two) & 0xFFFF, mode="clip") ^ (register >> 16)
    behind = np.repeat(ends, counts) - np.arange(len(register)) - 1
    for bit in range(int(behind.max()).bit_length()):
        far = np.flatnonzero((behind >> bit) & 1)
        register[far] = _skip(shifts[bit], register[far])
    crc = ~np.bitwise_xor.reduceat(register, ends - counts)
    return ((crc >> 15) | (crc << 17)) + np.uint32(_MASK)


# --- serialised sequences ---


def varint(value: int) -> bytes:
    out = bytearray()
    value &= (1 << 64) - 1
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    out.append(value)
    return bytes(out)


def _field(data: bytes, tag: int = 1) -> bytes:
    return bytes([tag << 3 | 2]) + varint(len(data)) + data


def _feature(name: bytes, packed: bytes) -> bytes:
    return _field(_field(name) + _field(_field(_field(packed), 3), 2))


def sequence(doc_id: int | None, packed_ids: bytes) -> bytes:
    """A document's features: its id, if it has one, and its token ids as packed variable-length integers."""
    own = _feature(b"doc_id", varint(doc_id)) if doc_id is not None else b""
    return _field(own + _feature(b"input_ids", packed_ids))


def _span(data: bytes, at: int) -> tuple[int, int]:
    """Where the length-delimited field that begins at ``at`` has its content."""
    size = shift = 0
    while True:
        at += 1
        size |= (data[at] & 127) << shift
        shift += 7
        if data[at] < 128:
            return at + 1, at + 1 + size


def features(data: bytes) -> dict[bytes, bytes]:
    """Packed integers by feature name."""
    found = {}
    at, end = _span(data, 0)
    while at < end:
        start, at = _span(data, at)
        name, key_end = _span(data, start)
        value = _span(data, _span(data, _span(data, key_end)[0])[0])
        found[data[name:key_end]] = data[slice(*value)]
    return found


def integer(packed: bytes) -> int:
    """The first integer of a packed list, signed."""
    value = sum((byte & 127) << 7 * k for k, byte in enumerate(packed))
    return value - (1 << 64) if value >> 63 else value


def token_ids(lists: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids (below 2**28) of packed lists end to end, and where each list begins and ends."""
    data = b"".join(lists)
    last = np.flatnonzero(np.frombuffer(data, np.uint8) < 128)
    more = np.diff(last, prepend=-1) - 1
    fours = np.ndarray(len(data), "<u4", data + b"\0\0\0", strides=(1,))[last - more]
    fours &= np.array([0x7F, 0x7F7F, 0x7F7F7F, 0x7F7F7F7F], np.uint32)[more]
    ids = fours & 0x7F
    for k in range(1, int(more.max(initial=0)) + 1):
        ids |= (fours >> k) & np.uint32(0x7F << 7 * k)
    return ids, np.searchsorted(last, np.cumsum([0, *map(len, lists)]))


# --- token ids ---

_WORD = re.compile("(?:\\S|[\x1c-\x1f])+")
#: Letters, single digits and other signs: how the tokenizer splits a word without apostrophes.
_PARTS = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
_SIMPLE = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")


class PackedWords(dict):
    """Maps a word between white space to its token ids, packed.

    The tokenizer splits at white space first, so the ids of a text are those
    of its words, end to end. Words of ASCII signs and Latin letters without
    apostrophes are put in lower case and split here; all others go through
    the tokenizer's own steps.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = re.compile("|".join(re.escape(x.content) for x in self.tokenizer.get_added_tokens_decoder().values()) or "(?!)")
        self.codes = [varint(k) for k in range(self.tokenizer.get_vocab_size())]
        letters = [chr(c) for c in range(33, 256) if _SIMPLE.fullmatch(chr(c))]
        seen = [self.tokenizer.pre_tokenizer.pre_tokenize_str(x) for x in letters]
        self.signs = str.maketrans({x: s[0][0] for x, s in zip(letters, seen, strict=True)})
        sample = "".join(letters)
        small = self.tokenizer.normalizer.normalize_str(sample)
        split = [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(small)]
        #: Whether this tokenizer folds and splits simple words as ``_PARTS`` does.
        self.simple = small == sample.lower() and split == [x.translate(self.signs) for x in _PARTS.findall(small)]

    def _merged(self, part: str) -> bytes:
        return b"".join([self.codes[t.id] for t in self.tokenizer.model.tokenize(part)])

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if self.special.search(word):
            packed = b"".join([self.codes[k] for k in self.tokenizer.encode(word, add_special_tokens=False).ids])
        elif self.simple and _SIMPLE.fullmatch(word):
            small = word.lower()
            parts = _PARTS.findall(small)
            if len(parts) > 1:
                packed = b"".join([self[part] for part in parts])
            elif small != word:
                packed = self[small]
            else:
                packed = self._merged(word.translate(self.signs))
        else:
            plain = self.tokenizer.normalizer.normalize_str(word)
            packed = b"".join([self._merged(part) for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)])
        self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        words = _WORD.findall(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return b"".join(map(self.__getitem__, words))


_tables: dict[int, PackedWords] = {}

# --- files ---


def _file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)


def write_records(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise whole texts and write them as records in ascending order of id.

    ``folder`` must be new or empty and open to all executors: a shared path,
    or an address that ``pyarrow.fs`` understands. Each document ends with
    ``end_id``; a null or empty text holds nothing else. Null ids come first
    and stay null; rows that repeat an id are all written. Other columns are
    ignored. Without documents there is an empty index and no file. Files left
    by lost tasks are not in the index and do no harm.
    """
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())
    end = varint(end_id)
    index = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("file", pa.string()), ("offset", pa.int64()), ("size", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _tables.get(key := hash(definition.value)) or _tables.setdefault(key, PackedWords(definition.value))
        part, out, at, start = TaskContext.get().partitionId(), None, 0, 0
        name = f"part-{part:06d}-{uuid4().hex}.tfrecord"
        for rows in slices(batches, "text"):
            if out is None:
                system, path = _file_system(folder)
                out = system.open_output_stream(f"{path}/{name}")
            packed = [words.encode(text or "") + end for text in rows["text"].to_pylist()]
            data = [sequence(k, ids) for k, ids in zip(rows["id"].to_pylist(), packed, strict=True)]
            lengths = [len(x).to_bytes(8, "little") for x in data]
            sums = masked_checksums(lengths + data).astype("<u4").tobytes()
            half = 4 * len(data)
            for k, (length, own) in enumerate(zip(lengths, data, strict=True)):
                out.write(b"".join((length, sums[4 * k : 4 * k + 4], own, sums[half + 4 * k : half + 4 * k + 4])))
            sizes = np.array([len(x) + 16 for x in data])
            raw = np.frombuffer(b"".join(packed), np.uint8) < 128
            tokens = np.add.reduceat(raw, np.cumsum([0, *map(len, packed[:-1])]), dtype=np.int64)
            yield pa.record_batch(
                [rows["id"], pa.array([part] * len(data), pa.int32()), pa.array([name] * len(data)), at + np.cumsum(sizes) - sizes, sizes, start + np.cumsum(tokens) - tokens, tokens],
                schema=index,
            )
            at, start = at + int(sizes.sum()), start + int(tokens.sum())
        if out is not None:
            out.close()

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    schema = "doc_id long, part int, file string, offset long, size long, start long, n_tokens long"
    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record: ``doc_id, part, file, offset, size, start, n_tokens``.

    ``start`` counts the ids of all records before this one, over all files.
    """
    index = spark.read.parquet(f"{folder}/index")
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    before = totals.select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("before"))
    return index.join(F.broadcast(before), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def fetch_records(rows: DataFrame, folder: str) -> DataFrame:
    """The records that rows of the index point to, in the order of the rows.

    Returns the columns of ``rows`` (``file, offset, size`` and any others),
    ``record_id`` (the id that the record itself holds) and ``ids``, the token
    ids as little-endian unsigned 32-bit integers. Neighbouring rows with
    neighbouring records are fetched together; for training order, sort the
    index by a random number first. A record that does not match its checksums
    raises ValueError.
    """
    ship_package(rows.sparkSession)

    def runs(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Rows whose records lie side by side in one file, up to the size of a fetch."""
        files, offsets, sizes = (batch[c].to_pylist() for c in ("file", "offset", "size"))
        first = 0
        for k in range(1, len(files) + 1):
            if k == len(files) or files[k] != files[first] or offsets[k] != offsets[k - 1] + sizes[k - 1] or offsets[k] + sizes[k] - offsets[first] > FETCH_BYTES:
                yield first, k
                first = k

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        name, source = None, None
        for batch in batches:
            for a, b in runs(batch) if batch.num_rows else ():
                own = batch.slice(a, b - a)
                if own["file"][0].as_py() != name:
                    if source is not None:
                        source.close()
                    name = own["file"][0].as_py()
                    source = system.open_input_file(f"{path}/{name}")
                sizes = own["size"].to_pylist()
                data = source.read_at(sum(sizes), own["offset"][0].as_py())
                at = np.cumsum([0, *sizes]).tolist()
                lengths = [data[k : k + 8] for k in at[:-1]]
                found = [data[k + 12 : j - 4] for k, j in zip(at, at[1:], strict=False)]
                sums = b"".join([data[k + 8 : k + 12] for k in at[:-1]] + [data[j - 4 : j] for j in at[1:]])
                if [int.from_bytes(x, "little") for x in lengths] != [len(x) for x in found] or masked_checksums(lengths + found).astype("<u4").tobytes() != sums:
                    raise ValueError(f"damaged records in {name} from byte {own['offset'][0].as_py()}")
                parts = [features(x) for x in found]
                keys = [integer(x[b"doc_id"]) if b"doc_id" in x else None for x in parts]
                ids, bounds = token_ids([x[b"input_ids"] for x in parts])
                lists = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(parts), [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([*own.columns, pa.array(keys, pa.int64()), lists.cast(pa.binary())], [*own.schema.names, "record_id", "ids"])
        if source is not None:
            source.close()

    kept = rows.drop("record_id", "ids")
    added = [StructField("record_id", LongType()), StructField("ids", BinaryType())]
    return kept.mapInArrow(fetch, StructType([*kept.schema.fields, *added]))
