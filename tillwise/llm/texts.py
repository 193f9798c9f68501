"""Text columns as flat byte arrays: bounded slices, word hashes and word shingles.

Python tasks receive Arrow batches whose size depends on how long the texts
are. ``slices`` cuts them into runs of about a megabyte, so the memory of a
task is set by its longest single text and not by the batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the tables kept as ``<name>.parquet`` under a folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes of text; a longer text comes alone or last."""
    for batch in batches:
        if not batch.num_rows:
            continue
        before = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(before // size, prepend=-1))
        for a, b in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end and their offsets; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def letter_codes(separators: Iterable[int], fold_case: bool = True) -> np.ndarray:
    """A random code per byte value, 0 for separators; A-Z share the codes of a-z if asked."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


WHITESPACE = (9, 10, 11, 12, 13, 32)
#: Words as runs without ASCII white space, in any case.
SPACED_WORDS = letter_codes(WHITESPACE)
#: Words as runs of ASCII letters, digits and any non-ASCII bytes, in any case.
LETTER_WORDS = letter_codes(b for b in range(128) if not chr(b).isalnum())
#: Whole lines, as they are written.
LINES = letter_codes([10], fold_case=False)

_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
        _powers[:] = [np.cumprod(np.full(size, v, np.uint64)) for v in (_STEP, inverse)]
    return _powers[0], _powers[1]


def word_hashes(raw: np.ndarray, bounds: np.ndarray, codes: np.ndarray, head: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word, in order, and where each text's words begin and end.

    With ``head``, only that many bytes at the front of a word count.
    """
    n = len(raw)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    code = codes[raw]
    inside = code != 0
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = bounds[:-1] < bounds[1:]
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
    power, inverse = _power_tables(n)
    if head:
        last = np.minimum(last, first + head - 1)
    total = np.cumsum(code * power[:n])
    hashes = (total[last] - total[first] + code[first] * power[first]) * inverse[first]
    return mix(hashes), np.searchsorted(first, bounds)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, repeats included; a shorter text's words form one run."""
    n, counts = len(words), np.diff(bounds)
    power, _ = _power_tables(max(n, size))
    runs = np.zeros(n, np.uint64)
    for j in range(size):
        runs[: max(0, n - j)] += words[j:] * power[j]
    kept = np.repeat(bounds[1:], counts) - np.arange(n) >= size
    for d in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[bounds[d] : bounds[d + 1]]
        runs[bounds[d]] = np.append(own, np.uint64(len(own))) @ power[: len(own) + 1]
        kept[bounds[d]] = True
    return mix(runs[kept]), np.concatenate([[0], np.cumsum(kept)])[bounds]
