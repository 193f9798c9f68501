"""Document quality: boosted trees over statistics of each text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import ship_package

from .boosting import FlatTrees, fit_trees
from .texts import LINES, SPACED_WORDS, flat_bytes, slices, word_hashes

#: Kinds of bytes that are counted; a byte belongs to the last kind that lists it.
_KINDS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".", ",", "!?", "|", "#$%&*@^~=+<>", "()[]{}\"'`", "-_/\\:;"]
_KIND_OF = np.zeros(256, np.int64)
for _k, _chars in enumerate(_KINDS):
    _KIND_OF[list(_chars.encode())] = _k
_KIND_OF[128:] = len(_KINDS)


def _repetition(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: share of distinct units, share of the commonest one, share equal to the unit before."""
    found = np.ones((len(bounds) - 1, 3))
    same = np.concatenate([[0], np.cumsum(hashes[1:] == hashes[:-1]), [0]])
    for d in np.flatnonzero(np.diff(bounds) > 1):
        a, b = bounds[d], bounds[d + 1]
        edges = np.flatnonzero(np.diff(np.sort(hashes[a:b]))) + 1
        runs = np.diff(np.concatenate([[0], edges, [b - a]]))
        found[d] = len(runs) / (b - a), runs.max() / (b - a), (same[b - 1] - same[a]) / (b - a)
    return found


def document_statistics(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of statistics per text; an empty text gets those of no characters and no words."""
    n, sizes = len(bounds) - 1, np.diff(bounds)
    kinds = len(_KINDS) + 1
    shares = np.bincount(np.repeat(np.arange(n) * kinds, sizes) + _KIND_OF[raw], minlength=n * kinds).reshape(n, kinds) / np.maximum(sizes, 1)[:, None]
    words, lines = word_hashes(raw, bounds, SPACED_WORDS), word_hashes(raw, bounds, LINES)
    n_words, n_lines = np.diff(words[1]), np.diff(lines[1])
    counts = np.stack([np.log1p(sizes), np.log1p(n_words), sizes / np.maximum(n_words, 1), n_words / np.maximum(n_lines, 1)], axis=1)
    return np.hstack([shares, counts, _repetition(*words), _repetition(*lines)])


def _statistics(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        x = document_statistics(*flat_bytes(part["text"]))
        yield pa.record_batch([part["label"], pa.array(list(x), pa.list_(pa.float64()))], ["label", "x"])


def fit_quality(labelled: DataFrame, max_rows: int = 20_000, label_col: str = "label", text_col: str = "text", id_col: str = "doc_id") -> FlatTrees:
    """Fit the classifier on labelled texts; rows with a null label are left out.

    At most about ``max_rows`` rows are used, chosen by a hash of id and text,
    so the driver holds a table of fixed size even if one text is very common. The statistics themselves are
    computed by the executors.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text", f"CAST(`{label_col}` AS double) AS label").filter("label IS NOT NULL")
    share = min(1.0, max_rows / max(1, rows.count()))
    chosen = rows.filter(F.pmod(F.xxhash64("id", "text", F.lit("quality")), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = chosen.select("text", "label").mapInArrow(_statistics, "label double, x array<double>").orderBy("label", "x").toPandas()
    width = len(_KINDS) + 11
    x = np.array(found["x"].tolist(), np.float64).reshape(-1, width)
    return fit_trees(x, found["label"].to_numpy(np.float64))


def score_quality(docs: DataFrame, model: FlatTrees, threshold: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id, score`` (likelihood of class 1) and ``predicted``.

    One row per input row, repeated rows and null ids included. A null text
    scores as an empty one. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    trees = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            p = trees.value.probability(document_statistics(*flat_bytes(part["text"])))
            yield pa.record_batch([part["id"], pa.array(p), pa.array((p >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return rows.mapInArrow(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
