"""Toxic texts: logistic regression over hashed word n-grams, fitted by FTRL-proximal.

Each text is the set of its words, word stems, neighbouring word pairs and
pairs that skip a word, hashed to a fixed number of coordinates. Every coordinate has its own
learning rate, and the L1 penalty leaves most weights at exactly zero, so the
model that is sent to the executors is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.session import ship_package

from .texts import LETTER_WORDS, flat_bytes, mix, slices, word_hashes

BITS = 20
#: Bytes at the front of a word that stand for its inflected forms.
STEMS = (5, 7)


def text_features(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all texts end to end, repeats included, and the bounds of each text's own."""
    words, ends = word_hashes(raw, bounds, LETTER_WORDS)
    n = len(words)
    last = np.repeat(ends[1:], np.diff(ends))
    grams = [words]
    for k, gap in enumerate((1, 2), 1):
        pair = words.copy()  # at the end of a text there is no such pair: the word again
        at = np.flatnonzero(np.arange(n) + gap < last)
        pair[at] = mix(words[at] * np.uint64(2 * k + 1) + words[at + gap])
        grams.append(pair)
    grams += [mix(word_hashes(raw, bounds, LETTER_WORDS, head)[0] + np.uint64(head)) for head in STEMS]
    return (np.stack(grams, axis=1).ravel() >> np.uint64(64 - BITS)).astype(np.int64), ends * len(grams)


class Ftrl:
    """Per-coordinate FTRL-proximal learner for rows of ones."""

    def __init__(self, rate: float = 1.0, smooth: float = 1.0, l1: float = 5.0, l2: float = 1.0):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.z, self.n = np.zeros(1 + (1 << BITS)), np.zeros(1 + (1 << BITS))

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.smooth + np.sqrt(n)) / self.rate + self.l2))

    def learn(self, at: np.ndarray, label: float) -> None:
        w = self.weights(at)
        g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.rate * w
        self.n[at] = n + g * g


def fit_toxicity(labelled: DataFrame, max_rows: int = 20_000, passes: int = 3, label_col: str = "label", text_col: str = "text", id_col: str = "doc_id") -> tuple[np.ndarray, np.ndarray]:
    """Coordinates and weights that are not zero; the last coordinate is the intercept.

    Rows with a null label are left out. FTRL learns row by row, so one task
    fits a sample of at most about ``max_rows`` rows, chosen by a hash of id and
    text and put in order by a hash of the text; hashing the texts is spread over all tasks.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text", f"CAST(`{label_col}` AS double) AS label").filter("label IS NOT NULL")
    share = min(1.0, max_rows / max(1, rows.count()))
    place = F.pmod(F.xxhash64("text", F.lit("toxicity")), F.lit(1 << 40))
    chance = F.pmod(F.xxhash64("id", "text", F.lit("sample")), F.lit(1 << 40))
    chosen = rows.filter(chance < int(share * (1 << 40))).select("text", "label", place.alias("place"))

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found, ends = text_features(*flat_bytes(part["text"]))
            sets = [np.unique(found[a:b]).astype(np.int32).tobytes() for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.record_batch([part["place"], part["label"], pa.array(sets, pa.binary())], ["place", "label", "features"])

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Ftrl()
        seen = [(np.append(np.frombuffer(f, np.int32), 1 << BITS), y) for b in batches for f, y in zip(b["features"].to_pylist(), b["label"].to_pylist(), strict=True)]
        for _ in range(passes):
            for at, label in seen:
                model.learn(at, label)
        w = model.weights(slice(None))
        at = np.flatnonzero(w)
        yield pa.record_batch([pa.array(at), pa.array(w[at])], ["at", "weight"])

    hashed = chosen.mapInArrow(features, "place long, label double, features binary")
    fitted = hashed.repartition(1).sortWithinPartitions("place", "label").mapInArrow(learn, "at long, weight double").toPandas()
    return fitted["at"].to_numpy(np.int64), fitted["weight"].to_numpy(np.float64)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``id, score`` (likelihood of being toxic) and ``predicted``.

    One row per input row, repeated rows and null ids included. A null text
    scores as an empty one. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sparse = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 + (1 << BITS))
        weights[sparse.value[0]] = sparse.value[1]
        for part in slices(batches, "text"):
            found, ends = text_features(*flat_bytes(part["text"]))
            known = np.flatnonzero(weights[found])  # few: a text's repeats count once
            pairs = np.unique(np.searchsorted(ends, known, side="right") - 1 << BITS | found[known])
            total = np.bincount(pairs >> BITS, weights[pairs & (1 << BITS) - 1], part.num_rows) + weights[-1]
            p = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            yield pa.record_batch([part["id"], pa.array(p), pa.array((p >= threshold).astype(np.int32))], ["id", "score", "predicted"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return rows.mapInArrow(score, f"id {kind}, score double, predicted int").withColumnRenamed("id", id_col)
