"""Ranked search against scoring every document; all texts are made up for the tests."""

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from tillwise.llm import bit_slices
from tillwise.llm.bit_slices import build_slices, search_slices
from tillwise.llm.jobs import ranked_documents

SCHEMA = "doc_id long, text string, words string, id string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain(docs: list[tuple], items: list[tuple], k: int = 50) -> list[tuple]:
    counted = [(d, Counter(terms(t))) for d, t in docs if d is not None and terms(t)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    found = []
    for item, text in items:
        scores = []
        for d, c in counted:
            m = 50 + (50 * c.total() * n) // total
            scores.append((-sum(floor(1000 * log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(terms(text))), d))
        found += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(found)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "é", "o1", "ine", "ABLE", "u")]
    weights = [1 / (k + 1) for k in range(len(words))]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 300]))) for _ in range(900)]
    texts += [texts[7]] * 80 + [None, "", " .,;\t", "ba " * 70_000, "x" * 70_000, "Ba\xa0bé’s"]
    return [*enumerate(texts), (None, texts[3]), (5, "repeated id ba")]


@pytest.mark.parametrize(("documents", "pass_words"), [(2048, 1 << 16), (64, 30)])
def test_equals_scoring_everything(spark, docs, monkeypatch, documents, pass_words):
    monkeypatch.setattr(bit_slices, "BLOCK_DOCUMENTS", documents)
    monkeypatch.setattr(bit_slices, "PASS_WORDS", pass_words)
    rng = random.Random(2)
    items = [(k, " ".join(terms(docs[rng.randrange(900)][1])[:20])) for k in range(12)] + [(50, "ba ba BA unknown"), (51, None), (52, "nothing here"), (53, docs[7][1])]
    index = build_slices(spark.createDataFrame([(*d, "", "") for d in docs], SCHEMA).repartition(3)).cache()
    found = search_slices(index, spark.createDataFrame([(*i, "x", 1) for i in items], "item_id long, text string, score string, query int"))
    assert sorted(tuple(r) for r in found.collect()) == plain(docs, items)


def test_most_documents_are_not_scored(spark, docs):
    """Documents without the query's rare words are ruled out by their bounds."""
    blocks = [bit_slices.Block(r.asDict()) for r in build_slices(spark.createDataFrame([(*d, "", "") for d in docs], SCHEMA).coalesce(1)).collect()]
    held = {block.ids[d] for block in blocks for d in range(len(block.ids))}
    assert len(held) == len({d for d, t in docs if d is not None and terms(t)})
    unknown = bit_slices.mix(np.arange(3000, dtype=np.uint64))
    assert sum(b.maybe(unknown).sum() for b in blocks) < 0.02 * 3000 * len(docs)


def test_odd_tables(spark, tmp_path):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "one word", "", ""), (2, "two words", "", "")], SCHEMA)
    items = spark.createDataFrame([("a", "ONE"), ("a", "two"), (None, "one")], "item_id string, text string")
    assert search_slices(build_slices(none), items).count() == 0
    assert search_slices(build_slices(some), items.limit(0)).count() == 0
    assert [(r["item_id"], r["rank"], r["id"]) for r in search_slices(build_slices(some), items).collect()] == [("a", 1, 1), ("a", 2, 2)]


def test_job_equals_scoring_everything(spark, sf0001):
    def read(name: str, key: str) -> list[tuple]:
        return [(r[key], r["text"]) for r in spark.read.parquet(f"{sf0001}/{name}.parquet").collect()]

    assert sorted(tuple(r) for r in ranked_documents(spark, sf0001).collect()) == plain(read("documents", "doc_id"), read("benchmark", "item_id"))
