"""Corpus operators against brute force, other libraries and odd rows.

All texts, labels and conversations are made up for the tests.
"""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import quality, suffix_dedup
from tillwise.llm.jaccard_join import candidate_pairs, describe_sets, leader_groups, near_duplicates, shingle_commonness
from tillwise.llm.mixing import fit_domains, mix_documents
from tillwise.llm.neighbour_graph import build_index, search_index
from tillwise.llm.packing import pack_sequences, token_pieces
from tillwise.llm.preferences import format_preferences
from tillwise.llm.quality import fit_quality, score_quality
from tillwise.llm.suffix_dedup import _shared_anchors, remove_repeats
from tillwise.llm.token_counts import count_tokens
from tillwise.llm.toxicity import fit_toxicity, score_toxicity
from tillwise.llm.vectors import usable_vectors
from tillwise.llm.voronoi_search import top_inner_products

SCHEMA = "doc_id long, text string, score string"
WORDS = "the of and river stone lamp green walks over under seven boats carry paper towards night".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 80)) for _ in range(60)]
    texts += texts[:5] + [texts[k] + " boats" for k in range(8, 16)] + [sentence(rng, 20) + " " + texts[20] for _ in range(6)]
    texts += [None, "", " \n ", "one", "Éa 😀 <|endoftext|> <s> don't", "x" * 9000, "ab " * 4000, "a\x1cb \x1d c\x1e\x1f\x85d\xa0e"]
    rows = [(k, t, "other column") for k, t in enumerate(texts)] + [(None, texts[0], None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect() if r["doc_id"] is not None}


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for k, t in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", t.translate({c: c + 32 for c in range(65, 91)}))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert got.pop(None)[1] is None
    assert got == {k: (len(sets[k]), label[k]) for k in sets}
    assert any(k != v for k, v in label.items())


@pytest.mark.parametrize("crowd", [50, 16_384])
def test_boilerplate_does_not_pair_all_texts(spark, crowd):
    rng = random.Random(9)

    def own(n: int) -> str:
        return " ".join(f"w{rng.random()}" for _ in range(n))

    template = own(160)
    rows = [(k, f"{template} {own(40)}") for k in range(300)]
    rows += [(1000 + k, f"{rows[k][1]} {own(3)}") for k in range(20)]
    texts = spark.createDataFrame(rows, "id long, text string")
    sets = describe_sets(texts, shingle_commonness(texts), 75).cache()
    groups = leader_groups(sets, 75).cache()
    found = candidate_pairs(groups, sets, 75, sets.select("node", F.col("node").alias("label")), crowd).collect()
    ids = {r["node"]: r["id"] for r in sets.collect()}
    pairs = {tuple(sorted((ids[r["a"]], ids[r["b"]]))) for r in found}
    assert {(k, 1000 + k) for k in range(20)} <= pairs
    assert len(pairs) < 1000
    # Near copies that are connected already meet only the one text that is not.
    labels = sets.select("node", F.when(F.col("id") == 7, 1).otherwise(0).cast("long").alias("label"))
    assert all(7 in (ids[r["a"]], ids[r["b"]]) for r in candidate_pairs(groups, sets, 75, labels, crowd).collect())


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_repeated_passages_equal_brute_force(docs, texts, crowd):
    data = {k: t.encode() for k, t in sorted(texts.items())}
    seen, spans = {}, {}
    for k, d in data.items():
        for i in range(len(d) - 49):
            seen.setdefault(d[i : i + 50], k)
    for k, d in data.items():
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - 49):
            if seen[d[i : i + 50]] < k:
                gone[i + 1 : i + 51] = True
        spans[k] = [tuple(s) for s in np.flatnonzero(np.diff(gone)).reshape(-1, 2).tolist()]
    rows = remove_repeats(docs, crowd=crowd).filter("doc_id IS NOT NULL").collect()
    assert {r["doc_id"]: [tuple(s) for s in r["removed_spans"]] for r in rows} == spans
    assert any(spans.values())
    for r in rows:
        if not spans[r["doc_id"]]:
            assert (r["text"] or "") == texts[r["doc_id"]]


def test_copies_add_no_anchors(spark):
    rng = random.Random(4)
    passage = sentence(rng, 60)
    rows = [(k, passage) for k in range(500)] + [(500 + k, f"{sentence(rng, 30)} {passage}") for k in range(40)]
    texts = spark.createDataFrame(rows, "node long, text string").withColumn("node", F.xxhash64("text")).repartition(2)
    found = {r["node"]: np.frombuffer(b"".join(r["anchors"]), np.uint32) for r in _shared_anchors(texts, 50, 30).collect()}
    assert len(found.pop(None)) > 0
    assert len(found) == 41 and all(len(own) == len(set(own)) for own in found.values())


def test_anchors_of_a_text_come_in_one_row_from_many_parts(spark, monkeypatch):
    rng = random.Random(9)
    texts = [sentence(rng, 300) for _ in range(20)]
    rows = [(2 * k + j, text + " end" * j) for k, text in enumerate(texts) for j in range(2)]
    frame = spark.createDataFrame(rows, "node long, text string")
    whole = {r["node"]: set(np.frombuffer(b"".join(r["anchors"]), np.uint32)) for r in _shared_anchors(frame, 50, 30).collect()}
    monkeypatch.setattr(suffix_dedup, "_PART_ANCHORS", 200)
    found = _shared_anchors(frame, 50, 30).collect()
    assert all(len(r["anchors"]) == 1 for r in found)
    assert {r["node"]: set(np.frombuffer(r["anchors"][0], np.uint32)) for r in found} == whole and len(whole) == 40


def test_token_counts_equal_the_library(docs, texts):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, vocabulary("piece_bpe_32k.model")).collect()}
    got.pop(None)
    assert got == {k: (len(t.encode()), len(library.encode(t))) for k, t in texts.items()}


def test_packing_keeps_every_token_once(docs, texts):
    from zlib import crc32

    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    rows = pack_sequences(token_pieces(docs, vocabulary("word_bpe_49k.json"))).collect()
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        if r["doc_id"] is not None:
            ids = np.array(library.encode(texts[r["doc_id"]], add_special_tokens=False).ids + [0], "<u4")[r["start"] : r["start"] + r["length"]]
            assert len(ids) == r["length"] and crc32(ids.tobytes()) == r["ids_crc32"]
    for own in places.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 2048
    assert len(places) == -(-sum(r["length"] for r in rows) // 2048)


def test_classifiers_on_held_out_texts(spark, docs):
    rng = random.Random(1)
    rows = [(k, sentence(rng, 40) + (" you utter blockhead" if k % 3 == 0 else ""), int(k % 3 == 0)) for k in range(900)]
    rows += [(901, None, 0), (902, "no label", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = fit_toxicity(table.filter("doc_id % 5 != 0"))
    held = table.filter("doc_id % 5 = 0 AND label IS NOT NULL")
    assert score_toxicity(held, model).join(held, "doc_id").filter("predicted = label").count() >= 0.97 * held.count()
    junk = table.withColumn("text", F.when(F.col("label") == 0, F.upper("text")).otherwise(F.col("text")))
    trees = fit_quality(junk.filter("doc_id % 5 != 0"))
    held = junk.filter("doc_id % 5 = 0 AND label IS NOT NULL")
    assert score_quality(held, trees).join(held, "doc_id").filter("predicted = label").count() >= 0.97 * held.count()
    for scored in (score_toxicity(docs, model), score_quality(docs, trees)):
        assert scored.filter("score BETWEEN 0 AND 1").count() == docs.count()


def test_samples_hold_few_of_many_copies(spark, monkeypatch):
    table = spark.createDataFrame([(k, "the same text", k % 2) for k in range(4000)], "doc_id long, text string, label int")
    fitted = []
    monkeypatch.setattr(quality, "fit_trees", lambda x, y: fitted.append(len(x)))
    fit_quality(table, max_rows=400)
    assert 300 < fitted[0] < 500


def test_vector_searches_equal_brute_force(spark):
    x = np.random.default_rng(3).normal(size=(400, 8))
    x[50:80] = x[50]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (7, x[7].tolist())]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    steps = vectors.select("id", F.transform("vector", lambda v: F.floor(v * 256)).alias("vector"))
    whole = np.floor(x * 256).astype(int)
    want = {(q, r + 1, int(i), int(whole[q] @ whole[i])) for q in range(0, 400, 50) for r, i in enumerate([i for i in np.lexsort((np.arange(400), -(whole @ whole[q]))) if i != q][:5])}
    assert {tuple(r) for r in top_inner_products(steps.filter("id % 50 = 0"), steps).collect()} == want
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    got = {(r["query_id"], r["id"]) for r in search_index(build_index(vectors), vectors.filter("id % 50 = 0")).collect()}
    near = {(q, int(i)) for q in range(0, 400, 50) for i in [i for i in np.lexsort((np.arange(400), -np.round(unit @ unit[q], 12))) if i != q][:5]}
    assert len(got & near) >= 0.9 * len(near)
    assert top_inner_products(steps.limit(0), steps).count() == 0


def test_mix_reaches_targets_without_dropping(spark):
    rng = random.Random(2)
    other = {w: w[::-1] for w in WORDS}
    rows = [(k, " ".join(other[w] if k % 4 == 0 else w for w in rng.choices(WORDS, k=30)), "b" if k % 4 == 0 else "a") for k in range(400)]
    table = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, domain string")
    mixed = mix_documents(table, table, {"a": 0.5, "b": 0.5}, least_rate=1.0).cache()
    totals = mixed.agg(*(F.sum(F.col("tokens") * F.col("rate") * F.col("posteriors")[d]) for d in "ab")).first()
    assert totals[0] == pytest.approx(totals[1], rel=0.01)
    assert mixed.filter("copies < 1").count() == 0 and mixed.count() == 401


def test_mix_with_rare_and_missing_domains(spark):
    schema = "doc_id long, text string, domain string"
    rows = [(k, f"the river {k}", "a") for k in range(600)] + [(900, "la rive", "b")]
    table = spark.createDataFrame(rows, schema)
    domains, shares, _ = fit_domains(table, max_rows=20)
    assert domains == ["a", "b"] and np.exp(shares) == pytest.approx([600 / 601, 1 / 601])
    for docs, labelled in ((table.limit(0), table.limit(0)), (table, table.limit(0)), (table, table)):
        mixed = mix_documents(docs, labelled, {"c": 1.0})
        assert mixed.count() == mixed.filter("rate = 1 AND copies = 1").count() == docs.count()
    assert mix_documents(table, table, {"a": 0.5, "b": 0.3, "c": 0.2}).count() == 601


def test_preferences_share_the_longest_prefix(spark):
    schema = "pair_id long, turn int, role string, text string"
    start = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    chosen = spark.createDataFrame([*start, start[0], (1, 2, "user", "Why?"), (1, 3, "assistant", "So."), (2, 0, None, None), (None, 0, "user", "lost")], schema)
    rejected = spark.createDataFrame([*start, (1, 2, "user", "Why?"), (1, 3, "assistant", "No")], schema)
    rows = {r["pair_id"]: r for r in format_preferences(chosen, rejected).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["prompt"] == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\nWhy?<|end|>\n"
    for side, said in (("chosen", "So."), ("rejected", "No")):
        assert [rows[1][side][s["start"] : s["stop"]] for s in rows[1][f"{side}_spans"]] == [said]
    assert rows[2]["prompt"] == "" and rows[2]["rejected"] == ""


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert remove_repeats(empty).count() == 0
    assert pack_sequences(token_pieces(empty, vocabulary("word_bpe_49k.json"))).count() == 0
