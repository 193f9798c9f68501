"""Token records against the tokenizer, a bitwise checksum and odd rows; all texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm.jobs import recorded_documents
from tillwise.llm.token_records import fetch_records, masked_checksums, read_index, write_records

WORDS = "the of Éa façade river's 12 walks... over-under naïve 😀 <|endoftext|> don't boats\x1cand ß Straße".split(" ")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    found = {k * 7 % 400 - 50: " ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for k in range(400)}
    return found | {500: None, 501: "", 502: " \n ", 503: "ab " * 200_000, 1 << 40: "far"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("records") / "tokens")
    os.mkdir(folder)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, file string, offset int")
    write_records(docs.repartition(5), vocabulary(), folder)
    return folder


def test_checksums_equal_a_bitwise_register():
    def slow(data: bytes) -> int:
        crc = 0xFFFFFFFF
        for byte in data:
            crc ^= byte
            for _ in range(8):
                crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
        crc ^= 0xFFFFFFFF
        return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF

    rng = random.Random(1)
    parts = [b"123456789", *(rng.randbytes(n) for n in (4, 63, 64, 65, 128, 129, 3000))]
    assert masked_checksums(parts).tolist() == [slow(p) for p in parts]
    assert len(masked_checksums([])) == 0


def test_records_hold_every_token_in_order(spark, texts, folder):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary())
    rows = fetch_records(read_index(spark, folder), folder).collect()
    start, want = 0, []
    for k in sorted(texts):
        ids = np.array([*library.encode(texts[k] or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((k, k, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert sorted((r["doc_id"], r["record_id"], r["start"], r["n_tokens"], bytes(r["ids"])) for r in rows) == want
    shuffled = fetch_records(read_index(spark, folder).orderBy(F.rand(4)).limit(50), folder).collect()
    plain = {w[0]: w[4] for w in want}
    assert len(shuffled) == 50 and all(bytes(r["ids"]) == plain[r["record_id"]] for r in shuffled)


def test_damaged_records_are_found(spark, folder, tmp_path):
    first = read_index(spark, folder).filter("size > 60").orderBy("doc_id").first()
    data = bytearray(open(os.path.join(folder, first["file"]), "rb").read())
    data[first["offset"] + 40] ^= 1
    (tmp_path / first["file"]).write_bytes(data)
    with pytest.raises(Exception, match="damaged records"):
        fetch_records(spark.createDataFrame([first]), str(tmp_path)).count()


def test_odd_tables(spark, tmp_path):
    schema = "doc_id long, text string"
    for name, rows in {"empty": [], "odd": [(None, "a b"), (3, "c"), (3, "c"), (3, None), (None, None)]}.items():
        (tmp_path / name).mkdir()
        write_records(spark.createDataFrame(rows, schema), vocabulary(), str(tmp_path / name))
        found = fetch_records(read_index(spark, str(tmp_path / name)), str(tmp_path / name)).collect()
        assert sorted(str(r["record_id"]) for r in found) == sorted(str(k) for k, _ in rows)
        found.sort(key=lambda r: r["start"])
        assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:k]) for k in range(len(found))]


def test_job_counts_all_documents(spark, sf0001):
    rows = recorded_documents(spark, sf0001).collect()
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert {r["doc_id"] for r in rows} == set(docs) and len(rows) == len(docs)
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary())
    for r in rows[:40]:
        ids = np.array([*library.encode(docs[r["doc_id"]] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))
