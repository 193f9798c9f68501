"""Prepare a training corpus: rate, deduplicate, mix and pack documents.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.jaccard_join import near_duplicates
from tillwise.llm.jobs import LANGUAGE_WEIGHTS, tokenizer_file
from tillwise.llm.mixing import mix_documents
from tillwise.llm.packing import pack_sequences, token_pieces
from tillwise.llm.quality import fit_quality, score_quality
from tillwise.llm.suffix_dedup import remove_repeats
from tillwise.llm.texts import read_table
from tillwise.session import cut_lineage, scratch_path


def _key() -> Column:
    """Tells documents apart that share an id but not a text."""
    return F.struct("doc_id", F.xxhash64("text").alias("text"))


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows beside their key, so that no column of theirs can clash with a stage's own."""
    return docs.select(_key().alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, those without text included."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality(docs.select("doc_id", "text").join(labels, "doc_id"))
    rejected = score_quality(docs.select(_key().alias("key"), "text"), model, id_col="key").filter("predicted = 0").select("key").distinct()
    return _rows(docs).join(rejected, "key", "left_anti").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one row of those that repeat id and text.

    Documents without id are kept and drop no others.
    """
    known = docs.filter("doc_id IS NOT NULL")
    copies = near_duplicates(known.select(_key().alias("key"), "text"), id_col="key").filter("component_id != key").select("key").distinct()
    kept = _rows(known).join(copies, "key", "left_anti")
    repeated = cut_lineage(known.groupBy(_key().alias("key")).count().filter("count > 1").select("key"))
    if not repeated.isEmpty():
        once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])
        kept = kept.join(repeated, "key", "left_anti").unionAll(once)
    return kept.select("row.*").unionAll(docs.filter("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too, and documents of which nothing is left."""
    plain = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    cut = remove_repeats(plain).filter("size(removed_spans) = 0 OR text RLIKE '[^ \\t\\r\\n]'")
    size = F.when(F.size("removed_spans") > 0, F.length("text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    new = {"text": F.col("text"), "n_chars": size}
    return cut.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that languages reach their wanted shares; none is dropped."""
    keyed = docs.select(_key().alias("key"), "text", F.col("lang").alias("domain"))
    copies = mix_documents(keyed, keyed, LANGUAGE_WEIGHTS, least_rate=1.0, id_col="key").groupBy("key").agg(F.max("copies").alias("copies"))
    return _rows(docs).join(copies, "key").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens."""
    return pack_sequences(token_pieces(docs, tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("language mix", mix_languages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
