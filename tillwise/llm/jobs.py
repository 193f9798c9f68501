"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)``.

Vocabulary files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.session import cut_lineage, scratch_path

from .bit_slices import build_slices, search_slices
from .centroid_clusters import LARGEST, cluster_vectors
from .jaccard_join import near_duplicates
from .mixing import mix_documents
from .neighbour_graph import build_index, search_index
from .packing import pack_sequences, token_pieces
from .quality import fit_quality, score_quality
from .suffix_dedup import remove_repeats
from .texts import read_table
from .token_counts import count_tokens
from .token_records import fetch_records, read_index, write_records
from .toxicity import fit_toxicity, score_toxicity
from .vectors import usable_vectors
from .voronoi_search import top_inner_products

#: Wanted shares of the corpus by language.
LANGUAGE_WEIGHTS = {"en": 0.5, "fr": 0.2, "de": 0.2, "es": 0.1}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """The hold-out fold of a document: a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def _labelled(spark: SparkSession, tables_dir: str, label: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col(label).alias("label"))
    return read_table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from fitting."""
    model = fit_quality(_labelled(spark, tables_dir, "quality").filter(_fold(4) != 2))
    scores = score_quality(read_table(spark, tables_dir, "documents"), model)
    return scores.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the ids is held out from fitting."""
    model = fit_toxicity(_labelled(spark, tables_dir, "toxic").filter(_fold(5) != 0))
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), model)
    return scores.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, to find those over a model's context length."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of at most 2,048 tokens."""
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pack_sequences(pieces)


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest inner product, in steps of 1/256, for every fiftieth vector."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"))
    steps = vectors.select("id", F.transform("vector", lambda x: F.floor(x * 256)).alias("vector"))
    found = top_inner_products(steps.filter("id % 50 = 0"), steps)
    return found.withColumnRenamed("id", "vec_id")


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors by cosine that a graph search finds for every fiftieth vector."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings")).filter(F.exists("vector", lambda x: x != 0))
    return search_index(build_index(vectors), vectors.filter("id % 50 = 0")).withColumnRenamed("id", "vec_id")


def language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that languages reach their wanted shares of tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_documents(docs, docs.withColumnRenamed("lang", "domain"), LANGUAGE_WEIGHTS)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its group of near copies."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats passages of 50 bytes or more of earlier documents."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed_spans").cast("long").alias("n_spans"), "kept_sha256")


def recorded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as binary token records and read back: their place, length and checksum."""
    folder = scratch_path(spark, "token-records")
    write_records(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    found = fetch_records(read_index(spark, folder), folder)
    return found.select(F.col("record_id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all vectors with 64 components, in steps of 1/1024, after ten moves of the centroids.

    The first centroids are the vectors whose ids have the smallest hashes.
    Left out are vectors with another number of components, with null or
    non-finite ones, or beyond 131,071 (their distances would not fit).
    """
    rows = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    small = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) * 1024 < LARGEST - 1))
    kept = rows.filter((F.size("x") == 64) & small).select(F.col("vec_id").alias("id"), F.transform("x", lambda x: F.floor(x * 1024)).alias("vector"))
    place = F.sha2(F.concat(F.lit("3:"), F.col("id").cast("string")), 256)
    starts = [r["vector"] for r in kept.orderBy(place.asc_nulls_last(), "vector").limit(8).collect()]
    found, centroids = cluster_vectors(kept, starts, rounds=10)
    found = cut_lineage(found)
    sums = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    inertias = [sums.get(j, 0) for j in range(len(centroids))] or [0]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids] or [""]
    return found.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        F.get(F.lit(inertias).cast("array<long>"), F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertias)).cast("long").alias("inertia"),
        F.get(F.lit(digests), F.col("cluster")).alias("centroid_sha256"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best, to find contaminated texts."""
    folder = scratch_path(spark, "word-slices")
    # Small row groups, as a reader holds a whole one.
    build_slices(read_table(spark, tables_dir, "documents")).write.mode("overwrite").option("parquet.block.size", 32 << 20).parquet(folder)
    found = search_slices(spark.read.parquet(folder), read_table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")
