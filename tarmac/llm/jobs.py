"""Each corpus operation applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import clusters, copies, decontaminate, language, licences, lines, packing, quality, repeats, search, simhash, toxicity, whitening
from tarmac.llm.batches import remainder, stored


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _marked(docs: DataFrame, divisor: int, held_out: int) -> DataFrame:
    return docs.withColumn("held_out", F.coalesce(remainder("doc_id", divisor) == held_out, F.lit(False)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = _marked(table(spark, data_dir, "documents").select("doc_id", "text", "lang"), 5, 0)
    model = language.fit(docs.where("not held_out"), "text", "lang", "doc_id")
    return language.identify(docs, model, "text", ["doc_id", "held_out"])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the class of near-duplicates that it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), "doc_id", "text", shingle=3, max_distance=2)


def _labels(spark: SparkSession, data_dir: str, label: str, divisor: int, held_out: int) -> DataFrame:
    """The labels of the documents that are not held out."""
    return _marked(table(spark, data_dir, "labels").select("doc_id", label), divisor, held_out).where("not held_out")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether that reaches 0.3."""
    docs = _marked(table(spark, data_dir, "documents").select("doc_id", "text"), 4, 2)
    model = toxicity.fit(docs, "text", _labels(spark, data_dir, "toxic", 4, 2), "toxic", "doc_id")
    scored = toxicity.score_toxicity(docs, model, "text", ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether that reaches 0.5."""
    docs = _marked(table(spark, data_dir, "documents").select("doc_id", "text"), 3, 1)
    model = quality.fit(docs, "text", _labels(spark, data_dir, "quality", 3, 1), "quality", "doc_id")
    scored = quality.score_quality(docs, model, "text", ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that an earlier document has."""
    return repeats.drop_repeats(table(spark, data_dir, "documents"), "doc_id", "text", length=50)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return search.top_k(vectors, vectors.where("vec_id % 100 = 0"), "vec_id", "embedding")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it is the one that stays."""
    return copies.exact_copies(table(spark, data_dir, "documents"), "doc_id", "text")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest of 16 centroids for every vector, with the summed squared distances of its cluster and of all."""
    found = clusters.cluster_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # at most 16 rows
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(0))))
    text = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(text, 256).alias("centroid_sha256"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the eight leading principal components, each scaled to variance 1."""
    return whitening.whiten(table(spark, data_dir, "embeddings"), "vec_id", "embedding", components=8)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item and how well they align."""
    items = table(spark, data_dir, "benchmark")
    return decontaminate.contaminated(table(spark, data_dir, "documents"), "doc_id", "text", items, "item_id", "text")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence that a document states, with the passage that states it."""
    return licences.find_licences(table(spark, data_dir, "documents"), "doc_id", "text")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many those were."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs, "doc_id", "text", "lines_removed")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 2048 ids.

    ``tokenizer`` is a byte-level BPE definition; by default ``byte_bpe_50k.json`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(stored(packing.tokenized_pieces(docs, "doc_id", "text", tokenizer), "pieces"), "doc_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed."""
    return pack_documents(table(spark, data_dir, "documents"))
