"""Prepare a corpus of documents for training a language model, stage by stage.

Toxic documents, repeated lines, near-duplicate documents and copies of
benchmark items go; what stays is tokenised and packed into training
sequences. ``run`` applies the stages to the table ``documents`` of a data
folder, which also holds ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import decontaminate, jobs, lines, simhash, toxicity
from tarmac.llm.batches import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3, as learned from the labelled ones among them."""
    labels = jobs.table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs, "text", labels, "toxic", "doc_id")
    scored = toxicity.score_toxicity(docs, model, "text", docs.columns)
    return scored.where(F.col("score") < 0.3).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that an earlier one has, and with ``n_chars`` brought up to date."""
    return lines.drop_repeated_lines(docs, "doc_id", "text").withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id; documents without an id all stay."""
    return simhash.drop_near_duplicates(docs, "doc_id", "text", shingle=3, max_distance=2)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    items = jobs.table(spark, data_dir, "benchmark")
    found = decontaminate.contaminated(docs, "doc_id", "text", items, "item_id", "text")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 token ids."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to all that the one before it kept; returns the packing of the last."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
