"""Prepares a corpus for training: from raw documents to shards, stage by stage.

Each stage takes the documents that the one before it kept. Run ``run(spark, base_dir)`` for the whole
pipeline; its intermediate tables are written to the folder named by spark.checkpoint.dir.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import decontamination, language_id, mixing, ngram_join, sharding
from shoplake.session import materialise
from shoplake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops texts without letters and texts unlike every language that the labels teach."""
    models = language_id.train(docs.where(~language_id.held_out()))
    return docs.where(~language_id.identify(models)("text")["rejected"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates; texts without words all stay."""
    groups = ngram_join.linked_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    leaks = decontamination.leaks(docs, read_table(spark, base_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Brings sources to their target weights; a document taken twice gives two rows."""
    return mixing.mixed(docs)


def sharded(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Adds size, shard and the slot in the shard to every document, in place of columns of these names."""
    rows = docs.select(F.struct("*").alias("document"), "doc_id", sharding.text_bytes().alias("size"), sharding.text_key().alias("key"))
    kept = [F.col("document")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return sharding.assign_shards(rows).select(*kept, "size", "shard", "slot")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
    ("shards", sharded),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
