"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet and read again as the ``docs`` of the
next one.  All but the last keep the columns of ``docs``; ``folder`` holds the labels that the first one learns from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.exact_dedup import find_copies
from postlens.llm.mixing import mix_sources
from postlens.llm.near_dedup import near_groups
from postlens.llm.packing import pack_documents
from postlens.llm.toxicity import score_toxicity
from postlens.session import work_dir
from postlens.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifiers don't reject."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return score_toxicity(docs, labels).where("not rejected").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    dropped = find_copies(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 0.8 of its runs of five words."""
    dropped = near_groups(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources at their target weights: a document occurs as often as the mix takes it."""
    copies = F.explode(F.array_repeat(F.lit(True), F.col("mix_copies")))
    return mix_sources(docs).withColumn("mix_copy", copies).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    base = f"{work_dir(spark, 'pipeline')}-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
