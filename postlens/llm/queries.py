"""The corpus operators with production settings, over whole tables of an input folder.

Every query is a function ``(spark, folder) -> DataFrame``; the folder holds ``documents``, ``embeddings``, ``pages`` and ``labels``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.bin_slack import pack_whole_documents
from postlens.llm.class_lm import score_texts
from postlens.llm.exact_dedup import find_copies
from postlens.llm.mixing import mix_sources
from postlens.llm.near_dedup import NearSettings, near_groups
from postlens.llm.neighbours import nearest_vectors
from postlens.llm.packing import pack_documents
from postlens.llm.personal_data import find_personal_data
from postlens.llm.token_counts import count_tokens
from postlens.llm.toxicity import score_toxicity
from postlens.llm.warc import read_archives, write_archives
from postlens.session import work_dir
from postlens.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix of all sources at their target weights."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
                        F.col("mix_copies").alias("copies"), "source")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    return count_tokens(table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 0.8 of their word pairs."""
    return near_groups(table(spark, folder, "documents"), NearSettings(words=2))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a class model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(table(spark, folder, "documents"), held_out)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    return find_copies(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"))


def whole_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in training sequences of 1024 tokens, uncut unless it is longer."""
    return pack_whole_documents(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in each document."""
    return find_personal_data(table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, after writing them to WARC archives and reading these back."""
    path = f"{work_dir(spark, 'archives')}-{uuid.uuid4().hex}"
    write_archives(table(spark, folder, "pages"), path)

    def page(record: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({record}, '([0-9-]+)>$', 1) as long)")

    return read_archives(spark, path, payloads=False).where("record_type != 'damaged'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality and that it is toxic, and whether it is rejected."""
    scored = score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", F.col("category_scores.quality").alias("quality_score"),
                         F.col("category_scores.toxic").alias("toxic_score"), F.col("rejected").alias("toxic"))
