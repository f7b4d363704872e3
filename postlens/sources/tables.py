"""Loading the input tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``.  Readers
return lazy DataFrames, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("crawl_messages", "snapshot_lines", "media_status_updates", "loaded_posts", "run_history", "lexicon")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


#: Tables whose rows carry heavy per-row work (JSON parsing) and are spread over all cores when small.
SPREAD_TABLES = ("snapshot_lines",)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    return spread(df) if name in SPREAD_TABLES else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin repartition when the scan yields fewer partitions than the cluster has cores.

    Large inputs arrive as many files and row groups and are left alone (no
    extra shuffle); a small input stored as one row group would otherwise be
    parsed by a single task.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
