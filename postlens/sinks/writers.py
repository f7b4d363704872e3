"""Idempotent file-table writers.

* :func:`append_partitions` adds rows to a partitioned table with few files: the rows of a partition are gathered before they
  are written.
* :func:`append_new` appends only rows whose key is not in the table yet.  The
  rows to add are checkpointed before the append so the write never reads
  the files it is creating.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame | None:
    try:
        return spark.read.format(fmt).options(**(options or {})).load(path)
    except AnalysisException:
        return None


def append_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet", sort_within: Sequence[str] = (),
                      gather_by: Sequence[str] = ()) -> None:
    """Append to a partitioned table.  Without gathering, every task would write a file of its own into every partition.

    ``gather_by`` names the first of ``partition_cols`` if one task shall write neighbouring partitions, and so make the folders
    above them once.  What is too large for one task is split.
    """
    gathered = df.hint("rebalance", *(gather_by or partition_cols))
    if sort_within:
        gathered = gathered.sortWithinPartitions(*sort_within)
    gathered.write.format(fmt).mode("append").partitionBy(*partition_cols).save(path)


def not_stored(df: DataFrame, stored: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Rows whose key is absent from ``stored`` (NULL matching NULL)."""
    old = stored.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(key_cols)]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(key_cols)])
    return df.join(old, same, "left_anti")


def append_new(df: DataFrame, path: str, key_cols: Sequence[str], partition_cols: Sequence[str] = (),
               fmt: str = "parquet", sort_within: Sequence[str] = (), gather: bool = False) -> None:
    """Append rows whose key is absent from the table at ``path``.

    When the table already exists the new rows are anti-joined against its
    keys (NULL matching NULL) and checkpointed first, so the append never
    reads the files it adds.  ``gather`` is for tables with many partitions, see :func:`append_partitions`.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, path, fmt)
    new = df
    if existing is not None and len(existing.columns) > 0:
        new = not_stored(df, existing, key_cols).checkpoint()
        if new.isEmpty():
            return
    if gather:
        append_partitions(new, path, partition_cols, fmt, sort_within)
        return
    out = new.sortWithinPartitions(*sort_within) if sort_within else new
    writer = out.write.format(fmt).mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.save(path)
