"""Intermediate tables in the shared folder of the cluster."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from postlens.session import checkpoint_dir


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table below ``spark.checkpoint.dir`` and read it back.

    What follows then starts from files that every executor can read, so a lost executor never repeats the
    work before this point, and a value drawn once stays the same.  Like Spark's own checkpoints the
    files are left to the owner of that folder.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
