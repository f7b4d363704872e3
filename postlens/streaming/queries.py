"""Structured Streaming versions of the ingest job and the running aggregates.

All queries read the inputs as file streams, keep their progress in a
checkpoint folder and write through idempotent sinks, so a query stopped after
any micro-batch and restarted from its checkpoint ends in the same state as
one uninterrupted run.  No query uses a watermark: late messages and posts are
never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from postlens.jobs.outputs import OutputLayout, input_name
from postlens.operators import tracking as TR
from postlens.operators.mapping import DEFAULT_AS_OF
from postlens.operators.runs import raw_date_text
from postlens.functions.times import upload_date
from postlens.plans import posts as P
from postlens.session import checkpoint_dir, work_dir
from postlens.sinks.writers import append_new, read_if_exists
from postlens.sources import messages as M
from postlens.sources import snapshots as S
from postlens.sources.tables import read_table


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def _new_crawls(batch: DataFrame) -> DataFrame:
    """Accepted crawls of a batch of deliveries, one per crawl_id (the earliest published)."""
    return M.earliest_per_crawl(M.decode_payloads(M.first_deliveries(batch)).drop("payload"))


def _lines_of(lines: DataFrame, crawls: DataFrame) -> DataFrame:
    """Snapshot lines of the batch's files."""
    return lines.join(crawls.select(F.col("gcs_path").alias("snapshot_path")).distinct(), "snapshot_path", "left_semi")
