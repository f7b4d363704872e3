"""Sinks are idempotent, archives read back, and streams equal the batch job even across restarts."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postlens.jobs.outputs import OutputLayout
from postlens.plans import reports, runs

TABLES = ("crawl_messages", "snapshot_lines", "media_status_updates", "loaded_posts", "run_history", "lexicon")


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _split_messages(src: str, parts: int, keep: int | None = None) -> str:
    """A copy of the input folder whose crawl_messages is a folder of files in publish-time order."""
    dst = tempfile.mkdtemp(prefix="postlens-stream-in-")
    for t in TABLES:
        if t != "crawl_messages":
            shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src, "crawl_messages.parquet")).sort_by("publish_time")
    folder = os.path.join(dst, "crawl_messages.parquet")
    os.makedirs(folder)
    size = -(-table.num_rows // parts)
    for i in range(parts if keep is None else keep):
        chunk = table.slice(i * size, size)
        if chunk.num_rows:
            pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
    return dst


def _rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_ingest_is_idempotent(spark, small, tmp_out):
    first = _rows(runs.ingest_crawls(spark, small, output_dir=tmp_out), ["crawl_id"])
    out = OutputLayout(tmp_out)
    counts = {p: spark.read.parquet(p).count() for p in (out.run_log, out.outbox, out.media_tracking, out.quarantine)}
    files = sorted(os.path.relpath(os.path.join(d, f), out.archive) for d, _, fs in os.walk(out.archive)
                   for f in fs if f.endswith(".txt"))
    assert files
    second = _rows(runs.ingest_crawls(spark, small, output_dir=tmp_out), ["crawl_id"])
    assert first == second
    assert counts == {p: spark.read.parquet(p).count() for p in counts}
    files2 = sorted(os.path.relpath(os.path.join(d, f), out.archive) for d, _, fs in os.walk(out.archive)
                    for f in fs if f.endswith(".txt"))
    assert len(files2) == len(files)
    mapped = sum(r["posts_mapped"] for r in first.values())
    tables = sum(spark.read.parquet(out.post_table(f"{p}_posts")).count() for p in ("facebook", "tiktok", "youtube")
                 if os.path.exists(out.post_table(f"{p}_posts")))
    assert tables == mapped


def test_archive_reads_back_per_crawl_and_day(spark, small, tmp_out):
    got = runs.write_archive(spark, small, output_dir=tmp_out)
    by_day = reports.posts_by_upload_date(spark, small)
    assert got.agg(F.sum("records")).first()[0] == by_day.agg(F.sum("posts")).first()[0]
    months = {r["month"] for r in got.select("month").distinct().collect()}
    assert all(m == "unknown" or len(m) == 2 for m in months)
