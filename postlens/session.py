"""Spark session settings the library relies on.

Timestamps are handled in UTC, adaptive execution is on so that joins against
small dimension tables (crawl context, lexicon, stored post keys) become
broadcast joins only after their real size is known, and skewed shuffle
partitions (one hot crawl or competitor) are split at run time.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every job expects.  ``spark.sql.autoBroadcastJoinThreshold`` is the
#: size check behind every broadcast: a side is broadcast only when its
#: measured size is below it, otherwise Spark keeps a shuffle join.
CORE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
#: Settings only honoured when the session is created.
STARTUP_CONF = {
    # task output is moved into place at task commit; sinks are idempotent, so a failed job is re-run
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
}


def build_session(master: str | None = None, app_name: str = "postlens",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {**CORE_CONF, **STARTUP_CONF}
    conf.setdefault("spark.ui.enabled", "false")
    conf.setdefault("spark.ui.showConsoleProgress", "false")
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable core settings to an existing session."""
    for key, value in CORE_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared, fault-tolerant file system.
    Only when it is unset in a local session (tests) a fresh private folder is
    created and recorded in the session so later calls agree.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        current = sc.getCheckpointDir()
    if not current:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="postlens-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", current)
        except Exception:  # some deployments reject runtime changes of core settings
            pass
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A sub-folder of the checkpoint folder for materialised intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)
