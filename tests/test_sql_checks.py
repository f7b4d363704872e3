"""Queries whose result plain SQL can state, compared with that SQL run by DuckDB on the same tables."""

import math
import os

import duckdb

from postlens.plans import runs


def _duck(folder, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else v
    return v


def test_latest_run_log_matches_sql(spark, data_dir):
    for sf in ("odd", "sf0.01"):
        folder = os.path.join(data_dir, sf)
        got = [{k: _norm(v) for k, v in r.asDict().items()} for r in runs.latest_run_log(spark, folder).collect()]
        want = [{k: _norm(v) for k, v in r.items()} for r in _duck(folder, runs.LATEST_RUN_LOG_SQL, ["run_history"])]
        assert got == want
