"""Plan shape checks: built-in operators only (no Python evaluation), no cartesian products,
top-k limited before the shuffle, filters and column pruning reaching the scan."""

import os

import pytest

from postlens.plans import features, media, posts, reports, tracking


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("fn", [posts.normalize_facebook, posts.normalize_tiktok, posts.normalize_youtube,
                                reports.competitor_daily_tiktok, media.media_items, media.media_work_order,
                                tracking.apply_media_status, features.detect_language,
                                reports.top_hashtags_weekly])
def test_no_python_and_no_cartesian(spark, folder, fn):
    plan = plan_of(fn(spark, folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_top_k_is_limited_before_shuffle(spark, folder):
    df = reports.top_hashtags_weekly(spark, folder)
    df.collect()
    assert "WindowGroupLimit" in plan_of(df)


def test_scan_reads_only_needed_columns(spark, folder):
    df = reports.competitor_daily_tiktok(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "line:string" in plan
    assert "delivery_attempt" in plan  # it tells which delivery of a message counts
    assert "subscription" not in plan and "attributes" not in plan


@pytest.mark.parametrize("query", [reports.posts_by_upload_date, posts.normalize_facebook, features.validate_posts])
def test_snapshots_are_read_once(spark, folder, query):
    plan = query(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [snapshot_path") == 1
