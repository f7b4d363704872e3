"""Trend reports against plain loops over the mapped posts, on the small tables with nulls and repeated rows."""

import datetime as dt
import os
import random
from collections import defaultdict
from statistics import mean, median

import pytest

from postlens.plans import posts, trends


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def mapped(spark, odd):
    columns = ["platform", "post_key", "crawl_id", "crawl_date", "snapshot_path", "line_no", "elem_pos", "competitor", "grouped_date",
               "engagement", "sentiment_score", "user_profile_id", "channel_id", *trends.FOLLOWERS.values()]
    return posts.all_mapped(spark, odd, columns, with_language=True).collect()


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_follower_growth(spark, odd, mapped):
    def account(r):
        return r["channel_id"] if r["platform"] == "youtube" else r["user_profile_id"]

    shown = [r for r in mapped if account(r) and (r[trends.FOLLOWERS[r["platform"]]] or 0) > 0]
    expected = set()
    for (platform, name), rows in grouped(shown, lambda r: (r["platform"], account(r))).items():
        before = None
        crawls = grouped(rows, lambda r: (r["crawl_date"] is None, r["crawl_date"] or "", r["crawl_id"]))
        for key in sorted(crawls):
            count = max(r[trends.FOLLOWERS[platform]] for r in crawls[key])
            expected.add((platform, name, key[2], crawls[key][0]["competitor"], count, before, None if before is None else count - before))
            before = count
    found = [tuple(r) for r in trends.follower_growth(spark, odd).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected


def test_medians_are_exact(spark):
    draw = random.Random(3)
    groups = {None: [7], "even": [1, 2], "ties": [5] * 9 + [1] * 9, "negative": [-4, -1000, 3, 0],
              "wide": [int(10 ** draw.uniform(0, 9)) for _ in range(500)], "close": [draw.randrange(10**6, 10**6 + 50) for _ in range(301)]}
    rows = spark.createDataFrame([((name,), n) for name, values in groups.items() for n in values], "owner struct<name: string>, n long")
    found = {r["owner"]["name"]: r["median"] for r in trends.exact_medians(rows, "owner", "n").collect()}
    assert found == {name: median(values) for name, values in groups.items()}
