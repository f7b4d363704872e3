"""Hard negatives against a search of every window on its own."""

import random
from fractions import Fraction
from math import floor, isfinite

from pyspark.sql import functions as F

from postlens.llm.hard_negatives import NegativeSettings, hard_negatives


def expected(rows, anchors, settings):
    usable = [(i, label, [floor(settings.scale * x) for x in v]) for i, v, label in rows
              if v is not None and label is not None and all(x is not None and isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in usable:
        if anchor not in anchors:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in usable if len(v) == len(vector) and i != anchor]
        scores.sort()
        for below, positive, _ in [s for s in scores if s[2] == label][:settings.positives]:
            limits = [Fraction(-below * share, 100) for share in (settings.lowest, settings.highest)]
            inside = [s for s in scores if s[2] != label and limits[0] <= -s[0] <= limits[1]][:settings.negatives]
            out += [(anchor, positive, rank, i, -below, -score) for rank, (score, i, _) in enumerate(inside, 1)]
    return sorted(out)


def test_slots_answer_every_window(spark):
    draw = random.Random(5)
    rows = [(i, [draw.choice([-0.5, 0.0, 0.1, 0.25, 0.5, 1.0]) for _ in range(6)], draw.choice([0, 0, 1, 2])) for i in range(400)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(60)]  # many ties
    rows += [(2000, None, 1), (2001, [0.5, None, 0.1, 0.1, 0.1, 0.1], 0), (2002, [0.0] * 6, 0), (2003, [float("nan")] * 6, 1),
             (2004, [float("inf")] * 6, 1), (2005, [0.5] * 6, None), (2006, [0.5, 0.5], 1), (2007, [1.0, 1.0], 1), (2008, [0.5, 1.0], 2),
             (2009, [], 1), (2010, [4000.0] * 6, 0)]
    vectors = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id long, embedding array<float>, label int, score string")
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in vectors.collect()]
    anchors = {i for i, *_ in rows if i % 20 == 0 or i > 2000}
    for settings in (NegativeSettings(block_rows=100, block_anchors=20), NegativeSettings(positives=2, negatives=3, lowest=0, highest=100)):
        found = hard_negatives(vectors, (F.col("vec_id") % 20 == 0) | (F.col("vec_id") > 2000), settings)
        columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert sorted(map(tuple, found.select(columns).collect())) == expected(rows, anchors, settings)
    assert hard_negatives(vectors.where("false"), F.lit(True)).count() == 0
