"""Hard negatives for contrastive training: rows of another label that lie near an anchor, but clearly less near than a positive.

Each positive of an anchor allows negatives whose score lies between two shares of its own.  These windows overlap, so searching
each of them would read the same rows again and again.  Instead, the upper limits of an anchor's positives cut the scale of scores
into disjoint slots.  Every block of rows keeps the best few of each slot, and the blocks' results are merged in the same way.
What lies below a positive's upper limit is then a suffix of the anchor's slots in descending order: its first few rows,
as far as they reach the lower limit, are that positive's negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import settle

FOUND = "anchor_id long, slot int, vec_id long, score long"
#: Scores up to here can be ordered together with a row's place in its block.
EXACT = 2 ** 49
#: Anchors compared with a block at once, which bounds the memory of a task.
TOGETHER = 128


@dataclass(frozen=True)
class NegativeSettings:
    """``positives`` per anchor and ``negatives`` per positive, whose scores are ``lowest`` to ``highest`` per cent of the positive's.

    Components are multiplied by ``scale`` and rounded down, so that scores are whole numbers and equal on every machine.
    """

    positives: int = 5
    negatives: int = 10
    lowest: int = 30
    highest: int = 90
    scale: int = 256
    block_rows: int = 8192
    block_anchors: int = 2048


def best_places(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``most`` highest ``allowed`` scores; of equal ones, those further left."""
    width = scores.shape[1]
    if np.abs(scores).max(initial=0) < EXACT // width:
        order = np.where(allowed, scores.astype(np.int64) * width - np.arange(width), np.iinfo(np.int64).min)
        columns = np.argpartition(order, width - most, axis=1)[:, width - most:] if most < width else np.arange(width)[None, :]
    else:  # too large to hold the column as well
        columns = np.argsort(np.where(allowed, -scores, np.inf), axis=1, kind="stable")[:, :most]
    rows, columns = np.broadcast_arrays(np.arange(len(scores))[:, None], columns)
    taken = np.take_along_axis(allowed, columns, axis=1)
    return rows[taken], columns[taken]


def share(score: str, per_cent: int) -> Column:
    """That share of a whole number, rounded down."""
    hundredfold = F.col(score) * per_cent
    return ((hundredfold - F.pmod(hundredfold, F.lit(100))) / 100).cast("long")


def compare(anchors: DataFrame, rows: DataFrame, settings: NegativeSettings, of_label: bool) -> DataFrame:
    """The best rows per anchor, slot and block: of the anchor's label in one slot, or of others in the slots below its ``limits``."""
    most = settings.positives if of_label else settings.negatives

    def best(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            block = block.sort_values("vec_id")
            ids, labels, vectors = block["vec_id"].to_numpy(), block["label"].to_numpy(), np.stack(block["vector"])
            for first in range(0, len(asked), TOGETHER):
                some = asked[first:first + TOGETHER]
                own = some["vec_id"].to_numpy()
                scores = np.stack(some["vector"]) @ vectors.T
                same = some["label"].to_numpy()[:, None] == labels
                if of_label:
                    slots = [same & (own[:, None] != ids)]
                else:
                    limits = np.full((len(some), settings.positives + 1), -np.inf)
                    for i, values in enumerate(some["limits"]):
                        limits[i, :len(values)] = values
                    slots = [~same & (scores <= limits[:, [i]]) & (scores > limits[:, [i + 1]]) for i in range(settings.positives)]
                    slots = [allowed & (scores >= some["least"].to_numpy()[:, None]) for allowed in slots]
                for slot, allowed in enumerate(slots):
                    asking, column = best_places(scores, allowed, most)
                    found.append(pd.DataFrame({"anchor_id": own[asking], "slot": slot, "vec_id": ids[column],
                                               "score": scores[asking, column].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "slot": [], "vec_id": [], "score": []})

    keys = ["width", "block", "group"]
    found = anchors.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInPandas(best, FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, settings: NegativeSettings = NegativeSettings()) -> DataFrame:
    """Negatives for each pair of an anchor (a row of ``vectors`` where ``is_anchor`` holds) and one of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``.  An anchor's positives are the other rows of its label with
    the highest inner products.  Rows: ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Of equal scores, smaller ids come first.

    Rows without an id, a label or a vector, and vectors with a null or non-finite component, take no part.  Vectors are compared
    with those of their own length only.  A positive without rows in its window, so also one with a negative score, gives no
    row.  Other columns are not used, and an empty table gives no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * settings.scale).cast("double"))
    rows = settle(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        "vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"), F.size("embedding").alias("width"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks")), "labelled-vectors")
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = 1 + total // settings.block_rows, 1 + asking // settings.block_anchors

    # every block of rows meets every group of anchors in a task of its own
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))
    each_block, each_group = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (blocks, groups))
    compared = rows.select("width", "vec_id", "label", "vector", (dealt % blocks).alias("block"), each_group.alias("group"))
    anchors = rows.where("asks").select("width", "vec_id", "label", "vector", (dealt % groups).alias("group"))

    positives = settle(compare(anchors.withColumn("block", each_block), compared, settings, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
        share("score", settings.highest).alias("highest"), (-share("score", -settings.lowest)).alias("lowest")), "positives")
    limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list("highest"), asc=False).alias("limits"), F.min("lowest").alias("least"))  # `positives` values
    limited = anchors.join(limits, "vec_id").withColumn("block", each_block)
    negatives = compare(limited.toDF(*limited.columns), compared, settings, False)

    # at most `positives` times `negatives` rows per anchor, in descending order, so slot after slot
    descending = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id")))
    slots = negatives.groupBy("anchor_id").agg(descending.alias("slots"))
    suffix = F.filter("slots", lambda row: -row["below"] <= F.col("highest"))
    window = F.filter(F.slice(suffix, 1, settings.negatives), lambda row: -row["below"] >= F.col("lowest"))
    return positives.join(slots, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("place", "negative")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
        "positive_score", (-F.col("negative.below")).alias("negative_score"))
