"""Nearest vectors by a forest of hash prefixes.

Each tree gives every vector a long string of bits, each telling on which side of a random plane it lies, and keeps the
strings sorted.  A query first goes down to its longest matching prefix in every tree.  Then all trees go up together, one
bit at a time, until the prefixes cover enough candidates.  So the prefix length adapts to how crowded a region is.

Inner products become angles by one more component: it fills all indexed vectors up to the same length and is 0 in
queries.  The index is built in blocks of bounded size.  Every query searches each block, and the best of all blocks stay.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import settle

FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class ForestSettings:
    """``coverage``: prefixes are shortened until they hold this share of a block, counted over all trees.

    Vectors without any structure need a large share.  At 64 dimensions, the defaults find more than 0.9 of the true 20 nearest even
    there; clustered vectors need far less.
    """

    trees: int = 24
    bits: int = 24
    coverage: float = 1.0
    block_rows: int = 8192
    block_queries: int = 4096


class PrefixForest:
    """Sorted hash strings of the rows of ``vectors``, per tree."""

    def __init__(self, vectors: np.ndarray, longest: float, settings: ForestSettings) -> None:
        self.vectors, self.settings = vectors, settings
        rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(1), 0))
        draw = np.random.default_rng(7)
        self.planes = draw.standard_normal((vectors.shape[1] + 1, settings.trees * settings.bits))
        codes = self._codes(np.column_stack([vectors, rest]))
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=0)

    def _codes(self, vectors: np.ndarray) -> np.ndarray:
        sides = (vectors @ self.planes > 0).reshape(len(vectors), self.settings.trees, self.settings.bits)
        return sides @ (1 << np.arange(self.settings.bits - 1, -1, -1, dtype=np.int64))

    def ranges(self, queries: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last position per query and tree, for the longest prefixes that hold ``least`` rows in all."""
        codes = self._codes(np.column_stack([queries, np.zeros(len(queries))]))
        first, last = np.zeros_like(codes), np.full_like(codes, len(self.vectors))
        open_ = np.arange(len(queries))
        for cut in range(self.settings.bits + 1):  # bits taken off the end
            prefix = codes[open_] >> cut
            for tree in range(self.settings.trees):
                first[open_, tree] = np.searchsorted(self.codes[:, tree], prefix[:, tree] << cut)
                last[open_, tree] = np.searchsorted(self.codes[:, tree], (prefix[:, tree] + 1) << cut)
            open_ = open_[(last[open_] - first[open_]).sum(1) < least]
            if not len(open_):
                break
        return first, last

    def search(self, queries: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and row numbers that hold each query's ``nearest`` best candidates, each pair once."""
        size = len(self.vectors)
        least = max(int(self.settings.coverage * size), self.settings.trees * nearest)
        first, last = self.ranges(queries, least)
        pairs = []
        for tree in range(self.settings.trees):
            # queries with one prefix share their candidates, which lie side by side
            slices, of = np.unique(first[:, tree] * (size + 1) + last[:, tree], return_inverse=True)
            for number, (start, stop) in enumerate(zip(slices // (size + 1), slices % (size + 1))):
                if start == stop:
                    continue
                asking, rows = np.flatnonzero(of == number), self.order[start:stop, tree]
                scores = queries[asking] @ self.vectors[rows].T
                if len(rows) > nearest:
                    rows = rows[np.argpartition(-scores, nearest - 1, axis=1)[:, :nearest]]
                else:
                    rows = np.broadcast_to(rows, scores.shape)
                pairs.append((asking[:, None] * size + rows).ravel())
        found = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        return found // size, found % size


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that isn't 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = 20,
                    settings: ForestSettings = ForestSettings()) -> DataFrame:
    """The ``nearest`` other vectors with the largest inner product for each row of ``vectors`` where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows: ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` in double precision; equal
    scores are ordered by ``vec_id``.  Vectors that are null, zero or hold a null or non-finite component take no part.
    Vectors are compared with those of their own length only.  Fewer candidates give fewer rows.  Rows that repeat a
    ``vec_id`` count as often as they occur.
    """
    rows = settle(vectors.where(usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("width"),
        F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    total, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.coalesce(F.max(length), F.lit(1.0))).first()
    blocks, groups = 1 + total // settings.block_rows, 1 + asking // settings.block_queries

    # of equal vectors only the first ids can be among the nearest, so a vector repeated without end adds no work
    copies = Window.partitionBy("vector").orderBy("vec_id")
    indexed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= nearest + 1)
    dealt = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40))
    indexed = indexed.select("width", "vec_id", "vector", (dealt % blocks).alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    queries = rows.where("asks").select("width", "vec_id", "vector", (dealt % groups).cast("int").alias("group"),
                                        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        x, q = np.stack(block["vector"]), np.stack(asked["vector"])
        # a tie at the end may be of up to `nearest` + 1 copies, besides the query itself
        query, row = PrefixForest(x, longest, settings).search(q, 2 * nearest + 2)
        score = np.concatenate([np.zeros(0), *((q[query[i:i + 100_000]] * x[row[i:i + 100_000]]).sum(1)
                                               for i in range(0, len(query), 100_000))])
        found = pd.DataFrame({"query_id": asked["vec_id"].to_numpy()[query], "vec_id": block["vec_id"].to_numpy()[row], "score": score})
        found = found[found["query_id"] != found["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id").head(nearest)

    keys = ["width", "block", "group"]
    found = queries.groupBy(*keys).cogroup(indexed.groupBy(*keys)).applyInPandas(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")
