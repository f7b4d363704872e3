"""Near duplicates by b-bit MinHash.

A document's set holds its distinct shingles of words.  Each of many hash functions keeps the smallest value that it gives to a
member; two sets agree on one with a probability equal to their similarity.  Groups of whole minima (bands) propose
candidates.  Beyond that only the lowest bits of each minimum are kept, packed into a short signature: the share of equal
entries, corrected for chance agreement, estimates the similarity.  Pairs that could be similar enough are then confirmed on
their full sets.

Only groups are asked for, not all pairs within them.  Documents with equal sets are one node from the start.  In every bucket
of candidates all nodes are first compared with one of them, which joins most of a group.  Buckets that still hold nodes of
different groups are then searched for links that join these: the nodes outside a bucket's largest group are compared with
all others, in blocks.  So many documents that resemble each other just too little cost no row per pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import connected_components
from postlens.llm.storage import settle


@dataclass(frozen=True)
class NearSettings:
    """Documents are linked from ``percent`` / 100 similarity on.

    At 0.8, ``bands`` of ``rows`` minima miss a pair with a probability of 1e-7.  ``bits`` are kept of each minimum; ``slack`` is how
    far an estimate may lie below the threshold (six standard deviations) before a pair is dropped unseen.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 5
    bits: int = 4
    slack: float = 0.18


#: What one side of a comparison of blocks holds at most, but for chance: nodes, and members of their sets.
BLOCK_NODES, BLOCK_MEMBERS = 512, 1 << 21
#: Members that are compared at once.
COMPARED_TOGETHER = 4096


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit names of the text's distinct shingles; one for the whole text if it has fewer words."""
    import xxhash

    tokens = text.encode().lower().split()  # bytes: changes A-Z only and splits at ASCII white space
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    if not len(names):
        return names
    width = min(words, len(names))
    mixed = np.full(len(names) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ names[i:len(names) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


class Signatures:
    """Minima of ``bands * rows`` hash functions, as bucket names and as packed low bits."""

    def __init__(self, settings: NearSettings) -> None:
        self.settings = settings
        count = settings.bands * settings.rows
        draw = np.random.default_rng(1)
        self.factors = draw.integers(0, 1 << 31, count, np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = draw.integers(0, 1 << 32, count, np.uint32)

    def of(self, members: np.ndarray) -> tuple[np.ndarray, bytes]:
        minima = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        short = (members >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), 1024):
            values = short[start:start + 1024, None] * self.factors + self.offsets
            np.minimum(minima, values.min(axis=0), out=minima)
        names = np.arange(1, self.settings.bands + 1, dtype=np.uint64)
        for column in minima.reshape(self.settings.bands, self.settings.rows).T:
            names = (names ^ column) * np.uint64(0x9E3779B97F4A7C15)
            names ^= names >> np.uint64(32)
        low = (minima[:, None] >> np.arange(self.settings.bits, dtype=np.uint32)) & np.uint32(1)
        return names.view(np.int64), np.packbits(low.astype(np.uint8)).tobytes()


def signatures_of(docs: DataFrame, settings: NearSettings) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_name`` (equal for equal sets), ``buckets`` and ``signature``; null for empty sets."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signatures = Signatures(settings)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                members = shingle_set(text, settings.words)
                if not len(members):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                rows.append((doc_id, len(members), hashlib.blake2b(members, digest_size=16).digest(), *signatures.of(members)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_name", "buckets", "signature"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        sign, "doc_id long, n_shingles long, set_name binary, buckets array<long>, signature binary")


def similar_enough(settings: NearSettings) -> Column:
    """Whether the signatures of ``x`` and ``y`` allow a similarity at the threshold."""

    @F.pandas_udf("boolean")
    def estimate(left: pd.Series, right: pd.Series) -> pd.Series:
        if left.empty:
            return pd.Series([], dtype=bool)
        x, y = (np.frombuffer(b"".join(side), np.uint8).reshape(len(side), -1) for side in (left, right))
        count = settings.bands * settings.rows
        differ = np.unpackbits(x ^ y, axis=1)[:, :count * settings.bits].reshape(len(left), count, settings.bits)
        equal = 1 - differ.any(axis=2).mean(axis=1)
        chance = 0.5 ** settings.bits
        return pd.Series((equal - chance) / (1 - chance) >= settings.percent / 100 - settings.slack)

    return estimate("x.signature", "y.signature")


def linked(settings: NearSettings) -> Column:
    """Whether the full sets of ``x`` and ``y`` are similar enough."""

    @F.pandas_udf("boolean")
    def confirm(left: pd.Series, right: pd.Series) -> pd.Series:
        def check(x: bytes, y: bytes) -> bool:
            a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * common >= settings.percent * (len(a) + len(b) - common)

        return pd.Series([check(x, y) for x, y in zip(left, right)], dtype=bool)

    return confirm("x.members", "y.members")


def confirmed(pairs: DataFrame, signatures: DataFrame, sets: DataFrame, settings: NearSettings) -> DataFrame:
    """The pairs (``a``, ``b``) that are links: first by their signatures, then by their full sets."""
    for table, test in ((signatures, similar_enough(settings)), (sets, linked(settings))):
        x, y = table.alias("x"), table.alias("y")
        pairs = pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node")).where(test).select("a", "b")
    return pairs


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set of ``left`` shares with each one of ``right``."""
    counts = np.zeros((len(left), len(right)))
    sides = [(np.concatenate(side), np.repeat(np.arange(len(side)), [len(x) for x in side])) for side in (left, right)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    for start in range(0, len(shared), COMPARED_TOGETHER):
        names = shared[start:start + COMPARED_TOGETHER]
        present = []
        for values, of in sides:
            inside = (values >= names[0]) & (values <= names[-1])
            values, of = values[inside], of[inside]
            place = np.searchsorted(names, values)
            same = names[place] == values
            present.append(np.zeros((counts.shape[len(present)], len(names)), np.float32))
            present[-1][of[same], place[same]] = 1
        counts += present[0] @ present[1].T
    return counts


def joining_links(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links between nodes of ``left`` and ``right`` (``node``, ``component``, ``members``), as many as join all linked components."""
    x, y = ([np.frombuffer(m, np.uint64) for m in side["members"]] for side in (left, right))
    common = common_counts(x, y)
    sizes = np.array([len(m) for m in x])[:, None] + np.array([len(m) for m in y])
    near = 100 * common >= percent * (sizes - common)
    groups = [side["component"].to_numpy(copy=True) for side in (left, right)]
    ids, others, links = left["node"].tolist(), right["node"].tolist(), []
    for i, node in enumerate(ids):
        own = groups[0][i]
        new = np.flatnonzero(near[i] & (groups[1] != own))
        joined, first = np.unique(groups[1][new], return_index=True)
        links += [(node, others[j]) for j in new[first]]
        for group in groups if len(joined) else ():
            group[np.isin(group, joined)] = own
    return links


def bridges(live: DataFrame, sets: DataFrame, settings: NearSettings) -> DataFrame:
    """Links (``a``, ``b``) that join the different components which meet in a bucket.

    ``live`` has ``bucket``, ``node``, ``component`` and ``n_shingles``.  Nodes of a bucket's largest component are linked with each other
    already, so only the nodes outside it are compared, each with the whole bucket.  Both sides are dealt into blocks, and every
    two blocks are a task of their own, so memory is bounded and no pair is left out.
    """
    groups = live.groupBy("bucket", "component").agg(F.count("*").alias("nodes"), F.sum("n_shingles").alias("members"))
    mixed = groups.groupBy("bucket").agg(
        F.max(F.struct("nodes", "members", "component")).alias("largest"), F.count("*").alias("groups"),
        F.sum("nodes").alias("nodes"), F.sum("members").alias("members")).where("groups > 1")

    def blocks_of(nodes: Column, members: Column) -> Column:
        return F.ceil(F.greatest(nodes / BLOCK_NODES, members / BLOCK_MEMBERS))

    mixed = mixed.select(
        "bucket", F.col("largest.component").alias("joined"), blocks_of(F.col("nodes"), F.col("members")).alias("blocks"),
        blocks_of(F.col("nodes") - F.col("largest.nodes"), F.col("members") - F.col("largest.members")).alias("outer_blocks"))

    dealt = live.join(mixed, "bucket").withColumn("at", F.xxhash64("node"))
    outer = dealt.where("component != joined").select(
        "bucket", "node", "component", F.lit(True).alias("outer"), F.pmod("at", "outer_blocks").alias("low"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("high"))
    whole = dealt.select(
        "bucket", "node", "component", F.lit(False).alias("outer"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("outer_blocks") - 1)).alias("low"), F.pmod("at", "blocks").alias("high"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["outer"]], block[~block["outer"]]
        # a block may have no nodes
        links = [] if left.empty or right.empty else joining_links(left, right, settings.percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return outer.unionByName(whole).join(sets, "node").groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long")


def near_groups(docs: DataFrame, settings: NearSettings = NearSettings()) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is the document itself).  Null texts and texts without words have no shingles and no
    links.  Rows of one ``doc_id`` are one document.  Other columns are not used.
    """
    signed = settle(signatures_of(docs, settings), "signatures")
    nodes = settle(signed.where("n_shingles > 0").groupBy("set_name").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("buckets").alias("buckets"),
        F.first("signature").alias("signature")), "nodes")
    placed = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    crowded = placed.groupBy("bucket").agg(F.count("*").alias("nodes")).where("nodes > 1").select("bucket")
    shared = settle(placed.join(crowded, "bucket"), "shared")
    wanted = shared.select(F.col("node").alias("doc_id")).distinct()

    @F.pandas_udf("binary")
    def members(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_set(text, settings.words).tobytes() for text in texts])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(wanted, "doc_id")
    sets = settle(texts.select(F.col("doc_id").alias("node"), members("text").alias("members")), "sets")
    signatures = nodes.join(wanted.withColumnRenamed("doc_id", "node"), "node").select("node", "signature")
    signatures = settle(signatures, "candidates")

    # all nodes of a bucket against one of them, then all that meet and are still in different groups
    first = shared.groupBy("bucket").agg(F.min_by("node", F.xxhash64("node")).alias("first"))
    pairs = shared.join(first, "bucket").where("node != first").select(
        F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b")).distinct()
    links = settle(confirmed(pairs, signatures, sets, settings), "links")
    live = shared.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = connected_components(links.unionByName(bridges(live, sets, settings)))

    of_set = nodes.select("set_name", "node").join(groups, "node", "left").select(
        "set_name", F.coalesce("component", "node").alias("component"))
    return signed.select("doc_id", "n_shingles", "set_name").join(of_set, "set_name", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"))
