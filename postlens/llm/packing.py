"""Packing token sequences of a fixed length with hardly any padding.

Every document is cut into full windows and one remainder.  Remainders belong to tiers by length (up to 2048, 1024, 512 or
256 tokens), and each tier has windows of its own size.  Starting from the longest tier, each remainder opens a window, whose
gap is filled with the longest remainders that still fit, from its own or a shorter tier.  A short window is kept only if
that fills it completely; otherwise its remainder opens a long window.

That plan needs only the number of remainders of each length, never the remainders themselves: it has at most a few
thousand rows however large the corpus is.  Each piece then finds its place from its rank among pieces of equal length.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.storage import settle

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
#: The shortest tier's windows are this many times shorter than the longest ones.
SHORTEST_TIER = 8
#: Pieces of one length numbered by one task.
NUMBERED_TOGETHER = 100_000


@functools.lru_cache(maxsize=4)
def encoder(definition: str):
    """The byte-level vocabulary of a ``tokenizers`` file, as a ``tiktoken`` encoding: equal ids in a fifth of the time."""
    import tiktoken

    content = json.loads(definition)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    # byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items()
             if token not in special}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def cut_documents(docs: DataFrame, vocabulary: str, window: int, end_id: int) -> DataFrame:
    """Full windows and the remainder of each document's ids, with their checksums."""
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = encoder(definition.value)
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start:4 * (start + window)]
                    pieces.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pd.DataFrame(pieces, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def longest_fits(lengths: list[int], left: dict[int, int], gap: int) -> tuple[dict[int, int], int]:
    """How many pieces of which length fill ``gap``, always the longest that fits next, and what stays free."""
    layout: dict[int, int] = {}
    while gap:
        at = bisect_right(lengths, gap) - 1
        while at >= 0 and layout.get(lengths[at], 0) >= left[lengths[at]]:
            at -= 1
        if at < 0:
            break
        length = lengths[at]
        fits = min(gap // length, left[length] - layout.get(length, 0))
        layout[length] = layout.get(length, 0) + fits
        gap -= fits * length
    return layout, gap


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[int, int, int, int, int, int, int]]:
    """Where the pieces of each length go: ``(length, first, last, each, sequence, offset, tier)``.

    Pieces of ``length`` with ranks from ``first`` up to before ``last`` fill the sequences from ``sequence`` on, ``each`` of
    them side by side from ``offset``.  ``tier`` is the size of these sequences' windows; those of one tier have neighbouring
    numbers.  A layout found for one window is repeated while its lengths last.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    taken = dict.fromkeys(left, 0)
    tiers: dict[int, list[tuple[int, list]]] = {}
    while lengths:
        tier = min(window, max(window // SHORTEST_TIER, 1 << (lengths[-1] - 1).bit_length()))
        layout, gap = longest_fits(lengths, left, tier)
        if gap and tier < window:  # only long windows may have padding
            tier = window
            layout, gap = longest_fits(lengths, left, tier)
        times = min(left[length] // each for length, each in layout.items())
        offset, side_by_side = 0, []
        for length, each in layout.items():
            side_by_side.append((length, taken[length], taken[length] + times * each, each, offset))
            offset += length * each
            taken[length] += times * each
            left[length] -= times * each
            if not left[length]:
                lengths.remove(length)
        tiers.setdefault(tier, []).append((times, side_by_side))

    runs, sequence = [], 0
    for tier, layouts in sorted(tiers.items(), reverse=True):
        for times, side_by_side in layouts:
            runs += [(*piece, sequence, offset, tier) for *piece, offset in side_by_side]
            sequence += times
    return runs


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = 2048, end_id: int = 1,
                   step_sequences: int = 256) -> DataFrame:
    """Place every token of ``docs`` in a sequence of at most ``window`` tokens.

    One row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` in the sequence, ``tier`` (the
    size of the sequence's window) and ``step``.  The sequences of a tier have neighbouring numbers, so dealing them out in turn
    gives every training step as many windows of each size as any other, give or take one.

    A null or empty text is its end id alone.  Repeated rows are packed as often as they occur.  No documents give no
    rows.  Other columns are not used.
    """
    spark = docs.sparkSession
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = settle(cut_documents(docs, vocabulary, window, end_id), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # `window` rows at most
    runs = plan_windows(counts, window)
    sequences = max((run[4] + (run[2] - run[1]) // run[3] for run in runs), default=0)
    steps = max(1, -(-sequences // step_sequences))

    # ranks within a length: numbered in parts, so that a very common length is not one task's work
    parts = 1 + max(counts.values(), default=0) // NUMBERED_TOGETHER
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(parts)))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parted.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    ranked = parted.withColumn("rank", F.row_number().over(within) - 1).join(before, ["length", "part"]).withColumn(
        "rank", F.col("rank") + F.col("before"))

    places = spark.createDataFrame(runs, "of long, first long, last long, each long, sequence long, at long, tier long")
    found = (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last"))
    nth = F.col("rank") - F.col("first")
    # the plan's size depends on the window length alone, so it may go to every task
    return ranked.join(F.broadcast(places), found).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("each") * F.col("length")).alias("offset"), "tier").withColumn("step", F.col("sequence_id") % steps)
