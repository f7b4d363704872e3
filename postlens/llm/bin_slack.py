"""Packing whole documents into as few token sequences as possible: minimum bin slack.

Each sequence starts with the longest piece still left.  Of all combinations of the remaining pieces, it takes one that leaves the
least slack.  A bitset finds it: bit n tells whether some of the lengths seen so far add up to n, and adding a length is
a shift.  The combination is then removed, and the next sequence begins.

The search needs only how many pieces of each length there are, so its cost is bounded by the size of a sequence, however large
the corpus is.  A combination is used again at once as often as its lengths last.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.packing import encoder
from postlens.llm.placing import Run, place_pieces
from postlens.llm.storage import settle

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def whole_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int) -> DataFrame:
    """Each document's ids as one piece; longer ones than ``size`` as full pieces behind a first one with the rest."""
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
                cuts = [0, *range((total - 1) % size + 1, total + 1, size)]
                pieces += ((doc_id, number, start, stop - start, zlib.crc32(ids[4 * start:4 * stop]))
                           for number, (start, stop) in enumerate(zip(cuts, cuts[1:])))
            yield pd.DataFrame(pieces, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, PIECES)


def fullest(available: list[tuple[int, int]], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes as close to ``room`` as it can without exceeding it.

    ``available`` has lengths and their counts.  The search ends as soon as the room can be filled, so earlier lengths are preferred.
    """
    within = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for length, count in available:
        count, some = min(count, room // length), 1
        while count and not sums >> room:
            some = min(some, count)  # 1, 2, 4, ... of them together reach every number up to the count
            more = sums | sums << some * length & within
            if more != sums:
                steps.append((length, some, sums))
            sums, count, some = more, count - some, some * 2
        if sums >> room:
            break
    taken: dict[int, int] = {}
    left = sums.bit_length() - 1
    for length, some, before in reversed(steps):
        if not before >> left & 1:
            taken[length] = taken.get(length, 0) + some
            left -= length * some
    return taken


def plan_bins(counts: dict[int, int], size: int) -> list[Run]:
    """Sequences of at most ``size`` for ``counts`` pieces of each length."""
    left = {length: counts[length] for length in sorted(counts, reverse=True) if counts[length]}
    used = dict.fromkeys(left, 0)
    runs, sequence = [], 0
    while left:
        longest = next(iter(left))
        others = [(length, n - (length == longest)) for length, n in left.items() if length <= size - longest]
        layout = fullest(others, size - longest)
        layout[longest] = layout.get(longest, 0) + 1
        times, offset = min(left[length] // each for length, each in layout.items()), 0
        for length, each in layout.items():
            runs.append((length, used[length], used[length] + times * each, each, sequence, offset))
            offset += length * each
            used[length] += times * each
            left[length] -= times * each
            if not left[length]:
                del left[length]
        sequence += times
    return runs


def pack_whole_documents(docs: DataFrame, vocabulary: str | None = None, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Place ``docs`` in as few sequences of at most ``size`` tokens as possible, cutting only documents longer than that.

    One row per piece: ``doc_id``, ``piece`` from 0, ``start`` (its document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in the sequence.

    A null or empty text is its end id alone.  A very long text becomes many full pieces and one that holds the rest.  Repeated
    rows are packed as often as they occur.  No documents give no rows.  Other columns are not used.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = settle(whole_pieces(docs, vocabulary, size, end_id), "whole-pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # `size` rows at most
    return place_pieces(pieces, counts, plan_bins(counts, size), ["doc_id", "start", "ids_crc32"])
