"""Packing whole documents: no token lost, nothing cut without need, and each sequence as full as it can be."""

import itertools
import os
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from postlens.llm.bin_slack import fullest, pack_whole_documents, plan_bins


@given(lengths=st.dictionaries(st.integers(1, 30), st.integers(1, 4), min_size=1, max_size=5), room=st.integers(0, 70))
def test_fullest_combination_equals_trying_all(lengths, room):
    combinations = itertools.product(*(range(n + 1) for n in lengths.values()))
    totals = {sum(n * length for n, length in zip(taken, lengths)) for taken in combinations}
    found = fullest(list(lengths.items()), room)
    assert sum(n * length for length, n in found.items()) == max(t for t in totals if t <= room)
    assert all(n <= lengths[length] for length, n in found.items())


def bins_needed(pieces, size):
    """Fewest bins, by trying every bin for each piece."""
    best = len(pieces)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(pieces):
            best = len(bins)
            return
        for b in {used: k for k, used in enumerate(bins)}.values():
            if bins[b] + pieces[i] <= size:
                place(i + 1, [*bins[:b], bins[b] + pieces[i], *bins[b + 1:]])
        place(i + 1, [*bins, pieces[i]])

    place(0, [])
    return best


@given(pieces=st.lists(st.integers(1, 16), min_size=1, max_size=8))
def test_plan_places_all_in_about_the_fewest_bins(pieces):
    counts = {length: pieces.count(length) for length in pieces}
    filled, placed = {}, dict.fromkeys(counts, 0)
    for length, first, last, each, sequence, offset in plan_bins(counts, 16):
        assert first == placed[length]
        placed[length] = last
        for nth in range(last - first):
            start = offset + nth % each * length
            filled.setdefault(sequence + nth // each, []).append((start, start + length))
    assert placed == counts
    for spans in filled.values():
        spans.sort()
        assert [a for a, _ in spans] == [0, *(b for _, b in spans[:-1])] and spans[-1][1] <= 16
    assert len(filled) <= bins_needed(sorted(pieces, reverse=True), 16) + 1


def test_only_long_documents_are_cut(vocabularies, docs_of):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "  \n", "one", "one", "long text " * 30_000, *("some words " * n for n in range(1, 200, 7))]
    pieces = pack_whole_documents(docs_of([(i, t) for i, t in enumerate(texts)]), path, size=64).toPandas()
    assert set(pieces["doc_id"]) == set(range(len(texts)))
    for doc_id, own in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.array([*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert own["piece"].tolist() == list(range(-(-len(ids) // 64))) and (own["length"].iloc[1:] == 64).all()
        parts = [ids[p.start:p.start + p.length] for p in own.itertuples()]
        assert np.array_equal(np.concatenate(parts), ids)
        assert [zlib.crc32(part.tobytes()) for part in parts] == own["ids_crc32"].tolist()
    for _, row in pieces.sort_values("offset").groupby("sequence_id"):
        assert (row["length"].cumsum() - row["length"] == row["offset"]).all() and row["length"].sum() <= 64
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // 64) + 1
    assert pack_whole_documents(docs_of([(1, "x")]).where("false"), path).count() == 0
