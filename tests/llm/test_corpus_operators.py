"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows with odd ones among them."""

import collections
import gzip
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.llm import near_dedup, warc
from postlens.llm.class_lm import ClassSettings, score_texts
from postlens.llm.exact_dedup import find_copies
from postlens.llm.mixing import mix_sources
from postlens.llm.near_dedup import NearSettings, near_groups
from postlens.llm.neighbours import ForestSettings, nearest_vectors
from postlens.llm.packing import pack_documents, plan_windows
from postlens.llm.personal_data import find_personal_data
from postlens.llm.token_counts import TokenCounter, count_tokens
from postlens.llm.toxicity import ChainSettings, score_toxicity

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def sentence(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Distinct texts, copies, near copies, a null, empty and blank ones, one word, and a long one."""
    base = [sentence(i, 60) for i in range(25)]
    near = [base[i % 3].replace(" ", f" extra{i} ", 1) for i in range(12)]
    return [*base, *base[:5], base[0], *near, None, "", "  \n", "one", "one", sentence(99, 20_000)]


def test_token_counts_equal_the_library(vocabularies, docs_of, texts):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = {r["doc_id"]: r for r in count_tokens(docs_of(list(enumerate(texts))), path).collect()}
    for i, text in enumerate(texts):
        count = len(library.encode(text or "", add_special_tokens=False))
        assert (rows[i]["n_tokens"], rows[i]["n_bytes"]) == (count, len((text or "").encode()))
        assert rows[i]["over_limit"] == (count > 2048)


@pytest.fixture(scope="module")
def both(vocabularies):
    from tokenizers import Tokenizer

    with open(os.path.join(vocabularies, "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    return TokenCounter(definition), Tokenizer.from_str(definition)


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" '\x1c　aeiouΣé<|>endoftext"))))
def test_token_counts_of_any_text(both, text):
    ours, library = both
    assert ours.count(text) == len(library.encode(text, add_special_tokens=False))


def test_pieces_hold_every_token_once(vocabularies, docs_of, texts):
    from tokenizers import Tokenizer

    path = os.path.join(vocabularies, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = pack_documents(docs_of(list(enumerate(texts))), path).toPandas()
    for doc_id, own in pieces.groupby("doc_id"):
        ids = [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1]
        own = own.sort_values("start")
        assert own["length"].sum() == len(ids) == own["doc_tokens"].iloc[0]
        for piece in own.itertuples():
            part = np.array(ids[piece.start:piece.start + piece.length], "<u4")
            assert zlib.crc32(part.tobytes()) == piece.ids_crc32
    for _, row in pieces.sort_values("offset").groupby("sequence_id"):
        assert (row["length"].cumsum() - row["length"] == row["offset"]).all() and row["length"].sum() <= 2048
    assert set(pieces["doc_id"]) == set(range(len(texts)))


@given(counts=st.dictionaries(st.integers(1, 64), st.integers(1, 30), max_size=20))
def test_window_plan_places_all(counts):
    used, placed, sizes = collections.Counter(), collections.Counter(), {}
    for length, first, last, each, sequence, _, tier in plan_windows(counts, 64):
        placed[length] += last - first
        for k in range((last - first) // each):
            used[sequence + k] += each * length
            assert sizes.setdefault(sequence + k, tier) == tier
    assert placed == collections.Counter(counts)
    assert all(total == sizes[i] or total <= sizes[i] == 64 for i, total in used.items())  # only long windows have padding


def test_steps_hold_equal_shares_of_each_tier(vocabularies, docs_of):
    draw = random.Random(2)
    docs = docs_of([(i, " word" * draw.randrange(1, 150)) for i in range(300)])
    pieces = pack_documents(docs, os.path.join(vocabularies, "byte_bpe_50k.json"), window=64, step_sequences=40).toPandas()
    sequences = pieces.drop_duplicates("sequence_id")
    shares = sequences.groupby(["tier", "step"]).size().unstack(fill_value=0)
    assert len(shares) > 1 and len(shares.columns) > 5
    assert (shares.max(axis=1) - shares.min(axis=1) <= 1).all()
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert all(lengths[row.sequence_id] == row.tier for row in sequences.itertuples() if row.tier < 64)


def test_mix_meets_targets(docs_of):
    rows = [(i, sentence(i, 1 + i % 40), f"s{i % 4}" if i % 9 else None) for i in range(2000)] + [(5000, None, "s0"), (5001, "", "t")]
    mixed = [mix_sources(docs_of(rows)).toPandas().sort_values("doc_id", ignore_index=True) for _ in range(2)]
    assert mixed[0].equals(mixed[1]) and len(mixed[0]) == len(rows)
    taken = (mixed[0]["mix_size"] * mixed[0]["mix_copies"]).groupby(mixed[0]["source"].fillna("-")).sum()
    target = mixed[0].groupby(mixed[0]["source"].fillna("-"))["mix_target"].first()
    assert ((taken - target).abs() <= 0.02 * target + 1).all() and mixed[0]["mix_copies"].max() <= 2
    assert target.sum() == pytest.approx(1.5 * mixed[0]["mix_size"].sum())


def test_copies_equal_grouping_by_text(docs_of, texts):
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    for row in find_copies(docs_of(list(enumerate(texts))), block_bytes=16).collect():
        text = texts[row["doc_id"]] or ""
        own = groups[text]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (max(own), len(own), row["doc_id"] == max(own))
        assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def near_by_all_pairs(texts):
    """Smallest linked id and number of word pairs of each text, from comparing every text with every other."""
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        sets[i] = {tuple(words[k:k + 2]) for k in range(max(len(words) - 1, min(len(words), 1)))}
    links = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = {i: i for i in sets}
    for _ in sets:  # as many passes as the longest chain could need
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (group[i], len(sets[i])) for i in sets}


def test_near_groups_equal_brute_force(docs_of, texts):
    found = near_groups(docs_of(list(enumerate(texts))), NearSettings(words=2)).collect()
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == near_by_all_pairs(texts)


def test_crowded_buckets_lose_no_link(docs_of, monkeypatch):
    """Many texts that resemble each other about as much as the threshold asks, compared in small blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 7)
    draw, texts = random.Random(5), []
    for i in range(60):
        changed = draw.sample(range(90), 3)
        texts.append(" ".join(f"own{i}at{at}" if at in changed else f"word{at}" for at in range(90)))
    found = near_groups(docs_of(list(enumerate(texts))), NearSettings(words=2)).collect()
    expected = near_by_all_pairs(texts)
    assert 1 < len({group for group, _ in expected.values()}) < len(texts)
    assert {r["doc_id"]: (r["component_id"], r["n_shingles"]) for r in found} == expected


def test_vector_search_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(draw.standard_normal((1500, 16)))]
    vectors += [(2000 + i, vectors[20][1]) for i in range(60)]
    odd = [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16), (3080, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, 20, ForestSettings(block_rows=500)).collect()
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    hits = total = 0
    for at in np.flatnonzero(ids % 20 == 0):
        score = matrix @ matrix[at]
        order = [k for k in np.lexsort((ids, -score.round(12))) if k != at][:20]
        own = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == ids[at])
        assert [rank for rank, _ in own] == list(range(1, 21))
        hits += len({i for _, i in own} & set(ids[order].tolist()))
        total += 20
        if ids[at] == 20:
            assert [i for _, i in own] == list(range(2000, 2020))  # of equal scores, the smallest ids
    assert hits / total >= 0.9 and not {r["query_id"] for r in found} & {i for i, _ in odd}


def test_class_scores(docs_of):
    pairs = [("red", "apple"), ("green", "pear"), ("old", "house"), ("new", "barn")]
    draw = random.Random(4)
    rows = [(i, " ".join(w for _ in range(20) for w in draw.choice(pairs))) for i in range(300)] + [(900, None), (901, "Unseen word")]
    small = ClassSettings(classes=8, class_words=8, known_words=8)
    scores = {r["doc_id"]: r for r in score_texts(docs_of(rows), F.col("doc_id") % 7 == 2, small).collect()}
    counts = collections.Counter(w for i, t in rows if i % 7 != 2 for w in [*(t or "").lower().split(), ""])
    total = sum(counts.values())
    for i, text in rows:
        tokens = [*(text or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert scores[i]["base_score"] == pytest.approx(base) and scores[i]["n_known"] == sum(counts[w] > 0 for w in tokens)
        assert scores[i]["score"] < 0 and scores[i]["train_tokens"] == total
    held = [r for r in scores.values() if r["held_out"] and r["n_tokens"] > 5]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_every_word_gets_the_class_of_its_neighbours(docs_of):
    draw = random.Random(6)
    rows = [(i, " ".join(f"left x{int(40 * draw.random() ** 3)} right y{int(40 * draw.random() ** 3)}" for _ in range(20)))
            for i in range(200)]
    rows += [(900, "left x38 right y39 left x37 right y38"), (901, "left y39 right x38 left y38 right x37")]
    few = ClassSettings(classes=6, class_words=12, known_words=30)  # also words whose classes are joined
    scores = {r["doc_id"]: r["score"] for r in score_texts(docs_of(rows), F.col("doc_id") >= 900, few).collect()}
    assert scores[900] > scores[901] + 3


def formats(text):
    """Spans by plain regular expressions."""
    found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in re.sub(r"\D", "", m[0])][::-1]
        if 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0:
            found.append(("card", m))
    found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub(r"\D", "", m[0])) <= 15]
    return ",".join(f"{kind}:{m.start()}:{m.end()}" for kind, m in found)


def test_personal_data_by_format_and_cue(docs_of):
    # addresses and numbers are made up
    draw = random.Random(5)
    rows = [(i, "".join(draw.choice("0011234.@@+- ()ab%é😀\n") for _ in range(60))) for i in range(3000)]
    rows += [(4000 + i, f"Mobile: +1 555 010 {1000 + i} now") for i in range(9)]
    rows += [(5000, "mobile: 555 010 7788, room 555 010 7799"), (5001, None), (5002, "1" * 3000), (5003, "4111 1111 1111 1111")]
    rows += [(5100 + i, f"at {ip}, x") for i, ip in enumerate(["10.0.0.1", "127.0.00.1", "0.0.0.0", "000.00.0.0255", "192.168.0.256"])]
    found = {r["doc_id"]: r for r in find_personal_data(docs_of(rows)).collect()}
    for i, text in rows:
        assert found[i]["base_sha256"] == hashlib.sha256(formats(text or "").encode()).hexdigest()
    assert found[5000]["spans"] == "phone:8:20" and found[5003]["n_card"] == 1 and found[4000]["n_phone"] == 1
    assert [found[5100 + i]["n_ip"] for i in range(5)] == [1, 1, 1, 1, 0]


def test_unknown_numbers_do_not_count_against_a_cue(docs_of):
    # numbers are made up
    rows = [(i, f"Phone: +1 555 010 {1000 + i} now") for i in range(7)] + [(10 + i, f"phone: 555 020 {1000 + i}") for i in range(3)]
    rows += [(20 + i, f"see +1 555 030 {1000 + i}") for i in range(7)] + [(30 + i, "see you") for i in range(3)] + [(40, "see 555 040 1000")]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(docs_of(rows)).collect()}
    assert [found[10 + i] for i in range(3)] == ["phone:7:19"] * 3 and found[40] == ""


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c d", None), (4, "u", ""), (5, "v", "x" * 300_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    rows = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    for page_id, _, html in pages:
        row, payload = rows[f"<urn:page:{page_id}>"], (html or "").encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), warc.digest_of(payload))
        assert row["payload"] == (None if row["record_type"] == "revisit" else payload)
    assert {i: rows[f"<urn:page:{i}>"]["refers_to"] for i in range(1, 6)} == {
        1: "<urn:page:2>", 2: None, 3: "<urn:page:4>", 4: None, 5: None}


@settings(max_examples=60, deadline=None)
@given(at=st.integers(0, 1500), junk=st.binary(min_size=1, max_size=30), plain=st.booleans())
def test_damage_costs_only_the_records_it_hits(at, junk, plain):
    # deliberately damaged archives, made for this test
    members = [warc.page_record(i, f"u{i}", b"page %d " % i * 20, None, "d") for i in range(8)]
    if plain:
        members = [gzip.decompress(m) for m in members]
    data, ends = b"".join(members), np.cumsum([len(m) for m in members])
    damaged = data[:at] + junk + data[at + len(junk):]
    rows = list(warc.salvage(damaged))
    hit = {i for i, end in enumerate(ends) if end > at and end - len(members[i]) < at + len(junk)}
    found = {r["record_id"] for r in rows if r["record_type"] != "damaged"}
    assert {f"<urn:page:{i}>" for i in range(8) if i not in hit} <= found
    assert sum(r["length"] for r in rows) == len(damaged)


def test_toxicity_on_held_out_documents(spark, docs_of):
    rows = [(i, sentence(i, 40) + (" you rotten fool" if i % 5 == 0 else " dear friend")) for i in range(600)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(400)], "doc_id long, quality int, toxic int")
    scored = {r["doc_id"]: r for r in score_toxicity(docs_of(rows), labels, settings=ChainSettings(steps=120)).collect()}
    assert all(scored[i]["rejected"] == (i % 5 == 0) for i in range(400, 600))
    assert not scored[900]["rejected"] and not scored[901]["rejected"] and scored[0]["name"] == "clash"
    assert not score_toxicity(docs_of(rows), labels.limit(0)).where("rejected").count()


def test_empty_tables(spark, docs_of, vocabularies):
    none = docs_of([(1, "x")]).limit(0)
    for operator in (count_tokens, pack_documents, mix_sources, find_copies, near_groups, find_personal_data):
        assert operator(none).count() == 0
    assert score_texts(none, F.lit(False)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, F.lit(True)).count() == 0
