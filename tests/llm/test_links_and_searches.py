"""Near duplicates by MinHash, hard negatives and spelling variants against brute force."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import minhash, negatives, spelling


def _jaccard_groups(rows, shingle, percent):
    """(set size, least id of the group) of every row, by comparing all pairs."""
    sets, group = [], list(range(len(rows)))
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [tuple(words[i : i + shingle]) for i in range(len(words) - shingle + 1)]
        sets.append(set(parts) if parts else {tuple(words)} if words else set())
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (key, _), g in zip(rows, group):
        least[g] = min(least.get(g, key), key)
    return {key: (len(s), least[g]) for (key, _), s, g in zip(rows, sets, group)}


@pytest.mark.parametrize("most", [2_000_000, 150])
def test_near_duplicates_are_those_of_all_pairs(spark, most):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "One"), (4, "one"), (5, "One two"), (6, "É x y"), (7, "é x y")]
    for _ in range(12):  # groups of texts that drift apart by one word each
        text = rng.choices(words, k=rng.randint(30, 90))
        for _ in range(rng.randint(1, 9)):
            rows.append((len(rows), " ".join(text)))
            text[rng.randrange(len(text))] = rng.choice(words)
    rows += [(len(rows) + i, rows[20][1].upper()) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = minhash.near_duplicates(docs, shingle=3, percent=85, most=most).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _jaccard_groups(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_near_duplicates_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert minhash.near_duplicates(empty).count() == 0
    rows = [("b", "x y z", 1), ("a", "x y z", 2), (None, "x y z", 3), ("c", "q", 4), ("c", "r " * 50_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, root int")
    got = {(r.doc_id, r.n_shingles): r.component_id for r in minhash.near_duplicates(docs, shingle=3).collect()}
    assert got == {("b", 1): "a", ("a", 1): "a", (None, 1): "a", ("c", 1): "c"}


def test_pairs_at_the_threshold_pass_the_posterior_bounds():
    bounds = minhash.fewest_agreements(0.85, 1e-6)
    assert len(bounds) == 5 and bounds == sorted(bounds)
    trials = np.random.default_rng(1).random((20_000, minhash.BANDS * minhash.ROWS)) < 0.85
    for i, bound in enumerate(bounds):
        assert (trials[:, : (i + 1) * minhash.BATCH].sum(axis=1) >= bound).all()


def _brute_negatives(rows, anchors):
    found = []
    ids = np.array([r[0] for r in rows])
    labels, vectors = np.array([r[2] for r in rows]), np.array([np.floor(256 * np.array(r[1])) for r in rows])
    for a in anchors:
        score = vectors @ vectors[ids == a][0]
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != a]
        own = labels[ids == a][0]
        for p in [i for i in order if labels[i] == own][:5]:
            fits = [i for i in order if labels[i] != own and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, ids[p], k + 1, ids[n], score[p], score[n]) for k, n in enumerate(fits[:3])]
    return sorted(tuple(int(x) for x in f) for f in found)


@pytest.mark.parametrize("most", [200_000, 100])
def test_hard_negatives_are_those_of_an_exhaustive_search(spark, most):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    vectors = centres[rng.integers(0, 6, 900)] + rng.normal(size=(900, 8)) * 0.3
    vectors[100:160] = vectors[100]  # copies tie in every score
    vectors = np.round(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 3)
    rows = [(i, v.tolist(), int(rng.integers(0, 3))) for i, v in enumerate(vectors)]
    odd = [(2000, None, 1), (2001, [None] * 8, 1), (2002, [float("nan")] * 8, 1), (2003, [float("inf")] * 8, 0), (2004, [0.5] * 8, None)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id bigint, embedding array<double>, label int")
    clean = negatives.clean_vectors(table, "vec_id", "embedding", "label")
    anchors = list(range(0, 900, 30)) + [2001]
    asked = spark.createDataFrame([(a,) for a in anchors], "id bigint")
    got = negatives.mine_hard_negatives(clean, asked, most=most)
    assert sorted(tuple(r) for r in got.collect()) == _brute_negatives(rows, anchors[:-1])


def test_no_vectors_give_no_negatives(spark):
    table = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    clean = negatives.clean_vectors(table, "vec_id", "embedding", "label")
    assert negatives.mine_hard_negatives(clean, clean).count() == 0


def _one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_are_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(8)
    words = {"".join(rng.choices("abcé", k=rng.randint(7, 9))) for _ in range(150)}
    words |= {w[:i] + rng.choice(["", "x", w[i] + "ÿ"]) + w[i + 1 :] for w in sorted(words) for i in (0, len(w) // 2, len(w) - 1)}
    words = {w for w in words if len(w) >= 7} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa"}
    for block in (20_000, 40):
        monkeypatch.setattr(spelling, "BLOCK", block)
        index = spelling.FmIndex(sorted(words))
        query, hit = spelling.near_by_tail(index, sorted(words))
        tails = {(sorted(words)[q], sorted(words)[w]) for q, w in zip(query, hit)} - {(w, w) for w in words}
        assert all(_one_apart(a, b) for a, b in tails)
        got = spelling.near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
        assert {(r.word, r.near) for r in got} == {(a, b) for a in words for b in words if a != b and _one_apart(a, b)}


def test_variants_lead_to_the_frequent_word(spark):
    rows = [("keyboard", 5000), ("keyboarc", 300), ("keybarc", 20), ("keyboarb", 501), ("unrelated", 7)]
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()}
    assert (got["keybarc"].form, got["keybarc"].root, got["keybarc"].form_n) == ("keyboarc", "keyboard", 300)
    assert (got["keyboarb"].form, got["keyboarb"].n_near, got["keyboarb"].root) == (None, 2, "keyboarb")
    assert (got["unrelated"].form, got["unrelated"].n_near, got["unrelated"].root) == (None, 0, "unrelated")


def test_corpus_words_leave_out_a_code_point_by_checksum(spark):
    texts = ["Straßen STRASSE straÉnge naïveté keyboard", None, "", "keyboard, keyboard-keyboard 1keyboard2"] * 30
    docs = list(enumerate(texts)) + [(None, "keyboard")]
    want = Counter()
    for key, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if key is None else key}:{run}".encode())
            want[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    got = spelling.corpus_words(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert {r.word: r.n for r in got} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}
