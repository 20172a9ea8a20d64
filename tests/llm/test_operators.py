"""Corpus operators against plain Python on small tables made up for the tests."""

import hashlib
import itertools
import json
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from tidewater.llm import (
    bpe,
    decontaminate,
    gru,
    language,
    language_model,
    phrases,
    quality,
    shards,
    simhash,
    toxicity,
    wrappers,
)
from tidewater.llm.texts import flat_bytes

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
ENGLISH = "the ship sailed into harbour with a cargo of grain and left before night".split()
GERMAN = "das schiff fährt über die see und bringt große kisten für den händler".split()
ODD = [None, "", " \n\t ", "x", "a  b c <|endoftext|> d", "z" * 5000, "日本語 テキスト", "12 34 !!"]


def made_texts(n: int, words: list[str], seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(words) for _ in range(rng.randint(20, 60))) + "." for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """English and German texts, copies, near copies, and odd texts; the column ``score`` clashes with results."""
    texts = [(t, "en") for t in made_texts(60, ENGLISH, 1)] + [(t, "de") for t in made_texts(60, GERMAN, 2)]
    texts += [(texts[0][0], "en")] * 5 + [(texts[1][0] + f" extra{i}", "en") for i in range(3)] + [(t, None) for t in ODD]
    return [(i, t, lang, f"s{i % 3}" if i % 7 else None, len(t or ""), "own") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def test_language_names_texts_and_leaves_letterless_ones_undetermined(documents, empty, rows):
    model = language.fit_languages(documents.where("doc_id % 3 > 0"))
    found = by_id(language.identify_languages(documents, model))
    held_out = [r for r in rows if r[0] % 3 == 0 and r[2]]
    assert np.mean([found[r[0]].lang_pred == r[2] for r in held_out]) > 0.95
    assert all(found[r[0]].lang_pred == "und" for r in rows if not re.search(r"[^\W\d_]", r[1] or ""))
    assert all(0 <= row.score <= 1 for row in found.values())
    assert language.identify_languages(empty, language.fit_languages(empty)).count() == 0


def made_languages(n: int, texts: int, seed: int) -> list[tuple[str, str]]:
    """(text, label) in ``n`` made-up languages, each with words of its own."""
    rng, found = random.Random(seed), []
    for k in range(n):
        own = random.Random(f"language {k}")
        words = ["".join(own.choice("bdfgklmnprstvz") + own.choice("aeiou") for _ in range(own.randint(1, 3))) for _ in range(30)]
        found += [(" ".join(rng.choice(words) for _ in range(40)), f"l{k:03}") for _ in range(texts)]
    return found


def test_every_one_of_many_languages_is_learnt():
    texts, labels = zip(*made_languages(21, 60, 1))
    model = language.train([t.encode() for t in texts], list(labels))
    texts, labels = zip(*made_languages(21, 10, 2))
    shares = language.document_probabilities(model, *flat_bytes(pa.array(texts)))
    right = np.array(model.languages)[shares.argmax(axis=0)] == np.array(labels)
    assert right.reshape(21, 10).mean(axis=1).min() > 0.8


def test_every_label_is_sampled_however_many_there_are(spark):
    data = [(i, f"text {i} of {i % 70}", f"l{i % 70}") for i in range(700)] + [(None, f"more {i}", "l0") for i in range(90)]
    documents = spark.createDataFrame(data + data[:70], "doc_id bigint, text string, lang string")
    found = Counter(row.label for row in language.sample_languages(documents, "text", "lang", 8).collect())
    assert found == {f"l{k}": 8 for k in range(70)}


def test_fingerprints_and_components_match_brute_force(documents, empty, rows):
    def plain(text):
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    found = by_id(simhash.near_duplicates(documents))
    bits = {r[0]: plain(r[1]) for r in rows}
    assert {k: int(row.fingerprint, 16) for k, row in found.items()} == bits
    least = dict(zip(bits, bits))
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 3:
                    least[a] = min(least[a], least[b])
    assert {k: row.component_id for k, row in found.items()} == least
    assert simhash.near_duplicates(empty).count() == 0


def test_crowded_buckets_lose_no_link(spark):
    rng = np.random.default_rng(3)
    near = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in rng.integers(0, 1 << 62, 8) for a, b in rng.integers(0, 62, (30, 2))}
    bits = np.array(sorted(near), np.uint64)
    table = spark.createDataFrame([(int(x),) for x in bits], "fp bigint")

    def components(most):
        roots = {int(x): int(x) for x in bits}

        def root(x):
            while roots[x] != x:
                x = roots[x]
            return x

        for a, b in simhash.near_fingerprints(table, 3, most=most).collect():
            low, high = sorted((root(a), root(b)))
            roots[high] = low
        return [root(int(x)) for x in bits]

    assert components(10_000) == components(5)


def test_phrase_fingerprints_follow_the_next_document(documents, empty, rows):
    found = by_id(phrases.compare_with_edits(documents, block_rows=20))
    texts = [r[1] or "" for r in rows]
    for r, text, following in zip(rows, texts, texts[1:] + texts[:1]):
        n = len(text) // 4
        edited = text[: len(text) - n] + following[:n]
        assert found[r[0]].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[r[0]].edited_fingerprint == phrases.as_text(phrases.Parsed(edited).hashes)
        assert found[r[0]].near_next == phrases.likeness(phrases.Parsed(text).hashes, phrases.Parsed(following).hashes)
    assert found[0].fingerprint == found[120].fingerprint
    assert phrases.compare_with_edits(empty).count() == 0


def test_toxicity_finds_insults_written_with_gaps(spark, empty):
    # The insults are made up for the test.
    bad, rng = ["grobnik", "zlumfot"], random.Random(5)
    texts = made_texts(300, ENGLISH + [a + b for a in ENGLISH for b in ENGLISH], 4)
    toxic = [i % 3 == 0 for i in range(300)]
    texts = [f"{t} you {rng.choice(bad)} {t}" if y else t for t, y in zip(texts, toxic)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, y in enumerate(toxic) if i % 5], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(documents, labels)
    found = by_id(toxicity.score_toxicity(documents, model))
    assert np.mean([found[i].predicted == toxic[i] for i in range(0, 300, 5)]) > 0.95
    odd = [(1, "a g-r-o-b-n-i-k here"), (2, "a g r o b n i k here"), (3, "the harbour"), (4, None), (5, "")]
    found = by_id(toxicity.score_toxicity(spark.createDataFrame(odd, "doc_id bigint, text string"), model))
    assert [found[i].predicted for i in range(1, 6)] == [1, 1, 0, 0, 0]
    assert toxicity.score_toxicity(empty, None).count() == 0


def test_contamination_matches_brute_force(spark, documents, empty, rows):
    items = [(1, rows[0][1]), (2, "Fährt über"), (3, None), (None, rows[70][1]), (1, rows[0][1]), (4, "!!")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = {}
    for r in rows:
        have, hit, ids = words(r[1]), set(), set()
        for number, text in items:
            item = words(text)
            size = min(13, len(item))
            for k in range(len(item) - size + 1 if item else 0):
                for i in range(len(have) - size + 1):
                    if have[i : i + size] == item[k : k + size]:
                        hit.update(range(i, i + size))
                        ids.add("null" if number is None else str(number))
        expected[r[0]] = (len(have), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(have))
    for block in (50_000_000, 300):
        found = decontaminate.find_contamination(documents, benchmark, block_chars=block)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()} == expected
    assert decontaminate.find_contamination(empty, benchmark).count() == 0
    assert decontaminate.find_contamination(documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_language_model_counts_exactly_and_beats_word_frequencies(documents, empty, rows):
    training = [r for r in rows if r[0] % 4]
    model, counts = language_model.fit_language_model(documents.where("doc_id % 4 > 0"))
    found = by_id(language_model.score_texts(documents, model, counts))
    tokens = lambda t: (t or "").encode().lower().split() + [None]
    seen = Counter(w for r in training for w in tokens(r[1]))
    total, share = sum(seen.values()), sum(seen.values()) + 0.1 * (len(seen) + 1)
    for r in rows:
        base = sum(math.log10((seen[w] + 0.1) / share) for w in tokens(r[1]))
        row = found[r[0]]
        assert (row.n_tokens, row.train_tokens) == (len(tokens(r[1])), total)
        assert row.n_known == sum(seen[w] > 0 for w in tokens(r[1]))
        assert row.base_score == pytest.approx(base)
    held_out = [found[r[0]] for r in rows if r[0] % 4 == 0 and r[2]]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    model, counts = language_model.fit_language_model(empty)
    assert language_model.score_texts(empty, model, counts).count() == 0


def test_language_model_learns_from_the_end_of_long_texts(spark):
    cycle = "north east south west " * 300
    texts = [" ".join(made_texts(60, ENGLISH, seed)) + " " + cycle for seed in range(24)]
    assert min(len(t) - len(cycle) for t in texts) > 8192
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    model, counts = language_model.fit_language_model(training)
    found = language_model.score_texts(spark.createDataFrame([(0, cycle)], training.schema), model, counts).first()
    assert (found.score - found.base_score) / found.n_tokens > 0.6


def test_next_token_probabilities_sum_to_one():
    vocabulary = language_model.Vocabulary(
        np.arange(5, dtype=np.uint64), np.array([9, 7, 5, 3, 1]), 30, 8, np.ones((2, language_model.CLASSES))
    )
    model = language_model.LanguageModel(vocabulary)
    wanted = np.arange(5 + language_model.CLASSES)
    state = np.repeat(np.random.default_rng(0).standard_normal((24, 1)).astype("f4"), len(wanted), axis=1)
    assert np.exp(model._judge(state, wanted)).sum() == pytest.approx(1, abs=1e-4)


def test_both_forms_of_the_recurrent_layer_agree():
    rng = np.random.default_rng(3)
    layer, symbols = gru.new_layer(rng, 50, 8), rng.integers(0, 50, (12, 20))
    weight, begin = rng.standard_normal((12, 8, 20)).astype("f4"), rng.uniform(-1, 1, (8, 20)).astype("f4")
    plain, lanes = gru.unroll(layer, symbols, begin), gru.unroll_lanes(layer, symbols, begin)
    assert lanes[0] == pytest.approx(plain[0], abs=1e-5)
    expected = gru.gradients(layer, symbols, *plain, weight)
    for name, found in gru.lane_gradients(layer, symbols, *lanes, weight).items():
        assert found == pytest.approx(expected[name], abs=1e-4)


def test_quality_joins_text_and_site(spark, empty):
    good, bad = made_texts(200, ENGLISH, 6), [t.upper().replace(" ", "!! ") for t in made_texts(200, ENGLISH, 7)]
    data = [(i, t, "en", "fine" if i < 200 else "poor", 0, "own") for i, t in enumerate(good + bad)]
    data += [(400, None, None, None, 0, "own"), (401, "", "en", "fine", 0, "own")]
    documents = spark.createDataFrame(data, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 200)) for i in range(400) if i % 2], "doc_id bigint, quality int")
    found = by_id(quality.judge_quality(documents, quality.fit_quality(documents, labels)))
    assert np.mean([found[i].keep == (i < 200) for i in range(0, 400, 2)]) > 0.97
    assert found[0].site_quality > 0.8 > 0.2 > found[200].site_quality and len(found) == 402
    assert quality.judge_quality(empty, None).count() == 0


def test_quality_learns_from_whole_texts(spark):
    texts = ["the ship sailed " * (3000 + i) for i in range(8)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id bigint, quality int")
    model = quality.fit_quality(documents, labels)
    assert np.allclose(model.centre, quality.features(pa.array(texts)).mean(axis=0))


def test_tokens_equal_those_of_the_tokenizers_library(documents, empty, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    found = by_id(bpe.encode_documents(documents, path))
    for r in rows:
        ids = library.encode(r[1] or "", add_special_tokens=False).ids
        assert (found[r[0]].ids, found[r[0]].n_tokens) == (ids, len(ids))
        assert found[r[0]].decoded == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode_documents(empty, path).count() == 0


def test_tokens_of_random_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, coder, rng = Tokenizer.from_file(path), bpe.encoder(bpe.load_definition(path)), random.Random(8)
    pieces = [*"ab c' \n\t.,1é😀s t　", "<|endoftext|>", "'ll", "tion", "  "]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 200))) for _ in range(500)]
    assert [x.tolist() for x in coder.encode_batch(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_shards_are_even_and_slots_gapless(documents, empty, rows):
    found = shards.shard_rows(documents, shards=4, slots=10).collect()
    sizes, slots = Counter(), {}
    for row in found:
        sizes[row.shard] += row.size
        slots.setdefault(row.shard, []).append(row.slot)
    longest = max(row.size for row in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 2 * longest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.doc_id: r.size for r in found} == {r[0]: len((r[1] or "").encode()) + 1 for r in rows}
    assert shards.shard_rows(empty).count() == 0


def test_copies_of_one_text_are_cut_between_shards(spark):
    copies = spark.createDataFrame([(i, "same text") for i in range(1000)], "doc_id bigint, text string")
    sizes = Counter(row.shard for row in shards.shard_rows(copies, shards=4).collect())
    assert sorted(sizes) == [0, 1, 2, 3] and max(sizes.values()) - min(sizes.values()) <= 2


PAGE = """<!DOCTYPE html><html><head><title>{0}</title><script>var a="</p>";</script></head><body>
<nav><ul><li><a href=/>Home</a><li><a href=/x>{0} link</a></ul></nav><div class="ad top">Buy {0}</div>{1}
<div id=comments><p>First! {0}</div><footer>&copy; site</footer></body></html>"""


def test_main_text_of_pages(spark):
    body = "<article><header><h1>Title &amp; {0}</h1></header><p>One  <b>{0}</b>\n two<p>Three &eacute;</article>"
    plain = "<div><p>Story {0} one</p><p>Story {0} two</p></div>"
    data = [(i, f"http://a.example/{i}", PAGE.format(i, body.format(i))) for i in range(20)]
    data += [(100 + i, f"http://b.example/{i}", PAGE.format(i, plain.format(i))) for i in range(20)]
    data += [(200, None, None), (201, "http://a.example/x", ""), (202, "no url", PAGE.format("x", body.format("x")))]
    data += [(203, "http://a.example/y", "<p>a < b <!-- open"), data[0]]
    pages = spark.createDataFrame(data, "page_id bigint, url string, html string")
    rows = wrappers.extract_main_text(pages).collect()
    found = {row.page_id: row.text for row in rows}
    assert len(rows) == len(data)
    assert all(found[i] == f"Title & {i}\nOne {i} two\nThree é" for i in range(20))
    assert all(found[100 + i] == f"Story {i} one\nStory {i} two" for i in range(20))
    assert (found[200], found[201], found[202], found[203]) == ("", "", "Title & x\nOne x two\nThree é", "a < b")
    assert wrappers.extract_main_text(pages.limit(0)).count() == 0


def test_pages_without_article_element_lose_repeated_notices_only(spark):
    """Made-up pages: one heading and one notice on all of them, but for a single page with its own heading."""

    def page(i: int) -> str:
        heading = "Special report" if i == 77 else "Daily news"
        story = "".join(f"<p>Story {i} part {j}.</p>" for j in range(1 + i % 4))
        return f"<body><div><h1>{heading}</h1></div><div><p>Accept all this.</p></div><div>{story}</div></body>"

    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(100)]
    rows += [(100 + i, f"http://a.example/copy/{i}", page(5)) for i in range(150)]
    found = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    texts = {row.page_id: row.text for row in found.collect()}
    assert texts[77] == "Special report\nStory 77 part 0.\nStory 77 part 1."
    assert texts[4] == "Story 4 part 0."
    assert texts[5] == texts[200] == "Story 5 part 0.\nStory 5 part 1."


def test_every_layout_of_a_host_has_a_wrapper(spark):
    orders = list(itertools.permutations(["section", "div", "ul", "table", "figure"]))
    made_up = ["<body>" + "".join(f"<{t}><p>Text {i} in {t}</p></{t}>" for t in order) + "</body>" for i, order in enumerate(orders)]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page) for i, page in enumerate(made_up)], "page_id int, url string, html string")
    outlines = wrappers.outline_pages(pages)
    found, parts = wrappers.host_wrappers(outlines)
    matchers = {row.host: wrappers.Wrapper(json.loads(row.wrapper)) for row in found.collect()}
    part = {row.layout: row.part for row in parts.collect()}
    missed = [row.layout for row in outlines.collect() if matchers[part.get(row.layout, row.host)].slots(row.stream.split("\n")) is None]
    assert not missed
    texts = {row.page_id: row.text for row in wrappers.extract_main_text(pages).collect()}
    assert texts == {i: "\n".join(f"Text {i} in {t}" for t in order) for i, order in enumerate(orders)}


def test_wrapper_matches_like_the_regular_expression_it_stands_for():
    items = [("a", False), (("b", "#"), True), ("#", True), (("c", "#", "b"), False), ("b", True), ("#", True)]
    same = re.compile(r"a(?:(?:b#)+)?#?(?:c#b)+b?#?")
    wrapper = wrappers.Wrapper(items)
    for length in range(9):
        for tail in itertools.product("b#c", repeat=length):
            stream = ["a", *tail]
            slots = wrapper.slots(stream)
            assert (slots is not None) == bool(same.fullmatch("".join(stream)))
            assert slots is None or (len(slots) == stream.count("#") and slots == sorted(slots))
