"""Corpus operators against brute force, exact round trips and held-out accuracy, on small invented rows."""

from __future__ import annotations

import itertools
import random
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
import xxhash

import corpus_pipeline
from touchline.llm import (
    language_model,
    licenses,
    main_text,
    mixing,
    nearest,
    packing,
    personal_data,
    simhash,
    toxicity,
    vector_duplicates,
)
from touchline.session import work_dir

WORDS = "alpha beta gamma delta river stone cloud paper light house green table".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_rows(n: int = 60) -> list[tuple]:
    """Invented documents with a null, an empty, a very long and repeated texts, and a null source."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(n)]
    texts[1], texts[2], texts[3], texts[4] = None, "", "word " * 30_000, texts[5]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented_rows(), SCHEMA)


def test_mixing_reaches_capped_targets(docs):
    rows = mixing.mix(docs).select("id", "source", "size", "source_size", "target", "copies").collect()
    size, weight = Counter(), {s: w for s, w in zip(["s0", "s1", "s2", None], (5, 2, 1, 5))}
    for i, t, _, s, _ in invented_rows():
        size[s] += len((t or "").split())
    # Plain redistribution: cap whoever exceeds, share the rest again.
    total, capped = sum(size.values()), {}
    while True:
        free = {s: w for s, w in weight.items() if s not in capped}
        level = (total - sum(capped.values())) / sum(free.values())
        over = {s: 3 * size[s] for s, w in free.items() if w * level > 3 * size[s]}
        if not over:
            break
        capped |= over
    for r in rows:
        assert r.source_size == size[r.source]
        assert r.target == pytest.approx(capped.get(r.source, weight[r.source] * level))
        assert 0 <= r.copies <= 3


def test_mixing_makes_up_for_long_documents(spark):
    # Invented texts: every tenth one is a hundred times as long as its neighbours.
    rows = [(i, "word " * (3000 if i % 10 == 0 else 20 + i % 20), f"s{i % 3}") for i in range(900)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"))
    found = mixed.collect()
    assert len(found) == 3
    assert all(abs(r.taken - r.target) <= 100 for r in found)


def test_main_text_on_unseen_layouts():
    model, rng = main_text.trained_model(), random.Random(77)
    right = wrong = 0
    for _ in range(60):
        nodes = main_text.read_page(main_text.labelled_page(rng))
        found, _ = model.marginals(nodes, main_text.node_features(nodes))
        for node, p in zip(nodes, found):
            size = sum(len(t.strip()) for _, t in node.pieces)
            right, wrong = right + size * ((p > 0.5) == bool(node.truth)), wrong + size * ((p > 0.5) != bool(node.truth))
    assert right / (right + wrong) > 0.93
    page = "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<br>Three.<p>Four.</article><footer>&copy; us</footer>"
    assert main_text.main_text(page, model) == "A & B One two. Three. Four."
    assert main_text.main_text("", model) == ""


def test_main_text_of_short_and_unnamed_pages():
    model, long = main_text.trained_model(), "The river is long and cold in the winter months. " * 5
    menu, footer = "<nav><a href=/>Home</a><a href=/n>News</a></nav>", "<footer>All rights reserved</footer>"
    for page, expected in (
        (f"{menu}<article><p>The shop is closed on Monday.</p></article>{footer}", "The shop is closed on Monday."),
        (f"<html><body>{menu}<article>The shop is closed.</article>{footer}</body></html>", "The shop is closed."),
        (f"<div id=wrap><p>{long}</p><p>{long}</p></div>", f"{long}{long}".strip()),
        (f"<html><body><div id=wrap><p>{long}</p><p>{long}</p></div></body></html>", f"{long}{long}".strip()),
        ("<p>Hello there.</p>", "Hello there."),
        (f"{menu}{footer}", ""),
    ):
        assert main_text.main_text(page, model) == expected


def test_exact_main_text_of_unseen_pages():
    model, rng, exact = main_text.trained_model(), random.Random(78), 0
    for _ in range(200):
        page = main_text.labelled_page(rng)
        nodes = main_text.read_page(page)
        truth = sorted((place, text) for n in nodes if n.truth for place, text in n.pieces)
        kept = main_text.main_nodes(nodes, model)
        exact += "".join(t for _, t in truth).split() == "".join(
            t for _, t in sorted((place, text) for n, k in zip(nodes, kept) if k for place, text in n.pieces)).split()
    assert exact / 200 > 0.75


def test_tree_marginals_against_all_states():
    model = main_text.TreeModel()
    model.edge = np.array([[0.7, -0.4], [-1.1, 0.9]])
    parents, evidence = [-1, 0, 0, 1, 1, 2], [0.3, -0.8, 0.5, 1.2, -0.1, -0.6]
    model.weights |= {f"f{i}": e for i, e in enumerate(evidence)}
    weight = np.zeros((6, 2))
    for states in itertools.product((0, 1), repeat=6):
        w = np.exp(sum(e * s for e, s in zip(evidence, states)) + sum(model.edge[states[parents[i]], states[i]] for i in range(1, 6)))
        weight[range(6), states] += w
    found, _ = model.marginals([main_text.Node(p, "div", []) for p in parents], [[f"f{i}"] for i in range(6)])
    assert np.allclose(found, weight[:, 1] / weight.sum(axis=1))


def test_deeply_nested_pages():
    page = "<div>" * 100_000 + "</p>" * 100_000 + "x"
    assert len(main_text.read_page(page)) == 100_001


@pytest.mark.parametrize("head", ["<head><title>T</title>", "<html><head><meta charset=utf-8><noscript><img src=a></noscript><title>T</title>\n"])
def test_main_text_after_an_open_head(head):
    article = f"<article><h1>Stone</h1><p>{'The river is long and cold. ' * 8}</p></article>"
    whole = main_text.main_text(f"{head}</head><body>{article}</body>", main_text.trained_model())
    assert whole.startswith("Stone The river")
    assert main_text.main_text(head + article, main_text.trained_model()) == whole
    assert "Plain text" in [t.strip() for n in main_text.read_page(f"{head}Plain text") for _, t in n.pieces]


def test_licence_sentences_and_rules(spark):
    texts = [
        "Intro.\nLicensed under the Apache License, Version 2.0.\nMore.", "Released under the MIT License.", None, "", "No licence is named here.",
        "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.\nAll rights reserved.",
    ]
    found = licenses.scan(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")).orderBy("id").collect()
    assert [r.licenses for r in found] == [["Apache-2.0"], ["MIT"], [], [], [], ["GPL-3.0-only"], ["CC-BY-NC", "All-rights-reserved"]]


def test_common_licence_notices(spark):
    gpl = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful. See the
 * GNU General Public License for more details."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    cc = "Distributed under the Creative Commons {} 4.0 International License, which permits use."
    expected = {
        gpl: ["GPL-2.0-or-later"], gpl.replace("GNU General", "GNU Lesser General"): ["LGPL"], mpl: ["MPL-2.0"],
        gpl.replace("Foundation; either version 2", "Foundation, either version 3"): ["GPL-3.0-or-later"],
        cc.format("Attribution"): ["CC-BY"], cc.format("Attribution-NonCommercial"): ["CC-BY-NC"],
        cc.format("Attribution-NonCommercial-ShareAlike"): ["CC-BY-NC-SA"], cc.format("Attribution-NonCommercial-NoDerivatives"): ["CC-BY-NC-ND"],
        "Published under CC BY 4.0, which permits use.": ["CC-BY"], "Send it to me in cc by Monday.": [],
        "// SPDX-License-Identifier: MIT\nint main;": ["MIT"], "# SPDX-License-Identifier: GPL-2.0+ OR Apache-2.0": ["Apache-2.0", "GPL-2.0-or-later"],
        "SPDX-License-Identifier: CC-BY-SA-4.0": ["CC-BY-SA"],
    }
    rows = licenses.scan(spark.createDataFrame(list(enumerate(expected)), "id int, text string")).orderBy("id").collect()
    assert {r.text: r.licenses for r in rows} == expected


def test_text_scores_against_plain_counts(docs):
    rows = language_model.score_texts(docs.select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out"))).collect()
    tokens = {i: (t or "").lower().split() + ["\n"] for i, t, *_ in invented_rows()}
    counts = Counter(w for i, ws in tokens.items() if i % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    assert len(rows) == len(tokens)
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert r.base_score == pytest.approx(base) and r.n_tokens == len(words) and r.train_tokens == total
        assert r.n_known == sum(counts[w] > 0 for w in words) and r.score < 0


def test_scores_learn_word_order_of_many_words(spark):
    rng = random.Random(8)
    # Invented words: each of 6,000 words is always followed by one ending, of two that are equally frequent.
    follow = {f"w{i}x": f"{rng.randrange(10**6)}{rng.choice(('ing', 'ous'))}" for i in range(6000)}
    lines = [" ".join(f"{w} {follow[w]}" for w in rng.sample(sorted(follow), 300)) for _ in range(600)]
    docs = spark.createDataFrame([(i, t, i % 10 == 0) for i, t in enumerate(lines)], "doc_id long, text string, held_out boolean")
    rows = language_model.score_texts(docs).where("held_out").collect()
    gain = sum(r.score - r.base_score for r in rows) / sum(r.n_tokens for r in rows)
    assert gain > 0.06


def test_rare_words_are_scored_by_what_follows_them_without_sending_weights(spark):
    rng = random.Random(9)
    # Invented words: each of 3,000 words is always followed by one ending, of two that are equally frequent.
    follow = {f"v{i}x": f"{rng.randrange(10**6)}{rng.choice(('ing', 'ous'))}" for i in range(3000)}
    lines = [" ".join(f"{w} {follow[w]}" for w in rng.sample(sorted(follow), 300)) for _ in range(400)] + [" ", "V1x\x0bnew\x85word "]
    docs = spark.createDataFrame([(i, t, i % 10 == 0) for i, t in enumerate(lines)], "doc_id long, text string, held_out boolean")
    files = Path(work_dir(spark).removeprefix("file:"))
    before = sum(f.stat().st_size for f in files.rglob("*.parquet"))
    all_frequent = language_model.score_texts(docs).collect()
    assert sum(f.stat().st_size for f in files.rglob("*.parquet")) - before < sum(map(len, lines)) / 10
    rows = language_model.score_texts(docs, head=50).collect()
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score - r.base_score for r in held_out) / sum(r.n_tokens for r in held_out) > 0.06
    counts = {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, pytest.approx(r.base_score, rel=1e-9)) for r in all_frequent}
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows} == counts
    assert counts[400][0] == 1 and counts[401][0] == 3


@pytest.mark.parametrize("held_out", [False, True])
def test_text_ends_are_counted_where_other_words_are_more_frequent(spark, held_out):
    texts = ["a a b b b c", "b d"]
    docs = spark.createDataFrame([(i, t, held_out or i == 1) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    counts = Counter() if held_out else Counter(["a", "a", "b", "b", "b", "c", ""])
    for r in language_model.score_texts(docs, head=1).collect():
        words = [*texts[r.doc_id].split(), ""]
        base = sum(np.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_known, r.base_score) == (sum(counts[w] > 0 for w in words), pytest.approx(base))


def test_class_probabilities_sum_to_one():
    weights = np.random.default_rng(0).standard_normal((language_model.FEATURES * language_model.SLOTS, language_model.CLASSES)).astype("f4")
    slots = language_model.history_slots(np.arange(50) * 977, np.array([20, 30]))
    assert np.allclose(np.exp(language_model.class_scores(weights, slots)).sum(axis=1), 1, atol=1e-4)


def test_near_duplicates_hold_few_variants_at_once():
    lower = [np.array(simhash.masks(simhash.LOWER, 2 - k), np.uint64) for k in range(3)]
    prints = np.random.default_rng(4).integers(0, 2**64, simhash.HELD // len(lower[0]), np.uint64)
    tracemalloc.start()
    simhash._meetings(prints, prints * 0, np.zeros(len(prints), np.int64), lower, simhash.MAX_BITS)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64e6


def test_few_rows_are_joined_with_near_duplicates_to_drop(spark):
    ids = spark.range(0, 200_000, 10)
    doubtful = spark.range(-5, 200_000).where(simhash.maybe_among(ids)(F.col("id")))
    assert doubtful.join(ids, "id").count() == 20_000
    assert doubtful.count() < 30_000
    assert spark.range(50).where(simhash.maybe_among(ids.limit(0))(F.col("id"))).count() == 0


def test_tokenizer_memory_is_bounded_and_keeps_frequent_words(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 1000)
    words = packing.WordTokenizer(packing.default_tokenizer())
    text = " ".join(f"{a}{b}" for a, b in itertools.product("river stone cloud".split(), range(1200))).encode()
    first = words.ids(b"green house")
    for at in range(0, len(text), 2000):
        words.ids(text[at : at + 2000])
    assert b"green" in words.known and words.ids(b"green house") == first
    assert len(words.known) <= 1000 and len(words.parts) <= 1000


def test_personal_data_patterns_and_segments():
    text = "mail a.b@c.example.org, ip 10.0.0.255 not 10.0.0.256; card 4242-4242-4242-4242; call +1 (555) 010-9999."  # made-up values
    spans = personal_data.pattern_spans(text)
    assert [(k, text[s:e]) for s, k, e in spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4242-4242-4242-4242"), ("phone", "+1 (555) 010-9999")]
    model, rng = personal_data.trained_model(), random.Random(99)
    found = real = wrong = 0
    for _ in range(150):
        chunks, truth = personal_data.labelled_line(rng)
        best = set(model.best(chunks))
        found, real, wrong = found + len(best & truth), real + len(truth), wrong + len(best - truth)
    assert found / real > 0.9 and wrong / real < 0.1
    assert personal_data.mask_text("call (555) 010-9999 now", model) == "call <phone> now"
    assert personal_data.pattern_spans("1" * 200_000) == []


def test_nearest_vectors_against_all(spark):
    points = np.random.default_rng(1).standard_normal((900, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.search(table, table.where("vec_id % 20 = 0"), 10).collect()
    hits = 0
    for q in range(0, 900, 20):
        score = points @ points[q]
        score[q] = -np.inf
        hits += len(set(np.argsort(-score)[:10].tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert hits / (45 * 10) >= 0.9
    assert {r.query_id for r in found} == set(range(0, 900, 20)) and {r["rank"] for r in found} == set(range(1, 11))


def test_nearest_vectors_among_many_copies(spark):
    points = np.random.default_rng(2).standard_normal((3000, 16))
    points[::3] = 3 * points[0]
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(6, points[6].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.search(table, table.where("vec_id in (0, 9, 2997)"), 10).collect()
    ids = {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (0, 9, 2997)}
    assert ids[0] == [3, 6, 6, 9, 12, 15, 18, 21, 24, 27]
    assert ids[9] == [0, 3, 6, 6, 12, 15, 18, 21, 24, 27]
    assert ids[2997] == [0, 3, 6, 6, 9, 12, 15, 18, 21, 24]


def test_nearest_vectors_of_two_lengths(spark):
    draw = np.random.default_rng(4).standard_normal
    points = [draw(8 if i % 4 else 5) for i in range(200)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest.search(table, table.where("vec_id in (4, 5)"), 3).collect()
    for q in (4, 5):
        same = [i for i, v in enumerate(points) if len(v) == len(points[q]) and i != q]
        best = sorted(same, key=lambda i: -(points[i] @ points[q]))[:3]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == best


def test_simhash_components_against_all_pairs(spark, docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == 60
    prints = {r.id: r.fp & (2**64 - 1) for r in rows}
    words = (invented_rows()[10][1]).split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    assert prints[10] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[a] == root[b] for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4):
            break
    assert {r.id: r.component_id for r in rows} == root


def test_close_fingerprints_are_all_linked(spark):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(40)]
    close = [x ^ sum(1 << b for b in rng.sample(range(64), 4)) for x in base]
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in base + close]
    links = simhash.components(simhash.close_links(spark.createDataFrame(signed, "fp long"))).collect()
    root = {r.node: r.root for r in links}
    assert all(root.get(a[0], a[0]) == root.get(b[0], b[0]) for a, b in zip(signed[:40], signed[40:]))


def test_vector_links_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    points = rng.standard_normal((300, 24)).astype("f4")
    points[100:160] = points[0] + 0.05 * rng.standard_normal((60, 24))
    points[200:220] = points[1]
    rows = [(i, v.tolist()) for i, v in enumerate(points)] + [(900, None), (901, [0.0] * 24)]
    got = {r.id: r for r in vector_duplicates.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = nearest.directions(points)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert len(got) == 302 and got[900].n_links == got[901].n_links == 0
    assert [got[i].n_links for i in range(300)] == links.tolist()
    assert {got[i].component_id for i in range(100, 160)} == {0} and {got[i].component_id for i in range(200, 220)} == {1}


def test_toxicity_on_held_out_texts():
    rng = random.Random(8)
    make = lambda bad: " ".join(rng.choices(WORDS, k=40) + rng.choices(["nastyone", "nastytwo"], k=bad)).encode()  # made-up insults
    train = [(make(k % 4), k % 4) for k in range(400)]
    slots = [sorted({f for w in toxicity.distinct_words(t) for f in toxicity.word_features(w)}) for t, _ in train]
    model = toxicity.fit(slots, np.array([int(g > 0) for _, g in train]), 2)
    assert all((model.severity(make(k % 2)) >= 0.5) == bool(k % 2) for k in range(100))
    assert list(model.thresholds) == sorted(model.thresholds)
    assert toxicity.fit([], np.array([])).severity(b"anything") < 0.01


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).collect()
    for i, text, *_ in invented_rows():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for window in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == window), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= packing.WINDOW


def test_word_ids_equal_whole_text_ids():
    from tokenizers import Tokenizer

    plain, own = Tokenizer.from_file(packing.default_tokenizer()), packing.WordTokenizer(packing.default_tokenizer())
    for text in ("It's  A test x", "é ́a <|endoftext|>b <|end of", "ΑΣ Σ　日本 1234", "a\x1cb\x85c", "DON'T ...'s ÉTÉ½x²9÷ß a\xa0b"):
        assert np.frombuffer(own.ids(text.encode()), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_pipeline_stages_keep_clean_documents(spark, docs, tmp_path):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for table in (docs, docs.limit(0)):
        rows = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = corpus_pipeline.written(stage(spark, rows, str(tmp_path)), "test")
            assert rows.columns == docs.columns
            if name == "toxicity":
                assert rows.count() == table.count()
        assert (corpus_pipeline.pack_windows(spark, rows, str(tmp_path)).count() > 0) == (rows.count() > 0)
