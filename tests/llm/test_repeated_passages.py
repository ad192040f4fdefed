"""Repeated passages against a plain search for every window, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm import repeated_passages as rp


def plain(rows: list[tuple]) -> list[tuple]:
    """Every window looked up in a dictionary of first documents."""
    first = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - 12 if doc is not None else 0):
            key = tuple(words[i : i + 13])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 12 if doc is not None else 0):
            if first[tuple(words[i : i + 13])] < doc:
                gone |= set(range(i, i + 13))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((doc, len(words), len(gone), kept))
    return out


def test_words_lost_equal_a_plain_search(spark):
    rng = random.Random(8)
    words = [f"w{i}é" for i in range(400)]
    said = lambda n: [rng.choice(words) for _ in range(n)]
    common, long_one = said(13), said(300)
    texts = []
    for i in range(80):
        text = said(rng.randint(0, 60))
        if i % 3 == 0:
            text += common + said(rng.randint(0, 5))
        if i % 4 == 0:
            a = rng.randint(0, 250)
            text += long_one[a : a + rng.randint(5, 300)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(text))
    texts += [texts[0], texts[3], "so " * 500, "so " * 40, "a b " * 60, "b a " * 30, "", None, "one\xa0word", " \x0b "]
    rows = [(i * 7 % 97, t) for i, t in enumerate(texts)]
    rows += [(rows[4][0], texts[8]), rows[12], rows[12], (None, texts[0]), (None, texts[0])]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, doc long, copy string")
    found = [tuple(r) for r in rp.without_repeats(docs).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(found, key=key) == sorted(plain(rows), key=key)
    assert rp.without_repeats(docs.limit(0)).collect() == []


@settings(max_examples=50, deadline=None)
@given(st.text(alphabet="ab \n\t\x1fé", max_size=80), st.integers(1, 9))
def test_word_hashes_do_not_depend_on_pieces(text, piece):
    raw, whole = text.encode(), rp.word_hashes(text.encode(), rp.BASES[0])
    size, rp.PIECE = rp.PIECE, piece
    try:
        assert np.array_equal(rp.word_hashes(raw, rp.BASES[0]), whole)
    finally:
        rp.PIECE = size
    words = raw.split()
    assert len(whole) == len(words) and len(set(whole.tolist())) == len(set(words))


def test_anchor_is_the_smallest_hash_within_the_window():
    words = rp.word_hashes(b" ".join(b"%d" % (i % 7) for i in range(50)), rp.BASES[0])
    four = rp.grams(words, 4)
    assert rp.anchors(words).tolist() == [four[i : i + 10].min() for i in range(38)]
    assert len(rp.anchors(words[:12])) == 0 and len(rp.anchors(words[:13])) == 1
