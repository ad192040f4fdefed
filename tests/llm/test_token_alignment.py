"""Token alignment against all pairs of tokens and plain counting, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from touchline.llm import token_alignment as ta

FOLDER = os.environ.get("TOKENIZER_DIR", "")
TEXTS = [
    "The table is green.", "The  tables\nare green , aren't they?", "Où est la çédille? 漢字 🙂🙂", "<|endoftext|> <s> </s>",
    "", None, " ", "a▁b", "x" * 3000, "=-" * 900, "The table is green.", "tab\tand\x00nul", "\n\n  end  ", "word " * 4000,
]


@lru_cache
def other_form():
    """The first vocabulary in another library's form."""
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def plain_groups(text: str) -> list[tuple]:
    """Tokens as the vocabularies' own libraries give them, cut wherever both end."""
    first, known = other_form(), ta.word_aligner(FOLDER).known
    a, b = first.encode(" " + text, add_special_tokens=False).ids, known.second.encode(text)
    bytes_of = lambda i: known.first.decode_single_token_bytes(i)
    if not text or b"".join(map(bytes_of, a)) != (" " + text).encode() or b"".join(known.second_bytes[i] for i in b) != (" " + text).encode():
        return []
    ends_a = np.cumsum([len(bytes_of(i)) for i in a]).tolist()
    ends_b = np.cumsum([len(known.second_bytes[i]) for i in b]).tolist()
    groups, at_a, at_b = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((a[at_a:to_a], b[at_b:to_b]))
        at_a, at_b = to_a, to_b
    return groups


@pytest.mark.parametrize("block,listed", [(3_000_000, 4096), (50, 2)])
def test_links_equal_all_pairs(spark, monkeypatch, block, listed):
    monkeypatch.setattr(ta, "BLOCK_LINKS", block)
    monkeypatch.setattr(ta, "LISTED", listed)
    links = [Counter((x, y) for a, b in plain_groups(t or "") for x in a for y in b) for t in TEXTS]
    total = Counter(link for found in links for link in found)
    most = Counter()
    for (a, _), n in total.items():
        most[a] = max(most[a], n)
    expected = []
    for i, (text, found) in enumerate(zip(TEXTS, links)):
        groups = plain_groups(text or "")
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        expected.append((
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
            sum(n for link, n in found.items() if total[link] == most[link[0]]), sum(n * total[link] for link, n in found.items()),
            hashlib.sha256(shown.encode()).hexdigest() if groups else "",
        ))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, block long")
    assert sorted(map(tuple, ta.token_links(docs, FOLDER).collect())) == expected
    assert ta.token_links(docs.limit(0), FOLDER).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, 60)), st.sets(st.integers(0, 60)))
def test_galloping_finds_all_common_values(a, b):
    a, b = sorted(a), sorted(b)
    in_a, in_b = ta.common_ends(a, b)
    assert [a[i] for i in in_a] == [b[i] for i in in_b] == sorted(set(a) & set(b))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=" \n\t\x1c\xa0ab'sé1.▁漢<>|", max_size=40) | st.text(max_size=40), st.sampled_from([3, 1 << 20]))
def test_word_by_word_equals_whole_texts(text, piece):
    aligner, size = ta.WordAligner(ta.word_aligner(FOLDER).known), ta.PIECE
    ta.PIECE = piece
    try:
        found, links = aligner.document(text)
    finally:
        ta.PIECE = size
    groups = plain_groups(text)
    shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    assert found["groups_sha256"] == (hashlib.sha256(shown.encode()).hexdigest() if groups else "")
    pairs = Counter(x << 32 | y for a, b in groups for x in a for y in b)
    assert dict(zip(links.links.tolist(), links.times.tolist())) == pairs
    assert (found["n_groups"], found["n_links"]) == (len(groups), sum(pairs.values()))


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_both_forms_of_the_first_vocabulary_agree(text):
    assert ta.word_aligner(FOLDER).known.first.encode_ordinary(text) == other_form().encode(text, add_special_tokens=False).ids
