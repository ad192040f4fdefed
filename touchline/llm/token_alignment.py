"""Which tokens of two vocabularies stand for the same stretch of text.

Both tokenisations of a text cover the same bytes.  Wherever a token ends in both, the
text is cut; the tokens between two cuts are a group, and each of its tokens of one
vocabulary is linked with each of the other.  Common ends are found by a galloping
search: the shorter list of ends leads through the longer one, in doubling steps and
then by halving.

How many documents hold a link says how reliable it is.  Documents are worked on in
blocks.  A block sends each of its distinct links once, with a count, and gets back how
often they occur in all documents.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import as_bytes, table, written

#: How the first vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FIRST_FILE, SECOND_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: Distinct links of documents, added up, after which a block is full.
BLOCK_LINKS = 3_000_000
#: Words a Python worker remembers, and characters of a text worked on at once.
REMEMBERED, PIECE = 800_000, 1 << 20
#: Bits of a first token's id, and new words aligned at once, whose numbers fit above them.
TOKEN_BITS, NEW_WORDS = 18, 1 << 13
#: A space after anything but white space starts a word; one after white space does not.
WORD_START, WIDE_SPACE = re.compile(r"(?<=\S)(?= )"), re.compile(r"\s ")
#: Links of one group up to which they are listed one by one; larger groups are listed by distinct tokens.
LISTED = 4096

DOC_FIELDS = [
    ("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("codes", pa.binary()), ("times", pa.binary()),
    ("links", pa.list_(pa.int64())), ("docs", pa.list_(pa.int32())),
]
DOC_SCHEMA = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "codes binary, times binary, links array<long>, docs array<int>"
)
RESULT_FIELDS = [(n, pa.string() if n == "groups_sha256" else pa.int64()) for n in (
    "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")]
RESULT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


class Vocabularies:
    """Two tokenizers with the bytes of each of their tokens."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, FIRST_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, SECOND_FILE))
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.space = self.second.piece_to_id("▁")
        self.first_length = np.zeros(max(ranks.values()) + 1, np.int64)
        self.second_length = np.array([len(b) for b in self.second_bytes])
        for token, rank in ranks.items():
            self.first_length[rank] = len(token)
        # Each id as text with what may follow it: inside a list, and at the end of one.
        sizes = (len(self.first_length), b",|"), (len(pieces), b",;")
        self.written = [b"%d%c" % (i, end) for n, ends in sizes for end in ends for i in range(n)]

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both vocabularies for a space and the text; none where either does not give the text back."""
        a, b = self.first.encode_ordinary(" " + text), self.second.encode(text) if text else [self.space]
        whole, known = (" " + text).encode(), self.second_bytes
        if b"".join([known[i] for i in b]) != whole or self.first.decode_bytes(a) != whole:
            return None
        return np.array(a, np.int64), np.array(b, np.int64)


@lru_cache(maxsize=1)
def word_aligner(folder: str) -> WordAligner:
    """The aligner that all tasks of a Python worker share, with the words it remembers."""
    return WordAligner(Vocabularies(folder))


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Ranks in both ascending lists of the values that they share."""
    short, long = (a, b) if len(a) <= len(b) else (b, a)
    at, n, in_short, in_long = 0, len(long), [], []
    for rank, end in enumerate(short):
        if at < n and long[at] < end:
            step = 1
            while at + step < n and long[at + step] < end:
                step *= 2
            at = bisect_left(long, end, at + step // 2 + 1, at + step) if at + step < n else bisect_left(long, end, at + step // 2 + 1)
        if at == n:
            break
        if long[at] == end:
            in_short.append(rank)
            in_long.append(at)
            at += 1
    return (in_short, in_long) if short is a else (in_long, in_short)


class Links(NamedTuple):
    """Distinct ``links`` and how often each occurs; a link is ``a << 32 | b``."""

    links: np.ndarray
    times: np.ndarray


def links_of(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> Links:
    """All links of groups that hold ``in_a`` and ``in_b`` tokens each."""
    large = in_a * in_b > LISTED
    end_a, end_b = np.cumsum(in_a), np.cumsum(in_b)
    # Each a token meets all b tokens of its group.
    partners = np.repeat(np.where(large, 0, in_b), in_a)
    first_b = np.repeat(end_b - in_b, in_a)
    of_b = b[np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners - first_b, partners)]
    links, times = np.unique(np.repeat(a, partners) << 32 | of_b, return_counts=True)
    for g in np.flatnonzero(large):
        ids_a, times_a = np.unique(a[end_a[g] - in_a[g] : end_a[g]], return_counts=True)
        ids_b, times_b = np.unique(b[end_b[g] - in_b[g] : end_b[g]], return_counts=True)
        every = np.r_[links, (ids_a[:, None] << 32 | ids_b).ravel()]
        links, times = _added(every, np.r_[times, np.outer(times_a, times_b).ravel()])
    return Links(links, times)


def _added(links: np.ndarray, times: np.ndarray) -> Links:
    """Equal links made one."""
    distinct, back = np.unique(links, return_inverse=True)
    return Links(distinct, np.bincount(back, times, len(distinct)).astype(np.int64))


def groups_texts(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray, known: Vocabularies) -> list[bytes]:
    """The tokens of ``a1,a2|b1;a3|b2,b3;``, each with the sign after it."""
    sizes = len(known.first_length), len(known.second_length)
    order = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[np.cumsum(in_a) - 1] = last_b[np.cumsum(in_b) - 1] = True
    order[np.arange(len(a)) + np.repeat(np.cumsum(in_b) - in_b, in_a)] = a + last_a * sizes[0]
    order[np.arange(len(b)) + np.repeat(np.cumsum(in_a), in_b)] = b + last_b * sizes[1] + 2 * sizes[0]
    texts = known.written
    return [texts[i] for i in order.tolist()]


class WordAligner:
    """Aligns whole texts word by word, each distinct word once.

    Neither vocabulary has a token with a space after another character, so no token and no
    group reaches from one word into the next.  A word here is what stands between two such spaces.
    """

    def __init__(self, known: Vocabularies):
        self.known = known
        self.forget()

    def forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.texts: list[bytes] = []
        #: Per word: tokens of both kinds, groups, and whether it has tokens at all.
        self.sizes = np.zeros((4, 1 << 12), np.int64)
        self.starts = np.zeros((1 << 12) + 1, np.int64)
        self.links, self.times = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def _add(self, words: list[str], texts: list[bytes], sizes: np.ndarray, ends: np.ndarray, found: Links) -> None:
        at, n = len(self.texts), len(words)
        while at + n > self.sizes.shape[1]:
            self.sizes = np.concatenate([self.sizes, np.zeros_like(self.sizes)], axis=1)
            self.starts = np.concatenate([self.starts, np.zeros(len(self.starts) - 1, np.int64)])
        held = self.starts[at]
        while held + len(found.links) > len(self.links):
            self.links, self.times = (np.concatenate([x, np.zeros_like(x)]) for x in (self.links, self.times))
        self.codes.update(zip(words, range(at, at + n)))
        self.texts += texts
        self.sizes[:, at : at + n] = sizes
        self.starts[at + 1 : at + n + 1] = held + ends
        self.links[held : held + len(found.links)], self.times[held : held + len(found.links)] = found

    def learn(self, words: list[str]) -> None:
        """Aligns new words, put together as one text; words that end in white space are aligned alone."""
        together = [w for w in words if w and not w[-1].isspace()]
        if len(together) < len(words):
            for word in words:
                if not word or word[-1].isspace():
                    self._align([word])
        for at in range(0, len(together), NEW_WORDS):
            self._align(together[at : at + NEW_WORDS])

    def _align(self, words: list[str]) -> None:
        ids = self.known.ids(" ".join(words))
        if ids is None and len(words) > 1:
            half = len(words) // 2
            self._align(words[:half])
            self._align(words[half:])
            return
        if ids is None:
            self._add(words, [b""], np.zeros((4, 1), np.int64), np.zeros(1, np.int64), Links(*np.zeros((2, 0), np.int64)))
            return
        a, b = ids
        bytes_a, bytes_b = np.cumsum(self.known.first_length[a]), np.cumsum(self.known.second_length[b])
        end_a, end_b = (np.array(r, np.int64) + 1 for r in common_ends(bytes_a.tolist(), bytes_b.tolist()))
        in_a, in_b = np.diff(end_a, prepend=0), np.diff(end_b, prepend=0)
        word_ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cut_a, cut_b, cut_g = (np.searchsorted(x, word_ends) + 1 for x in (bytes_a, bytes_b, bytes_a[end_a - 1]))
        sizes = [np.diff(c, prepend=0) for c in (cut_a, cut_b, cut_g)]
        # A word's number above its tokens keeps the links of different words apart.
        marked = links_of(np.repeat(np.arange(len(words)), sizes[0]) << TOKEN_BITS | a, b, in_a, in_b)
        ends = np.searchsorted(marked.links >> (32 + TOKEN_BITS), np.arange(len(words)), "right")
        links = Links(marked.links & ((1 << 32 + TOKEN_BITS) - 1), marked.times)
        texts = groups_texts(a, b, in_a, in_b, self.known)
        cuts = np.r_[0, cut_a + cut_b].tolist()
        texts = [b"".join(texts[i:j]) for i, j in zip(cuts, cuts[1:])]
        self._add(words, texts, np.array([*sizes, np.ones(len(words), np.int64)]), ends, links)

    def document(self, text: str) -> tuple[dict, Links]:
        """A text's counts and digest, and its links."""
        if len(self.codes) > REMEMBERED:
            self.forget()
        digest, found = hashlib.sha256(), []
        last = b""
        for piece in pieces(text):
            words = words_of(piece)
            try:
                codes = [self.codes[w] for w in words]
            except KeyError:
                self.learn([w for w in dict.fromkeys(words) if w not in self.codes])
                codes = [self.codes[w] for w in words]
            joined = b"".join([self.texts[c] for c in codes])
            digest.update(last + joined[:-1])
            last = joined[-1:]
            found.append(np.array(codes, np.int64))
        codes, count = np.unique(np.concatenate(found) if found else np.empty(0, np.int64), return_counts=True)
        sizes = self.sizes[:, codes]
        if not len(codes) or not sizes[3].all():
            return {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": ""}, Links(*np.zeros((2, 0), np.int64))
        starts = self.starts[codes]
        held = self.starts[codes + 1] - starts
        at = np.arange(held.sum()) + np.repeat(starts - np.cumsum(held) + held, held)
        links = _added(self.links[at], self.times[at] * np.repeat(count, held))
        n_a, n_b, n_groups = (int(x) for x in sizes[:3] @ count)
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": int(links.times.sum()),
                "groups_sha256": digest.hexdigest()}, links


def pieces(text: str) -> Iterator[str]:
    """The text with a space before it, in pieces that end where a word ends."""
    at, text = 0, " " + text if text else ""
    while at < len(text):
        cut = WORD_START.search(text, at + PIECE)
        to = cut.start() if cut else len(text)
        yield text[at:to]
        at = to


def words_of(piece: str) -> list[str]:
    """The piece's words without the space that each begins with."""
    if WIDE_SPACE.search(piece):
        return [w[1:] for w in WORD_START.split(piece)]
    return piece[1:].split(" ")


def _record(rows: list[dict], fields: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in fields], [n for n, _ in fields])


def _block(number: int, rows: list[dict], found: list[Links]) -> pa.RecordBatch:
    """A block's documents, which name links by their place among the block's, and one row of its links."""
    every = np.concatenate([f.links for f in found])
    links, places, docs = np.unique(every, return_inverse=True, return_counts=True)
    at = 0
    for row, f in zip(rows, found):
        row |= {"block": number, "codes": places[at : at + len(f.links)].astype("<u4").tobytes(),
                "times": f.times.astype("<u4").tobytes()}
        at += len(f.links)
    return _record([*rows, {"block": number, "links": links, "docs": docs.astype(np.int32)}], DOC_FIELDS)


def aligned_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Both tokenisations of every ``id, text`` row, aligned, in blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = word_aligner(folder)
        number, held, rows, found = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in batches:
            for doc, text in zip(*batch.columns):
                row, links = aligner.document(as_bytes(text).decode())
                rows.append(row | {"doc_id": doc.as_py()})
                found.append(links)
                held += len(links.links)
                if held >= BLOCK_LINKS:
                    yield _block(number, rows, found)
                    number, held, rows, found = number + 1, 0, [], []
        if rows:
            yield _block(number, rows, found)

    return docs.mapInArrow(run, DOC_SCHEMA)


def _summed(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Adds up the counts of each document's links."""
    count = counts.sort_by("link")
    total, best = count["n_docs"].to_numpy(), count["best"].to_numpy()
    rows = docs.to_pylist()
    for row in rows:
        codes, times = (np.frombuffer(row[c], "<u4").astype(np.int64) for c in ("codes", "times"))
        row |= {"n_best": int(times[best[codes]].sum()), "count_sum": int((times * total[codes]).sum())}
    return pa.Table.from_batches([_record(rows, RESULT_FIELDS)])


def token_links(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: tokens ``n_a, n_b``, groups, links, and how common its links are in all rows.

    ``n_best`` counts links that no other link of the same first token surpasses in documents;
    ``count_sum`` adds up the documents of all links.  Null and empty texts, and texts that a
    vocabulary does not give back byte for byte, have no tokens and only zeros.  Each row
    counts as a document, also if ids repeat.  Further columns are ignored.
    """
    blocks = written(aligned_blocks(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), folder), "token-links")
    listed = blocks.where("links is not null").select("block", F.explode(F.arrays_zip("links", "docs")).alias("l")).select(
        "block", F.col("l.links").alias("link"), F.col("l.docs").alias("docs")
    )
    total = written(listed.groupBy("link").agg(F.sum("docs").alias("n_docs")), "token-links")
    first = F.shiftright("link", 32).alias("a")
    most = total.groupBy(first).agg(F.max("n_docs").alias("most"))
    known = total.withColumn("a", F.shiftright("link", 32)).join(most, "a").select("link", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))
    counts = listed.select(F.col("block").alias("wanted_by"), "link").join(known, "link")
    kept = blocks.where("links is null").drop("links", "docs")
    return kept.groupBy("block").cogroup(counts.groupBy("wanted_by")).applyInArrow(_summed, RESULT_SCHEMA)


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Token links of all documents; the vocabularies lie in the folder that ``TOKENIZER_DIR`` names."""
    return token_links(table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
