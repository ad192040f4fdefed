"""Removing passages that an earlier document already holds, by a De Bruijn graph of words.

Thirteen words in a row are an edge of the graph, from their first twelve words to their
last twelve.  An edge that starts in several documents is repeated; its source is its
place in the document with the smallest id.  Repeated edges that follow each other both
in a document and at their source form a path without branches, which is one long
repeated passage, and every later document loses the words of its paths.

Most edges occur once, so they are not shuffled.  Of each edge, the four words with the
smallest hash are its anchor.  Equal edges have equal anchors, neighbours mostly share
theirs, and only edges whose anchor lies in several texts are compared.  A text given
several times is a single path from its first edge to its last, so its edges are sent once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import as_bytes, table, written

WINDOW, ANCHOR = 13, 4
#: Odd multipliers of the two independent word hashes, and of the hash over several words.
BASES, STEP = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), 0xD6E8FEB86659FD93
#: Bytes of text hashed at once; a single longer word is hashed whole.
PIECE = 1 << 21


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse, modulo 2**64."""
    factors = np.repeat(np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64), size, axis=1)
    factors[:, 0] = 1
    return tuple(np.multiply.accumulate(factors, axis=1))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(STEP)
    return values ^ (values >> np.uint64(29))


def word_places(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of anything but ASCII white space."""
    space = np.ones(len(raw) + 2, bool)
    space[1:-1] = (raw == 32) | ((raw >= 9) & (raw <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, base: int) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text, in order."""
    found, at = [], 0
    while at < len(text):
        to = at + PIECE
        while to < len(text) and text[to] not in b" \t\n\v\f\r":
            to += 1
        raw = np.frombuffer(text[at:to], np.uint8)
        starts, ends = word_places(raw)
        power, inverse = _powers(base, 1 << max(16, len(raw).bit_length()))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * power[: len(raw)], out=sums[1:])
        found.append(_mixed((sums[ends] - sums[starts]) * inverse[starts]))
        at = to
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` words in a row."""
    count = max(0, len(words) - n + 1)
    out = np.zeros(count, np.uint64)
    for i in range(n if count else 0):
        out = out * np.uint64(STEP) + words[i : i + count]
    return _mixed(out)


def anchors(words: np.ndarray) -> np.ndarray:
    """Each edge's anchor: the smallest hash of four words in a row among its thirteen."""
    least, width = grams(words, ANCHOR), 1
    wanted = WINDOW - ANCHOR + 1
    while width < wanted and len(least):
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)


def _joined(parts: list[tuple], names: str) -> pa.RecordBatch:
    kinds = [np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in range(len(names.split()))]
    return pa.RecordBatch.from_arrays([pa.array(k.view(np.int64)) for k in kinds], names.split())


def _grouped(rows: Iterator[tuple], make, names: str, most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Batches of the columns that ``make`` gives for each row."""
    parts, held = [], 0
    for row in rows:
        parts.append(make(*row))
        held += len(parts[-1][0])
        if held >= most:
            yield _joined(parts, names)
            parts, held = [], 0
    yield _joined(parts, names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.columns)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def make(doc, copy, text):
        found = anchors(word_hashes(as_bytes(text), BASES[0]))
        found = np.unique(found[_starts(found)])
        return np.full(len(found), doc.as_py()), np.full(len(found), copy.as_py()), found

    return _grouped(_rows(batches), make, "doc copy anchor")


def _edge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def make(doc, copy, _, text, shared):
        raw = as_bytes(text)
        words = word_hashes(raw, BASES[0])
        open_ = np.flatnonzero(np.isin(anchors(words), shared.values.to_numpy().view(np.uint64)))
        edges = grams(words, WINDOW)[open_]
        # An edge that follows itself, as in one word said again and again, is sent once with its length.
        new = np.flatnonzero(np.r_[True, (edges[1:] != edges[:-1]) | (np.diff(open_) != 1)]) if len(edges) else open_
        check = grams(word_hashes(raw, BASES[1]), WINDOW)[open_[new]]
        times = np.diff(np.r_[new, len(edges)])
        same = lambda value: np.full(len(new), value.as_py())
        return same(doc), same(copy), open_[new], times, edges[new], check >> np.uint64(32)

    return _grouped(_rows(batches), make, "doc copy at times edge check")


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and whole texts.  ``copy`` tells rows apart that share an id; neither key is ever null, so joins keep all rows."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    doc = F.col(id_col).cast("long")
    return docs.select(F.coalesce(doc, F.lit(0)).alias("doc"), F.xxhash64(doc.isNull(), text).alias("copy"), doc.alias("id"), text.alias("text"))


def later_copies(texts: DataFrame) -> DataFrame:
    """``doc, copy`` of every text that an earlier document has word for word."""
    digests = texts.where("id is not null").select("doc", "copy", F.md5("text").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return digests.join(first, "digest").where("doc > first").select("doc", "copy")


def repeated_edges(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """Edges that start in an earlier document too: ``doc, copy, at, times`` and their source ``from_doc, from_at``.

    The texts of ``copies`` are left out.
    """
    known = texts.where("id is not null").select("doc", "copy", "text")
    by_anchor = Window.partitionBy("anchor")
    shared = (
        known.mapInArrow(_anchor_rows, "doc long, copy long, anchor long")
        .withColumn("several", F.min("copy").over(by_anchor) < F.max("copy").over(by_anchor)).where("several")
        .groupBy("doc", "copy").agg(F.collect_list("anchor").alias("shared"))
        .join(copies, ["doc", "copy"], "left_anti")
    )
    edges = texts.join(shared, ["doc", "copy"]).mapInArrow(
        _edge_rows, "doc long, copy long, at long, times long, edge long, check long"
    )
    first = Window.partitionBy("edge").orderBy("doc", "at")
    sourced = edges.select(
        "*", *[F.first(c).over(first).alias(f"from_{c}") for c in ("doc", "at", "check")]
    )
    return sourced.where("from_doc < doc and from_check = check").select("doc", "copy", "at", "times", "from_doc", "from_at")


def passages(edges: DataFrame) -> DataFrame:
    """Paths without branches: each document's passages ``at, words`` with their source.

    An edge extends the path before it where it comes next both in its document and at the source.
    """
    in_order = Window.partitionBy("doc", "copy").orderBy("at")
    end = F.lag(F.col("at") + F.col("times")).over(in_order)
    source = F.lag(F.struct("from_doc", (F.col("from_at") + F.col("times")).alias("from_at"))).over(in_order)
    follows = (end == F.col("at")) & (source == F.struct("from_doc", "from_at"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    numbered = edges.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("path", F.sum("new").over(so_far))
    return numbered.groupBy("doc", "copy", "path").agg(
        F.min("at").alias("at"), (F.sum("times") + WINDOW - 1).alias("words"),
        F.min("from_doc").alias("from_doc"), F.min("from_at").alias("from_at"),
    )


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, text, spans in zip(*batch.columns):
            words = as_bytes(text).split()
            gone = np.zeros(len(words), bool)
            for span in (spans.as_py() or ()) if len(words) >= WINDOW else ():
                gone[span["at"] : span["at"] + span["words"]] = True
            left = [words[i] for i in np.flatnonzero(~gone)] if gone.any() else words
            out.append((doc.as_py(), len(words), len(words) - len(left), b" ".join(left).decode()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.large_string()))],
            ["id", "n_words", "n_removed", "kept"],
        )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's ``id``, ``n_words``, ``n_removed`` and ``kept``: its remaining words, joined by one space.

    Passages are judged on the texts as given.  Null texts have no words.  Rows with one id
    are one document and don't lose words to each other; rows without an id have no place in
    the order, so they neither lose words nor make others lose any.  Further columns are ignored.
    """
    texts = _texts(docs, id_col, text_col)
    copies = written(later_copies(texts), "text-copies")
    whole = copies.select("doc", "copy", F.lit(0).cast("long").alias("at"), F.lit(1 << 62).alias("words"))
    found = passages(repeated_edges(texts, copies)).select(*whole.columns).unionByName(whole)
    spans = found.groupBy("doc", "copy").agg(F.collect_set(F.struct("at", "words")).alias("spans"))
    return texts.join(spans, ["doc", "copy"], "left").select("id", "text", "spans").mapInArrow(
        _kept, "id long, n_words long, n_removed long, kept string"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, the words it loses to earlier documents, and a digest of what is left."""
    return without_repeats(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
