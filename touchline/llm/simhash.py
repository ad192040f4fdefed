"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most ``2 r`` bits have a value between them
that is within ``r`` bits of both.  So every distinct fingerprint emits all its
variants within ``r`` bits, equal variants meet in one task, and whatever meets
is a link.  No close pair is missed.

The variants are dealt out by their upper 16 bits: only the variants of that part
are shuffled, and the task that receives one enumerates the lower bits.  That
moves about a fifteenth of the variants and gives the same meetings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import as_bytes, by_batch, components, local_roots, runs, table, written

SHINGLE_WORDS = 4
MAX_BITS = 4
UPPER, LOWER = 16, 48
#: Rows of upper variants that one task sorts, and variants that it holds at once.
TASK_ROWS, HELD = 4_000_000, 500_000
#: Most bits (8 MB) of the filter that tells which rows can be near duplicates to drop.
FILTER_BITS = 1 << 26


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; a text without words gives zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.r_[0, ends[: n - 1] + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends[-n:].tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fp`` (the fingerprint as a signed long) of every row; null texts count as empty."""

    def of(batch: dict) -> dict:
        prints = np.array([fingerprint(as_bytes(t), shingle) for t in batch["text"]], np.uint64)
        return {"id": batch["id"], "fp": prints.view(np.int64)}

    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return by_batch(narrow, of, "id long, fp long")


def masks(bits: int, most: int) -> list[int]:
    """All values of ``bits`` bits with at most ``most`` ones."""
    return [sum(1 << i for i in c) for k in range(most + 1) for c in combinations(range(bits), k)]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that join every pair of distinct ``fp`` at most ``max_bits`` apart.

    Each task returns a spanning forest of the links it finds, so a large group of
    close fingerprints costs as many rows as it has members, not as it has pairs.
    """
    radius = (max_bits + 1) // 2
    upper = F.explode(F.array(*[F.lit(m) for m in masks(UPPER, radius)]))
    lower = [np.array(masks(LOWER, radius - k), np.uint64) for k in range(radius + 1)]
    posts = prints.select("fp", upper.alias("flip")).withColumn(
        "part", F.shiftrightunsigned("fp", LOWER).cast("int").bitwiseXOR(F.col("flip"))
    )
    tasks = prints.count() * len(masks(UPPER, radius)) // TASK_ROWS + 1
    session = prints.sparkSession
    tasks = max(tasks, int(session.conf.get("spark.sql.shuffle.partitions")))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        held = pa.Table.from_batches(batches)
        order = np.argsort(held["part"].to_numpy(), kind="stable")
        part = held["part"].to_numpy()[order]
        fp = held["fp"].to_numpy()[order].view(np.uint64)
        flip = held["flip"].to_numpy()[order].astype(np.uint64)
        ones = np.bitwise_count(flip)
        cost = np.cumsum(np.array([len(m) for m in lower])[ones])
        starts, ends = runs(part)
        at = 0
        while at < len(starts):
            spent = cost[starts[at] - 1] if starts[at] else 0
            to = max(at + 1, int(np.searchsorted(cost[ends - 1], spent + HELD, "right")))
            rows = slice(starts[at], ends[to - 1])
            at = to
            a, b = _meetings(fp[rows], flip[rows], ones[rows], lower, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return posts.repartition(tasks, "part").mapInArrow(meet, "a long, b long")


def _meetings(fp: np.ndarray, flip: np.ndarray, ones: np.ndarray, lower: list[np.ndarray], max_bits: int) -> tuple:
    own, index = np.unique(fp, return_inverse=True)
    variants, owners = [], []
    for k, low in enumerate(lower):
        at = np.flatnonzero(ones == k)
        variants.append(((fp[at] ^ (flip[at] << np.uint64(LOWER)))[:, None] ^ low).ravel())
        owners.append(np.repeat(index[at], len(low)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1])
    a, b = owner[same], owner[same + 1]
    links = np.unique(np.minimum(a, b).astype(np.int64) << 32 | np.maximum(a, b))
    a, b = links >> 32, links & 0xFFFFFFFF
    close = np.bitwise_count(own[a] ^ own[b]) <= max_bits
    root = local_roots(len(own), a[close], b[close])
    tied = np.flatnonzero(root != np.arange(len(own)))
    return own[tied], own[root[tied]]


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every row's ``id``, ``fp`` and ``component_id``, the smallest id among its near duplicates.

    Empty and null texts share the fingerprint zero and are linked like any other.
    Repeated rows stay; a row whose whole group has null ids gets a null component.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = written(prints.groupBy("fp").agg(F.min("id").alias("least")), "fingerprints")
    roots = components(close_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(grouped.join(smallest, "root").select("fp", "component_id"), "fp", "left")


def maybe_among(ids: DataFrame, most_bits: int = FILTER_BITS) -> Callable[[Column], Column]:
    """A test that is true for every value of ``ids (id)`` and for few others.

    It looks a value's hash up in a bitmap, which has 32 bits for each id but never more than ``most_bits``.
    """
    bits = min(most_bits, max(1 << 15, 1 << (32 * ids.count()).bit_length()))
    place = lambda value: F.pmod(F.xxhash64(value.cast("long")), F.lit(bits))
    parts = ids.select((place(F.col("id")) + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    marks = np.zeros(bits // 8, np.uint8)
    for row in parts.collect():
        marks[(row["part"] - 1) * 4096 :][:4096] = np.frombuffer(row["bits"], np.uint8)

    @F.pandas_udf("boolean")
    def marked(at: pd.Series) -> pd.Series:
        at = at.to_numpy()
        return pd.Series((marks[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda value: marked(place(value))


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group, the row with the smallest id stays.

    An id names one document, so of several rows with one id a single one stays.  Rows
    without an id have nothing to be told apart by, and all of them stay.  Only rows that
    may have to go are joined with the ids to drop, so most texts are never shuffled.
    """
    groups = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    groups = groups.groupBy("id").agg((F.max("component_id") < F.col("id")).alias("away"), F.count("*").alias("times"))
    groups = written(groups.where("away or times > 1"), "near-duplicates")
    without = lambda df, ids, how: df.join(ids.select(F.col("id").alias("_marked")), F.col(id_col) == F.col("_marked"), how)
    doubtful = maybe_among(groups)(F.col(id_col))
    sure, rest = docs.where(~doubtful), without(docs.where(doubtful), groups.where("away"), "left_anti")
    again = groups.where("not away")
    if not again.isEmpty():
        rest = without(rest, again, "left_anti").unionByName(without(rest, again, "left_semi").dropDuplicates([id_col]))
    return sure.unionByName(rest)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hex and its near-duplicate group."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
