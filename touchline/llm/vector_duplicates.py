"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to it if it points closely enough that way.
The directions form a product code: the (randomly turned) space is cut in two halves,
each half has a list of random unit vectors, and a filter is one of each.  So a vector
finds all filters it exceeds by listing the best pairs, without trying every filter.
Vectors that share a filter are compared exactly.

The number of filters grows with the table so that a filter keeps about ``OCCUPANCY``
unrelated vectors.  Equal vectors are compared once.  Filters with many vectors are cut
into tiles, and a pair that shares several filters counts in the first one only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import components, local_roots, table, written
from touchline.llm.nearest import directions, usable

SIMILAR = 0.95
#: Filters that a vector exceeds on average, over how many turns of the space, and
#: unrelated vectors in a filter.
PER_VECTOR, TURNS, OCCUPANCY = 30, 6, 100
TILE = 1024


class ProductCode:
    """Filter directions for vectors of one length, for a table of ``rows`` vectors.

    The space is turned at random a few times, each with lists of its own; a vector that
    one turn covers badly is covered by another.
    """

    def __init__(self, width: int, rows: int, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.size = int(np.ceil(np.sqrt(PER_VECTOR / TURNS * max(rows / OCCUPANCY, 4))))
        self.cut = (width + 1) // 2
        self.turns = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(TURNS)]
        self.lists = [[directions(rng.standard_normal((self.size, max(1, h)))) for h in (self.cut, width - self.cut)] for _ in range(TURNS)]
        # The limit that vectors of any direction exceed PER_VECTOR times on average.
        tried = directions(rng.standard_normal((max(8, min(300, 20_000_000 // self.size**2)), width)))
        sums = np.concatenate([(a[:, None] + b).ravel() for a, b in zip(*self._halves(tried, 0))])
        most = min(len(sums), int(PER_VECTOR / TURNS * len(tried)))
        self.least = np.partition(sums, -most)[-most]

    def _halves(self, unit: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        turned, (left, right) = unit @ self.turns[turn], self.lists[turn]
        second = turned[:, self.cut :] if self.cut < turned.shape[1] else np.zeros((len(turned), 1))
        return turned[:, : self.cut] @ left.T, second @ right.T

    def filters(self, unit: np.ndarray) -> list[np.ndarray]:
        """For each unit vector the filters it exceeds, ascending."""
        out: list[list[np.ndarray]] = [[] for _ in unit]
        for turn in range(TURNS):
            for found, a, b in zip(out, *self._halves(unit, turn)):
                first = np.flatnonzero(a + b.max() >= self.least)
                i, j = np.nonzero(a[first, None] + b >= self.least)
                found.append((turn * self.size + first[i]) * self.size + j)
        return [np.concatenate(f) for f in out]


@lru_cache(maxsize=8)
def code_for(width: int, rows: int) -> ProductCode:
    return ProductCode(width, rows)


def _posts(classes: DataFrame, rows: int) -> DataFrame:
    """One row per vector and filter: ``filter, id, times, v, filters``; the vector and its filters as bytes."""
    kind = _kind(classes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                values = part.column(2).to_pylist()
                ids, times = part.column(0).to_pylist(), part.column(1).to_pylist()
                out = []
                for width in {len(v) for v in values}:
                    own = [i for i, v in enumerate(values) if len(v) == width]
                    points = np.array([values[i] for i in own], kind)
                    for i, v, found in zip(own, points, code_for(width, rows).filters(directions(points))):
                        own_bytes, listed = v.tobytes(), found.astype(np.uint32).tobytes()
                        out.extend((width << 40 | f, ids[i], times[i], own_bytes, listed) for f in found.tolist())
                columns = list(zip(*out)) or [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["filter", "id", "times", "v", "filters"])

    return classes.select("id", "times", "v").mapInArrow(run, "filter long, id long, times long, v binary, filters binary")


def _kind(df: DataFrame) -> type:
    """Single precision where the table has it; that halves what is moved and loses nothing."""
    return np.float32 if dict(df.dtypes)["v"] == "array<float>" else np.float64


def _tile_links(tile: pa.Table, least: float, kind: type) -> Iterator[tuple[np.ndarray, ...]]:
    """Counts and links of one filter's tile: rows of its two sides against each other."""
    first = tile["filter"][0].as_py() & ((1 << 40) - 1)
    low, high, own = tile["low"][0].as_py(), tile["high"][0].as_py(), tile["own"].to_numpy()
    ids, times = tile["id"].to_numpy(), tile["times"].to_numpy()
    points = directions(np.frombuffer(b"".join(tile["v"].to_pylist()), kind).reshape(len(ids), -1))
    a = np.flatnonzero(own == low)
    b = a if low == high else np.flatnonzero(own == high)
    close = points[a] @ points[b].T >= least
    if low == high:
        close = np.triu(close, 1)
    i, j = np.nonzero(close)
    if not len(i):
        return
    # Leave out pairs that already met in a smaller filter.
    used = np.unique(np.r_[a[i], b[j]])
    lists = [np.frombuffer(x, np.uint32) for x in tile["filters"].take(pa.array(used)).to_pylist()]
    lists = [x[: np.searchsorted(x, first)] for x in lists]
    slots, place = np.unique(np.concatenate(lists), return_inverse=True)
    if len(slots):
        member = np.zeros((len(used), len(slots)), np.float32)
        member[np.repeat(np.arange(len(used)), [len(x) for x in lists]), place] = 1
        at = np.full(len(ids), -1)
        at[used] = np.arange(len(used))
        left, right = np.unique(a[i]), np.unique(b[j])
        met = member[at[left]] @ member[at[right]].T > 0
        new = ~met[np.searchsorted(left, a[i]), np.searchsorted(right, b[j])]
        i, j = i[new], j[new]
    i, j = a[i], b[j]
    links = np.bincount(i, times[j], len(ids)) + np.bincount(j, times[i], len(ids))
    root = local_roots(len(ids), i, j)
    some = np.flatnonzero(links)
    yield ids[some], links[some].astype(np.int64), ids[root[some]]


def linked(classes: DataFrame, rows: int, least: float) -> DataFrame:
    """``id, links, root``: how many vectors an id is linked to in a tile, and an id it is connected to there."""
    kind = _kind(classes)
    posts = _posts(classes, rows)
    large = posts.groupBy("filter").count().where(F.col("count") > TILE).select("filter", F.ceil(F.col("count") / TILE).cast("int").alias("tiles"))
    dealt = posts.join(large, "filter", "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.select("filter", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "times", "v", "filters")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _with_end(batches):
            if batch is not None:
                held.append(batch)
            if not held:
                return
            whole = pa.Table.from_batches(held)
            keys = np.stack([whole[c].to_numpy() for c in ("filter", "low", "high")])
            change = np.flatnonzero(np.any(keys[:, 1:] != keys[:, :-1], axis=0)) + 1
            starts, ends = np.r_[0, change], np.r_[change, whole.num_rows]
            last = len(starts) if batch is None else len(starts) - 1
            out = [x for s, e in zip(starts[:last], ends[:last]) if e - s > 1 for x in _tile_links(whole.slice(s, e - s), least, kind)]
            held = [] if batch is None else whole.slice(starts[-1]).combine_chunks().to_batches()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["id", "links", "root"])

    sorted_tiles = dealt.repartition("filter", "low", "high").sortWithinPartitions("filter", "low", "high")
    return sorted_tiles.mapInArrow(run, "id long, links long, root long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = SIMILAR) -> DataFrame:
    """``id, n_links, component_id`` of every row, by cosine of at least ``least``.

    Null and zero vectors and those with null or infinite parts are linked to nothing.
    Vectors of different lengths are never linked.  Rows that repeat an id count each.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.when(usable(F.col(vector_col)), F.col(vector_col)).alias("v"))
    rows = written(rows, "caps")
    classes = written(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("times")).where("id is not null"), "caps")
    found = written(linked(classes, classes.count(), least), "caps")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    classes = classes.join(counts, "id", "left").join(roots, "id", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    return rows.join(classes, "v", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's number of near duplicates, its group, and whether it stands for the group."""
    found = near_duplicates(table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
