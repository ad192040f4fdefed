"""Nearest vectors by a permutation index.

A vector is known by the order of its nearest pivots.  The index holds every distinct
vector once, with the smallest ids it has, so copies neither crowd out other vectors nor
each other.  Pivots are drawn from the distinct vectors by a hash.  Each index part holds inverted files: for every pivot, the
vectors that have it among their nearest, with its rank there.  A query reads the files
of its own nearest pivots, which adds up the footrule distance between the two orders;
the closest share of the part, with all that tie with its last, is then ranked by the
true inner product.

Queries come in blocks and index parts have a fixed size, so a task holds one of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import table, written

PIVOTS, PREFIX = 512, 96
#: Share of an index part that is ranked by true products, and the least number of vectors.
RERANKED, LEAST_RERANKED = 0.2, 400
PART_ROWS, BLOCK_ROWS = 8192, 2048
NEAREST = 20
#: Groups in which the ids of one vector are first compared, so that no task gets all of a common one.
ID_GROUPS = 16


def usable(vector: Column) -> Column:
    """True for vectors that are not null, empty or zero and hold finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def directions(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, in double precision and without overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray, prefix: int = PREFIX) -> np.ndarray:
    """For each vector its nearest pivots, nearest first."""
    near = directions(vectors) @ pivots.T
    prefix = min(prefix, len(pivots))
    first = np.argpartition(-near, prefix - 1, axis=1)[:, :prefix]
    return np.take_along_axis(first, np.argsort(-np.take_along_axis(near, first, axis=1), axis=1, kind="stable"), axis=1)


class InvertedFiles:
    """One index part: per pivot the rows that have it among their nearest, and its weight there."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, prefix: int = PREFIX):
        ranks = pivot_ranks(vectors, pivots, prefix)
        self.prefix, self.rows = ranks.shape[1], len(vectors)
        order = np.argsort(ranks.ravel(), kind="stable")
        self.row, self.weight = order // self.prefix, (self.prefix - order % self.prefix).astype(np.int32)
        self.start = np.searchsorted(ranks.ravel()[order], np.arange(len(pivots) + 1))

    def closeness(self, ranks: np.ndarray) -> np.ndarray:
        """How much each row's footrule distance falls short of the largest, halved.

        A pivot outside a prefix counts as ranked just after it, so only shared pivots
        add anything: the smaller of their two weights.
        """
        total = np.zeros(self.rows, np.int32)
        for rank, pivot in enumerate(ranks):
            file = slice(self.start[pivot], self.start[pivot + 1])
            total[self.row[file]] += np.minimum(self.weight[file], self.prefix - rank)
        return total


def distinct_vectors(rows: DataFrame, kept: int) -> DataFrame:
    """``key, v, ids`` of ``rows (id, v)``: each vector once, with its ``kept`` smallest ids in order.

    An id that occurs several times with the vector is listed as often, up to ``kept`` times.
    The key is a 128-bit hash of the vector.
    """
    keyed = rows.withColumn("key", F.struct(*(F.xxhash64(F.lit(seed), "v").alias(f"h{seed}") for seed in (1, 2))))
    ids = keyed.groupBy("key", "id").agg(F.least(F.count("*"), F.lit(kept)).cast("int").alias("n"))
    for group in (("key", F.pmod(F.xxhash64("id"), F.lit(ID_GROUPS))), ("key",)):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("id"))
        ids = ids.withColumn("place", place).where(F.col("place") <= kept).drop("place")
    ids = ids.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("ids"))
    listed = F.flatten(F.transform("ids", lambda i: F.array_repeat(i["id"], i["n"])))
    return keyed.groupBy("key").agg(F.first("v").alias("v")).join(ids, "key").select("key", "v", listed.alias("ids"))


def search(
    vectors: DataFrame, queries: DataFrame, k: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding",
    reranked: float = RERANKED,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query row, itself left out.

    Unusable vectors take no part.  Vectors are compared with those of their own length,
    which has its own pivots.
    Equal scores are ordered by id.  Rows that repeat an id are found as often as they occur.
    """
    pick = lambda df: df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = written(distinct_vectors(pick(vectors), k + 1), "nearest")
    asked = pick(queries)
    place = F.row_number().over(Window.partitionBy("width").orderBy(F.xxhash64("key"), "key"))
    sample = rows.withColumn("width", F.size("v")).withColumn("place", place).where(F.col("place") <= PIVOTS).select("width", "v").collect()
    drawn: dict[int, list] = {}
    for r in sample:
        drawn.setdefault(r["width"], []).append(r["v"])
    pivots_of = {width: directions(np.array(own, np.float64)) for width, own in drawn.items()}
    parts, blocks = rows.count() // PART_ROWS + 1, asked.count() // BLOCK_ROWS + 1
    spread = lambda n, by: F.pmod(F.xxhash64(by, F.lit(2)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = rows.withColumn("width", F.size("v")).withColumn("part", spread(parts, "key")).withColumn("block", every(blocks))
    asking = asked.withColumn("width", F.size("v")).withColumn("block", spread(blocks, "id")).withColumn("part", every(parts))

    def nearest(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(own) and len(asked):
            ids, points = own["ids"].to_numpy(), np.stack(own["v"].to_numpy())
            listed = np.array([len(i) for i in ids])
            every_id, owner = np.concatenate(ids), np.repeat(np.arange(len(ids)), listed)
            pivots = pivots_of[points.shape[1]]
            files = InvertedFiles(points, pivots)
            many = min(len(ids), max(int(reranked * len(ids)), LEAST_RERANKED))
            points_asked = np.stack(asked["v"].to_numpy())
            for query, v, ranks in zip(asked["id"].to_numpy(), points_asked, pivot_ranks(points_asked, pivots)):
                close = files.closeness(ranks)
                others = listed - np.bincount(owner[every_id == query], minlength=len(ids))
                at = np.flatnonzero((close >= np.partition(close, -many)[-many]) & (others > 0))
                score = np.einsum("ij,j->i", points[at], v)
                if len(at) > k:
                    top = score >= np.partition(score, -k)[-k]
                    at, score = at[top], score[top]
                found = np.concatenate([every_id[:0], *ids[at]])
                score = np.repeat(score, listed[at])[found != query]
                found = found[found != query]
                best = np.lexsort((found, -score))[:k]
                out.append((np.full(len(best), query), found[best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = held.groupBy("width", "part", "block").cogroup(asking.groupBy("width", "part", "block")).applyInPandas(
        nearest, "query_id long, vec_id long, score double")
    # Of each query only its best few per part come here.
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("rank", "b")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"), (-F.col("b.s")).alias("score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = table(spark, folder, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 20 == 0))
