"""Events and their qualifiers stored in parts by game, so that a load rewrites only what it touches.

A part is a folder ``part=<n>`` of a table.  Each load writes new folders for the parts it
touched, and the newest complete folder of a part holds its rows.  Nothing is ever
written over, so readers and a load that breaks off leave the earlier parts whole.
The functions take tables without a ``part`` column too, and then treat them as one piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from touchline.operators.merge import shuffled

PART = "part"
PARTS = 64


def part_of(match_uid: Column) -> Column:
    """The part that holds a game's events."""
    return F.pmod(F.xxhash64(match_uid), F.lit(PARTS)).cast("int")


def parts_in(rows: DataFrame) -> list[int] | None:
    """The parts that rows lie in, at most ``PARTS`` numbers; none for a table in one piece."""
    if PART not in rows.columns:
        return None
    return sorted(r[0] for r in rows.select(PART).distinct().collect())


def touched_by(events: DataFrame, qualifiers: DataFrame, delivered: DataFrame, uids: DataFrame, q_uids: DataFrame) -> list[int] | None:
    """Parts that a load must replace: those of the delivered games, and wherever a resent id lies now.

    Of the stored tables only the ids are read.
    """
    if PART not in events.columns:
        return None
    games = delivered.select(part_of(F.concat(F.lit("g"), F.col("g_uid"))).alias(PART))
    held = events.join(shuffled(uids), events["src_event_uid"] == uids["_uid"], "left_semi").select(PART)
    held_q = qualifiers.join(shuffled(q_uids), qualifiers["src_qualifier_uid"] == q_uids["_quid"], "left_semi").select(PART)
    return parts_in(games.unionByName(held).unionByName(held_q))


def split(table: DataFrame, touched: list[int] | None) -> tuple[DataFrame | None, DataFrame]:
    """The untouched and the touched parts of a table."""
    if touched is None:
        return None, table
    inside = F.col(PART).isin(touched)
    return table.where(~inside), table.where(inside)


def in_parts(events: DataFrame, qualifiers: DataFrame, fixtures: DataFrame, orphans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored tables dealt into parts: by the event's fixture, or by the unknown one that the orphan ledger names."""
    uids = fixtures.groupBy("match_id").agg(F.min("src_match_uid").alias("_known"))
    unknown = orphans.where("table = 'event' and column = 'match_id'").groupBy(F.col("pk_value").alias("src_event_uid")).agg(
        F.min("raw_value").alias("_unknown")
    )
    dealt = events.join(uids, "match_id", "left").join(shuffled(unknown), "src_event_uid", "left").select(
        *events.columns, part_of(F.coalesce("_known", "_unknown")).alias(PART)
    )
    place = dealt.select("event_id", PART)
    dealt_q = qualifiers.join(shuffled(place), "event_id", "left").select(*qualifiers.columns, F.coalesce(PART, F.lit(0)).alias(PART))
    return dealt, dealt_q


def read(spark: SparkSession, paths: list[str]) -> DataFrame:
    """A table from the folders that loads wrote, oldest first; the newest folder that touched a part holds it."""
    marks = None
    for i, path in enumerate(paths):
        one = spark.read.parquet(f"{path}/touched").select(PART, F.lit(i).alias("load"))
        marks = one if marks is None else marks.unionByName(one)
    newest = {r[PART]: r["load"] for r in marks.groupBy(PART).agg(F.max("load").alias("load")).collect()}
    # The schema is kept beside the rows, as all parts of a load can be empty.
    schema = StructType([*spark.read.parquet(f"{paths[-1]}/schema").schema.fields, StructField(PART, IntegerType())])
    table = spark.createDataFrame([], schema)
    for i in sorted({*newest.values()}):
        held = [p for p, load in newest.items() if load == i]
        table = table.unionByName(spark.read.schema(schema).parquet(f"{paths[i]}/rows").where(F.col(PART).isin(held)))
    return table


def write(table: DataFrame, touched: frozenset[int] | set[int], path: str) -> None:
    """Writes the touched parts; a part left without rows gets no folder, so their numbers are written too."""
    rows = table.where(F.col(PART).isin(sorted(touched)))
    # Brings a part's rows together, but splits parts that are too large for one task.
    rows.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(f"{path}/rows")
    spark = table.sparkSession
    spark.createDataFrame([], table.drop(PART).schema).write.mode("overwrite").parquet(f"{path}/schema")
    spark.createDataFrame([(p,) for p in sorted(touched)], f"{PART} int").coalesce(1).write.mode("overwrite").parquet(f"{path}/touched")
