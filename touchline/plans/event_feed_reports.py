"""Reports computed straight from F24 deliveries, before or beside a load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scalars import parse_int, parse_iso_timestamp, prefix_key
from touchline.operators import f24
from touchline.sources import feeds
from touchline.sources.tables import Warehouse
from touchline.sources.xml_schemas import F24_EVENT_KEYS_SCHEMA


def _f24_events(spark: SparkSession, root: str, skip_repeats: bool = True) -> DataFrame:
    docs = feeds.parsed_feed(
        Warehouse(spark, root).feed_files(), feeds.F24, skip_repeats=skip_repeats, schema=F24_EVENT_KEYS_SCHEMA
    )
    return f24.events(docs)


def latest_copies(evts: DataFrame, cols: list[str]) -> DataFrame:
    """Each Event id once, from its last file by arrival; the first copy in that file.

    One aggregate with ``max_by`` over ``(arrival, -position)``: partial aggregation
    combines a game's many resends on the map side before the shuffle.
    """
    order = F.struct(
        F.col("modification_time"), F.col("path"), F.col("file_id"), (-F.col("g_pos")), (-F.col("e_pos"))
    )
    value = F.struct(*[F.col(c) for c in cols])
    return evts.groupBy("e_uid").agg(F.max_by(value, order).alias("v")).select("e_uid", "v.*")


def smallest_code_names(code: DataFrame, code_type: str) -> DataFrame:
    """``source_id`` to the value of its smallest ``code_id`` within one code type."""
    return (
        code.where((F.col("type") == F.lit(code_type)) & F.col("source_id").isNotNull())
        .groupBy("source_id")
        .agg(F.min_by("value", "code_id").alias("type_name"))
    )


def team_event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and qualifiers per team and event type, from the deliveries themselves.

    Each event counts once in the form of its last delivery.  The team is named by
    its prefixed source id and, when known, the warehouse team key; the type by
    its raw number and, when the code lookup knows it, its name.
    """
    wh = Warehouse(spark, root)
    latest = latest_copies(_f24_events(spark, root), ["team_id", "type_id", "n_q"])
    per_type = latest.groupBy(
        prefix_key("t", F.col("team_id")).alias("team_uid"), F.col("type_id")
    ).agg(F.count(F.lit(1)).alias("n_events"), F.sum("n_q").alias("n_qualifiers"))
    teams = (
        wh["team_state"].where(F.col("src_team_uid").isNotNull())
        .groupBy(F.col("src_team_uid").alias("team_uid")).agg(F.min("team_id").alias("team_id"))
    )
    names = smallest_code_names(wh["code_value"], "event_type")
    return (
        per_type.join(teams, "team_uid", "left")
        .join(names, parse_int(per_type["type_id"]) == names["source_id"], "left")
        .select(
            "team_uid",
            "team_id",
            "type_id",
            "type_name",
            F.col("n_events").cast("bigint"),
            F.col("n_qualifiers").cast("bigint"),
        )
    )
