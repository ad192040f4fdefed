"""Analyst tables over stored events: one wide event table, minutes per player, possession spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.session import new_run_dir
from touchline.sources.tables import Warehouse

MART_COLUMNS = (
    "event_id", "match_id", "match_date", "competition", "season", "home_team", "away_team", "team", "first_name",
    "last_name", "known_name", "event_type", "period_id", "min", "sec", "x", "y", "outcome", "qualifiers",
)


def event_mart(wh: Warehouse) -> DataFrame:
    """Every stored event with its names, match, competition and qualifiers.

    A key that is null or has no parent row gives nulls; an event without qualifiers
    has an empty list.
    """
    codes = wh["code_value"].select("code_id", F.col("value").alias("code_name"))
    teams = wh["team_state"].select("team_id", F.col("name").alias("team_name"))

    def named(key: str, name: str) -> DataFrame:
        return teams.select(F.col("team_id").alias(key), F.col("team_name").alias(name))

    matches = (
        wh["fixture_state"].select("match_id", F.col("date").alias("match_date"), "home_team_id", "away_team_id", "competition_id")
        .join(named("home_team_id", "home_team"), "home_team_id", "left")
        .join(named("away_team_id", "away_team"), "away_team_id", "left")
        .join(wh["competition_state"].select("competition_id", F.col("name").alias("competition"), "season"), "competition_id", "left")
        .drop("home_team_id", "away_team_id", "competition_id")
    )
    players = wh["player_state"].select(F.col("player_id").alias("event_player_id"), "first_name", "last_name", "known_name")
    entry = F.struct("qualifier_id", "src_qualifier_id", F.col("code_name").alias("name"), "value")
    qualifiers = (
        wh["qualifier_state"].where(F.col("event_id").isNotNull())
        .join(codes.withColumnRenamed("code_id", "qualifier_code_id"), "qualifier_code_id", "left")
        .groupBy("event_id").agg(F.array_sort(F.collect_list(entry)).alias("q"))
        .select("event_id", F.transform("q", lambda q: F.struct(q["src_qualifier_id"], q["name"], q["value"])).alias("qualifiers"))
    )
    kind = "array<struct<src_qualifier_id:string,name:string,value:string>>"
    return (
        wh["event_state"]
        .join(matches, "match_id", "left")
        .join(named("event_team_id", "team"), "event_team_id", "left")
        .join(players, "event_player_id", "left")
        .join(codes.select(F.col("code_id").alias("type_id"), F.col("code_name").alias("event_type")), "type_id", "left")
        .join(qualifiers, "event_id", "left")
        .withColumn("qualifiers", F.coalesce(F.col("qualifiers").cast(kind), F.array().cast(kind)))
        .select(*MART_COLUMNS)
    )


def build_event_mart(spark: SparkSession, root: str) -> DataFrame:
    """The wide event table, written with one folder per season and read back."""
    mart = event_mart(Warehouse(spark, root))
    out = f"{new_run_dir(spark, 'event-mart')}/event_mart.parquet"
    mart.write.partitionBy("season").parquet(out)
    return spark.read.schema(mart.schema).parquet(out).select(*MART_COLUMNS)


def player_minutes_from_events(spark: SparkSession, root: str) -> DataFrame:
    """First and last minute with an event per player and stored match, a proxy for time on the pitch."""
    ev = Warehouse(spark, root)["event_state"].where("event_player_id is not null and match_id is not null")
    return ev.groupBy("event_player_id", "match_id").agg(
        F.min("min").alias("first_min"),
        F.max("min").alias("last_min"),
        (F.max("min") - F.min("min")).alias("minutes"),
        F.count(F.lit(1)).alias("n_events"),
    )


def possession_spells(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive events by one team within each match period, a proxy for possession.

    Events are ordered by match clock, then by their number in the game.  Events without
    match, team or clock are left out.
    """
    ev = Warehouse(spark, root)["event_state"].where(
        "match_id is not null and event_team_id is not null and min is not null and sec is not null"
    )
    number = F.when(F.col("src_event_id").rlike("^[0-9]+$"), F.col("src_event_id").try_cast("decimal(38,0)"))
    period = Window.partitionBy("match_id", "period_id").orderBy("min", "sec", F.col("number").asc_nulls_last(), "event_id")
    other_team = ~F.col("event_team_id").eqNullSafe(F.lag("event_team_id").over(period))
    spells = (
        ev.withColumn("number", number)
        .withColumn("starts", other_team.cast("bigint"))
        .withColumn("spell_no", F.sum("starts").over(period.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("clock", F.col("min") * 60 + F.col("sec"))
    )
    # Within a spell the clock order is by minute first, so seconds beyond 59 do not reorder it.
    moment = F.struct("min", "sec")
    return spells.groupBy("match_id", "period_id", "spell_no", "event_team_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("event_player_id").alias("n_players"),
        F.min_by("clock", moment).alias("start_second"),
        F.max_by("clock", moment).alias("end_second"),
    ).select("match_id", "period_id", "spell_no", "event_team_id", "n_events", "n_players", "start_second", "end_second")
