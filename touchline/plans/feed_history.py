"""What successive deliveries say together: squad spells, feeds against each other, all match attributes."""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.scalars import parse_int
from touchline.functions.xmlcols import first_text, last_where
from touchline.operators import results, squads
from touchline.sources import feeds
from touchline.sources.tables import Warehouse
from touchline.sources.xml_schemas import CORRUPT_COLUMN

#: The part of an F24 file that tells a game's score and its events.
GAME_SCORES_SCHEMA = (
    "Game array<struct<_id:string, _home_score:string, _away_score:string, Event:array<struct<_id:string>>>>, "
    f"{CORRUPT_COLUMN} string"
)


def squad_membership_history(spark: SparkSession, root: str) -> DataFrame:
    """When each player joined and left a squad, from successive squads files of one name.

    A row is an unbroken run of files that list the player in the same team.  It ends
    with the next file, and is open while there is none.
    """
    docs = feeds.parsed_feed(Warehouse(spark, root).feed_files(), feeds.SQUADS)
    by_name = Window.partitionBy("file_name").orderBy("modification_time", "path", "file_id")
    snapshots = docs.select("file_id", "file_name", "path", "modification_time").select(
        "file_id", "file_name", "modification_time",
        F.row_number().over(by_name).alias("seq"), F.lead("modification_time").over(by_name).alias("next_time"),
    )
    listed = squads.player_rows(squads.listed_players(docs)).select("file_id", "p_id", "t_id", "pos")
    members = squads.first_listing(listed.where(F.col("p_id").isNotNull())).where(F.col("t_id").isNotNull())
    in_team = Window.partitionBy("file_name", "p_id", "t_id").orderBy("seq")
    runs = members.join(snapshots, "file_id").withColumn("run", F.col("seq") - F.row_number().over(in_team))
    return runs.groupBy("file_name", F.col("p_id").alias("player_uid"), F.col("t_id").alias("team_uid"), "run").agg(
        F.min_by("file_id", "seq").alias("first_file_id"),
        F.min_by("modification_time", "seq").alias("listed_from"),
        F.max_by("next_time", "seq").alias("listed_until"),
        F.count(F.lit(1)).alias("n_snapshots"),
    ).drop("run")


def reconcile_match_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Each match as the results feed and the F24 feed last delivered it, side by side."""
    files = Warehouse(spark, root).feed_files()
    last = ("modification_time", "path", "file_id")
    md = results.match_data(feeds.parsed_feed(files, feeds.RESULTS, skip_repeats=False))

    def score(side: str):
        return parse_int(last_where(F.col("md.TeamData"), lambda t: F.lower(t["_Side"]) == F.lit(side))["_Score"])

    from_results = md.select(
        F.col("md._uID").alias("match_uid"), *last, "d_pos", "m_pos",
        first_text(F.col("md.MatchInfo"))["_Period"].alias("period"),
        score("home").alias("result_home"), score("away").alias("result_away"),
    ).where(F.col("match_uid").isNotNull()).groupBy("match_uid").agg(
        F.max_by(F.struct(F.lit(True).alias("in_results"), "period", "result_home", "result_away"), F.struct(*last, "d_pos", "m_pos")).alias("r")
    )
    games = feeds.parsed_feed(files, feeds.F24, skip_repeats=False, schema=GAME_SCORES_SCHEMA).select(
        *last, F.posexplode("doc.Game").alias("g_pos", "game")
    )
    ids = F.array_distinct(F.filter(F.transform("game.Event", lambda e: e["_id"]), lambda i: i.isNotNull()))
    from_events = games.where(F.col("game._id").isNotNull()).select(
        F.concat(F.lit("g"), F.col("game._id")).alias("match_uid"), *last, "g_pos",
        parse_int(F.col("game._home_score")).alias("event_home"), parse_int(F.col("game._away_score")).alias("event_away"),
        F.coalesce(F.size(ids), F.lit(0)).cast("bigint").alias("n_events"),
    ).groupBy("match_uid").agg(
        F.max_by(F.struct(F.lit(True).alias("in_events"), "event_home", "event_away", "n_events"), F.struct(*last, "g_pos")).alias("e")
    )
    return from_results.join(from_events, "match_uid", "full_outer").select(
        "match_uid",
        F.col("r").isNotNull().alias("in_results"), F.col("e").isNotNull().alias("in_events"),
        "r.period", "r.result_home", "r.result_away", "e.event_home", "e.event_away", "e.n_events",
    ).withColumn("scores_agree", F.when(
        F.col("result_home").isNotNull() & F.col("result_away").isNotNull() & F.col("event_home").isNotNull() & F.col("event_away").isNotNull(),
        (F.col("result_home") == F.col("event_home")) & (F.col("result_away") == F.col("event_away")),
    ))


def element_tree(text: str) -> ElementTree.Element:
    """The root element, with names as written: a prefix needs no declaration."""
    builder, parser = ElementTree.TreeBuilder(), expat.ParserCreate("utf-8")
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.Parse(text.lstrip("\ufeff").encode(), True)
    return builder.close()


def match_attributes(text: str) -> Iterator[tuple[str | None, str, str, str]]:
    """``g_id, name, value, source`` of every attribute that each MatchInfo has or inherits.

    Where a name occurs on several levels, the outermost element's value holds.
    Namespace declarations are no attributes.
    """
    for document in element_tree(text).findall("SoccerDocument"):
        for match in document.findall("MatchData"):
            for info in match.findall("MatchInfo"):
                held = {n: (v, e.tag) for e in (info, match, document) for n, v in e.attrib.items()}
                for name, (value, source) in held.items():
                    if name.split(":")[0] != "xmlns":
                        yield match.get("uID"), name, value, source


def inherit_match_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Every attribute a match is delivered with, known to the model or not.

    Attribute names are open-ended, which a read schema cannot express, so the files are
    walked in Arrow batches.
    """
    files = feeds.parse(feeds.feed_files(Warehouse(spark, root).feed_files(), feeds.RESULTS)).where("well_formed")
    names = ("file_id", "g_id", "name", "value", "source")
    kinds = (pa.int64(), *[pa.string()] * 4)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, text in zip(batch.column(0), batch.column(1)):
                rows = [(file_id.as_py(), *r) for r in match_attributes(text.as_py())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return files.select("file_id", "text").mapInArrow(walk, "file_id long, g_id string, name string, value string, source string")
