"""Staging rows flattened from the three feeds, and the parts the loaders discard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scalars import parse_int
from touchline.operators import f24, results, squads
from touchline.session import checkpointed
from touchline.sources import feeds
from touchline.sources.tables import Warehouse

#: Qualifier-grain F24 staging columns, in staging order.
F24_STAGING_COLS = (
    "file_id", "file_name", "file_timestamp", "g_uid", "season_id", "season_name", "competition_id",
    "competition_name", "matchday", "game_date", "period_1_start", "period_2_start", "home_team_id",
    "home_team_name", "home_score", "away_team_id", "away_team_name", "away_score", "e_uid", "event_id",
    "type_id", "period_id", "min", "sec", "team_id", "player_id", "outcome", "x", "y", "timestamp",
    "last_modified", "version", "q_uid", "qualifier_id", "value",
)

#: Player staging columns returned by the squads flattening.
SQUAD_PLAYER_COLS = (
    "file_id", "p_id", "t_id", "team_name", "official_club_name", "short_club_name", "symid", "team_founded",
    "country", "country_iso", "region_name", "first_name", "middle_name", "last_name", "known_name",
    "birth_date", "birth_place", "first_nationality", "player_country", "deceased", "weight", "height",
    "jersey_num", "real_position", "real_position_side", "preferred_foot", "join_date", "on_loan",
)

#: Match staging columns returned by the results flattening.
RESULT_MATCH_COLS = (
    "file_id", "g_id", "competition_code", "competition_id", "season_id", "season_name", "match_day",
    "match_type", "match_winner", "period", "match_date", "match_tz", "round_type", "leg", "additional_info",
    "last_modified", "venue", "city", "home", "away", "detail_id", "timing_detail_type",
    "timestamp_accuracy_id", "timestamp_accuracy_type", "timing_id", "timing_type",
)


def _docs(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return feeds.parsed_feed(Warehouse(spark, root).feed_files(), feed, skip_repeats=False)


def stage_f24_rows(spark: SparkSession, root: str) -> DataFrame:
    """Qualifier-grain F24 staging rows with game, event and file context."""
    evts = f24.events(_docs(spark, root, feeds.F24))
    return f24.staging_rows(evts).select(*F24_STAGING_COLS)


def flatten_f24_events(spark: SparkSession, root: str) -> DataFrame:
    """Event-grain rows straight from F24 files, with the count of their qualifiers."""
    evts = f24.events(_docs(spark, root, feeds.F24))
    return evts.select(
        "file_id", "g_uid", "e_uid", "event_id", "type_id", "period_id",
        parse_int(F.col("min")).alias("min"), parse_int(F.col("sec")).alias("sec"),
        "team_id", "player_id", "version", F.col("n_q").cast("int").alias("n_q"),
    )


def stage_squad_players(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned row per player per squads file, with the team's details."""
    return squads.staged_players(_docs(spark, root, feeds.SQUADS)).select(*SQUAD_PLAYER_COLS)


def stage_result_matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per results match with document context, venue, sides and timing names."""
    # Matches and the timing lists both read the parsed documents: parse once.
    docs = checkpointed(_docs(spark, root, feeds.RESULTS).select("file_id", "path", "file_name", "modification_time", "doc"))
    return results.decoded_matches(docs).select(*RESULT_MATCH_COLS)


def stage_result_teams(spark: SparkSession, root: str) -> DataFrame:
    """The team names each results file declares."""
    return results.teams(_docs(spark, root, feeds.RESULTS)).select("file_id", "t_id", "team_name")


def flatten_match_officials(spark: SparkSession, root: str) -> DataFrame:
    """Each match official of the results files with their own id and role."""
    return results.officials(_docs(spark, root, feeds.RESULTS))


def flatten_match_goals(spark: SparkSession, root: str) -> DataFrame:
    """Each goal of the results files with its side, team, scorer and the side's scores."""
    return results.goals(_docs(spark, root, feeds.RESULTS))


def extract_timing_types(spark: SparkSession, root: str) -> DataFrame:
    """Each results file's three timing code lists as one tagged lookup."""
    return results.timing_types(_docs(spark, root, feeds.RESULTS)).select("file_id", "type", "id", "name")
