"""Squads feed: one cleaned row per player per file, with the team's details.

Players sit under ``SoccerDocument/Team`` and ``SoccerDocument/PlayerChanges/Team``.
Document order is kept as a position tuple so that "first listing" and "earlier
row" are window orderings within one file, never across the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.scalars import loan_flag, parse_date_lenient, parse_int
from touchline.functions.xmlcols import last_stat, last_text

FILE_COLS = ("file_id", "path", "file_name", "modification_time")

#: Player ``Stat`` types that become columns; ``country`` is renamed ``player_country``.
STAT_TYPES = (
    "first_name", "middle_name", "last_name", "known_name", "birth_date", "birth_place",
    "first_nationality", "country", "deceased", "weight", "height", "jersey_num", "real_position",
    "real_position_side", "preferred_foot", "join_date", "on_loan_from",
)

#: Words in a team's ``Name`` attribute that mark a placeholder such as "Group A winner".
PLACEHOLDER_WORDS = ("winner", "finalist")

#: Team columns filled forward from the same file's earlier rows of that team.
FILLED_TEAM_COLS = (
    "team_name", "official_club_name", "short_club_name", "symid", "team_founded",
    "country", "country_id", "country_iso", "region_id", "region_name",
)

TEAM_COLS = (
    "t_id", "team_name", "official_club_name", "short_club_name", "symid", "team_founded",
    "country", "country_id", "country_iso", "region_id", "region_name",
)


def listed_players(docs: DataFrame) -> DataFrame:
    """Every ``Team/Player`` listing with its document context, raw team and position.

    Columns: file context, ``root_timestamp``, document attributes, ``section``
    (0 direct, 1 ``PlayerChanges``), position columns, ``team`` and ``player`` structs.
    """
    sd = docs.select(
        *FILE_COLS,
        F.col("doc._timestamp").alias("root_timestamp"),
        F.posexplode("doc.SoccerDocument").alias("d_pos", "sd"),
    )
    ctx = [
        *FILE_COLS,
        "root_timestamp",
        "d_pos",
        F.col("sd._Type").alias("type"),
        F.col("sd._competition_code").alias("competition_code"),
        F.col("sd._competition_id").alias("competition_id"),
        F.col("sd._competition_name").alias("competition_name"),
        F.col("sd._season_id").alias("season_id"),
        F.col("sd._season_name").alias("season_name"),
    ]
    direct = sd.select(*ctx, F.lit(0).alias("section"), F.lit(0).alias("pc_pos"), F.posexplode("sd.Team").alias("t_pos", "team"))
    changes = sd.select(*ctx, F.lit(1).alias("section"), F.posexplode("sd.PlayerChanges").alias("pc_pos", "pc")).select(
        "*", F.posexplode("pc.Team").alias("t_pos", "team")
    ).drop("pc")
    teams = direct.unionByName(changes)
    return teams.select("*", F.posexplode("team.Player").alias("p_pos", "player"))


def _is_placeholder(name_attr) -> F.Column:
    hit = F.lit(False)
    for w in PLACEHOLDER_WORDS:
        hit = hit | name_attr.contains(w)
    return F.coalesce(hit, F.lit(False))


def player_rows(listed: DataFrame) -> DataFrame:
    """Listings flattened to staging columns, before per-file deduplication.

    Placeholder teams (a ``Name`` attribute containing a placeholder word,
    case-sensitive) get null team fields but keep their players.
    """
    t = F.col("team")
    keep = ~_is_placeholder(t["_Name"])

    def team_field(c):
        return F.when(keep, c)

    stats = F.col("player.Stat")
    cols = [
        *FILE_COLS,
        "root_timestamp",
        "type",
        "competition_code",
        "competition_id",
        "competition_name",
        "season_id",
        "season_name",
        F.struct("d_pos", "section", "pc_pos", "t_pos", "p_pos").alias("pos"),
        F.col("player._uID").alias("p_id"),
        team_field(t["_uID"]).alias("t_id"),
        team_field(F.coalesce(F.nullif(last_text(t["Name"]), F.lit("")), t["_Name"])).alias("team_name"),
        team_field(t["_official_club_name"]).alias("official_club_name"),
        team_field(t["_short_club_name"]).alias("short_club_name"),
        team_field(last_text(t["SYMID"])).alias("symid"),
        team_field(parse_int(last_text(t["Founded"]))).alias("team_founded"),
        team_field(t["_country"]).alias("country"),
        team_field(t["_country_id"]).alias("country_id"),
        team_field(t["_country_iso"]).alias("country_iso"),
        team_field(t["_region_id"]).alias("region_id"),
        team_field(t["_region_name"]).alias("region_name"),
    ]
    for s in STAT_TYPES:
        name = "player_country" if s == "country" else s
        value = last_stat(stats, s)
        if s in ("birth_date", "join_date"):
            value = parse_date_lenient(value)
        elif s in ("weight", "height"):
            value = parse_int(value)
        cols.append(value.alias(name))
    cols.append(F.col("player._loan").alias("loan"))
    cols.append(loan_flag(F.col("player._loan")).alias("on_loan"))
    return listed.select(*cols)


def first_listing(rows: DataFrame) -> DataFrame:
    """Each player's first listing in a file, even under another team (missing uIDs are one value)."""
    w = Window.partitionBy("file_id", "p_id").orderBy("pos")
    return rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def fill_team_fields(rows: DataFrame) -> DataFrame:
    """Null team fields take the value of the same file's earlier row for that team."""
    w = Window.partitionBy("file_id", "t_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows
    for c in FILLED_TEAM_COLS:
        filled = filled.withColumn(
            c, F.when(F.col("t_id").isNotNull(), F.last(c, ignorenulls=True).over(w)).otherwise(F.col(c))
        )
    return filled


def staged_players(docs: DataFrame) -> DataFrame:
    """One cleaned row per player per file, with its team's details."""
    return fill_team_fields(first_listing(player_rows(listed_players(docs))))


def file_problems(docs: DataFrame) -> DataFrame:
    """Per parsed squads file: ``missing_field`` when the root timestamp, a player uID or a Stat Type is absent."""
    listed = listed_players(docs)
    per_player = listed.select(
        "file_id",
        (
            F.col("player._uID").isNull()
            | F.exists(F.coalesce(F.col("player.Stat"), F.array()), lambda s: s["_Type"].isNull())
        ).alias("bad"),
    )
    bad_players = per_player.groupBy("file_id").agg(F.max("bad").alias("bad_player"))
    base = docs.select("file_id", F.col("doc._timestamp").isNull().alias("no_timestamp"))
    return base.join(bad_players, "file_id", "left").select(
        "file_id", (F.col("no_timestamp") | F.coalesce(F.col("bad_player"), F.lit(False))).alias("missing_field")
    )
