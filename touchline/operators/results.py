"""Results feed: fixtures with their context, sides, stats, officials, goals and code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.arrays import n_items
from touchline.functions.scalars import (
    ZERO_TIMESTAMP,
    null_sentinel,
    parse_int,
    parse_match_date,
    parse_results_timestamp,
)
from touchline.functions.xmlcols import first_text, last_stat, last_where

FILE_COLS = ("file_id", "path", "file_name", "modification_time")

#: The three timing code lists of a results file: (type tag, list path, id attribute).
TIMING_LISTS = (
    ("detail", ("DetailTypes", "DetailType"), "_detail_id"),
    ("timestamp_accuracy", ("TimestampAccuracyTypes", "TimestampAccuracyType"), "_timestamp_accuracy_id"),
    ("timing", ("TimingType", "TimingType"), "_timing_id"),
)


def documents(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per ``SoccerDocument`` with its position ``d_pos`` and struct ``sd``; ``keep`` names further columns to keep."""
    return docs.select(*FILE_COLS, *keep, F.posexplode("doc.SoccerDocument").alias("d_pos", "sd"))


def match_data(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per ``SoccerDocument/MatchData`` with document context."""
    return documents(docs, *keep).select(*FILE_COLS, *keep, "d_pos", "sd", F.posexplode("sd.MatchData").alias("m_pos", "md"))


def side_ref(team_data, side: str):
    """``TeamRef`` of the last ``TeamData`` whose ``Side`` is ``side``, case ignored."""
    return last_where(team_data, lambda t: F.lower(t["_Side"]) == F.lit(side))["_TeamRef"]


def matches(docs: DataFrame, *keep: str) -> DataFrame:
    """One row per ``MatchInfo`` with document, fixture and side context (timing ids raw)."""
    md = match_data(docs, *keep).select("*", F.posexplode("md.MatchInfo").alias("i_pos", "mi"))
    return md.select(
        *FILE_COLS,
        *keep,
        "d_pos",
        "m_pos",
        "i_pos",
        F.col("sd._timestamp").alias("doc_timestamp"),
        F.col("md._uID").alias("g_id"),
        F.col("sd._competition_code").alias("competition_code"),
        parse_int(F.col("sd._competition_id")).alias("competition_id"),
        F.col("sd._competition_name").alias("competition_name"),
        F.col("sd._game_system_id").alias("game_system_id"),
        parse_int(F.col("sd._season_id")).alias("season_id"),
        F.col("sd._season_id").alias("season_text"),
        F.col("sd._season_name").alias("season_name"),
        parse_int(F.col("mi._MatchDay")).alias("match_day"),
        F.col("mi._MatchType").alias("match_type"),
        F.col("mi._MatchWinner").alias("match_winner"),
        F.col("mi._Period").alias("period"),
        parse_match_date(first_text(F.col("mi.Date"))).alias("match_date"),
        first_text(F.col("mi.TZ")).alias("match_tz"),
        F.col("mi._Venue_id").alias("venue_id"),
        F.col("mi._RoundType").alias("round_type"),
        F.col("mi._Leg").alias("leg"),
        F.col("mi._FirstLegId").alias("first_leg_id"),
        F.col("mi._AdditionalInfo").alias("additional_info"),
        null_sentinel(F.col("md._last_modified"), ZERO_TIMESTAMP).alias("last_modified"),
        last_stat(F.col("md.Stat"), "Venue").alias("venue"),
        last_stat(F.col("md.Stat"), "City").alias("city"),
        side_ref(F.col("md.TeamData"), "home").alias("home"),
        side_ref(F.col("md.TeamData"), "away").alias("away"),
        F.col("md._detail_id").alias("detail_id"),
        F.col("md._timestamp_accuracy_id").alias("timestamp_accuracy_id"),
        F.col("md._timing_id").alias("timing_id"),
    )


def _timing_entries(documents_in_file):
    """The entries of a file's timing code lists, with their place, as one array."""

    def entries(sd, d_pos):
        lists = [
            F.coalesce(F.transform(sd["TimingTypes"][outer][inner], lambda e, pos: F.struct(
                d_pos.alias("d_pos"), pos.alias("pos"), F.lit(tag).alias("type"), e[id_attr].alias("id"), e["_name"].alias("name")
            )), F.array())
            for tag, (outer, inner), id_attr in TIMING_LISTS
        ]
        return F.concat(*lists)

    return F.flatten(F.transform(documents_in_file, entries))


def timing_types(docs: DataFrame) -> DataFrame:
    """Each file's three timing code lists as one tagged lookup: file_id, type, id, name."""
    return docs.select("file_id", F.explode(_timing_entries(F.col("doc.SoccerDocument"))).alias("e")).select("file_id", "e.*")


def decoded_matches(docs: DataFrame) -> DataFrame:
    """Matches with their file's timing names; each matching list entry yields its own row.

    Ids match as text (an absent id matches an absent one, as in a frame merge),
    and empty ids become null afterwards.  A file brings its own lists, so names are
    looked up within the row.
    """
    m = matches(docs.withColumn("timing", _timing_entries(F.col("doc.SoccerDocument"))), "timing")
    for tag, col, name in (
        ("detail", "detail_id", "timing_detail_type"),
        ("timestamp_accuracy", "timestamp_accuracy_id", "timestamp_accuracy_type"),
        ("timing", "timing_id", "timing_type"),
    ):
        hits = F.filter("timing", lambda e: (e["type"] == F.lit(tag)) & e["id"].eqNullSafe(F.col(col)))
        m = m.select("*", F.explode_outer(F.transform(hits, lambda e: e["name"])).alias(name))
    return m.drop("timing").withColumns({
        col: F.nullif(F.col(col), F.lit("")) for col in ("detail_id", "timestamp_accuracy_id", "timing_id")
    })


def teams(docs: DataFrame) -> DataFrame:
    """One row per ``Name`` child of ``SoccerDocument/Team``: file_id, t_id, team_name."""
    t = documents(docs).select("file_id", "d_pos", F.posexplode("sd.Team").alias("t_pos", "t"))
    return t.select("file_id", "d_pos", "t_pos", F.col("t._uID").alias("t_id"), F.posexplode("t.Name").alias("n_pos", "team_name"))


def officials(docs: DataFrame) -> DataFrame:
    """One row per ``MatchOfficial`` with the official's own id and role."""
    mo = match_data(docs).select(*FILE_COLS, F.col("md._uID").alias("g_id"), F.explode("md.MatchOfficials").alias("mos"))
    return mo.select("file_id", "g_id", F.explode("mos.MatchOfficial").alias("o")).select(
        "file_id",
        "g_id",
        F.col("o._uID").alias("o_id"),
        F.col("o._FirstName").alias("first_name"),
        F.col("o._LastName").alias("last_name"),
        F.col("o._Type").alias("type"),
    )


def sides(docs: DataFrame) -> DataFrame:
    """One row per ``TeamData`` with its match, document context and goals."""
    md = match_data(docs)
    return md.select(
        *FILE_COLS,
        "d_pos",
        "m_pos",
        F.col("sd._competition_code").alias("competition_code"),
        F.col("sd._season_id").alias("season_id"),
        F.col("md._uID").alias("g_id"),
        F.col("md.MatchInfo").alias("infos"),
        F.posexplode("md.TeamData").alias("s_pos", "td"),
    )


def goals(docs: DataFrame) -> DataFrame:
    """One row per ``TeamData/Goal`` with side, team and the side's scores."""
    s = sides(docs).select("file_id", "g_id", "td", F.explode("td.Goal").alias("goal"))
    return s.select(
        "file_id",
        "g_id",
        F.col("td._TeamRef").alias("t_id"),
        F.col("td._Side").alias("side"),
        parse_int(F.col("td._Score")).alias("score"),
        parse_int(F.col("td._HalfScore")).alias("half_score"),
        F.col("goal._Period").alias("period"),
        F.col("goal._PlayerRef").alias("p_id"),
        F.col("goal._Type").alias("type"),
    )


def file_problems(docs: DataFrame) -> DataFrame:
    """Per parsed results file: ``missing_field`` and ``bad_value`` flags.

    Missing: a ``MatchInfo`` without ``Date`` or ``TZ``, a ``TeamData`` without
    ``Side``.  Bad: a present document timestamp not in ``yyyy-MM-dd HH-mm-ss``,
    a ``TZ`` longer than three characters.
    """
    sd = documents(docs)
    doc_bad = sd.select(
        "file_id",
        (F.col("sd._timestamp").isNotNull() & parse_results_timestamp(F.col("sd._timestamp")).isNull()).alias("bad"),
        F.lit(False).alias("missing"),
    )
    md = sd.select("file_id", F.explode("sd.MatchData").alias("md"))
    md_flags = md.select(
        "file_id",
        F.exists(F.coalesce(F.col("md.MatchInfo"), F.array()), lambda mi: F.length(first_text(mi["TZ"])) > 3).alias(
            "bad"
        ),
        (
            F.exists(
                F.coalesce(F.col("md.MatchInfo"), F.array()),
                lambda mi: (n_items(mi["Date"]) == 0) | (n_items(mi["TZ"]) == 0),
            )
            | F.exists(F.coalesce(F.col("md.TeamData"), F.array()), lambda t: t["_Side"].isNull())
        ).alias("missing"),
    )
    flags = doc_bad.unionByName(md_flags).groupBy("file_id").agg(
        F.max("missing").alias("missing_field"), F.max("bad").alias("bad_value")
    )
    return docs.select("file_id").join(flags, "file_id", "left").select(
        "file_id",
        F.coalesce(F.col("missing_field"), F.lit(False)).alias("missing_field"),
        F.coalesce(F.col("bad_value"), F.lit(False)).alias("bad_value"),
    )
