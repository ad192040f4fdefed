"""F24 events feed: shredding games, events and qualifiers, and checking files.

Events are built straight from the parsed documents at event grain, before the
qualifiers multiply them; qualifier-grain staging rows are an explode of that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.scalars import (
    ZERO_TIMESTAMP,
    is_decimal_text,
    is_integer_text,
    null_sentinel,
    parse_decimal,
    parse_int,
    parse_iso_timestamp,
)

#: Game attributes carried onto each event, with their staging names.
GAME_FIELDS = (
    "season_id", "season_name", "competition_id", "competition_name", "matchday", "game_date",
    "period_1_start", "period_2_start", "home_team_id", "home_team_name", "home_score",
    "away_team_id", "away_team_name", "away_score",
)
#: Event attributes kept as text, with their staging names.
EVENT_FIELDS = (
    "event_id", "type_id", "period_id", "min", "sec", "team_id", "player_id", "outcome",
    "x", "y", "timestamp", "last_modified", "version",
)
#: Game attributes that are integers in staging.
GAME_INTS = ("season_id", "competition_id", "matchday", "home_score", "away_score")
#: Event attributes that must be integers or decimals for a file to load.
EVENT_INTS = ("type_id", "min", "sec", "outcome")
EVENT_DECIMALS = ("x", "y")

FILE_COLS = ("file_id", "path", "file_name", "modification_time")


def _field_names(dtype) -> set[str]:
    return {f.name for f in dtype.fields}


def events(docs: DataFrame) -> DataFrame:
    """One row per ``Game/Event`` with raw text attributes, document positions and ``Q``.

    Columns: file context, ``root_timestamp`` text, ``g_pos``, ``g_uid``, the game
    attributes as ``game_<name>``, ``e_pos``, ``e_uid``, the event attributes by name
    (text), ``q`` (the qualifier array) and ``n_q``.  A game without events gives no row.
    Documents parsed with a narrower schema give null for the attributes they lack.
    """
    game_type = docs.schema["doc"].dataType["Game"].dataType.elementType
    game_fields = _field_names(game_type)
    event_fields = _field_names(game_type["Event"].dataType.elementType)

    def game_attr(f):
        return F.col(f"game._{f}") if f"_{f}" in game_fields else F.lit(None).cast("string")

    def event_attr(f):
        return F.col(f"ev._{f}") if f"_{f}" in event_fields else F.lit(None).cast("string")

    games = docs.select(
        *FILE_COLS,
        F.col("doc._timestamp").alias("root_timestamp"),
        F.posexplode("doc.Game").alias("g_pos", "game"),
    )
    flat = games.select(
        *FILE_COLS,
        "root_timestamp",
        "g_pos",
        F.col("game._id").alias("g_uid"),
        *[game_attr(f).alias(f"game_{f}") for f in GAME_FIELDS],
        F.posexplode("game.Event").alias("e_pos", "ev"),
    )
    return flat.select(
        *FILE_COLS,
        "root_timestamp",
        "g_pos",
        "g_uid",
        *[f"game_{f}" for f in GAME_FIELDS],
        "e_pos",
        F.col("ev._id").alias("e_uid"),
        *[event_attr(f).alias(f) for f in EVENT_FIELDS],
        F.col("ev.Q").alias("q"),
        F.coalesce(F.size(F.col("ev.Q")), F.lit(0)).alias("n_q"),
    )


def staging_rows(evts: DataFrame) -> DataFrame:
    """Qualifier-grain staging rows: one per ``Q``, or one with null qualifier fields.

    Integer, decimal and timestamp columns that do not parse are null, and the
    ``0000-00-00T00:00:00`` modification time is null.
    """
    exploded = evts.select("*", F.posexplode_outer("q").alias("q_pos", "qq"))
    cols = [
        F.col("file_id"),
        F.col("file_name"),
        parse_iso_timestamp(F.col("root_timestamp")).alias("file_timestamp"),
        F.col("g_uid"),
    ]
    for f in GAME_FIELDS:
        c = F.col(f"game_{f}")
        cols.append((parse_int(c) if f in GAME_INTS else c).alias(f))
    cols.append(F.col("e_uid"))
    for f in EVENT_FIELDS:
        c = F.col(f)
        if f in ("min", "sec", "outcome"):
            c = parse_int(c)
        elif f in EVENT_DECIMALS:
            c = parse_decimal(c)
        elif f == "last_modified":
            c = parse_iso_timestamp(null_sentinel(c, ZERO_TIMESTAMP))
        cols.append(c.alias(f))
    cols += [
        F.col("qq._id").alias("q_uid"),
        F.col("qq._qualifier_id").alias("qualifier_id"),
        F.col("qq._value").alias("value"),
    ]
    return exploded.select(*cols)


def bad_value_flag(evts: DataFrame) -> DataFrame:
    """Per event row: true when a present numeric attribute does not parse."""
    bad = F.lit(False)
    for f in EVENT_INTS:
        bad = bad | (F.col(f).isNotNull() & ~is_integer_text(F.col(f)))
    for f in EVENT_DECIMALS:
        bad = bad | (F.col(f).isNotNull() & ~is_decimal_text(F.col(f)))
    q_bad = F.exists(
        F.coalesce(F.col("q"), F.array()),
        lambda q: q["_qualifier_id"].isNotNull() & ~is_integer_text(q["_qualifier_id"]),
    )
    return evts.withColumn("bad_value", bad | q_bad)


def event_payload():
    """The event's loaded values; two copies of one id that differ here conflict."""
    return F.struct(
        parse_int(F.col("type_id")).alias("type_id"),
        F.col("version"),
        parse_decimal(F.col("x")).alias("x"),
        parse_decimal(F.col("y")).alias("y"),
        parse_int(F.col("outcome")).alias("outcome"),
        parse_int(F.col("min")).alias("min"),
        parse_int(F.col("sec")).alias("sec"),
        F.col("period_id"),
        F.col("team_id"),
        F.col("player_id"),
        F.col("g_uid"),
        F.col("event_id"),
    )


def qualifiers(evts: DataFrame) -> DataFrame:
    """One row per ``Q`` with its event's uid and position: file_id, e_uid, q_uid, qualifier_id, value."""
    return evts.select(
        *FILE_COLS, "e_uid", "e_pos", F.posexplode("q").alias("q_pos", "qq")
    ).select(
        *FILE_COLS,
        "e_uid",
        "e_pos",
        "q_pos",
        F.col("qq._id").alias("q_uid"),
        F.col("qq._qualifier_id").alias("qualifier_id"),
        F.col("qq._value").alias("value"),
    )


def duplicated_codes(code: DataFrame) -> DataFrame:
    """``(type, source_id)`` pairs held by more than one code row."""
    return (
        code.where(F.col("source_id").isNotNull())
        .groupBy("type", "source_id")
        .count()
        .where(F.col("count") > 1)
        .select("type", "source_id")
    )


def file_problems(evts: DataFrame, code: DataFrame | None = None) -> DataFrame:
    """Per F24 file with events: ``bad_value`` and ``conflict`` flags.

    A conflict is an Event id or a Q id held by two rows that differ, or (when the
    code lookup is given) an event or qualifier type matched by two code rows.
    Each test is an aggregate with map-side combining, so a game resent many
    times does not pile its rows into one task.
    """
    flagged = bad_value_flag(evts).withColumn("payload", event_payload())
    per_event = (
        flagged.where(F.col("e_uid").isNotNull())
        .groupBy("file_id", "e_uid")
        .agg(F.min("payload").alias("lo"), F.max("payload").alias("hi"))
        .where(~F.col("lo").eqNullSafe(F.col("hi")))
        .select("file_id", F.lit(True).alias("event_conflict"))
        .distinct()
    )
    q = qualifiers(evts).where(F.col("q_uid").isNotNull())
    q_payload = F.struct("qualifier_id", "value", "e_uid")
    per_q = (
        q.groupBy("file_id", "q_uid")
        .agg(F.min(q_payload).alias("lo"), F.max(q_payload).alias("hi"))
        .where(~F.col("lo").eqNullSafe(F.col("hi")))
        .select("file_id", F.lit(True).alias("q_conflict"))
        .distinct()
    )
    base = flagged.groupBy("file_id").agg(F.max("bad_value").alias("bad_value"))
    out = base.join(per_event, "file_id", "left").join(per_q, "file_id", "left")
    conflict = F.coalesce(F.col("event_conflict"), F.lit(False)) | F.coalesce(F.col("q_conflict"), F.lit(False))
    if code is not None:
        dups = duplicated_codes(code)
        ev_dup = (
            evts.select("file_id", parse_int(F.col("type_id")).alias("source_id"))
            .join(dups.where(F.col("type") == "event_type").select("source_id"), "source_id", "left_semi")
            .select("file_id")
        )
        q_dup = (
            q.select("file_id", parse_int(F.col("qualifier_id")).alias("source_id"))
            .join(dups.where(F.col("type") == "qualifier_type").select("source_id"), "source_id", "left_semi")
            .select("file_id")
        )
        code_conflict = ev_dup.unionByName(q_dup).distinct().withColumn("code_conflict", F.lit(True))
        out = out.join(code_conflict, "file_id", "left")
        conflict = conflict | F.coalesce(F.col("code_conflict"), F.lit(False))
    return out.select("file_id", F.coalesce(F.col("bad_value"), F.lit(False)).alias("bad_value"), conflict.alias("conflict"))
