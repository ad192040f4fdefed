"""Reports over the stored warehouse model: events, qualifiers, rosters and loads.

Each report is one aggregate plan.  Where a distinct count or a top-k meets a key
that can hold a large share of the rows (a popular team or qualifier type), the
plan aggregates on the finer key first so that map-side combining absorbs the skew.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.scalars import utc_date
from touchline.sources.tables import Warehouse


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def model_event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored events and their qualifiers per team and event type, with the type's name."""
    wh = Warehouse(spark, root)
    q_per_event = wh["qualifier_state"].where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_q")
    )
    codes = wh["code_value"].select(F.col("code_id").alias("type_id"), F.col("value").alias("type_name"))
    ev = wh["event_state"].select("event_id", "event_team_id", "type_id", "event_player_id")
    per_group = (
        ev.join(q_per_event, "event_id", "left")
        .groupBy("event_team_id", "type_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("event_player_id").alias("n_players"),
            F.coalesce(F.sum("n_q"), F.lit(0)).cast("bigint").alias("n_qualifiers"),
            F.count("n_q").alias("n_with_qualifiers"),
        )
    )
    return per_group.join(codes, "type_id", "left").select(
        "event_team_id", "type_id", "type_name", "n_events", "n_players", "n_qualifiers", "n_with_qualifiers"
    )


def match_period_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per stored match and period: events, players, teams, success rate, last minute."""
    ev = Warehouse(spark, root)["event_state"]
    return ev.groupBy("match_id", "period_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("event_player_id").alias("n_players"),
        F.count_distinct("event_team_id").alias("n_teams"),
        (_count_if(F.col("outcome") == 1) / F.nullif(F.count("outcome"), F.lit(0))).cast("double").alias(
            "success_rate"
        ),
        F.max("min").alias("max_min"),
    )


def player_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per player in stored events: events, matches, types and successful actions, with the name."""
    wh = Warehouse(spark, root)
    per_player = (
        wh["event_state"].where(F.col("event_player_id").isNotNull())
        .groupBy("event_player_id")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("match_id").alias("n_matches"),
            F.count_distinct("type_id").alias("n_types"),
            _count_if(F.col("outcome") == 1).alias("n_successful"),
        )
    )
    players = wh["player_state"].select(
        F.col("player_id").alias("event_player_id"), "src_player_uid", "known_name"
    )
    return per_player.join(players, "event_player_id", "left").select(
        "event_player_id", "src_player_uid", "known_name", "n_events", "n_matches", "n_types", "n_successful"
    )


def qualifier_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stored qualifier code and raw type: volume, empty values, lengths, events covered."""
    q = Warehouse(spark, root)["qualifier_state"]
    return q.groupBy("qualifier_code_id", "src_qualifier_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _count_if(F.col("value").isNull()).alias("n_null_value"),
        F.count_distinct("event_id").alias("n_events"),
        F.max(F.length("value")).cast("int").alias("max_length"),
        F.count_distinct("value").alias("n_distinct_values"),
    )


def event_pitch_zones(spark: SparkSession, root: str) -> DataFrame:
    """Stored events per team, type and ten-by-ten pitch zone, for heat maps."""
    ev = Warehouse(spark, root)["event_state"].where(F.col("x").isNotNull() & F.col("y").isNotNull())

    def zone(c):
        return F.least(F.greatest(F.floor(F.col(c) / 10), F.lit(0)), F.lit(9)).cast("int")

    return ev.groupBy("event_team_id", "type_id", zone("x").alias("zone_x"), zone("y").alias("zone_y")).agg(
        F.count(F.lit(1)).alias("n_events"), _count_if(F.col("outcome") == 1).alias("n_successful")
    )


def events_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Each stored match's events per period and minute, with a running total."""
    per_min = Warehouse(spark, root)["event_state"].groupBy("match_id", "period_id", "min").agg(
        F.count(F.lit(1)).alias("n_events")
    )
    w = (
        Window.partitionBy("match_id", "period_id")
        .orderBy(F.col("min").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_min.withColumn("cumulative_events", F.sum("n_events").over(w).cast("bigint"))


def squad_size_by_team_season(spark: SparkSession, root: str) -> DataFrame:
    """Registered players per team and season, with loans, average height and positions."""
    wh = Warehouse(spark, root)
    per_team = wh["roster_state"].groupBy("team_id", "src_season_id").agg(
        F.count_distinct("player_id").alias("n_players"),
        _count_if(F.col("on_loan")).alias("n_on_loan"),
        F.avg("height").cast("double").alias("avg_height"),
        F.count_distinct("position").alias("n_positions"),
    )
    teams = wh["team_state"].select("team_id", "name")
    return per_team.join(teams, "team_id", "left").select(
        "team_id", "src_season_id", "name", "n_players", "n_on_loan", "avg_height", "n_positions"
    )


def player_team_moves(spark: SparkSession, root: str) -> DataFrame:
    """Players registered with two or more teams in one season: transfers and loans."""
    r = Warehouse(spark, root)["roster_state"]
    return (
        r.groupBy("player_id", "src_season_id")
        .agg(
            F.array_sort(F.collect_set("team_id")).alias("team_ids"),
            _count_if(F.col("on_loan")).alias("n_loans"),
            F.min("join_date").alias("first_join"),
            F.max("join_date").alias("last_join"),
        )
        .where(F.size("team_ids") >= 2)
        .select("player_id", "src_season_id", "team_ids", "n_loans", "first_join", "last_join")
    )


#: Natural keys of the model tables that the database once kept unique.
UNIQUE_KEYS = (
    ("country_state", ("name",)),
    ("competition_state", ("code", "season")),
    ("team_state", ("src_team_uid",)),
    ("player_state", ("src_player_uid",)),
    ("roster_state", ("player_id", "team_id", "src_season_id")),
    ("fixture_state", ("src_match_uid",)),
    ("event_state", ("src_event_uid",)),
    ("qualifier_state", ("src_qualifier_uid",)),
    ("code_value", ("type", "source_id")),
)


def _duplicate_keys(df: DataFrame, table: str, key_name: str, parts: list) -> DataFrame:
    cond = F.lit(True)
    for p in parts:
        cond = cond & p.isNotNull()
    key_value = F.concat_ws("|", *[p.cast("string") for p in parts])
    return (
        df.where(cond)
        .groupBy(key_value.alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") >= 2)
        .select(F.lit(table).alias("table_name"), F.lit(key_name).alias("key_name"), "key_value", "n_rows")
    )


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys held by two or more rows; a key with a null part never collides."""
    wh = Warehouse(spark, root)
    out = []
    for table, cols in UNIQUE_KEYS:
        out.append(_duplicate_keys(wh[table], table, "+".join(cols), [F.col(c) for c in cols]))
    tail = F.substring(F.col("src_match_uid"), 2, 2147483647)
    out.append(_duplicate_keys(wh["fixture_state"], "fixture_state", "match_uid_tail", [tail]))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


#: Foreign keys of the model: (child table, child column, parent table, parent key).
FOREIGN_KEYS = (
    ("team_state", "country_id", "country_state", "country_id"),
    ("player_state", "country_id", "country_state", "country_id"),
    ("player_state", "first_natlty_country_id", "country_state", "country_id"),
    ("roster_state", "player_id", "player_state", "player_id"),
    ("event_state", "event_player_id", "player_state", "player_id"),
    ("roster_state", "team_id", "team_state", "team_id"),
    ("fixture_state", "home_team_id", "team_state", "team_id"),
    ("fixture_state", "away_team_id", "team_state", "team_id"),
    ("fixture_state", "winner_team_id", "team_state", "team_id"),
    ("event_state", "event_team_id", "team_state", "team_id"),
    ("fixture_state", "competition_id", "competition_state", "competition_id"),
    ("event_state", "match_id", "fixture_state", "match_id"),
    ("event_state", "type_id", "code_value", "code_id"),
    ("qualifier_state", "qualifier_code_id", "code_value", "code_id"),
    ("qualifier_state", "event_id", "event_state", "event_id"),
)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Non-null foreign keys with no parent row, counted per value.

    Child values are aggregated before the anti join, so a key held by many rows
    is shuffled once per map task rather than once per row.
    """
    wh = Warehouse(spark, root)
    out = None
    for child, col, parent, key in FOREIGN_KEYS:
        counts = (
            wh[child].where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("bigint").alias("value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parents = wh[parent].select(F.col(key).cast("bigint").alias("value"))
        missing = counts.join(parents, "value", "left_anti").select(
            F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "value", "n_rows"
        )
        out = missing if out is None else out.unionByName(missing)
    return out


#: Declared text lengths of the model, in characters.
TEXT_LIMITS = (
    ("country_state", "name", 100), ("country_state", "code", 2),
    ("competition_state", "code", 10), ("competition_state", "name", 100), ("competition_state", "season_name", 25),
    ("team_state", "official_name", 100), ("team_state", "short_name", 50), ("team_state", "symid", 10),
    ("team_state", "region", 25), ("team_state", "src_team_uid", 25),
    ("player_state", "first_name", 50), ("player_state", "middle_name", 50), ("player_state", "last_name", 50),
    ("player_state", "known_name", 50), ("player_state", "birth_city", 50), ("player_state", "deceased", 25),
    ("player_state", "src_player_uid", 25),
    ("roster_state", "jersey_num", 25), ("roster_state", "preferred_foot", 25), ("roster_state", "season_name", 25),
    ("roster_state", "position", 50), ("roster_state", "position_side", 50),
    ("fixture_state", "type", 25), ("fixture_state", "period", 25), ("fixture_state", "src_match_uid", 25),
    ("fixture_state", "timezone", 3), ("fixture_state", "venue", 200), ("fixture_state", "city", 200),
    ("fixture_state", "round_type", 200), ("fixture_state", "leg", 200), ("fixture_state", "additional_info", 200),
    ("fixture_state", "timing_type", 50), ("fixture_state", "timing_detail_type", 50),
    ("fixture_state", "timestamp_accuracy_type", 100),
    ("event_state", "version", 50), ("event_state", "period_id", 50), ("event_state", "src_event_uid", 25),
    ("event_state", "src_event_id", 25),
    ("qualifier_state", "src_qualifier_uid", 25), ("qualifier_state", "src_qualifier_id", 25),
    ("code_value", "type", 50), ("code_value", "value", 50),
    ("load_audit", "status", 25), ("load_audit", "file_name", 50),
)


def check_text_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Text values longer than the model's declared lengths, which Parquet does not enforce."""
    wh = Warehouse(spark, root)
    by_table: dict[str, list] = {}
    for table, col, limit in TEXT_LIMITS:
        by_table.setdefault(table, []).append((col, limit))
    out = None
    for table, cols in by_table.items():
        # One scan per table: unpivot only the over-long values, then count them.
        df = wh[table]
        pieces = F.array(
            *[
                F.when(F.length(F.col(c)) > limit, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                for c, limit in cols
            ]
        )
        long_values = (
            df.select(F.explode(F.filter(pieces, lambda s: s.isNotNull())).alias("s"))
            .select("s.column_name", "s.value")
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(
                F.lit(table).alias("table_name"),
                "column_name",
                "value",
                F.length("value").cast("int").alias("length"),
                "n_rows",
            )
        )
        out = long_values if out is None else out.unionByName(long_values)
    return out


def latest_audit_time(audit: DataFrame):
    """The latest start or end time in the audit log (one scalar aggregate)."""
    return audit.agg(F.greatest(F.max("start_tms"), F.max("end_tms")).alias("as_of")).first()["as_of"]


def stuck_loads(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Loads still marked running with no end, and whether their file later loaded.

    ``as_of`` is the reporting instant; by default the latest time in the log.
    """
    audit = Warehouse(spark, root)["load_audit"]
    running = audit.where((F.col("status") == "running") & F.col("end_tms").isNull())
    later = (
        audit.where((F.col("status") == "success") & F.col("file_name").isNotNull() & F.col("file_tms").isNotNull())
        .groupBy("file_name", "file_tms")
        .agg(F.max("start_tms").alias("last_success_start"))
    )
    if as_of is None:
        as_of = latest_audit_time(audit)
    joined = running.join(later, ["file_name", "file_tms"], "left")
    hours = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("start_tms"))) / F.lit(3600.0e6)
    return joined.select(
        "audit_id",
        "file_name",
        "file_tms",
        "start_tms",
        hours.cast("double").alias("hours_open"),
        F.coalesce(F.col("last_success_start") > F.col("start_tms"), F.lit(False)).alias("has_later_success"),
    )


def load_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    """Load outcomes and durations per day and status."""
    audit = Warehouse(spark, root)["load_audit"].where(F.col("start_tms").isNotNull())
    secs = F.when(
        F.col("end_tms").isNotNull(),
        (F.unix_micros(F.col("end_tms")) - F.unix_micros(F.col("start_tms"))) / F.lit(1.0e6),
    )
    return audit.groupBy(utc_date("start_tms").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count_distinct("file_name").alias("n_files"),
        _count_if(F.col("file_tms").isNull()).alias("n_reconciliations"),
        F.avg(secs).cast("double").alias("avg_seconds"),
        F.max(secs).cast("double").alias("max_seconds"),
    )


#: Orphan ledger columns, the event key each names, and the dimension uid it matches.
ORPHAN_LINKS = (
    ("match_id", "match_id", "fixture_state", "src_match_uid"),
    ("player_id", "event_player_id", "player_state", "src_player_uid"),
    ("team_id", "event_team_id", "team_state", "src_team_uid"),
)


def dimension_uids(wh: Warehouse) -> DataFrame:
    """Distinct ``(column, raw_value)`` pairs the dimensions can resolve."""
    out = None
    for column, _key, table, uid in ORPHAN_LINKS:
        df = wh[table].where(F.col(uid).isNotNull()).select(
            F.lit(column).alias("column"), F.col(uid).alias("raw_value")
        ).distinct()
        out = df if out is None else out.unionByName(df)
    return out


def orphan_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Size of the orphan ledger per kind: rows, values, stale rows, rows resolvable now."""
    wh = Warehouse(spark, root)
    ledger = wh["orphan_key"]
    null_keys = wh["event_state"].where(F.col("src_event_uid").isNotNull()).groupBy(
        F.col("src_event_uid").alias("pk_value")
    ).agg(
        F.lit(True).alias("event_exists"),
        F.max(F.col("match_id").isNull()).alias("null_match_id"),
        F.max(F.col("event_player_id").isNull()).alias("null_player_id"),
        F.max(F.col("event_team_id").isNull()).alias("null_team_id"),
    )
    dims = dimension_uids(wh).withColumn("known", F.lit(True))
    j = ledger.join(null_keys, "pk_value", "left").join(dims, ["column", "raw_value"], "left")
    stale = F.col("pk_value").isNull() | F.col("event_exists").isNull()
    key_null = (
        F.when(F.col("column") == "match_id", F.col("null_match_id"))
        .when(F.col("column") == "player_id", F.col("null_player_id"))
        .when(F.col("column") == "team_id", F.col("null_team_id"))
    )
    resolvable = ~stale & (F.col("table") == "event") & F.coalesce(F.col("known"), F.lit(False)) & F.coalesce(
        key_null, F.lit(False)
    )
    return j.groupBy("table", "column").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("raw_value").alias("n_values"),
        _count_if(stale).alias("n_stale"),
        _count_if(resolvable).alias("n_resolvable"),
    )


def events_missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per fixture, stored events missing their type, team, player or match key."""
    wh = Warehouse(spark, root)
    per_match = wh["event_state"].groupBy("match_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        _count_if(F.col("type_id").isNull()).alias("n_null_type"),
        _count_if(F.col("event_team_id").isNull()).alias("n_null_team"),
        _count_if(F.col("event_player_id").isNull()).alias("n_null_player"),
    )
    fixtures = wh["fixture_state"].groupBy("match_id").agg(F.min("src_match_uid").alias("src_match_uid"),
                                                           F.lit(True).alias("has_fixture"))
    j = per_match.join(fixtures, "match_id", "left")
    dangling = F.when(F.col("match_id").isNotNull() & F.col("has_fixture").isNull(), F.col("n_events")).otherwise(0)
    return j.select(
        "match_id", "src_match_uid", "n_events", "n_null_type", "n_null_team", "n_null_player",
        dangling.cast("bigint").alias("n_dangling_match"),
    )


def event_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stored matches whose event sequence numbers have gaps or repeats.

    Sequence values are first reduced to distinct ``(match, seq)`` pairs with their
    row counts; the count of distinct numbers within ``1..max_seq`` is a second
    aggregate over those pairs after joining back each match's maximum.
    """
    ev = Warehouse(spark, root)["event_state"].where(F.col("match_id").isNotNull())
    parsed = F.coalesce(F.col("src_event_id").rlike(r"^[0-9]+$"), F.lit(False))
    seq = F.when(parsed, F.col("src_event_id").try_cast("bigint"))
    pairs = ev.groupBy("match_id", seq.alias("seq"), parsed.alias("ok")).agg(F.count(F.lit(1)).alias("n"))
    per_match = pairs.groupBy("match_id").agg(
        F.sum(F.when(F.col("ok"), F.col("n")).otherwise(0)).cast("bigint").alias("n_events"),
        _count_if(F.col("ok")).alias("n_distinct"),
        F.max(F.when(F.col("ok"), F.col("seq"))).alias("max_seq"),
        F.sum(F.when(~F.col("ok"), F.col("n")).otherwise(0)).cast("bigint").alias("n_unparsed"),
    ).where(F.col("n_distinct") > 0)
    in_range = (
        pairs.where(F.col("ok"))
        .join(per_match.select("match_id", "max_seq"), "match_id")
        .where((F.col("seq") >= 1) & (F.col("seq") <= F.col("max_seq")))
        .groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("n_in_range"))
    )
    return per_match.join(in_range, "match_id", "left").select(
        "match_id",
        "n_events",
        "n_distinct",
        "max_seq",
        (F.col("max_seq") - F.coalesce(F.col("n_in_range"), F.lit(0))).cast("bigint").alias("n_missing"),
        (F.col("n_events") - F.col("n_distinct")).cast("bigint").alias("n_repeated"),
        "n_unparsed",
    )


def frequent_qualifier_values(spark: SparkSession, root: str, top_n: int = 10, spread: int = 16) -> DataFrame:
    """The ``top_n`` most frequent values of each stored qualifier type, with their share.

    Exact two-stage top-k: values are counted, a provisional top-k is taken within
    each of ``spread`` hash slices of a type's values, and the final top-k is taken
    over those candidates.  Every value lives in exactly one slice, so nothing is
    lost, and no task has to rank all values of a popular type.
    """
    q = Warehouse(spark, root)["qualifier_state"].where(F.col("value").isNotNull())
    counts = q.groupBy("src_qualifier_id", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = counts.groupBy("src_qualifier_id").agg(F.sum("n_rows").alias("total"))
    order = [F.col("n_rows").desc(), F.col("value").asc()]
    slice_w = Window.partitionBy("src_qualifier_id", "slice").orderBy(*order)
    candidates = (
        counts.withColumn("slice", F.pmod(F.xxhash64("value"), F.lit(spread)))
        .withColumn("r", F.row_number().over(slice_w))
        .where(F.col("r") <= top_n)
        .drop("r", "slice")
    )
    w = Window.partitionBy("src_qualifier_id").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top_n)
    totals = totals.withColumnRenamed("src_qualifier_id", "t_type")
    joined = ranked.join(totals, ranked["src_qualifier_id"].eqNullSafe(totals["t_type"]), "left")
    return joined.select(
        "src_qualifier_id",
        F.col("rank").cast("int"),
        "value",
        "n_rows",
        (F.col("n_rows") / F.col("total")).cast("double").alias("share"),
    )


def approx_distinct_players_per_team(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players per team in stored events (HyperLogLog++), exact event counts."""
    ev = Warehouse(spark, root)["event_state"].where(F.col("event_team_id").isNotNull())
    return ev.groupBy("event_team_id").agg(
        F.approx_count_distinct("event_player_id", rsd).cast("double").alias("est_players"),
        F.count(F.lit(1)).alias("n_events"),
    )


def approx_position_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of x and y per stored event type, with exact event counts."""
    ev = Warehouse(spark, root)["event_state"].where(F.col("type_id").isNotNull())
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    agg = ev.groupBy("type_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.percentile_approx(F.col("x").cast("double"), probs, accuracy).alias("xq"),
        F.percentile_approx(F.col("y").cast("double"), probs, accuracy).alias("yq"),
    )
    return agg.select(
        "type_id",
        "n_events",
        *[F.col("xq")[i].alias(f"x_{n}") for i, n in enumerate(("q1", "median", "q3"))],
        *[F.col("yq")[i].alias(f"y_{n}") for i, n in enumerate(("q1", "median", "q3"))],
    )


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per player and competition season of the fixture: events, matches, types and successful actions.

    A league and a cup of one season are two competition seasons.

    Events reach their season through the fixture's competition; events whose
    fixture or competition is unknown form a null season.
    """
    wh = Warehouse(spark, root)
    fixtures = wh["fixture_state"].select("match_id", "competition_id").dropDuplicates(["match_id"])
    seasons = wh["competition_state"].select("competition_id", "season").dropDuplicates(["competition_id"])
    ev = wh["event_state"].where(F.col("event_player_id").isNotNull())
    return (
        ev.join(fixtures, "match_id", "left")
        .join(seasons, "competition_id", "left")
        .groupBy("event_player_id", "competition_id", "season")
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.count_distinct("match_id").alias("n_matches"),
            F.count_distinct("type_id").alias("n_types"),
            _count_if(F.col("outcome") == 1).alias("n_successful"),
        )
    )


def match_timeline_gaps(spark: SparkSession, root: str, min_gap_seconds: int = 300) -> DataFrame:
    """Stretches of a stored match period longer than ``min_gap_seconds`` without any event.

    Events are ordered by match clock within each match and period; a gap is the
    time between consecutive events.  Long gaps point at lost sections of a feed.
    """
    ev = Warehouse(spark, root)["event_state"].where(
        F.col("match_id").isNotNull() & F.col("min").isNotNull() & F.col("sec").isNotNull()
    )
    clock = (F.col("min") * 60 + F.col("sec")).cast("bigint")
    w = Window.partitionBy("match_id", "period_id").orderBy("clock", "event_id")
    gaps = (
        ev.withColumn("clock", clock)
        .withColumn("gap_start", F.lag("clock").over(w))
        .where(F.col("gap_start").isNotNull() & (F.col("clock") - F.col("gap_start") > min_gap_seconds))
    )
    return gaps.select(
        "match_id",
        "period_id",
        F.col("gap_start").alias("gap_start_second"),
        F.col("clock").alias("gap_end_second"),
        (F.col("clock") - F.col("gap_start")).alias("gap_seconds"),
    )
