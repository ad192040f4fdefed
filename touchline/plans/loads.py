"""Loading deliveries into the warehouse model: F24 events, squads, results, repairs.

Every load takes the stored model and the landing table and returns the new
model tables as DataFrames; nothing is written until :func:`publish`.  Many files
load in one job: within a feed, files are ordered by arrival
``(modification_time, path, file_id)`` and each key takes its values from the last
successful file that names it.  A file that fails is reported and audited and
changes nothing, while the others load.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scalars import (
    parse_int,
    parse_iso_timestamp,
    parse_results_timestamp,
    prefix_key,
    utc_instant,
    utc_wall_clock,
)
from touchline.operators import f24, merge, results, squads
from touchline.operators.validation import assess_feed, assess_parsed
from touchline.plans import event_parts
from touchline.session import checkpointed
from touchline.sources import feeds
from touchline.sources.tables import MODEL_TABLES, Warehouse

RECONCILIATION = "orphan key reconciliation"


#: What orders deliveries by arrival.
ARRIVAL = ("modification_time", "path", "file_id")


def arrival() -> Column:
    return F.struct(*ARRIVAL)


def default_load_time(files: DataFrame) -> _dt.datetime:
    """A repeatable load time: the latest arrival in the landing table, as wall-clock UTC."""
    value = files.agg(utc_wall_clock(F.max("modification_time")).alias("t")).first()["t"]
    return value if value is not None else _dt.datetime(1970, 1, 1)


@dataclass
class ModelState:
    """The model tables as DataFrames; a load returns a new state."""

    tables: dict[str, DataFrame]
    audit_rows: list[DataFrame] = field(default_factory=list)
    #: Parts of the event tables that loads changed, where these are stored in parts.
    touched: frozenset[int] = frozenset()

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "ModelState":
        wh = Warehouse(spark, root)
        return cls({name: wh[name] for name in MODEL_TABLES})

    @classmethod
    def read_paths(cls, spark: SparkSession, paths: dict[str, str]) -> "ModelState":
        """A state whose tables come from the given Parquet paths."""
        return cls({name: spark.read.parquet(path) for name, path in paths.items()})

    def changed_tables(self, before: "ModelState") -> list[str]:
        """Names of tables this state replaced relative to ``before``."""
        return [name for name, df in self.tables.items() if before.tables.get(name) is not df]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def replace(self, **tables: DataFrame) -> "ModelState":
        merged = dict(self.tables)
        merged.update(tables)
        return ModelState(merged, list(self.audit_rows), self.touched)


# ---------------------------------------------------------------------------
# Files, outcomes and audit rows


def assessed_files(files: DataFrame, feed: str, code: DataFrame | None = None) -> DataFrame:
    """Deliveries of one feed without repeats, with ``reason`` (null when they load)."""
    return assess_feed(files, feed, code, skip_repeats=True)


def parsed_once(files: DataFrame, feed: str, code: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """One parse of a feed's deliveries (repeats skipped), written once and assessed from the copy.

    Returns ``(assessed, docs)``: every delivery with its ``reason``, and the parsed
    documents of those that load.
    """
    parsed = checkpointed(
        feeds.all_parsed_feed(files, feed, skip_repeats=True).select(
            "file_id", "path", "file_name", "feed", "modification_time", "length", "well_formed", "doc"
        )
    )
    assessed = checkpointed(assess_parsed(parsed, feed, code))
    ok = assessed.where(F.col("reason").isNull()).select("file_id")
    docs = parsed.where(F.col("well_formed")).join(ok, "file_id", "left_semi")
    return assessed, docs


def audit_rows(assessed: DataFrame, file_times: DataFrame, base_id: int, load_time: _dt.datetime) -> DataFrame:
    """One audit row per assessed file: ``success``, or ``fail`` with its reason as message."""
    stamp = utc_instant(F.lit(load_time).cast("timestamp_ntz"))
    rows = assessed.join(file_times, "file_id", "left").select(
        "file_id",
        "modification_time",
        "path",
        F.when(F.col("reason").isNull(), F.lit("success")).otherwise(F.lit("fail")).alias("status"),
        stamp.alias("start_tms"),
        stamp.alias("end_tms"),
        F.col("file_tms").cast("timestamp_ntz").alias("file_tms"),
        F.col("file_name"),
        F.when(F.col("reason").isNotNull(), F.concat(F.lit("load failed: "), F.col("reason"))).alias("message"),
    )
    numbered = merge.assign_surrogate_keys(rows, ["modification_time", "path", "file_id"], "audit_id", base_id)
    return numbered


def _audit_table(numbered: DataFrame) -> DataFrame:
    return numbered.select("audit_id", "status", "start_tms", "end_tms", "file_tms", "file_name", "message")


# ---------------------------------------------------------------------------
# F24


@dataclass
class F24Load:
    events: DataFrame
    qualifiers: DataFrame
    orphans: DataFrame
    audit: DataFrame
    state: ModelState


def _first_code(code: DataFrame, code_type: str) -> DataFrame:
    return (
        code.where((F.col("type") == F.lit(code_type)) & F.col("source_id").isNotNull())
        .groupBy("source_id")
        .agg(F.min("code_id").alias("code_id"))
    )


def _uid_index(df: DataFrame, uid: str, key: str, alias: str) -> DataFrame:
    return df.where(F.col(uid).isNotNull()).groupBy(F.col(uid).alias(f"{alias}_uid")).agg(
        F.min(key).alias(alias)
    )


def load_f24(state: ModelState, files: DataFrame, load_time: _dt.datetime, check_codes: bool = True) -> F24Load:
    """Replaces resent events and their qualifiers, resolves keys, records orphans, audits files.

    With ``check_codes``, a file whose event or qualifier type matches two code
    rows fails, since its rows could not be coded unambiguously.
    """
    code = state["code_value"]
    assessed, docs = parsed_once(files, feeds.F24, code if check_codes else None)
    # One parse of the loading files; every later branch reads this narrow copy.
    evts = checkpointed(
        f24.events(docs).select(
            "file_id", "path", "file_name", "modification_time", "root_timestamp", "g_pos", "g_uid", "e_pos",
            "e_uid", *f24.EVENT_FIELDS, "q",
        ).withColumnRenamed("event_id", "event_seq")
    )
    file_times = docs.select("file_id", parse_iso_timestamp(F.col("doc._timestamp")).alias("file_tms"))
    base_audit = merge.max_id(state["load_audit"], "audit_id")
    audit = checkpointed(audit_rows(assessed, file_times, base_audit, load_time))
    audit_ids = audit.select("file_id", F.col("audit_id").alias("load_audit_id"))
    stamp = F.lit(load_time).cast("timestamp_ntz")

    # Events: each Event id once, from its last file; keys resolved against the stored dimensions.
    order = F.struct(arrival(), (-F.col("g_pos")), (-F.col("e_pos")))
    keyed = evts.where(F.col("e_uid").isNotNull())
    value_cols = ["file_id", "g_uid", "event_seq"] + [c for c in f24.EVENT_FIELDS if c != "event_id"]
    latest = merge.latest_per_key(keyed, ["e_uid"], value_cols, order)
    teams = _uid_index(state["team_state"], "src_team_uid", "team_id", "team")
    players = _uid_index(state["player_state"], "src_player_uid", "player_id", "player")
    fixtures = _uid_index(state["fixture_state"], "src_match_uid", "match_id", "match")
    ev_codes = _first_code(code, "event_type").withColumnRenamed("source_id", "_type_num")
    # Written before it is numbered, as numbering reads it twice.
    resolved = checkpointed(
        latest.withColumn("_type_num", parse_int(F.col("type_id")))
        .withColumn("team_uid", prefix_key("t", F.col("team_id")))
        .withColumn("player_uid", prefix_key("p", F.col("player_id")))
        .withColumn("match_uid", prefix_key("g", F.col("g_uid")))
        .join(ev_codes, "_type_num", "left")
        .join(teams, "team_uid", "left")
        .join(players, "player_uid", "left")
        .join(fixtures, "match_uid", "left")
        .join(audit_ids, "file_id", "left")
    )
    stored, stored_q = state["event_state"], state["qualifier_state"]
    q_rows = f24.qualifiers(evts).withColumnRenamed("qualifier_id", "q_type")
    mentioned_events = keyed.select(F.col("e_uid").alias("_uid")).distinct()
    mentioned_q = q_rows.where(F.col("q_uid").isNotNull()).select(F.col("q_uid").alias("_quid")).distinct()
    # Tables in parts: only the parts that deliveries mention are read in full and replaced.
    touched = event_parts.touched_by(stored, stored_q, keyed, mentioned_events, mentioned_q)
    untouched, stored = event_parts.split(stored, touched)
    untouched_q, stored_q = event_parts.split(stored_q, touched)
    numbered = merge.assign_surrogate_keys(resolved, ["e_uid"], "event_id", merge.max_id(state["event_state"], "event_id"))
    new_events = checkpointed(numbered.select(
        "event_id",
        F.col("code_id").alias("type_id"),
        "version",
        f24.parse_decimal(F.col("x")).alias("x"),
        f24.parse_decimal(F.col("y")).alias("y"),
        parse_int(F.col("outcome")).alias("outcome"),
        parse_int(F.col("min")).alias("min"),
        parse_int(F.col("sec")).alias("sec"),
        "period_id",
        F.col("team").alias("event_team_id"),
        F.col("player").alias("event_player_id"),
        F.col("match").alias("match_id"),
        F.col("e_uid").alias("src_event_uid"),
        F.col("event_seq").alias("src_event_id"),
        stamp.alias("insert_tms"),
        F.lit(None).cast("timestamp_ntz").alias("update_tms"),
        F.col("load_audit_id").alias("insert_audit_id"),
        F.lit(None).cast("bigint").alias("update_audit_id"),
        "file_id", "team_uid", "player_uid", "match_uid", event_parts.part_of(F.col("match_uid")).alias(event_parts.PART),
    ))
    reloaded = merge.shuffled(new_events.select(F.col("src_event_uid").alias("_uid")))
    kept_events = stored.join(reloaded, stored["src_event_uid"] == reloaded["_uid"], "left_anti")
    event_table = kept_events.unionByName(new_events.select(*stored.columns))

    # Qualifiers: a stored one stays only if no loading file mentions its event or
    # its own id; a delivered one is inserted only from the file that is last to
    # mention both its event and its own id.
    # What is purged is found by ids alone and written out, so the join with whole rows is planned by its real size.
    purged_events = checkpointed(
        stored.join(merge.shuffled(mentioned_events), stored["src_event_uid"] == mentioned_events["_uid"], "left_semi").select(
            F.col("event_id").alias("_purged_eid")
        )
    )
    is_purged = stored_q["event_id"] == purged_events["_purged_eid"]
    # Few resent qualifiers stood under another event than those purged.
    moved_q = checkpointed(
        stored_q.select("event_id", "src_qualifier_uid")
        .join(merge.shuffled(mentioned_q), F.col("src_qualifier_uid") == F.col("_quid"), "left_semi")
        .join(purged_events, F.col("event_id") == F.col("_purged_eid"), "left_anti")
        .select(F.col("src_qualifier_uid").alias("_quid"))
    )
    surviving_q = stored_q.join(purged_events, is_purged, "left_anti").join(
        moved_q, stored_q["src_qualifier_uid"] == moved_q["_quid"], "left_anti"
    )
    # The copies of a qualifier within one file are equal, as the file would fail otherwise.
    last_q = merge.latest_per_key(
        q_rows.where(F.col("q_uid").isNotNull()), ["q_uid"], ["e_uid", "q_type", "value", "file_id"],
        F.struct(arrival(), -F.col("e_pos"), -F.col("q_pos")),
    )
    last_e = new_events.select(
        F.col("src_event_uid").alias("e_uid"), "file_id", F.col("event_id").alias("_new_eid"), event_parts.PART
    )
    q_codes = _first_code(code, "qualifier_type").withColumnRenamed("source_id", "_q_num")
    fresh_q = checkpointed(
        last_q.join(merge.shuffled(last_e), ["e_uid", "file_id"])
        .withColumn("_q_num", parse_int(F.col("q_type")))
        .join(q_codes, "_q_num", "left")
        .join(audit_ids, "file_id", "left")
        .select("q_uid", "q_type", "value", "code_id", "_new_eid", "load_audit_id", event_parts.PART)
    )
    fresh_q = merge.assign_surrogate_keys(fresh_q, ["q_uid"], "qualifier_id", merge.max_id(state["qualifier_state"], "qualifier_id")).select(
        "qualifier_id",
        F.col("code_id").alias("qualifier_code_id"),
        "value",
        F.col("q_uid").alias("src_qualifier_uid"),
        F.col("q_type").alias("src_qualifier_id"),
        F.col("_new_eid").alias("event_id"),
        stamp.alias("insert_tms"),
        F.lit(None).cast("timestamp_ntz").alias("update_tms"),
        F.col("load_audit_id").alias("insert_audit_id"),
        F.lit(None).cast("bigint").alias("update_audit_id"),
        event_parts.PART,
    )
    qualifier_table = surviving_q.select(*stored_q.columns).unionByName(fresh_q.select(*stored_q.columns))

    # Orphan ledger: clear rows of reloaded events, then record ids no dimension knows.
    ledger = state["orphan_key"]
    cleared = ledger.join(
        reloaded, (ledger["table"] == F.lit("event")) & (ledger["pk_value"] == reloaded["_uid"]), "left_anti"
    )
    orphan_table = cleared.select("table", "column", "raw_value", "pk_value")
    for column, uid_col, key_col in ORPHAN_COLUMNS:
        part = new_events.where(F.col(uid_col).isNotNull() & F.col(key_col).isNull()).select(
            F.lit("event").alias("table"), F.lit(column).alias("column"), F.col(uid_col).alias("raw_value"),
            F.col("src_event_uid").alias("pk_value"),
        )
        orphan_table = orphan_table.unionByName(part)

    if touched is not None:
        event_table, qualifier_table = untouched.unionByName(event_table), untouched_q.unionByName(qualifier_table)
    audit_table = state["load_audit"].unionByName(_audit_table(audit))
    new_state = state.replace(
        event_state=event_table, qualifier_state=qualifier_table, orphan_key=orphan_table, load_audit=audit_table
    )
    new_state.touched = state.touched | set(touched or ())
    return F24Load(event_table, qualifier_table, orphan_table, audit, new_state)


#: Orphan ledger columns, the raw uid column of a loaded event, and the event key it fills.
ORPHAN_COLUMNS = (
    ("team_id", "team_uid", "event_team_id"),
    ("player_id", "player_uid", "event_player_id"),
    ("match_id", "match_uid", "match_id"),
)


# ---------------------------------------------------------------------------
# Squads


@dataclass
class SquadsLoad:
    countries: DataFrame
    teams: DataFrame
    players: DataFrame
    rosters: DataFrame
    audit: DataFrame
    state: ModelState


def _name_index(countries: DataFrame) -> DataFrame:
    return countries.where(F.col("name").isNotNull()).groupBy(F.col("name").alias("_cname")).agg(
        F.min("country_id").alias("_cid")
    )


def _lookup_country(df: DataFrame, name_col: str, out_col: str, index: DataFrame) -> DataFrame:
    idx = index.withColumnRenamed("_cname", f"_n_{out_col}").withColumnRenamed("_cid", out_col)
    return df.join(idx, df[name_col] == idx[f"_n_{out_col}"], "left").drop(f"_n_{out_col}")


def team_detail_conflicts(staged: DataFrame) -> DataFrame:
    """Files that give one team two different detail sets."""
    details = F.struct("team_name", "official_club_name", "short_club_name", "symid", "team_founded", "region_name", "country")
    return (
        staged.where(F.col("t_id").isNotNull())
        .groupBy("file_id", "t_id")
        .agg(F.min(details).alias("lo"), F.max(details).alias("hi"))
        .where(~F.col("lo").eqNullSafe(F.col("hi")))
        .select("file_id")
        .distinct()
    )


def load_squads(state: ModelState, files: DataFrame, load_time: _dt.datetime) -> SquadsLoad:
    """Countries, team details, players and rosters from squads deliveries; only changed rows move."""
    assessed, docs = parsed_once(files, feeds.SQUADS)
    staged = checkpointed(squads.staged_players(docs))
    file_times = docs.select("file_id", parse_iso_timestamp(F.col("doc._timestamp")).alias("file_tms"))
    audit = checkpointed(audit_rows(assessed, file_times, merge.max_id(state["load_audit"], "audit_id"), load_time))
    audit_ids = audit.select("file_id", F.col("audit_id").alias("load_audit_id"))
    staged = staged.join(audit_ids, "file_id", "left")
    order = arrival()

    # Countries: every name mentioned; a code from the last file giving the name with an ISO code.
    names = staged.select("file_id", "load_audit_id", F.explode(F.array("country", "player_country", "first_nationality")).alias("name")).where(
        F.col("name").isNotNull()
    )
    named = names.groupBy("name").agg(F.max_by("load_audit_id", F.col("file_id")).alias("load_audit_id"))
    codes = (
        staged.where(F.col("country").isNotNull() & F.col("country_iso").isNotNull())
        .groupBy(F.col("country").alias("name"))
        .agg(F.max_by("country_iso", F.struct(arrival(), F.col("pos"))).alias("iso"))
    )
    incoming_c = named.join(codes, "name", "left")
    stored_c = state["country_state"]
    known_code = stored_c.groupBy(F.col("name").alias("_kn")).agg(F.max("code").alias("_kc"))
    incoming_c = incoming_c.join(known_code, incoming_c["name"] == known_code["_kn"], "left").select(
        "name", F.coalesce(F.col("iso"), F.col("_kc")).alias("code"), "load_audit_id"
    )
    countries = checkpointed(merge.upsert(stored_c, incoming_c, {"name": "name"}, {"code": "code"}, "country_id", load_time, "load_audit_id"))
    index = _name_index(countries)

    # Team details from player rows, skipping placeholder teams and files with conflicting details.
    detail_rows = staged.where(F.col("t_id").isNotNull()).join(team_detail_conflicts(staged), "file_id", "left_anti")
    team_vals = ["team_name", "official_club_name", "short_club_name", "symid", "team_founded", "region_name", "country", "load_audit_id"]
    latest_t = merge.latest_per_key(detail_rows, ["t_id"], team_vals, F.struct(arrival(), F.col("pos")))
    latest_t = _lookup_country(latest_t, "country", "country_id", index)
    teams = checkpointed(merge.upsert(
        state["team_state"],
        latest_t,
        {"src_team_uid": "t_id"},
        {"name": "team_name", "official_name": "official_club_name", "short_name": "short_club_name", "symid": "symid",
         "founded_year": "team_founded", "region": "region_name", "country_id": "country_id"},
        "team_id", load_time, "load_audit_id",
    ))

    # Players: the last file naming a player sets every attribute, nulls included.
    player_vals = ["first_name", "middle_name", "last_name", "known_name", "birth_date", "birth_place", "deceased",
                   "player_country", "first_nationality", "load_audit_id"]
    latest_p = merge.latest_per_key(staged.where(F.col("p_id").isNotNull()), ["p_id"], player_vals, order)
    latest_p = _lookup_country(latest_p, "player_country", "country_id", index)
    latest_p = _lookup_country(latest_p, "first_nationality", "first_natlty_country_id", index)
    players = checkpointed(merge.upsert(
        state["player_state"],
        latest_p,
        {"src_player_uid": "p_id"},
        {"first_name": "first_name", "middle_name": "middle_name", "last_name": "last_name", "known_name": "known_name",
         "birth_date": "birth_date", "birth_city": "birth_place", "deceased": "deceased", "country_id": "country_id",
         "first_natlty_country_id": "first_natlty_country_id"},
        "player_id", load_time, "load_audit_id",
    ))

    rosters = upsert_rosters(state["roster_state"], staged, players, teams, load_time)
    audit_table = state["load_audit"].unionByName(_audit_table(audit))
    new_state = state.replace(
        country_state=countries, team_state=teams, player_state=players,
        roster_state=rosters.drop("src_player_uid", "src_team_uid"), load_audit=audit_table,
    )
    return SquadsLoad(countries, teams, players, rosters, audit, new_state)


#: Roster attributes: stored name and staged name.
ROSTER_VALUES = {
    "on_loan": "on_loan", "join_date": "join_date", "jersey_num": "jersey_num", "position": "real_position",
    "position_side": "real_position_side", "weight": "weight", "height": "height", "preferred_foot": "preferred_foot",
    "season_name": "season_name",
}


def upsert_rosters(stored: DataFrame, staged: DataFrame, players: DataFrame, teams: DataFrame,
                   load_time: _dt.datetime) -> DataFrame:
    """Roster rows keyed by player, team and season uids; a transfer adds a row and keeps the old.

    Returns stored rows (as uids) and new or changed rows, with ``src_player_uid``
    and ``src_team_uid`` beside the stored columns.
    """
    p_idx = players.where(F.col("src_player_uid").isNotNull()).groupBy("src_player_uid").agg(F.min("player_id").alias("player_id"))
    t_idx = teams.where(F.col("src_team_uid").isNotNull()).groupBy("src_team_uid").agg(F.min("team_id").alias("team_id"))
    rows = (
        staged.where(F.col("p_id").isNotNull() & F.col("t_id").isNotNull())
        .withColumn("src_season_id", parse_int(F.col("season_id")))
    )
    latest = merge.latest_per_key(
        rows, ["p_id", "t_id", "src_season_id"], list(dict.fromkeys(ROSTER_VALUES.values())) + ["load_audit_id"], arrival()
    )
    latest = (
        latest.join(p_idx, latest["p_id"] == p_idx["src_player_uid"], "inner")
        .join(t_idx, latest["t_id"] == t_idx["src_team_uid"], "inner")
    )
    p_uid = players.groupBy("player_id").agg(F.min("src_player_uid").alias("src_player_uid"))
    t_uid = teams.groupBy("team_id").agg(F.min("src_team_uid").alias("src_team_uid"))
    stored_uids = stored.distinct().join(p_uid, "player_id", "left").join(t_uid, "team_id", "left")
    stamp = F.lit(load_time).cast("timestamp_ntz")
    inc = latest.select(
        F.col("player_id").alias("_pid"), F.col("team_id").alias("_tid"), F.col("src_season_id").alias("_sid"),
        "src_player_uid", "src_team_uid",
        *[F.col(src).alias(f"_v_{dst}") for dst, src in ROSTER_VALUES.items()],
        F.col("load_audit_id").alias("_audit"), F.lit(True).alias("_incoming"),
    )
    s = stored_uids.withColumn("_stored", F.lit(True))
    j = s.join(inc.withColumnRenamed("src_player_uid", "_pu").withColumnRenamed("src_team_uid", "_tu"),
               (s["src_player_uid"] == F.col("_pu")) & (s["src_team_uid"] == F.col("_tu")) & s["src_season_id"].eqNullSafe(F.col("_sid")),
               "full_outer")
    is_new = F.col("_stored").isNull()
    changed = F.col("_stored").isNotNull() & F.col("_incoming").isNotNull() & merge.differs(
        [F.col(f"_v_{c}") for c in ROSTER_VALUES], [F.col(c) for c in ROSTER_VALUES]
    )
    out = []
    for c in stored.columns:
        if c == "player_id":
            e = F.coalesce(F.col("player_id"), F.col("_pid"))
        elif c == "team_id":
            e = F.coalesce(F.col("team_id"), F.col("_tid"))
        elif c == "src_season_id":
            e = F.when(is_new, F.col("_sid")).otherwise(F.col(c))
        elif c in ROSTER_VALUES:
            e = F.when(is_new | changed, F.col(f"_v_{c}")).otherwise(F.col(c))
        elif c == "insert_tms":
            e = F.when(is_new, stamp).otherwise(F.col(c))
        elif c == "update_tms":
            e = F.when(changed, stamp).when(is_new, F.lit(None)).otherwise(F.col(c))
        elif c == "insert_audit_id":
            e = F.when(is_new, F.col("_audit")).otherwise(F.col(c))
        elif c == "update_audit_id":
            e = F.when(changed, F.col("_audit")).when(is_new, F.lit(None)).otherwise(F.col(c))
        else:
            e = F.when(is_new, F.lit(None)).otherwise(F.col(c))
        out.append(e.cast(stored.schema[c].dataType).alias(c))
    out.append(F.coalesce(F.col("src_player_uid"), F.col("_pu")).alias("src_player_uid"))
    out.append(F.coalesce(F.col("src_team_uid"), F.col("_tu")).alias("src_team_uid"))
    return j.select(*out)


# ---------------------------------------------------------------------------
# Results


@dataclass
class ResultsLoad:
    competitions: DataFrame
    teams: DataFrame
    fixtures: DataFrame
    audit: DataFrame
    state: ModelState


def team_name_conflicts(team_rows: DataFrame) -> DataFrame:
    """Files that name one team uid with two different texts."""
    return (
        team_rows.where(F.col("t_id").isNotNull())
        .groupBy("file_id", "t_id")
        .agg(F.count_distinct("team_name").alias("n"), F.count("team_name").alias("k"), F.count(F.lit(1)).alias("r"))
        .where((F.col("n") > 1) | ((F.col("k") < F.col("r")) & (F.col("n") > 0)))
        .select("file_id")
        .distinct()
    )


def load_results(state: ModelState, files: DataFrame, load_time: _dt.datetime) -> ResultsLoad:
    """Competitions, team names and fixtures from results deliveries; only changed rows move."""
    assessed, docs = parsed_once(files, feeds.RESULTS)
    m = checkpointed(results.decoded_matches(docs))
    file_times = assessed.select("file_id").join(
        docs.select("file_id", parse_results_timestamp(F.try_element_at(F.col("doc.SoccerDocument"), F.lit(1))["_timestamp"]).alias("file_tms")),
        "file_id", "left",
    )
    audit = checkpointed(audit_rows(assessed, file_times, merge.max_id(state["load_audit"], "audit_id"), load_time))
    audit_ids = audit.select("file_id", F.col("audit_id").alias("load_audit_id"))
    order = F.struct(arrival(), F.col("d_pos"), F.col("m_pos"), F.col("i_pos"),
                     # Of several names for one timing id, the last in the alphabet is kept.
                     "timing_detail_type", "timestamp_accuracy_type", "timing_type")
    m = m.join(audit_ids, "file_id", "left")

    # Competitions: each document holding match data names a (code, season).
    comp_rows = (
        results.documents(docs)
        .where(F.coalesce(F.size("sd.MatchData"), F.lit(0)) > 0)
        .select(
            "file_id", "path", "modification_time", "d_pos",
            F.col("sd._competition_code").alias("competition_code"),
            parse_int(F.col("sd._season_id")).alias("season_id"),
            F.col("sd._competition_name").alias("competition_name"),
            parse_int(F.col("sd._competition_id")).alias("competition_id"),
            F.col("sd._season_name").alias("season_name"),
        )
        .join(audit_ids, "file_id", "left")
        .where(F.col("competition_code").isNotNull() & F.col("season_id").isNotNull())
    )
    latest_c = merge.latest_per_key(
        comp_rows, ["competition_code", "season_id"],
        ["competition_name", "competition_id", "season_name", "load_audit_id"], F.struct(arrival(), F.col("d_pos")),
    )
    competitions = checkpointed(merge.upsert(
        state["competition_state"], latest_c, {"code": "competition_code", "season": "season_id"},
        {"name": "competition_name", "number": "competition_id", "season_name": "season_name"},
        "competition_id", load_time, "load_audit_id",
    ))

    # Team names only, so that squad details survive.
    team_rows = results.teams(docs).join(audit_ids, "file_id", "left").join(
        docs.select("file_id", "path", "modification_time"), "file_id"
    )
    team_rows = team_rows.join(team_name_conflicts(team_rows), "file_id", "left_anti").where(F.col("t_id").isNotNull())
    latest_t = merge.latest_per_key(team_rows, ["t_id"], ["team_name", "load_audit_id"], F.struct(arrival(), "d_pos", "t_pos", "n_pos"))
    teams = checkpointed(merge.upsert(
        state["team_state"], latest_t, {"src_team_uid": "t_id"}, {"name": "team_name"}, "team_id", load_time, "load_audit_id"
    ))

    # Fixtures: the last file naming a match sets every attribute, nulls included.
    t_idx = teams.where(F.col("src_team_uid").isNotNull()).groupBy("src_team_uid").agg(F.min("team_id").alias("_team"))
    c_idx = competitions.where(F.col("code").isNotNull()).groupBy("code", "season").agg(F.min("competition_id").alias("_comp"))
    fix_vals = ["match_day", "match_type", "period", "match_date", "match_tz", "venue", "city", "round_type", "leg",
                "additional_info", "home", "away", "match_winner", "competition_code", "season_id", "timing_type",
                "timing_detail_type", "timestamp_accuracy_type", "load_audit_id"]
    latest_m = merge.latest_per_key(m.where(F.col("g_id").isNotNull()), ["g_id"], fix_vals, order)
    for side, out_col in (("home", "home_team_id"), ("away", "away_team_id"), ("match_winner", "winner_team_id")):
        idx = t_idx.withColumnRenamed("src_team_uid", f"_u_{out_col}").withColumnRenamed("_team", out_col)
        latest_m = latest_m.join(idx, latest_m[side] == idx[f"_u_{out_col}"], "left").drop(f"_u_{out_col}")
    latest_m = latest_m.join(
        c_idx, (latest_m["competition_code"] == c_idx["code"]) & (latest_m["season_id"] == c_idx["season"]), "left"
    ).drop("code", "season")
    fixtures = checkpointed(merge.upsert(
        state["fixture_state"], latest_m, {"src_match_uid": "g_id"},
        {"day": "match_day", "type": "match_type", "period": "period", "date": "match_date", "timezone": "match_tz",
         "venue": "venue", "city": "city", "round_type": "round_type", "leg": "leg", "additional_info": "additional_info",
         "home_team_id": "home_team_id", "away_team_id": "away_team_id", "winner_team_id": "winner_team_id",
         "competition_id": "_comp", "timing_type": "timing_type", "timing_detail_type": "timing_detail_type",
         "timestamp_accuracy_type": "timestamp_accuracy_type"},
        "match_id", load_time, "load_audit_id",
    ))
    audit_table = state["load_audit"].unionByName(_audit_table(audit))
    new_state = state.replace(competition_state=competitions, team_state=teams, fixture_state=fixtures, load_audit=audit_table)
    return ResultsLoad(competitions, teams, fixtures, audit, new_state)


# ---------------------------------------------------------------------------
# Orphan repair


@dataclass
class Reconciliation:
    repaired: DataFrame
    events: DataFrame
    orphans: DataFrame
    audit: DataFrame
    state: ModelState


def reconcile_orphans(state: ModelState, load_time: _dt.datetime) -> Reconciliation:
    """Fills event keys that were unknown at load time and retires resolved ledger rows.

    A key is filled only where it is still null.  A ledger row is retired once
    its event points at the dimension row it names; rows naming missing events or
    unknown values stay.
    """
    ledger = state["orphan_key"]
    events = state["event_state"]
    base_audit = merge.max_id(state["load_audit"], "audit_id")
    stamp = F.lit(load_time).cast("timestamp_ntz")
    audit_id = base_audit + 1
    dims = (
        _uid_index(state["fixture_state"], "src_match_uid", "match_id", "dim").withColumn("column", F.lit("match_id"))
        .unionByName(_uid_index(state["player_state"], "src_player_uid", "player_id", "dim").withColumn("column", F.lit("player_id")))
        .unionByName(_uid_index(state["team_state"], "src_team_uid", "team_id", "dim").withColumn("column", F.lit("team_id")))
    )
    resolvable = (
        ledger.where(F.col("table") == "event")
        .join(dims, (ledger["column"] == dims["column"]) & (ledger["raw_value"] == dims["dim_uid"]))
        .select(ledger["pk_value"], ledger["column"], ledger["raw_value"], "dim")
    )
    per_event = resolvable.groupBy(F.col("pk_value").alias("_uid")).agg(
        *[F.max(F.when(F.col("column") == c, F.col("dim"))).alias(f"_fill_{c}") for c in ("match_id", "player_id", "team_id")]
    )
    # Only the events that the ledger can repair are taken out of the event table.
    named = events.join(merge.shuffled(per_event), events["src_event_uid"] == per_event["_uid"])
    key_of = {"match_id": "match_id", "player_id": "event_player_id", "team_id": "event_team_id"}
    filled_any, cols = F.lit(False), {}
    for column, key in key_of.items():
        fill = F.col(key).isNull() & F.col(f"_fill_{column}").isNotNull()
        filled_any = filled_any | fill
        cols[key] = F.when(fill, F.col(f"_fill_{column}")).otherwise(F.col(key))
    marked = named.select("*", filled_any.alias("_filled")).withColumns(cols).withColumns({
        "update_tms": F.when(F.col("_filled"), stamp).otherwise(F.col("update_tms")),
        "update_audit_id": F.when(F.col("_filled"), F.lit(audit_id).cast("bigint")).otherwise(F.col("update_audit_id")),
    })
    marked = checkpointed(marked.select(*events.columns, "_filled"))
    changed = marked.where("_filled").drop("_filled")
    repaired = changed.select("src_event_uid", "event_id", "match_id", "event_player_id", "event_team_id", "update_tms")
    touched = event_parts.parts_in(changed)
    untouched, rewritten = event_parts.split(events, touched)
    table = rewritten.join(merge.shuffled(changed.select(F.col("event_id").alias("_done"))), F.col("event_id") == F.col("_done"), "left_anti").unionByName(changed)
    if touched is not None:
        table = untouched.unionByName(table)
    # Retire ledger rows whose event now points at the named dimension row.
    pointing = marked.select(F.col("src_event_uid").alias("pk_value"), F.explode(F.array(*[
        F.struct(F.lit(column).alias("column"), F.col(key).alias("dim")) for column, key in key_of.items()
    ])).alias("k")).select("pk_value", "k.column", "k.dim").where("dim is not null")
    resolved_rows = (
        resolvable.join(merge.shuffled(pointing), ["pk_value", "column", "dim"], "left_semi")
        .select(F.lit("event").alias("table"), "column", "raw_value", "pk_value").distinct()
    )
    orphans = ledger.join(merge.shuffled(resolved_rows), ["table", "column", "raw_value", "pk_value"], "left_anti")
    spark = events.sparkSession
    audit = spark.createDataFrame(
        [(audit_id, "success", load_time, load_time, None, RECONCILIATION, None)],
        "audit_id bigint, status string, start_tms timestamp_ntz, end_tms timestamp_ntz, file_tms timestamp_ntz, "
        "file_name string, message string",
    ).select(
        "audit_id", "status", utc_instant("start_tms").alias("start_tms"), utc_instant("end_tms").alias("end_tms"),
        "file_tms", "file_name", "message",
    )
    audit_table = state["load_audit"].unionByName(audit)
    new_state = state.replace(event_state=table, orphan_key=orphans, load_audit=audit_table)
    new_state.touched = state.touched | set(touched or ())
    return Reconciliation(repaired, table, orphans, audit, new_state)


# ---------------------------------------------------------------------------
# Batches, rebuilds and publishing


@dataclass
class BatchLoad:
    state: ModelState
    audit: DataFrame


def load_batch(
    state: ModelState, files: DataFrame, load_time: _dt.datetime, reconcile: bool = False, skip_absent: bool = False
) -> BatchLoad:
    """Squads, then results, then F24 deliveries of one batch; optionally an orphan repair.

    With ``skip_absent``, a feed with no delivery in the batch is not loaded at
    all, so its tables stay as they were (one small existence check per feed).
    """
    out, audits = state, []
    for feed, load in ((feeds.SQUADS, load_squads), (feeds.RESULTS, load_results), (feeds.F24, load_f24)):
        if skip_absent and feeds.feed_files(files, feed).isEmpty():
            continue
        result = load(out, files, load_time)
        out = result.state
        audits.append(result.audit)
    audit = audits[0] if audits else None
    for a in audits[1:]:
        audit = audit.unionByName(a)
    if reconcile:
        rec = reconcile_orphans(out, load_time)
        out = rec.state
    return BatchLoad(out, audit)


def empty_state(state: ModelState) -> ModelState:
    """The model with every table empty but the code lookup."""
    return ModelState({name: (df if name == "code_value" else df.limit(0)) for name, df in state.tables.items()})


def publish(
    state: ModelState, out_dir: str, tables: list[str] | None = None, check: Callable[[], None] | None = None
) -> None:
    """Writes model tables under ``out_dir`` (all, or the given ones), the audit log last.

    ``check`` runs once the other tables are written; if it raises, nothing is published.

    A reader takes the folder as complete once ``load_audit`` exists in it, so a
    failure part-way leaves nothing that looks published; a rerun writes the same
    folder again.
    """
    names = [n for n in (tables or MODEL_TABLES) if n != "load_audit"]
    for name in names:
        if event_parts.PART in state[name].columns:
            event_parts.write(state[name], state.touched, f"{out_dir}/{name}.parquet")
        else:
            state[name].write.mode("overwrite").parquet(f"{out_dir}/{name}.parquet")
    if check:
        check()
    state["load_audit"].write.mode("overwrite").parquet(f"{out_dir}/load_audit.parquet")
