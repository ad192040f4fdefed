"""Analyst tables against reference SQL, feed histories and tracked loads against small invented deliveries."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import duckdb_rows, spark_rows
from conftest import data_root, table_dirs
from touchline.plans import event_marts, event_marts_sql, feed_history, loads, tracked_loads
from touchline.sources.tables import MODEL_TABLES, Warehouse

FILE_SCHEMA = "file_id bigint, path string, modification_time timestamp, length bigint, content binary"


@pytest.mark.parametrize("table_dir", table_dirs())
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (event_marts.player_minutes_from_events, event_marts_sql.PLAYER_MINUTES_SQL),
        (event_marts.possession_spells, event_marts_sql.POSSESSION_SPELLS_SQL),
    ],
)
def test_reports_match_reference_sql(spark, table_dir, query, sql):
    df = query(spark, table_dir)
    columns, expected = duckdb_rows(sql, table_dir, ["event_state"])
    assert df.columns == columns
    assert spark_rows(df) == expected


@pytest.mark.parametrize("table_dir", table_dirs())
def test_event_mart_matches_reference_sql(spark, table_dir):
    df = event_marts.build_event_mart(spark, table_dir)
    columns, expected = duckdb_rows(event_marts_sql.EVENT_MART_SQL, table_dir, list(MODEL_TABLES))
    assert df.columns == columns
    plain = lambda q: tuple((x["src_qualifier_id"], x["name"], x["value"]) for x in q)
    got = {r["event_id"]: plain(r["qualifiers"]) for r in df.select("event_id", "qualifiers").collect()}
    assert got == {r[0]: plain(r[-1]) for r in expected}
    assert spark_rows(df.drop("qualifiers")) == sorted((r[:-1] for r in expected), key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _landing(spark, files):
    """A folder whose landing table holds ``(name, text)`` deliveries, one a day."""
    root = tempfile.mkdtemp(prefix="touchline-landing-")
    rows = [
        (i, f"landing/2024/08/{i:02d}/{name}", dt.datetime(2024, 8, i, 12), len(text), bytearray(text.encode()))
        for i, (name, text) in enumerate(files, 1)
    ]
    spark.createDataFrame(rows, FILE_SCHEMA).write.parquet(f"{root}/feed_file.parquet")
    return root


def _squad(*teams):
    listed = "".join(f'<Team uID="{t}">' + "".join(f'<Player uID="{p}"/>' for p in players) + "</Team>" for t, players in teams)
    return f'<Feed timestamp="2024-08-01T09:00:00"><SoccerDocument>{listed}</SoccerDocument></Feed>'


def test_squad_history_splits_at_absence_and_transfer(spark):
    # Invented squads files: p1 leaves and returns, p2 changes teams, p3 stays.
    name = "srml-8-2024-squads.xml"
    root = _landing(spark, [
        (name, _squad(("t1", ["p1", "p2", "p3"]))),
        (name, _squad(("t1", ["p2", "p3"]))),
        (name, "<Feed><broken"),
        (name, _squad(("t1", ["p1", "p3"]), ("t2", ["p2", "p3"]))),
    ])
    rows = feed_history.squad_membership_history(spark, root).collect()
    found = {(r.player_uid, r.team_uid, r.first_file_id, r.n_snapshots, r.listed_until and r.listed_until.day) for r in rows}
    assert found == {("p1", "t1", 1, 1, 2), ("p1", "t1", 4, 1, None), ("p2", "t1", 1, 2, 4), ("p2", "t2", 4, 1, None), ("p3", "t1", 1, 3, None)}


def test_match_feeds_are_compared_in_their_last_form(spark):
    # Invented scores: the game is delivered twice, one match has no events, one game no result.
    result = lambda uid, home: (
        f'<MatchData uID="{uid}"><MatchInfo Period="FullTime"/><TeamData Side="Home" Score="{home}"/><TeamData Side="AWAY" Score="0"/></MatchData>')
    game = lambda uid, home, n: f'<Feed><Game id="{uid}" home_score="{home}" away_score="0">' + "".join(
        f'<Event id="{i}"/>' for i in range(n)) + '<Event id="0"/></Game></Feed>'
    root = _landing(spark, [
        ("srml-8-2024-results.xml", f"<Feed><SoccerDocument>{result('g1', 2)}{result('g2', 1)}</SoccerDocument></Feed>\n"),
        ("srml-f24-g1-events.xml", game(1, 1, 2)),
        ("srml-f24-g1-events.xml", game(1, 2, 3)),
        ("srml-f24-g3-events.xml", game(3, "x", 1)),
    ])
    rows = {tuple(r) for r in feed_history.reconcile_match_feeds(spark, root).collect()}
    assert rows == {
        ("g1", True, True, "FullTime", 2, 0, 2, 0, 3, True),
        ("g2", True, False, "FullTime", 1, 0, None, None, None, None),
        ("g3", False, True, None, None, None, None, 0, 1, None),
    }


def test_outermost_attribute_wins_even_if_empty(spark):
    # An invented document with a provider field that no table has a column for.
    root = _landing(spark, [("srml-8-2024-results.xml",
        '<?xml version="1.0" encoding="UTF-8"?><Feed><SoccerDocument season_id="" xmlns:x="u"><MatchData uID="g1" season_id="5" Mood=" calm ">'
        '<MatchInfo uID="i" uid="j"/></MatchData><MatchData><MatchInfo/></MatchData></SoccerDocument></Feed>')])
    rows = {tuple(r)[1:] for r in feed_history.inherit_match_attributes(spark, root).collect()}
    assert rows == {
        ("g1", "season_id", "", "SoccerDocument"), ("g1", "uID", "g1", "MatchData"), ("g1", "Mood", " calm ", "MatchData"),
        ("g1", "uid", "j", "MatchInfo"), (None, "season_id", "", "SoccerDocument"),
    }


def test_later_runs_take_only_new_deliveries(spark):
    root = str(data_root() / "sf0.001")
    files = Warehouse(spark, root).feed_files()
    half = tracked_loads.first_half(files)
    order = sorted((r.modification_time, r.path, r.file_id) for r in files.select("modification_time", "path", "file_id").collect())
    assert {r.file_id for r in half.select("file_id").collect()} == {k[2] for k in order[: (len(order) + 1) // 2]}

    state, taken = loads.ModelState.read(spark, root), spark.createDataFrame([], tracked_loads.TAKEN_SCHEMA)
    for visible in (half, files):
        state, taken = tracked_loads.load_new_events(state, visible, taken, dt.datetime(2025, 1, 1), tempfile.mkdtemp() + "/run")
    again, taken_again = tracked_loads.load_new_events(state, files, taken, dt.datetime(2025, 1, 2), tempfile.mkdtemp() + "/run")
    assert again is state and taken_again is taken
    ids = taken.select("file_id").collect()
    assert len(ids) == len(set(ids)) and {r.run for r in taken.select("run").distinct().collect()} == {1, 2}
    at_once = loads.load_f24(loads.ModelState.read(spark, root), files, dt.datetime(2025, 1, 1)).events
    values = [c for c in at_once.columns if c not in ("event_id", "insert_audit_id")]
    assert spark_rows(state["event_state"].select(*values)) == spark_rows(at_once.select(*values))


def test_audit_rows_are_opened_and_then_closed(spark):
    root, out = str(data_root() / "sf0.001"), tempfile.mkdtemp() + "/run"
    files, state = Warehouse(spark, root).feed_files(), loads.ModelState.read(spark, root)
    after, closed = tracked_loads.load_audited(state, files, "squads", loads.load_squads, dt.datetime(2025, 1, 1), out)
    opened = spark.read.parquet(f"{out}/opened/load_audit.parquet")
    before = state["load_audit"].count()
    new = opened.join(state["load_audit"].select("audit_id"), "audit_id", "left_anti")
    assert opened.count() == before + closed.count() == after["load_audit"].count()
    assert {(r.audit_id, r.file_name) for r in new.collect()} == {(r.audit_id, r.file_name) for r in closed.collect()}
    assert new.where("status <> 'running' or end_tms is not null").isEmpty()
    assert closed.where(F.col("end_tms") <= F.col("start_tms")).isEmpty()
    assert {r.status for r in closed.select("status").distinct().collect()} <= {"success", "fail"}
