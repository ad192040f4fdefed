"""Delivery queries against a file-by-file reading with the standard XML parser."""

from __future__ import annotations

import collections

import pytest

import plain_reading as ref
from compare import normalized, spark_rows
from conftest import feed_table_dirs
from touchline.plans import  event_feed_reports, feed_staging


@pytest.mark.parametrize("table_dir", feed_table_dirs())
def test_flatten_f24_events(spark, table_dir):
    expected = []
    for r, _root, g, e, _gi, _ei in ref.f24_events(ref.landing_rows(table_dir)):
        a = e.attrib
        expected.append((
            r["file_id"], g.get("id"), a.get("id"), a.get("event_id"), a.get("type_id"), a.get("period_id"),
            ref.to_int(a.get("min")), ref.to_int(a.get("sec")), a.get("team_id"), a.get("player_id"),
            a.get("version"), len(e.findall("Q")),
        ))
    assert spark_rows(feed_staging.flatten_f24_events(spark, table_dir)) == normalized(expected)


@pytest.mark.parametrize("table_dir", feed_table_dirs())
def test_stage_f24_rows_grain(spark, table_dir):
    expected = []
    for r, _root, _g, e, _gi, _ei in ref.f24_events(ref.landing_rows(table_dir)):
        qs = e.findall("Q")
        if not qs:
            expected.append((r["file_id"], e.get("id"), None, None, None))
        for q in qs:
            expected.append((r["file_id"], e.get("id"), q.get("id"), q.get("qualifier_id"), q.get("value")))
    got = feed_staging.stage_f24_rows(spark, table_dir).select("file_id", "e_uid", "q_uid", "qualifier_id", "value")
    assert spark_rows(got) == normalized(expected)


@pytest.mark.parametrize("table_dir", feed_table_dirs())
def test_team_event_type_counts(spark, table_dir):
    import duckdb

    latest = {}
    for r, _root, _g, e, gi, ei in ref.f24_events(ref.landing_rows(table_dir)):
        key = (ref.arrival(r), -gi, -ei)
        uid = e.get("id")
        if uid not in latest or key > latest[uid][0]:
            latest[uid] = (key, e)
    con = duckdb.connect()
    teams = dict(con.sql(
        f"select src_team_uid, min(team_id) from read_parquet('{table_dir}/team_state.parquet') "
        "where src_team_uid is not null group by 1").fetchall())
    names = dict(con.sql(
        f"select source_id, arg_min(value, code_id) from read_parquet('{table_dir}/code_value.parquet') "
        "where type = 'event_type' and source_id is not null group by 1").fetchall())
    agg = collections.defaultdict(lambda: [0, 0])
    for _k, e in latest.values():
        team_uid = "t" + e.get("team_id") if e.get("team_id") is not None else None
        a = agg[(team_uid, e.get("type_id"))]
        a[0] += 1
        a[1] += len(e.findall("Q"))
    expected = [
        (tu, teams.get(tu), ty, names.get(ref.to_int(ty)), n, q) for (tu, ty), (n, q) in agg.items()
    ]
    assert spark_rows(event_feed_reports.team_event_type_counts(spark, table_dir)) == normalized(expected)


SQUAD_COLS = (
    "file_id", "p_id", "t_id", "team_name", "official_club_name", "short_club_name", "symid", "team_founded",
    "country", "country_iso", "region_name", "first_name", "middle_name", "last_name", "known_name",
    "birth_date", "birth_place", "first_nationality", "player_country", "deceased", "weight", "height",
    "jersey_num", "real_position", "real_position_side", "preferred_foot", "join_date", "on_loan",
)


@pytest.mark.parametrize("table_dir", feed_table_dirs())
def test_stage_squad_players(spark, table_dir):
    expected = []
    for r in ref.landing_rows(table_dir):
        if ref.feed(ref.file_name(r["path"])) != "squads":
            continue
        root = ref.parse(r["content"])
        if root is None:
            continue
        expected += [tuple(rec[c] for c in SQUAD_COLS) for rec in ref.squad_players(r, root)]
    got = feed_staging.stage_squad_players(spark, table_dir).select(*SQUAD_COLS)
    assert spark_rows(got) == normalized(expected)


@pytest.mark.parametrize("table_dir", feed_table_dirs())
def test_stage_result_matches(spark, table_dir):
    expected = []
    for r in ref.landing_rows(table_dir):
        if ref.feed(ref.file_name(r["path"])) != "results":
            continue
        root = ref.parse(r["content"])
        if root is not None:
            expected += ref.result_matches(r, root)
    got = feed_staging.stage_result_matches(spark, table_dir).select(
        "file_id", "g_id", "period", "venue", "city", "home", "away", "detail_id", "timestamp_accuracy_id",
        "timing_id", "timing_detail_type", "timestamp_accuracy_type", "timing_type",
    )
    assert spark_rows(got) == normalized(expected)


def _stamps(table_dir):
    """(row, feed, file time) of well-formed routed deliveries whose root timestamp parses."""
    import datetime as dt

    out = []
    for r in ref.landing_rows(table_dir):
        f = ref.feed(ref.file_name(r["path"]))
        root = ref.parse(r["content"]) if f else None
        if root is None:
            continue
        if f == "results":
            sd = root.findall("SoccerDocument")
            ts = sd[0].get("timestamp") if sd else None
            try:
                t = dt.datetime.strptime(ts, "%Y-%m-%d %H-%M-%S") if ts else None
            except ValueError:
                t = None
        else:
            t = ref.iso(root.get("timestamp"))
        if t is not None:
            out.append((r, f, t))
    return out


def _results_roots(table_dir):
    for r in ref.landing_rows(table_dir):
        if ref.feed(ref.file_name(r["path"])) == "results":
            root = ref.parse(r["content"])
            if root is not None:
                yield r, root


@pytest.mark.parametrize("table_dir", feed_table_dirs())
def test_results_flattenings(spark, table_dir):
    teams, officials, goals, timing = [], [], [], []
    for r, root in _results_roots(table_dir):
        fid = r["file_id"]
        for sd in root.findall("SoccerDocument"):
            for t in sd.findall("Team"):
                teams += [(fid, t.get("uID"), n.text) for n in t.findall("Name")]
            for md in sd.findall("MatchData"):
                for o in md.findall("MatchOfficials/MatchOfficial"):
                    officials.append((fid, md.get("uID"), o.get("uID"), o.get("FirstName"), o.get("LastName"), o.get("Type")))
                for td in md.findall("TeamData"):
                    for g in td.findall("Goal"):
                        goals.append((fid, md.get("uID"), td.get("TeamRef"), td.get("Side"), ref.to_int(td.get("Score")),
                                      ref.to_int(td.get("HalfScore")), g.get("Period"), g.get("PlayerRef"), g.get("Type")))
            for tag, path, attr in (("detail", "TimingTypes/DetailTypes/DetailType", "detail_id"),
                                    ("timestamp_accuracy", "TimingTypes/TimestampAccuracyTypes/TimestampAccuracyType", "timestamp_accuracy_id"),
                                    ("timing", "TimingTypes/TimingType/TimingType", "timing_id")):
                timing += [(fid, tag, e.get(attr), e.get("name")) for e in sd.findall(path)]
    assert spark_rows(feed_staging.stage_result_teams(spark, table_dir)) == normalized(teams)
    assert spark_rows(feed_staging.flatten_match_officials(spark, table_dir)) == normalized(officials)
    assert spark_rows(feed_staging.flatten_match_goals(spark, table_dir)) == normalized(goals)
    assert spark_rows(feed_staging.extract_timing_types(spark, table_dir)) == normalized(timing)


@pytest.mark.parametrize("table_dir", feed_table_dirs())
def test_stage_f24_rows_values(spark, table_dir):
    from decimal import Decimal

    def dec(v):
        return Decimal(v).quantize(Decimal("0.000001")) if v is not None and ref.DEC.match(v) else None

    expected = []
    for r, root, g, e, _gi, _ei in ref.f24_events(ref.landing_rows(table_dir)):
        a = e.attrib
        lm = a.get("last_modified")
        base = (
            r["file_id"], ref.file_name(r["path"]), ref.iso(root.get("timestamp")), g.get("id"),
            ref.to_int(g.get("season_id")), ref.to_int(g.get("home_score")), a.get("id"), a.get("type_id"),
            ref.to_int(a.get("min")), ref.to_int(a.get("outcome")), dec(a.get("x")), dec(a.get("y")),
            a.get("timestamp"), None if lm == "0000-00-00T00:00:00" else ref.iso(lm), a.get("version"),
        )
        qs = e.findall("Q")
        if not qs:
            expected.append(base + (None, None, None))
        for q in qs:
            expected.append(base + (q.get("id"), q.get("qualifier_id"), q.get("value")))
    got = feed_staging.stage_f24_rows(spark, table_dir).select(
        "file_id", "file_name", "file_timestamp", "g_uid", "season_id", "home_score", "e_uid", "type_id", "min",
        "outcome", "x", "y", "timestamp", "last_modified", "version", "q_uid", "qualifier_id", "value",
    )
    assert spark_rows(got) == normalized(expected)
