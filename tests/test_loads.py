"""Load jobs on small invented feeds: staging values, resends, orphans and failures.

All feed documents below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from touchline.plans import loads
from touchline.sources.tables import MODEL_TABLES, Warehouse

SQUADS = b"""<Feed timestamp="2024-08-01T09:00:00">
  <SoccerDocument Type="SQUADS" competition_code="NL1" competition_id="8" competition_name="North League"
                  season_id="2024" season_name="Season 2024/2025">
    <Team uID="t1" country="Norland" country_iso="NO" official_club_name="Harbour Football Club"
          short_club_name="Harbour" region_name="North">
      <Name>Harbour FC</Name><Founded>1901</Founded><SYMID>HAR</SYMID>
      <Player uID="p10">
        <Stat Type="first_name">Ari</Stat><Stat Type="last_name">Stone</Stat>
        <Stat Type="birth_date">1999-04-02</Stat><Stat Type="country">Southia</Stat>
        <Stat Type="weight">70</Stat><Stat Type="weight">72</Stat>
      </Player>
      <Player uID="p11" loan="1">
        <Stat Type="last_name">Reed</Stat><Stat Type="birth_date">Unknown</Stat>
        <Stat Type="weight">Unknown</Stat>
      </Player>
    </Team>
    <Team uID="t2" country="Norland">
      <Name>Valley United</Name>
      <Player uID="p10"><Stat Type="last_name">Duplicate</Stat></Player>
      <Player uID="p20"><Stat Type="last_name">Moss</Stat></Player>
    </Team>
    <Team uID="t9" Name="Group A winner">
      <Player uID="p90"><Stat Type="last_name">Ash</Stat></Player>
    </Team>
    <PlayerChanges>
      <Team uID="t1"><Player uID="p12"><Stat Type="last_name">Lake</Stat></Player></Team>
    </PlayerChanges>
  </SoccerDocument>
</Feed>"""

RESULTS = b"""<Feed>
  <SoccerDocument Type="RESULTS" timestamp="2024-08-10 18-00-05" competition_code="NL1" competition_id="8"
                  competition_name="North League" season_id="2024" season_name="Season 2024/2025">
    <MatchData uID="g100" detail_id="1" timestamp_accuracy_id="1" timing_id="1">
      <MatchInfo MatchDay="1" MatchType="Regular" MatchWinner="t1" Period="FullTime">
        <Date>2024-08-10 15:00:00</Date><TZ>BST</TZ>
      </MatchInfo>
      <MatchOfficials><MatchOfficial uID="o5" FirstName="Kit" LastName="Fern" Type="Referee"/></MatchOfficials>
      <Stat Type="Venue">Dock Park</Stat><Stat Type="City">Harbourton</Stat><Stat Type="Weather">Rain</Stat>
      <TeamData Side="Home" TeamRef="t1" Score="1" HalfScore="0">
        <Goal Period="SecondHalf" PlayerRef="p10" Type="Goal"/>
      </TeamData>
      <TeamData Side="AWAY" TeamRef="t2" Score="0" HalfScore="0"/>
    </MatchData>
    <MatchData uID="g101" detail_id="" timestamp_accuracy_id="" timing_id="">
      <MatchInfo MatchDay="2" MatchType="Regular" Period="PreMatch">
        <Date>2024-08-17 15:00:00</Date><TZ>BST</TZ>
      </MatchInfo>
      <TeamData Side="Home" TeamRef="t2"/><TeamData Side="Away" TeamRef="t3"/>
    </MatchData>
    <Team uID="t1"><Name>Harbour FC</Name></Team>
    <Team uID="t2"><Name>Valley Utd</Name></Team>
    <TimingTypes>
      <DetailTypes><DetailType detail_id="1" name="Full"/></DetailTypes>
      <TimestampAccuracyTypes><TimestampAccuracyType timestamp_accuracy_id="1" name="Exact"/></TimestampAccuracyTypes>
      <TimingType><TimingType timing_id="1" name="Live"/></TimingType>
    </TimingTypes>
  </SoccerDocument>
</Feed>"""

F24 = b"""<Feed timestamp="2024-08-10T17:00:00">
  <Game id="100" season_id="2024" competition_id="8" home_team_id="1" away_team_id="2">
    <Event id="5001" event_id="1" type_id="1" period_id="1" min="0" sec="4" team_id="1" player_id="10"
           outcome="1" x="50.7" y="49.5" last_modified="2024-08-10T15:00:09" version="1">
      <Q id="9001" qualifier_id="140" value="61.2"/><Q id="9002" qualifier_id="999"/>
    </Event>
    <Event id="5002" event_id="2" type_id="32" period_id="1" min="0" sec="0" team_id="2"
           outcome="1" x="0" y="0" last_modified="0000-00-00T00:00:00" version="1"/>
    <Event id="5003" event_id="3" type_id="777" period_id="2" min="61" sec="30" team_id="2" player_id="77"
           outcome="0" x="88.1" y="40" last_modified="2024-08-10T16:20:00" version="1">
      <Q id="9003" qualifier_id="140" value="99"/>
    </Event>
  </Game>
</Feed>"""

F24_RESEND_5001 = b"""<Feed timestamp="2024-08-09T17:00:00">
  <Game id="100"><Event id="5001" event_id="1" type_id="1" period_id="1" min="0" sec="5" team_id="1" player_id="10"
    outcome="1" x="51" y="49.5" version="0"><Q id="9001" qualifier_id="140" value="61.3"/></Event></Game>
</Feed>"""

SQUADS_WITH_P77 = b"""<Feed timestamp="2024-08-20T09:00:00">
  <SoccerDocument Type="SQUADS" competition_code="NL1" season_id="2024">
    <Team uID="t2" country="Norland"><Name>Valley United</Name>
      <Player uID="p77"><Stat Type="last_name">Late</Stat></Player></Team>
  </SoccerDocument>
</Feed>"""

BROKEN = b"<Feed timestamp='2024-08-10T17:00:00'><Game id='5'><Event id='1'"

T0 = dt.datetime(2024, 8, 1, 10, 0, 0)
LOAD_TIME = dt.datetime(2024, 9, 1, 0, 0, 0)


def _warehouse(spark, files, code_rows=((1, "event_type", 1), (2, "event_type", 32), (3, "qualifier_type", 140))):
    """A folder with the given landing rows, empty model tables and a small code lookup."""
    out = tempfile.mkdtemp(prefix="touchline-wh-")
    schema_dir = str(data_root() / "sf0.001")
    landing = spark.read.parquet(f"{schema_dir}/feed_file.parquet").schema
    rows = [(i, f"landing/{name}", T0 + dt.timedelta(minutes=m), len(body), body) for i, name, m, body in files]
    spark.createDataFrame(rows, landing).write.parquet(f"{out}/feed_file.parquet")
    for name in MODEL_TABLES:
        empty = spark.read.parquet(f"{schema_dir}/{name}.parquet").limit(0)
        if name == "code_value":
            seeded = spark.createDataFrame(
                [(cid, typ, src, f"{typ} {src}", None, None, None) for cid, typ, src in code_rows], empty.schema
            )
            seeded.write.parquet(f"{out}/{name}.parquet")
        else:
            empty.write.parquet(f"{out}/{name}.parquet")
    return out


def _load(spark, root, reconcile=False):
    state = loads.ModelState.read(spark, root)
    return loads.load_batch(state, Warehouse(spark, root).feed_files(), LOAD_TIME, reconcile=reconcile).state


def test_golden_squads_staging(spark):
    from touchline.plans.feed_staging import stage_squad_players

    root = _warehouse(spark, [(1, "srml-nl1-2024-squads.xml", 0, SQUADS)])
    rows = {r.p_id: r for r in stage_squad_players(spark, root).collect()}
    assert sorted(rows) == ["p10", "p11", "p12", "p20", "p90"]
    assert (rows["p10"].t_id, rows["p10"].team_name, rows["p10"].weight, rows["p10"].birth_date) == (
        "t1", "Harbour FC", 72, dt.date(1999, 4, 2))
    assert (rows["p11"].weight, rows["p11"].birth_date, rows["p11"].on_loan) == (None, None, True)
    assert (rows["p20"].t_id, rows["p20"].team_name) == ("t2", "Valley United")
    assert (rows["p90"].t_id, rows["p90"].team_name, rows["p90"].on_loan) == (None, None, False)
    assert (rows["p12"].t_id, rows["p12"].team_name, rows["p12"].official_club_name) == (
        "t1", "Harbour FC", "Harbour Football Club")


def test_golden_results_staging(spark):
    from touchline.plans.feed_staging import stage_result_matches

    root = _warehouse(spark, [(2, "srml-nl1-2024-results.xml", 0, RESULTS)])
    got = {r.g_id: r for r in stage_result_matches(spark, root).collect()}
    g100, g101 = got["g100"], got["g101"]
    assert (g100.home, g100.away, g100.match_winner, g100.venue) == ("t1", "t2", "t1", "Dock Park")
    assert (g100.timing_detail_type, g100.timestamp_accuracy_type, g100.timing_type) == ("Full", "Exact", "Live")
    assert (g101.home, g101.away, g101.venue, g101.timing_type, g101.detail_id) == ("t2", "t3", None, None, None)


def test_load_in_feed_order(spark):
    root = _warehouse(spark, [
        (1, "srml-nl1-2024-squads.xml", 0, SQUADS),
        (2, "srml-nl1-2024-results.xml", 1, RESULTS),
        (3, "srml-f24-g100-events.xml", 2, F24),
    ])
    state = _load(spark, root)
    players = state["player_state"].select("src_player_uid").collect()
    assert sorted(r[0] for r in players) == ["p10", "p11", "p12", "p20", "p90"]
    teams = {r.src_team_uid: r for r in state["team_state"].collect()}
    assert sorted(teams) == ["t1", "t2"]
    assert teams["t2"].name == "Valley Utd" and teams["t1"].name == "Harbour FC"
    assert state["roster_state"].count() == 4
    countries = sorted(r.name for r in state["country_state"].collect())
    assert countries == ["Norland", "Southia"]
    fixtures = {r.src_match_uid: r for r in state["fixture_state"].collect()}
    assert fixtures["g101"].away_team_id is None and fixtures["g101"].home_team_id == teams["t2"].team_id
    events = {r.src_event_uid: r for r in state["event_state"].collect()}
    assert sorted(events) == ["5001", "5002", "5003"]
    assert events["5003"].type_id is None and events["5001"].type_id == 1
    assert events["5001"].match_id == fixtures["g100"].match_id
    quals = {r.src_qualifier_uid: r for r in state["qualifier_state"].collect()}
    assert sorted(quals) == ["9001", "9002", "9003"]
    assert quals["9002"].qualifier_code_id is None and quals["9001"].qualifier_code_id == 3
    ledger = [tuple(r) for r in state["orphan_key"].select("table", "column", "raw_value", "pk_value").collect()]
    assert ledger == [("event", "player_id", "p77", "5003")]
    audit = state["load_audit"].collect()
    assert len(audit) == 3 and {r.status for r in audit} == {"success"}


def test_events_first_then_repair(spark):
    root = _warehouse(spark, [(3, "srml-f24-g100-events.xml", 0, F24)])
    state = _load(spark, root)
    assert state["orphan_key"].count() == 8
    later = _warehouse(spark, [
        (1, "srml-nl1-2024-squads.xml", 5, SQUADS),
        (2, "srml-nl1-2024-results.xml", 6, RESULTS),
    ])
    state2 = loads.load_batch(state, Warehouse(spark, later).feed_files(), LOAD_TIME).state
    repaired = loads.reconcile_orphans(state2, LOAD_TIME)
    left = [tuple(r) for r in repaired.orphans.select("column", "raw_value", "pk_value").collect()]
    assert left == [("player_id", "p77", "5003")]
    fixed = {r.src_event_uid: r for r in repaired.repaired.collect()}
    assert sorted(fixed) == ["5001", "5002", "5003"]
    assert all(r.update_tms == LOAD_TIME for r in fixed.values())
    assert fixed["5003"].event_player_id is None and fixed["5001"].event_player_id is not None
    assert repaired.audit.first().file_name == loads.RECONCILIATION


def test_resend_replaces_event_and_purges_qualifiers(spark):
    root = _warehouse(spark, [
        (3, "srml-f24-g100-events.xml", 0, F24),
        (4, "srml-f24-g100-events.xml", 10, F24_RESEND_5001),
    ])
    state = _load(spark, root)
    events = {r.src_event_uid: r for r in state["event_state"].collect()}
    assert sorted(events) == ["5001", "5002", "5003"]
    # The later arrival wins although its version and file time are older.
    assert events["5001"].sec == 5 and events["5001"].version == "0"
    quals = {r.src_qualifier_uid: r for r in state["qualifier_state"].collect()}
    assert sorted(quals) == ["9001", "9003"]
    assert quals["9001"].value == "61.3" and quals["9001"].event_id == events["5001"].event_id


def test_late_player_resolves_and_clears_orphan(spark):
    root = _warehouse(spark, [
        (1, "srml-nl1-2024-squads.xml", 0, SQUADS),
        (2, "srml-nl1-2024-results.xml", 1, RESULTS),
        (3, "srml-f24-g100-events.xml", 2, F24),
    ])
    state = _load(spark, root)
    later = _warehouse(spark, [(5, "srml-nl1-2024-squads.xml", 20, SQUADS_WITH_P77)])
    state2 = loads.load_batch(state, Warehouse(spark, later).feed_files(), LOAD_TIME, reconcile=True).state
    assert state2["orphan_key"].count() == 0
    e = state2["event_state"].where(F.col("src_event_uid") == "5003").first()
    p77 = state2["player_state"].where(F.col("src_player_uid") == "p77").first()
    assert e.event_player_id == p77.player_id and e.update_tms == LOAD_TIME


def test_bad_file_fails_alone(spark):
    root = _warehouse(spark, [
        (3, "srml-f24-g100-events.xml", 0, F24),
        (6, "srml-f24-g5-events.xml", 1, BROKEN),
        (7, "srml-f24-g6-events.xml", 2, b""),
    ])
    state = _load(spark, root)
    audit = {r.file_name: (r.status, r.message) for r in state["load_audit"].collect()}
    assert audit["srml-f24-g100-events.xml"] == ("success", None)
    assert audit["srml-f24-g5-events.xml"][0] == "fail" and "malformed" in audit["srml-f24-g5-events.xml"][1]
    assert audit["srml-f24-g6-events.xml"][0] == "fail" and "empty" in audit["srml-f24-g6-events.xml"][1]
    assert state["event_state"].count() == 3


def test_conflicting_event_copies_fail_the_file(spark):
    conflict = F24.replace(b'<Event id="5002" event_id="2" type_id="32"', b'<Event id="5001" event_id="2" type_id="32"')
    root = _warehouse(spark, [(3, "srml-f24-g100-events.xml", 0, conflict)])
    state = _load(spark, root)
    assert state["event_state"].count() == 0
    assert state["load_audit"].first().message.endswith("conflict")


def test_reload_changes_nothing(spark):
    files = [(1, "srml-nl1-2024-squads.xml", 0, SQUADS), (2, "srml-nl1-2024-results.xml", 1, RESULTS)]
    root = _warehouse(spark, files)
    state = _load(spark, root)
    again = _warehouse(spark, [(10 + i, n, m + 30, b) for i, n, m, b in files])
    state2 = loads.load_batch(state, Warehouse(spark, again).feed_files(), dt.datetime(2024, 10, 1)).state
    for table in ("player_state", "roster_state", "fixture_state", "competition_state", "country_state"):
        assert state2[table].where(F.col("update_tms").isNotNull()).count() == 0, table


def test_publish_writes_every_table(spark):
    root = _warehouse(spark, [(3, "srml-f24-g100-events.xml", 0, F24)])
    state = _load(spark, root)
    out = tempfile.mkdtemp(prefix="touchline-pub-")
    loads.publish(state, out)
    assert Warehouse(spark, out)["event_state"].count() == 3
    assert Warehouse(spark, out)["load_audit"].count() == 1


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_loads_keep_keys_unique(spark, scale):
    root = str(data_root() / scale)
    state = loads.ModelState.read(spark, root)
    files = Warehouse(spark, root).feed_files()
    out = loads.load_batch(state, files, LOAD_TIME).state
    for table, key in (("event_state", "event_id"), ("qualifier_state", "qualifier_id"), ("player_state", "player_id"),
                       ("team_state", "team_id"), ("fixture_state", "match_id"), ("load_audit", "audit_id")):
        df = out[table]
        assert df.groupBy(key).count().where("count > 1").count() == 0, table
    ev = out["event_state"]
    assert ev.where(F.col("src_event_uid").isNotNull()).groupBy("src_event_uid").count().where("count > 1").count() == 0


def test_batch_equals_files_one_by_one(spark):
    files = [
        (1, "srml-nl1-2024-squads.xml", 0, SQUADS),
        (2, "srml-nl1-2024-results.xml", 1, RESULTS),
        (3, "srml-f24-g100-events.xml", 2, F24),
        (4, "srml-f24-g100-events.xml", 10, F24_RESEND_5001),
    ]
    batch = _load(spark, _warehouse(spark, files))
    state = loads.ModelState.read(spark, _warehouse(spark, []))
    for f in files:
        state = loads.load_batch(state, Warehouse(spark, _warehouse(spark, [f])).feed_files(), LOAD_TIME).state

    def business(st, table, cols):
        return sorted(tuple(r) for r in st[table].select(*cols).collect())

    assert business(batch, "event_state", ["src_event_uid", "version", "sec", "type_id"]) == business(
        state, "event_state", ["src_event_uid", "version", "sec", "type_id"])
    assert business(batch, "qualifier_state", ["src_qualifier_uid", "value", "src_qualifier_id"]) == business(
        state, "qualifier_state", ["src_qualifier_uid", "value", "src_qualifier_id"])
    assert business(batch, "orphan_key", ["column", "raw_value", "pk_value"]) == business(
        state, "orphan_key", ["column", "raw_value", "pk_value"])
    assert business(batch, "player_state", ["src_player_uid", "last_name"]) == business(
        state, "player_state", ["src_player_uid", "last_name"])


def _plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def _first_load(spark):
    root = _warehouse(spark, [(3, "srml-f24-g100-events.xml", 0, F24), (4, "srml-f24-g100-events.xml", 10, F24_RESEND_5001)])
    return loads.load_f24(loads.ModelState.read(spark, root), Warehouse(spark, root).feed_files(), LOAD_TIME).state


def test_event_ids_are_not_sent_to_every_task(spark):
    assert "BroadcastHashJoin" not in _plan(_first_load(spark)["event_state"])


def test_repaired_events_are_not_sent_to_every_task(spark):
    later = _warehouse(spark, [(1, "srml-nl1-2024-squads.xml", 5, SQUADS)])
    state = loads.load_squads(_first_load(spark), Warehouse(spark, later).feed_files(), LOAD_TIME).state
    stored = state["event_state"].localCheckpoint()
    assert "BroadcastHashJoin" not in _plan(loads.reconcile_orphans(state.replace(event_state=stored), LOAD_TIME).events)


def test_delivered_qualifiers_are_unpacked_once(spark):
    assert "Generate" not in _plan(_first_load(spark)["qualifier_state"])


def test_events_are_resolved_once_before_numbering(spark, monkeypatch):
    plans = []
    number = loads.merge.assign_surrogate_keys
    monkeypatch.setattr(loads.merge, "assign_surrogate_keys", lambda rows, *a: plans.append((a[1], _plan(rows))) or number(rows, *a))
    _first_load(spark)
    assert [name for name, plan in plans if name == "event_id" and "Join" not in plan] == ["event_id"]
