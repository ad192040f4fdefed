"""Stored-model reports against reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import pytest

from compare import duckdb_rows, spark_rows
from conftest import table_dirs
from touchline.plans import model_reports as mr
from touchline.plans import model_reports_sql as sql
from touchline.sources.tables import MODEL_TABLES

CASES = [
    (mr.model_event_type_counts, sql.EVENT_TYPE_COUNTS_SQL),
    (mr.match_period_summary, sql.MATCH_PERIOD_SUMMARY_SQL),
    (mr.player_event_counts, sql.PLAYER_EVENT_COUNTS_SQL),
    (mr.qualifier_type_profile, sql.QUALIFIER_TYPE_PROFILE_SQL),
    (mr.event_pitch_zones, sql.EVENT_PITCH_ZONES_SQL),
    (mr.events_per_minute, sql.EVENTS_PER_MINUTE_SQL),
    (mr.squad_size_by_team_season, sql.SQUAD_SIZE_SQL),
    (mr.player_team_moves, sql.PLAYER_TEAM_MOVES_SQL),
    (mr.check_unique_keys, sql.UNIQUE_KEYS_SQL),
    (mr.check_foreign_keys, sql.FOREIGN_KEYS_SQL),
    (mr.check_text_lengths, sql.TEXT_LENGTHS_SQL),
    (mr.stuck_loads, sql.STUCK_LOADS_SQL),
    (mr.load_outcome_summary, sql.LOAD_OUTCOME_SUMMARY_SQL),
    (mr.orphan_backlog, sql.ORPHAN_BACKLOG_SQL),
    (mr.events_missing_keys, sql.EVENTS_MISSING_KEYS_SQL),
    (mr.event_sequence_gaps, sql.EVENT_SEQUENCE_GAPS_SQL),
    (mr.frequent_qualifier_values, sql.FREQUENT_QUALIFIER_VALUES_SQL),
    (mr.player_season_stats, sql.PLAYER_SEASON_STATS_SQL),
    (mr.match_timeline_gaps, sql.MATCH_TIMELINE_GAPS_SQL),
]


@pytest.mark.parametrize("table_dir", table_dirs())
@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, table_dir, query, reference):
    got = query(spark, table_dir)
    cols, expected = duckdb_rows(reference, table_dir, list(MODEL_TABLES))
    assert len(cols) == len(got.columns)
    assert spark_rows(got) == expected


@pytest.mark.parametrize("table_dir", table_dirs())
def test_distinct_player_estimates_are_close(spark, table_dir):
    est = {r.event_team_id: (r.est_players, r.n_events) for r in mr.approx_distinct_players_per_team(spark, table_dir).collect()}
    exact_sql = (
        "select event_team_id, count(distinct event_player_id), count(*) from event_state "
        "where event_team_id is not null group by 1"
    )
    _, exact = duckdb_rows(exact_sql, table_dir, ["event_state"])
    assert set(est) == {r[0] for r in exact}
    for team, n_players, n_events in exact:
        got, got_events = est[team]
        assert got_events == n_events
        if n_players == 0:
            assert got == 0
        else:
            assert abs(got - n_players) <= 0.05 * n_players


@pytest.mark.parametrize("table_dir", table_dirs())
def test_position_quartiles_are_within_rank_tolerance(spark, table_dir):
    import duckdb

    con = duckdb.connect()
    con.execute(f"create view event_state as select * from read_parquet('{table_dir}/event_state.parquet')")
    rows = mr.approx_position_quantiles(spark, table_dir).collect()
    n_types = con.sql("select count(distinct type_id) from event_state where type_id is not null").fetchall()[0][0]
    assert len(rows) == n_types
    for r in rows:
        n = con.sql(f"select count(*) from event_state where type_id = {r.type_id}").fetchall()[0][0]
        assert r.n_events == n
        for axis in ("x", "y"):
            values = sorted(
                float(v[0])
                for v in con.sql(f"select {axis} from event_state where type_id = {r.type_id} and {axis} is not null").fetchall()
            )
            for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
                got = getattr(r, f"{axis}_{name}")
                if not values:
                    assert got is None
                    continue
                target = p * len(values)
                ranks = [i + 1 for i, v in enumerate(values) if v == got]
                assert ranks, f"{axis}_{name} is not a value of the column"
                assert min(abs(k - target) for k in ranks) <= 0.01 * len(values) + 1
