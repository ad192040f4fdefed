"""Reference SQL for the stored-model reports, over views named after the tables.

Each constant states in plain SQL what the report of the same name returns, so
that tests can compare the Spark plan with an independent engine.
"""

from touchline.plans.model_reports import FOREIGN_KEYS, TEXT_LIMITS, UNIQUE_KEYS

EVENT_TYPE_COUNTS_SQL = """
with q as (select event_id, count(*) n_q from qualifier_state where event_id is not null group by event_id)
select e.event_team_id, e.type_id, c.value as type_name, count(*) n_events,
       count(distinct e.event_player_id) n_players, coalesce(sum(q.n_q), 0) n_qualifiers,
       count(q.n_q) n_with_qualifiers
from event_state e left join q on q.event_id = e.event_id
left join code_value c on c.code_id = e.type_id
group by e.event_team_id, e.type_id, c.value
"""

MATCH_PERIOD_SUMMARY_SQL = """
select match_id, period_id, count(*) n_events, count(distinct event_player_id) n_players,
       count(distinct event_team_id) n_teams,
       sum(case when outcome = 1 then 1 else 0 end)::double / nullif(count(outcome), 0) success_rate,
       max(min) max_min
from event_state group by match_id, period_id
"""

PLAYER_EVENT_COUNTS_SQL = """
select e.event_player_id, p.src_player_uid, p.known_name, count(*) n_events,
       count(distinct e.match_id) n_matches, count(distinct e.type_id) n_types,
       sum(case when e.outcome = 1 then 1 else 0 end) n_successful
from event_state e left join player_state p on p.player_id = e.event_player_id
where e.event_player_id is not null
group by e.event_player_id, p.src_player_uid, p.known_name
"""

QUALIFIER_TYPE_PROFILE_SQL = """
select qualifier_code_id, src_qualifier_id, count(*) n_rows,
       sum(case when value is null then 1 else 0 end) n_null_value, count(distinct event_id) n_events,
       max(length(value))::int max_length, count(distinct value) n_distinct_values
from qualifier_state group by qualifier_code_id, src_qualifier_id
"""

EVENT_PITCH_ZONES_SQL = """
select event_team_id, type_id,
       least(greatest(floor(x / 10), 0), 9)::int zone_x, least(greatest(floor(y / 10), 0), 9)::int zone_y,
       count(*) n_events, sum(case when outcome = 1 then 1 else 0 end) n_successful
from event_state where x is not null and y is not null
group by all
"""

EVENTS_PER_MINUTE_SQL = """
with m as (select match_id, period_id, min, count(*) n_events from event_state group by all)
select *, sum(n_events) over (partition by match_id, period_id order by min asc nulls first
                              rows between unbounded preceding and current row) cumulative_events
from m
"""

SQUAD_SIZE_SQL = """
select r.team_id, r.src_season_id, t.name, count(distinct r.player_id) n_players,
       sum(case when r.on_loan then 1 else 0 end) n_on_loan, avg(r.height)::double avg_height,
       count(distinct r.position) n_positions
from roster_state r left join team_state t on t.team_id = r.team_id
group by r.team_id, r.src_season_id, t.name
"""

PLAYER_TEAM_MOVES_SQL = """
select player_id, src_season_id, list_sort(list(distinct team_id)) team_ids,
       sum(case when on_loan then 1 else 0 end) n_loans, min(join_date) first_join, max(join_date) last_join
from roster_state group by player_id, src_season_id having count(distinct team_id) >= 2
"""


def _unique_sql() -> str:
    parts = []
    for table, cols in UNIQUE_KEYS:
        not_null = " and ".join(f'"{c}" is not null' for c in cols)
        key = " || '|' || ".join(f'cast("{c}" as varchar)' for c in cols)
        parts.append(
            f"select '{table}' table_name, '{'+'.join(cols)}' key_name, {key} key_value, count(*) n_rows "
            f"from {table} where {not_null} group by 3 having count(*) >= 2"
        )
    parts.append(
        "select 'fixture_state', 'match_uid_tail', substr(src_match_uid, 2), count(*) from fixture_state "
        "where src_match_uid is not null group by 3 having count(*) >= 2"
    )
    return "\nunion all\n".join(parts)


UNIQUE_KEYS_SQL = _unique_sql()


def _foreign_sql() -> str:
    parts = []
    for child, col, parent, key in FOREIGN_KEYS:
        parts.append(
            f"select '{child}' table_name, '{col}' column_name, cast(c.{col} as bigint) value, count(*) n_rows "
            f"from {child} c where c.{col} is not null and not exists "
            f"(select 1 from {parent} p where p.{key} = c.{col}) group by 3"
        )
    return "\nunion all\n".join(parts)


FOREIGN_KEYS_SQL = _foreign_sql()


def _lengths_sql() -> str:
    parts = []
    for table, col, limit in TEXT_LIMITS:
        parts.append(
            f"select '{table}' table_name, '{col}' column_name, \"{col}\" as value, length(\"{col}\")::int length, "
            f"count(*) n_rows from {table} where length(\"{col}\") > {limit} group by 3"
        )
    return "\nunion all\n".join(parts)


TEXT_LENGTHS_SQL = _lengths_sql()

STUCK_LOADS_SQL = """
with ref as (select greatest(max(start_tms), max(end_tms)) as_of from load_audit)
select a.audit_id, a.file_name, a.file_tms, a.start_tms,
       (epoch_us(ref.as_of) - epoch_us(a.start_tms)) / 3600e6 hours_open,
       coalesce((select max(s.start_tms) from load_audit s
                 where s.status = 'success' and s.file_name = a.file_name and s.file_tms = a.file_tms)
                > a.start_tms, false) has_later_success
from load_audit a, ref
where a.status = 'running' and a.end_tms is null
"""

LOAD_OUTCOME_SUMMARY_SQL = """
select cast(start_tms at time zone 'UTC' as date) as day, status, count(*) n_loads,
       count(distinct file_name) n_files, sum(case when file_tms is null then 1 else 0 end) n_reconciliations,
       avg((epoch_us(end_tms) - epoch_us(start_tms)) / 1e6)::double avg_seconds,
       max((epoch_us(end_tms) - epoch_us(start_tms)) / 1e6)::double max_seconds
from load_audit where start_tms is not null group by 1, 2
"""

ORPHAN_BACKLOG_SQL = """
with ev as (
  select src_event_uid, bool_or(match_id is null) nm, bool_or(event_player_id is null) np,
         bool_or(event_team_id is null) nt
  from event_state where src_event_uid is not null group by 1),
dims as (
  select distinct 'match_id' as "column", src_match_uid raw_value from fixture_state where src_match_uid is not null
  union select distinct 'player_id', src_player_uid from player_state where src_player_uid is not null
  union select distinct 'team_id', src_team_uid from team_state where src_team_uid is not null)
select o."table", o."column", count(*) n_rows, count(distinct o.raw_value) n_values,
       sum(case when ev.src_event_uid is null then 1 else 0 end) n_stale,
       sum(case when ev.src_event_uid is not null and o."table" = 'event' and d.raw_value is not null and
                     ((o."column" = 'match_id' and ev.nm) or (o."column" = 'player_id' and ev.np)
                      or (o."column" = 'team_id' and ev.nt)) then 1 else 0 end) n_resolvable
from orphan_key o left join ev on ev.src_event_uid = o.pk_value
left join dims d on d."column" = o."column" and d.raw_value = o.raw_value
group by 1, 2
"""

EVENTS_MISSING_KEYS_SQL = """
with f as (select match_id, min(src_match_uid) src_match_uid from fixture_state group by 1)
select e.match_id, f.src_match_uid, count(*) n_events,
       sum(case when e.type_id is null then 1 else 0 end) n_null_type,
       sum(case when e.event_team_id is null then 1 else 0 end) n_null_team,
       sum(case when e.event_player_id is null then 1 else 0 end) n_null_player,
       sum(case when e.match_id is not null and f.match_id is null then 1 else 0 end) n_dangling_match
from event_state e left join f on f.match_id = e.match_id
group by e.match_id, f.src_match_uid
"""

EVENT_SEQUENCE_GAPS_SQL = """
with e as (
  select match_id, case when regexp_full_match(src_event_id, '[0-9]+') then cast(src_event_id as bigint) end seq,
         coalesce(regexp_full_match(src_event_id, '[0-9]+'), false) ok
  from event_state where match_id is not null),
m as (
  select match_id, sum(case when ok then 1 else 0 end) n_events, count(distinct seq) n_distinct, max(seq) max_seq,
         sum(case when ok then 0 else 1 end) n_unparsed
  from e group by 1 having sum(case when ok then 1 else 0 end) > 0)
select m.match_id, m.n_events, m.n_distinct, m.max_seq,
       m.max_seq - (select count(distinct seq) from e where e.match_id = m.match_id and e.ok
                    and e.seq between 1 and m.max_seq) n_missing,
       m.n_events - m.n_distinct n_repeated, m.n_unparsed
from m
"""

FREQUENT_QUALIFIER_VALUES_SQL = """
with c as (select src_qualifier_id, value, count(*) n_rows from qualifier_state where value is not null group by 1, 2),
r as (select *, row_number() over (partition by src_qualifier_id order by n_rows desc, value asc) rnk,
             sum(n_rows) over (partition by src_qualifier_id) total from c)
select src_qualifier_id, rnk::int as rank, value, n_rows, n_rows / total share from r where rnk <= 10
"""

PLAYER_SEASON_STATS_SQL = """
with f as (select match_id, any_value(competition_id) competition_id from fixture_state group by 1),
c as (select competition_id, any_value(season) season from competition_state group by 1)
select e.event_player_id, f.competition_id, c.season, count(*) n_events, count(distinct e.match_id) n_matches,
       count(distinct e.type_id) n_types, sum(case when e.outcome = 1 then 1 else 0 end) n_successful
from event_state e left join f on f.match_id = e.match_id left join c on c.competition_id = f.competition_id
where e.event_player_id is not null
group by 1, 2, 3
"""

MATCH_TIMELINE_GAPS_SQL = """
with e as (
  select match_id, period_id, min * 60 + sec as clock,
         lag(min * 60 + sec) over (partition by match_id, period_id order by min * 60 + sec, event_id) gap_start
  from event_state where match_id is not null and min is not null and sec is not null)
select match_id, period_id, gap_start gap_start_second, clock gap_end_second, clock - gap_start gap_seconds
from e where gap_start is not null and clock - gap_start > 300
"""
