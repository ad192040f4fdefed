"""Reference SQL for the analyst tables, over views named after the tables."""

EVENT_MART_SQL = """
with q as (
  select q.event_id, list({'src_qualifier_id': q.src_qualifier_id, 'name': c.value, 'value': q.value} order by q.qualifier_id) l
  from qualifier_state q left join code_value c on c.code_id = q.qualifier_code_id group by 1)
select e.event_id, e.match_id, f.date match_date, c.name competition, c.season, h.name home_team, a.name away_team,
       t.name team, p.first_name, p.last_name, p.known_name, k.value event_type, e.period_id, e.min, e.sec, e.x, e.y,
       e.outcome, coalesce(q.l, []) qualifiers
from event_state e
left join fixture_state f on f.match_id = e.match_id
left join competition_state c on c.competition_id = f.competition_id
left join team_state h on h.team_id = f.home_team_id
left join team_state a on a.team_id = f.away_team_id
left join team_state t on t.team_id = e.event_team_id
left join player_state p on p.player_id = e.event_player_id
left join code_value k on k.code_id = e.type_id
left join q on q.event_id = e.event_id
"""

PLAYER_MINUTES_SQL = """
select event_player_id, match_id, min(min) first_min, max(min) last_min, max(min) - min(min) as minutes, count(*) n_events
from event_state where event_player_id is not null and match_id is not null group by 1, 2
"""

POSSESSION_SPELLS_SQL = """
with e as (
  select *, row_number() over (partition by match_id, period_id order by min, sec,
           case when regexp_full_match(src_event_id, '[0-9]+') then src_event_id::hugeint end nulls last, event_id) n
  from event_state where match_id is not null and event_team_id is not null and min is not null and sec is not null),
s as (select *, coalesce(event_team_id <> lag(event_team_id) over (partition by match_id, period_id order by n), true) starts from e),
g as (select *, sum(starts::int) over (partition by match_id, period_id order by n) spell_no from s)
select match_id, period_id, spell_no::bigint spell_no, event_team_id, count(*) n_events, count(distinct event_player_id) n_players,
       arg_min(min * 60 + sec, n) start_second, arg_max(min * 60 + sec, n) end_second
from g group by 1, 2, 3, 4
"""
