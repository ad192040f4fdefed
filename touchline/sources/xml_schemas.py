"""Read schemas of the three XML feeds.

Attributes carry a leading ``_`` and element text is ``_VALUE``.  Every value is
read as text and cast explicitly later, because schema inference would turn an id
such as ``007`` into ``7``.  Repeated children are arrays so that document order,
and with it "first" and "last", is kept.  Each schema lists only the fields the
jobs use, which keeps the parse narrow.
"""

CORRUPT_COLUMN = "_corrupt_record"

#: F24 events feed: root with a timestamp, games, events and their qualifiers.
F24_SCHEMA = (
    "_timestamp string, "
    "Game array<struct<"
    "_id:string, _season_id:string, _season_name:string, _competition_id:string, _competition_name:string, "
    "_matchday:string, _game_date:string, _period_1_start:string, _period_2_start:string, "
    "_home_team_id:string, _home_team_name:string, _home_score:string, "
    "_away_team_id:string, _away_team_name:string, _away_score:string, "
    "Event:array<struct<"
    "_id:string, _event_id:string, _type_id:string, _period_id:string, _min:string, _sec:string, "
    "_team_id:string, _player_id:string, _outcome:string, _x:string, _y:string, "
    "_timestamp:string, _last_modified:string, _version:string, "
    "Q:array<struct<_id:string, _qualifier_id:string, _value:string>>>>>>, "
    f"{CORRUPT_COLUMN} string"
)

_SQUAD_TEAM = (
    "struct<"
    "_uID:string, _Name:string, _country:string, _country_id:string, _country_iso:string, "
    "_official_club_name:string, _short_club_name:string, _region_id:string, _region_name:string, "
    "Name:array<string>, Founded:array<string>, SYMID:array<string>, "
    "Player:array<struct<_uID:string, _loan:string, Stat:array<struct<_Type:string, _VALUE:string>>>>>"
)

#: Squads feed: teams with their players, directly and under ``PlayerChanges``.
SQUADS_SCHEMA = (
    "_timestamp string, "
    "SoccerDocument array<struct<"
    "_Type:string, _competition_code:string, _competition_id:string, _competition_name:string, "
    "_season_id:string, _season_name:string, "
    f"Team:array<{_SQUAD_TEAM}>, PlayerChanges:array<struct<Team:array<{_SQUAD_TEAM}>>>>>, "
    f"{CORRUPT_COLUMN} string"
)

#: Results feed: fixtures with officials, stats, sides and goals; teams; timing code lists.
RESULTS_SCHEMA = (
    "SoccerDocument array<struct<"
    "_Type:string, _timestamp:string, _competition_code:string, _competition_id:string, "
    "_competition_name:string, _game_system_id:string, _season_id:string, _season_name:string, "
    "MatchData:array<struct<"
    "_uID:string, _detail_id:string, _timestamp_accuracy_id:string, _timing_id:string, _last_modified:string, "
    "MatchInfo:array<struct<_MatchDay:string, _MatchType:string, _MatchWinner:string, _Period:string, "
    "_Venue_id:string, _AdditionalInfo:string, _Leg:string, _RoundType:string, _FirstLegId:string, "
    "Date:array<string>, TZ:array<string>>>, "
    "MatchOfficials:array<struct<MatchOfficial:array<struct<"
    "_uID:string, _FirstName:string, _LastName:string, _Type:string>>>>, "
    "Stat:array<struct<_Type:string, _VALUE:string>>, "
    "TeamData:array<struct<_Side:string, _TeamRef:string, _Score:string, _HalfScore:string, "
    "Goal:array<struct<_Period:string, _PlayerRef:string, _Type:string>>>>>>, "
    "Team:array<struct<_uID:string, Name:array<string>>>, "
    "TimingTypes:struct<"
    "DetailTypes:struct<DetailType:array<struct<_detail_id:string, _name:string>>>, "
    "TimestampAccuracyTypes:struct<TimestampAccuracyType:array<struct<_timestamp_accuracy_id:string, _name:string>>>, "
    "TimingType:struct<TimingType:array<struct<_timing_id:string, _name:string>>>>>>, "
    f"{CORRUPT_COLUMN} string"
)

#: F24 events with only their identity, team, type and version, and qualifier ids:
#: enough for counting and for choosing the winning copy of each event.
F24_EVENT_KEYS_SCHEMA = (
    "_timestamp string, "
    "Game array<struct<_id:string, Event:array<struct<"
    "_id:string, _type_id:string, _team_id:string, _player_id:string, _version:string, "
    "Q:array<struct<_id:string, _qualifier_id:string, _value:string>>>>>>, "
    f"{CORRUPT_COLUMN} string"
)

#: Smallest schema: only the parse outcome, for well-formedness checks.
ANY_SCHEMA = f"{CORRUPT_COLUMN} string"

FEED_SCHEMAS = {"f24": F24_SCHEMA, "squads": SQUADS_SCHEMA, "results": RESULTS_SCHEMA}

#: Parser options: keep surrounding spaces as delivered, and put an unparsable
#: document into the corrupt-record column instead of failing the batch.
XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}
