"""A slow, obviously-correct reading of deliveries with the standard XML parser.

Used only by tests, to check the Spark jobs on small tables file by file.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

F24_NAME = re.compile(r"^srml-f24-g([0-9]+)-events\.xml$")
DECL = re.compile(rb"""^<\?xml\s[^>]*?encoding\s*=\s*["']([A-Za-z0-9._:-]+)["']""")
INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def landing_rows(table_dir: str) -> list[dict]:
    return pq.read_table(f"{table_dir}/feed_file.parquet").to_pylist()


def file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def feed(name: str):
    if name.endswith("-squads.xml"):
        return "squads"
    if name.endswith("-results.xml"):
        return "results"
    if F24_NAME.match(name):
        return "f24"
    return None


def charset(content: bytes) -> str:
    m = DECL.match(content[:512])
    return m.group(1).decode("latin-1").upper() if m else "UTF-8"


def text(content: bytes) -> str:
    cs = charset(content)
    codec = {"UTF-8": "utf-8", "UTF8": "utf-8", "ISO-8859-1": "latin-1", "LATIN1": "latin-1"}.get(cs, "utf-8")
    return content.decode(codec, errors="replace")


def parse(content: bytes):
    """The root element, or None when the text is not one well-formed document."""
    if not content:
        return None
    try:
        return ET.fromstring(text(content))
    except ET.ParseError:
        return None


def to_int(v):
    return int(v) if v is not None and INT.match(v) and -(2**31) <= int(v) < 2**31 else None


def arrival(row) -> tuple:
    return (row["modification_time"], row["path"], row["file_id"])


def kept(rows: list[dict]) -> list[dict]:
    """Rows without repeats of an earlier row's path, time and bytes."""
    seen, out = set(), []
    for r in sorted(rows, key=arrival):
        k = (r["path"], r["modification_time"], r["content"])
        if k in seen:
            continue
        seen.add(k)
        out.append(r)
    return out


def f24_events(rows: list[dict]):
    """(row, game element, event element, game position, event position) per Game/Event of well-formed F24 files."""
    for r in rows:
        if feed(file_name(r["path"])) != "f24":
            continue
        root = parse(r["content"])
        if root is None:
            continue
        for gi, g in enumerate(root.findall("Game")):
            for ei, e in enumerate(g.findall("Event")):
                yield r, root, g, e, gi, ei


def iso(v):
    try:
        return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S") if v is not None else None
    except ValueError:
        return None


def f24_problem(root) -> str | None:
    """``bad_value`` or ``conflict`` for a parsed F24 document, else None."""
    events, quals = {}, {}
    bad = False
    for g in root.findall("Game"):
        for e in g.findall("Event"):
            a = e.attrib
            for k in ("type_id", "min", "sec", "outcome"):
                if a.get(k) is not None and to_int(a[k]) is None:
                    bad = True
            for k in ("x", "y"):
                if a.get(k) is not None and not DEC.match(a[k]):
                    bad = True
            payload = (
                to_int(a.get("type_id")), a.get("version"),
                float(a["x"]) if a.get("x") and DEC.match(a["x"]) else None,
                float(a["y"]) if a.get("y") and DEC.match(a["y"]) else None,
                to_int(a.get("outcome")), to_int(a.get("min")), to_int(a.get("sec")), a.get("period_id"),
                a.get("team_id"), a.get("player_id"), g.get("id"), a.get("event_id"),
            )
            if a.get("id") is not None:
                events.setdefault(a["id"], set()).add(payload)
            for q in e.findall("Q"):
                if q.get("qualifier_id") is not None and to_int(q.get("qualifier_id")) is None:
                    bad = True
                if q.get("id") is not None:
                    quals.setdefault(q.get("id"), set()).add((q.get("qualifier_id"), q.get("value"), a.get("id")))
    if bad:
        return "bad_value"
    if any(len(v) > 1 for v in events.values()) or any(len(v) > 1 for v in quals.values()):
        return "conflict"
    return None


STAT_TYPES = (
    "first_name", "middle_name", "last_name", "known_name", "birth_date", "birth_place", "first_nationality",
    "country", "deceased", "weight", "height", "jersey_num", "real_position", "real_position_side",
    "preferred_foot", "join_date",
)
TEAM_FIELDS = ("team_name", "official_club_name", "short_club_name", "symid", "team_founded", "country", "country_iso", "region_name")
DATE = re.compile(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")


def lenient_date(v):
    if v is None or not DATE.match(v):
        return None
    y, m, d = (int(x) for x in v.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _last_text(el, tag):
    found = el.findall(tag)
    return found[-1].text if found else None


def squad_players(row, root) -> list[dict]:
    """Staged player rows of one squads document, by the staging rules."""
    listings = []
    for sd in root.findall("SoccerDocument"):
        for t in sd.findall("Team"):
            listings += [(t, p) for p in t.findall("Player")]
        for pc in sd.findall("PlayerChanges"):
            for t in pc.findall("Team"):
                listings += [(t, p) for p in t.findall("Player")]
    seen, out, last_by_team = set(), [], {}
    for t, p in listings:
        uid = p.get("uID")
        if uid in seen:
            continue
        seen.add(uid)
        name_attr = t.get("Name")
        placeholder = name_attr is not None and ("winner" in name_attr or "finalist" in name_attr)
        rec = {"file_id": row["file_id"], "p_id": uid}
        if placeholder:
            rec.update({"t_id": None, **{f: None for f in TEAM_FIELDS}})
        else:
            name_child = _last_text(t, "Name")
            rec.update({
                "t_id": t.get("uID"),
                "team_name": name_child if name_child is not None else name_attr,
                "official_club_name": t.get("official_club_name"),
                "short_club_name": t.get("short_club_name"),
                "symid": _last_text(t, "SYMID"),
                "team_founded": to_int(_last_text(t, "Founded")),
                "country": t.get("country"),
                "country_iso": t.get("country_iso"),
                "region_name": t.get("region_name"),
            })
            prev = last_by_team.get(rec["t_id"]) if rec["t_id"] is not None else None
            if prev is not None:
                for f in TEAM_FIELDS:
                    if rec[f] is None:
                        rec[f] = prev[f]
            if rec["t_id"] is not None:
                last_by_team[rec["t_id"]] = rec
        stats = {}
        for s in p.findall("Stat"):
            stats[s.get("Type")] = s.text
        for st in STAT_TYPES:
            v = stats.get(st)
            if st in ("birth_date", "join_date"):
                v = lenient_date(v)
            elif st in ("weight", "height"):
                v = to_int(v)
            rec["player_country" if st == "country" else st] = v
        rec["on_loan"] = p.get("loan") == "1"
        out.append(rec)
    return out


def result_matches(row, root) -> list[tuple]:
    """Staged match rows of one results document (a subset of columns), by the staging rules."""
    lookup = {"detail": [], "timestamp_accuracy": [], "timing": []}
    for sd in root.findall("SoccerDocument"):
        for tag, path, attr in (("detail", "TimingTypes/DetailTypes/DetailType", "detail_id"),
                                ("timestamp_accuracy", "TimingTypes/TimestampAccuracyTypes/TimestampAccuracyType", "timestamp_accuracy_id"),
                                ("timing", "TimingTypes/TimingType/TimingType", "timing_id")):
            lookup[tag] += [(e.get(attr), e.get("name")) for e in sd.findall(path)]
    out = []
    for sd in root.findall("SoccerDocument"):
        for md in sd.findall("MatchData"):
            stats = md.findall("Stat")
            venue = [s.text for s in stats if s.get("Type") == "Venue"]
            city = [s.text for s in stats if s.get("Type") == "City"]
            sides = md.findall("TeamData")
            home = [t.get("TeamRef") for t in sides if (t.get("Side") or "").lower() == "home"]
            away = [t.get("TeamRef") for t in sides if (t.get("Side") or "").lower() == "away"]
            for mi in md.findall("MatchInfo"):
                base = (row["file_id"], md.get("uID"), mi.get("Period"), venue[-1] if venue else None,
                        city[-1] if city else None, home[-1] if home else None, away[-1] if away else None)
                names = []
                for tag, attr in (("detail", "detail_id"), ("timestamp_accuracy", "timestamp_accuracy_id"), ("timing", "timing_id")):
                    hits = [n for i, n in lookup[tag] if i == md.get(attr)] or [None]
                    names.append(hits)
                ids = tuple(None if md.get(a) == "" else md.get(a) for a in ("detail_id", "timestamp_accuracy_id", "timing_id"))
                for a in names[0]:
                    for b in names[1]:
                        for c in names[2]:
                            out.append(base + ids + (a, b, c))
    return out
