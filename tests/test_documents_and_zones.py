"""What counts as one well-formed document, and times that do not depend on the session's zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from touchline.functions.scalars import parse_match_date, utc_date, utc_instant, utc_wall_clock
from touchline.sources import feeds

#: Invented documents, well-formed and deliberately broken.
DOCUMENTS = {
    "<Feed><B>x</B></Feed>": True,
    '<?xml version="1.0"?>\n<Feed/>\n\n': True,
    "<Feed/><!-- end --><?done?>\n": True,
    f"<!--{'- x' * 5000}--><Feed/>": True,
    "<!DOCTYPE Feed [<!ELEMENT Feed ANY>]><Feed/>": True,
    "<Feed/>" + " " * 5000: True,
    "<!DOCTYPE Feed [<!ENTITY b 'x'><!ENTITY a \"&b;y\">]><Feed t='&a;'>&b;</Feed>": True,
    "<!DOCTYPE Feed [<!ENTITY a 'x'>]><Feed>&c;</Feed>": False,
    "<Feed/><Feed/>": False,
    "<Feed/><Other/>": False,
    "<Feed/>text": False,
    "<Feed><B></Feed>": False,
    "": False,
}


def test_one_well_formed_document(spark):
    rows = [(i, t.encode(), len(t)) for i, t in enumerate(DOCUMENTS)]
    files = spark.createDataFrame(rows, "file_id int, content binary, length int")
    found = {r.file_id: (r.well_formed, r.root) for r in feeds.parse(files).collect()}
    assert found == {i: (ok, "Feed" if ok else None) for i, ok in enumerate(DOCUMENTS.values())}


#: Made-up contents in many charsets, some deliberately mislabelled or broken, and their right text.
DECLARED = '<?xml version="1.0" encoding="{}"?><Feed>{}</Feed>'
CONTENTS = [
    (DECLARED.format(name, letters).encode(codec), DECLARED.format(name, letters))
    for name, codec, letters in [
        ("windows-1252", "cp1252", "€ “é”"), ("ISO-8859-1", "latin-1", "é"), ("koi8-r", "koi8-r", "Мяч"),
        ("UTF-8", "utf-8", "é漢🙂"), ("UTF-16LE", "utf-16-le", "é漢🙂"), ("UTF-16BE", "utf-16-be", "é漢🙂"),
        ("UTF-16", "utf-16", "é漢🙂"),
    ]
] + [
    (DECLARED.format("UTF-16", "not wide").encode(), DECLARED.format("UTF-16", "not wide")),
    (DECLARED.format("us-ascii", "é").encode("latin-1"), DECLARED.format("us-ascii", "\ufffd")),
    (b"\xfe\xff\0<\0a\xd8\x00\0/\0>\xdc\x00\0", "<a\ufffd/>\ufffd\ufffd"),
    (b"<Feed>\xe9</Feed>", "<Feed>\ufffd</Feed>"),
    (DECLARED.format("Shift_JIS", "漢").encode("shift-jis"), None),
]


def test_charsets(spark):
    rows = [(i, content, len(content)) for i, (content, _) in enumerate(CONTENTS)]
    files = spark.createDataFrame(rows, "file_id int, content binary, length int")
    found = feeds.parse(files, "_VALUE string, _corrupt_record string").orderBy("file_id").collect()
    assert [r.text for r in found] == [text for _, text in CONTENTS]
    assert [r.well_formed for r in found] == [i not in (9, 11) for i in range(len(CONTENTS))]
    assert found[0].doc["_VALUE"] == "€ “é”"


def test_times_do_not_follow_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    # 2024-03-10 02:30 does not exist in New York.
    micros, wall = 1_710_037_800_123_456, dt.datetime(2024, 3, 10, 2, 30, 0, 123456)
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("t")).select(
                utc_date("t").alias("day"), utc_wall_clock("t").alias("wall"), F.unix_micros(utc_instant(utc_wall_clock("t"))).alias("back"),
                parse_match_date(F.lit("2024-03-10 02:30:00")).alias("read"),
            ).first()
            assert (row.day, row.wall, row.back, row.read) == (wall.date(), wall, micros, wall.replace(microsecond=0))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
