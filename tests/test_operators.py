"""Building blocks on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.functions import scalars
from touchline.operators import merge

LOAD = dt.datetime(2024, 9, 1)
OLD = dt.datetime(2024, 1, 1)

STORED_SCHEMA = (
    "team_id bigint, name string, symid string, src_team_uid string, insert_tms timestamp_ntz, "
    "update_tms timestamp_ntz, insert_audit_id bigint, update_audit_id bigint"
)


def test_upsert_cases(spark):
    stored = spark.createDataFrame(
        [
            (1, "Same", "S", "t1", OLD, None, 10, None),
            (2, "Old name", "X", "t2", OLD, None, 10, None),
            (3, "Keep", None, "t3", OLD, None, 10, None),
            (4, "Null key", "N", None, OLD, None, 10, None),
            (7, "Untouched", "U", "t7", OLD, None, 10, None),
        ],
        STORED_SCHEMA,
    )
    incoming = spark.createDataFrame(
        [
            ("t1", "Same", "S", 20),
            ("t2", "New name", "X", 20),
            ("t3", "Keep", "K", 21),
            ("t9", "Brand new", None, 22),
            ("t8", None, None, 22),
        ],
        "uid string, name string, symid string, audit bigint",
    )
    out = merge.upsert(stored, incoming, {"src_team_uid": "uid"}, {"name": "name", "symid": "symid"}, "team_id", LOAD, "audit")
    rows = {r.src_team_uid: r for r in out.collect()}
    assert len(rows) == 7
    assert rows["t1"].update_tms is None and rows["t1"].name == "Same"
    assert (rows["t2"].name, rows["t2"].update_tms, rows["t2"].update_audit_id, rows["t2"].insert_tms) == (
        "New name", LOAD, 20, OLD)
    assert rows["t3"].symid == "K" and rows["t3"].update_tms == LOAD
    assert rows[None].team_id == 4 and rows[None].update_tms is None
    assert rows["t7"].update_tms is None
    new_ids = sorted([rows["t9"].team_id, rows["t8"].team_id])
    assert new_ids == [8, 9]
    assert rows["t9"].insert_tms == LOAD and rows["t9"].update_tms is None and rows["t9"].insert_audit_id == 22
    assert rows["t8"].name is None


def test_upsert_null_overwrites(spark):
    stored = spark.createDataFrame([(1, "Name", "SYM", "t1", OLD, None, 1, None)], STORED_SCHEMA)
    incoming = spark.createDataFrame([("t1", "Name", None)], "uid string, name string, symid string")
    row = merge.upsert(stored, incoming, {"src_team_uid": "uid"}, {"name": "name", "symid": "symid"}, "team_id", LOAD).first()
    assert row.symid is None and row.update_tms == LOAD


@settings(max_examples=8, deadline=None)
@given(keys=st.lists(st.one_of(st.none(), st.text(max_size=4)), min_size=0, max_size=40, unique=True),
       base=st.integers(min_value=0, max_value=10**9))
def test_surrogate_keys_are_dense_unique_and_repeatable(spark, keys, base):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    first = {r.k: r.id for r in merge.assign_surrogate_keys(df, ["k"], "id", base, buckets=4).collect()}
    again = {r.k: r.id for r in merge.assign_surrogate_keys(df, ["k"], "id", base, buckets=4).collect()}
    assert first == again
    assert sorted(first.values()) == list(range(base + 1, base + len(keys) + 1))


def test_latest_per_key_takes_last_arrival(spark):
    rows = spark.createDataFrame(
        [("a", 1, "first"), ("a", 3, "third"), ("a", 2, "second"), ("b", 1, None), (None, 5, "null key")],
        "k string, seq int, v string",
    )
    got = {r.k: r.v for r in merge.latest_per_key(rows, ["k"], ["v"], F.col("seq")).collect()}
    assert got == {"a": "third", "b": None, None: "null key"}


def test_scalar_parsers(spark):
    df = spark.createDataFrame(
        [("12", "1990-2-3", "50.7", "p", "1"), ("1.0", "1990-14-3", "x", None, "0"), (" 5", "Unknown", ".5", "", None),
         (None, None, None, None, None), ("-3", "2024-02-30", "-1.", "7", "1")],
        "i string, d string, x string, k string, loan string",
    )
    rows = df.select(
        scalars.parse_int("i").alias("i"), scalars.parse_date_lenient("d").alias("d"),
        scalars.parse_decimal("x").alias("x"), scalars.prefix_key("p", "k").alias("k"),
        scalars.loan_flag("loan").alias("loan"), scalars.strip_key_prefix(scalars.prefix_key("g", "k")).alias("tail"),
    ).collect()
    assert [r.i for r in rows] == [12, None, None, None, -3]
    assert [r.d for r in rows] == [dt.date(1990, 2, 3), None, None, None, None]
    assert [None if r.x is None else float(r.x) for r in rows] == [50.7, None, 0.5, None, -1.0]
    assert [r.k for r in rows] == ["pp", None, "p", None, "p7"]
    assert [r.loan for r in rows] == [True, False, False, False, True]
    assert [r.tail for r in rows] == ["p", None, "", None, "7"]
