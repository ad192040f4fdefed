"""Loads that keep track: of the deliveries that earlier runs took, and of each file's start and end."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.scalars import utc_instant
from touchline.operators import merge
from touchline.plans import loads
from touchline.session import new_run_dir
from touchline.sources import feeds
from touchline.sources.tables import Warehouse, path_exists, read_table

#: Deliveries taken so far: the run that took each, and its audit row.
TAKEN_SCHEMA = "file_id bigint, run int, audit_id bigint"
TAKEN = "taken_delivery"
FEED_LOADS = ((feeds.SQUADS, loads.load_squads), (feeds.RESULTS, loads.load_results), (feeds.F24, loads.load_f24))


def taken_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The deliveries that earlier runs recorded in ``folder``; none where no run has written there."""
    if path_exists(spark, f"{folder}/{TAKEN}.parquet"):
        return read_table(spark, folder, TAKEN)
    return spark.createDataFrame([], TAKEN_SCHEMA)


def load_new_events(
    state: loads.ModelState, files: DataFrame, taken: DataFrame, load_time: _dt.datetime, out_dir: str
) -> tuple[loads.ModelState, DataFrame]:
    """Loads the F24 deliveries that no earlier run took; returns the new model and the deliveries now taken.

    The changed tables and the taken deliveries are written to ``out_dir``.  Without new
    deliveries nothing is written, and the model and its event ids stay as they are.
    """
    new = feeds.drop_repeats(feeds.feed_files(files, feeds.F24)).join(taken, "file_id", "left_anti")
    if new.isEmpty():
        return state, taken
    run = merge.max_id(taken, "run") + 1
    result = loads.load_f24(state, new, load_time)
    now_taken = taken.unionByName(result.audit.select("file_id", F.lit(run).cast("int").alias("run"), "audit_id"))
    now_taken.write.parquet(f"{out_dir}/{TAKEN}.parquet")
    changed = result.state.changed_tables(state)
    loads.publish(result.state, out_dir, changed)
    spark = files.sparkSession
    return state.replace(**{n: read_table(spark, out_dir, n) for n in changed}), read_table(spark, out_dir, TAKEN)


def first_half(files: DataFrame) -> DataFrame:
    """The earlier half of the deliveries in arrival order, rounded up."""
    day = F.floor(F.unix_micros("modification_time") / 86_400_000_000)
    left = (files.count() + 1) // 2
    key = (F.unix_micros("modification_time").alias("at"), F.col("path"), F.col("file_id"))
    # One count a day finds the day of the cut, so only that day's names are ordered.
    for row in files.groupBy(day.alias("day")).count().orderBy("day").collect():
        if left <= row["count"]:
            last = files.where(day == row["day"]).select(*key).orderBy("at", "path", "file_id").offset(left - 1).first()
            cut = F.struct(F.lit(last["at"]).cast("bigint").alias("at"), F.lit(last["path"]).alias("path"),
                           F.lit(last["file_id"]).cast("bigint").alias("file_id"))
            return files.where(F.struct(*key) <= cut)
        left -= row["count"]
    return files


def incremental_event_load(spark: SparkSession, root: str, load_time: _dt.datetime | None = None) -> DataFrame:
    """Every event after two successive runs, the first over the earlier half of the deliveries.

    ``run`` and ``file_id`` tell which run and file an event comes from; events that no
    delivery touched keep their id and have run 0.
    """
    files = Warehouse(spark, root).feed_files()
    state = loads.ModelState.read(spark, root)
    load_time = load_time or loads.default_load_time(files)
    stored = merge.max_id(state["event_state"], "event_id")
    taken = spark.createDataFrame([], TAKEN_SCHEMA)
    for visible in (first_half(files), files):
        state, taken = load_new_events(state, visible, taken, load_time, new_run_dir(spark, "event-runs"))
    events = state["event_state"].where(F.col("src_event_uid").isNotNull())
    source = (events["insert_audit_id"] == taken["audit_id"]) & (events["event_id"] > stored)
    found = events.join(taken, source, "left").select(
        "src_event_uid", F.struct("event_id", F.coalesce("run", F.lit(0)).alias("run"), "file_id").alias("v")
    )
    return found.groupBy("src_event_uid").agg(F.min("v").alias("v")).select("src_event_uid", "v.event_id", "v.run", "v.file_id")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _instant(moment: _dt.datetime):
    return utc_instant(F.lit(moment).cast("timestamp_ntz"))


def load_audited(
    state: loads.ModelState, files: DataFrame, feed: str, load, load_time: _dt.datetime, out_dir: str
) -> tuple[loads.ModelState, DataFrame]:
    """One feed's load with an audit row per file, opened before the load and closed after it.

    The audit log with the ``running`` rows is written to ``out_dir/opened``, so a crash
    leaves them behind.  Once the model tables are written, the same rows are closed with
    their outcome and end time in ``out_dir``.
    """
    spark, log = files.sparkSession, state["load_audit"]
    started = _now()
    names = feeds.drop_repeats(feeds.feed_files(files, feed)).select("file_id", "path", "modification_time", "file_name")
    running = merge.assign_surrogate_keys(names, ["modification_time", "path", "file_id"], "audit_id", merge.max_id(log, "audit_id"))
    empty = {"end_tms": "timestamp", "file_tms": "timestamp_ntz", "message": "string"}
    running = running.select(
        "audit_id", F.lit("running").alias("status"), _instant(started).alias("start_tms"), "file_name",
        *[F.lit(None).cast(kind).alias(name) for name, kind in empty.items()],
    )
    log.unionByName(running).write.parquet(f"{out_dir}/opened/load_audit.parquet")

    # The load numbers the same files in the same way, so its audit rows have the ids opened here.
    result = load(state, files, load_time)
    changed = [name for name in result.state.changed_tables(state) if name != "load_audit"]
    for name in changed:
        result.state[name].write.parquet(f"{out_dir}/{name}.parquet")
    closed = result.audit.withColumn("start_tms", _instant(started)).withColumn("end_tms", _instant(_now()))
    log.unionByName(closed.select(*log.columns)).write.parquet(f"{out_dir}/load_audit.parquet")
    return state.replace(**{n: read_table(spark, out_dir, n) for n in [*changed, "load_audit"]}), closed


def audit_delivery_loads(spark: SparkSession, root: str, load_time: _dt.datetime | None = None) -> DataFrame:
    """The audit row of every delivery after loading all three feeds: outcome, reason, start and end."""
    files = Warehouse(spark, root).feed_files()
    state = loads.ModelState.read(spark, root)
    load_time = load_time or loads.default_load_time(files)
    out, rows = new_run_dir(spark, "audited-load"), []
    for feed, load in FEED_LOADS:
        state, closed = load_audited(state, files, feed, load, load_time, f"{out}/{feed}")
        rows.append(closed.select("file_id", "audit_id", "file_name", "file_tms", "status", "start_tms", "end_tms", "message"))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
