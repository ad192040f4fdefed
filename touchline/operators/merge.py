"""Table maintenance on immutable files: keyed upserts and surrogate keys.

A load is a pure function ``(stored rows, incoming rows) -> new rows``; writing the
result is a separate publish step.  Payloads are compared null-safely, keys with
plain equality, and the new value is chosen by a "matched" flag so that an
incoming null really overwrites a stored value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Hash buckets used to number new rows in parallel.
DEFAULT_KEY_BUCKETS = 64


def shuffled(rows: DataFrame) -> DataFrame:
    """``rows`` as a side of a join that shuffles both sides.

    For rows that grow with the deliveries or the stored tables.  Their files are so well
    compressed that Spark would take them for small and collect them to send them to every task.
    """
    return rows.hint("merge")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest stored id, 0 for an empty table (one scalar aggregate)."""
    value = df.agg(F.max(id_col).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def key_buckets(df: DataFrame) -> int:
    """Buckets for numbering new rows: at least the session's shuffle partitions."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", str(DEFAULT_KEY_BUCKETS)))
    return max(DEFAULT_KEY_BUCKETS, partitions)


def assign_surrogate_keys(
    rows: DataFrame, key_cols: list[str], id_col: str, base: int, buckets: int | None = None
) -> DataFrame:
    """Gives each row a unique id above ``base``, the same on every recomputation.

    Rows are spread over hash buckets of their key, numbered within each bucket
    in key order, and shifted by the bucket's offset.  The offsets come from a
    per-bucket count, a table of at most ``buckets`` rows, so no step sorts all
    new rows in one task.
    """
    buckets = buckets or key_buckets(rows)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")
    tagged = rows.withColumn("_bucket", bucket)
    counts = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_bucket", "_offset")
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in key_cols])
    numbered = tagged.withColumn("_rn", F.row_number().over(w))
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.lit(base) + F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_offset", "_rn")
    )


def differs(new_cols: list[Column], old_cols: list[Column]) -> Column:
    """True when any pair differs, nulls comparing equal."""
    out = F.lit(False)
    for n, o in zip(new_cols, old_cols):
        out = out | ~n.eqNullSafe(o)
    return out


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key_map: dict[str, str],
    value_map: dict[str, str],
    id_col: str,
    load_time: _dt.datetime,
    audit_col: str | None = None,
    insert_defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Inserts new keys and overwrites the listed columns of changed rows; never deletes.

    ``key_map`` and ``value_map`` map stored column names to incoming ones.
    ``incoming`` holds one row per key.  Changed rows get ``update_tms`` (and the
    incoming ``audit_col`` as ``update_audit_id``); new rows get a fresh id above
    the stored maximum, ``insert_tms`` and ``insert_audit_id``.  Stored columns not
    listed are kept, and are null (or ``insert_defaults``) on new rows.
    """
    stamp = F.lit(load_time).cast("timestamp_ntz")
    inc = incoming.select(
        *[F.col(src).alias(f"_k_{dst}") for dst, src in key_map.items()],
        *[F.col(src).alias(f"_v_{dst}") for dst, src in value_map.items()],
        *([F.col(audit_col).alias("_audit")] if audit_col else [F.lit(None).cast("bigint").alias("_audit")]),
        F.lit(True).alias("_incoming"),
    )
    cond = None
    for dst in key_map:
        c = stored[dst] == inc[f"_k_{dst}"]
        cond = c if cond is None else cond & c
    st = stored.withColumn("_stored", F.lit(True))
    joined = st.join(inc, cond, "full_outer")
    matched = F.col("_stored").isNotNull() & F.col("_incoming").isNotNull()
    is_new = F.col("_stored").isNull()
    changed = matched & differs([F.col(f"_v_{c}") for c in value_map], [F.col(c) for c in value_map])
    out_cols = []
    for c in stored.columns:
        if c in key_map:
            expr = F.when(is_new, F.col(f"_k_{c}")).otherwise(F.col(c))
        elif c in value_map:
            expr = F.when(is_new | changed, F.col(f"_v_{c}")).otherwise(F.col(c))
        elif c == "insert_tms":
            expr = F.when(is_new, stamp).otherwise(F.col(c))
        elif c == "update_tms":
            expr = F.when(changed, stamp).when(is_new, F.lit(None)).otherwise(F.col(c))
        elif c == "insert_audit_id":
            expr = F.when(is_new, F.col("_audit")).otherwise(F.col(c))
        elif c == "update_audit_id":
            expr = F.when(changed, F.col("_audit")).when(is_new, F.lit(None)).otherwise(F.col(c))
        elif c == id_col:
            expr = F.col(c)
        elif insert_defaults and c in insert_defaults:
            expr = F.when(is_new, insert_defaults[c]).otherwise(F.col(c))
        else:
            expr = F.when(is_new, F.lit(None)).otherwise(F.col(c))
        out_cols.append(expr.cast(stored.schema[c].dataType).alias(c))
    merged = joined.select(*out_cols, is_new.alias("_is_new"))
    base = max_id(stored, id_col)
    new_rows = assign_surrogate_keys(
        merged.where("_is_new").drop(id_col), list(key_map), id_col, base
    ).select(*stored.columns)
    return merged.where(~F.col("_is_new")).drop("_is_new").unionByName(new_rows)


def latest_per_key(rows: DataFrame, key_cols: list[str], value_cols: list[str], order: Column) -> DataFrame:
    """One row per key with the values of its greatest ``order`` (the last delivery)."""
    return rows.groupBy(*key_cols).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), order).alias("_v")
    ).select(*key_cols, "_v.*")
