"""Session helpers: the settings the jobs rely on, and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job assumes.  Wall-clock values are stored without zone, so the
#: session zone is pinned to UTC to keep instants and their rendering stable.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "touchline") -> SparkSession:
    """A session configured for the jobs, with the web UI off."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Pin the session zone; the jobs read and write wall-clock values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session without
    one gets a fresh folder of its own, which is then recorded in the session.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local_dir = tempfile.mkdtemp(prefix="touchline-")
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A folder under the work folder that no earlier run used."""
    return f"{work_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written to the shared work folder and read back.

    Used where one expensive result feeds several branches of a plan: each branch
    reads only the columns it needs, and a lost executor costs a re-read, not a
    recomputation.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``written`` for the steps of a load."""
    return written(df, "load-steps")
