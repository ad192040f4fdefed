"""Reading the warehouse model and the landing table from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Model tables kept as ``<name>.parquet`` beside the landing table ``feed_file``.
MODEL_TABLES = (
    "code_value",
    "country_state",
    "competition_state",
    "team_state",
    "player_state",
    "roster_state",
    "fixture_state",
    "event_state",
    "qualifier_state",
    "orphan_key",
    "load_audit",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a warehouse folder, as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


class Warehouse:
    """Lazy access to the tables of one folder; each read is a fresh scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def feed_files(self) -> DataFrame:
        """The landing table, parsed where it is scanned."""
        return self["feed_file"]
