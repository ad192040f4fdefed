"""A folder of delivered XML files as landing rows, read at once or as a stream.

The rows have the columns of the landing table, so every job that takes deliveries takes
these too.  ``path`` is the place below the folder.  A file that is replaced under its
name gets a new modification time and with it a new ``file_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _landing_rows(found: DataFrame, folder: str) -> DataFrame:
    path = F.element_at(F.split("path", "\\Q" + folder.rstrip("/").split(":")[-1] + "/\\E", 2), 2)
    return found.select(
        F.xxhash64(path, "modificationTime").alias("file_id"), path.alias("path"),
        F.col("modificationTime").alias("modification_time"), "length", "content",
    )


def xml_files(spark: SparkSession, folder: str) -> DataFrame:
    """All XML files below ``folder``.  Contents are read only where a job uses them."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.xml")
    return _landing_rows(reader.load(folder), folder)


def xml_file_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The same rows as a stream, each file once, the oldest first."""
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _landing_rows(reader.option("pathGlobFilter", "*.xml").load(folder), folder)
