"""From raw documents to packed training windows, in five stages.

Toxic documents go, near duplicates are reduced to one, personal data is masked,
sources are mixed to their target weights, and the result is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import mixing, packing, personal_data, simhash, toxicity
from touchline.llm.common import table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose expected severity stays below the limit."""
    return toxicity.without_toxic(docs, table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their targets."""
    return mixing.repeated(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in training windows."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to ``documents``; each one's result is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
