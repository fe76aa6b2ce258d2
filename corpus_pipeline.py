"""From raw documents to training sequences: good texts, each once, packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import fertility, jaccard, jobs, ordinal, packing
from fleetpulse.session import scratch_path


def keep_well_rated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return ordinal.keep_good(docs, jobs.quality_model(spark, tables_dir))


def keep_well_tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return fertility.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return jaccard.keep_first(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.sequences(docs)


STAGES = [
    ("quality classifier", keep_well_rated),
    ("quality rules", keep_well_tokenized),
    ("near duplicates", keep_one_of_each),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the documents of a folder. Each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "_"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
