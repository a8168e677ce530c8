"""From raw documents to a sharded training mix.

Each stage takes (spark, docs, folder), folder holding the tables `labels` and
`benchmark`, and returns the documents it keeps, with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.decontaminate import find_leaks
from martforge.llm.documents import document_id, free_name, one_row_per_value
from martforge.llm.mixing import mixed_documents
from martforge.llm.near_dedup import near_duplicates
from martforge.llm.quality import fit_quality, score_quality
from martforge.llm.queries import SHARDS, table, training_labels
from martforge.llm.sharding import assign_shards
from martforge.session import staging_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality."""
    model = fit_quality(table(spark, folder, "documents"), training_labels(spark, folder))
    score = free_name(docs, "score")
    return score_quality(docs, model, into=score).where(F.col(score) >= 0.7).drop(score)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates, and one of the rows that share an id."""
    own = free_name(docs, "id")
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias(own))
    return one_row_per_value(docs.withColumn(own, document_id()).join(kept, own, "left_semi"), own).drop(own)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    own = free_name(docs, "id")
    leaks = find_leaks(docs, table(spark, folder, "benchmark")).select(F.col("doc_id").alias(own)).distinct()
    return docs.withColumn(own, document_id()).join(leaks, own, "left_anti").drop(own)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources mixed to their weights, some documents twice."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix with the shard of each document."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to the written result of the one before."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = staging_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
