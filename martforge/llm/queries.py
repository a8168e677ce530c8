"""The operators applied to the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.decontaminate import find_leaks
from martforge.llm.exact_dedup import exact_duplicates
from martforge.llm.language_id import fit_languages, predict_language
from martforge.llm.licenses import scan_licenses
from martforge.llm.mixing import mix_sources
from martforge.llm.near_dedup import near_duplicates
from martforge.llm.periodic_runs import periodic_runs
from martforge.llm.quality import fit_quality, score_quality
from martforge.llm.sharding import assign_shards
from martforge.llm.token_counts import section_tokens
from martforge.llm.toxicity import score_toxicity
from martforge.llm.url_filter import judge_urls

SHARDS = [f"shard-{i:03d}" for i in range(64)]
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all documents, whose labels are for measuring only."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(4)) == 2, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where(~held_out())


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; 0.3 and more is toxic."""
    scored = score_toxicity(table(spark, folder, "documents"), training_labels(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "hints")


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality; 0.7 and more is good."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, training_labels(spark, folder)))
    return scored.select("doc_id", held_out().alias("held_out"), "score").withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence notices in it."""
    return scan_licenses(table(spark, folder, "documents"))


def shard_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard."""
    return assign_shards(table(spark, folder, "documents"), SHARDS).select("doc_id", "slot", "shard")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's url with the rule that decides about it."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mix_sources(table(spark, folder, "documents"))


def tokens_by_section(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(table(spark, folder, "documents"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its copies."""
    return exact_duplicates(table(spark, folder, "documents"))


def periodic_run_summary(docs: DataFrame) -> DataFrame:
    """Every document's number of runs, the run that repeats its period most, and digests of all runs and of the collapsed text."""

    def compared(x: Column, y: Column) -> Column:
        """Below 0 where x comes first: by length / period, then by start, then by period."""
        fewer = y.length * x.period - x.length * y.period
        return F.signum(F.when(fewer != 0, fewer).when(x.start != y.start, x.start - y.start).otherwise(x.period - y.period)).cast("int")

    listed = F.array_join(F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("most", F.get(F.array_sort("runs", compared), F.lit(0)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"most.{name}") for name in ("start", "length", "period")],
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents that name theirs."""
    docs = table(spark, folder, "documents")
    measured = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1, F.lit(False))
    model = fit_languages(docs.where(~measured))
    return predict_language(docs, model).select("doc_id", measured.alias("held_out"), "lang_pred", "score")
