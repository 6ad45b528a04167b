"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage is a function of (spark, documents, folder) that returns documents;
``folder`` also holds the labels and the benchmark.  Between stages the documents
are written below ``spark.checkpoint.dir``, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliefcost.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from reliefcost.session import materialize

#: Weights of the sources in the mix, in turn, and shards of the result.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24


def row_key() -> Column:
    """Tells rows apart that share a doc_id or have none; rows of equal doc_id and text are copies."""
    return F.xxhash64("doc_id", "text")


def reject_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, does not call toxic; a null text is not."""
    model = toxicity.fit_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.with_toxicity(documents, model, "__toxicity")
    return scored.where(F.col("__toxicity") < toxicity.TOXIC_FROM).select(*documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document, the one of least doc_id, of each group of similar documents, whatever doc_ids repeat or are null."""
    keyed = documents.withColumn("__row", row_key())
    groups = near_duplicates.near_duplicate_groups(keyed.select(F.col("__row").alias("doc_id"), "text"), percent=80)
    ids = keyed.select("__row", "doc_id").dropDuplicates(["__row"])
    least = F.min_by("__row", F.struct(F.col("doc_id").isNull(), "doc_id", "__row")).alias("__kept")
    kept = groups.select(F.col("doc_id").alias("__row"), "component_id").join(ids, "__row").groupBy("component_id").agg(least)
    return keyed.join(kept, F.col("__row") == F.col("__kept"), "left_semi").dropDuplicates(["__row"]).select(*documents.columns)


def drop_benchmark(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no question of the folder's benchmark."""
    return decontamination.without_benchmark(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of the sources takes them."""
    keyed = documents.withColumns({"__doc_id": F.col("doc_id"), "doc_id": row_key()})
    return mixing.mix(keyed, SOURCE_WEIGHTS).withColumn("doc_id", F.col("__doc_id")).select(*documents.columns)


def assign_shards(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents with their shard and their place in it; copies of a document lie far apart. A null text is a text like others."""
    copy = F.row_number().over(Window.partitionBy(row_key()).orderBy("doc_id"))
    sharded = sharding.with_shards(documents.withColumn("__copy", copy), ["doc_id"], [1] * SHARDS)
    return sharding.with_slots(sharded, ["doc_id"], copy="__copy").drop("__copy")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = materialize(stage(spark, documents, folder), "corpus", name)
    return documents
