"""Each job over the tables of a folder, as (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcost.llm import (
    bit_planes, decontamination, fill_in_middle, fingerprints, licenses, lines, main_text, mixing, near_duplicates, personal_data, sharding, toxicity, urls
)
from reliefcost.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document, with the places of the three best-known phrases."""
    found = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard, its place there, and its shard if there were one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = sharding.with_slots(sharding.with_shards(keyed, ["doc_id"], [1] * shards), ["doc_id"])
    grown = sharding.with_shards(placed, ["doc_id"], [1] * (shards + 1), "grown_shard")
    return grown.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to read each page, by its url alone."""
    weights = urls.fit_url_weights(urls.labelled_urls(spark))
    judged = urls.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), weights)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.compare_with_edits(documents, fingerprints.lexicon(documents), ranges)


def repeated_line_removal(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Every document's line counts and the digest of what stays when repeated lines go."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    runs = lines.LineRuns(spark, fanout=batches)
    # Batches are ranges of doc_id, as documents arrive; a scan skips the row groups of other batches.
    # Documents without a doc_id are in the first one.
    bounds = sorted(set(documents.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.05)))
    for low, high in zip([None, *bounds], [*bounds, None], strict=True):
        after = F.lit(True) if low is None else F.col("doc_id") > low
        inside = after if high is None else after & (F.col("doc_id") <= high)
        runs.add(documents.where(inside | F.col("doc_id").isNull() if low is None else inside))
    cleaned = lines.drop_repeated(documents, runs, least_docs=5)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = toxicity.TOXIC_FROM) -> DataFrame:
    """Every document's toxicity, by a model that never saw the labels of a quarter of the documents."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(documents, labels.where(~held_out))
    scored = toxicity.with_toxicity(documents.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of the sources by 5 : 2 : 1 takes of every document."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    taken = mixing.taken_copies(documents, weights=(5, 2, 1))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 percent."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"), percent=85)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, as they stand or with other numbers, names and units."""
    return decontamination.benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    model = main_text.fit_blocks(main_text.labelled_pages())
    extracted = main_text.extract_main_text(_table(spark, folder, "pages").select("page_id", "url", "html"), model)
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the fixed kinds, and all spans."""
    model = personal_data.fit_spans(personal_data.labelled_proposals(spark))
    found = personal_data.with_personal_data(_table(spark, folder, "documents").select("doc_id", "text"), model)
    spans = F.col("personal_data")
    counts = [F.size(personal_data.of_kind(spans, k.name)).cast("long").alias(f"n_{k.name}") for k in personal_data.BASE]
    fixed = personal_data.listed(F.filter(spans, lambda s: s["score"] > 1))
    return found.select("doc_id", *counts, F.sha2(fixed, 256).alias("base_sha256"), personal_data.listed(spans).alias("spans"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings, exact in whole numbers."""
    return bit_planes.cluster_vectors(_table(spark, folder, "embeddings"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fill-in-middle form, with digests of the result and of the text rebuilt from it."""
    frames = materialize(fill_in_middle.stored_frames(_table(spark, folder, "documents")), "frames")
    return fill_in_middle.training_digests(frames)
