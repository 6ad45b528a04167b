"""Landing with failures and restarts, and the laws of the versioned upsert."""

import pytest
from pyspark.sql import functions as F

from reliefcost.session import fresh_path
from reliefcost.sources import ingest as I
from reliefcost.sources.tables import table_path
from reliefcost.sources.versions import merge_versions


def _sources(root):
    return {n: table_path(root, n) for n in ("declarations", "public_assistance", "disaster_summaries")}


def test_failed_source_does_not_stop_others(spark, sf001):
    sources = _sources(sf001)
    sources["public_assistance"] = sf001 + "/missing_table.parquet"
    landing = fresh_path(spark, "test-landing")
    with pytest.raises(I.IngestionError) as err:
        I.ingest_datasets(spark, sources, landing)
    assert err.value.failed == ["public_assistance"]
    status = {r[0]: r[3] for r in err.value.report}
    assert status == {"declarations": "landed", "public_assistance": "failed", "disaster_summaries": "landed"}
    assert spark.read.parquet(I.landed_path(landing, "declarations")).count() == spark.read.parquet(sources["declarations"]).count()


def test_unknown_name_is_rejected_before_running(spark, sf001):
    with pytest.raises(ValueError):
        I.ingest_datasets(spark, _sources(sf001), fresh_path(spark, "test-landing"), only=["declarations", "nope"])


def test_landed_tables_are_exact_copies(spark, odd_dir):
    landing = fresh_path(spark, "test-landing")
    status = {r["dataset"]: r for r in I.ingest_datasets(spark, _sources(odd_dir), landing).collect()}
    for name, path in _sources(odd_dir).items():
        src, dst = spark.read.parquet(path), spark.read.parquet(I.landed_path(landing, name))
        assert src.schema == dst.schema
        assert src.exceptAll(dst).count() == 0 and dst.exceptAll(src).count() == 0
        assert status[name]["rows"] == src.count() and status[name]["status"] == "landed"


def test_resume_replaces_partial_output(spark, sf001):
    sources = _sources(sf001)
    landing = fresh_path(spark, "test-landing")
    I.ingest_datasets(spark, sources, landing, only=["declarations"])
    # A stopped run: a started record and half of the rows, never marked landed.
    half = spark.read.parquet(sources["public_assistance"]).limit(10)
    I._record(spark, landing, "public_assistance", "started", 0, 0, "stopped-run")
    half.write.mode("overwrite").parquet(I.landed_path(landing, "public_assistance"))
    status = {r["dataset"]: (r["rows"], r["status"]) for r in I.resume_ingestion(spark, sources, landing).collect()}
    assert status["declarations"][1] == "skipped"
    assert status["public_assistance"][1] == "landed" and status["disaster_summaries"][1] == "landed"
    for name, path in sources.items():
        src, dst = spark.read.parquet(path), spark.read.parquet(I.landed_path(landing, name))
        assert dst.count() == src.count() and src.exceptAll(dst).count() == 0
    again = {r["dataset"]: r["status"] for r in I.resume_ingestion(spark, sources, landing).collect()}
    assert set(again.values()) == {"skipped"}


def _batches(spark, path, k=3):
    df = spark.read.parquet(path).withColumn("_b", F.col("_metadata.row_index") % k)
    return [df.where(F.col("_b") == i).drop("_b") for i in range(k)]


def test_merge_laws(spark, odd_dir):
    path = table_path(odd_dir, "public_assistance")
    b = _batches(spark, path)
    forward = fresh_path(spark, "test-versions")
    for x in b:
        out_f = merge_versions(spark, forward, x)
    backward = fresh_path(spark, "test-versions")
    for x in [b[2], b[1], b[1], b[0], b[2]]:
        out_b = merge_versions(spark, backward, x)
    assert out_f.exceptAll(out_b).count() == 0 and out_b.exceptAll(out_f).count() == 0
    src = spark.read.parquet(path)
    assert out_f.count() == src.select("id").distinct().count()
    # Every kept row carries the latest readable publication time of its id.
    ts = F.try_to_timestamp(F.regexp_replace("lastRefresh", "Z$", ""))
    latest = src.groupBy("id").agg(F.max(ts).alias("t"))
    kept = out_f.select("id", ts.alias("k"))
    assert kept.join(latest, "id").where(~F.col("k").eqNullSafe(F.col("t"))).count() == 0


def test_small_batch_leaves_other_buckets(spark, odd_dir, tmp_path):
    rows = spark.read.parquet(table_path(odd_dir, "public_assistance"))
    path = str(tmp_path / "table")
    merge_versions(spark, path, rows, buckets=8)

    def files():
        return {p: p.stat().st_mtime_ns for p in (tmp_path / "table").rglob("*.parquet")}

    before = files()
    one = rows.where("id is not null").orderBy("id").limit(1).withColumn("lastRefresh", F.lit("2030-01-01T00:00:00.000Z"))
    after = merge_versions(spark, path, one, buckets=8)
    gone = set(before) - set(files())
    assert len({p.parent for p in gone}) == 1 and all(files()[p] == t for p, t in before.items() if p not in gone)
    assert after.count() == rows.select("id").distinct().count()
    assert after.where("lastRefresh like '2030%'").count() == 1
    assert merge_versions(spark, path, rows.limit(0), buckets=8).count() == after.count()
