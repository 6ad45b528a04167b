"""A landed table that keeps the current version of every row, merged batch by batch.

Versions of a record share an id; the current one has the latest publication
time (``lastRefresh`` parsed as UTC; unreadable or null ranks lowest).  A
merge unions the table with the new batch and keeps, per id, the row with
the greatest ``(has time, time, whole row)``: the whole row as the last tie
breaker makes the choice a pure function of the set of rows seen, so
merging batches in any order, or one batch twice, gives the same table, and
an older version can never replace a newer one.

The table is split into buckets by a hash of the id.  A merge reads and replaces
only the buckets that the batch's ids fall in, through Spark's dynamic partition
overwrite.  The merged buckets are written aside first, so that losing an executor
while they are put in place costs no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcost.functions.parsing import iso_timestamp
from reliefcost.session import materialize
from reliefcost.sources import runs
from reliefcost.sources.tables import HIDDEN_COLUMNS

#: Buckets of a table, and the column that names a row's bucket.
BUCKETS, BUCKET = 64, "_bucket"


def latest_versions(df: DataFrame, key: str = "id", version: str = "lastRefresh") -> DataFrame:
    """One row per ``key``: the version with the latest parsed ``version`` time."""
    cols = [c for c in df.columns if c not in HIDDEN_COLUMNS]
    row = F.struct(*[F.col(c) for c in cols])
    ts = iso_timestamp(version)
    order = F.struct(ts.isNotNull(), ts, row)
    best = df.groupBy(key).agg(F.max_by(row, order).alias("_r"))
    return best.select(*[F.col("_r")[c].alias(c) for c in cols])


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def merge_versions(
    spark: SparkSession, path: str, batch: DataFrame, key: str = "id", version: str = "lastRefresh", buckets: int = BUCKETS
) -> DataFrame:
    """Merge ``batch`` into the versioned table at ``path`` and return that table.

    ``buckets`` must be the same in every merge of a table.  A DataFrame returned
    earlier no longer finds the buckets that a later merge replaced: read the table again.
    """
    cols = [c for c in batch.columns if c not in HIDDEN_COLUMNS]
    new = batch.select(*cols, _bucket(key, buckets).alias(BUCKET))
    touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
    if runs.exists(spark, path):
        current = spark.read.schema(new.schema).parquet(path)
        new = current.where(F.col(BUCKET).isin(touched)).unionByName(new)
    merged = materialize(latest_versions(new, key, version), "merged-buckets")
    placed = merged.repartition(BUCKET).write.partitionBy(BUCKET).mode("overwrite")
    placed.option("partitionOverwriteMode", "dynamic").parquet(path)
    return spark.read.schema(merged.schema).parquet(path).select(*cols)
