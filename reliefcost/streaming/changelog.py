"""An idempotent changelog sink for streaming aggregations, and its reader.

A stateful aggregation in ``update`` mode emits, per micro-batch, only the
keys whose result changed.  Each batch is written to its own folder
``_batch=<id>`` with overwrite, so replaying a batch after a failure (Spark
re-runs it with the same id and the same state) rewrites the same rows: no
row is lost or doubled.  The current table is, per key, the row of the
highest batch.  Reading it is one ``groupBy(key)`` with ``max_by``, partially
aggregated; ``compact`` writes that current table once so readers do not
replay the whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{path.rstrip('/')}/{BATCH}={batch_id}"
        )

    return write


def read_changelog(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """The current table: per key, the row of the highest batch."""
    log = spark.read.parquet(path)
    cols = [c for c in (columns or log.columns) if c != BATCH and c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(BATCH)).alias("_r"))
    return latest.select(*keys, *[F.col("_r")[c].alias(c) for c in cols])


def compact(spark: SparkSession, path: str, keys: Sequence[str], out: str) -> DataFrame:
    """Write the current table of a changelog to ``out`` and return it read back."""
    read_changelog(spark, path, keys).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
