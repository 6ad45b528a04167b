"""Bringing every row together with the next one in descending key order, without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_ranges(rows: DataFrame, key: str, ranges: int) -> DataFrame:
    """``rows`` dealt out by ranges of the integer column ``key``, each range whole and in descending order.

    Adds ``__range`` and ``__guest``.  Each range ends with a copy of the row
    that follows its last one (``__guest`` is true); after the smallest key of
    all comes the greatest.  A null key counts as the smallest; rows of equal
    keys are ordered by a hash of their columns.
    """
    filled = rows.withColumn("__key", F.coalesce(F.col(key).cast("long"), F.lit(-(2**63))))
    bounds = sorted(set(filled.approxQuantile("__key", [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if ranges > 1 else []
    passed = F.filter(F.lit(bounds).cast("array<double>"), lambda bound: bound < F.col("__key"))
    ranged = filled.withColumn("__range", F.size(passed))
    # One row for each range: its greatest key.  That row is the guest of the range above, and of all ranges of the lowest.
    tops = [(r[0], r[1]) for r in ranged.groupBy("__range").agg(F.max("__key")).orderBy("__range").collect()]
    hosts = dict(zip([top for _, top in tops], [r for r, _ in tops[1:] + tops[:1]], strict=True))
    host_of = F.element_at(F.create_map(*[F.lit(x) for pair in hosts.items() for x in pair]), F.col("__key")) if hosts else F.lit(0)
    guests = filled.where(F.col("__key").isin(list(hosts))).withColumn("__range", host_of)
    both = ranged.withColumn("__guest", F.lit(False)).unionByName(guests.withColumn("__guest", F.lit(True)))
    order = [F.col("__range"), F.col("__guest"), F.col("__key").desc(), F.xxhash64(*[F.col(c) for c in rows.columns])]
    return both.repartition(ranges, "__range").sortWithinPartitions(*order).drop("__key")
