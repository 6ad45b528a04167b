"""Weighted rendezvous hashing of record keys over shards.

Every shard draws a score for a record from a hash of the record's key and the
shard's number; the highest score wins.  A new shard can only win records for
itself, so growing from n to n + 1 shards moves about 1/(n + 1) of the records
and none between old shards.  A shard of twice the weight gets twice the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts in which a shard's rows are numbered, so that no task numbers a whole shard.
SLOT_PARTS = 1024


def rendezvous_shard(keys: Sequence[Column], weights: Sequence[float]) -> Column:
    """The shard (from 0) of a record with these key values.

    A null key value hashes like an absent one.  Shards of weight 0 get nothing.
    """
    shards = [(i, float(w)) for i, w in enumerate(weights) if w > 0]
    if not shards:
        raise ValueError("at least one shard needs a positive weight")
    draws = F.array(*[
        F.struct(
            # -weight / ln(u) with u uniform in (0, 1)
            (F.lit(-w) / F.log((F.shiftrightunsigned(F.xxhash64(*keys, F.lit(i)), 12) + 0.5) / 2.0**52)).alias("score"),
            F.lit(-i).alias("shard"),
        )
        for i, w in shards
    ])
    return (-F.array_max(draws)["shard"]).cast("int")


def with_shards(rows: DataFrame, keys: Sequence[str], weights: Sequence[float], name: str = "shard") -> DataFrame:
    """``rows`` with the column ``name``, replaced if it exists."""
    return rows.withColumn(name, rendezvous_shard([rows[k] for k in keys], weights))


def with_slots(rows: DataFrame, keys: Sequence[str], shard: str = "shard", name: str = "slot", copy: str | None = None) -> DataFrame:
    """``rows`` with each row's place in its shard: 0, 1, 2, ... without gaps.

    Rows of a shard are numbered in ``SLOT_PARTS`` parts by a hash of the key,
    each part after the counts of those before it.  The numbers depend on the
    keys alone, not on how the rows were partitioned; rows that repeat a key get
    neighbouring places.  ``copy`` names a column that numbers such rows: each copy
    then goes about a third of the shard beyond the one before it.
    """
    part, first = "__slot_part", "__slot_first"
    drawn = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit("slot")), F.lit(SLOT_PARTS))
    part_of = (drawn if copy is None else F.pmod(drawn + F.col(copy) * F.lit(SLOT_PARTS // 3), F.lit(SLOT_PARTS))).cast("int")
    parted = rows.withColumn(part, part_of)
    before = Window.partitionBy("__s").orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        parted.groupBy(F.col(shard).alias("__s"), F.col(part).alias("__p")).count()
        .select("__s", "__p", F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first))
    )
    order = Window.partitionBy(shard, part).orderBy(*keys)
    placed = parted.withColumn(name, F.row_number().over(order).cast("long"))
    joined = placed.join(firsts, (placed[shard] == firsts["__s"]) & (placed[part] == firsts["__p"]))
    return joined.withColumn(name, F.col(name) - 1 + F.col(first)).drop(part, first, "__s", "__p")
