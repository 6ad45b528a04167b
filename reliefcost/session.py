"""Where jobs keep the tables they write between stages.

Intermediate and landed tables go under the shared folder that the cluster
names in ``spark.checkpoint.dir``; it is read from the session and never
invented on a cluster.  Only a local-mode session without that setting gets a
fresh temporary folder, which is then recorded as its checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"
#: A side of a join with at most so many (short) rows is sent to every executor.
BROADCAST_ROWS = 100_000


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions if unset)."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reliefcost-"))
    return spark.sparkContext.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder, e.g. ``work_path(spark, 'merged', key)``."""
    return "/".join([checkpoint_root(spark), "reliefcost", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the checkpoint folder for one run's output."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def place_of(spark: SparkSession, raw_root: str, name: str) -> str:
    """The fixed place of the table ``name`` made from the raw tables in ``raw_root``."""
    root = raw_root.rstrip("/") if "://" in raw_root else os.path.abspath(raw_root)
    return work_path(spark, "tables", hashlib.sha1(root.encode()).hexdigest()[:16], name)


def sent_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is counted to hold at most ``BROADCAST_ROWS`` rows.

    For narrow tables that are already written or built from values, so that
    counting them is cheap.  A larger one takes part in an ordinary join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def materialize(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh path below the checkpoint folder and read it back.

    Used before a job runs several actions over the same intermediate table:
    each action then starts from the written table instead of recomputing
    the lineage, and the table survives the loss of an executor.
    """
    spark = df.sparkSession
    path = fresh_path(spark, *parts)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
