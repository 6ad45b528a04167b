"""Landing raw sources as tables, with a manifest that makes restarts safe.

Each source is read whole and written as its own Parquet table, replacing
any earlier copy.  Before a source is written, a ``started`` record is
appended to the landing folder's manifest; after the write commits and the
landed rows are counted, a ``landed`` record follows.  A source counts as
completely landed only when its latest record is ``landed``, so output left
by a stopped run (a ``started`` record with no ``landed`` after it) is never
trusted and is replaced on the next run, never appended to.  The manifest is
a folder of small JSON files written by Spark, so it lives on the same shared
storage as the tables.

A source that cannot be read or written is recorded as failed and the
others still land; afterwards one error names every failed source.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from reliefcost.sources.csv import read_csv
from reliefcost.sources.writers import write_parquet

_log = logging.getLogger(__name__)

STATUS_SCHEMA = "dataset string, rows bigint, columns bigint, status string"
MANIFEST_SCHEMA = "dataset string, state string, rows bigint, columns bigint, run string, at double"


class IngestionError(RuntimeError):
    """Raised after a run in which some sources failed; ``failed`` names them."""

    def __init__(self, failed: list[str], report: list[tuple]):
        super().__init__("ingestion failed for: " + ", ".join(failed))
        self.failed = failed
        self.report = report


def read_source(spark: SparkSession, path: str) -> DataFrame:
    """A raw source: CSV when the path ends in ``.csv``, else Parquet; columns and types kept."""
    if path.lower().endswith(".csv"):
        return read_csv(spark, path)
    return spark.read.parquet(path)


def _manifest_path(landing_root: str) -> str:
    return f"{landing_root.rstrip('/')}/_manifest"


def landed_path(landing_root: str, dataset: str) -> str:
    return f"{landing_root.rstrip('/')}/{dataset}"


def _record(spark: SparkSession, landing_root: str, dataset: str, state: str, rows: int, columns: int, run: str) -> None:
    rec = spark.createDataFrame([(dataset, state, rows, columns, run, time.time())], MANIFEST_SCHEMA)
    rec.coalesce(1).write.mode("append").json(_manifest_path(landing_root))


def landed_state(spark: SparkSession, landing_root: str) -> dict[str, tuple[str, int]]:
    """Latest manifest state and row count per dataset (the manifest holds a few records per run)."""
    try:
        log = spark.read.schema(MANIFEST_SCHEMA).json(_manifest_path(landing_root))
    except AnalysisException:
        return {}
    latest = log.groupBy("dataset").agg(F.max_by(F.struct("state", "rows"), F.struct("at", F.col("state") == "landed")).alias("s"))
    return {r["dataset"]: (r["s"]["state"], r["s"]["rows"]) for r in latest.collect()}


def _land_one(spark: SparkSession, name: str, path: str, landing_root: str, run: str) -> tuple:
    try:
        df = read_source(spark, path)
        _record(spark, landing_root, name, "started", 0, 0, run)
        target = landed_path(landing_root, name)
        write_parquet(df, target)
        rows = spark.read.parquet(target).count()
        _record(spark, landing_root, name, "landed", rows, len(df.columns), run)
        return (name, rows, len(df.columns), "landed")
    except Exception as cause:  # any read or write failure marks only this source
        _log.warning("source %s could not be landed", name, exc_info=cause)
        return (name, 0, 0, "failed")


def _check_names(sources: Mapping[str, str], only: Iterable[str] | None) -> list[str]:
    names = list(only) if only is not None else list(sources)
    unknown = [n for n in names if n not in sources]
    if unknown:
        raise ValueError("unknown source name(s): " + ", ".join(unknown))
    return names


def ingest_datasets(
    spark: SparkSession, sources: Mapping[str, str], landing_root: str, only: Iterable[str] | None = None
) -> DataFrame:
    """Land every named source (or those in ``only``); returns ``dataset, rows, columns, status``."""
    names = _check_names(sources, only)
    run = uuid.uuid4().hex
    report = [_land_one(spark, n, sources[n], landing_root, run) for n in names]
    failed = [r[0] for r in report if r[3] == "failed"]
    if failed:
        raise IngestionError(failed, report)
    return spark.createDataFrame(report, STATUS_SCHEMA)


def resume_ingestion(
    spark: SparkSession, sources: Mapping[str, str], landing_root: str, only: Iterable[str] | None = None
) -> DataFrame:
    """Land only sources not yet completely landed; returns ``dataset, rows, status``.

    After any number of stopped runs followed by one finished run, each
    landed table holds every source row exactly as often as the source.
    """
    names = _check_names(sources, only)
    state = landed_state(spark, landing_root)
    run = uuid.uuid4().hex
    report = []
    for n in names:
        current = state.get(n)
        if current is not None and current[0] == "landed":
            report.append((n, int(current[1]), None, "skipped"))
        else:
            report.append(_land_one(spark, n, sources[n], landing_root, run))
    failed = [r[0] for r in report if r[3] == "failed"]
    if failed:
        raise IngestionError(failed, report)
    return spark.createDataFrame([(r[0], r[1], r[3]) for r in report], "dataset string, rows bigint, status string")
