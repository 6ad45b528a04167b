"""Landing the raw tables and keeping current-version copies of them.

The landing folder lives under the session's checkpoint folder, one per raw
folder, so that a restarted run finds what an earlier run landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reliefcost.plans.cleaning import ISO_TIME_SQL
from reliefcost.presets import RAW_TABLES
from reliefcost.session import place_of
from reliefcost.sources import ingest as I
from reliefcost.sources.tables import table_path
from reliefcost.sources.versions import merge_versions


def latest_versions_sql(table: str) -> str:
    """Reference SQL (DuckDB): one row per id, the version with the latest readable ``lastRefresh``."""
    ts = ISO_TIME_SQL.format(c="lastRefresh")
    return f"""
SELECT * EXCLUDE (_ts) FROM (SELECT *, {ts} AS _ts FROM {table}) AS versions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ts DESC NULLS LAST) = 1
"""


LATEST_PROJECT_VERSIONS_SQL = latest_versions_sql("public_assistance")
LATEST_DECLARATION_VERSIONS_SQL = latest_versions_sql("declarations")


def raw_sources(raw_root: str) -> dict[str, str]:
    """Name to path of each raw table in ``raw_root``."""
    return {name: table_path(raw_root, name) for name in RAW_TABLES}


def ingest_raw_datasets(spark: SparkSession, raw_root: str, only: Sequence[str] | None = None) -> DataFrame:
    """Land the raw tables (or those in ``only``), replacing earlier copies; one status row per source."""
    return I.ingest_datasets(spark, raw_sources(raw_root), place_of(spark, raw_root, "landed"), only)


def resume_ingestion(spark: SparkSession, raw_root: str, only: Sequence[str] | None = None) -> DataFrame:
    """Land the raw tables not yet completely landed for this folder; skip the rest."""
    return I.resume_ingestion(spark, raw_sources(raw_root), place_of(spark, raw_root, "landed-resumable"), only)


def upsert_versions(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """Merge the rows of a raw table into the landed table of its current versions."""
    batch = I.read_source(spark, table_path(raw_root, table))
    return merge_versions(spark, place_of(spark, raw_root, f"current-{table}"), batch)


def upsert_project_versions(spark: SparkSession, raw_root: str) -> DataFrame:
    """The current version of every funded project."""
    return upsert_versions(spark, raw_root, "public_assistance")


def upsert_declaration_versions(spark: SparkSession, raw_root: str) -> DataFrame:
    """The current version of every declaration row."""
    return upsert_versions(spark, raw_root, "declarations")
