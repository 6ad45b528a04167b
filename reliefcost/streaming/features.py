"""The feature table, kept current while rows arrive in the raw tables.

A micro-batch brings the disasters that changed.  Their features are written with nulls
where a date is missing; medians fill them when the table is read, since every arriving
row may move a median.  A category gets its code in the batch in which it is first seen.
Codes are kept beside the features, in a folder for each batch that gave some: a batch
that is run again after a failure sees the codes of earlier batches alone and gives the
same ones, and no later batch changes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reliefcost import presets as P
from reliefcost.operators import features as Fe
from reliefcost.plans.transform import DATE_FEATURES, extract_date_features, new_category_codes
from reliefcost.sources import runs
from reliefcost.streaming.changelog import BATCH, changelog_writer, read_changelog
from reliefcost.streaming.jobs import filled_from_state, merged_state, run_stream

#: The columns of the feature table, whether or not they vary.
FEATURES = tuple(
    c for c in (*P.MERGED_COLUMNS, *DATE_FEATURES) if "Date" not in c and c not in (*P.ID_COLUMNS, P.VALID_FLAG)
)
_CODES = f"column string, category string, code bigint, {BATCH} bigint"
SAVED = -1


def category_codes(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Every code given so far, or before a batch: column, category, code."""
    codes = spark.read.schema(_CODES).parquet(f"{out}/codes")
    return (codes if before is None else codes.where(F.col(BATCH) < before)).drop(BATCH)


def _keep_saved_codes(spark: SparkSession, out: str, saved: DataFrame) -> None:
    """Write the saved codes as the first ones, unless an earlier start has."""
    place = f"{out}/codes/{BATCH}={SAVED}"
    if not runs.exists(spark, f"{place}/_SUCCESS"):
        saved.select("column", "category", F.col("code").cast("long")).distinct().coalesce(1).write.mode("overwrite").parquet(place)


def _feature_writer(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The state's rows are written once; the steps below read them back.
        changelog_writer(f"{out}/state")(batch, batch_id)
        merged = filled_from_state(spark.read.parquet(f"{out}/state/{BATCH}={batch_id}"))
        rows = Fe.normalize_categories(extract_date_features(merged), P.CATEGORY_COLUMNS)
        known = category_codes(spark, out, batch_id)
        new = new_category_codes(rows.where(P.VALID_FLAG), known, P.CATEGORY_COLUMNS).drop("disasters")
        if not new.isEmpty():
            new.coalesce(1).write.mode("overwrite").parquet(f"{out}/codes/{BATCH}={batch_id}")
            known = category_codes(spark, out, batch_id + 1)
        # A disaster that is no longer valid is written too: it replaces its earlier row.
        valid = F.coalesce(F.col(P.VALID_FLAG), F.lit(False)).alias("_valid")
        coded = Fe.flags_to_int(Fe.label_encode(rows.select("*", valid), P.CATEGORY_COLUMNS, known), P.INT_FLAG_COLUMNS)
        changelog_writer(f"{out}/features")(coded.select(P.KEY, *FEATURES, "_valid"), batch_id)

    return write


def current_features(spark: SparkSession, out: str) -> DataFrame:
    """The feature table as of the last finished batch, missing numbers filled with exact medians."""
    rows = read_changelog(spark, f"{out}/features", [P.KEY]).where("_valid").drop("_valid")
    return Fe.impute_median(rows, DATE_FEATURES, as_double=DATE_FEATURES)


def feature_refresh_stream(
    spark: SparkSession,
    folders: dict[str, str],
    schemas: dict[str, StructType],
    saved_codes: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the feature table below ``out`` current; returns it once all arrived rows are in.

    Categories in ``saved_codes`` (column, category, code) have these codes; others get
    codes above them.  With ``available_now=False`` the running query is returned.
    """
    _keep_saved_codes(spark, out, saved_codes)
    state = merged_state(spark, folders, schemas, files_per_batch)
    query = run_stream(state.writeStream.outputMode("update").foreachBatch(_feature_writer(out)), checkpoint, available_now)
    return current_features(spark, out) if available_now else query
