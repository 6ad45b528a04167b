"""Structured Streaming jobs over raw rows that keep arriving.

Sources are folders that receive Parquet files; a file's rows arrive in file
order, and files arrive in modification-time order.  The arrival position
of a row is ``(file modification time, file path, row index)``, read from
the hidden ``_metadata`` column, so "first" means first to arrive.  Files that
carry a ``_position`` column, numbered at their origin, keep that order instead.

Every job checkpoints its progress and state under ``checkpoint``; running
it again after a stop resumes from the last committed micro-batch.  Running
with ``available_now=True`` processes what has arrived, stops and returns the
current result table, which is how a scheduled refresh runs; with
``available_now=False`` the job keeps running on a 30-second trigger and the
running ``StreamingQuery`` is returned instead (read the result with
``read_changelog`` or the landed path).  No watermark is set: late rows count like
any other and are never dropped, and the state kept is one entry per key (disaster,
project id or dataset-day), bounded by the number of keys, not by rows.
For very many keys configure the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reliefcost import presets as P
from reliefcost.functions.parsing import iso_timestamp, money, strict_flag
from reliefcost.plans.cleaning import post_merge_clean, validate
from reliefcost.sources.position import POSITION
from reliefcost.streaming.changelog import changelog_writer, read_changelog

ARRIVAL = "_arrival"


def arrival_position(schema: StructType) -> Column:
    """The row's own ``_position`` if its files carry one, else its place among the arrivals."""
    if POSITION in schema.fieldNames():
        return F.col(POSITION)
    return F.struct(
        F.col("_metadata.file_modification_time").alias("time"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


def arrival_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Rows of the Parquet files arriving under ``folder`` (any depth), with their arrival position."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("recursiveFileLookup", "true").parquet(folder).select("*", arrival_position(schema).alias(ARRIVAL))


def run_stream(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _result(query, available_now: bool, read):
    """The result table after a run to completion, else the running query."""
    return read() if available_now else query


def land_stream(
    spark: SparkSession, folder: str, schema: StructType, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """Append every arriving row, unchanged, to a Parquet table at ``out`` (exactly once)."""
    rows = arrival_stream(spark, folder, schema, files_per_batch).drop(ARRIVAL)
    query = run_stream(rows.writeStream.format("parquet").option("path", out), checkpoint, available_now)
    return _result(query, available_now, lambda: spark.read.parquet(out))


def _aggregate_stream(agg: DataFrame, out: str, checkpoint: str, available_now: bool):
    return run_stream(agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out)), checkpoint, available_now)


# -- Project totals ---------------------------------------------------------------


def _project_money(df: DataFrame, schema: StructType) -> list[Column]:
    return [money(c, schema[c].dataType).alias(c) for c in P.PROJECT_MONEY_COLUMNS if c in schema.fieldNames()]


def project_totals_stream(
    spark: SparkSession, folder: str, schema: StructType, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """Per-disaster project money sums and project counts, kept current."""
    rows = arrival_stream(spark, folder, schema, files_per_batch).where(F.col(P.KEY).isNotNull())
    money_cols = [c for c in P.PROJECT_MONEY_COLUMNS if c in schema.fieldNames()]
    agg = rows.select(P.KEY, P.PROJECT_COUNTED, *_project_money(rows, schema)).groupBy(P.KEY).agg(
        *[F.sum(c).alias(c) for c in money_cols], F.count(P.PROJECT_COUNTED).alias(P.PROJECT_COUNT)
    )
    query = _aggregate_stream(agg, out, checkpoint, available_now)
    return _result(query, available_now, lambda: read_changelog(spark, out, [P.KEY], [P.KEY, *money_cols, P.PROJECT_COUNT]))


# -- Declaration roll-up ----------------------------------------------------------


def _rollup_aggs(pred: Column | None = None) -> list[Column]:
    """The roll-up's aggregates over parsed declaration columns; ``pred`` limits the rows."""
    when = (lambda c: F.when(pred, c)) if pred is not None else (lambda c: c)
    date = F.col("declarationDate")
    order = F.struct(date.isNull(), date, F.col(ARRIVAL))
    aggs = []
    for c in P.ROLLUP_COLUMNS:
        if c in P.ROLLUP_FIRST:
            cond = F.col(c).isNotNull() if pred is None else (pred & F.col(c).isNotNull())
            aggs.append(F.min_by(F.col(c), F.when(cond, order)).alias(c))
        elif c in P.ROLLUP_MIN:
            aggs.append(F.min(when(F.col(c))).alias(c))
        elif c in P.ROLLUP_MAX:
            aggs.append(F.max(when(F.col(c))).alias(c))
        elif c == P.ROLLUP_COUNT[1]:
            aggs.append(F.count(when(F.col(P.ROLLUP_COUNT[0]))).alias(c))
    return aggs


def _parsed_declarations(rows: DataFrame) -> list[Column]:
    names = rows.columns
    out = [F.col(P.KEY), F.col(ARRIVAL)]
    for c in ("state", "declarationType", "fyDeclared", "incidentType", "region", "designatedArea"):
        out.append(F.col(c) if c in names else F.lit(None).alias(c))
    for c in ("declarationDate", "incidentBeginDate", "incidentEndDate"):
        out.append(iso_timestamp(c).alias(c) if c in names else F.lit(None).cast("timestamp_ntz").alias(c))
    for c in ("paProgramDeclared", "iaProgramDeclared", "hmProgramDeclared", "tribalRequest"):
        out.append(strict_flag(c).alias(c) if c in names else F.lit(None).cast("boolean").alias(c))
    return out


def declaration_rollup_stream(
    spark: SparkSession, folder: str, schema: StructType, out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """The per-disaster declaration roll-up, kept current; ties broken by arrival order."""
    rows = arrival_stream(spark, folder, schema, files_per_batch).where(F.col(P.KEY).isNotNull())
    agg = rows.select(*_parsed_declarations(rows)).groupBy(P.KEY).agg(*_rollup_aggs())
    query = _aggregate_stream(agg, out, checkpoint, available_now)
    return _result(query, available_now, lambda: read_changelog(spark, out, [P.KEY], [P.KEY, *P.ROLLUP_COLUMNS]))


# -- Current project versions ------------------------------------------------------


def latest_versions_stream(
    spark: SparkSession, folder: str, schema: StructType, out: str, checkpoint: str, key: str = "id", version: str = "lastRefresh", available_now: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """The current version of every record (latest parsed ``version`` time), kept current."""
    rows = arrival_stream(spark, folder, schema, files_per_batch)
    cols = schema.fieldNames()
    row = F.struct(*[F.col(c) for c in cols])
    ts = iso_timestamp(version)
    agg = rows.groupBy(key).agg(F.max_by(row, F.struct(ts.isNotNull(), ts, row)).alias("_r"))
    agg = agg.select(*[F.col("_r")[c].alias(c) for c in cols])
    query = _aggregate_stream(agg, out, checkpoint, available_now)
    return _result(query, available_now, lambda: read_changelog(spark, out, [key], cols))


# -- Daily publication counts -------------------------------------------------------


def daily_refresh_counts_stream(
    spark: SparkSession, folders: dict[str, str], schemas: dict[str, StructType], out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """Rows per dataset and UTC day of ``lastRefresh``, late rows included."""
    streams = None
    for name, folder in folders.items():
        s = arrival_stream(spark, folder, schemas[name], files_per_batch).select(
            F.lit(name).alias("dataset"), F.to_date(iso_timestamp("lastRefresh")).alias("day")
        )
        streams = s if streams is None else streams.unionByName(s)
    agg = streams.where(F.col("day").isNotNull()).groupBy("dataset", "day").agg(F.count(F.lit(1)).alias("rows"))
    query = _aggregate_stream(agg, out, checkpoint, available_now)
    return _result(query, available_now, lambda: read_changelog(spark, out, ["dataset", "day"], ["dataset", "day", "rows"]))


# -- The merged table -------------------------------------------------------------------


def merged_state(spark: SparkSession, folders: dict[str, str], schemas: dict[str, StructType], files_per_batch: int | None = None) -> DataFrame:
    """One streaming row per disaster: its declaration roll-up, first summary and project sums side by side.

    The three streams are unioned into one and reduced by a single stateful
    aggregation.  A disaster whose declaration arrives after its projects or
    summary still gets them, because all three live in the same state entry.
    """
    decl_s, pa_s, sum_s = schemas["declarations"], schemas["public_assistance"], schemas["disaster_summaries"]
    summary_cols = [c for c in P.SUMMARY_MONEY_COLUMNS if c in sum_s.fieldNames()]
    pa_cols = [c for c in P.PROJECT_MONEY_COLUMNS if c in pa_s.fieldNames()]

    d = arrival_stream(spark, folders["declarations"], decl_s, files_per_batch)
    d = d.select(*_parsed_declarations(d)).withColumn("_src", F.lit("d"))
    p = arrival_stream(spark, folders["public_assistance"], pa_s, files_per_batch)
    p = p.select(P.KEY, ARRIVAL, P.PROJECT_COUNTED, *_project_money(p, pa_s)).withColumn("_src", F.lit("p"))
    s = arrival_stream(spark, folders["disaster_summaries"], sum_s, files_per_batch)
    s = s.select(P.KEY, ARRIVAL, F.struct(*[money(c, sum_s[c].dataType).alias(c) for c in summary_cols]).alias("_summary")).withColumn(
        "_src", F.lit("s")
    )
    unioned = d.unionByName(p, allowMissingColumns=True).unionByName(s, allowMissingColumns=True)
    unioned = unioned.where(F.col(P.KEY).isNotNull())
    is_d, is_p, is_s = F.col("_src") == "d", F.col("_src") == "p", F.col("_src") == "s"
    aggs = _rollup_aggs(is_d) + [
        F.count(F.when(is_d, F.lit(1))).alias("_decl_rows"),
        F.min_by(F.col("_summary"), F.when(is_s, F.col(ARRIVAL))).alias("_summary"),
        *[F.sum(F.when(is_p, F.col(c))).alias(c) for c in pa_cols],
        F.count(F.when(is_p, F.col(P.PROJECT_COUNTED))).alias("_projects"),
        F.count(F.when(is_p, F.lit(1))).alias("_project_rows"),
    ]
    return unioned.groupBy(P.KEY).agg(*aggs)


def merged_refresh_stream(
    spark: SparkSession, folders: dict[str, str], schemas: dict[str, StructType], out: str, checkpoint: str, available_now: bool = True, files_per_batch: int | None = None
) -> DataFrame:
    """The merged per-disaster table, kept current as rows arrive in any of the three tables.

    Filling and validation are applied when the current table is read.
    """
    query = _aggregate_stream(merged_state(spark, folders, schemas, files_per_batch), out, checkpoint, available_now)
    return _result(query, available_now, lambda: validate(filled_from_state(read_changelog(spark, out, [P.KEY]))))


def filled_from_state(state: DataFrame) -> DataFrame:
    """Declared disasters of the streaming state in the merged table's form, gaps filled, not yet validated."""
    declared = state.where(F.col("_decl_rows") > 0)
    projects = F.col("_project_rows") > 0
    joined = declared.select(
        P.KEY,
        *P.ROLLUP_COLUMNS,
        *[F.col("_summary")[c].alias(c) for c in state.schema["_summary"].dataType.fieldNames()],
        *[F.when(projects, F.col(c)).alias(c) for c in P.PROJECT_MONEY_COLUMNS if c in state.columns],
        F.when(projects, F.col("_projects")).alias(P.PROJECT_COUNT),
    )
    return post_merge_clean(joined)
