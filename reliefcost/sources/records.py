"""The records of large CSV files, each file read by many tasks.

A quoted field may hold line breaks, so where a record ends depends on every quote
before it, and Spark's multi-line reader gives a file to one task.  Here the files are
read as lines, in Spark's usual blocks.  Every block is numbered for both cases: it
begins between two records, or inside a quoted field.  The blocks' ends, one small row
each, then tell in file order which case holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reliefcost.session import materialize, sent_if_small
from reliefcost.sources.position import POSITION, normalized

# A line that begins between two fields and ends inside a quoted one.  A quote opens a
# field only as its first character; after the closing quote the field runs to the comma.
_ENDS_QUOTED = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+\z'
_CASES = {"outside": False, "inside": True}


def largest_file(spark: SparkSession, path: str) -> int:
    """Bytes of the largest file at ``path``; no file is opened."""
    return spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Each record below the files' headers as ``text``, with ``_position`` rising in file order.

    Lines end as the first one of their file does, with ``\\n`` or ``\\r\\n``; blank lines
    between records are left out.
    """
    lines = materialize(_numbered_lines(spark, path), "csv-lines")
    blocks = sent_if_small(_block_starts(lines))
    begun = F.when(F.col("begins_inside"), F.col("inside")).otherwise(F.col("outside"))
    text = F.when(F.col("crlf"), F.regexp_replace("text", r"\r\z", "")).otherwise(F.col("text"))
    placed = lines.join(blocks, ["file", "block"]).select(
        "block", "row", text.alias("text"), "header", begun["whole"].alias("whole"), (F.col("before") + begun["record"]).alias(POSITION)
    )
    placed = placed.where(F.col(POSITION) != F.col("header"))
    pieces = F.array_sort(F.collect_list(F.struct("block", "row", "text")))
    joined = placed.where(~F.col("whole")).groupBy(POSITION).agg(F.array_join(pieces["text"], "\n").alias("text"))
    return placed.where("whole").select(POSITION, "text").unionByName(joined).where("text != ''")


def _numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines by file, block and row, with what each is in both cases (``outside``, ``inside``).

    ``record`` counts the records begun in the block so far, ``quoted`` says that the line
    ends inside a quoted field, ``whole`` that it is a record of its own.
    """
    quote = F.col("text").contains('"')
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("text"),
    )
    lines = lines.select(
        "*",
        (quote & F.col("text").rlike(_ENDS_QUOTED)).alias("opens"),
        (~quote | F.concat(F.lit('"'), "text").rlike(_ENDS_QUOTED)).alias("stays"),
    )
    in_order = Window.partitionBy("file", "block").orderBy("row")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A line either settles the state after it, whatever came before, or keeps or turns it.
    lines = lines.withColumn("turns", F.count_if(F.col("opens") & ~F.col("stays")).over(so_far))
    settled = F.when(F.col("opens") == F.col("stays"), F.struct("opens", "turns"))
    lines = lines.withColumn("settled", F.last(settled, ignorenulls=True).over(so_far))
    turned = (F.col("turns") - F.coalesce("settled.turns", F.lit(0))) % 2 == 1
    lines = lines.select("*", *[(F.coalesce("settled.opens", F.lit(b)) != turned).alias(f"quoted_{c}") for c, b in _CASES.items()])
    lines = lines.select("*", *[(~F.lag(f"quoted_{c}", 1, b).over(in_order)).alias(f"begins_{c}") for c, b in _CASES.items()])
    return lines.select("file", "block", "row", "text", F.col("text").endswith("\r").alias("cr"), *[_case(c, so_far) for c in _CASES])


def _case(name: str, so_far: Window) -> Column:
    begins, quoted = F.col(f"begins_{name}"), F.col(f"quoted_{name}")
    return F.struct(F.count_if(begins).over(so_far).alias("record"), quoted.alias("quoted"), (begins & ~quoted).alias("whole")).alias(name)


def _block_starts(lines: DataFrame) -> DataFrame:
    """For each block: the case it begins in, the records before it, and its file's header and line ends."""
    ends = lines.groupBy("file", "block").agg(
        F.min_by("cr", "row").alias("cr"),
        *[F.max_by(F.struct(f"{c}.record", f"{c}.quoted"), "row").alias(c) for c in _CASES],
    )
    starts, file, before, inside = [], None, 0, False
    for end in sorted(ends.collect(), key=lambda end: (normalized(end["file"]), end["block"])):
        if end["file"] != file:
            file, inside, header, crlf = end["file"], False, before + 1, end["cr"]
        starts.append((file, end["block"], inside, before, header, crlf))
        last = end["inside" if inside else "outside"]
        before, inside = before + last["record"], last["quoted"]
    schema = "file string, block bigint, begins_inside boolean, before bigint, header bigint, crlf boolean"
    return lines.sparkSession.createDataFrame(starts, schema)
