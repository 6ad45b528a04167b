"""Row positions over tables stored as one file or as many parts."""

import os

from pyspark.sql import functions as F

from reliefcost.plans import cleaning as L
from reliefcost.sources.tables import POSITION, read_table


def test_positions_follow_part_order(spark, sf001, tmp_path):
    src = spark.read.parquet(os.path.join(sf001, "declarations.parquet"))
    ordered = src.select("*", F.col("_metadata.row_index").alias("_src_row"))
    parts = str(tmp_path / "declarations.parquet")
    # Range partitioning keeps row order across the part files.
    ordered.repartitionByRange(5, "_src_row").sortWithinPartitions("_src_row").write.parquet(parts)
    multi = read_table(spark, parts)
    assert len(multi.inputFiles()) == 5
    pdf = multi.select(POSITION, "_src_row").toPandas()
    assert pdf[POSITION].is_unique
    assert pdf.sort_values(POSITION)["_src_row"].tolist() == sorted(pdf["_src_row"])
    assert multi.count() == src.count()


def test_rollup_same_on_parts(spark, sf001, tmp_path):
    root = tmp_path / "raw"
    for name in ("declarations", "public_assistance", "disaster_summaries"):
        df = spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
        df = df.select("*", F.col("_metadata.row_index").alias("_r"))
        df.repartitionByRange(3, "_r").sortWithinPartitions("_r").drop("_r").write.parquet(str(root / f"{name}.parquet"))
    single = L.build_merged({n: read_table(spark, os.path.join(sf001, f"{n}.parquet")) for n in ("declarations", "public_assistance", "disaster_summaries")})
    multi = L.build_merged({n: read_table(spark, str(root / f"{n}.parquet")) for n in ("declarations", "public_assistance", "disaster_summaries")})
    rounded = lambda d: d.select(*[F.round(c, 4).alias(c) if t == "double" else F.col(c) for c, t in d.dtypes])
    assert rounded(single).exceptAll(rounded(multi)).count() == 0
    assert rounded(multi).exceptAll(rounded(single)).count() == 0
