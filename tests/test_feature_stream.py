"""The feature stream after stops and restarts against the batch jobs, with codes that never change."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reliefcost import presets as P
from reliefcost.plans import transform
from reliefcost.plans.cleaning import merged_table
from reliefcost.sources.position import POSITION, with_position
from reliefcost.streaming import features


def _codes(spark, out):
    return {(r["column"], r["category"]): r["code"] for r in features.category_codes(spark, out).collect()}


def _arrive(spark, root, folders, part, parts):
    for name, folder in folders.items():
        rows = with_position(spark.read.parquet(f"{root}/{name}.parquet"))
        rows.where(F.pmod(F.xxhash64(POSITION), F.lit(parts)) == part).write.parquet(f"{folder}/{part}")


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_restarts_give_the_batch_result(spark, request, tmp_path, monkeypatch, folder):
    root, parts = request.getfixturevalue(folder), 3
    folders = {n: str(tmp_path / n) for n in P.RAW_TABLES}
    schemas = {n: StructType([*spark.read.parquet(f"{root}/{n}.parquet").schema.fields, StructField(POSITION, LongType())]) for n in P.RAW_TABLES}
    saved = spark.read.parquet(f"{root}/saved_category_codes.parquet")
    out, seen = str(tmp_path / "out"), {}

    def run():
        return features.feature_refresh_stream(spark, folders, schemas, saved, out, str(tmp_path / "checkpoint"))

    for part in range(parts):
        _arrive(spark, root, folders, part, parts)
        if part == 1:  # stop after the codes of the batch are written, before its features are
            with monkeypatch.context() as broken:
                broken.setattr(features.Fe, "label_encode", lambda *_: 1 / 0)
                with pytest.raises(Exception, match="division by zero"):
                    run()
            seen |= _codes(spark, out)
        current = run()
        codes = _codes(spark, out)
        assert seen.items() <= codes.items()
        seen = codes

    known = {(r["column"], r["category"]): r["code"] for r in saved.collect()}
    assert known.items() <= seen.items()
    for column in P.CATEGORY_COLUMNS:
        own = {k[1]: c for k, c in seen.items() if k[0] == column}
        assert len(set(own.values())) == len(own)
        assert all(c > max(v for k, v in known.items() if k[0] == column) for k, c in own.items() if (column, k) not in known)

    merged = merged_table(spark, root)
    names = transform.Fe.normalize_categories(merged, P.CATEGORY_COLUMNS).select(P.KEY, *P.CATEGORY_COLUMNS).toPandas().set_index(P.KEY)
    want = transform.impute_missing(spark, root).toPandas().set_index(P.KEY).sort_index()
    got = current.toPandas().set_index(P.KEY).sort_index()
    assert list(got.index) == list(want.index)
    for column in P.CATEGORY_COLUMNS:
        assert list(got[column]) == [seen[column, v] for v in names[column].sort_index()]
    rest = [c for c in got.columns if c not in P.CATEGORY_COLUMNS]
    assert got[rest].astype(float).to_numpy() == pytest.approx(want[rest].astype(float).to_numpy(), rel=1e-9, nan_ok=True)
