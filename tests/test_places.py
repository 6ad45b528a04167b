"""Written tables are found again, until raw files or cleaning rules change."""

import os
import shutil
from pathlib import Path

import pandas as pd

from reliefcost.plans import cleaning, model, transform
from reliefcost.presets import RAW_TABLES
from reliefcost.session import place_of
from reliefcost.sources import runs
from reliefcost.sources.position import POSITION, with_position
from reliefcost.sources.writers import write_csv


def test_newest_complete_run_counts(spark, tmp_path):
    place = str(tmp_path / "table")
    assert runs.newest(spark, place) is None
    written = []
    for n in (1, 2, 3):
        path = runs.write_run(place, lambda to: spark.range(n).write.parquet(to))
        written.append(spark.read.parquet(path))
        assert runs.newest(spark, place) == path
    assert [t.count() for t in written] == [1, 2, 3]  # earlier results stay readable
    stopped = runs.write_run(place, lambda to: spark.range(4).write.parquet(to))
    os.remove(f"{stopped}/_SUCCESS")  # as if the write had not ended
    assert runs.newest(spark, place) == path
    assert runs.newest(spark, place, "other") is None


def test_replaced_raw_files_give_new_answers(spark, odd_dir, sf001, tmp_path, monkeypatch):
    for name in RAW_TABLES:
        shutil.copyfile(f"{odd_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    root = str(tmp_path)

    def folders():
        return len(list(Path(place_of(spark, root, "merged")).glob("*/*")))

    first = cleaning.merged_table(spark, root)
    before = first.count()
    assert cleaning.merged_table(spark, root).count() == before and folders() == 1  # unchanged: the written table is used
    terms = model.cost_model_fit(spark, root).count()
    assert len(model.saved_cost_model(spark, root).terms()) == terms
    assert len(list(Path(place_of(spark, root, "cost_model")).glob("*/*"))) == 1

    with monkeypatch.context() as changed:  # another cleaning rule
        changed.setattr(cleaning, "validate", lambda df: df.where("state = 'TX'"))
        assert cleaning.merged_table(spark, root).where("state <> 'TX'").count() == 0 and folders() == 2
    assert cleaning.merged_table(spark, root).count() == before and folders() == 2

    spark.read.parquet(f"{sf001}/declarations.parquet").coalesce(1).write.parquet(f"{root}/new")
    part = next((tmp_path / "new").glob("*.parquet"))
    shutil.copyfile(part, tmp_path / "declarations.parquet")
    assert cleaning.merged_table(spark, root).count() != before and folders() == 3
    assert first.count() == before


def test_csv_raw_tables_in_several_files_keep_first_rows(spark, odd_dir, tmp_path):
    for name in RAW_TABLES:
        rows = with_position(spark.read.parquet(f"{odd_dir}/{name}.parquet"))
        ordered = rows.repartitionByRange(3, POSITION).sortWithinPartitions(POSITION).drop(POSITION)
        write_csv(ordered, str(tmp_path / f"{name}.csv"))
    got = cleaning.clean_merge_disasters(spark, str(tmp_path), form="csv").toPandas()
    want = cleaning.merged_table(spark, odd_dir).toPandas()
    for frame in (got, want):
        frame.sort_values("disasterNumber", inplace=True, ignore_index=True)
    pd.testing.assert_frame_equal(got, want, rtol=1e-12)  # sums may add up in another order


def test_new_codes_extend_the_saved_ones(spark):
    found = spark.createDataFrame([("TX",), ("TX",), ("AL",), ("NAN",), ("CA",)], "state string")
    saved = spark.createDataFrame([("state", "TX", 0), ("state", "OH", 7), ("state", "OH", 7)], "column string, category string, code long")
    rows = [tuple(r) for r in transform.new_category_codes(found, saved, ["state"]).orderBy("code").collect()]
    assert rows == [("state", "AL", 8, 1), ("state", "CA", 9, 1), ("state", "NAN", 10, 1)]
    none = saved.limit(0)
    assert [r["code"] for r in transform.new_category_codes(found, none, ["state"]).orderBy("category").collect()] == [0, 1, 2, 3]
