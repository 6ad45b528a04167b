"""CSV reading and writing with the text a bulk download carries (made-up rows)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from reliefcost.sources import csv
from reliefcost.sources.csv import read_csv
from reliefcost.sources.ingest import ingest_datasets, landed_path
from reliefcost.sources.writers import read_written_csv, write_csv
from reliefcost.session import fresh_path

CSV_TEXT = (
    'id,disasterNumber,title,amount,flag,when\n'
    'a,1,"two\nlines",12.5,True,2020-03-02T00:00:00.000Z\n'
    'b,2,"say ""hi""",NA,False,\n'
    'c,,  padded  ,N/A,maybe,not a date\n'
    'd,4,plain,1e3,TRUE,2021-01-01\n'
)


def test_read_csv_quotes_newlines_and_null_tokens(spark, tmp_path):
    path = tmp_path / "raw.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    df = read_csv(spark, str(path))
    types = dict(df.dtypes)
    assert types["disasterNumber"] == "bigint" and types["amount"] == "double"
    assert types["title"] == "string" and types["when"] == "string" and types["flag"] == "string"
    rows = {r["id"]: r for r in df.collect()}
    assert len(rows) == 4
    assert rows["a"]["title"] == "two\nlines"
    assert rows["b"]["title"] == 'say "hi"'
    assert rows["c"]["title"] == "  padded  "
    assert rows["b"]["amount"] is None and rows["c"]["amount"] is None and rows["d"]["amount"] == 1000.0
    assert rows["c"]["disasterNumber"] is None and rows["b"]["when"] is None


def test_csv_round_trip_keeps_text_and_microseconds(spark, tmp_path):
    rows = [
        ("  lead and trail  ", 'quote " inside', "line\nbreak", dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
        ("é composed", "é decomposed", "", dt.datetime(1999, 12, 31, 23, 59, 59, 1)),
        (None, "x", "y", None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, t timestamp_ntz")
    out = write_csv(df, str(tmp_path / "out"))
    back = read_written_csv(spark, out, df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_ingest_lands_csv_source_as_parquet(spark, tmp_path):
    path = tmp_path / "declarations.csv"
    path.write_text(CSV_TEXT, encoding="utf-8")
    landing = fresh_path(spark, "test-landing")
    status = ingest_datasets(spark, {"declarations": str(path)}, landing).first()
    assert (status["rows"], status["columns"], status["status"]) == (4, 6, "landed")
    landed = spark.read.parquet(landed_path(landing, "declarations"))
    assert landed.where("id = 'a'").first()["title"] == "two\nlines"


def test_long_ids_stay_apart(spark, tmp_path):
    path = tmp_path / "ids.csv"
    path.write_text("id,big,mixed\n9007199254740992001,9223372036854775808,9223372036854775808\n9007199254740992002,9223372036854775809,1.5\n")
    table = read_csv(spark, str(path))
    assert dict(table.dtypes) == {"id": "bigint", "big": "string", "mixed": "string"}
    assert [r["id"] for r in table.orderBy("id").collect()] == [9007199254740992001, 9007199254740992002]
    assert [r["id"] for r in read_csv(spark, str(path), {"id": "bigint"}).orderBy("id").collect()] == [9007199254740992001, 9007199254740992002]


@pytest.fixture
def small_blocks(spark, monkeypatch):
    """Every file counts as large, and a block holds a few lines."""
    monkeypatch.setattr(csv, "WHOLE_FILE_BYTES", 0, raising=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


# Made-up fields: line breaks, doubled and stray quotes, quoted commas, white space, nulls.
FIELDS = (
    "plain", "", "NA", '""', '"two\nlines"', '"a\n\n""b"",\n"', '5" pipe', '  "x', '"ab"c', '"x "y" z', '"""\n"', '"\n"""', '" , "', "é",
)


def _made_up_csv(seed: int, end: str = "\n") -> str:
    rng = random.Random(seed)
    rows = [",".join([str(i), *rng.choices(FIELDS, k=3)]) + "\n" for i in range(400)]
    long_field = '"' + "a line of a long field\n" * 60 + '"'
    rows[200:200] = ["\n", f"long,{long_field},x,y\n"]
    return ("id,\"first\n,field\",b,c\n" + "".join(rows)).replace("\n", end)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_give_the_same_rows_in_order(spark, tmp_path, request, end):
    for i in range(3):
        (tmp_path / f"part-{i}.csv").write_text(_made_up_csv(i, end), encoding="utf-8", newline="")
    whole = read_csv(spark, str(tmp_path), {}, position=True).orderBy("_position").drop("_position").collect()
    request.getfixturevalue("small_blocks")
    cut = read_csv(spark, str(tmp_path), {}, position=True)
    assert cut.select("_position").distinct().count() == len(whole) == 1203
    assert cut.orderBy("_position").drop("_position").collect() == whole


def test_a_large_file_is_read_by_many_tasks(spark, tmp_path, small_blocks):
    path = tmp_path / "large.csv"
    path.write_text(_made_up_csv(7), encoding="utf-8")
    tasks = read_csv(spark, str(path), {}).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == 401
