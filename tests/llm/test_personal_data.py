"""Personal data against plain regular expressions, and proposals in sentences the trees never saw.

All addresses, numbers and tokens are made up for the tests.
"""

import re
import time

import pytest
from pyspark.sql import functions as F

from reliefcost.llm import personal_data, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD = [
    None,
    "",
    "a@b.c%x@d.e..f@g-.h",
    "ü@x.de é.ana@mail.example.org, +49 (30) 1234-5678 und +1 2 3",
    "1.2.3.4.5.6.7.8 256.1.1.1 0001.02.3.255 1.2.3 9999999999999999999999.1.1.1",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111",
    "+4111 1111 1111 1111 +1.2.3.4.5.6.7.8.9",
    "😀 token = 5500005555555559 😀 5500005555555559",
]


def _luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _passes(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in match.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and _luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def by_hand(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if _passes(k, m[0])]


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit_spans(personal_data.labelled_proposals(spark))


def _spans(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = personal_data.with_personal_data(rows, model).withColumn("listed", personal_data.listed(F.col("personal_data")))
    return [[s for s in r["listed"].split(",") if s] for r in found.orderBy("n").select("listed").collect()]


def test_fixed_kinds_match_plain_patterns(spark, model):
    for text, spans in zip(ODD, _spans(spark, model, ODD), strict=True):
        fixed = [s for s in spans if s.split(":")[0] in PATTERNS]
        assert fixed == by_hand(text), text


def test_whole_table_matches_plain_patterns(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = queries.personal_data_spans(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = by_hand(texts[r["doc_id"]])
        assert [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]] == [sum(s.startswith(k) for s in expected) for k in PATTERNS]
        assert r["spans"].split(",")[: len(expected)] == (expected or [""])[: len(expected)]


def test_very_long_texts_take_linear_time(spark, model):
    # Runs without an end, and many matches in one text.
    long = ["a" * 500_000, "1" * 500_000, "1-" * 300_000, "x.y" * 200_000 + "@", "+1 (" * 100_000, "10.0.0.1, a@b.cd " * 6_000]
    began = time.monotonic()
    spans = _spans(spark, model, long)
    assert time.monotonic() - began < 60
    assert spans[:5] == [[]] * 5
    assert [s for s in spans[5] if s[0] in "ei"] == by_hand(long[5])


def test_trees_judge_proposals_by_format_and_context(spark, model):
    personal = [
        "For help phone 555-201-7788 between nine and five.",
        "Her passport 771204553 was lost at sea.",
        "client_secret: 9fK2mmQ0aLx81ZpTT4bc",
        "write to anna.berg at posthaus dot org if you can",
    ]
    other = [
        "The total of 555 201 7788 bricks was shipped.",
        "See ISBN 978-0-13-110362-7 for more.",
        "The commit 9fceb02d0ae598e95dc970b74767f19372d61af8 broke it.",
        "Sales between 1987-1995 were poor.",
    ]
    found = _spans(spark, model, personal + other)
    assert sum(bool(s) for s in found[:4]) >= 3
    assert sum(bool(s) for s in found[4:]) == 0


def test_proposals_that_overlap_are_settled(spark, model):
    text = "my phone: 555-201-7788, token = 4111111111111111 and secret a1b2c3d4e5f6g7h8"
    spans = _spans(spark, model, [text])[0]
    places = sorted(tuple(map(int, s.split(":")[1:])) for s in spans)
    assert all(a[1] <= b[0] for a, b in zip(places, places[1:]))
    assert f"card:{text.index('4111')}:{text.index('4111') + 16}" in spans


def test_redaction(spark, model):
    rows = spark.createDataFrame([("ü mail a@b.de, ip 10.0.0.1.", 1), ("none", 2), (None, 3)], "text string, personal_data int")
    found = personal_data.with_personal_data(rows, model)  # replaces the column of that name
    texts = [r[0] for r in found.select(personal_data.redacted(F.coalesce("text", F.lit("")), F.col("personal_data"))).collect()]
    assert texts == ["ü mail [EMAIL], ip [IP].", "none", ""]
    assert personal_data.with_personal_data(rows.limit(0), model).collect() == []
