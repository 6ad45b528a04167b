"""Fill-in-middle texts from frames against the same rules on plain strings."""

import random
import re
from hashlib import sha256

from reliefcost.llm import fill_in_middle as fim
from reliefcost.llm import queries

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(key, text, seed=42):
    text = text or ""
    ends = [0, *(m.end() for m in UNIT.finditer(text))]
    digest = sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(ends) - 1
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted(ends[x % (n + 1)] for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 80:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    rng = random.Random(5)
    pieces = ["word", "é", "😀x", " ", "  ", "\n", "\t", "\x0b", " ", "<P", "S>", "a<b", "."]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(150)]
    return texts + [None, "", " ", "\n \n", "one", "has <M> in it", "long " * 60_000, "x" * 200_000 + " y", *("ü b\n" * n for n in range(20_000, 20_010))]


def test_texts_and_digests(spark):
    rows = [(i, t) for i, t in enumerate(_texts())] + [(None, "no key of its own"), (3, "a key that repeats")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, frames string")
    stored = fim.stored_frames(table).cache()
    expected = sorted(((i, *by_hand(i, t)) for i, t in rows), key=str)
    assert sorted((tuple(r) for r in fim.training_texts(stored).collect()), key=str) == expected

    def digest(text):
        return sha256((text or "").encode()).hexdigest()

    hashed = sorted(((i, *(made := by_hand(i, t))[:4], digest(made[4]), digest(t)) for i, t in rows), key=str)
    assert sorted((tuple(r) for r in fim.training_digests(stored).collect()), key=str) == hashed
    assert {r["form"] for r in fim.training_texts(stored, seed=7).collect()} == {"plain", "psm", "spm"}
    assert fim.training_texts(stored.limit(0)).collect() == []


def test_cuts_at_every_unit():
    text = " one two\nthree  four é😀 five ".encode()
    frames = fim.frames_of(text, frame_bytes=6)
    assert len(frames) > 3 and b"".join(fim.unpacked(f.data) for f in frames) == text
    ends = [0, *fim.unit_ends(text)]
    for units, end in enumerate(ends):
        left, right = fim.cut(frames, units)
        assert b"".join(fim.unpacked(f.data) for f in left) == text[:end]
        assert b"".join(fim.unpacked(f.data) for f in right) == text[end:]
        assert not left or (left[-1].units, left[-1].chars) == (units, len(text[:end].decode()))


def test_query_on_table(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = queries.fill_in_middle_texts(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n, form, prefix, middle, text = by_hand(r["doc_id"], texts[r["doc_id"]])
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"]) == (n, form, prefix, middle)
        assert r["output_sha256"] == sha256(text.encode()).hexdigest()
        assert r["restored_sha256"] == sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
