"""Finding benchmark questions in documents, also with other numbers, names or units.

Texts are read as templates: each number, name and unit becomes one typed slot, all
other words stay.  Every window of eight template words is hashed, and windows of
documents are joined with those of the benchmark; a shorter question is one window
of its own length.  An occurrence is a question if enough of the question's windows
match, if these hold most of what tells the question from others, and if its slots are
filled consistently: where the question repeats a value, the occurrence must repeat its own.  Questions are also looked for by their exact words,
which finds copies in other letter case and questions that are little but slots.

Only document windows that a fixed-size bit table of the benchmark's windows lets
through are shuffled; the join decides, so the table may let too many through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefcost.llm.bits import bit_table, is_set
from reliefcost.llm.words import LOWER, Words, mixed, slices
from reliefcost.session import materialize

#: Words of a window, and how many of them must not be slots.
WINDOW, LEAST_WORDS = 8, 4
#: Size of the bit table.
TABLE_BITS = 22
#: A question counts as found from these shares of matched windows and of consistently filled slots.
LEAST_MATCHED, LEAST_CONSISTENT = 0.25, 0.85
#: The share of its telling words that the matched windows must hold.  A word that is not common tells
#: less the more questions have it, so "which of the following is an example of" tells next to nothing.
LEAST_TOLD = 0.7
#: By exact words it counts as found from this share of matched windows.
LEAST_EXACT = 0.85
#: Words that are units after a number.
UNITS = """
mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons pound pounds ounce ounces
ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
dollar dollars cent cents euro euros percent degree degrees kmh mph watt watts volt volts joule joules newton newtons
""".split()
#: Words that are no names, even with a capital letter.
COMMON = """
a about after all also although an and any are as at because before both but by can could did do does during each either every few find
first for from given had has have he her here his how i if in into is it its let many more most much my no not now of on once one only or
other our please she should show since so some such than that the their them then there these they this those though to under until was we
were what when where whether which while who whom whose why with would yes you your
aber alle als am an auf aus bei das dass dem den der des die ein eine einem einen einer es für hat ich ihr im in ist ja kein mit nach nicht
noch nun nur oder sein sich sie sind so und uns von vor war warum was wenn wer wie wieviel wir wo zu zum zur
al au aux avec ce ces cette chaque combien comme como con cuando cuántos dans de del des donde du el elle elles en entre es est esta este et
hay il ils je la las le les lo los mais más nous on os ou où para par pas pero por pour quand que quel quelle qui quién sans se ses si sin
son su sur sus todo tout un una une uno vous y ya
""".split()
#: A-Z to a-z, and ASCII punctuation to spaces.
_PLAIN = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in LOWER)
_NUMBER, _NAME, _UNIT, _EXACT = mixed(np.arange(4, dtype=np.uint64), 21)
_COMMON, _UNITS = (Words([" ".join(listed)]).hashes for listed in (COMMON, UNITS))


def _one_of(raw: np.ndarray, characters: bytes) -> np.ndarray:
    return np.isin(raw, np.frombuffer(characters, dtype=np.uint8))


class Template(NamedTuple):
    """The words of some texts, one text after another; the words of text i are ``starts[i]`` to ``starts[i + 1]``."""

    codes: np.ndarray
    own: np.ndarray
    slot: np.ndarray
    starts: np.ndarray
    begins: np.ndarray


def templates(texts: list[str | None]) -> tuple[Template, Template]:
    """The texts with slots for numbers, names and units, and word for word.

    ``codes`` are to be compared, ``own`` are hashes of what stands there, and
    ``begins`` marks the first words of sentences.  A number is a word that begins
    with a digit, with its parts after commas and points; a name is a run of
    capitalised words (A-Z) that are not common ones, wherever in a sentence it
    stands; a unit is a listed word after a number.
    """
    words = Words(texts, lower=_PLAIN)
    raw = np.frombuffer(b" ".join([*(t.encode() if t else b"" for t in texts), b""]), dtype=np.uint8)
    first, hashes = words.first, words.hashes
    if not len(hashes):
        none = np.zeros(0, dtype=bool)
        return (Template(hashes, hashes, none, words.starts, none),) * 2
    opens = np.zeros(len(hashes), dtype=bool)
    opens[words.starts[:-1][np.diff(words.starts) > 0]] = True
    ends = np.concatenate([[0], np.cumsum(_one_of(raw, b".!?:\n"))])
    begins = opens | np.concatenate([[True], ends[first[1:]] > ends[words.end[:-1]]])
    number = (raw[first] >= 48) & (raw[first] <= 57)
    name = (raw[first] >= 65) & (raw[first] <= 90) & ~np.isin(hashes, _COMMON)
    unit = np.concatenate([[False], number[:-1]]) & ~opens & np.isin(hashes, _UNITS)
    between = raw[words.end[:-1]]
    same = number[1:] & number[:-1] & _one_of(between, b",.") | name[1:] & name[:-1] & _one_of(between, b" \n\t-'.")
    at = np.flatnonzero(opens | np.concatenate([[True], ~(same & (first[1:] == words.end[:-1] + 1))]))
    codes = hashes.copy()
    codes[number], codes[name], codes[unit] = _NUMBER, _NAME, _UNIT
    slots = Template(codes[at], np.add.reduceat(hashes, at), (number | name | unit)[at], np.searchsorted(at, words.starts), begins[at])
    return slots, Template(hashes ^ _EXACT, hashes, np.zeros(len(hashes), dtype=bool), words.starts, begins)


def windows(words: Template, exact: bool, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of the lengths: the length, and hash and first word of every window of so many words.

    Template windows of mostly slots are left out, and short ones whose other words
    are all common.  Exact windows of very few words are whole sentences.
    """
    count = len(words.codes)
    left = np.repeat(words.starts[1:], np.diff(words.starts)) - np.arange(count)
    padded = np.append(words.codes, np.zeros(WINDOW, dtype=np.uint64))
    plain = np.concatenate([[0], np.cumsum(~words.slot)])
    telling = np.concatenate([[0], np.cumsum(~words.slot & ~np.isin(words.own, _COMMON))]) if min(lengths, default=WINDOW) < WINDOW else plain
    begins = np.append(words.begins, True)
    hashes = np.zeros(count, dtype=np.uint64)
    for length in range(1, max(lengths, default=0) + 1):
        hashes = mixed(hashes ^ padded[length - 1 : length - 1 + count], length + 30)
        if length not in lengths:
            continue
        at = np.flatnonzero(left >= length)
        if not exact:
            at = at[plain[at + length] - plain[at] >= min(LEAST_WORDS, length)]
            at = at if length == WINDOW else at[telling[at + length] > telling[at]]
        elif length < LEAST_WORDS:
            at = at[begins[at] & begins[at + length]]
        yield length, hashes[at], at


def _filled(words: Template, at: np.ndarray, length: int) -> list[np.ndarray]:
    """The hashes of what stands in the slots of each window."""
    return [words.own[a : a + length][words.slot[a : a + length]].view(np.int64) for a in at]


def _question_windows(benchmark: DataFrame) -> DataFrame:
    """The windows of every question: item, exact, length, size (its words), windows (how many differ), hash, asked_at, asked, told (telling words)."""
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for item, text in zip(frame["item"], frame["text"], strict=True):
                for exact, words in enumerate(templates([text])):
                    size = len(words.codes)
                    telling = ~words.slot & ~np.isin(words.own, _COMMON)
                    for length, hashes, at in windows(words, bool(exact), {min(size, WINDOW)} - {0}):
                        yield pd.DataFrame({
                            "item": item, "exact": bool(exact), "length": length, "size": size, "windows": len(np.unique(hashes)),
                            "hash": hashes.view(np.int64), "asked_at": at, "asked": pd.Series(_filled(words, at, length), dtype=object),
                            "told": pd.Series([np.unique(words.own[a : a + length][telling[a : a + length]]).view(np.int64) for a in at], dtype=object),
                        })

    schema = "item string, exact boolean, length int, size long, windows long, hash long, asked_at long, asked array<long>, told array<long>"
    return benchmark.select(_row_key("item_id").alias("item"), "text").mapInPandas(find, schema)


def _weighed(questions: DataFrame) -> DataFrame:
    """``questions`` with ``told`` as (word, weight), the weights of a question's telling words adding up to 1."""
    words = questions.select("item", "exact", F.explode("told").alias("word")).distinct()
    rarity = words.groupBy("exact", "word").agg((1 / F.count("*")).alias("weight"))
    weights = words.join(rarity, ["exact", "word"])
    totals = weights.groupBy("item", "exact").agg(F.map_from_entries(F.collect_list(F.struct("word", "weight"))).alias("weights"), F.sum("weight").alias("total"))
    told = F.transform("told", lambda w: F.struct(w.alias("word"), (F.col("weights")[w] / F.col("total")).alias("weight")))
    return questions.join(totals, ["item", "exact"], "left").withColumn("told", told).drop("weights", "total")


def _document_windows(documents: DataFrame, table: np.ndarray, lengths: tuple[set[int], set[int]]) -> DataFrame:
    """The windows of documents that ``table`` lets through: doc, hash, at, filled."""
    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame):
                docs = part["doc"].to_numpy()
                for exact, words in enumerate(templates(part["text"].tolist())):
                    for length, hashes, at in windows(words, bool(exact), lengths[exact]):
                        passed = is_set(table, (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64))
                        hashes, at = hashes[passed], at[passed]
                        owner = np.searchsorted(words.starts, at, side="right") - 1
                        yield pd.DataFrame({
                            "doc": docs[owner], "hash": hashes.view(np.int64), "at": at - words.starts[owner],
                            "filled": pd.Series(_filled(words, at, length), dtype=object),
                        })

    return documents.select(_row_key("doc_id").alias("doc"), "text").mapInPandas(find, "doc string, hash long, at long, filled array<long>")


def _row_key(key: str) -> Column:
    """The key (empty if null) and a hash of the text: rows that share a key, or have none, stay apart."""
    return F.concat_ws(":", F.coalesce(F.col(key).cast("string"), F.lit("")), F.xxhash64("text").cast("string"))


def _found(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The occurrences that are questions: doc, item (row keys), matched, windows, share, consistency.

    Matches belong to one occurrence if they place the question's beginning at the same
    word, or at words less than half a question apart, as in copies with words added or
    left out.  All matches of a document are tried together too, for scattered copies.
    """
    questions = materialize(_weighed(materialize(_question_windows(benchmark), "benchmark-windows")), "benchmark-windows")
    table = bit_table(questions.select(F.shiftrightunsigned("hash", 64 - TABLE_BITS)), TABLE_BITS)
    lengths: tuple[set[int], set[int]] = (set(), set())
    for exact, length in questions.select("exact", "length").distinct().collect():  # at most 16 rows
        lengths[exact].add(length)
    begin = F.col("at") - F.col("asked_at")
    places = [begin, F.floor(begin / F.col("size")), F.floor(begin / F.col("size") + 0.5), F.lit(0)]
    place = F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), p.cast("long").alias("number")) for i, p in enumerate(places)]))
    occurrences = (
        _document_windows(documents, table, lengths).join(questions, "hash")
        .select("doc", "item", "exact", "windows", "hash", "told", F.arrays_zip("asked", "filled").alias("fill"), place.alias("place"))
        .groupBy("doc", "item", "exact", "windows", "place")
        .agg(F.size(F.collect_set("hash")).cast("long").alias("matched"), F.array_distinct(F.flatten(F.collect_set("fill"))).alias("fill"),
             F.array_distinct(F.flatten(F.collect_set("told"))).alias("told"))
    )
    values = F.size(F.array_distinct(F.transform("fill", lambda f: f["asked"])))
    share = F.col("matched") / F.col("windows")
    consistency = F.when(F.size("fill") > 0, values / F.size("fill")).otherwise(1.0)
    # A question of common words and slots alone has nothing to tell.
    told = F.when(F.size("told") > 0, F.aggregate("told", F.lit(0.0), lambda sum_, w: sum_ + w["weight"])).otherwise(1.0)
    judged = occurrences.where(told >= LEAST_TOLD).select("doc", "item", "exact", "matched", "windows", share.alias("share"), consistency.alias("consistency"))
    return judged.where((F.col("share") >= F.when(F.col("exact"), LEAST_EXACT).otherwise(LEAST_MATCHED)) & (F.col("consistency") >= LEAST_CONSISTENT))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Questions found in documents: doc_id, item_id, matched, windows, share, consistency.

    Null and empty texts hold nothing and are found nowhere.  A question that
    stands in a document more than once is one row, with the figures of its fullest
    occurrence; so are rows that repeat a doc_id.
    """
    def key(row: str) -> Column:
        return F.nullif(F.substring_index(row, ":", 1), F.lit("")).cast("long")

    best = F.max(F.struct("share", "consistency", "matched", "windows")).alias("best")
    found = _found(documents, benchmark).groupBy(key("doc").alias("doc_id"), key("item").alias("item_id")).agg(best)
    return found.select("doc_id", "item_id", "best.matched", "best.windows", "best.share", "best.consistency")


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no question is found; rows that share a doc_id, or have none, are judged one by one."""
    found = _found(documents, benchmark).select(F.col("doc").alias("__doc")).distinct()
    return documents.join(found, _row_key("doc_id") == F.col("__doc"), "left_anti")
