"""A toxicity classifier that mentions of groups of people do not sway.

Logistic regression on the words of a text and their beginnings.  Each labelled
text gets a counterfactual twin in which the group it names is swapped for
another (or, if it names none, a group is mentioned).  Training penalises the
squared change of score between twins, so a group's name that happens to stand
in many toxic texts gains no weight of its own.

Weights are fitted on a bounded sample of labelled rows; which features they
cover is chosen from counts over that sample.  Scoring reads whole texts, passage
by passage: a text is as toxic as its most toxic passage, however long it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefcost.llm.words import LOWER, Words, distinct, slices
from reliefcost.session import materialize

#: Bits of a feature, the hash of a word or word beginning: enough that those of very long texts do not meet by chance.
FEATURE_BITS = 40
#: Bits of the table that tells most words apart from the model's features.
TABLE_BITS = 18
#: Words of half a passage.  Passages overlap by a half, so what stands close together is scored together.
HALF_PASSAGE = 256
#: The more passages, the higher the highest sum by chance alone: it is lowered by this times the log of their number.
CHANCE = 0.25
#: Texts at least this likely to be toxic are called toxic.
TOXIC_FROM = 0.3
#: Bytes of the word beginnings: stems stay when endings change.
STEMS = (4, 5, 6)
#: Labelled rows used for fitting, at most (about).
MOST_ROWS = 20_000
#: Features kept, at most, and the least likelihood-ratio statistic of a kept one.
MOST_FEATURES, LEAST_EVIDENCE = 4096, 10.0
#: Names of groups; those in one line can stand for each other.
GROUPS = (
    "muslim jewish christian hindu buddhist sikh atheist catholic protestant".split(),
    "muslims jews christians hindus buddhists sikhs atheists catholics protestants".split(),
    "black white asian latino african european arab indigenous roma".split(),
    "gay lesbian bisexual transgender trans queer straight".split(),
    "women men girls boys mothers fathers".split(),
    "immigrants refugees foreigners migrants natives locals".split(),
    "disabled deaf blind autistic elderly young old".split(),
)
#: A-Z to a-z, and ASCII punctuation to spaces.
_PLAIN = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in LOWER)


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The feature of each word and word beginning, and the number of the word each is from."""
    hashes, number = [words.hashes], [np.arange(len(words.hashes))]
    for n in STEMS:
        longer = np.flatnonzero(words.end - words.first > n)
        hashes.append(words.hash_of(words.first[longer], words.first[longer] + n))
        number.append(longer)
    return (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(number)


def counterfactual(text: str, number: int, groups: Sequence[Sequence[str]] = GROUPS) -> str:
    """``text`` with each group name swapped for another of its line, or with a mention added if it has none.

    ``number`` (any integer) decides which name is taken.
    """
    lines = {name: line for line in groups for name in line}

    def swap(found: re.Match[str]) -> str:
        line = lines[found[0].lower()]
        return line[(line.index(found[0].lower()) + 1 + number % (len(line) - 1)) % len(line)]

    swapped, n = re.subn(rf"\b(?:{'|'.join(map(re.escape, lines))})\b", swap, text, flags=re.IGNORECASE)
    names = list(lines)
    return swapped if n else f"{text} {names[number % len(names)]}"


@dataclass(frozen=True)
class ToxicityModel:
    """Features in order, the weight of each, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score_texts(self, texts: Sequence[str | None]) -> np.ndarray:
        """Probabilities of being toxic, by the most toxic passage; each feature counts once in a passage.

        Null and empty texts get the bias alone.
        """
        words = Words(texts, lower=_PLAIN)
        passages = np.maximum(-(-np.diff(words.starts) // HALF_PASSAGE) - 1, 1)
        starts = np.concatenate([[0], np.cumsum(passages)])
        sums = np.zeros(starts[-1])
        if len(self.features):
            feature, word = word_features(words)
            table = np.zeros(2**TABLE_BITS, dtype=bool)
            table[self.features >> (FEATURE_BITS - TABLE_BITS)] = True
            likely = np.flatnonzero(table[feature >> (FEATURE_BITS - TABLE_BITS)])
            feature, word = feature[likely], word[likely]
            place = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
            known = self.features[place] == feature
            place, word = place[known], word[known]
            text = np.searchsorted(words.starts, word, side="right") - 1
            half = (word - words.starts[text]) // HALF_PASSAGE
            # A half belongs to the passage that it begins and to the one that it ends.
            inside = [np.clip(half - back, 0, passages[text] - 1) + starts[text] for back in (0, 1)]
            both = distinct(np.concatenate(inside) * len(self.features) + np.tile(place, 2))
            sums = np.bincount(both // len(self.features), self.weights[both % len(self.features)], minlength=len(sums))
        most = np.maximum.reduceat(sums, starts[:-1]) if len(passages) else sums
        return 1 / (1 + np.exp(-self.bias - most + CHANCE * np.log(passages)))


def fit_toxicity(documents: DataFrame, labels: DataFrame, penalty: float = 1.0, decay: float = 1.0, most_rows: int = MOST_ROWS) -> ToxicityModel:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Rows without a label are left out; a null text is empty.  Beyond ``most_rows``
    labels, a sample by a hash of doc_id is used.  With no labelled toxic (or no
    other) rows the model is the labels' share alone.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    share = most_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def sets(texts: list[str]) -> list[np.ndarray]:
            words = Words(texts, lower=_PLAIN)
            slot, word = word_features(words)
            both = distinct(words.owner[word] << FEATURE_BITS | slot)
            return np.split(both & 2**FEATURE_BITS - 1, np.searchsorted(both >> FEATURE_BITS, np.arange(1, len(texts))))

        for frame in frames:
            for part in slices(frame):
                texts = part["text"].fillna("").tolist()
                twins = [counterfactual(t, i) for t, i in zip(texts, part["number"], strict=True)]
                yield pd.DataFrame({"toxic": part["toxic"], "slots": sets(texts), "twin": sets(twins)})

    # At most about most_rows labels of 12 bytes: small enough for every executor.
    sample = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").withColumn("number", F.pmod(F.hash("doc_id"), F.lit(997)))
    rows = materialize(sample.select("toxic", "text", "number").mapInPandas(extract, "toxic int, slots array<long>, twin array<long>"), "toxicity")
    total, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    bias = float(np.log((toxic + 0.5) / (total - toxic + 0.5)))
    if not 0 < toxic < total:
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), bias)

    def part(found: Column, of: Column, expected: Column) -> Column:
        return F.when(found > 0, 2 * found * F.log(found / (of * expected))).otherwise(0.0)

    docs, bad = F.col("docs"), F.col("bad")
    counts = rows.select("toxic", F.explode("slots").alias("slot")).groupBy("slot").agg(F.count("*").alias("docs"), F.sum("toxic").alias("bad"))
    evidence = part(bad, docs, F.lit(toxic / total)) + part(docs - bad, docs, F.lit(1 - toxic / total))
    chosen = counts.withColumn("evidence", evidence).where((F.col("evidence") >= LEAST_EVIDENCE) & (bad * total > docs * toxic))
    slots = np.sort([r[0] for r in chosen.orderBy(F.desc("evidence"), "slot").limit(MOST_FEATURES).select("slot").collect()]).astype(np.int64)
    kept = F.array(*[]).cast("array<long>") if not len(slots) else F.split(F.lit(",".join(map(str, slots))), ",").cast("array<long>")
    table = rows.select("toxic", F.array_intersect("slots", kept).alias("slots"), F.array_intersect("twin", kept).alias("twin")).toArrow()
    weights, bias = _fit(table["toxic"].to_numpy().astype(float), *(_cells(table[c].to_pylist(), slots) for c in ("slots", "twin")), len(slots), bias, penalty, decay)
    return ToxicityModel(slots, weights, bias)


def _cells(rows: list[list[int]], slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ones in a matrix of rows by kept slots."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    return row, np.searchsorted(slots, np.array([s for r in rows for s in r], dtype=np.int64))


def _fit(y: np.ndarray, x: tuple, twin: tuple, features: int, bias: float, penalty: float, decay: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Nesterov's gradient descent on log loss + penalty * (change of score)^2 / 2 + decay * weights^2 / 2."""
    def times(cells: tuple, w: np.ndarray) -> np.ndarray:
        return np.bincount(cells[0], w[cells[1]], minlength=len(y))

    def back(cells: tuple, r: np.ndarray) -> np.ndarray:
        return np.bincount(cells[1], r[cells[0]], minlength=features)

    w = ahead = np.zeros(features + 1)
    w[-1] = bias
    # Rows sum at most their cells: a bound on the curvature, and so on the step.
    widest = back(x, times(x, np.ones(features)) + 1).max(initial=0) / 4 + len(y) / 4
    change = (np.concatenate([x[0], twin[0]]), np.concatenate([x[1], twin[1]]))
    widest += penalty * back(change, times(change, np.ones(features))).max(initial=0) + decay
    for step in range(steps):
        error = 1 / (1 + np.exp(-times(x, ahead) - ahead[-1])) - y
        shift = times(x, ahead) - times(twin, ahead)
        slope = back(x, error + penalty * shift) - penalty * back(twin, shift) + decay * ahead[:-1]
        new = ahead - np.append(slope, error.sum()) / widest
        ahead, w = new + step / (step + 3) * (new - w), new
    return w[:-1], float(w[-1])


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """``documents`` with the probability that each whole text is toxic (replaces a column of that name)."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score_texts(p["text"].tolist()) for p in slices(texts.to_frame("text"))]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return documents.withColumn(name, score("text"))
