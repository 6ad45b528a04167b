"""I-Match fingerprints of documents over many random parts of the lexicon.

The lexicon holds the terms whose inverse document frequency lies in a band:
neither the words of every text nor one-off typing errors.  A fingerprint has
one hash for each random lexicon part, made from the text's distinct terms in
that part.  Parts hold from a half to a 4096th of the lexicon.  Texts that
share most terms agree on the hashes of the small parts, and equal texts on all.

Document frequencies are counted over all documents in a fixed number of hash
slots, so the lexicon that each task gets has a fixed size (256 KB).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import exp

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefcost.llm.bits import bit_table, is_set
from reliefcost.llm.neighbours import in_ranges
from reliefcost.llm.words import Words, distinct, mixed, slices

#: Bits of a term's lexicon slot.
SLOT_BITS = 21
#: Natural logs of documents / (documents with the term): the band's ends.
LEAST_IDF, MOST_IDF = 3.0, 10.8
#: Parts of each size; sizes are 1/2, 1/4, ... of the lexicon.
PARTS, LEVELS = 12, 12
#: Terms are lower-cased (A-Z) and lose their punctuation.
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_TERM_BITS = 40


def text_terms(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct terms as sorted 40-bit hashes, and for each the text's number."""
    words = Words(texts, without=_PUNCTUATION)
    both = distinct(words.owner.astype(np.uint64) << np.uint64(_TERM_BITS) | words.hashes >> np.uint64(64 - _TERM_BITS))
    return both & np.uint64(2**_TERM_BITS - 1), (both >> np.uint64(_TERM_BITS)).astype(np.int64)


def _slot(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(_TERM_BITS - SLOT_BITS)).astype(np.int64)


def lexicon(documents: DataFrame, least_idf: float = LEAST_IDF, most_idf: float = MOST_IDF) -> np.ndarray:
    """Which slots hold terms of the band: packed bits, counted over the texts of all documents."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(2**SLOT_BITS, dtype=np.int64)
        for frame in frames:
            for part in slices(frame):
                seen += np.bincount(_slot(text_terms(part["text"])[0]), minlength=len(seen))
        slot = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": slot.astype(np.int32), "docs": seen[slot]})

    total = documents.count()
    counts = documents.select("text").mapInPandas(count, "slot int, docs long").groupBy("slot").agg(F.sum("docs").alias("docs"))
    kept = counts.where(F.col("docs").between(total * exp(-most_idf), total * exp(-least_idf)))
    return bit_table(kept.select("slot"), SLOT_BITS)


def fingerprint_texts(texts: Iterable[str | None], packed: np.ndarray) -> np.ndarray:
    """One row of 16-bit hashes for each text; 0 where the text has no term in that lexicon part.

    A text without any term of the band is fingerprinted by all its terms, one
    without terms (null, empty, only punctuation) is all 0.
    """
    texts = list(texts)
    terms, owner = text_terms(texts)
    known = is_set(packed, _slot(terms))
    known |= np.bincount(owner[known], minlength=len(texts))[owner] == 0
    spread, owner = mixed(terms[known]), owner[known]
    value = mixed(spread, 1)
    prints = np.zeros((len(texts), PARTS * LEVELS), dtype=np.uint16)
    odd = mixed(np.arange(1, PARTS * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)
    for part in range(PARTS * LEVELS):
        inside = np.flatnonzero(spread * odd[part] < np.uint64(2 ** (63 - part // PARTS)))
        if len(inside):
            own = owner[inside]
            first = np.flatnonzero(np.diff(own, prepend=-1))
            sums = mixed(np.add.reduceat(value[inside], first), 2)
            prints[own[first], part] = np.maximum(sums >> np.uint64(48), 1)
    return prints


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, about the share of terms that two texts have in common: 1 for equal fingerprints.

    Only parts so small that some of their size hold no term of either text tell
    how many terms differ, so the larger ones are left out.
    """
    used = (a != 0) | (b != 0)
    small = np.repeat(~used.reshape(len(a), LEVELS, PARTS).all(axis=2), PARTS, axis=1)
    small |= ~(used & small).any(axis=1, keepdims=True)
    counted = (used & small).sum(axis=1)
    same = (used & small & (a == b)).sum(axis=1) / np.maximum(counted, 1)
    return np.where((a == b).all(axis=1), 1.0, same)


def as_text(prints: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text."""
    return [row.astype(">u2").tobytes().hex() for row in prints]


def with_fingerprints(documents: DataFrame, packed: np.ndarray) -> DataFrame:
    """``documents`` with the column ``fingerprint`` (replaced if it exists)."""
    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        parts = [as_text(fingerprint_texts(p["text"], packed)) for p in slices(texts.to_frame("text"))]
        return pd.Series([x for part in parts for x in part], dtype=object)

    return documents.withColumn("fingerprint", fingerprint("text"))


def compare_with_edits(documents: DataFrame, packed: np.ndarray, ranges: int) -> DataFrame:
    """How far fingerprints tell an edited text from another document.

    The edited text has its last half replaced by the start of the next document
    in descending doc_id; the last document takes the first.  Returns doc_id,
    n_chars, edited_sha256, both fingerprints, and the likeness of a document's
    fingerprint to its edited text's and to the next document's.  A null text is
    empty.  Rows that repeat a doc_id are documents of their own.
    """
    from hashlib import sha256

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried, carried_print = None, None
        for frame in frames:
            frame["text"] = frame["text"].fillna("")
            for part in slices(frame):
                prints = fingerprint_texts(part["text"], packed)
                if carried is not None:
                    part, prints = pd.concat([carried, part]), np.concatenate([carried_print, prints])
                carried, carried_print = part.iloc[-1:], prints[-1:]
                pairs = np.flatnonzero(~part["__guest"].to_numpy()[:-1])
                texts = part["text"].tolist()
                edited = [texts[i][: (n := len(texts[i])) - n // 2] + texts[i + 1][: n // 2] for i in pairs]
                new = fingerprint_texts(edited, packed)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].to_numpy()[pairs],
                    "n_chars": [len(texts[i]) for i in pairs],
                    "edited_sha256": [sha256(t.encode()).hexdigest() for t in edited],
                    "fingerprint": as_text(prints[pairs]),
                    "edited_fingerprint": as_text(new),
                    "near_edited": likeness(prints[pairs], new),
                    "near_next": likeness(prints[pairs], prints[pairs + 1]),
                })

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_ranges(documents.select("doc_id", "text"), "doc_id", ranges).mapInPandas(compare, schema)
