"""Removing lines that repeat across documents, with a levelled store of line hashes.

The store is a list of runs: tables of line hashes sorted within each partition,
with the number of documents that hold the line and the greatest doc_id among
them.  A batch of documents adds one run.  When a level has ``fanout`` runs they
are merged into one run of the next level, so a store of n batches has about
``fanout * log(n)`` runs and each hash is rewritten log(n) times.

A batch is cleaned by a merge-anti-join with the runs: lines that they call
repeated go, all others stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefcost.session import fresh_path

#: Shorter keys (in code points) are never called repeated: headings, list marks, empty lines.
LEAST_CHARS = 40
_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at both ends, A-Z lower-cased."""
    return line.strip(_SPACE).lower()


def _hash(key: bytes) -> int:
    return int.from_bytes(blake2b(key, digest_size=8).digest(), "little", signed=True)


def long_keys(text: str | None, least_chars: int = LEAST_CHARS) -> list[int | None]:
    """For each line the hash of its key, or None where the key is shorter than ``least_chars``."""
    keys = [line_key(line) for line in (text or "").encode().split(b"\n")]
    return [_hash(k) if len(k) >= least_chars and (k.isascii() or len(k.decode()) >= least_chars) else None for k in keys]


def document_lines(documents: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """One row (line, doc_id) for each distinct long line of each document row."""
    def explode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            lines = [list(set(long_keys(t, least_chars)) - {None}) for t in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "line": lines}).explode("line").dropna(subset="line").astype({"line": "int64"})

    return documents.select("doc_id", "text").mapInPandas(explode, "doc_id long, line long")


class LineRuns:
    """Line hashes of all batches so far, in runs below ``folder`` (shared by all executors)."""

    def __init__(self, spark: SparkSession, folder: str | None = None, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.folder = folder or fresh_path(spark, "line-runs")
        self.levels: list[list[str]] = []
        self._written = 0

    def add(self, batch: DataFrame, least_chars: int = LEAST_CHARS) -> None:
        """Adds the lines of a batch of whole documents as a run of its own, then compacts full levels."""
        lines = document_lines(batch, least_chars).groupBy("line").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        self._keep(lines, 0)

    def _keep(self, run: DataFrame, level: int) -> None:
        path = f"{self.folder}/level={level}/run={self._written}"
        self._written += 1
        run.sortWithinPartitions("line").write.parquet(path)
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)
        if len(self.levels[level]) >= self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._keep(self._merged(full), level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = reduce(DataFrame.unionByName, [self.spark.read.schema("line long, docs long, last_doc long").parquet(p) for p in paths])
        return runs.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))

    def repeated(self, least_docs: int) -> DataFrame:
        """Lines (line, docs, last_doc) that at least ``least_docs`` documents hold."""
        paths = [p for level in self.levels for p in level]
        if not paths:
            return self.spark.createDataFrame([], "line long, docs long, last_doc long")
        return self._merged(paths).where(F.col("docs") >= least_docs)


def drop_repeated(documents: DataFrame, runs: LineRuns, least_docs: int, least_chars: int = LEAST_CHARS) -> DataFrame:
    """``documents`` without the lines that ``least_docs`` documents hold, except in the greatest doc_id.

    Adds n_lines (before) and n_dropped and replaces ``text`` by the remaining
    lines.  A null or empty text is one empty line.  Rows that repeat a doc_id
    are counted one by one, and each keeps the lines that its doc_id keeps.
    Documents with a null doc_id keep no repeated line.
    """
    repeated = runs.repeated(least_docs).select("line", "last_doc")
    repeats = document_lines(documents, least_chars).join(repeated, "line").where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
    per_document = repeats.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_set("line").alias("__repeated"))
    found = documents.drop("__repeated", "n_lines", "n_dropped").join(per_document, F.col("doc_id").eqNullSafe(F.col("__doc")), "left").drop("__doc")
    fields = [f for f in found.schema if f.name not in ("text", "__repeated")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "text string", "n_lines long", "n_dropped long"])

    def clean(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, before, dropped = [], [], []
            for text, repeated_lines in zip(frame["text"], frame["__repeated"], strict=True):
                lines = (text or "").split("\n")
                kept = lines
                if repeated_lines is not None:
                    gone = set(repeated_lines)
                    kept = [line for line, key in zip(lines, long_keys(text, least_chars), strict=True) if key is None or key not in gone]
                texts.append("\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            yield frame[[f.name for f in fields]].assign(text=texts, n_lines=before, n_dropped=dropped)

    return found.mapInPandas(clean, schema)

