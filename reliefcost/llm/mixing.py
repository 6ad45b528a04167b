"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken target / source size times, which is
rarely a whole number.  The fractions are settled in pairs: words are moved from
one document's share to the other's, in a random direction that keeps both
expectations, until one of the two is a whole number of copies.  Moving words,
not copies, keeps the source's total where it was.  Each chunk of a source ends
with one unsettled document, a small one, since a document that holds much of its
chunk is first paired with all smaller ones together.  Those left are settled with
each other in a tree of chunks, and a source's last one by a draw of its own.  So
each document is taken as often as it should be on average, and a source misses its
target by part of one small document.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefcost.session import materialize

#: Documents settled together in one task, about, and chunks whose leftovers are.
CHUNK_ROWS, FANOUT = 2_000, 2_000
#: A document with more than this share of its chunk's words is paired with all smaller ones together.
HEAVY = 1 / 200
#: A document is taken so many times at most.
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float = MOST_COPIES) -> DataFrame:
    """Each source's row count, size and target: source, rows, source_size, target.

    Sources in code point order, null last, take the weights in turn.  Targets
    share the total size by weight; what would exceed ``most_copies`` times a
    source's size is shared again among the others.  ``sizes`` has source and
    size.  The result has one row for each source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    per_source = (
        sizes.groupBy("source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", most_copies * F.col("source_size").cast("double"))
    )
    # Filling up all sources at a rate of their weight, the ones of least cap per weight are full first.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.col("cap")) / F.sum("weight").over(onwards)
    leveled = per_source.withColumn("full", F.col("cap") <= level * F.col("weight")).withColumn("level", level)
    rest = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(rest * F.col("weight"))
    return leveled.withColumn("target", target).select("source", "rows", "source_size", "target")


def settle_heavy(sizes: np.ndarray, copies: np.ndarray, random: np.random.Generator) -> None:
    """Rounds the ``copies`` of heavy documents in place by moving words from or to all smaller documents; largest come first."""
    whole = np.floor(copies)
    parts = copies - whole
    for i in np.flatnonzero(sizes > HEAVY * sizes.sum()):
        while 1e-9 < parts[i] < 1 - 1e-9:
            # Each smaller document can gain or lose so much.
            room = np.minimum(parts[i + 1 :], 1 - parts[i + 1 :])
            words = float(room @ sizes[i + 1 :])
            if words < 1e-6:
                break
            gain, loss = min((1 - parts[i]) * sizes[i], words), min(parts[i] * sizes[i], words)
            moved = gain if random.random() * (gain + loss) < loss else -loss
            parts[i] += moved / sizes[i]
            parts[i + 1 :] -= room * (moved / words)
    copies[:] = whole + parts


def settle(sizes: np.ndarray, copies: np.ndarray, random: np.random.Generator) -> int | None:
    """Rounds ``copies`` in place by moving words between documents in turn; largest come first.

    Returns the place of the one document left unsettled, if there is one.
    Documents without words are settled by rounding down.
    """
    copies[sizes == 0] = np.floor(copies[sizes == 0])
    settle_heavy(sizes, copies, random)
    draws = random.random(len(sizes))
    held, held_size, held_part = None, 0.0, 0.0
    for i, (size, part) in enumerate(zip(sizes.tolist(), (copies % 1).tolist(), strict=True)):
        if part < 1e-9 or part > 1 - 1e-9:
            copies[i] = round(copies[i])
            continue
        if held is None:
            held, held_size, held_part = i, size, part
            continue
        # Words the held document can gain from this one, and lose to it, until either is whole.
        gain = min((1 - held_part) * held_size, part * size)
        loss = min(held_part * held_size, (1 - part) * size)
        moved = gain if draws[i] * (gain + loss) < loss else -loss
        held_part, part = held_part + moved / held_size, part - moved / size
        if min(held_part, 1 - held_part) <= min(part, 1 - part):
            copies[held] = np.floor(copies[held]) + round(held_part)
            held, held_size, held_part = i, size, part
        else:
            copies[i] = np.floor(copies[i]) + round(part)
    if held is not None:
        copies[held] = np.floor(copies[held]) + held_part
    return held


def taken_copies(documents: DataFrame, weights: Sequence[float], most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size, source_size, target, copies.

    ``documents`` has doc_id, source and size (words, not null).  Rows that repeat
    a doc_id count as one document of their summed size and least source, and are
    taken together.  Reruns with the same seed agree.
    """
    whole = documents.groupBy("doc_id").agg(F.sum("size").alias("size"), F.min("source").alias("source"))
    targets = materialize(source_targets(whole, weights, most_copies), "mix-targets")
    chunks = F.ceil(F.col("rows") / CHUNK_ROWS)
    shared = (
        whole.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "d.source", "size", "source_size", "target",
                F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("copies"),
                F.pmod(F.xxhash64("doc_id", F.lit(seed)), chunks).alias("chunk"))
    )
    schema = "doc_id long, source string, size long, source_size long, target double, copies double, chunk long, open boolean"

    def settle_group(group: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: what is left open is mostly small.
        group = group.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        name = f"{group['source'].iloc[0]}:{group['chunk'].iloc[0]}:{len(group)}"
        copies = group["copies"].to_numpy(dtype=float, copy=True)
        left = settle(group["size"].to_numpy(), copies, np.random.default_rng([seed, crc32(name.encode())]))
        return group.assign(copies=copies, open=np.arange(len(group)) == (-1 if left is None else left))[schema_names]

    schema_names = [f.split()[0] for f in schema.split(", ")]
    settled = materialize(shared.groupBy("source", "chunk").applyInPandas(settle_group, schema), "mix")
    parts, left = [settled.where("not open")], settled.where("open")
    most_chunks = targets.agg(F.max(chunks)).first()[0] or 1
    while most_chunks > 1:
        most_chunks = -(-most_chunks // FANOUT)
        higher = left.withColumn("chunk", F.floor(F.col("chunk") / FANOUT)).drop("open")
        settled = materialize(higher.groupBy("source", "chunk").applyInPandas(settle_group, schema), "mix")
        parts.append(settled.where("not open"))
        left = settled.where("open")
    # One document of each source is left: up with the chance of its fraction, else down.
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit("last")), F.lit(2**32)) / 2**32
    parts.append(left.withColumn("copies", F.floor(F.col("copies") + draw).cast("double")))
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    return together.withColumn("copies", F.round("copies").cast("int")).drop("chunk", "open")


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix(documents: DataFrame, weights: Sequence[float], most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, all columns kept."""
    taken = taken_copies(documents.select("doc_id", "source", word_count().alias("size")), weights, most_copies, seed)
    chosen = taken.where("copies > 0").select(F.col("doc_id").alias("__doc"), F.sequence(F.lit(1), F.col("copies")).alias("__copies"))
    found = documents.join(chosen, documents["doc_id"].eqNullSafe(F.col("__doc")))
    return found.withColumn("__copy", F.explode("__copies")).select(*documents.columns)
