"""Near-duplicate documents: SetSketch registers find them, whole shingle sets confirm them.

1. A document's set holds its distinct five-word shingles.  Documents of equal
   sets form a class, and only one document of a class goes on.
2. A sketch has 256 registers: each is the exponent, to a base near 1, of the
   least of one exponential draw per shingle.  Sketches of parts of a set merge by
   their greater registers, and registers agree with about the sets' similarity.
3. Documents that agree on all registers of a band meet in a bucket, and only
   documents that share one are compared.  A pair's similarity is estimated from its
   sketches by maximum likelihood; pairs that may reach the limit are compared by
   whole sets.
4. First, each bucket's least document is compared with its others and leaves the
   bucket, twice over.  That joins most groups of copies with one comparison for
   each copy.  Buckets whose documents are by then all joined are done.
5. What is left of the others is compared pair by pair, but for pairs already
   joined, in blocks of bounded size.  A task returns a spanning forest of the links
   it found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reliefcost.llm.bits import bit_table, is_set
from reliefcost.llm.components import connected_components
from reliefcost.llm.words import Words, distinct, mixed, slices
from reliefcost.session import materialize

SHINGLE_WORDS = 5
REGISTERS = 256
#: Register base and the rate of the draws; registers of any set below 10**9 shingles fit in 16 bits.
BASE, RATE = 1.001, 20.0
#: Bands, and registers of each.  Two sets of similarity 0.85 share none of the bands in about 1 of 10,000 cases.
BANDS, BAND_REGISTERS = 48, 8
#: Standard errors that an estimate may lie below the limit and still be checked.
MARGIN = 4.0
#: Rounds in which the least document of each bucket is compared with the others.
LEADER_ROUNDS = 2
#: A document's weight is its shingles plus this; so many units of weight are compared in one task with a leader, or with another block.
DOCUMENT_WEIGHT, LEADER_BLOCK, BLOCK = 1_000, 500_000, 2_000_000
#: Size of the bit table that keeps the texts of documents without a neighbour from being shuffled.
TABLE_BITS = 23


def shingle_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes, one text after another, and each text's start.

    A text of fewer than five words has one shingle, all its words; one without words has none.
    """
    words = Words(texts)
    counts = np.diff(words.starts)
    padded = np.append(words.hashes, np.zeros(SHINGLE_WORDS, dtype=np.uint64))
    number = np.arange(len(words.hashes)) - np.repeat(words.starts[:-1], counts)
    length = np.repeat(counts, counts)
    rows = (number == 0) | (number + SHINGLE_WORDS <= length)
    at, inside = np.flatnonzero(rows), (length - number)[rows]
    shingles = np.zeros(len(at), dtype=np.uint64)
    for place in range(SHINGLE_WORDS):
        shingles = mixed(shingles ^ np.where(place < inside, padded[at + place], np.uint64(0)), place + 1)
    ends = np.searchsorted(at, words.starts)
    sets = [distinct(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else shingles), starts


def sketch(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of registers for each of the sets, which must not be empty."""
    multipliers = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
    registers = np.empty((len(starts) - 1, REGISTERS), dtype=np.uint16)
    for i, multiplier in enumerate(multipliers):
        # The least of the uniform draws gives the least of the exponential ones.
        least = np.minimum.reduceat(shingles * multiplier, starts[:-1])
        draw = -np.log1p(-(least.astype(float) + 1) / 2.0**64) / RATE
        registers[:, i] = np.clip(np.floor(1 - np.log(draw) / log(BASE)), 0, 2**16 - 1)
    return registers


def band_keys(registers: np.ndarray) -> np.ndarray:
    """The bucket of each sketch in each band.  Bands are fixed random choices of registers and may share some."""
    choose = np.random.default_rng(5)
    keys = np.empty((len(registers), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(registers), band, dtype=np.uint64)
        for register in choose.choice(REGISTERS, BAND_REGISTERS, replace=False):
            key = mixed(key ^ registers[:, register].astype(np.uint64), 7)
        keys[:, band] = key
    return keys.view(np.int64)


def joint_similarity(size_a: np.ndarray, size_b: np.ndarray, greater: np.ndarray, less: np.ndarray) -> np.ndarray:
    """Maximum-likelihood similarity of pairs of sets, from their sizes and how many registers of a exceed b's or stay below."""
    share_a, share_b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    most = np.minimum(share_a / share_b, share_b / share_a)
    equal = REGISTERS - greater - less

    def exceeds(part: np.ndarray) -> np.ndarray:
        return np.clip(-np.log(np.maximum(1 - np.maximum(part, 0) * (BASE - 1) / BASE, 1e-12)) / log(BASE), 1e-12, 1)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = exceeds(share_a - share_b * j), exceeds(share_b - share_a * j)
        return greater * np.log(up) + less * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))

    low, high = np.zeros(len(most)), most
    for _ in range(25):  # the likelihood has one peak
        third = (high - low) / 3
        rising = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2


def linked_pairs(sets: list[np.ndarray], registers: np.ndarray, first: np.ndarray, joined: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among sets that are not joined yet.

    ``first`` marks the sets of the first block; if others exist, only pairs across the blocks are compared.
    Sets of equal number in ``joined`` are known to belong together.
    """
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    sizes = np.array([len(s) for s in sets], dtype=float)
    limit = percent / 100 - MARGIN * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    links = []
    others = np.flatnonzero(~first)
    for i in np.flatnonzero(first):
        against = others if len(others) else np.arange(i + 1, len(sets))
        against = against[joined[against] != joined[i]]
        ratio = np.minimum(sizes[against], sizes[i]) / np.maximum(sizes[against], sizes[i])
        against = against[ratio * 100 >= percent]
        against = against[(registers[against] == registers[i]).sum(axis=1) >= (limit - 0.02) * REGISTERS]
        if not len(against):
            continue
        greater, less = ((op(registers[i], registers[against])).sum(axis=1) for op in (np.greater, np.less))
        near = joint_similarity(np.full(len(against), sizes[i]), sizes[against], greater, less)
        for j in against[np.argsort(-near)][: (near >= limit).sum()]:
            if root(i) != root(j):
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    parent[root(i)] = root(j)
                    links.append((i, j))
    return links


def _sets(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set in two columns, and the set's buckets."""
    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in slices(frame):
                shingles, starts = shingle_sets(part["text"].tolist())
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                keys, buckets = np.zeros((2, len(part)), dtype=np.int64), [None] * len(part)
                if len(full):
                    edges = np.append(starts[:-1][full], starts[-1])
                    for salt in (0, 1):
                        keys[salt, full] = np.add.reduceat(mixed(shingles, 11 + salt), edges[:-1]).view(np.int64)
                    for place, row in zip(full, band_keys(sketch(shingles, edges)), strict=True):
                        buckets[place] = row
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": sizes, "key_a": keys[0], "key_b": keys[1], "buckets": buckets})

    return documents.select("doc_id", "text").mapInPandas(describe, "doc_id long, n_shingles long, key_a long, key_b long, buckets array<long>")


def _texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents in ``ids``, and of a few others that share a bit with one."""
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long")), 64 - TABLE_BITS)
    table = bit_table(ids.select(F.col(ids.columns[0]).alias("doc_id")).select(place), TABLE_BITS)

    def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.loc[is_set(table, frame["place"].to_numpy()), ["doc_id", "text"]]

    return documents.where("doc_id is not null").select("doc_id", "text", place.alias("place")).mapInPandas(choose, "doc_id long, text string")


def _links(texts: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) found within tiles; ``tiles`` has place and tile, which name one, doc_id, component and first."""
    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, ids, sets, registers, marks = None, [], [], [], []

        def found() -> list[tuple[int, int]]:
            if len(sets) < 2:
                return []
            first, joined = (np.array(column) for column in zip(*marks, strict=True))
            return [(ids[i], ids[j]) for i, j in linked_pairs(sets, np.concatenate(registers), first, joined, percent)]

        def table(links: list[tuple[int, int]]) -> pd.DataFrame:
            return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

        for frame in frames:
            for part in slices(frame):
                links = []
                shingles, starts = shingle_sets(part["text"].tolist())
                rows = sketch(shingles, starts)
                keys = zip(part["place"], part["tile"], strict=True)
                for i, (key, doc_id, mark) in enumerate(zip(keys, part["doc_id"], zip(part["first"], part["component"], strict=True), strict=True)):
                    if key != current:
                        links += found()
                        current, ids, sets, registers, marks = key, [], [], [], []
                    ids.append(doc_id)
                    sets.append(shingles[starts[i] : starts[i + 1]].copy())
                    registers.append(rows[i : i + 1])
                    marks.append(mark)
                yield table(links)
        yield table(found())

    # Written first, so that few tiles are sent to the texts and not the texts to them.
    members = texts.join(materialize(tiles, "tiles"), "doc_id").repartition("place", "tile").sortWithinPartitions("place", "tile")
    return materialize(members.mapInPandas(compare, "a long, b long"), "near-links")


def _leader_tiles(seats: DataFrame) -> DataFrame:
    """Each bucket's leader beside the documents that are not joined to it, in as many tiles as their weight needs."""
    pairs = seats.where("component != leader_component").select("leader", "leader_component", "doc_id", "component", "weight").distinct()
    tiles = F.ceil(F.sum("weight") / LEADER_BLOCK).cast("long").alias("tiles")
    leaders = materialize(pairs.groupBy("leader", "leader_component").agg(tiles), "leaders")
    others = pairs.join(leaders.select("leader", "tiles"), "leader").select(
        F.col("leader").alias("place"), F.pmod(F.xxhash64("doc_id"), "tiles").alias("tile"), "doc_id", "component", F.lit(False).alias("first")
    )
    return others.unionByName(leaders.select(
        F.col("leader").alias("place"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("tile"),
        F.col("leader").alias("doc_id"), F.col("leader_component").alias("component"), F.lit(True).alias("first"),
    ))


def _block_tiles(seats: DataFrame) -> DataFrame:
    """All pairs of blocks of each bucket, except within its heaviest component, whose documents are joined already."""
    # Buckets of the same documents are compared once.
    members = [F.count("*").alias("n"), *(F.bit_xor(F.xxhash64("doc_id", F.lit(salt))).alias(f"members_{salt}") for salt in (1, 2))]
    buckets = seats.groupBy("bucket").agg(*members).groupBy("n", "members_1", "members_2").agg(F.min("bucket").alias("bucket")).select("bucket")
    once = seats.join(buckets, "bucket", "left_semi")
    weights = once.groupBy("bucket", "component").agg(F.sum("weight").alias("weight")).groupBy("bucket").agg(
        F.max_by("component", F.struct("weight", "component")).alias("main"),
        F.ceil(F.max("weight") / BLOCK).cast("long").alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK).cast("long").alias("blocks"),
    )
    placed = once.join(weights, "bucket").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.when(F.col("component") == F.col("main"), F.col("main_blocks")).otherwise(F.col("blocks")))
    )
    among = "transform(sequence(0L, blocks - 1), o -> struct(least(block, o) * blocks + greatest(block, o) as tile, block <= o as first))"
    with_main = "transform(sequence(0L, main_blocks - 1), m -> struct(blocks * blocks + block * main_blocks + m as tile, true as first))"
    as_main = "transform(sequence(0L, blocks - 1), o -> struct(blocks * blocks + o * main_blocks + block as tile, false as first))"
    tiles = F.expr(f"explode(if(component = main, {as_main}, concat({among}, {with_main}))) as t")
    return placed.select(F.col("bucket").alias("place"), "doc_id", "component", tiles).select("place", "t.tile", "doc_id", "component", "t.first")


def _seats(members: DataFrame) -> DataFrame:
    """Members of the buckets that hold more than one component, each beside its bucket's least document."""
    leaders = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.min_by("component", "doc_id").alias("leader_component"),
        F.min("component").alias("least"), F.max("component").alias("most"),
    ).where("least < most").drop("least", "most")
    return materialize(members.join(materialize(leaders, "buckets"), "bucket"), "bucket-members")


def _near_links(documents: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """node, component of linked documents; ``members`` has bucket, doc_id and weight."""
    seats = _seats(members.withColumn("component", F.col("doc_id")))
    texts = materialize(_texts_of(documents, seats.select("doc_id").distinct()), "near-texts")
    links = _links(texts, _leader_tiles(seats), percent)
    for turn in range(1, LEADER_ROUNDS + 1):
        components = connected_components(links)
        # A leader has met all others of its bucket.
        left = seats.where("doc_id != leader").select("bucket", "doc_id", "weight")
        joined = left.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
        seats = _seats(joined)
        if seats.isEmpty():
            return components
        tiles = _leader_tiles(seats) if turn < LEADER_ROUNDS else _block_tiles(seats)
        links = links.union(_links(texts, tiles, percent))
    return connected_components(links)


def near_duplicate_groups(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Each document's group: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets have 100 * common >= ``percent`` *
    united shingles; ``component_id`` is the least doc_id reachable over links and
    ``kept`` marks the document that has it.  Null and empty texts have no shingles
    and no links.  Rows that repeat a doc_id count as one document, and a null
    doc_id is linked with nothing.
    """
    sets = materialize(_sets(documents), "shingle-sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(filled.groupBy("key_a", "key_b").agg(F.min("doc_id").alias("model")), "set-classes")
    models = filled.join(classes.select(F.col("model").alias("doc_id")), "doc_id", "left_semi")
    members = models.select("doc_id", (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight"), F.explode("buckets").alias("bucket"))
    links = _near_links(documents, members, percent)

    grouped = (
        sets.drop("buckets").join(classes, ["key_a", "key_b"], "left")
        .join(links.withColumnRenamed("node", "model"), "model", "left")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "model")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
