"""Exact k-means on whole-number vectors that are kept as bit planes.

A vector of 64 whole numbers becomes a few 64-bit words: word b holds bit b of every
component, the last one their signs.  The dot product of two vectors is then a weighted
sum of popcounts of ANDed words, exact in whole numbers.  Each round is one pass over the
written planes; a task returns one row of sums for each centroid.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefcost.session import materialize

WIDTH = 64
#: Components become floor(SCALE * x).
SCALE = 64
#: Most planes of a vector: beyond them a squared distance may not fit 64 bits.
MOST_PLANES = 28


def planes_of(numbers: np.ndarray) -> np.ndarray:
    """Bit planes of rows of 64 whole numbers, as few as their largest one needs."""
    largest = max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)) - 1)
    count = largest.bit_length() + 1
    if count > MOST_PLANES:
        raise ValueError(f"a component needs {count} bits; squared distances are exact up to {MOST_PLANES}")
    bits = numbers[:, None, :] >> np.arange(count)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view(np.uint64)[:, :, 0]


def plane_weights(count: int) -> np.ndarray:
    """What a bit of each plane counts for; the last plane holds the signs."""
    weights = 1 << np.arange(count, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of vectors given by planes; the shapes but for the last axis are matched like in NumPy."""
    total = np.int64(0)
    for i, left in enumerate(plane_weights(a.shape[-1])):
        for j, right in enumerate(plane_weights(b.shape[-1])):
            total = total + left * right * np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64)
    return total


def _plane_rows(column: pa.Array) -> np.ndarray:
    """Planes of a batch as a matrix; vectors with fewer planes repeat their signs."""
    counts = np.diff(column.offsets.to_numpy())
    values, starts = column.flatten().to_numpy(), np.cumsum(counts) - counts
    places = starts[:, None] + np.minimum(np.arange(counts.max(initial=1))[None, :], counts[:, None] - 1)
    return values[places].astype(np.int64).view(np.uint64)


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equally near ones) and its squared distance."""
    own, theirs = dot_products(planes, planes), dot_products(centroids, centroids)
    distances = own[:, None] - 2 * dot_products(planes[:, None, :], centroids[None, :, :]) + theirs
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def is_whole_vector(vector: Column) -> Column:
    """Exactly 64 components, none of them null or not finite."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce((F.size(vector) == WIDTH) & F.forall(vector, finite), F.lit(False))


def packed_vectors(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key`` and planes of every whole vector; other rows are left out."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers = np.floor(SCALE * batch.column("vector").flatten().to_numpy().reshape(-1, WIDTH))
                planes = planes_of(np.clip(numbers, -(2.0**62), 2.0**62).astype(np.int64)).view(np.int64)
                offsets = pa.array(np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(offsets, planes.ravel())], ["key", "planes"])

    whole = vectors.where(is_whole_vector(F.col(vector))).select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
    return whole.mapInArrow(pack, f"key {vectors.schema[key].dataType.simpleString()}, planes array<long>")


def first_centroids(packed: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """Vectors of the smallest hashes of ``seed:key``; null keys come last, and rows of one key by their planes."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    rows = packed.select(order.alias("order"), "planes").orderBy(F.asc_nulls_last("order"), "planes").limit(clusters).collect()
    return [_numbers(np.array(r["planes"], dtype=np.int64).view(np.uint64)[None, :])[0].tolist() for r in rows]


def _bits(plane: np.ndarray) -> np.ndarray:
    """The 64 bits of each word as a row."""
    return np.unpackbits(np.ascontiguousarray(plane).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _numbers(planes: np.ndarray) -> np.ndarray:
    return sum(w * _bits(planes[:, b]).astype(np.int64) for b, w in enumerate(plane_weights(planes.shape[1])))


def moved_centroids(packed: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the floor of its vectors' mean; one without vectors stays."""
    planes = planes_of(np.array(centroids, dtype=np.int64))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(planes), dtype=np.int64)
        sums = np.zeros((len(planes), WIDTH), dtype=np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _plane_rows(batch.column("planes"))
                members = (nearest(rows, planes)[0] == np.arange(len(planes))[:, None]).astype(np.float64)
                count += members.sum(axis=1).astype(np.int64)
                for b, weight in enumerate(plane_weights(rows.shape[1])):
                    sums += weight * (members @ _bits(rows[:, b])).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(planes)), "n": count, "sums": sums.tolist()})

    parts = packed.select("planes").mapInArrow(add, "cluster long, n long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[i]) for i in range(WIDTH)]).alias("sums"))
    moved = {r["cluster"]: [s // r["n"] for s in r["sums"]] for r in totals.where("n > 0").collect()}
    return [moved.get(i, c) for i, c in enumerate(centroids)]


def with_clusters(packed: DataFrame, centroids: Sequence[Sequence[int]]) -> DataFrame:
    """key, cluster and squared distance of every packed vector."""
    planes = planes_of(np.array(centroids, dtype=np.int64))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_plane_rows(batch.column("planes")), planes)
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["key", "cluster", "distance"])

    return packed.mapInArrow(assign, f"key {packed.schema['key'].dataType.simpleString()}, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = 16, rounds: int = 3, seed: int = 1
) -> DataFrame:
    """Clusters of the vectors of 64 components after ``rounds`` moves of the centroids.

    Returns ``key``, cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all) and centroid_sha256 (of the centroid's numbers, joined by
    commas).  Vectors of another length or with null or non-finite components have no row.
    Every row counts by itself, repeated keys and null keys too; other columns are left out.
    With fewer vectors than ``clusters`` there are as many clusters as vectors.
    """
    packed = materialize(packed_vectors(vectors, key, vector), "bit-planes")
    centroids = first_centroids(packed, clusters, seed)
    if not centroids:
        nothing = "cast(null as int) cluster, 0L distance, 0L cluster_inertia, 0L inertia, '' centroid_sha256"
        return packed.selectExpr(f"key as `{key}`", *nothing.split(", "))
    for _ in range(rounds):
        centroids = moved_centroids(packed, centroids)
    assigned = materialize(with_clusters(packed, centroids), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    by_cluster = F.array(*[F.lit(inertia.get(i, 0)).cast("long") for i in range(len(centroids))])
    digests = F.array(*[F.lit(sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids])
    return assigned.select(
        F.col("key").alias(key),
        "cluster",
        "distance",
        F.get(by_cluster, F.col("cluster")).alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(digests, F.col("cluster")).alias("centroid_sha256"),
    )
