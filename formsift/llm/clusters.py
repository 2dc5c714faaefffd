"""Exact k-means over bit planes.

Vectors of 64 whole numbers are stored by bit: plane i is one 64-bit word that
holds bit i of every component, and the last plane holds the signs. The dot
product of two vectors is then a weighted sum of the bits that two planes share,

    v . c = sum over i, j of w_i * w_j * popcount(v_i & c_j),

with weights 1, 2, 4, ... and a negative last one. Distances are whole numbers
without rounding, so ties are real ties and a rerun gives the same clusters
whatever the partitioning.

The planes are written once. Each round maps over them and returns sums of bits
by cluster, a few rows a task; only the centroids pass through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsift.llm.vectors import whole_numbers
from formsift.session import output_dir, write_table

WIDTH = 64
MOST_BITS = 28  # with the sign; squared distances of wider numbers may not fit a long


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Rows of 64 whole numbers as rows of planes, the lowest bit first and the
    signs last. There are as many planes as the widest number needs."""
    bits = int(max(numbers.max(initial=0), ~numbers.min(initial=0))).bit_length() + 1
    if bits > MOST_BITS:
        raise ValueError(f"components of {bits} bits: squared distances may not fit a long")
    split = (numbers[:, None, :] >> np.arange(bits)[None, :, None]) & 1
    return np.packbits(split.astype(np.uint8), axis=2, bitorder="little").view("<u8")[..., 0]


def plane_weights(planes: int) -> np.ndarray:
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dot products of every row of ``left`` with every row of ``right``, both
    given as planes."""
    out = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(plane_weights(left.shape[1])):
        for j, b in enumerate(plane_weights(right.shape[1])):
            out += a * b * np.bitwise_count(left[:, i, None] & right[None, :, j])
    return out


def nearest(planes: np.ndarray, squares: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each row, ties to the first, and the squared distance."""
    distance = squares[:, None] + (centroids ** 2).sum(axis=1) - 2 * dot_products(planes, bit_planes(centroids))
    cluster = distance.argmin(axis=1)
    return cluster, distance[np.arange(len(planes)), cluster]


def component_sums(planes: np.ndarray, cluster: np.ndarray, count: int) -> np.ndarray:
    """Sum of each component over the rows of each cluster, from counted bits."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8), axis=1, bitorder="little")
    sums = np.zeros((count, WIDTH), np.int64)
    for c in np.unique(cluster):
        ones = bits[cluster == c].sum(axis=0, dtype=np.int64).reshape(-1, WIDTH)
        sums[c] = plane_weights(len(ones)) @ ones
    return sums


def _planes_of(column: pa.Array) -> np.ndarray:
    """Planes of a batch. Rows with fewer planes repeat their signs."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    ends = np.cumsum(lengths)
    at = np.minimum(np.arange(lengths.max(initial=1))[None, :], lengths[:, None] - 1) + (ends - lengths)[:, None]
    return flat[at]


def _store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        if b.num_rows:
            numbers = b["vector"].flatten().to_numpy().reshape(-1, WIDTH)
            planes = bit_planes(numbers).astype("<u8").view(np.int64)
            offsets = np.arange(0, planes.size + 1, planes.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [b["vec_id"], pa.ListArray.from_arrays(offsets, planes.ravel()), pa.array((numbers ** 2).sum(axis=1))],
                ["vec_id", "planes", "square"])


def _first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.select(order.alias("order"), "vector").orderBy(F.col("order").asc_nulls_last(), "vector").limit(count)
    return np.array([r["vector"] for r in rows.collect()], np.int64).reshape(-1, WIDTH)


def cluster_vectors(vectors: DataFrame, count: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """k-means over rows of vec_id (long) and vector (64 whole numbers).

    The first centroids are the vectors whose ids hash lowest with ``seed``. A
    round assigns every vector to the nearest centroid, ties to the first, and
    moves each centroid to the floor of its vectors' mean; one without vectors
    stays. Returns vec_id, cluster, distance (squared), cluster_inertia, inertia
    and centroid_sha256, the digest of the cluster's final centroid.

    Null vectors and those of another length take no part. Every row counts, also
    where ids repeat or are null. With fewer rows than ``count`` there are as many
    clusters as rows; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    work = output_dir(spark, "clusters")
    vectors = vectors.filter(F.size("vector") == WIDTH).select("vec_id", "vector")
    centroids = _first_centroids(vectors, count, seed)
    stored = write_table(vectors.mapInArrow(_store, "vec_id long, planes array<long>, square long"), f"{work}/planes")

    for _ in range(rounds if len(centroids) else 0):
        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), WIDTH), np.int64)
            sizes = np.zeros(len(centroids), np.int64)
            for b in batches:
                planes = _planes_of(b["planes"])
                cluster, _ = nearest(planes, b["square"].to_numpy(), centroids)
                sums += component_sums(planes, cluster, len(centroids))
                sizes += np.bincount(cluster, minlength=len(centroids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(sizes), *map(pa.array, sums.T)],
                ["cluster", "size", *[f"s{i}" for i in range(WIDTH)]])

        sums = ", ".join(f"s{i} long" for i in range(WIDTH))
        moved = (stored.select("planes", "square").mapInArrow(add_up, f"cluster int, size long, {sums}")
                 .groupBy("cluster").agg(F.sum("size").alias("size"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(WIDTH)]))
        centroids = centroids.copy()
        for r in moved.filter("size > 0").collect():
            centroids[r["cluster"]] = [r[f"s{i}"] // r["size"] for i in range(WIDTH)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                cluster, distance = nearest(_planes_of(b["planes"]), b["square"].to_numpy(), centroids)
                yield pa.RecordBatch.from_arrays([b["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    placed = write_table(stored.mapInArrow(place, "vec_id long, cluster int, distance long"), f"{work}/placed")
    inertia = {r["cluster"]: r["sum"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    summary = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The embeddings in eight clusters, in units of 1/1024."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    return cluster_vectors(rows.select("vec_id", whole_numbers(F.col("embedding"), 1024.0).alias("vector")))
