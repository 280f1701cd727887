"""Centroid clustering of vectors in whole numbers, by lookup tables.

Vectors are turned into integers, so every machine computes the same clusters.
In each round a task tabulates, for each dimension, the squared difference
between every value that occurs there and every centroid. Distances are then
table gathers and sums. Only the sums by cluster and dimension reach the
driver: their number does not depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pregao.llm.corpus import shared_root
from pregao.session import load_table

#: Integers below this bound keep the distances of a few hundred dimensions within 64 bits.
WIDEST = 1 << 26


def usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id`` and ``embedding`` of vectors with that many components, none of them null, NaN or infinite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").filter(F.size("embedding") == dimensions).filter(finite)


def integers(embeddings: pa.Array, dimensions: int, scale: int) -> np.ndarray:
    """One row of integers for each vector: every component times ``scale``, rounded down."""
    flat = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = np.floor(scale * flat).reshape(-1, dimensions)
    if len(found) and np.abs(found).max() >= WIDEST:
        raise ValueError(f"a component times {scale} must stay below {WIDEST}")
    return found.astype(np.int64)


def nearest(values: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid for each row, the smallest one of equals, and the squared distance."""
    total = np.zeros((len(values), len(centroids)), np.int64)
    for column, centres in zip(values.T, centroids.T):
        occurring, code = np.unique(column, return_inverse=True)
        total += ((occurring[:, None] - centres) ** 2)[code]
    return total.argmin(1).astype(np.int32), total.min(1)


def _starts(vectors: DataFrame, clusters: int, dimensions: int, scale: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order; vectors without an id don't start a cluster."""
    place = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    # The exchange behind the limit makes executors, not the driver, merge the first rows of all partitions.
    first = vectors.filter("vec_id is not null").orderBy(place, "embedding").limit(clusters).repartition(1).select("embedding")
    rows = [r["embedding"] for r in first.sortWithinPartitions(place, "embedding").collect()]
    return integers(pa.array(rows, pa.list_(pa.float64())), dimensions, scale)


def _moved(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Every centroid moved to the mean of its vectors, rounded down; one without vectors stays."""
    clusters, dimensions = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = integers(batch.column("embedding"), dimensions, scale)
            cluster = nearest(values, centroids)[0]
            for k in np.unique(cluster):
                own = values[cluster == k]
                columns = [np.full(dimensions, k, np.int32), np.arange(dimensions, dtype=np.int32), own.sum(0), np.full(dimensions, len(own))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "dimension", "total", "n"])

    found = vectors.select("embedding").mapInArrow(sums, "cluster int, dimension int, total long, n long")
    moved = centroids.copy()
    for r in found.groupBy("cluster", "dimension").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        moved[r["cluster"], r["dimension"]] = int(r["total"]) // r["n"]
    return moved


def cluster(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64
) -> tuple[DataFrame, np.ndarray]:
    """Cluster and squared distance of every usable vector (``vec_id, cluster, distance``), and the centroids.

    Vectors that are null, of another length or not finite are left out. With
    fewer vectors than clusters, each vector starts one. Repeated rows count
    each time. An empty table gives no rows and no centroids.
    """
    vectors = usable(vectors, dimensions)
    centroids = _starts(vectors, clusters, dimensions, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near, distance = nearest(integers(batch.column("embedding"), dimensions, scale), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(near), pa.array(distance)], ["vec_id", "cluster", "distance"])

    if not len(centroids):
        return vectors.limit(0).select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every vector of the table of embeddings, with the spread of its cluster and of all."""
    shared_root(spark)
    found, centroids = cluster(load_table(spark, tables_dir, "embeddings"))
    found = found.checkpoint()
    spread = {r["cluster"]: int(r["d"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    about = [
        (k, spread.get(k, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, centre)).encode()).hexdigest())
        for k, centre in enumerate(centroids.tolist())
    ]
    known = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
