"""Centroid clustering with the dimensions dealt over the tasks.

Vectors of integers are cut into blocks of columns.  A task that holds one
block needs only that slice of the centroids: it computes the squared
distances within its columns, exactly.  Adding the blocks of a vector gives
its whole distances, and the smallest one its cluster.  Each block then
averages its own columns over the new clusters and so makes its own slice of
the next centroids.

Vectors travel in groups of a bounded number of rows, so a cluster that holds
most of the vectors is summed in many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.storage import bound_batches, materialize, read_texts

#: Columns of a block.
WIDTH = 16
#: Distances that a task holds at once: rows of a group times clusters.
CELLS = 1 << 20
#: Components stay below this size, so that squared distances fit 64 bits at up to 64 dimensions.
LIMIT = 1 << 27


def scaled(vector: Column, factor: float) -> Column:
    """The components times ``factor`` in double precision, rounded down."""
    return F.transform(vector.cast("array<double>"), lambda x: F.floor(x * factor))


def column_blocks(vectors: DataFrame, dimensions: int, k: int) -> DataFrame:
    """Deal ``(id, vector)`` into ``(part, block, ids, values)``: a group of vectors, and one block of their columns.

    ``values`` is the matrix as bytes; ``ids`` stands in block 0 alone.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size = TaskContext.get().partitionId() << 33, max(1, CELLS // k)
        for whole in batches:
            for at in range(0, len(whole), size):
                batch = whole.slice(at, size)
                rows = batch.column("vector").flatten().to_numpy().reshape(-1, dimensions).astype("<i4")
                blocks = [rows[:, c : c + WIDTH].tobytes() for c in range(0, dimensions, WIDTH)]
                ids = batch.column("id")
                lists = pa.ListArray.from_arrays([0, *[len(ids)] * len(blocks)], ids)
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(blocks)), pa.array(range(len(blocks)), pa.int32()), lists, pa.array(blocks)],
                                                 ["part", "block", "ids", "values"])
                part += 1

    return vectors.mapInArrow(deal, f"part long, block int, ids array<{vectors.schema['id'].dataType.simpleString()}>, values binary")


def block_distances(values: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centroids within these columns."""
    total = np.zeros((len(values), len(centroids)), np.int64)
    for column, centers in zip(values.T.astype(np.int64), centroids.T):
        total += (column[:, None] - centers) ** 2
    return total


def matrix(values: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(values, "<i4").reshape(-1, columns)


def assign(blocks: DataFrame, slices: list[np.ndarray]) -> DataFrame:
    """Return ``(part, clusters, distances)``: the nearest centroid of each vector; of equally near ones the first."""
    tasks = blocks.sparkSession.sparkContext.defaultParallelism

    def nearest(distances: np.ndarray) -> tuple[list[int], list[int]]:
        return distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()

    whole = (blocks.select("part", "block", "values").rdd
             .map(lambda r: (r.part, block_distances(matrix(r["values"], slices[r.block].shape[1]), slices[r.block])))
             .reduceByKey(np.add, tasks))
    return whole.map(lambda r: (r[0], *nearest(r[1]))).toDF("part long, clusters array<int>, distances array<long>")


def move(blocks: DataFrame, assigned: DataFrame, slices: list[np.ndarray]) -> list[np.ndarray]:
    """The slices of the next centroids: the mean of each cluster, rounded down; empty clusters stay where they are."""

    def sums(row) -> tuple[int, np.ndarray]:
        clusters, k = np.array(row.clusters), len(slices[row.block])
        found = np.zeros((k, 1 + slices[row.block].shape[1]), np.int64)
        np.add.at(found, clusters, np.insert(matrix(row["values"], found.shape[1] - 1).astype(np.int64), 0, 1, axis=1))
        return row.block, found

    def mean(block: int, found: np.ndarray) -> np.ndarray:
        counts = found[:, :1]
        return np.where(counts > 0, found[:, 1:] // np.maximum(counts, 1), slices[block])

    joined = blocks.select("part", "block", "values").join(assigned.select("part", "clusters"), "part")
    moved = joined.rdd.map(sums).reduceByKey(np.add, len(slices)).map(lambda r: (r[0], mean(*r))).collectAsMap()
    return [moved.get(b, own) for b, own in enumerate(slices)]


def cluster_vectors(vectors: DataFrame, id_col: str, vector_col: str, seeds: Column, k: int, dimensions: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Cluster whole-number vectors; return ``(id, cluster, distance)`` and the centroids.

    The first centroids are the ``k`` vectors with the smallest ``seeds``.
    Vectors that are null, of another length, or that hold null or values of
    134 million or more are left out.  Every row counts, repeated ones too.
    With fewer than ``k`` vectors there are fewer clusters.  The centroids,
    ``k`` times ``dimensions`` numbers, pass through the driver.
    """
    bound_batches(vectors.sparkSession)
    vector = F.col(vector_col).cast("array<long>")
    usable = (F.size(vector) == dimensions) & F.forall(vector, lambda x: F.coalesce(x.between(1 - LIMIT, LIMIT - 1), F.lit(False)))
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), vector.alias("vector"), seeds.alias("seed"))
    first = rows.orderBy(F.asc_nulls_last("seed"), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dimensions)
    id_type = rows.schema["id"].dataType.simpleString()
    if not first:
        return vectors.sparkSession.createDataFrame([], f"id {id_type}, cluster int, distance long"), centroids
    blocks = materialize(column_blocks(rows.select("id", "vector"), dimensions, k), "column-blocks")
    slices = [centroids[:, c : c + WIDTH] for c in range(0, dimensions, WIDTH)]
    for _ in range(rounds):
        slices = move(blocks, materialize(assign(blocks, slices), "assigned"), slices)
    found = blocks.where("block = 0").select("part", "ids").join(assign(blocks, slices), "part")
    found = found.select(F.inline(F.arrays_zip("ids", "clusters", "distances"))).toDF("id", "cluster", "distance")
    return materialize(found, "clusters"), np.hstack(slices)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of all embeddings after three rounds, with their inertia and a digest of each centroid."""
    vectors = read_texts(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    seeds = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(vectors.where(finite).withColumn("embedding", scaled(F.col("embedding"), 64.0)),
                                       "vec_id", "embedding", seeds, k=16, dimensions=64, rounds=3)
    names = spark.createDataFrame([(i, ",".join(map(str, c.tolist()))) for i, c in enumerate(centroids)], "cluster int, components string")
    # One row per cluster.
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(names, "cluster")
    totals = totals.withColumn("inertia", F.lit(found.agg(F.sum("distance")).first()[0]).cast("long"))
    return found.join(F.broadcast(totals), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
