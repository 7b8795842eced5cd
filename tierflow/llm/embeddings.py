"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors at a small angle lie close together on every projection.  A few
projections, cut into cells, place each vector in one bucket of each of
several tables; near vectors share a bucket of some table.  Within a bucket
the vectors are sorted on many further projections.  Each vector in turn is
the query: every vector inside a window centred on it collides with it on
that projection.  Pairs with enough collisions are verified by their exact
cosine.  Widths, cells, tables and the needed count are calibrated for a pair
at the threshold, so that the expected share of such pairs found is at least
``recall``; closer pairs are found more often.

The number of cells per bucket grows with the logarithm of the number of
vectors, which keeps buckets of unrelated vectors small at any size.  Large
buckets are cut into chunks, and every pair of chunks is compared in a task of
its own, so a group of near copies of any size is compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, comb, erf, exp, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.components import connected_components
from tierflow.llm.ragged import positions
from tierflow.llm.storage import bound_batches, materialize, read_texts

#: Vectors of one chunk of a bucket.
CHUNK = 1000
#: Pairs that are verified at a time.
VERIFIED = 1 << 15
#: Unrelated vectors that an average bucket holds.
STRAYS = 0.05
COUNTED = 32
CELL = 2.0


def within(half_width: float, spread: float) -> float:
    """The chance that a normal difference with this spread lies within a half width."""
    return erf(half_width / (spread * sqrt(2)))


def same_cell(spread: float) -> float:
    """The chance that two values with a normal difference share a randomly placed cell."""
    t = CELL / spread
    return within(CELL, spread) - 2 / (sqrt(2 * pi) * t) * (1 - exp(-t * t / 2))


@dataclass
class Projections:
    """Random directions for buckets and for collision counts, and what pairs must reach."""

    cells: np.ndarray
    offsets: np.ndarray
    counted: np.ndarray
    half_width: float
    needed: int

    @classmethod
    def calibrate(cls, n_vectors: int, dimensions: int, cosine: float, recall: float, seed: int) -> Projections:
        random = np.random.default_rng(seed)
        near, far = sqrt(max(2 - 2 * cosine, 1e-6)), sqrt(2)
        per_table = max(1, ceil(log(max(n_vectors, 2) / STRAYS) / -log(same_cell(far))))
        miss = (1 - recall) / 2
        tables = ceil(log(miss) / log(1 - same_cell(near) ** per_table))
        half_width = 1.5 * near
        hit, needed = within(half_width, near), COUNTED
        # The largest count that all but a share ``miss`` of the pairs at the threshold reach.
        while sum(comb(COUNTED, k) * hit**k * (1 - hit) ** (COUNTED - k) for k in range(needed)) > miss:
            needed -= 1
        return cls(random.normal(size=(dimensions, tables * per_table)).reshape(dimensions, tables, per_table),
                   random.uniform(0, CELL, (tables, per_table)), random.normal(size=(dimensions, COUNTED)), half_width, needed)

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """A bucket number for every vector and table."""
        cells = np.floor((np.einsum("nd,dtk->ntk", units, self.cells) + self.offsets) / CELL).astype(np.int64).view(np.uint64)
        key = np.zeros(cells.shape[:2], np.uint64)
        for k in range(cells.shape[2]):
            key = (key ^ cells[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        return key.view(np.int64)

    def collisions(self, units: np.ndarray, bucket: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair, how many of the windows centred on its first vector hold the second."""
        counts = np.zeros(len(a), np.int8)
        for values in (units @ self.counted).T:
            # Buckets are set apart on the line, so one sort serves all of them.
            values = values + bucket * (2 * np.abs(values).max() + 2 * self.half_width)
            order = np.argsort(values)
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            first = np.searchsorted(values[order], values - self.half_width)
            last = np.searchsorted(values[order], values + self.half_width, "right")
            counts += (place[b] >= first[a]) & (place[b] < last[a])
        return counts


def unit_vectors(values: pa.Array) -> np.ndarray:
    """Vectors of length one in double precision."""
    rows = values.flatten().to_numpy().reshape(len(values), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_buckets(units: np.ndarray, copies: np.ndarray, keys: np.ndarray, chunk: np.ndarray, sizes: np.ndarray, tables: np.ndarray,
                 plan: Projections, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the vectors within each bucket; return each one's new links and the first vector it is connected to.

    The buckets lie one after another.  Only pairs with enough collisions are
    verified, and each of them once: a pair that shares a bucket of an
    earlier table was verified there.  If a bucket's rows come from two
    chunks, only pairs across them are compared.
    """
    n, ends = len(units), np.cumsum(sizes)
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    later = ends[bucket] - np.arange(n) - 1
    a, b = np.repeat(np.arange(n), later), positions(np.arange(n) + 1, later)
    across = (chunk[ends - sizes] != chunk[ends - 1])[bucket]
    compared = ~across[a] | (chunk[a] != chunk[b])
    a, b = a[compared], b[compared]
    counted = plan.collisions(units, bucket, a, b) >= plan.needed
    a, b = a[counted], b[counted]
    near = np.zeros(len(a), bool)
    for at in range(0, len(a), VERIFIED):
        i, j = a[at : at + VERIFIED], b[at : at + VERIFIED]
        new = np.flatnonzero((keys[i] == keys[j]).argmax(axis=1) == tables[bucket[i]])
        near[at + new] = np.einsum("nd,nd->n", units[i[new]], units[j[new]]) >= cosine
    a, b = a[near], b[near]
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    root = np.arange(n)
    while True:
        lower = root.copy()
        np.minimum.at(lower, a, root[b])
        np.minimum.at(lower, b, root[a])
        if np.array_equal(lower, root):
            return links.astype(np.int64), root
        root = lower


def is_usable(vector: Column, dimensions: int) -> Column:
    """True for vectors of the given length that hold only finite numbers, not all of them zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (F.size(vector) == dimensions) & finite & F.exists(vector, lambda x: x != 0)


def near_vectors(vectors: DataFrame, id_col: str, vector_col: str, cosine: float = 0.95, recall: float = 0.95, seed: int = 0) -> DataFrame:
    """Return ``(id, n_links, component)``, one row per id.

    ``n_links`` counts the other vectors found at the cosine or above, and
    ``component`` is the smallest id reachable over such links.  Vectors that
    are null, zero, of another length than most, or that hold null or
    non-finite values link with nothing.  Of rows with equal ids the largest
    vector counts.

    Equal vectors take part once, under their smallest id.  Their links to
    each other, and those of others to them, follow from their number.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = materialize(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
                       .groupBy("id").agg(F.max("vector").alias("vector")), "vectors")
    sizes = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    dimensions = sizes["size"]
    rows = rows.select("id", F.when(F.col("id").isNotNull() & is_usable(F.col("vector"), dimensions), F.col("vector")).alias("vector"))
    distinct = materialize(rows.where(F.col("vector").isNotNull()).groupBy("vector")
                           .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    plan = Projections.calibrate(distinct.count(), dimensions, cosine, recall, seed)
    id_type = rows.schema["id"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_vectors(batch.column("vector"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("copies"), pa.array(list(units), pa.list_(pa.float64())),
                 pa.array(list(plan.buckets(units)), pa.list_(pa.int64()))], ["id", "copies", "unit", "keys"])

    placed = materialize(distinct.mapInArrow(place, f"id {id_type}, copies long, unit array<double>, keys array<long>"), "vector-buckets")
    members = placed.select("id", F.posexplode("keys").alias("table", "bucket"))
    shared = members.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    own = F.pmod(F.xxhash64("id"), chunks).cast("int")
    # A chunk meets every chunk of its bucket once, itself included.
    tiles = F.transform(F.sequence(F.lit(0), chunks - 1), lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = (members.join(shared, ["table", "bucket"]).select("id", "table", "bucket", own.alias("chunk"), F.inline(tiles))
             .join(placed, "id")
             .groupBy("table", "bucket", "low", "high")
             .agg(F.sort_array(F.collect_list(F.struct("chunk", "id", "copies", "unit", "keys"))).alias("members"))
             .select("table", "members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            rows, sizes = members.flatten(), np.diff(members.offsets.to_numpy())
            ids, copies, chunk = rows.field("id"), rows.field("copies").to_numpy(), rows.field("chunk").to_numpy()
            units, keys = (rows.field(name).flatten().to_numpy().reshape(len(rows), -1) for name in ("unit", "keys"))
            links, root = link_buckets(units, copies, keys, chunk, sizes, batch.column("table").to_numpy(), plan, cosine)
            linked = pa.array(links > 0)
            yield pa.RecordBatch.from_arrays([ids.filter(linked), ids.take(pa.array(root)).filter(linked), pa.array(links).filter(linked)],
                                             ["id", "near", "n_links"])

    found = materialize(dealt.mapInArrow(link, f"id {id_type}, near {id_type}, n_links long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found, "id", "near").withColumnRenamed("node", "id")
    linked = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    return (rows.join(linked, "vector", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings at a cosine of 0.95."""
    found = near_vectors(read_texts(spark, folder, "embeddings"), "vec_id", "embedding")
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
