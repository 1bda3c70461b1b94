"""Cluster vectors by nearest centroid (Lloyd's algorithm), with the work split by dimension.

Vectors are cut into blocks of some rows and some columns.  In each round the tasks of a column block work out exact
partial distances to their slice of the centroids; adding the blocks of the same rows gives whole distances and the
nearest centroid.  That goes back to the column blocks, and each updates its own slice.  Blocks are shuffled once, before
the first round, and stay where they are; only distances and cluster numbers move.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aistrail.operators.joins import join_small
from aistrail.sources.tables import stored

DIMENSIONS = 64
CLUSTERS = 8
ROUNDS = 10
STEPS_PER_UNIT = 1024
SEED = 3
LARGEST = 2.0**17  # whole-number distances then fit 64 bits
BLOCK_ROWS, BLOCK_COLUMNS = 4096, 32


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``vec_id`` and ``vector``, in whole steps of 1/1024, for every complete vector of finite numbers."""
    usable = (F.size("embedding") == dimensions) & F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) <= F.lit(LARGEST)))  # not true for NaN, the largest of all
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS_PER_UNIT).cast("int"))
    return vectors.where(usable).select("vec_id", steps.alias("vector"))


def column_blocks(vectors: DataFrame) -> DataFrame:
    """The vectors cut into ``numbers``, a matrix for each ``rows`` (a number) and ``columns``; the first has the ids."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                ids, vectors = batch.slice(start, BLOCK_ROWS).columns
                matrix = vectors.flatten().to_numpy().reshape(len(ids), -1)
                slices = [matrix[:, at : at + BLOCK_COLUMNS].tobytes() for at in range(0, matrix.shape[1], BLOCK_COLUMNS)]
                first = pa.ListArray.from_arrays([0, len(ids)], ids)
                id_lists = pa.concat_arrays([first, pa.nulls(len(slices) - 1, first.type)])
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(number, len(slices)), pa.array(range(len(slices)), pa.int32()), pa.array(slices), id_lists],
                    names=["rows", "columns", "numbers", "ids"])
                number += 1

    return vectors.mapInArrow(cut, f"rows long, columns int, numbers binary, ids array<{id_type}>")


def squared_distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row to every centroid."""
    return np.stack([((block - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1)


def sums_and_counts(block: np.ndarray, nearest: np.ndarray, clusters: int) -> np.ndarray:
    """For each cluster the sum of its rows, followed by their number."""
    held = (nearest == np.arange(clusters)[:, None]).astype(np.int64)
    return np.column_stack((held @ block, held.sum(axis=1)))


def moved(slice_: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The centroids' slice after a round: the mean of their vectors rounded down, or the old place if they have none."""
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), slice_)


def whole_distances(blocks: RDD, slices: dict[int, np.ndarray], parts: int) -> RDD:
    """The distances of each group of rows to all centroids, added up over the column blocks."""

    def partial(item: tuple) -> tuple:
        (rows, columns), block = item
        return rows, squared_distances(block.astype(np.int64), slices[columns])

    return blocks.map(partial).reduceByKey(np.add, parts)


def updated_slices(blocks: RDD, slices: dict[int, np.ndarray], parts: int) -> dict[int, np.ndarray]:
    """One round: assign all vectors, then let every column block move its slice of the centroids."""
    every = list(slices)
    nearest = whole_distances(blocks, slices, parts).mapValues(lambda distances: distances.argmin(axis=1).astype(np.uint16))
    sent = nearest.flatMap(lambda item: [((item[0], columns), item[1]) for columns in every]).partitionBy(parts)

    def summed(item: tuple) -> tuple:
        (_, columns), (block, nearest) = item
        return columns, sums_and_counts(block.astype(np.int64), nearest, len(slices[columns]))

    sums = blocks.join(sent, parts).map(summed).reduceByKey(np.add, len(every))
    return slices | sums.map(lambda item: (item[0], moved(slices[item[0]], item[1]))).collectAsMap()


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    dimensions: int = DIMENSIONS) -> DataFrame:
    """The cluster of every vector, its squared distance to the centroid, and the sums of these distances.

    ``vectors`` has ``vec_id`` and ``embedding``.  Numbers are taken in whole steps of 1/1024, so sums are exact and the
    result does not depend on how Spark deals out the work.  The first centroids are the vectors whose ids hash lowest
    with the ``seed``; of equally near centroids the first wins, and one without vectors stays where it is.  With fewer
    vectors than ``clusters`` each starts as a centroid.  Vectors that are null, of another length, or hold a null, a
    number that is not finite or one above 131,072 are left out.  Repeated rows count each time.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.where("vec_id IS NOT NULL").orderBy(draw, "vector").limit(clusters).collect()  # a few rows
    schema = f"vec_id {whole.schema['vec_id'].dataType.simpleString()}, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    start = np.array([row["vector"] for row in first], np.int64)
    slices = {at // BLOCK_COLUMNS: start[:, at : at + BLOCK_COLUMNS] for at in range(0, dimensions, BLOCK_COLUMNS)}
    widths = {columns: slice_.shape[1] for columns, slice_ in slices.items()}

    cut = stored(column_blocks(whole), "vector-blocks")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def as_matrix(row) -> tuple:
        return (row["rows"], row["columns"]), np.frombuffer(row["numbers"], np.int32).reshape(-1, widths[row["columns"]])

    blocks = cut.select("rows", "columns", "numbers").rdd.map(as_matrix).partitionBy(parts)
    for _ in range(rounds):
        slices = updated_slices(blocks, slices, parts)

    def packed(item: tuple) -> tuple:
        rows, distances = item
        return rows, distances.argmin(axis=1).astype(np.int32).tobytes(), distances.min(axis=1).tobytes()

    assigned = spark.createDataFrame(whole_distances(blocks, slices, parts).map(packed), "rows long, cluster binary, distance binary")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cluster, distance in zip(*batch.columns):
                columns = [ids.values, pa.array(np.frombuffer(cluster.as_py(), np.int32)), pa.array(np.frombuffer(distance.as_py(), np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "cluster", "distance"])

    ids = cut.where("columns = 0").select("rows", "ids")
    found = stored(ids.join(assigned, "rows").select("ids", "cluster", "distance").mapInArrow(unpack, schema), "clusters")
    centroids = np.concatenate([slices[columns] for columns in sorted(slices)], axis=1)
    digests = [(n, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for n, row in enumerate(centroids.tolist())]
    by_cluster = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = found.agg(F.sum("distance")).first()[0]
    facts = by_cluster.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return join_small(found, facts, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of the ``embeddings`` table."""
    return cluster_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
