"""Exact nearest neighbours by products of quantised blocks."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltlake.llm.storage import stored

BLOCK = 4096
NEIGHBOURS = 10


def _blocks(size: int):
    """Packs rows of (``vec_id``, ``embedding``) into one row per ``size`` vectors
    of the same dimension."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = defaultdict(list)

        def row(dimension: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(dimension), strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([dimension], pa.int32()), pa.array([np.array(ids, np.int64).tobytes()]),
                 pa.array([np.stack(vectors).astype(np.float64).tobytes()])],
                ["dimension", "ids", "vectors"])

        for batch in batches:
            for vec_id, vector in zip(batch.column("vec_id"), batch.column("embedding"), strict=True):
                values = vector.values.to_numpy(zero_copy_only=False)
                waiting[len(values)].append((vec_id.as_py(), values))
                if len(waiting[len(values)]) == size:
                    yield row(len(values))
        for dimension in list(waiting):
            yield row(dimension)
    return pack


class Quantised:
    """Vectors as int8 codes with a scale each, and how far the codes are off."""

    def __init__(self, ids: bytes, vectors: bytes, dimension: int):
        self.ids = np.frombuffer(ids, np.int64)
        self.exact = np.frombuffer(vectors, np.float64).reshape(-1, dimension)
        self.scale = np.abs(self.exact).max(axis=1) / 127
        self.codes = np.rint(self.exact / self.scale[:, None]).astype(np.int8)
        coded = self.codes * self.scale[:, None]
        self.error = np.sqrt(((self.exact - coded) ** 2).sum(axis=1))
        self.squares = (coded**2).sum(axis=1)


def nearest(queries: Quantised, others: Quantised, k: int) -> Iterator[list[tuple[float, int]]]:
    """For each query its ``k`` nearest of the others, as (distance, id).

    A tile of code products gives every distance up to the quantisation errors
    of its two vectors. Only what may be among the nearest is computed in full.
    """
    kind = np.float32 if queries.codes.shape[1] <= 1000 else np.float64  # exact for int8 products
    products = queries.codes.astype(kind) @ others.codes.astype(kind).T
    squares = (queries.squares[:, None] + others.squares
               - 2 * products * queries.scale[:, None] * others.scale)
    coded = np.sqrt(np.maximum(squares, 0))
    rounding = 1e-6 * np.sqrt(queries.squares[:, None] + others.squares)
    off = queries.error[:, None] + others.error + rounding
    same = queries.ids[:, None] == others.ids
    most = np.where(same, np.inf, coded + off)
    bound = np.partition(most, k - 1, axis=1)[:, k - 1] if most.shape[1] > k else np.full(len(most), np.inf)
    near = (coded - off <= bound[:, None]) & ~same
    for row, chosen in enumerate(near):
        at = np.flatnonzero(chosen)
        distance = np.sqrt(((others.exact[at] - queries.exact[row]) ** 2).sum(axis=1))
        yield heapq.nsmallest(k, zip(distance.tolist(), others.ids[at].tolist(), strict=True))


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, queries, best = None, None, []

        def found() -> pa.RecordBatch:
            rows = [(q, d, v) for q, heap in zip(queries.ids.tolist(), best, strict=True) for d, v in heap]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.float64()),
                 pa.array(columns[2], pa.int64())], ["query_id", "score", "vec_id"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["query_ids"] != block:
                    if queries is not None:
                        yield found()
                    block = row["query_ids"]
                    queries = Quantised(block, row["query_vectors"], row["dimension"])
                    best = [[] for _ in queries.ids]
                others = Quantised(row["ids"], row["vectors"], row["dimension"])
                best = [heapq.nsmallest(k, heapq.merge(old, new)) for old, new
                        in zip(best, nearest(queries, others, k), strict=True)]
        if queries is not None:
            yield found()
    return search


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` without vectors that are null, empty, zero
    or hold a null or non-finite value. An id that repeats has one vector, the
    smallest in the order of arrays; rows without an id are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return (vectors.select("vec_id", "embedding").where("vec_id is not null").where(finite)
            .where(F.exists("embedding", lambda x: x != 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding")))


def find_nearest(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS,
                 block: int = BLOCK) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` vectors with the
    smallest Euclidean distance to each query, itself left out.

    Both tables have ``vec_id`` and ``embedding`` as ``usable_vectors`` gives
    them. Ties go to the smaller ``vec_id``; with fewer others, all are
    returned. Vectors of another dimension are not compared. Empty tables give
    an empty result.
    """
    form = "dimension int, ids binary, vectors binary"
    others = stored(vectors.mapInArrow(_blocks(block), form))
    asked = stored(queries.repartition(-(-queries.count() // block) or 1).mapInArrow(_blocks(block), form))
    stripes = max(1, others.count() // 4)
    striped = others.withColumn("stripe", F.pmod(F.xxhash64("ids"), F.lit(stripes)).cast("int"))
    each = asked.select("dimension", F.col("ids").alias("query_ids"),
                        F.col("vectors").alias("query_vectors"),
                        F.explode(F.sequence(F.lit(0), F.lit(stripes - 1))).alias("stripe"))
    found = (each.join(striped, ["stripe", "dimension"])
             .select("dimension", "query_ids", "query_vectors", "ids", "vectors")
             .mapInArrow(_search(k), "query_id long, score double, vec_id long"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = stored(usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet")))
    return find_nearest(vectors.where("vec_id % 100 = 0"), vectors)
