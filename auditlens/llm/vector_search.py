"""Nearest neighbours by multi-index hashing of binary codes.

Vectors are centred, rotated and cut to the signs of their components. The
rotation is learned so that signs lose little (iterative quantisation). Codes
are split into substrings, and each substring is an index of its own. If two
codes differ in at most r bits, some substring differs in at most r divided by
the number of substrings, so probing that neighbourhood in every index finds
every code within the radius. What is found is ranked by exact cosine.

Vectors and queries are dealt into blocks of bounded size; a task searches one
block of vectors for one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlens.session import scratch_path

BITS = 64
PART_BITS = 8
SAMPLE = 4_000
TARGET_RECALL = 0.97
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048
NEAR = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)[None, :])


@dataclass
class Codes:
    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes, one byte for each substring."""
        return np.packbits((unit(vectors) - self.mean) @ self.rotation > 0, axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_codes(sample: np.ndarray, k: int = 5, steps: int = 30, seed: int = 1) -> Codes:
    """Rotation from a sample, and the radius that holds its true neighbours with the target recall."""
    rng = np.random.default_rng(seed)
    x = unit(sample)
    mean = x.mean(0)
    size = x.shape[1]
    turns = [np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-BITS // size))]
    for n, turn in enumerate(turns):
        for _ in range(steps):
            u, _, v = np.linalg.svd((x - mean).T @ np.where((x - mean) @ turn > 0, 1.0, -1.0))
            turn = u @ v
        turns[n] = turn
    codes = Codes(mean, np.concatenate(turns, axis=1)[:, :BITS], BITS)
    own, bits = x[: min(len(x), 400)], codes.of(sample)
    near = own @ x.T
    near[np.arange(len(own)), np.arange(len(own))] = -2
    best = np.argsort(-near, axis=1)[:, :k]
    far = np.bitwise_count(bits[: len(own), None] ^ bits[best]).sum(2, dtype=int)
    codes.radius = int(np.quantile(far, TARGET_RECALL)) if len(x) > k else BITS
    return codes


def search_block(codes: Codes, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Of each query: the ids and cosines of its nearest k in the block, ties to the smaller id.

    If fewer than k codes lie within the radius, it grows until there are k or
    all are in.
    """
    bits, wanted = codes.of(vectors), codes.of(queries)
    parts = bits.shape[1]
    index = [np.argsort(bits[:, p], kind="stable") for p in range(parts)]
    cuts = [np.searchsorted(bits[o, p], np.arange(257)) for p, o in enumerate(index)]
    length = np.sqrt((vectors * vectors).sum(1))
    for query_id, query, code in zip(query_ids, queries, wanted):
        radius = codes.radius
        while True:
            seen = np.zeros(len(ids), bool)
            for p in range(parts):
                for value in np.flatnonzero(NEAR[code[p]] <= radius // parts):
                    seen[index[p][cuts[p][value]:cuts[p][value + 1]]] = True
            found = np.flatnonzero(seen)
            found = found[np.bitwise_count(bits[found] ^ code).sum(1, dtype=int) <= radius]
            found = found[ids[found] != query_id]
            if len(found) >= k or radius >= 8 * parts:
                break
            radius += parts
        cosine = (vectors[found] * query).sum(1) / (length[found] * np.sqrt((query * query).sum()))
        best = np.lexsort((ids[found], -cosine))[:k]
        yield query_id, ids[found][best], cosine[best]


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(vec_id, v) of the vectors that can be compared: finite, not zero, and as long as most are."""
    v = F.col(vector).cast("array<double>")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), v.alias("v")).where(
        F.col("v").isNotNull() & F.col("vec_id").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("v", lambda x: x != 0))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("v") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, is_query, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k nearest other vectors of every query row.

    ``is_query`` is a condition on ``vec_id``. Vectors that are null, zero, of
    another length than most, or hold a null or non-finite component take no
    part. Equal vectors are all searched; rows that share an id count once for
    each different vector. No vectors give no rows.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    usable(vectors, key, vector).distinct().write.parquet(path)
    rows = spark.read.parquet(path)
    n = rows.count()
    n_queries = rows.where(is_query).count()
    found = "query_id long, vec_id long, score double"
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, SAMPLE / n)
    drawn = rows.where(F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(1 << 30)) <= int(share * (1 << 30))).orderBy("vec_id", "v").toArrow()
    sample = matrix(drawn["v"]) if len(drawn) else matrix(rows.limit(k).toArrow()["v"])
    codes = spark.sparkContext.broadcast(learn_codes(sample, k))
    blocks, query_blocks = -(-n // BLOCK_VECTORS), -(-n_queries // BLOCK_QUERIES)

    block, part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(query_blocks))
    every = lambda size: F.explode(F.sequence(F.lit(0), F.lit(size - 1)).cast("array<long>"))
    base = rows.select(block.alias("block"), every(query_blocks).alias("part"), "vec_id", "v")
    asked = rows.where(is_query).select(every(blocks).alias("block"), part.alias("part"), "vec_id", "v")

    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        hits = list(search_block(codes.value, vectors["vec_id"].to_numpy(), matrix(vectors["v"]),
                                 queries["vec_id"].to_numpy(), matrix(queries["v"]), k))
        return pa.table({"query_id": np.repeat([q for q, _, _ in hits], [len(i) for _, i, _ in hits]).astype(np.int64),
                         "vec_id": np.concatenate([i for _, i, _ in hits]), "score": np.concatenate([s for _, _, s in hits])})

    near = base.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
