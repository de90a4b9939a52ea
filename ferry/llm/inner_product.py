"""Exact top-k by inner product of sparse integer vectors, term at a time.

A block of rows keeps, for each term, the rows that have it and their weights.  For a slab of queries the postings
of one term after the other are added to a dense array of scores, from which the best are picked.  Blocks and slabs
have a bounded number of rows; the best of all blocks are merged by query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.text import table

BLOCK_ROWS = 8192
SLAB_QUERIES = 4096
#: Queries whose scores are held at once while a block is searched.
_AT_ONCE = 32


def finite_vectors(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is there and holds neither null nor non-finite components; repeated rows once."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return df.where(F.col(vector).isNotNull() & sound & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).alias("vector")
    ).distinct()


def in_blocks(rows: DataFrame, queries: Column, block_rows: int, slab_queries: int) -> tuple[DataFrame, DataFrame]:
    """Deal rows into blocks and queries into slabs of bounded size, and pair every slab with every block.

    Returns the rows and the queries with the column ``pair``: a block goes to as many pairs as there are slabs and
    a slab to as many as there are blocks.  Each pair is searched by itself.
    """
    n, asked = rows.agg(F.count(F.lit(1)), F.count(F.when(queries, 1))).first()
    blocks, slabs = max(1, math.ceil(n / block_rows)), max(1, math.ceil(asked / slab_queries))
    dealt = F.xxhash64("vec_id", "vector")
    block, slab = F.pmod(dealt, F.lit(blocks)), F.pmod(dealt, F.lit(slabs))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    return (
        rows.withColumn("_other", every(slabs)).select("vec_id", "vector", (block * slabs + F.col("_other")).alias("pair")),
        rows.where(queries).withColumn("_other", every(blocks)).select("vec_id", "vector", (F.col("_other") * slabs + slab).alias("pair")),
    )


def postings(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each term the rows with a weight other than zero, and their weights."""
    return [(rows := np.flatnonzero(column), column[rows]) for column in np.ascontiguousarray(vectors.T)]


def best_by_term(queries: np.ndarray, lists: list[tuple[np.ndarray, np.ndarray]], n: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and scores of the ``k`` highest inner products of each query; of equal ones the first rows win."""
    scores = np.zeros((n, len(queries)), queries.dtype)
    for term, (rows, weights) in enumerate(lists):
        if queries[:, term].any():
            scores[rows] += weights[:, None] * queries[None, :, term]
    order = scores.T.astype(np.int64) * n + np.arange(n - 1, -1, -1)
    top = np.argpartition(order, n - k, axis=1)[:, n - k :] if k < n else np.tile(np.arange(n), (len(queries), 1))
    return top, np.take_along_axis(scores.T, top, axis=1)


def _search(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    if rows.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
    rows = rows.sort_values("vec_id", kind="stable")
    ids, wanted = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    width = max(rows["vector"].map(len).max(), queries["vector"].map(len).max())
    weights, asked = (_padded(x["vector"], width) for x in (rows, queries))
    highest = int(np.abs(weights).max(initial=0)) * int(np.abs(asked).sum(axis=1).max(initial=0))
    exact = np.int32 if highest < 1 << 31 else np.int64
    weights, asked = weights.astype(exact), asked.astype(exact)
    lists, found = postings(weights), []
    for start in range(0, len(wanted), _AT_ONCE):
        some = slice(start, start + _AT_ONCE)
        top, scores = best_by_term(asked[some], lists, len(ids), min(k + 1, len(ids)))
        found.append(pd.DataFrame({"query_id": np.repeat(wanted[some], top.shape[1]), "vec_id": ids[top].ravel(), "score": scores.ravel()}))
    out = pd.concat(found)
    return out[out["query_id"] != out["vec_id"]]


def _padded(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector
    return out


def ranked(found: DataFrame, k: int, nearest_first: bool = False) -> DataFrame:
    """Merge the best of each block to the best ``k`` of each query, ties by smaller id."""
    score = F.col("score").asc() if nearest_first else F.col("score").desc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(score, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for each query: ``(query_id, rank, vec_id, score)``.

    Components become ``floor(scale * x)``.  ``queries`` marks the rows that ask; a row is no candidate for its own
    id.  Ties go to the smaller id.  Vectors that are null or hold null or non-finite components take no part, a
    row that is repeated counts once, and missing components of shorter vectors count as zero.  Fewer candidates
    than ``k`` are all returned; an empty table gives an empty result.
    """
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    rows, asked = in_blocks(finite_vectors(vectors, vector).withColumn("vector", whole), queries, BLOCK_ROWS, SLAB_QUERIES)
    found = rows.groupBy("pair").cogroup(asked.groupBy("pair")).applyInPandas(
        lambda a, b: _search(a, b, k), "query_id long, vec_id long, score long"
    )
    return ranked(found, k)


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector the 20 others with the highest integer inner product."""
    return top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
