"""Approximate nearest neighbours by counting collisions on single projections.

A block of vectors is projected on random lines, and each line keeps its vectors sorted.  A query looks at a window
around its own projection on every line; a vector inside the window collides with it.  Windows widen step by step,
which stands for hashing anew with wider buckets, and a vector that has collided on enough lines is verified by its
exact distance.  The search of a block ends when ``k`` verified vectors lie within the radius that the windows stand
for.  Every vector is in the index of its block; the best of all blocks are merged by query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.inner_product import finite_vectors, in_blocks, ranked
from ferry.llm.text import table

BLOCK_ROWS = 16384
SLAB_QUERIES = 4096
LINES = 64
#: Share of the lines on which a vector must collide to be verified.
THRESHOLD = 0.6
#: Windows reach this many radii to each side; each step widens the radius by GROWTH.
REACH = 1.0
GROWTH = 1.2


class CollisionIndex:
    """Sorted projections of one block of vectors, in double precision."""

    def __init__(self, vectors: np.ndarray, lines: int = LINES, seed: int = 42):
        self._vectors = vectors
        self._lines = np.random.default_rng(seed).standard_normal((vectors.shape[1], lines))
        projected = (vectors @ self._lines).T
        self._order = np.argsort(projected, axis=1, kind="stable").astype(np.int32)
        self._sorted = np.take_along_axis(projected, self._order, axis=1)
        spread = np.sqrt(np.var(vectors, axis=0).sum())
        self._first = spread / 2 or 1.0

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and Euclidean distances of all vectors verified until ``k`` of them were near enough."""
        n, lines = len(self._vectors), len(self._order)
        needed = int(np.ceil(THRESHOLD * lines))
        centre = query @ self._lines
        low = np.array([np.searchsorted(line, x) for line, x in zip(self._sorted, centre)])
        high, counts = low.copy(), np.zeros(n, np.int32)
        verified, distances, radius = np.zeros(0, np.int64), np.zeros(0), self._first
        while True:
            ring = []
            for i, (line, order, x) in enumerate(zip(self._sorted, self._order, centre)):
                a, b = np.searchsorted(line, (x - REACH * radius, x + REACH * radius))
                a, b = min(a, low[i]), max(b, high[i])
                ring += [order[a : low[i]], order[high[i] : b]]
                low[i], high[i] = a, b
            before = counts >= needed
            counts += np.bincount(np.concatenate(ring), minlength=n).astype(np.int32)
            fresh = np.flatnonzero((counts >= needed) & ~before)
            verified = np.concatenate([verified, fresh])
            distances = np.concatenate([distances, distance(self._vectors[fresh], query)])
            if len(verified) == n or np.count_nonzero(distances <= radius) >= k:
                return verified, distances
            radius *= GROWTH


def distance(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - query).sum(axis=1))


def _search(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    found = [pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})]
    for width, same in rows.groupby(rows["vector"].map(len)):
        ids = same["vec_id"].to_numpy()
        index = CollisionIndex(np.array(same["vector"].tolist(), np.float64))
        for query_id, vector in queries.loc[queries["vector"].map(len) == width, ["vec_id", "vector"]].itertuples(index=False):
            at, far = index.nearest(np.asarray(vector, np.float64), k + 1)
            other = ids[at] != query_id
            best = np.lexsort((ids[at][other], far[other]))[:k]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at][other][best], "score": far[other][best]}))
    return pd.concat(found).astype({"query_id": "int64", "vec_id": "int64"})


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, vector: str = "embedding") -> DataFrame:
    """About the ``k`` nearest rows of each query: ``(query_id, rank, vec_id, score)``, ``score`` the exact distance.

    ``queries`` marks the rows that ask; a row is no candidate for its own id.  Ties go to the smaller id.  Vectors
    that are null, zero or hold null or non-finite components take no part, a row that is repeated counts once, and
    vectors of different lengths never meet.  Fewer candidates than ``k`` are all returned; an empty table gives an
    empty result.
    """
    rows = finite_vectors(vectors, vector).where(F.exists("vector", lambda x: x != 0))
    dealt, asked = in_blocks(rows, queries, BLOCK_ROWS, SLAB_QUERIES)
    found = dealt.groupBy("pair").cogroup(asked.groupBy("pair")).applyInPandas(
        lambda a, b: _search(a, b, k), "query_id long, vec_id long, score double"
    )
    return ranked(found, k, nearest_first=True)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector the 10 nearest others."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
