"""Compression of vectors to short codes by product quantisation, with dual-tree Lloyd rounds.

Vectors become integers and are cut into equal parts; every part position has a codebook of its own.  In each block of
rows one tree stands over the parts and one over the codebook's entries.  Both are descended together: a pair of nodes
is dropped once another entry is certain to be nearer to all parts of the node, and a node with one entry left is
assigned whole, from its cached sum.  Leaves with several entries left compare integers, so the result is exact and does
not depend on how rows are dealt into blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Rows under one tree, and parts in one of its leaves.
BLOCK_ROWS = 4096
LEAF = 8
#: Components of the scaled integers must stay within this bound, so that sums and squared distances fit 64 bits.
LARGEST = 1 << 27


@dataclass
class Tree:
    """Balanced trees over the points of several part positions, level by level from the root.

    ``order`` holds each position's point numbers in leaf order; every level holds for each node the bounds of its
    box, the sum of its points and their number.
    """

    order: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]
    sizes: list[np.ndarray]


def grow(points: np.ndarray, leaf: int) -> Tree:
    """Trees over ``points`` (position, point, component), halved at the middle of the widest side.

    Missing places in the last leaves are filled with copies of the first point, which count nothing.
    """
    positions, n, width = points.shape
    depth = max(0, int(np.ceil(np.log2(max(1, n) / leaf))))
    places = leaf << depth if depth else n
    order = np.zeros((positions, places), np.int64)
    order[:, :n] = np.arange(n)
    real = np.arange(places) < n
    filled = np.concatenate([points, np.repeat(points[:, :1], places - n, axis=1)], axis=1)
    order[:, n:] = np.arange(n, places)
    at = np.arange(positions)[:, None]
    for level in range(depth):
        nodes = filled[at, order].reshape(positions, 1 << level, -1, width)
        side = np.argmax(nodes.max(axis=2) - nodes.min(axis=2), axis=2)
        value = np.take_along_axis(nodes, side[:, :, None, None], axis=3)[..., 0]
        half = np.argpartition(value, value.shape[2] // 2, axis=2)
        order = np.take_along_axis(order.reshape(half.shape), half, axis=2).reshape(positions, places)
    sorted_points, counted = filled[at, order], real[order]
    tree = Tree(np.where(counted, order, -1), [], [], [], [])
    for level in range(depth + 1):
        nodes = sorted_points.reshape(positions, 1 << level, -1, width)
        inside = counted.reshape(positions, 1 << level, -1)
        tree.low.append(nodes.min(axis=2))
        tree.high.append(nodes.max(axis=2))
        tree.sums.append((nodes * inside[..., None]).sum(axis=2))
        tree.sizes.append(inside.sum(axis=2))
    return tree


def _certain(node: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Pairs to keep: those whose least distance is not above the smallest greatest distance of the same node.

    ``node`` is sorted and numbers the node of every pair.
    """
    starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    best = np.minimum.reduceat(high, starts)
    return low <= np.repeat(best, np.diff(np.r_[starts, len(node)]))


def _bounds(a_low: np.ndarray, a_high: np.ndarray, b_low: np.ndarray, b_high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance between the points of two boxes."""
    apart = np.maximum(np.maximum(a_low - b_high, b_low - a_high), 0)
    across = np.maximum(a_high - b_low, b_high - a_low)
    return (apart * apart).sum(axis=1), (across * across).sum(axis=1)


@dataclass
class Assignment:
    """Nearest entry of every part, with sums and counts of the parts of each entry."""

    codes: np.ndarray
    sums: np.ndarray
    counts: np.ndarray


def assign(points: np.ndarray, codebooks: np.ndarray, leaf: int = LEAF) -> Assignment:
    """Assign ``points`` (position, point, component) to the nearest of ``codebooks`` (position, entry, component).

    Distances are squared Euclidean ones in integers; of equally near entries the lowest takes the part.
    """
    positions, n, width = points.shape
    entries = codebooks.shape[1]
    out = Assignment(
        np.zeros((positions, n), np.int64), np.zeros((positions, entries, width), np.int64), np.zeros((positions, entries), np.int64)
    )
    if not n:
        return out
    parts, books = grow(points, leaf), grow(codebooks, 1)
    deepest, entry_depth = len(parts.low) - 1, len(books.low) - 1
    position = np.arange(positions)
    node, group = np.zeros(positions, np.int64), np.zeros(positions, np.int64)
    level = entry_level = 0
    while True:
        low, high = _bounds(
            parts.low[level][position, node], parts.high[level][position, node],
            books.low[entry_level][position, group], books.high[entry_level][position, group],
        )
        keep = _certain(position * (1 << level) + node, low, high)
        position, node, group = position[keep], node[keep], group[keep]
        if entry_level == entry_depth:
            entry = books.order[position, group]
            position, node, group, entry = (x[entry >= 0] for x in (position, node, group, entry))
            place = position * (1 << level) + node
            first = np.r_[True, place[1:] != place[:-1]]
            alone = first & np.r_[first[1:], True]
            _assign_nodes(out, parts, level, position[alone], node[alone], entry[alone])
            position, node, group = position[~alone], node[~alone], group[~alone]
            if level == deepest or not len(node):
                break
        position, node, group, level, entry_level = _children(position, node, group, level, entry_level, deepest, entry_depth)
    if len(node):
        _compare_leaves(out, points, codebooks, parts, position, node, books.order[position, group])
    return out


def _children(position, node, group, level, entry_level, deepest, entry_depth):
    """All pairs of the children of both nodes; a tree that has ended keeps its nodes.  Pairs stay sorted by node."""
    if level < deepest:
        place = position << level | node
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        sizes = np.diff(np.r_[starts, len(place)])
        turn = np.repeat(starts, sizes * 2) + _runs(np.repeat(sizes, 2))
        side = np.repeat(np.tile([0, 1], len(sizes)), np.repeat(sizes, 2))
        position, node, group, level = position[turn], node[turn] * 2 + side, group[turn], level + 1
    if entry_level < entry_depth:
        position, node = np.repeat(position, 2), np.repeat(node, 2)
        group = np.repeat(group * 2, 2) + np.tile([0, 1], len(group))
        entry_level += 1
    return position, node, group, level, entry_level


def _runs(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... up to each size in turn."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)


def _assign_nodes(out: Assignment, parts: Tree, level: int, position: np.ndarray, node: np.ndarray, entry: np.ndarray) -> None:
    """Give whole nodes to their only entry, adding the sums that the tree keeps."""
    np.add.at(out.sums, (position, entry), parts.sums[level][position, node])
    np.add.at(out.counts, (position, entry), parts.sizes[level][position, node])
    size = parts.order.shape[1] >> level
    members = parts.order.reshape(len(parts.order), -1, size)[position, node]
    real = members >= 0
    out.codes[np.broadcast_to(position[:, None], members.shape)[real], members[real]] = np.broadcast_to(entry[:, None], members.shape)[real]


def _compare_leaves(out: Assignment, points, codebooks, parts: Tree, position, node, entry) -> None:
    """Compare every part of the uncertain leaves with the entries left for its leaf."""
    by_entry = np.lexsort([entry, node, position])
    position, node, entry = position[by_entry], node[by_entry], entry[by_entry]
    size = parts.order.shape[1] >> (len(parts.low) - 1)
    members = parts.order.reshape(len(parts.order), -1, size)[position, node]
    away = points[position[:, None], members] - codebooks[position, entry][:, None, :]
    distance = (away * away).sum(axis=2)
    place = position * (1 << len(parts.low)) + node
    starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    best = np.minimum.reduceat(distance, starts, axis=0)
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(place)]))
    nearest = np.minimum.reduceat(np.where(distance == best[group], entry[:, None], codebooks.shape[1]), starts, axis=0)
    members, position = members[starts], np.broadcast_to(position[starts][:, None], members[starts].shape)
    real = members >= 0
    position, members, nearest = position[real], members[real], nearest[real]
    out.codes[position, members] = nearest
    np.add.at(out.sums, (position, nearest), points[position, members])
    np.add.at(out.counts, (position, nearest), 1)


def _points(column: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """Scaled integer parts (position, row, component) of a column of vectors; missing components are zero."""
    rows = np.zeros((len(column), parts * width))
    sizes = np.diff(column.offsets.to_numpy())
    rows[np.repeat(np.arange(len(column)), sizes), _runs(sizes)] = column.flatten().to_numpy(zero_copy_only=False)
    whole = np.floor(rows * scale)
    if np.abs(whole).max(initial=0) > LARGEST:
        raise ValueError(f"a vector holds a component beyond {LARGEST / scale:g}")
    return np.ascontiguousarray(whole.astype(np.int64).reshape(len(column), parts, width).transpose(1, 0, 2))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


@dataclass
class VectorCodes:
    """Codebooks (position, entry, component) in scaled integers."""

    codebooks: np.ndarray
    scale: int = SCALE

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by position, entry and component."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def sound_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is there and holds neither null nor non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return df.where(F.col(vector).isNotNull() & finite)


def fit(
    df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> VectorCodes:
    """Codebooks for the vectors of ``df`` after ``rounds`` passes over all of them.

    Codebooks start as the parts of the vectors with the smallest ids (of rows with one id the smallest vector).  Each
    round replaces an entry by the mean of its parts, rounded down; an entry without parts stays.  Rows without a
    sound vector take no part and repeated rows count each.  Vectors are cut by the longest one; missing components
    count as zero.  A table without vectors has codebooks without entries.  Only sums per entry come to the session.
    """
    rows = sound_vectors(df, vector).select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("vector").alias("vector")).orderBy("vec_id").limit(entries).collect()
    codebooks = _points(pa.array([r.vector for r in first], pa.list_(pa.float64())), parts, width, scale)

    for _ in range(rounds if len(first) else 0):
        sent = codebooks

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, count = np.zeros(sent.shape, np.int64), np.zeros(sent.shape[:2], np.int64)
            for batch in _blocks(batches):
                found = assign(_points(batch["vector"], parts, width, scale), sent)
                total, count = total + found.sums, count + found.counts
            used = np.flatnonzero(count.ravel())
            values = [total.reshape(-1, width)[used, i] for i in range(width)]
            yield pa.record_batch([pa.array(x) for x in (used, count.ravel()[used], *values)], ["entry", "n", *(f"s{i}" for i in range(width))])

        names = [f"s{i}" for i in range(width)]
        schema = ", ".join(f"{name} long" for name in ("entry", "n", *names))
        merged = rows.select("vector").mapInArrow(sums, schema).groupBy("entry").agg(*(F.sum(x).alias(x) for x in ("n", *names))).collect()
        codebooks = sent.copy()
        for row in merged:
            codebooks.reshape(-1, width)[row.entry] = [row[name] // row.n for name in names]
    return VectorCodes(codebooks, scale)


def encode(df: DataFrame, codes: VectorCodes, vector: str = "embedding") -> DataFrame:
    """Add ``code`` (two hexadecimal digits for each part's entry) and ``error`` (squared distances, summed over parts).

    Rows without a sound vector are left out; ``vector`` goes, as do columns called ``code`` or ``error``.
    """
    parts, _, width = codes.codebooks.shape
    kept = [f for f in df.schema if f.name not in (vector, "code", "error")]
    rows = sound_vectors(df, vector).select(*(F.col(f"`{f.name}`") for f in kept), F.col(vector).cast("array<double>").alias(vector))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            points = _points(batch[vector], parts, width, codes.scale)
            found = assign(points, codes.codebooks).codes
            away = points - codes.codebooks[np.arange(parts)[:, None], found]
            text = found.T.astype(np.uint8).tobytes().hex()
            written = [text[i : i + 2 * parts] for i in range(0, len(text), 2 * parts)]
            yield pa.record_batch(
                [*(batch[f.name] for f in kept), pa.array(written, pa.string()), pa.array((away * away).sum(axis=(0, 2)))],
                [*(f.name for f in kept), "code", "error"],
            )

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "code string", "error long"])
    return rows.mapInArrow(run, schema)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error of all vectors with its label, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    codes = fit(vectors)
    coded = encode(vectors, codes)
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.digest()).alias("codebooks_sha256")
    )
