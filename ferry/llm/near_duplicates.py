"""Near-duplicate documents by SimHash, found at the anchor points of a covering code.

Two fingerprints of 64 bits that differ in at most ``distance`` bits differ in at most
``distance // parts`` bits in one of ``parts`` segments.  The values of a segment are covered by a code:
a Hamming code on its lower bits, every value on the rest, so that each value is at most one bit from an anchor.
A fingerprint goes to every anchor within one bit plus that allowance; two that are near enough share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.components import connected_components
from ferry.llm.text import materialise, table, word_lists

SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_BITS = ((np.arange(256)[:, None] >> np.arange(7, -1, -1)) & 1).astype(np.int64)
_COLUMN = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as an unsigned integer; zero for a text without words."""
    counts, total, tail = np.zeros(2048, np.int64), 0, []
    for words in word_lists((text or b"").lower()):
        words = tail + words
        digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle)))), repeat(SEED)))
        if digests:
            counts += np.bincount((np.frombuffer(digests, np.uint8).reshape(-1, 8) + _COLUMN).ravel(), minlength=2048)
            total += len(digests) // 8
        tail = words[-(shingle - 1):] if shingle > 1 else []
    if not total and tail:
        return xxhash.xxh64_intdigest(b" ".join(tail), SEED)
    ones = np.einsum("cv,vb->cb", counts.reshape(8, 256), _BITS).ravel()
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch["text"]), np.uint64, batch.num_rows)
        yield pa.record_batch([batch["id"], pa.array(bits.view(np.int64))], ["id", "bits"])


def with_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, bits)`` for every row; ``bits`` holds the 64 bits as a signed integer."""
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(partial(_fingerprints, shingle=shingle), "id long, bits long")


def covering(width: int, within: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Syndrome columns of the code on ``width`` bits, and by syndrome the changes of at most ``within`` bits that lead to an anchor."""
    checks = (width + 1).bit_length() - 1
    columns = np.array([i + 1 if i + 1 < 1 << checks else 0 for i in range(width)], np.uint64)
    by_syndrome: list[list[int]] = [[] for _ in range(1 << checks)]
    for weight in range(within + 1):
        for flipped in combinations(range(width), weight):
            syndrome = int(np.bitwise_xor.reduce(columns[list(flipped)])) if flipped else 0
            by_syndrome[syndrome].append(sum(1 << i for i in flipped))
    return columns, [np.array(x, np.uint64) for x in by_syndrome]


def _segments(parts: int) -> list[tuple[int, int]]:
    cuts = [64 * i // parts for i in range(parts + 1)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _to_anchors(batches: Iterator[pa.RecordBatch], distance: int, parts: int) -> Iterator[pa.RecordBatch]:
    codes = [(low, width, *covering(width, 1 + distance // parts)) for low, width in _segments(parts)]
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            bits = batch["bits"].slice(start, 4096).to_numpy(zero_copy_only=False).view(np.uint64)
            for part, (low, width, columns, changes) in enumerate(codes):
                value = (bits >> np.uint64(low)) & np.uint64((1 << width) - 1)
                syndrome = np.zeros(len(bits), np.uint64)
                for i, column in enumerate(columns):
                    syndrome ^= ((value >> np.uint64(i)) & np.uint64(1)) * column
                for s in np.unique(syndrome):
                    rows = np.flatnonzero(syndrome == s)
                    anchors = value[rows][:, None] ^ changes[int(s)][None, :]
                    keys = (anchors * np.uint64(parts) + np.uint64(part)).ravel()
                    yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(np.repeat(bits[rows], anchors.shape[1]).view(np.int64))], ["anchor", "bits"])


def _links_at_anchor(bits: np.ndarray, distance: int) -> list[tuple[np.ndarray, int]]:
    """Groups of fingerprints joined by steps of at most ``distance`` bits, each with its smallest member.

    A fingerprint that is reached leaves the set that later ones are compared with, so dense groups take few comparisons.
    """
    if len(bits) <= 256:
        near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= distance
        if np.count_nonzero(near) == len(bits):
            return []
        bits = bits[near.sum(axis=1) > 1]
    found, left = [], bits
    while len(left):
        group, at, left = [left[:1]], 0, left[1:]
        while at < len(group) and len(left):
            for one in group[at]:
                near = np.bitwise_count(left ^ one) <= distance
                if near.any():
                    group.append(left[near])
                    left = left[~near]
            at += 1
        if len(group) > 1:
            members = np.concatenate(group)
            found.append((members, members.view(np.int64).min()))
    return found


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between the fingerprints of each anchor; rows come sorted by anchor."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def links(anchors: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.flatnonzero(np.diff(anchors)) + 1
        starts, ends = np.r_[0, edges], np.r_[edges, len(anchors)]
        out = [x for a, b in zip(starts, ends) if b - a > 1 for x in _links_at_anchor(bits[a:b], distance)]
        if out:
            members = np.concatenate([m.view(np.int64) for m, _ in out])
            roots = np.concatenate([np.full(len(m), r) for m, r in out])
            yield pa.record_batch([pa.array(members[members != roots]), pa.array(roots[members != roots])], ["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch["anchor"].to_numpy()
        held.append((anchors, batch["bits"].to_numpy().view(np.uint64)))
        if anchors[0] == anchors[-1] == held[0][0][-1]:
            continue  # the group may go on in the next batch
        anchors, bits = (np.concatenate(x) for x in zip(*held))
        whole = int(np.searchsorted(anchors, anchors[-1]))
        held = [(anchors[whole:], bits[whole:])]
        if whole:
            yield from links(anchors[:whole], bits[:whole])
    if held:
        yield from links(*(np.concatenate(x) for x in zip(*held)))


def near_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE, parts: int | None = None) -> DataFrame:
    """Links ``(a, b)`` that join all distinct ``bits`` within ``distance`` of each other, directly or by way of others.

    Fewer ``parts`` give more anchors and so shorter comparisons for more copies of each fingerprint:
    3 suits corpora up to some hundred million distinct fingerprints, 2 larger ones.
    """
    parts = parts or distance // 2 + 1
    at_anchors = fingerprints.mapInArrow(partial(_to_anchors, distance=distance, parts=parts), "anchor long, bits long")
    dealt = at_anchors.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(partial(_compare, distance=distance), "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``distance`` bits; the component is the
    smallest id that links lead to, the row's own included.  Equal fingerprints are compared once.  Null and
    empty texts have fingerprint zero and are linked like others; repeated rows stay; rows without an id stay and
    take the component of the rest, or null if none has an id.  An empty table gives an empty result.
    """
    rows = materialise(with_fingerprints(docs, doc_id, text, shingle))
    distinct = materialise(rows.groupBy("bits").agg(F.min("id").alias("least")))
    groups = connected_components(near_links(distinct.select("bits"), distance))
    rooted = distinct.join(groups, distinct["bits"] == groups["node"], "left").select(
        "bits", "least", F.coalesce("component", "bits").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(least, "root").select("bits", "component_id")
    return rows.join(members, "bits").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies that it belongs to."""
    return near_duplicates(table(spark, folder, "documents"))
