"""Quality scores by a vote of the nearest labelled documents in a latent space.

A text is described by its words and pairs of neighbouring words, hashed, and beside them by surface terms: pairs of
neighbouring character classes, and words that repeat.  A bounded sample of labelled documents gives the weights of the
terms, by how few documents have them, and the latent space, a truncated singular value decomposition.
Its vectors are broadcast, and every document is compared with all of them; the nearest vote with their similarity.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import byte_pieces, byte_view, table, word_lists

#: The classifier is fitted on at most so many labelled documents, chosen by a hash of their ids.
LABELLED = 3000
LATENT = 48
NEIGHBOURS = 25
KEEP_FROM = 0.7

#: Character classes of UTF-8 bytes: lower-case and non-ASCII letters, capitals, digits, blanks, line ends, then signs by kind.
_KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:?'\"-()", b"!", b"|", b"#$%&*+=^~", b"<>{}[]\\/_@`"]
_CLASS = np.zeros(256, np.int64)
for _number, _kind in enumerate(_KINDS):
    _CLASS[list(_kind)] = _number
_PAIRS = len(_KINDS) ** 2
_REPEATS = 4
_SURFACE = _PAIRS + _REPEATS
#: Words and word pairs share so many hashed terms, which follow the surface terms.
_WORDS = 1 << 14
TERMS = _SURFACE + _WORDS
#: Words are compared in lower case and without ASCII signs.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def _repeats(text: bytes) -> tuple[float, ...]:
    """Shares of words that equal the word before, or the one before that; that are long; and that were met before."""
    n = same = second = distinct = long = 0
    for words in word_lists(text):
        n += len(words)
        same += sum(map(operator.eq, words, words[1:]))
        second += sum(map(operator.eq, words, words[2:]))
        distinct += len(set(words))
        long += sum(len(word) > 40 for word in words) if len(text) > 40 else 0
    return (same / n, second / n, long / n, max(0.0, 1 - distinct / n - 0.5)) if n else (0.0,) * _REPEATS


def _word_shares(text: bytes) -> np.ndarray:
    """Shares of the hashed words and pairs of neighbouring words."""
    counts, last = np.zeros(_WORDS, np.int64), np.zeros(0, np.int64)
    for words in word_lists(text.translate(_FOLD)):
        hashes = np.fromiter(map(crc32, words), np.int64, len(words))
        chain = np.concatenate([last, hashes])
        pairs = (chain[:-1] * 31 + chain[1:]) * 0x9E3779B1 >> 15
        counts += np.bincount(np.concatenate([hashes, pairs]) % _WORDS, minlength=_WORDS)
        last = chain[-1:]
    return counts / max(1, counts.sum())


def term_shares(column: pa.Array) -> np.ndarray:
    """One row of term shares for each text; a text without words has none."""
    offsets, data = byte_view(column)
    counts = np.zeros(len(column) * _PAIRS)
    classes = len(_KINDS)
    for rows, starts in byte_pieces(offsets, data, 2):
        if len(rows):
            first, last = int(rows[0]), int(rows[-1]) + 1
            pairs = _CLASS[data[starts]] * classes + _CLASS[data[starts + 1]] + (rows - first) * _PAIRS
            counts[first * _PAIRS : last * _PAIRS] += np.bincount(pairs, minlength=(last - first) * _PAIRS)
    counts = counts.reshape(len(column), _PAIRS)
    shares = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    raw = memoryview(data)
    out = np.zeros((len(column), TERMS), np.float32)
    out[:, :_PAIRS] = shares
    for row, a, b in zip(out, offsets, offsets[1:]):
        text = raw[a:b].tobytes()
        row[_PAIRS:_SURFACE] = _repeats(text)
        row[_SURFACE:] = _word_shares(text)
    return np.sqrt(out, out=out)


def _dense(rows: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Rows of term shares from the numbers of their terms and the shares of these."""
    out = np.zeros((len(rows), TERMS), np.float32)
    for row, (terms, shares) in zip(out, rows):
        row[terms] = shares
    return out


@dataclass
class Voters:
    """Labelled documents in the latent space."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, latent: int = LATENT) -> Voters:
        """Fit on the terms of labelled documents, each given as the numbers of its terms and their shares.

        The decomposition is found by subspace iteration, which needs only a few rows in full at a time.
        """
        documents = np.zeros(TERMS)
        for terms, _ in rows:
            documents[terms] += 1
        rarity = (np.log((1 + len(rows)) / (1 + documents)) + 0.5).astype(np.float32)
        voters = cls(rarity, np.zeros((TERMS, 0), np.float32), np.zeros((0, 0), np.float32), labels.astype(np.float32))
        axes = np.random.default_rng(0).standard_normal((TERMS, min(latent + 16, max(1, len(rows))))).astype(np.float32)
        for _ in range(6 if rows else 0):
            product = np.zeros_like(axes)
            for start in range(0, len(rows), 256):
                some = voters.weigh(_dense(rows[start : start + 256]))
                product += some.T @ (some @ axes)
            axes, sizes, _ = np.linalg.svd(product, full_matrices=False)
            axes = axes[:, sizes > 0]
        voters.axes = np.ascontiguousarray(axes[:, :latent])
        vectors = [voters.project(_dense(rows[start : start + 256])) for start in range(0, len(rows), 256)]
        voters.vectors = np.vstack(vectors) if vectors else voters.vectors
        return voters

    def weigh(self, shares: np.ndarray) -> np.ndarray:
        """Terms by rarity; the words of a text, few or many, weigh as much as its surface."""
        weighted = shares * self.rarity
        words = weighted[:, _SURFACE:]
        words /= np.maximum(np.linalg.norm(words, axis=1, keepdims=True), 1e-12)
        return weighted

    def project(self, shares: np.ndarray) -> np.ndarray:
        vectors = self.weigh(shares) @ self.axes
        return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)

    def score(self, shares: np.ndarray, neighbours: int = NEIGHBOURS, block: int = 256) -> np.ndarray:
        """Share of label 1 among the nearest voters by exact cosine, weighted by similarity; zero without terms."""
        out, k = np.zeros(len(shares)), min(neighbours, len(self.labels))
        for start in range(0, len(shares) if k else 0, block):
            some = shares[start : start + block]
            cosines = self.project(some) @ self.vectors.T
            near = np.argpartition(cosines, -k, axis=1)[:, -k:]
            weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(float) ** 8
            out[start : start + block] = (weights * self.labels[near]).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-12)
        return np.clip(out, 0, 1)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = batch.slice(start, 256)
            shares = term_shares(rows["text"])
            terms = [np.flatnonzero(row).astype(np.int16) for row in shares]
            packed = [[x.tobytes() for x in terms], [row[at].tobytes() for row, at in zip(shares, terms)]]
            yield pa.record_batch([rows["label"], *(pa.array(x, pa.binary()) for x in packed)], ["label", "terms", "shares"])


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> Voters:
    """Fit on at most ``labelled`` documents that have a label; ``labels`` holds ``(doc_id, label)``.

    Only the sample's terms, at most two numbers for each hashed term a document, come to the session.  Ids that repeat in ``docs`` may add
    as many rows again; beyond that a hash of the terms decides which rows take part.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").orderBy(F.xxhash64("doc_id"), "label").limit(labelled)
    sample = docs.join(F.broadcast(chosen), "doc_id").select("label", F.coalesce("text", F.lit("")).alias("text"))
    described = sample.mapInArrow(_terms, "label int, terms binary, shares binary")
    rows = described.orderBy(F.xxhash64("terms", "shares"), "label").limit(2 * labelled).collect()
    terms = [(np.frombuffer(row.terms, np.int16), np.frombuffer(row.shares, np.float32)) for row in rows]
    return Voters.fit(terms, np.array([row.label for row in rows]))


def score_texts(docs: DataFrame, voters: Voters, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 (poor) to 1 (good), to every row.

    Null texts and texts without words score 0; equal texts score alike; repeated rows stay; an empty table gives an
    empty result.  A column called ``score`` is replaced.
    """
    others = [f for f in docs.schema if f.name != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                scores = voters.score(term_shares(rows[text]))
                yield pa.record_batch([*(rows[f.name] for f in others), pa.array(scores)], [*(f.name for f in others), "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), "score double"])
    return docs.select(*(F.col(f"`{f.name}`") for f in others)).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the scores on it: one in four, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out()).select("doc_id", F.col("quality").cast("int").alias("label")).distinct()


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, from labels outside the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    voters = fit(docs, training_labels(table(spark, folder, "labels")))
    scored = score_texts(docs, voters)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
