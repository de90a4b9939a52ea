"""Scores texts by how likely a language model learned from the corpus finds them.

The model is a small causal self-attention network over subword ids, see :mod:`ferry.llm.attention`.  How often each
subword follows each other one is counted over all training texts; on top of that the network is trained in rounds.  In
each round trainers on separate shares of the texts start from the same weights, and their results are averaged.
Beside the model's score every text gets a base score from the corpus-wide frequencies of its words.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.attention import STEP, Network
from ferry.llm.text import stored, table, word_lists
from ferry.llm.tokens import RANKS, ByteBPE, read_ranks

#: The model's subwords: the first ranks of the vocabulary, which are a complete vocabulary of their own.
SUBWORDS = 1024
#: A training step takes more windows in larger corpora, up to ``LARGEST`` times as many: it costs less a subword then,
#: and enough steps remain.  It is one more time as large for every ``SMALL`` subwords.
LARGEST, SMALL = 4, 1 << 22
ROUNDS = 4
RATE = 0.01
#: A trainer gets about this many subwords, so their number grows with the corpus.
TRAINER_SUBWORDS = 1 << 24
#: The most frequent words, up to this many and this length, are looked up by every task; all others are joined.
FREQUENT, FREQUENT_LENGTH = 1 << 18, 64
#: A task holds the counts of this many distinct words before it hands them on, and the subwords of so many parts of texts.
HELD_WORDS, HELD_PARTS = 1 << 16, 1 << 18


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in batch["_text"]:
            for words in word_lists((text.as_py() or "").encode().lower()):
                counts.update(words)
            if len(counts) > HELD_WORDS:
                yield flush()
    yield flush()


def _describe(batches: Iterator[pa.RecordBatch], pieces: list[bytes], frequent) -> Iterator[pa.RecordBatch]:
    """Subword ids of every text, its words, the count and score of the frequent ones, and the others one by one."""
    coder, known = ByteBPE(pieces, cached=HELD_PARTS), frequent.value
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = batch.slice(start, 500)
            ids, sizes, found, scores, rare, ends = [], [], [], [], [], [0]
            for text in rows["_text"]:
                raw = (text.as_py() or "").encode().lower()
                ids.append(np.frombuffer(coder.encode(raw.decode()), "<u4").astype("<u2").tobytes())
                n, met, total = 0, 0, 0.0
                for words in word_lists(raw):
                    chances = np.fromiter(map(known.get, words, repeat(math.nan)), float, len(words))
                    missing = np.isnan(chances)
                    rare += compress(words, missing.tolist())
                    n, met, total = n + len(words), met + len(words) - int(missing.sum()), total + float(np.nansum(chances))
                sizes.append(n)
                found.append(met)
                scores.append(total)
                ends.append(len(rare))
            others = [name for name in rows.schema.names if name != "_text"]
            yield pa.record_batch(
                [*(rows[name] for name in others), pa.array(ids, pa.binary()), pa.array(sizes, pa.int64()), pa.array(found, pa.int64()),
                 pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.binary()))],
                [*others, "_ids", "_words", "_found", "_frequent", "_rare"],
            )


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(ids, "<u2").astype(np.int64) for ids in batch["_ids"].to_pylist()]


def _pairs(texts: DataFrame, subwords: int) -> np.ndarray:
    """How often each subword follows each other one; the last number stands for the ends of a text."""
    size = subwords + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                chain = np.concatenate([np.array([subwords]), *(np.append(ids, subwords) for ids in _texts(batch.slice(start, 500)))])
                counts += np.bincount(chain[:-1] * size + chain[1:], minlength=size * size)
        pair = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(pair), pa.array(counts[pair])], ["pair", "n"])

    merged = texts.select("_ids").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[merged["pair"].to_numpy()] = merged["n"].to_numpy()
    return out.reshape(size, size)


def _train_round(texts: DataFrame, network: Network, trainers: int, rate: float, step: int) -> None:
    """Train copies of the network on shares of the texts and take the mean of their weights, by subwords trained on."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy = network.copy()
        some = (_texts(batch.slice(start, 200)) for batch in batches for start in range(0, batch.num_rows, 200))
        trained = copy.train(some, rate, step)
        if trained:
            weights = np.concatenate([x.ravel() for x in copy.weights.values()]).astype(float)
            yield pa.record_batch(
                [pa.array(np.arange(len(weights))), pa.array(weights * trained), pa.array(np.full(len(weights), trained))], ["place", "value", "trained"]
            )

    results = texts.select("_ids").coalesce(trainers).mapInArrow(train, "place long, value double, trained long")
    means = results.groupBy("place").agg((F.sum("value") / F.sum("trained")).alias("value")).toArrow()
    if means.num_rows:
        values = np.zeros(means.num_rows, np.float32)
        values[means["place"].to_numpy()] = means["value"].to_numpy()
        start = 0
        for name, weight in network.weights.items():
            network.weights[name] = values[start : start + weight.size].reshape(weight.shape)
            start += weight.size


def learn(texts: DataFrame, subwords: int) -> Network:
    """A network learned from every window of all rows of ``texts``, which hold subword ids and a number for each row."""
    follows = _pairs(texts, subwords)
    network = Network(follows)
    trainers = max(1, math.ceil(follows.sum() / TRAINER_SUBWORDS))
    step = STEP * int(min(LARGEST, max(1, follows.sum() // SMALL)))
    for turn in range(ROUNDS):
        share = F.pmod(F.xxhash64("_row"), F.lit(ROUNDS)) == turn
        _train_round(texts.where(share), network, trainers, RATE / (1 + turn), step)
    return network


def _score(texts: DataFrame, network: Network) -> DataFrame:
    kept = [f for f in texts.schema if f.name != "_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                yield pa.record_batch([*(rows[f.name] for f in kept), pa.array(network.score(_texts(rows)))], [*(f.name for f in kept), "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "score double"])
    return texts.mapInArrow(run, schema)


NEW = ("n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_texts(docs: DataFrame, learn_from: Column, text: str = "text", ranks: str | None = None, subwords: int = SUBWORDS) -> DataFrame:
    """Log10 probabilities of every text, by the model and by word frequencies, learned from the rows of ``learn_from``.

    Texts are taken with A-Z in lower case.  Their tokens are words and one end.  New columns: ``n_tokens``;
    ``n_known``, tokens met in training; ``train_tokens``, all tokens of training; ``base_score``, the sum over tokens
    of their smoothed frequency; and ``score``, the model's for the whole text with its end.  Other columns stay unless
    they have one of these names; the text column goes.  A null text is scored like an empty one, repeated rows count
    each, and an empty table gives an empty result.  Without training texts all tokens are equally likely.

    ``ranks`` is the path of a rank file, by default in the folder that ``TOKENIZER_DIR`` names.
    """
    spark = docs.sparkSession
    pieces = read_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))[:subwords]
    kept = [f for f in docs.schema if f.name not in (text, *NEW)]
    rows = docs.select(*(F.col(f"`{f.name}`") for f in kept), F.col(text).alias("_text"), F.coalesce(learn_from, F.lit(False)).alias("_learn"))

    counts = stored(
        rows.where("_learn").select("_text").mapInArrow(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    ends = rows.where("_learn").count()
    words, different = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    total = words + ends
    whole = total + 0.5 * (different + (ends > 0) + 1)
    short = counts.where(F.octet_length("word") <= FREQUENT_LENGTH).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = dict(zip(short["word"].to_pylist(), np.log10((short["n"].to_numpy() + 0.5) / whole).tolist()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    described = stored(
        rows.withColumn("_row", F.monotonically_increasing_id()).mapInArrow(
            lambda batches, sent=spark.sparkContext.broadcast(frequent): _describe(batches, pieces, sent),
            f"{schema}, _learn boolean, _row long, _ids binary, _words long, _found long, _frequent double, _rare array<binary>",
        ),
        "described-texts",
    )
    network = learn(described.where("_learn").select("_row", "_ids"), len(pieces))

    rare = described.select("_row", F.explode("_rare").alias("word")).join(counts, "word", "left")
    chance = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(whole))
    others = rare.groupBy("_row").agg(F.sum(chance).alias("_others"), F.count("n").alias("_met"))
    scored = _score(described.drop("_rare", "_learn"), network).join(others, "_row", "left")
    return scored.select(
        *(F.col(f"`{f.name}`") for f in kept),
        (F.col("_words") + 1).alias("n_tokens"),
        (F.col("_found") + F.coalesce("_met", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_frequent") + F.coalesce("_others", F.lit(0.0)) + F.lit(math.log10((ends + 0.5) / whole))).alias("base_score"),
        "score",
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the model on it: one in five, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Model score and base score of every document, learned from those outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", held_out().alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
