"""Language identification that weighs a text against what is said and known about where it comes from.

Four pieces of evidence are multiplied: how likely the text's letter triples are in each language, the language that
its markup or metadata declares, and how languages are spread over its host, where a host with few texts leans on its
address suffix and a rare suffix on all texts.  Beside the languages stands the hypothesis that the text is in another
one; it wins where no language fits, and leaves them little probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm.text import byte_pieces, byte_view, materialise, table

LANGUAGES = ("en", "fr", "de", "es")
#: A declared language is right so often.
DECLARED_RIGHT = 0.9
#: Texts that the next wider group counts for when a host's or suffix's own spread is estimated.
SMOOTHING = 20.0
#: A text's triples count as this many independent ones at most.
TRIPLES = 60
ACCEPT_FROM = 0.6
#: A language leans on all languages as if it had so many triples of their common text.
POOLED_TRIPLES = 1000.0
#: Share of a language's triples that may be any, seen or not.
UNSEEN = 0.1
#: Triples of other languages are spread like the common ones to this power: the same letters, used more evenly.
OTHER_POWER = 0.35
_BUCKETS = 1 << 15
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int64)


def _triples(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    a, b, c = (_LOWER[data[starts + i]] for i in range(3))
    return (a * 31 * 31 * 7 + b * 31 * 5 + c) % _BUCKETS


def triple_counts(docs: DataFrame, languages: tuple[str, ...] = LANGUAGES, text: str = "text", label: str = "lang") -> np.ndarray:
    """Letter triples of all texts by language: a row for each of the hashed triples, a column for each language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _BUCKETS), np.int64)
        for batch in batches:
            offsets, data = byte_view(batch["text"])
            known = batch["language"].to_numpy(zero_copy_only=False)
            for rows, starts in byte_pieces(offsets, data, 3):
                counts += np.bincount(known[rows] * _BUCKETS + _triples(data, starts), minlength=counts.size).reshape(counts.shape)
        language, bucket = np.nonzero(counts)
        yield pa.record_batch([pa.array(language * _BUCKETS + bucket), pa.array(counts[language, bucket])], ["triple", "n"])

    number = F.array_position(F.array(*map(F.lit, languages)), F.lower(F.substring(label, 1, 2))) - 1
    rows = docs.select(number.cast("int").alias("language"), F.col(text).alias("text")).where("language >= 0 AND text IS NOT NULL")
    counts = np.zeros(len(languages) * _BUCKETS)
    for row in rows.mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row.triple] = row.n
    return counts.reshape(len(languages), _BUCKETS).T


def likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log-probability of each triple in each language and, last, in any other one, less its mean over these.

    A triple that no language has is equally likely in all of them, however much text each was learned from.
    """
    totals = counts.sum(axis=0)
    shares = counts / np.maximum(totals, 1)
    pooled = shares[:, totals > 0].mean(axis=1, keepdims=True) if totals.any() else shares[:, :1]
    leaning = (counts + POOLED_TRIPLES * pooled) / (totals + POOLED_TRIPLES)
    known = (1 - UNSEEN) * leaning + UNSEEN / len(counts)
    other = known.mean(axis=1, keepdims=True) ** OTHER_POWER
    logs = np.log(np.hstack([known, other / other.sum()]))
    return (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def text_evidence(column: pa.Array, model: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text in each language and in another one, up to a constant; zeros for a text of under three bytes."""
    offsets, data = byte_view(column)
    sums = np.zeros((len(column), model.shape[1]))
    for rows, starts in byte_pieces(offsets, data, 3):
        if len(rows):
            edges = np.r_[0, np.flatnonzero(np.diff(rows)) + 1]
            sums[rows[edges]] += np.add.reduceat(model[_triples(data, starts)], edges, axis=0, dtype=np.float64)
    n = np.maximum(np.diff(offsets) - 2, 1)[:, None]
    return sums / n * np.minimum(n, TRIPLES)


def _with_evidence(rows: DataFrame, model: np.ndarray) -> DataFrame:
    """Add ``_evidence``, the text evidence of ``_text``."""
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                evidence = pa.array(list(text_evidence(part["_text"], sent.value)), pa.list_(pa.float64()))
                yield pa.record_batch([*part.columns, evidence], [*part.schema.names, "_evidence"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "_evidence array<double>"])
    return rows.mapInArrow(run, schema)


def _shares(logs: str) -> Column:
    """Probabilities in proportion to the exponentials of an array."""
    most = F.array_max(logs)
    raised = F.transform(logs, lambda x: F.exp(x - most))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def host_spread(rows: DataFrame, languages: int, smoothing: float = SMOOTHING) -> DataFrame:
    """``(_host, _prior)``: the languages on each host as its texts alone tell, smoothed by suffix and by all rows.

    ``rows`` holds ``_host``, ``_suffix`` and ``_evidence``.
    """
    each = range(languages)
    judged = rows.withColumn("_p", _shares("_evidence"))
    hosts = materialise(judged.groupBy("_suffix", "_host").agg(*(F.sum(F.col("_p")[i]).alias(f"_{i}") for i in each)))
    suffixes = hosts.groupBy("_suffix").agg(*(F.sum(f"_{i}").alias(f"_s{i}") for i in each))
    total = suffixes.agg(*(F.sum(f"_s{i}") for i in each)).first()
    texts = sum(x or 0 for x in total)
    wide = [((x or 0) + 1) / (texts + languages) for x in total]
    seen = lambda prefix: sum((F.col(f"{prefix}{i}") for i in each), F.lit(0.0))
    by_suffix = [(F.col(f"_s{i}") + smoothing * wide[i]) / (seen("_s") + smoothing) for i in each]
    by_host = [(F.col(f"_{i}") + smoothing * by_suffix[i]) / (seen("_") + smoothing) for i in each]
    return hosts.join(suffixes, "_suffix").select("_host", F.array(*by_host).alias("_prior"))


def identify_languages(
    docs: DataFrame,
    model: np.ndarray,
    languages: tuple[str, ...] = LANGUAGES,
    text: str = "text",
    declared: str | None = None,
    host: str | None = None,
) -> DataFrame:
    """Add the likeliest of ``languages`` as ``language``, and its ``probability``, to every row.

    The probability counts the chance that the text is in none of them, so it is low for texts in other languages.

    ``declared`` names the column with the declared language, such as ``en`` or ``en-GB``, and ``host`` the one with
    the host name.  Null, unknown or missing ones count as no evidence, and so do null and empty texts; a row without
    any evidence gets the most frequent language with its share.  Of equal languages the first wins.  Repeated rows
    stay; an empty table gives an empty result.  Columns called ``language`` or ``probability`` are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("language", "probability")]
    name = F.lower(F.coalesce(F.col(host), F.lit(""))) if host else F.lit("")
    suffix = F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)).otherwise("")
    said = F.array_position(F.array(*map(F.lit, languages)), F.lower(F.substring(declared, 1, 2))) if declared else F.lit(0)
    rows = docs.select(*kept, F.col(text).alias("_text"), name.alias("_host"), F.coalesce(said, F.lit(0)).alias("_said"))
    hosts = docs.select(F.col(text).alias("_text"), name.alias("_host"), suffix.alias("_suffix"))
    spread = host_spread(_with_evidence(hosts, model).drop("_text"), len(languages) + 1)
    right, wrong = np.log(DECLARED_RIGHT), np.log((1 - DECLARED_RIGHT) / len(languages))
    logs = F.transform(
        F.sequence(F.lit(1), F.lit(len(languages) + 1)),
        lambda i: F.element_at("_evidence", i) + F.log(F.element_at("_prior", i))
        + F.when(F.col("_said") == 0, 0.0).when(F.col("_said") == i, float(right)).otherwise(float(wrong)),
    )
    judged = _with_evidence(rows, model).join(spread, "_host").withColumn("_logs", logs).withColumn("_p", _shares("_logs"))
    best = F.array_max(F.slice("_p", 1, len(languages)))
    return judged.select(
        *kept,
        F.element_at(F.array(*map(F.lit, languages)), F.array_position("_p", best).cast("int")).alias("language"),
        best.alias("probability"),
    )


def accepted(text: str = "text") -> Column:
    """Whether a row's ``language`` is certain enough; a text without a letter is in no language, whatever is declared."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)) & (F.col("probability") >= ACCEPT_FROM)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with its source as host and its recorded language as the declared one."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    found = identify_languages(docs, likelihoods(triple_counts(docs)), declared="lang", host="source")
    return found.select("doc_id", "language", "probability", accepted().alias("accepted"))
