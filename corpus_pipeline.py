"""The corpus pipeline: from raw documents to a weighted, de-duplicated and tokenised training mix.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage before kept, and returns a DataFrame;
all but the last return the columns of ``docs`` unchanged.  An empty table gives an empty one.  Every stage's result is written as Parquet and read again by the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.llm import languages, mixing, near_duplicates, quality, tokens
from ferry.session import scratch_path


#: The columns that stages read.
USED = ("doc_id", "text", "lang", "source")


def apart(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` with all columns that no stage reads under reserved names, so that operators cannot replace them."""
    names = {c: c if c in USED else f"_kept_{i}" for i, c in enumerate(docs.columns)}
    found = step(docs.select(*(F.col(f"`{c}`").alias(name) for c, name in names.items())))
    return found.select(*(F.col(name).alias(c) for c, name in names.items()))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold.

    Null texts and texts without words go.  Repeated rows and equal texts share their fate.
    """
    voters = quality.fit(docs, quality.training_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return apart(docs, lambda rows: quality.score_texts(rows, voters).where(F.col("score") >= quality.KEEP_FROM))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language is another one or stays uncertain.

    Null texts and texts without a letter go.  A null language or source counts as no evidence.
    """
    model = languages.likelihoods(languages.triple_counts(docs))
    return apart(docs, lambda rows: languages.identify_languages(rows, model, declared="lang", host="source").where(languages.accepted()))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Documents go by a hash of id and text, so different texts that share an id, or have none, are told apart.  Of
    repeated rows one stays.  Null and empty texts form a group of their own.
    """
    known = docs.withColumn("_id", F.xxhash64("doc_id", "text"))
    groups = near_duplicates.near_duplicates(known.select("_id", "text"), doc_id="_id")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_id"))
    return known.join(first, "_id", "left_semi").dropDuplicates(["_id"]).select(*(F.col(f"`{c}`") for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and drop documents so that sources have their target weights.

    Documents without words go, as they count for nothing.  A null source is a source of its own.
    """
    return apart(docs, mixing.mixed_documents)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with their number; null and empty texts have none."""
    encoded = tokens.encode_texts(docs.select("doc_id", "source", "text"))
    return encoded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded_sha256")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("tokenisation", tokenise),
]


def materialised(spark: SparkSession, docs: DataFrame, name: str) -> DataFrame:
    """Write a stage's result under the shared checkpoint folder and read it again."""
    path = scratch_path(spark, name.replace(" ", "-"))
    docs.write.parquet(path)
    return spark.read.parquet(path)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; results are kept under the shared checkpoint folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialised(spark, stage(spark, docs, folder), name)
    return docs
