"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, gone through up to ``REPEATS`` times.  A document's
virtual finish time is the number of its source's words up to and with it, divided by the source's weight.  Taking
documents by finish time until the word budget is used up serves every source in proportion to its weight; a
source that runs out leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.llm.text import WORD, materialise, table
from ferry.operators.ordering import number_rows

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
REPEATS = 2
#: A source's queue is summed up in this many stretches, so that no task holds a whole source.
STRETCHES = 1024


def words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _queued(docs: DataFrame, text: str, source: str, seed: int) -> DataFrame:
    """Add the words of each document, its source as a key without nulls, and its place in the shuffled queue."""
    place = F.xxhash64(F.lit(seed), "doc_id", text)
    return docs.withColumns(
        {
            "_size": words(text),
            "_queue": F.when(F.col(source).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(source))),
            "_place": place,
            "_stretch": F.pmod(place, F.lit(STRETCHES)),
        }
    )


def _finish(sources: DataFrame, budget: float, repeats: int) -> float:
    """The finish time at which ``budget`` times all words are taken.

    A source takes weight times finish time, at most ``repeats`` times its words.  Starting below the answer, each
    pass takes the exhausted sources out and shares what they leave; only sums come back from the sources.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    finish, left = 0.0, -1
    while True:
        full = F.col("source_size") * repeats <= F.col("weight") * F.lit(finish)
        used, weights, open_queues = sources.agg(
            F.sum(F.when(full, F.col("source_size") * repeats).otherwise(0)), F.sum(F.when(~full, F.col("weight")).otherwise(0)), F.count(F.when(~full, 1))
        ).first()
        if not weights or open_queues == left:
            return finish
        finish, left = max(finish, (budget * total - used) / weights), open_queues


def mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    budget: float = BUDGET,
    repeats: int = REPEATS,
    seed: int = 42,
) -> DataFrame:
    """Add to every document what the mix takes of it.

    New columns: ``size`` (its words), ``source_size``, ``target`` (words due from its source), ``taken`` (words
    taken from it, repeats counted) and ``finish`` (its virtual finish time in the first round).  Sources in code
    point order, null last, have the given weights in turn.  The mix holds ``budget`` times all words; no document
    is taken more than ``repeats`` times.  The last document of a source may be taken in part, so that a source's
    words add up to its target.  Null and empty texts have no words and nothing is taken from them; repeated rows
    count each; an empty table gives an empty result.  Columns of these names in ``docs`` are replaced.  The order
    depends on ids, texts and ``seed`` alone, so reruns agree.
    """
    docs = docs.drop("size", "source_size", "target", "taken", "finish")
    queued = _queued(docs, text, source, seed)
    stretches = materialise(queued.groupBy("_queue", "_stretch").agg(F.sum("_size").alias("_sum")))
    totals = stretches.groupBy("_queue").agg(F.sum("_sum").alias("source_size"))
    numbered = number_rows(totals, [F.col("_queue") == "", "_queue"], "_number", start=0)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_number") % len(weights) + 1).cast("int"))
    sources = materialise(numbered.select("_queue", "source_size", weight.alias("weight")))
    finish = _finish(sources, budget, repeats)

    target = F.least(F.col("weight") * F.lit(finish), F.col("source_size") * F.lit(float(repeats)))
    earlier = Window.partitionBy("_queue").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.join(sources.withColumn("target", target), "_queue").withColumn(
        "_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))
    )
    upto = Window.partitionBy("_queue", "_stretch").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("_before") + F.col("_upto") - F.col("_size")
    rounds = [
        F.greatest(F.lit(0), F.least(F.col("_size"), F.round("target").cast("long") - start - F.col("source_size") * i))
        for i in range(repeats)
    ]
    return (
        queued.join(offsets.drop("_sum"), ["_queue", "_stretch"])
        .withColumn("_upto", F.sum("_size").over(upto))
        .withColumns(
            {"size": F.col("_size"), "taken": sum(rounds[1:], rounds[0]), "finish": (F.col("_before") + F.col("_upto")) / F.col("weight")}
        )
        .select(*(F.col(f"`{c}`") for c in docs.columns), "size", "source_size", "target", "taken", "finish", "weight")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as a table of whole documents in the order of their finish times.

    A document comes as often as the mix takes it; one that is taken in part comes if at least half of it is due.
    Columns are those of ``docs``; arguments are those of :func:`mix`.
    """
    chosen = mix(docs, **settings)
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    finish = F.col("finish") + F.col("_round") * F.col("source_size") / F.col("weight")
    return (
        chosen.select("*", F.posexplode(F.array_repeat(F.lit(True), copies)).alias("_round", "_taken"))
        .orderBy(finish)
        .select(*(F.col(f"`{c}`") for c in docs.columns))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(docs).orderBy("finish", "doc_id").select("doc_id", "size", "source_size", "target", "taken")
