"""Which columns refer to which, found from their values, and the load order that follows from it.

The values of all columns are compared at once: each distinct value is brought together with the columns that hold it,
so the work grows with the number of distinct values and no two columns are ever joined.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.operators.rows import ship_library

#: Texts longer than this are compared by a digest.
LONGEST_VALUE = 64
#: A task passes on its distinct values after this many.
HELD_VALUES = 200_000

COLUMN = ("schema_name", "table_name", "column")


def digested(key: str) -> str:
    """A long key as a digest behind its first letter, so that long values cross no shuffle."""
    return key if len(key) <= LONGEST_VALUE else "h" + key[0] + hashlib.sha256(key.encode("utf-8", "surrogatepass")).hexdigest()


def comparable(value) -> str | None:
    """A text or whole number as a key that keeps both apart; null for everything else."""
    if isinstance(value, bool) or not isinstance(value, (str, int)):
        return None
    return digested(("n" if isinstance(value, int) else "t") + str(value))


def column_values(rows: DataFrame, key_of: Callable[[object], str | None] = comparable) -> DataFrame:
    """Distinct ``(schema_name, table_name, column, value)`` of JSON objects in ``row``.

    ``value`` is what ``key_of`` makes of a value.  Values without a key are left out, by default numbers written with a
    fraction or exponent, booleans, lists, objects and nulls; so are rows that are no JSON object.
    """
    ship_library()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: set[tuple[str, str, str, str]] = set()

        def passed_on() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in (zip(*held) if held else [[]] * 4)], [*COLUMN, "value"])
            held.clear()
            return out

        for batch in batches:
            for schema, table, text in zip(*(batch.column(c).to_pylist() for c in ("schema_name", "table_name", "row"))):
                try:
                    row = json.loads(text or "null")
                except ValueError:
                    continue
                for name, value in row.items() if isinstance(row, dict) else ():
                    if (key := key_of(value)) is not None:
                        held.add((schema, table, name, key))
            if len(held) > HELD_VALUES:
                yield passed_on()
        yield passed_on()

    found = rows.select("schema_name", "table_name", "row").mapInArrow(run, ", ".join(f"`{c}` string" for c in (*COLUMN, "value")))
    return found.distinct()


def shared_values(values: DataFrame) -> DataFrame:
    """For every ordered pair of columns of different tables that share a value: how many, and their share.

    ``values`` is the result of :func:`column_values`.  A value is held by at most as many columns as there are, so
    the sets that come together are small however often the value occurs.
    """
    column = F.struct(*COLUMN)
    sizes = values.groupBy(*COLUMN).agg(F.count(F.lit(1)).alias("n_values"))
    holders = values.groupBy("value").agg(F.collect_list(column).alias("holders")).where(F.size("holders") > 1).select("holders")
    pairs = holders.select(F.explode("holders").alias("a"), "holders").select("a", F.explode("holders").alias("b"))
    apart = (F.col("a.schema_name") != F.col("b.schema_name")) | (F.col("a.table_name") != F.col("b.table_name"))
    common = pairs.where(apart).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_contained"))
    named = common.select(
        *(F.col(f"a.{c}").alias(c) for c in COLUMN),
        F.col("b.schema_name").alias("ref_schema"), F.col("b.table_name").alias("ref_table"), F.col("b.column").alias("ref_column"),
        "n_contained",
    )
    return named.join(sizes, list(COLUMN)).withColumn("share", F.col("n_contained") / F.col("n_values"))


def load_layers(tables: Iterable[str], references: Mapping[str, Sequence[str]]) -> dict[str, int]:
    """The layer of every table: above all tables it refers to, and 0 if it refers to none.

    Tables that refer to each other in a circle share a layer, for which only references out of the circle count.
    """
    tables = set(tables)
    reached = {t: {r for r in references.get(t, ()) if r in tables} for t in tables}
    grown = True
    while grown:
        grown = False
        for t in tables:
            more = set().union(*(reached[r] for r in reached[t])) - reached[t]
            if more:
                reached[t] |= more
                grown = True
    layers: dict[str, int] = {}
    # A table reaches all that those in its own layers below reach, and more: so fewer reached tables come first.
    for t in sorted(tables, key=lambda t: len(reached[t] | {t})):
        circle = {r for r in reached[t] if t in reached[r]}
        layers[t] = 1 + max((layers[r] for r in reached[t] - circle - {t}), default=-1)
    return layers
