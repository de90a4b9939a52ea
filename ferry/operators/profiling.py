"""What the values of a table tell about it: the column sets that identify its rows, and even ranges to read it in."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.session import scratch_path

#: Size of the distinct-count sketches as a power of two, for errors of about 1.6 %.  Column sets whose estimate is below
#: this share of the rows, six errors off, are not counted exactly.
SKETCH_SIZE, LEAST_SHARE = 12, 0.9


def _exact_text(field: T.StructField) -> Column:
    """A column's value as text that differs whenever the value does."""
    column = F.col("`" + field.name.replace("`", "``") + "`")
    if isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(column, {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    return F.base64(column) if isinstance(field.dataType, T.BinaryType) else column.cast("string")


def minimal_keys(df: DataFrame, largest: int = 3) -> DataFrame:
    """``(columns, null_rows)`` of all sets of up to ``largest`` columns in which no two rows agree.

    Sets that contain a smaller unique set are left out.  Null equals null and nothing else.  ``null_rows`` counts the
    rows with a null in one of the columns.  Sets are tried by size: one pass estimates the distinct values of all
    candidates with mergeable sketches, and a second one looks for rows that agree among those that may be unique.
    Values are compared by 128-bit digests, which are written once, so wide values never cross a shuffle.
    """
    spark = df.sparkSession
    names = df.columns
    digests = [F.coalesce(F.md5(_exact_text(field).cast("binary")), F.lit("")).alias(f"c{i}") for i, field in enumerate(df.schema.fields)]
    path = scratch_path(spark, "digests")
    df.select(*digests).write.parquet(path)
    rows = spark.read.parquet(path)
    n = rows.count()

    found: list[tuple[int, ...]] = []
    for size in range(1, largest + 1):
        candidates = [s for s in combinations(range(len(names)), size) if not any(set(key) <= set(s) for key in found)]
        if not candidates:
            break
        value = lambda s: F.concat_ws(",", *(f"c{i}" for i in s))
        estimates = rows.agg(*(F.hll_sketch_estimate(F.hll_sketch_agg(value(s), SKETCH_SIZE)).alias(f"e{j}") for j, s in enumerate(candidates))).first()
        likely = [s for s, estimate in zip(candidates, estimates) if estimate >= LEAST_SHARE * n]
        if likely:
            each = rows.select(F.posexplode(F.array(*(F.md5(value(s).cast("binary")) for s in likely))).alias("number", "value"))
            repeated = each.groupBy("number", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("number").distinct().collect()
            found += [s for j, s in enumerate(likely) if j not in {r.number for r in repeated}]

    missing = lambda s: F.count(F.when(F.array_contains(F.array(*(f"c{i}" for i in s)), ""), 1))
    nulls = rows.agg(*(missing(s).alias(f"n{j}") for j, s in enumerate(found))).first() if found else []
    return spark.createDataFrame([(sorted(names[i] for i in s), k) for s, k in zip(found, nulls)], "columns array<string>, null_rows long")


def even_ranges(df: DataFrame, column: str, ranges: int = 16) -> DataFrame:
    """Ranges of ``column`` that hold nearly equal numbers of rows: ``(range_no, lower, upper, n_rows)``.

    ``lower`` is the first value of a range and null in the first one; ``upper`` is the first value past it and null in
    the last one, so every value falls into exactly one range.  Rows with the same value stay together; a value with
    more rows than a range should have makes ranges fewer.  Rows where the column is null belong to no range.  The
    limits come from one mergeable quantile sketch, and a second pass counts.
    """
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("v"))
    n, least = values.agg(F.count("v"), F.min("v")).first()
    kind = df.schema[column].dataType.simpleString()
    schema = f"range_no int, lower {kind}, upper {kind}, n_rows long"
    if not n:
        return df.sparkSession.createDataFrame([], schema)
    places = [(i * n // ranges + 0.5) / n for i in range(1, ranges)]
    found = values.agg(F.percentile_approx("v", places, 10_000 * ranges).alias("p")).first().p if places else []
    limits = sorted(set(found) - {least})
    number = sum((F.when(F.col("v") >= F.lit(limit), 1).otherwise(0) for limit in limits), F.lit(0))
    counts = {r.number: r.n for r in values.groupBy(number.alias("number")).agg(F.count(F.lit(1)).alias("n")).collect()}
    edges = [None, *limits, None]
    rows = [(i, edges[i], edges[i + 1], counts.get(i, 0)) for i in range(len(limits) + 1)]
    return df.sparkSession.createDataFrame(rows, schema)
