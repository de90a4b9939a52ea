"""Global, gap-free row numbers without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferry.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column | str], name: str = "seq", start: int = 1) -> DataFrame:
    """Number rows 1..n (from ``start``) in ``order`` across the whole frame.

    The frame is range-sorted, each partition counts its rows, the counts are
    turned into offsets in a table with one row per partition, and each row's
    number is its partition's offset plus its place within the partition.
    Only the per-partition counts meet in one place.
    """
    checkpoint_root(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_p", F.spark_partition_id())
        .withColumn("_m", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per = ranked.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_m0"))
    offsets = per.select(
        "_p", "_m0",
        F.coalesce(F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    return ranked.join(F.broadcast(offsets), "_p").select(
        *df.columns, (F.col("_off") + F.col("_m") - F.col("_m0") + F.lit(start)).alias(name)
    )


def totals_up_to_markers(
    points: DataFrame, markers: DataFrame, group: str, pos: str, value: str, partitions: int | None = None
) -> DataFrame:
    """For each marker ``(group, pos, _id)``: points of its group at or below ``pos`` and the highest of them.

    Returns ``group``, ``_id``, ``count_le`` and ``last_le`` (struct of the
    point's ``pos`` and ``value``, null if none).  Points and markers are
    range-partitioned together by (group, position), so a group holding most
    points is split across tasks; per-partition totals are carried forward
    through a table with one row per partition and group.
    """
    spark = points.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pt = F.struct(F.col(pos).alias("pos"), F.col(value).alias("value"))
    p = points.select(group, F.col(pos).alias("_pos"), F.lit(0).alias("_m"), pt.alias("_pt"),
                      F.lit(None).cast("string").alias("_id"))
    m = markers.select(group, F.col(pos).alias("_pos"), F.lit(1).alias("_m"),
                       F.lit(None).cast(p.schema["_pt"].dataType).alias("_pt"), F.col("_id").cast("string"))
    ranged = (
        p.unionByName(m).repartitionByRange(n, group, "_pos", "_m")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    is_point = F.col("_m") == 0
    per = ranged.groupBy("_part", group).agg(
        F.count(F.when(is_point, 1)).alias("_c"), F.max(F.when(is_point, F.col("_pt"))).alias("_mx")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(
        "_part", group, F.sum("_c").over(earlier).alias("_cc"), F.max("_mx").over(earlier).alias("_cm")
    )
    upto = Window.partitionBy("_part", group).orderBy("_pos", "_m").rowsBetween(Window.unboundedPreceding, 0)
    marked = (
        ranged.withColumn("_rc", F.count(F.when(is_point, 1)).over(upto))
        .withColumn("_rm", F.max(F.when(is_point, F.col("_pt"))).over(upto))
        .where(~is_point)
    )
    return marked.join(F.broadcast(carry), ["_part", group], "left").select(
        group, "_id",
        (F.coalesce(F.col("_cc"), F.lit(0)) + F.col("_rc")).alias("count_le"),
        F.greatest(F.col("_cm"), F.col("_rm")).alias("last_le"),
    )


def carry_forward(df: DataFrame, group: str, pos: str, value: str, partitions: int | None = None) -> DataFrame:
    """Fill ``value`` with the latest one that is not null at or before each row's ``pos`` in its ``group``.

    Rows are range-partitioned by group and position, so a group that holds most rows is split across tasks; what the
    partitions before leave to each one comes from a table with one row per partition and group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, pos).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    given = F.when(F.col(value).isNotNull(), F.struct(F.col(pos).alias("pos"), F.col(value).alias("value")))
    latest = ranged.groupBy("_part", group).agg(F.max(given).alias("_latest"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("_part", group, F.max("_latest").over(earlier).alias("_carried"))
    within = Window.partitionBy("_part", group).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    filled = ranged.withColumn("_own", F.last(value, ignorenulls=True).over(within)).join(F.broadcast(carried), ["_part", group])
    return filled.withColumn(value, F.coalesce("_own", "_carried.value")).select(*df.columns)
