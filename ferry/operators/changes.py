"""Operators over a landed change log (one row per change delivery).

A change log row carries ``lsn`` (log position), ``xid``, ``commit_ts``,
``schema_name``, ``table_name``, ``op`` (I/U/D/T), ``old_key`` and ``new_row``
(JSON text), ``landed_at`` and ``source_file``.  Deliveries can repeat and land
out of position order, so every consumer first reduces the log to one row per
position with :func:`first_deliveries`.

Per-key reductions use aggregates (``max`` of a struct led by ``lsn``) rather
than ranking windows: aggregates combine map-side, so a key that holds a large
share of all changes is reduced inside every input task before the shuffle
instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.json import WHOLE_TEXTS, compact_key, is_json_object, key_variants, text_date, text_timestamp
from ferry.session import checkpoint_root
from ferry.sources.tables import ADDRESS

CHANGE_COLUMNS = [
    "lsn", "xid", "commit_ts", "schema_name", "table_name", "op",
    "old_key", "new_row", "landed_at", "source_file",
]

# Single-letter change operations and their names in reports.
OP_NAMES = {"I": "insert", "U": "update", "D": "delete", "T": "truncate"}

TableKeys = Mapping[tuple[str, str], Sequence[str]]


def op_name(op: Column) -> Column:
    """Spell out I/U/D/T; any other operation text is kept as is."""
    expr = None
    for k, v in OP_NAMES.items():
        expr = F.when(op == k, F.lit(v)) if expr is None else expr.when(op == k, F.lit(v))
    return expr.otherwise(op)


def first_deliveries(log: DataFrame, with_count: bool = False, with_last_landing: bool = False) -> DataFrame:
    """One row per ``lsn``: the delivery that landed first, then the smallest source_file, then one with a new_row.

    Positions are nearly unique, so this aggregate's groups are tiny and evenly
    spread; ``deliveries`` (optional) counts every delivery of the position and
    ``last_landed_at`` (optional) is its latest landing.
    """
    rest = [c for c in log.columns if c not in ("lsn", "landed_at", "source_file")]
    empty = [F.col("new_row").isNull().alias("_empty")] if "new_row" in rest else []
    aggs = [F.min(F.struct("landed_at", "source_file", *empty, *rest)).alias("_w")]
    extra = []
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("deliveries"))
        extra.append("deliveries")
    if with_last_landing:
        aggs.append(F.max("landed_at").alias("last_landed_at"))
        extra.append("last_landed_at")
    out = log.groupBy("lsn").agg(*aggs)
    cols = [F.col("lsn")] + [F.col(f"_w.{c}").alias(c) for c in log.columns if c != "lsn"]
    return out.select(*cols, *extra).select(*log.columns, *extra)


def of_table(log: DataFrame, schema_name: str, table_name: str) -> DataFrame:
    """Rows of one source table, names matched exactly (pushed to the scan)."""
    return log.where((F.col("schema_name") == schema_name) & (F.col("table_name") == table_name))


def _table_case(table_keys: TableKeys, per_table) -> Column:
    expr = None
    for (schema, table), keys in table_keys.items():
        cond = (F.col("schema_name") == schema) & (F.col("table_name") == table)
        value = per_table(list(keys))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr if expr is not None else F.lit(None)


def _all_key_names(table_keys: TableKeys) -> list[str]:
    return list(dict.fromkeys(k for keys in table_keys.values() for k in keys))


def rendered_key(json_text: Column, table_keys: TableKeys) -> Column:
    """Compact JSON of the table's key columns taken from ``json_text``; null if any is missing."""
    parsed = key_variants(json_text, _all_key_names(table_keys))
    return _table_case(table_keys, lambda keys: compact_key(parsed, keys))


def with_change_key(changes: DataFrame, table_keys: TableKeys, updates_from: str = "new_row") -> DataFrame:
    """Add ``key``: inserts use new_row, deletes old_key, updates ``updates_from``.

    Truncates, tables without a configured key and payloads lacking a key value
    get a null key.
    """
    from_new = rendered_key(F.col("new_row"), table_keys)
    from_old = rendered_key(F.col("old_key"), table_keys)
    upd = from_new if updates_from == "new_row" else from_old
    key = (
        F.when(F.col("op") == "I", from_new)
        .when(F.col("op") == "U", upd)
        .when(F.col("op") == "D", from_old)
    )
    return changes.withColumn("key", key)


def latest_per_key(df: DataFrame, keys: Sequence[str], carry: Sequence[str], order: str = "lsn") -> DataFrame:
    """For each key, the row with the highest ``order`` value, carrying ``carry`` columns.

    Implemented as ``max(struct(order, ...))``, which combines map-side.
    """
    carry = [c for c in carry if c != order and c not in keys]
    return df.groupBy(*keys).agg(F.max(F.struct(order, *carry)).alias("_w")).select(
        *keys, F.col(f"_w.{order}").alias(order), *[F.col(f"_w.{c}").alias(c) for c in carry]
    )


def quarantine_reason(table_keys: TableKeys) -> Column:
    """Why a change cannot be applied, or null when it can.

    First that applies: unknown_op, truncate, bad_payload (insert/update whose
    new_row is missing or not an object), missing_key (update/delete whose
    old_key lacks the key; insert/update whose new_row lacks it).  Tables
    without a configured key are only checked for the first three.
    """
    op = F.col("op")
    known = F.lit(False)
    for schema, table in table_keys:
        known = known | ((F.col("schema_name") == schema) & (F.col("table_name") == table))
    old_ok = is_json_object("old_key") & rendered_key(F.col("old_key"), table_keys).isNotNull()
    new_ok = rendered_key(F.col("new_row"), table_keys).isNotNull()
    missing = known & (
        (op.isin("U", "D") & ~old_ok) | (op.isin("I", "U") & ~new_ok)
    )
    return (
        F.when(~op.isin("I", "U", "D", "T") | op.isNull(), F.lit("unknown_op"))
        .when(op == "T", F.lit("truncate"))
        .when(op.isin("I", "U") & ~is_json_object("new_row"), F.lit("bad_payload"))
        .when(missing, F.lit("missing_key"))
    )


# ---------------------------------------------------------------- typed rows

_LOCATION_JSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", ADDRESS),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("monthly_fee", T.DecimalType(12, 2)),
        T.StructField("opened_on", T.StringType()),
        T.StructField("updated_at", T.StringType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)


def location_row(json_text: Column) -> list[Column]:
    """Typed public.locations columns parsed from a JSON row.

    Text timestamps become UTC instants, dates yyyy-mm-dd, the fee stays exact
    to cents, the address a struct and attributes JSON text (a JSON string is
    kept as is).  Absent keys give nulls.
    """
    j = F.from_json(json_text, _LOCATION_JSON, WHOLE_TEXTS)
    out = []
    for f in _LOCATION_JSON.fields:
        c = j[f.name]
        if f.name == "opened_on":
            c = text_date(c)
        elif f.name == "updated_at":
            c = text_timestamp(c)
        out.append(c.alias(f.name))
    return out


LOCATION_FIELDS = [f.name for f in _LOCATION_JSON.fields]

_DEVICE_JSON = T.StructType(
    [
        T.StructField("device_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("serial", T.StringType()),
        T.StructField("firmware", T.StringType()),
        T.StructField("last_seen", T.StringType()),
        T.StructField("battery", T.DoubleType()),
        T.StructField("rssi", T.IntegerType()),
        T.StructField(
            "meta",
            T.StructType(
                [T.StructField("model", T.StringType()), T.StructField("flags", T.ArrayType(T.StringType()))]
            ),
        ),
    ]
)

DEVICE_FIELDS = [f.name for f in _DEVICE_JSON.fields]


def device_row(json_text: Column) -> list[Column]:
    """Typed public.devices columns parsed from a JSON row (last_seen as a UTC instant)."""
    j = F.from_json(json_text, _DEVICE_JSON, WHOLE_TEXTS)
    out = []
    for f in _DEVICE_JSON.fields:
        c = j[f.name]
        if f.name == "last_seen":
            c = text_timestamp(c)
        out.append(c.alias(f.name))
    return out


ARCHIVED_LOCATION_FIELDS = ["id", "location_id", "name", "archived_at"]


def archived_location_row(json_text: Column) -> list[Column]:
    """Typed public_archive.locations columns parsed from a JSON row (archived_at as a UTC instant)."""
    j = F.from_json(json_text, "id long, location_id string, name string, archived_at string", WHOLE_TEXTS)
    return [(text_timestamp(j[name]) if name == "archived_at" else j[name]).alias(name) for name in ARCHIVED_LOCATION_FIELDS]


def json_row(schema: T.StructType) -> Callable[[Column], list[Column]]:
    """A parser of JSON rows into the columns of ``schema``.

    Fields are taken by position, so names that differ only in case stay apart.
    """
    numbered = T.StructType([T.StructField(f"_{i}", f.dataType) for i, f in enumerate(schema.fields)])

    def parse(json_text: Column) -> list[Column]:
        row = F.from_json(json_text, schema, WHOLE_TEXTS).cast(numbered)
        return [row[f"_{i}"].alias(f.name) for i, f in enumerate(schema.fields)]

    return parse


STOCK_ROW = T.StructType(
    [
        T.StructField("warehouse_id", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("reserved", T.IntegerType()),
        T.StructField("updated_at", T.StringType()),
    ]
)

INVOICE_LINE_ROW = T.StructType(
    [
        T.StructField("invoiceId", T.LongType()),
        T.StructField("lineNo", T.IntegerType()),
        T.StructField("Amount", T.DecimalType(12, 2)),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("Description", T.StringType()),
    ]
)


# ------------------------------------------------------------------- versions


def with_next_change(changes: DataFrame, key: str, carry: str, partitions: int | None = None) -> DataFrame:
    """Add ``next_<carry>``: the value of ``carry`` in the same key's next change by ``lsn``, null for the last one.

    Changes are range-partitioned by key and position, so that the changes of
    a hot key spread over many tasks.  The last change of a partition takes its
    successor from a table with the first change of every partition.
    """
    spark = changes.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        changes.repartitionByRange(n, key, "lsn").withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    )
    heads = ranged.groupBy("_part").agg(F.min(F.struct(key, "lsn", carry)).alias("_head"))
    following = heads.select("_part", F.lead("_head").over(Window.orderBy("_part")).alias("_following"))
    within = Window.partitionBy("_part").orderBy(key, "lsn")
    after = F.coalesce(F.lead(F.struct(key, "lsn", carry)).over(within), F.col("_following"))
    return (
        ranged.join(F.broadcast(following), "_part")
        .withColumn("_next", after)
        .withColumn(f"next_{carry}", F.when(F.col(f"_next.{key}") == F.col(key), F.col(f"_next.{carry}")))
        .drop("_part", "_following", "_next")
    )


# -------------------------------------------------------------- late landings


def late_landings(first: DataFrame, partitions: int | None = None) -> DataFrame:
    """Changes that landed after a higher position had already landed.

    ``first`` has one row per lsn with its first ``landed_at``.  Adds
    ``max_lsn_before``: the highest lsn among changes that landed strictly
    earlier.  No step runs in a single task, even when one landing instant
    holds a large share of all changes:

    1. rows collapse to one row per landing instant (an aggregate that
       combines map-side);
    2. the distinct instants are range-partitioned, each partition's maximum
       is carried forward through a table with one row per partition, and a
       window inside each partition finishes the running maximum;
    3. every change joins its instant's value back (an equi-join that adaptive
       execution splits if one instant is hot).
    """
    spark = first.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    instants = first.groupBy("landed_at").agg(F.max("lsn").alias("_m"))
    ranged = (
        instants.repartitionByRange(n, "landed_at")
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part").agg(F.max("_m").alias("_pmax"))
    carried = per_part.select(
        "_part",
        F.max("_pmax").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    within = Window.partitionBy("_part").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.join(F.broadcast(carried), "_part").select(
        "landed_at", F.greatest(F.max("_m").over(within), F.col("_carry")).alias("max_lsn_before")
    )
    return first.join(before, "landed_at")
