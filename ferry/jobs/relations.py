"""Jobs that relate the replicated tables, rows and transactions of a landed change log to each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.jobs.changelog import SOURCE_KEYS, live_rows_of_all_streams
from ferry.operators import moves
from ferry.operators.columns import strip_metadata
from ferry.operators.matching import meaning, suggested_pairs
from ferry.operators.references import column_values, load_layers, shared_values
from ferry.session import checkpoint_root
from ferry.sources.tables import read_table

SNAPSHOT_LANDED_BY = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)
#: A table refers to another one if this share of a column's values are keys there.
REFERENCE_SHARE = 0.9


def table_references(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of columns of different tables with common values, and how much of the first the second holds.

    Besides the live rows of the change log, the ids in the extract of public.locations count as that table's.
    """
    live = live_rows_of_all_streams(read_table(spark, root, "change_log")).select("schema_name", "table_name", "row")
    extracted = read_table(spark, root, "location_rows").where("id IS NOT NULL").select(
        F.lit("public").alias("schema_name"), F.lit("locations").alias("table_name"), F.to_json(F.struct("id")).alias("row")
    )
    single = [f"{schema}.{table}.{keys[0]}" for (schema, table), keys in SOURCE_KEYS.items() if len(keys) == 1]
    found = shared_values(column_values(live.unionByName(extracted)))
    return found.select(
        "schema_name", "table_name", "column", "ref_schema", "ref_table", "ref_column", "n_values", "n_contained", "share",
        F.concat_ws(".", "ref_schema", "ref_table", "ref_column").isin(single).alias("to_key"),
    )


def load_order(spark: SparkSession, root: str) -> DataFrame:
    """The layer in which each replicated table has to be loaded, so that rows come after those they refer to.

    References come from :func:`table_references`; only one row per pair of tables reaches the session.
    """
    name = F.concat_ws(".", "schema_name", "table_name")
    live = live_rows_of_all_streams(read_table(spark, root, "change_log"))
    tables = {r.name: (r.schema_name, r.table_name) for r in live.select("schema_name", "table_name", name.alias("name")).distinct().collect()}
    edges = table_references(spark, root).where(F.col("to_key") & (F.col("share") >= REFERENCE_SHARE))
    pairs = edges.select(name.alias("a"), F.concat_ws(".", "ref_schema", "ref_table").alias("b")).distinct().collect()
    references = {t: sorted({p.b for p in pairs if p.a == t}) for t in tables}
    layers = load_layers(tables, references)
    return spark.createDataFrame(
        [(*tables[t], layers[t], references[t]) for t in sorted(tables)], "schema_name string, table_name string, layer int, refs array<string>"
    )


def suggest_column_map(spark: SparkSession, root: str) -> DataFrame:
    """Which field of the logged public.locations rows each column of the extract holds, by values alone.

    Values are brought together once for all pairs; only counts per pair of columns reach the session.
    """
    checkpoint_root(spark)
    written = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    side = lambda df, name, row: df.select(F.lit("").alias("schema_name"), F.lit(name).alias("table_name"), row.alias("row"))
    extract = strip_metadata(read_table(spark, root, "location_rows"))
    logged = read_table(spark, root, "change_log").where("schema_name = 'public' AND table_name = 'locations' AND new_row IS NOT NULL")
    rows = side(extract, "column", F.to_json(F.struct(*extract.columns), written)).unionByName(side(logged, "field", F.col("new_row")))
    values = column_values(rows, meaning).checkpoint()
    sizes = {(r.table_name, r.column): r.n for r in values.groupBy("table_name", "column").agg(F.count(F.lit(1)).alias("n")).collect()}
    common = {(r.column, r.ref_column): r.n_contained for r in shared_values(values).where("table_name = 'column'").collect()}
    columns = {c: sizes.get(("column", c), 0) for c in extract.columns}
    fields = {f: n for (side_name, f), n in sizes.items() if side_name == "field"}
    return spark.createDataFrame(suggested_pairs(columns, fields, common), "column string, field string, overlap double, doubtful boolean")


def key_change_chains(spark: SparkSession, root: str) -> DataFrame:
    """Rows of all replicated tables that now stand under another key than before, or came back to it."""
    return moves.key_chains(read_table(spark, root, "change_log"), SOURCE_KEYS)


def consistent_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All replicated tables as landed by 2026-11-15T00:00:00Z, in which no source transaction shows in part."""
    return moves.whole_transactions(read_table(spark, root, "change_log"), SOURCE_KEYS, SNAPSHOT_LANDED_BY)[0]


def held_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transactions that :func:`consistent_snapshot` holds back: incomplete ones, and those waiting for another."""
    return moves.whole_transactions(read_table(spark, root, "change_log"), SOURCE_KEYS, SNAPSHOT_LANDED_BY)[1]
