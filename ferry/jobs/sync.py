"""Sync jobs for public.locations: snapshot and log-based loads, sinks, bookmarks, routing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.json import digits_to_long, is_json_object
from ferry.operators import changes as C
from ferry.plans.sync import ChangeStream, SyncSpec, full_table_sync, log_based_sync
from ferry.session import scratch_path
from ferry.sinks.table import VersionedTable
from ferry.sources.tables import SCHEMAS, read_table, table_path

LOCATIONS = ChangeStream("public", "locations", {"id": "bigint"}, C.location_row, C.LOCATION_FIELDS)
ARCHIVED_LOCATIONS = ChangeStream(
    "public_archive", "locations", {"id": "bigint"}, C.archived_location_row, C.ARCHIVED_LOCATION_FIELDS
)

STOCK_LEVELS = ChangeStream(
    "inventory", "stock_levels", {"warehouse_id": "int", "sku": "string"}, C.json_row(C.STOCK_ROW), C.STOCK_ROW.fieldNames()
)
INVOICE_LINES = ChangeStream(
    "billing", "invoiceLines", {"invoiceId": "bigint", "lineNo": "int"}, C.json_row(C.INVOICE_LINE_ROW),
    C.INVOICE_LINE_ROW.fieldNames(),
)


def destination(spark: SparkSession, root: str, start_from_dest: bool = True) -> VersionedTable:
    """A fresh destination table under the shared work folder, starting as the landed dest_locations."""
    table = VersionedTable(spark, scratch_path(spark, "dest_locations"))
    if start_from_dest:
        table.adopt(table_path(root, "dest_locations"), SCHEMAS["dest_locations"])
    return table


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "location_rows")


def full_table_sync_append(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot sync in append mode: the stripped extract added to the destination."""
    table = destination(spark, root)
    full_table_sync(_extract(spark, root), table, SyncSpec(stream="public-locations", emit_method="append"))
    return table.read()


FULL_TABLE_SYNC_APPEND_SQL = """
SELECT * FROM dest_locations
UNION ALL
SELECT id, location_id, name, address, tags, is_active, capacity, monthly_fee, opened_on, updated_at, attributes,
       notes, CAST(NULL AS TIMESTAMPTZ) AS loaded_at
FROM location_rows
"""

OVERWRITE_SPEC = SyncSpec(
    stream="public-locations",
    drop_columns=("notes",),
    column_map=(("location_id", "nexusLocationId"),),
    emit_method="replace",
)


def full_table_sync_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot sync in replace mode with notes dropped and location_id renamed."""
    table = destination(spark, root)
    full_table_sync(_extract(spark, root), table, OVERWRITE_SPEC)
    return table.read()


FULL_TABLE_SYNC_OVERWRITE_SQL = """
SELECT id, location_id AS "nexusLocationId", name, address, tags, is_active, capacity, monthly_fee, opened_on,
       updated_at, attributes
FROM location_rows
"""

UPSERT_SPEC = SyncSpec(stream="public-locations", emit_method="upsert", upsert_key=("id",), order_by="_sdc_sequence")


def full_table_sync_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot sync in upsert mode by id; the highest _sdc_sequence wins within the extract."""
    table = destination(spark, root)
    full_table_sync(_extract(spark, root), table, UPSERT_SPEC)
    return table.read()


FULL_TABLE_SYNC_UPSERT_SQL = """
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) rn FROM location_rows) WHERE rn = 1)
SELECT id, location_id, name, address, tags, is_active, capacity, monthly_fee, opened_on, updated_at, attributes,
       notes, CAST(NULL AS TIMESTAMPTZ) AS loaded_at FROM w
UNION ALL
SELECT * FROM dest_locations WHERE id NOT IN (SELECT id FROM location_rows)
"""

# A user script of the kind sync requests carry: filter, fail, answer with a
# list, or reshape the row.
FEE_SCRIPT = '''
def transform(record):
    if record["is_active"] is False:
        return None
    if record["capacity"] is None or record["monthly_fee"] is None:
        raise ValueError("capacity and monthly_fee are required")
    if record["capacity"] == -1:
        return [record]
    out = {k: v for k, v in record.items() if k != "notes"}
    out["fee_per_seat"] = record["monthly_fee"] / record["capacity"]
    return out
'''

SCRIPT_SPEC = SyncSpec(stream="public-locations", transform=FEE_SCRIPT, emit_method="replace")


def _script_sync(spark: SparkSession, root: str):
    table = destination(spark, root, start_from_dest=False)
    report = full_table_sync(_extract(spark, root), table, SCRIPT_SPEC)
    return table, report


def full_table_sync_with_script(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot sync through a user Python script; filtered and failed rows drop out."""
    table, _ = _script_sync(spark, root)
    return table.read()


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The run report of the scripted snapshot sync (counts from the passes that read and write)."""
    _, report = _script_sync(spark, root)
    return report.to_df(spark)


def _even_batch(spark: SparkSession, root: str) -> DataFrame:
    return _extract(spark, root).where(F.col("id") % 2 == 0)


def write_append(spark: SparkSession, root: str) -> DataFrame:
    """Append a batch (even ids, stripped) to the destination; columns matched by name."""
    table = destination(spark, root)
    full_table_sync(_even_batch(spark, root), table, SyncSpec(emit_method="append"))
    return table.read()


WRITE_APPEND_SQL = """
SELECT * FROM dest_locations
UNION ALL
SELECT id, location_id, name, address, tags, is_active, capacity, monthly_fee, opened_on, updated_at, attributes,
       notes, CAST(NULL AS TIMESTAMPTZ) AS loaded_at
FROM location_rows WHERE id % 2 = 0
"""


def write_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert a batch (even ids) by id; the latest batch row per id wins as a whole row."""
    table = destination(spark, root)
    full_table_sync(_even_batch(spark, root), table, UPSERT_SPEC)
    return table.read()


WRITE_UPSERT_SQL = """
WITH w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) rn
                 FROM location_rows WHERE id % 2 = 0) WHERE rn = 1)
SELECT id, location_id, name, address, tags, is_active, capacity, monthly_fee, opened_on, updated_at, attributes,
       notes, CAST(NULL AS TIMESTAMPTZ) AS loaded_at FROM w
UNION ALL
SELECT * FROM dest_locations WHERE id NOT IN (SELECT id FROM w)
"""


def write_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Replace the destination's contents with a batch (even ids)."""
    table = destination(spark, root)
    full_table_sync(_even_batch(spark, root), table, SyncSpec(emit_method="overwrite"))
    return table.read()


WRITE_OVERWRITE_SQL = """
SELECT id, location_id, name, address, tags, is_active, capacity, monthly_fee, opened_on, updated_at, attributes, notes
FROM location_rows WHERE id % 2 = 0
"""


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_log")


def log_based_sync_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-based sync of public.locations into the destination; deletes ignored."""
    table = destination(spark, root)
    log_based_sync(_log(spark, root), table, LOCATIONS, hard_delete=False)
    return table.read()


def log_based_sync_hard_delete(spark: SparkSession, root: str) -> DataFrame:
    """Log-based sync of public.locations with hard_delete: deletes remove rows."""
    table = destination(spark, root)
    log_based_sync(_log(spark, root), table, LOCATIONS, hard_delete=True)
    return table.read()


RESUME_STOP = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)


def log_based_sync_resumed(spark: SparkSession, root: str) -> DataFrame:
    """A log-based sync stopped at 2026-11-15 and resumed from its saved bookmark.

    Run 1 sees what had landed before the stop; run 2 sees everything and
    starts from run 1's committed bookmark.  The result equals one
    uninterrupted run.
    """
    table = destination(spark, root)
    log = _log(spark, root)
    log_based_sync(log.where(F.col("landed_at") < F.lit(RESUME_STOP)), table, LOCATIONS)
    log_based_sync(log, table, LOCATIONS)
    return table.read()


INVOICE_SPEC = SyncSpec(stream="billing-invoiceLines", emit_method="append", drop_columns=("amount",))


def log_based_sync_append(spark: SparkSession, root: str) -> DataFrame:
    """Every inserted or updated version of billing.invoiceLines as a row of its own."""
    table = VersionedTable(spark, scratch_path(spark, "invoice_lines"))
    log_based_sync(_log(spark, root), table, INVOICE_LINES, spec=INVOICE_SPEC)
    return table.read()


LOG_BASED_SYNC_APPEND_SQL = """
SELECT CAST(json_extract_string(new_row, '$.invoiceId') AS BIGINT) AS "invoiceId",
       CAST(json_extract_string(new_row, '$.lineNo') AS INTEGER) AS "lineNo",
       CAST(json_extract_string(new_row, '$.Amount') AS DECIMAL(12,2)) AS "Amount",
       json_extract_string(new_row, '$.currency') AS currency, json_extract_string(new_row, '$.Description') AS "Description"
FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn
      FROM change_log WHERE schema_name = 'billing' AND table_name = 'invoiceLines')
WHERE rn = 1 AND op IN ('I', 'U') AND CASE WHEN json_valid(new_row) THEN json_type(new_row) = 'OBJECT' END
"""

# Stock that can still be sold; rows whose reservations exceed the stock are errors.
AVAILABLE_STOCK = """
def transform(record):
    if record["reserved"] is None:
        return None
    if record["qty"] is None or record["qty"] < record["reserved"]:
        raise ValueError("less stock than reserved")
    return {**record, "available": record["qty"] - record["reserved"]}
"""

STOCK_SPEC = SyncSpec(
    stream="inventory-stock_levels", emit_method="upsert", upsert_key=("warehouse_id", "item_code"),
    drop_columns=("updated_at",), column_map=(("sku", "item_code"),), transform=AVAILABLE_STOCK, hard_delete=True,
    output_schema=T.StructType([
        T.StructField("warehouse_id", T.IntegerType()), T.StructField("item_code", T.StringType()),
        T.StructField("qty", T.IntegerType()), T.StructField("reserved", T.IntegerType()),
        T.StructField("available", T.IntegerType()),
    ]),
)


def log_based_sync_with_script(spark: SparkSession, root: str) -> DataFrame:
    """inventory.stock_levels by warehouse and item through a row function, with hard deletes."""
    table = VersionedTable(spark, scratch_path(spark, "stock_levels"))
    log_based_sync(_log(spark, root), table, STOCK_LEVELS, hard_delete=True, spec=STOCK_SPEC)
    return table.read()


LOG_BASED_SYNC_WITH_SCRIPT_SQL = """
WITH d AS (
  SELECT *, CASE WHEN op = 'D' AND json_valid(old_key) THEN old_key WHEN op <> 'D' AND json_valid(new_row) THEN new_row END AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn
        FROM change_log WHERE schema_name = 'inventory' AND table_name = 'stock_levels')
  WHERE rn = 1 AND op IN ('I', 'U', 'D')),
p AS (
  SELECT lsn, op, TRY_CAST(json_extract_string(k, '$.warehouse_id') AS INTEGER) AS warehouse_id,
         json_extract_string(k, '$.sku') AS item_code, TRY_CAST(json_extract_string(k, '$.qty') AS INTEGER) AS qty,
         TRY_CAST(json_extract_string(k, '$.reserved') AS INTEGER) AS reserved
  FROM d WHERE json_type(k) = 'OBJECT'),
w AS (SELECT *, row_number() OVER (PARTITION BY warehouse_id, item_code ORDER BY lsn DESC) r FROM p
      WHERE warehouse_id IS NOT NULL AND item_code IS NOT NULL AND (op = 'D' OR qty >= reserved))
SELECT warehouse_id, item_code, qty, reserved, qty - reserved AS available FROM w WHERE r = 1 AND op <> 'D'
"""


def initial_load_then_changes(spark: SparkSession, root: str) -> DataFrame:
    """public.locations loaded from its extract, then brought up to date from the change log."""
    table = destination(spark, root, start_from_dest=False)
    extract = _extract(spark, root)
    full_table_sync(extract, table, UPSERT_SPEC)
    read_at = extract.groupBy("id").agg(F.max_by("_sdc_extracted_at", "_sdc_sequence").alias("read_at"))
    log_based_sync(_log(spark, root), table, LOCATIONS, hard_delete=True, read_at=read_at)
    return table.read()


BUSY_PIPELINE = "02f26d98-b05b-44bd-9dcb-34b6b898b51d"


def _valid_states(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pipeline_states").where(is_json_object("state"))


def saved_bookmark(spark: SparkSession, root: str, pipeline_id: str, stream: str) -> int | None:
    """The lsn in the pipeline's latest readable saved state (ties: greatest job_id), or None."""
    states = _valid_states(spark, root).where(F.col("pipeline_id") == pipeline_id)
    lsn = digits_to_long(F.get_json_object("state", f"$.bookmarks['{stream}'].lsn"))
    latest = states.agg(F.max(F.struct("saved_at", "job_id", lsn.alias("lsn"))).alias("w")).collect()[0]["w"]
    return None if latest is None else latest["lsn"]


def resume_from_bookmark(spark: SparkSession, root: str) -> DataFrame:
    """The public.locations changes a log-based run reads next from the busiest pipeline's bookmark."""
    bookmark = saved_bookmark(spark, root, BUSY_PIPELINE, "public-locations")
    rows = C.of_table(_log(spark, root), "public", "locations")
    return rows if bookmark is None else rows.where(F.col("lsn") > F.lit(bookmark))


def current_bookmarks(spark: SparkSession, root: str) -> DataFrame:
    """Latest saved bookmark per pipeline and stream, with its position as an integer."""
    states = _valid_states(spark, root)
    bm = states.select(
        "pipeline_id", "saved_at", "job_id",
        F.explode(F.from_json("state", "bookmarks map<string,string>")["bookmarks"]).alias("stream", "bm"),
    ).withColumn("lsn", digits_to_long(F.get_json_object("bm", "$.lsn")))
    latest = bm.groupBy("pipeline_id", "stream").agg(F.max(F.struct("saved_at", "job_id", "lsn")).alias("w"))
    latest = latest.select("pipeline_id", "stream", F.col("w.saved_at").alias("saved_at"),
                           F.col("w.job_id").alias("_job"), F.col("w.lsn").alias("lsn"))
    earlier = bm.alias("b").join(latest.alias("l"), ["pipeline_id", "stream"]).where(
        F.struct(F.col("b.saved_at"), F.col("b.job_id")) < F.struct(F.col("l.saved_at"), F.col("l._job"))
    ).groupBy("pipeline_id", "stream").agg(F.max(F.col("b.lsn")).alias("_prior"))
    return latest.join(earlier, ["pipeline_id", "stream"], "left").select(
        "pipeline_id", "stream", "saved_at", "lsn",
        F.coalesce(F.col("_prior") > F.col("lsn"), F.lit(False)).alias("regressed"),
    )


def bookmark_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each latest saved bookmark trails the landed change log.

    Bookmarks are placed among their stream's changes by a range-partitioned
    running total (no join of every change with every bookmark).
    """
    from ferry.operators.ordering import totals_up_to_markers

    bms = current_bookmarks(spark, root).where(F.col("lsn").isNotNull()).select(
        "pipeline_id", "stream", F.col("lsn").alias("bookmark_lsn")
    )
    log = C.first_deliveries(
        _log(spark, root).select("lsn", "schema_name", "table_name", "commit_ts", "landed_at", "source_file")
    ).select(F.concat_ws("-", "schema_name", "table_name").alias("stream"), "lsn", "commit_ts")
    heads = log.groupBy("stream").agg(F.count(F.lit(1)).alias("_total"), F.max(F.struct("lsn", "commit_ts")).alias("h"))
    placed = totals_up_to_markers(
        log, bms.select("stream", F.col("bookmark_lsn").alias("lsn"), F.col("pipeline_id").alias("_id")),
        "stream", "lsn", "commit_ts",
    ).withColumnRenamed("_id", "pipeline_id")
    out = bms.join(heads, "stream", "left").join(placed, ["pipeline_id", "stream"], "left")
    return out.select(
        "pipeline_id", "stream", "bookmark_lsn",
        F.col("h.lsn").alias("head_lsn"),
        (F.coalesce(F.col("_total"), F.lit(0)) - F.coalesce(F.col("count_le"), F.lit(0))).cast("bigint").alias("pending"),
        ((F.unix_micros(F.col("h.commit_ts")) - F.unix_micros(F.col("last_le.value"))) / F.lit(1e6)).alias("lag_seconds"),
    )


# Destination of each source table: (schema, table) -> (dest schema or None, dest table).
ROUTES = {
    ("public", "locations"): ("warehouse", "dim_locations"),
    ("inventory", "stock_levels"): (None, "stock_levels"),
}
DEFAULT_DEST_SCHEMA = "public"


def route_columns(routes=ROUTES, default_schema: str = DEFAULT_DEST_SCHEMA):
    """dest_schema and dest_table columns for a change log by the route table."""
    ds, dtab = None, None
    for (s, t), (rs, rt) in routes.items():
        cond = (F.col("schema_name") == s) & (F.col("table_name") == t)
        ds = (F.when(cond, F.lit(rs or default_schema)) if ds is None else ds.when(cond, F.lit(rs or default_schema)))
        dtab = F.when(cond, F.lit(rt)) if dtab is None else dtab.when(cond, F.lit(rt))
    return ds.otherwise(F.lit(default_schema)).alias("dest_schema"), dtab.otherwise(F.col("table_name")).alias("dest_table")


def route_destination(spark: SparkSession, root: str) -> DataFrame:
    """Every change-log row landed under its destination schema and table, one folder per destination."""
    log = _log(spark, root)
    routed = log.select(*route_columns(), *log.columns)
    path = scratch_path(spark, "routed")
    routed.write.partitionBy("dest_schema", "dest_table").parquet(path)
    back = spark.read.schema(routed.schema).option("basePath", path).parquet(path)
    return back.select(*routed.columns)


ROUTE_DESTINATION_SQL = """
SELECT CASE WHEN schema_name = 'public' AND table_name = 'locations' THEN 'warehouse' ELSE 'public' END AS dest_schema,
       CASE WHEN schema_name = 'public' AND table_name = 'locations' THEN 'dim_locations' ELSE table_name END AS dest_table,
       *
FROM change_log
"""


def streaming_change_sync(spark: SparkSession, root: str) -> DataFrame:
    """public.locations changes applied continuously as the change log lands, from a checkpoint."""
    from ferry.streaming.jobs import read_landing, run_change_apply

    table = destination(spark, root)
    run_change_apply(read_landing(spark, root, "change_log"), table, LOCATIONS, f"{table.path}/_checkpoint")
    return table.read()


_LOCATION_CHANGES_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn
                 FROM change_log WHERE schema_name = 'public' AND table_name = 'locations') WHERE rn = 1),
c AS (
  SELECT *, CASE WHEN op IN ('I', 'U') AND json_valid(new_row) AND json_type(new_row) = 'OBJECT'
                 THEN TRY_CAST(json_extract_string(new_row, '$.id') AS BIGINT)
                 WHEN op = 'D' AND json_valid(old_key) THEN TRY_CAST(json_extract_string(old_key, '$.id') AS BIGINT) END AS cid
  FROM d),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY lsn DESC) r FROM c
                     WHERE cid IS NOT NULL AND op IN {ops}) WHERE r = 1),
p AS (
  SELECT cid AS id,
         json_extract_string(new_row, '$.location_id') AS location_id,
         json_extract_string(new_row, '$.name') AS name,
         CASE WHEN json_type(new_row, '$.address') = 'OBJECT' THEN struct_pack(
              line1 := json_extract_string(new_row, '$.address.line1'), city := json_extract_string(new_row, '$.address.city'),
              postal_code := json_extract_string(new_row, '$.address.postal_code'),
              country_code := json_extract_string(new_row, '$.address.country_code')) END AS address,
         CASE WHEN json_type(new_row, '$.tags') = 'ARRAY' THEN from_json(json_extract(new_row, '$.tags'), '["VARCHAR"]') END AS tags,
         CAST(json_extract_string(new_row, '$.is_active') AS BOOLEAN) AS is_active,
         CAST(json_extract_string(new_row, '$.capacity') AS INTEGER) AS capacity,
         CAST(json_extract_string(new_row, '$.monthly_fee') AS DECIMAL(12,2)) AS monthly_fee,
         CAST(json_extract_string(new_row, '$.opened_on') AS DATE) AS opened_on,
         CAST(json_extract_string(new_row, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
         CASE WHEN json_type(new_row, '$.attributes') = 'VARCHAR' THEN json_extract_string(new_row, '$.attributes')
              WHEN json_type(new_row, '$.attributes') IN ('OBJECT', 'ARRAY', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN CAST(json_extract(new_row, '$.attributes') AS VARCHAR) END AS attributes,
         json_extract_string(new_row, '$.notes') AS notes,
         CAST(NULL AS TIMESTAMPTZ) AS loaded_at
  FROM w WHERE op <> 'D')
SELECT * FROM p
UNION ALL
SELECT * FROM dest_locations WHERE id NOT IN (SELECT cid FROM w)
"""

# SQL stating what the log-based loads of public.locations return (deletes ignored, or hard deletes).
LOG_BASED_SYNC_SQL = _LOCATION_CHANGES_SQL.replace("{ops}", "('I', 'U')")
LOG_BASED_SYNC_HARD_DELETE_SQL = _LOCATION_CHANGES_SQL.replace("{ops}", "('I', 'U', 'D')")


def script_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The reject table of the scripted snapshot sync: source id, reason and error per failed row."""
    _, report = _script_sync(spark, root)
    return spark.read.parquet(report.rejects["script"])


_VALID_STATES_SQL = """
v AS (SELECT * FROM pipeline_states WHERE coalesce(json_valid(state), false) AND json_type(state) = 'OBJECT')
"""

INITIAL_LOAD_THEN_CHANGES_SQL = """
WITH x AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC) rn FROM location_rows) WHERE rn = 1),
dest_locations AS (
  SELECT id, location_id, name, address, tags, is_active, capacity, monthly_fee, opened_on, updated_at, attributes, notes,
         CAST(NULL AS TIMESTAMPTZ) AS loaded_at FROM x)
SELECT * EXCLUDE (loaded_at) FROM (""" + LOG_BASED_SYNC_HARD_DELETE_SQL.replace(
    "FROM c\n                     WHERE cid IS NOT NULL",
    "FROM c LEFT JOIN x ON x.id = c.cid\n                     WHERE commit_ts >= coalesce(x._sdc_extracted_at, "
    "(SELECT min(_sdc_extracted_at) FROM x)) AND cid IS NOT NULL",
).replace("SELECT *, row_number() OVER (PARTITION BY cid", "SELECT c.*, row_number() OVER (PARTITION BY cid") + ")"


CURRENT_BOOKMARKS_SQL = f"""
WITH {_VALID_STATES_SQL},
e AS (SELECT pipeline_id, saved_at, job_id, unnest(json_keys(json_extract(state, '$.bookmarks'))) AS stream, state
      FROM v WHERE json_type(state, '$.bookmarks') = 'OBJECT'),
b AS (SELECT *, json_extract(json_extract(state, '$.bookmarks'), '$."' || stream || '"') AS bm FROM e),
l AS (SELECT pipeline_id, saved_at, job_id, stream,
             CASE WHEN json_type(bm, '$.lsn') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(bm, '$.lsn') AS BIGINT)
                  WHEN json_type(bm, '$.lsn') = 'VARCHAR' AND regexp_full_match(json_extract_string(bm, '$.lsn'), '[0-9]+')
                  THEN TRY_CAST(json_extract_string(bm, '$.lsn') AS BIGINT) END AS lsn
      FROM b),
r AS (SELECT *, row_number() OVER (PARTITION BY pipeline_id, stream ORDER BY saved_at DESC, job_id DESC NULLS LAST) rn FROM l),
p AS (SELECT pipeline_id, stream, max(lsn) AS prior FROM r WHERE rn > 1 GROUP BY ALL)
SELECT r.pipeline_id, r.stream, r.saved_at, r.lsn, coalesce(p.prior > r.lsn, false) AS regressed
FROM r LEFT JOIN p USING (pipeline_id, stream) WHERE rn = 1
"""

RESUME_FROM_BOOKMARK_SQL = f"""
WITH {_VALID_STATES_SQL},
latest AS (SELECT state FROM v WHERE pipeline_id = '{BUSY_PIPELINE}' ORDER BY saved_at DESC, job_id DESC NULLS LAST LIMIT 1),
b AS (SELECT CASE WHEN json_type(state, '$.bookmarks."public-locations".lsn') IN ('UBIGINT', 'BIGINT')
                  THEN CAST(json_extract_string(state, '$.bookmarks."public-locations".lsn') AS BIGINT)
                  WHEN regexp_full_match(json_extract_string(state, '$.bookmarks."public-locations".lsn'), '[0-9]+')
                  THEN CAST(json_extract_string(state, '$.bookmarks."public-locations".lsn') AS BIGINT) END AS lsn FROM latest)
SELECT c.* FROM change_log c
WHERE c.schema_name = 'public' AND c.table_name = 'locations'
  AND c.lsn > coalesce((SELECT lsn FROM b), -1)
"""

BOOKMARK_LAG_SQL = f"""
WITH cb AS ({CURRENT_BOOKMARKS_SQL}),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn FROM change_log) WHERE rn = 1),
s AS (SELECT schema_name || '-' || table_name AS stream, lsn, commit_ts FROM d),
h AS (SELECT stream, max(lsn) AS head FROM s GROUP BY stream),
hc AS (SELECT s.stream, s.commit_ts AS head_ts FROM s JOIN h ON s.stream = h.stream AND s.lsn = h.head),
b AS (SELECT pipeline_id, stream, lsn AS bookmark_lsn FROM cb WHERE lsn IS NOT NULL),
p AS (SELECT b.pipeline_id, b.stream, count(s.lsn) FILTER (WHERE s.lsn > b.bookmark_lsn) AS pending,
             max(s.lsn) FILTER (WHERE s.lsn <= b.bookmark_lsn) AS below
      FROM b LEFT JOIN s ON s.stream = b.stream GROUP BY ALL),
bc AS (SELECT p.*, s.commit_ts AS below_ts FROM p LEFT JOIN s ON s.stream = p.stream AND s.lsn = p.below)
SELECT b.pipeline_id, b.stream, b.bookmark_lsn, h.head AS head_lsn, coalesce(bc.pending, 0) AS pending,
       (epoch_us(hc.head_ts) - epoch_us(bc.below_ts)) / 1e6 AS lag_seconds
FROM b LEFT JOIN h ON b.stream = h.stream LEFT JOIN hc ON b.stream = hc.stream
LEFT JOIN bc ON b.pipeline_id = bc.pipeline_id AND b.stream = bc.stream
"""


FULL_TABLE_SYNC_WITH_SCRIPT_SQL = """
SELECT id, location_id, name, address, tags, is_active, capacity, monthly_fee, opened_on, updated_at, attributes,
       CAST(monthly_fee AS DOUBLE) / capacity AS fee_per_seat
FROM location_rows
WHERE is_active IS NOT FALSE AND capacity IS NOT NULL AND monthly_fee IS NOT NULL AND capacity <> -1 AND capacity <> 0
"""

RUN_METRICS_SQL = """
WITH k AS (SELECT count(*) AS n FROM location_rows
           WHERE is_active IS NOT FALSE AND capacity IS NOT NULL AND monthly_fee IS NOT NULL AND capacity <> -1 AND capacity <> 0),
r AS (SELECT count(*) AS n FROM location_rows)
SELECT 'completed' AS status, r.n AS rows_read, k.n AS rows_upserted, greatest(r.n - k.n, 0) AS rows_dropped,
       0 AS rows_deleted, CAST(NULL AS BIGINT) AS lsn_end, 'FULL_TABLE' AS replication_method_used,
       CAST(NULL AS VARCHAR) AS error
FROM r, k
"""


SCRIPT_REJECTS_SQL = """
SELECT id,
       CASE WHEN capacity = -1 AND monthly_fee IS NOT NULL THEN 'not_a_row' ELSE 'raised' END AS reason,
       CASE WHEN capacity IS NULL OR monthly_fee IS NULL THEN 'ValueError: capacity and monthly_fee are required'
            WHEN capacity = -1 THEN 'transform returned list, not a row'
            ELSE 'ZeroDivisionError: float division by zero' END AS error
FROM location_rows
WHERE is_active IS NOT FALSE AND (capacity IS NULL OR monthly_fee IS NULL OR capacity = -1 OR capacity = 0)
"""
