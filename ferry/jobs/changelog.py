"""Jobs over the landed multi-table change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferry.functions.json import is_json_object
from ferry.operators import changes as C
from ferry.sources.tables import read_table

# Key columns of each replicated source table, in key order.
SOURCE_KEYS = {
    ("public", "locations"): ["id"],
    ("public_archive", "locations"): ["id"],
    ("public", "devices"): ["device_id"],
    ("inventory", "stock_levels"): ["warehouse_id", "sku"],
    ("billing", "invoiceLines"): ["invoiceId", "lineNo"],
}

LOCATION_KEYS = {("public", "locations"): ["id"]}
DEVICE_KEYS = {("public", "devices"): ["device_id"]}


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "change_log")


def dedupe_change_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per change position: the earliest landing, with its delivery count."""
    return C.first_deliveries(_log(spark, root), with_count=True)


DEDUPE_CHANGE_LOG_SQL = """
SELECT lsn, xid, commit_ts, schema_name, table_name, op, old_key, new_row, landed_at, source_file, deliveries
FROM (
  SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) AS rn,
         count(*) OVER (PARTITION BY lsn) AS deliveries
  FROM change_log)
WHERE rn = 1
"""


def _location_changes(spark: SparkSession, root: str, payload: bool = True, where=None) -> DataFrame:
    """public.locations changes, one per position, keyed by id (changes without an id are ignored).

    The id is derived from every delivery before the de-duplication, so
    without ``payload`` the JSON texts never cross the shuffle.
    """
    rows = C.of_table(_log(spark, root), "public", "locations")
    if where is not None:
        rows = rows.where(where)
    keyed = rows.withColumn(
        "id",
        F.when(F.col("op").isin("I", "U") & is_json_object("new_row"), F.get_json_object("new_row", "$.id"))
        .when(F.col("op") == "D", F.get_json_object("old_key", "$.id"))
        .try_cast("bigint"),
    )
    if not payload:
        keyed = keyed.select("lsn", "commit_ts", "op", "id", "landed_at", "source_file")
    return C.first_deliveries(keyed).where(F.col("id").isNotNull())


def latest_row_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The latest change of every public.locations id, deletes included."""
    latest = C.latest_per_key(_location_changes(spark, root, payload=False), ["id"], ["commit_ts", "op"])
    return latest.select(
        "id", "lsn", "commit_ts", C.op_name(F.col("op")).alias("op"), (F.col("op") == "D").alias("deleted")
    )


LATEST_ROW_PER_KEY_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn
                 FROM change_log WHERE schema_name = 'public' AND table_name = 'locations') WHERE rn = 1),
k AS (
  SELECT lsn, commit_ts, op,
         TRY_CAST(CASE WHEN op IN ('I','U') AND json_valid(new_row) AND json_type(new_row) = 'OBJECT'
                       THEN json_extract(new_row, '$.id')
                       WHEN op = 'D' AND json_valid(old_key) THEN json_extract(old_key, '$.id') END AS BIGINT) AS id
  FROM d)
SELECT id, lsn, commit_ts,
       CASE op WHEN 'I' THEN 'insert' WHEN 'U' THEN 'update' WHEN 'D' THEN 'delete' WHEN 'T' THEN 'truncate' ELSE op END AS op,
       op = 'D' AS deleted
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) r FROM k WHERE id IS NOT NULL) WHERE r = 1
"""

SNAPSHOT_CUT = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)

SNAPSHOT_AS_OF_COMMIT_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn
                 FROM change_log WHERE schema_name = 'public' AND table_name = 'locations'
                   AND commit_ts <= TIMESTAMPTZ '2026-11-15 00:00:00+00') WHERE rn = 1),
c AS (
  SELECT *, CASE WHEN op IN ('I', 'U') AND json_valid(new_row) AND json_type(new_row) = 'OBJECT'
                 THEN TRY_CAST(json_extract_string(new_row, '$.id') AS BIGINT)
                 WHEN op = 'D' AND json_valid(old_key) THEN TRY_CAST(json_extract_string(old_key, '$.id') AS BIGINT) END AS cid
  FROM d),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY lsn DESC) r FROM c WHERE cid IS NOT NULL) WHERE r = 1)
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
       lsn AS as_of_lsn
FROM w WHERE op <> 'D'
"""


def snapshot_as_of(spark: SparkSession, root: str, cut: dt.datetime) -> DataFrame:
    """public.locations as of commit time ``cut``: each id's latest change by then, unless a delete."""
    changes = _location_changes(spark, root, where=F.col("commit_ts") <= F.lit(cut))
    latest = C.latest_per_key(changes, ["id"], ["op", "new_row"])
    live = latest.where(F.col("op") != "D")
    return live.select(
        "id", *[c for c in C.location_row(F.col("new_row"))][1:], F.col("lsn").alias("as_of_lsn")
    )


def snapshot_as_of_commit(spark: SparkSession, root: str) -> DataFrame:
    """public.locations rebuilt from the change log as of 2026-11-15T00:00:00Z."""
    return snapshot_as_of(spark, root, SNAPSHOT_CUT)


def row_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every public.locations row, with the commit times between which it held."""
    changes = C.with_next_change(_location_changes(spark, root), "id", "commit_ts").where(F.col("op") != "D")
    return changes.select(
        "lsn", "id", *C.location_row(F.col("new_row"))[1:],
        F.col("commit_ts").alias("valid_from"), F.col("next_commit_ts").alias("valid_to"),
    )


def late_landed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes that landed after a higher position had already landed."""
    first = C.first_deliveries(
        _log(spark, root).select("lsn", "schema_name", "table_name", "commit_ts", "landed_at", "source_file")
    ).drop("source_file")
    late = C.late_landings(first).where(F.col("max_lsn_before") > F.col("lsn"))
    return late.select(
        "lsn", "schema_name", "table_name", "commit_ts", "landed_at",
        ((F.unix_micros("landed_at") - F.unix_micros("commit_ts")) / F.lit(1_000_000.0)).alias("delay_seconds"),
        "max_lsn_before",
    )


ROW_HISTORY_SQL = (
    SNAPSHOT_AS_OF_COMMIT_SQL.replace("AND commit_ts <= TIMESTAMPTZ '2026-11-15 00:00:00+00'", "")
    .replace("row_number() OVER (PARTITION BY cid ORDER BY lsn DESC) r", "lead(commit_ts) OVER (PARTITION BY cid ORDER BY lsn) AS valid_to")
    .replace("WHERE cid IS NOT NULL) WHERE r = 1", "WHERE cid IS NOT NULL)")
    .replace("lsn AS as_of_lsn", "lsn, commit_ts AS valid_from, valid_to")
)

LATE_LANDED_CHANGES_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn FROM change_log) WHERE rn = 1),
m AS (
  SELECT *, max(lsn) OVER (ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS max_lsn_before FROM d)
SELECT lsn, schema_name, table_name, commit_ts, landed_at,
       (epoch_us(landed_at) - epoch_us(commit_ts)) / 1e6 AS delay_seconds, max_lsn_before
FROM m WHERE max_lsn_before > lsn
"""


def transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per source transaction: size, tables, operations, position range and full landing time."""
    d = C.first_deliveries(
        _log(spark, root).select("lsn", "xid", "commit_ts", "schema_name", "table_name", "op", "landed_at", "source_file")
    )
    op = F.col("op")
    return d.groupBy("xid").agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.min("lsn").alias("first_lsn"),
        F.max("lsn").alias("last_lsn"),
        F.max("commit_ts").alias("commit_ts"),
        F.sort_array(F.collect_set(F.concat_ws(".", "schema_name", "table_name"))).alias("tables"),
        F.count(F.when(op == "I", 1)).alias("n_insert"),
        F.count(F.when(op == "U", 1)).alias("n_update"),
        F.count(F.when(op == "D", 1)).alias("n_delete"),
        F.count(F.when(op == "T", 1)).alias("n_truncate"),
        F.max("landed_at").alias("last_landed_at"),
    )


TRANSACTION_SUMMARY_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn FROM change_log) WHERE rn = 1)
SELECT xid, count(*) AS n_changes, min(lsn) AS first_lsn, max(lsn) AS last_lsn, max(commit_ts) AS commit_ts,
       list_sort(list_distinct(list(schema_name || '.' || table_name))) AS tables,
       count(*) FILTER (WHERE op = 'I') AS n_insert, count(*) FILTER (WHERE op = 'U') AS n_update,
       count(*) FILTER (WHERE op = 'D') AS n_delete, count(*) FILTER (WHERE op = 'T') AS n_truncate,
       max(landed_at) AS last_landed_at
FROM d GROUP BY xid
"""


def top_keys(counts: DataFrame, group: list[str], k: int, salt_buckets: int = 64) -> DataFrame:
    """Top ``k`` keys by ``n_changes`` per group, ties by key text ascending.

    Two-phase: the top ``k`` within each (group, hash bucket of key) first, then
    the top ``k`` of those per group, so no group's keys are sorted in one task.
    """
    order = [F.col("n_changes").desc(), F.col("key").asc()]
    salted = counts.withColumn("_b", F.pmod(F.xxhash64("key"), F.lit(salt_buckets)))
    w1 = Window.partitionBy(*group, "_b").orderBy(*order)
    pre = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_b")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)


def hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most-changed keys of each table, to show skew before keyed writes."""
    keyed = C.with_change_key(_log(spark, root), SOURCE_KEYS, updates_from="old_key")
    d = C.first_deliveries(keyed.select("lsn", "schema_name", "table_name", "key", "landed_at", "source_file"))
    counts = d.where(F.col("key").isNotNull()).groupBy("schema_name", "table_name", "key").agg(
        F.count(F.lit(1)).alias("n_changes")
    )
    return top_keys(counts, ["schema_name", "table_name"], 20).select(
        "schema_name", "table_name", "rank", "key", "n_changes"
    )


def live_rows_of_all_streams(log: DataFrame) -> DataFrame:
    """The current live row of every key of every configured table; deletes ignored."""
    known = F.lit(False)
    for s, t in SOURCE_KEYS:
        known = known | ((F.col("schema_name") == s) & (F.col("table_name") == t))
    d = C.first_deliveries(log).where(known)  # copies of a change may disagree on the table: the first one counts
    upserts = d.where(F.col("op").isin("I", "U") & is_json_object("new_row"))
    keyed = upserts.withColumn("key", C.rendered_key(F.col("new_row"), SOURCE_KEYS)).where(F.col("key").isNotNull())
    latest = C.latest_per_key(keyed, ["schema_name", "table_name", "key"], ["new_row"])
    return latest.select("schema_name", "table_name", "key", "lsn", F.col("new_row").alias("row"))


def apply_all_streams(spark: SparkSession, root: str) -> DataFrame:
    """The whole multi-table log applied in one job: one destination folder and one bookmark per source table."""
    from ferry.session import scratch_path
    from ferry.sinks.table import VersionedTable

    log = _log(spark, root)
    live = live_rows_of_all_streams(log)
    heads = C.first_deliveries(log.select("lsn", "schema_name", "table_name", "landed_at", "source_file")).groupBy(
        "schema_name", "table_name").agg(F.max("lsn").alias("lsn")).collect()
    bookmarks = {f"{r.schema_name}-{r.table_name}": {"lsn": int(r.lsn)} for r in heads}
    table = VersionedTable(spark, scratch_path(spark, "all_streams"))
    table.overwrite(live, bookmark=bookmarks, partition_by=["schema_name", "table_name"])
    return table.read().select("schema_name", "table_name", "key", "lsn", "row")


def quarantine_bad_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change-log rows that cannot be applied, each with the first reason that holds."""
    log = _log(spark, root)
    return log.withColumn("reason", C.quarantine_reason(SOURCE_KEYS)).where(F.col("reason").isNotNull())


def scan_devices(spark: SparkSession, root: str) -> DataFrame:
    """public.devices changes normalised to one typed row per position."""
    d = C.first_deliveries(C.of_table(_log(spark, root), "public", "devices"))
    return d.select(
        "lsn", "xid", "commit_ts", "landed_at",
        C.op_name(F.col("op")).alias("op"),
        F.get_json_object("old_key", "$.device_id").try_cast("bigint").alias("old_device_id"),
        *C.device_row(F.when(is_json_object("new_row"), F.col("new_row"))),
        (F.col("new_row").isNull() | is_json_object("new_row")).alias("payload_ok"),
    )


def scan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the landed change log of public.devices into typed rows."""
    return scan_devices(spark, root)


def device_stream():
    """How public.devices changes are read: key device_id, typed row parser."""
    from ferry.plans.sync import ChangeStream

    return ChangeStream("public", "devices", {"device_id": "bigint"}, C.device_row, C.DEVICE_FIELDS)


def _device_changes(spark: SparkSession, root: str, hard_delete: bool) -> DataFrame:
    """public.devices' change feed applied to an empty table with the log-based sync."""
    from ferry.plans.sync import log_based_sync
    from ferry.session import scratch_path
    from ferry.sinks.table import VersionedTable

    table = VersionedTable(spark, scratch_path(spark, "devices"))
    log_based_sync(_log(spark, root), table, device_stream(), hard_delete=hard_delete)
    return table.read().select(*C.DEVICE_FIELDS)


def apply_changes(spark: SparkSession, root: str) -> DataFrame:
    """Load public.devices' changes into an empty table; latest change per key wins, deletes ignored."""
    return _device_changes(spark, root, hard_delete=False)


def apply_changes_hard_delete(spark: SparkSession, root: str) -> DataFrame:
    """As :func:`apply_changes`, but a delete as the latest change leaves no row."""
    return _device_changes(spark, root, hard_delete=True)


def change_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly change counts per table and operation, computed as a checkpointed stream."""
    from ferry.session import scratch_path
    from ferry.sinks.table import VersionedTable
    from ferry.streaming.jobs import read_landing, run_change_counts

    work = scratch_path(spark, "change_counts")
    result = VersionedTable(spark, f"{work}/table")
    run_change_counts(read_landing(spark, root, "change_log"), result, f"{work}/checkpoint")
    return result.read().select("hour_start", "schema_name", "table_name", "op", "n_changes", "last_landed_at")


CHANGE_COUNTS_BY_HOUR_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn FROM change_log) WHERE rn = 1)
SELECT time_bucket(INTERVAL 1 HOUR, commit_ts) AS hour_start, schema_name, table_name, op,
       count(*) AS n_changes, max(landed_at) AS last_landed_at
FROM d GROUP BY ALL
"""


SILENCE = dt.timedelta(days=14)
LATENESS = dt.timedelta(days=7)


def device_activity(log: DataFrame) -> DataFrame:
    """Changes of public.devices by device without their payloads; ``usable`` is null for rows of other tables."""
    device = (F.col("schema_name") == "public") & (F.col("table_name") == "devices")
    keyed = C.with_change_key(log, DEVICE_KEYS)
    return keyed.select(
        F.get_json_object("key", "$.device_id").try_cast("bigint").alias("device_id"),
        "lsn", "commit_ts", "op", "landed_at", "source_file",
        F.when(device, C.quarantine_reason(DEVICE_KEYS).isNull()).alias("usable"),
    )


def silent_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices without a change for 14 days, found by a checkpointed stream over the landing log."""
    from ferry.session import scratch_path
    from ferry.sinks.table import VersionedTable
    from ferry.streaming.jobs import read_landing
    from ferry.streaming.silence import run_silence_reports

    work = scratch_path(spark, "silent_devices")
    reports = VersionedTable(spark, f"{work}/reports")
    run_silence_reports(
        device_activity(read_landing(spark, root, "change_log")), "device_id", reports,
        VersionedTable(spark, f"{work}/memory"), f"{work}/checkpoint", SILENCE, LATENESS,
    )
    return reports.read()


def infer_payload_schema(spark: SparkSession, root: str) -> DataFrame:
    """Each table's row schema inferred from all its new_row payloads, folded to JSON kinds."""
    return payload_schema(_log(spark, root))


def payload_schema(log: DataFrame) -> DataFrame:
    """``schema_name, table_name, column, type, nullable, n_present`` for every field of the logged rows."""
    from ferry.operators.rows import fold_variant_type

    log = log.where(is_json_object("new_row"))
    per_table = log.groupBy("schema_name", "table_name").agg(F.count(F.lit(1)).alias("_rows"))
    entries = log.select(
        "schema_name", "table_name", F.from_json("new_row", "map<string,string>").alias("texts"),
        F.explode(F.from_json("new_row", "map<string,variant>")).alias("column", "v"),
    ).withColumn("text", F.col("texts")[F.col("column")]).drop("texts")
    # A variant keeps 2.0 as the integer 2; the text tells them apart.
    fraction = F.schema_of_variant("v").rlike("^(BIGINT|DECIMAL|DOUBLE)") & F.col("text").rlike("[.eE]")
    present = F.col("v").isNotNull() & ~F.is_variant_null(F.col("v"))
    kinds = entries.groupBy("schema_name", "table_name", "column").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count(F.when(~present, 1)).alias("_nulls"),
        F.schema_of_variant_agg(F.when(present, F.col("v"))).alias("_t"),
        F.coalesce(F.bool_or(fraction), F.lit(False)).alias("_fraction"),
    )
    folded = fold_variant_type(F.coalesce(F.col("_t"), F.lit("VOID")))
    out = kinds.join(per_table, ["schema_name", "table_name"])
    return out.select(
        "schema_name", "table_name", "column",
        F.when((folded == "integer") & F.col("_fraction"), "number").otherwise(folded).alias("type"),
        ((F.col("n_present") < F.col("_rows")) | (F.col("_nulls") > 0)).alias("nullable"),
        "n_present",
    )


_FIRST_SQL = """
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn FROM change_log) WHERE rn = 1)
"""


def _key_sql(src: str) -> str:
    """SQL for the compact key JSON of ``src``; validity is checked first so bad JSON is never inspected."""
    parts = []
    for (schema, table), keys in SOURCE_KEYS.items():
        ok = " AND ".join(f"coalesce(json_type({src}, '$.\"{k}\"') NOT IN ('NULL'), false)" for k in keys)
        text = " || ',' || ".join(f"'\"{k}\":' || CAST(json_extract({src}, '$.\"{k}\"') AS VARCHAR)" for k in keys)
        parts.append(
            f"WHEN schema_name = '{schema}' AND table_name = '{table}' "
            f"THEN CASE WHEN json_type({src}) = 'OBJECT' THEN CASE WHEN {ok} THEN '{{' || {text} || '}}' END END"
        )
    return f"CASE WHEN coalesce(json_valid({src}), false) THEN CASE " + " ".join(parts) + " END END"


HOT_KEYS_SQL = f"""
WITH {_FIRST_SQL},
k AS (SELECT schema_name, table_name,
             CASE WHEN op = 'I' THEN {_key_sql('new_row')} WHEN op IN ('U', 'D') THEN {_key_sql('old_key')} END AS key
      FROM d),
c AS (SELECT schema_name, table_name, key, count(*) AS n_changes FROM k WHERE key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY schema_name, table_name ORDER BY n_changes DESC, key) AS rank FROM c)
SELECT schema_name, table_name, CAST(rank AS INTEGER) AS rank, key, n_changes FROM r WHERE rank <= 20
"""

QUARANTINE_BAD_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
      WHEN op IS NULL OR op NOT IN ('I', 'U', 'D', 'T') THEN 'unknown_op'
      WHEN op = 'T' THEN 'truncate'
      WHEN op IN ('I', 'U') AND NOT coalesce(CASE WHEN json_valid(new_row) THEN json_type(new_row) = 'OBJECT' END, false)
      THEN 'bad_payload'
      WHEN (schema_name, table_name) IN ({", ".join(f"('{s}', '{t}')" for s, t in SOURCE_KEYS)})
           AND ((op IN ('U', 'D') AND {_key_sql('old_key')} IS NULL) OR (op IN ('I', 'U') AND {_key_sql('new_row')} IS NULL))
      THEN 'missing_key' END AS reason
  FROM change_log)
WHERE reason IS NOT NULL
"""

_DEVICES_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn
                          FROM change_log WHERE schema_name = 'public' AND table_name = 'devices') WHERE rn = 1),
s AS (
  SELECT lsn, xid, commit_ts, landed_at,
         CASE op WHEN 'I' THEN 'insert' WHEN 'U' THEN 'update' WHEN 'D' THEN 'delete' WHEN 'T' THEN 'truncate' ELSE op END AS op,
         TRY_CAST(json_extract_string(old_key, '$.device_id') AS BIGINT) AS old_device_id,
         CASE WHEN ok THEN CAST(json_extract_string(new_row, '$.device_id') AS BIGINT) END AS device_id,
         CASE WHEN ok THEN CAST(json_extract_string(new_row, '$.location_id') AS BIGINT) END AS location_id,
         CASE WHEN ok THEN json_extract_string(new_row, '$.serial') END AS serial,
         CASE WHEN ok THEN json_extract_string(new_row, '$.firmware') END AS firmware,
         CASE WHEN ok THEN CAST(json_extract_string(new_row, '$.last_seen') AS TIMESTAMPTZ) END AS last_seen,
         CASE WHEN ok THEN CAST(json_extract_string(new_row, '$.battery') AS DOUBLE) END AS battery,
         CASE WHEN ok THEN CAST(json_extract_string(new_row, '$.rssi') AS INTEGER) END AS rssi,
         CASE WHEN ok AND json_type(new_row, '$.meta') = 'OBJECT' THEN struct_pack(
              model := json_extract_string(new_row, '$.meta.model'),
              flags := CASE WHEN json_type(new_row, '$.meta.flags') = 'ARRAY'
                            THEN from_json(json_extract(new_row, '$.meta.flags'), '["VARCHAR"]') END) END AS meta,
         new_row IS NULL OR ok AS payload_ok
  FROM (SELECT *, coalesce(json_valid(new_row), false) AND json_type(new_row) = 'OBJECT' AS ok FROM d))
"""

SCAN_CHANGES_SQL = _DEVICES_SQL + "SELECT * FROM s"

_APPLY_DEVICES_SQL = _DEVICES_SQL + """,
k AS (SELECT *, CASE WHEN op = 'delete' THEN old_device_id ELSE device_id END AS k FROM s
      WHERE (op IN ('insert', 'update') AND payload_ok AND device_id IS NOT NULL) {deletes}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY lsn DESC) r FROM k) WHERE r = 1)
SELECT device_id, location_id, serial, firmware, last_seen, battery, rssi, meta FROM w WHERE op <> 'delete'
"""
APPLY_CHANGES_SQL = _APPLY_DEVICES_SQL.replace("{deletes}", "")
APPLY_CHANGES_HARD_DELETE_SQL = _APPLY_DEVICES_SQL.replace(
    "{deletes}", "OR (op = 'delete' AND old_device_id IS NOT NULL)"
)

APPLY_ALL_STREAMS_SQL = f"""
WITH {_FIRST_SQL},
k AS (SELECT schema_name, table_name, lsn, new_row, {_key_sql('new_row')} AS key FROM d WHERE op IN ('I', 'U')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY schema_name, table_name, key ORDER BY lsn DESC) r
                     FROM k WHERE key IS NOT NULL) WHERE r = 1)
SELECT schema_name, table_name, key, lsn, new_row AS row FROM w
"""


INFER_PAYLOAD_SCHEMA_SQL = """
WITH j AS (SELECT schema_name, table_name, new_row FROM change_log
           WHERE CASE WHEN json_valid(new_row) THEN json_type(new_row) = 'OBJECT' ELSE false END),
n AS (SELECT schema_name, table_name, count(*) AS rows FROM j GROUP BY ALL),
k AS (SELECT schema_name, table_name, unnest(json_keys(new_row)) AS col, new_row FROM j),
v AS (SELECT schema_name, table_name, col, json_type(json_extract(new_row, '$."' || col || '"')) AS t FROM k),
g AS (SELECT schema_name, table_name, col, count(*) AS n_present, count(*) FILTER (WHERE t = 'NULL') AS nulls,
             list_distinct(list(t) FILTER (WHERE t <> 'NULL')) AS ts
      FROM v GROUP BY ALL)
SELECT g.schema_name, g.table_name, col AS "column",
       CASE WHEN len(ts) = 0 THEN 'string'
            WHEN len(list_filter(ts, lambda x: x <> 'BOOLEAN')) = 0 THEN 'boolean'
            WHEN len(list_filter(ts, lambda x: x NOT IN ('BIGINT', 'UBIGINT'))) = 0 THEN 'integer'
            WHEN len(list_filter(ts, lambda x: x NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))) = 0 THEN 'number'
            WHEN len(list_filter(ts, lambda x: x <> 'ARRAY')) = 0 THEN 'array'
            WHEN len(list_filter(ts, lambda x: x <> 'OBJECT')) = 0 THEN 'object'
            ELSE 'string' END AS type,
       n_present < n.rows OR nulls > 0 AS nullable, n_present
FROM g JOIN n ON g.schema_name = n.schema_name AND g.table_name = n.table_name
"""


def landing_delay_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Per source table: changes, redeliveries, and how long first landings trail commits.

    Delay is landed_at minus commit_ts of each change's first landing, in
    seconds; quantiles are approximate (``percentile_approx``, mergeable
    sketches), so the job stays a single map-side-combined aggregation.
    """
    d = C.first_deliveries(
        _log(spark, root).select("lsn", "schema_name", "table_name", "commit_ts", "landed_at", "source_file"),
        with_count=True,
    )
    delay = (F.unix_micros("landed_at") - F.unix_micros("commit_ts")) / F.lit(1e6)
    return d.groupBy("schema_name", "table_name").agg(
        F.count(F.lit(1)).alias("changes"),
        (F.sum("deliveries") - F.count(F.lit(1))).alias("redeliveries"),
        F.percentile_approx(delay, 0.5, 10000).alias("p50_delay_seconds"),
        F.percentile_approx(delay, 0.95, 10000).alias("p95_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )


def apply_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """The run report of loading public.devices' changes with hard deletes into an empty table.

    Besides the standard counts it gives ``keys_deleted``: keys whose latest
    change is a delete (with an empty start no destination row is removed).
    """
    from ferry.plans.sync import log_based_sync
    from ferry.session import scratch_path
    from ferry.sinks.table import VersionedTable

    table = VersionedTable(spark, scratch_path(spark, "devices"))
    report = log_based_sync(_log(spark, root), table, device_stream(), hard_delete=True)
    return report.to_df(spark).withColumn("keys_deleted", F.lit(report.keys_deleted).cast("bigint"))


APPLY_CHANGES_REPORT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn
                          FROM change_log WHERE schema_name = 'public' AND table_name = 'devices') WHERE rn = 1),
c AS (SELECT *, CASE WHEN op IN ('I', 'U') AND CASE WHEN json_valid(new_row) THEN json_type(new_row) = 'OBJECT' ELSE false END
                     THEN TRY_CAST(json_extract_string(new_row, '$.device_id') AS BIGINT)
                     WHEN op = 'D' AND json_valid(old_key) THEN TRY_CAST(json_extract_string(old_key, '$.device_id') AS BIGINT) END AS k
      FROM d),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY lsn DESC) r FROM c WHERE k IS NOT NULL) WHERE r = 1)
SELECT 'completed' AS status,
       (SELECT count(*) FROM change_log WHERE schema_name = 'public' AND table_name = 'devices') AS rows_read,
       (SELECT count(*) FROM c WHERE k IS NOT NULL AND op IN ('I', 'U')) AS rows_upserted,
       greatest((SELECT count(*) FROM change_log WHERE schema_name = 'public' AND table_name = 'devices')
                - (SELECT count(*) FROM c WHERE k IS NOT NULL AND op IN ('I', 'U')), 0) AS rows_dropped,
       0 AS rows_deleted,
       (SELECT max(lsn) FROM change_log WHERE schema_name = 'public' AND table_name = 'devices') AS lsn_end,
       'LOG_BASED' AS replication_method_used, CAST(NULL AS VARCHAR) AS error,
       (SELECT count(*) FROM w WHERE op = 'D') AS keys_deleted
"""

SILENT_DEVICES_SQL = f"""
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn
                 FROM change_log WHERE schema_name = 'public' AND table_name = 'devices') WHERE rn = 1),
k AS (
  SELECT lsn, commit_ts, op, landed_at, {_key_sql('new_row')} AS new_key, {_key_sql('old_key')} AS previous_key FROM d),
c AS (
  SELECT lsn, commit_ts, op,
         TRY_CAST(json_extract_string(CASE op WHEN 'D' THEN previous_key ELSE new_key END, '$.device_id') AS BIGINT) AS device_id
  FROM k
  WHERE op IN ('I', 'U', 'D') AND (op = 'D' OR new_key IS NOT NULL) AND (op = 'I' OR previous_key IS NOT NULL)
    AND landed_at <= commit_ts + INTERVAL 7 DAY),
l AS (SELECT device_id, commit_ts, max(lsn) AS lsn, arg_max(op, lsn) AS op FROM c WHERE device_id IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(commit_ts) OVER (PARTITION BY device_id ORDER BY commit_ts) AS following FROM l)
SELECT device_id, commit_ts AS silent_since, lsn FROM n
WHERE op <> 'D' AND (following IS NULL OR following > commit_ts + INTERVAL 14 DAY)
  AND (SELECT max(landed_at) FROM change_log) > commit_ts + INTERVAL 21 DAY
"""
