"""Jobs over the landed public.locations extract and its destination table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.json import is_json_object, text_timestamp
from ferry.functions.types import type_sql
from ferry.operators import changes as C
from ferry.operators import columns as K
from ferry.operators import rows as R
from ferry.operators.profiling import even_ranges, minimal_keys
from ferry.sources.tables import LOCATION_COLUMNS, read_table

# Python's str.strip() white space: ASCII controls, separators and Unicode spaces.
PY_WHITESPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def py_strip(c: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.regexp_replace(c, f"^{PY_WHITESPACE}+|{PY_WHITESPACE}+$", "")


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "location_rows")


def scan_full_table(spark: SparkSession, root: str) -> DataFrame:
    """Every row and column of the landed extract, read with its declared schema."""
    return _extract(spark, root)


def strip_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The extract without its ``_sdc_`` metadata columns."""
    return K.strip_metadata(_extract(spark, root))


STRIP_METADATA_SQL = """
SELECT id, location_id, name, address, tags, is_active, capacity, monthly_fee, opened_on, updated_at, attributes, notes
FROM location_rows
"""

DROP_NAMES = ["notes", " tags ", "Capacity", "missing", "_sdc_sequence"]


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    """The extract with named columns dropped (trimmed, exact case; unknown names ignored)."""
    return K.drop_columns(_extract(spark, root), DROP_NAMES)


DROP_COLUMNS_SQL = """
SELECT id, location_id, name, address, is_active, capacity, monthly_fee, opened_on, updated_at, attributes,
       _sdc_extracted_at, _sdc_received_at, _sdc_batched_at, _sdc_table_version
FROM location_rows
"""

RENAME_MAP = {"id": "location_id", "location_id": "id", "name": "Name", "missing": "x"}


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """The extract with id and location_id swapped and name renamed to Name."""
    return K.rename_columns(_extract(spark, root), RENAME_MAP)


RENAME_COLUMNS_SQL = """
SELECT id AS location_id, location_id AS id, name AS "Name", address, tags, is_active, capacity, monthly_fee,
       opened_on, updated_at, attributes, notes, _sdc_extracted_at, _sdc_received_at, _sdc_batched_at,
       _sdc_sequence, _sdc_table_version
FROM location_rows
"""


def not_inactive() -> Column:
    """The predicate 'not explicitly inactive': is_active true or null."""
    return F.col("is_active").isNull() | F.col("is_active")


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows that are not explicitly inactive (a JVM predicate, pushed to the scan)."""
    df = _extract(spark, root)
    return df.where(not_inactive())


FILTER_ROWS_SQL = "SELECT * FROM location_rows WHERE is_active IS NOT FALSE"

_EXTRACT_ORDER = ["_sdc_sequence", "_sdc_extracted_at", "_sdc_received_at"]


def latest_reads(df: DataFrame) -> DataFrame:
    """The latest read of each id: highest _sdc_sequence, then _sdc_extracted_at, then _sdc_received_at."""
    rest = [c for c in df.columns if c not in _EXTRACT_ORDER and c != "id"]
    out = df.groupBy("id").agg(F.max(F.struct(*_EXTRACT_ORDER, *rest)).alias("_w"))
    return out.select(*[F.col("id") if c == "id" else F.col(f"_w.{c}").alias(c) for c in df.columns])


def candidate_keys(spark: SparkSession, root: str) -> DataFrame:
    """All minimal sets of up to three columns that could serve as upsert key of public.locations."""
    return minimal_keys(K.strip_metadata(dedupe_extract(spark, root)))


def scan_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Sixteen id ranges of nearly equal size, to read public.locations in parallel."""
    return even_ranges(read_table(spark, root, "location_rows"), "id")


def dedupe_extract(spark: SparkSession, root: str) -> DataFrame:
    """Repeated reads collapsed to the latest read of each id."""
    return latest_reads(_extract(spark, root))


DEDUPE_EXTRACT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC, _sdc_extracted_at DESC, _sdc_received_at DESC) rn
  FROM location_rows) WHERE rn = 1
"""

_COMPARED = [f.name for f in LOCATION_COLUMNS.fields if f.name != "id"]


def table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids missing from, extra in, or different in the destination, naming differing columns."""
    src = K.strip_metadata(latest_reads(_extract(spark, root))).alias("s")
    dst = read_table(spark, root, "dest_locations").drop("loaded_at").alias("d")
    j = src.join(dst, F.col("s.id") == F.col("d.id"), "full_outer")
    diffs = F.filter(
        F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"d.{c}")), F.lit(c)) for c in sorted(_COMPARED)]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("d.id").isNull(), F.lit("missing"))
        .when(F.col("s.id").isNull(), F.lit("extra"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    out = j.select(
        F.coalesce(F.col("s.id"), F.col("d.id")).alias("id"),
        status.alias("status"),
        F.when(status == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )
    return out.where(F.col("status").isNotNull())


def _latest_location_change(spark: SparkSession, root: str) -> DataFrame:
    from ferry.jobs.changelog import _location_changes

    return C.latest_per_key(_location_changes(spark, root), ["id"], ["commit_ts", "op", "new_row"])


def reconcile_extract_with_log(spark: SparkSession, root: str) -> DataFrame:
    """Deleted ids still extracted, extracts older than the last logged change, logged ids missing."""
    ext = _extract(spark, root)
    earliest = ext.agg(F.min("_sdc_extracted_at").alias("m")).collect()[0]["m"]
    latest = latest_reads(ext).select("id", "_sdc_extracted_at", F.col("updated_at").alias("x_updated_at"))
    log = _latest_location_change(spark, root).withColumn(
        "log_updated_at", text_timestamp(F.get_json_object("new_row", "$.updated_at"))
    )
    j = log.join(latest, "id", "left")
    present = F.col("_sdc_extracted_at").isNotNull()
    before = F.col("commit_ts") < F.col("_sdc_extracted_at")
    upsert = F.col("op").isin("I", "U")
    issue = (
        F.when(present & (F.col("op") == "D") & before, F.lit("deleted_but_present"))
        .when(present & upsert & before & (F.col("log_updated_at") > F.col("x_updated_at")), F.lit("stale_extract"))
        .when(~present & upsert & (F.col("commit_ts") < F.lit(earliest)), F.lit("missing_from_extract"))
    )
    return j.select("id", issue.alias("issue"), "lsn", "commit_ts").where(F.col("issue").isNotNull())


OVERRIDES = {
    "monthly_fee": "numeric(8,2)",
    "capacity": "smallint",
    "name": "varchar(20)",
    "opened_on": "date",
    "location_id": "uuid",
    "missing": "text",
}


def override_types(spark: SparkSession, root: str) -> DataFrame:
    """Extract rows cast to declared SQL types; rows whose values do not fit are set aside."""
    kept, _ = K.override_types(_extract(spark, root), OVERRIDES)
    return kept


def override_type_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The rows :func:`override_types` sets aside, with the first column that does not fit."""
    _, rejected = K.override_types(_extract(spark, root), OVERRIDES)
    return rejected


OVERRIDE_TYPES_SQL = r"""
SELECT id, location_id, name, address, tags, is_active, CAST(capacity AS SMALLINT) AS capacity,
       CAST(monthly_fee AS DECIMAL(8,2)) AS monthly_fee, opened_on, updated_at, attributes, notes,
       _sdc_extracted_at, _sdc_received_at, _sdc_batched_at, _sdc_sequence, _sdc_table_version
FROM location_rows
WHERE (monthly_fee IS NULL OR abs(monthly_fee) < 1000000)
  AND (capacity IS NULL OR capacity BETWEEN -32768 AND 32767)
  AND (name IS NULL OR length(name) <= 20)
  AND (location_id IS NULL OR regexp_matches(location_id, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$'))
"""


def location_transform(record: dict):
    """Example user function: even ids reshaped, odd ids filtered out."""
    if record["id"] % 2 == 1:
        return None
    address = record.get("address") or {}
    return {
        "id": record["id"],
        "nexusLocationId": record["location_id"],
        "name": record["name"].strip() if record["name"] is not None else None,
        "isActive": True,
        "geo": {"city": address.get("city"), "country": address.get("country_code")},
    }


def location_transform_columns() -> tuple[dict[str, Column], Column]:
    """:func:`location_transform` as column expressions: no Python stage."""
    return (
        {
            "id": F.col("id"),
            "nexusLocationId": F.col("location_id"),
            "name": py_strip(F.col("name")),
            "isActive": F.lit(True),
            "geo": F.struct(F.col("address.city").alias("city"), F.col("address.country_code").alias("country")),
        },
        F.col("id") % 2 == 0,
    )


def transform_rows(spark: SparkSession, root: str) -> DataFrame:
    """Even-id rows reshaped by a row transform given as column expressions."""
    cols, keep = location_transform_columns()
    return R.apply_columns(K.strip_metadata(_extract(spark, root)), cols, keep)


def reject_check(record: dict):
    """Example user function with every outcome: filtered, raised, non-row, empty row, kept."""
    if record["is_active"] is False:
        return None
    if record["capacity"] is None:
        raise ValueError("capacity is missing")
    if record["capacity"] == -1:
        return [record]
    if record["monthly_fee"] is None:
        return {}
    return record


def reject_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows a user function failed on or answered with a non-row, with reasons."""
    ext = _extract(spark, root).withColumn("_src_id", F.col("id")).withColumn("_src_seq", F.col("_sdc_sequence"))
    src = K.strip_metadata(ext)
    outcome = R.run_row_function(src, reject_check, carry=["_src_id", "_src_seq"])
    return R.rejects(outcome, ["_src_id", "_src_seq"]).select(
        F.col("_src_id").alias("id"), F.col("_src_seq").alias("_sdc_sequence"), "reason", "error"
    )


def conform_output(spark: SparkSession, root: str) -> DataFrame:
    """Output column types of :func:`location_transform` from lineage, same names or inference."""
    src = K.strip_metadata(_extract(spark, root))
    outcome = R.run_row_function(src, location_transform).cache()
    names = R.output_keys(outcome)
    order = ["id", "nexusLocationId", "name", "isActive", "geo"]
    names = [n for n in order if n in names] + [n for n in names if n not in order]
    lineage = {"nexusLocationId": "location_id"}
    new = [n for n in names if n not in lineage and n not in src.columns]
    inferred = R.infer_json_columns(outcome, new)
    conformed = R.conform_schema(src.schema, names, inferred, lineage, kinds=R.infer_kinds(outcome))
    outcome.unpersist()
    rows = [(c.column, type_sql(c.data_type), c.source, c.required) for c in conformed]
    return spark.createDataFrame(rows, "column string, spark_type string, source string, required boolean")


def added_columns(record: dict):
    """Example user function adding columns of every JSON kind."""
    import json as _json

    cap = record["capacity"]
    meta = record["attributes"]
    try:
        parsed = _json.loads(meta) if meta is not None else None
        if isinstance(parsed, dict):
            meta = parsed
    except ValueError:
        pass
    out = dict(record)
    out.update(
        flag=record["is_active"],
        n=cap,
        x=(cap / 2 if cap is not None and cap % 2 == 0 else cap),
        t=record["tags"],
        meta=meta,
    )
    return out


def infer_output_schema(spark: SparkSession, root: str) -> DataFrame:
    """Folded JSON types of the columns a user function adds, over all its output rows."""
    src = K.strip_metadata(_extract(spark, root))
    outcome = R.run_row_function(src, added_columns).cache()
    new = [n for n in R.output_keys(outcome) if n not in src.columns]
    kinds = R.infer_kinds(outcome)
    outcome.unpersist()
    return spark.createDataFrame([(n, kinds.get(n, "string")) for n in new], "column string, type string")


def assign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Key values that break the output key (duplicates, nulls) before a keyed write."""
    out = K.rename_columns(K.strip_metadata(_extract(spark, root)), {"location_id": "nexusLocationId"})
    key, _ = K.resolve_key(out.columns, ["nexusLocationId"], ["id"], {"nexusLocationId": "location_id"})
    return K.key_violations(K.with_key_metadata(out, key), key)


ASSIGN_KEYS_SQL = """
SELECT location_id AS "nexusLocationId", count(*) AS n,
       CASE WHEN location_id IS NULL THEN 'null_key' ELSE 'duplicate' END AS reason
FROM location_rows GROUP BY location_id HAVING location_id IS NULL OR count(*) >= 2
"""


def keep_active(record: dict):
    """Example user function: drop rows that are explicitly inactive."""
    return None if record["is_active"] is False else record


def _preview(spark: SparkSession, root: str):
    from ferry.plans.sync import SyncSpec, preview

    spec = SyncSpec(
        stream="public-locations",
        drop_columns=("notes",),
        column_map=(("location_id", "nexusLocationId"),),
        transform=keep_active,
        output_schema=T.StructType(
            [T.StructField("nexusLocationId" if f.name == "location_id" else f.name, f.dataType)
             for f in LOCATION_COLUMNS.fields if f.name != "notes"]
        ),
    )
    return preview(_extract(spark, root), spec, limit=50, order_by=("id", "_sdc_sequence"))


def preview_stream(spark: SparkSession, root: str) -> DataFrame:
    """The first 50 transformed rows in source key order; nothing is written."""
    return _preview(spark, root).rows


def preview_metadata(spark: SparkSession, root: str) -> DataFrame:
    """The sorted column names of the previewed rows, and how many there are."""
    rows = _preview(spark, root).rows
    n = F.count(F.lit(1))
    return rows.agg(F.when(n > 0, F.array(*map(F.lit, sorted(rows.columns)))).otherwise(F.array().cast("array<string>")).alias("columns"), n.alias("total"))


TABLE_DIFF_SQL = """
WITH s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC, _sdc_extracted_at DESC, _sdc_received_at DESC) rn
    FROM location_rows) WHERE rn = 1),
j AS (SELECT coalesce(s.id, d.id) AS id, s.id AS sid, d.id AS did,
             list_sort(list_filter([
               CASE WHEN s.address IS DISTINCT FROM d.address THEN 'address' END,
               CASE WHEN s.attributes IS DISTINCT FROM d.attributes THEN 'attributes' END,
               CASE WHEN s.capacity IS DISTINCT FROM d.capacity THEN 'capacity' END,
               CASE WHEN s.is_active IS DISTINCT FROM d.is_active THEN 'is_active' END,
               CASE WHEN s.location_id IS DISTINCT FROM d.location_id THEN 'location_id' END,
               CASE WHEN s.monthly_fee IS DISTINCT FROM d.monthly_fee THEN 'monthly_fee' END,
               CASE WHEN s.name IS DISTINCT FROM d.name THEN 'name' END,
               CASE WHEN s.notes IS DISTINCT FROM d.notes THEN 'notes' END,
               CASE WHEN s.opened_on IS DISTINCT FROM d.opened_on THEN 'opened_on' END,
               CASE WHEN s.tags IS DISTINCT FROM d.tags THEN 'tags' END,
               CASE WHEN s.updated_at IS DISTINCT FROM d.updated_at THEN 'updated_at' END], lambda x: x IS NOT NULL)) AS diff
      FROM s FULL OUTER JOIN dest_locations d ON s.id = d.id)
SELECT id,
       CASE WHEN did IS NULL THEN 'missing' WHEN sid IS NULL THEN 'extra' ELSE 'changed' END AS status,
       CASE WHEN did IS NOT NULL AND sid IS NOT NULL THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE did IS NULL OR sid IS NULL OR len(diff) > 0
"""

RECONCILE_EXTRACT_WITH_LOG_SQL = """
WITH x AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_sequence DESC, _sdc_extracted_at DESC,
                                               _sdc_received_at DESC) rn FROM location_rows) WHERE rn = 1),
e AS (SELECT min(_sdc_extracted_at) AS m FROM location_rows),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY landed_at, source_file, new_row IS NULL) rn
                     FROM change_log WHERE schema_name = 'public' AND table_name = 'locations') WHERE rn = 1),
c AS (SELECT *, CASE WHEN op IN ('I', 'U') AND json_valid(new_row) AND json_type(new_row) = 'OBJECT'
                     THEN TRY_CAST(json_extract_string(new_row, '$.id') AS BIGINT)
                     WHEN op = 'D' AND json_valid(old_key) THEN TRY_CAST(json_extract_string(old_key, '$.id') AS BIGINT) END AS cid
      FROM d),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY lsn DESC) r FROM c WHERE cid IS NOT NULL) WHERE r = 1),
j AS (SELECT l.cid AS id, l.op, l.lsn, l.commit_ts,
             TRY_CAST(CASE WHEN l.op <> 'D' THEN json_extract_string(l.new_row, '$.updated_at') END AS TIMESTAMPTZ) AS log_updated_at,
             x._sdc_extracted_at AS xa, x.updated_at AS xu
      FROM l LEFT JOIN x ON l.cid = x.id),
i AS (SELECT id, lsn, commit_ts,
             CASE WHEN xa IS NOT NULL AND op = 'D' AND commit_ts < xa THEN 'deleted_but_present'
                  WHEN xa IS NOT NULL AND op IN ('I', 'U') AND commit_ts < xa AND log_updated_at > xu THEN 'stale_extract'
                  WHEN xa IS NULL AND op IN ('I', 'U') AND commit_ts < (SELECT m FROM e) THEN 'missing_from_extract' END AS issue
      FROM j)
SELECT id, issue, lsn, commit_ts FROM i WHERE issue IS NOT NULL
"""


SCAN_FULL_TABLE_SQL = "SELECT * FROM location_rows"

PREVIEW_STREAM_SQL = """
SELECT id, location_id AS "nexusLocationId", name, address, tags, is_active, capacity, monthly_fee, opened_on,
       updated_at, attributes
FROM location_rows WHERE is_active IS NOT FALSE ORDER BY id, _sdc_sequence LIMIT 50
"""


REJECT_BAD_ROWS_SQL = """
SELECT id, _sdc_sequence,
       CASE WHEN capacity IS NULL THEN 'raised' ELSE 'not_a_row' END AS reason,
       CASE WHEN capacity IS NULL THEN 'ValueError: capacity is missing' ELSE 'transform returned list, not a row' END AS error
FROM location_rows WHERE is_active IS NOT FALSE AND (capacity IS NULL OR capacity = -1)
"""

TRANSFORM_ROWS_SQL = r"""
SELECT id, location_id AS "nexusLocationId",
       regexp_replace(name, '^[\s\pZ\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS name,
       true AS "isActive", struct_pack(city := address.city, country := address.country_code) AS geo
FROM location_rows WHERE id % 2 = 0
"""


OVERRIDE_TYPE_REJECTS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN monthly_fee IS NOT NULL AND abs(monthly_fee) >= 1000000 THEN 'monthly_fee'
                 WHEN capacity IS NOT NULL AND capacity NOT BETWEEN -32768 AND 32767 THEN 'capacity'
                 WHEN name IS NOT NULL AND length(name) > 20 THEN 'name'
                 WHEN location_id IS NOT NULL AND NOT regexp_matches(location_id,
                      '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') THEN 'location_id'
            END AS reject_column
  FROM location_rows)
WHERE reject_column IS NOT NULL
"""


# The example function raises on a null capacity, so only rows with a capacity produce output.
INFER_OUTPUT_SCHEMA_SQL = """
WITH a AS (SELECT count(is_active) AS flags, count(capacity) AS n, count(*) FILTER (WHERE capacity % 2 = 0) AS evens,
             count(tags) AS tags,
             count(*) FILTER (WHERE attributes IS NOT NULL AND coalesce(CASE WHEN json_valid(attributes)
                                     THEN json_type(attributes) = 'OBJECT' END, false)) AS objects,
             count(attributes) AS attrs
      FROM location_rows)
SELECT * FROM (VALUES
  ('flag', (SELECT CASE WHEN flags > 0 THEN 'boolean' ELSE 'string' END FROM a)),
  ('n', (SELECT CASE WHEN n > 0 THEN 'integer' ELSE 'string' END FROM a)),
  ('x', (SELECT CASE WHEN n = 0 THEN 'string' WHEN evens > 0 THEN 'number' ELSE 'integer' END FROM a)),
  ('t', (SELECT CASE WHEN tags > 0 THEN 'array' ELSE 'string' END FROM a)),
  ('meta', (SELECT CASE WHEN attrs > 0 AND objects = attrs THEN 'object' ELSE 'string' END FROM a))) v("column", type)
"""


# The example function keeps id and name under their own names, maps location_id to
# nexusLocationId by lineage, and adds a boolean and an object of two text fields.
CONFORM_OUTPUT_SQL = """
SELECT * FROM (VALUES
  ('id', 'BIGINT', 'id', false),
  ('nexusLocationId', 'STRING', 'location_id', false),
  ('name', 'STRING', 'name', false),
  ('isActive', 'BOOLEAN', NULL, false),
  ('geo', 'STRUCT<city:STRING,country:STRING>', NULL, false)) v("column", spark_type, source, required)
WHERE EXISTS (SELECT 1 FROM location_rows WHERE id % 2 = 0)
"""
