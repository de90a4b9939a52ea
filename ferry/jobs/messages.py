"""Jobs over logged extract runs (message lines) and the landed extract as a message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ferry.functions.json import digits_to_long
from ferry.operators.messages import rewrite_with_function
from ferry.operators.replay import replay
from ferry.operators.rows import load_script
from ferry.session import exact_names, scratch_path
from ferry.sinks.messages import encode_table, write_lines
from ferry.sources import messages as M
from ferry.sources.tables import read_table

STREAM = "public-locations"


def _decoded(spark: SparkSession, root: str) -> DataFrame:
    return M.decode(read_table(spark, root, "message_lines"))


def quarantine_message_lines(spark: SparkSession, root: str) -> DataFrame:
    """Logged lines that cannot be used: not JSON, no type, unknown type, or no stream."""
    return M.quarantined(_decoded(spark, root))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """RECORD messages of public-locations typed by the stream's declared schema."""
    return M.typed_records(_decoded(spark, root), STREAM)


def message_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank logged lines that are not a JSON object."""
    d = _decoded(spark, root)
    return d.where(~F.col("_blank") & ~F.col("_json")).select("run_id", "line_no", "line")


def extract_bookmark(spark: SparkSession, root: str) -> DataFrame:
    """Per run, the last STATE and its end position: the first non-null bookmark lsn in it."""
    d = _decoded(spark, root)
    is_state = F.col("_kind") == "STATE"
    last = d.groupBy("run_id").agg(F.max(F.when(is_state, F.struct("line_no", "line"))).alias("s"))
    value = F.get_json_object(F.trim(F.col("s.line")), "$.value")
    bms = F.map_entries(F.from_json(value, "bookmarks map<string,string>")["bookmarks"])
    with_lsn = F.filter(bms, lambda e: F.get_json_object(e["value"], "$.lsn").isNotNull())
    first = F.get(with_lsn, 0)
    return last.select(
        "run_id",
        first["key"].alias("stream"),
        digits_to_long(F.get_json_object(first["value"], "$.lsn")).alias("lsn_end"),
        value.alias("state"),
    )


TRANSFORM_DROP = ["notes"]
TRANSFORM_RENAME = {"location_id": "nexusLocationId"}


def transform_message_log(spark: SparkSession, root: str) -> DataFrame:
    """Every logged run with metadata stripped, notes dropped and location_id renamed."""
    out = M.rewrite(_decoded(spark, root), TRANSFORM_DROP, TRANSFORM_RENAME)
    write_lines(out.select(F.col("line_no").alias("seq"), "line", "run_id"), scratch_path(spark, "transformed-messages"), per="run_id")
    return out


#: Keeps rows unless they are explicitly inactive, and tells whether they have tags.
ACTIVE_WITH_TAGS = """
def transform(record):
    if record.get("is_active") is False:
        return None
    tags = record.get("tags")
    return {**record, "hasTags": isinstance(tags, list) and len(tags) > 0}
"""


def transform_message_log_with_script(spark: SparkSession, root: str) -> DataFrame:
    """Every logged run through column steps and a row function, with schemas that describe the function's output."""
    function = load_script(ACTIVE_WITH_TAGS)
    lines, _ = rewrite_with_function(
        read_table(spark, root, "message_lines"), function, TRANSFORM_DROP, TRANSFORM_RENAME, ["nexusLocationId"], {"name": "varchar(80)"}
    )
    write_lines(lines.select(F.col("line_no").alias("seq"), "line", "run_id"), scratch_path(spark, "transformed-messages"), per="run_id")
    return lines


#: The columns that identify a row, whichever of them a stream has.
REPLAY_KEY = ["id", "device_id", "warehouse_id", "productCode", "invoiceId", "lineNo"]


def replay_message_logs(spark: SparkSession, root: str) -> DataFrame:
    """All logged runs loaded by key, one folder per stream, with deletes; records without a usable key are set aside."""
    from ferry.sinks.table import VersionedTable

    kept, aside = replay(
        read_table(spark, root, "message_lines"), REPLAY_KEY, {"sku": "productCode"}, {"currency": "varchar(3)"}, {"currency": 3}
    )
    aside.write.parquet(scratch_path(spark, "replay-rejects"))
    table = VersionedTable(spark, scratch_path(spark, "replayed-streams"))
    table.overwrite(kept, partition_by=["stream"])
    return table.read().select("stream", "key", "row", "run_id", "line_no")


def _latest_records(spark: SparkSession, root: str) -> DataFrame:
    """``(id, w)``: for every id its latest public-locations record, by extraction position over all runs."""
    recs = read_messages(spark, root)
    order = ["_sdc_lsn", "_sdc_extracted_at", "run_id", "line_no"]
    rest = [c for c in recs.columns if c not in (*order, "id", "_sdc_deleted_at") and not c.startswith("_sdc_")]
    return recs.where(F.col("id").isNotNull()).groupBy("id").agg(F.max(F.struct(*order, "_sdc_deleted_at", *rest)).alias("w"))


def load_message_records(spark: SparkSession, root: str) -> DataFrame:
    """public-locations records loaded by id: latest extraction position wins, deletes remove."""
    latest = _latest_records(spark, root)
    fields = [c for c in latest.schema["w"].dataType.fieldNames() if c not in ("run_id", "line_no") and not c.startswith("_sdc_")]
    return latest.where(F.col("w._sdc_deleted_at").isNull()).select("id", *[F.col(f"w.{c}").alias(c) for c in fields])


def message_deletes_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Per logged run, how many public-locations ids its records removed for good; runs without any count 0."""
    removed = _latest_records(spark, root).where(F.col("w._sdc_deleted_at").isNotNull())
    per_run = removed.groupBy(F.col("w.run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("n"))
    runs = read_table(spark, root, "message_lines").select("run_id").distinct()
    return runs.join(per_run, "run_id", "left").select("run_id", F.coalesce("n", F.lit(0)).alias("ids_removed"))


def write_messages(spark: SparkSession, root: str) -> DataFrame:
    """The landed extract encoded as a message log and written as text in sequence order."""
    ext = read_table(spark, root, "location_rows")
    lines = encode_table(ext, STREAM, ["id"], ["id", "_sdc_sequence"])
    write_lines(lines, scratch_path(spark, "messages"))
    return lines


def streaming_message_transform(spark: SparkSession, root: str) -> DataFrame:
    """The message transformer as a checkpointed stream over arriving log lines."""
    from ferry.streaming.jobs import read_landing, run_message_transform

    work = scratch_path(spark, "message-stream")
    run_message_transform(
        read_landing(spark, root, "message_lines"), f"{work}/out", f"{work}/checkpoint", TRANSFORM_DROP, TRANSFORM_RENAME
    )
    return spark.read.schema("run_id string, line_no bigint, line string").parquet(f"{work}/out")


def split_message_log_by_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every logged run split into one typed table per stream, each written to its own folder.

    Returns one row per stream: its typed columns and the number of records landed.  Columns keep their declared names;
    where these differ only in case, the table is read with ``spark.sql.caseSensitive`` on.
    """
    from ferry.functions.types import type_sql

    decoded = _decoded(spark, root).cache()
    work = scratch_path(spark, "streams")
    rows = []
    with exact_names(spark):
        for stream, table in M.split_by_stream(decoded).items():
            landed = Observation()
            table.observe(landed, F.count(F.lit(1)).alias("n")).write.parquet(f"{work}/{stream}")
            columns = [f"{f.name}:{type_sql(f.dataType)}" for f in table.schema.fields if f.name not in ("run_id", "line_no")]
            rows.append((stream, columns, landed.get["n"]))
    decoded.unpersist()
    return spark.createDataFrame(rows, "stream string, columns array<string>, n_records bigint")


QUARANTINE_MESSAGE_LINES_SQL = r"""
WITH l AS (SELECT *, trim(line) AS t FROM message_lines WHERE NOT regexp_full_match(line, '\s*')),
j AS (SELECT *, CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END AS obj FROM l),
r AS (
  SELECT run_id, line_no, line,
         CASE WHEN NOT obj THEN 'not_json'
              ELSE CASE WHEN json_type(t, '$.type') IS DISTINCT FROM 'VARCHAR' THEN 'no_type'
                        WHEN upper(json_extract_string(t, '$.type')) NOT IN ('SCHEMA', 'RECORD', 'STATE', 'ACTIVATE_VERSION') THEN 'unknown_type'
                        WHEN upper(json_extract_string(t, '$.type')) IN ('RECORD', 'SCHEMA')
                             AND coalesce(json_type(t, '$.stream'), 'NULL') = 'NULL' THEN 'no_stream' END END AS reason
  FROM j)
SELECT * FROM r WHERE reason IS NOT NULL
"""

EXTRACT_BOOKMARK_SQL = r"""
WITH l AS (SELECT *, trim(line) AS t FROM message_lines),
s AS (SELECT run_id, line_no, t FROM l
      WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' AND json_type(t, '$.type') = 'VARCHAR'
                      AND upper(json_extract_string(t, '$.type')) = 'STATE' ELSE false END),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY line_no DESC) rn FROM s) WHERE rn = 1),
b AS (SELECT run_id, json_extract(t, '$.value') AS v,
             list_filter(CASE WHEN json_type(t, '$.value.bookmarks') = 'OBJECT' THEN json_keys(json_extract(t, '$.value.bookmarks')) END,
                         lambda k: coalesce(json_type(json_extract(json_extract(t, '$.value.bookmarks'), '$."' || k || '"'), '$.lsn'), 'NULL') <> 'NULL') AS ks,
             t
      FROM last),
f AS (SELECT run_id, CAST(v AS VARCHAR) AS state, ks[1] AS stream,
             json_extract_string(json_extract(json_extract(t, '$.value.bookmarks'), '$."' || ks[1] || '"'), '$.lsn') AS lsn_text
      FROM b)
SELECT r.run_id, f.stream,
       CASE WHEN regexp_full_match(f.lsn_text, '[0-9]+') THEN TRY_CAST(f.lsn_text AS BIGINT) END AS lsn_end, f.state
FROM (SELECT DISTINCT run_id FROM message_lines) r LEFT JOIN f USING (run_id)
"""


_RECORDS_SQL = """
WITH l AS (SELECT run_id, line_no, trim(line) AS t FROM message_lines),
j AS (SELECT * FROM l WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' AND json_type(t, '$.type') = 'VARCHAR'
                                 AND upper(json_extract_string(t, '$.type')) = 'RECORD'
                                 AND json_extract_string(t, '$.stream') = 'public-locations' ELSE false END),
r AS (
  SELECT run_id, line_no,
         TRY_CAST(json_extract_string(t, '$.record.id') AS BIGINT) AS id,
         json_extract_string(t, '$.record.location_id') AS location_id,
         json_extract_string(t, '$.record.name') AS name,
         CASE json_type(t, '$.record.address') WHEN 'VARCHAR' THEN json_extract_string(t, '$.record.address') WHEN 'NULL' THEN NULL
              ELSE CAST(json_extract(t, '$.record.address') AS VARCHAR) END AS address,
         CASE WHEN json_type(t, '$.record.tags') = 'ARRAY' THEN from_json(json_extract(t, '$.record.tags'), '["VARCHAR"]') END AS tags,
         TRY_CAST(json_extract_string(t, '$.record.is_active') AS BOOLEAN) AS is_active,
         TRY_CAST(json_extract_string(t, '$.record.capacity') AS BIGINT) AS capacity,
         TRY_CAST(json_extract_string(t, '$.record.monthly_fee') AS DOUBLE) AS monthly_fee,
         TRY_CAST(json_extract_string(t, '$.record.opened_on') AS DATE) AS opened_on,
         TRY_CAST(json_extract_string(t, '$.record.updated_at') AS TIMESTAMPTZ) AS updated_at,
         CASE json_type(t, '$.record.attributes') WHEN 'VARCHAR' THEN json_extract_string(t, '$.record.attributes') WHEN 'NULL' THEN NULL
              ELSE CAST(json_extract(t, '$.record.attributes') AS VARCHAR) END AS attributes,
         json_extract_string(t, '$.record.notes') AS notes,
         TRY_CAST(json_extract_string(t, '$.record._sdc_extracted_at') AS TIMESTAMPTZ) AS _sdc_extracted_at,
         TRY_CAST(json_extract_string(t, '$.record._sdc_deleted_at') AS TIMESTAMPTZ) AS _sdc_deleted_at,
         TRY_CAST(json_extract_string(t, '$.record._sdc_lsn') AS BIGINT) AS _sdc_lsn
  FROM j)
"""

READ_MESSAGES_SQL = _RECORDS_SQL + "SELECT * FROM r"

LOAD_MESSAGE_RECORDS_SQL = _RECORDS_SQL + """,
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _sdc_lsn DESC NULLS LAST,
                     _sdc_extracted_at DESC NULLS LAST, run_id DESC NULLS LAST, line_no DESC NULLS LAST) rn
                     FROM r WHERE id IS NOT NULL) WHERE rn = 1)
SELECT id, location_id, name, address, tags, is_active, capacity, monthly_fee, opened_on, updated_at, attributes, notes
FROM w WHERE _sdc_deleted_at IS NULL
"""


MESSAGE_REJECTS_SQL = r"""
SELECT run_id, line_no, line FROM message_lines
WHERE NOT regexp_full_match(line, '\s*')
  AND NOT coalesce(CASE WHEN json_valid(trim(line)) THEN json_type(trim(line)) = 'OBJECT' END, false)
"""


SPLIT_MESSAGE_LOG_BY_STREAM_SQL = r"""
WITH l AS (SELECT trim(line) AS t, run_id, line_no FROM message_lines),
j AS (SELECT * FROM l WHERE CASE WHEN json_valid(t) THEN json_type(t) = 'OBJECT' AND json_type(t, '$.type') = 'VARCHAR'
                                 AND upper(json_extract_string(t, '$.type')) IN ('RECORD', 'SCHEMA') ELSE false END),
s AS (SELECT *, upper(json_extract_string(t, '$.type')) AS kind,
             coalesce(json_extract_string(t, '$.stream'), '__default__') AS stream FROM j),
sch AS (SELECT stream, t, min(run_id || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS first FROM s WHERE kind = 'SCHEMA' GROUP BY stream, t),
p AS (SELECT stream, first, k.i AS pos, json_keys(json_extract(t, '$.schema.properties'))[k.i + 1] AS col,
             json_extract(json_extract(t, '$.schema.properties'), '$."' || json_keys(json_extract(t, '$.schema.properties'))[k.i + 1] || '"') AS prop
      FROM sch, range(CAST(coalesce(len(json_keys(json_extract(t, '$.schema.properties'))), 0) AS BIGINT)) k(i)
      WHERE json_type(t, '$.schema.properties') = 'OBJECT'),
ty AS (SELECT *, CASE WHEN json_type(prop, '$.type') = 'ARRAY'
                      THEN coalesce(list_filter(from_json(json_extract(prop, '$.type'), '["VARCHAR"]'), lambda x: x <> 'null')[1], 'string')
                      ELSE coalesce(json_extract_string(prop, '$.type'), 'string') END AS jt,
             json_extract_string(prop, '$.format') AS fmt FROM p),
m AS (SELECT *, CASE jt WHEN 'integer' THEN 'BIGINT' WHEN 'number' THEN 'DOUBLE' WHEN 'boolean' THEN 'BOOLEAN'
                         WHEN 'array' THEN 'ARRAY<STRING>'
                         ELSE CASE WHEN jt = 'string' AND fmt = 'date' THEN 'DATE' WHEN jt = 'string' AND fmt = 'date-time' THEN 'TIMESTAMP'
                                   ELSE 'STRING' END END AS st FROM ty),
lastdef AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stream, col ORDER BY first DESC) r FROM m) WHERE r = 1),
firstpos AS (SELECT stream, col, min(first || lpad(CAST(pos AS VARCHAR), 6, '0')) AS o FROM m GROUP BY stream, col),
cols AS (SELECT l.stream, list(l.col || ':' || l.st ORDER BY f.o) AS columns FROM lastdef l JOIN firstpos f USING (stream, col) GROUP BY l.stream),
streams AS (SELECT DISTINCT stream FROM s),
recs AS (SELECT stream, count(*) AS n_records FROM s WHERE kind = 'RECORD' GROUP BY stream)
SELECT streams.stream, coalesce(cols.columns, []) AS columns, coalesce(recs.n_records, 0) AS n_records
FROM streams LEFT JOIN cols USING (stream) LEFT JOIN recs USING (stream)
"""
