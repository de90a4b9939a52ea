"""Texts beyond the JSON parser's usual limit come through every way a row can take."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ferry.operators import changes as C
from ferry.plans.sync import SyncSpec, full_table_sync, log_based_sync
from ferry.session import scratch_path
from ferry.sinks.table import VersionedTable
from ferry.sources import messages as M
from ferry.sources.tables import SCHEMAS

LENGTH = 21_000_000
AT = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def long_row(spark, tmp_path):
    """A table of one row: JSON of a device whose serial is far longer than 20 million characters."""
    row = '{"device_id":7,"serial":"' + "x" * LENGTH + '","battery":1.5}'
    pq.write_table(pa.table({"new_row": [row], "line": ['{"type":"RECORD","stream":"d","record":' + row + "}"]}), tmp_path / "long.parquet")
    return spark.read.parquet(str(tmp_path / "long.parquet"))


def test_log_based_sync_keeps_long_texts(spark, long_row):
    from ferry.jobs.changelog import device_stream

    change = (1, 1, AT, "public", "devices", "I", None, None, AT, "f")
    log = spark.createDataFrame([change], SCHEMAS["change_log"]).drop("new_row").join(long_row.select("new_row"))
    table = VersionedTable(spark, scratch_path(spark, "long"))
    log_based_sync(log, table, device_stream())
    assert table.read().select("device_id", F.length("serial"), "battery").first()[:] == (7, LENGTH, 1.5)


def test_typed_changes_keep_long_texts(spark, long_row):
    row = long_row.select(*C.device_row(F.col("new_row"))).select("device_id", F.length("serial")).first()
    assert row[:] == (7, LENGTH)


def test_read_messages_keeps_long_texts_and_repeated_keys(spark, long_row):
    schema = {"device_id": {"type": "integer"}, "serial": {"type": "string"}, "tags": {"type": "array", "items": {"type": "string"}}, "meta": {"type": "object"}}
    lines = [
        (1, json.dumps({"type": "SCHEMA", "stream": "d", "schema": {"properties": schema}})),
        (3, '{"type":"RECORD","stream":"d","record":{"device_id":1,"device_id":2,"tags":["a"],"meta":{"b":1}}}'),
        (4, '{"type":"RECORD","type":"RECORD","stream":"d","record":{"device_id":3}}'),
    ]
    log = spark.createDataFrame([("r", *x) for x in lines], "run_id string, line_no long, line string")
    long = long_row.select(F.lit("r").alias("run_id"), F.lit(2).cast("long").alias("line_no"), "line")
    decoded = M.decode(log.unionByName(long))
    assert M.quarantined(decoded).count() == 0
    rows = M.typed_records(decoded, "d").select("line_no", "device_id", F.length("serial"), "tags", "meta").orderBy("line_no").collect()
    assert [tuple(r) for r in rows] == [(2, 7, LENGTH, None, None), (3, 2, None, ["a"], '{"b":1}'), (4, 3, None, None, None)]


def test_a_scripted_sync_keeps_long_texts(spark):
    source = spark.range(1).select("id", F.repeat(F.lit("x"), LENGTH).alias("notes"))
    table = VersionedTable(spark, scratch_path(spark, "long"))
    report = full_table_sync(source, table, SyncSpec(transform="def transform(record):\n    return record\n", emit_method="overwrite"))
    assert report.rows_upserted == 1
    assert table.read().select(F.length("notes")).first()[0] == LENGTH


def test_columns_of_a_payload_that_is_no_json_object_are_null(spark, tmp_path):
    from ferry.jobs.changelog import scan_changes

    bad = ['{"device_id":5,"serial":"a"} trailing', "{'device_id':6,'serial':'a'}", '{"device_id":7}']
    rows = [(i, i, AT, "public", "devices", "U", '{"device_id":1}', text, AT, "f") for i, text in enumerate(bad)]
    spark.createDataFrame(rows, SCHEMAS["change_log"]).write.parquet(f"{tmp_path}/change_log.parquet")
    found = scan_changes(spark, str(tmp_path)).orderBy("lsn").select("device_id", "serial", "payload_ok").collect()
    assert [tuple(r) for r in found] == [(None, None, False), (None, None, False), (7, None, True)]
