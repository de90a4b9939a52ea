"""Runs neither skip, repeat nor lose rows: resumed syncs, several streams, landed folders and rejects.

All change-log rows and texts here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ferry.functions.json import is_json_object
from ferry.jobs.sync import LOCATIONS
from ferry.plans.sync import SyncSpec, full_table_sync, log_based_sync
from ferry.session import scratch_path
from ferry.sinks.table import VersionedTable
from ferry.sources.tables import SCHEMAS
from ferry.streaming.jobs import read_landing, run_change_apply

DAY = dt.datetime(2026, 10, 1)


def _log(spark, *changes):
    """Inserts given as (lsn, id, name, landing hour)."""
    rows = [
        (lsn, lsn, DAY, "public", "locations", "I", None, f'{{"id": {key}, "name": "{name}"}}', DAY + dt.timedelta(hours=hour), f"f{hour}")
        for lsn, key, name, hour in changes
    ]
    return spark.createDataFrame(rows, "lsn long, xid long, commit_ts timestamp, schema_name string, table_name string, op string,"
                                       " old_key string, new_row string, landed_at timestamp, source_file string")


def _names(table):
    return {r.id: r.name for r in table.read().collect()}


@pytest.mark.parametrize(
    "first,second,read,names",
    [
        ([(1, 1, "a", 5)], [(2, 2, "b", 1)], 1, {1: "a", 2: "b"}),  # landed earlier, read later
        ([(5, 1, "a", 5)], [(3, 2, "b", 5)], 1, {1: "a", 2: "b"}),  # the same landing time, a lower position
        ([(5, 1, "a", 5)], [(5, 1, "a", 9)], 0, {1: "a"}),  # delivered again
        ([(5, 1, "a", 5)], [(5, 7, "z", 9)], 0, {1: "a"}),  # delivered again with another row
    ],
)
def test_resumed_run_reads_what_is_new_and_nothing_twice(spark, first, second, read, names):
    table = VersionedTable(spark, scratch_path(spark, "t"))
    assert log_based_sync(_log(spark, *first), table, LOCATIONS).rows_read == len(first)
    report = log_based_sync(_log(spark, *first, *second), table, LOCATIONS)
    assert (report.rows_read, _names(table)) == (read, names)


def test_snapshot_upsert_keeps_applied_positions(spark):
    table = VersionedTable(spark, scratch_path(spark, "t"))
    log_based_sync(_log(spark, (9, 1, "new", 1), (9 + 1, 2, "gone", 1)), table, LOCATIONS)
    snapshot = spark.createDataFrame([(1, "snapshot")], "id long, name string")
    full_table_sync(snapshot, table, SyncSpec(emit_method="upsert", upsert_key=["id"]))
    log_based_sync(_log(spark, (3, 1, "old", 2)), table, LOCATIONS)
    assert _names(table) == {1: "snapshot", 2: "gone"}


def test_two_streams_feed_one_table_from_landed_folders(spark, tmp_path):
    table = VersionedTable(spark, scratch_path(spark, "t"))
    for i in (1, 2):
        landing = str(tmp_path / f"landing{i}")
        _log(spark, (i, i, f"n{i}", i)).select(*SCHEMAS["change_log"].fieldNames()).write.parquet(f"{landing}/change_log.parquet")
        run_change_apply(read_landing(spark, landing, "change_log"), table, LOCATIONS, str(tmp_path / f"progress{i}"))
    assert _names(table) == {1: "n1", 2: "n2"}


def test_rows_that_cannot_be_written_are_kept_as_rejects(spark):
    table = VersionedTable(spark, scratch_path(spark, "t"))
    source = spark.createDataFrame([(1, "12"), (2, "x"), (None, "3")], "id long, size string")
    spec = SyncSpec(emit_method="upsert", upsert_key=["id"], sql_types=[("size", "INTEGER")])
    report = full_table_sync(source, table, spec)
    assert (report.rows_read, report.rows_upserted) == (3, 1)
    rejected = {kind: [r.id for r in spark.read.parquet(path).collect()] for kind, path in report.rejects.items()}
    assert rejected == {"type": [2], "null_key": [None]}


def test_failed_run_carries_its_report(spark):
    table = VersionedTable(spark, scratch_path(spark, "t"))
    twice = spark.createDataFrame([(1, "a"), (1, "b")], "id long, name string")
    with pytest.raises(Exception) as failed:
        full_table_sync(twice, table, SyncSpec(emit_method="upsert", upsert_key=["id"]))
    assert (failed.value.report.status, failed.value.report.rows_upserted) == ("failed", 0) and failed.value.report.error


def test_json_objects_are_told_from_other_texts(spark):
    texts = {'{"a":1}': True, '\t{"a":1}\r\n': True, '{"a":1,"a":2}': True, "{}": True, '{"a":1} x': False, '{"a":1},{"b":2}': False,
             '{"a":1}] x': False, '{"a":1': False, "[1]": False, "{'a':1}": False, "": False, None: False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", is_json_object(F.col("text")).alias("ok")).collect()
    assert {r.text: r.ok for r in rows} == texts


def test_previews_and_message_deletes_add_up(spark, odd):
    from ferry.jobs import extract, messages

    about = extract.preview_metadata(spark, odd).first()
    rows = extract.preview_stream(spark, odd)
    assert (about.columns, about.total) == (sorted(rows.columns), rows.count())
    ids = messages.read_messages(spark, odd).where("id IS NOT NULL").select("id").distinct().count()
    removed = messages.message_deletes_by_run(spark, odd).agg(F.sum("ids_removed")).first()[0]
    assert removed == ids - messages.load_message_records(spark, odd).count() and removed > 0


def test_payload_numbers_keep_their_kind(spark):
    from ferry.jobs.changelog import payload_schema

    rows = [("s", "t", '{"a": 2.0, "b": 3, "c": "1.5", "d": 1}'), ("s", "t", '{"a": 10.00, "b": 4, "c": "x", "d": 2.5}')]
    got = payload_schema(spark.createDataFrame(rows, "schema_name string, table_name string, new_row string")).collect()
    assert {r.column: r.type for r in got} == {"a": "number", "b": "integer", "c": "string", "d": "number"}


def test_first_copy_of_a_change_names_its_table(spark):
    from ferry.jobs.changelog import live_rows_of_all_streams

    log = _log(spark, (1, 1, "a", 1), (1, 1, "b", 2), (2, 2, "c", 1))
    moved = log.withColumn("table_name", F.when((F.col("lsn") == 1) & (F.col("source_file") == "f1"), "elsewhere").otherwise(F.col("table_name")))
    assert [r.lsn for r in live_rows_of_all_streams(moved).collect()] == [2]
