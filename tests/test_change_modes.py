"""Log-based syncs by composite keys, in every write mode, through row functions, and after a snapshot load.

All change-log rows here are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ferry.jobs.changelog import SOURCE_KEYS
from ferry.jobs.sync import INVOICE_LINES, INVOICE_SPEC, LOCATIONS, STOCK_LEVELS, STOCK_SPEC
from ferry.operators.changes import with_next_change
from ferry.plans.sync import SyncSpec, landing_counts, log_based_sync, preview, unread_changes
from ferry.session import scratch_path
from ferry.sinks.table import VersionedTable

DAY = dt.datetime(2026, 10, 1)
LOG = ("lsn long, xid long, commit_ts timestamp, schema_name string, table_name string, op string, old_key string,"
       " new_row string, landed_at timestamp, source_file string")


def _log(spark, cs, *changes):
    """Changes given as (lsn, op, row); a delete's row is its old key, and text stands for itself."""
    rows = []
    for lsn, op, row in changes:
        text = row if isinstance(row, str) or row is None else json.dumps(row)
        at = DAY + dt.timedelta(hours=lsn)
        rows.append((lsn, lsn, at, cs.schema_name, cs.table_name, op, text if op == "D" else None,
                     None if op == "D" else text, at, "f"))
    return spark.createDataFrame(rows, LOG)


def _table(spark):
    return VersionedTable(spark, scratch_path(spark, "t"))


def _stock(warehouse, sku, qty=None, reserved=None):
    return {"warehouse_id": warehouse, "sku": sku, "qty": qty, "reserved": reserved}


STOCK = [
    (1, "I", _stock(1, "a", 5, 2)), (2, "I", _stock(1, "A", 9, 0)), (3, "I", _stock(2, "a", 7, 7)),
    (4, "U", _stock(1, "a", 1, 2)),  # fails in the function: the earlier row stays
    (5, "U", _stock(1, "A", 4, None)),  # filtered: the earlier row stays
    (6, "D", {"warehouse_id": 2, "sku": "a"}), (7, "D", {"warehouse_id": 2}), (8, "I", '{"warehouse_id": 3'), (9, "T", None),
]


@pytest.mark.parametrize("cut", [9, 3, 5])
def test_composite_key_through_a_function_in_any_split(spark, cut):
    table = _table(spark)
    reports = [
        log_based_sync(_log(spark, STOCK_LEVELS, *part), table, STOCK_LEVELS, hard_delete=True, spec=STOCK_SPEC)
        for part in (STOCK[:cut], STOCK)
    ]
    assert (sum(r.rows_read for r in reports), sum(r.rows_upserted for r in reports), reports[-1].lsn_end) == (9, 3, 9)
    assert sorted(map(tuple, table.read().collect())) == [(1, "A", 9, 0, 9), (1, "a", 5, 2, 3)]
    rejected = spark.read.parquet(*table.set_aside("script")).collect()
    assert [(r.warehouse_id, r.sku, r._sdc_lsn, r.reason) for r in rejected] == [(1, "a", 4, "raised")]
    assert sorted(r.lsn for r in spark.read.parquet(*table.set_aside("quarantine")).collect()) == [7, 8, 9]


def test_append_mode_adds_every_version_once(spark):
    line = {"invoiceId": 1, "lineNo": 1, "Amount": 10.25, "amount": 3, "currency": "EUR", "Description": " x "}
    log = [(1, "I", line), (2, "U", line), (3, "D", {"invoiceId": 1, "lineNo": 1}), (4, "I", {"Amount": 2})]
    table = _table(spark)
    log_based_sync(_log(spark, INVOICE_LINES, log[1], log[1], log[3]), table, INVOICE_LINES, spec=INVOICE_SPEC)
    report = log_based_sync(_log(spark, INVOICE_LINES, *log), table, INVOICE_LINES, spec=INVOICE_SPEC)
    rows = sorted((str(r.Amount), r.invoiceId, r.Description) for r in table.read().collect())
    assert rows == [("10.25", 1, " x "), ("10.25", 1, " x "), ("2.00", None, None)]
    assert table.read().columns == ["invoiceId", "lineNo", "Amount", "currency", "Description"]
    assert (report.rows_read, report.rows_upserted, report.lsn_end) == (2, 1, 4)


def test_overwrite_mode_rebuilds_the_table_from_the_log(spark):
    table = _table(spark)
    table.overwrite(spark.createDataFrame([(99, "left over")], "id long, name string"))
    log = _log(spark, LOCATIONS, (1, "I", {"id": 1, "name": "a"}), (2, "U", {"id": 1, "name": "b"}))
    for _ in range(2):
        log_based_sync(log, table, LOCATIONS, spec=SyncSpec(emit_method="replace"))
        assert [(r.id, r.name) for r in table.read().collect()] == [(1, "b")]


def test_changes_older_than_the_snapshot_have_no_effect(spark):
    table = _table(spark)
    table.overwrite(spark.createDataFrame([(1, "read"), (2, "read")], "id long, name string"))
    hour = lambda h: DAY + dt.timedelta(hours=h)
    read_at = spark.createDataFrame([(1, hour(5)), (2, hour(3))], "id long, read_at timestamp")
    log = _log(spark, LOCATIONS, (1, "I", {"id": 3, "name": "old"}), (2, "D", {"id": 2}), (3, "I", {"id": 4, "name": "new"}),
               (4, "U", {"id": 1, "name": "old"}), (6, "U", {"id": 2, "name": "new"}))
    for _ in range(2):
        log_based_sync(log, table, LOCATIONS, hard_delete=True, read_at=read_at)
        assert {r.id: r.name for r in table.read().collect()} == {1: "read", 2: "new", 4: "new"}


def test_unfinished_run_sets_nothing_aside(spark):
    table = _table(spark)
    log = _log(spark, LOCATIONS, (1, "T", None))
    with pytest.raises(Exception) as failed:
        log_based_sync(log, table, LOCATIONS, spec=SyncSpec(emit_method="upsert", transform="def transform(:"))
    assert failed.value.report.status == "failed" and table.set_aside("quarantine") == []


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_next_change_is_found_across_partitions(spark, partitions):
    rows = [(i % 3 if i % 2 else 0, i, i * 10) for i in range(60)]
    got = with_next_change(spark.createDataFrame(rows, "id long, lsn long, at long"), "id", "at", partitions).collect()
    expected = {lsn: min((a for k, other, a in rows if k == key and other > lsn), default=None) for key, lsn, _ in rows}
    assert {r.lsn: r.next_at for r in got} == expected


@pytest.mark.parametrize("step", [1, 7, 500])
def test_preview_finds_the_first_survivors_however_rare(spark, step):
    source = spark.range(3000).repartition(4)
    spec = SyncSpec(transform=lambda r: r if r["id"] % step == 0 else None, output_schema=source.schema)
    rows = preview(source, spec, limit=10, order_by=["id"]).rows.collect()
    assert [r.id for r in rows] == list(range(0, 3000, step))[:10]


def test_resumed_runs_read_from_the_first_new_landing_on(spark, tmp_path):
    whole = _log(spark, STOCK_LEVELS, *((n, "I", _stock(n, "a")) for n in range(1, 13)))
    # Position 2 lands late, together with position 9.
    whole = whole.withColumn("landed_at", F.when(F.col("lsn") == 2, F.lit(DAY + dt.timedelta(hours=9))).otherwise(F.col("landed_at")))
    whole.write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    landing_counts(log.where("lsn <> 2 AND lsn < 10")).write.parquet(str(tmp_path / "landings"))
    log.where("lsn <> 2 AND lsn < 10").select("lsn").write.parquet(str(tmp_path / "positions"))
    saved = {"lsn": 9, "landings": str(tmp_path / "landings"), "positions": [str(tmp_path / "positions")]}
    unread = unread_changes(log, saved, landing_counts(log))
    assert sorted(r.lsn for r in unread.collect()) == [2, 10, 11, 12]
    plan = unread.sparkSession._jvm.PythonSQLUtils.explainString(unread._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(landed_at,2026-10-01" in plan


def test_many_resumed_runs_keep_few_folders_and_read_each_change_once(spark):
    table = _table(spark)
    changes = [(n, "I", _stock(n % 4, "a", n)) for n in range(1, 11)]
    order = [3, 1, 2, 5, 4, 10, 6, 9, 8, 7]
    reports = []
    for n in range(1, 11):
        landed = [changes[i - 1] for i in order[:n]]
        reports.append(log_based_sync(_log(spark, STOCK_LEVELS, *landed), table, STOCK_LEVELS, spec=SyncSpec(emit_method="append")))
    assert [r.rows_read for r in reports] == [1] * 10
    assert len(reports[-1].bookmark["positions"]) < 8
    assert sorted(r.qty for r in table.read().collect()) == list(range(1, 11))
