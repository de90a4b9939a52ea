import glob
import os

import pytest
from pyspark.sql import functions as F

from ferry.jobs import sync as S
from ferry.plans.sync import SyncSpec, full_table_sync, log_based_sync
from ferry.session import scratch_path
from ferry.sinks.table import VersionedTable
from ferry.sources.tables import SCHEMAS, read_table, table_path


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_upsert_replay_changes_nothing(spark, small):
    table = S.destination(spark, small)
    extract = read_table(spark, small, "location_rows")
    full_table_sync(extract, table, S.UPSERT_SPEC)
    once = rows(table.read())
    full_table_sync(extract, table, S.UPSERT_SPEC)
    assert rows(table.read()) == once
    assert len(once) == len({r[0] for r in once})


def test_append_and_overwrite_counts(spark, small):
    dest = read_table(spark, small, "dest_locations").count()
    extract = read_table(spark, small, "location_rows")
    table = S.destination(spark, small)
    report = full_table_sync(extract, table, SyncSpec(emit_method="append"))
    assert table.read().count() == dest + extract.count()
    assert report.rows_read == report.rows_upserted == extract.count()
    table2 = S.destination(spark, small)
    full_table_sync(extract.limit(0), table2, SyncSpec(emit_method="overwrite"))
    assert table2.read().count() == 0


def test_failed_write_leaves_table_unchanged(spark, small):
    table = S.destination(spark, small)
    before = rows(table.read())
    tied = read_table(spark, small, "location_rows").withColumn("_sdc_sequence", F.lit(1))
    with pytest.raises(Exception):
        full_table_sync(tied, table, S.UPSERT_SPEC)
    assert rows(table.read()) == before
    assert table.current().version == 1


def test_bad_script_stops_before_any_read(spark, small):
    table = S.destination(spark, small)
    with pytest.raises(Exception):
        full_table_sync(read_table(spark, small, "location_rows"), table,
                        SyncSpec(transform="def transform(r)\n  return r\n"))
    assert table.current().version == 1


def test_script_counts_add_up(spark, small):
    table, report = S._script_sync(spark, small)
    assert report.rows_read == read_table(spark, small, "location_rows").count()
    assert report.rows_upserted == table.read().count()
    assert report.rows_dropped == report.rows_read - report.rows_upserted


def test_resumed_runs_equal_one_run(spark, small, odd):
    for root in (small, odd):
        log = read_table(spark, root, "change_log")
        one = S.destination(spark, root)
        log_based_sync(log, one, S.LOCATIONS)
        cuts = log.select(F.expr("percentile_approx(unix_micros(landed_at), array(0.2, 0.5, 0.8))")).collect()[0][0]
        split = S.destination(spark, root)
        for c in cuts:
            log_based_sync(log.where(F.unix_micros("landed_at") <= c), split, S.LOCATIONS)
        log_based_sync(log, split, S.LOCATIONS)
        assert rows(split.read()) == rows(one.read())
        again = rows(one.read())
        log_based_sync(log, one, S.LOCATIONS)
        assert rows(one.read()) == again


def test_hard_delete_keeps_only_rows_equal_to_soft_run(spark, small):
    soft = {r.id: r for r in S.log_based_sync_job(spark, small).collect()}
    for r in S.log_based_sync_hard_delete(spark, small).collect():
        assert soft[r.id] == r


def test_streaming_apply_survives_restarts(spark, small, tmp_path):
    from ferry.streaming.jobs import read_landing, run_change_apply

    landing = str(tmp_path / "landing")
    log = read_table(spark, small, "change_log")
    cuts = log.select(F.expr("percentile_approx(unix_micros(landed_at), array(0.3, 0.7))")).collect()[0][0]
    bounds = [None, *cuts, None]
    parts = []
    for i in range(3):
        p = log
        if bounds[i] is not None:
            p = p.where(F.unix_micros("landed_at") > bounds[i])
        if bounds[i + 1] is not None:
            p = p.where(F.unix_micros("landed_at") <= bounds[i + 1])
        parts.append(p)
    table = S.destination(spark, small)
    ckpt = str(tmp_path / "ckpt")
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        src = glob.glob(str(tmp_path / f"part{i}" / "*.parquet"))[0]
        os.makedirs(landing, exist_ok=True)
        os.link(src, os.path.join(landing, f"change_log-{i}.parquet"))
        run_change_apply(read_landing(spark, landing, "change_log"), table, S.LOCATIONS, ckpt)
    assert rows(table.read()) == rows(S.log_based_sync_job(spark, small))


def test_versioned_table_commits_are_exclusive(spark, small):
    table = VersionedTable(spark, scratch_path(spark, "t"))
    table.adopt(table_path(small, "dest_locations"), SCHEMAS["dest_locations"])
    from ferry.sinks.table import Commit, CommitConflict

    with pytest.raises(CommitConflict):
        table._publish(Commit(1, [], SCHEMAS["dest_locations"]))


def test_keyed_writes_follow_the_batch_and_folding_changes_no_row(spark, small):
    table = S.destination(spark, small)
    extract = read_table(spark, small, "location_rows")
    full_table_sync(extract, table, S.UPSERT_SPEC)
    before = table.current().info["bucketed"]
    one = extract.orderBy("id", "_sdc_sequence").limit(1)
    full_table_sync(one.withColumn("name", F.lit("first")), table, S.UPSERT_SPEC)
    full_table_sync(one.withColumn("name", F.lit("second")), table, S.UPSERT_SPEC)
    after = table.current().info["bucketed"]
    assert after["paths"] == before["paths"]
    files = [f for folder in after["deltas"] for f in glob.glob(f"{folder}/*.parquet".removeprefix("file:"))]
    assert len(after["deltas"]) == 2 and len(files) <= 4
    assert after["delta_bytes"] < before["bytes"] / 10
    assert table.read().count() == read_table(spark, small, "dest_locations").select("id").union(
        extract.select("id")).distinct().count()
    assert table.read().where(F.col("id") == one.first()["id"]).first()["name"] == "second"
    merged = rows(table.read())
    table.fold()
    assert "deltas" not in table.current().info["bucketed"]
    assert rows(table.read()) == merged


def test_many_keyed_writes_are_folded_in_and_appended_rows_outlive_older_deltas(spark, monkeypatch):
    monkeypatch.setattr("ferry.sinks.table.MOST_DELTAS", 2)
    monkeypatch.setattr("ferry.sinks.table.DELTA_SHARE", 100)
    table = VersionedTable(spark, scratch_path(spark, "t"))
    want, deltas = {}, []
    for i in range(6):
        batch = {k: i for k in range(i, 10, i + 1)}
        want.update(batch)
        new = spark.createDataFrame(list(batch.items()), "id int, v int")
        table.put_rows(new.select("id"), ["id"], lambda current: (new, None))
        deltas.append(len(table.current().info["bucketed"].get("deltas", [])))
        assert dict(map(tuple, table.read().collect())) == want
    assert deltas == [0, 1, 2, 0, 1, 2]
    table.append(spark.createDataFrame([(5, 99)], "id int, v int"))
    assert sorted(map(tuple, table.read().collect())) == sorted([*want.items(), (5, 99)])
