import glob
import os

from pyspark.sql import functions as F

from ferry.operators import changes as C
from ferry.session import scratch_path
from ferry.sinks.table import VersionedTable
from ferry.sources.tables import read_table
from ferry.streaming.jobs import read_landing, run_change_counts, run_message_transform
from ferry.sources import messages as M


def land(spark, df, folder, name, tmp):
    """Write ``df`` as one parquet file and link it into the landing folder."""
    out = os.path.join(tmp, name)
    df.coalesce(1).write.parquet(out)
    os.makedirs(folder, exist_ok=True)
    os.link(glob.glob(os.path.join(out, "*.parquet"))[0], os.path.join(folder, name + ".parquet"))


def test_hourly_counts_survive_restarts_and_any_arrival_order(spark, odd, tmp_path):
    log = read_table(spark, odd, "change_log")
    landing = str(tmp_path / "landing")
    result = VersionedTable(spark, scratch_path(spark, "counts"))
    ckpt = str(tmp_path / "ckpt")
    # Later landings first: the parts arrive out of landing order.
    cuts = log.select(F.expr("percentile_approx(unix_micros(landed_at), array(0.4, 0.8))")).collect()[0][0]
    parts = [
        log.where(F.unix_micros("landed_at") > cuts[1]),
        log.where(F.unix_micros("landed_at") <= cuts[0]),
        log.where((F.unix_micros("landed_at") > cuts[0]) & (F.unix_micros("landed_at") <= cuts[1])),
    ]
    for i, p in enumerate(parts):
        land(spark, p, landing, f"change_log-{i}", str(tmp_path))
        run_change_counts(read_landing(spark, landing, "change_log"), result, ckpt)
    got = result.read()
    first = C.first_deliveries(log)
    want = first.groupBy(
        F.window("commit_ts", "1 hour").start.alias("hour_start"), "schema_name", "table_name", "op"
    ).agg(F.count(F.lit(1)).alias("n_changes"), F.max("landed_at").alias("last_landed_at"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select(*got.columns).collect()))
    assert got.agg(F.sum("n_changes")).collect()[0][0] == log.select("lsn").distinct().count()


def test_message_stream_emits_each_line_once(spark, small, tmp_path):
    lines = read_table(spark, small, "message_lines")
    landing = str(tmp_path / "landing")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    cut = lines.agg(F.expr("percentile_approx(line_no, 0.5)")).collect()[0][0]
    for i, p in enumerate([lines.where(F.col("line_no") <= cut), lines.where(F.col("line_no") > cut)]):
        land(spark, p, landing, f"message_lines-{i}", str(tmp_path))
        run_message_transform(read_landing(spark, landing, "message_lines"), out, ckpt, ["notes"], {"location_id": "nexusLocationId"})
        run_message_transform(read_landing(spark, landing, "message_lines"), out, ckpt, ["notes"], {"location_id": "nexusLocationId"})
    got = spark.read.parquet(out)
    want = M.rewrite(M.decode(lines), ["notes"], {"location_id": "nexusLocationId"})
    assert got.count() == want.count() == got.select("run_id", "line_no").distinct().count()


def test_incremental_hourly_counts_match_batch_with_restarts(spark, odd, tmp_path):
    from ferry.streaming.jobs import run_change_counts_incremental

    log = read_table(spark, odd, "change_log")
    landing = str(tmp_path / "landing")
    members = VersionedTable(spark, scratch_path(spark, "members"))
    result = VersionedTable(spark, scratch_path(spark, "counts"))
    ckpt = str(tmp_path / "ckpt")
    cut = log.select(F.expr("percentile_approx(unix_micros(landed_at), 0.5)")).collect()[0][0]
    # The later half lands first.
    for i, p in enumerate([log.where(F.unix_micros("landed_at") > cut), log.where(F.unix_micros("landed_at") <= cut)]):
        land(spark, p, landing, f"change_log-{i}", str(tmp_path))
        run_change_counts_incremental(read_landing(spark, landing, "change_log"), members, result, ckpt)
        run_change_counts_incremental(read_landing(spark, landing, "change_log"), members, result, ckpt)
    got = result.read()
    want = C.first_deliveries(log).groupBy(
        F.window("commit_ts", "1 hour").start.alias("hour_start"), "schema_name", "table_name", "op"
    ).agg(F.count(F.lit(1)).alias("n_changes"), F.max("landed_at").alias("last_landed_at"))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
