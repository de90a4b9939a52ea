import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from ferry.jobs import changelog as J
from ferry.operators import changes as C
from ferry.sources.tables import SCHEMAS, read_table

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def t(sec):
    return T0 + dt.timedelta(seconds=sec)


def made_up_log(spark, rows):
    """Change rows made up for the test: (lsn, op, old_key, new_row, landed_sec, file, table)."""
    full = [
        (lsn, 1, t(lsn), "public", table or "locations", op, old, new, t(landed), f, )
        for lsn, op, old, new, landed, f, table in rows
    ]
    return spark.createDataFrame(full, SCHEMAS["change_log"])


def test_first_delivery_keeps_earliest_then_smallest_file(spark):
    log = made_up_log(spark, [
        (1, "I", None, '{"id":1}', 10, "b", None),
        (1, "I", None, '{"id":1}', 10, "a", None),
        (1, "I", None, '{"id":1}', 5, "z", None),
        (2, "U", '{"id":1}', '{"id":1}', 7, "a", None),
    ])
    out = {r.lsn: (r.source_file, r.deliveries) for r in C.first_deliveries(log, with_count=True).collect()}
    assert out == {1: ("z", 3), 2: ("a", 1)}


def test_late_landings_match_brute_force(spark, small, odd):
    for root in (small, odd):
        first = C.first_deliveries(read_table(spark, root, "change_log")).select("lsn", "landed_at")
        got = {r.lsn: r.max_lsn_before for r in C.late_landings(first, partitions=5).collect()}
        pdf = first.toPandas()
        for row in pdf.itertuples():
            earlier = pdf[pdf.landed_at < row.landed_at].lsn
            want = None if earlier.empty else int(earlier.max())
            assert got[row.lsn] == want


def test_latest_per_key_with_a_hot_key(spark):
    rows = [(k % 3 if k % 2 else 0, k, f"v{k}") for k in range(1, 2001)]
    df = spark.createDataFrame(rows, "key long, lsn long, v string").repartition(7)
    got = {r.key: (r.lsn, r.v) for r in C.latest_per_key(df, ["key"], ["v"]).collect()}
    pdf = pd.DataFrame(rows, columns=["key", "lsn", "v"])
    want = {k: (int(g.lsn.max()), f"v{int(g.lsn.max())}") for k, g in pdf.groupby("key")}
    assert got == want


def test_quarantine_reasons(spark):
    log = made_up_log(spark, [
        (1, "X", None, '{"id":1}', 1, "a", None),
        (2, "T", None, None, 1, "a", None),
        (3, "I", None, '{"id":1,"na', 1, "a", None),
        (4, "U", None, '{"id":1}', 1, "a", None),
        (5, "I", None, '{"id":null}', 1, "a", None),
        (6, "D", '{"id":6}', None, 1, "a", None),
        (7, "I", None, '{"x":1}', 1, "a", "unknown_table"),
    ])
    reasons = {r.lsn: r.reason for r in log.withColumn("reason", C.quarantine_reason(J.SOURCE_KEYS)).collect()}
    assert reasons == {1: "unknown_op", 2: "truncate", 3: "bad_payload", 4: "missing_key", 5: "missing_key", 6: None, 7: None}


def test_hot_keys_match_brute_force(spark, small):
    got = [(r.schema_name, r.table_name, r.rank, r.key, r.n_changes) for r in J.hot_keys(spark, small).collect()]
    d = C.with_change_key(C.first_deliveries(read_table(spark, small, "change_log")), J.SOURCE_KEYS, "old_key")
    pdf = d.where(F.col("key").isNotNull()).groupBy("schema_name", "table_name", "key").count().toPandas()
    want = []
    for (s, tname), g in pdf.groupby(["schema_name", "table_name"]):
        g = sorted(((-int(c), k.encode()) for k, c in zip(g.key, g["count"])))[:20]
        want += [(s, tname, i + 1, k.decode(), -c) for i, (c, k) in enumerate(g)]
    assert sorted(got) == sorted(want)


def test_hard_delete_rows_are_a_subset_of_soft_delete_rows(spark, small, odd):
    for root in (small, odd):
        soft = {r.device_id: r for r in J.apply_changes(spark, root).collect()}
        hard = J.apply_changes_hard_delete(spark, root).collect()
        assert all(soft[r.device_id] == r for r in hard)


def test_snapshot_never_loses_a_live_id_at_a_later_cut(spark, small):
    early = {r.id for r in J.snapshot_as_of(spark, small, dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)).collect()}
    latest = {r.id: r.deleted for r in J.latest_row_per_key(spark, small).collect()}
    late = {r.id for r in J.snapshot_as_of(spark, small, dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)).collect()}
    assert {i for i in early if not latest[i]} <= late


def test_all_streams_restricted_to_devices_equal_apply_changes(spark, small):
    live = J.apply_all_streams(spark, small).where("schema_name = 'public' AND table_name = 'devices'")
    parsed = live.select(*C.device_row(F.col("row")))
    want = J.apply_changes(spark, small)
    assert sorted(map(tuple, parsed.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_late_landings_with_a_hot_landing_instant(spark):
    hot = t(500)
    rows = [(lsn, hot if lsn % 3 == 0 else t((lsn * 37) % 1000)) for lsn in range(1, 1200)]
    first = spark.createDataFrame(rows, "lsn long, landed_at timestamp")
    got = {r.lsn: r.max_lsn_before for r in C.late_landings(first, partitions=6).collect()}
    for lsn, landed in rows:
        earlier = [l for l, x in rows if x < landed]
        assert got[lsn] == (max(earlier) if earlier else None)


def test_landing_delay_matches_brute_force(spark, odd):
    got = {(r.schema_name, r.table_name): r for r in J.landing_delay_by_table(spark, odd).collect()}
    pdf = read_table(spark, odd, "change_log").toPandas().sort_values(["lsn", "landed_at", "source_file"])
    first = pdf.groupby("lsn").head(1)
    deliveries = pdf.groupby("lsn").size()
    for (s, tname), g in first.groupby(["schema_name", "table_name"]):
        r = got[(s, tname)]
        delays = sorted(((g.landed_at - g.commit_ts).dt.total_seconds()).tolist())
        assert r.changes == len(g)
        assert r.redeliveries == int(deliveries[g.lsn].sum()) - len(g)
        assert abs(r.max_delay_seconds - delays[-1]) < 1e-6
        k = delays.index(min(delays, key=lambda x: abs(x - r.p50_delay_seconds)))
        assert abs(k - (len(delays) - 1) / 2) <= 1 + len(delays) * 0.01
