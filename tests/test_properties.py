"""Property tests over small generated change logs (made up for the test)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ferry.jobs.sync import LOCATIONS
from ferry.operators import changes as C
from ferry.plans.sync import log_based_sync
from ferry.session import scratch_path
from ferry.sinks.table import VersionedTable
from ferry.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# (lsn, id, op, landed second, file): ids 1..4 so keys repeat; lsns may repeat (redeliveries).
change = st.tuples(
    st.integers(1, 40), st.integers(1, 4), st.sampled_from(["I", "U", "D"]), st.integers(0, 50), st.sampled_from(["a", "b"])
)


def log_of(spark, rows):
    out = []
    for lsn, i, op, landed, f in rows:
        new = None if op == "D" else f'{{"id":{i},"name":"n{lsn}"}}'
        old = None if op == "I" else f'{{"id":{i}}}'
        out.append((lsn, 1, T0 + dt.timedelta(seconds=lsn), "public", "locations", op, old, new,
                    T0 + dt.timedelta(seconds=landed), f))
    return spark.createDataFrame(out, SCHEMAS["change_log"])


@SLOW
@given(st.lists(change, min_size=1, max_size=30))
def test_first_delivery_and_latest_per_key(spark, rows):
    log = log_of(spark, rows)
    got = {r.lsn: (r.landed_at, r.source_file, r.deliveries) for r in C.first_deliveries(log, with_count=True).collect()}
    want = {}
    for lsn, _, _, landed, f in rows:
        key = (T0 + dt.timedelta(seconds=landed), f)
        best = want.get(lsn)
        want[lsn] = (min(best[0], key) if best else key, (best[1] if best else 0) + 1)
    assert {k: (v[0].replace(tzinfo=None), v[1], v[2]) for k, v in got.items()} == {
        k: (v[0][0].replace(tzinfo=None), v[0][1], v[1]) for k, v in want.items()
    }


@SLOW
@given(st.lists(change, min_size=1, max_size=30), st.integers(1, 6))
def test_late_landings_do_not_depend_on_partitions(spark, rows, parts):
    first = C.first_deliveries(log_of(spark, rows)).select("lsn", "landed_at")
    got = {r.lsn: r.max_lsn_before for r in C.late_landings(first, partitions=parts).collect()}
    pts = [(r.lsn, r.landed_at) for r in first.collect()]
    for lsn, landed in pts:
        earlier = [l for l, x in pts if x < landed]
        assert got[lsn] == (max(earlier) if earlier else None)


@SLOW
@given(st.lists(change, min_size=1, max_size=25), st.integers(0, 50))
def test_splitting_the_log_at_any_landing_time_gives_the_same_table(spark, rows, cut):
    log = log_of(spark, rows)
    empty = spark.createDataFrame([], SCHEMAS["dest_locations"])
    one = VersionedTable(spark, scratch_path(spark, "one"))
    one.overwrite(empty)
    log_based_sync(log, one, LOCATIONS)
    two = VersionedTable(spark, scratch_path(spark, "two"))
    two.overwrite(empty)
    log_based_sync(log.where(F.col("landed_at") <= F.lit(T0 + dt.timedelta(seconds=cut))), two, LOCATIONS)
    log_based_sync(log, two, LOCATIONS)
    assert sorted(map(tuple, one.read().collect())) == sorted(map(tuple, two.read().collect()))


def test_results_do_not_depend_on_partition_count(spark, odd):
    from ferry.jobs import changelog, extract

    jobs = [changelog.hot_keys, changelog.transaction_summary, changelog.late_landed_changes,
            changelog.apply_all_streams, extract.table_diff, extract.dedupe_extract]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(repr, job(spark, odd).collect())) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_results_do_not_depend_on_session_time_zone(spark, small):
    from ferry.jobs import changelog, messages, sync

    jobs = [changelog.change_counts_by_hour, changelog.snapshot_as_of_commit, messages.read_messages,
            messages.write_messages, sync.full_table_sync_with_script, sync.log_based_sync_resumed]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([sorted(map(repr, job(spark, small).collect())) for job in jobs])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
