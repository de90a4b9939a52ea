import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ferry.session import scratch_path
from ferry.sinks.table import VersionedTable
from ferry.sources.tables import SCHEMAS
from ferry.streaming.jobs import read_landing
from ferry.streaming.silence import run_silence_reports
from ferry.jobs.changelog import device_activity

DAY = dt.timedelta(days=1)
START = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def made_up_log(seed):
    """Made-up changes of a few devices in landing order: long pauses, deletes, copies, late and broken rows."""
    rng = random.Random(seed)
    log = []
    for lsn in range(400):
        commit = START + dt.timedelta(hours=6 * rng.randrange(400))
        device = rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12])
        op = rng.choice("IUUUD")
        key = f'{{"device_id":{device}}}'
        row = None if op == "D" else rng.choice([key] * 9 + ['{"device_id":'])
        table = rng.choice(["devices"] * 3 + ["locations"])
        for copy in range(rng.choice([1, 1, 2])):
            landed = commit + rng.choice([dt.timedelta(minutes=1), DAY, 7 * DAY, 7 * DAY + dt.timedelta(seconds=1)])
            log.append((lsn, 1, commit, "public", table, op, None if op == "I" else key, row, landed + copy * DAY, f"f{copy}"))
    return sorted(log, key=lambda r: r[8])


def expected(log):
    first = {}
    for r in log:
        if r[4] == "devices" and (r[0] not in first or (r[8], r[9]) < (first[r[0]][8], first[r[0]][9])):
            first[r[0]] = r
    changes = {}
    for lsn, _, commit, _, _, op, old, row, landed, _ in first.values():
        if row == '{"device_id":' or landed > commit + 7 * DAY:
            continue
        device = int((row or old).split(":")[1].rstrip("}"))
        at = changes.setdefault(device, {})
        at[commit] = max(at.get(commit, (-1, "")), (lsn, op))
    end = max(r[8] for r in log)
    return sorted(
        (device, commit, lsn)
        for device, at in changes.items() for commit, (lsn, op) in at.items()
        if op != "D" and commit + 21 * DAY < end and not any(commit < other <= commit + 14 * DAY for other in at)
    )


@pytest.mark.parametrize("parts", [1, 4])
def test_each_silence_is_reported_once_for_any_batches_and_restarts(spark, tmp_path, parts):
    log = made_up_log(parts)
    landing = str(tmp_path / "landing")
    reports, memory = (VersionedTable(spark, scratch_path(spark, name)) for name in ("reports", "memory"))
    size = -(-len(log) // parts)
    for i in range(parts):
        rows = spark.createDataFrame(log[i * size : (i + 1) * size], SCHEMAS["change_log"]).coalesce(1)
        rows.write.parquet(f"{landing}/change_log-{i}.parquet")
        for _ in range(2):
            changes = device_activity(read_landing(spark, landing, "change_log"))
            run_silence_reports(changes, "device_id", reports, memory, str(tmp_path / "progress"), 14 * DAY, 7 * DAY)
    got = reports.read().select("device_id", F.unix_micros("silent_since"), "lsn").collect()
    want = [(device, (since - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1), lsn)
            for device, since, lsn in expected(log)]
    assert want and sorted(map(tuple, got)) == want
