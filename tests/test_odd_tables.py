"""Every job runs on the small copy of the tables with nulls, repeats and repeated keys."""

import pytest

from ferry.jobs import changelog, sync


def test_key_laws_on_odd_tables(spark, odd):
    d = changelog.dedupe_change_log(spark, odd)
    raw = d.sparkSession.read.parquet(f"{odd}/change_log.parquet")
    assert d.count() == raw.select("lsn").distinct().count()
    assert d.agg({"deliveries": "sum"}).collect()[0][0] == raw.count()
    up = sync.full_table_sync_upsert(spark, odd)
    assert up.select("id").distinct().count() == up.count()
