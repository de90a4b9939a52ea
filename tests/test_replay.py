"""Replayed message logs against a line-by-line load."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from ferry.jobs import messages as jobs
from ferry.operators.ordering import carry_forward
from ferry.operators.replay import replay
from ferry.sources.tables import read_table

KEY = ["id", "device_id", "warehouse_id", "productCode", "invoiceId", "lineNo"]


def _message(text):
    try:
        found = json.loads(text)
    except ValueError:
        return {}
    return found if isinstance(found, dict) else {}


def _time(text):
    return dt.datetime.fromisoformat(text).timestamp() if text else float("-inf")


def _line_by_line(lines):
    best, aside, schemas = {}, {}, {}
    for run, number, line in sorted(lines):
        message = _message(line.strip())
        kind, stream = str(message.get("type")).upper(), message.get("stream") or "__default__"
        if kind == "SCHEMA":
            names = {"productCode" if k == "sku" else k for k in message["schema"]["properties"] if not k.startswith("_sdc_")}
            schemas[run, stream] = [k for k in KEY if k in names]
        if kind != "RECORD":
            continue
        record = message["record"]
        row = {"productCode" if k == "sku" else k: v for k, v in record.items() if not k.startswith("_sdc_")}
        names = schemas.get((run, stream))
        if not names or any(row.get(k) is None for k in names) or len(row.get("currency") or "") > 3:
            aside[run, number] = "no_schema" if names is None else "no_key" if not names else "too_long" if all(row.get(k) is not None for k in names) else "null_key"
            continue
        key = json.dumps({k: row[k] for k in names}, separators=(",", ":"), ensure_ascii=False)
        lsn = record.get("_sdc_lsn")
        order = (float("-inf") if lsn is None else int(lsn), _time(record.get("_sdc_extracted_at")), run, number)
        if (stream, key) not in best or order > best[stream, key][0]:
            best[stream, key] = order, row, record.get("_sdc_deleted_at")
    return {(*k, json.dumps(row, sort_keys=True), *order[2:]) for k, (order, row, gone) in best.items() if not gone}, aside


def _found(df):
    return {(r.stream, r.key, json.dumps(json.loads(r.row), sort_keys=True), r.run_id, r.line_no) for r in df.collect()}


def test_replayed_odd_log_equals_a_line_by_line_load(spark, odd):
    lines = [tuple(r) for r in read_table(spark, odd, "message_lines").select("run_id", "line_no", "line").collect()]
    expected, _ = _line_by_line(lines)
    assert _found(jobs.replay_message_logs(spark, odd)) == expected and expected


@pytest.mark.parametrize("seed", [1, 2])
def test_records_follow_the_last_schema_before_them(spark, seed):
    # Made-up runs whose schemas change the key while records of two streams arrive.
    pick, lines = random.Random(seed), []
    for number in range(300):
        stream = pick.choice(["a", "b", None])
        if pick.random() < 0.1:
            properties = {k: {} for k in pick.sample(["id", "sku", "x", "_sdc_lsn"], 2)}
            message = {"type": "SCHEMA", "stream": stream, "schema": {"properties": properties}, "key_properties": ["x"]}
        else:
            message = {"type": "record", "stream": stream, "record": {
                "id": pick.choice([1, 2, None]), "sku": pick.choice(['q"é', "r"]), "currency": pick.choice(["EUR", "EURO", None]),
                "_sdc_lsn": pick.choice([None, 5, 6]), "_sdc_deleted_at": pick.choice([None, None, "2026-10-01T00:00:00+00:00"]), "n": number,
            }}
        lines.append((f"run{number % 3}", number, json.dumps(message)))
    df = spark.createDataFrame(lines, "run_id string, line_no long, line string").repartition(6)
    kept, aside = replay(df, KEY, {"sku": "productCode"}, {"currency": "varchar(3)"}, {"currency": 3})
    expected, expected_aside = _line_by_line(lines)
    assert _found(kept) == expected
    assert {(r.run_id, r.line_no): r.reason for r in aside.collect()} == expected_aside


def test_values_are_carried_forward_across_partitions(spark):
    rows = [("g", i, str(i) if i % 7 == 3 else None) for i in range(60)] + [("h", i, None) for i in range(5)]
    found = carry_forward(spark.createDataFrame(rows, "g string, at long, v string"), "g", "at", "v", partitions=9).collect()
    assert {(r.g, r["at"]): r.v for r in found} == {
        (g, i): (str(i - (i - 3) % 7) if g == "g" and i >= 3 else None) for g, i, _ in rows
    }
