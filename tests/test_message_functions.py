"""Row functions over message logs against a line-by-line version."""

from __future__ import annotations

import json

import pytest

from ferry.jobs import messages as jobs
from ferry.operators.messages import rewrite_with_function
from ferry.operators.rows import ScriptError, load_script
from ferry.sources.tables import read_table


def _message(text):
    try:
        found = json.loads(text)
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def _kind(value):
    names = {bool: "boolean", int: "integer", float: "number", list: "array", dict: "object"}
    return names.get(type(value), "string")


def _line_by_line(lines):
    """The expected log, going through each run in order and holding a schema back until a record follows."""
    out = {}
    runs = {}
    for run, number, line in sorted(lines):
        runs.setdefault(run, []).append((number, line))
    for run, some in runs.items():
        waiting = {}
        for number, line in some:
            text = line.strip()
            message = _message(text)
            kind = str((message or {}).get("type")).upper()
            if not text:
                continue
            if kind not in ("RECORD", "SCHEMA"):
                out[run, number] = message or text
                continue
            stream = message.get("stream") or "__default__"
            if kind == "SCHEMA":
                waiting[stream] = number, message
                continue
            record = {k: v for k, v in message["record"].items() if not k.startswith("_sdc_") and k != "notes"}
            record = {"nexusLocationId" if k == "location_id" else k: v for k, v in record.items()}
            if record.get("is_active") is False:
                continue
            record["hasTags"] = isinstance(record.get("tags"), list) and len(record["tags"]) > 0
            out[run, number] = message | {"record": record}
            if stream in waiting:
                at, schema = waiting.pop(stream)
                declared = schema["schema"]["properties"]
                properties = {}
                for name, value in record.items():
                    source = "location_id" if name == "nexusLocationId" else name
                    properties[name] = dict(declared.get(source) or {"type": [_kind(value), "null"]})
                if "name" in properties:
                    properties["name"]["x-sql-datatype"] = "varchar(80)"
                key = ["nexusLocationId"] if "nexusLocationId" in properties else []
                out[run, at] = schema | {"schema": schema["schema"] | {"properties": properties}, "key_properties": key}
    return out


def _found(df):
    return {(r.run_id, r.line_no): _message(r.line) or r.line for r in df.collect()}


def test_the_odd_log_equals_a_line_by_line_run(spark, odd):
    lines = [tuple(r) for r in read_table(spark, odd, "message_lines").select("run_id", "line_no", "line").collect()]
    assert _found(jobs.transform_message_log_with_script(spark, odd)) == _line_by_line(lines)


@pytest.mark.parametrize("partitions", [1, 7])
def test_schemas_find_their_record_across_partitions(spark, partitions):
    # Made-up runs: schemas follow each other, streams mix, records are filtered, and one run ends with a schema.
    schema = lambda stream, **properties: json.dumps({"type": "schema", "stream": stream, "schema": {"properties": properties}, "key_properties": ["id"]})
    record = lambda stream, **values: json.dumps({"type": "RECORD", "stream": stream, "record": values})
    run = [
        schema("a", id={"type": "integer"}), schema("a", id={"type": "string"}), "", record("b", id=1), record("a", id=1, is_active=False),
        record("a", id=2, location_id="x", price=1.5, tags=["t"], _sdc_lsn=4), schema("a", id={"type": "number"}), schema("b", id={}),
        record("a", id=None, name="n"), json.dumps({"type": "RECORD", "record": {"id": 1}}), "plain text ", schema("b", id={}), "[1]",
    ]
    lines = [(f"run{r}", i * 2, line) for r in range(5) for i, line in enumerate(run[r:])]
    df = spark.createDataFrame(lines, "run_id string, line_no long, line string").repartition(partitions)
    out, failed = rewrite_with_function(
        df, load_script(jobs.ACTIVE_WITH_TAGS), jobs.TRANSFORM_DROP, jobs.TRANSFORM_RENAME, ["nexusLocationId"], {"name": "varchar(80)"}
    )
    assert _found(out) == _line_by_line(lines)
    assert failed.count() == 0


def test_records_that_fail_are_set_aside_and_digits_stay(spark):
    lines = [
        ("r", 1, '{"type":"RECORD","stream":"a","record":{"id":1,"fee":12345678901234567890.123456789,"fee":0.10}}'),
        ("r", 2, '{"type":"RECORD","stream":"a","record":{"id":0,"name":"\\ud800"}}'),
        ("r", 3, '{"type":"RECORD","stream":"a","record":{"id":2,"fee":12345678901234567890.123456789}}'),
    ]
    out, failed = rewrite_with_function(spark.createDataFrame(lines, "run_id string, line_no long, line string"), lambda r: {**r, "x": 1 // r["id"]})
    texts = {r.line_no: r.line for r in out.collect()}
    assert '"fee": 0.10' in texts[1] and "12345678901234567890.123456789" in texts[3]
    assert [(r.line_no, r.error.split(":")[0]) for r in failed.collect()] == [(2, "ZeroDivisionError")]


def test_a_script_that_does_not_compile_stops_the_job_before_any_read(spark, monkeypatch):
    monkeypatch.setattr(jobs, "ACTIVE_WITH_TAGS", "def transform(record) return record")
    with pytest.raises(ScriptError):
        jobs.transform_message_log_with_script(spark, "/nowhere")
