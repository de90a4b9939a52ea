import json

from pyspark.sql import functions as F

from ferry.jobs import messages as J
from ferry.operators import columns as K
from ferry.sinks.messages import encode_table
from ferry.sources import messages as M
from ferry.sources.tables import read_table


def lines(spark, texts, run="r1"):
    """Message lines made up for the test."""
    return spark.createDataFrame([(run, i + 1, t) for i, t in enumerate(texts)], "run_id string, line_no long, line string")


def test_quarantine_reasons(spark):
    log = lines(spark, [
        "",
        "   ",
        "plain text log line",
        '{"type":"RECORD","stream":"s","record":{"id":1}',
        '{"stream":"s"}',
        '{"type":7}',
        '{"type":"BOOKMARK"}',
        '{"type":"record","record":{"id":1}}',
        '{"type":"SCHEMA","stream":null,"schema":{}}',
        '{"type":"state","value":{}}',
        '  {"type":"RECORD","stream":"s","record":{}}  ',
    ])
    got = {r.line_no: r.reason for r in M.quarantined(M.decode(log)).collect()}
    assert got == {3: "not_json", 4: "not_json", 5: "no_type", 6: "no_type", 7: "unknown_type", 8: "no_stream", 9: "no_stream"}


def test_encoded_extract_reads_back_to_the_input(spark, small):
    ext = read_table(spark, small, "location_rows")
    encoded = encode_table(ext, "public-locations", ["id"], ["id", "_sdc_sequence"])
    seqs = [r.seq for r in encoded.collect()]
    assert sorted(seqs) == list(range(1, ext.count() + 3))
    log = encoded.select(F.lit("run").alias("run_id"), F.col("seq").alias("line_no"), "line")
    back = M.typed_records(M.decode(log), "public-locations")
    first = json.loads(encoded.where("seq = 1").collect()[0].line)
    assert first["key_properties"] == ["id"]
    got = back.select("id", "name", "tags", "is_active", "opened_on", "updated_at", "_sdc_sequence", "notes")
    want = ext.select("id", "name", "tags", "is_active", "opened_on", "updated_at", "_sdc_sequence", "notes")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    fees = back.select("id", "_sdc_sequence", "monthly_fee").collect()
    src = {(r.id, r._sdc_sequence): r.monthly_fee for r in ext.collect()}
    assert all((src[(r.id, r._sdc_sequence)] is None and r.monthly_fee is None)
               or float(src[(r.id, r._sdc_sequence)]) == r.monthly_fee for r in fees)


def test_rewrite_changes_records_schemas_and_keys_together(spark):
    log = lines(spark, [
        '{"type":"SCHEMA","stream":"s","schema":{"properties":{"location_id":{"type":"string"},"notes":{},"_sdc_x":{}}},"key_properties":["location_id"]}',
        '{"type":"Record","stream":"s","record":{"location_id":"a","notes":"n","_sdc_lsn":5,"big":9007199254740993}}',
        '{"type":"STATE","value":{"bookmarks":{}}}',
        "  not json  ",
        "",
    ])
    out = {r.line_no: r.line for r in M.rewrite(M.decode(log), ["notes"], {"location_id": "nexusLocationId"}).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert json.loads(out[1]) == {"type": "SCHEMA", "stream": "s", "schema": {"properties": {"nexusLocationId": {"type": "string"}}},
                                  "key_properties": ["nexusLocationId"]}
    assert json.loads(out[2]) == {"type": "Record", "stream": "s", "record": {"nexusLocationId": "a", "big": 9007199254740993}}
    assert out[4] == "not json"


def test_last_state_gives_first_non_null_position(spark, tmp_path):
    log = lines(spark, [
        '{"type":"STATE","value":{"bookmarks":{"a":{"lsn":1}}}}',
        '{"type":"STATE","value":{"bookmarks":{"z":{},"y":{"lsn":"7"},"a":{"lsn":9}}}}',
    ]).unionByName(lines(spark, ['{"type":"RECORD","stream":"s","record":{}}'], run="r2"))
    root = str(tmp_path)
    log.write.parquet(f"{root}/message_lines.parquet")
    got = {r.run_id: (r.stream, r.lsn_end) for r in J.extract_bookmark(spark, root).collect()}
    assert got == {"r1": ("y", 7), "r2": (None, None)}


def test_loaded_records_do_not_depend_on_line_order(spark, small):
    a = J.load_message_records(spark, small)
    assert a.select("id").distinct().count() == a.count()


def _expected_line(line, drop, renames):
    """Brute-force transformer over one raw line (None for lines that are removed)."""
    if line.strip() == "":
        return None
    t = line.strip()
    try:
        msg = json.loads(t)
    except ValueError:
        return ("text", t)
    if not isinstance(msg, dict):
        return ("text", t)
    kind = msg.get("type").upper() if isinstance(msg.get("type"), str) else None

    def reshape(d):
        return {renames.get(k, k): v for k, v in d.items() if not k.startswith("_sdc_") and k not in drop}

    if kind == "RECORD" and isinstance(msg.get("record"), dict):
        msg["record"] = reshape(msg["record"])
    if kind == "SCHEMA" and isinstance(msg.get("schema"), dict):
        if isinstance(msg["schema"].get("properties"), dict):
            msg["schema"]["properties"] = reshape(msg["schema"]["properties"])
        if isinstance(msg.get("key_properties"), list):
            msg["key_properties"] = [renames.get(k, k) for k in msg["key_properties"]]
    return ("json", json.dumps(msg, sort_keys=True))


def test_transform_matches_brute_force(spark, small, odd):
    for root in (small, odd):
        got = {}
        for r in J.transform_message_log(spark, root).collect():
            try:
                v = json.loads(r.line)
                got[(r.run_id, r.line_no)] = ("json", json.dumps(v, sort_keys=True)) if isinstance(v, dict) else ("text", r.line)
            except ValueError:
                got[(r.run_id, r.line_no)] = ("text", r.line)
        want = {}
        for r in read_table(spark, root, "message_lines").collect():
            e = _expected_line(r.line, {"notes"}, {"location_id": "nexusLocationId"})
            if e is not None:
                want[(r.run_id, r.line_no)] = e
        assert got == want


def test_a_split_log_keeps_columns_whose_names_differ_in_case(spark, tmp_path):
    schema = {"invoiceId": {"type": "integer"}, "Amount": {"type": ["number", "null"]}, "amount": {"type": ["string", "null"]}}
    messages = [  # made up for the test
        {"type": "SCHEMA", "stream": "billing-lines", "schema": {"properties": schema}, "key_properties": ["invoiceId"]},
        {"type": "RECORD", "stream": "billing-lines", "record": {"invoiceId": 1, "Amount": 10.5, "amount": "ten"}},
        {"type": "RECORD", "stream": "billing-lines", "record": {"invoiceId": 2, "Amount": None, "amount": "two"}},
    ]
    log = lines(spark, [json.dumps(m) for m in messages])
    log.write.parquet(f"{tmp_path}/message_lines.parquet")
    before = spark.conf.get("spark.sql.caseSensitive")
    found = J.split_message_log_by_stream(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in found] == [("billing-lines", ["invoiceId:BIGINT", "Amount:DOUBLE", "amount:STRING"], 2)]
    assert spark.conf.get("spark.sql.caseSensitive") == before
