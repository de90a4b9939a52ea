import datetime as dt

import pytest
from pyspark.sql import functions as F

from ferry.jobs import extract as X
from ferry.operators import columns as K
from ferry.operators import rows as R
from ferry.sources.tables import read_table


def outcome_of(spark, fn, rows, schema="id long, v string"):
    df = spark.createDataFrame(rows, schema)
    return R.run_row_function(df, fn, carry=["id"]) if "id" in df.columns else R.run_row_function(df, fn)


def test_row_outcomes_are_told_apart(spark):
    def fn(r):
        if r["v"] == "drop":
            return None
        if r["v"] == "boom":
            raise ValueError("bad row")
        if r["v"] == "list":
            return [r]
        if r["v"] == "empty":
            return {}
        return {"w": r["v"].upper()}

    df = spark.createDataFrame([(1, "drop"), (2, "boom"), (3, "list"), (4, "empty"), (5, "ok")], "id long, v string")
    out = {r.id: r._status for r in R.run_row_function(df, fn, carry=["id"]).collect()}
    assert out == {1: "filtered", 2: "raised", 3: "not_a_row", 4: "kept", 5: "kept"}
    rej = {(r.id, r.reason) for r in R.rejects(R.run_row_function(df, fn, carry=["id"]), ["id"]).collect()}
    assert rej == {(2, "raised"), (3, "not_a_row")}


def test_function_returning_none_drops_the_row(spark):
    df = spark.createDataFrame([("abc",)], "location_id string")
    out = R.run_row_function(df, lambda r: None)
    assert [r._status for r in out.collect()] == ["filtered"]


def test_scripts_fail_before_reading():
    with pytest.raises(R.ScriptError):
        R.load_script("def transform(record)\n    return record\n")
    with pytest.raises(R.ScriptError):
        R.load_script("def clean(record):\n    return record\n")
    assert R.load_script("def transform(record):\n    return record\n")({"a": 1}) == {"a": 1}


def test_column_transform_matches_python_function(spark, small, odd):
    for root in (small, odd):
        src = K.strip_metadata(read_table(spark, root, "location_rows"))
        by_columns = X.transform_rows(spark, root)
        assert "Python" not in by_columns._jdf.queryExecution().executedPlan().toString()
        outcome = R.run_row_function(src, X.location_transform)
        by_python = R.typed_output(outcome, by_columns.schema)
        assert sorted(map(tuple, by_columns.collect()), key=repr) == sorted(map(tuple, by_python.collect()), key=repr)


def test_inferred_types_do_not_depend_on_row_order(spark):
    rows = [(1, None), (2, 3.0), (3, 2.5), (4, None)]
    df = spark.createDataFrame(rows, "id long, x double")

    def fn(r):
        x = r["x"]
        return {"id": r["id"], "x": None if x is None else (int(x) if float(x).is_integer() else x), "flag": None}

    for order in (df.orderBy("id"), df.orderBy(F.desc("id")), df.repartition(3)):
        out = R.run_row_function(order, fn)
        inferred = R.infer_json_columns(out, ["x", "flag"])
        folded = {k: R.spark_type_of_variant_type(v).simpleString() for k, v in inferred.items()}
        assert folded == {"x": "double", "flag": "string"}


def test_conform_keeps_source_types_and_infers_new_ones(spark):
    from pyspark.sql import types as T

    source = T.StructType([T.StructField("location_id", T.StringType(), True), T.StructField("id", T.StringType(), False)])
    cols = R.conform_schema(source, ["nexusLocationId", "isActive"], {"isActive": "BOOLEAN"}, {"nexusLocationId": "location_id"})
    assert [(c.column, c.data_type.simpleString(), c.source, c.required) for c in cols] == [
        ("nexusLocationId", "string", "location_id", False),
        ("isActive", "boolean", None, False),
    ]


def test_python_values_round_trip_exactly(spark):
    from decimal import Decimal

    instant = dt.datetime(2026, 1, 1, 12, 0, 0, 123456)
    df = spark.createDataFrame(
        [
            (1, Decimal("12345678901234567890.123456789012345678"), Decimal("9" * 38), dt.date(2020, 1, 2), instant, instant,
             bytearray(b"\x00\xff"), {"a": Decimal("0.10"), "b": None}, float("inf"), 0.1, True, [(2, "x\u2028\"")]),
            (2, Decimal("-0.000000000000000001"), None, None, None, None, bytearray(), {}, float("-inf"), None, None, []),
            (None,) * 12,
        ],
        "id long, fee decimal(38,18), n decimal(38,0), d date, ts timestamp, local timestamp_ntz, b binary,"
        " m map<string,decimal(12,2)>, x double, f float, ok boolean, a array<struct<i:int,s:string>>",
    )
    out = R.typed_output(R.run_row_function(df, lambda r: dict(r)), df.schema)
    assert out.collect() == df.collect()
    nan = spark.createDataFrame([(float("nan"),)], "x double")
    assert R.typed_output(R.run_row_function(nan, lambda r: r), nan.schema).where("isnan(x)").count() == 1


def test_returned_values_of_another_type_are_rejected(spark):
    df = spark.createDataFrame([(1, 5), (2, 6), (3, None)], "id long, n int")
    outcome = R.run_row_function(df, lambda r: {"n": "six" if r["n"] == 6 else r["n"]}, carry=["id"])
    schema = df.select("n").schema
    assert [tuple(r) for r in R.typed_output(outcome, schema, ["id"]).collect()] == [(1, 5), (3, None)]
    assert [(r.id, r.reason) for r in R.misfits(outcome, schema, ["id"]).collect()] == [(2, "misfit")]


def test_integral_floats_are_numbers(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (None,)], "c long")

    def fn(r):
        c = r["c"]
        return {"x": c / 2 if c % 2 == 0 else c, "flag": None, "t": [c], "o": {"c": c}}

    for order in (df, df.orderBy(F.desc("c")), df.repartition(3)):
        kinds = R.infer_kinds(R.run_row_function(order, fn))
        assert kinds == {"x": "number", "t": "array", "o": "object"}
    assert R.fold_kinds({"integer"}) == "integer"
    assert R.fold_kinds({"string", "integer"}) == "string"
    assert R.fold_kinds(set()) == "string"
