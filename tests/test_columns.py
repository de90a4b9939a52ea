import pytest
from pyspark.sql import functions as F

from ferry.operators import columns as K


@pytest.fixture
def frame(spark):
    return spark.createDataFrame(
        [(1, "a", "x", 5, "keep"), (2, None, "y", None, None)],
        "o_orderkey bigint, o_custkey string, _sdc_x string, a_sdc_x int, notes string",
    )


def test_strip_metadata_removes_only_prefixed(frame):
    assert K.strip_metadata(frame).columns == ["o_orderkey", "o_custkey", "a_sdc_x", "notes"]
    assert K.strip_metadata(K.strip_metadata(frame)).columns == K.strip_metadata(frame).columns


def test_drop_is_trimmed_and_case_exact(frame):
    out = K.drop_columns(frame, [" o_custkey ", "O_ORDERKEY", "missing"])
    assert out.columns == ["o_orderkey", "_sdc_x", "a_sdc_x", "notes"]
    assert K.drop_columns(frame, ["missing"]).columns == frame.columns


def test_rename_swaps_keep_values_and_positions(frame):
    out = K.rename_columns(frame, {"o_orderkey": "o_custkey", "o_custkey": "o_orderkey", "nope": "x"})
    assert out.columns[:2] == ["o_custkey", "o_orderkey"]
    rows = out.orderBy("o_custkey").collect()
    assert rows[0]["o_custkey"] == 1 and rows[0]["o_orderkey"] == "a"
    back = K.rename_columns(out, {"o_custkey": "o_orderkey", "o_orderkey": "o_custkey"})
    assert back.collect() == frame.collect()


def test_rename_collision_raises(frame):
    with pytest.raises(K.RenameCollision):
        K.rename_columns(frame, {"o_orderkey": "k", "o_custkey": "k"})
    with pytest.raises(K.RenameCollision):
        K.rename_columns(frame, {"o_orderkey": "notes"})


def test_override_types_rejects_rows_that_do_not_fit(spark):
    df = spark.createDataFrame(
        [
            (1, "12345.678", "short", "0b5f8a52-1c2d-4e5f-8a9b-0c1d2e3f4a5b"),
            (2, "99999999.99", "this name is far too long", "not-a-uuid"),
            (3, None, None, None),
            (4, "1.5", "éééé", "0B5F8A52-1C2D-4E5F-8A9B-0C1D2E3F4A5B"),
        ],
        "id int, fee string, name string, uid string",
    )
    kept, rejected = K.override_types(df, {"fee": "numeric(8,2)", "name": "varchar(8)", "uid": "uuid", "missing": "text"})
    assert sorted(r.id for r in kept.collect()) == [1, 3, 4]
    assert [(r.id, r.reject_column) for r in rejected.collect()] == [(2, "fee")]
    assert kept.schema["fee"].dataType.simpleString() == "decimal(8,2)"
    assert kept.schema["fee"].metadata == {"sql_type": "numeric(8,2)"}
    assert kept.where("id = 1").collect()[0]["fee"] is not None


def test_resolve_key_follows_renames_and_refuses_partial_keys():
    assert K.resolve_key(["nexusLocationId", "x"], None, ["location_id"], {"nexusLocationId": "location_id"}) == (
        ["nexusLocationId"],
        False,
    )
    assert K.resolve_key(["conv_id", "role"], None, ["conv_id", "turn"]) == ([], False)
    assert K.resolve_key(["id"], ["ID"], ["id"]) == ([], True)
    assert K.resolve_key(["a", "b"], ["b", "a"], ["id"]) == (["b", "a"], False)


def test_key_violations_reports_duplicates_and_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (None, "e")], "k long, v string")
    out = {(r.k, r.n, r.reason) for r in K.key_violations(df, ["k"]).collect()}
    assert out == {(1, 2, "duplicate"), (None, 2, "null_key")}
    meta = K.with_key_metadata(df, ["k"]).schema["k"].metadata
    assert meta == {"key_position": 0}
