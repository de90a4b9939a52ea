import pytest
from pyspark.sql import functions as F

from ferry.functions.names import UnknownMode, connector_expr, normalize_mode, stream_rule


def test_stream_matching_rules(spark):
    df = spark.createDataFrame(
        [("public-orders", "public-orders"), ("public_archive-orders", "public_archive-orders"),
         ("db-public-orders", "orders"), ("public-customers", "public-customers")],
        "tap_stream_id string, stream string",
    )
    got = {r.tap_stream_id: r.rule for r in df.select(
        "tap_stream_id", stream_rule(F.lit("public.orders"), F.col("tap_stream_id"), F.col("stream")).alias("rule")).collect()}
    assert got == {"public-orders": 2, "public_archive-orders": 4, "db-public-orders": 3, "public-customers": None}


def test_write_modes():
    assert normalize_mode(" Replace ") == "overwrite"
    assert normalize_mode(None) == "append"
    assert normalize_mode("") == "append"
    with pytest.raises(UnknownMode):
        normalize_mode("merge")


def test_connectors(spark):
    df = spark.createDataFrame([("source-postgres",), ("postgresql",), ("target-postgres",), (None,), ("source-mysql",)], "c string")
    assert [r.n for r in df.select(connector_expr(F.col("c")).alias("n")).collect()] == [
        "postgres", "postgres", "postgres", "postgres", "mysql"]
