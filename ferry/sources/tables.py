"""Declared schemas of the landed tables and a typed reader.

Landed tables are always read with a declared schema, never inferred, so a
drifted file fails loudly instead of silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ADDRESS = T.StructType(
    [
        T.StructField("line1", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country_code", T.StringType()),
    ]
)

# Columns of the public.locations source table, in source order.
LOCATION_COLUMNS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("location_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", ADDRESS),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("monthly_fee", T.DecimalType(12, 2)),
        T.StructField("opened_on", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("attributes", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

EXTRACT_METADATA = T.StructType(
    [
        T.StructField("_sdc_extracted_at", T.TimestampType()),
        T.StructField("_sdc_received_at", T.TimestampType()),
        T.StructField("_sdc_batched_at", T.TimestampType()),
        T.StructField("_sdc_sequence", T.LongType()),
        T.StructField("_sdc_table_version", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "change_log": T.StructType(
        [
            T.StructField("lsn", T.LongType()),
            T.StructField("xid", T.LongType()),
            T.StructField("commit_ts", T.TimestampType()),
            T.StructField("schema_name", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("op", T.StringType()),
            T.StructField("old_key", T.StringType()),
            T.StructField("new_row", T.StringType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("source_file", T.StringType()),
        ]
    ),
    "location_rows": T.StructType(LOCATION_COLUMNS.fields + EXTRACT_METADATA.fields),
    "dest_locations": T.StructType(
        LOCATION_COLUMNS.fields + [T.StructField("loaded_at", T.TimestampType())]
    ),
    "message_lines": T.StructType(
        [
            T.StructField("run_id", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "catalog_docs": T.StructType(
        [
            T.StructField("discovery_id", T.StringType()),
            T.StructField("connection_id", T.StringType()),
            T.StructField("discovered_at", T.TimestampType()),
            T.StructField("catalog", T.StringType()),
        ]
    ),
    "native_columns": T.StructType(
        [
            T.StructField("connection_id", T.StringType()),
            T.StructField("table_catalog", T.StringType()),
            T.StructField("table_schema", T.StringType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("ordinal_position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("udt_name", T.StringType()),
            T.StructField("is_nullable", T.StringType()),
            T.StructField("column_default", T.StringType()),
            T.StructField("is_identity", T.StringType()),
            T.StructField("identity_generation", T.StringType()),
            T.StructField("character_maximum_length", T.IntegerType()),
            T.StructField("numeric_precision", T.IntegerType()),
            T.StructField("numeric_scale", T.IntegerType()),
            T.StructField("captured_at", T.TimestampType()),
        ]
    ),
    "sync_requests": T.StructType(
        [
            T.StructField("job_id", T.StringType()),
            T.StructField("pipeline_id", T.StringType()),
            T.StructField("organization_id", T.StringType()),
            T.StructField("connection_id", T.StringType()),
            T.StructField("source_type", T.StringType()),
            T.StructField("dest_type", T.StringType()),
            T.StructField("replication_method", T.StringType()),
            T.StructField("source_stream", T.StringType()),
            T.StructField("dest_schema", T.StringType()),
            T.StructField("dest_table", T.StringType()),
            T.StructField("replication_slot_name", T.StringType()),
            T.StructField(
                "column_map",
                T.ArrayType(
                    T.StructType(
                        [T.StructField("source", T.StringType()), T.StructField("target", T.StringType())]
                    )
                ),
            ),
            T.StructField("drop_columns", T.ArrayType(T.StringType())),
            T.StructField("transform_script", T.StringType()),
            T.StructField(
                "output_column_sql_types",
                T.ArrayType(
                    T.StructType(
                        [T.StructField("column", T.StringType()), T.StructField("sql_type", T.StringType())]
                    )
                ),
            ),
            T.StructField("transform_type", T.StringType()),
            T.StructField("emit_method", T.StringType()),
            T.StructField("upsert_key", T.ArrayType(T.StringType())),
            T.StructField("hard_delete", T.BooleanType()),
            T.StructField("requested_at", T.TimestampType()),
        ]
    ),
    "pipeline_states": T.StructType(
        [
            T.StructField("pipeline_id", T.StringType()),
            T.StructField("saved_at", T.TimestampType()),
            T.StructField("job_id", T.StringType()),
            T.StructField("state", T.StringType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read landed table ``name`` under ``root`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))
