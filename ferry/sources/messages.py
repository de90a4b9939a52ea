"""Message logs: JSON lines of SCHEMA, RECORD, STATE and ACTIVATE_VERSION messages.

A log is a DataFrame of ``run_id``, ``line_no`` and ``line``.  Each line is
decoded once into a ``map<string, variant>`` envelope inside the JVM: variant
values keep long integers and decimals exact, and the envelope can be
rewritten and encoded again without a Python stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.json import WHOLE_TEXTS, is_json_object, text_date, text_timestamp, trimmed

KNOWN_TYPES = ("SCHEMA", "RECORD", "STATE", "ACTIVATE_VERSION")
DEFAULT_STREAM = "__default__"


def decode(lines: DataFrame) -> DataFrame:
    """Add envelope columns: ``_blank``, ``_json``, ``_env``, ``_type`` (as written), ``_kind`` (upper), ``_stream``.

    Each line is parsed once; every other column is derived from ``_env``.  Variants hold neither repeated keys nor
    texts of many million characters: messages with such have no ``_env`` and are read by :func:`typed_records` from
    their line.
    """
    text = trimmed("line")
    blank = F.coalesce(F.col("line").rlike(r"^\s*$"), F.lit(True))
    env = F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")
    out = lines.withColumn("_blank", blank).withColumn("_json", ~F.col("_blank") & is_json_object("line"))
    out = out.withColumn("_env", F.when(F.col("_json"), env))
    plain = F.when(F.col("_json") & F.col("_env").isNull(), F.from_json(text, "type string, stream string", WHOLE_TEXTS))
    type_v = F.col("_env")["type"]
    type_text = F.when(F.schema_of_variant(type_v) == "STRING", F.try_variant_get(type_v, "$", "string"))
    stream_v = F.col("_env")["stream"]
    stream = F.when(stream_v.isNotNull() & ~F.is_variant_null(stream_v), F.try_variant_get(stream_v, "$", "string"))
    return (
        out.withColumn("_type", F.coalesce(type_text, plain["type"]))
        .withColumn("_kind", F.upper(F.col("_type")))
        .withColumn("_stream", F.coalesce(stream, plain["stream"]))
    )


def quarantine_reason() -> Column:
    """Why a decoded, non-blank line cannot be used, or null when it can."""
    kind = F.col("_kind")
    return (
        F.when(~F.col("_json"), F.lit("not_json"))
        .when(F.col("_type").isNull(), F.lit("no_type"))
        .when(~kind.isin(*KNOWN_TYPES), F.lit("unknown_type"))
        .when(kind.isin("RECORD", "SCHEMA") & F.col("_stream").isNull(), F.lit("no_stream"))
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    return (
        decoded.where(~F.col("_blank"))
        .withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select("run_id", "line_no", "reason", "line")
    )


def stream_name() -> Column:
    return F.coalesce(F.col("_stream"), F.lit(DEFAULT_STREAM))


def schema_texts(decoded: DataFrame, stream: str) -> list[str]:
    """Distinct SCHEMA bodies of a stream in order of first appearance (few per stream)."""
    rows = (
        decoded.where(F.lower(F.col("line")).contains("schema"))
        .where((F.col("_kind") == "SCHEMA") & (stream_name() == stream))
        .select(F.get_json_object(trimmed("line"), "$.schema").alias("s"), "run_id", "line_no")
        .groupBy("s")
        .agg(F.min(F.struct("run_id", "line_no")).alias("first"))
        .orderBy("first")
        .collect()
    )
    return [r.s for r in rows]


def _first_type(t) -> str:
    if isinstance(t, list):
        for x in t:
            if x != "null":
                return x
        return "string"
    return t or "string"


def property_type(prop: dict) -> T.DataType:
    """Spark type of a JSON Schema property for typed records."""
    t = _first_type(prop.get("type"))
    fmt = prop.get("format")
    if t == "integer":
        return T.LongType()
    if t == "number":
        return T.DoubleType()
    if t == "boolean":
        return T.BooleanType()
    if t == "array":
        items = prop.get("items") or {}
        inner = property_type(items) if items else T.StringType()
        return T.ArrayType(T.StringType() if isinstance(inner, (T.ArrayType, T.StructType)) else inner)
    if t == "string" and fmt == "date":
        return T.DateType()
    if t == "string" and fmt == "date-time":
        return T.TimestampType()
    return T.StringType()


def declared_schema(texts: list[str]) -> tuple[T.StructType, set[str]]:
    """Union successive SCHEMA bodies by name (later types win); also names of object properties."""
    import json

    fields: dict[str, T.DataType] = {}
    objects: set[str] = set()
    for text in texts:
        body = json.loads(text) if text else {}
        for name, prop in (body.get("properties") or {}).items():
            prop = prop or {}
            fields[name] = property_type(prop)
            if _first_type(prop.get("type")) == "object":
                objects.add(name)
            else:
                objects.discard(name)
    return T.StructType([T.StructField(n, t) for n, t in fields.items()]), objects


def typed_field(rec: Column, name: str, dt: T.DataType, as_json_text: bool) -> Column:
    path = "$['" + name.replace("'", "\\'") + "']"
    if as_json_text:
        v = F.try_variant_get(rec, path, "variant")
        return F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string")).when(
            F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string")
        ).otherwise(F.to_json(v))
    if isinstance(dt, T.DateType):
        return text_date(F.try_variant_get(rec, path, "string"))
    if isinstance(dt, T.TimestampType):
        return text_timestamp(F.try_variant_get(rec, path, "string"))
    return F.try_variant_get(rec, path, dt.simpleString())


def _typed_text(text: Column, dt: T.DataType, as_json_text: bool) -> Column:
    """A record's value given as text, as :func:`typed_field` would type it."""
    if as_json_text or isinstance(dt, T.StringType):
        return text
    if isinstance(dt, T.DateType):
        return text_date(text)
    if isinstance(dt, T.TimestampType):
        return text_timestamp(text)
    return F.from_json(text, dt, WHOLE_TEXTS) if isinstance(dt, T.ArrayType) else text.try_cast(dt)


def typed_records(decoded: DataFrame, stream: str, schema: T.StructType | None = None, objects: set[str] | None = None) -> DataFrame:
    """RECORD rows of ``stream`` typed by its declared schema (derived from its SCHEMA messages)."""
    if schema is None:
        schema, objects = declared_schema(schema_texts(decoded, stream))
    objects = objects or set()
    rec = F.col("_env")["record"]
    recs = decoded.where((F.col("_kind") == "RECORD") & (stream_name() == stream))
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    numbered = T.StructType([T.StructField(f"_{i}", T.StringType()) for i in range(len(schema.fields))])
    line = F.from_json(trimmed("line"), T.StructType([T.StructField("record", texts)]), WHOLE_TEXTS)["record"].cast(numbered)
    return recs.select(
        "run_id", "line_no",
        *[
            F.when(F.col("_env").isNotNull(), typed_field(rec, f.name, f.dataType, f.name in objects))
            .otherwise(_typed_text(line[f"_{i}"], f.dataType, f.name in objects))
            .alias(f.name)
            for i, f in enumerate(schema.fields)
        ],
    )


# ------------------------------------------------------------------- rewrite


def _json_key(k: Column) -> Column:
    """A key as a JSON string literal (quoted and escaped)."""
    arr = F.to_json(F.array(k))
    return F.substring(arr, F.lit(2), F.length(arr) - F.lit(2))


def _member_texts(text: Column) -> Column:
    """``map<string,string>`` of a JSON object's members to their original JSON text, in document order.

    Raw text keeps numbers and nested values exactly as written; the variant
    view tells strings apart so they are re-encoded with quotes.
    """
    raw = F.from_json(text, "map<string,string>")
    var = F.from_json(text, "map<string,variant>")
    return F.map_zip_with(
        raw, var,
        lambda k, r, v: F.when(v.isNull() | F.is_variant_null(v), F.lit("null"))
        .when(F.schema_of_variant(v) == "STRING", F.to_json(v))
        .otherwise(r),
    )


def _object_text(texts: Column, keep, rename, replace=None) -> Column:
    """Re-encode a JSON object from its member texts, dropping, renaming or replacing some members."""

    def member(e: Column) -> Column:
        value = e["value"] if replace is None else replace(e["key"], e["value"])
        return F.concat(_json_key(rename(e["key"])), F.lit(":"), value)

    entries = F.filter(F.map_entries(texts), lambda e: keep(e["key"]))
    return F.concat(F.lit("{"), F.array_join(F.transform(entries, member), ","), F.lit("}"))


def rewrite(decoded: DataFrame, drop: list[str], renames: dict[str, str], strip_prefix: str = "_sdc_") -> DataFrame:
    """Apply strip / drop / rename to RECORD records and SCHEMA properties and keys.

    Blank lines are removed, non-JSON lines pass through trimmed, other message
    types pass unchanged.  Rewritten messages keep every untouched value's
    original JSON text and the members' document order.  Runs entirely as JVM
    expressions; nested members are only re-encoded for the message kinds that
    change them.
    """
    drop_set = list(drop)

    def keep(k: Column) -> Column:
        return ~k.startswith(strip_prefix) & ~k.isin(*drop_set) if drop_set else ~k.startswith(strip_prefix)

    def new_name(k: Column) -> Column:
        e = None
        for old, new in renames.items():
            e = F.when(k == old, F.lit(new)) if e is None else e.when(k == old, F.lit(new))
        return k if e is None else e.otherwise(k)

    def same(k: Column) -> Column:
        return k

    def everything(k: Column) -> Column:
        return F.lit(True)

    kind = F.col("_kind")

    def new_record(text: Column) -> Column:
        return _object_text(_member_texts(text), keep, new_name)

    def new_schema(text: Column) -> Column:
        return _object_text(
            _member_texts(text), everything, same,
            lambda k, v: F.when(k == "properties", _object_text(_member_texts(v), keep, new_name)).otherwise(v),
        )

    def new_keys(text: Column) -> Column:
        return F.to_json(F.transform(F.from_json(text, "array<string>"), new_name))

    def swap(k: Column, v: Column) -> Column:
        return (
            F.when((kind == "RECORD") & (k == "record") & v.startswith("{"), new_record(v))
            .when((kind == "SCHEMA") & (k == "schema") & v.startswith("{"), new_schema(v))
            .when((kind == "SCHEMA") & (k == "key_properties") & v.startswith("["), new_keys(v))
            .otherwise(v)
        )

    rewritten = _object_text(_member_texts(trimmed("line")), everything, same, swap)
    line = F.when(F.col("_env").isNull(), trimmed("line")).when(
        kind.isin("RECORD", "SCHEMA"), rewritten
    ).otherwise(trimmed("line"))
    return decoded.where(~F.col("_blank")).select("run_id", "line_no", line.alias("line"))


def stream_names(decoded: DataFrame) -> list[str]:
    """Streams that carry RECORD or SCHEMA messages (a short list, one entry per stream)."""
    rows = decoded.where(F.col("_kind").isin("RECORD", "SCHEMA")).select(stream_name().alias("s")).distinct().collect()
    return sorted(r.s for r in rows)


def split_by_stream(decoded: DataFrame) -> dict[str, DataFrame]:
    """One typed record table per stream, each typed by the union of its SCHEMA messages."""
    return {s: typed_records(decoded, s) for s in stream_names(decoded)}
