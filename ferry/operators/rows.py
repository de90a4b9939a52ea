"""User row functions: one row in, zero or one row out.

A transform is either a mapping ``{name: Column}`` (stays in the JVM, no
Python stage) or a Python callable / script defining ``transform(record)``.
Python functions run once per row inside ``mapInArrow``; each row comes back
with a status (``kept``, ``filtered``, ``raised``, ``not_a_row``), an error
text and the returned row as JSON, so kept rows, rejects and counts all come
from that single pass.

Records are handed to the function as JSON-style values, the way a row
arrives in a message log: numbers as int/float, dates and timestamps as ISO
text, structs and maps as dicts, arrays as lists, binary values as bytes.
"""

from __future__ import annotations

import base64
import datetime as dt
import decimal
import json
import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.json import WHOLE_TEXTS

STATUS_KEPT = "kept"
STATUS_FILTERED = "filtered"
STATUS_RAISED = "raised"
STATUS_NOT_A_ROW = "not_a_row"

RowFunction = Callable[[dict], object]

JSON_READ_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
    **WHOLE_TEXTS,
}


class ScriptError(ValueError):
    """A transform script that does not compile or defines no ``transform``."""


def load_script(script: str) -> RowFunction:
    """Compile a script text and return its ``transform`` function, before any data is read."""
    scope: dict = {}
    try:
        code = compile(script, "<transform_script>", "exec")
        exec(code, scope)
    except Exception as e:
        raise ScriptError(f"transform script failed to load: {type(e).__name__}: {e}") from e
    fn = scope.get("transform")
    if not callable(fn):
        raise ScriptError("transform script defines no callable 'transform'")
    return fn


class ExactNumber(float):
    """A decimal as a row function sees it: a float that keeps all digits while it is passed on unchanged."""

    def __new__(cls, value):
        number = super().__new__(cls, value)
        number.exact = value
        return number


def _plain(v):
    """A column value as the JSON-style value that the function sees."""
    if isinstance(v, decimal.Decimal):
        return int(v) if v.as_tuple().exponent == 0 else ExactNumber(v)
    if isinstance(v, dt.datetime):
        return v.isoformat() if v.tzinfo is None else v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def row_encoder() -> Callable[[dict], str]:
    """An encoder of returned rows as JSON that loses no digits.

    Decimals are written as text between marks, which then go together with
    the quotes.  Binary values are written in base64, as Spark reads them;
    numbers that JSON lacks are written by name.
    """
    mark = uuid.uuid4().hex

    def ready(v):
        if isinstance(v, ExactNumber):
            v = v.exact
        if v is None or isinstance(v, (str, int)):
            return v
        if isinstance(v, float):
            return v if math.isfinite(v) else {"inf": "Infinity", "-inf": "-Infinity"}.get(str(v), "NaN")
        if isinstance(v, decimal.Decimal):
            return f"{mark}{v:f}{mark}" if v.is_finite() else ready(float(v))
        if isinstance(v, dict):
            return {k: ready(x) for k, x in v.items()}
        if isinstance(v, (list, tuple, set)):
            return [ready(x) for x in v]
        if isinstance(v, dt.datetime):
            return _plain(v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc))
        if isinstance(v, dt.date):
            return v.isoformat()
        if isinstance(v, bytes):
            return base64.b64encode(v).decode("ascii")
        raise TypeError(f"value of type {type(v).__name__} is not JSON serialisable")

    def encode(row: dict) -> str:
        return json.dumps(ready(row), ensure_ascii=False).replace(f'"{mark}', "").replace(f'{mark}"', "")

    return encode


_OUT_FIELDS = [
    T.StructField("_status", T.StringType()),
    T.StructField("_error", T.StringType()),
    T.StructField("_json", T.StringType()),
    T.StructField("_kinds", T.StringType()),
]


def json_kind(v) -> str | None:
    """JSON kind of a returned Python value: boolean, integer, number, string, array or object (None for null)."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, (float, decimal.Decimal)):
        return "number"
    if isinstance(v, (list, tuple, set)):
        return "array"
    if isinstance(v, dict):
        return "object"
    return "string"


def ship_library() -> None:
    """Send ferry's own functions to Python workers by value.

    Workers then need only PySpark and PyArrow installed, not this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["ferry"])


def run_row_function(df: DataFrame, fn: RowFunction, carry: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn`` to each row once; returns carry columns + ``_status``, ``_error``, ``_json``.

    ``carry`` columns (e.g. source ids for reject reports) are passed through
    untouched and are not shown to the function.  The function must not rely
    on state shared between rows: rows are spread over many tasks.
    """
    ship_library()
    in_cols = [c for c in df.columns if c not in carry]
    carry_fields = [df.schema[c] for c in carry]
    out_schema = T.StructType(carry_fields + _OUT_FIELDS)

    def run(batches):
        encode = row_encoder()
        for batch in batches:
            rows = batch.to_pylist(maps_as_pydicts="strict")
            status, error, payload, kinds = [], [], [], []
            for r in rows:
                record = {c: _plain(r[c]) for c in in_cols}
                try:
                    out = fn(record)
                except Exception as e:
                    status.append(STATUS_RAISED)
                    error.append(f"{type(e).__name__}: {e}")
                    payload.append(None)
                    kinds.append(None)
                    continue
                if out is None:
                    status.append(STATUS_FILTERED)
                    error.append(None)
                    payload.append(None)
                    kinds.append(None)
                elif not isinstance(out, dict):
                    status.append(STATUS_NOT_A_ROW)
                    error.append(f"transform returned {type(out).__name__}, not a row")
                    payload.append(None)
                    kinds.append(None)
                else:
                    try:
                        payload.append(encode(out))
                        kinds.append(json.dumps({k: json_kind(v) for k, v in out.items() if v is not None}))
                        status.append(STATUS_KEPT)
                        error.append(None)
                    except (TypeError, ValueError) as e:
                        payload.append(None)
                        kinds.append(None)
                        status.append(STATUS_RAISED)
                        error.append(f"{type(e).__name__}: {e}")
            cols = {c: batch.column(c) for c in carry}
            cols["_status"] = pa.array(status, pa.string())
            cols["_error"] = pa.array(error, pa.string())
            cols["_json"] = pa.array(payload, pa.string())
            cols["_kinds"] = pa.array(kinds, pa.string())
            yield pa.RecordBatch.from_pydict(cols)

    return df.mapInArrow(run, out_schema)


def _typed_rows(outcome: DataFrame, schema: T.StructType) -> DataFrame:
    """Kept rows with ``_row`` parsed into ``schema``; its field ``_misfit`` is set where a value has another type."""
    whole = T.StructType([*schema.fields, T.StructField("_misfit", T.StringType())])
    options = {**JSON_READ_OPTIONS, "columnNameOfCorruptRecord": "_misfit"}
    return outcome.where(F.col("_status") == STATUS_KEPT).withColumn("_row", F.from_json("_json", whole, options))


def typed_output(outcome: DataFrame, schema: T.StructType, carry: Sequence[str] = ()) -> DataFrame:
    """Kept rows of an outcome frame, parsed into ``schema``; rows that do not fit it are left to :func:`misfits`."""
    fitting = _typed_rows(outcome, schema).where(F.col("_row")["_misfit"].isNull())
    return fitting.select(*carry, *[F.col("_row")[f.name].alias(f.name) for f in schema.fields])


def misfits(outcome: DataFrame, schema: T.StructType, carry: Sequence[str]) -> DataFrame:
    """Returned rows holding a value that does not fit its column's type, as rejects."""
    return _typed_rows(outcome, schema).where(F.col("_row")["_misfit"].isNotNull()).select(
        *carry, F.lit("misfit").alias("reason"),
        F.concat(F.lit("a value does not fit its column's type: "), F.col("_json")).alias("error"),
    )


def rejects(outcome: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Rows the function raised on or answered with something other than a row."""
    return outcome.where(F.col("_status").isin(STATUS_RAISED, STATUS_NOT_A_ROW)).select(
        *carry, F.col("_status").alias("reason"), F.col("_error").alias("error")
    )


def apply_columns(df: DataFrame, columns: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """A transform given as column expressions: a JVM-only projection (and optional filter)."""
    if where is not None:
        df = df.where(where)
    return df.select(*[c.alias(n) for n, c in columns.items()])


# ------------------------------------------------------------ schema inference

# Folded JSON value kinds, from the variant type names of one column's values.
def fold_variant_type(type_name: Column) -> Column:
    """Fold a merged variant type name to boolean/integer/number/array/object/string."""
    t = F.upper(type_name)
    return (
        F.when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("integer"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("string"))
    )


def output_keys(outcome: DataFrame) -> list[str]:
    """Distinct top-level keys of the kept JSON rows (a small, bounded result)."""
    keys = (
        outcome.where(F.col("_status") == STATUS_KEPT)
        .select(F.explode(F.json_object_keys("_json")).alias("k"))
        .distinct()
        .collect()
    )
    return sorted(r.k for r in keys)


def fold_kinds(kinds: set[str]) -> str:
    """One kind for a column from the kinds of its non-null values."""
    if kinds == {"boolean"}:
        return "boolean"
    if kinds == {"integer"}:
        return "integer"
    if kinds and kinds <= {"integer", "number"}:
        return "number"
    if kinds in ({"array"}, {"object"}, {"string"}):
        return next(iter(kinds))
    return "string"


def infer_kinds(outcome: DataFrame) -> dict[str, str]:
    """Folded JSON kind of every returned column over all kept rows (columns that were only null are absent).

    Kinds are taken from the Python values themselves (so 2.0 is a number,
    not an integer) and combined by a distributed aggregate with one small
    row per column.
    """
    rows = (
        outcome.where(F.col("_status") == STATUS_KEPT)
        .select(F.explode(F.from_json("_kinds", "map<string,string>")).alias("k", "t"))
        .groupBy("k")
        .agg(F.collect_set("t").alias("ts"))
        .collect()
    )
    return {r.k: fold_kinds(set(r.ts)) for r in rows}


def infer_json_columns(outcome: DataFrame, names: Sequence[str]) -> dict[str, str]:
    """Merged variant type name of each named top-level field over all kept rows.

    One distributed aggregate (``schema_of_variant_agg``) per column, so the
    result does not depend on which row comes first.
    """
    if not names:
        return {}
    v = F.try_parse_json("_json")
    aggs = []
    for i, n in enumerate(names):
        path = "$['" + n.replace("'", "\\'") + "']"
        aggs.append(F.schema_of_variant_agg(F.try_variant_get(v, path, "variant")).alias(f"c{i}"))
    row = outcome.where(F.col("_status") == STATUS_KEPT).agg(*aggs).collect()[0]
    return {n: row[f"c{i}"] for i, n in enumerate(names)}


def _object_struct(type_name: str) -> T.DataType:
    """Spark type for a merged variant type name: objects become structs of their fields."""
    t = type_name.strip()
    u = t.upper()
    if u == "BOOLEAN":
        return T.BooleanType()
    if u in ("BIGINT", "INT", "SMALLINT", "TINYINT") or (u.startswith("DECIMAL") and u.endswith(",0)")):
        return T.LongType()
    if u.startswith("DECIMAL") or u in ("DOUBLE", "FLOAT"):
        return T.DoubleType()
    if u.startswith("ARRAY<") and t.endswith(">"):
        return T.ArrayType(_object_struct(t[6:-1]))
    if u.startswith("OBJECT<") and t.endswith(">"):
        return T.StructType([T.StructField(n, _object_struct(ft)) for n, ft in _split_fields(t[7:-1])])
    return T.StringType()


def _split_fields(body: str) -> list[tuple[str, str]]:
    out, depth, cur = [], 0, ""
    for ch in body:
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        out.append(cur)
    fields = []
    for part in out:
        name, _, typ = part.strip().partition(":")
        fields.append((name.strip().strip("`"), typ.strip()))
    return fields


def spark_type_of_variant_type(type_name: str | None) -> T.DataType:
    """BOOLEAN, BIGINT, DOUBLE, ARRAY, STRUCT or STRING for a merged variant type name."""
    if type_name is None:
        return T.StringType()
    return _object_struct(type_name)


@dataclass(frozen=True)
class ConformedColumn:
    column: str
    data_type: T.DataType
    source: str | None
    required: bool


_KIND_TYPES = {"boolean": T.BooleanType(), "integer": T.LongType(), "number": T.DoubleType(), "string": T.StringType()}


def inferred_type(kind: str | None, variant_type: str | None) -> T.DataType:
    """Spark type of a new column: scalars from their folded kind, arrays and objects from their structure."""
    if kind in _KIND_TYPES:
        return _KIND_TYPES[kind]
    if kind in ("array", "object"):
        return spark_type_of_variant_type(variant_type)
    return T.StringType()


def conform_schema(
    source_schema: T.StructType,
    output_columns: Sequence[str],
    inferred: Mapping[str, str],
    lineage: Mapping[str, str] | None = None,
    output_has_nulls: Mapping[str, bool] | None = None,
    kinds: Mapping[str, str] | None = None,
) -> list[ConformedColumn]:
    """Type each output column: from its lineage source, else a same-name source column, else inferred.

    A column is required only when its source is declared non-nullable and
    the output holds no nulls in it.
    """
    lineage = lineage or {}
    out = []
    names = source_schema.fieldNames()
    for c in output_columns:
        src = lineage.get(c) if lineage.get(c) in names else (c if c in names else None)
        if src is not None:
            f = source_schema[src]
            nulls = (output_has_nulls or {}).get(c, True)
            out.append(ConformedColumn(c, f.dataType, src, (not f.nullable) and not nulls))
        else:
            dt = (inferred_type(kinds.get(c), inferred.get(c)) if kinds is not None
                  else spark_type_of_variant_type(inferred.get(c)))
            out.append(ConformedColumn(c, dt, None, False))
    return out
