"""Column steps applied in a fixed order: strip metadata, drop, rename, retype, key.

All steps are plain projections (``select``), so Catalyst collapses them into
the scan: pruned columns are never read and no step adds a stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferry.functions.types import sql_type_check

METADATA_PREFIX = "_sdc_"


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def strip_metadata(df: DataFrame) -> DataFrame:
    """Remove every column whose name starts with ``_sdc_`` (exact case)."""
    return df.select(*[_q(c) for c in df.columns if not c.startswith(METADATA_PREFIX)])


def drop_columns(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Drop the named columns; names are trimmed and matched in exact case, unknown ones ignored.

    A ``select`` of survivors is used because ``DataFrame.drop`` ignores case.
    """
    gone = {n.strip() for n in (names or []) if n is not None}
    return df.select(*[_q(c) for c in df.columns if c not in gone])


def surviving_columns(columns: Sequence[str], drop: Sequence[str] | None) -> list[str]:
    """Names left after stripping metadata and dropping ``drop`` (trimmed, exact case)."""
    gone = {n.strip() for n in (drop or []) if n is not None}
    return [c for c in columns if not c.startswith(METADATA_PREFIX) and c not in gone]


class RenameCollision(ValueError):
    pass


def rename_plan(columns: Sequence[str], mapping: Mapping[str, str] | None) -> list[tuple[str, str]]:
    """(old, new) per column, renaming all at once; raises if two columns end under one name."""
    mapping = {k: v for k, v in (mapping or {}).items() if k is not None and v is not None}
    plan = [(c, mapping.get(c, c)) for c in columns]
    seen: dict[str, str] = {}
    for old, new in plan:
        if new in seen:
            raise RenameCollision(f"columns {seen[new]!r} and {old!r} would both be named {new!r}")
        seen[new] = old
    return plan


def rename_columns(df: DataFrame, mapping: Mapping[str, str] | None) -> DataFrame:
    """Rename columns simultaneously (swaps work), keeping positions; unknown names are ignored."""
    return df.select(*[_q(old).alias(new) for old, new in rename_plan(df.columns, mapping)])


def map_pairs(pairs) -> dict[str, str]:
    """A rename mapping from ``[(source, target), ...]`` or rows with those fields."""
    out: dict[str, str] = {}
    for p in pairs or []:
        s, t = (p["source"], p["target"]) if not isinstance(p, tuple) else p
        if s is not None and t is not None:
            out[s] = t
    return out


def override_types(df: DataFrame, overrides: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Cast columns to declared SQL types; split off rows whose values do not fit.

    Returns ``(kept, rejected)``.  ``rejected`` holds the original rows plus
    ``reject_column``, the first overridden column (in ``overrides`` order)
    whose non-null value does not fit.  Each retyped column records its SQL
    type in field metadata (``sql_type``).  Unknown columns are ignored.
    """
    active = [(c, t) for c, t in overrides.items() if c in df.columns]
    checks = {c: sql_type_check(t, _q(c)) for c, t in active}
    first_bad = None
    for c, _ in reversed(active):
        fits = checks[c][1]
        first_bad = F.when(~fits, F.lit(c)) if first_bad is None else F.when(~fits, F.lit(c)).otherwise(first_bad)
    flagged = df.withColumn("reject_column", first_bad if first_bad is not None else F.lit(None).cast("string"))
    rejected = flagged.where(F.col("reject_column").isNotNull())
    kept_cols = []
    sql_of = dict(active)
    for c in df.columns:
        if c in checks:
            kept_cols.append(checks[c][0].alias(c, metadata={"sql_type": sql_of[c]}))
        else:
            kept_cols.append(_q(c))
    kept = flagged.where(F.col("reject_column").isNull()).select(*kept_cols)
    return kept, rejected


def resolve_key(
    output_columns: Sequence[str],
    upsert_key: Sequence[str] | None,
    source_key: Sequence[str] = (),
    lineage: Mapping[str, str] | None = None,
) -> tuple[list[str], bool]:
    """The output's key and whether a user key was only partly present.

    The user's ``upsert_key`` wins when non-empty: all names must be output
    columns (exact case), else there is no key.  Otherwise the source key under
    its output names (``lineage`` maps output -> source), falling back to a
    same-name column; a partly lost source key is no key.
    """
    if upsert_key:
        if all(k in output_columns for k in upsert_key):
            return list(upsert_key), False
        return [], True
    lineage = lineage or {}
    by_source: dict[str, str] = {}
    for out, src in lineage.items():
        if out in output_columns:
            by_source.setdefault(src, out)
    key = []
    for k in source_key:
        if k in by_source:
            key.append(by_source[k])
        elif k in output_columns and k not in lineage:
            key.append(k)
        else:
            return [], False
    return key, False


def with_key_metadata(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Record the key position of each key column in its field metadata (``key_position``)."""
    pos = {k: i for i, k in enumerate(key)}
    return df.select(
        *[_q(c).alias(c, metadata={"key_position": pos[c]}) if c in pos else _q(c) for c in df.columns]
    )


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows ('duplicate') or with a null part ('null_key').

    One row per offending value with ``n`` rows holding it; an aggregate, so a
    hot value is counted map-side before the shuffle.
    """
    any_null = F.lit(False)
    for k in key:
        any_null = any_null | _q(k).isNull()
    counts = df.groupBy(*[_q(k) for k in key]).agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("_null"))
    return counts.where(F.col("_null") | (F.col("n") >= 2)).select(
        *key, "n", F.when(F.col("_null"), F.lit("null_key")).otherwise(F.lit("duplicate")).alias("reason")
    )
