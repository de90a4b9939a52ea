"""Name rules of the sync service: write modes, connectors, stream matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Write-mode aliases: emit_method text (trimmed, lower-cased) -> mode.
MODE_ALIASES = {"append": "append", "upsert": "upsert", "replace": "overwrite", "overwrite": "overwrite"}

# Connector names that mean PostgreSQL, after removing a role prefix.
POSTGRES_ALIASES = ("postgres", "postgresql", "pg", "pgvector", "redshift")
ROLE_PREFIXES = ("source-", "target-", "destination-")


class UnknownMode(ValueError):
    pass


def normalize_mode(emit_method: str | None) -> str:
    """append / upsert / overwrite for an emit method; empty means append; unknown raises."""
    m = (emit_method or "").strip().lower()
    if m == "":
        return "append"
    if m not in MODE_ALIASES:
        raise UnknownMode(f"unknown write mode {emit_method!r}")
    return MODE_ALIASES[m]


def mode_expr(emit_method: Column) -> Column:
    """Column form of :func:`normalize_mode`; unknown modes give null."""
    m = F.lower(F.trim(emit_method))
    e = F.when(emit_method.isNull() | (m == ""), F.lit("append"))
    for k, v in MODE_ALIASES.items():
        e = e.when(m == k, F.lit(v))
    return e


def connector_expr(name: Column) -> Column:
    """Normalised connector type: null means postgres; role prefixes removed; aliases folded."""
    t = F.lower(F.trim(name))
    for p in ROLE_PREFIXES:
        t = F.when(t.startswith(p), F.substring(t, len(p) + 1, 1 << 20)).otherwise(t)
    return F.when(name.isNull(), F.lit("postgres")).when(t.isin(*POSTGRES_ALIASES), F.lit("postgres")).otherwise(t)


def norm_stream(c: Column) -> Column:
    """Lower-case and turn '.' into '-'."""
    return F.translate(F.lower(c), ".", "-")


def stream_rule(request: Column, stream_id: Column, stream_name: Column) -> Column:
    """Lowest stream-matching rule (1-4) that holds for a requested stream name, else null.

    1: id or name equals the request; 2: equal after :func:`norm_stream`;
    3: id ends with '-' + norm(request); 4: norm(name) ends with '-' + the part
    of norm(request) after its first '-' and contains the part before it (with
    no dash both parts are the whole normalised request).
    """
    r = norm_stream(request)
    pos = F.instr(r, "-")
    before = F.when(pos > 0, F.substring_index(r, "-", 1)).otherwise(r)
    after = F.when(pos > 0, F.substring(r, pos + 1, 1 << 20)).otherwise(r)
    nid, nname = norm_stream(stream_id), norm_stream(stream_name)
    rule1 = (stream_id == request) | (stream_name == request)
    rule2 = (nid == r) | (nname == r)
    rule3 = stream_id.endswith(F.concat(F.lit("-"), r))
    rule4 = nname.endswith(F.concat(F.lit("-"), after)) & nname.contains(before)
    return (
        F.when(F.coalesce(rule1, F.lit(False)), F.lit(1))
        .when(F.coalesce(rule2, F.lit(False)), F.lit(2))
        .when(F.coalesce(rule3, F.lit(False)), F.lit(3))
        .when(F.coalesce(rule4, F.lit(False)), F.lit(4))
    )
