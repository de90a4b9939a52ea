"""References between tables, key changes and whole transactions against line-by-line versions."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from ferry.jobs import relations
from ferry.jobs.changelog import SOURCE_KEYS
from ferry.operators import moves
from ferry.operators.references import load_layers
from ferry.sources.tables import SCHEMAS, read_table

KEYS = {("public", "locations"): ["id"], ("inventory", "stock_levels"): ["warehouse_id", "sku"]}
START = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)


def _object(text: str | None) -> dict | None:
    try:
        found = json.loads(text)
    except (TypeError, ValueError):
        return None
    return found if isinstance(found, dict) else None


def _key(text: str | None, columns: list[str]) -> str | None:
    row = _object(text)
    if row is None or any(row.get(c) is None for c in columns):
        return None
    return json.dumps({c: row[c] for c in columns}, separators=(",", ":"), ensure_ascii=False)


def _plain_changes(rows, table_keys):
    """One change per position in position order, with its keys, or none if it cannot be applied."""
    first = {}
    for r in sorted(rows, key=lambda r: (r["landed_at"], r["source_file"], r["new_row"] is None)):
        first.setdefault(r["lsn"], r)
    out = []
    for _, r in sorted(first.items()):
        columns = table_keys.get((r["schema_name"], r["table_name"]))
        old = _key(r["old_key"], columns) if columns and r["op"] in ("U", "D") else None
        new = _key(r["new_row"], columns) if columns and r["op"] in ("I", "U") else None
        wanted = {"I": (False, True), "U": (True, True), "D": (True, False)}.get(r["op"])
        if columns and wanted == (old is not None, new is not None):
            out.append((r, (r["schema_name"], r["table_name"]), old, new))
        else:
            out.append((r, None, None, None))
    return out


def _plain_chains(changes):
    rows = {}
    for r, table, old, new in changes:
        if table is None:
            continue
        if r["op"] == "D":
            rows.pop((table, old), None)
        elif r["op"] == "I":
            rows[table, new] = (new, 0, None)
        else:
            first, n, last = rows.pop((table, old), (old, 0, None))
            rows[table, new] = (first, n, last) if old == new else (first, n + 1, r["lsn"])
    return {(*table, key, *row) for (table, key), row in rows.items() if row[1]}


def _plain_snapshot(changes, cut):
    of = defaultdict(list)
    for change in changes:
        of[change[0]["xid"]].append(change)
    held, blocked, rows = {}, set(), {}
    for xid, some in sorted(of.items(), key=lambda x: x[1][-1][0]["lsn"]):
        touched = {(table, key) for _, table, old, new in some for key in (old, new) if key is not None}
        incomplete = any(r["landed_at"] > cut for r, *_ in some)
        if incomplete or touched & blocked:
            held[xid] = "incomplete" if incomplete else "waiting"
            blocked |= touched
    for r, table, old, new in changes:
        if table is None or r["xid"] in held:
            continue
        if old is not None and old != new:
            rows.pop((table, old), None)
        if new is not None:
            rows[table, new] = (r["lsn"], r["new_row"])
    return {(*table, key, *row) for (table, key), row in rows.items()}, held


def _made_log(seed: int, n: int = 400):
    """A made-up log in which few keys are taken, left and taken again, and deliveries repeat and land late."""
    pick = random.Random(seed)
    rows = []
    for lsn in range(n):
        table = pick.choice(list(KEYS))
        name = lambda: dict(zip(KEYS[table], (pick.randrange(12), pick.choice("ab"))))
        op = pick.choices("IUDTX", (3, 8, 2, 0.2, 0.2))[0]
        old = name() if op in "UD" and pick.random() > 0.02 else None
        new = {**(old if old and pick.random() < 0.5 else name()), "v": lsn} if op in "IU" else None
        landed = START + dt.timedelta(minutes=lsn + (pick.randrange(200) if pick.random() < 0.1 else 0))
        text = json.dumps(new) if new and pick.random() > 0.02 else ('{"cut' if new else None)
        row = (lsn, lsn // 3, START, *table, op, old and json.dumps(old), text, landed, "f1")
        rows += [row] + [(*row[:8], landed + dt.timedelta(minutes=9), "f2")] * (pick.random() < 0.1)
    pick.shuffle(rows)
    return rows


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_key_chains_and_snapshots_of_made_logs(spark, seed):
    log = spark.createDataFrame(_made_log(seed), SCHEMAS["change_log"]).repartition(5)
    rows = [r.asDict() | {"landed_at": r.landed_at.astimezone(dt.timezone.utc)} for r in log.collect()]
    changes = _plain_changes(rows, KEYS)
    assert {tuple(r) for r in moves.key_chains(log, KEYS).collect()} == _plain_chains(changes)
    for minutes in (50, 200, 900):
        cut = START + dt.timedelta(minutes=minutes)
        live, held = moves.whole_transactions(log, KEYS, cut)
        plain_live, plain_held = _plain_snapshot(changes, cut)
        assert {r.xid: r.reason for r in held.collect()} == plain_held
        assert {tuple(r) for r in live.select("schema_name", "table_name", "key", "lsn", "row").collect()} == plain_live


def test_a_later_cut_hides_nothing_shown_before(spark):
    log = spark.createDataFrame(_made_log(7), SCHEMAS["change_log"])
    held = [{r.xid for r in moves.whole_transactions(log, KEYS, START + dt.timedelta(minutes=m))[1].collect()} for m in (100, 250)]
    assert held[1] <= held[0]


def test_a_long_chain_of_moves_is_followed_to_its_start(spark):
    step = lambda lsn, old, new: (lsn, lsn, START, "public", "locations", "U", json.dumps({"id": old}), json.dumps({"id": new}), START, "f")
    log = spark.createDataFrame([step(i, i, i + 1) for i in range(100)] + [step(100, 100, 0)], SCHEMAS["change_log"])
    assert [tuple(r) for r in moves.key_chains(log, KEYS).collect()] == [("public", "locations", '{"id":0}', '{"id":0}', 101, 100)]


def test_jobs_over_the_odd_tables(spark, odd):
    rows = [r.asDict() | {"landed_at": r.landed_at.astimezone(dt.timezone.utc)} for r in read_table(spark, odd, "change_log").collect()]
    changes = _plain_changes(rows, SOURCE_KEYS)
    assert {tuple(r) for r in relations.key_change_chains(spark, odd).collect()} == _plain_chains(changes)
    live, held = _plain_snapshot(changes, relations.SNAPSHOT_LANDED_BY)
    found = relations.consistent_snapshot(spark, odd).select("schema_name", "table_name", "key", "lsn", "row")
    assert {tuple(r) for r in found.collect()} == live
    assert {r.xid for r in relations.held_transactions(spark, odd).collect()} == set(held)


def test_references_equal_a_comparison_of_all_column_pairs(spark, odd):
    from ferry.jobs.changelog import apply_all_streams

    values = defaultdict(set)
    for r in apply_all_streams(spark, odd).collect():
        for column, value in json.loads(r.row).items():
            if isinstance(value, (str, int)) and not isinstance(value, bool):
                values[r.schema_name, r.table_name, column].add((type(value).__name__, value))
    for r in read_table(spark, odd, "location_rows").select("id").distinct().collect():
        values["public", "locations", "id"].add(("int", r.id))
    plain = {
        (*a, *b, len(values[a]), n, n / len(values[a]), SOURCE_KEYS[b[:2]] == [b[2]])
        for a in values for b in values if a[:2] != b[:2] and (n := len(values[a] & values[b]))
    }
    found = {tuple(r) for r in relations.table_references(spark, odd).collect()}
    assert found == plain and plain


def test_load_layers_put_circles_in_one_layer():
    references = {"a": ["b"], "b": ["c"], "c": ["b", "d"], "d": [], "e": ["a", "e"], "f": ["g"], "g": ["f"]}
    assert load_layers(references, references) == {"d": 0, "b": 1, "c": 1, "a": 2, "e": 3, "f": 0, "g": 0}


def test_load_order_follows_the_references(spark, small):
    layers = {(r.schema_name, r.table_name): r for r in relations.load_order(spark, small).collect()}
    devices = layers["public", "devices"]
    assert devices.refs == ["public.locations"]
    assert devices.layer == layers["public", "locations"].layer + 1
