"""Candidate keys and scan ranges against plain versions."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from ferry.jobs import extract
from ferry.operators.profiling import even_ranges, minimal_keys


def _plain_keys(rows, names, largest=3):
    found = {}
    for size in range(1, largest + 1):
        for some in combinations(names, size):
            if any(set(key) <= set(some) for key in found):
                continue
            values = [tuple(repr(r[c]) for c in some) for r in rows]
            if len(set(values)) == len(values):
                found[tuple(sorted(some))] = sum(any(r[c] is None for c in some) for r in rows)
    return found


def test_minimal_keys_of_made_rows(spark):
    pick = random.Random(5)
    for _ in range(3):
        rows = [(pick.randrange(9), pick.choice(["a", "A", "a ", "null", None]), (pick.choice([None, "x"]), pick.choice("yz")), [pick.choice([1, None])] * pick.randrange(3)) for _ in range(14)]
        df = spark.createDataFrame(rows, "a int, `b.c` string, s struct<x:string,y:string>, l array<int>")
        found = {tuple(r["columns"]): r.null_rows for r in minimal_keys(df).collect()}
        assert found == _plain_keys([r.asDict() for r in df.collect()], df.columns)


def test_candidate_keys_of_the_odd_extract(spark, odd):
    rows = extract.dedupe_extract(spark, odd)
    names = [c for c in rows.columns if not c.startswith("_sdc_")]
    found = {tuple(r["columns"]): r.null_rows for r in extract.candidate_keys(spark, odd).collect()}
    assert found == _plain_keys([r.asDict() for r in rows.select(*names).collect()], names)
    assert found[("id",)] == 0


@pytest.mark.parametrize("ids", [list(range(16)), list(range(1000)), [7] * 300 + list(range(700)), [-5] * 900 + list(range(50)), [1], []])
def test_ranges_are_even_except_for_hot_values(spark, ids):
    rows = [r[:] for r in even_ranges(spark.createDataFrame([(i,) for i in ids], "id long").repartition(3), "id").orderBy("range_no").collect()]
    assert sum(r[3] for r in rows) == len(ids)
    if not ids:
        return
    assert rows[0][1] is None and rows[-1][2] is None and all(a[2] == b[1] for a, b in zip(rows, rows[1:]))
    counts, size = Counter(ids), len(ids) / 16
    for (_, lower, upper, n), after in zip(rows, [*rows[1:], None]):
        inside = [i for i in ids if (lower is None or i >= lower) and (upper is None or i < upper)]
        assert n == len(inside) > 0
        assert n <= 1.1 * size + counts[min(inside)]
        assert after is None or n >= 0.9 * size - counts[after[1]]
    assert len(rows) == 16 or max(counts.values()) > 0.9 * size


def test_scan_ranges_cover_the_extract(spark, small):
    rows = extract.scan_ranges(spark, small).collect()
    assert len(rows) == 16 and sum(r.n_rows for r in rows) == extract.scan_full_table(spark, small).count()
