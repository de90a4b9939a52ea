"""Column matching by values against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import permutations

import pytest

from ferry.jobs import relations
from ferry.operators.matching import best_assignment, meaning


@pytest.mark.parametrize("seed", range(30))
def test_best_assignment_equals_trying_all(seed):
    pick = random.Random(seed)
    rows, columns = pick.randrange(1, 6), pick.randrange(1, 6)
    gains = [[pick.choice([0, 0, pick.random()]) for _ in range(columns)] for _ in range(rows)]
    padded = [[*line, *[0] * rows] for line in gains]
    most = max(sum(padded[i][c] for i, c in enumerate(p)) for p in permutations(range(columns + rows), rows))
    found = best_assignment(gains)
    used = [c for c in found if c is not None]
    assert len(used) == len(set(used)) and all(gains[i][c] > 0 for i, c in enumerate(found) if c is not None)
    assert sum(gains[i][c] for i, c in enumerate(found) if c is not None) == pytest.approx(most)


def test_values_compare_by_meaning():
    same = [(1, 1.0), ("2026-10-03 12:34:56.5+00", "2026-10-03T14:34:56.500000+02:00"), ('{"a": 1, "b": null}', {"b": None, "a": 1}), ("[1]", [1])]
    assert all(meaning(a) == meaning(b) for a, b in same)
    different = [(1, "1"), (True, 1), ("a", "A"), ("a", "a "), ("{broken", "{ broken"), ("2026-10-03", "2026-10-04")]
    assert all(meaning(a) != meaning(b) for a, b in different)


def test_the_extract_finds_its_logged_fields(spark, data_root):
    found = {r.column: r for r in relations.suggest_column_map(spark, f"{data_root}/sf0.01").collect()}
    assert len(found) == 12
    for column in ("id", "location_id", "name", "address", "capacity", "attributes"):
        assert found[column].field == column, column
        assert 0 < found[column].overlap <= 1
    assert not found["id"].doubtful and found["is_active"].doubtful
    assert (found["updated_at"].field, found["updated_at"].overlap) == (None, 0)
    assert len({r.field for r in found.values() if r.field}) == sum(r.field is not None for r in found.values())
