"""Which column of one table belongs to which field of another, judged by their values alone."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Mapping

from ferry.operators.references import digested

_DATE = re.compile(r"\d{4}-\d\d-\d\d")
_TIME = re.compile(r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d.*")
#: A match is doubtful below this overlap, with fewer values, or with another field as close as this.
LEAST_OVERLAP, LEAST_VALUES, CLOSE = 0.1, 10, 0.1


def meaning(value) -> str | None:
    """A JSON value as a key that is equal for values that mean the same; null for null.

    Numbers go by value, texts that denote a time by the instant (UTC unless they name an offset), lists, objects and
    texts that hold them by their parsed content, and other texts exactly.
    """
    if value is None:
        return None
    if isinstance(value, bool):
        return f"b{value}"
    if isinstance(value, (int, float)):
        return digested(f"n{int(value) if value == value // 1 else value}")
    if isinstance(value, str):
        if _DATE.fullmatch(value):
            return f"d{value}"
        try:
            if _TIME.fullmatch(value):
                at = dt.datetime.fromisoformat(value)
                return f"a{(at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)).astimezone(dt.timezone.utc).isoformat()}"
            if value[:1] in ("{", "["):
                value = json.loads(value)
        except (ValueError, OverflowError):
            pass
    if isinstance(value, str):
        return digested(f"t{value}")
    return digested("j" + json.dumps(value, sort_keys=True))


def best_assignment(gains: list[list[float]]) -> list[int | None]:
    """For each row the column assigned to it, so that each column is taken once and the gains add up to the most.

    Rows are added one at a time: each looks for the cheapest way to get a column, by which earlier rows may move to
    another one.  Pairs without any gain are left apart.
    """
    rows, columns = len(gains), max(map(len, gains), default=0)
    if not rows or not columns:
        return [None] * rows
    # With a spare column for every row, a row can always stay alone at no gain.
    cost = [[-g for g in line] + [0.0] * rows for line in gains]
    taken: dict[int, int] = {}
    row_price, column_price = [0.0] * rows, [0.0] * (columns + rows)
    for new in range(rows):
        distance = {c: float("inf") for c in range(columns + rows)}
        came_from: dict[int, int | None] = {}
        done: dict[int, float] = {}
        row, reached, at = new, 0.0, None
        while True:
            for c in distance:
                if c not in done:
                    way = reached + cost[row][c] - row_price[row] - column_price[c]
                    if way < distance[c]:
                        distance[c], came_from[c] = way, at
            at = min((c for c in distance if c not in done), key=distance.__getitem__)
            reached = done[at] = distance[at]
            if at not in taken:
                break
            row = taken[at]
        row_price[new] += reached
        for c, d in done.items():
            if c in taken:
                row_price[taken[c]] += reached - d
            column_price[c] += d - reached
        while at is not None:
            before = came_from[at]
            taken[at] = new if before is None else taken[before]
            at = before
    found: list[int | None] = [None] * rows
    for c, row in taken.items():
        if c < columns and gains[row][c] > 0:
            found[row] = c
    return found


def suggested_pairs(
    columns: Mapping[str, int], fields: Mapping[str, int], common: Mapping[tuple[str, str], int]
) -> list[tuple[str, str | None, float, bool]]:
    """``(column, field, overlap, doubtful)`` for every column.

    ``columns`` and ``fields`` give the distinct values of either side and ``common`` those of each pair.  The overlap is
    the common share of the side with fewer values.
    """
    names, others = sorted(columns), sorted(fields)
    overlaps = [[common.get((c, f), 0) / max(1, min(columns[c], fields[f])) for f in others] for c in names]
    out = []
    for name, line, chosen in zip(names, overlaps, best_assignment(overlaps)):
        if chosen is None:
            out.append((name, None, 0.0, True))
            continue
        overlap, field = line[chosen], others[chosen]
        rival = any(i != chosen and x > 0 and abs(x - overlap) <= CLOSE or x > overlap and i != chosen for i, x in enumerate(line))
        few = min(columns[name], fields[field]) < LEAST_VALUES
        out.append((name, field, overlap, overlap < LEAST_OVERLAP or few or rival))
    return out
