"""Functional dependencies: which columns of a table determine which others.

A set of columns X determines a column c exactly if X has as many distinct
values as X and c together, that is, if c doesn't refine the groups that X
makes.  Sets are tried from small to large.  A set that holds a column
determined by its others groups rows as a smaller set does, so neither it nor
anything larger needs to be counted.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

#: Column sets that one job counts.
SETS_AT_ONCE = 40


class Dependency(NamedTuple):
    determinant: frozenset[str]
    dependent: str
    #: Distinct values of the determinant.
    values: int


def count_values(rows: DataFrame, sets: Iterable[frozenset[str]]) -> dict[frozenset[str], int]:
    """Distinct value combinations of each set of columns; NULL equals NULL."""
    sets, columns, counts = sorted(sets, key=sorted), rows.columns, {}
    for at in range(0, len(sets), SETS_AT_ONCE):
        asked = sets[at:at + SETS_AT_ONCE]
        # The grouping number has a bit for each column left out, the last column's lowest.
        numbers = {sum(1 << len(columns) - 1 - i for i, c in enumerate(columns) if c not in s): s for s in asked}
        groups = rows.groupingSets([sorted(s) for s in asked], *columns).agg(F.grouping_id().alias("left_out"))
        found = dict(groups.groupBy("left_out").count().collect())
        counts.update((s, found.get(number, 0)) for number, s in numbers.items())
    return counts


def _implied_count(columns: frozenset[str], rows: int, counts: dict[frozenset[str], int], found: list[Dependency]) -> int | None:
    """The number of value combinations of ``columns`` where it follows from
    what is known: a column that others determine adds none, and columns that
    tell all rows apart still do so with one more."""
    smaller = {c: counts[columns - {c}] for c in columns if columns - {c} in counts}
    if rows in smaller.values():
        return rows
    return next((smaller[d.dependent] for d in found if d.dependent in smaller and d.determinant <= columns - {d.dependent}), None)


def find_dependencies(rows: DataFrame) -> list[Dependency]:
    """All minimal dependencies between the columns of ``rows``."""
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.distinct().checkpoint()
    columns, found = rows.columns, []
    total = rows.count()
    counts = {frozenset(): min(1, total)}
    level = [frozenset()]
    while level:
        open_pairs = [(s, c) for s in level for c in columns
                      if c not in s and not any(d.dependent == c and d.determinant <= s for d in found)]
        larger = {s | {c} for s, c in open_pairs}
        # Each count shuffles all rows, so only those that don't follow are made.
        implied = {s: _implied_count(s, total, counts, found) for s in larger}
        counts.update((s, n) for s, n in implied.items() if n is not None)
        counts.update(count_values(rows, [s for s, n in implied.items() if n is None]))
        found += [Dependency(s, c, counts[s]) for s, c in open_pairs if counts[s] == counts[s | {c}]]
        level = [s for s in larger if all(counts.get(s - {c}, counts[s]) < counts[s] for c in s)]
    return found


def split_plan(columns: list[str], rows: int, dependencies: list[Dependency]) -> list[tuple[list[str], list[str]]]:
    """Tables to split into, as (key, columns): each time the columns that one
    determinant fixes move to a table of their own, first where that stores the
    fewest values, until no determinant short of a key is left."""
    tables, left = [], list(columns)
    while True:
        fixed: dict[tuple[frozenset[str], int], list[str]] = {}
        for d in dependencies:
            if d.determinant and d.determinant < set(left) and d.dependent in left:
                fixed.setdefault((d.determinant, d.values), []).append(d.dependent)
        saved = {key: (rows - key[1]) * len(moved) - key[1] * len(key[0]) for key, moved in fixed.items()}
        best = max(saved, key=lambda key: (saved[key], sorted(key[0])), default=None)
        if best is None or saved[best] <= 0:
            return [*tables, ([], left)]
        tables.append((sorted(best[0]), sorted(fixed[best])))
        left = [c for c in left if c not in fixed[best]]


def join_split(parts: list[tuple[list[str], DataFrame]]) -> DataFrame:
    """The distinct rows that a split table had, from (key, table) as written;
    keys compare with NULL equal to NULL."""
    whole = parts[-1][1]
    for key, part in reversed(parts[:-1]):
        named = part.select(*[F.col(c).alias(f"key{i}_") for i, c in enumerate(key)], *[c for c in part.columns if c not in key])
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"key{i}_")) for i, c in enumerate(key)])
        whole = whole.join(named, same).drop(*[f"key{i}_" for i in range(len(key))])
    return whole
