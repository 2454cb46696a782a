"""Nested values: arrays to rows, struct paths to columns, maps to columns.

All three are plain projections or generators evaluated row by row inside
one stage; none of them shuffles.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_array(df: DataFrame, column: str, out: str | None = None, position: str | None = None,
                  keep_empty: bool = False) -> DataFrame:
    """One row per element of the array ``column`` (first normal form).

    ``out`` names the element column (default: the array's name);
    ``position`` adds the element's index from 0.  Rows whose array is NULL
    or empty disappear unless ``keep_empty``, which keeps them once with a
    NULL element.
    """
    out = out or column
    others = [F.col(c) for c in df.columns if c != column]
    if position:
        gen = F.posexplode_outer(column) if keep_empty else F.posexplode(column)
        return df.select(*others, gen.alias(position, out))
    gen = F.explode_outer(column) if keep_empty else F.explode(column)
    return df.select(*others, gen.alias(out))


def select_nested(df: DataFrame, paths: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select fields of nested records by dotted path.

    ``paths`` maps output names to paths such as ``data.title``; a plain
    sequence names each column after its last path step.  A path through an
    array of structs (``data.children.id``) gives the array of that field.
    """
    if not isinstance(paths, Mapping):
        paths = {p.split(".")[-1]: p for p in paths}
    return df.select(*[F.col(p).alias(name) for name, p in paths.items()])


def map_to_columns(df: DataFrame, column: str, keys: Sequence[str], types: Mapping[str, str] | None = None,
                   drop: bool = True) -> DataFrame:
    """Spread map entries into one column per key; a missing key gives NULL.

    ``types`` casts chosen columns (text that does not parse gives NULL).
    The keys are given, not discovered, so the output schema is fixed
    without a pass over the data.
    """
    types = types or {}
    cols = []
    for k in keys:
        value = F.col(column)[k]
        cols.append((value.try_cast(types[k]) if k in types else value).alias(k))
    base = [F.col(c) for c in df.columns if not (drop and c == column)]
    return df.select(*base, *cols)
