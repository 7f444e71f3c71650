"""Cut a table into id ranges of nearly equal row counts, to read it in parallel.

Equal id widths leave some tasks with most of the rows when ids are unevenly
spread.  Here the bounds come from a quantile sketch of the ids.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_bounds(table: DataFrame, column: str, ranges: int = 16, accuracy: int = 100_000) -> list[int]:
    """Ids at which up to ``ranges`` ranges of nearly equal row counts begin, without the first.

    Each range differs from an equal share by at most two ``accuracy``-ths
    of all rows and one row, unless an id repeats more often.  There are no more ranges
    than rows.
    """
    rows = table.filter(F.col(column).isNotNull()).count()
    ranges = min(ranges, rows)
    if ranges < 2:
        return []
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    found = table.agg(F.percentile_approx(column, shares, F.lit(accuracy))).first()[0]
    return sorted({int(v) + 1 for v in found})


def range_predicates(column: str, bounds: list[int]) -> list[str]:
    """SQL conditions of the ranges: disjoint and true for every row in one of them, nulls in the first."""
    if not bounds:
        return ["1 = 1"]
    first = f"({column} < {bounds[0]} OR {column} IS NULL)"
    between = [f"({column} >= {low} AND {column} < {high})" for low, high in zip(bounds, bounds[1:])]
    return [first, *between, f"{column} >= {bounds[-1]}"]


def read_ranges(read: Callable[[str], DataFrame], predicates: list[str]) -> DataFrame:
    """All rows, read range by range, with the number of their ``range`` from 1 on.

    ``read`` reads the rows that meet one condition.  For a database, pass
    the conditions as ``predicates`` to ``read_jdbc`` instead, which makes
    each of them one query of its own task.
    """
    parts = [read(condition).withColumn("range", F.lit(i)) for i, condition in enumerate(predicates, 1)]
    return reduce(DataFrame.unionByName, parts)
