"""Column helpers for whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

WHITE_SPACE = " \t\n\x0b\f\r"
"""The ASCII white space that separates words."""


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where lambdas read it again and again."""
    return F.transform(F.array(value), use)[0]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def text_of(name: str) -> Column:
    """The text column as a string; a null text is an empty one."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def bounded_sample(rows: DataFrame, by: str, size: int, *ties: str) -> list[Row]:
    """At most ``size`` rows, those with the smallest hashes of column ``by``, whatever the partitions.

    A count tells below which hash enough rows lie, so that tasks send hardly more
    than the sample, not ``size`` rows each.  Many equal values can leave too few
    rows below it; then it is raised.
    """
    total = rows.count()
    wanted = size + 10 * size**0.5
    while True:
        highest = min(int(wanted / max(total, 1) * 2**64) - 2**63, 2**63 - 1)
        chosen = rows.where(F.xxhash64(by) <= highest).orderBy(F.xxhash64(by), *ties).limit(size).collect()
        if len(chosen) >= min(size, total) or wanted > total:
            return chosen
        wanted *= 4
