"""Turn texts into fill-in-the-middle examples, and back.

A text is cut after a and b of its n units into prefix, middle and suffix.
Counting the matches of the unit's pattern gives n; a pattern made for each row
then takes exactly a and b - a units, without going back, so that a single match
holds all three parts and a single replacement puts them in their new order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.llm.columns import text_of

CODE_POINT = "(?s:.)"
"""A unit that is one code point."""

MARKS = ("<P>", "<S>", "<M>")
"""What stands before the prefix, the suffix and the middle."""

PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

_COUNTED_TOGETHER = 1000


def unit_count(text: Column, unit: str = CODE_POINT) -> Column:
    """Number of units in a text; those of very long texts are counted a thousand at a time."""
    thousand = f"(?:{unit}){{{_COUNTED_TOGETHER}}}+"
    rest = F.regexp_replace(text, F.lit(f"\\A(?:{thousand})*+"), F.lit(""))
    return F.regexp_count(text, F.lit(f"\\G{thousand}")).cast("long") * _COUNTED_TOGETHER + F.regexp_count(rest, F.lit(f"\\G{unit}"))


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def _check(marks: tuple[str, str, str]) -> None:
    for mark in marks:
        others = [m for m in marks if m != mark]
        overlaps = any(a.endswith(b[:i]) for a in marks for b in marks for i in range(1, len(b)) if a[-i:] == b[:i])
        if not mark or len(others) != 2 or any(mark in m for m in others) or overlaps:
            raise ValueError("marks must differ, and none may begin with another's end or lie within it")


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", output: str = "example",
                   unit: str = CODE_POINT, seed: int = 1, marks: tuple[str, str, str] = MARKS,
                   plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Add the struct column ``output``: ``n``, ``form``, ``prefix_units``, ``middle_units`` and the new ``text``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text as it was, for a share of the rows, for empty and null texts
    (null becomes empty) and for texts that contain one of the ``marks``.  A plain
    row's lengths are null.  ``unit`` is a pattern whose matches follow one another
    without a gap; what it doesn't match at the end goes to the suffix.  Both cuts
    depend on the id and the seed alone, so repeated rows give equal examples; a
    null id counts as an empty one.  All columns of ``docs`` stay; one named like
    the output is replaced.
    """
    _check(marks)
    row = F.struct("*").alias("row")
    read = docs.select(row, text_of(text_column).alias("text"), *(d.alias(f"h{i}") for i, d in enumerate(_draws(F.col(id_column), seed), 1)))
    counted = read.select("*", unit_count(F.col("text"), unit).alias("n"))
    cuts = [F.col(h) % (F.col("n") + 1) for h in ("h1", "h2")]
    marked = [F.contains("text", F.lit(mark)) for mark in marks]
    form = (F.when((F.col("text") == "") | marked[0] | marked[1] | marked[2] | (F.col("h3") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cut = counted.select("row", "text", "n", F.least(*cuts).alias("a"), (F.greatest(*cuts) - F.least(*cuts)).alias("m"), form.alias("form"))

    groups = [F.concat(F.lit(f"((?:{unit}){{"), F.col(count).cast("string"), F.lit("}+)")) for count in ("a", "m")]
    pattern = F.concat(F.lit("\\A"), *groups, F.lit("(?s:(.*+))\\z"))
    first, last, middle = (re.sub(r"([\\$])", r"\\\1", mark) for mark in marks)
    order = F.when(F.col("form") == "psm", f"{first}$1{last}$3{middle}$2").otherwise(f"{last}$3{first}$1{middle}$2")
    example = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    length = lambda name: F.when(F.col("form") != "plain", F.col(name))
    made = F.struct("n", "form", length("a").alias("prefix_units"), length("m").alias("middle_units"), example.alias("text"))
    return cut.select(*(F.col(f"row.`{name}`") for name in docs.columns if name != output), made.alias(output))


def restored_text(example: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from."""
    first, last, middle = map(re.escape, marks)
    part = "(?s:(.*?))"
    prefix_first = F.regexp_replace(example, F.lit(f"\\A{first}{part}{last}{part}{middle}{part}\\z"), F.lit("$1$3$2"))
    suffix_first = F.regexp_replace(example, F.lit(f"\\A{last}{part}{first}{part}{middle}{part}\\z"), F.lit("$2$3$1"))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(example)
