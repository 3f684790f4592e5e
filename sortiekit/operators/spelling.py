"""Misspelt codes and the listed codes that they probably mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit.functions.text import plain_code


def with_deletions(text: Column, edits: int) -> Column:
    """The text and all that is left of it after up to ``edits`` characters are deleted."""
    def shorter(variant: Column) -> Column:
        places = F.when(variant != "", F.sequence(F.lit(1), F.length(variant))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(variant, F.lit(1), i - 1), F.substr(variant, i + 1)))

    variants = newest = F.array(text)
    for _ in range(edits):
        newest = F.array_distinct(F.flatten(F.transform(newest, shorter)))
        variants = F.concat(variants, newest)
    return F.array_distinct(variants)


def probable_codes(records: DataFrame, listed: DataFrame, code: str, max_edits: int = 2) -> DataFrame:
    """Codes of ``records`` that ``listed`` lacks, with the nearest listed code.

    Case and outer white space don't count.  Two texts at most ``max_edits`` edits
    apart become equal if that many characters are deleted from each, so codes meet
    through what deletions leave and no code is compared with the whole list; the
    edit distance then decides.  Digits must agree, because another number is another
    model and not a slip.  Texts too long for any listed code meet none.

    Returns a row for each such code: the code, ``n_rows``, ``probable_code`` (NULL
    if no listed code or several are nearest), ``edits`` and ``n_nearest``.
    """
    plain = plain_code(code).alias("plain")
    digits = F.regexp_replace("plain", "[^0-9]", "").alias("digits")
    counts = records.where(F.col(code).isNotNull()).groupBy(code).agg(F.count(F.lit(1)).alias("n_rows"))
    known = listed.where(F.col(code).isNotNull()).select(code).distinct()
    unknown = counts.join(known, code, "left_anti")

    longest = known.agg(F.max(F.length(plain)).alias("longest"))
    short = unknown.select(code, plain).join(F.broadcast(longest), F.length("plain") <= F.col("longest") + max_edits)
    asked = short.select(code, "plain", digits, F.explode(with_deletions(F.col("plain"), max_edits)).alias("left_over"))
    offered = known.select(F.col(code).alias("listed_code"), plain).select(
        "listed_code", F.col("plain").alias("listed_plain"), digits,
        F.explode(with_deletions(F.col("plain"), max_edits)).alias("left_over"))
    met = asked.join(offered, ["digits", "left_over"]).select(code, "plain", "listed_code", "listed_plain").distinct()
    near = met.withColumn("edits", F.levenshtein("plain", "listed_plain", max_edits)).where("edits >= 0")
    nearest = (near.groupBy(code, "edits").agg(F.count(F.lit(1)).alias("n_nearest"), F.min("listed_code").alias("listed_code"))
               .groupBy(code).agg(F.min(F.struct("edits", "n_nearest", "listed_code")).alias("best")))
    return unknown.join(nearest, code, "left").select(
        code, "n_rows", F.when(F.col("best.n_nearest") == 1, F.col("best.listed_code")).alias("probable_code"),
        "best.edits", F.coalesce("best.n_nearest", F.lit(0).cast("long")).alias("n_nearest"))
