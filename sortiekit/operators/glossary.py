"""Classing records by reference lists (weapon and aircraft glossaries).

Records are first folded to one partial row per code with map-side partial
aggregation; only those per-code rows meet the glossary, so the join never
moves records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.functions.dates import mission_date
from sortiekit.functions.numbers import decimal_number
from sortiekit.functions.text import plain_code
from sortiekit.operators.summaries import cell_totals, top_target_cells_by_weight, weight_by


def weight_by_weapon_class(records: DataFrame, weapons: DataFrame) -> DataFrame:
    """Rows and weight per glossary weapon class; unlisted or NULL codes get a NULL class."""
    per_code = weight_by(records, C.WEAPON_TYPE)
    classed = per_code.join(weapons.select(C.WEAPON_TYPE, "weapon_class"), C.WEAPON_TYPE, "left")
    return classed.groupBy("weapon_class").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_weighted").alias("n_weighted"),
        F.sum("total_weight").alias("total_weight"))


def aircraft_role_summary(records: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Rows, aircraft codes and weight per glossary aircraft role."""
    per_code = weight_by(records, C.AIRCRAFT)
    classed = per_code.join(aircraft.select(C.AIRCRAFT, "role"), C.AIRCRAFT, "left")
    return classed.groupBy("role").agg(
        F.sum("n_rows").alias("n_rows"), F.count(C.AIRCRAFT).alias("n_aircraft"),
        F.sum("total_weight").alias("total_weight"))


def unknown_weapon_codes(records: DataFrame, weapons: DataFrame) -> DataFrame:
    """Weapon codes not listed exactly in the glossary, with the code they probably mean.

    The suggestion is the one glossary code equal to the unknown code after
    trimming white space and upper-casing both; NULL when none or several
    match.
    """
    per_code = (records.where(F.col(C.WEAPON_TYPE).isNotNull())
                .groupBy(C.WEAPON_TYPE).agg(F.count(F.lit(1)).alias("n_rows")))
    listed = weapons.select(C.WEAPON_TYPE)
    unknown = per_code.join(listed, C.WEAPON_TYPE, "left_anti")
    candidates = (listed.groupBy(plain_code(C.WEAPON_TYPE).alias("norm"))
                  .agg(F.count(F.lit(1)).alias("n_candidates"), F.min(C.WEAPON_TYPE).alias("candidate")))
    keyed = unknown.withColumn("norm", plain_code(C.WEAPON_TYPE))
    matched = keyed.join(candidates, "norm", "left")
    suggestion = F.when(F.col("n_candidates") == 1, F.col("candidate"))
    return matched.select(C.WEAPON_TYPE, "n_rows", suggestion.alias("suggested_code"))


def weapon_unit_weight_check(records: DataFrame, weapons: DataFrame) -> DataFrame:
    """Per weapon code, the unit weights its records carry against the nominal weight.

    Records fold to (code, unit weight) counts first; only those pairs meet
    the glossary.
    """
    weight = decimal_number(C.WEAPON_UNIT_WEIGHT)
    pairs = (records.where(F.col(C.WEAPON_TYPE).isNotNull())
             .select(C.WEAPON_TYPE, weight.alias("w")).where(F.col("w").isNotNull())
             .groupBy(C.WEAPON_TYPE, "w").agg(F.count(F.lit(1)).alias("n")))
    nominal = weapons.select(C.WEAPON_TYPE, F.col("nominal_unit_weight_lb").alias("nominal"))
    pairs = pairs.join(nominal, C.WEAPON_TYPE, "left")
    off = F.when(F.col("w") != F.col("nominal"), F.col("n")).otherwise(F.lit(0))
    return pairs.groupBy(C.WEAPON_TYPE).agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_values"),
        F.min("w").alias("min_weight"), F.max("w").alias("max_weight"),
        F.max("nominal").alias("nominal"),
        F.when(F.max("nominal").isNotNull(), F.sum(off)).alias("n_off_nominal"))


def weapon_class_grid(records: DataFrame, weapons: DataFrame) -> DataFrame:
    """Points and delivered weight per glossary weapon class and tenth-degree cell.

    Records fold to (code, cell) totals first; only those meet the glossary,
    and the class totals are sums of the code totals.
    """
    per_code = cell_totals(records, [C.WEAPON_TYPE], F.count(F.lit(1)).alias("n_points"),
                           F.sum("raw_weight").alias("total_weight"))
    classed = per_code.join(weapons.select(C.WEAPON_TYPE, "weapon_class"), C.WEAPON_TYPE, "left")
    return classed.groupBy("weapon_class", "cell_lat", "cell_lon").agg(
        F.sum("n_points").alias("n_points"), F.sum("total_weight").alias("total_weight"))


def target_cell_weapon_mix(records: DataFrame, weapons: DataFrame, k: int = 20) -> DataFrame:
    """For the ``k`` most-hit target cells, each weapon class's share of the cell's weight.

    The top-k table holds at most ``k`` rows, so it is broadcast to the
    per-(class, cell) totals; records are folded per code and cell first.
    """
    top = top_target_cells_by_weight(records, k).select("rank", "cell_lat", "cell_lon",
                                                        F.col("total_weight").alias("cell_weight"))
    classes = weapon_class_grid(records, weapons)
    mixed = classes.join(F.broadcast(top), ["cell_lat", "cell_lon"])
    share = F.col("total_weight") / F.col("cell_weight")
    return mixed.select("rank", "cell_lat", "cell_lon", "weapon_class", "n_points", "total_weight",
                        share.alias("share"))


def aircraft_role_by_year(records: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Rows and delivered weight per glossary aircraft role and mission year.

    Unlisted or NULL aircraft get a NULL role, invalid dates a NULL year.
    """
    year = F.when(mission_date(C.MISSION_DATE).isNotNull(),
                  F.substring(C.MISSION_DATE, 1, 4).cast("int")).alias("mission_year")
    per_code = weight_by(records, F.col(C.AIRCRAFT), year)
    return per_code.join(aircraft.select(C.AIRCRAFT, "role"), C.AIRCRAFT, "left").groupBy("role", "mission_year").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total_weight").alias("total_weight"))


def country_weapon_class_by_year(records: DataFrame, weapons: DataFrame) -> DataFrame:
    """Rows and delivered weight per flying country, glossary weapon class and mission year.

    Records fold to (country, code, year) totals before they meet the
    glossary; unlisted or NULL codes get a NULL class, invalid dates a NULL
    year.
    """
    year = F.when(mission_date(C.MISSION_DATE).isNotNull(),
                  F.substring(C.MISSION_DATE, 1, 4).cast("int")).alias("mission_year")
    per_code = weight_by(records, F.col(C.COUNTRY), F.col(C.WEAPON_TYPE), year)
    classed = per_code.join(weapons.select(C.WEAPON_TYPE, "weapon_class"), C.WEAPON_TYPE, "left")
    return classed.groupBy(C.COUNTRY, "weapon_class", "mission_year").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("total_weight").alias("total_weight"))
