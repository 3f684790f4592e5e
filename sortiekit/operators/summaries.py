"""Delivered-weight summaries of mission records.

Every summary is one ``groupBy`` with map-side partial aggregation: each
task folds its rows into one partial row per group before the shuffle, so a
weapon code or country holding a third of all rows costs one row per task in
the exchange, not a third of the data in one task.

The weight measures are the same everywhere: ``n_rows`` counts rows (repeats
included), ``n_weighted`` rows with a readable weight, ``total_weight`` the
sum of readable weights, NULL when there is none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.functions.coordinates import (
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    has_coordinates,
    with_coordinate_cells,
    with_coordinate_parts,
)
from sortiekit.functions.dates import mission_date
from sortiekit.functions.numbers import raw_weight
from sortiekit.operators.filters import equals_value


def weight_measures(weight: Column | None = None) -> list[Column]:
    w = weight if weight is not None else F.col("raw_weight")
    return [F.count(F.lit(1)).alias("n_rows"), F.count(w).alias("n_weighted"),
            F.sum(w).alias("total_weight")]


def _weighted(df: DataFrame) -> DataFrame:
    return df.withColumn("raw_weight", raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT))


def weight_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """n_rows, n_weighted and total_weight per key; NULL keys form their own group."""
    return _weighted(df).groupBy(*keys).agg(*weight_measures())


def weight_by_weapon_type(df: DataFrame) -> DataFrame:
    return weight_by(df, C.WEAPON_TYPE)


def top_by_weight(totals: DataFrame, k: int, ties: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``total_weight``, ranked 1..k.

    Ties go by the ``ties`` columns ascending.  ``orderBy().limit()`` becomes
    a per-task top-k followed by one merge of at most ``k`` rows per task;
    the ranking window then runs over those ``k`` rows only.
    """
    order = [F.col("total_weight").desc()] + [F.col(c).asc() for c in ties]
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_weapon_types_by_weight(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` weapon codes with the largest delivered weight."""
    totals = weight_by_weapon_type(df).where(F.col(C.WEAPON_TYPE).isNotNull() & F.col("total_weight").isNotNull())
    return top_by_weight(totals, k, [C.WEAPON_TYPE]).select("rank", C.WEAPON_TYPE, "total_weight")


def weight_by_country_and_year(df: DataFrame) -> DataFrame:
    """Records and weight per flying country and mission year (NULL for bad dates)."""
    year = F.when(mission_date(C.MISSION_DATE).isNotNull(),
                  F.substring(C.MISSION_DATE, 1, 4).cast("int")).alias("mission_year")
    return weight_by(df, F.col(C.COUNTRY), year).select(C.COUNTRY, "mission_year", "n_rows", "total_weight")


def mission_function_by_year(df: DataFrame) -> DataFrame:
    """Records and delivered weight per mission function and mission year (NULL for bad dates)."""
    year = F.when(mission_date(C.MISSION_DATE).isNotNull(),
                  F.substring(C.MISSION_DATE, 1, 4).cast("int")).alias("mission_year")
    return weight_by(df, F.col(C.MISSION_FUNCTION), year)


def weight_by_target_type(df: DataFrame) -> DataFrame:
    """Records, located records and weight per recorded target type."""
    located = F.count(F.when(has_coordinates(C.LATITUDE, C.LONGITUDE), 1)).alias("n_located")
    return (_weighted(df).groupBy(C.TARGET_TYPE)
            .agg(F.count(F.lit(1)).alias("n_rows"), located, F.sum("raw_weight").alias("total_weight")))


def monthly_delivery_series(df: DataFrame) -> DataFrame:
    """Records and weight per mission month; one NULL month for missing or bad dates."""
    month = F.trunc(mission_date(C.MISSION_DATE), "month").alias("mission_month")
    return weight_by(df, month)


def aircraft_weapon_mix(df: DataFrame) -> DataFrame:
    """Per aircraft type, its rows and weight per weapon code, with each code's share.

    The share window runs over the aggregated (aircraft, code) pairs, not
    over records.
    """
    pairs = (_weighted(df).where(F.col(C.AIRCRAFT).isNotNull() & F.col(C.WEAPON_TYPE).isNotNull())
             .groupBy(C.AIRCRAFT, C.WEAPON_TYPE)
             .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("raw_weight").alias("total_weight")))
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(C.AIRCRAFT))
    return pairs.select(C.AIRCRAFT, C.WEAPON_TYPE, "n_rows", share.alias("share"), "total_weight")


def _cells(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(cell_lat, cell_lon, raw_weight, usable) of every row.

    Rows without two usable coordinates keep NULL cells and ``usable`` false.
    They are dropped after aggregation through ``max(usable)``: a filter on
    the cells themselves would be pushed below the projection and parse each
    coordinate twice.
    """
    keys = keys or []
    weighted = df.select(*keys, C.LATITUDE, C.LONGITUDE,
                         raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT).alias("raw_weight"))
    cells = with_coordinate_cells(weighted, C.LATITUDE, C.LONGITUDE)
    usable = F.col("cell_lat").isNotNull() & F.col("cell_lon").isNotNull()
    return cells.select(*keys, "cell_lat", "cell_lon", "raw_weight", usable.alias("usable"))


def cell_totals(df: DataFrame, keys: list[str], *measures: Column) -> DataFrame:
    """``measures`` per ``keys`` and tenth-degree cell, over rows with usable coordinates."""
    grouped = _cells(df, keys).groupBy(*keys, "cell_lat", "cell_lon").agg(*measures, F.max("usable").alias("usable"))
    return grouped.where(F.col("usable")).drop("usable")


def _cell_totals(df: DataFrame, *measures: Column) -> DataFrame:
    return cell_totals(df, [], *measures)


def weighted_point_grid(df: DataFrame, weapon_type: str) -> DataFrame:
    """Heat-map grid of one weapon type: points and weight per tenth-degree cell."""
    rows = df.where(equals_value(C.WEAPON_TYPE, weapon_type) & has_coordinates(C.LATITUDE, C.LONGITUDE))
    return _cell_totals(rows, F.count(F.lit(1)).alias("n_points"), F.count("raw_weight").alias("n_weighted"),
                        F.sum("raw_weight").alias("total_weight"))


def attribute_point_grid_counts(df: DataFrame, column: str, value: str) -> DataFrame:
    """Heat-map grid of records with ``column`` = ``value``: points per cell."""
    rows = df.where(equals_value(column, value) & has_coordinates(C.LATITUDE, C.LONGITUDE))
    return _cell_totals(rows, F.count(F.lit(1)).alias("n_points"))


def top_target_cells_by_weight(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` tenth-degree target cells that received the most weight."""
    totals = _cell_totals(df, F.count(F.lit(1)).alias("n_points"), F.sum("raw_weight").alias("total_weight"))
    totals = totals.where(F.col("total_weight").isNotNull())
    return top_by_weight(totals, k, ["cell_lat", "cell_lon"]).select(
        "rank", "cell_lat", "cell_lon", "n_points", "total_weight")


def approx_weight_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record weight per weapon code.

    ``percentile_approx`` keeps a mergeable quantile summary per group and
    task, so a hot code is summarised in parallel; its rank error is at most
    ``1 / accuracy`` of the group's count.
    """
    probs = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    q = (_weighted(df).where(F.col(C.WEAPON_TYPE).isNotNull() & F.col("raw_weight").isNotNull())
         .groupBy(C.WEAPON_TYPE)
         .agg(F.count(F.lit(1)).alias("n_weights"),
              F.percentile_approx("raw_weight", probs, accuracy).alias("q")))
    return q.select(C.WEAPON_TYPE, "n_weights", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def aircraft_mission_function_mix(df: DataFrame) -> DataFrame:
    """Per aircraft type, its rows and weight per mission function, with each function's share."""
    pairs = (_weighted(df).where(F.col(C.AIRCRAFT).isNotNull() & F.col(C.MISSION_FUNCTION).isNotNull())
             .groupBy(C.AIRCRAFT, C.MISSION_FUNCTION)
             .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("raw_weight").alias("total_weight")))
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(C.AIRCRAFT))
    return pairs.select(C.AIRCRAFT, C.MISSION_FUNCTION, "n_rows", share.alias("share"), "total_weight")


def takeoff_base_summary(df: DataFrame) -> DataFrame:
    """Records, distinct aircraft types and delivered weight per takeoff location."""
    return (_weighted(df).groupBy(C.TAKEOFF)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(C.AIRCRAFT).alias("n_aircraft"),
                 F.sum("raw_weight").alias("total_weight")))


def weapon_layer_bounds(df: DataFrame) -> DataFrame:
    """Per weapon code, the bounding box of its usable target coordinates.

    Each coordinate is parsed once; extremes are taken on the exact decimal
    values and reported as doubles, with the layer's located and usable
    point counts.
    """
    located = df.where(F.col(C.WEAPON_TYPE).isNotNull() & has_coordinates(C.LATITUDE, C.LONGITUDE))
    parts = with_coordinate_parts(with_coordinate_parts(located.select(C.WEAPON_TYPE, C.LATITUDE, C.LONGITUDE),
                                                        C.LATITUDE, "_lat"), C.LONGITUDE, "_lon")
    usable = (F.abs(F.col("_lat_value")) <= LATITUDE_RANGE) & (F.abs(F.col("_lon_value")) <= LONGITUDE_RANGE)
    usable = usable & ~((F.abs(F.col("_lat_value")) == LATITUDE_RANGE) & F.col("_lat_cut"))
    usable = F.coalesce(usable & ~((F.abs(F.col("_lon_value")) == LONGITUDE_RANGE) & F.col("_lon_cut")), F.lit(False))
    lat = F.when(usable, F.col("_lat_value"))
    lon = F.when(usable, F.col("_lon_value"))
    return parts.groupBy(C.WEAPON_TYPE).agg(
        F.count(F.lit(1)).alias("n_located"), F.count(lat).alias("n_usable"),
        F.min(lat).cast("double").alias("min_lat"), F.max(lat).cast("double").alias("max_lat"),
        F.min(lon).cast("double").alias("min_lon"), F.max(lon).cast("double").alias("max_lon"))
