"""When places were under attack: runs of mission days without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.functions.coordinates import with_coordinate_cells
from sortiekit.functions.dates import mission_date
from sortiekit.functions.numbers import raw_weight


def target_campaigns(missions: DataFrame, pause_days: int = 14) -> DataFrame:
    """Per tenth-of-a-degree cell, its campaigns: mission days at most ``pause_days`` apart.

    ``missions`` has each record once.  Those without a valid date or usable
    coordinates belong to no campaign.  Missions are folded to one row for each
    cell and day before any day is compared with the next, so even a cell with a
    third of all missions is only as long as the war.
    """
    placed = with_coordinate_cells(missions, C.LATITUDE, C.LONGITUDE).select(
        "cell_lat", "cell_lon", mission_date(C.MISSION_DATE).alias("day"), raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT).alias("raw_weight"))
    days = placed.groupBy("cell_lat", "cell_lon", "day").agg(F.count(F.lit(1)).alias("missions"), F.sum("raw_weight").alias("weight"))
    days = days.where("cell_lat is not null and cell_lon is not null and day is not null")
    in_order = Window.partitionBy("cell_lat", "cell_lon").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > pause_days, F.lit(True))
    numbered = days.withColumn("begins", begins.cast("int")).withColumn("campaign", F.sum("begins").over(in_order))
    return numbered.groupBy("cell_lat", "cell_lon", "campaign").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days"),
        F.sum("missions").alias("n_missions"), F.sum("weight").alias("total_weight")).drop("campaign")
