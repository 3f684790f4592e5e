"""Areas of densely struck targets: missions with many others near them, joined through chains of such missions.

Missions at one point count as one row with a number.  Points lie in cubes of
space so small that all points of a cube are near each other.  So a cube with
enough missions is dense as a whole; only the few points of other cubes are
compared one by one with what lies around them.  The dense points of a cube
always share an area, so areas are joined from cubes and not from points.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.operators.components import joined_regions
from sortiekit.operators.places import EARTH_RADIUS_KM
from sortiekit.workspace import Workspace

AXES = ("x", "y", "z")
FINEST_CUBES = 2.0**60
"""Cubes along a unit of length at which what is left in one differs by rounding only."""


def _cube(scale: float) -> Column:
    return F.struct(*[F.floor(F.col(axis) * scale).alias(axis) for axis in AXES])


def _points(missions: DataFrame, scale: float) -> DataFrame:
    """Each target point once: its missions, smallest id, place on the unit sphere and cube."""
    phi, theta = F.radians("latitude"), F.radians("longitude")
    place = zip(AXES, (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi)))
    points = missions.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("missions"), F.min(C.RECORD_ID).alias("point"))
    return points.withColumns(dict(place)).withColumn("cube", _cube(scale))


def _around(cubes: DataFrame) -> DataFrame:
    """Each cube (``home``) with every cube (``near_home``) that may hold points near its own, itself included."""
    steps = cubes.select("home", "cube")
    for axis in AXES:
        steps = steps.withColumn(axis, F.explode(F.sequence(F.col(f"cube.{axis}") - 2, F.col(f"cube.{axis}") + 2)))
    others = cubes.select("cube", F.col("home").alias("near_home")).hint("shuffle_hash")  # the few cubes that exist, never all those around them
    return steps.select("home", F.struct(*AXES).alias("cube")).join(others, "cube").drop("cube")


def _squared(differences: list[Column]) -> Column:
    return sum((d * d for d in differences[1:]), differences[0] * differences[0])


def _near(points: DataFrame, others: DataFrame, around: DataFrame, chord: float) -> DataFrame:
    """``points`` with each of the ``others`` within the chord, whose columns begin with ``near_``."""
    others = others.select(*[F.col(c).alias(f"near_{c}") for c in ("home", "point", "missions", *AXES)])
    pairs = points.select("home", "point", *AXES).join(around, "home").join(others, "near_home")
    return pairs.where(_squared([F.col(axis) - F.col(f"near_{axis}") for axis in AXES]) <= chord**2)


def _joined_cubes(points: DataFrame, around: DataFrame, chord: float, scale: float, work: Workspace) -> DataFrame:
    """Cubes (``node``) joined into a ``component`` through points within the chord of each other.

    A pair of cubes is settled by one close pair of points, or by boxes around its
    points that lie too far apart.  Pairs that other cubes join anyway need no more
    work.  What stays open is tried again with smaller boxes, so two crowded cubes
    are never compared point by point.
    """
    whole = F.struct(*[F.lit(0).cast("long").alias(axis) for axis in AXES])
    open_ = around.where("home < near_home").select(F.col("home").alias("a"), F.col("near_home").alias("b"), whole.alias("a_box"), whole.alias("b_box"))
    outside, cubes_per_unit, links, joined = 0.0, scale, None, None
    while cubes_per_unit < FINEST_CUBES:
        bounds = [f(axis).alias(f"{f.__name__}_{axis}") for axis in AXES for f in (F.min, F.max)]
        boxes = work.save(points.groupBy("home", _cube(outside).alias("outer"), _cube(cubes_per_unit).alias("box"))
                          .agg(F.min(F.struct(*AXES)).alias("one"), *bounds))
        tried = open_
        for side in ("a", "b"):
            own = boxes.select(F.col("home").alias(side), F.col("outer").alias(f"{side}_box"), F.struct("*").alias(f"{side}_in"))
            tried = tried.join(own, [side, f"{side}_box"])
        gaps = [F.greatest(F.col(f"a_in.min_{x}") - F.col(f"b_in.max_{x}"), F.col(f"b_in.min_{x}") - F.col(f"a_in.max_{x}"), F.lit(0.0)) for x in AXES]
        apart = [F.col(f"a_in.one.{x}") - F.col(f"b_in.one.{x}") for x in AXES]
        tried = work.save(tried.where(_squared(gaps) <= chord**2).select(
            "a", "b", F.col("a_in.box").alias("a_box"), F.col("b_in.box").alias("b_box"), (_squared(apart) <= chord**2).alias("close")))
        close = tried.where("close").select("a", "b").distinct()
        open_ = tried.where("not close").drop("close").join(close, ["a", "b"], "left_anti")
        if joined is None:
            joined = joined_regions(close, work)
            links = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
            for side in ("a", "b"):
                open_ = open_.join(joined.select(F.col("node").alias(side), F.col("component").alias(f"{side}_joined")), side, "left")
            open_ = open_.where("a_joined is null or b_joined is null or a_joined != b_joined").drop("a_joined", "b_joined")
        else:
            links = links.union(close)
        open_ = work.save(open_)
        if open_.isEmpty():
            break
        points = points.join(open_.select(F.explode(F.array("a", "b")).alias("home")).distinct(), "home", "left_semi")
        outside, cubes_per_unit = cubes_per_unit, 4 * cubes_per_unit
    return joined_regions(links, work)


def missions_in_areas(missions: DataFrame, radius_km: float = 2.0, min_missions: int = 10) -> DataFrame:
    """The missions of each area: ``area_id``, ``is_dense`` and the columns of ``missions``.

    A mission is dense if at least ``min_missions``, itself included, lie within
    ``radius_km`` (great circle).  Dense missions that near to each other share an
    area, also through others; ``area_id`` is its smallest dense record id.  Other
    missions belong to every area with a dense mission that near, or to none.
    ``missions`` are typed and have each record once; those without coordinates
    are in no area.
    """
    if not radius_km > 0:
        raise ValueError("the radius must be more than 0 km")
    work = Workspace(missions.sparkSession, "target-areas")
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    scale = math.sqrt(3) / chord * (1 + 1e-9)  # a cube's corners are a little less than the chord apart
    located = work.save(missions.where("latitude is not null and longitude is not null"))
    points = work.save(_points(located, scale))
    cubes = work.save(points.groupBy("cube").agg(F.min("point").alias("home"), (F.sum("missions") >= min_missions).alias("crowded")))
    points, around = work.save(points.join(cubes, "cube").drop("cube")), work.save(_around(cubes))

    counted = _near(points.where("not crowded"), points, around, chord).groupBy("point").agg(
        (F.sum("near_missions") >= min_missions).alias("is_dense"))
    points = work.save(points.join(counted, "point", "left").withColumn("is_dense", F.coalesce("is_dense", F.lit(True))))
    dense = points.where("is_dense")

    joined = _joined_cubes(dense, around, chord, scale, work).withColumnRenamed("node", "home")
    homes = dense.groupBy("home").agg(F.min("point").alias("first")).join(joined, "home", "left").withColumn("component", F.coalesce("component", "home"))
    areas = work.save(homes.join(homes.groupBy("component").agg(F.min("first").alias("area_id")), "component").select("home", "area_id"))

    beside = _near(points.where("not is_dense"), dense, around, chord).select("point", F.col("near_home").alias("home")).distinct()
    beside = beside.join(areas, "home").select("point", "area_id").distinct().join(points, "point")
    columns = ["latitude", "longitude", "area_id", "is_dense"]
    return located.join(beside.select(*columns).union(dense.join(areas, "home").select(*columns)), ["latitude", "longitude"]).select(
        "area_id", "is_dense", *missions.columns)


def area_summary(members: DataFrame) -> DataFrame:
    """Per area: the place of the mission that names it, its dense and all missions and their weight."""
    named = F.col(C.RECORD_ID) == F.col("area_id")
    return members.groupBy("area_id").agg(
        F.max(F.when(named, F.col("latitude"))).alias("latitude"), F.max(F.when(named, F.col("longitude"))).alias("longitude"),
        F.count_if("is_dense").alias("n_dense"), F.count(F.lit(1)).alias("n_missions"), F.sum("raw_weight").alias("total_weight"))
