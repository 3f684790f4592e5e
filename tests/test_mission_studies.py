"""Missions in time and space against plain versions over rows that the tests make up."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.operators import areas, phases
from sortiekit.operators.campaigns import target_campaigns
from sortiekit.operators.components import joined_regions
from sortiekit.sources.views import sql_view
from sortiekit.workspace import Workspace

TEXT = [C.MISSION_DATE, C.WEAPON_TYPE, C.AIRCRAFT, C.LATITUDE, C.LONGITUDE, C.COUNTRY, C.TAKEOFF, C.MISSION_FUNCTION, C.WEAPON_COUNT,
        C.WEAPON_UNIT_WEIGHT, C.LOADED_WEIGHT, C.TARGET_TYPE, C.FLIGHT_HOURS, C.PERIOD_OF_DAY]


def _missions(spark, rows):
    """Missions by id: the given columns, all others NULL."""
    table = [(i, *(row.get(c) for c in TEXT)) for i, row in enumerate(rows)]
    return spark.createDataFrame(table, "record_id long, " + ", ".join(f"`{c}` string" for c in TEXT))


def test_values_are_never_part_of_the_question(spark):
    rows = spark.createDataFrame([("it's; DROP VIEW x --",), ("b",)], "name string")
    for view in (rows, rows.limit(0)):  # the second call replaces the view
        found = sql_view(view, "asked", "SELECT name FROM asked WHERE name = :name", {"name": "it's; DROP VIEW x --"})
        assert found.count() == (1 if view is rows else 0)


def test_campaigns_end_after_a_long_pause(spark):
    days = ["19680101", "19680115", "19680115", "19680130", "19680231", None]
    rows = [{C.MISSION_DATE: d, C.LATITUDE: "10.05", C.LONGITUDE: "-0.01", C.WEAPON_COUNT: "2", C.WEAPON_UNIT_WEIGHT: w}
            for d, w in zip(days, ["5", "x", "1", None, "1", "1"])]
    found = target_campaigns(_missions(spark, rows)).orderBy("first_day").collect()
    assert [(r.cell_lat, r.cell_lon, str(r.first_day), str(r.last_day), r.n_days, r.n_missions, r.total_weight) for r in found] == [
        (100, -1, "1968-01-01", "1968-01-15", 2, 3, 12.0), (100, -1, "1968-01-30", "1968-01-30", 1, 1, None)]


def _cut(points, limit, level=0, row=0, col=0, south=-90.0, west=-180.0):
    if not points:
        return {}
    if len(points) <= limit or len(set(points)) == 1:
        return {(level, row, col): len(points)}
    high, wide = 180 / 2 ** (level + 1), 360 / 2 ** (level + 1)
    found = {}
    for up, right in itertools.product((0, 1), repeat=2):
        own = [p for p in points if (p[0] >= south + high) == up and (p[1] >= west + wide) == right]
        found |= _cut(own, limit, level + 1, 2 * row + up, 2 * col + right, south + up * high, west + right * wide)
    return found


def _best_division(series):
    n = len(series)
    noise = np.mean(np.diff(series) ** 2) / 2 if n > 1 else 0
    found = []
    for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
        parts = np.split(np.array(series), cuts)
        found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * math.log(n) * noise * len(parts), 6), len(parts), [0, *cuts]))
    return min(found)[2]


def test_phases_equal_the_best_of_all_divisions():
    rng = random.Random(4)
    for _ in range(150):
        series = [rng.choice([0, 1, 2]) + rng.choice([0, 50]) * (i > 5) for i in range(rng.randrange(1, 11))]
        assert phases.phase_starts(np.array(series, float)) == _best_division(series)
    assert phases.phase_starts(np.full(50, 0.1)) == [0]


def test_months_without_missions_deliver_nothing(spark):
    rows = [{C.MISSION_DATE: d, C.COUNTRY: c, C.WEAPON_COUNT: "1", C.WEAPON_UNIT_WEIGHT: w}
            for d, c, w in [("19680105", None, "6"), ("19680320", None, "n/a"), ("19681332", None, "5"), ("19700101", "A", "7")]]
    found = {r[0]: (str(r.first_month), str(r.last_month), r.mean_weight) for r in phases.delivery_phases(_missions(spark, rows)).collect()}
    assert found == {None: ("1968-01-01", "1968-03-01", 2.0), "A": ("1970-01-01", "1970-01-01", 7.0)}


def _on_sphere(points):
    lat, lon = np.radians(np.array(points, float)).T
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1)


def _areas(points, radius_km, least):
    """Area of each dense point and members of each area, from all distances."""
    at = _on_sphere(points)
    near = 2 * 6371 * np.arcsin(np.minimum(np.linalg.norm(at[:, None] - at[None], axis=2) / 2, 1)) <= radius_km
    dense = near.sum(1) >= least
    found, seen = {}, set()
    for first in np.flatnonzero(dense).tolist():
        if first not in seen:
            own, new = set(), {first}
            while new:
                own |= new
                new = {int(j) for i in new for j in np.flatnonzero(near[i] & dense)} - own
            seen |= own
            found[first] = {(int(j), bool(dense[j])) for j in np.flatnonzero(near[sorted(own)].any(0))}
    return found


@pytest.mark.parametrize("least, radius_km", [(6, 2.0), (1, 0.5), (40, 3.0)])
def test_areas_equal_all_distances(spark, least, radius_km):
    rng = random.Random(least)
    points = [(rng.gauss(16, 0.06), rng.gauss(107, 0.06)) for _ in range(700)] + [(16.2, 107.3)] * 50
    points += [(rng.uniform(-0.02, 0.02), (180 + rng.uniform(-0.03, 0.03) + 180) % 360 - 180) for _ in range(60)]  # across the date line
    points += [(90 - abs(rng.gauss(0, 0.01)), rng.uniform(-180, 180)) for _ in range(60)]
    for gap in (0.999, 1.001):  # crowded lines just within and just beyond the radius of each other
        wide = math.degrees(radius_km * gap / 6371)
        points += [(-30 + 10 * gap + side * wide, 20 + step * 1e-5) for side in (0, 1) for step in range(60)]
    rows = [(i, float(a), float(b), 1.5) for i, (a, b) in enumerate(points)] + [(-1, None, 5.0, 1.0)]
    missions = spark.createDataFrame(rows, "record_id long, latitude double, longitude double, raw_weight double")
    members = areas.missions_in_areas(missions, radius_km, least)
    found = {}
    for row in members.collect():
        found.setdefault(row.area_id, []).append((row.record_id, row.is_dense))
    expected = _areas(points, radius_km, least)
    assert {area: sorted(own) for area, own in found.items()} == {area: sorted(own) for area, own in expected.items()}
    assert len(expected) >= 4
    if least == 6:
        for row in areas.area_summary(members).collect():
            own = expected[row.area_id]
            assert (row.latitude, row.longitude) == tuple(points[row.area_id])
            assert (row.n_dense, row.n_missions, row.total_weight) == (sum(d for _, d in own), len(own), 1.5 * len(own))


def test_long_chains_are_joined_in_few_rounds(spark):
    class Counting(Workspace):
        saved = 0

        def save(self, frame):
            self.saved += 1
            return super().save(frame)

    work, steps = Counting(spark, "chains"), 600
    chains = [(start + i, start + i + 1) for start in (0, 1000) for i in range(steps)]
    found = {r.node: r.component for r in joined_regions(spark.createDataFrame(chains, "a long, b long"), work).collect()}
    assert len(found) == 2 * (steps + 1) and len({found[i] for i in range(steps + 1)}) == 1
    assert {found[1000 + i] for i in range(steps + 1)} == {found[1000]} != {found[0]}
    assert work.saved < 3 * 25


def test_no_missions_make_no_areas(spark):
    none = spark.createDataFrame([(1, None, None, 1.0)], "record_id long, latitude double, longitude double, raw_weight double")
    assert areas.missions_in_areas(none).count() == 0
