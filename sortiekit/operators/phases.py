"""Phases of steady monthly delivery, country by country."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortiekit import columns as C
from sortiekit.functions.dates import mission_date
from sortiekit.functions.numbers import raw_weight

PENALTY = 3.0
"""What a phase costs, in units of the monthly noise times the logarithm of the number of months."""

_ROUNDING = 1e-10


def phase_starts(series: np.ndarray) -> list[int]:
    """First months of the division of a series with the least squared differences from phase means plus penalties.

    Of equally good divisions, the one with the fewest phases wins, then the one
    with the earliest cuts.
    """
    n = len(series)
    steps = np.diff(series)
    penalty = PENALTY * np.log(n) * (steps @ steps / len(steps) / 2 if n > 1 else 0.0)
    level = series - series.mean()
    sums, squares = np.append(0.0, np.cumsum(level)), np.append(0.0, np.cumsum(level**2))
    close = _ROUNDING * (squares[-1] + penalty)
    cost, phases, ends = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for first in range(n - 1, -1, -1):
        after = np.arange(first + 1, n + 1)
        spread = squares[after] - squares[first] - (sums[after] - sums[first]) ** 2 / (after - first)
        total = np.maximum(spread, 0.0) + penalty + cost[after]
        best = after[total <= total.min() + close]
        end = best[np.argmin(phases[best])]
        cost[first], phases[first], ends[first] = total[end - first - 1], phases[end] + 1, end
    starts, first = [], 0
    while first < n:
        starts.append(first)
        first = int(ends[first])
    return starts


def delivery_phases(missions: DataFrame, country: str = C.COUNTRY) -> DataFrame:
    """Per country, its phases: ``first_month``, ``last_month`` and ``mean_weight`` a month.

    ``missions`` has each record once; those without a valid date don't count.
    Months without missions or readable weights deliver nothing.  Missions are
    summed by month first, so a task sees a country's months, never its missions.
    """
    month = F.trunc(mission_date(C.MISSION_DATE), "month")
    weight = F.coalesce(raw_weight(C.WEAPON_COUNT, C.WEAPON_UNIT_WEIGHT), F.lit(0.0))
    months = missions.groupBy(F.col(country).alias("country"), month.alias("month")).agg(F.sum(weight).alias("weight")).where("month is not null")

    def divided(own: pd.DataFrame) -> pd.DataFrame:
        numbers = np.array([12 * day.year + day.month - 1 for day in own["month"]])
        series = np.zeros(numbers.max() - numbers.min() + 1)
        series[numbers - numbers.min()] = own["weight"]
        starts = phase_starts(series)
        day = lambda at: datetime.date((numbers.min() + at) // 12, (numbers.min() + at) % 12 + 1, 1)
        rows = [(own["country"].iloc[0], day(a), day(b - 1), series[a:b].mean()) for a, b in zip(starts, [*starts[1:], len(series)])]
        return pd.DataFrame(rows, columns=["country", "first_month", "last_month", "mean_weight"])

    found = months.groupBy("country").applyInPandas(divided, "country string, first_month date, last_month date, mean_weight double")
    return found.withColumnRenamed("country", country)
