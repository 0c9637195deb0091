"""Lasting shifts of a route's demand, by cumulative sums.

A route's demand on a date is measured against the median route of that date,
which takes season, weekends and holidays out.  The running sum of a series'
distance from its mean strays furthest where its level changes.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The running sum of a series without a shift strays further than this times its spread in 1 % of cases.
STRAY = 1.63


def relative_demand(dep: DataFrame) -> DataFrame:
    """Each route's mean passengers per date over the median of all routes' means on that date."""
    daily = dep.where("passenger_count IS NOT NULL").groupBy("route_id", "date").agg(F.avg("passenger_count").alias("mean"))
    typical = daily.groupBy("date").agg(F.median("mean").alias("typical")).where("typical != 0")
    return daily.join(typical, "date").select("route_id", "date", (F.col("mean") / F.col("typical")).alias("value"))


def periods(values: list[float]) -> list[tuple[int, int]]:
    """Cut a series where its level shifts, each part again, and return the parts as (start, end)."""
    found, open_parts = [], [(0, len(values))]
    while open_parts:
        start, end = open_parts.pop()
        part = values[start:end]
        mean = math.fsum(part) / len(part)
        spread = math.sqrt(math.fsum((v - mean) ** 2 for v in part) / len(part))
        strayed, total = [], 0.0
        for v in part[:-1]:
            total += v - mean
            strayed.append(abs(total))
        # Equal values differ by rounding alone.
        if strayed and spread > 1e-9 * abs(mean) and max(strayed) > STRAY * spread * math.sqrt(len(part)):
            cut = start + strayed.index(max(strayed)) + 1
            open_parts += [(cut, end), (start, cut)]
        else:
            found.append((start, end))
    return found


def demand_shifts(dep: DataFrame) -> DataFrame:
    """One row per route and period between shifts: its first and last date, number of dates and mean level.

    ``dep`` is clean departures.  A route's group holds one value per date.
    """

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date", ignore_index=True)
        values = series["value"].tolist()
        rows = [(series["route_id"][0], series["date"][a], series["date"][b - 1], b - a, math.fsum(values[a:b]) / (b - a))
                for a, b in periods(values)]
        return pd.DataFrame(rows, columns=["route_id", "start_date", "end_date", "dates", "level"])

    return relative_demand(dep).groupBy("route_id").applyInPandas(
        cut, "route_id string, start_date date, end_date date, dates long, level double")
