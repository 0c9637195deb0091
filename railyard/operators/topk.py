"""Newest departures, per-route history and a repeatable sample.

The global orderings here end in a limit, which Spark plans as a per-task
top-k merged once (TakeOrderedAndProject): no full sort of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.operators.ingest import with_clean
from railyard.schema import DEPARTURE_COLUMNS

DISPLAY_COLUMNS = ["train_id", "route_id", "date", "departure_time", "num_coaches", "passenger_count",
                   "occupancy_pct", "delay_minutes", "is_holiday", "platform_number"]


def latest_departures(dep: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest departures by date (then train_id, both descending), ranked."""
    top = dep.select(*DISPLAY_COLUMNS).orderBy(F.col("date").desc(), F.col("train_id").desc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("date").desc(), F.col("train_id").desc()))
    return top.withColumn("rank", rank)


LATEST_DEPARTURES_SQL = with_clean(
    f"SELECT {', '.join(DISPLAY_COLUMNS)}, CAST(row_number() OVER (ORDER BY date DESC, train_id DESC) AS INTEGER) AS rank "
    "FROM clean ORDER BY date DESC, train_id DESC LIMIT 50"
)


def route_history(dep: DataFrame, route_id: str | None = None, n: int = 14) -> DataFrame:
    """Daily mean passengers for each route's ``n`` latest dates that have departures.

    Rows are first reduced to one per (route, date); the ranking window then
    runs per route over those daily rows only.
    """
    if route_id is not None:
        dep = dep.where(F.col("route_id") == route_id.strip().upper())
    daily = dep.groupBy("route_id", "date").agg(F.avg("passenger_count").alias("avg_passengers"))
    back = F.row_number().over(Window.partitionBy("route_id").orderBy(F.col("date").desc()))
    return daily.withColumn("days_back", back).where(F.col("days_back") <= n)


ROUTE_HISTORY_SQL = with_clean("""
SELECT * FROM (
  SELECT route_id, date, avg(passenger_count) AS avg_passengers,
         CAST(row_number() OVER (PARTITION BY route_id ORDER BY date DESC) AS INTEGER) AS days_back
  FROM clean GROUP BY route_id, date) WHERE days_back <= 14
""")


def seeded_hash(seed: int, key: Column) -> Column:
    """Lower-case hex MD5 of ``seed:key``: a row's position depends on nothing else."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def sample_departures(dep: DataFrame, n: int = 500, seed: int = 1) -> DataFrame:
    """A repeatable sample of ``min(n, rows)`` departures, independent of partitioning."""
    h = seeded_hash(seed, F.col("train_id"))
    top = dep.select(*DEPARTURE_COLUMNS).withColumn("__h", h).orderBy("__h", "train_id").limit(n)
    return top.withColumn("sample_rank", F.row_number().over(Window.orderBy("__h", "train_id"))).drop("__h")


SAMPLE_DEPARTURES_SQL = with_clean(
    "SELECT *, CAST(row_number() OVER (ORDER BY md5('1:' || CAST(train_id AS VARCHAR)), train_id) AS INTEGER) AS sample_rank "
    "FROM clean ORDER BY md5('1:' || CAST(train_id AS VARCHAR)), train_id LIMIT 500"
)
