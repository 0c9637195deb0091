"""Row-level enrichment: calendar, occupancy, punctuality, routes and holidays.

All of it is narrow projection plus broadcast joins to the small dimensions,
so it pipelines inside the scan's stage without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.functions import calendar as cal
from railyard.functions.joins import broadcast_if_small
from railyard.functions.levels import demand_level as _demand_level
from railyard.functions.levels import occupancy_status as _occupancy_status
from railyard.functions.numeric import rounded_ratio
from railyard.functions import sqltext as sqlf
from railyard.operators.ingest import _route_sql, normalise_route, with_clean

# Distance assumed for a route that is unknown or has no distance.
DEFAULT_DISTANCE_KM = 800

# Demand factors of the expected-demand formula: the hour multiplier used when
# an hour has no profile row, and the weekend, holiday, April-June and
# October-November multipliers.
UNLISTED_HOUR_MULTIPLIER = 0.8
WEEKEND_FACTOR = 1.25
HOLIDAY_FACTOR = 1.45
SPRING_FACTOR = 1.15
AUTUMN_FACTOR = 1.30

SEATS_PER_COACH = 60


def with_calendar(df: DataFrame, date_col: str = "service_date", time_col: str = "departure_time") -> DataFrame:
    """Add ``day_of_week``, ``weekday_num``, ``month``, ``is_weekend`` and ``departure_hour``."""
    d = F.col(date_col)
    return df.withColumns({
        "day_of_week": cal.day_name(d),
        "weekday_num": cal.weekday_num(d),
        "month": F.month(d),
        "is_weekend": cal.is_weekend(d),
        "departure_hour": cal.hour_of(F.col(time_col)),
    })


def occupancy_pct(passengers, capacity):
    """passengers / capacity x 100, exactly rounded half to even to one decimal; 0.0 at zero capacity."""
    return (
        F.when(passengers.isNull() | capacity.isNull(), F.lit(None).cast("double"))
        .when(capacity == 0, F.lit(0.0))
        .otherwise(rounded_ratio(passengers.cast("long") * 100, capacity, 1))
    )


def with_occupancy(dep: DataFrame, seats: int = SEATS_PER_COACH) -> DataFrame:
    """Recompute ``seat_capacity`` and ``occupancy_pct`` from coaches and passengers."""
    capacity = F.col("num_coaches") * F.lit(seats)
    return dep.withColumn("seat_capacity", capacity).withColumn(
        "occupancy_pct", occupancy_pct(F.col("passenger_count"), F.col("seat_capacity"))
    )


def with_punctuality(dep: DataFrame, threshold: int = 5) -> DataFrame:
    """``on_time`` = no delay at all; ``delayed`` = more than ``threshold`` minutes late."""
    delay = F.col("delay_minutes")
    return dep.withColumns({
        "on_time": (delay == 0).cast("int"),
        "delayed": (delay > threshold).cast("int"),
    })


def with_demand_level(dep: DataFrame, pct_col: str = "occupancy_pct") -> DataFrame:
    """Tag occupancy as LOW, MEDIUM, HIGH or CRITICAL demand."""
    return dep.withColumn("demand_level", _demand_level(F.col(pct_col)))


def with_occupancy_status(dep: DataFrame, pct_col: str = "occupancy_pct") -> DataFrame:
    """Tag occupancy as green, amber or red."""
    return dep.withColumn("status", _occupancy_status(F.col(pct_col)))


def route_names(routes: DataFrame) -> DataFrame:
    """Route dimension keyed by normalised id with display name ``source → destination``."""
    return routes.select(
        normalise_route(F.col("route_id")).alias("route_id"),
        F.col("source").alias("__source"),
        F.col("destination").alias("__destination"),
        F.col("distance_km").alias("__distance"),
        F.col("base_demand").alias("__base_demand"),
        F.concat_ws(" → ", "source", "destination").alias("__name"),
    ).dropDuplicates(["route_id"])


def with_route(df: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach route name, source, destination and distance, with fallbacks for unknown routes.

    Unknown routes are named by their id and get the default distance.
    """
    dim = broadcast_if_small(route_names(routes))
    joined = df.drop("route_name", "source", "destination", "distance_km").join(dim, "route_id", "left")
    return joined.withColumns({
        "route_name": F.coalesce(F.col("__name"), F.col("route_id")),
        "source": F.col("__source"),
        "destination": F.col("__destination"),
        "distance_km": F.coalesce(F.col("__distance"), F.lit(DEFAULT_DISTANCE_KM)),
    }).drop("__name", "__source", "__destination", "__distance", "__base_demand")


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    """Distinct holiday dates; a date listed under two names counts once."""
    return holidays.select(F.col("holiday_date").alias("__holiday")).where(F.col("__holiday").isNotNull()).distinct()


def with_holiday(df: DataFrame, holidays: DataFrame, date_col: str = "date") -> DataFrame:
    """``is_holiday`` = 1 when the date is in the holiday calendar, else 0."""
    cal_df = broadcast_if_small(holiday_calendar(holidays))
    joined = df.join(cal_df, F.col(date_col) == F.col("__holiday"), "left")
    return joined.withColumn("is_holiday", F.col("__holiday").isNotNull().cast("int")).drop("__holiday")


def expected_demand(timetable: DataFrame, routes: DataFrame, hour_profile: DataFrame,
                    holidays: DataFrame) -> DataFrame:
    """Noise-free expected passengers and occupancy of each planned service.

    factor = hour multiplier x weekend x holiday x April-June x October-November
    factors, each applied only when its condition holds; demand = base x factor,
    truncated and floored at 0.
    """
    dim = broadcast_if_small(route_names(routes).select("route_id", "__base_demand"))
    profile = broadcast_if_small(hour_profile.select(F.col("hour").alias("__hour"), F.col("multiplier").alias("__mult")))
    svc = timetable.withColumn("route_id", normalise_route(F.col("route_id")))
    svc = with_holiday(svc, holidays, "service_date")
    svc = svc.join(dim, "route_id", "left").join(profile, F.col("departure_hour") == F.col("__hour"), "left")
    d = F.col("service_date")
    month = F.month(d)
    # The factor is built first, left to right in double precision, and then applied to the base.
    factor = F.coalesce(F.col("__mult"), F.lit(UNLISTED_HOUR_MULTIPLIER))
    factor = factor * F.when(cal.is_weekend(d) == 1, WEEKEND_FACTOR).otherwise(1.0)
    factor = factor * F.when(F.col("is_holiday") == 1, HOLIDAY_FACTOR).otherwise(1.0)
    factor = factor * F.when(month.between(4, 6), SPRING_FACTOR).otherwise(1.0)
    factor = factor * F.when(month.between(10, 11), AUTUMN_FACTOR).otherwise(1.0)
    raw = F.col("__base_demand").cast("double") * factor
    demand = F.greatest(F.lit(0).cast("long"), raw.cast("long"))
    demand = F.when(F.col("__base_demand").isNotNull(), demand)
    capacity = F.col("num_coaches").cast("long") * SEATS_PER_COACH
    return svc.select(
        "service_id", "route_id",
        demand.alias("expected_demand"),
        capacity.alias("__capacity"),
    ).select(
        "service_id", "route_id", "expected_demand",
        occupancy_pct(F.col("expected_demand"), F.col("__capacity")).alias("expected_occupancy"),
    )


# Reference SQL (DuckDB) for the enrichment jobs.
WITH_CALENDAR_SQL = """
SELECT service_id, dayname(service_date) AS day_of_week, CAST(isodow(service_date) - 1 AS INTEGER) AS weekday_num,
       CAST(month(service_date) AS INTEGER) AS month,
       CASE WHEN isodow(service_date) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       TRY_CAST(split_part(departure_time, ':', 1) AS INTEGER) AS departure_hour
FROM timetable
"""


def _occupancy_sql(passengers: str, capacity: str) -> str:
    return (f"CASE WHEN {passengers} IS NULL OR {capacity} IS NULL THEN NULL WHEN {capacity} = 0 THEN 0.0 "
            f"ELSE {sqlf.rounded_ratio(f'{passengers} * 100', capacity, 1)} END")


WITH_OCCUPANCY_SQL = with_clean(
    f"SELECT train_id, num_coaches * 60 AS seat_capacity, {_occupancy_sql('passenger_count', 'num_coaches * 60')} "
    "AS occupancy_pct FROM clean"
)

WITH_PUNCTUALITY_SQL = with_clean(
    "SELECT train_id, CAST(delay_minutes = 0 AS INTEGER) AS on_time, CAST(delay_minutes > 5 AS INTEGER) AS delayed "
    "FROM clean"
)

DEMAND_LEVEL_SQL = with_clean(
    "SELECT train_id, occupancy_pct, CASE WHEN occupancy_pct IS NULL THEN NULL WHEN occupancy_pct >= 95 THEN 'CRITICAL' "
    "WHEN occupancy_pct >= 80 THEN 'HIGH' WHEN occupancy_pct >= 60 THEN 'MEDIUM' ELSE 'LOW' END AS demand_level FROM clean"
)

OCCUPANCY_STATUS_SQL = with_clean(
    "SELECT train_id, occupancy_pct, CASE WHEN occupancy_pct IS NULL THEN NULL WHEN occupancy_pct >= 95 THEN 'red' "
    "WHEN occupancy_pct >= 80 THEN 'amber' ELSE 'green' END AS status FROM clean"
)

_ROUTES_SQL = f"(SELECT {_route_sql('route_id')} AS rid, source, destination, distance_km, base_demand FROM routes)"

WITH_ROUTE_SQL = with_clean(f"""
SELECT c.train_id, c.route_id, coalesce(r.source || ' → ' || r.destination, c.route_id) AS route_name,
       r.source, r.destination, coalesce(r.distance_km, 800) AS distance_km
FROM clean c LEFT JOIN {_ROUTES_SQL} r ON r.rid = c.route_id
""")

WITH_HOLIDAY_SQL = with_clean(
    "SELECT train_id, date, CASE WHEN date IN (SELECT holiday_date FROM holidays WHERE holiday_date IS NOT NULL) "
    "THEN 1 ELSE 0 END AS is_holiday FROM clean"
)

EXPECTED_DEMAND_SQL = f"""
WITH s AS (
  SELECT t.service_id, {_route_sql('t.route_id')} AS route_id, t.service_date, t.num_coaches, r.base_demand,
         CAST(r.base_demand AS DOUBLE) * (coalesce(p.multiplier, 0.8::DOUBLE)
           * CASE WHEN isodow(t.service_date) >= 6 THEN 1.25::DOUBLE ELSE 1.0::DOUBLE END
           * CASE WHEN t.service_date IN (SELECT holiday_date FROM holidays) THEN 1.45::DOUBLE ELSE 1.0::DOUBLE END
           * CASE WHEN month(t.service_date) BETWEEN 4 AND 6 THEN 1.15::DOUBLE ELSE 1.0::DOUBLE END
           * CASE WHEN month(t.service_date) BETWEEN 10 AND 11 THEN 1.30::DOUBLE ELSE 1.0::DOUBLE END) AS raw
  FROM timetable t LEFT JOIN {_ROUTES_SQL} r ON r.rid = {_route_sql('t.route_id')}
  LEFT JOIN hour_profile p ON p.hour = t.departure_hour
), d AS (
  SELECT service_id, route_id, num_coaches,
         CASE WHEN base_demand IS NOT NULL THEN greatest(0, CAST(trunc(raw) AS BIGINT)) END AS expected_demand FROM s
)
SELECT service_id, route_id, expected_demand,
       {_occupancy_sql('expected_demand', 'CAST(num_coaches AS BIGINT) * 60')} AS expected_occupancy
FROM d
"""
