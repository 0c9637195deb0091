"""Demand and occupancy aggregates over clean departures.

Every aggregate here groups on a low-cardinality key (route, hour, weekday,
month, class), so Spark's partial aggregation collapses each map task to a few
hundred rows before the shuffle; a hot route costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions import sqltext as sqlf
from railyard.functions.calendar import DAY_NAMES, month_name
from railyard.functions.numeric import rounded_mean, to_units
from railyard.operators.ingest import with_clean


def _mean1(col: str, value_decimals: int = 0):
    """Exact mean of ``col`` rounded half to even to one decimal."""
    c = F.col(col)
    return rounded_mean(F.sum(to_units(c, value_decimals)), F.count(c), value_decimals, 1)


def route_summary_aggs() -> list:
    """The route summary's aggregate columns, for use in any grouping."""
    return [
        _mean1("passenger_count").alias("avg_passengers"),
        _mean1("occupancy_pct", 1).alias("avg_occupancy"),
        _mean1("num_coaches").alias("avg_coaches"),
        _mean1("delay_minutes").alias("avg_delay"),
        F.count(F.lit(1)).alias("total_trains"),
        _mean1("on_time").alias("on_time_rate"),
    ]


def route_summary(dep: DataFrame) -> DataFrame:
    """Per route: rounded means of passengers, occupancy, coaches and delay; trains; on-time share."""
    return dep.groupBy("route_id").agg(*route_summary_aggs())


def route_summary_sql(source: str = "clean") -> str:
    """Reference SQL body of the route summary over the relation ``source``."""
    return f"""
SELECT route_id,
       {sqlf.rounded_mean('passenger_count', 0, 1)} AS avg_passengers,
       {sqlf.rounded_mean('occupancy_pct', 1, 1)} AS avg_occupancy,
       {sqlf.rounded_mean('num_coaches', 0, 1)} AS avg_coaches,
       {sqlf.rounded_mean('delay_minutes', 0, 1)} AS avg_delay,
       count(*) AS total_trains,
       {sqlf.rounded_mean('on_time', 0, 1)} AS on_time_rate
FROM {source} GROUP BY route_id
"""


ROUTE_SUMMARY_SQL = with_clean(route_summary_sql())

TRAILING_BOUNDS_CTE = """bounds AS (SELECT min(date) AS first_, max(date) AS last_ FROM clean),
windowed AS (SELECT c.* FROM clean c, bounds b WHERE c.date >= greatest(b.first_, b.last_ - 60) AND c.date <= b.last_)"""

DEFAULT_ROUTE_HEALTH_SQL = with_clean(f"WITH {TRAILING_BOUNDS_CTE}\n{route_summary_sql('windowed')}")


def dataset_profile(dep: DataFrame) -> DataFrame:
    """Row count and first and last departure date."""
    return dep.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


DATASET_PROFILE_SQL = with_clean(
    "SELECT count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM clean"
)

# Targets the overview compares against: mean occupancy and on-time percentage.
OCCUPANCY_TARGET = 78.0
ON_TIME_TARGET = 85.0


def overview_kpis(dep: DataFrame) -> DataFrame:
    """Headline figures in one pass, with gaps to the occupancy and on-time targets."""
    kpis = dep.agg(
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("total_passengers"),
        F.avg("occupancy_pct").alias("avg_occupancy"),
        F.avg("delay_minutes").alias("avg_delay"),
        (F.avg("on_time") * 100).alias("on_time_pct"),
        F.count(F.lit(1)).alias("departures"),
    )
    return kpis.withColumns({
        "occupancy_delta": F.col("avg_occupancy") - OCCUPANCY_TARGET,
        "on_time_delta": F.col("on_time_pct") - ON_TIME_TARGET,
    })


OVERVIEW_KPIS_SQL = with_clean("""
SELECT CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS total_passengers,
       avg(occupancy_pct) AS avg_occupancy, avg(delay_minutes) AS avg_delay,
       avg(on_time) * 100 AS on_time_pct, count(*) AS departures,
       avg(occupancy_pct) - 78 AS occupancy_delta, avg(on_time) * 100 - 85 AS on_time_delta
FROM clean
""")


def hourly_demand(dep: DataFrame, route_id: str | None = None) -> DataFrame:
    """Mean passengers per departure hour, optionally for one route."""
    if route_id is not None:
        dep = dep.where(F.col("route_id") == route_id.strip().upper())
    return dep.groupBy("departure_hour").agg(F.avg("passenger_count").alias("avg_passengers"))


HOURLY_DEMAND_SQL = with_clean(
    "SELECT departure_hour, avg(passenger_count) AS avg_passengers FROM clean GROUP BY departure_hour"
)


def demand_percentile(dep: DataFrame, q: float = 0.9) -> DataFrame:
    """Exact, linearly interpolated ``q`` quantile of passengers per departure."""
    return dep.agg(F.percentile("passenger_count", F.lit(q)).alias("value")).select(
        F.lit(float(q)).alias("q"), "value"
    )


DEMAND_PERCENTILE_SQL = with_clean(
    "SELECT 0.9::DOUBLE AS q, quantile_cont(passenger_count, 0.9) AS value FROM clean"
)


def weekday_spine(spark) -> DataFrame:
    """The seven weekdays with their index, Monday = 0."""
    return spark.createDataFrame(list(enumerate(DAY_NAMES)), "day_index int, day_of_week string")


def weekly_demand(dep: DataFrame) -> DataFrame:
    """Mean passengers per weekday: always seven rows, Monday first, null for absent days."""
    means = dep.groupBy("day_of_week").agg(F.avg("passenger_count").alias("avg_passengers"))
    spine = F.broadcast(weekday_spine(dep.sparkSession))
    return spine.join(means, "day_of_week", "left").select("day_index", "day_of_week", "avg_passengers")


WEEKLY_DEMAND_SQL = with_clean(f"""
, days(day_index, day_of_week) AS (VALUES {', '.join(f"({i}, '{d}')" for i, d in enumerate(DAY_NAMES))})
SELECT d.day_index, d.day_of_week, avg(c.passenger_count) AS avg_passengers
FROM days d LEFT JOIN clean c ON c.day_of_week = d.day_of_week
GROUP BY d.day_index, d.day_of_week
""".replace("\n, days", "WITH days", 1))


def monthly_demand(dep: DataFrame) -> DataFrame:
    """Mean passengers per calendar month number, years pooled, with short month names."""
    return dep.groupBy("month").agg(F.avg("passenger_count").alias("avg_passengers")).select(
        "month", month_name(F.col("month")).alias("month_name"), "avg_passengers"
    )


MONTHLY_DEMAND_SQL = with_clean(
    "SELECT month, CASE WHEN month BETWEEN 1 AND 12 THEN "
    "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] END AS month_name, "
    "avg(passenger_count) AS avg_passengers FROM clean GROUP BY month"
)


def route_demand_share(dep: DataFrame) -> DataFrame:
    """Each route's share of the sum of the routes' rounded mean passengers."""
    summary = route_summary(dep).select("route_id", "avg_passengers")
    total = F.sum("avg_passengers").over(Window.partitionBy())
    return summary.withColumn(
        "share", F.when(F.col("avg_passengers").isNotNull(), F.try_divide(F.col("avg_passengers"), F.nullif(total, F.lit(0.0))))
    )


ROUTE_DEMAND_SHARE_SQL = with_clean(f"""
WITH rs AS ({route_summary_sql()})
SELECT route_id, avg_passengers,
       CASE WHEN avg_passengers IS NOT NULL AND sum(avg_passengers) OVER () <> 0
            THEN avg_passengers / sum(avg_passengers) OVER () END AS share
FROM rs
""")


def class_occupancy(dep: DataFrame) -> DataFrame:
    """Mean occupancy per coach class; rows without a class are dropped."""
    return dep.where(F.col("coach_class").isNotNull()).groupBy("coach_class").agg(
        F.avg("occupancy_pct").alias("avg_occupancy")
    )


CLASS_OCCUPANCY_SQL = with_clean(
    "SELECT coach_class, avg(occupancy_pct) AS avg_occupancy FROM clean "
    "WHERE coach_class IS NOT NULL GROUP BY coach_class"
)


def demand_heatmap(dep: DataFrame) -> DataFrame:
    """Hour x weekday mean passengers, rounded half to even to whole numbers.

    One aggregation pass computes a sum and count per weekday for each hour, so
    the pivot needs no extra job to discover its columns and no second shuffle.
    """
    aggs = []
    for day in DAY_NAMES:
        p = F.when(F.col("day_of_week") == day, F.col("passenger_count"))
        aggs.append(rounded_mean(F.sum(p.cast("long")), F.count(p), 0, 0).alias(day))
    return dep.groupBy("departure_hour").agg(*aggs)


DEMAND_HEATMAP_SQL = with_clean(
    "SELECT departure_hour, "
    + ", ".join(
        f"{sqlf.rounded_mean(f'CASE WHEN day_of_week = {chr(39)}{d}{chr(39)} THEN passenger_count END', 0, 0)} AS {d}"
        for d in DAY_NAMES
    )
    + " FROM clean GROUP BY departure_hour"
)


def holiday_hourly_demand(dep: DataFrame) -> DataFrame:
    """Mean passengers per (Holiday or Weekday, hour); weekends count as Weekday."""
    day_type = F.when(F.col("is_holiday") == 1, "Holiday").otherwise("Weekday")
    return dep.groupBy(day_type.alias("day_type"), "departure_hour").agg(
        F.avg("passenger_count").alias("avg_passengers")
    )


HOLIDAY_HOURLY_DEMAND_SQL = with_clean(
    "SELECT CASE WHEN is_holiday = 1 THEN 'Holiday' ELSE 'Weekday' END AS day_type, departure_hour, "
    "avg(passenger_count) AS avg_passengers FROM clean GROUP BY ALL"
)


def holiday_uplift(dep: DataFrame) -> DataFrame:
    """Mean occupancy on holidays and on other days, and their difference, in one pass."""
    occ = F.col("occupancy_pct")
    return dep.agg(
        F.avg(F.when(F.col("is_holiday") == 1, occ)).alias("holiday_occ"),
        F.avg(F.when(F.col("is_holiday") == 0, occ)).alias("normal_occ"),
    ).withColumn("uplift", F.col("holiday_occ") - F.col("normal_occ"))


HOLIDAY_UPLIFT_SQL = with_clean("""
SELECT avg(CASE WHEN is_holiday = 1 THEN occupancy_pct END) AS holiday_occ,
       avg(CASE WHEN is_holiday = 0 THEN occupancy_pct END) AS normal_occ,
       avg(CASE WHEN is_holiday = 1 THEN occupancy_pct END)
         - avg(CASE WHEN is_holiday = 0 THEN occupancy_pct END) AS uplift
FROM clean
""")

# Relative accuracy passed to percentile_approx: its rank error is at most
# n / accuracy, well inside the 1% the approximate report promises.
APPROX_ACCURACY = 10_000


def approx_demand_percentile(dep: DataFrame, qs: tuple[float, ...] = (0.5, 0.9),
                             accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Approximate quantiles of passengers per departure for every route.

    ``percentile_approx`` keeps a bounded-size sketch per route and merges
    partial sketches across tasks, so a hot route never gathers its rows.
    """
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    sketch = dep.where(F.col("passenger_count").isNotNull()).groupBy("route_id").agg(
        F.percentile_approx("passenger_count", qarr, accuracy).alias("__values")
    )
    pairs = F.arrays_zip(qarr.alias("q"), F.col("__values").alias("value"))
    return sketch.select("route_id", F.explode(pairs).alias("__p")).select(
        "route_id", F.col("__p.q").alias("q"), F.col("__p.value").cast("int").alias("value")
    )
