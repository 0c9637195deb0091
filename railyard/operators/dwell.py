"""Dwell times: how long trains stand at a platform, and how full the platform is.

A stay occupies its platform from arrival up to, but not including, departure.
Stays are cut at midnight and turned into arrivals (+1) and departures (-1),
which are summed per instant before anything is sorted.  However many trains a
platform sees, a day has only so many instants, so the running count of
trains never needs more than a day's instants in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_stops(stops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the platform log into (valid stays, rejected rows with a ``reason``); copies of a row count once."""
    reason = (
        F.when(F.col("platform_number").isNull(), "missing_platform")
        .when(F.col("arrived_at").isNull(), "missing_arrival")
        .when(F.col("departed_at").isNull(), "missing_departure")
        .when(F.col("departed_at") <= F.col("arrived_at"), "not_after_arrival")
    )
    marked = stops.withColumn("reason", reason)
    return (marked.where("reason IS NULL").drop("reason").distinct(),
            marked.where("reason IS NOT NULL").distinct())


def platform_dwell(stays: DataFrame) -> DataFrame:
    """Per date and platform: stays, their mean length, minutes occupied and most trains at once.

    A stay belongs to every date that it touches, with its full length in the
    mean.  Expects the valid stays of :func:`split_stops`.
    """
    minutes = F.expr("timestampdiff(MICROSECOND, arrived_at, departed_at)")
    last = F.to_date(F.col("departed_at") - F.expr("INTERVAL '0.000001' SECOND"))
    days = stays.select("platform_number", "arrived_at", "departed_at", minutes.alias("length"),
                        F.explode(F.sequence(F.to_date("arrived_at"), last)).alias("date"))
    midnight = F.col("date").cast("timestamp_ntz")
    begin = F.greatest("arrived_at", midnight)
    end = F.least("departed_at", F.date_add("date", 1).cast("timestamp_ntz"))

    def event(at, change, stops, length):
        return F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"), F.lit(stops).cast("long").alias("stops"),
                        length.cast("long").alias("length"))

    events = days.select("date", "platform_number", F.explode(F.array(
        event(begin, 1, 1, F.col("length")), event(end, -1, 0, F.lit(0)))).alias("e")).select("date", "platform_number", "e.*")
    instants = events.groupBy("date", "platform_number", "at").agg(
        F.sum("change").alias("change"), F.sum("stops").alias("stops"), F.sum("length").alias("length"))
    order = Window.partitionBy("date", "platform_number").orderBy("at")
    swept = instants.withColumns({"trains": F.sum("change").over(order), "until": F.lead("at").over(order)})
    occupied = F.when(F.col("trains") > 0, F.expr("timestampdiff(MICROSECOND, at, until)"))
    return swept.groupBy("date", "platform_number").agg(
        F.sum("stops").alias("stops"),
        (F.sum("length") / F.sum("stops") / 60e6).alias("avg_dwell"),
        (F.sum(occupied) / 60e6).alias("occupied_minutes"),
        F.max("trains").alias("peak_stops"),
    )


# Reference SQL: most trains at once is reached at some arrival; the platform is
# occupied in the gaps that close before the next stay begins.
PLATFORM_DWELL_SQL = """
WITH s AS (SELECT DISTINCT * FROM platform_stops WHERE platform_number IS NOT NULL AND departed_at > arrived_at),
d AS (SELECT *, CAST(unnest(generate_series(CAST(arrived_at AS DATE)::TIMESTAMP,
             departed_at - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
p AS (SELECT *, greatest(arrived_at, date::TIMESTAMP) AS a, least(departed_at, date::TIMESTAMP + INTERVAL 1 DAY) AS b FROM d),
merged AS (SELECT date, platform_number, a, b, max(b) OVER (PARTITION BY date, platform_number ORDER BY a, b, stop_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM p),
taken AS (SELECT date, platform_number,
            sum(greatest(0, date_diff('microsecond', greatest(a, coalesce(before, a)), b))) / 60e6 AS occupied_minutes
          FROM merged GROUP BY ALL),
peak AS (SELECT x.date, x.platform_number, x.stop_id, count(*) AS n FROM p x JOIN p y
           ON x.date = y.date AND x.platform_number = y.platform_number AND y.a <= x.a AND y.b > x.a GROUP BY ALL)
SELECT p.date, p.platform_number, count(*) AS stops,
       sum(date_diff('microsecond', arrived_at, departed_at)) / count(*) / 60e6 AS avg_dwell,
       any_value(occupied_minutes) AS occupied_minutes, max(n) AS peak_stops
FROM p JOIN taken USING (date, platform_number) JOIN peak USING (date, platform_number, stop_id) GROUP BY p.date, p.platform_number
"""
