"""How good the demand forecast is: forecasts against the departures that later ran."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def forecast_accuracy(forecast: DataFrame, dep: DataFrame) -> DataFrame:
    """Set each forecast beside the mean passengers of its route and day.

    ``forecast`` holds ``request_id``, ``date``, ``route_id``,
    ``departure_hour`` and ``predicted_demand``; ``dep`` is clean departures.
    A day without a passenger count on the route gives no row.
    ``actual_at_hour`` is the mean at the hour asked for, null without one.
    """
    ran = dep.where("passenger_count IS NOT NULL").groupBy("route_id", "date", "departure_hour").agg(
        F.count("*").alias("n"), F.sum("passenger_count").alias("total"))
    # One row per route and day, with the at most 24 means of its hours.
    days = ran.groupBy("route_id", "date").agg(
        F.sum("n").alias("departures"), (F.sum("total") / F.sum("n")).alias("actual_demand"),
        F.map_from_entries(F.collect_list(F.struct("departure_hour", F.col("total") / F.col("n")))).alias("hours"))
    return forecast.join(days, ["route_id", "date"]).select(
        "request_id", "date", "route_id", "predicted_demand", "departures", "actual_demand",
        F.try_element_at("hours", F.col("departure_hour")).alias("actual_at_hour"),
        (F.col("predicted_demand") - F.col("actual_demand")).alias("error"))


def forecast_error(accuracy: DataFrame) -> DataFrame:
    """Mean absolute error and mean error over all rows, and their number."""
    return accuracy.agg(F.avg(F.abs("error")).alias("mean_absolute_error"), F.avg("error").alias("mean_error"),
                        F.count("*").alias("rows"))
