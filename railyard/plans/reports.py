"""Dashboard reports as jobs: each reads the stored tables under ``root`` and
returns one result DataFrame.

These are the entry points a scheduler or notebook calls; the work itself is
in ``railyard.operators``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railyard.operators import (
    capacity, delay_chains, delays, demand, dwell, enrich, filters, platforms, replanning, rules, shifts, topk,
)
from railyard.operators.ingest import current_messages, split_current
from railyard.plans import tables
from railyard.session import scratch_path
from railyard.sources.sinks import write_table


def ingest_departures(spark: SparkSession, root: str) -> DataFrame:
    """Clean departures: each train's validated current message."""
    return tables.departures(spark, root)


def quarantine_departures(spark: SparkSession, root: str) -> DataFrame:
    """Trains whose current message fails validation, with the first failed check."""
    return split_current(current_messages(tables.raw(spark, root, "departures")))[1]


def ingest_delay_reports(spark: SparkSession, root: str) -> DataFrame:
    """Clean delay reports: one per report_id, canonical causes."""
    return tables.delay_reports(spark, root)


def route_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-route means (rounded), trains and on-time share."""
    return demand.route_summary(tables.departures(spark, root))


def default_route_health(spark: SparkSession, root: str, routes: Sequence[str] = (), days: int = 60) -> DataFrame:
    """Route summary over the default dashboard scope: trailing window, then routes."""
    dep = tables.departures(spark, root)
    return demand.route_summary(filters.filter_routes(filters.trailing_window(dep, days), routes))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and date range of the clean departures."""
    return demand.dataset_profile(tables.departures(spark, root))


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline figures with gaps to targets."""
    return demand.overview_kpis(tables.departures(spark, root))


def hourly_demand(spark: SparkSession, root: str, route_id: str | None = None) -> DataFrame:
    """Mean passengers per departure hour."""
    return demand.hourly_demand(tables.departures(spark, root), route_id)


def demand_percentile(spark: SparkSession, root: str, q: float = 0.9) -> DataFrame:
    """Exact quantile of passengers per departure."""
    return demand.demand_percentile(tables.departures(spark, root), q)


def approx_demand_percentile(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of passengers per route."""
    return demand.approx_demand_percentile(tables.departures(spark, root))


def weekly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Mean passengers per weekday, seven rows."""
    return demand.weekly_demand(tables.departures(spark, root))


def monthly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Mean passengers per month number."""
    return demand.monthly_demand(tables.departures(spark, root))


def route_demand_share(spark: SparkSession, root: str) -> DataFrame:
    """Each route's share of the summed rounded mean passengers."""
    return demand.route_demand_share(tables.departures(spark, root))


def class_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Mean occupancy per coach class."""
    return demand.class_occupancy(tables.departures(spark, root))


def demand_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Hour x weekday matrix of rounded mean passengers."""
    return demand.demand_heatmap(tables.departures(spark, root))


def holiday_hourly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Mean passengers per hour on holidays and other days."""
    return demand.holiday_hourly_demand(tables.departures(spark, root))


def holiday_uplift(spark: SparkSession, root: str) -> DataFrame:
    """Holiday against other-day occupancy."""
    return demand.holiday_uplift(tables.departures(spark, root))


def allocation_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Fleet coach figures and over/under-use counts."""
    return capacity.allocation_kpis(tables.departures(spark, root))


def route_typical_slot(spark: SparkSession, root: str) -> DataFrame:
    """Modal hour and month per route, with the weekend flag."""
    return capacity.route_typical_slot(tables.departures(spark, root))


def occupancy_histogram(spark: SparkSession, root: str, bins: int = 40) -> DataFrame:
    """Equal-width occupancy histogram."""
    return capacity.occupancy_histogram(tables.departures(spark, root), bins)


def occupancy_tiers(spark: SparkSession, root: str, upper: float | None = 200.0) -> DataFrame:
    """Occupancy tiers with counts, shares and ranks."""
    return capacity.occupancy_tiers(tables.departures(spark, root), upper)


def fleet_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Mean occupancy and departures per hour."""
    return capacity.fleet_utilisation(tables.departures(spark, root))


def platform_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-platform figures, status and load bar, busiest first."""
    return platforms.platform_summary(tables.departures(spark, root))


def platform_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Platform x hour matrix of rounded mean occupancy."""
    return platforms.platform_hour_heatmap(tables.departures(spark, root))


def platform_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily platform rollup."""
    return platforms.platform_daily(tables.departures(spark, root))


def busiest_platform(spark: SparkSession, root: str) -> DataFrame:
    """The platform with the most departures."""
    return platforms.busiest_platform(tables.departures(spark, root))


def delay_records(spark: SparkSession, root: str) -> DataFrame:
    """Late departures with each reported cause."""
    return delays.delay_records(tables.departures(spark, root), tables.report_causes(spark, root))


def delay_causes(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of delay records per cause."""
    return delays.delay_causes(delay_records(spark, root))


def delay_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay of late trains per route, worst first."""
    late = delays.late_departures(tables.departures(spark, root))
    return delays.delay_by_route(late, tables.raw(spark, root, "routes"), one_row_per_train=True)


def latest_departures(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The newest departures by date."""
    return topk.latest_departures(tables.departures(spark, root), n)


def route_history(spark: SparkSession, root: str, route_id: str | None = None, n: int = 14) -> DataFrame:
    """Daily mean passengers over each route's latest dates."""
    return topk.route_history(tables.departures(spark, root), route_id, n)


def sample_departures(spark: SparkSession, root: str, n: int = 500, seed: int = 1) -> DataFrame:
    """A repeatable hash-ordered sample of departures."""
    return topk.sample_departures(tables.departures(spark, root), n, seed)


def filter_routes(spark: SparkSession, root: str, routes: Sequence[str] = ()) -> DataFrame:
    """Clean departures on the listed routes (all when empty)."""
    return filters.filter_routes(tables.departures(spark, root), routes)


def filter_dates(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Clean departures between two dates, both included."""
    return filters.filter_dates(tables.departures(spark, root), start, end)


def trailing_window(spark: SparkSession, root: str, days: int = 60) -> DataFrame:
    """Clean departures in the trailing dashboard window."""
    return filters.trailing_window(tables.departures(spark, root), days)


def with_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar columns of each planned service."""
    svc = enrich.with_calendar(tables.raw(spark, root, "timetable"))
    return svc.select("service_id", "day_of_week", "weekday_num", "month", "is_weekend", "departure_hour")


def with_occupancy(spark: SparkSession, root: str, seats: int = 60) -> DataFrame:
    """Recomputed seat capacity and occupancy per departure."""
    return enrich.with_occupancy(tables.departures(spark, root), seats).select("train_id", "seat_capacity", "occupancy_pct")


def with_punctuality(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """On-time and delayed flags per departure."""
    return enrich.with_punctuality(tables.departures(spark, root), threshold).select("train_id", "on_time", "delayed")


def demand_level(spark: SparkSession, root: str) -> DataFrame:
    """Demand level tag per departure."""
    return enrich.with_demand_level(tables.departures(spark, root)).select("train_id", "occupancy_pct", "demand_level")


def occupancy_status(spark: SparkSession, root: str) -> DataFrame:
    """Traffic-light occupancy status per departure."""
    return enrich.with_occupancy_status(tables.departures(spark, root)).select("train_id", "occupancy_pct", "status")


def expected_demand(spark: SparkSession, root: str) -> DataFrame:
    """Noise-free expected demand of each planned service."""
    return enrich.expected_demand(
        tables.raw(spark, root, "timetable"), tables.raw(spark, root, "routes"),
        tables.raw(spark, root, "hour_profile"), tables.raw(spark, root, "holidays"),
    )


def with_route(spark: SparkSession, root: str) -> DataFrame:
    """Route name, endpoints and distance per departure."""
    out = enrich.with_route(tables.departures(spark, root), tables.raw(spark, root, "routes"))
    return out.select("train_id", "route_id", "route_name", "source", "destination", "distance_km")


def with_holiday(spark: SparkSession, root: str) -> DataFrame:
    """Holiday flag per departure from the holiday calendar."""
    out = enrich.with_holiday(tables.departures(spark, root).drop("is_holiday"), tables.raw(spark, root, "holidays"))
    return out.select("train_id", "date", "is_holiday")


def rule_overcrowding(spark: SparkSession, root: str) -> DataFrame:
    """R1: overcrowded routes."""
    return rules.rule_overcrowding(route_summary(spark, root))


def rule_high_demand(spark: SparkSession, root: str) -> DataFrame:
    """R2: high-demand routes."""
    return rules.rule_high_demand(route_summary(spark, root))


def rule_underutilised(spark: SparkSession, root: str) -> DataFrame:
    """R3: underused routes."""
    return rules.rule_underutilised(route_summary(spark, root))


def rule_platform_bottleneck(spark: SparkSession, root: str) -> DataFrame:
    """R4: the busiest platform."""
    return rules.rule_platform_bottleneck(tables.departures(spark, root))


def rule_holiday_spike(spark: SparkSession, root: str) -> DataFrame:
    """R5: holiday demand spike."""
    return rules.rule_holiday_spike(tables.departures(spark, root))


def rule_poor_punctuality(spark: SparkSession, root: str) -> DataFrame:
    """R6: routes with poor punctuality."""
    return rules.rule_poor_punctuality(route_summary(spark, root))


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The ranked list of planning actions."""
    return rules.recommendations(tables.departures(spark, root))


def severity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of recommendations per severity."""
    return rules.severity_summary(recommendations(spark, root))


def platform_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Planned services that share a platform within a quarter hour."""
    return platforms.platform_conflicts(tables.raw(spark, root, "timetable"))


def reconcile_delay_reports(spark: SparkSession, root: str) -> DataFrame:
    """Trains on which staff reports and the departures feed disagree."""
    return delays.reconcile_delay_reports(tables.departures(spark, root), tables.delay_reports(spark, root))


def platform_dwell(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """Dwell times and occupation per date and platform; rejected stops are written with a reason
    to ``rejected_path`` (default: a new folder under the checkpoint folder)."""
    stays, rejected = dwell.split_stops(tables.raw(spark, root, "platform_stops"))
    write_table(rejected, rejected_path or scratch_path(spark, "rejected-stops"))
    return dwell.platform_dwell(stays)


def knock_on_delays(spark: SparkSession, root: str) -> DataFrame:
    """Chains of late trains that held each other up, with the causes reported for the first."""
    return delay_chains.knock_on_delays(tables.departures(spark, root), tables.report_causes(spark, root))


def platform_reassignment(spark: SparkSession, root: str, gap: int = 30) -> DataFrame:
    """A platform for every planned service, so that no two stand there at once."""
    return replanning.platform_reassignment(tables.raw(spark, root, "timetable"), gap)


def supplementary_trains(spark: SparkSession, root: str) -> DataFrame:
    """Routes and dates whose planned services leave passengers waiting, with the extra trains needed."""
    timetable = tables.raw(spark, root, "timetable")
    return replanning.supplementary_trains(timetable, enrich.expected_demand(
        timetable, *(tables.raw(spark, root, name) for name in ("routes", "hour_profile", "holidays"))))


def demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods between lasting shifts of each route's demand."""
    return shifts.demand_shifts(tables.departures(spark, root))
