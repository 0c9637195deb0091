"""Batch jobs that write tables: ingest, the operational tables and the dashboard refresh.

Each job materialises clean departures once, reads the written table back and
derives everything else from it.  That cuts the lineage at the dedupe shuffle,
so a lost executor costs a re-read of the written table, not a replay of the
feed, and the feed's shuffle runs once per job instead of once per output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from railyard.models import allocation, coach, delay, demand, forecast
from railyard.operators import capacity, delays, demand as demand_ops, filters, platforms, rules, topk
from railyard.operators.ingest import current_messages, split_current
from railyard.plans import tables
from railyard.plans.modeling import model_performance, models_for
from railyard.schema import SCHEMAS
from railyard.session import scratch_path
from railyard.sources.sinks import write_table
from railyard.sources.tables import read_csv


def _read_back(spark: SparkSession, path: str, name: str, fmt: str) -> DataFrame:
    schema = SCHEMAS[name]
    if fmt == "csv":
        return read_csv(spark, path, name).select(*schema.fieldNames())
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _written(spark: SparkSession, written: list[tuple[str, str, str]], fmt: str) -> DataFrame:
    rows = [(name, _read_back(spark, path, schema, fmt).count()) for name, path, schema in written]
    return spark.createDataFrame(rows, "table_name string, rows long")


def ingest(spark: SparkSession, root: str, out: str, fmt: str = "parquet", mode: str = "errorifexists",
           partition_by: list[str] | None = None) -> DataFrame:
    """Write the clean departures and the quarantine under ``out``; one row per table written.

    Current messages are staged once (``<out>/_current``) so the two outputs
    share a single dedupe of the feed.  ``partition_by=["date"]`` lays the
    clean table out by departure date, so date-scoped reports over it (the
    trailing dashboard window, date ranges) read only their partitions.
    """
    out = out.rstrip("/")
    staged = f"{out}/_current"
    write_table(current_messages(tables.raw(spark, root, "departures")), staged, "parquet", "overwrite")
    clean, quarantine = split_current(spark.read.parquet(staged))
    if partition_by:
        # Rebalance rather than repartition: adaptive execution splits a hot
        # date across several writers and merges small ones.
        clean = clean.hint("rebalance", *partition_by)
    write_table(clean, f"{out}/departures", fmt, mode, partition_by)
    write_table(quarantine, f"{out}/quarantine", fmt, mode)
    return _written(spark, [("departures", f"{out}/departures", "departures"),
                            ("quarantine", f"{out}/quarantine", "quarantine")], fmt)


def ingest_departures(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet",
                      mode: str = "errorifexists") -> DataFrame:
    """Write clean departures and the quarantine under ``out``, and return the clean table as written.

    ``out`` defaults to a new folder under the checkpoint folder.
    """
    out = (out or scratch_path(spark, "ingest")).rstrip("/")
    ingest(spark, root, out, fmt, mode)
    return _read_back(spark, f"{out}/departures", "departures", fmt)


def ingest_delay_reports(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet",
                         mode: str = "errorifexists") -> DataFrame:
    """Write the clean delay reports to ``out``, and return them as written."""
    out = out or scratch_path(spark, "delay-reports")
    write_table(tables.delay_reports(spark, root), out, fmt, mode)
    return _read_back(spark, out, "delay_reports", fmt)


def platform_daily(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet",
                   mode: str = "errorifexists") -> DataFrame:
    """Write the daily platform rollup to ``out``, and return it as written."""
    out = out or scratch_path(spark, "platform-daily")
    write_table(platforms.platform_daily(tables.departures(spark, root)), out, fmt, mode)
    return _read_back(spark, out, "platform_daily", fmt)


def write_operational_tables(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet",
                             mode: str = "errorifexists") -> DataFrame:
    """Write clean departures, the daily platform rollup and delay records under ``out``.

    ``fmt`` is ``parquet`` or ``csv`` (with a header); ``mode`` fails on an
    existing table by default.  Returns one row per table with its row count.
    """
    out = (out or scratch_path(spark, "operational")).rstrip("/")
    write_table(tables.departures(spark, root), f"{out}/departures", fmt, mode)
    dep = _read_back(spark, f"{out}/departures", "departures", fmt)
    write_table(platforms.platform_daily(dep), f"{out}/platform_daily", fmt, mode)
    write_table(delays.delay_records(dep, tables.report_causes(spark, root)), f"{out}/delays", fmt, mode)
    return _written(spark, [("departures", f"{out}/departures", "departures"),
                            ("platform_daily", f"{out}/platform_daily", "platform_daily"),
                            ("delays", f"{out}/delays", "delays")], fmt)


def dashboard_refresh(spark: SparkSession, root: str, out: str | None = None, routes: Sequence[str] = (),
                      days: int = 60, models_folder: str | None = None, fmt: str = "parquet",
                      mode: str = "overwrite") -> DataFrame:
    """Start-up job: clean tables, models fitted (or loaded) once, every page's results written.

    The scope (trailing ``days`` and ``routes``) applies to the overview,
    demand, allocation and platform pages; delay analysis, recommendations
    and models use the unfiltered clean tables.  Returns one row per table
    written with its row count.
    """
    out = (out or scratch_path(spark, "dashboard")).rstrip("/")
    write_table(tables.departures(spark, root), f"{out}/departures", "parquet", mode)
    write_table(tables.delay_reports(spark, root), f"{out}/delay_reports", "parquet", mode)
    dep = spark.read.schema(SCHEMAS["departures"]).parquet(f"{out}/departures")
    reports = spark.read.schema(SCHEMAS["delay_reports"]).parquet(f"{out}/delay_reports")
    route_dim = tables.raw(spark, root, "routes")

    models = models_for(spark, root)
    if models_folder:
        models.use_saved(spark, models_folder)

    scoped = filters.filter_routes(filters.trailing_window(dep, days), routes)
    records = delays.delay_records(dep, reports)
    fc, rejected = forecast.demand_forecast(models.demand, tables.raw(spark, root, "forecast_requests"), route_dim)
    slots, _ = coach.recommend_coaches(models.coach, tables.raw(spark, root, "coach_slots"))
    pages = {
        "dataset_profile": demand_ops.dataset_profile(dep),
        "overview_kpis": demand_ops.overview_kpis(scoped),
        "route_summary": demand_ops.route_summary(scoped),
        "route_demand_share": demand_ops.route_demand_share(scoped),
        "hourly_demand": demand_ops.hourly_demand(scoped),
        "demand_percentile": demand_ops.demand_percentile(scoped),
        "weekly_demand": demand_ops.weekly_demand(scoped),
        "monthly_demand": demand_ops.monthly_demand(scoped),
        "class_occupancy": demand_ops.class_occupancy(scoped),
        "latest_departures": topk.latest_departures(scoped),
        "route_history": topk.route_history(scoped),
        "demand_heatmap": demand_ops.demand_heatmap(scoped),
        "holiday_hourly_demand": demand_ops.holiday_hourly_demand(scoped),
        "demand_forecast": fc,
        "rejected_requests": rejected,
        "feature_importance": demand.feature_importance(models.demand, spark),
        "allocation_kpis": capacity.allocation_kpis(scoped),
        "route_allocation": allocation.route_allocation(models.coach, scoped, route_dim),
        "occupancy_histogram": capacity.occupancy_histogram(scoped),
        "occupancy_tiers": capacity.occupancy_tiers(scoped),
        "fleet_utilisation": capacity.fleet_utilisation(scoped),
        "coach_recommendations": slots,
        "platform_summary": platforms.platform_summary(scoped),
        "platform_hour_heatmap": platforms.platform_hour_heatmap(scoped),
        "delay_causes": delays.delay_causes(records),
        "delay_by_route": delays.delay_by_route(delays.late_departures(dep), route_dim, one_row_per_train=True),
        "recommendations": rules.recommendations(dep),
        "severity_summary": rules.severity_summary(rules.recommendations(dep)),
        "model_performance": model_performance(spark, root),
        "actual_vs_predicted": demand.predict_demand(models.demand, topk.sample_departures(dep)),
        "delay_holdout": delay.holdout_scores(models.delay, dep),
    }
    counts = []
    for name, df in pages.items():
        path = f"{out}/{name}"
        write_table(df, path, fmt, mode)
        counts.append((name, spark.read.format(fmt).option("header", "true").load(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows long")
