"""Lossless CSV and parquet round trips, write modes and missing paths."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from railyard.plans import jobs
from railyard.schema import DEPARTURES, SCHEMAS
from railyard.sources import sinks
from railyard.sources.sinks import write_table
from railyard.sources.tables import read_csv, read_departures_csv, read_table

from helpers import as_rows


def _awkward(spark):
    # made-up rows with awkward text for the round trip
    base = [1, "AAA-BBB", "Ålesund, \"Old\" Town", "  São Paulo ", 500, dt.date(2024, 2, 29), "09:15", 9,
            "Thursday", 2, 0, 0, 10, "SL", 1, 300, 600, 50.1, 0, 1, dt.datetime(2024, 2, 28, 23, 59, 59, 123456)]
    nulls = [2] + [None] * 20
    empty = [3, "", "", "line\nbreak", None, dt.date(2024, 1, 1), None, None, "Monday", 1, 0, 1, 0, None, None,
             None, 0, -0.0, None, None, dt.datetime(2024, 1, 1)]
    return spark.createDataFrame([tuple(base), tuple(nulls), tuple(empty)], DEPARTURES)


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_round_trip_is_lossless(spark, scratch, fmt):
    df = _awkward(spark)
    path = os.path.join(scratch, "t")
    write_table(df, path, fmt)
    back = read_csv(spark, path, "departures") if fmt == "csv" else spark.read.schema(DEPARTURES).parquet(path)
    assert as_rows(back.collect(), 12) == as_rows(df.collect(), 12)


def test_departures_csv_round_trip_of_the_feed(spark, odd, scratch):
    feed = read_table(spark, odd, "departures")
    path = os.path.join(scratch, "feed")
    write_table(feed, path, "csv")
    assert as_rows(read_departures_csv(spark, path).collect(), 12) == as_rows(feed.collect(), 12)


def test_write_modes_and_missing_paths(spark, scratch):
    df = _awkward(spark)
    path = os.path.join(scratch, "m")
    write_table(df, path, "parquet")
    with pytest.raises(Exception):
        write_table(df, path, "parquet")
    write_table(df, path, "parquet", "overwrite")
    with pytest.raises(Exception):
        read_departures_csv(spark, os.path.join(scratch, "absent")).collect()
    with pytest.raises(Exception):
        read_table(spark, os.path.join(scratch, "absent"), "departures").collect()


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_write_operational_tables(spark, odd, scratch, fmt):
    out = os.path.join(scratch, f"ops-{fmt}")
    counts = {r.table_name: r.rows for r in jobs.write_operational_tables(spark, odd, out, fmt).collect()}
    from railyard.plans import reports
    assert counts == {
        "departures": reports.ingest_departures(spark, odd).count(),
        "platform_daily": reports.platform_daily(spark, odd).count(),
        "delays": reports.delay_records(spark, odd).count(),
    }
    path = f"{out}/platform_daily"
    if fmt == "csv":
        back = read_csv(spark, path, "platform_daily")
    else:
        back = spark.read.schema(SCHEMAS["platform_daily"]).parquet(path)
    assert as_rows(back.collect()) == as_rows(reports.platform_daily(spark, odd).collect())
    with pytest.raises(Exception):
        jobs.write_operational_tables(spark, odd, out, fmt)


def test_ingest_job_writes_clean_and_quarantine(spark, odd, scratch):
    from railyard.plans import reports
    from railyard.schema import DEPARTURE_COLUMNS

    out = os.path.join(scratch, "ingest")
    counts = {r.table_name: r.rows for r in jobs.ingest(spark, odd, out, partition_by=["date"]).collect()}
    clean = reports.ingest_departures(spark, odd)
    assert counts == {"departures": clean.count(), "quarantine": reports.quarantine_departures(spark, odd).count()}
    back = spark.read.schema(SCHEMAS["departures"]).parquet(f"{out}/departures").select(*DEPARTURE_COLUMNS)
    assert as_rows(back.collect()) == as_rows(clean.collect())
    pruned = back.where("date = DATE'2024-06-01'")
    assert "PartitionFilters: [isnotnull(date" in pruned._jdf.queryExecution().executedPlan().toString()


def test_large_csv_tables_are_split_into_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_ROWS", 2)
    df = _awkward(spark).coalesce(1)
    path = os.path.join(scratch, "split")
    write_table(df, path, "csv")
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 2
    assert as_rows(read_departures_csv(spark, path).collect(), 12) == as_rows(df.collect(), 12)
