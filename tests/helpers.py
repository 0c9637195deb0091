"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math

import duckdb

TABLES = ["departures", "delay_reports", "routes", "holidays", "hour_profile", "timetable",
          "forecast_requests", "coach_slots", "platform_stops"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``folder`` as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    return v


def as_rows(rows, digits: int = 6) -> list[tuple]:
    """Rows as sorted, comparable tuples with doubles rounded to ``digits`` places."""
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def departure_rows(spark, rows: list[dict]):
    """A departures DataFrame from partial rows; unspecified columns get plain defaults."""
    import datetime as dt

    from railyard.schema import DEPARTURES

    base = {
        "route_id": "AAA-BBB", "source": "Aville", "destination": "Bton", "distance_km": 500,
        "date": dt.date(2024, 1, 1), "departure_time": "09:00", "departure_hour": 9,
        "day_of_week": "Monday", "month": 1, "is_weekend": 0, "is_holiday": 0, "num_coaches": 10,
        "coach_class": "SL", "platform_number": 1, "passenger_count": 300, "seat_capacity": 600,
        "occupancy_pct": 50.0, "delay_minutes": 0, "on_time": 1,
        "loaded_at": dt.datetime(2024, 1, 1, 8, 0),
    }
    full = []
    for i, r in enumerate(rows):
        row = {**base, "train_id": 1000 + i, **r}
        full.append(tuple(row[c] for c in DEPARTURES.fieldNames()))
    return spark.createDataFrame(full, DEPARTURES)
