"""Dashboard scope filters: routes, a date range and the trailing window."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.demand import TRAILING_BOUNDS_CTE
from railyard.operators.ingest import with_clean


def filter_routes(dep: DataFrame, routes: Sequence[str] | None = None) -> DataFrame:
    """Keep departures on the listed routes; an empty or absent list keeps every row.

    Entries are trimmed and upper-cased before comparing, matching clean route ids.
    """
    wanted = sorted({r.strip().upper() for r in (routes or [])})
    if not wanted:
        return dep
    return dep.where(F.col("route_id").isin(wanted))


def filter_dates(dep: DataFrame, start: dt.date | str | None = None,
                 end: dt.date | str | None = None) -> DataFrame:
    """Keep rows with start <= date <= end; skipped unless both dates are given."""
    if start is None or end is None:
        return dep
    return dep.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def trailing_window(dep: DataFrame, days: int = 60) -> DataFrame:
    """Keep the last ``days`` days before the latest date, bounded by the earliest date.

    The bounds are scalar subqueries over the input, evaluated once before the
    main scan, so on a date-partitioned table only the window's partitions are
    read.
    """
    bounds = dep.select(F.struct(F.min("date").alias("first"), F.max("date").alias("last"))).scalar()
    last = bounds.getField("last")
    start = F.greatest(bounds.getField("first"), F.date_sub(last, days))
    return dep.where((F.col("date") >= start) & (F.col("date") <= last))


# Reference SQL with the default parameters (no route list, no dates, 60 days).
FILTER_ROUTES_SQL = with_clean("SELECT * FROM clean")
FILTER_DATES_SQL = with_clean("SELECT * FROM clean")
TRAILING_WINDOW_SQL = with_clean(f"WITH {TRAILING_BOUNDS_CTE}\nSELECT * FROM windowed")
