"""Ingest of the departures feed and the staff delay reports.

The feed holds one message per departure event, in arrival order: repeats,
later corrections and late arrivals included.  A train's *current* message is
the one with the latest ``loaded_at``.  The current message is validated; trains
whose current message fails go to a quarantine table with the first failed
check, never to the clean table, and an older message never stands in for a
rejected current one.

Deduplication is one shuffle on ``train_id`` (a high-cardinality key, so no hot
partition); the ``row_number() = 1`` filter lets Spark keep only each
partition's newest message per train before the exchange.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.schema import DELAY_REPORTS, DEPARTURE_COLUMNS

# Checks in the order they are reported; the first failure names the reason.
REASONS = ["missing_route", "missing_date", "negative_passengers", "negative_coaches", "negative_delay"]

# Most rows that one task should sort when the newest row per key is picked.
ROWS_PER_TASK = 1_000_000

# The seven delay causes, in their canonical spelling.
CAUSES = [
    "Track Congestion", "Platform Unavailable", "Mechanical Issue", "Crew Delay",
    "Signal Fault", "Weather", "Passenger Boarding",
]


def normalise_route(route_id: Column) -> Column:
    """Route ids compare trimmed of white space and upper-cased."""
    return F.upper(F.regexp_replace(route_id, r"^\s+|\s+$", ""))


def rejection_reason(df: DataFrame) -> Column:
    """The first failed check of a current message, null when it passes."""
    route = F.col("route_id")
    return (
        F.when(route.isNull() | (route == ""), F.lit("missing_route"))
        .when(F.col("date").isNull(), F.lit("missing_date"))
        .when(F.col("passenger_count") < 0, F.lit("negative_passengers"))
        .when(F.col("num_coaches") < 0, F.lit("negative_coaches"))
        .when(F.col("delay_minutes") < 0, F.lit("negative_delay"))
    )


def dealt(df: DataFrame, key: str) -> DataFrame:
    """Deal a large table by ``key`` into as many partitions as keep each near ``ROWS_PER_TASK`` rows.

    A table that the session's shuffle partitions hold anyway stays as it is.
    """
    slices = math.ceil(df.count() / ROWS_PER_TASK)
    return df.repartition(slices, key) if slices > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``order`` value.

    Rows equal in key and order are copies, so which copy survives is immaterial.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return dealt(df, key).withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def checked_messages(feed: DataFrame) -> DataFrame:
    """All messages, route normalised, with their ``reason`` (null = valid)."""
    messages = feed.select(*DEPARTURE_COLUMNS).withColumn("route_id", normalise_route(F.col("route_id")))
    return messages.withColumn("reason", rejection_reason(messages))


def current_messages(feed: DataFrame) -> DataFrame:
    """Each train's current message, route normalised, with its ``reason`` (null = valid)."""
    return checked_messages(latest_per_key(feed.select(*DEPARTURE_COLUMNS), "train_id", "loaded_at"))


def split_current(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated current messages into (clean rows, quarantine rows)."""
    clean = current.where(F.col("reason").isNull()).select(*DEPARTURE_COLUMNS)
    quarantine = current.where(F.col("reason").isNotNull()).select("train_id", "reason", "loaded_at")
    return clean, quarantine


def clean_departures(feed: DataFrame) -> DataFrame:
    """The clean departures table: one validated current message per train."""
    return split_current(current_messages(feed))[0]


def quarantine_departures(feed: DataFrame) -> DataFrame:
    """Trains whose current message fails validation, with the first failed check."""
    return split_current(current_messages(feed))[1]


def upsert_departures(clean: DataFrame, quarantine: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of feed messages into (clean, quarantine) by train_id.

    For every train in the batch, its newest batch message replaces the stored
    version when it is newer than what is stored (clean or quarantined); if it
    fails validation the train moves to the quarantine.  Re-applying a batch
    changes nothing, because an equal ``loaded_at`` is the same message.
    Returns the merged (clean, quarantine) pair.
    """
    stored = clean.select(*DEPARTURE_COLUMNS).unionByName(
        quarantine.select("train_id", "reason", "loaded_at"), allowMissingColumns=True)
    messages = stored.withColumn("__stored", F.lit(1)).unionByName(checked_messages(batch).withColumn("__stored", F.lit(0)))
    # One shuffle by train, whatever the sizes: neither table has to fit into a broadcast.
    newest = messages.withColumn("__version", F.struct("loaded_at", "__stored"))
    return split_current(latest_per_key(newest, "train_id", "__version"))


def canonical_cause(cause: Column) -> Column:
    """Trimmed, case-insensitive match to the seven causes; anything else is null."""
    key = F.lower(F.regexp_replace(cause, r"^\s+|\s+$", ""))
    expr = None
    for name in CAUSES:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def clean_delay_reports(reports: DataFrame) -> DataFrame:
    """One row per report_id (repeats are identical), cause in canonical spelling.

    ``remarks`` is kept exactly as given, whatever its length.
    """
    cols = DELAY_REPORTS.fieldNames()
    deduped = latest_per_key(reports.select(*cols), "report_id", "reported_at")
    return deduped.withColumn("cause", canonical_cause(F.col("cause"))).select(*cols)


def _route_sql(col: str) -> str:
    return f"upper(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"


# Clean departures in DuckDB SQL over the raw feed view ``departures``; the
# other reference queries build on this ``clean`` common table expression.
CLEAN_DEPARTURES_CTE = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY train_id ORDER BY loaded_at DESC) AS rn_
  FROM departures
), current_ AS (
  SELECT * EXCLUDE (rn_) REPLACE ({_route_sql('route_id')} AS route_id) FROM ranked WHERE rn_ = 1
), validated AS (
  SELECT *, CASE
      WHEN route_id IS NULL OR route_id = '' THEN 'missing_route'
      WHEN date IS NULL THEN 'missing_date'
      WHEN passenger_count < 0 THEN 'negative_passengers'
      WHEN num_coaches < 0 THEN 'negative_coaches'
      WHEN delay_minutes < 0 THEN 'negative_delay'
    END AS reason
  FROM current_
), clean AS (
  SELECT {', '.join(DEPARTURE_COLUMNS)} FROM validated WHERE reason IS NULL
)"""


def with_clean(sql_body: str) -> str:
    """Prefix a query over ``clean`` with the clean-departures CTE."""
    body = sql_body.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + CLEAN_DEPARTURES_CTE.strip() + ",\n" + body[5:]
    return "WITH " + CLEAN_DEPARTURES_CTE.strip() + "\n" + body


INGEST_DEPARTURES_SQL = with_clean("SELECT * FROM clean")

QUARANTINE_DEPARTURES_SQL = with_clean(
    "SELECT train_id, reason, loaded_at FROM validated WHERE reason IS NOT NULL"
)

_CAUSE_CASE = "CASE " + " ".join(
    f"WHEN lower(trim(cause)) = '{c.lower()}' THEN '{c}'" for c in CAUSES
) + " END"

CLEAN_DELAY_REPORTS_SQL = f"""
SELECT DISTINCT report_id, train_id, route_id, date, departure_time, delay_minutes,
       occupancy_pct, platform_number, {_CAUSE_CASE} AS cause, remarks, reported_at
FROM delay_reports
"""
