"""Knock-on delays: chains of late trains that held each other up on a platform.

Trains follow one another on a platform without end, so a platform can't be one
group.  Trains are compared within each hour of a platform; what an hour needs
from before it, the last train and the chain that is still open, comes from a
table with one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.operators.ingest import CLEAN_DELAY_REPORTS_SQL, with_clean

#: Minutes of delay above which a train is late.
LATE_ABOVE = 5
CLOCK = "^([01][0-9]|2[0-3]):[0-5][0-9]$"


def in_order(dep: DataFrame) -> DataFrame:
    """Trains with a platform, a delay and a valid time, by planned minute and hour of their platform."""
    known = dep.where(F.col("platform_number").isNotNull() & F.col("delay_minutes").isNotNull()
                      & F.col("departure_time").rlike(CLOCK))
    hour, minute = (F.substring("departure_time", at, 2).cast("int") for at in (1, 4))
    slot = F.unix_date("date").cast("long") * 24 + hour
    return known.select("train_id", "platform_number", "delay_minutes", slot.alias("slot"),
                        (slot * 60 + minute).alias("planned"), (F.col("delay_minutes") > LATE_ABOVE).alias("late"))


def knock_on_delays(dep: DataFrame, causes: DataFrame) -> DataFrame:
    """One row per chain of two or more late trains.

    A late train is held up if the train before it on its platform is late too
    and leaves after this one should have.  ``dep`` is clean departures;
    ``causes`` holds the ``train_id`` and ``cause`` of every report, and those
    of a chain's first train are listed.
    """
    trains = in_order(dep)
    hour = Window.partitionBy("platform_number", "slot").orderBy("planned", "train_id")
    hours = Window.partitionBy("platform_number").orderBy("slot")
    place = F.struct("planned", "train_id")

    leaves = F.when(F.col("late"), F.col("planned") + F.col("delay_minutes")).otherwise(F.lit(-(1 << 62)))
    last = trains.groupBy("platform_number", "slot").agg(F.max_by(leaves, place).alias("last")).select(
        "platform_number", "slot", F.lag("last").over(hours).alias("hour_before"))
    linked = trains.withColumn("before", F.lag(leaves).over(hour)).join(last, ["platform_number", "slot"])
    held_up = F.coalesce(F.coalesce("before", "hour_before") > F.col("planned"), F.lit(False))
    linked = linked.where("late").withColumn("start", F.when(~held_up, F.col("train_id")))

    started = linked.groupBy("platform_number", "slot").agg(
        F.max_by("start", F.when(F.col("start").isNotNull(), place)).alias("start"))
    open_before = F.last("start", ignorenulls=True).over(hours.rowsBetween(Window.unboundedPreceding, -1))
    carried = started.select("platform_number", "slot", open_before.alias("carried"))
    so_far = F.last("start", ignorenulls=True).over(hour.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    member = linked.withColumn("so_far", so_far).join(carried, ["platform_number", "slot"]).select(
        F.coalesce("so_far", "carried").alias("first_train_id"), "platform_number", "planned", "train_id", "delay_minutes")

    chains = member.groupBy("first_train_id", "platform_number").agg(
        F.min("planned").alias("planned"),
        F.sort_array(F.collect_list(F.struct("planned", "train_id", "delay_minutes"))).alias("trains"),
        F.sum(F.col("delay_minutes").cast("long")).alias("delay")).where(F.size("trains") > 1)
    named = causes.where("cause IS NOT NULL").groupBy(F.col("train_id").alias("first_train_id")).agg(
        F.sort_array(F.collect_set("cause")).alias("causes"))
    first = F.col("trains")[0]["delay_minutes"]
    began = F.expr("timestampadd(MINUTE, planned, TIMESTAMP_NTZ '1970-01-01 00:00:00')")
    return chains.join(named, "first_train_id", "left").select(
        "first_train_id", "platform_number", began.alias("started_at"), F.col("trains.train_id").alias("train_ids"),
        first.alias("first_delay"), (F.col("delay") - first).alias("later_delay"),
        F.coalesce("causes", F.array().cast("array<string>")).alias("causes"))


KNOCK_ON_DELAYS_SQL = with_clean(f"""
WITH reports AS ({CLEAN_DELAY_REPORTS_SQL}),
t AS (SELECT train_id, platform_number, delay_minutes, date + CAST(departure_time || ':00' AS TIME) AS planned
      FROM clean WHERE platform_number IS NOT NULL AND delay_minutes IS NOT NULL
        AND regexp_full_match(departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]')),
o AS (SELECT *, lag(delay_minutes) OVER w AS d, lag(planned) OVER w AS p FROM t
      WINDOW w AS (PARTITION BY platform_number ORDER BY planned, train_id)),
h AS (SELECT *, coalesce(d > {LATE_ABOVE} AND p + to_minutes(d) > planned, false) AS held FROM o WHERE delay_minutes > {LATE_ABOVE}),
c AS (SELECT *, sum(CASE WHEN held THEN 0 ELSE 1 END) OVER (PARTITION BY platform_number ORDER BY planned, train_id) AS chain FROM h),
g AS (SELECT platform_number, min(planned) AS started_at, list(train_id ORDER BY planned, train_id) AS train_ids,
             list(delay_minutes ORDER BY planned, train_id) AS delays FROM c GROUP BY platform_number, chain HAVING count(*) > 1)
SELECT train_ids[1] AS first_train_id, platform_number, started_at, train_ids, delays[1] AS first_delay,
       CAST(list_sum(delays) - delays[1] AS BIGINT) AS later_delay,
       coalesce((SELECT list_sort(list(DISTINCT cause)) FROM reports r WHERE r.train_id = train_ids[1] AND cause IS NOT NULL), [])
FROM g
""")
