"""Changes to the timetable: platforms without conflicts, coaches where they are needed, extra trains."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.joins import broadcast_if_small
from railyard.operators.delay_chains import CLOCK
from railyard.operators.enrich import EXPECTED_DEMAND_SQL, SEATS_PER_COACH
from railyard.operators.ingest import normalise_route

#: Service ids that share a rank block; a block is ranked by one task.
RANK_BLOCK = 10_000
#: Extra trains have 24 coaches and are filled to 85 %.
EXTRA_SEATS = 1224
DEFAULT_COACHES = 16


def platform_reassignment(timetable: DataFrame, gap: int = 30) -> DataFrame:
    """Give every service a platform on which the service before left at least ``gap`` minutes earlier.

    Services of a date are placed in order of time, then id.  One keeps its
    platform if that is free, else takes the nearest free one by number, the
    lower on a tie.  ``new_platform`` is null if none is free or the time is
    not a 24-hour ``HH:MM``.

    A date is read as a sorted stream.  All that a task remembers is the last
    departure from each platform, so a date of any length fits.
    """
    numbers = [r[0] for r in timetable.select("platform_number").where("platform_number IS NOT NULL").distinct().collect()]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        today, left = None, {}
        for batch in batches:
            new = []
            for date, minute, platform in zip(*(batch.column(c).to_pylist() for c in ("service_date", "minute", "platform_number"))):
                if date != today:
                    today, left = date, {}
                free = [p for p in numbers if minute is not None and left.get(p, -gap) <= minute - gap]
                wanted = min(numbers) if platform is None else platform
                new.append(min(free, key=lambda p: (abs(p - wanted), p)) if free else None)
                if free:
                    left[new[-1]] = minute
            yield batch.drop_columns(["minute"]).append_column("new_platform", pa.array(new, pa.int32()))

    hour, minute = (F.substring("departure_time", at, 2).cast("int") for at in (1, 4))
    services = timetable.select("service_id", "service_date", "platform_number",
                                F.when(F.col("departure_time").rlike(CLOCK), hour * 60 + minute).alias("minute"))
    ordered = services.repartition("service_date").sortWithinPartitions("service_date", "minute", "service_id")
    return ordered.mapInArrow(place, "service_id long, service_date date, platform_number int, new_platform int")


def coach_lines(plan: DataFrame) -> DataFrame:
    """The line in which each service of a date gives (``spare``) or gets coaches: its ``amount`` and those before it.

    Lines go by amount, largest first, then service id.  Sums over whole
    blocks of a line are taken first, so no task sorts a whole date.
    """
    line = plan.where("coach_gap != 0").select(
        "service_date", "service_id", (F.col("coach_gap") < 0).alias("spare"), F.abs("coach_gap").cast("long").alias("amount"),
        F.floor(F.col("service_id") / RANK_BLOCK).alias("block"))
    part = ["service_date", "spare", "amount", "block"]
    ahead = Window.partitionBy("service_date", "spare").orderBy(F.desc("amount"), "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = line.groupBy(*part).agg(F.sum("amount").alias("total"))
    blocks = blocks.select(*part, F.coalesce(F.sum("total").over(ahead), F.lit(0)).alias("ahead"))
    inside = Window.partitionBy(*part).orderBy("service_id")
    return line.withColumn("rank", F.row_number().over(inside)).join(blocks, part).select(
        "service_date", "service_id", "spare", "amount", (F.col("ahead") + (F.col("rank") - 1) * F.col("amount")).alias("before"))


def coach_reallocation(plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move spare coaches to services of the same date that need more.

    ``plan`` has a ``coach_gap`` per service: coaches needed above 0, to spare
    below.  The n-th spare coach of a date goes to the n-th needed one.
    Returns (moves with their number of coaches, services that stay short with
    the coaches still missing).
    """
    lines = coach_lines(plan)
    coaches = lines.select("service_date", "spare", "service_id", F.explode(
        F.sequence("before", F.col("before") + F.col("amount") - 1)).alias("place"))
    spare = coaches.where("spare").select("service_date", "place", F.col("service_id").alias("from_service_id"))
    needed = coaches.where("NOT spare").select("service_date", "place", F.col("service_id").alias("to_service_id"))
    moves = spare.join(needed, ["service_date", "place"]).groupBy("service_date", "from_service_id", "to_service_id").agg(
        F.count("*").cast("int").alias("coaches"))
    supply = lines.where("spare").groupBy("service_date").agg(F.sum("amount").alias("supply"))
    got = F.least(F.greatest(F.coalesce("supply", F.lit(0)) - F.col("before"), F.lit(0)), F.col("amount"))
    short = lines.where("NOT spare").join(broadcast_if_small(supply), "service_date", "left").select(
        "service_date", "service_id", (F.col("amount") - got).cast("int").alias("missing")).where("missing > 0")
    return moves, short


def supplementary_trains(timetable: DataFrame, expected: DataFrame) -> DataFrame:
    """Routes and dates on which passengers are left waiting, with the extra trains that would clear the queue.

    Those whom a service leaves behind join the next one of the route and date.
    The queue after a service is the running sum of passengers less seats,
    above its lowest point so far.  ``expected`` holds ``service_id`` and
    ``expected_demand``; services without it take no part.
    """
    seats = F.greatest(F.coalesce("num_coaches", F.lit(DEFAULT_COACHES)).cast("long") * SEATS_PER_COACH, F.lit(0))
    services = timetable.join(expected.where("expected_demand IS NOT NULL").select("service_id", "expected_demand"), "service_id")
    services = services.select(normalise_route(F.col("route_id")).alias("route_id"), "service_date", "departure_time", "service_id",
                               (F.col("expected_demand") - seats).alias("excess"))
    so_far = Window.partitionBy("route_id", "service_date").orderBy("departure_time", "service_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    queue = services.withColumn("total", F.sum("excess").over(so_far)).withColumn(
        "waiting", F.col("total") - F.least(F.lit(0), F.min("total").over(so_far)))
    order = F.struct("departure_time", "service_id")
    found = queue.groupBy("route_id", "service_date").agg(
        F.max("waiting").alias("peak_waiting"),
        F.max_by("waiting", order).alias("stranded"),
        F.min(F.struct(-F.col("waiting"), "departure_time", "service_id")).alias("peak"))
    return found.where("peak_waiting > 0").select(
        "route_id", "service_date", "peak_waiting", F.col("peak.departure_time").alias("peak_time"), "stranded",
        F.ceil(F.col("stranded") / EXTRA_SEATS).alias("extra_trains"))


# Reference SQL: the queue service by service.
SUPPLEMENTARY_TRAINS_SQL = f"""
WITH RECURSIVE e AS ({EXPECTED_DEMAND_SQL}),
s AS (SELECT e.route_id, service_date, departure_time, expected_demand - greatest(0, coalesce(num_coaches, 16) * 60) AS excess,
             row_number() OVER (PARTITION BY e.route_id, service_date ORDER BY departure_time, service_id) AS n
      FROM timetable JOIN e USING (service_id) WHERE expected_demand IS NOT NULL),
q AS (SELECT *, greatest(0, excess) AS waiting FROM s WHERE n = 1
      UNION ALL SELECT s.*, greatest(0, q.waiting + s.excess) FROM q JOIN s
        ON s.route_id = q.route_id AND s.service_date = q.service_date AND s.n = q.n + 1)
SELECT route_id, service_date, CAST(max(waiting) AS BIGINT) AS peak_waiting, arg_max(departure_time, (waiting, -n)) AS peak_time,
       CAST(arg_max(waiting, n) AS BIGINT) AS stranded, CAST(ceil(arg_max(waiting, n) / 1224) AS BIGINT) AS extra_trains
FROM q GROUP BY route_id, service_date HAVING max(waiting) > 0
"""
