"""Streaming ingest of the departures feed, with rollups kept current.

The feed is read with ``readStream`` in arrival order.  Every micro-batch is
merged into the clean table by train_id with the same rule as the batch
upsert (the newest ``loaded_at`` wins; a rejected current message moves the
train to the quarantine), so late messages and corrections land on the right
train and day whenever they arrive.  Progress is checkpointed by Structured
Streaming; state lives in numbered snapshots (see ``snapshots``), which makes
every batch idempotent under replay.

After each merge the route summary and the daily platform rollup are
refreshed from the new snapshot, with the same operators as the batch
reports, so their exact rounding is unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from railyard.operators.demand import route_summary
from railyard.operators.ingest import upsert_departures
from railyard.operators.platforms import platform_daily
from railyard.schema import DEPARTURES, QUARANTINE
from railyard.streaming import snapshots


@dataclass
class DepartureStreamTables:
    """Where a departures stream keeps its tables (all under ``root``)."""

    root: str

    @property
    def clean(self) -> str:
        return f"{self.root.rstrip('/')}/departures"

    @property
    def quarantine(self) -> str:
        return f"{self.root.rstrip('/')}/quarantine"

    @property
    def route_summary(self) -> str:
        return f"{self.root.rstrip('/')}/route_summary"

    @property
    def platform_daily(self) -> str:
        return f"{self.root.rstrip('/')}/platform_daily"

    def read(self, spark: SparkSession, which: str) -> DataFrame:
        """The latest complete version of one of the stream's tables."""
        schema = {"clean": DEPARTURES, "quarantine": QUARANTINE}.get(which)
        path = getattr(self, which)
        if schema is None:
            v = snapshots.latest_version(spark, path)
            if v is None:
                raise ValueError(f"no complete version of {which} yet")
            return spark.read.parquet(snapshots.version_path(path, v))
        return snapshots.read_snapshot(spark, path, schema)


def merge_batch(tables: DepartureStreamTables, batch: DataFrame, batch_id: int,
                rollups: bool = True) -> None:
    """Merge one micro-batch of feed messages into the stream's tables."""
    spark = batch.sparkSession
    clean = snapshots.read_snapshot(spark, tables.clean, DEPARTURES, before=batch_id)
    quarantine = snapshots.read_snapshot(spark, tables.quarantine, QUARANTINE, before=batch_id)
    merged, merged_q = upsert_departures(clean, quarantine, batch)
    snapshots.write_snapshot(merged, tables.clean, batch_id)
    snapshots.write_snapshot(merged_q, tables.quarantine, batch_id)
    if rollups:
        current = spark.read.schema(DEPARTURES).parquet(snapshots.version_path(tables.clean, batch_id))
        snapshots.write_snapshot(route_summary(current), tables.route_summary, batch_id)
        snapshots.write_snapshot(platform_daily(current), tables.platform_daily, batch_id)


def start_departures_stream(feed: DataFrame, tables: DepartureStreamTables, checkpoint: str,
                            available_now: bool = True, rollups: bool = True) -> StreamingQuery:
    """Start merging a streaming departures feed into ``tables``.

    ``feed`` is a streaming DataFrame with the departures schema.  With
    ``available_now`` the query processes what is available and stops; a later
    start with the same ``checkpoint`` resumes after the last committed batch.
    """
    writer = feed.writeStream.foreachBatch(
        lambda df, batch_id: merge_batch(tables, df, batch_id, rollups)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def departures_feed_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Read feed files dropped into ``folder`` as a stream, oldest file first."""
    return (spark.readStream.schema(DEPARTURES)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))
