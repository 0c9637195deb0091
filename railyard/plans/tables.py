"""Loading the stored tables a job works from.

``root`` is a folder holding one parquet table per name (``departures``,
``delay_reports``, ``routes``, ...).  Clean departures and clean delay reports
are derived from the raw feeds with the ingest operators, so every report
reflects the current, validated version of each train.

Clean departures are materialised once per feed: the first job that needs
them writes them as a table under the session's checkpoint folder, and later
jobs read that table instead of repeating the feed's dedupe shuffle.  The
table is keyed by a fingerprint of the feed's files (path, size and
modification time), so a changed feed is derived afresh.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from railyard.operators.ingest import canonical_cause, clean_delay_reports, clean_departures
from railyard.schema import DEPARTURES
from railyard.session import scratch_path
from railyard.sources.tables import read_table, table_path

_LOCK = threading.RLock()
_MATERIALISED: dict[tuple[str, str], str] = {}


def fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: names, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    entries = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        entries.append(f"{f.getPath().toString()}|{f.getLen()}|{f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(entries)).encode()).hexdigest()


def raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table, read with its declared schema."""
    return read_table(spark, root, name)


def feed_key(spark: SparkSession, root: str) -> str:
    """A key of the departures feed under ``root`` that changes with its files."""
    return fingerprint(spark, table_path(root, "departures"))


def departures(spark: SparkSession, root: str) -> DataFrame:
    """Clean departures derived from the raw feed under ``root``, materialised once per feed."""
    feed = read_table(spark, root, "departures")
    key = (spark.sparkContext.applicationId, feed_key(spark, root))
    with _LOCK:
        path = _MATERIALISED.get(key)
        if path is None:
            path = scratch_path(spark, "clean-departures")
            clean_departures(feed).write.mode("errorifexists").parquet(path)
            _MATERIALISED[key] = path
    return spark.read.schema(DEPARTURES).parquet(path)


def delay_reports(spark: SparkSession, root: str) -> DataFrame:
    """Clean delay reports derived from the raw reports under ``root``."""
    return clean_delay_reports(read_table(spark, root, "delay_reports"))


def report_causes(spark: SparkSession, root: str) -> DataFrame:
    """(train_id, canonical cause) of every report, repeats included.

    Enough for anything that only needs the *set* of causes per train, and
    it skips the report_id de-duplication shuffle.
    """
    reports = read_table(spark, root, "delay_reports")
    return reports.select("train_id", canonical_cause(F.col("cause")).alias("cause"))
