"""Ingest, quarantine and upsert of the departures feed; cleaning of delay reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from railyard.operators import ingest
from railyard.operators.ingest import (
    clean_delay_reports, clean_departures, current_messages, quarantine_departures, split_current,
    upsert_departures,
)
from railyard.sources.tables import read_table

from helpers import as_rows, departure_rows

T0 = dt.datetime(2024, 1, 1, 8, 0)


def _at(h):
    return T0 + dt.timedelta(hours=h)


def test_latest_message_wins_and_validation(spark):
    feed = departure_rows(spark, [
        {"train_id": 1, "passenger_count": 100, "loaded_at": _at(0)},
        {"train_id": 1, "passenger_count": 150, "loaded_at": _at(5)},
        {"train_id": 1, "passenger_count": 150, "loaded_at": _at(5)},          # exact repeat
        {"train_id": 2, "route_id": " abc-def ", "loaded_at": _at(0)},
        {"train_id": 3, "passenger_count": 10, "loaded_at": _at(0)},
        {"train_id": 3, "passenger_count": -1, "occupancy_pct": None, "loaded_at": _at(1)},
        {"train_id": 4, "route_id": "  ", "loaded_at": _at(0)},
        {"train_id": 5, "date": None, "num_coaches": -2, "loaded_at": _at(0)},
        {"train_id": 6, "num_coaches": -1, "loaded_at": _at(0)},
        {"train_id": 7, "delay_minutes": -3, "passenger_count": None, "loaded_at": _at(0)},
        {"train_id": 8, "route_id": None, "loaded_at": _at(0)},
    ])
    clean = {r.train_id: r for r in clean_departures(feed).collect()}
    assert sorted(clean) == [1, 2]
    assert clean[1].passenger_count == 150 and clean[2].route_id == "ABC-DEF"
    q = {r.train_id: r.reason for r in quarantine_departures(feed).collect()}
    # train 3's older valid message must not stand in for its rejected current one
    assert q == {3: "negative_passengers", 4: "missing_route", 5: "missing_date", 6: "negative_coaches",
                 7: "negative_delay", 8: "missing_route"}


def test_ingest_is_order_and_partition_independent(spark, odd):
    feed = read_table(spark, odd, "departures")
    a = as_rows(clean_departures(feed).collect())
    b = as_rows(clean_departures(feed.repartition(13).orderBy(F.rand(7))).collect())
    assert a == b
    ids = feed.select("train_id").distinct().count()
    assert clean_departures(feed).count() + quarantine_departures(feed).count() == ids


def test_upsert_equals_ingest_for_any_cutoff_and_is_idempotent(spark, odd):
    feed = read_table(spark, odd, "departures").cache()
    full_clean, full_q = split_current(current_messages(feed))
    expected = as_rows(full_clean.collect())
    expected_q = as_rows(full_q.collect())
    for cutoff in ["2023-06-01", "2024-07-01", "2024-12-01"]:
        at = F.lit(cutoff).cast("timestamp_ntz")
        before, after = feed.where(F.col("loaded_at") < at), feed.where(F.col("loaded_at") >= at)
        clean, quarantine = split_current(current_messages(before))
        merged, merged_q = upsert_departures(clean, quarantine, after)
        assert as_rows(merged.collect()) == expected
        assert as_rows(merged_q.collect()) == expected_q
        again, again_q = upsert_departures(merged, merged_q, after)
        assert as_rows(again.collect()) == expected
        assert as_rows(again_q.collect()) == expected_q
    # batches split at two later cutoffs, applied in time order
    a1, a2 = F.lit("2024-03-01").cast("timestamp_ntz"), F.lit("2024-09-01").cast("timestamp_ntz")
    clean, quarantine = split_current(current_messages(feed.where(F.col("loaded_at") < a1)))
    clean, quarantine = upsert_departures(clean, quarantine,
                                          feed.where((F.col("loaded_at") >= a1) & (F.col("loaded_at") < a2)))
    clean, quarantine = upsert_departures(clean, quarantine, feed.where(F.col("loaded_at") >= a2))
    assert as_rows(clean.collect()) == expected
    feed.unpersist()


def test_delay_reports_cleaning(spark):
    # made-up staff reports for the test
    rows = [
        (1, 10, "AAA-BBB", dt.date(2024, 1, 1), "09:00", 7, 50.0, 1, " weather  ", None, T0),
        (1, 10, "AAA-BBB", dt.date(2024, 1, 1), "09:00", 7, 50.0, 1, " weather  ", None, T0),
        (2, 10, "AAA-BBB", dt.date(2024, 1, 1), "09:00", 7, 50.0, 1, "CREW delay", "x" * 20000, T0),
        (3, 11, "AAA-BBB", dt.date(2024, 1, 1), "09:00", 7, 50.0, 1, "aliens", "ünïcødé 文字", T0),
        (4, 12, "AAA-BBB", dt.date(2024, 1, 1), "09:00", 7, 50.0, 1, None, None, T0),
        (5, 12, "AAA-BBB", dt.date(2024, 1, 1), "09:00", 7, 50.0, 1, "", None, T0),
    ]
    from railyard.schema import DELAY_REPORTS
    out = {r.report_id: r for r in clean_delay_reports(spark.createDataFrame(rows, DELAY_REPORTS)).collect()}
    assert sorted(out) == [1, 2, 3, 4, 5]
    assert out[1].cause == "Weather" and out[2].cause == "Crew Delay"
    assert out[3].cause is None and out[4].cause is None and out[5].cause is None
    assert len(out[2].remarks) == 20000 and out[3].remarks == "ünïcødé 文字"


def test_upsert_needs_no_broadcast(spark, sf001):
    """A merge of two feeds of any size is one shuffle; joins that Spark guesses small would hold all trains in memory."""
    feed = read_table(spark, sf001, "departures")
    merged, rejected = upsert_departures(*split_current(current_messages(feed)), feed)
    for table in (merged, rejected):
        assert "Join" not in table._jdf.queryExecution().executedPlan().toString()


def test_large_feeds_are_sorted_in_more_and_smaller_parts(spark, monkeypatch):
    feed = departure_rows(spark, [{"train_id": i % 600, "loaded_at": dt.datetime(2024, 1, 1 + i // 600)}
                                  for i in range(1200)])
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 40)
    clean = clean_departures(feed)
    assert clean.rdd.getNumPartitions() == 30
    assert {(r.train_id, r.loaded_at.day) for r in clean.collect()} == {(i, 2) for i in range(600)}
