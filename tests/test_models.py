"""Model invariants: quality against trivial baselines, ranges, persistence, exact least squares."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from railyard.models import coach, delay, demand, features, store
from railyard.models.store import ModelSet
from railyard.plans import modeling, tables

from helpers import departure_rows


@pytest.fixture(scope="module")
def small(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    dep = tables.departures(spark, root).cache()
    models = ModelSet(dep, key=f"tests:{root}")
    yield root, dep, models
    dep.unpersist()


def test_codes_are_alphabetical_plain_numbers(small, spark):
    _, dep, models = small
    enc = features.encode_features(dep, models.encoder)
    days = {r.day_of_week: r.day_of_week_num for r in
            models.encoder.transform(dep.select("train_id", "route_id", "day_of_week")).select(
                "day_of_week", "day_of_week_num").distinct().collect()}
    assert days == {"Friday": 0, "Monday": 1, "Saturday": 2, "Sunday": 3, "Thursday": 4, "Tuesday": 5, "Wednesday": 6}
    assert models.encoder.routes == sorted(models.encoder.routes)
    assert enc.count() == dep.count()
    meta = models.encoder.transform(dep.limit(5)).schema["route_encoded"].metadata
    assert "ml_attr" not in meta


def test_holdout_split_is_stable_and_about_a_fifth(small):
    _, dep, _ = small
    a = {r.train_id: r.is_test for r in features.holdout_split(dep).collect()}
    b = {r.train_id: r.is_test for r in features.holdout_split(dep.repartition(11)).collect()}
    assert a == b
    assert 0.17 < sum(a.values()) / len(a) < 0.23


def test_demand_forest_beats_the_mean_and_stays_in_range(small, spark):
    root, dep, models = small
    rows = demand.demand_rows(dep, models.encoder)
    train = rows.where(~F.col("is_test"))
    lo, hi, mean = train.agg(F.min("passenger_count"), F.max("passenger_count"), F.avg("passenger_count")).first()
    held = demand.holdout_predictions(models.demand, dep)
    mae = held.agg(F.avg(F.abs(F.col("passenger_count") - F.col("prediction")))).first()[0]
    base = held.agg(F.avg(F.abs(F.col("passenger_count") - F.lit(mean)))).first()[0]
    assert mae < base
    p = demand.predict_demand(models.demand, dep).agg(F.min("predicted_demand"), F.max("predicted_demand")).first()
    assert lo <= p[0] and p[1] <= hi
    imp = demand.feature_importance(models.demand, spark).collect()
    assert len(imp) == 8 and abs(sum(r.importance for r in imp) - 1) < 1e-9
    assert [r["rank"] for r in imp] == list(range(1, 9))


def test_demand_forest_learns_from_rows_gathered_by_equal_features(spark, monkeypatch):
    monkeypatch.setattr(demand, "POINTS", 1)
    dep = departure_rows(spark, [{"departure_hour": h, "passenger_count": 100 * h + i}
                                 for h in (6, 7, 8) for i in range(40)])
    points, rows = demand.training_points(dep)
    found = {r.departure_hour: (r.passenger_count, r.weight) for r in points.collect()}
    assert rows == 120 and points.count() == 3
    assert found == {h: (100 * h + 19.5, 40.0) for h in (6, 7, 8)}


def test_demand_forest_keeps_few_feature_sets_apart_for_its_samples(spark):
    dep = departure_rows(spark, [{"passenger_count": 300 + i} for i in range(200)])
    points, _ = demand.training_points(dep)
    assert points.count() >= 199
    scores = demand.predict_demand(demand.fit_demand_model(dep, numTrees=5, maxDepth=2), dep)
    assert scores.where("predicted_demand NOT BETWEEN 300 AND 499").count() == 0


def test_large_training_tables_get_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_TASK", 10)
    laid_out = features.stable_layout(departure_rows(spark, [{} for _ in range(200)]))
    assert laid_out.rdd.getNumPartitions() == 20 and laid_out.count() == 200


def test_saved_models_score_identically(small, spark, scratch):
    _, dep, models = small
    models.demand.save(os.path.join(scratch, "demand"))
    models.delay.save(os.path.join(scratch, "delay"))
    again = demand.DemandModel.load(os.path.join(scratch, "demand"))
    a = demand.predict_demand(models.demand, dep).orderBy("train_id").collect()
    b = demand.predict_demand(again, dep).orderBy("train_id").collect()
    assert a == b
    d_again = delay.DelayModel.load(os.path.join(scratch, "delay"))
    pa = delay.delay_probability(models.delay, dep).orderBy("train_id").collect()
    pb = delay.delay_probability(d_again, dep).orderBy("train_id").collect()
    assert pa == pb


def test_least_squares_equals_numpy(small):
    _, dep, models = small
    m = models.coach
    rows = features.complete_rows(dep, ["passenger_count", "route_id", "departure_hour", "month", "is_weekend",
                                        "is_holiday"])
    enc = models.encoder.transform(rows.select("train_id", "route_id", "day_of_week", "passenger_count",
                                               "departure_hour", "month", "is_weekend", "is_holiday")).toPandas()
    x = np.column_stack([np.ones(len(enc))] + [enc[c].to_numpy(float) for c in features.COACH_FEATURES])
    beta, *_ = np.linalg.lstsq(x, enc["passenger_count"].to_numpy(float), rcond=None)
    ours = np.array([m.intercept] + [m.coefficients[c] for c in features.COACH_FEATURES])
    assert np.allclose(ours, beta, rtol=1e-9, atol=1e-9)


def test_collinear_least_squares_takes_minimum_norm(spark):
    # two features always equal: the slopes split evenly (minimum norm)
    dep = departure_rows(spark, [{"departure_hour": h, "month": h, "passenger_count": 10 * h + 5,
                                  "route_id": r} for h in range(1, 9) for r in ["AAA-BBB", "CCC-DDD"]])
    dep = dep.withColumn("is_weekend", F.lit(0)).withColumn("is_holiday", F.lit(0))
    m = coach.fit_coach_model(dep)
    assert abs(m.coefficients["departure_hour"] - 5) < 1e-9 and abs(m.coefficients["month"] - 5) < 1e-9
    assert abs(m.intercept - 5) < 1e-9


def test_timetable_delay_risk(small, spark, tmp_path):
    root, _, models = small
    rejected = str(tmp_path / "rejected")
    rows = modeling.timetable_delay_risk(spark, root, rejected).collect()
    unscored = spark.read.parquet(rejected)
    assert unscored.where("reason IS NULL").count() == 0
    assert len(rows) + unscored.count() == tables.raw(spark, root, "timetable").count()
    assert rows and all(0.0 <= r.probability <= 1.0 for r in rows)
    assert all(r.likely_delayed == int(r.probability > 0.5) for r in rows)
    known = set(models.encoder.routes)
    assert {r.route_id for r in rows} <= known
    assert len({r.service_id for r in rows}) == len(rows)


def test_a_changed_feed_gets_its_own_codes(spark, tmp_path):
    feed = str(tmp_path / "departures.parquet")
    departure_rows(spark, [{"route_id": "AAA-BBB"}, {"route_id": "CCC-DDD"}]).write.parquet(feed)
    assert modeling.encode_features(spark, str(tmp_path)).count() == 2
    departure_rows(spark, [{"route_id": "BBB-CCC", "train_id": 7}]).write.mode("append").parquet(feed)
    codes = {r.train_id: r.route_encoded for r in modeling.encode_features(spark, str(tmp_path)).collect()}
    assert codes == {1000: 0, 7: 1, 1001: 2}


def test_another_process_loads_the_saved_model(spark, tmp_path, monkeypatch):
    dep = departure_rows(spark, [{"passenger_count": 100 + 7 * i, "departure_hour": 5 + i % 9} for i in range(40)])
    fitted = ModelSet(dep, "saved-model-test", str(tmp_path)).coach
    store.forget("saved-model-test")
    monkeypatch.setattr(store, "fit_coach_model", None)
    assert ModelSet(dep, "saved-model-test", str(tmp_path)).coach.coefficients == fitted.coefficients
