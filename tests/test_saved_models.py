"""Scoring with saved models, and forecasts held against later departures."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from railyard.models import backtest, coach, delay, demand
from railyard.models.features import FeatureEncoder
from railyard.models.store import contents_key
from railyard.plans import modeling, tables

from helpers import departure_rows


@pytest.fixture(scope="module")
def models(spark, data_root):
    """Small models of the 60 busiest routes."""
    dep = tables.departures(spark, os.path.join(data_root, "sf0.001"))
    busy = [r.route_id for r in dep.groupBy("route_id").count().orderBy("count", ascending=False).limit(60).collect()]
    known = dep.where(dep.route_id.isin(busy)).cache()
    codes = FeatureEncoder.fit(known)
    return (demand.fit_demand_model(known, codes, numTrees=3, maxDepth=3),
            delay.fit_delay_model(known, codes, maxIter=2, maxDepth=2), coach.fit_coach_model(known, codes))


def test_saved_models_score_new_trains_without_fitting(spark, data_root, models, scratch, monkeypatch):
    for name, model in zip(("demand", "delay"), models):
        model.save(os.path.join(scratch, name))
    models[2].save(spark, os.path.join(scratch, "coach"))

    def fail(*_, **__):
        raise AssertionError("scoring must not fit")

    for module, name in ((modeling, "train_models_before"), (demand, "fit_demand_model"), (delay, "fit_delay_model")):
        monkeypatch.setattr(module, name, fail)
    root = os.path.join(data_root, "sf0.001")
    got = modeling.score_new_departures(spark, root, "2024-07-01 00:00:00", scratch).collect()
    first = {}
    for r in tables.raw(spark, root, "departures").select("train_id", "loaded_at").collect():
        first[r.train_id] = min(first.get(r.train_id, r.loaded_at), r.loaded_at)
    clean = {r.train_id for r in tables.departures(spark, root).select("train_id").collect()}
    assert sorted(r.train_id for r in got) == sorted(t for t in clean if first[t] >= dt.datetime(2024, 7, 1))


def test_forecasts_beside_what_ran(spark):
    day = dt.date(2024, 9, 2)
    dep = departure_rows(spark, [
        {"route_id": "A-B", "date": day, "departure_hour": 9, "passenger_count": 100},
        {"route_id": "A-B", "date": day, "departure_hour": 9, "passenger_count": 101},
        {"route_id": "A-B", "date": day, "departure_hour": 12, "passenger_count": 0},
        {"route_id": "A-B", "date": day, "departure_hour": 14, "passenger_count": None},
        {"route_id": "C-D", "date": day, "passenger_count": None}])
    forecast = spark.createDataFrame(
        [(1, day, "A-B", 9, 70), (2, day, "A-B", 14, 60), (3, day, "C-D", 9, 5), (4, dt.date(2024, 9, 3), "A-B", 9, 5)],
        "request_id long, date date, route_id string, departure_hour int, predicted_demand int")
    got = backtest.forecast_accuracy(forecast, dep)
    assert {tuple(r) for r in got.collect()} == {(1, day, "A-B", 70, 3, 67.0, 100.5, 3.0), (2, day, "A-B", 60, 3, 67.0, None, -7.0)}
    assert tuple(backtest.forecast_error(got).first()) == (5.0, -2.0, 2)


def test_a_model_is_named_by_its_rows(spark):
    rows = [{"train_id": i, "passenger_count": 100 + i} for i in range(20)]
    key = contents_key(departure_rows(spark, rows))
    assert key == contents_key(departure_rows(spark, rows).repartition(3))
    assert key != contents_key(departure_rows(spark, [*rows[:-1], {"train_id": 19, "passenger_count": 1}]))
