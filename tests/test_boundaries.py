"""Threshold, tie and empty-input behaviour on small hand-built tables."""

from __future__ import annotations

import datetime as dt
from railyard.models.coach import CoachModel, recommend_coaches
from railyard.operators import demand, enrich, filters, topk

from helpers import departure_rows


def _col(df, name):
    return [r[name] for r in df.collect()]


def test_punctuality_and_zero_capacity(spark):
    dep = departure_rows(spark, [{"delay_minutes": 0}, {"delay_minutes": 5}, {"delay_minutes": 6},
                                 {"delay_minutes": None}])
    out = enrich.with_punctuality(dep).orderBy("train_id").collect()
    assert [(r.on_time, r.delayed) for r in out] == [(1, 0), (0, 0), (0, 1), (None, None)]
    occ = enrich.with_occupancy(departure_rows(spark, [{"num_coaches": 0}, {"passenger_count": None},
                                                       {"num_coaches": 12, "passenger_count": 9}]))
    vals = [(r.seat_capacity, r.occupancy_pct) for r in occ.orderBy("train_id").collect()]
    # 9 / 720 x 100 = 1.25 exactly, a tie that rounds to the even 1.2
    assert vals == [(0, 0.0), (600, None), (720, 1.2)]


def test_filters(spark):
    dep = departure_rows(spark, [{"route_id": "AAA-BBB", "date": dt.date(2024, 1, d)} for d in range(1, 11)]
                         + [{"route_id": "CCC-DDD", "date": dt.date(2024, 3, 2)}])
    assert filters.filter_routes(dep, []).count() == 11
    assert filters.filter_routes(dep, [" aaa-bbb "]).count() == 10
    assert filters.filter_dates(dep, "2024-01-03", "2024-01-05").count() == 3
    assert filters.filter_dates(dep, "2024-01-03", None).count() == 11
    assert filters.filter_dates(dep, "2024-01-05", "2024-01-03").count() == 0
    window = filters.trailing_window(dep, 60)
    # 2024-03-02 minus 60 days is 2024-01-02 (2024 is a leap year)
    assert sorted(_col(window, "date")) == [dt.date(2024, 1, 1 + i) for i in range(1, 10)] + [dt.date(2024, 3, 2)]
    assert filters.trailing_window(dep.where("false")).count() == 0


def test_weekly_and_heatmap_keep_missing_days(spark):
    dep = departure_rows(spark, [{"day_of_week": "Monday", "passenger_count": 3},
                                 {"day_of_week": "Monday", "passenger_count": 4},
                                 {"day_of_week": "Funday", "passenger_count": 99}])
    week = demand.weekly_demand(dep).orderBy("day_index").collect()
    assert [r.day_of_week for r in week][0] == "Monday" and len(week) == 7
    assert week[0].avg_passengers == 3.5 and week[6].avg_passengers is None
    heat = demand.demand_heatmap(dep).first()
    # 3.5 rounds half to even to 4; a day with no rows is null
    assert heat.Monday == 4.0 and heat.Sunday is None


def test_half_even_means(spark):
    dep = departure_rows(spark, [{"occupancy_pct": 70.1, "passenger_count": 1},
                                 {"occupancy_pct": 70.2, "passenger_count": 2},
                                 {"occupancy_pct": 70.3, "passenger_count": 2},
                                 {"occupancy_pct": 70.4, "passenger_count": 2}])
    r = demand.route_summary(dep).first()
    # mean occupancy 70.25 is an exact tie -> 70.2; passengers 1.75 -> 1.8
    assert (r.avg_occupancy, r.avg_passengers, r.total_trains) == (70.2, 1.8, 4)


def test_coach_sizing_examples(spark):
    model = CoachModel(0.0, {"route_encoded": 0.0, "departure_hour": 0.0, "month": 0.0, "is_weekend": 0.0,
                             "is_holiday": 1.0}, ["AAA-BBB"], 1)
    slots = spark.createDataFrame([(1, "AAA-BBB", 9, 1, 0, -10), (2, " aaa-bbb", 9, 1, 0, 800),
                                   (3, "AAA-BBB", 9, 1, 0, 5000), (4, "ZZZ-YYY", 9, 1, 0, 1)],
                                  "slot_id long, route_id string, hour int, month int, is_weekend int, is_holiday int")
    recs, rejected = recommend_coaches(model, slots)
    got = {r.slot_id: (r.recommended_coaches, r.expected_occupancy, r.predicted_demand) for r in recs.collect()}
    assert got == {1: (8, 0.0, 0), 2: (16, 83.3, 800), 3: (24, 347.2, 5000)}
    assert _col(rejected, "slot_id") == [4]


def test_latest_history_and_sample(spark):
    dep = departure_rows(spark, [{"date": dt.date(2024, 1, 1 + i % 20), "passenger_count": i} for i in range(60)])
    latest = topk.latest_departures(dep, 5).orderBy("rank").collect()
    assert [r.train_id for r in latest] == [1059, 1039, 1019, 1058, 1038]
    hist = topk.route_history(dep, n=14)
    assert hist.count() == 14 and max(_col(hist, "days_back")) == 14
    s1 = [r.train_id for r in topk.sample_departures(dep, 10, 1).orderBy("sample_rank").collect()]
    s2 = [r.train_id for r in topk.sample_departures(dep.repartition(7), 10, 1).orderBy("sample_rank").collect()]
    assert s1 == s2 and len(set(s1)) == 10
    assert topk.sample_departures(dep, 500).count() == 60


def test_expected_demand_builds_the_factor_first(spark):
    import datetime as dt

    from railyard.operators.enrich import expected_demand

    # 560 x (0.61 x 1.25) reaches 427; (560 x 0.61) x 1.25 falls just short of it.
    service = spark.createDataFrame([(1, "OAK-ELM", dt.date(2025, 1, 4), "06:00", 6, 10, 1)],
                                    "service_id long, route_id string, service_date date, departure_time string, "
                                    "departure_hour int, num_coaches int, platform_number int")
    routes = spark.createDataFrame([("OAK-ELM", "Oakford", "Elmley", 710, 560)],
                                   "route_id string, source string, destination string, distance_km int, base_demand int")
    profile = spark.createDataFrame([(6, 0.61)], "hour int, multiplier double")
    holidays = spark.createDataFrame([], "holiday_date date, holiday_name string")
    assert expected_demand(service, routes, profile, holidays).first().expected_demand == 427
