"""Dwell times, knock-on delays, platform and coach changes and extra trains on small hand-worked tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np

from railyard.operators import delay_chains, dwell, replanning, shifts
from railyard.schema import PLATFORM_STOPS, TIMETABLE

from helpers import departure_rows

DAY = dt.date(2024, 3, 1)


def at(day: int, clock: str) -> dt.datetime:
    return dt.datetime.combine(DAY, dt.time.fromisoformat(clock)) + dt.timedelta(days=day - 1)


def test_dwell_is_cut_at_midnight_and_counts_overlaps_once(spark):
    stops = [(1, 1, 4, at(1, "10:00"), at(1, "10:10")), (1, 1, 4, at(1, "10:00"), at(1, "10:10")),
             (2, 2, 4, at(1, "10:05"), at(1, "10:20")), (3, 3, 4, at(1, "10:20"), at(1, "10:25")),
             (4, 4, 4, at(1, "23:30"), at(3, "00:00")), (5, 5, 7, at(1, "10:00"), at(1, "10:00")),
             (6, 6, None, at(1, "10:00"), at(1, "10:05")), (7, 7, 7, None, at(1, "10:05")), (8, 8, 7, at(1, "10:00"), None)]
    stays, rejected = dwell.split_stops(spark.createDataFrame(stops, PLATFORM_STOPS))
    got = {(r.date, r.platform_number): tuple(r)[2:] for r in dwell.platform_dwell(stays).collect()}
    assert got == {(DAY, 4): (4, (10 + 15 + 5 + 1470) / 4, 20 + 5 + 30, 2),
                   (DAY + dt.timedelta(days=1), 4): (1, 1470.0, 1440.0, 1)}
    assert {(r.stop_id, r.reason) for r in rejected.collect()} == {
        (5, "not_after_arrival"), (6, "missing_platform"), (7, "missing_arrival"), (8, "missing_departure")}


def test_chain_of_late_trains_across_hours_and_midnight(spark):
    def train(train_id, day, clock, delay, platform=3):
        return {"train_id": train_id, "date": DAY + dt.timedelta(days=day - 1), "departure_time": clock,
                "delay_minutes": delay, "platform_number": platform}

    dep = departure_rows(spark, [
        train(1, 1, "23:15", 50), train(2, 1, "23:50", 20), train(3, 2, "00:05", 6), train(4, 2, "00:11", 9),
        train(5, 2, "03:00", 5), train(6, 2, "03:01", 90), train(7, 2, "04:30", 30), train(8, 2, "06:00", 600),
        train(9, 2, "09:00", 6), train(10, 2, "09:00", 7), train(11, 2, None, 99), train(12, 2, "09:01", None),
        train(13, 2, "00:00", 99, 4)])
    causes = spark.createDataFrame([(1, "Weather"), (1, None), (1, "Crew Delay"), (1, "Weather"), (2, "Signal Fault")],
                                   "train_id long, cause string")
    got = {r.first_train_id: tuple(r)[1:] for r in delay_chains.knock_on_delays(dep, causes).collect()}
    # Train 3 leaves at 00:11, just when train 4 should, so train 4 isn't held up.
    assert got == {1: (3, at(1, "23:15"), [1, 2, 3], 50, 26, ["Crew Delay", "Weather"]),
                   6: (3, at(2, "03:01"), [6, 7], 90, 30, []),
                   8: (3, at(2, "06:00"), [8, 9, 10], 600, 13, [])}


def services(spark, rows):
    return spark.createDataFrame([(i, "AAA-BBB", day, clock, 9, coaches, platform)
                                  for i, day, clock, coaches, platform in rows], TIMETABLE)


def test_platforms_are_free_when_a_service_gets_them(spark):
    chance = np.random.default_rng(3)
    rows = [(i, DAY + dt.timedelta(days=int(chance.integers(3))), f"{chance.integers(5, 8):02}:{chance.integers(60):02}", 9,
             int(chance.choice([1, 2, 5]))) for i in range(120)] + [(900, DAY, "25:00", 9, 1), (901, DAY, None, 9, 2)]
    got = {r.service_id: r.new_platform for r in replanning.platform_reassignment(services(spark, rows).repartition(5), 20).collect()}
    want, placed = {900: None, 901: None}, defaultdict(list)
    for i, day, clock, _, platform in sorted(rows[:120], key=lambda r: (r[1], r[2], r[0])):
        minute = int(clock[:2]) * 60 + int(clock[3:])
        free = [p for p in (1, 2, 5) if all(minute - m >= 20 for m in placed[day, p])]
        want[i] = platform if platform in free else min(free, key=lambda p: (abs(p - platform), p), default=None)
        placed[day, want[i]].append(minute)
    assert got == want
    assert None in [want[i] for i in range(120)]
    assert replanning.platform_reassignment(services(spark, [])).collect() == []


def test_coaches_move_in_line(spark):
    plan = spark.createDataFrame([(1, DAY, -5), (2, DAY, -2), (3, DAY, 3), (4, DAY, 3), (5, DAY, 2), (6, DAY, 0), (7, DAY, None),
                                  (8, dt.date(2024, 3, 2), 4)], "service_id long, service_date date, coach_gap int")
    moves, short = replanning.coach_reallocation(plan)
    assert {tuple(r)[1:] for r in moves.collect()} == {(1, 3, 3), (1, 4, 2), (2, 4, 1), (2, 5, 1)}
    assert {tuple(r)[1:] for r in short.collect()} == {(5, 1), (8, 4)}


def test_coaches_given_equal_coaches_taken(spark, monkeypatch):
    monkeypatch.setattr(replanning, "RANK_BLOCK", 7)
    chance = np.random.default_rng(5)
    gaps = {i: int(g) for i, g in enumerate(chance.integers(-9, 10, 200))}
    plan = spark.createDataFrame([(i, DAY, g) for i, g in gaps.items()], "service_id long, service_date date, coach_gap int")
    moves, short = replanning.coach_reallocation(plan)
    lines = [[i for i in sorted(gaps, key=lambda i: (-abs(gaps[i]), i)) if gaps[i] * sign > 0 for _ in range(abs(gaps[i]))]
             for sign in (-1, 1)]
    want = defaultdict(int)
    for pair in zip(*lines):
        want[pair] += 1
    assert {(r.from_service_id, r.to_service_id): r.coaches for r in moves.collect()} == want
    assert sum(r.missing for r in short.collect()) == max(0, len(lines[1]) - len(lines[0]))


def test_queue_of_waiting_passengers(spark):
    rows = [(1, DAY, "08:00", 10, 1), (2, DAY, "09:00", 10, 1), (3, DAY, "10:00", 10, 1), (4, dt.date(2024, 3, 2), "08:00", None, 1)]
    expected = spark.createDataFrame([(1, 900), (2, 300), (3, 700), (4, 960)], "service_id long, expected_demand long")
    got = replanning.supplementary_trains(services(spark, rows), expected).collect()
    assert [tuple(r) for r in got] == [("AAA-BBB", DAY, 300, "08:00", 100, 1)]


def test_planted_shift_is_found_and_steady_routes_stay_whole(spark):
    def trains(route, level):
        return [{"train_id": 1000 * ord(route) + k, "route_id": route, "date": DAY + dt.timedelta(days=k), "passenger_count": level(k)}
                for k in range(60)]

    # A season that doubles demand on all routes is no shift.  Two equal routes keep the median where it is.
    season = [100 + 100 * (k > 40) for k in range(60)]
    steady = {"A": 1, "B": 2, "D": 2, "E": 5}
    dep = departure_rows(spark, [t for route, n in steady.items() for t in trains(route, lambda k: n * season[k])]
                         + trains("C", lambda k: season[k] * (1 if k < 25 else 3) + k % 2))
    got = [tuple(r)[:4] for r in shifts.demand_shifts(dep).orderBy("route_id", "start_date").collect()]
    end, cut = DAY + dt.timedelta(days=59), DAY + dt.timedelta(days=25)
    assert got == sorted([(route, DAY, end, 60) for route in steady]
                         + [("C", DAY, cut - dt.timedelta(days=1), 25), ("C", cut, end, 35)])
    assert shifts.periods([1 / 3] * 50) == [(0, 50)]
    assert shifts.periods([5.0]) == [(0, 1)]
