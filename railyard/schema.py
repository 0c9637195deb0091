"""Declared schemas of every table the library reads or writes.

Reading with a declared schema (never inferring) keeps types stable across
formats and makes a malformed file fail at the scan instead of deep in a job.
"""

from pyspark.sql import types as T

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DEPARTURES = _struct(
    ("train_id", _L), ("route_id", _S), ("source", _S), ("destination", _S),
    ("distance_km", _I), ("date", _DATE), ("departure_time", _S), ("departure_hour", _I),
    ("day_of_week", _S), ("month", _I), ("is_weekend", _I), ("is_holiday", _I),
    ("num_coaches", _I), ("coach_class", _S), ("platform_number", _I),
    ("passenger_count", _I), ("seat_capacity", _I), ("occupancy_pct", _D),
    ("delay_minutes", _I), ("on_time", _I), ("loaded_at", _TS),
)
DEPARTURE_COLUMNS = DEPARTURES.fieldNames()

QUARANTINE = _struct(("train_id", _L), ("reason", _S), ("loaded_at", _TS))

DELAY_REPORTS = _struct(
    ("report_id", _L), ("train_id", _L), ("route_id", _S), ("date", _DATE),
    ("departure_time", _S), ("delay_minutes", _I), ("occupancy_pct", _D),
    ("platform_number", _I), ("cause", _S), ("remarks", _S), ("reported_at", _TS),
)

DELAYS = _struct(
    ("train_id", _L), ("route_id", _S), ("date", _DATE), ("departure_time", _S),
    ("delay_minutes", _I), ("occupancy_pct", _D), ("platform_number", _I), ("cause", _S),
)

PLATFORM_DAILY = _struct(
    ("date", _DATE), ("platform_number", _I), ("trains_scheduled", _L),
    ("avg_occupancy", _D), ("avg_delay", _D), ("total_passengers", _L),
)

TIMETABLE = _struct(
    ("service_id", _L), ("route_id", _S), ("service_date", _DATE), ("departure_time", _S),
    ("departure_hour", _I), ("num_coaches", _I), ("platform_number", _I),
)

PLATFORM_STOPS = _struct(
    ("stop_id", _L), ("train_id", _L), ("platform_number", _I), ("arrived_at", _TS), ("departed_at", _TS),
)

FORECAST_REQUESTS = _struct(
    ("request_id", _L), ("route_id", _S), ("start_date", _DATE), ("days", _I),
    ("coaches", _I), ("hour", _I), ("requested_at", _TS),
)

COACH_SLOTS = _struct(
    ("slot_id", _L), ("route_id", _S), ("hour", _I), ("month", _I),
    ("is_weekend", _I), ("is_holiday", _I),
)

ROUTES = _struct(
    ("route_id", _S), ("source", _S), ("destination", _S), ("distance_km", _I),
    ("base_demand", _I),
)

HOLIDAYS = _struct(("holiday_date", _DATE), ("holiday_name", _S))

HOUR_PROFILE = _struct(("hour", _I), ("multiplier", _D))

SCHEMAS = {
    "departures": DEPARTURES,
    "delay_reports": DELAY_REPORTS,
    "timetable": TIMETABLE,
    "platform_stops": PLATFORM_STOPS,
    "forecast_requests": FORECAST_REQUESTS,
    "coach_slots": COACH_SLOTS,
    "routes": ROUTES,
    "holidays": HOLIDAYS,
    "hour_profile": HOUR_PROFILE,
    "platform_daily": PLATFORM_DAILY,
    "delays": DELAYS,
    "quarantine": QUARANTINE,
}
