"""Small hand-built inputs.  All names, users and codes are made up for the tests."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)

OFFER_DDL = ("offer_id BIGINT, airline STRING, src STRING, dest STRING, date DATE, price INT, "
             "ts TIMESTAMP, arrival_ts TIMESTAMP")
SUB_DDL = ("subscription_id BIGINT, user STRING, src STRING, dest STRING, date DATE, "
           "ts TIMESTAMP, arrival_ts TIMESTAMP")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def secs(ts: dt.datetime) -> int:
    """Seconds after T0 of a collected timestamp (naive values are UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=UTC)
    return int((ts - T0).total_seconds())


K1 = ("LONDON", "PARIS", dt.date(2024, 1, 5))
K2 = ("PARIS", "LONDON", dt.date(2024, 1, 5))
K3 = ("LONDON", "PARIS", dt.date(2024, 1, 6))

# The golden trace: (seq, arrival, ts, kind, route, payload).
TRACE = [
    (1, 1, 1, "flight", K1, ("DELTA", 150)),
    (2, 12, 12, "request", K1, "u1"),
    (3, 21, 21, "flight", K1, ("UNITED", 120)),
    (4, 22, 22, "flight", K1, ("UNITED", 120)),
    (5, 23, 23, "request", K1, "u2"),
    (6, 24, 24, "request", K1, "u1"),
    (7, 31, 31, "flight", K2, ("DELTA", 110)),
    (8, 32, 32, "request", K3, "u3"),
    (9, 59, 59, "flight", K1, ("DELTA", 199)),
    (10, 60, 60, "flight", K1, ("EL_AL", 100)),
    (11, 71, 30, "flight", K1, ("RYANAIR", 105)),
    (12, 81, 81, "flight", K1, ("EL_AL", 100)),
]

K1_KEY = "LONDON::PARIS::2024-01-05"

# Expected alerts: (emit second, window start second, users, [(airline, price)]).
EXPECTED_ALERTS = [
    (30, 0, ["u1", "u2"], [("DELTA", 150), ("UNITED", 120)]),
    (60, 0, ["u1", "u2"], [("DELTA", 150), ("DELTA", 199), ("UNITED", 120)]),
    (70, 60, ["u1", "u2"], [("EL_AL", 100)]),
    (80, 0, ["u1", "u2"], [("DELTA", 150), ("DELTA", 199), ("RYANAIR", 105), ("UNITED", 120)]),
    (90, 60, ["u1", "u2"], [("EL_AL", 100)]),
]


def trace_offers(spark, trace=TRACE):
    rows = [(seq, p[0], r[0], r[1], r[2], p[1], at(ts), at(arr))
            for seq, arr, ts, kind, r, p in trace if kind == "flight"]
    return spark.createDataFrame(rows, OFFER_DDL)


def trace_subscriptions(spark, trace=TRACE):
    rows = [(seq, p, r[0], r[1], r[2], at(ts), at(arr))
            for seq, arr, ts, kind, r, p in trace if kind == "request"]
    return spark.createDataFrame(rows, SUB_DDL)


def code_lists(spark):
    cities = spark.createDataFrame(
        [(c, c.title(), "XX") for c in ["LONDON", "PARIS", "TEL_AVIV", "NEW_YORK"]],
        "city_code STRING, display_name STRING, country_code STRING")
    airlines = spark.createDataFrame([(a, a.title()) for a in ["DELTA", "UNITED", "EL_AL"]],
                                     "airline_code STRING, display_name STRING")
    return cities, airlines


VALID_FLIGHT = '{"airline":"DELTA","src":"LONDON","dest":"PARIS","date":"2024-01-05","price":150}'

# Offer message values and the reason each must get (None: valid).  The
# broken values are deliberately corrupted, made up for the test.
FLIGHT_CASES = [
    ('{"airline":"DELTA","src":"LONDON","dest":"PARIS","date":"2024-01-05","price":150,'
     '"extra":{"a":[1,2]}}', None),
    ('{"airline":null,"src":"LONDON","dest":"PARIS","date":"2024-01-05","price":null}', None),
    ('{"src":"LONDON","dest":"PARIS","date":"2024-01-05"}', None),
    ('  {"price":150, "date":"2024-01-05","dest":"PARIS" ,"src":"LONDON"}  ', None),
    (None, "null_value"),
    ('{"airline":"DELTA","src":"LONDON","dest":"PA', "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    ("{'airline':'DELTA','src':'LONDON','dest':'PARIS','date':'2024-01-05','price':150}",
     "malformed"),
    ('{"airline":"DELTA","src":"LONDON","dest":"PARIS","date":"2024-01-05","price":3000000000}',
     "malformed"),
    ('{"airline":"DELTA","src":"BERLIN","dest":"PARIS","date":"2024-01-05","price":150}',
     "unknown_enum"),
    ('{"airline":"DELTA","src":"LONDON","dest":"PARIS","price":150}', "missing_key_field"),
    ('{"airline":"DELTA","src":"LONDON","dest":"PARIS","date":"2024-01-05","price":"150"}',
     "malformed"),
    ('{"airline":"DELTA","src":"LONDON","dest":"PARIS","date":"2024-02-30","price":150}',
     "malformed"),
    ('{"airline":"DELTA","src":1,"dest":"PARIS","date":"2024-01-05","price":150}',
     "unknown_enum"),
    ('{"airline":"delta","src":"LONDON","dest":"PARIS","date":"2024-01-05","price":150}',
     "unknown_enum"),
    ('{"airline":"DELTA","src":"london","dest":"PARIS","date":"2024-01-05","price":150}',
     "unknown_enum"),
    ('{"airline":"DELTA","src":" LONDON","dest":"PARIS","date":"2024-01-05","price":150}',
     "unknown_enum"),
    ('{"airline":"DELTA","src":null,"dest":"PARIS","date":"2024-01-05","price":150}',
     "missing_key_field"),
    (VALID_FLIGHT + " trailing", "malformed"),
    (VALID_FLIGHT + VALID_FLIGHT, "malformed"),
    *[(VALID_FLIGHT + end, "malformed") for end in ("]", "] trailing", "],[1", "]}")],
    ("[" + VALID_FLIGHT + "]", "malformed"),
    ("null", "malformed"),
    ('{"airline":"DELTA","src":"LONDON","dest":"PARIS","date":"2024-01-05","price":150.5}',
     "malformed"),
    ('{"airline":7,"src":"LONDON","dest":"PARIS","date":"2024-01-05","price":150}', "malformed"),
    ('{"airline":"DELTA","src":"LONDON","dest":"PARIS","date":"01/05/2024","price":150}',
     "malformed"),
    ('{"airline":"DELTA","src":"BERLIN","dest":"PARIS","price":150}', "unknown_enum"),
    ("{}", "missing_key_field"),
]

# Subscription message values, valid and deliberately broken, made up for the test.
REQUEST_CASES = [
    ('{"user":"u1","src":"LONDON","dest":"PARIS","date":"2024-01-05"}', None),
    ('{"user":null,"src":"LONDON","dest":"PARIS","date":"2024-01-05"}', None),
    ('{"src":"LONDON","dest":"PARIS","date":"2024-01-05","channel":"web"}', None),
    ('{"user":" Ünïcode@Example.com ","src":"LONDON","dest":"PARIS","date":"2024-01-05"}', None),
    ('{"user":42,"src":"LONDON","dest":"PARIS","date":"2024-01-05"}', "malformed"),
    ('{"user":"u1","src":"LONDON","dest":null,"date":"2024-01-05"}', "missing_key_field"),
    ('{"user":"u1","src":"LONDON","dest":"PARIS","date":"01/05/2024"}', "malformed"),
    ('{"user":"u1","src":"Paris","dest":"LONDON","date":"2024-01-05"}', "unknown_enum"),
    ('{"user":"u1","src":"LONDON","dest":"PARIS","date":"2024-01-05"}] trailing', "malformed"),
    (None, "null_value"),
]
