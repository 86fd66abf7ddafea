"""Random small feeds checked against a plain-Python, record-by-record replay.

Every name, code and time here is made up for the test.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farewatch.operators import alerts as alert_ops
from tests.fixtures import OFFER_DDL, SUB_DDL, at, secs

ROUTES = [("AAA", "BBB", dt.date(2024, 1, 5)), ("BBB", "AAA", dt.date(2024, 1, 5)),
          ("aaa", "BBB", dt.date(2024, 1, 5)), ("AAA", "AAA", dt.date(2024, 1, 6))]
AIRLINES = ["X1", "Y2", None]
PRICES = [100, 120, None]
USERS = ["u1", "U1", " u1", "ü2", None]

offer_rows = st.lists(st.tuples(
    st.integers(0, len(ROUTES) - 1), st.sampled_from(AIRLINES), st.sampled_from(PRICES),
    st.integers(0, 400),          # arrival second
    st.integers(-200, 10)),       # event time relative to arrival
    min_size=1, max_size=25)
sub_rows = st.lists(st.tuples(st.integers(0, len(ROUTES) - 1), st.sampled_from(USERS),
                              st.integers(0, 400)), max_size=12)


def _key(route):
    return f"{route[0]}::{route[1]}::{route[2].isoformat()}"


def _frames(spark, offers, subs):
    o = [(i, a, *ROUTES[r], p, at(arr + d), at(arr)) for i, (r, a, p, arr, d) in
         enumerate(offers)]
    # An exact copy of the first offer and of the first subscription.
    o.append(o[0])
    s = [(100 + i, u, *ROUTES[r], at(arr), at(arr)) for i, (r, u, arr) in enumerate(subs)]
    s += s[:1]
    return spark.createDataFrame(o, OFFER_DDL), spark.createDataFrame(s, SUB_DDL)


def _sorted(values):
    """Ascending with nulls first, also inside offers."""
    def key(v):
        if isinstance(v, tuple):
            return tuple((x is not None, x) for x in v)
        return (v is not None, v)
    return sorted(values, key=key)


def replay(offers, subs):
    """Alerts by the rules, one commit tick at a time."""
    rows = [(_key(ROUTES[r]), (arr + d) // 60 * 60, (arr // 10 + 1) * 10,
             (a, *ROUTES[r][:2], ROUTES[r][2], p)) for r, a, p, arr, d in offers]
    alerts = set()
    for key, window, emit, _ in rows:
        flights = {f for k, w, e, f in rows if k == key and w == window and e <= emit}
        users = {u for r, u, arr in subs if _key(ROUTES[r]) == key and arr < emit}
        if users:
            alerts.add((key, window, emit, tuple(_sorted(users)), tuple(_sorted(flights))))
    return alerts


def _as_set(frame):
    return {(r.route_key, secs(r.window_start), secs(r.emit_ts), tuple(r.users),
             tuple(tuple(f) for f in r.flights)) for r in frame.collect()}


@settings(max_examples=8, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offers=offer_rows, subs=sub_rows)
def test_alerts_match_replay(spark, offers, subs):
    o, s = _frames(spark, offers, subs)
    got = _as_set(alert_ops.price_alerts(o, s))
    assert got == replay(offers, subs)


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offers=offer_rows, subs=sub_rows)
def test_per_offer_alerts_match_replay(spark, offers, subs):
    o, s = _frames(spark, offers, subs)
    got = {r.offer_id: (r.route_key, secs(r.window_start), tuple(r.users),
                        tuple(tuple(f) for f in r.flights))
           for r in alert_ops.flights_join_subscribers(o, s).collect()}
    want = {}
    for i, (r, _, _, arr, d) in enumerate(offers):
        key, window = _key(ROUTES[r]), (arr + d) // 60 * 60
        users = {u for r2, u, a2 in subs if _key(ROUTES[r2]) == key and a2 < arr}
        if not users:
            continue
        flights = {(a2, *ROUTES[r2][:2], ROUTES[r2][2], p2)
                   for j, (r2, a2, p2, arr2, d2) in enumerate(offers)
                   if _key(ROUTES[r2]) == key and (arr2 + d2) // 60 * 60 == window
                   and (arr2, j) <= (arr, i)}
        want[i] = (key, window, tuple(_sorted(users)), tuple(_sorted(flights)))
    assert got == want


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(subs=sub_rows.filter(bool))
def test_subscriber_updates_match_replay(spark, subs):
    from farewatch.operators import subscribers as sub_ops
    _, s = _frames(spark, [(0, "X1", 100, 0, 0)], subs)
    got = {r.subscription_id: (r.route_key, tuple(r.users))
           for r in sub_ops.subscriber_updates(s).collect()}
    want = {}
    for i, (r, _, arr) in enumerate(subs):
        key = _key(ROUTES[r])
        users = {u for j, (r2, u, a2) in enumerate(subs)
                 if _key(ROUTES[r2]) == key and (a2, j) <= (arr, i)}
        want[100 + i] = (key, tuple(_sorted(users)))
    assert got == want
