"""Laws that tie the jobs together, checked on the dirty folder."""

import pytest
from pyspark.sql import functions as F
from farewatch.plans import jobs
from tests.helpers import is_sorted_nulls_first, norm


@pytest.fixture(scope="module")
def folder(root):
    return f"{root}/odd"


def test_alert_arrays_sorted_distinct_nonempty(spark, folder):
    for r in jobs.price_alerts(spark, folder).collect():
        assert r.users and r.flights
        assert is_sorted_nulls_first(r.users) and is_sorted_nulls_first(r.flights)
        assert len(set(map(norm, r.users))) == len(r.users)
        assert len(set(map(norm, r.flights))) == len(r.flights)


def test_window_sets_grow_and_end_at_window_set(spark, folder):
    updates = jobs.flight_updates_coalesced(spark, folder).collect()
    by_window = {}
    for r in updates:
        by_window.setdefault((r.route_key, r.window_start), []).append(r)
    final = {(r.route_key, r.window_start): [norm(f) for f in r.flights]
             for r in jobs.flights_by_window(spark, folder).collect()}
    assert set(by_window) == set(final)
    for key, rows in by_window.items():
        rows.sort(key=lambda r: r.emit_ts)
        sets = [set(map(norm, r.flights)) for r in rows]
        assert all(a <= b for a, b in zip(sets, sets[1:]))
        assert [norm(f) for f in rows[-1].flights] == final[key]


def test_alerts_and_dropped_cover_updates(spark, folder):
    keys = ["route_key", "window_start", "emit_ts"]
    updates = jobs.flight_updates_coalesced(spark, folder).select(*keys)
    alerts = jobs.price_alerts(spark, folder).select(*keys)
    dropped = jobs.dropped_updates(spark, folder).select(*keys)
    assert alerts.join(dropped, keys).count() == 0
    assert sorted(map(tuple, alerts.unionByName(dropped).collect())) == \
        sorted(map(tuple, updates.collect()))


def test_notification_counts_agree(spark, folder):
    n = jobs.user_notifications(spark, folder).count()
    alerts = jobs.price_alerts(spark, folder)
    assert n == alerts.agg(F.sum(F.size("users"))).first()[0]
    assert n == jobs.notifications_per_user(spark, folder).agg(F.sum("alerts")).first()[0]
    assert n == jobs.alert_volume_by_route(spark, folder).agg(F.sum("notifications")).first()[0]


def test_per_offer_sets_end_at_window_set(spark, folder):
    per_offer = jobs.flight_updates(spark, folder)
    final = {(r.route_key, r.window_start): [norm(f) for f in r.flights]
             for r in jobs.flights_by_window(spark, folder).collect()}
    largest = (per_offer.groupBy("route_key", "window_start")
               .agg(F.max_by("flights", F.size("flights")).alias("flights")).collect())
    assert {(r.route_key, r.window_start): [norm(f) for f in r.flights] for r in largest} == final


def test_subscriber_updates_end_at_route_set(spark, folder):
    last = (jobs.subscriber_updates(spark, folder).groupBy("route_key")
            .agg(F.max_by("users", F.size("users")).alias("users")).collect())
    full = {r.route_key: list(r.users) for r in jobs.subscribers_by_route(spark, folder).collect()}
    assert {r.route_key: list(r.users) for r in last} == full


def test_late_report_sums_to_offers(spark, folder):
    report = jobs.late_offer_report(spark, folder).agg(F.sum("offers")).first()[0]
    assert report == jobs.late_flights(spark, folder).count()


def test_as_of_after_everything_equals_all_time(spark, folder):
    import datetime as dt
    late = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    got = {r.route_key: list(r.users) for r in jobs.subscribers_as_of(spark, folder, late).collect()}
    full = {r.route_key: list(r.users) for r in jobs.subscribers_by_route(spark, folder).collect()}
    assert got == full


def test_approx_subscribers_within_error(spark, folder):
    est = {r.route_key: r.users_estimate
           for r in jobs.approx_subscribers_by_route(spark, folder).collect()}
    exact = {r.route_key: len([u for u in r.users if u is not None])
             for r in jobs.subscribers_by_route(spark, folder).collect()}
    assert set(est) == set(exact)
    for key, count in exact.items():
        assert abs(est[key] - count) <= 0.05 * count, key


def test_fanout_quantiles_rank_error(spark, folder):
    alerts = jobs.price_alerts(spark, folder).collect()
    q = {r.measure: r for r in jobs.approx_alert_fanout_quantiles(spark, folder).collect()}
    for measure, sizes in [("users", sorted(len(a.users) for a in alerts)),
                           ("flights", sorted(len(a.flights) for a in alerts))]:
        n = len(sizes)
        assert q[measure].max == sizes[-1]
        for p, value in [(0.5, q[measure].p50), (0.9, q[measure].p90), (0.99, q[measure].p99)]:
            positions = [i for i, s in enumerate(sizes) if s == value]
            assert positions and min(abs(i - p * n) for i in positions) <= 0.01 * n + 1


def test_top_routes_rank_order(spark, folder):
    top = jobs.top_routes_by_notifications(spark, folder).orderBy("rank").collect()
    volume = sorted(((r.notifications, r.route_key) for r in
                     jobs.alert_volume_by_route(spark, folder).collect()),
                    key=lambda t: (-t[0], t[1].encode()))[:20]
    assert [(r.notifications, r.route_key) for r in top] == volume
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
