"""The golden trace: subscriptions, duplicates, ticks, window boundaries and a late offer."""

from pyspark.sql import functions as F

from farewatch.operators import alerts as alert_ops
from farewatch.operators import offers as offer_ops
from tests.fixtures import (
    EXPECTED_ALERTS,
    K1_KEY,
    at,
    secs,
    trace_offers,
    trace_subscriptions,
)


def _as_expected(rows):
    out = []
    for r in rows:
        out.append((secs(r.emit_ts),
                    secs(r.window_start),
                    list(r.users), [(f.airline, f.price) for f in r.flights]))
    return sorted(out)


def test_trace_alerts(spark):
    alerts = alert_ops.price_alerts(trace_offers(spark), trace_subscriptions(spark))
    rows = alerts.collect()
    assert {r.route_key for r in rows} == {K1_KEY}
    assert _as_expected(rows) == sorted(EXPECTED_ALERTS)


def test_trace_dropped_updates(spark):
    dropped = alert_ops.dropped_updates(trace_offers(spark), trace_subscriptions(spark)).collect()
    got = sorted((r.route_key, secs(r.emit_ts), r.flight_count)
                 for r in dropped)
    # The first offer arrives before anyone subscribed; the reverse route has no subscriber.
    assert got == [(K1_KEY, 10, 1), ("PARIS::LONDON::2024-01-05", 40, 1)]


def test_trace_per_offer_updates(spark):
    keyed = offer_ops.key_offers(trace_offers(spark))
    rows = {r.offer_id: [(f.airline, f.price) for f in r.flights]
            for r in offer_ops.per_offer_updates(keyed).collect()}
    assert rows[1] == [("DELTA", 150)]
    assert rows[3] == [("DELTA", 150), ("UNITED", 120)]
    # A copy of an earlier offer still gives a row, with an unchanged set.
    assert rows[4] == rows[3]
    assert rows[11] == [("DELTA", 150), ("DELTA", 199), ("RYANAIR", 105), ("UNITED", 120)]


def test_trace_per_offer_alerts(spark):
    rows = {r.offer_id: r for r in alert_ops.flights_join_subscribers(
        trace_offers(spark), trace_subscriptions(spark)).collect()}
    # Offer 1 arrived before every subscription; offer 7 is on a route nobody follows.
    assert set(rows) == {3, 4, 9, 10, 11, 12}
    assert list(rows[3].users) == ["u1"]
    assert list(rows[4].users) == ["u1"]
    assert list(rows[9].users) == ["u1", "u2"]


def test_alert_assemble_is_last_alert_when_subscriptions_come_first(spark):
    offers = trace_offers(spark)
    subs = trace_subscriptions(spark).withColumn("arrival_ts", F.lit(at(-100)))
    alerts = alert_ops.price_alerts(offers, subs)
    last = (alerts.groupBy("route_key", "window_start")
            .agg(F.max_by(F.struct("users", "flights"), "emit_ts").alias("a"))
            .select("route_key", "window_start", "a.users", "a.flights"))
    assembled = alert_ops.alert_assemble(offers, subs)
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, assembled.collect()))
