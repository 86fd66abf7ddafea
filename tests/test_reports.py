"""Reports checked against plain-Python recomputation on a small folder."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest
from farewatch.plans import jobs
from farewatch.sources.tables import read_table
from tests.helpers import norm


@pytest.fixture(scope="module")
def folder(root):
    return f"{root}/sf0.001"


def _key(r):
    return f"{r.src}::{r.dest}::{r.date.isoformat()}"


def test_route_demand(spark, folder):
    offers = {r.offer_id: r for r in read_table(spark, folder, "offers").collect()}
    subs = read_table(spark, folder, "subscriptions").collect()
    supply, windows, demand = Counter(), defaultdict(set), defaultdict(set)
    for r in offers.values():
        supply[_key(r)] += 1
        windows[_key(r)].add(int(r.ts.timestamp()) // 60)
    for r in subs:
        demand[_key(r)].add(r.user)
    keys = set(supply) | set(demand)
    want = {k: (supply[k], len(windows[k]), len(demand[k]), supply[k] > 0 and len(demand[k]) > 0)
            for k in keys}
    got = {r.route_key: (r.offers, r.windows, r.subscribers, r.matched)
           for r in jobs.route_demand(spark, folder).collect()}
    assert got == want


def test_user_notifications_fan_out(spark, folder):
    alerts = jobs.price_alerts(spark, folder).collect()
    want = Counter((u, a.route_key, norm(a.window_start), norm(a.emit_ts), len(a.flights))
                   for a in alerts for u in a.users)
    got = Counter((r.user, r.route_key, norm(r.window_start), norm(r.emit_ts), r.flight_count)
                  for r in jobs.user_notifications(spark, folder).collect())
    assert got == want and max(got.values()) == 1


def test_quarantine_summary_sums_to_validate(spark, folder):
    bad = jobs.records_validate(spark, folder)
    per = Counter((r.topic, r.reason) for r in bad.collect())
    summary = Counter()
    for r in jobs.quarantine_summary(spark, folder).collect():
        summary[(r.topic, r.reason)] += r.records
    assert summary == per
    assert bad.count() == bad.select("topic", "topic_partition", "msg_offset").distinct().count()


def test_message_lag(spark, folder):
    rows = {}
    for dump, topic in [("offer_messages", "flights"), ("subscription_messages", "requests"),
                        ("alert_messages", "alerts")]:
        for r in read_table(spark, folder, dump).collect():
            rows[(topic, r.topic_partition, r.msg_offset)] = r
    want = defaultdict(lambda: [0, 0, 0, 0, None])
    for (topic, _, _), r in rows.items():
        lag = (r.received_ts - r.msg_ts).total_seconds()
        hour = int(r.received_ts.timestamp()) // 3600
        w = want[(topic, hour)]
        w[0] += 1
        w[1] += lag > 90
        w[2] += lag >= 86400
        w[3] += lag < 0
        w[4] = lag if w[4] is None else max(w[4], lag)
    got = {(r.topic, int(r.hour_start.timestamp()) // 3600):
           [r.records, r.late_90s, r.late_1d, r.ahead, r.max_lag_s]
           for r in jobs.message_lag(spark, folder).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        assert got[k][:4] == w[:4] and abs(got[k][4] - w[4]) < 1e-6


def test_ingest_from_offset_resumes(spark, folder, scratch):
    first = jobs.ingest_from_offset(spark, folder, state_dir=f"{scratch}/s")
    msgs = read_table(spark, folder, "offer_messages").collect()
    start = {}
    for r in msgs:
        if r.received_ts.timestamp() >= jobs.DEFAULT_FIRST_START.timestamp():
            start[r.topic_partition] = min(start.get(r.topic_partition, r.msg_offset), r.msg_offset)
    want = {(r.topic_partition, r.msg_offset) for r in msgs
            if r.topic_partition in start and r.msg_offset >= start[r.topic_partition]}
    assert {(r.topic_partition, r.msg_offset) for r in first.collect()} == want
    assert first.count() == len(want)
    # A restart after the finished run resumes at the saved offsets: nothing new.
    again = jobs.ingest_from_offset(spark, folder, state_dir=f"{scratch}/s")
    assert again.count() == 0


def test_ingest_reads_idle_and_new_partitions(spark, scratch):
    """Partitions idle since the first start, or first seen later, lose no record."""
    start = jobs.DEFAULT_FIRST_START
    early, late = start - timedelta(hours=1), start + timedelta(hours=1)

    def run(name, rows):
        # Made-up records of an offer topic.
        spark.createDataFrame([(None, "{}", p, o, t, t) for p, o, t in rows],
                              "msg_key STRING, value STRING, topic_partition INT, msg_offset BIGINT, "
                              "msg_ts TIMESTAMP, received_ts TIMESTAMP").write.parquet(f"{scratch}/{name}/offer_messages.parquet")
        found = jobs.ingest_from_offset(spark, f"{scratch}/{name}", state_dir=f"{scratch}/state")
        return sorted((r.topic_partition, r.msg_offset) for r in found.collect())

    old = [(0, 5, early), (1, 7, early), (1, 8, late)]
    assert run("first", old) == [(1, 8)]
    new = old + [(0, 6, late), (1, 9, late), (2, 3, early)]
    assert run("second", new) == [(0, 6), (1, 9), (2, 3)]
    assert run("third", new) == []


def test_ingest_after_a_stop_before_the_commit(spark, folder, scratch, monkeypatch):
    with monkeypatch.context() as stopped:
        stopped.setattr(jobs.msg, "commit_offsets", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.ingest_from_offset(spark, folder, state_dir=f"{scratch}/s")
    rows = jobs.ingest_from_offset(spark, folder, state_dir=f"{scratch}/s")
    assert rows.count() == rows.select("topic_partition", "msg_offset").distinct().count() > 0


def test_user_estimates_are_close_on_every_route(spark, root):
    """Within 5% for each route at the largest size, where small sets could collide."""
    exact = {r.route_key: r.users for r in jobs.subscribers_by_route(spark, f"{root}/sf0.1").selectExpr(
        "route_key", "size(filter(users, u -> u IS NOT NULL)) AS users").collect()}
    for r in jobs.approx_subscribers_by_route(spark, f"{root}/sf0.1").collect():
        assert abs(r.users_estimate - exact.get(r.route_key, 0)) <= 0.05 * exact.get(r.route_key, 0)


def test_alert_archive_reports(spark, folder):
    archive = jobs.alerts_ingest(spark, folder).collect()
    per_user = defaultdict(list)
    for a in archive:
        for u in a.users:
            per_user[u].append(a)
    got = {r.user: (r.alerts, r.routes) for r in jobs.alert_history_by_user(spark, folder).collect()}
    assert got == {u: (len(v), len({a.route_key for a in v})) for u, v in per_user.items()}
    per_route = defaultdict(list)
    for a in archive:
        per_route[a.route_key].append(a)
    summary = {r.route_key: (r.alerts, r.max_users, r.distinct_flights)
               for r in jobs.alert_archive_summary(spark, folder).collect()}
    assert summary == {k: (len(v), max(len(a.users) for a in v),
                           len({norm(f) for a in v for f in a.flights}))
                       for k, v in per_route.items()}


def test_unknown_codes_are_unknown(spark, folder):
    cities = {r.city_code for r in read_table(spark, folder, "cities").collect()}
    airlines = {r.airline_code for r in read_table(spark, folder, "airlines").collect()}
    for r in jobs.unknown_codes(spark, folder).collect():
        assert r.code not in (airlines if r.field == "airline" else cities)
        assert r.records > 0
