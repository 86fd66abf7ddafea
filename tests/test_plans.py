"""Physical plans: no Python in the hot path, no pairing joins, pruned scans."""

import re

import pytest
from farewatch.plans import jobs
from farewatch.sources.tables import read_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "PythonUDF"]

def _batch_jobs():
    import inspect
    return [fn for name, fn in sorted(inspect.getmembers(jobs, inspect.isfunction))
            if not name.startswith("_") and fn.__module__ == jobs.__name__
            and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]]


JOBS = _batch_jobs()


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairing(spark, root, job):
    plan = _plan(job(spark, f"{root}/sf0.001"))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_flagship_reads_only_needed_columns(spark, root):
    plan = _plan(jobs.price_alerts(spark, f"{root}/sf0.001"))
    # offer_id is not needed by the replay, so it must not be read.
    assert "offer_id" not in plan
    assert "subscription_id" not in plan


@pytest.mark.parametrize("job", [jobs.price_alerts, jobs.price_alerts_retained], ids=lambda job: job.__name__)
def test_windows_become_updates_after_the_last_shuffle(spark, root, job):
    plan = job(spark, f"{root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    # Nodes are listed from the result down.
    assert plan.index("explode(ticks") < plan.index("Join ")


def test_offers_become_windows_in_one_shuffle(spark, root):
    assert _plan(jobs.flight_updates_coalesced(spark, f"{root}/sf0.001")).count("Exchange hashpartitioning") == 1


def test_time_filters_reach_the_scan(spark, root):
    plan = _plan(jobs.subscribers_as_of(spark, f"{root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(arrival_ts), LessThan(arrival_ts" in plan
    from farewatch.sources import messages
    dump = read_table(spark, f"{root}/sf0.001", "offer_messages")
    plan = _plan(messages.resolve_start_offsets(dump, jobs.DEFAULT_FIRST_START))
    # Idle partitions count too, so no time filter may hide them; only narrow columns are read.
    assert "ReadSchema: struct<topic_partition:int,msg_offset:bigint,received_ts:timestamp>" in plan
    # Only the columns the start offsets need are read.
    assert "ReadSchema: struct<topic_partition:int,msg_offset:bigint,received_ts:timestamp>" in plan


def test_scores_of_suggested_routes_are_not_shuffled(spark, root):
    plan = _plan(jobs.route_suggestions(spark, f"{root}/sf0.001"))
    assert not re.search(r"hashpartitioning\(user#\w+, (other|route)#", plan)


def test_windows_become_single_offers_after_the_last_shuffle(spark, root):
    plan = jobs.flights_join_subscribers(spark, f"{root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(offers") < plan.index("Join ")


def test_digest_keeps_one_moment_an_hour_for_each_flight(spark, root):
    plan = _plan(jobs.user_digest(spark, f"{root}/sf0.001"))
    assert not re.search(r"hashpartitioning\(route_key#\w+, flight#\w+, emit_ts#", plan)


@pytest.mark.parametrize("job", [jobs.price_alerts_retained, jobs.late_flights], ids=lambda job: job.__name__)
def test_offers_are_not_shuffled_to_meet_the_clock(spark, root, job):
    # Small tables would be broadcast anyway.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "hashpartitioning(tick#" not in _plan(job(spark, f"{root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
