"""Decode cases of both input topics and publish-then-ingest round trips."""

import datetime as dt
from farewatch.plans import jobs
from tests.fixtures import FLIGHT_CASES, REQUEST_CASES, at, code_lists


def _messages(spark, values):
    rows = [(None, v, 0, i, at(i), at(i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_key STRING, value STRING, topic_partition INT, "
                                       "msg_offset BIGINT, msg_ts TIMESTAMP, received_ts TIMESTAMP")


def test_message_job_fails_without_quarantine(spark, root):
    from farewatch.plans import jobs
    try:
        jobs.price_alerts_from_messages(spark, f"{root}/sf0.001", quarantine=False).count()
    except Exception as err:  # the dumps hold invalid records, so the job must stop
        assert "invalid record" in str(err)
    else:
        raise AssertionError("invalid records did not fail the job")


def test_a_feed_without_invalid_records(spark, scratch):
    """Clean topics give no rows, and don't fail."""
    cities, airlines = code_lists(spark)
    tables = {"cities": cities, "airlines": airlines, "offer_messages": _messages(spark, [FLIGHT_CASES[0][0]]),
              "subscription_messages": _messages(spark, [REQUEST_CASES[0][0]])}
    for name, table in tables.items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    assert jobs.records_validate(spark, scratch).collect() == []
