"""Stored fares after batches in any order, repeated batches and late offers."""

import datetime as dt

from farewatch.operators import fares
from farewatch.streaming import history

SCHEMA = ("offer_id long, airline string, src string, dest string, date date, price int, ts timestamp, "
          "arrival_ts timestamp")


def at(minute):
    return dt.datetime(2025, 6, 2, 6, minute)


def offer(number, price, minute, arrival):
    """A made-up offer of one airline without a name."""
    return (number, None, "A", "B", dt.date(2025, 6, 5), price, at(minute), at(arrival))


def test_late_offer_corrects_the_past_and_replays_change_nothing(spark, scratch):
    table = history.history_table(spark, f"{scratch}/fares")
    batches = [[offer(1, 10, 0, 0), offer(2, 10, 5, 5)], [offer(3, 20, 9, 9), offer(4, None, 10, 10)],
               [offer(5, 7, 3, 20), offer(6, 30, 9, 8)]]

    def periods():
        rows = history.read_fare_history(spark, f"{scratch}/fares").orderBy("valid_from").collect()
        return [(r["valid_from"], r["valid_to"], r["price"]) for r in rows]

    for batch in batches[:2]:
        table.merge(fares.fare_points(spark.createDataFrame(batch, SCHEMA)))
    assert periods() == [(at(0), at(9), 10), (at(9), None, 20)]
    corrected = [(at(0), at(3), 10), (at(3), at(5), 7), (at(5), at(9), 10), (at(9), None, 20)]
    for batch in (batches[2], batches[0], batches[2]):
        table.merge(fares.fare_points(spark.createDataFrame(batch, SCHEMA)))
        assert periods() == corrected
    table.compact()
    assert periods() == corrected
