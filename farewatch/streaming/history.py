"""Fares of the past, kept current from the offer stream.

What is stored is the offer that counts at each event time, not the periods
themselves.  So batches can be merged in any order and more than once, and a late
offer corrects the periods that it falls into when they are next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from farewatch.config import TICK_SECONDS, new_work_dir
from farewatch.operators import fares
from farewatch.sources.tables import stream_table
from farewatch.streaming import store

_POINTS = ("route_key STRING, airline STRING, ts TIMESTAMP, "
           "offer STRUCT<arrival_ts: TIMESTAMP, offer_id: BIGINT, price: INT>")


def history_table(spark: SparkSession, table_dir: str) -> store.MergedTable:
    return store.MergedTable(spark, table_dir, _POINTS, lambda rows: rows.groupBy(
        "route_key", "airline", "ts").agg(F.max("offer").alias("offer")))


def start_fare_history(offers: DataFrame, table_dir: str, checkpoint: str, once: bool = False) -> StreamingQuery:
    """Merge each batch of a stream of offers into the stored history."""
    table = history_table(offers.sparkSession, table_dir)
    writer = (offers.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: table.merge(fares.fare_points(batch))))
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime=f"{TICK_SECONDS} seconds")).start()


def read_fare_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every airline's price per route key, with the time from and until which it held."""
    return fares.fare_periods(history_table(spark, table_dir).read())


def fare_history(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Bring the history up to date with the stored offers and return it.

    Called again with the same ``state_dir``, it reads only offers added since.
    """
    work = state_dir or new_work_dir(spark, "fare_history")
    start_fare_history(stream_table(spark, folder, "offers"), f"{work}/history", f"{work}/checkpoint",
                       once=True).awaitTermination()
    return read_fare_history(spark, f"{work}/history")
