"""Quarantined records are validated again when the code lists change.

Typed offers, typed subscriptions and the quarantine are three tables under one
manifest.  A replay writes the newly valid rows and the quarantine that is left,
then commits both moves at once, so no record is ever in two tables or in none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from farewatch.config import new_work_dir
from farewatch.operators import validation
from farewatch.sources.messages import dedup_positions
from farewatch.sources.tables import read_table
from farewatch.streaming.manifest import Manifest

TYPED_SCHEMA = ("topic STRING, topic_partition INT, msg_offset BIGINT, airline STRING, user STRING, src STRING, "
                "dest STRING, date DATE, price INT, ts TIMESTAMP, arrival_ts TIMESTAMP, replayed BOOLEAN")
QUARANTINE_SCHEMA = ("topic STRING, topic_partition INT, msg_offset BIGINT, msg_key STRING, value STRING, "
                     "msg_ts TIMESTAMP, received_ts TIMESTAMP, reason STRING")
TOPICS = {"flights": "offers", "requests": "subscriptions"}


def _split(store: Manifest, messages: dict[str, DataFrame], cities: DataFrame, airlines: DataFrame,
           replayed: bool) -> dict[str, str]:
    """Validate each topic's messages once, and write valid and invalid ones to folders of their own."""
    written, left = {}, None
    for topic, rows in messages.items():
        staged = validation.stage(store.spark, validation.classify(rows, topic, cities, airlines),
                                  f"{new_work_dir(store.spark, 'validated')}/{topic}")
        absent = {"flights": ["user"], "requests": ["airline", "price"]}[topic]
        types = {"user": "string", "airline": "string", "price": "int"}
        typed = staged.where("reason is null").select(
            "*", *[F.lit(None).cast(types[name]).alias(name) for name in absent],
            F.col("msg_ts").alias("ts"), F.col("received_ts").alias("arrival_ts"), F.lit(replayed).alias("replayed"))
        names = [field.split()[0] for field in TYPED_SCHEMA.split(", ")]
        written[TOPICS[topic]] = store.write(dedup_positions(typed.select(*names)), TOPICS[topic])
        bad = staged.where("reason is not null").select(*[field.split()[0] for field in QUARANTINE_SCHEMA.split(", ")])
        left = bad if left is None else left.unionByName(bad)
    written["quarantine"] = store.write(left.dropDuplicates(["topic", "topic_partition", "msg_offset"]), "quarantine")
    return written


def ingest(store: Manifest, messages: dict[str, DataFrame], cities: DataFrame, airlines: DataFrame) -> None:
    """Fill the tables from both topics, unless an earlier run has done so."""
    number, tables = store.latest()
    if not tables:
        written = _split(store, messages, cities, airlines, replayed=False)
        store.commit(number + 1, {table: [folder] for table, folder in written.items()})


def replay_quarantine(store: Manifest, cities: DataFrame, airlines: DataFrame) -> int:
    """Validate the quarantine by other code lists and move what is valid now; returns how many moved.

    Records still invalid stay, with their reason under these lists.  Rows typed
    before stay typed.  Repeating the replay moves nothing.
    """
    number, tables = store.latest()
    quarantine = quarantined(store).drop("reason")
    written = _split(store, {topic: quarantine.where(F.col("topic") == topic).drop("topic") for topic in TOPICS},
                     cities, airlines, replayed=True)
    moved = store.read([written[table] for table in TOPICS.values()], TYPED_SCHEMA).count()
    store.commit(number + 1, {table: tables[table] + ([written[table]] if moved else []) for table in TOPICS.values()}
                 | {"quarantine": [written["quarantine"]]})
    return moved


def typed_records(store: Manifest) -> DataFrame:
    tables = store.latest()[1]
    return store.read([folder for table in TOPICS.values() for folder in tables.get(table, [])], TYPED_SCHEMA)


def quarantined(store: Manifest) -> DataFrame:
    return store.read(store.latest()[1].get("quarantine", []), QUARANTINE_SCHEMA)


def quarantine_replay(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Typed records of both topics after the quarantine was validated by the revised code lists."""
    store = Manifest(spark, state_dir or new_work_dir(spark, "quarantine_replay"))
    ingest(store, {"flights": read_table(spark, folder, "offer_messages"),
                   "requests": read_table(spark, folder, "subscription_messages")},
           read_table(spark, folder, "cities"), read_table(spark, folder, "airlines"))
    replay_quarantine(store, read_table(spark, folder, "cities_revised"), read_table(spark, folder, "airlines_revised"))
    return typed_records(store)
