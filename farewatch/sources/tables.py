"""Typed tables, read with fixed schemas.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with an explicit schema avoids schema inference over the whole
dataset and pins the types the jobs rely on; column pruning and filter
pushdown still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_SCHEMA = ("msg_key STRING, value STRING, topic_partition INT, msg_offset BIGINT, "
                  "msg_ts TIMESTAMP, received_ts TIMESTAMP")

SCHEMAS = {
    "offers": ("offer_id BIGINT, airline STRING, src STRING, dest STRING, date DATE, "
               "price INT, ts TIMESTAMP, arrival_ts TIMESTAMP"),
    "subscriptions": ("subscription_id BIGINT, user STRING, src STRING, dest STRING, "
                      "date DATE, ts TIMESTAMP, arrival_ts TIMESTAMP"),
    "offer_messages": MESSAGE_SCHEMA,
    "subscription_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "cities": "city_code STRING, display_name STRING, country_code STRING",
    "airlines": "airline_code STRING, display_name STRING",
}

# Topic name of each message dump.
TOPIC_OF_DUMP = {
    "offer_messages": "flights",
    "subscription_messages": "requests",
    "alert_messages": "alerts",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    The path may be a landing folder of dump files or the table's own
    dataset; a single-file dataset is addressed through a glob so that the
    stream source can list it.
    """
    path = table_path(folder, name)
    base = folder.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # "[.]" matches the literal dot, so the glob addresses exactly this dataset.
    return reader.parquet(path.replace(f"{name}.parquet", f"{name}[.]parquet"))
