"""Message dumps: a topic read as a table.

A record is identified by ``(topic_partition, msg_offset)``.  Overlapping
dumps leave exact copies of a record; producer retries are separate records
at other offsets and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.functions.keys import floor_time
from farewatch.sources.tables import TOPIC_OF_DUMP, read_table

POSITION = ["topic_partition", "msg_offset"]
MESSAGE_COLUMNS = ["topic_partition", "msg_offset", "msg_key", "value", "msg_ts", "received_ts"]


def dedup_positions(messages: DataFrame) -> DataFrame:
    """One row per log position.

    Rows sharing a position are exact copies, so removing equal rows leaves
    each position once.  A plain ``distinct`` is a hash aggregate keyed by the
    whole row, cheaper than keeping the first row per position, which needs
    a sort-based aggregate.  The frame must include the position columns.
    """
    return messages.distinct()


def read_topics(spark: SparkSession, folder: str, dumps: list[str],
                columns: list[str]) -> DataFrame:
    """Union of several dumps with a ``topic`` column, reading only ``columns``."""
    frames = [read_table(spark, folder, name)
              .select(F.lit(TOPIC_OF_DUMP[name]).alias("topic"), *columns)
              for name in dumps]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def partition_offsets(messages: DataFrame) -> DataFrame:
    """Offset range, gaps and copies per topic partition.

    ``records`` counts distinct offsets; ``missing`` are offsets absent
    between the first and last; ``copies`` are extra rows of a position.
    """
    per_partition = messages.groupBy("topic", "topic_partition").agg(
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_distinct("msg_offset").alias("records"),
        F.count(F.lit(1)).alias("rows"),
        F.max("received_ts").alias("max_received_ts"),
    )
    return per_partition.select(
        "topic", "topic_partition", "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("copies"),
        "max_received_ts",
    )


def message_lag(messages: DataFrame) -> DataFrame:
    """Hourly delay between record time and log arrival, per topic.

    ``lag`` is ``received_ts - msg_ts`` in seconds with microsecond
    precision, negative when the record time is ahead of its arrival.
    """
    positions = dedup_positions(
        messages.select("topic", "topic_partition", "msg_offset", "msg_ts", "received_ts"))
    lag = (F.unix_micros("received_ts") - F.unix_micros("msg_ts")) / F.lit(1_000_000.0)
    return (positions
            .select("topic", floor_time("received_ts", 3600).alias("hour_start"), lag.alias("lag"))
            .groupBy("topic", "hour_start")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("lag") > 90).alias("late_90s"),
                 F.count_if(F.col("lag") >= 86400).alias("late_1d"),
                 F.count_if(F.col("lag") < 0).alias("ahead"),
                 F.max("lag").alias("max_lag_s")))


#: Saved positions; each run that ends adds a complete set under the next number.
POSITIONS_SCHEMA = "topic_partition INT, start_offset BIGINT, run INT"


def resolve_start_offsets(messages: DataFrame, start_time) -> DataFrame:
    """Per partition, the first offset received at or after ``start_time``.

    This is what a consumer configured to begin at the log end resolves on
    its first start.  A partition with nothing received since starts after its
    last record, so that later records are read.
    """
    since = F.when(F.col("received_ts") >= F.lit(start_time), F.col("msg_offset"))
    return (messages.groupBy("topic_partition")
            .agg(F.coalesce(F.min(since), F.max("msg_offset") + 1).alias("start_offset")))


def read_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records at or after their partition's start offset, each position once.

    A partition without a start offset is new and read from its beginning.
    ``offsets`` has one row per partition, so the join is one-to-one per
    record; adaptive execution broadcasts it once its size is known.
    """
    kept = messages.join(offsets, "topic_partition", "left").where(
        F.col("start_offset").isNull() | (F.col("msg_offset") >= F.col("start_offset")))
    return dedup_positions(kept.select(*MESSAGE_COLUMNS))


def start_positions(spark: SparkSession, messages: DataFrame, state_dir: str,
                    start_time) -> tuple[int, DataFrame]:
    """Number of the latest saved positions, and the positions.

    On the first run they are resolved once from ``start_time`` and saved as
    number 0; later runs resume from the latest, whatever ``start_time`` is.
    """
    latest = _latest_run(spark, state_dir)
    if latest is None:
        latest = 0
        _save_positions(resolve_start_offsets(messages, start_time), state_dir, latest)
    positions = spark.read.schema(POSITIONS_SCHEMA).parquet(f"{state_dir}/positions")
    return latest, positions.where((F.col("run") == latest) & F.col("topic_partition").isNotNull()).drop("run")


def commit_offsets(rows: DataFrame, offsets: DataFrame, state_dir: str, run: int) -> None:
    """Save the next offset of every partition after ``rows`` as positions number ``run``.

    Partitions without new rows keep their previous position.
    """
    ends = rows.groupBy("topic_partition").agg((F.max("msg_offset") + 1).alias("next_offset"))
    merged = offsets.join(ends, "topic_partition", "full").select(
        "topic_partition", F.greatest("start_offset", "next_offset").alias("start_offset"))
    _save_positions(merged, state_dir, run)


def _save_positions(offsets: DataFrame, state_dir: str, run: int) -> None:
    """Add one file, which appears whole or not at all; earlier positions stay as they are."""
    # The row without a partition marks positions of a topic that is still empty.
    mark = offsets.sparkSession.createDataFrame([(None, None)], "topic_partition INT, start_offset BIGINT")
    (offsets.unionByName(mark).withColumn("run", F.lit(run)).coalesce(1)
     .write.mode("append").parquet(f"{state_dir}/positions"))


def _latest_run(spark: SparkSession, state_dir: str) -> int | None:
    from pyspark.errors import AnalysisException

    try:
        saved = spark.read.schema(POSITIONS_SCHEMA).parquet(f"{state_dir}/positions")
        return saved.agg(F.max("run")).first()[0]
    except AnalysisException:
        return None


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topic: str,
                   starting_offsets: str = "latest", stream: bool = True,
                   options: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic in the dump layout used by every job.

    ``starting_offsets`` is ``"latest"`` (skip the backlog on a first start),
    ``"earliest"`` or a JSON map of partition offsets, as saved by
    :func:`resolve_start_offsets`.  A streaming query resumes from its
    checkpoint regardless.  The broker append time stands in for
    ``received_ts``.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka_records(reader.load())


def from_kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows (binary ``key`` and ``value``, ``partition``,
    ``offset``, ``timestamp``) in the dump layout."""
    return raw.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("timestamp").alias("received_ts"),
    )
