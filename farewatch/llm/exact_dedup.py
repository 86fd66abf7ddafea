"""Exact deduplication with keyed streaming state.

A stream of text digests feeds an aggregation whose state lives in RocksDB and
never expires.  For each digest it retains the number of texts seen, the
identifier of the one to keep and where its content lies.  Digests seen more
than once are hits; their texts are then grouped by every byte, so texts that
only share a digest are told apart.

Only DataFrame operations and built-in functions run on the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from farewatch.config import new_work_dir
from farewatch.llm.tables import one_row_each, saved

_STATE = "spark.sql.streaming.stateStore."
#: State on disk; without space set aside for each of many small stores.
_STATE_CONF = {
    _STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _STATE + "rocksdb.changelogCheckpointing.enabled": "true",
    _STATE + "rocksdb.allowFAllocate": "false",
}


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256_digest,
                files_per_batch: int = 1000) -> DataFrame:
    """Group equal texts; of each group the row with the largest id stays.

    Returns one row per input row: ``id``, ``digest`` (binary), ``keep_id``,
    ``group_size``, ``kept`` and ``keep_location`` (the file that holds the kept
    text, empty where the input was not read from files).

    Texts are equal when their bytes are; a null text counts as an empty one.
    A null id is smaller than any other; ``kept`` is true for it only when its
    group has no other id.  Rows that repeat an id and its text are all kept:
    they are one document twice.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    work = new_work_dir(spark, "exact-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), digest(text).alias("digest"),
                       F.input_file_name().alias("location"))
    rows.write.parquet(f"{work}/digests")
    rows = spark.read.schema(rows.schema).parquet(f"{work}/digests")

    seen = (spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{work}/digests").groupBy("digest")
            .agg(F.count("*").alias("group_size"), F.max(F.struct("id", "location")).alias("keep")))
    _run(seen, work)
    # Counts only grow, so the latest state of a digest is its largest.  Written
    # once more, it joins without an aggregate and a hot digest's rows can be split.
    state = saved(
        spark.read.schema(f"digest binary, group_size long, keep {seen.schema['keep'].dataType.simpleString()}")
        .parquet(f"{work}/state").groupBy("digest").agg(F.max(F.struct("group_size", "keep")).alias("s"))
        .select("digest", "s.group_size", F.col("s.keep.id").alias("keep_id"),
                F.col("s.keep.location").alias("keep_location")), "digest-state")

    # Full bytes of every hit: one row per distinct text, counted before the shuffle.
    hits = state.where("group_size > 1").select("digest")
    texts = (docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("digest", digest(F.col("text")))
             .join(hits, "digest", "left_semi").groupBy("digest", "text")
             .agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id")))
    clashes = saved(texts.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest"), "clashes")
    answer = rows.select("id", "digest").join(state, "digest")
    if not clashes.isEmpty():
        # Texts that share a digest and nothing else: their bytes are the key.
        own = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.input_file_name().alias("location"))
        own = own.withColumn("digest", digest(F.col("text"))).join(clashes, "digest", "left_semi")
        exact = own.groupBy("digest", "text").agg(F.count("*").alias("group_size"),
                                                  F.max(F.struct("id", "location")).alias("keep"))
        exact = own.select("id", "digest", "text").join(exact, ["digest", "text"]).select(
            "digest", "id", "group_size", F.col("keep.id").alias("keep_id"),
            F.col("keep.location").alias("keep_location"))
        answer = answer.join(clashes, "digest", "left_anti").unionByName(exact)
    return answer.select("id", "digest", "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "keep_location")


def _run(seen: DataFrame, work: str) -> None:
    """Run the stream over everything written so far, with state in RocksDB."""
    spark = seen.sparkSession
    before = {key: spark.conf.get(key, None) for key in _STATE_CONF}
    spark.createDataFrame([], seen.schema).write.parquet(f"{work}/state/batch_id=-1")

    def store(batch: DataFrame, batch_id: int) -> None:
        # A batch that is run again replaces its own folder.
        batch.write.mode("overwrite").parquet(f"{work}/state/batch_id={batch_id}")

    for key, value in _STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (seen.writeStream.outputMode("update").trigger(availableNow=True)
                 .option("checkpointLocation", f"{work}/checkpoint").foreachBatch(store).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, that which :func:`deduplicate` keeps, with all its columns.

    Where several rows repeat its id too, or none has an id, any one of them stays.
    """
    found = saved(deduplicate(docs, id_col, text_col).select("id", F.col("digest").alias("hash"), "kept"), "exact-copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    rows = rows.select("row", F.col(f"row.`{id_col}`").alias("id"), sha256_digest(text).alias("hash"))
    return one_row_each(rows, found).select("row.*")
