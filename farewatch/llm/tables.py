"""Intermediate tables and connected components shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farewatch.config import new_work_dir


#: Rows that a Python task gets at once.
BATCH_ROWS = 1000
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches() -> None:
    """Hand rows with whole texts to Python in smaller batches from now on.

    The session's usual 10,000 rows of long texts, with what is made of them,
    take hundreds of megabytes in every worker.
    """
    conf = SparkSession.active().conf
    if not 0 < int(conf.get(_BATCH)) <= BATCH_ROWS:
        conf.set(_BATCH, BATCH_ROWS)


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and return it read back.

    This cuts the lineage: losing an executor later costs no recomputation.
    """
    path = new_work_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def one_row_each(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` that are ``kept``, and of rows that repeat ``id`` and ``hash`` only one.

    ``found`` has these three columns for every row.  Repeats are rare, and only
    they are gathered to pick one.
    """
    def same(keys: DataFrame) -> Column:
        return rows["id"].eqNullSafe(keys["id"]) & (rows["hash"] == keys["hash"])

    gone = found.where("not kept").select("id", "hash").distinct()
    repeated = saved(found.where("kept").groupBy("id", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n"),
                     "repeated-rows")
    if repeated.isEmpty():
        return rows.join(gone, same(gone), "left_anti")
    others = repeated.unionByName(gone)
    single = rows.join(others, same(others), "left_anti")
    return single.unionByName(rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["id", "hash"]))


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that can reach a smaller one.

    ``links`` has two columns ``a`` and ``b`` of one orderable type; direction,
    order and repeats don't matter.  Returns ``node`` and ``root``; nodes that
    aren't listed are the smallest of their component.

    Large-star and small-star steps alternate until nothing changes: each node
    hands its neighbours the smallest label it sees, first to larger ones, then
    to smaller ones.  Minima are aggregated before any shuffle and joined back,
    so a node with a great many links is never gathered in one row.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(links.distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a")).toDF("a", "b")
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(low, "a").where("b > a").select("b", "m").toDF("a", "b")
        large = saved(large.distinct(), "large-star")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select("b", "m").toDF("a", "b")
        links = saved(small.union(low.toDF("a", "b")).distinct(), "small-star")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.toDF("node", "root")
