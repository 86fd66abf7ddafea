"""Lookup joins that split hot keys across tasks.

Many steps join rows (updates, offers, subscriptions) to a catalog holding
one row per key, or a few that share out its entries.  Every joined row then
yields up to the catalog's width of output entries (a window's offers, a
route's users).  When one key carries a large share of that output, a plain
hash join puts all of it in one task.  Here each key's output is estimated as
``rows x catalog width``; only keys above ``entries_per_split`` get several
salt buckets: their rows are spread over the buckets by a hash, and their
catalog rows are copied to each bucket.  A key never gets more than
``MOST_SPLITS`` buckets, so the copies stay in proportion to the catalog
however large the output is.
Cold keys keep one bucket, and the table of hot keys is small enough for the
planner to broadcast once its size is measured.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Output entries (rows times catalog width) one task produces for one key
# before the key is split.
DEFAULT_ENTRIES_PER_SPLIT = 20_000_000
# Tasks that one key is spread over at most; each gets a copy of its catalog row.
MOST_SPLITS = 32

_SPLITS = "_splits"
_SALT = "_salt"


def row_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key, as ``keys + [_rows]``."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def hot_keys(counts: DataFrame, catalog: DataFrame, keys: list[str], width: Column,
             entries_per_split: int) -> DataFrame:
    """Keys whose estimated output exceeds ``entries_per_split``, with their bucket count.

    ``counts`` holds the rows per key (``keys + [_rows]``).  Callers pass
    counts from an aggregate they already have, or from a narrow pass over
    their input, so that finding hot keys does not recompute the rows.
    """
    widths = catalog.groupBy(*keys).agg(F.sum(F.greatest(width, F.lit(1))).alias("_width"))
    splits = F.least(F.col("_rows"), F.lit(MOST_SPLITS),
                     F.ceil(F.col("_rows") * F.col("_width") / F.lit(entries_per_split)))
    return (counts.join(widths, keys)
            .select(*keys, splits.cast("int").alias(_SPLITS))
            .where(F.col(_SPLITS) > 1))


def lookup_join(rows: DataFrame, catalog: DataFrame, keys: list[str], spread_by: list[str],
                width: Column, counts: DataFrame | None = None, how: str = "inner",
                entries_per_split: int | None = None, tasks: int | None = None) -> DataFrame:
    """``rows.join(catalog, keys, how)``, with hot keys spread over several tasks.

    ``spread_by`` are row columns whose hash picks a hot key's bucket;
    ``width`` is a catalog expression giving the output entries per row;
    ``counts`` are the rows per key (counted from ``rows`` when absent);
    ``entries_per_split`` defaults to :data:`DEFAULT_ENTRIES_PER_SPLIT`;
    ``tasks`` fixes the number of tasks, for output much larger than what is shuffled.
    """
    entries_per_split = entries_per_split or DEFAULT_ENTRIES_PER_SPLIT
    counts = row_counts(rows, keys) if counts is None else counts
    hot = hot_keys(counts, catalog, keys, width, entries_per_split)
    bucket = F.when(F.col(_SPLITS).isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*spread_by), F.col(_SPLITS)).cast("int"))
    salted_rows = rows.join(hot, keys, "left").withColumn(_SALT, bucket).drop(_SPLITS)
    if tasks:
        salted_rows = salted_rows.repartition(tasks, *keys, _SALT)
    copies = F.sequence(F.lit(0), F.coalesce(F.col(_SPLITS), F.lit(1)) - 1)
    salted_catalog = (catalog.join(hot, keys, "left")
                      .withColumn(_SALT, F.explode(copies)).drop(_SPLITS))
    # A merge join reads row after row beside its one catalog entry.  A hash join may
    # hold the rows instead, and then builds the output of a whole key before it goes on.
    return salted_rows.join(salted_catalog.hint("merge"), keys + [_SALT], how).drop(_SALT)
