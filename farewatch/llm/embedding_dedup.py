"""Embedding near-deduplication by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is
the axis it comes closest to.  Each table joins such hashes to a bucket, more of
them the more vectors there are, so that buckets don't grow with the table, and
stores a vector in the buckets of its next-best axes too.  Vectors that share a
bucket are compared by exact cosine, in matrix blocks, and a linked pair is
counted in the first bucket its vectors share, so no list of pairs is built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from farewatch.llm.tables import components, saved

#: Fewest hash tables, and buckets of each that hold a vector.  Of pairs with a
#: cosine of 0.93 in 64 dimensions about one in a hundred thousand is missed among
#: 5,000 vectors, one in ten thousand among a million, one in a thousand among 80 million.
TABLES, PROBES = 6, 4
#: Buckets of a table for each vector.
SPREAD = 3.2768
#: Larger buckets are compared in blocks of this many vectors.
BLOCK = 2048
#: Pairs whose buckets are compared at once.
_PAIRS = 1 << 16
_KEY = ["space", "table", "code", "low", "high"]


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    n, step = rows.shape[1], 1
    while step < n:
        pairs = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        step *= 2
    return rows.reshape(-1, n) / np.sqrt(n)


def layout(count: int, size: int) -> tuple[list[int], int]:
    """Axes of each hash that a bucket joins, and the number of tables, for ``count`` vectors.

    The last hash uses only as many axes as are needed.  Finer buckets part more
    pairs, which further tables make up for.
    """
    whole = int(np.log2(2 * size))
    more = max(0, int(np.ceil(np.log2(SPREAD * max(count, 1)))) - 2 * whole)
    full, rest = divmod(more, whole)
    return [size] * (2 + full) + ([1 << (rest - 1)] if rest else []), TABLES + (more + 1) // 2


def buckets_of(vectors: np.ndarray, count: int = 1, seed: int = 42) -> np.ndarray:
    """Buckets of each vector among ``count``: an array of vectors by tables by probes."""
    size = 1 << max(1, int(np.ceil(np.log2(max(vectors.shape[1], 2)))))
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    axes, tables = layout(count, size)
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, len(axes), 3, size))
    found = np.empty((len(vectors), tables, PROBES), np.int64)
    for table in range(tables):
        codes, costs = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for turn, used in zip(signs[table], axes):
            rotated = padded
            for flips in turn:
                rotated = hadamard(rotated * flips)
            ways = np.concatenate([rotated[:, :used], -rotated[:, :used]], axis=1)
            near = np.argsort(-ways, axis=1, kind="stable")[:, :PROBES]
            value = np.take_along_axis(ways, near, axis=1)
            # The buckets whose axes are together closest to the vector.
            costs = (costs[:, :, None] + (value[:, :1] - value)[:, None, :]).reshape(len(vectors), -1)
            codes = (codes[:, :, None] * 2 * used + near[:, None, :]).reshape(len(vectors), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, :PROBES]
            costs, codes = np.take_along_axis(costs, best, axis=1), np.take_along_axis(codes, best, axis=1)
        found[:, table] = codes
    return found


def _with_buckets(batches: Iterator[pd.DataFrame], count: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, rows in batch.groupby("space", sort=False):
            vectors = np.array(rows["vector"].tolist(), float)
            codes = buckets_of(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), count)
            yield rows.assign(codes=list(codes.reshape(len(rows), -1)))


def _first_shared(codes: np.ndarray, a: np.ndarray, b: np.ndarray, table: int, code: int) -> np.ndarray:
    """Whether this bucket is the first that each pair of vectors shares."""
    first = np.ones(len(a), bool)
    for low in range(0, len(a), _PAIRS):
        own, other = codes[a[low:low + _PAIRS], :table + 1], codes[b[low:low + _PAIRS], :table + 1]
        same = (own[:, :, :, None] == other[:, :, None, :]).any(axis=3)
        lowest = np.where(same[:, table], own[:, table], np.iinfo(np.int64).max).min(axis=1)
        first[low:low + _PAIRS] = ~same[:, :table].any(axis=(1, 2)) & (lowest == code)
    return first


def _compare(rows: dict[str, np.ndarray], threshold: float) -> tuple[np.ndarray, ...] | None:
    """Links of one bucket, or between two blocks of it: ids, a root that linked vectors share, and counts."""
    vectors = np.stack(rows["vector"]).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = vectors @ vectors.T >= threshold
    block = rows["block"]
    if rows["low"][0] != rows["high"][0]:
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(np.triu(near, 1))
    if not len(a):
        return None
    ids, copies = rows["id"], rows["copies"]
    codes = np.stack(rows["codes"]).reshape(len(ids), -1, PROBES)
    first = _first_shared(codes, a, b, int(rows["table"][0]), int(rows["code"][0]))
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a[first], copies[b[first]])
    np.add.at(links, b[first], copies[a[first]])
    label = np.arange(len(ids))
    while True:
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
        if (label == before).all():
            break
    some = np.zeros(len(ids), bool)
    some[a] = some[b] = True
    return ids[some], ids[label[some]], links[some]


def _links(batches: Iterator[pd.DataFrame], threshold: float) -> Iterator[pd.DataFrame]:
    """Compare bucket by bucket; rows come sorted, and a bucket may span batches."""
    waiting: list[pd.DataFrame] = []

    def done(rows: pd.DataFrame) -> pd.DataFrame:
        starts = np.flatnonzero((rows[_KEY] != rows[_KEY].shift()).any(axis=1).to_numpy())
        ends = np.r_[starts[1:], len(rows)]
        columns = {name: rows[name].to_numpy() for name in rows}
        found = (_compare({name: column[s:e] for name, column in columns.items()}, threshold)
                 for s, e in zip(starts, ends) if e - s > 1)
        parts = [part for part in found if part] or [(np.zeros(0, np.int64),) * 3]
        return pd.DataFrame(dict(zip(("id", "root", "links"), map(np.concatenate, zip(*parts)))))

    for batch in batches:
        if batch.empty:
            continue
        last = (batch[_KEY] == batch[_KEY].iloc[-1]).all(axis=1).to_numpy()
        start = int(np.argmax(last))
        if waiting and start == 0 and (waiting[0][_KEY].iloc[0] == batch[_KEY].iloc[0]).all():
            waiting.append(batch)
            continue
        yield done(pd.concat([*waiting, batch.iloc[:start]]))
        waiting = [batch.iloc[start:]]
    if waiting:
        yield done(pd.concat(waiting))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label", threshold: float = 0.93) -> DataFrame:
    """One row per vector: ``id``, ``n_links`` and ``component_id``.

    Vectors are linked when their labels are equal and not null and their cosine
    in double precision is at least ``threshold``; ``component_id`` is the
    smallest id reachable over links, the own one included.  Vectors that are
    null, empty or zero or hold a null or non-finite number link with nothing,
    nor do rows without an id.  Vectors of different lengths aren't compared.
    Equal vectors are hashed once and counted as often as they occur.
    """
    vector = F.col("vector")
    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"),
                          F.concat_ws(":", F.size(vector_col), F.col(label_col).cast("string")).alias("space"),
                          F.col(label_col).isNotNull().alias("usable"))
    usable = F.coalesce(F.col("usable") & F.col("id").isNotNull() & fine & F.exists(vector, lambda v: v != 0),
                        F.lit(False))
    rows = saved(rows.withColumn("usable", usable), "vectors")
    most = (rows.where("usable").groupBy("space").agg(F.approx_count_distinct(F.xxhash64("vector")).alias("n"))
            .agg(F.max("n")).first()[0] or 0)
    kinds = saved(rows.where("usable").groupBy("space", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                  .select("space", "id", "copies", "vector")
                  .mapInPandas(partial(_with_buckets, count=most), f"space string, id long, copies long, "
                               f"vector {rows.schema['vector'].dataType.simpleString()}, codes array<long>"), "buckets")
    placed = (kinds.select("*", F.posexplode("codes").alias("at", "code"))
              .withColumn("table", F.floor(F.col("at") / PROBES).cast("int")).drop("at")
              .withColumn("codes", F.slice("codes", 1, (F.col("table") + 1) * PROBES)))
    large = (placed.groupBy("space", "table", "code").count().where(F.col("count") > BLOCK)
             .withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (placed.join(saved(large, "large-buckets"), ["space", "table", "code"], "left")
              .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
              .drop("other", "blocks"))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = saved(placed.repartition(tasks, *_KEY).sortWithinPartitions(*_KEY)
                  .mapInPandas(partial(_links, threshold=threshold), "id long, root long, links long"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = saved(kinds.join(counts, "id", "left").join(roots, kinds["id"] == roots["node"], "left").select(
        "space", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id")), "vector-groups")
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return rows.where("usable").join(named, ["space", "vector"]).select("id", "n_links", "component_id").union(alone)
