"""A manifest of a dataset as a tree of digests, with a proof for every row.

The rows of each group are the leaves of a tree in which up to ``fanout``
neighbours share a parent; the groups' roots are the leaves of one more tree.  A
row's proof lists the siblings met on its way up, so that the row can later be
checked against the root alone.

Each level is built by lag and lead windows of fixed offsets.  Which of them are
siblings follows from a node's slot in its run and the run's length.  The first
child of a run hashes it into the parent, a node of the next level.  Positions
come from a range-partitioned sort, so no group is ever ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from farewatch.llm.tables import saved

FANOUT = 16
#: Levels of a tree that lie in one window partition, to keep runs together.
_DEPTH = 3
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value in UTF-8 after its number of bytes, ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``place``, counted from 0 within each tree, and the tree's number of leaves ``n``."""
    tasks = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Rows alike in all else are dealt by where they were read, as a range can't be split inside a key.
    order = ["tree", "order", "digest", "read"]
    dealt = saved(leaves.withColumn("read", F.monotonically_increasing_id()).repartitionByRange(tasks, *order)
                  .sortWithinPartitions(*order).drop("read").withColumn("at", F.monotonically_increasing_id())
                  .withColumn("part", F.spark_partition_id()), "merkle-leaves")
    whole, upto = Window.partitionBy("tree"), Window.partitionBy("tree").orderBy("part")
    ranges = dealt.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("own"))
    ranges = saved(ranges.select("tree", "part", (F.sum("own").over(upto) - F.col("own") - F.col("first")).alias("shift"),
                                 F.sum("own").over(whole).alias("n")), "merkle-ranges")
    return (dealt.join(ranges, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("part", "at", "shift"))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Digests before and after each node in its run, joined, and the parent's digest at the run's first child."""
    run, slot = F.floor(F.col("place") / fanout), F.col("place") % fanout
    run_length = F.least(F.lit(fanout), F.col("n") - run * fanout)
    block = Window.partitionBy("tree", F.floor(F.col("place") / fanout ** _DEPTH)).orderBy("place")
    before = [F.when(slot >= k, F.lag("digest", k).over(block)) for k in range(fanout - 1, 0, -1)]
    after = [F.when(slot + k < run_length, F.lead("digest", k).over(block)) for k in range(1, fanout)]
    return (nodes.withColumn("before", F.concat_ws("", *before)).withColumn("after", F.concat_ws("", *after))
            .withColumn("run", run)
            .withColumn("parent", F.when(slot == 0, F.sha2(F.concat("digest", "after"), 256))))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """Nodes of each level, from the leaves to the roots of the largest trees."""
    levels, most = [leaves], leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        firsts = _with_siblings(levels[-1].where("n > 1"), fanout).where(F.col("parent").isNotNull())
        levels.append(saved(firsts.select("tree", F.col("run").alias("place"), F.ceil(F.col("n") / fanout).alias("n"),
                                          F.col("parent").alias("digest")), "merkle-level"))
        most = -(-most // fanout)
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = levels[0].where("n = 1").select("tree", "digest")
    for level in levels[1:]:
        roots = roots.union(level.where("n = 1").select("tree", "digest"))
    return roots


def _paths(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """The leaves with ``proof`` and what else ``above`` says of their tree's root."""
    given, paths = [name for name in above.columns if name not in ("tree", "proof")], None
    for level in reversed(levels):
        found = level.where("n = 1").join(above, "tree")
        if paths is not None:
            paths = paths.select("tree", F.col("place").alias("run"), *given, F.col("proof").alias("rest"))
            own = F.array(F.struct("before", "after"))
            found = found.unionByName(_with_siblings(level.where("n > 1"), fanout).join(paths, ["tree", "run"])
                                      .withColumn("proof", F.concat(own, "rest"))
                                      .drop("before", "after", "run", "parent", "rest"))
        paths = found if level is levels[0] else saved(found, "merkle-paths")
    return paths


def manifest(rows: DataFrame, digest_col: str = "digest", group_col: str = "source", order_col: str = "doc_id",
             fanout: int = FANOUT) -> DataFrame:
    """Each row as the struct ``row`` with its group's root ``subroot``, the ``root`` and its ``proof``.

    Give narrow rows: they are shuffled, with ``digest_col`` as the leaf.  Groups
    are ordered by their text, null first, and a lone node is its own root.  Rows
    of a group are ordered by ``order_col``, null first, then by digest.
    Repeated rows are leaves each.  An empty table gives an empty result.
    """
    group = F.col(f"`{group_col}`").cast("string")
    leaves = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                         # Null gets a text before all others.
                         F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("tree"),
                         F.col(f"`{order_col}`").alias("order"), F.col(f"`{digest_col}`").alias("digest"))
    levels = _levels(_numbered(leaves), fanout)
    tops = _numbered(_roots(levels).select(F.col("tree").alias("order"), F.lit("").alias("tree"), "digest"))
    top_levels = _levels(tops, fanout)
    root = _roots(top_levels).select("tree", F.col("digest").alias("root"), F.array().cast(_PROOF).alias("proof"))
    subroots = saved(_paths(top_levels, root, fanout).select(
        F.col("order").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "merkle-subroots")
    return _paths(levels, subroots, fanout).select("row", "subroot", "root", "proof")


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, level by level, left to right."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda level: F.concat(level["before"], level["after"]))), 256)
