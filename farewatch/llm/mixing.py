"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target in words.  A document is first taken as often as its
whole source is due; the rest of the target is filled by order sampling: every
document draws a random number, documents are ranked by its odds over the odds
of inclusion, and the first ones are taken until the target is met.  Sources
differ in their inclusion odds, so the sample has unequal probabilities and a
fixed size.

Documents that are large against the target are decided before the others, from
the largest down, so that the rest can always fill what they leave.  The cut in
the order of the others is found from sums over ranges of ranks, so only the one
range that holds it is ever sorted, however large the source.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from farewatch.llm.tables import saved

#: Documents in one range of ranks, on average.
RANGE_ROWS = 4096
#: Part of its source's target above which a document is decided on its own.
LARGE = 0.001
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _draw(identity: Column, text: Column, seed: int) -> Column:
    """Uniform number in (0, 1), the same in every run; texts tell rows of one id apart."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity, text), 12)
    return (bits.cast("double") + 0.5) / F.lit(2.0 ** 52)


def _targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Split ``share`` of all words by weight, none above ``limit`` times its source.

    Sources that reach their limit first are those with the smallest limit per
    weight, so one ordered pass finds the level at which the rest are served.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    place = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.get(cycle, place)).withColumn("most", F.col("source_size") * limit)
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    rows = rows.withColumn("level", left / heavy)
    served = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
        F.col("most") / F.col("weight"), F.col("level")))).over(everything)
    level = served.getField("level")
    return rows.withColumn("target", F.when(level.isNull(), F.col("most")).otherwise(
        F.least(F.col("most"), level * F.col("weight"))))


def _decided(rows: pd.DataFrame) -> pd.DataFrame:
    """Which large documents of a source are taken, and what the others have to fill.

    Each is taken by the odds of what is still needed to all that is undecided,
    unless the need could then no longer be met from the documents after it.
    """
    rows = rows.sort_values(["size", "draw"], ascending=False)
    need, after = float(rows["need"].iloc[0]), int(rows["source_size"].iloc[0])
    taken, left = [], []
    for size, draw in zip(rows["size"].tolist(), rows["draw"].tolist()):
        after -= size
        fits, spare = size <= need, after >= need
        if fits and spare:
            take = draw * (after + size) < need
        elif fits or spare:
            take = fits
        else:
            take = size - need < need - after
        (taken if take else left).append(draw)
        need -= size * take
    return pd.DataFrame({"place": [rows["place"].iloc[0]], "rest": [min(need, float(after))],
                         "large_taken": [taken], "large_left": [left]})


def _cut(rows: pd.DataFrame) -> pd.DataFrame:
    """Where the order is cut in the range that holds the end of a source's target.

    Of the documents up to the one that crosses the target, leaving out one of
    about the size of the excess brings the sum closest.
    """
    sums = rows.groupby("rank")["size"].sum().sort_index()
    need = rows["need"].iloc[0]
    taken = sums.cumsum().to_numpy()
    last = min(int(np.searchsorted(taken, need)), len(taken) - 1)
    excess = taken[last] - need
    sizes = sums.to_numpy()[:last + 1]
    out = int(np.argmin(np.abs(sizes - excess)))
    left_out = sums.index[out] if abs(sizes[out] - excess) < abs(excess) else -1.0
    return pd.DataFrame({"place": [rows["place"].iloc[0]], "last": [sums.index[last]], "left_out": [left_out]})


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", weights: tuple[float, ...] = (5, 2, 1),
                share: float = 1.5, limit: float = 2.0, seed: int = 42) -> DataFrame:
    """One row per source: its size and target in words, and where its order is cut.

    Sources are put in code point order, null last, and weigh ``weights`` in
    turn.  ``share`` is the size of the mix as a part of all words; no source,
    and so no document, is taken more than ``limit`` times.
    """
    rows = docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       _draw(F.col(id_col), F.col(text_col), seed).alias("draw"))
    # Rows with one draw are taken together, so they count as one document.
    rows = saved(rows.groupBy("source", "draw").agg(F.sum("size").alias("size")), "mixing-rows")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    copies = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    plan = (_targets(saved(sizes, "mixing-sizes"), weights, share, limit)
            .withColumn("whole", F.floor(copies)).withColumn("chance", copies - F.floor(copies))
            .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
            .withColumn("ranges", F.ceil(F.col("docs") / RANGE_ROWS))
            .withColumn("place", F.xxhash64(F.col("source").isNull(), F.col("source")))
            .select("source", "place", "source_size", "target", "whole", "chance", "need", "ranges"))
    plan = saved(plan, "mixing-targets")
    open_plan = plan.where("chance > 0").withColumnRenamed("source", "s")
    large = F.col("size") > F.col("target") * LARGE
    decided = saved(rows.join(open_plan, F.col("source").eqNullSafe(F.col("s"))).where(large)
                    .select("place", "size", "draw", "need", "source_size").groupBy("place")
                    .applyInPandas(_decided, "place long, rest double, large_taken array<double>, "
                                             "large_left array<double>"), "mixing-large")
    rest = open_plan.join(decided.select("place", "rest"), "place", "left").withColumn("need", F.coalesce("rest", "need"))
    ranked = (rows.join(rest, F.col("source").eqNullSafe(F.col("s"))).where(~large)
              .select("place", "size", "draw", "need", rank("draw", "chance").alias("rank"),
                      F.floor(F.col("draw") * F.col("ranges")).alias("range")))
    upto = Window.partitionBy("place").orderBy("range")
    ranges = (ranked.groupBy("place", "range").agg(F.sum("size").alias("words"), F.first("need").alias("need"))
              .withColumn("upto", F.sum("words").over(upto))
              .where("upto >= need and upto - words < need")
              .groupBy("place").agg(F.min(F.struct("range", F.col("need") - F.col("upto") + F.col("words"))).alias("r"))
              .select("place", F.col("r.range").alias("range"), F.col("r.col2").alias("need")))
    cuts = (ranked.drop("need").join(saved(ranges, "mixing-ranges"), ["place", "range"])
            .groupBy("place").applyInPandas(_cut, "place long, last double, left_out double"))
    return saved(plan.join(cuts, "place", "left").join(decided.drop("rest"), "place", "left")
                 .drop("place", "need", "ranges"), "mixing-plan")


def rank(draw: str, chance: str) -> Column:
    """Odds of the random draw over the odds of inclusion; null where there is no chance."""
    return F.try_divide(F.col(draw) * (1 - F.col(chance)), (1 - F.col(draw)) * F.col(chance))


def with_copies(docs: DataFrame, plan: DataFrame, id_col: str = "doc_id",
                source_col: str = "source", seed: int = 42, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its source's plan and its ``copies`` in the mix.

    Rows that repeat both id and text share one fate, also where the id is null.
    A null source is a source, and texts without words are taken like others and
    add nothing.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.withColumn("draw", _draw(F.col(f"row.`{id_col}`"), F.col(f"row.`{text_col}`"), seed))
    rows = rows.join(plan, F.col(f"row.`{source_col}`").eqNullSafe(F.col("source")))
    place = rank("draw", "chance")
    among = lambda decided: F.coalesce(F.array_contains(decided, F.col("draw")), F.lit(False))
    ahead = F.coalesce((place <= F.col("last")) & (place != F.col("left_out")), F.lit(False))
    chosen = (F.col("chance") > 0) & (among("large_taken") | ahead & ~among("large_left"))
    return rows.select("row", "source_size", "target",
                       (F.col("whole") + chosen.cast("long")).alias("copies"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source") -> DataFrame:
    """The mix itself: rows of ``docs``, left out, once or repeated."""
    rows = with_copies(docs, mixing_plan(docs, id_col, text_col, source_col), id_col, source_col,
                       text_col=text_col)
    return (rows.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))
