"""Removal of passages that were already said earlier in a corpus, by suffix trees.

A window of words counts as repeated when the same words start earlier: in a
document with a smaller identifier, or further up in the same one.

Suffixes that could share a whole window with another are found first: each
stretch of text samples one short string by its own words, so equal windows
sample equal strings, and stretches whose string occurs once are dropped.  The
suffixes of the rest are split by their first words into groups that fit a task.
In each group, sorting the suffixes lays out the leaves of their tree; where
neighbours share a whole window, they hang below one deep internal node, and all
but its earliest leaf are repeats.  Where too many suffixes begin alike, the
prefix grows to the whole window, and Spark finds the earliest of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import DataFrame, functions as F

from farewatch.llm.strings import SEGMENT, Hashes, runs, sampled, whole_groups
from farewatch.llm.tables import saved, small_batches

#: Words of the sampled strings.
SHORT = 6
#: Suffixes that may begin alike before their prefix grows to the whole window.
SUBTREE = 1 << 16
#: Keys over which the copies of one very common window are spread.
SALTS = 32
_ROW = "k1 long, k2 long, start long, count int, rank long, around long"
_SUFFIX = "k1 long, k2 long, start long, prefix long, rest binary"
_FOUND = "k1 long, k2 long, start long, count int"
_MISSING = -(1 << 63)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def _codes(words: list[bytes]) -> np.ndarray:
    return hash_array(np.array(words, object), categorize=False)


def _texts(batches: Iterator[pd.DataFrame], length: int) -> Iterator[list[tuple]]:
    """Words of several texts at once: keys, place of the first word, and word codes.

    Long texts come in pieces that overlap, so that each window lies in one.
    """
    held, size = [], 0
    for batch in batches:
        for k1, k2, text in zip(batch["k1"], batch["k2"], batch["text"]):
            words = words_of(text)
            for low in range(0, len(words) - length + 1, SEGMENT // 4):
                held.append((k1, k2, low, words[low:low + SEGMENT // 4 + length - 1]))
                size += len(held[-1][3])
                if size > SEGMENT // 4:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _samples(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for texts in _texts(batches, length):
        sizes = np.array([len(words) for *_, words in texts])
        first = np.cumsum(sizes) - sizes
        own = np.repeat(np.arange(len(texts)), sizes)
        codes = _codes([word for *_, words in texts for word in words])
        n = len(codes) - length + 1
        whole = own[:n] == own[length - 1:]
        start, count, rank, around = sampled(Hashes(codes), n, length, SHORT, SHORT, whole)
        own = own[start]
        low = np.array([low for _, _, low, _ in texts])
        yield pd.DataFrame({
            "k1": np.array([text[0] for text in texts])[own], "k2": np.array([text[1] for text in texts])[own],
            "start": start - first[own] + low[own], "count": count, "rank": rank, "around": around})


def _suffixes(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Each suffix that starts in the stretches, cut to a window: its prefix and the words after it."""
    prefix = length * 3 // 4
    for batch in batches:
        for row in batch.itertuples():
            words = words_of(row.text)
            found = []
            for start, count in zip(row.start, row.count_):
                codes = _codes(words[start:start + count + length - 1])
                # Bytes compare as the numbers do when the highest byte comes first.
                rest = np.lib.stride_tricks.sliding_window_view(codes[prefix:].astype(">u8"), length - prefix)
                found.append((start + np.arange(count), Hashes(codes).of(slice(0, count), prefix).view(np.int64),
                              [window.tobytes() for window in rest]))
            start, hashes, rest = zip(*found)
            yield pd.DataFrame({"k1": row.k1, "k2": row.k2, "start": np.concatenate(start),
                                "prefix": np.concatenate(hashes), "rest": sum(rest, [])})


def _subtrees(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Suffixes below a node at least a window deep, without the earliest of each node."""
    for rows in whole_groups(batches, ["prefix"]):
        rest = np.frombuffer(b"".join(rows["rest"]), ">u8").reshape(len(rows), -1)
        prefix, k1, start = (rows[name].to_numpy() for name in ("prefix", "k1", "start"))
        order = np.lexsort((start, k1, *rest.T[::-1], prefix))
        # Words that neighbouring leaves share after their prefix: the depth of the node above both.
        other = rest[order][1:] != rest[order][:-1]
        shared = np.where(other.any(axis=1), other.argmax(axis=1), rest.shape[1])
        deep = (shared == rest.shape[1]) & (prefix[order][1:] == prefix[order][:-1])
        node = np.cumsum(np.r_[True, ~deep]) - 1
        earliest = order[np.flatnonzero(np.r_[True, ~deep])][node]
        again = order[(k1[order] != k1[earliest]) | (start[order] != start[earliest])]
        if len(again):
            yield _in_runs(rows.iloc[again])


def _in_runs(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["k1", "k2", "start"])
    return runs(*(rows[name].to_numpy() for name in ("k1", "k2", "start")))


def _joined_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            yield _in_runs(batch)


def _common(suffixes: DataFrame) -> DataFrame:
    """As :func:`_subtrees` for prefixes of many suffixes, with the whole window as the prefix.

    Spark finds the earliest start before it shuffles; copies are then looked up
    under several keys, so that no task gets all those of one window.
    """
    window = ["prefix", "rest"]
    earliest = saved(suffixes.groupBy(*window).agg(F.min(F.struct("k1", "start")).alias("earliest"),
                                                   F.count("*").alias("n")).where("n > 1").drop("n"), "windows")
    earliest = earliest.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = suffixes.withColumn("salt", (F.pmod(F.xxhash64("k1", "k2", "start"), F.lit(SALTS))).cast("int"))
    return (salted.join(earliest, [*window, "salt"]).where("struct(k1, start) > earliest")
            .select("k1", "k2", "start").mapInPandas(_joined_runs, _FOUND))


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Starts of all windows that occur earlier, as stretches of one text (``k1, k2, start, count``).

    ``texts`` has the columns ``k1``, which puts texts in order, ``k2`` and ``text``.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples = saved(texts.mapInPandas(partial(_samples, length=length), _ROW), "word-samples")
    ranks = (samples.groupBy("rank").agg(F.count("*").alias("n"), F.min("around").alias("low"),
                                         F.max("around").alias("high")).where("n > 1")
             .select("rank", (F.col("low") != F.col("high")).alias("open")))
    again = saved(samples.join(saved(ranks, "repeated-ranks"), "rank"), "repeated-samples")
    # Of stretches with the same words around, all but the earliest are repeats as a whole.
    alike = saved(again.groupBy("rank", "around").agg(
        F.count("*").alias("n"), F.min(F.struct("k1", "start")).alias("earliest")).where("n > 1").drop("n"),
        "word-stretches")
    marked = saved(again.join(alike, ["rank", "around"], "left").select(
        "k1", "k2", "start", "count", "open",
        F.coalesce(F.expr("struct(k1, start) > earliest"), F.lit(False)).alias("later")), "word-stretches-marked")

    asked = (marked.where("open and not later").groupBy("k1", "k2")
             .agg(F.collect_set(F.struct("start", "count")).alias("s"))
             .select("k1", "k2", "s.start", F.col("s.count").alias("count_")))
    suffixes = saved(texts.join(asked, ["k1", "k2"]).mapInPandas(partial(_suffixes, length=length), _SUFFIX),
                     "suffixes")
    common = saved(suffixes.groupBy("prefix").agg(F.count("*").alias("n")).where(F.col("n") > SUBTREE)
                   .select("prefix"), "common-prefixes")
    split = (suffixes.join(common, "prefix", "left_anti").repartition(tasks, "prefix")
             .sortWithinPartitions("prefix").mapInPandas(partial(_subtrees, length=length), _FOUND))
    return (marked.where("later").select("k1", "k2", "start", "count").union(split)
            .union(_common(suffixes.join(common, "prefix", "left_semi"))))


def kept_words(words: list[bytes], starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[list, list, list]:
    """Words outside all windows that start in the stretches, and start and size of each run taken out."""
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    kept = [word for word, out in zip(words, gone.tolist()) if not out] if len(edges) else words
    return kept, edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              length: int = 20) -> DataFrame:
    """Take out each word that lies in a window of ``length`` words which also starts earlier.

    Returns each row of ``docs`` as the struct ``row`` with ``kept`` (the words
    left, joined by one space), ``n_words``, and ``starts`` and ``counts`` of the
    runs of words taken out.  Windows lie within one text; all are judged on the
    input.  Identifiers are integers and order the texts, null first.  Rows with
    one identifier are one document to this order: of equal windows at the same
    place in them none is earlier.  Null and shorter texts lose nothing.
    """
    if length < 2 * SHORT:
        raise ValueError(f"windows of at least {2 * SHORT} words are needed")
    small_batches()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.col(f"row.`{text_col}`")
    rows = (rows.withColumn("k1", F.coalesce(F.col(f"row.`{id_col}`").cast("long"), F.lit(_MISSING)))
            .withColumn("k2", F.xxhash64(text)))
    found = repeated_windows(rows.select("k1", "k2", text.alias("text")), length)
    found = saved(found.groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "count")).alias("s"))
                  .select("k1", "k2", "s.start", "s.count"), "repeated-windows")

    @F.pandas_udf("kept string, n_words long, starts array<long>, counts array<long>")
    def cut(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        made, none = [], np.array([], np.int64)
        for text, start, count in zip(texts, starts, counts):
            words = words_of(text)
            kept, at, size = kept_words(words, none if start is None else start,
                                        none if count is None else count, length)
            made.append((b" ".join(kept).decode(), len(words), at, size))
        return pd.DataFrame(made, columns=["kept", "n_words", "starts", "counts"])

    return (rows.join(found, ["k1", "k2"], "left")
            .select("row", cut(text, "start", "count").alias("cut")).select("row", "cut.*"))
