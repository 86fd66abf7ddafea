"""Removal of long byte strings that occur more than once in a corpus.

This is prefix doubling cut down to the positions that matter.  Ranking every
byte position of a corpus at every length would shuffle many times its size, so
the first ranks are those of short strings at sampled positions: each stretch of
text picks its sample by its own bytes, so equal strings pick equal ones.  Spark
groups these ranks and drops all that are unique.  The rest are ranked again with
the text around them, up to the full length: where all of a group agree, whole
stretches are settled at once, and only at the edges of repeated passages are
single positions compared.

The result is that of comparing all strings of the full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from farewatch.llm import strings
from farewatch.llm.strings import Hashes, runs, whole_groups
from farewatch.llm.tables import saved, small_batches

#: Stretches under one short rank that one task compares; strings of more are dealt by their hashes.
_SHARE = 4096
#: Neighbouring stretches whose strings are counted together before they are dealt.
_CHUNK = 2048
#: Strings of common passages that one task compares, on average.
_PART = 1 << 20
_ROW = "k1 long, k2 long, start long, count int, rank long, around long"
_WINDOWS = "rank long, k1 long, k2 long, start long, asked boolean, hashes array<long>"
_STRINGS = "chunk long, part long, ranks array<long>, hashes array<long>"
_FOUND = "k1 long, k2 long, start long, count int"


@lru_cache(1)
def _codes() -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 63, 256).astype(np.uint64)


def samples_of(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of string starts in a text's bytes that share a sampled position."""
    short = length // 4 + 1
    return strings.sampled(Hashes(_codes()[data]), len(data) - length + 1, length, short, min(8, short))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _samples(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for k1, k2, text in zip(batch["k1"], batch["k2"], batch["text"]):
            data = _bytes(text)
            for low in range(0, len(data) - length + 1, strings.SEGMENT):
                start, count, rank, around = samples_of(data[low:low + strings.SEGMENT + length - 1], length)
                found.append((np.full(len(start), k1), np.full(len(start), k2), start + low, count, rank, around))
        if found:
            names = ["k1", "k2", "start", "count", "rank", "around"]
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))


def _windows(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Hashes of the strings in open stretches."""
    names = ["rank", "k1", "k2", "start", "asked", "hashes"]
    for batch in batches:
        found, held = [], 0
        for row in batch.itertuples():
            data = _bytes(row.text)
            for start, count, rank, asked in zip(row.start, row.count_, row.rank, row.asked):
                hashes = Hashes(_codes()[data[start:start + count + length - 1]]).of(slice(0, count), length)
                found.append((rank, row.k1, row.k2, start, asked, hashes.view(np.int64)))
                held += count
            if held > 1 << 20:
                yield pd.DataFrame(found, columns=names)
                found, held = [], 0
        if found:
            yield pd.DataFrame(found, columns=names)


def _strings(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Rank and hash of each string in the stretches, with its stretch's row number and its place."""
    sizes = rows["hashes"].map(len).to_numpy()
    own = np.repeat(np.arange(len(rows)), sizes)
    within = np.arange(len(own)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = pd.DataFrame({"rank": rows["rank"].to_numpy()[own], "hash": np.concatenate(rows["hashes"].to_list())})
    return found, own, within + rows["start"].to_numpy()[own]


def _asked_runs(rows: pd.DataFrame, again: np.ndarray, own: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    again = again & rows["asked"].to_numpy(bool)[own]
    return runs(rows["k1"].to_numpy()[own[again]], rows["k2"].to_numpy()[own[again]], place[again])


def _settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings of open stretches that occur again under the same rank."""
    for rows in whole_groups(batches, ["rank"]):
        found, own, place = _strings(rows)
        order = np.lexsort((found["hash"], found["rank"]))
        rank, hashes = found["rank"].to_numpy()[order], found["hash"].to_numpy()[order]
        same = (hashes[1:] == hashes[:-1]) & (rank[1:] == rank[:-1])
        again = np.zeros(len(found), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        if again.any():
            yield _asked_runs(rows, again, own, place)


def _packed(found: pd.DataFrame, key: str) -> pd.DataFrame:
    """Strings as one row of arrays for each key."""
    found = found.sort_values(key)
    keys, first = np.unique(found[key], return_index=True)
    ranks, hashes = (np.split(found[name].to_numpy(), first[1:]) for name in ("rank", "hash"))
    return pd.DataFrame({key: keys, "ranks": ranks, "hashes": hashes})


def _dealt(batches: Iterator[pd.DataFrame], parts: int) -> Iterator[pd.DataFrame]:
    """Distinct strings of each chunk by part, those that it holds several times listed twice."""
    for rows in whole_groups(batches, ["chunk"]):
        for chunk, own_rows in rows.groupby("chunk"):
            found = _strings(own_rows)[0]
            twice = found[found.duplicated()].drop_duplicates()
            found = pd.concat([found.drop_duplicates(), twice])
            found["part"] = found["hash"] % parts
            yield _packed(found, "part").assign(chunk=chunk)[["chunk", "part", "ranks", "hashes"]]


def _listed(rows: pd.DataFrame) -> pd.DataFrame:
    sizes = rows["hashes"].map(len).to_numpy()
    return pd.DataFrame({"rank": np.concatenate(rows["ranks"].to_list()),
                         "hash": np.concatenate(rows["hashes"].to_list()),
                         "chunk": np.repeat(rows["chunk"].to_numpy(), sizes)})


def _again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each chunk, the strings of a part that are listed more than once."""
    for rows in whole_groups(batches, ["part"]):
        found = _listed(rows)
        found = found[found.duplicated(["rank", "hash"], keep=False)]
        if len(found):
            yield _packed(found, "chunk").assign(part=0)[["chunk", "part", "ranks", "hashes"]]


def _looked_up(rows: pd.DataFrame, again: pd.DataFrame) -> pd.DataFrame:
    """Stretches of a chunk's strings that are among the repeated ones."""
    if rows.empty or again.empty:
        return pd.DataFrame({name: [] for name in ("k1", "k2", "start", "count")})
    found, own, place = _strings(rows)
    known = _listed(again)[["rank", "hash"]].drop_duplicates().assign(again=True)
    return _asked_runs(rows, found.merge(known, "left")["again"].notna().to_numpy(), own, place)


def _counted(windows: DataFrame, length: int, tasks: int) -> DataFrame:
    """As :func:`_settled`, for ranks so common that no task could hold all their strings.

    Neighbouring stretches form chunks.  Each sends its distinct strings, dealt
    by their hashes and packed in arrays, and gets back those found again; so
    equal strings meet once for each chunk, and no row is made for a string.
    """
    chunk = F.floor(F.monotonically_increasing_id() / _CHUNK)
    stretches = saved(windows.withColumn("chunk", chunk), "common-stretches")
    parts = stretches.count() * length // _PART + 1
    again = (stretches.mapInPandas(partial(_dealt, parts=parts), _STRINGS).repartition(tasks, "part")
             .sortWithinPartitions("part").mapInPandas(_again, _STRINGS))
    return stretches.groupBy("chunk").cogroup(again.groupBy("chunk")).applyInPandas(_looked_up, _FOUND)


def cut_out(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[bytes, list, list]:
    """Bytes outside all strings that start in the stretches, and start and size of each run taken out."""
    change = np.zeros(len(data) + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + length - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.r_[False, gone, False]))
    return data[~gone].tobytes(), edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Take out each byte that lies in a string of ``length`` bytes which starts anywhere else too.

    Returns each row of ``docs`` as the struct ``row`` with ``kept`` (the bytes
    left, joined), and ``starts`` and ``counts`` of the runs taken out.  Strings
    lie within one text in UTF-8; all are judged on the input.  Null and shorter
    texts lose nothing, and repeated rows are repeats of each other.
    """
    if length < 32:
        raise ValueError("strings of at least 32 bytes are needed")
    small_batches()
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.coalesce(F.col(f"row.`{text_col}`"), F.lit(""))
    # Rows that agree in id and text have the same repeats.
    rows = rows.withColumn("k1", F.xxhash64(f"row.`{id_col}`", F.length(text))).withColumn("k2", F.xxhash64(text))
    texts = rows.select("k1", "k2", text.alias("text"))

    samples = saved(texts.mapInPandas(partial(_samples, length=length), _ROW), "samples")
    ranks = (samples.groupBy("rank").agg(F.count("*").alias("n"), F.min("around").alias("low"),
                                         F.max("around").alias("high")).where("n > 1")
             .select("rank", (F.col("low") != F.col("high")).alias("open"),
                     (F.col("n") > _SHARE).alias("common")))
    again = saved(samples.join(saved(ranks, "repeated-ranks"), "rank"), "repeated-samples")
    # Of stretches with the same text around, one speaks for all.
    alike = (again.where("open").groupBy("rank", "around")
             .agg(F.count("*").alias("n"), F.min(F.struct("k1", "k2", "start")).alias("first")))
    marked = saved(again.where("open").join(saved(alike, "stretches"), ["rank", "around"]), "open-samples")

    def windows(stretches: DataFrame) -> DataFrame:
        asked = (stretches.where("n = 1 or first = struct(k1, k2, start)").groupBy("k1", "k2")
                 .agg(F.collect_set(F.struct("start", "count", "rank", (F.col("n") == 1).alias("asked"))).alias("s"))
                 .select("k1", "k2", "s.start", F.col("s.count").alias("count_"), "s.rank", "s.asked"))
        return texts.join(asked, ["k1", "k2"]).mapInPandas(partial(_windows, length=length), _WINDOWS)

    settled = (windows(marked.where("not common")).repartition(tasks, "rank").sortWithinPartitions("rank")
               .mapInPandas(_settled, _FOUND))
    common = marked.where("common")
    if not common.isEmpty():
        settled = settled.union(_counted(windows(common), length, tasks))
    found = (again.where("not open").select("k1", "k2", "start", "count")
             .union(marked.where("n > 1").select("k1", "k2", "start", "count")).union(settled)
             .groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "count")).alias("s"))
             .select("k1", "k2", "s.start", "s.count"))

    @F.pandas_udf("kept binary, starts array<long>, counts array<long>")
    def cut(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        none = np.array([], np.int64)
        made = [cut_out(_bytes(t), none if s is None else s, none if c is None else c, length)
                for t, s, c in zip(texts, starts, counts)]
        return pd.DataFrame(made, columns=["kept", "starts", "counts"])

    return (rows.join(saved(found, "repeats"), ["k1", "k2"], "left")
            .select("row", cut(text, "start", "count").alias("cut")).select("row", "cut.*"))
