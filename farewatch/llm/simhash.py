"""SimHash near-deduplication with a generalised pigeonhole search.

Two fingerprints within a few bits of each other are found by cutting the 64
bits into groups: if the groups' thresholds are allotted so that all could not
be exceeded at once, a linked pair stays within the threshold of at least one.
Correlated bits share a group, and dynamic programming allots the thresholds
(some groups get more, some none) by the candidates they are estimated to give.

Each distinct fingerprint is probed once, so copies cost nothing.  Where many
fingerprints meet under one key, a search tree over them is returned rather
than all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from farewatch.llm.tables import components, one_row_each, saved, small_batches

BITS = 64
_BLOCK = 1 << 16
#: Cost of checking one candidate pair against that of writing one key.
_CANDIDATE_COST = 8.0


def fingerprint_of(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    Words lie between ASCII white space, A-Z are lower-cased, repeated shingles
    count each time, and a text of fewer words is one shingle.  Without words
    the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    grams = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    hashes, total, n = map(partial(xxhash.xxh64_intdigest, seed=42), grams), np.zeros(BITS, np.int64), 0
    while len(block := np.fromiter(islice(hashes, _BLOCK), np.uint64)):
        total += _bits(block).sum(axis=0, dtype=np.int64)
        n += len(block)
    return int(np.packbits(2 * total > n, bitorder="little").view(np.int64)[0])


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Column of :func:`fingerprint_of`."""
    small_batches()

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")
    return hashed(text)


def _bit_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros((BITS, BITS))
    for batch in batches:
        bits = _bits(batch["fp"].to_numpy(np.int64)).astype(np.float32)
        total += bits.T @ bits
    yield pd.DataFrame({"m": [total.ravel()]})


def _grouped(together: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Cut the bits into groups of about equal size, correlated bits together."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    free, found = list(range(BITS)), []
    for left in range(groups, 0, -1):
        own = [max(free, key=lambda b: alike[b, free].sum())]
        free.remove(own[0])
        while len(own) < (len(free) + len(own)) // left:
            own.append(max(free, key=lambda b: alike[b, own].sum()))
            free.remove(own[-1])
        found.append(sorted(own))
    return found


def probe_plan(together: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with the distance to search within each; none is lost at ``distance``.

    ``together`` counts, for each two bits, the ``n`` fingerprints with both set.
    """
    best, plan = np.inf, []
    share = np.diag(together) / max(n, 1)
    differ = 2 * share * (1 - share)
    # With one group more than the distance all would be searched for equal bits
    # alone: few keys, but short ones, whose candidates grow with the square of n.
    for count in range(2, max(distance, 2) + 1):
        groups = _grouped(together, max(n, 1), count)
        # spent[u]: least cost of thresholds that use up u of distance + 1 units.
        spent: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for own in groups:
            near = np.zeros(distance + 1)
            near[0] = 1.0
            for p in differ[own]:
                near = near * (1 - p) + np.r_[0.0, near[:-1]] * p
            cost = [0.0] + [n * (1 + sum(comb(len(own), k) for k in range(1, t + 1)) / 2)
                            + _CANDIDATE_COST * n * n / 2 * near[:t + 1].sum() for t in range(distance + 1)]
            after: dict[int, tuple[float, list]] = {}
            for used, (sofar, kept) in spent.items():
                for units in range(distance + 2 - used):
                    total = sofar + cost[units]
                    if total < after.get(used + units, (np.inf,))[0]:
                        after[used + units] = total, kept + ([(own, units - 1)] if units else [])
            spent = after
        if spent[distance + 1][0] < best:
            best, plan = spent[distance + 1]
    return plan


def _keys(batches: Iterator[pd.DataFrame], plan: list[tuple[list[int], int]]) -> Iterator[pd.DataFrame]:
    """A row for each key under which a fingerprint is stored or looked up."""
    flips = []
    for own, threshold in plan:
        one = [np.uint64(1 << b) for b in own]
        flips.append((np.bitwise_or.reduce(one), [np.bitwise_or.reduce(c) for t in range(1, threshold + 1)
                                                  for c in combinations(one, t)]))
    for batch in batches:
        fps = batch["fp"].to_numpy(np.int64).view(np.uint64)
        for group, (mask, changes) in enumerate(flips):
            own = fps & mask
            yield _key_rows(group, own, fps)
            for change in changes:
                # Of two keys that differ, the smaller one looks up the larger.
                up = (own ^ change) > own
                yield _key_rows(group, (own ^ change)[up], fps[up])


def _key_rows(group: int, keys: np.ndarray, fps: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": np.full(len(keys), group, np.int32), "key": keys.view(np.int64),
                         "fp": fps.view(np.int64)})


def _tree(fps: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among ``fps``, one for each node at most."""
    left, found = np.unique(fps), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count(left ^ node) <= distance
            if near.any():
                found.append((np.full(near.sum(), node), left[near]))
                queue.extend(left[near])
                left = left[~near]
    return found


def _links_in(keys: np.ndarray, fps: np.ndarray, distance: int) -> pd.DataFrame:
    """Verified links between fingerprints with equal keys; ``keys`` are sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(keys)])
    found = []
    for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
        found += _tree(fps[start:start + size], distance)
    own = np.repeat(sizes, sizes) <= 16
    keys, fps = keys[own], fps[own]
    for step in range(1, min(16, len(keys))):
        near = (keys[step:] == keys[:-step]) & (np.bitwise_count(fps[step:] ^ fps[:-step]) <= distance)
        near &= fps[step:] != fps[:-step]
        found.append((fps[:-step][near], fps[step:][near]))
    a, b = (np.concatenate([f[i] for f in found]) if found else np.array([], np.uint64) for i in (0, 1))
    return pd.DataFrame({"a": a.astype(np.uint64).view(np.int64), "b": b.astype(np.uint64).view(np.int64)})


def _verified(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links from rows sorted by group and key; a key may span batches."""
    open_rows: list[np.ndarray] = []
    for batch in batches:
        # One number per group and key: the bits outside a group's mask are free.
        rows = np.stack([batch["part"].to_numpy(np.int64), batch["key"].to_numpy(np.int64),
                         batch["fp"].to_numpy(np.int64)])
        if not rows.shape[1]:
            continue
        if open_rows and (open_rows[0][:2, 0] == rows[:2, -1]).all():
            open_rows.append(rows)
            continue
        rows = np.concatenate([*open_rows, rows], axis=1)
        last = int(np.argmax((rows[:2] == rows[:2, -1:]).all(axis=0)))
        yield _by_run(rows[:, :last], distance)
        open_rows = [rows[:, last:]]
    if open_rows:
        yield _by_run(np.concatenate(open_rows, axis=1), distance)


def _by_run(rows: np.ndarray, distance: int) -> pd.DataFrame:
    changes = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
    return _links_in(np.r_[0, np.cumsum(changes)][:rows.shape[1]], rows[2].view(np.uint64), distance)


def linked(fps: DataFrame, distance: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints ``fp`` within ``distance`` bits.

    Every pair within the distance ends up connected; where many lie under one
    key, some of them only through others.
    """
    sums = (fps.mapInPandas(_bit_sums, "m array<double>").select(F.posexplode("m").alias("at", "v"))
            .groupBy("at").agg(F.sum("v").alias("v")).orderBy("at").collect())
    together = np.array([r["v"] for r in sums] or np.zeros(BITS * BITS)).reshape(BITS, BITS)
    plan = probe_plan(together, fps.count(), distance)
    keys = fps.mapInPandas(partial(_keys, plan=plan), "part int, key long, fp long")
    parts = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (keys.repartition(parts, "part", "key").sortWithinPartitions("part", "key")
            .mapInPandas(partial(_verified, distance=distance), "a long, b long"))


def _with_least(rows: DataFrame, distance: int) -> DataFrame:
    """``rows`` with ``least``, the smallest ``key`` among all whose ``fp`` is linked to theirs."""
    first = saved(rows.groupBy("fp").agg(F.min("key").alias("first")), "fingerprints")
    roots = components(linked(first.select("fp"), distance))
    owned = first.join(roots, first["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    least = owned.groupBy("root").agg(F.min("first").alias("least"))
    named = saved(owned.join(least, "root").select("fp", "least"), "near-groups")
    return rows.join(named, "fp")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``id``, ``fp`` and ``component_id``, the smallest id it is linked to.

    Links are transitive.  Texts without words have the fingerprint 0 and are
    linked like any other; null counts as empty.  A null id takes part but is
    never a component's id unless the component has no other.
    """
    rows = saved(docs.select(F.col(id_col).alias("key"), fingerprint(F.col(text_col), shingle).alias("fp")),
                 "simhash")
    return _with_least(rows, distance).select(F.col("key").alias("id"), "fp", F.col("least").alias("component_id"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, that with the smallest id.

    Null ids come last.  Rows are told apart by id and text, so a document stays
    when only another one of the same id, or without one, is a copy.  Of rows that
    repeat both, any one stays.
    """
    text_hash = lambda text: F.xxhash64(F.coalesce(text, F.lit("")))
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"),
                   text_hash(F.col(text_col)).alias("hash"))
    found = saved(docs.select(key.alias("key"), fingerprint(F.col(text_col), shingle).alias("fp")), "simhash")
    found = saved(_with_least(found, distance).select("key.id", "key.hash", F.col("key").eqNullSafe(F.col("least")).alias("kept")),
                  "near-copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.select("row", F.col(f"row.`{id_col}`").alias("id"), text_hash(F.col(f"row.`{text_col}`")).alias("hash"))
    return one_row_each(rows, found).select("row.*")
