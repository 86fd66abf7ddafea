"""Hashes of strings of any symbols, and samples that equal strings pick alike."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

#: Symbols worked on at once.
SEGMENT = 1 << 20
_PLACE = np.uint64((1 << 21) - 1)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    n, inverse = SEGMENT + (1 << 12), pow(_BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)]) for b in (_BASE, inverse))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Hashes:
    """Hashes of all strings of up to ``SEGMENT`` symbols by start and length, independent of where they lie."""

    def __init__(self, symbols: np.ndarray):
        up, self.down = _powers()
        self.sums = np.r_[np.uint64(0), np.cumsum(symbols * up[:len(symbols)])]

    def of(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        if isinstance(starts, slice):
            ends = slice(starts.start + length, starts.stop + length)
        else:
            ends = starts + length
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours."""
    blocks = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(np.uint64).max).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:len(values) - width + 1], ahead[width - 1:len(values)])


def sampled(hashes: Hashes, n: int, length: int, short: int, gram: int,
            usable: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Stretches of the first ``n`` string starts that share a sampled position.

    Returns start, count, rank of the short string at the sample, and a hash of
    all text that the stretch's strings cover.  Strings not ``usable`` are left out.
    """
    width = length - short + 1
    places = np.arange(n + width - 1, dtype=np.uint64)
    order = hashes.of(slice(0, n + width - 1), gram) | _PLACE
    # Of equal hashes the last is picked: its place makes the number smallest.
    picked = (_PLACE - (_lowest(order - places, width) & _PLACE)).astype(np.int64)
    edge = picked[1:] != picked[:-1]
    if usable is not None:
        edge |= usable[1:] != usable[:-1]
    starts = np.flatnonzero(np.r_[True, edge])
    counts = np.diff(np.r_[starts, n])
    if usable is not None:
        starts, counts = starts[usable[starts]], counts[usable[starts]]
    sample = picked[starts]
    around = mixed(hashes.of(starts, length) ^ mixed(hashes.of(starts + counts - 1, length) + np.uint64(1))
                   ^ ((sample - starts) * 1024 + counts).astype(np.uint64) * np.uint64(_BASE))
    return starts, counts, hashes.of(sample, short).view(np.int64), around.view(np.int64)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The same sorted rows, cut only where the keys change."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        start = int(np.argmax((batch[keys] == batch[keys].iloc[-1]).all(axis=1).to_numpy()))
        if start or (waiting and (waiting[0][keys].iloc[0] != batch[keys].iloc[0]).any()):
            yield pd.concat([*waiting, batch.iloc[:start]])
            waiting = []
        waiting.append(batch.iloc[start:])
    if waiting:
        yield pd.concat(waiting)


def runs(k1: np.ndarray, k2: np.ndarray, place: np.ndarray) -> pd.DataFrame:
    """Neighbouring places of one text, where they follow each other, as one stretch."""
    first = np.flatnonzero(np.r_[True, (np.diff(place) != 1) | (k1[1:] != k1[:-1]) | (k2[1:] != k2[:-1])][:len(place)])
    return pd.DataFrame({"k1": k1[first], "k2": k2[first], "start": place[first],
                         "count": np.diff(np.r_[first, len(place)])})
