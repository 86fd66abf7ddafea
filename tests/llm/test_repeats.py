import random
from collections import Counter

import numpy as np
import pytest

from farewatch.llm import repeats

SCHEMA = "doc_id long, text string, kept string"


def made_up(seed, n=60):
    """Made-up texts that share, nest, edit and repeat passages, with runs of few letters."""
    draw = random.Random(seed)
    noise = lambda n, letters="abcdefghijklmnopé ": "".join(draw.choices(letters, k=n))
    passages = [noise(draw.randint(20, 300)) for _ in range(8)] + ["a" * 150, "ab" * 80, noise(200, "ab")]
    texts = [None, "", "short"]
    for _ in range(n):
        text = "".join(draw.choice([noise(draw.randint(1, 90)), draw.choice(passages)]) for _ in range(draw.randint(1, 7)))
        if draw.random() < 0.3:
            at = draw.randrange(len(text))
            text = text[:at] + "X" + text[at + 1:]
        texts.append(text)
    return [(i, t, "x") for i, t in enumerate(texts + texts[5:8])]


def expected(rows, length):
    data = {i: (t or "").encode() for i, t, _ in rows}
    seen = Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    found = {}
    for key, d in data.items():
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = np.flatnonzero(np.diff(np.r_[0, gone, 0]))
        found[key] = bytes(np.frombuffer(d, np.uint8)[~gone]), list(zip(runs[::2], runs[1::2] - runs[::2]))
    return found


@pytest.mark.parametrize("seed, length, share", [(1, 40, 4096), (2, 64, 4096), (3, 40, 3)])
def test_matches_comparing_all_strings(spark, monkeypatch, seed, length, share):
    monkeypatch.setattr(repeats, "_SHARE", share)
    monkeypatch.setattr(repeats, "_CHUNK", 16)
    monkeypatch.setattr(repeats, "_PART", 1000)
    rows = made_up(seed)
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA), length=length).collect()
    assert len(found) == len(rows)
    want = expected(rows, length)
    for r in found:
        assert (bytes(r["kept"]), list(zip(r["starts"], r["counts"]))) == want[r["row"]["doc_id"]], r["row"]


def test_no_task_gathers_the_strings_of_a_common_passage(spark, monkeypatch):
    """Each text has its own surroundings, so its edges have to be compared one by one."""
    settled = repeats._settled

    def bounded(batches):
        rows = list(batches)
        for batch in rows:
            if len(batch) and batch.groupby([c for c in batch if c in ("rank", "part")]).size().max() > 20:
                raise MemoryError("too many stretches of one passage in one task")
        yield from settled(iter(rows))

    monkeypatch.setattr(repeats, "_SHARE", 20)
    monkeypatch.setattr(repeats, "_settled", bounded)
    draw = random.Random(5)
    noise = lambda n: "".join(draw.choices("abcdefghijklmnop", k=n))
    passage = noise(200)
    rows = [(i, noise(50) + passage + noise(50), "x") for i in range(300)]
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA), length=64).collect()
    want = expected(rows, 64)
    assert all((bytes(r["kept"]), list(zip(r["starts"], r["counts"]))) == want[r["row"]["doc_id"]] for r in found)


def test_long_texts_are_worked_on_in_segments(monkeypatch):
    monkeypatch.setattr(repeats.strings, "SEGMENT", 1000)
    data = np.random.default_rng(1).integers(0, 4, 5000).astype(np.uint8)
    text = bytes(data + 97).decode()
    import pandas as pd
    found = pd.concat(repeats._samples(iter([pd.DataFrame({"k1": [1], "k2": [2], "text": [text]})]), 64))
    assert found["count"].sum() == 5000 - 64 + 1
    assert (found["start"].to_numpy()[1:] == (found["start"] + found["count"]).to_numpy()[:-1]).all()


def test_repeated_rows_and_empty_table(spark):
    text = "".join(random.Random(1).choices("abcdef", k=500))
    rows = [(1, text, "x"), (1, text, "x"), (None, "b" * 399, "x"), (2, "b" * 400, "x"), (3, "b" * 401, "x")]
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["row"]["doc_id"] or 0, len(r["kept"])) for r in found) == [(0, 399), (1, 0), (1, 0), (2, 0), (3, 0)]
    assert repeats.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
