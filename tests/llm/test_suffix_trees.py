import random

import pandas as pd
import pytest

from farewatch.llm import suffix_trees

SCHEMA = "doc_id long, text string, kept string"


def made_up(seed, n=80):
    """Made-up texts that share, nest, edit and repeat passages of few different words."""
    draw = random.Random(seed)
    some = lambda n, kinds: [f"w{draw.randrange(kinds)}" for _ in range(n)]
    passages = [some(draw.randint(8, 60), 500) for _ in range(8)] + [["a"] * 50, ["a", "b"] * 30, some(80, 2)]
    texts = [None, "", " \n", "few words"]
    for _ in range(n):
        words = sum((draw.choice([some(draw.randint(1, 30), 500), draw.choice(passages)])
                     for _ in range(draw.randint(1, 6))), [])
        if draw.random() < 0.3:
            words[draw.randrange(len(words))] = "édité x"
        texts.append("".join(word + draw.choice([" ", "\n", "\t "]) for word in words))
    rows = [(3 * i - 50, t, "x") for i, t in enumerate(texts + texts[5:9])]
    draw.shuffle(rows)
    return rows


def expected(rows, length):
    """Kept words of each document, from one look at every window in order."""
    seen, found = set(), {}
    for key, text, _ in sorted(rows, key=lambda row: row[0]):
        words = suffix_trees.words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        found[key] = len(words), b" ".join(w for w, out in zip(words, gone) if not out).decode(), sum(gone)
    return found


@pytest.mark.parametrize("seed, length, subtree", [(1, 20, 1 << 16), (2, 12, 1 << 16), (3, 20, 3)])
def test_matches_comparing_all_windows(spark, monkeypatch, seed, length, subtree):
    monkeypatch.setattr(suffix_trees, "SUBTREE", subtree)
    rows = made_up(seed)
    found = suffix_trees.without_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=length).collect()
    assert len(found) == len(rows)
    want = expected(rows, length)
    for r in found:
        assert (r["n_words"], r["kept"], sum(r["counts"])) == want[r["row"]["doc_id"]], r["row"]


def test_long_texts_are_worked_on_in_pieces(monkeypatch):
    monkeypatch.setattr(suffix_trees, "SEGMENT", 400)
    draw = random.Random(1)
    texts = [" ".join(f"w{draw.randrange(4)}" for _ in range(n)) for n in (1000, 19, 20, 333)]
    batch = pd.DataFrame({"k1": range(4), "k2": 0, "text": texts})
    found = pd.concat(suffix_trees._samples(iter([batch]), 20)).sort_values(["k1", "start"])
    assert found.groupby("k1")["count"].sum().to_dict() == {0: 981, 2: 1, 3: 314}
    within = found["k1"].to_numpy()[1:] == found["k1"].to_numpy()[:-1]
    assert ((found["start"].to_numpy()[1:] == (found["start"] + found["count"]).to_numpy()[:-1]) == within).all()


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = " ".join(map(str, range(30)))
    rows = [(5, text, "x"), (5, text, "x"), (7, text, "x"), (None, "0 " + text, "x"), (8, None, "x")]
    found = suffix_trees.without_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = sorted((r["row"]["doc_id"] or 0, r["n_words"], r["kept"]) for r in found)
    assert kept == [(0, 31, "0 " + text), (5, 30, ""), (5, 30, ""), (7, 30, ""), (8, 0, "")]
    assert suffix_trees.without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
