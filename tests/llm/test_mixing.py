import random
import re

import pytest
from pyspark.sql import functions as F

from farewatch.llm import mixing

SCHEMA = "doc_id long, text string, source string, copies string"


def made_up(n=3000, seed=1):
    """Made-up documents; one source holds a third, one is null, one has no words."""
    draw = random.Random(seed)
    rows = [(i, " ".join(["w"] * int(draw.paretovariate(1.2) * 5 % 900)),
             draw.choice(["big", "big", "b", "c", "d", None]), "x") for i in range(n)]
    return rows + [(n, "", "void", "x"), (n + 1, None, "void", "x"), (n + 2, "one word", "z", "x")]


def targets(sizes, weights=(5, 2, 1), share=1.5, limit=2.0):
    """Share out by weight, capping sources and sharing again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if unit * weight[s] > limit * sizes[s]}
        if not over:
            return out | {s: unit * weight[s] for s in free}
        for s in over:
            out[s] = limit * sizes[s]
            left -= out[s]
        free -= over
    return out


def result(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return mixing.with_copies(docs, mixing.mixing_plan(docs)).select(
        "row.doc_id", "row.source", "row.text", "source_size", "target", "copies").collect()


def test_words_taken_meet_the_targets(spark):
    rows = made_up()
    sizes, taken = {}, {}
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + count(text)
    found = result(spark, rows)
    assert len(found) == len(rows)
    want = targets(sizes)
    for r in found:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["copies"] <= 2
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * count(r["text"])
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(3, 0.002 * target), source


@pytest.mark.parametrize("giants, ids", [(1, True), (70, True), (1, False)])
def test_giant_documents_do_not_miss_the_target(spark, giants, ids):
    """Eight sources, each with a few long documents among short ones, with ids and without."""
    words = [10] * 1000 + [10_000] * giants
    rows = [(s * 2000 + i if ids else None, f"w{i} " * n, f"s{s}", None) for s in range(8) for i, n in enumerate(words)]
    docs = spark.createDataFrame(rows, SCHEMA)
    size = mixing.word_count(F.col("row.text"))
    found = mixing.with_copies(docs, mixing.mixing_plan(docs, weights=(1,), share=0.6)).groupBy("row.source").agg(
        F.sum(size * F.col("copies")).alias("taken"), F.max("target").alias("target")).collect()
    assert len(found) == 8 and all(abs(r["taken"] - r["target"]) <= 10 for r in found)


def test_reruns_agree_and_order_does_not_matter(spark):
    rows = made_up(400)
    copies = lambda rows: {r["doc_id"]: r["copies"] for r in result(spark, rows)}
    assert copies(rows) == copies(rows[::-1])


def test_selection_is_fair_within_a_source(spark):
    rows = [(i, "a b", "one" if i % 2 else "two", None) for i in range(4000)]
    copies = {r["doc_id"]: r["copies"] for r in result(spark, rows)}
    low = sum(c for i, c in copies.items() if i < 2000)
    assert abs(low / sum(copies.values()) - 0.5) < 0.03


def test_mix_repeats_rows_and_keeps_columns(spark):
    docs = spark.createDataFrame(made_up(300) * 2, SCHEMA)
    mix = mixing.mixed(docs)
    assert mix.columns == docs.columns
    copies = mixing.with_copies(docs, mixing.mixing_plan(docs)).selectExpr("sum(copies)").first()[0]
    assert mix.count() == copies


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)], [(1, "", "a", None)]])
def test_nothing_to_take(spark, rows):
    assert [r["copies"] for r in result(spark, rows)] == [0] * len(rows)
