import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farewatch.llm import quality


def made_up(n=600):
    """Made-up texts: plain sentences (1), and ones full of symbols or repeats (0)."""
    draw, rows = random.Random(5), []
    word = lambda: "".join(draw.choices("abcdefghij", k=draw.randint(2, 8)))
    for i in range(n):
        words = [word() for _ in range(draw.randint(5, 200))]
        good = i % 3 > 0
        if not good:
            words = [w + draw.choice(["$$$", "###"]) for w in words] if i % 2 else words[:2] * 60
        rows.append((i, " ".join(words), int(good)))
    return rows


def test_held_out_accuracy(spark):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i % 4] + [(None, 1), (1, None)],
                                   "doc_id long, quality int")
    model = quality.fit(docs, labels)
    scores = {r["doc_id"]: r["s"] for r in docs.select(
        "doc_id", quality.quality_score(model, F.col("text")).alias("s")).collect()}
    held = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows if not i % 4]
    assert np.mean(held) > 0.97


def test_moments_give_the_plain_discriminant():
    """Densities agree with the textbook formula for the same covariances."""
    draw = np.random.default_rng(2)
    x = [draw.normal(size=(400, quality.N_FEATURES)) * (1 + k) + k for k in (0, 1)]
    rows = [np.c_[np.ones(len(v)), v] for v in x]
    model = quality._solve(np.stack([r.T @ r for r in rows]), shrinkage=0.0)
    logs = []
    for v in x:
        z = [(w - model.centre) / model.scale for w in (v, x[0][:50])]
        cov = np.cov(z[0].T, bias=True) + 1e-3 * np.eye(quality.N_FEATURES)
        gap = z[1] - z[0].mean(axis=0)
        logs.append(-0.5 * np.einsum("ij,jk,ik->i", gap, np.linalg.inv(cov), gap) - 0.5 * np.linalg.slogdet(cov)[1])
    expected = 1 / (1 + np.exp(-np.clip((logs[1] - logs[0]) / quality.N_FEATURES, -30, 30)))
    assert model.probability(x[0][:50]) == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)]])
def test_scores_exist_for_odd_texts_and_few_labels(spark, labels):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "w " * 100_000), (None, "a")],
                                 "doc_id long, text string")
    model = quality.fit(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = [r["s"] for r in docs.select(quality.quality_score(model, F.col("text")).alias("s")).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
