import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from farewatch.llm import sentencepiece_codec as codec


@pytest.fixture(scope="module")
def model():
    return codec.read_model()


def made_up(draw, n):
    """Made-up text with runs of spaces, long words and characters outside the vocabulary."""
    parts = ["the", "internationalisation", "  ", " ", " ", "éè", "\n", "\t", "梦", "\U0001f9ff", "the", "er", "aaa",
             "ing", " a", "     ", "0", "==", "----", "<s>", "Ω"]
    return "".join(draw.choices(parts, k=n))


def test_neighbouring_pieces_decide_the_encoding(model):
    """Paths through whole texts give the library's identifiers."""
    known, draw = codec.pieces_of(model), random.Random(4)
    for _ in range(150):
        text = made_up(draw, draw.randint(1, 30))
        whole = codec.normalised(text)
        chunk = codec.Chunk(whole, 0, len(whole), True, True, known)
        assert chunk.matrix().all()
        assert chunk.trace(0, 0) == known.library.encode(text), text


def test_documents_match_the_library(spark, model):
    draw = random.Random(6)
    texts = [None, "", " ", "  a", "a ", "▁", "a" * 500, " " * 300, "x" + " " * 90 + "y", "internationalisation" * 20]
    texts += [made_up(draw, draw.randint(1, 200)) for _ in range(40)]
    texts += ["".join(made_up(draw, 100).split()) for _ in range(10)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "key long, text string, token_ids string")
    library = codec.pieces_of(model).library
    for size in (20, 64, codec.CHUNK):
        found = codec.encode(docs, model, chunk=size).select(
            "row.key", "token_ids", codec.decode(F.col("token_ids"), model).alias("back")).collect()
        assert len(found) == len(texts)
        for r in found:
            text = texts[r["key"]] or ""
            assert r["token_ids"] == library.encode(text), (size, text)
            assert r["back"] == text.replace("▁", " ")


def test_states_at_cuts_follow_every_matrix():
    """Of made-up steps with a path through, the states found always step along set entries."""
    draw = np.random.default_rng(5)
    for n in (1, 2, 3, 5, 8, 13):
        sizes = [1, *draw.integers(1, 6, n - 1), 1]
        path = [int(draw.integers(0, size)) for size in sizes]
        steps = [draw.random((a, b)) < 0.2 for a, b in zip(sizes, sizes[1:])]
        for step, enter, leave in zip(steps, path, path[1:]):
            step[enter, leave] = True
        states = codec.cut_states(steps)
        assert len(states) == n + 1
        assert all(step[enter, leave] for step, enter, leave in zip(steps, states, states[1:]))


def test_few_chunks_are_held_at_once(model):
    chunks = pd.DataFrame({"key": 1, "number": range(1000), "text": "▁made▁up", "start": 0, "end": 8,
                           "clean_start": True, "clean_end": True})
    handed_over = list(codec.traced(iter([chunks]), model))
    assert sum(map(len, handed_over)) == 1000
    assert max(map(len, handed_over)) <= codec.HELD
    assert all(ids.dtype == np.int32 for frame in handed_over for ids in frame["ids"])


def test_empty_table(spark, model):
    assert codec.encode(spark.createDataFrame([], "text string"), model).count() == 0
