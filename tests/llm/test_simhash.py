import random

import numpy as np
import pytest
import xxhash

from farewatch.llm import simhash
from farewatch.llm.tables import components


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in range(9, 14)}).split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(fps, distance=3):
    """Smallest index reachable, by comparing all pairs."""
    root = list(range(len(fps)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(fps))]


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a b c", "É é x Y z\x0bq", "a b c " * 30_000])
def test_fingerprint_follows_its_definition(text):
    assert simhash.fingerprint_of(text) & (2**64 - 1) == plain_fingerprint(text if text is None else text[:600_000])


def near(draw, value, most):
    for bit in draw.sample(range(64), draw.randint(0, most)):
        value ^= 1 << bit
    return value


def test_links_connect_all_pairs_within_the_distance(spark):
    """Random, clustered and chained fingerprints, with bits that agree across groups."""
    draw = random.Random(3)
    centres = [draw.getrandbits(64) & draw.getrandbits(64) for _ in range(150)] + [0, 2**64 - 1]
    fps = list({near(draw, draw.choice(centres), 5) for _ in range(700)} |
               {near(draw, centres[0], 4) for _ in range(300)} | {0})
    frame = spark.createDataFrame([(int(np.uint64(f).view(np.int64)),) for f in fps], "fp long")
    roots = {r["node"] & (2**64 - 1): r["root"] for r in components(simhash.linked(frame)).collect()}
    own = groups_of(fps)
    seen = {}
    for fp, group in zip(fps, own):
        root = roots.get(fp, int(np.uint64(fp).view(np.int64)))
        assert seen.setdefault(group, root) == root
    assert len(set(seen.values())) == len(seen)


@pytest.mark.parametrize("n", [10, 10**5, 10**8, 10**11])
@pytest.mark.parametrize("distance", [1, 3])
def test_thresholds_cannot_all_be_exceeded(n, distance):
    draw = np.random.default_rng(1)
    bits = (draw.random((500, 64)) < np.linspace(0.1, 0.6, 64)).astype(float)
    plan = simhash.probe_plan(bits.T @ bits * n / 500, n, distance)
    assert sum(threshold + 1 for _, threshold in plan) == distance + 1
    used = [b for own, _ in plan for b in own]
    assert len(used) == len(set(used))


def test_documents(spark):
    long = [f"w{i % 5000}" for i in range(8000)]
    # Made-up rows: null, empty, repeated and barely edited texts.
    rows = [(9, " ".join(long), 1), (4, " ".join(long[:4000] + ["new"] + long[4001:]), 2), (7, None, 3), (3, "", 4),
            (5, "x y z", 5), (6, "X Y z", 6), (None, "x y z", 7), (8, "q", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    found = simhash.near_duplicates(docs).collect()
    assert {(r["id"], r["component_id"]) for r in found} == {
        (9, 4), (4, 4), (7, 3), (3, 3), (5, 5), (6, 5), (None, 5), (8, 8)}
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 5, 8}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_only_the_copy_is_left_out_where_ids_repeat_or_are_missing(spark):
    rows = [(1, "a b c d"), (None, "A b c d"), (None, "a text of its own"), (2, "A B c d"), (2, "another one of its own"),
            (None, "without any id"), (None, "Without any id")]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"].lower() for r in kept) == [
        "a b c d", "a text of its own", "another one of its own", "without any id"]
    assert (1, "a b c d") in kept


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, i) for i in range(1001, 1400)] + [(5000, 5000), (7, 3)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 201)} | {i: 1000 for i in range(1001, 1400)}
