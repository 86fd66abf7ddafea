import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from farewatch.llm import merkle

SCHEMA = "doc_id long, source string, text string, digest string, tree string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes, fanout):
    """Root, and for each node its siblings on the way up, from whole lists."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + fanout, len(nodes)))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    paths[leaf] += [nodes[j] for j in run if j != i]
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def expected(rows, fanout):
    order = lambda row: (row[1] is not None, (row[1] or "").encode())
    groups = [sorted(group, key=lambda row: (row[0] is not None, row[0] or 0, row[3]))
              for _, group in groupby(sorted(rows, key=order), key=order)]
    trees = [tree([row[3] for row in group], fanout) for group in groups]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    return sorted((str(row[0]), row[3], subroot, root, digest(*path, *upper))
                  for group, (subroot, paths), upper in zip(groups, trees, above) for row, path in zip(group, paths))


def leaves(sizes):
    rows = [(i * 7 % 1009, source, f"{source}{i}") for source, n in sizes.items() for i in range(n)]
    return [(i, source, text, digest(text), "x") for i, source, text in rows]


@pytest.mark.parametrize("fanout, sizes", [
    (16, {None: 16, "a": 17, "b": 300, "": 1, "é": 257}), (3, {"-": 27, "Z": 28, None: 1, "a": 2, "=": 5}),
    (2, {"one": 9}), (16, {"one": 1})])
def test_matches_trees_built_from_lists(spark, fanout, sizes):
    rows = leaves(sizes)
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), fanout=fanout)
    got = found.select(F.col("row.doc_id").cast("string"), "row.digest", "subroot", "root",
                       merkle.proof_digest(F.col("proof")).alias("proof"),
                       merkle.folded_root(F.col("row.digest"), F.col("proof")).alias("folded"),
                       merkle.folded_root(F.lit("changed"), F.col("proof")).alias("changed")).collect()
    assert sorted(tuple(r[:5]) for r in got) == expected(rows, fanout)
    assert all(r["folded"] == r["root"] for r in got)
    # A lone leaf is the root, so there is no step in which the change could be hashed.
    assert all(r["changed"] != r["root"] for r in got)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    rows = [(None, "a", "t", digest("t"), "x")] * 20 + [(1, "a", "t", digest("t"), "x")] * 20 + leaves({"b": 3})
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA))
    got = found.select(F.col("row.doc_id").cast("string"), "row.digest", "subroot", "root",
                       merkle.proof_digest(F.col("proof"))).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == expected(rows, 16)
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_row_digest_tells_values_apart(spark):
    row = spark.createDataFrame([(12, "é:", None)], "a int, b string, c string").select(
        merkle.row_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == digest("2:12", "3:é:", "-")
