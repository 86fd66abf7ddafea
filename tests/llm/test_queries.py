"""The corpus queries over a small folder of made-up tables with odd rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from farewatch.llm import queries
from farewatch.llm.tables import saved

SHA256 = lambda text: hashlib.sha256(text.encode()).hexdigest()


def sentence(draw, good):
    words = ["market", "river", "station", "evening", "letter", "garden", "window", "teacher", "season", "paper"]
    return (" ".join(draw.choices(words, k=14)).capitalize() + "." if good
            else "".join(draw.choices("$#%&@!~ 0123456789", k=80)))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: clean ones, junk, exact and near copies, null and empty texts."""
    draw = random.Random(7)
    found = [[i, " ".join(sentence(draw, i % 4 > 0) for _ in range(12))] for i in range(400)]
    found += [[400 + i, found[41 + 4 * i][1]] for i in range(20)]
    found += [[500 + i, found[121 + 4 * i][1].replace(" ", "  ", 1)] for i in range(5)] + [[600, None], [601, ""], [602, ""]]
    return [(i, text, "en", f"s{i % 3}" if i % 7 else None, len(text) if text else None) for i, text in found]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    write = lambda name, data, schema: spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    write("documents", rows, "doc_id long, text string, lang string, source string, n_chars int")
    write("labels", [(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int")
    page = "<html><body><p>" + "x" * 1200 + "</p></body></html>"
    write("pages", [(1, "u1", page), (2, "u2", page), (None, "u3", page), (4, "u4", None), (5, "u5", "é")],
          "page_id long, url string, html string")
    return path


def test_archived_pages(spark, folder):
    got = {r["page_id"]: r for r in queries.archived_pages(spark, folder).collect()}
    assert len(got) == 5 and got[5]["payload_bytes"] == 2 and got[4]["payload_digest"] == hashlib.sha1(b"").hexdigest()
    assert got[2]["record_type"] == "response" and got[1]["record_type"] == "revisit" and got[1]["refers_to"] == 2


def test_exact_duplicates(spark, folder, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    got = queries.exact_duplicates(spark, folder).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(
        (i, max(groups[text or ""]), len(groups[text or ""]), i == max(groups[text or ""]), SHA256(text or ""))
        for i, text, *_ in rows)


def test_conversations_keep_large_ids_beside_null(spark):
    turns = [(9007199254740993, 0, "user", "hi"), (None, 0, "user", "?"), (2, 0, "user", "a"), (2, 1, "assistant", "b")]
    got = {r["conv_id"]: r for r in queries.formatted_conversations(
        spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").coalesce(1)).collect()}
    assert set(got) == {9007199254740993, None, 2}
    assert got[2]["turns_sha256"] == SHA256("user\na\nassistant\nb\n") and got[2]["loss_sha256"] == SHA256("b")


def test_removed_passages_and_manifest_cover_every_document(spark, folder, rows):
    ids = sorted(i for i, *_ in rows)
    got = queries.later_copies_removed(spark, folder).collect()
    assert sorted(r["doc_id"] for r in got) == ids
    assert all((r["n_removed"] == r["n_words"]) for r in got if 400 <= r["doc_id"] < 420)
    bytes_left = {r["doc_id"]: r for r in queries.repeated_passages(spark, folder).collect()}
    assert sorted(bytes_left) == ids and bytes_left[400]["n_removed"] == bytes_left[400]["n_bytes"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = queries.manifest_check(docs.selectExpr("*", "if(doc_id = 5, concat(text, '!'), text) as text_now")).collect()
    assert {r["doc_id"] for r in found if not r["verified"]} == {5} and len(found) == len(ids)


def test_pipeline_keeps_clean_documents_once(spark, folder, rows):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(saved(stage(spark, kept[-1], folder), "stage"))
        if len(kept) < 6:
            assert kept[-1].columns == docs.columns, name
    ids = [sorted(r["doc_id"] for r in frame.select("doc_id").collect()) for frame in kept]
    clean = {i for i in range(400) if i % 4}
    assert clean <= set(ids[1]) and not {i for i in range(0, 400, 4)} & set(ids[1])
    texts = {i: text for i, text, *_ in rows}
    assert len({texts[i] or "" for i in ids[2]}) == len(ids[2])
    assert not any(500 <= i < 505 for i in ids[3]) and len(ids[3]) >= len(clean) - 5
    assert ids[4] == ids[5] and np.unique(ids[4], return_counts=True)[1].max() <= 2
