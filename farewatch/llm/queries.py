"""The corpus operators applied to a folder of tables, each over its whole table.

Functions take the session and the folder that holds the input tables as
``<table>.parquet``, or the one table they need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from farewatch.llm import (chat_format, embedding_dedup, exact_dedup, html_extract, merkle, mixing, quality, repeats,
                           sentencepiece_codec, simhash, suffix_trees, warc, whitening)
from farewatch.llm.tables import saved


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each stays."""
    found = exact_dedup.deduplicate(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = _table(spark, folder, "documents")
    rows = mixing.with_copies(docs, mixing.mixing_plan(docs))
    size = mixing.word_count(F.col("row.text"))
    return rows.select("row.doc_id", size.alias("size"), "source_size", "target",
                       (size * F.col("copies")).cast("long").alias("taken"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents, kept from the fit to measure it."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fitted_quality(spark: SparkSession, folder: str) -> quality.QualityModel:
    """Quality model from the labels of documents that are not held out."""
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality.fit(_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, by a model fitted on the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = fitted_quality(spark, folder)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       quality.quality_score(model, F.col("text")).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token identifiers of each document, and whether they decode to its text."""
    model = sentencepiece_codec.read_model()
    rows = sentencepiece_codec.encode(_table(spark, folder, "documents"), model)
    back = sentencepiece_codec.decode(F.col("token_ids"), model)
    return rows.select("row.doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
                       (back == F.coalesce("row.text", F.lit(""))).alias("round_trip"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as it comes back from web archives written from all pages."""
    archives = warc.write_archives(_table(spark, folder, "pages"))
    page = lambda name: F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, archives).select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"),
        F.col("payload_sha1").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"), "intact")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Length and digests of each formatted conversation, read back from its tokens."""
    ranks = chat_format.read_ranks()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = chat_format.vocabulary(ranks)
        sha256 = lambda text: hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()
        for batch in batches:
            found = []
            for row in batch.itertuples():
                said, learnt = chat_format.read_back(row.token_ids, row.loss_mask, words)
                found.append((len(said), sha256("".join(f"{role}\n{text}\n" for role, text in said)),
                              sum(map(len, learnt)), sha256("".join(learnt)), len(row.formatted)))
            yield pd.DataFrame(found, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                               "formatted_chars"]).assign(conv_id=batch["id"].to_numpy())

    rows = chat_format.format_conversations(turns, ranks).withColumn("id", F.col("id").cast("string"))
    return rows.mapInPandas(
        digests, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long").withColumn("conv_id", F.col("conv_id").cast("long"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates of each vector, and the group it belongs to."""
    found = embedding_dedup.near_duplicates(_table(spark, folder, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    rows = _table(spark, folder, "pages").select("page_id", "url", html_extract.main_text(F.col("html")).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the long strings that occur elsewhere too."""
    rows = repeats.without_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("counts", F.lit(0).cast("long"), lambda total, count: total + count)
    return rows.select("row.doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def later_copies_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that were said earlier."""
    rows = suffix_trees.without_repeated_passages(_table(spark, folder, "documents"))
    removed = F.aggregate("counts", F.lit(0).cast("long"), lambda total, count: total + count)
    return rows.select("row.doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the four directions of largest variance, fitted over distinct vectors.

    Entries are rounded down to 256ths first, so that sums over them are exact.
    """
    rows = whitening.usable(_table(spark, folder, "embeddings"), "embedding").select(
        "vec_id", F.transform("embedding", lambda v: F.floor(v.cast("double") * 256)).alias("x"))
    distinct = saved(rows.select("x").distinct(), "distinct-vectors")
    model = whitening.fit(distinct, "x", count=4)
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    return (rows.select("vec_id", whitening.scaled_distance(model, F.col("x")).alias("deviation"),
                        F.posexplode(whitening.whitened(model, F.col("x"))).alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"),
                    F.lit(whitening.identity_error(model, distinct, "x")).alias("identity_error")))


def manifest_check(docs: DataFrame) -> DataFrame:
    """Manifest of all documents, and whether each still fits it with the text found later, ``text_now``."""
    digest = lambda text: merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    leaves = docs.select("doc_id", "source", digest("text").alias("leaf"), digest("text_now").alias("leaf_now"))
    rows = merkle.manifest(leaves, digest_col="leaf")
    return (rows.select("row.doc_id", "row.leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                        merkle.folded_root(F.col("row.leaf_now"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
