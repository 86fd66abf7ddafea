"""From raw documents to the token sequences of a training corpus.

Each stage takes the session, the documents that the stage before kept and the
folder of input tables.  All but the last return the columns of ``documents``.
``run`` writes each stage's result below the shared checkpoint folder and reads
it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from farewatch.llm import exact_dedup, mixing, quality, queries, sentencepiece_codec, simhash
from farewatch.llm.tables import saved


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.fitted_quality(spark, sf_dir)
    return docs.where(quality.quality_score(model, F.col("text")) >= 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.keep_one(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents with SimHash fingerprints at most 3 bits apart."""
    return simhash.keep_one(docs, shingle=3, distance=3)


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents until each source has its share of the words."""
    return mixing.mixed(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token identifiers of every document in the mix."""
    rows = sentencepiece_codec.encode(docs, sentencepiece_codec.read_model())
    return rows.select("row.doc_id", "row.lang", "row.source",
                       F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("mix", weighted_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
