"""Prepare a corpus of documents for language-model training, one stage after another.

Each stage is a function of ``(spark, docs, data_dir)``. ``run`` writes what a stage returns as
Parquet in the shared checkpoint folder and hands the next stage what it reads back, so a lost
executor costs at most one stage's work. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import jaccard_join, mixing, personal_data, quality, sentencepieces
from fundlens.session import output_path
from fundlens.sources.tables import read_table


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.judge_documents(docs).filter("kept").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar ones: the one with the smallest id."""
    return jaccard_join.one_per_component(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` set anew."""
    return (docs.withColumn("text", personal_data.masked(F.col("text")))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources have their target shares."""
    return mixing.mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, ready for training."""
    encoded = sentencepieces.encode_documents(docs, sentencepieces.model_bytes())
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", reject_poor),
    ("n-gram Jaccard join", drop_similar),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("SentencePiece ids", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, data_dir, "documents")
    folder = output_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
