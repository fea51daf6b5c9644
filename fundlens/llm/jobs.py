"""Jobs over the ``documents`` and ``conversations`` tables of a folder: functions of
``(spark, data_dir)`` that run one operator over a whole table and return one row per document
(or example), with digests in place of long texts."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import (
    ball_codes,
    chat,
    hilbert,
    jaccard_join,
    mixing,
    neighbours,
    personal_data,
    quality,
    recurrent_model,
    sentencepieces,
    token_files,
    whitening,
)
from fundlens.llm.ordered import running_totals
from fundlens.session import checkpointed, output_path
from fundlens.sources.tables import read_table

DOCUMENTS = "documents"
CONVERSATIONS = "conversations"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document when the sources are mixed by weight, none more than
    three times."""
    drawn = mixing.mix(read_table(spark, data_dir, DOCUMENTS))
    return drawn.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def speaker_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training example per conversation and participant."""
    return chat.rotate_speakers(read_table(spark, data_dir, CONVERSATIONS))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document: confirmed spans by kind, and all spans."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    sure = F.filter("_spans", lambda s: s["confirmed"] & (s["kind_rank"] < 4))
    count = lambda k: F.size(F.filter("_sure", lambda s: s["kind_rank"] == k)).cast("bigint")
    return (docs.select("doc_id", personal_data.personal_spans(F.col("text")).alias("_spans"))
            .withColumn("_sure", sure)
            .select("doc_id", *[count(k).alias(f"n_{personal_data.KINDS[k]}") for k in range(4)],
                    F.sha2(personal_data.spans_text(F.col("_sure")), 256).alias("base_sha256"),
                    personal_data.spans_text(F.col("_spans")).alias("spans")))


def piece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of each document and the text they decode to, as digests."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    encoded = sentencepieces.encode_documents(docs, sentencepieces.model_bytes(tokenizer_dir))
    return encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


END_ID = 2


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to token files and read them back: where each document starts
    in the sequence of all ids, its length and checksum. A rerun replaces the folder's files."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = output_path(spark, "token_files", hashlib.sha1(data_dir.encode()).hexdigest()[:12])
    token_files.write_token_files(read_table(spark, data_dir, DOCUMENTS), path, definition, END_ID)
    stored = checkpointed(token_files.read_token_files(spark, path)
                          .select("doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")))
    return running_totals(stored, [], ["doc_id"], {"start": F.col("n_tokens")}).select(
        "doc_id", F.col("start").cast("bigint").alias("start"), "n_tokens", "ids_crc32")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality.judge_documents(read_table(spark, data_dir, DOCUMENTS), ["doc_id"])


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in eight shards of near-equal size along a Hilbert curve."""
    placed = hilbert.shard_documents(read_table(spark, data_dir, DOCUMENTS), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "place")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of similar documents that each document belongs to."""
    return jaccard_join.link_documents(read_table(spark, data_dir, DOCUMENTS))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of each document by word counts and by the recurrent model."""
    return recurrent_model.score_documents(read_table(spark, data_dir, DOCUMENTS))


EMBEDDINGS = "embeddings"


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the 32 directions in which the collection varies most."""
    return whitening.whiten(read_table(spark, data_dir, EMBEDDINGS))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return neighbours.nearest_vectors(read_table(spark, data_dir, EMBEDDINGS), F.col("vec_id") % 20 == 0)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its squared error and that of all embeddings with its label."""
    coded, books = ball_codes.fit_codes(read_table(spark, data_dir, EMBEDDINGS))
    coded = checkpointed(coded)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # There are few labels, but a broadcast is left to Spark, which knows their number by then.
    return (coded.join(by_label.withColumnRenamed("label", "_label"), F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
