"""The corpus jobs: each applies one operator to its whole table of a dataset folder.

Every function takes the session and the dataset folder.  Documents are read
from ``documents`` (doc_id, text, lang, source, n_chars), vectors from
``embeddings``, chat turns from ``conversations``, benchmark items from
``benchmark``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import (byte_bpe, chat, decontaminate, embedding_dedup, language, line_dedup, personal_data, phrases, quality, shards,
                            simhash, token_counts, whitening)
from sensorlake.session import new_work_dir
from sensorlake.sources.tables import load_table

SHARDS = 16
# Labels up to which they are sent to every task: an id and a number each, about 100 MB in all.
SENT_LABELS = 4_000_000


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    groups = simhash.near_duplicates(load_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that every document shares, and whether it is contaminated."""
    hits = decontaminate.benchmark_hits(load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark"))
    return hits.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written to one of 16 shuffled shards: its shard and slot there, and its shard if there were one more."""
    shuffled, path = shards.shuffled_shards(load_table(spark, folder, "documents"), SHARDS), new_work_dir(spark, "shards")
    shards.write_shards(shuffled, path)
    placed = spark.read.schema(shuffled.schema).parquet(path)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shards.shard_of(F.col("doc_id"), SHARDS + 1, 0).alias("grown_shard"))


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, rendered as one training text."""
    return chat.chat_texts(load_table(spark, folder, "conversations"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that 10 or more documents hold."""
    cleaned = line_dedup.without_frequent_lines(load_table(spark, folder, "documents"), min_docs=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality model learned from the labelled documents that are not held out."""
    labels = load_table(spark, folder, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    if labels.count() <= SENT_LABELS:  # the texts then stay where they are read; more labels are joined by a shuffle
        labels = F.broadcast(labels)
    return quality.train_quality(load_table(spark, folder, "documents").where(~held_out(5, 0)).select("doc_id", "text").join(labels, "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    scored = quality.quality_scores(load_table(spark, folder, "documents").select("doc_id", "text"), quality_model(spark, folder))
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = load_table(spark, folder, "documents")
    names, weights = language.train_language(docs.where(~held_out(3, 1)))
    found = language.languages(docs.select("doc_id", "text"), names, weights)
    return found.select("doc_id", held_out(3, 1).alias("held_out"), "lang_pred", "score")


def rank_file(folder: str | None = None) -> str:
    """The vocabulary that documents are encoded with, in ``folder`` or the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and checksums of every document's token ids and of the bytes they decode to."""
    both = byte_bpe.encoded(load_table(spark, folder, "documents").select("doc_id", "text"), rank_file(), decode=True)
    return both.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding: vectors link at a cosine of 0.9 or more."""
    linked = embedding_dedup.cosine_links(load_table(spark, folder, "embeddings"), least=0.9)
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and checksum of the entities of fixed form, and all spans."""
    found = personal_data.personal_data(load_table(spark, folder, "documents"))
    counts = [personal_data.how_many(F.col("base"), name).alias(f"n_{name}") for name in personal_data.KINDS[:4]]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(personal_data.spans_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


# Tokens that fit the context window of the model to be trained.
WINDOW_TOKENS = 1024


def document_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window."""
    tokenizer_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.token_counts(load_table(spark, folder, "documents"), tokenizer_file)
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > WINDOW_TOKENS).alias("over_limit"))


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return phrases.collocations(load_table(spark, folder, "documents"), min_count=10, top=2000, covered_percent=50)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 8 leading principal components, in standard deviations."""
    return whitening.whitened(load_table(spark, folder, "embeddings"), components=8).withColumnRenamed("id", "vec_id")
