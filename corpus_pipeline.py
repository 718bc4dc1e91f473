"""The corpus pipeline: raw documents to token ids, in five stages.

Documents have the columns doc_id, text, lang, source and n_chars.  Each stage
takes (session, documents, dataset folder) and works on all documents that the
stage before it kept; its result is written before the next one starts.
``labels`` and ``benchmark`` come from the dataset folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import byte_bpe, decontaminate, jobs, line_dedup, quality, simhash
from sensorlake.session import limit_arrow_batches, materialize
from sensorlake.sources.tables import load_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts (score 0.3 or more)."""
    limit_arrow_batches(spark)
    return quality.quality_scores(docs, jobs.quality_model(spark, sf_dir)).where("score >= 0.3").select(*COLUMNS)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that 10 or more of them hold; ``n_chars`` follows the text."""
    limit_arrow_batches(spark)
    cleaned = line_dedup.without_frequent_lines(docs, min_docs=10)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id, one without an id only if none has one."""
    limit_arrow_batches(spark)
    # An id can be missing or repeated, so rows are told apart by a key of their own; written once, it stays the same.
    docs = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")), "keyed-documents")
    groups = materialize(simhash.near_duplicates(docs, shingle_words=4, max_distance=4, id_col="row_key").select(
        F.col("id").alias("row_key"), "component_id"), "near-duplicate-groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    kept = groups.join(docs.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(first.alias("row_key"))
    # Far fewer rows go than stay, so the keys of those that go are sent to the texts, which then need no shuffle.
    dropped = materialize(groups.select("row_key").join(kept.select("row_key"), "row_key", "left_anti"), "dropped-documents")
    return docs.join(dropped, "row_key", "left_anti").select(*COLUMNS)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words lie in benchmark passages."""
    # An id can be missing or repeated, so rows are told apart by a key of their own; written once, it stays the same.
    docs = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row_key")), "keyed-documents")
    hits = decontaminate.benchmark_hits(docs, load_table(spark, sf_dir, "benchmark"), id_col="row_key")
    contaminated = materialize(
        hits.where(decontaminate.is_contaminated(F.col("n_words"), F.col("n_hit"))).select(F.col("id").alias("row_key")), "contaminated")
    return docs.join(contaminated, "row_key", "left_anti").select(*COLUMNS)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as token ids, with checksums of the ids and of the bytes that they decode to."""
    limit_arrow_batches(spark)
    both = byte_bpe.encoded(docs, jobs.rank_file(), decode=True)
    return both.select("doc_id", "lang", "source", "n_tokens", "token_ids", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2("text_bytes", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_shared_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
