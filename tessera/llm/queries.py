"""The corpus operators applied to the tables of a data folder.

Each function takes the session and a folder of Parquet tables and returns the operator's result over the
whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontaminate import find_contamination
from tessera.llm.jaccard import similar_groups
from tessera.llm.multi_index import nearest_vectors
from tessera.llm.pieces import encoding_digests
from tessera.llm.private_data import KINDS, find_private_data, train_field
from tessera.llm.sharding import shard_rows
from tessera.llm.substring_dedup import remove_repeated_passages
from tessera.llm.suffix_dedup import remove_repeated_bytes
from tessera.llm.toxicity import score_toxicity, train_toxicity
from tessera.llm.warc import read_archives, write_archives
from tessera.session import fresh_dir, read_table

TOXIC_FROM = 0.7


def piece_model() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def bytes_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once in the corpus."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents"))


def words_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages of earlier documents."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the crawled pages, repeated payloads as revisits, and list what the archives hold."""
    path = fresh_dir(spark, "outputs", "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).try_cast("bigint")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to")
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of each document, with digests of the ids and of the text decoded from them."""
    return encoding_digests(read_table(spark, data_dir, "documents"), piece_model())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles, directly or through others."""
    return similar_groups(read_table(spark, data_dir, "documents"), n=4, percent=85)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), nearest=20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, edited copies included, with the aligned places."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark", spread=False))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty equal shards of the documents, each with the corpus's mixture of sources."""
    return shard_rows(read_table(spark, data_dir, "documents", spread=False), shards=40)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document by a lexicon that was learned without the held-out third of the labels."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels", spread=False).where(~held_out)
    scores = score_toxicity(docs, train_toxicity(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mail and network addresses, card and phone numbers in each document, with their places."""
    docs = read_table(spark, data_dir, "documents")
    found = find_private_data(docs, train_field(docs))
    joined = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans"))
