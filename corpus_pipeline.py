"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, data folder) and returns a DataFrame; ``run`` writes it to the shared folder
and hands the stored rows to the next stage. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.plans import materialize
from tessera.llm.decontaminate import drop_contaminated
from tessera.llm.jaccard import keep_one_of_each
from tessera.llm.pieces import encode_texts
from tessera.llm.private_data import mask_private_data, train_field
from tessera.llm.queries import TOXIC_FROM, piece_model
from tessera.llm.toxicity import drop_toxic, train_toxicity
from tessera.session import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity lexicon rejects."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels", spread=False)), TOXIC_FROM)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its five-word shingles."""
    return keep_one_of_each(docs, n=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items, edited copies included."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark", spread=False))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew."""
    clean = mask_private_data(docs, train_field(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the bytes of its text that each token stands for."""
    return encode_texts(docs, piece_model())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("tokenization", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the stored token ids and their spans."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
