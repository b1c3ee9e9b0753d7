"""The corpus pipeline: from raw documents to token ids of a filtered, deduplicated and mixed corpus.

Each stage takes the documents that the one before left and the folder of the
other tables.  Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gtmforge.llm import divergence, mixing, quality_model, sentence_pieces, simhash
from gtmforge.llm.documents import table
from gtmforge.session import checkpoint_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that a classifier trained on ``labels`` predicts to be good."""
    return quality_model.keep_good(docs.select(COLUMNS), table(spark, folder, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that are written like others of their language."""
    return divergence.keep_by_rules(docs.select(COLUMNS))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of four-word shingles differ in few bits."""
    return simhash.one_of_each_group(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat the documents, or leave them out, so that sources have their target weights."""
    return mixing.repeated(docs.select(COLUMNS))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every text of the mix."""
    return sentence_pieces.encode_pieces(docs, sentence_pieces.model_path())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs, target = table(spark, folder, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
