"""The training-data pipeline: a table of documents goes through a list of stages.

``STAGES`` lists the stages in order.  Each is a function of (spark, docs,
data folder) that returns a DataFrame; ``run`` writes it as Parquet in the
shared checkpoint folder and reads it back as the next stage's documents, so a
lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import line_dedup, mixing, near_dedup, pieces, toxicity
from tidemark.llm.tables import read_table, saved


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are toxic with a probability of 0.7 or more, by a model of two thirds of the labels."""
    labels = read_table(spark, data_dir, "labels").where(~toxicity.in_fold(F.col("doc_id"), 1))
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels))
    return scored.where("toxicity < 0.7").select(docs.columns)


def one_copy_of_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each repeated line only in the document with the smallest id; ``n_chars`` follows the text."""
    cleaned = line_dedup.dedup_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every class of near-duplicates, however large the class is."""
    return near_dedup.one_per_class(docs)


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source meets its target weight."""
    return mixing.repeated(docs, mixing.mix(docs))


def tokenised(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of every text and whether they decode to it again.

    The model file comes from the folder in the environment variable
    ``TOKENIZER_DIR``.
    """
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return pieces.with_pieces(docs, model)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", one_copy_of_lines),
    ("near-duplicates", one_near_duplicate),
    ("source mix", target_mix),
    ("pieces", tokenised),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
