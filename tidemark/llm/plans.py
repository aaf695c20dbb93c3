"""The operators applied to the tables of a data folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, hidden_markov, licenses, line_dedup, mixing, near_dedup, passages, pieces, top_k_search, toxicity, warc
from tidemark.llm.tables import read_table
from tidemark.session import new_work_dir


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat an earlier document's, and a digest of what stays."""
    docs = line_dedup.dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    return mixing.mix(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by integer inner product, of every hundredth vector."""
    return top_k_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the probability that it is toxic, by a model that never saw the held-out third."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxicity.train(docs, labels.where(~toxicity.in_fold(F.col("doc_id"), 1)))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model, score="score")
    return scored.select("doc_id", toxicity.in_fold(F.col("doc_id"), 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its class of near-duplicates, named by the smallest id in it, and the class's size."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: log10 probabilities by a hidden Markov model and by word counts, a seventh held out."""
    held_out = toxicity.in_fold(F.col("doc_id"), 2, 7)
    scored = hidden_markov.score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the SentencePiece ids of its text, and whether they decode to it again.

    The model file comes from the folder in the environment variable
    ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return pieces.with_pieces(docs, model).select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", "round_trip")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited version, and how near the edited and the next text are."""
    return fingerprints.edit_fingerprints(read_table(spark, data_dir, "documents"))


def passages_across_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of at least fifty words that an earlier document has too, exactly or nearly."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the documents, with how much of the template was found and where."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: its WARC record as read back from the archives, in URL order, with the page that it repeats."""
    archives = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archives)
    index = warc.capture_index(spark, archives)
    ids = [F.col(c).cast("long").alias(n) for c, n in (("record", "page_id"), ("refers_to", "refers_to"))]
    return index.select(ids[0], "payload_bytes", "payload_digest", "record_type", ids[1], "url_key", "captured", "shard", "place")
