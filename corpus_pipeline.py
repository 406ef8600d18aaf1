"""Cleaning a document corpus for training, stage by stage.

Every stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
it kept, and the folder with the labels and the benchmark.  Its result is
written as Parquet and read again as the next stage's documents, so a lost
executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trayline.llm import decontamination, quality, sentencepiece_codec, simhash, toxicity
from trayline.llm.texts import read, saved, tokenizer_path


def harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    model = toxicity.fit(toxicity.training_rows(docs, read(spark, sf_dir, "labels", "*")))
    return docs.where(toxicity.scored_column("text", model)["score"] < toxicity.TOXIC)


def well_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    model = quality.fit_to_labels(docs, read(spark, sf_dir, "labels", "*"))
    return docs.where(quality.judged_column("text", model)["kept"])


def unrepeated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.first_of_each_group(docs, shingle_words=4, max_distance=4)


def unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.without_benchmark(docs, read(spark, sf_dir, "benchmark", "item_id", "text"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document and the text they decode to."""
    return sentencepiece_codec.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", harmless),
    ("quality", well_written),
    ("near-duplicates", unrepeated),
    ("decontamination", unseen),
    ("sentencepiece", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents", "*")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
