"""The training-corpus jobs: each takes ``(spark, tables_dir)``, applies one
operator with production parameters to its whole table and returns the result."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.llm import (chat, decontamination, filter_audit, importance_sampling, main_text, mixing, quality,
                          sentencepiece_codec, simhash, token_counts, token_files, toxicity, warc)
from trayline.llm.texts import read, saved, tokenizer_path
from trayline.session import new_work_dir
from trayline.sources.tables import table_path


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text")
    found = simhash.near_duplicates(documents, shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to pieces and decoded again, as counts and digests."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text")
    coded = sentencepiece_codec.encode_documents(documents, tokenizer_path("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_path("byte_bpe_50k.json"), limit=512)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files, and what those files hold of each."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text")
    return token_files.tokenize_to_files(documents, tokenizer_path("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels of three quarters of the ids."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text")
    model = toxicity.fit(toxicity.training_rows(documents, read(spark, tables_dir, "labels", "*")))
    scored = toxicity.score_documents(documents, model)
    return scored.select("doc_id", toxicity.held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC).cast("int").alias("predicted"), "passages")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text")
    model = quality.fit_to_labels(documents, read(spark, tables_dir, "labels", "*"))
    return quality.judge_documents(documents, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "anomaly")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of the benchmark that a document holds, exactly or edited."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text")
    return decontamination.benchmark_passages(documents, read(spark, tables_dir, "benchmark", "item_id", "text"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Turns written as training examples, read back, and summed up per conversation."""
    found = chat.read_conversations(saved(chat.training_examples(turns), "chat-examples"))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join("replies", "")
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"), "formatted_chars")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to compressed web archives, and the records those hold."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read(spark, tables_dir, "pages", "page_id", "url", "html"), path)
    return warc.read_archives(spark, path)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = main_text.extract_main_text(read(spark, tables_dir, "pages", "page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much their words resemble the benchmark's."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text")
    return importance_sampling.importance_sample(documents, read(spark, tables_dir, "benchmark", "text"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each source, in every order of the filters."""
    return filter_audit.audit_filters(spark, table_path(tables_dir, "documents"), read(spark, tables_dir, "labels", "*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sources mixed by the weights 3, 1, 2, repeating in order of their names, to one and a
    half times the corpus."""
    documents = read(spark, tables_dir, "documents", "doc_id", "text", "source")
    sources = sorted((r.source for r in documents.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    return mixing.mix_sources(documents, dict(zip(sources, cycle((3, 1, 2)))))
