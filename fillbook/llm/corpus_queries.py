"""Queries that run each text operator with production settings on its full table from a Parquet input folder."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, length, lit, sha2

from fillbook.llm.corpus import in_fold, read_table
from fillbook.llm.decontamination import find_contamination
from fillbook.llm.html_text import extract_main_text
from fillbook.llm.jaccard_join import find_near_duplicate_groups
from fillbook.llm.lm_scoring import score_documents
from fillbook.llm.mixing import mix_sources
from fillbook.llm.quality_rules import evaluate_quality
from fillbook.llm.sharding import Layout, document_size, reshard
from fillbook.llm.substring_dedup import remove_duplicate_spans
from fillbook.llm.token_counts import count_tokens
from fillbook.llm.toxicity import score_toxicity
from fillbook.sources.scratch import new_scratch_path

CONTEXT_TOKENS = 512
SHARDS = 40
TOXIC_SCORE = 0.3


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count the bytes and BPE tokens of each document and flag those exceeding the 512-token context length."""
    counts = count_tokens(
        _documents(spark, folder),
        _resolve_tokenizer_path(tokenizer_folder, "byte_bpe_50k.json"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the matching item."""
    return find_contamination(
        _documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    held_out = in_fold(4, 2)
    scores = score_toxicity(
        _documents(spark, folder), read_table(spark, folder, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXIC_SCORE).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Reshard the documents into 40 shards of nearly equal byte size and return each document's shard and slot."""
    resharded = reshard(
        Layout.of(_documents(spark, folder)), SHARDS, new_scratch_path(spark, "shards")
    )
    return resharded.layout.read().select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals, whether its host is blocked, and whether it passes the filter."""
    signals = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    reasons = [
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_blocked",
    ]
    return evaluate_quality(_documents(spark, folder)).select(
        "doc_id", *signals, "base_failed", "kept", *reasons
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a shuffled mixture the size of the corpus, weighting each source by the square root of its byte size."""
    return mix_sources(_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose five-word shingles have Jaccard similarity >= 0.75."""
    return find_near_duplicate_groups(_documents(spark, folder))


def language_model_scores(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the log10 probability of each document under models trained on 80% of the corpus."""
    vocab_path = _resolve_tokenizer_path(
        tokenizer_folder, "byte_bpe_multi_50k.tiktoken"
    )
    return score_documents(_documents(spark, folder), in_fold(5, 1), vocab_path)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 50-word spans and return each document's removed word count and a hash of its remaining text."""
    deduped_df = remove_duplicate_spans(_documents(spark, folder))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _resolve_tokenizer_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
