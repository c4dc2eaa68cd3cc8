"""Predefined reports that run each corpus operator over a full table in a folder."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
)

from auditframe.llm.capture_index import build_capture_index
from auditframe.llm.chat import format_chats
from auditframe.llm.decontamination import find_contamination
from auditframe.llm.expressions import size_or_zero, or_empty, split_words
from auditframe.llm.licenses import scan_licenses
from auditframe.llm.line_dedup import dedup_lines
from auditframe.llm.mixing import Mixer
from auditframe.llm.near_dedup import find_near_duplicates
from auditframe.llm.quality_classifier import fit_quality_model, score_quality
from auditframe.llm.quality_rules import apply_quality_rules
from auditframe.llm.substring_dedup import dedup_substrings
from auditframe.llm.token_counts import TokenCache, Tokenizer, count_tokens
from auditframe.llm.warc import read_warc, resolve_revisits, write_warc
from auditframe.sources.scratch import new_scratch_path, write_through

# Assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count the boilerplate lines removed from each document, and hash the remaining text."""
    return dedup_lines(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(or_empty("text"), 256).alias("kept_sha256"),
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document by substring deduplication, and hash the rest."""
    docs = dedup_substrings(read_corpus_table(spark, folder))
    return docs.select("doc_id", "n_removed", split_words("text").alias("kept")).select(
        "doc_id",
        (size_or_zero("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a reweighted mix the size of the corpus."""
    docs = read_corpus_table(spark, folder)
    sizes = write_through(
        docs.select("doc_id", "source", size_or_zero(split_words("text")).alias("size"))
    )
    mix = Mixer(sizes, SOURCE_WEIGHTS, size=col("size")).assign()
    return mix.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group by word bigrams, and whether it is kept."""
    return find_near_duplicates(read_corpus_table(spark, folder), shingle_words=2).drop(
        "text_hash"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a model trained on the positives in an 80% split of the labels."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    trusted = read_corpus_table(spark, folder, "labels").filter(
        ~held_out & (col("quality") == 1)
    )
    docs = read_corpus_table(spark, folder)
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    scores = score_quality(docs, fit_quality_model(docs, trusted))
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and build the capture index."""
    pages = read_corpus_table(spark, folder, "pages")
    archives = write_warc(
        pages, new_scratch_path(spark, "warc"), datetime.now(timezone.utc)
    )
    records = resolve_revisits(write_through(read_warc(archives, with_payload=False)))
    return build_capture_index(
        records.drop("stated_digest", "refers_to_record")
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
        "visit_no",
    )


def training_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format turns as ChatML with loss spans, excluding snapshot and duplicate conversations."""
    return format_chats(read_corpus_table(spark, folder, "conversations"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs, benchmark = (
        read_corpus_table(spark, folder, t) for t in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size_or_zero("item_ids").alias("n_items"),
        sha2(concat_ws(",", item_ids), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences that each document matches or references, and their category."""
    return scan_licenses(read_corpus_table(spark, folder)).drop("text_hash")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main quality counts and the rules it fails."""
    base_rules = array(lit("too_short"), lit("repetitive"))
    return apply_quality_rules(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def document_token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer_file: str = "piece_bpe_32k.model",
    cache_folder: str | None = None,
    context_tokens: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer = Tokenizer.load(tokenizer_file)
    cache = TokenCache(spark, cache_folder)
    return count_tokens(read_corpus_table(spark, folder), tokenizer, cache).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > context_tokens).alias("over_limit"),
    )
