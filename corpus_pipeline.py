"""Build a training mix from raw documents: filter, deduplicate, decontaminate and reweight.

Each stage takes a session, the output of the previous stage, and the input table directory. Very
long texts are not truncated, duplicate rows are treated identically, and empty input produces
empty output. Extra columns are passed through; only the last stage overwrites columns whose names
conflict with its own. Each operator in :mod:`auditframe.llm` documents how it handles null and
empty texts.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from auditframe.llm.decontamination import drop_contaminated
from auditframe.llm.line_dedup import dedup_lines
from auditframe.llm.mixing import Mixer
from auditframe.llm.near_dedup import drop_near_duplicates
from auditframe.llm.quality_rules import apply_quality_rules
from auditframe.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from auditframe.sources.scratch import write_through

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return _unnest_columns(
        apply_quality_rules(_nest_columns(docs)).filter("kept"), docs
    )


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``.

    Removing lines invalidates the earlier quality check, so modified documents are rechecked and
    dropped if they now fail. Unmodified documents are kept without being rechecked.
    """
    deduped_df = dedup_lines(_nest_columns(docs))
    is_modified = col("n_dropped") > 0
    if "n_chars" in docs.columns:
        length = when(is_modified, F.length("text")).otherwise(col("rest.n_chars"))
        deduped_df = deduped_df.withColumn(
            "rest", col("rest").withField("n_chars", length)
        )
    checked_df = apply_quality_rules(deduped_df, text=when(is_modified, col("text")))
    return _unnest_columns(checked_df.filter(col("kept") | ~is_modified), docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shingle_words: int = 5
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs, shingle_words=shingle_words)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, returning one row per ``copy`` of each document that has words.

    Also adds or overwrites ``size``, ``source_size``, ``target`` and ``copies``.
    """
    return Mixer(docs, SOURCE_WEIGHTS).mix()


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_shared_lines),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]

# Also removes heavily edited duplicates, since bigrams tolerate more edits than longer shingles.
# Near-deduplication runs twice: with shared lines intact, and again after boilerplate removal.
STRICT_STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", partial(keep_one_of_near_copies, shingle_words=2)),
    ("line_dedup", strip_shared_lines),
    ("near_dedup_again", partial(keep_one_of_near_copies, shingle_words=2)),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(
    spark: SparkSession, sf_dir: str, stages: Sequence[Stage] = STAGES
) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    *filter_stages, (_, final_stage) = stages
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in filter_stages:
        docs = write_through(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the non-text columns in a ``rest`` struct so that operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))


def _unnest_columns(nested_df: DataFrame, original_df: DataFrame) -> DataFrame:
    rest = col("rest")
    columns = (
        name if name == "text" else rest[name].alias(name)
        for name in original_df.columns
    )
    return nested_df.select(*columns)
