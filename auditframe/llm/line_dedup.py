"""Deduplicate lines across documents using an LSM-style index of sorted runs.

An *occurrence* is the hash of one line in one document. The index maps each hash to the document
that retains the line; occurrences of that hash in any other document are *duplicates*.
"""

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    btrim,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    isnotnull,
    least,
    length,
    lit,
    md5,
    posexplode,
    right,
    size,
    transform,
    unhex,
    when,
)

from auditframe.llm.documents import DOC_KEY, select_keyed_texts, with_doc_results
from auditframe.llm.expressions import (
    size_or_zero,
    let,
    split_lines,
    lower_ascii,
    index_range,
)
from auditframe.operators.joins import lookup
from auditframe.operators.stacking import union_all
from auditframe.sources.files import Folder
from auditframe.sources.scratch import new_scratch_path, write_through

_WHITE_SPACE = " \t\n\x0b\x0c\r"
# Target a few hundred megabytes per bucket, up to Spark's default limit on the bucket count.
_SIGHTINGS_PER_BUCKET = 10_000_000
_MAX_BUCKETS = 100_000


class SortedRun(NamedTuple):
    """The hashes first seen in batches ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    buckets: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return f"run-{self.first}-{self.end}-{self.buckets}"


class LineIndex:
    """An incremental index of line hashes, stored in ``folder`` as bucketed, sorted Parquet runs.

    Each batch adds one run, and ``fanout`` runs of one level are compacted into a run of the next.
    A batch is therefore joined against a logarithmic number of runs, and their shared bucketing
    lets the sort-merge joins avoid shuffling them. Hashes are unique across live runs. A run is
    committed with a single rename, so a failed batch leaves the index unchanged. Files are never
    deleted.

    Choose ``buckets`` for the index's eventual size; an existing index keeps its bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._fanout = fanout
        stored_runs = self._stored_runs()
        self._buckets = (
            stored_runs[0].buckets
            if stored_runs
            else buckets or _shuffle_partitions(spark)
        )

    def live_runs(self) -> list[SortedRun]:
        """List the runs not superseded by compaction, oldest first."""
        live: list[SortedRun] = []
        for run in sorted(self._stored_runs(), key=lambda run: (run.first, -run.end)):
            if not live or run.first == live[-1].end:
                live.append(run)
        return live

    def add(self, occurrences: DataFrame, batch: int) -> DataFrame:
        """Index a batch of :func:`extract_line_occurrences` rows and return the duplicates.

        A line is retained by the largest ``doc_id`` in the first batch that contains it.
        Batches are numbered from 0. Re-adding a batch is idempotent and returns the same result.
        """
        batch_run = SortedRun(batch, batch + 1, self._buckets)
        if batch_run not in (stored_runs := self._stored_runs()):
            if batch != (expected := max((run.end for run in stored_runs), default=0)):
                raise ValueError(f"the next batch is {expected}, not {batch}")
            self._compact()
            new_hashes = occurrences.groupBy("line_hash").agg(
                F.max("doc_id").alias("doc_id")
            )
            for run in self.live_runs():
                new_hashes = new_hashes.join(
                    self._read(run).hint("merge"), "line_hash", "left_anti"
                )
            self._write(new_hashes, batch_run)
        return occurrences.join(
            self._read(batch_run), ["line_hash", "doc_id"], "left_anti"
        )

    def _compact(self) -> None:
        while len(latest_runs := self.live_runs()[-self._fanout :]) == self._fanout:
            if len({run.end - run.first for run in latest_runs}) > 1:
                return
            merged = union_all(map(self._read, latest_runs))
            self._write(
                merged,
                SortedRun(latest_runs[0].first, latest_runs[-1].end, self._buckets),
            )

    def _stored_runs(self) -> list[SortedRun]:
        matches = (
            re.fullmatch(r"run-(\d+)-(\d+)-(\d+)", name)
            for name in self._folder.names("")
        )
        return [SortedRun(*map(int, match.groups())) for match in matches if match]

    # Spark tracks bucketing only in its catalog, so a run is briefly registered as an external
    # table. Dropping the table leaves its files, and any DataFrames that read them, intact.

    def _write(self, hashes: DataFrame, run: SortedRun) -> None:
        staging_table = f"draft_{uuid4().hex}"
        writer = hashes.repartition(run.buckets, "line_hash").write.format("parquet")
        writer.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
        writer.option("path", f"{self._folder.path}/{staging_table}").saveAsTable(
            staging_table
        )
        self._spark.sql(f"DROP TABLE {staging_table}")
        self._folder.publish(staging_table, run.name)

    def _read(self, run: SortedRun) -> DataFrame:
        table = f"run_{uuid4().hex}"
        path = f"{self._folder.path}/{run.name}"
        self._spark.sql(
            f"CREATE TABLE {table} (line_hash binary, doc_id bigint) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS "
            "LOCATION {path}",
            path=path,
        )
        hashes = self._spark.table(table)
        self._spark.sql(f"DROP TABLE {table}")
        return hashes


def extract_line_occurrences(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Return the ``line_no`` and 128-bit ``line_hash`` of each sufficiently long line.

    Lines are trimmed of whitespace and ASCII-lowercased before hashing. Lines shorter than
    ``min_chars`` after trimming are skipped.
    """
    lines = select_keyed_texts(docs.filter(isnotnull("doc_id"))).select(
        *DOC_KEY, posexplode(split_lines("text")).alias("line_no", "line")
    )
    line = col("line")
    # Trim only when needed: trimming decodes the whole line, and few lines are padded.
    needs_trim = least(F.ascii(line), F.ascii(right(line, lit(1)))) <= ord(" ")
    trimmed_line = when(needs_trim, btrim(line, lit(_WHITE_SPACE))).otherwise(line)
    return lines.filter(length(trimmed_line) >= min_chars).select(
        *DOC_KEY, "line_no", unhex(md5(lower_ascii(trimmed_line))).alias("line_hash")
    )


def drop_lines(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Remove the given lines from ``text``; add ``n_lines`` (before removal) and ``n_dropped``."""

    def build_outputs(doc_result: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            remaining_indices = array_except(
                index_range(lit(0), size(lines)), doc_result["dropped"]
            )
            return concat_ws("\n", transform(remaining_indices, lambda i: lines[i]))

        return {
            "text": when(doc_result.isNull(), col("text")).otherwise(
                let(split_lines("text"), join_remaining_lines)
            ),
            "n_lines": size_or_zero(split_lines("text")),
            "n_dropped": size_or_zero(doc_result["dropped"]),
        }

    dropped_by_doc = occurrences.groupBy(*DOC_KEY).agg(
        collect_set("line_no").alias("dropped")
    )
    return with_doc_results(docs, dropped_by_doc, build_outputs)


def dedup_lines(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3, batches: int = 4
) -> DataFrame:
    """Deduplicate lines that appear in at least ``min_documents`` documents.

    The document with the largest id retains all its copies of such a line, and the line is removed
    from the rest. The corpus is loaded into a new :class:`LineIndex` in ``batches`` by descending
    id; the batch count doesn't affect the result. Returns the same columns as :func:`drop_lines`.

    Rows that share an id count as one document. A null or empty text counts as one empty line and
    is left unchanged, as are rows without an id. A text with every line removed becomes empty.
    Texts and lines are never truncated. Existing columns with an output's name are overwritten,
    and empty input returns no rows.
    """
    spark = docs.sparkSession
    ids = docs.select(col("doc_id").cast("double"))
    batch_bounds = ids.approxQuantile(
        "doc_id", [n / batches for n in range(batches)], 0.01
    )[1:]
    batch = sum(
        ((col("doc_id") <= bound).cast("int") for bound in batch_bounds), lit(0)
    )
    occurrences = write_through(
        extract_line_occurrences(docs, min_chars).withColumn("batch", batch), "batch"
    )

    buckets = max(
        _shuffle_partitions(spark), occurrences.count() // _SIGHTINGS_PER_BUCKET
    )
    index = LineIndex(
        spark, new_scratch_path(spark, "line-index"), min(buckets, _MAX_BUCKETS)
    )
    batch_duplicates = [
        index.add(occurrences.filter(col("batch") == n), n)
        for n in range(len(batch_bounds) + 1)
    ]
    duplicates = write_through(union_all(batch_duplicates).hint("rebalance"))
    # Add 1 for the document that retains the line.
    doc_counts = duplicates.groupBy("line_hash").agg(
        (count_distinct("doc_id") + 1).alias("holders")
    )
    frequent_lines = doc_counts.filter(col("holders") >= min_documents)
    return drop_lines(
        docs, lookup(duplicates, frequent_lines, "line_hash", "left_semi")
    )


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
