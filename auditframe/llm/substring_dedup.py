"""Exact substring deduplication using super-k-mer partitioning.

A *window* is k consecutive words, and its *minimiser* is the smallest hash of the short word
n-grams in it. Equal windows have equal minimisers, so windows can be bucketed by minimiser.
Adjacent windows usually share a minimiser, and each such run, a *super-k-mer*, is serialised as one
packed string, so each word is shuffled about three times instead of k times.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    flatten,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    when,
    zip_with,
)

from auditframe.llm.chunks import (
    Words,
    lengths_to_offsets,
    hash_ngrams,
    map_chunks,
    map_groups,
    mixed,
    concat_ranges,
    mark_run_starts,
)
from auditframe.llm.codebook import (
    Codebook,
    decompress_blocks,
    count_frequent_words,
    compress_blocks,
)
from auditframe.llm.documents import (
    DOC_KEY,
    select_keyed_texts,
    merge_spans,
    ensure_deterministic,
    with_doc_results,
)
from auditframe.llm.expressions import let, stretch
from auditframe.operators.joins import broadcast_if_small
from auditframe.sources.scratch import write_through

# The position of a super-k-mer: its document key, starting word offset and number of windows.
_POSITION_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("text_hash", "<i4"), ("start", "<i4"), ("windows", "<i4")]
)

# Each row holds either a bucket's window count or a word's frequency.
_COUNT_SCHEMA = "bucket bigint, word string, count bigint"
# Each payload holds the super-k-mers from one chunk of texts that belong to one bucket.
_PAYLOAD_SCHEMA = (
    "bucket bigint, part int, places binary, codes binary, spellings binary"
)
# Each row is either a span of duplicate words or a payload for the second deduplication pass.
_BUCKET_RESULT_SCHEMA = (
    f"doc_id bigint, text_hash int, start int, end int, {_PAYLOAD_SCHEMA}"
)

# Each task processes a few buckets in sequence, or more if the stage would exceed the task limit.
_BUCKETS_PER_TASK, _MAX_TASKS = 3, 200_000


def dedup_substrings(
    docs: DataFrame, window: int = 20, minimiser: int = 3, bucket_windows: int = 600_000
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the document. Windows are compared
    word for word against the original input, not the text left after removal. Each word is removed
    with its trailing whitespace; all other whitespace is preserved. Adds ``n_removed`` and
    ``removed_spans``, whose ``start`` and exclusive ``end`` are word offsets in the original text.

    Null, empty and short texts are unchanged, as are rows with a null id. Windows with the same id
    and position, as in duplicate rows, don't remove each other. Existing columns with an output
    name are overwritten, and empty input gives empty output. Very long texts are searched in full.

    See :func:`find_repeated_spans` for the other arguments.
    """

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = result["spans"]
        return {
            "text": when(result.isNull(), col("text")).otherwise(
                _remove_spans(col("text"), spans)
            ),
            "n_removed": coalesce(result["covered"], lit(0)),
            "removed_spans": coalesce(spans, array()),
        }

    spans = find_repeated_spans(docs, window, minimiser, bucket_windows)
    return with_doc_results(docs, merge_spans(spans), build_output_columns)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted, non-overlapping word spans from a text."""

    def get_remaining_words(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        return flatten(
            zip_with(starts, ends, lambda start, end: stretch(words, start, end))
        )

    indent = regexp_extract(text, r"^\s*", 0)
    return concat_ws(
        "",
        indent,
        let(regexp_extract_all(text, lit(r"\S+\s*"), 0), get_remaining_words),
    )


def find_repeated_spans(
    docs: DataFrame, window: int, minimiser: int, bucket_windows: int
) -> DataFrame:
    """Find the word spans ``[start, end)`` covered by duplicate windows. Spans may overlap.

    ``minimiser`` is the minimiser length in words, and a task sorts about ``bucket_windows`` windows
    at a time; neither affects the result. An initial scan collects frequent words and bucket sizes.
    Buckets skewed by a common passage or phrase are salted into several parts. Only the first
    occurrences in each part are then repartitioned by window hash for a second deduplication pass.

    A window's part depends on the input order. Texts that aren't read directly from files are
    materialised first, so recomputation after an executor loss cannot change that assignment.
    """
    if not 1 <= minimiser <= window:
        raise ValueError(
            "the minimiser must have at least one word and fit in the window"
        )
    texts = ensure_deterministic(select_keyed_texts(docs.filter(isnotnull("doc_id"))))
    # Assume about six bytes per word, including the trailing space.
    estimated_words = (texts.agg(F.sum(octet_length("text"))).first()[0] or 0) / 6
    config = _BucketConfig(
        window, minimiser, buckets=max(1, ceil(estimated_words / bucket_windows))
    )

    counts = map_chunks(
        texts, partial(_count_buckets_and_words, config), _COUNT_SCHEMA
    ).groupBy("bucket", "word")
    counts = write_through(counts.agg(F.sum("count").alias("count")))
    codebook = Codebook.of(counts.filter(isnotnull("word")))
    n_parts = F.round(col("count") / bucket_windows).cast("int").alias("parts")
    skewed_buckets = (
        counts.filter(isnotnull("bucket")).select("bucket", n_parts).filter("parts > 1")
    )
    n_skewed = skewed_buckets.count()

    payloads = (
        map_chunks(
            texts, partial(_build_bucket_payloads, config, codebook), _PAYLOAD_SCHEMA
        )
        .join(broadcast_if_small(skewed_buckets, n_skewed), "bucket", "left")
        .fillna(1, "parts")
        .withColumn("part", pmod(F.hash("places"), "parts"))
    )
    results = write_through(_process_buckets(payloads, config, codebook))
    if n_skewed:
        second_pass_payloads = results.filter(isnotnull("codes")).withColumn(
            "parts", lit(1)
        )
        results = results.union(
            _process_buckets(second_pass_payloads, config, codebook)
        )
    return results.filter(isnotnull("doc_id")).select(*DOC_KEY, "start", "end")


class _BucketConfig(NamedTuple):
    window: int
    minimiser: int
    buckets: int


def _process_buckets(
    parcels: DataFrame, shape: _BucketConfig, codebook: Codebook
) -> DataFrame:
    """Find duplicates in each part of each bucket, scaling the task count with the corpus size."""
    parallelism = parcels.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        max(ceil(shape.buckets / _BUCKETS_PER_TASK), parallelism),
        shape.buckets,
        _MAX_TASKS,
    )
    grouped = parcels.repartition(n_tasks, "bucket", "part").groupBy("bucket", "part")
    return map_groups(
        grouped,
        partial(_find_bucket_duplicates, shape.window, codebook),
        _BUCKET_RESULT_SCHEMA,
    )


class _SuperKmers(NamedTuple):
    """A batch of super-k-mers, with their offsets in ``words``, positions and partition keys."""

    words: Words
    firsts: np.ndarray
    places: np.ndarray
    addresses: np.ndarray


def _extract_super_kmers(shape: _BucketConfig, chunk: pa.RecordBatch) -> _SuperKmers:
    words = Words.of(chunk["text"])
    text_starts = lengths_to_offsets(words.counts)[:-1]
    n_windows = np.maximum(words.counts - shape.window + 1, 0)
    starts = concat_ranges(text_starts, n_windows)
    doc_indices = np.repeat(np.arange(len(n_windows)), n_windows)

    ngram_hashes = hash_ngrams(words.hashes(), shape.minimiser)
    minimisers = _sliding_minimum(ngram_hashes, shape.window - shape.minimiser + 1)[
        starts
    ]
    run_starts = np.flatnonzero(mark_run_starts(doc_indices, minimisers))

    positions = np.empty(len(run_starts), _POSITION_DTYPE)
    for name in DOC_KEY:
        positions[name] = chunk[name].to_numpy()[doc_indices[run_starts]]
    positions["start"] = starts[run_starts] - text_starts[doc_indices[run_starts]]
    positions["windows"] = np.diff(run_starts, append=len(starts))
    buckets = (mixed(minimisers[run_starts]) % shape.buckets).astype(np.int64)
    return _SuperKmers(words, starts[run_starts], positions, buckets)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _count_buckets_and_words(shape: _BucketConfig, chunk: pa.RecordBatch) -> dict:
    super_kmers = _extract_super_kmers(shape, chunk)
    buckets, bucket_indices = np.unique(super_kmers.addresses, return_inverse=True)
    window_counts = np.bincount(bucket_indices, super_kmers.places["windows"]).astype(
        np.int64
    )
    words, word_counts = count_frequent_words(super_kmers.words)
    return {
        "bucket": pa.concat_arrays(
            [pa.array(buckets), pa.nulls(len(words), pa.int64())]
        ),
        "word": pa.concat_arrays([pa.nulls(len(buckets), pa.string()), words]),
        "count": np.concatenate([window_counts, word_counts]),
    }


def _build_bucket_payloads(
    shape: _BucketConfig, codebook: Codebook, chunk: pa.RecordBatch
) -> dict:
    buckets, payloads = _serialise_super_kmers(
        _extract_super_kmers(shape, chunk), shape.window, codebook
    )
    return {"bucket": buckets, "part": np.zeros(len(buckets), np.int32)} | payloads


def _serialise_super_kmers(
    super_kmers: _SuperKmers, window: int, codebook: Codebook
) -> tuple[np.ndarray, dict]:
    """Return the distinct partition keys, and the compressed positions and words for each key."""
    order = np.argsort(super_kmers.addresses, kind="stable")
    partition_keys = super_kmers.addresses[order]
    positions = super_kmers.places[order]
    boundaries = np.append(np.flatnonzero(mark_run_starts(partition_keys)), len(order))
    lengths = positions["windows"] + window - 1
    word_codes = super_kmers.words.codes[
        concat_ranges(super_kmers.firsts[order], lengths)
    ]
    packed_words = codebook.pack(
        super_kmers.words.vocabulary,
        word_codes,
        lengths_to_offsets(lengths)[boundaries],
    )

    # Transpose positions into byte planes (all first bytes, then all second bytes, ...) to compress better.
    position_bytes = positions.view(np.uint8).reshape(-1, _POSITION_DTYPE.itemsize)
    planes = compress_blocks(
        position_bytes[start:end].T.tobytes() for start, end in pairwise(boundaries)
    )
    return partition_keys[boundaries[:-1]], {"places": planes} | packed_words


def _deserialise_positions(parcels: pa.Table) -> np.ndarray:
    planes = [
        np.frombuffer(block, np.uint8).reshape(_POSITION_DTYPE.itemsize, -1)
        for block in decompress_blocks(parcels["places"])
    ]
    return np.ascontiguousarray(np.hstack(planes).T).view(_POSITION_DTYPE).ravel()


def _find_bucket_duplicates(
    window: int, codebook: Codebook, parcels: pa.Table
) -> Iterator[dict]:
    """Yield duplicate spans and, for a salted bucket, the remaining windows for the second pass."""
    words = codebook.unpack(parcels)
    positions = _deserialise_positions(parcels)
    n_windows = positions["windows"]
    window_offsets = concat_ranges(
        lengths_to_offsets(n_windows + window - 1)[:-1], n_windows
    )
    hashes = hash_ngrams(words.hashes(), window)[window_offsets]
    window_positions = np.repeat(positions, n_windows)
    window_positions["start"], window_positions["windows"] = (
        concat_ranges(positions["start"], n_windows),
        1,
    )

    is_duplicate = _mark_duplicate_windows(
        words.codes, window_offsets, hashes, window_positions, window
    )
    yield _merge_windows_into_spans(window_positions[is_duplicate], window)
    if (n_parts := parcels["parts"][0].as_py()) > 1:
        # Individually serialised windows share no words, so fewer of them fit in a task.
        partition_keys = (hashes[~is_duplicate] % (n_parts * ceil(window / 3))).astype(
            np.int64
        )
        remaining = _SuperKmers(
            words,
            window_offsets[~is_duplicate],
            window_positions[~is_duplicate],
            partition_keys,
        )
        partition_keys, payloads = _serialise_super_kmers(remaining, window, codebook)
        bucket = np.full(len(partition_keys), parcels["bucket"][0].as_py())
        yield {"bucket": bucket, "part": partition_keys} | payloads


def _mark_duplicate_windows(
    codes: np.ndarray,
    window_offsets: np.ndarray,
    hashes: np.ndarray,
    places: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a boolean mask of the windows that duplicate an earlier window.

    Sorting by hash and position puts the earliest window for each hash first, and the others are
    compared with it word by word. Mismatches are hash collisions and go to the next iteration.
    """
    hash_order = np.argsort(hashes)
    is_new_hash = mark_run_starts(hashes[hash_order])
    pending = hash_order[~(is_new_hash & np.roll(is_new_hash, -1))]
    doc_ids = places["doc_id"]
    starts = places["start"]
    pending = pending[np.lexsort((starts[pending], doc_ids[pending], hashes[pending]))]

    is_duplicate = np.zeros(len(hashes), bool)
    while len(pending):
        is_earliest = mark_run_starts(hashes[pending])
        earliest = pending[is_earliest][np.cumsum(is_earliest) - 1]
        left = window_offsets[pending]
        right = window_offsets[earliest]
        is_equal = np.ones(len(pending), bool)
        for offset in range(window):
            is_equal &= codes[offset:][left] == codes[offset:][right]
        is_later = (doc_ids[pending] != doc_ids[earliest]) | (
            starts[pending] != starts[earliest]
        )
        is_duplicate[pending[is_equal & is_later]] = True
        pending = pending[~is_equal]
    return is_duplicate


def _merge_windows_into_spans(places: np.ndarray, window: int) -> dict:
    """Merge consecutive windows from the same document into word spans."""
    run_keys = places["start"] - np.arange(len(places))
    run_starts = np.flatnonzero(
        mark_run_starts(places["doc_id"], places["text_hash"], run_keys)
    )
    spans = {name: places[name][run_starts] for name in (*DOC_KEY, "start")}
    return spans | {
        "end": spans["start"] + np.diff(run_starts, append=len(places)) + window - 1
    }
