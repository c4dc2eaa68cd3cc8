"""Vectorized batch processing of tokenized text within a Spark task, using Arrow and NumPy."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text that a task processes per chunk. Working memory is roughly 20x this size.
CHUNK_BYTES = 6 << 20

# Number of values per row when shuffling a task's partial sums.
_STRIPE = 64

# SplitMix64 generator constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def as_arrow_schema(columns: StructType | str) -> pa.Schema:
    """Convert a Spark schema or a DDL string such as ``'a int, b string'`` to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(columns) if isinstance(columns, str) else columns
    )


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Mapping],
    columns: StructType | str,
    row_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map ``function`` over :func:`iter_chunks`; it must return ``columns`` as named arrays."""
    schema = as_arrow_schema(columns)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, row_bytes, chunk_bytes):
            yield pa.RecordBatch.from_pydict(function(chunk), schema)

    return rows.mapInArrow(map_partition, columns)


def map_groups(
    groups: GroupedData,
    function: Callable[[pa.Table], Iterable[Mapping]],
    columns: StructType | str,
) -> DataFrame:
    """Apply ``function`` to groups of bounded size, filling omitted ``columns`` with nulls."""
    schema = as_arrow_schema(columns)

    def fill_missing_columns(arrays: Mapping) -> pa.Table:
        nulls = pa.nulls(max(map(len, arrays.values())))
        return pa.table(
            {name: arrays.get(name, nulls) for name in schema.names}, schema
        )

    def map_group(group: pa.Table) -> pa.Table:
        return pa.concat_tables(map(fill_missing_columns, function(group)))

    return groups.applyInArrow(map_group, columns)


def sum_over_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum the ``size``-element arrays ``function`` returns per batch; collect only the total."""
    n_stripes = ceil(size / _STRIPE)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_stripes * _STRIPE)
        for batch in batches:
            total[:size] += function(batch).ravel()
        terms = matrix_to_lists(total.reshape(n_stripes, _STRIPE))
        yield pa.record_batch({"stripe": np.arange(n_stripes), "terms": terms})

    sum_expr = expr(
        f"array({', '.join(f'sum(terms[{n}])' for n in range(_STRIPE))}) AS terms"
    )
    partial_sums = rows.mapInArrow(sum_partition, "stripe bigint, terms array<double>")
    sums = partial_sums.groupBy("stripe").agg(sum_expr).toArrow()
    total = np.zeros((n_stripes, _STRIPE))
    total[sums["stripe"].to_numpy()] = lists_to_matrix(
        sums["terms"].combine_chunks(), _STRIPE
    )
    return total.ravel()[:size]


def lists_to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Convert Arrow lists of length ``width`` to a float64 matrix with one row per list."""
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    row_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows, sizing rows as string bytes plus ``row_bytes``."""
    for batch in batches:
        sizes = np.full(batch.num_rows, row_bytes, np.int64)
        for column in batch.columns:
            if pa.types.is_string(column.type):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(mark_run_starts(np.cumsum(sizes) // chunk_bytes))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(_SPLITMIX_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(_SPLITMIX_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes."""
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined *= np.uint64(GOLDEN_GAMMA)
        combined += hashes[offset : offset + len(combined)]
    return mixed(combined)


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, concatenated in input order."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes and their count per text.

        A shingle is ``width`` consecutive words, or the whole text if it has fewer words.
        """
        # Zero-pad each text to at least the shingle width.
        offsets = lengths_to_offsets(np.maximum(self.counts, width))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], self.counts)] = self.hashes()
        counts = np.maximum(self.counts - width + 1, self.counts > 0)
        shingles = hash_ngrams(padded, width)[concat_ranges(offsets[:-1], counts)]
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        text_indices = np.repeat(np.arange(len(counts)), counts)
        is_first = mark_run_starts(text_indices, shingles)
        return shingles[is_first], np.bincount(
            text_indices[is_first], minlength=len(counts)
        )
