"""Text feature extraction using hashed n-grams of words and word shapes.

A word's *term* is the lowercased word without leading or trailing punctuation. Its *shape* captures
the casing and punctuation instead: ``Hello,`` has the shape ``Aa,``. Terms represent the content,
while shape sequences indicate sentence structure. Length and repetition metrics are also included.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from auditframe.llm.chunks import (
    Words,
    lengths_to_offsets,
    hash_ngrams,
    mixed,
    concat_ranges,
    mark_run_starts,
)

# These metrics occupy the first feature columns; n-grams are hashed into the remaining columns.
METRIC_NAMES = (
    "words",
    "word_length",
    "line_length",
    "repeated_words",
    "repeated_triples",
)
NUM_FEATURES = 1 << 22

_NGRAM_SIZES = (1, 2)
_WORD_SHAPE_PATTERNS = {
    r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix with ``columns`` and ``values`` in row order. No row is empty."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseRows(
            self.columns[indices], self.values[indices], self.lengths[rows]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.add.reduceat(
            self.values * weights[self.columns], lengths_to_offsets(self.lengths)[:-1]
        )

    def total(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector of length ``n_columns``."""
        return np.bincount(
            self.columns, self.values * np.repeat(row_weights, self.lengths), n_columns
        )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract features from each full text. An n-gram's value is ``sqrt(count / word count)``."""
    words = Words.of(texts)
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    terms = pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))

    row_offsets = np.arange(len(texts)) * NUM_FEATURES
    starts = lengths_to_offsets(words.counts)[:-1]
    flat_indices = [np.add.outer(row_offsets, np.arange(len(METRIC_NAMES))).ravel()]
    for seed, encoded in enumerate(map(pc.dictionary_encode, (terms, shapes))):
        codes = encoded.indices.to_numpy()[words.codes]
        hashes = mixed(
            Words(encoded.dictionary, codes, words.counts).hashes() + np.uint64(seed)
        )
        for width in _NGRAM_SIZES:
            counts = np.maximum(words.counts - width + 1, 0)
            bins = hash_ngrams(hashes, width)[concat_ranges(starts, counts)] % (
                NUM_FEATURES - len(METRIC_NAMES)
            )
            flat_indices.append(
                np.repeat(row_offsets + len(METRIC_NAMES), counts)
                + bins.astype(np.int64)
            )
    flat_indices = np.sort(np.concatenate(flat_indices))
    run_starts = np.flatnonzero(mark_run_starts(flat_indices))
    rows, columns = np.divmod(flat_indices[run_starts], NUM_FEATURES)

    values = np.sqrt(
        np.diff(run_starts, append=len(flat_indices))
        / np.maximum(words.counts, 1)[rows]
    )
    values[columns < len(METRIC_NAMES)] = _compute_text_metrics(texts, words).ravel()
    return SparseRows(
        columns.astype(np.int32), values.astype(np.float32), np.bincount(rows)
    )


def _compute_text_metrics(texts: pa.Array, words: Words) -> np.ndarray:
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(pc.utf8_length(texts).to_numpy(), 1)
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    repeat_ratios = [
        1 - words.shingle_sets(1)[1] / n_words,
        1 - words.shingle_sets(3)[1] / np.maximum(n_words - 2, 1),
    ]
    return np.column_stack(
        [*np.log([n_words, n_chars / n_words, n_words / n_lines]), *repeat_ratios]
    )
