"""Dictionary encoding of word sequences for shuffles, using two bytes per frequent word.

General-purpose compression needs kilobytes of input to be effective, but shuffle blocks shrink as
the bucket count grows. A codebook shared by all tasks compresses even short sequences.
Out-of-vocabulary (OOV) words are stored as literals, so codebook contents never affect results.
"""

from collections.abc import Iterable
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, log2

from auditframe.llm.chunks import Words

# Escape code for a word stored as a literal, and therefore also the maximum number of entries.
_LITERAL_CODE = 2**16 - 1
# Together with the entry limit, this caps a codebook at 2 MB.
_MAX_WORD_BYTES = 32
# Prefix for uncompressed blocks; no Zstandard frame starts with this byte.
_UNCOMPRESSED_MARKER = b"\0"


def compress_blocks(blocks: Iterable[bytes]) -> list[bytes]:
    """Compress each block unless that would increase its size, as it does for short blocks."""
    compress = zstandard.ZstdCompressor(level=3).compress
    return [
        min(_UNCOMPRESSED_MARKER + block, compress(block), key=len) for block in blocks
    ]


def decompress_blocks(blocks: pa.ChunkedArray) -> list[bytes]:
    """Decompress blocks produced by :func:`compress_blocks`."""
    decompress = zstandard.ZstdDecompressor().decompress
    return [
        block[1:] if block.startswith(_UNCOMPRESSED_MARKER) else decompress(block)
        for block in blocks.to_pylist()
    ]


def count_frequent_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Return a chunk's candidate codebook words and their frequencies."""
    counts = np.bincount(words.codes, minlength=len(words.vocabulary))
    is_candidate = (counts > 1) & (
        pc.binary_length(words.vocabulary).to_numpy() <= _MAX_WORD_BYTES
    )
    return words.vocabulary.filter(is_candidate), counts[is_candidate]


class Codebook(NamedTuple):
    """A dictionary of frequent words, each encoded by its index."""

    common: pa.Array

    @classmethod
    def of(cls, word_counts: DataFrame) -> "Codebook":
        """Select the most frequent distinct ``word`` values using a histogram of ``count``."""
        words = word_counts.select(floor(-4 * log2("count")).alias("rarity"), "word")
        histogram = sorted(words.groupBy("rarity").count().collect())
        running_totals = accumulate(size for _, size in histogram)
        top_bins = [
            rarity
            for (rarity, _), total in zip(histogram, running_totals)
            if total <= _LITERAL_CODE
        ]
        top_words = sorted(words.filter(col("rarity").isin(top_bins)).collect())
        return cls(pa.array([word for _, word in top_words], pa.string()))

    def pack(
        self, vocabulary: pa.Array, word_ids: np.ndarray, offsets: np.ndarray
    ) -> dict:
        """Encode each slice between consecutive ``offsets`` as ``codes`` and OOV ``spellings``."""
        vocab_codes = pc.index_in(vocabulary, self.common).fill_null(_LITERAL_CODE)
        codes = vocab_codes.to_numpy().astype("<u2")[word_ids]
        oov_indices = np.flatnonzero(codes == _LITERAL_CODE)
        literals = pa.ListArray.from_arrays(
            oov_indices.searchsorted(offsets), vocabulary.take(word_ids[oov_indices])
        )
        return {
            "codes": compress_blocks(
                codes[start:end].tobytes() for start, end in pairwise(offsets)
            ),
            "spellings": compress_blocks(
                pc.binary_join(literals, " ").view(pa.binary()).to_pylist()
            ),
        }

    def unpack(self, packed: pa.Table) -> Words:
        """Decode rows produced by :meth:`pack`, treating each row as one text."""
        row_codes = [
            np.frombuffer(row, "<u2") for row in decompress_blocks(packed["codes"])
        ]
        literals = pa.array(decompress_blocks(packed["spellings"]), pa.binary())
        codes = np.concatenate(row_codes, dtype=np.int32)
        oov_words = Words.of(literals.view(pa.string()))
        codes[codes == _LITERAL_CODE] = len(self.common) + oov_words.codes
        vocabulary = pa.concat_arrays([self.common, oov_words.vocabulary])
        return Words(vocabulary, codes, np.fromiter(map(len, row_codes), np.int64))
