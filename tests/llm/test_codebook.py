"""Round-trip tests for codebook word encoding."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from auditframe.llm.chunks import Words, lengths_to_offsets
from auditframe.llm.codebook import (
    Codebook,
    decompress_blocks,
    count_frequent_words,
    compress_blocks,
)
from tests.llm.corpus import words


def round_trip(codebook: Codebook, texts: list[str]) -> list[list[str]]:
    original = Words.of(pa.array(texts, pa.string()))
    packed = codebook.pack(
        original.vocabulary, original.codes, lengths_to_offsets(original.counts)
    )
    unpacked = codebook.unpack(pa.table(packed))
    assert len(unpacked.vocabulary.unique()) == len(unpacked.vocabulary)
    codes_per_text = np.split(unpacked.codes, lengths_to_offsets(unpacked.counts)[1:-1])
    return [unpacked.vocabulary.take(codes).to_pylist() for codes in codes_per_text]


@settings(deadline=None)
@given(
    st.lists(st.text("aé\x00 \n"), min_size=1),
    st.sets(st.sampled_from(["a", "é", "aa", "z"])),
)
def test_words_round_trip_with_any_codebook(texts, common_words):
    codebook = Codebook(pa.array(sorted(common_words), pa.string()))
    assert round_trip(codebook, texts) == [words(text) for text in texts]


def test_large_vocabulary_assigns_codes_only_to_most_frequent_words(spark):
    counts_df = spark.range(1, 100_000).selectExpr(
        "string(id) AS word", "1000000 DIV id AS count"
    )
    codebook = Codebook.of(counts_df)
    size = len(codebook.common)
    assert 2**15 < size < 2**16
    assert sorted(map(int, codebook.common.to_pylist())) == list(range(1, size + 1))
    all_words = [str(n) for n in range(100_000)]
    assert round_trip(codebook, [" ".join(all_words)]) == [all_words]


@given(st.binary())
def test_compression_shrinks_repetitive_data_and_adds_at_most_one_byte(block):
    blocks = [block, b"(" + block * 100 + bytes(100)]
    compressed_short, compressed_long = compress_blocks(blocks)
    assert len(compressed_short) <= len(block) + 1 and len(compressed_long) < len(
        blocks[1]
    )
    assert (
        decompress_blocks(pa.chunked_array([[compressed_short, compressed_long]]))
        == blocks
    )


def test_frequent_words_exclude_singletons_and_overlong_words():
    frequent_words, counts = count_frequent_words(
        Words.of(pa.array(["to be or to", f"{'x' * 33} " * 2]))
    )
    assert (frequent_words.to_pylist(), counts.tolist()) == (["to"], [2])
