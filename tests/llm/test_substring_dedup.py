"""Test substring deduplication against a Python reference."""

import random
import re
from unittest.mock import Mock

import numpy as np
import pytest

from auditframe.llm import substring_dedup
from auditframe.llm.substring_dedup import dedup_substrings
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    make_prose,
    windows,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, rows_of


def reference_substring_dedup(rows, width: int) -> list[tuple]:
    earliest = {}
    for doc_id, text in rows:
        for start, window in enumerate(
            windows(words(text), width) if doc_id is not None else []
        ):
            earliest[window] = min(
                earliest.get(window, (doc_id, start)), (doc_id, start)
            )
    results = []
    for doc_id, text in rows:
        removed = {
            start + offset
            for start, window in enumerate(windows(words(text), width))
            if doc_id is not None and earliest[window] < (doc_id, start)
            for offset in range(width)
        }
        remaining_words = [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]
        results.append((doc_id, remaining_words, len(removed), sorted(removed)))
    return sort_rows(results)


def outcome(result) -> list[tuple]:
    return sort_rows(
        (doc_id, words(text), count, [pos for span in spans for pos in range(*span)])
        for doc_id, text, count, spans in rows_of(
            result, "doc_id", "text", "n_removed", "removed_spans"
        )
    )


def test_keeps_only_first_occurrence(odd_docs, odd_rows):
    result = dedup_substrings(
        with_conflicting_columns(odd_docs, "spans", "bucket", "n_removed")
    )
    assert outcome(result) == reference_substring_dedup(odd_rows, 20)
    assert preserves_conflicting_columns(result, "spans", "bucket")


@pytest.mark.parametrize("width, minimiser", [(6, 2), (1, 1)])
def test_splitting_oversized_buckets_preserves_results(spark, width, minimiser):
    rng = random.Random(1)
    phrase = "all work and no play"
    rows = [
        (n, f"{make_prose(n % 70, 8)} {phrase} {make_prose(-n, 3)}") for n in range(200)
    ]
    rows += [(200 + n, " ".join(rng.choices("ab", k=60))) for n in range(30)]
    rows += [(300 + n, "la " * 80) for n in range(30)]
    rng.shuffle(rows)
    result = dedup_substrings(
        documents(spark, rows), width, minimiser, bucket_windows=200
    )
    assert outcome(result) == reference_substring_dedup(rows, width)


def test_shuffled_input_is_written_to_files_before_chunking(spark, monkeypatch):
    map_chunks_spy = Mock(wraps=substring_dedup.map_chunks)
    monkeypatch.setattr(substring_dedup, "map_chunks", map_chunks_spy)
    rows = [(n, f"{make_prose(0, 30)} {make_prose(n, 5)}") for n in range(60)]
    result = dedup_substrings(
        documents(spark, rows).repartition(4, "text"), bucket_windows=100
    )
    assert outcome(result) == reference_substring_dedup(rows, 20)
    assert map_chunks_spy.called and all(
        call.args[0].inputFiles() for call in map_chunks_spy.call_args_list
    )


def test_shuffle_partition_count_scales_with_corpus_size(spark, monkeypatch):
    write_spy = Mock(wraps=substring_dedup.write_through)
    monkeypatch.setattr(substring_dedup, "write_through", write_spy)

    def count_partitions(n_docs: int) -> int:
        docs = documents(spark, [(n, make_prose(n, 40)) for n in range(n_docs)])
        substring_dedup.find_repeated_spans(
            docs, window=20, minimiser=3, bucket_windows=100
        )
        plan = (
            write_spy.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
        )
        [count] = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
        return int(count)

    base_size = 8 * spark.sparkContext.defaultParallelism
    assert count_partitions(3 * base_size) > 2 * count_partitions(base_size)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "b c d"), (2, "\t a\n\nb c\nd  e\r\nf "), (3, " b c d "), (4, None)]
    result = dedup_substrings(documents(spark, rows), window=3)
    assert rows_of(result, "doc_id", "text") == [
        rows[0],
        (2, "\t a\n\ne\r\nf "),
        (3, " "),
        rows[3],
    ]


def test_hash_collisions_are_not_marked_as_duplicates():
    codes = np.array([1, 2, 1, 3, 1, 2, 1, 3, 4, 4])
    positions = np.zeros(5, substring_dedup._POSITION_DTYPE)
    positions["doc_id"] = [5, 4, 3, 6, 7]
    is_duplicate = substring_dedup._mark_duplicate_windows(
        codes, np.arange(0, 10, 2), np.zeros(5), positions, 2
    )
    assert is_duplicate.tolist() == [True, False, False, True, False]


def test_input_without_a_full_window_is_unchanged(spark, no_docs):
    assert outcome(dedup_substrings(no_docs)) == []
    short_docs = documents(spark, [(1, "a b"), (2, "a b"), (3, None)])
    assert rows_of(dedup_substrings(short_docs), "doc_id", "text") == rows_of(
        short_docs
    )
