"""Tests for benchmark decontamination against a brute-force n-gram search in pure Python."""

import random
import re
from collections import defaultdict
from operator import eq

import pytest

from auditframe.llm import bloom
from auditframe.llm.decontamination import drop_contaminated, find_contamination
from auditframe.operators import joins
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    lower_ascii,
    make_prose,
    windows,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, rows_of

ITEM_SCHEMA = "item_id bigint, text string"
COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_decontamination(rows, items) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(tokenize(text), min(len(tokenize(text)), 13) or 1):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(windows(tokens, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(matched_ids),
                is_contaminated,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("broadcast_limit", [10**6, 0])
def test_finds_all_benchmark_ngram_occurrences(
    spark, odd_rows, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    question = make_prose("question", 13)
    items = [
        (1, make_prose("passage", 40).replace("the", "THE,")),
        (1, make_prose("passage", 40)),
        (10, make_prose("passage", 14)),
        (2, question),
        (3, "One!"),
        (4, "silly-walks"),
        (5, "again " * 20),
        (6, "étude of the ministry of"),
        (None, make_prose(6, 15)),
        (7, None),
        (8, "?!"),
    ]
    rows = odd_rows + [
        (20, question),
        (21, " ".join(tokenize(question)[:12])),
        (22, " ".join(tokenize(question)[1:] + ["tail"])),
        (23, f"{make_prose(23, 247)} {question}"),
        (24, f"{question} {make_prose(24, 248)}"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "words", "n_hit")
    actual = rows_of(
        find_contamination(
            docs, with_conflicting_columns(create_df(spark, ITEM_SCHEMA, items))
        ),
        *COLUMNS,
    )
    assert actual == reference_decontamination(rows, items)
    assert [row[0] for row in actual if row[-1] and row[0] in range(20, 25)] == [20, 23]


def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_BLOCK_BITS", 1)
    items = [(n, make_prose(f"item {n}", 20)) for n in range(150)]
    rows = [
        (n, f"{make_prose(n, 30)} {make_prose(f'item {n}', 10 + n % 8)}")
        for n in range(300)
    ]
    result = find_contamination(
        documents(spark, rows), create_df(spark, ITEM_SCHEMA, items)
    )
    assert rows_of(result, *COLUMNS) == reference_decontamination(rows, items)


def test_lower_containment_threshold_matches_edited_ngrams(spark):
    question = tokenize(make_prose("question", 13))
    edits = {0: [], 1: [0], 2: [6], 3: [3, 9]}
    rows = [
        (
            n,
            " ".join(
                "other" if i in edited_positions else word
                for i, word in enumerate(question)
            ),
        )
        for n, edited_positions in edits.items()
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = create_df(spark, ITEM_SCHEMA, [(1, rows[0][1])])
    clean_df = drop_contaminated(docs, benchmark, containment=0.6)
    assert rows_of(clean_df, "doc_id") == [(3,)] and preserves_conflicting_columns(
        clean_df
    )


def test_long_text_with_small_vocabulary_is_fully_searched(spark):
    def make_digit_text(n_words: int) -> str:
        return " ".join(rng.choices("0123", k=n_words))

    # Every window of the text shares its rarest shingle with hundreds of benchmark windows.
    rng = random.Random(1)
    items = [(n, make_digit_text(100)) for n in range(1000)]
    rows = [(1, make_digit_text(200_000)), (2, make_digit_text(20_000))]
    docs = documents(spark, rows)
    benchmark = create_df(spark, ITEM_SCHEMA, items)
    actual = rows_of(find_contamination(docs, benchmark), *COLUMNS)
    assert actual == reference_decontamination(rows, items) and all(
        row[2] > 100 for row in actual
    )


@pytest.mark.parametrize("needed", [5, 8])
def test_finds_all_windows_with_enough_aligned_shingles(spark, needed):
    rng = random.Random(needed)
    tokens = rng.choices("abc", k=3000)
    items = [rng.choices("abc", k=13) for _ in range(150)]
    shingles = windows(tokens, 4)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_shingles in enumerate(windows(item, 4) for item in items):
        for start, window in enumerate(windows(shingles, 10)):
            if sum(map(eq, window, item_shingles)) >= needed:
                hit_positions.update(range(start, start + 13))
                matched_ids.add(item_id)

    docs = documents(spark, [(1, " ".join(tokens))])
    benchmark = create_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    [actual] = find_contamination(docs, benchmark, containment=needed / 10).collect()
    assert (
        {n for span in actual.hit_spans for n in range(*span)} == hit_positions != set()
    )
    assert actual.item_ids == sorted(matched_ids)


def test_empty_inputs_return_no_hits(spark, no_docs):
    docs = documents(spark, [(1, "a b")])
    benchmark = create_df(spark, ITEM_SCHEMA, [(1, "a b")])
    assert rows_of(find_contamination(docs, benchmark.limit(0)), *COLUMNS) == [
        (1, 2, 0, [], False)
    ]
    assert rows_of(find_contamination(no_docs, benchmark), *COLUMNS) == []
