"""Test near-duplicate groups against a brute-force reference, and check sketch accuracy."""

import logging
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from auditframe.llm import near_dedup
from auditframe.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from auditframe.llm.sketches import (
    split_shingle_sets,
    shingle_sets,
    compute_similarity_sketches,
    find_spanning_edges,
)
from auditframe.operators import joins
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    mutate_text,
    lower_ascii,
    make_prose,
    make_templated_texts,
    windows,
    with_conflicting_columns,
    words,
)
from tests.support import sort_rows, rows_of

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def reference_near_duplicates(rows, width: int) -> list[tuple]:
    texts = [words(lower_ascii(text)) for _, text in rows]
    sets = [
        set(windows(text, min(width, len(text)))) if text else set() for text in texts
    ]
    inverted_index = defaultdict(list)
    overlaps = np.zeros((len(rows), len(rows)), np.int32)
    for n, (doc_id, _) in enumerate(rows):
        for shingle in sets[n] if doc_id is not None else ():
            inverted_index[shingle].append(n)
    for members, shingles in Counter(map(tuple, inverted_index.values())).items():
        overlaps[np.ix_(members, members)] += shingles
    sizes = np.array([max(len(shingles), 1) for shingles in sets])
    edges = np.argwhere(
        np.triu(9 * overlaps >= 4 * np.add.outer(sizes, sizes), 1)
    ).tolist()
    labels = [doc_id for doc_id, _ in rows]
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return sort_rows(
        (doc_id, len(shingles), label, doc_id == label)
        for (doc_id, _), shingles, label in zip(rows, sets, labels)
    )


@pytest.mark.parametrize("width", [2, 5])
def test_edge_case_groups_match_brute_force(odd_docs, odd_rows, width):
    result = find_near_duplicates(
        with_conflicting_columns(odd_docs, "node", "kept"), width
    )
    assert rows_of(result, *COLUMNS) == reference_near_duplicates(odd_rows, width)


@pytest.mark.parametrize("tile_bytes", [1 << 24, 40_000])
def test_links_clusters_chains_and_pairs_at_threshold(spark, monkeypatch, tile_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    original = make_prose("family", 150)
    texts = [mutate_text(original, n, n % 19) for n in range(300)]
    # These cluster outliers are similar only to each other, so they match no bucket leader.
    outliers = [mutate_text(original, -n, 16) for n in range(1, 30)]
    texts += outliers + [mutate_text(text, text, 8) for text in outliers]
    texts.append(make_prose("chain", 100))
    for step in range(25):
        texts.append(mutate_text(texts[-1], step, 4))
    tokens = [f"w{n}" for n in range(101)]
    texts += [" ".join(part) for part in (tokens, tokens[:81], tokens[21:])]

    rows = [(n * 7919 % 1009, text) for n, text in enumerate(texts)]
    expected = reference_near_duplicates(rows, 2)
    result = find_near_duplicates(documents(spark, rows), 2, tile_bytes=tile_bytes)
    assert rows_of(result, *COLUMNS) == expected
    full, at_threshold, below = (
        {row[0]: row[2] for row in expected}[n] for n, _ in rows[-3:]
    )
    assert full == at_threshold != below


def check_groups_and_get_metrics(
    spark, caplog, texts: list[str], tile_bytes: int
) -> list[int]:
    """Check the groups and return counts of distributed texts, screened pairs and verified pairs."""
    rows = list(enumerate(texts))
    with caplog.at_level(logging.INFO, near_dedup.__name__):
        result = find_near_duplicates(documents(spark, rows), 2, tile_bytes=tile_bytes)
    assert rows_of(result, *COLUMNS) == reference_near_duplicates(rows, 2)
    return np.sum([record.args for record in caplog.records], axis=0).tolist()


def test_low_cardinality_templates_are_searched_in_blocks(spark, caplog):
    distributed, _, verified = check_groups_and_get_metrics(
        spark, caplog, make_templated_texts(1600, 3), tile_bytes=2_000_000
    )
    assert distributed < 10 * 1600 and verified < 0.01 * 1600 * 1599 / 2


def test_high_cardinality_templates_are_split_by_second_banding_pass(spark, caplog):
    def replace_slots(page: str, source_page: str, n_slots: int) -> str:
        tokens = words(page)
        for slot in random.Random(page).sample(range(3, 280, 7), n_slots):
            tokens[slot] = words(source_page)[slot]
        return " ".join(tokens)

    # A pair meets the threshold with at most 16 changed slots. A page with no filled slots has only
    # the shared template text, and pages with few filled slots are connected through it.
    pages, template = make_templated_texts(2400, 30), make_prose("form", 300)
    pages += [replace_slots(pages[n], pages[-n], 16 + n % 2) for n in range(1, 300)]
    pages += [replace_slots(template, pages[n], n) for n in range(20)]
    distributed, screened, _ = check_groups_and_get_metrics(
        spark, caplog, pages, tile_bytes=150_000
    )
    assert distributed < 10 * len(pages) and screened < 0.1 * len(pages) ** 2 / 2


def test_verified_pair_ratio_decreases_with_cluster_size():
    ratios = []
    for size in (1600, 3200, 6400):
        sets = split_shingle_sets(
            *shingle_sets(pa.array(make_templated_texts(size, 3)), 2)
        )
        result = find_spanning_edges(sets, np.arange(size), Fraction(4, 5))
        ratios.append(result["verified"] / (size * (size - 1) / 2))
    assert 0.01 > ratios[0] > ratios[1] > ratios[2]


def test_drop_near_duplicates_keeps_smallest_id_and_preserves_columns(spark):
    text = make_prose(1, 200)
    rows = [(3, text), (2, mutate_text(text, 1, 1)), (5, text.replace("the", "THE"))]
    rows += [(4, None), (None, text)]
    deduped = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept")
    )
    assert rows_of(deduped, "doc_id") == [
        (None,),
        (2,),
        (4,),
    ] and preserves_conflicting_columns(deduped, "kept")


def test_empty_input_returns_no_rows(no_docs):
    assert rows_of(find_near_duplicates(no_docs), *COLUMNS) == []


@pytest.mark.parametrize("size", [3, 60, 3000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    n_bins = 240
    n_pairs = 300
    pools = rng.integers(0, 2**64, (n_pairs, 4 * size // 3), np.uint64)
    sets = np.stack([pools[:, :size], pools[:, -size:]], axis=1)
    sketches = compute_similarity_sketches(
        sets.ravel(), np.full(2 * n_pairs, size), n_bins
    )
    agreement = (sketches[::2] == sketches[1::2]).mean(axis=1)
    assert sketches.max() < np.iinfo(np.uint64).max
    assert agreement.mean() == pytest.approx(0.5, abs=0.01)
    assert agreement.std() <= 1.1 * np.sqrt(0.25 / n_bins)
