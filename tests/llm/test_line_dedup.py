"""Tests for line deduplication against a Python reference, and for the incremental line index."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from auditframe.llm.line_dedup import (
    LineIndex,
    dedup_lines,
    drop_lines,
    extract_line_occurrences,
)
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, sort_rows, rows_of


def reference_line_dedup(rows, min_chars: int, min_documents: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(normalize(line)) >= min_chars:
                doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        doc_ids = doc_ids_by_line[normalize(line)]
        return doc_id is None or len(doc_ids) < min_documents or doc_id == max(doc_ids)

    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("min_chars, min_documents, batches", [(20, 3, 4), (3, 2, 1)])
def test_keeps_duplicate_lines_only_in_document_with_highest_id(
    odd_docs, odd_rows, min_chars, min_documents, batches
):
    docs = with_conflicting_columns(odd_docs, "line_hash", "batch", "n_lines")
    result = dedup_lines(docs, min_chars, min_documents, batches)
    expected = reference_line_dedup(odd_rows, min_chars, min_documents)
    assert rows_of(result, "doc_id", "text", "n_lines", "n_dropped") == expected
    assert sum(row[-1] for row in expected) > 5
    assert preserves_conflicting_columns(result, "line_hash", "batch")
    assert "Python" not in get_executed_plan(result)


def test_empty_input_returns_no_rows(no_docs):
    assert rows_of(dedup_lines(no_docs), "doc_id", "text", "n_lines", "n_dropped") == []


def test_batches_are_compacted_into_sorted_runs_and_can_be_replayed(spark, tmp_path):
    def add_batch(batch_id: int) -> list[tuple]:
        index = LineIndex(spark, str(tmp_path), buckets=2 + batch_id, fanout=2)
        batch = documents(
            spark, [(batch_id, "\n".join(f"line {n}" for n in range(3 * batch_id + 3)))]
        )
        return rows_of(
            drop_lines(batch, index.add(extract_line_occurrences(batch, 1), batch_id)),
            "text",
        )

    for batch_id in (0, 1, 2, 3, 4, 2):
        assert add_batch(batch_id) == [
            ("\n".join(f"line {3 * batch_id + n}" for n in range(3)),)
        ]
    with pytest.raises(ValueError, match="next batch is 5"):
        add_batch(7)

    runs = LineIndex(spark, str(tmp_path)).live_runs()
    assert runs == [(0, 4, 2), (4, 5, 2)]
    files = [file for run in runs for file in (tmp_path / run.name).glob("*.parquet")]
    hashes_per_file = [pq.read_table(file)["line_hash"].to_pylist() for file in files]
    assert all(hashes == sorted(hashes) for hashes in hashes_per_file)
    assert sum(map(len, hashes_per_file)) == len(set().union(*hashes_per_file)) == 15


def test_sort_merge_join_does_not_shuffle_existing_runs(spark, tmp_path, monkeypatch):
    index, plans = LineIndex(spark, str(tmp_path)), []
    occurrences_df = extract_line_occurrences(documents(spark, [(1, "a line")]), 1)
    index.add(occurrences_df, 0)
    original_write = index._write
    monkeypatch.setattr(
        index,
        "_write",
        lambda df, run: (plans.append(get_executed_plan(df)), original_write(df, run)),
    )
    index.add(
        extract_line_occurrences(
            documents(spark, [(2, "a line\nnew"), (3, "newer")]), 1
        ),
        1,
    )
    assert "SortMergeJoin" in plans[0] and "LeftAnti" in plans[0]
    assert plans[0].count("Exchange") == 1
