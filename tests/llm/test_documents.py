"""Tests that results are joined to the right documents without shuffling unmatched documents."""

import pytest
from pyspark.sql.functions import col, randn

from auditframe.llm import bloom
from auditframe.llm.documents import (
    doc_key_columns,
    ensure_deterministic,
    with_doc_results,
)
from tests.llm.corpus import documents, make_prose
from tests.support import rows_of, measure_shuffle_bytes


def with_every_tenth_marked(docs):
    marks_df = docs.filter("doc_id % 10 = 0").select(
        *doc_key_columns(), (-col("doc_id")).alias("mark")
    )
    return with_doc_results(docs, marks_df, lambda result: {"mark": result["mark"]})


@pytest.mark.parametrize("block_bits", [20, 1])
def test_joins_results_on_int_ids_regardless_of_filter_saturation(
    spark, monkeypatch, block_bits
):
    monkeypatch.setattr(bloom, "_BLOCK_BITS", block_bits)
    docs = spark.range(2000).selectExpr("int(id) AS doc_id", "string(id) AS text")
    expected = [(n, str(n), None if n % 10 else -n) for n in range(2000)]
    assert rows_of(with_every_tenth_marked(docs)) == expected


def test_unmatched_documents_are_not_shuffled(spark):
    rows = [(n, make_prose(n, 500)) for n in range(200)]
    shuffle_bytes = measure_shuffle_bytes(
        with_every_tenth_marked(documents(spark, rows))
    )
    assert 0 < shuffle_bytes < 0.2 * sum(len(text) for _, text in rows)


def test_materializes_only_inputs_with_nondeterministic_order(spark, tmp_path):
    documents(spark, [(n, make_prose(n, 5)) for n in range(20)]).write.parquet(
        str(tmp_path / "docs")
    )
    scanned_df = (
        spark.read.parquet(str(tmp_path / "docs")).filter("doc_id > 3").select("text")
    )
    assert ensure_deterministic(scanned_df) is scanned_df
    for nondeterministic_df in (
        scanned_df.repartition(2, "text"),
        scanned_df.filter(randn() < 100),
    ):
        result = ensure_deterministic(nondeterministic_df)
        assert set(result.inputFiles()).isdisjoint(scanned_df.inputFiles())
        assert ensure_deterministic(result) is result and rows_of(result) == rows_of(
            scanned_df
        )
