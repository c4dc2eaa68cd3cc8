"""Test each pipeline stage on synthetic cases and validate the final data mix."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from auditframe.llm.quality_rules import apply_quality_rules
from auditframe.sources.scratch import write_through
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    mutate_text,
    make_prose,
    with_conflicting_columns,
)
from tests.llm.test_near_dedup import reference_near_duplicates
from tests.support import create_df, rows_of

FOOTER = "Subscribe to the newsletter for more"
CONFLICTING_COLUMNS = ("kept", "n_words", "n_dropped", "rest")
MIX_COLUMNS = ("size", "source_size", "target", "copies", "copy")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_df = create_df(
        spark, "item_id bigint, text string", [(1, make_prose("question", 30))]
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def with_document_metadata(docs):
    source = when(col("doc_id") % 2 == 0, "even")
    length = F.length("text").cast("bigint")
    return docs.withColumns({"lang": lit("en"), "source": source, "n_chars": length})


def test_each_stage_removes_only_expected_documents(spark, tables):
    clean = {n: make_prose(n, 100) for n in range(40)} | {
        None: make_prose(None, 50),
        40: make_prose(40, 30_000),
    }
    low_quality = {50: None, 51: "", 52: "buy now " * 40}
    with_footer = {n: f"{make_prose(n, 60)}\n{FOOTER}" for n in (60, 61, 62)}
    fragments = {59: f"{make_prose(59, 16)}\n{FOOTER}"}
    near_duplicates = {70: mutate_text(clean[0], 1, 1), 71: mutate_text(clean[0], 2, 1)}
    contaminated = {80: f"{make_prose(80, 100)} {make_prose('question', 30)}"}
    rows = [
        *(
            clean
            | low_quality
            | with_footer
            | fragments
            | near_duplicates
            | contaminated
        ).items(),
        (3, clean[3]),
    ]
    docs = with_conflicting_columns(
        with_document_metadata(documents(spark, rows)),
        *CONFLICTING_COLUMNS,
        *MIX_COLUMNS,
    )

    *filters, (_, mix) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filters, [low_quality, fragments, near_duplicates, contaminated], strict=True
    ):
        before, docs = docs, write_through(stage(spark, docs, tables))
        assert docs.dtypes == before.dtypes and preserves_conflicting_columns(
            docs, *CONFLICTING_COLUMNS, *MIX_COLUMNS
        )
        assert rows_of(docs, "doc_id") == [
            n for n in rows_of(before, "doc_id") if n[0] not in removed
        ]
    assert rows_of(docs.filter(col("text").contains(FOOTER)), "doc_id") == [(62,)]
    assert docs.filter("n_chars <> length(text)").isEmpty()

    mixed = mix(spark, docs, tables)
    doc_rows = rows_of(mixed.filter("doc_id = 1"), "size", "copies", "copy")
    assert doc_rows == [
        (100, 3, n) for n in range(3)
    ] and preserves_conflicting_columns(mixed, *CONFLICTING_COLUMNS)
    assert dict(mixed.dtypes)["target"] == "double"
    copies = dict(rows_of(mixed.groupBy("doc_id").count()))
    assert (copies[1], copies[3], copies[None]) == (3, 6, 3)
    assert 0 < sum(copies.get(n, 0) for n in range(0, 40, 2)) < 20


@pytest.mark.parametrize("stages, shingle_words", [("STAGES", 5), ("STRICT_STAGES", 2)])
def test_final_mix_has_no_near_duplicates_or_low_quality_docs(
    spark, realistic, stages, shingle_words
):
    mix = corpus_pipeline.run(spark, realistic, getattr(corpus_pipeline, stages))
    mix = write_through(mix.filter("copy = 0").select("doc_id", "text"))
    assert apply_quality_rules(mix).filter("NOT kept").isEmpty() and mix.count() > 500
    assert all(
        kept for *_, kept in reference_near_duplicates(rows_of(mix), shingle_words)
    )


def test_empty_corpus_returns_empty_mix(spark, tables, no_docs):
    with_document_metadata(no_docs).write.parquet(f"{tables}/documents.parquet")
    assert corpus_pipeline.run(spark, tables).collect() == []
