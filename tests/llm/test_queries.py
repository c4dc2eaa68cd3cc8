"""Test the built-in corpus queries on realistic tables."""

import hashlib
import random
import zlib
from statistics import fmean

import pytest

from auditframe.llm import queries
from auditframe.llm.chat import assemble_chats
from auditframe.specs import sql_of
from tests.draws import group_by
from tests.llm.test_licenses import CASES, reference_license_scan
from tests.llm.test_quality_rules import counted
from tests.llm.test_token_counts import SENTENCEPIECE_MODEL, load_reference_encoder
from tests.llm.test_warc import PAGES_SCHEMA
from tests.support import assert_matches_sql, connect_duckdb, create_df, rows_of

DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, quality int"


@pytest.mark.parametrize(
    "query",
    [
        queries.shared_line_removal,
        queries.repeated_passage_removal,
        queries.near_duplicate_groups,
        queries.benchmark_overlap,
    ],
)
def test_query_matches_reference_sql(spark, realistic, query):
    assert_matches_sql(query(spark, realistic), sql_of(query), realistic)


def test_quality_verdicts_match_reference_counts_and_labels(spark, realistic):
    texts = dict(
        connect_duckdb(realistic).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    labels = dict(
        connect_duckdb(realistic).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    rows = queries.quality_verdicts(spark, realistic).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        n: counted(t) for n, t in texts.items()
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert fmean(row.kept == labels[row.doc_id] for row in eval_rows) > 0.99


def test_quality_scores_predict_held_out_labels(spark, realistic):
    labels = dict(
        connect_duckdb(realistic).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    rows = queries.quality_scores(spark, realistic).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    held_out = group_by(
        (row for row in rows if row.held_out), lambda row: labels.get(row.doc_id)
    )
    assert all(
        fmean(row.predicted == label for row in held_out[label]) > 0.9
        for label in (0, 1)
    )


def write_input_tables(spark, data_dir, **tables: tuple[str, list]) -> str:
    for name, (schema, rows) in tables.items():
        create_df(spark, schema, rows).coalesce(3).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("flaw", ["shuffled", "spam"])
def test_quality_scores_are_sensitive_to_vocabulary_and_word_order(
    spark, realistic, tmp_path, flaw
):
    def corrupt_text(text: str) -> str:
        # The spam vocabulary is synthetic.
        tokens = text.split(" ")
        spam = "casino bonus cheap winner click free loans".split()
        if flaw == "shuffled":
            return " ".join(rng.sample(tokens, len(tokens)))
        return " ".join(
            rng.choice(spam) if rng.random() < 0.1 else word for word in tokens
        )

    rng = random.Random(2)
    texts = dict(
        connect_duckdb(realistic).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    labels = dict(
        connect_duckdb(realistic)
        .sql("SELECT doc_id, quality FROM labels ORDER BY 1")
        .fetchall()
    )
    corrupted = {
        n + 10**7: corrupt_text(texts[n]) for n, label in labels.items() if label
    }
    labels |= dict.fromkeys(corrupted, 0)
    tables = {
        "documents": (DOCS, (texts | corrupted).items()),
        "labels": (LABELS, labels.items()),
    }
    rows = queries.quality_scores(
        spark, write_input_tables(spark, tmp_path, **tables)
    ).collect()
    held_out = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert fmean(held_out[n] for n in held_out if labels.get(n)) >= 0.9
    assert fmean(not held_out[n] for n in held_out if n in corrupted) >= 0.9


def test_held_out_labels_do_not_leak_into_scores(spark, realistic, tmp_path):
    texts = (
        connect_duckdb(realistic).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    labels = (
        connect_duckdb(realistic).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    flipped = [(n, label ^ (zlib.crc32(b"%d" % n) % 5 == 0)) for n, label in labels]
    data_dir = write_input_tables(
        spark, tmp_path, documents=(DOCS, texts), labels=(LABELS, flipped)
    )
    before, after = (
        rows_of(queries.quality_scores(spark, path)) for path in (realistic, data_dir)
    )
    assert before == after and flipped != labels


def test_source_mix_is_deterministic_and_close_to_targets(spark, realistic):
    rows = queries.source_mix(spark, realistic).collect()
    assert rows_of(queries.source_mix(spark, realistic)) == sorted(map(tuple, rows))
    sources = group_by(rows, lambda row: row.source).values()
    assert sum(docs[0].target for docs in sources) == pytest.approx(
        sum(row.size for row in rows)
    )
    for docs in sources:
        deviation = abs(sum(row.taken for row in docs) - docs[0].target)
        assert deviation <= max(row.size for row in docs) / 2


def test_every_page_is_archived_once_and_indexed(spark, realistic, tmp_path):
    pages = (
        connect_duckdb(realistic).sql("SELECT page_id, url, html FROM pages").fetchall()
    )
    pages += [
        (n + offset, url, html)
        for n, url, html in pages[::5]
        for offset in (-9999, 9999)
    ]
    pages += [(20_000 + n, None, [None, "x" * 99, "x" * 100][n % 3]) for n in range(9)]
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *record_fields)
        )
    rows = rows_of(
        queries.archived_pages(
            spark, write_input_tables(spark, tmp_path, pages=(PAGES_SCHEMA, pages))
        )
    )
    assert [row[:5] for row in rows] == expected
    assert sorted(row[-2] for row in rows) == list(range(1, len(pages) + 1))


def test_full_text_license_detection_matches_reference(spark, realistic, tmp_path):
    rows = (
        connect_duckdb(realistic).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    rows += enumerate(CASES, 10**6)
    result = queries.document_licenses(
        spark, write_input_tables(spark, tmp_path, documents=(DOCS, rows))
    )
    assert rows_of(result) == reference_license_scan(rows)


def test_license_notice_detection_matches_regex_search(spark, realistic):
    expected_ids = connect_duckdb(realistic).sql(r"""SELECT doc_id FROM documents
            WHERE regexp_matches(text, '(?im)^[a-z ]*(licensed|released) under .*(License|\d)\.$')
        """)
    result = queries.document_licenses(spark, realistic).filter("size(licenses) > 0")
    assert rows_of(result, "doc_id") == sorted(expected_ids.fetchall()) != []


def test_every_logged_conversation_is_a_prefix_of_a_training_chat(spark, realistic):
    logged_chats = connect_duckdb(realistic).sql(
        """SELECT string_agg('<|im_start|>' || role || chr(10) || text || '<|im_end|>' || chr(10),
                             '' ORDER BY turn)
           FROM conversations GROUP BY conv_id"""
    )
    texts = {text for (text,) in logged_chats.fetchall()}
    maximal = [
        (text,) for text in texts if sum(other.startswith(text) for other in texts) == 1
    ]
    result = assemble_chats(queries.training_chats(spark, realistic))
    assert rows_of(result, "text") == sorted(maximal)


def test_token_counts_match_reference_tokenizer(spark, realistic):
    texts = (
        connect_duckdb(realistic)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    encode = load_reference_encoder(SENTENCEPIECE_MODEL)
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]
    expected = [(*row, row[2] > 4096) for row in counts]
    assert rows_of(queries.document_token_counts(spark, realistic)) == expected
    assert {row[3] for row in expected} == {True, False}
