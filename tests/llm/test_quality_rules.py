"""Test quality metrics against a Python reference, and each rule on low-quality text."""

import re
from collections import Counter

import pytest

from auditframe.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.corpus import (
    preserves_conflicting_columns,
    documents,
    make_prose,
    windows,
    with_conflicting_columns,
    words,
)
from tests.support import get_executed_plan, sort_rows, rows_of

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    window_counts = Counter(windows(tokens, 8))
    starts = [
        start
        for start, window in enumerate(windows(tokens, 8))
        if window_counts[window] > 1
    ]
    return (
        len(tokens),
        len("".join(tokens)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(8)}),
    )


def test_counts_match_reference_without_shuffle_or_python_udf(odd_docs, odd_rows):
    result = apply_quality_rules(
        with_conflicting_columns(odd_docs, "words", "kept", "N_WORDS")
    )
    expected = sort_rows((doc_id, *counted(text)) for doc_id, text in odd_rows)
    assert rows_of(result, "doc_id", *COUNT_COLUMNS) == expected
    assert preserves_conflicting_columns(result, "words")
    assert not re.search("Exchange|Python", get_executed_plan(result.filter("kept")))


def test_long_repetitive_text_is_counted_without_truncation(spark):
    text = make_prose(1, 100_000) + "\n" + make_prose(1, 50_000)
    assert rows_of(
        apply_quality_rules(documents(spark, [(1, text)])), *COUNT_COLUMNS
    ) == [counted(text)]


def test_low_quality_texts_fail_expected_rules_and_prose_passes(spark):
    # Synthetic text, deliberately corrupted to trigger each rule.
    text = make_prose(1, 120)
    lines = text.split("\n")
    texts_by_rule = {
        "too_short": make_prose(1, 19),
        "repetitive": f"{text} {text}",
        "odd_word_length": text.replace("o", "o" * 20),
        "many_symbols": text.replace("the", "the###"),
        "few_stop_words": " ".join(word for word in words(text) if len(word) > 3),
        "shouting": text.upper(),
        "few_letters": " ".join(f"{word} {n}" for n, word in enumerate(words(text))),
        "repeated_lines": text + "\nHome" * 9,
        "bullet_list": "\n".join(f" • {line}" for line in lines),
        "teasers": "\n".join(f"{line}...\r" for line in lines),
    }
    docs = documents(
        spark, enumerate([text, make_prose(1, 20), *texts_by_rule.values()])
    )
    results = rows_of(apply_quality_rules(docs), "doc_id", "failed_rules", "kept")
    assert results[:2] == [(0, [], True), (1, [], True)]
    assert all(
        name in failed and not kept
        for name, (_, failed, kept) in zip(texts_by_rule, results[2:])
    )


def test_custom_rule_threshold_is_inclusive(spark):
    rules = [Rule("markup", "n_symbols", "n_words", at_most=0.29)]
    rows = [(n, "# " * n + "a " * (100 - n)) for n in (29, 30)] + [(0, None)]
    result = apply_quality_rules(documents(spark, rows), rules)
    assert rows_of(result, "doc_id", "kept") == [(0, True), (29, True), (30, False)]
    assert "n_repeat_words" not in result.columns


def test_unknown_metric_raises_and_empty_input_returns_no_rows(no_docs):
    with pytest.raises(ValueError, match="n_jokes"):
        apply_quality_rules(no_docs, [Rule("dull", "n_jokes", at_least=1)])
    assert apply_quality_rules(no_docs).collect() == []
