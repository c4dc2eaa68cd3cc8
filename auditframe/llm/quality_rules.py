"""Heuristic quality filtering: threshold rules compiled into a single projection."""

from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    right,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from auditframe.llm.expressions import (
    expand_struct_once,
    let,
    split_lines,
    or_empty,
    index_range,
    split_words,
)
from auditframe.llm.stop_words import STOP_WORDS

REPEAT_WINDOW = 8


class Rule(NamedTuple):
    """Inclusive bounds on a count, or on its ratio to the count named by ``per``.

    Texts with fewer than ``from_words`` words are exempt, as their ratios are too noisy.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


# The default stop words cover English, French, German and Spanish; override for other languages.
STANDARD_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repetitive", "n_repeat_words", "n_words", at_most=0.3),
    Rule("odd_word_length", "word_chars", "n_words", at_least=3, at_most=12),
    Rule("many_symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=0.02, from_words=50),
    Rule("shouting", "n_capital_words", "n_words", at_most=0.5),
    Rule("few_letters", "n_letterless_words", "n_words", at_most=0.4),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.4),
    Rule("bullet_list", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("teasers", "n_ellipsis_lines", "n_lines", at_most=0.3, from_words=50),
)


class _TextParts(NamedTuple):
    text: Column
    words: Column
    lines: Column
    stop_words: Sequence[str]


def _count_matches(items: Column, pattern: str) -> Column:
    return size(F.filter(items, lambda item: item.rlike(pattern)))


# Counts that rules can reference. Line counts exclude blank lines.
COUNT_EXPRESSIONS: dict[str, Callable[[_TextParts], Column]] = {
    "n_words": lambda p: size(p.words),
    "word_chars": lambda p: length(concat_ws("", p.words)),
    "n_symbols": lambda p: regexp_count(p.text, lit("[#*$%&|<>]")),
    "n_stop_words": lambda p: size(
        F.filter(p.words, lambda word: word.isin(*p.stop_words))
    ),
    "n_capital_words": lambda p: _count_matches(p.words, r"^\p{Lu}{2}\P{Ll}*+$"),
    "n_letterless_words": lambda p: _count_matches(p.words, r"^\P{L}*+$"),
    "n_repeat_words": lambda p: _count_repeated_words(p.words),
    "n_lines": lambda p: size(p.lines),
    "n_dup_lines": lambda p: size(p.lines) - size(array_distinct(p.lines)),
    "n_bullet_lines": lambda p: _count_matches(p.lines, r"^\s*+[-*•‣◦▪]\s"),
    "n_ellipsis_lines": lambda p: size(F.filter(p.lines, _ends_with_ellipsis)),
}


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: Column | str = "text",
) -> DataFrame:
    """Evaluate ``rules`` against each ``text``, without a shuffle and entirely in the JVM.

    Adds the :data:`COUNT_EXPRESSIONS` columns that the rules use, ``failed_rules`` (the names of
    violated rules) and ``kept`` (true if there are none). A null or empty text has counts of 0, and
    a 0/0 ratio passes any bound. Long texts are not truncated. Rows are evaluated independently, so
    ids and duplicates have no effect. Existing columns with an output name are replaced, and empty
    input returns no rows.
    """
    required = {"n_words"} | {
        name for rule in rules for name in (rule.count, rule.per) if name
    }
    if unknown := sorted(required - COUNT_EXPRESSIONS.keys()):
        raise ValueError(f"rules name unknown counts: {', '.join(unknown)}")
    names = [name for name in COUNT_EXPRESSIONS if name in required]

    def compute_counts(words: Column, lines: Column) -> Column:
        parts = _TextParts(or_empty(text), words, lines, stop_words)
        return struct(
            *(
                COUNT_EXPRESSIONS[name](parts).cast("bigint").alias(name)
                for name in names
            )
        )

    def evaluate_rules(counts: Column) -> Column:
        violations = array(
            *(when(_violates_rule(rule, counts), rule.name) for rule in rules)
        )
        failed_rules = array_compact(violations.cast("array<string>"))
        return struct(
            *(counts[name].alias(name) for name in names),
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )

    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(r"\S"))
    counts = let(
        split_words(text),
        lambda w: let(non_blank_lines, lambda lines: compute_counts(w, lines)),
    )
    return docs.drop(*names, "failed_rules", "kept").select(
        "*", expand_struct_once(let(counts, evaluate_rules))
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    """Check whether ``counts`` violate ``rule``, using integers to avoid rounding at the bounds."""

    def compare_to_bound(bound: float) -> Column:
        fraction = Fraction(str(bound)).limit_denominator(10**6)
        base = counts[rule.per] if rule.per else 1
        return counts[rule.count] * fraction.denominator - base * fraction.numerator

    too_low = (
        lit(False) if rule.at_least is None else compare_to_bound(rule.at_least) < 0
    )
    too_high = (
        lit(False) if rule.at_most is None else compare_to_bound(rule.at_most) > 0
    )
    return (counts["n_words"] >= rule.from_words) & (too_low | too_high)


def _ends_with_ellipsis(line: Column) -> Column:
    return right(rtrim(line), lit(4)).rlike(r"(\.\.\.|…)\s*$")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any duplicate n-gram of ``REPEAT_WINDOW`` words.

    Most texts have no duplicate n-gram hashes and short-circuit to 0. For the rest, the n-grams
    themselves are sorted so that duplicates are adjacent.
    """
    starts = index_range(lit(0), size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(get(sorted_ngrams, i + step)["words"] for step in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        gaps = transform(dup_starts, lambda start, i: get(dup_starts, i + 1) - start)
        return aggregate(gaps, lit(0), lambda acc, gap: acc + least(gap, ngram_size))

    ngram_size = lit(REPEAT_WINDOW)
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    has_duplicate_hash = size(array_distinct(hashes)) <= size(words) - REPEAT_WINDOW
    exact_count = let(
        let(sort_array(transform(starts, to_ngram_struct)), find_duplicate_starts),
        count_covered_words,
    )
    return when(has_duplicate_hash, exact_count).otherwise(0)
