"""Normalize license text to a canonical form by removing details that vary between copies."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
)

from auditframe.llm.expressions import let, split_lines, or_empty

# Equivalent spellings in license text, written without spaces or punctuation.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "isation": "ization",
    "judgement": "judgment",
    "licenc": "licens",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

# Words that introduce or state license terms, and so never count as part of a holder's name.
LICENSE_TERM_WORDS = """
all allowed are available banned be can cannot commercial confidential distributed do everyone
except forbidden free is licence licenced license licensed may must never no non noncommercial not
only permission permitted prohibited proprietary published redistribution released required
restricted shall spdx subject this under unless use without you
""".split()

# Words that follow "copyright" in a license body, where it does not start a copyright statement.
NON_HOLDER_WORDS = """
and by claims disclaimer doctrines holder holders in infringement interest is law laws licence
license notice notices of on or owner owners permission related statement to
""".split() + ["the library", "the program", "the software"]

# Words that continue a holder's name after a period.
NAME_CONTINUATIONS = ["and", "inc", "llc", "ltd"]

# The phrases before and after the holder's name in a license template.
HOLDER_DELIMITERS = {
    "neither the name of": "nor the names",
    "software is provided by": "as is",
    "as is and": "disclaims all",
    "in no event shall": "be liable",
}

MAX_STATEMENT_WORDS, MAX_NAME_WORDS = 40, 12

_LETTER = r"[\p{L}\p{N}]"
_GAP = r"[^\p{L}\p{N}]++"


def _any_of(*phrases: str) -> str:
    """Build a regex matching any of the phrases as whole words, with any separators between."""
    return f"(?<!{_LETTER})(?:{'|'.join(phrases).replace(' ', _GAP)})(?!{_LETTER})"


# A copyright statement begins with a symbol, year or placeholder, or with a name at line start.
_COPYRIGHT_PREFIX = (
    r"copyright[ \t:]*+(?=\(c\)|©|\d{4}|[<\[{])|\(c\)[ \t]*+(?=\d{4}|copyright)|©"
    r"|(?<![^\n])[^\p{L}\p{N}\n]*+copyright:?+(?=[ \t]++\p{L})"
    f"(?!{_GAP}{_any_of(*NON_HOLDER_WORDS)})"
)
# The statement stops at the end of the line or sentence, or before a license term word.
# A period after an initial or a year does not end the sentence.
_CONTINUATION = (
    r"(?:(?<![.;!]|\.,)|(?<=[ \t.]\p{L}\.|\d\.)"
    rf"|(?=[ \t]++(?:<|{_any_of(*NAME_CONTINUATIONS)})))"
)
_NAME_PART = rf"[ \t]*+(?!\p{{Punct}}*+{_any_of(*LICENSE_TERM_WORDS)}(?!\S*@))\S++"
_COPYRIGHT_STATEMENT = (
    f"(?:{_COPYRIGHT_PREFIX})(?:{_CONTINUATION}{_NAME_PART}){{0,{MAX_STATEMENT_WORDS}}}+"
    f"|{_any_of('all rights reserved')}"
)
_HOLDER_NAME = (
    f"(?:{_GAP}(?!{_any_of(*LICENSE_TERM_WORDS)}){_LETTER}++){{1,{MAX_NAME_WORDS}}}?"
)
# Matches list numbering anywhere in a line. Version numbers are captured to preserve them.
_LIST_NUMBER = rf"(version{_GAP}\d++)|(?<![^\s(])(?:\d\d?|[a-h])[.)](?!\S)"


def canonical_digests(text: Column) -> Column:
    """Return a struct of the text's ``digest``, per-line digests (``lines``) and ``claims_copyright``.

    Text before and after a copyright statement on the same line is treated as two lines.
    """

    def compute_digest(normalized: Column) -> Column:
        def normalize_spelling(acc: Column, spellings: tuple[str, str]) -> Column:
            return replace(acc, *map(lit, spellings))

        return unhex(
            sha2(reduce(normalize_spelling, SPELLING_VARIANTS.items(), normalized), 256)
        )

    def normalize_and_hash(segments: Column) -> Column:
        def build_result(lines: Column) -> Column:
            return struct(
                compute_digest(concat_ws("", lines)).alias("digest"),
                transform(array_remove(lines, ""), compute_digest).alias("lines"),
                (size(segments) > 1).alias("claims_copyright"),
            )

        body = regexp_replace(
            let(concat_ws("\n", segments), _strip_holder_names), _LIST_NUMBER, "$1"
        )
        alphanumeric_text = regexp_replace(body, r"[^\p{L}\p{N}\n]++", "")
        return let(split_lines(alphanumeric_text), build_result)

    lowercase_text = replace(lower(or_empty(text)), lit("&"), lit(" and "))
    return let(let(lowercase_text, _split_on_copyright), normalize_and_hash)


def _split_on_copyright(text: Column) -> Column:
    """Split on copyright statements. A cheap substring check skips the regex for most texts."""
    marker_checks = (
        text.contains(marker) for marker in ("copyright", "(c)", "©", "reserved")
    )
    return when(
        reduce(or_, marker_checks), split(text, _COPYRIGHT_STATEMENT)
    ).otherwise(array(text))


def _strip_holder_names(text: Column) -> Column:
    def replace_holder_name(acc: Column, delimiters: tuple[str, str]) -> Column:
        before, after = map(_any_of, delimiters)
        return regexp_replace(
            acc, f"({before}){_HOLDER_NAME}(?={_GAP}{after})", "$1 holder"
        )

    is_template = (
        text.contains("liable") | text.contains("endorse") | text.contains("warrant")
    )
    return when(
        is_template, reduce(replace_holder_name, HOLDER_DELIMITERS.items(), text)
    ).otherwise(text)
