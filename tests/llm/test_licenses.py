"""Tests for license detection. The copyright holders and modified licenses are fictional."""

import hashlib
import random
import re
import string
import textwrap
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from auditframe.llm import license_forms as forms
from auditframe.llm.known_licenses import CATEGORIES, DIGESTS, TEXTS, iter_known_texts
from auditframe.llm.licenses import read_licenses, scan_licenses
from tests.llm.corpus import documents, make_prose, with_conflicting_columns
from tests.support import get_executed_plan, create_df, sort_rows, rows_of

RESULT_COLUMNS = ("licenses", "is_license_text", "category")
# Location of the official license texts on Debian and its derivatives.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
requires_system_licenses = pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="no copies of the licences"
)


def as_comment(text: str, width: int = 37) -> str:
    return textwrap.indent(
        textwrap.fill(text.replace("icense", "icence"), width), " * "
    )


def on_one_line(text: str) -> str:
    return " ".join(text.split())


NOTICE = "Copyright (c) 2011-2024 Example Widgets\nAll rights reserved.\n"
MIT, BSD = TEXTS["MIT"], TEXTS["BSD-3-Clause"]
IS_MIT = (["MIT"], True, "permissive")
IS_BSD = (["BSD-3-Clause"], True, "permissive")
RESERVED = ([], False, "reserved")
UNKNOWN = ([], False, "unknown")
CASES = {
    f"The MIT License (MIT)\n\n{NOTICE}{MIT}": IS_MIT,
    f"/* © 2020 Someone\n{as_comment(MIT).upper()}\n */": IS_MIT,
    MIT.replace("\n", "\r\n").replace(" and ", " & "): IS_MIT,
    NOTICE + BSD.replace("\n1.", "\n  *").replace("\n2.", "\n(b)"): IS_BSD,
    NOTICE + BSD.replace("HOLDER", "OWNER"): IS_BSD,
    as_comment(TEXTS["GPL-3.0"].replace("https", "http")): (
        ["GPL-3.0"],
        True,
        "copyleft",
    ),
    TEXTS["0BSD"]: (["0BSD"], True, "public_domain"),
    f"{MIT}Not for use on Tuesdays.": UNKNOWN,
    NOTICE + MIT.replace("without restriction", "with restriction"): RESERVED,
    f"{make_prose(1, 40)}\nReleased under the MIT licence\n": (
        ["MIT"],
        False,
        "permissive",
    ),
    "// SPDX-License-Identifier: GPL-2.0-only\nint x;": (
        ["GPL-2.0"],
        False,
        "copyleft",
    ),
    "License: ISC\nLicensed under CC BY-NC 4.0": (
        ["CC-BY-NC-4.0", "ISC"],
        False,
        "restricted",
    ),
    "License: GNU General Public License, version 2.\nx": (
        ["GPL-2.0"],
        False,
        "copyleft",
    ),
    "This is not released under the MIT License.": UNKNOWN,
    # Stripping a copyright statement must preserve the rest of its line.
    f"Copyright (c) 2020 Foo. Commercial use is forbidden.{MIT}": RESERVED,
    f"Copyright (c) 2020 Foo, non-commercial projects only{MIT}": RESERVED,
    f"Copyright 2020 Foo Inc. Rivals keep out.{MIT}": RESERVED,
    "Copyright 2020 Foo. Licensed under CC BY-NC 4.0.\nReleased under the MIT License.": (
        ["CC-BY-NC-4.0", "MIT"],
        False,
        "restricted",
    ),
    on_one_line(f"Copyright (c) 2020 Foo. {MIT}"): IS_MIT,
    on_one_line(
        f"MIT License Copyright (c) 2020 J. R. Foo <you@example.org> {MIT}"
    ): IS_MIT,
    on_one_line(NOTICE + BSD): IS_BSD,
    f"Copyright Foo Inc.{MIT}": IS_MIT,
    f"# Copyright The Foo Co., Ltd. and its affiliates.{MIT}": IS_MIT,
    # A holder placeholder may be replaced with a name, but not with an extra clause.
    BSD.replace("the copyright holder", "Foo, Inc.").replace(
        "THE COPYRIGHT", "FOO"
    ): IS_BSD,
    MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "FOO & BAR"): IS_MIT,
    BSD.replace("the copyright holder", "Foo, whom you must pay,"): UNKNOWN,
}


def starts_with_phrase(text: str, phrases: list[str]) -> bool:
    """Return whether ``text`` starts with any of ``phrases``."""
    tokens = re.split(r"[\W_]+", text)
    return any(tokens[: phrase.count(" ") + 1] == phrase.split() for phrase in phrases)


def skip_years_and_names(remainder: str) -> str:
    """Skip the years and names that follow a copyright marker and return the remaining text."""
    prev_token = ""
    for _ in range(forms.MAX_STATEMENT_WORDS):
        token = re.match(r"[ \t]*(\S*)", remainder, re.ASCII)[1]
        is_initial = re.search(r"(^|\.)[^\W\d_]\.$|\d\.$", prev_token)
        is_sentence_end = prev_token.endswith((".", ";", "!", ".,")) and not is_initial
        continues_name = token.startswith("<") or starts_with_phrase(
            token, forms.NAME_CONTINUATIONS
        )
        is_license_term = (
            starts_with_phrase(
                token.lstrip(string.punctuation), forms.LICENSE_TERM_WORDS
            )
            and "@" not in token
        )
        if not token or is_license_term or (is_sentence_end and not continues_name):
            break
        prev_token = token
        remainder = remainder.partition(token)[2]
    return remainder


def strip_copyright_statements(text: str) -> str:
    marker_pattern = (
        r"copyright[ \t:]*(?=\(c\)|©|\d{4}|[<\[{])|\(c\)[ \t]*(?=\d{4}|copyright)|©"
    )
    lines = text.split("\n")
    for i, line in enumerate(lines):
        if bare_match := re.match(r"[\W_]*copyright:?[ \t]+(?=[^\W\d_])", line):
            if not starts_with_phrase(
                "\n".join(lines[i:])[bare_match.end() :], forms.NON_HOLDER_WORDS
            ):
                line = "\n" + skip_years_and_names(line[bare_match.end() :])
        while match := re.search(marker_pattern, line):
            line = (
                line[: match.start()] + "\n" + skip_years_and_names(line[match.end() :])
            )
        lines[i] = line
    return re.sub(r"\ball[\W_]+rights[\W_]+reserved\b", "\n", "\n".join(lines))


def strip_names(text: str) -> str:
    def replace_holder(match: re.Match) -> str:
        name_words = re.findall(r"[^\W_]+", match[2])
        is_name = 0 < len(name_words) <= forms.MAX_NAME_WORDS and not set(
            name_words
        ) & set(forms.LICENSE_TERM_WORDS)
        return f"{match[1]} holder" if is_name else match[0]

    for delimiters in forms.HOLDER_DELIMITERS.items():
        before, after = (phrase.replace(" ", r"\W+") for phrase in delimiters)
        text = re.sub(rf"(?s)\b({before})\b(.*?)(?=\W+{after}\b)", replace_holder, text)
    return text


def reference_fingerprint(text: str | None) -> tuple[str, list[str], bool]:
    """Return the full-text digest, per-line digests and whether a copyright statement was found."""

    def compute_digest(canonical_text: str) -> str:
        for spellings in forms.SPELLING_VARIANTS.items():
            canonical_text = canonical_text.replace(*spellings)
        return hashlib.sha256(canonical_text.encode()).hexdigest()

    normalized = (text or "").lower().replace("&", " and ")
    body = strip_copyright_statements(normalized)
    lines = []
    prev_token = ""
    for line in strip_names(body).split("\n"):
        lines.append("")
        for token in re.findall(r"\S+", line, re.ASCII):
            is_version = (
                prev_token.endswith("version") and token.lstrip("(")[:1].isdigit()
            )
            cleaned_token = (
                token if is_version else re.sub(r"(^|\()(\d\d?|[a-h])[.)]$", "", token)
            )
            lines[-1] += "".join(filter(str.isalnum, cleaned_token))
            prev_token = "".join(filter(str.isalnum, token)) or prev_token
    return (
        compute_digest("".join(lines)),
        list(map(compute_digest, lines)),
        body != normalized,
    )


def reference_license_scan(rows) -> list[tuple]:
    """Return the expected scan output for each row, excluding the ``text_hash`` key column."""
    licenses_by_digest = defaultdict(
        set, {digest: {name} for digest, name in DIGESTS.items()}
    )
    results = []
    for name, text in iter_known_texts():
        licenses_by_digest[reference_fingerprint(text)[0]].add(name)
    for doc_id, text in rows:
        text_digest, line_digests, has_copyright = reference_fingerprint(text)
        names = sorted(
            set().union(
                *(licenses_by_digest[digest] for digest in [text_digest, *line_digests])
            )
        )
        categories = [
            category
            for category in CATEGORIES
            for name in names
            if name.startswith(CATEGORIES[category])
        ]
        category = (
            categories[-1] if categories else "reserved" if has_copyright else "unknown"
        )
        results.append(
            (
                doc_id,
                text_digest,
                names,
                bool(licenses_by_digest[text_digest]),
                has_copyright,
                category,
            )
        )
    return sort_rows(results)


def test_matching_ignores_only_formatting_spelling_and_holder_names(spark):
    result = scan_licenses(documents(spark, enumerate(CASES)))
    assert (
        dict(
            zip(CASES, (row[1:] for row in rows_of(result, "doc_id", *RESULT_COLUMNS)))
        )
        == CASES
    )
    assert len(set(rows_of(result.filter("doc_id IN (1, 2)"), "canonical_sha256"))) == 1
    assert "Python" not in get_executed_plan(result)


def test_all_columns_match_python_reference(spark, odd_rows):
    rng = random.Random(1)
    notice_words = "Copyright Copyright (c) © 2020, 1999. Foo J. Inc. Co., & <a@b.example> only notice 2."
    fragments = [
        *notice_words.split(),
        "\n",
        "\n *",
        "All rights reserved.",
        "License: ISC",
        "version",
        "é;",
    ]
    texts = [" ".join(rng.choices(fragments, k=9)) for _ in range(1500)]
    texts += [as_comment(text, width) for text in CASES for width in (30, 55, 79)]
    rows = odd_rows + list(enumerate([*texts, "Copyright 2020 " * 5000], 100))
    assert rows_of(
        scan_licenses(documents(spark, rows)).drop("text_hash")
    ) == reference_license_scan(rows)


def test_edge_case_rows_match_only_valid_custom_catalog_entries(
    spark, odd_docs, odd_rows
):
    catalog_rows = [
        ("Own-1.0", "One."),
        ("Own-1.0", "one"),
        ("Blank", " "),
        ("Null", None),
        (None, "one"),
    ]
    docs = with_conflicting_columns(odd_docs, "digest", "licenses")
    result = scan_licenses(
        docs, create_df(spark, "license_id string, text string", catalog_rows)
    )
    assert rows_of(result, "doc_id", *RESULT_COLUMNS) == sort_rows(
        (n, ["Own-1.0"], True, "other") if n in (4, 5) else (n, [], False, "unknown")
        for n, _ in odd_rows
    )


@requires_system_licenses
def test_stored_digests_match_official_license_texts(spark):
    recomputed = rows_of(
        read_licenses(spark, str(SYSTEM_LICENSES_DIR)), "canonical_sha256", "license_id"
    )
    versioned = {digest: name for digest, name in recomputed if name[-1].isdigit()}
    assert {
        digest: re.sub(r"(-\d)$", r"\1.0", n) for digest, n in versioned.items()
    } == DIGESTS


@requires_system_licenses
def test_identifies_long_licenses_by_digest(spark):
    apache, gpl, mpl = (
        (SYSTEM_LICENSES_DIR / n).read_text()
        for n in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    apache_with_holder = apache.replace(
        "[yyyy] [name of copyright owner]", "2024 Example Widgets"
    )
    cases = {
        apache: (["Apache-2.0"], True, "permissive"),
        apache_with_holder.replace("http:", "https:"): (
            ["Apache-2.0"],
            True,
            "permissive",
        ),
        apache.partition("APPENDIX:")[0]: (["Apache-2.0"], True, "permissive"),
        textwrap.indent(gpl, "# ").replace("\n", "\r\n"): (
            ["GPL-3.0"],
            True,
            "copyleft",
        ),
        on_one_line(apache): (["Apache-2.0"], True, "permissive"),
        on_one_line(gpl): (["GPL-3.0"], True, "copyleft"),
        mpl: (["MPL-2.0"], True, "copyleft"),
        apache.replace("irrevocable", "revocable"): ([], False, "reserved"),
    }
    result = scan_licenses(documents(spark, enumerate(cases)))
    assert [row[1:] for row in rows_of(result, "doc_id", *RESULT_COLUMNS)] == list(
        cases.values()
    )


def test_scan_digests_can_be_reused_as_catalog(spark):
    docs = documents(
        spark, [(1, "Our own terms."), (2, "OUR OWN TERMS"), (3, ""), (4, "Others")]
    )
    catalog_df = scan_licenses(docs.filter("doc_id IN (1, 3)")).withColumn(
        "license_id", lit("Own")
    )
    actual = rows_of(scan_licenses(docs, catalog_df), "doc_id", "licenses")
    assert actual == [(1, ["Own"]), (2, ["Own"]), (3, []), (4, [])]


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licenses(no_docs).collect() == []
