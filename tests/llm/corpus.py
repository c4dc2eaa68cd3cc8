"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = ("ka", "lo", "mi", "tur", "sen", "ré", "vo", "pli", "ña", "dor")
_FUNCTION_WORDS = ("the", "of", "and", "to", "in")


def make_prose(seed: object, n_words: int, words_per_line: int = 12) -> str:
    """Generate text that the quality rules treat as prose and that is distinct for each seed."""
    rng = random.Random(str(seed))

    def make_word(position: int) -> str:
        return (
            rng.choice(_FUNCTION_WORDS)
            if position % 4 == 1
            else "".join(rng.choices(_SYLLABLES, k=3))
        )

    tokens = [make_word(position) for position in range(n_words)]
    return "\n".join(
        " ".join(tokens[i : i + words_per_line])
        for i in range(0, n_words, words_per_line)
    )


def mutate_text(text: str, seed: object, n_edits: int) -> str:
    """Replace ``n_edits`` random words and return the text as a single line."""
    rng = random.Random(str(seed))
    tokens = words(text)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_templated_texts(
    count: int, n_values: int, slots: int = 40, template: object = "form"
) -> list[str]:
    """Generate texts from a shared 300-word template.

    Every seventh word, up to ``slots`` words, is replaced with one of ``n_values`` values.
    """
    rng = random.Random(f"{template} {n_values}")
    texts = []
    tokens = words(make_prose(template, 300))
    slot_values = [f"answer{n}" for n in range(n_values)]
    for _ in range(count):
        tokens[3 : 7 * slots : 7] = rng.choices(slot_values, k=slots)
        texts.append(" ".join(tokens))
    return texts


def make_edge_case_corpus() -> list[tuple]:
    """Return (ID, text) rows with nulls, duplicates, ties, odd whitespace and a very long text."""
    footer = "Étude of the Ministry of Silly Walks"
    passage = make_prose("passage", 60, 25)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "ONE"),
        (6, f"{make_prose(6, 30)}\n{footer}\n{footer}"),
        (7, f"\t{footer.upper()} \r\n\n{make_prose(7, 45)}\n"),
        (8, f"{footer.lower()}\n{passage}"),
        (9, f"  {make_prose(9, 10)} {passage}  {make_prose(90, 10)}\n{footer}"),
        (10, "no break here \x1c\x85 😀 <b>#1</b> | $5 & 10% * \x00"),
        (11, "again " * 70),
        (12, "\n".join([make_prose(12, 9)] * 4)),
        (13, make_prose(13, 40)),
        (13, make_prose(13, 40)),
        (14, make_prose(13, 40)),
        (15, f"{make_prose(15, 25)}\n{footer}"),
        (15, make_prose("another text of the same id", 25)),
        (None, f"{footer}\n{passage}"),
        (None, None),
        (-(2**63), "\n".join(passage.split("\n")[:1] + ["short line"] * 3)),
        (2**63 - 1, f"short line\n{footer}\n{footer}\n{passage}"),
        (16, f"{make_prose(16, 60_000)}\n{passage}\nshort line"),
    ]


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition documents DataFrame from (ID, text) rows."""
    return create_df(spark, "doc_id bigint, text string", rows).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names conflict with operator columns or need quoting.

    Each column's value is its own name.
    """
    column_names = (
        "text_hash",
        "count",
        "start",
        "_found_0",
        "_doc_id_0",
        "dotted.name",
        *extra_names,
    )
    return df.withColumns({name: lit(name) for name in column_names})


def preserves_conflicting_columns(result: DataFrame, *extra_names: str) -> bool:
    """Return whether the columns added by :func:`with_conflicting_columns` are unchanged."""
    added_columns = with_conflicting_columns(result.select(), *extra_names).columns
    return all(
        row[name] == name
        for row in result.drop("text").collect()
        for name in added_columns
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def windows(items: list, width: int) -> list[tuple]:
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]
