"""Deduplicate chat logs and render them as training text.

A service that logs every request stores a new snapshot of a conversation each time it grows. An
earlier snapshot has the same rolling hash as a prefix of the longer conversation, so an anti-join
removes it.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    sort_array,
    struct,
    trim,
    when,
)

from auditframe.llm.conversations import (
    HASH_HALVES,
    turn_hash_term,
    turn_digest,
    with_prefix_hashes,
)
from auditframe.llm.expressions import or_empty
from auditframe.operators.joins import lookup
from auditframe.sources.scratch import write_through


class ChatTemplate(NamedTuple):
    """A turn is rendered as ``opening``, role, ``after_role``, text, ``closing`` and ``gap``."""

    opening: str
    after_role: str
    closing: str
    gap: str

    def escaped(self, text: Column) -> Column:
        """Escape each template marker by inserting a space after its first character."""

        def escape_marker(acc: Column, marker: str) -> Column:
            return replace(acc, lit(marker), lit(f"{marker[0]} {marker[1:]}"))

        return reduce(
            escape_marker,
            (part.strip() for part in self if len(part.strip()) > 1),
            text,
        )

    def header(self, role: Column) -> Column:
        """Render the header that precedes a turn's text."""
        return concat(lit(self.opening), self.escaped(role), lit(self.after_role))

    def render(self, role: Column, text: Column) -> Column:
        """Render a complete turn."""
        return concat(
            self.header(role), self.escaped(text), lit(self.closing + self.gap)
        )


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>", "\n")
ROLE_HEADERS = ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>", ""
)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render the maximal conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation is dropped if its roles and texts are a prefix of a longer one. Among identical
    conversations the smallest id is kept, and ``n_copies`` counts them. Roles are lowercased and
    their whitespace is normalized.

    Returns one row for each of a conversation's ``n_turns``, so no task has to hold a whole
    conversation; :func:`assemble_chats` concatenates them. The rendered ``text`` at the 0-based
    ``position`` begins at code point offset ``start`` in the conversation. For ``trained_roles``,
    the content and its closing marker span the offsets ``loss_start`` to ``loss_end`` (exclusive).
    Text of any length is preserved, except that template markers are escaped so a turn cannot
    inject extra turns; ``n_escaped`` counts the escaped markers.

    Turns with a null ``conv_id`` are dropped. Null text is treated as empty, a null or blank role
    becomes ``unknown``, and a null ``turn`` sorts first. Duplicate rows count once, and ties are
    broken by role and text hash. Other columns are ignored. Empty input produces an empty result.
    """
    role, text = col("role"), col("text")
    normalized = (
        turns.filter(isnotnull("conv_id"))
        .select(
            "conv_id",
            "turn",
            _normalize_role(role).alias("role"),
            or_empty(text).alias("text"),
        )
        .withColumn("digest", turn_digest(role, text))
    )
    rendered = template.render(role, text)
    n_escaped = length(rendered) - length(role) - length(text) - len("".join(template))
    turn_metadata = normalized.withColumns(
        {"size": length(rendered), "n_escaped": n_escaped}
    ).drop("text")
    hashed_turns = write_through(
        with_prefix_hashes(write_through(turn_metadata.distinct()))
    )

    # Struct equality is null-safe for fields, so the join can use the same keys as the
    # deduplication and the texts are shuffled only once.
    turn_key = struct("conv_id", "turn").alias("place")
    join_keys = ["digest", "place"]
    texts = normalized.select("digest", turn_key, "text").dropDuplicates(join_keys)
    deduplicated = (
        lookup(hashed_turns, _find_maximal_conversations(hashed_turns), "conv_id")
        .select("*", turn_key)
        .join(texts, join_keys)
    )
    is_trained = role.isin([_normalize_role(lit(name)) for name in trained_roles])
    return deduplicated.select(
        "conv_id",
        "n_copies",
        "n_turns",
        "position",
        "role",
        rendered.alias("text"),
        "start",
        when(is_trained, col("start") + length(template.header(role))).alias(
            "loss_start"
        ),
        when(is_trained, col("start") + col("size") - len(template.gap)).alias(
            "loss_end"
        ),
        "n_escaped",
    )


def assemble_chats(rendered_turns: DataFrame) -> DataFrame:
    """Concatenate :func:`format_chats` turns into one ``text`` with ``loss_spans`` per conversation.

    Each conversation is collected into a single row, so filter by the model's context length first.
    """
    span = struct(col("loss_start").alias("start"), col("loss_end").alias("end"))
    sorted_turns = sort_array(collect_list(struct("position", "text")))
    return rendered_turns.groupBy("conv_id", "n_copies", "n_turns").agg(
        concat_ws("", sorted_turns["text"]).alias("text"),
        sort_array(collect_list(when(isnotnull("loss_start"), span))).alias(
            "loss_spans"
        ),
        F.sum("n_escaped").alias("n_escaped"),
    )


def _normalize_role(role: Column) -> Column:
    normalized = lower(trim(regexp_replace(role, r"\s+", " ")))
    return coalesce(nullif(normalized, lit("")), lit("unknown"))


def _find_maximal_conversations(hashed_turns: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a proper prefix of another conversation."""
    conversation_hashes = hashed_turns.groupBy("conv_id").agg(
        *(bit_xor(turn_hash_term(half)).alias(half) for half in HASH_HALVES),
        count("*").alias("n_turns"),
    )
    deduplicated = conversation_hashes.groupBy(*HASH_HALVES).agg(
        *(F.min(name).alias(name) for name in ("conv_id", "n_turns")),
        count("*").alias("n_copies"),
    )
    proper_prefixes = hashed_turns.select(*HASH_HALVES).distinct()
    return deduplicated.join(proper_prefixes, list(HASH_HALVES), "left_anti").drop(
        *HASH_HALVES
    )
