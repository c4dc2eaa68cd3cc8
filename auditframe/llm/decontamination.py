"""Benchmark contamination detection in training documents, using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles with their offsets. If a matching document
span may miss k of them, it must contain one of the k + 1 rarest (the *prefix*), so only prefixes
are joined to the corpus. The other shingles are distributed into one *shingle group* per prefix
shingle, and at least one group must match in full at the same offsets. This positional filter is an
equi-join, so a span is never compared with the many windows that merely share a shingle with it.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    md5,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from auditframe.llm.bloom import bloom_filter_rows
from auditframe.llm.documents import DOC_KEY, select_keyed_texts, merge_spans, without
from auditframe.llm.expressions import (
    let,
    lower_ascii,
    index_range,
    stretch,
    split_words,
)
from auditframe.operators.joins import lookup
from auditframe.sources.scratch import write_through

# Matches runs of non-alphanumeric ASCII characters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Candidate spans are verified against segments of this many words, plus an overlap with the next.
_SEGMENT_WORDS = 64


class _ContaminationResult(NamedTuple):
    """Word counts (``n_words``) for all rows, and benchmark hits for the matching documents."""

    lengths: DataFrame
    hits: DataFrame


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    containment: float = 1.0,
    shingle_words: int = 4,
) -> DataFrame:
    """Report each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Texts are tokenized on non-alphanumeric ASCII characters, with A-Z lowercased. A window is
    ``window`` consecutive words of an item, or the whole item if it is shorter. It matches any span
    of the same length that contains at least the fraction ``containment`` of its shingles at the
    same offsets; the default requires an exact match.

    Returns each row's key, ``n_words``, the matched word ranges (``hit_spans``), the matched word
    count (``n_hit``), the sorted matching ``item_ids``, and ``contaminated``, which is true if there
    are hits and they cover at least ``min_share`` of the words.

    Null and empty texts in either table have no words. Very long texts are searched in full; memory
    use depends on their length, not on how much of the benchmark they match. Each document is
    evaluated on its own text, even with a null id, and duplicate rows get the same result.
    Duplicate items count once; items with a null id produce hits but aren't listed. Other columns
    are ignored. An empty corpus returns no rows, and an empty benchmark produces no hits.
    """
    lengths, hits = _find_matches(
        docs, benchmark, window, min_share, containment, shingle_words
    )
    return lookup(lengths, hits, DOC_KEY, "left", null_is_key=True).select(
        *DOC_KEY,
        "n_words",
        coalesce("spans", array()).alias("hit_spans"),
        coalesce("covered", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("contaminated", lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    containment: float = 1.0,
    shingle_words: int = 4,
) -> DataFrame:
    """Return ``docs`` without the rows that :func:`find_contamination` flags as contaminated."""
    hits = _find_matches(
        docs, benchmark, window, min_share, containment, shingle_words
    ).hits
    return without(docs, hits.filter("contaminated"))


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_share: float,
    containment: float,
    shingle_words: int,
) -> _ContaminationResult:
    if not 0 < containment <= 1 or min(window, shingle_words) < 1:
        raise ValueError("the containment must be in (0, 1], and all sizes positive")
    texts = select_keyed_texts(docs)
    item_windows = write_through(_build_benchmark_windows(benchmark, window))
    windows = write_through(
        _deduplicate_windows(item_windows, shingle_words, containment)
    )
    window_shingles = _explode_window_shingles(windows, shingle_words)
    vocabulary = write_through(
        window_shingles.groupBy("shingle").agg(count("*").alias("in_windows"))
    )
    # Only items shorter than one shingle have a smaller width, so there are few widths to collect.
    widths = windows.agg(collect_set("width")).first()[0]
    postings = write_through(_build_postings(texts, vocabulary, widths))

    occurrences = postings.filter(isnotnull("shingle"))
    prefix_index = write_through(
        _build_prefix_index(window_shingles, vocabulary, occurrences)
    )
    candidates = _with_span_words(
        write_through(_find_candidate_spans(occurrences, prefix_index)), texts, window
    )
    matches = write_through(
        _verify_candidates(candidates, prefix_index, windows, shingle_words)
    )

    matched_windows = matches.select(*DOC_KEY, "n_words", "window_id").distinct()
    matched_items = (
        lookup(
            matched_windows,
            item_windows.select("window_id", "item_id").distinct(),
            "window_id",
        )
        .groupBy(*DOC_KEY, "n_words")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    hits = lookup(merge_spans(matches), matched_items, DOC_KEY, null_is_key=True)
    is_contaminated = col("covered") >= _min_count_for_share("n_words", min_share)
    return _ContaminationResult(
        postings.filter(isnull("shingle")).select(
            *DOC_KEY, col("n_words").cast("bigint")
        ),
        hits.withColumn("contaminated", is_contaminated).drop("n_words"),
    )


def _tokenize(text_col: str) -> Column:
    return split_words(lower_ascii(col(text_col)), _SEPARATOR_PATTERN)


def _min_count_for_share(count_col: str, share: float) -> Column:
    """Compute ``ceil(count_col * share)`` in integer arithmetic to avoid rounding errors."""
    numerator, denominator = (
        Fraction(str(share)).limit_denominator(10**6).as_integer_ratio()
    )
    return expr(f"({count_col} * {numerator}L + {denominator - 1}) DIV {denominator}")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        length = least(greatest(size(words), lit(1)), lit(window))
        starts = index_range(lit(0), size(words) - length + 1)
        return transform(starts, lambda start: stretch(words, start, start + length))

    item_windows = benchmark.select(
        "item_id", explode(let(_tokenize("text"), build_windows)).alias("words")
    )
    return item_windows.withColumn("window_id", unhex(md5(concat_ws(" ", "words"))))


def _deduplicate_windows(
    item_windows: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    """Deduplicate windows and add their shingle ``width``, count and number ``needed`` to match."""
    return (
        item_windows.select("window_id", "words", size("words").alias("length"))
        .distinct()
        .withColumn("width", least("length", lit(shingle_words)))
        .withColumn("shingles", col("length") - col("width") + 1)
        .withColumn("needed", _min_count_for_share("shingles", containment))
    )


def _hash_shingle(words: Column, start: Column, width: int) -> Column:
    """Hash up to ``width`` words beginning at index ``start``."""
    return xxhash64(*(get(words, start + n) for n in range(width)))


def _explode_window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Explode each window into one row per ``offset``, with its ``shingle`` hash."""
    return windows.select(
        "window_id",
        "length",
        "words",
        (col("shingles") - col("needed") + 1).alias("prefix_length"),
        explode(index_range(lit(0), col("shingles"))).alias("offset"),
    ).withColumn("shingle", _hash_shingle(col("words"), col("offset"), shingle_words))


def _build_postings(
    texts: DataFrame, vocabulary: DataFrame, widths: list[int]
) -> DataFrame:
    """Return the ``position`` of every corpus ``shingle`` that passes the benchmark Bloom filter.

    This is the only pass that tokenizes every text, so it also emits one sentinel row per text,
    with a null shingle, to carry ``n_words``.
    """
    null_shingle = lit(None).cast("bigint")

    def hash_shingles(words: Column) -> Column:
        def hash_for_width(width: int) -> Column:
            starts = index_range(lit(0), size(words) - width + 1)
            return transform(starts, lambda start: _hash_shingle(words, start, width))

        hash_arrays = [array(null_shingle), *map(hash_for_width, widths)]
        n_words = size(words)
        return array(
            *(
                struct(n_words.alias("n_words"), hashes.alias("all"))
                for hashes in hash_arrays
            )
        )

    shingles = texts.select(
        *DOC_KEY, inline(let(_tokenize("text"), hash_shingles))
    ).select(*DOC_KEY, "n_words", posexplode("all").alias("position", "shingle"))
    sentinel = texts.sparkSession.range(1, numPartitions=1).select(null_shingle)
    return bloom_filter_rows(
        shingles, vocabulary.select("shingle").union(sentinel), ["shingle"]
    )


def _build_prefix_index(
    window_shingles: DataFrame, vocabulary: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Return prefix shingles in the corpus, with their group's ``offsets`` and ``signature``."""
    corpus_counts = occurrences.groupBy("shingle").agg(count("*").alias("in_corpus"))
    rarest_first = Window.partitionBy("window_id").orderBy(
        "in_corpus", "in_windows", "offset"
    )
    return (
        lookup(
            window_shingles,
            vocabulary.join(corpus_counts, "shingle", "left"),
            "shingle",
        )
        .withColumn("rank", row_number().over(rarest_first))
        .groupBy("window_id", "length", col("rank") % col("prefix_length"))
        .agg(
            F.min(struct("rank", "in_corpus", "shingle", "offset")).alias("rarest"),
            sort_array(collect_list("offset")).alias("offsets"),
            bit_xor(xxhash64("offset", "shingle")).alias("signature"),
        )
        .filter("rarest.in_corpus > 0")
        .select(
            "window_id",
            "length",
            "rarest.shingle",
            "rarest.offset",
            "offsets",
            "signature",
        )
    )


def _find_candidate_spans(occurrences: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Find spans that contain a prefix shingle at the same offset as a benchmark window.

    Windows with the same layout yield the same span, so candidates don't fan out with benchmark
    size. A span must fit within its document, which also excludes documents that are too short.
    """
    layouts = prefix_index.select("shingle", "offset", "length", "offsets").distinct()
    return (
        lookup(
            bloom_filter_rows(occurrences, prefix_index, ["shingle"]),
            layouts,
            "shingle",
        )
        .withColumn("start", col("position") - col("offset"))
        .filter("start >= 0 AND start + length <= n_words")
        .select(*DOC_KEY, "n_words", "start", "length", "offsets")
        .distinct()
        .withColumn("segment", (col("start") / _SEGMENT_WORDS).cast("int"))
    )


def _with_span_words(candidates: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add each span's words as ``seen``. Only segments containing a candidate are shuffled."""

    def split_segments(words: Column) -> Column:
        def slice_segment(start: Column) -> Column:
            end = start + _SEGMENT_WORDS + window - 1
            return stretch(words, start, least(end, size(words)))

        return transform(
            sequence(lit(0), size(words), lit(_SEGMENT_WORDS)), slice_segment
        )

    join_keys = [*DOC_KEY, "segment"]
    segments = bloom_filter_rows(texts, candidates, DOC_KEY).select(
        *DOC_KEY,
        posexplode(let(_tokenize("text"), split_segments)).alias("segment", "seen"),
    )
    joined = lookup(
        candidates,
        bloom_filter_rows(segments, candidates, join_keys),
        join_keys,
        null_is_key=True,
    )
    return joined.withColumn(
        "seen", F.slice("seen", col("start") % _SEGMENT_WORDS + 1, "length")
    )


def _verify_candidates(
    candidates: DataFrame,
    prefix_index: DataFrame,
    windows: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Join candidate spans to windows on the group signature, then compare them word by word."""

    def update_signature(acc: Column, offset: Column) -> Column:
        return acc.bitwiseXOR(
            xxhash64(offset, _hash_shingle(col("seen"), offset, shingle_words))
        )

    def is_shingle_match(offset: Column) -> Column:
        actual, expected = (
            F.slice(words_col, offset + 1, col("width"))
            for words_col in ("seen", "words")
        )
        return actual == expected

    signature = aggregate("offsets", lit(0).cast("bigint"), update_signature)
    window_signatures = prefix_index.select("window_id", "signature").join(
        windows, "window_id"
    )
    pairs = lookup(
        candidates.withColumn("signature", signature),
        window_signatures,
        ["length", "signature"],
    )
    n_matched = size(F.filter(index_range(lit(0), col("shingles")), is_shingle_match))
    return (
        pairs.filter(n_matched >= col("needed"))
        .selectExpr(*DOC_KEY, "n_words", "window_id", "start", "start + length AS end")
        .distinct()
    )
