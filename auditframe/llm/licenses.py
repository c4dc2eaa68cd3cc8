"""Detect licenses by matching the digest of their canonical form."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_prepend,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sha2,
    sort_array,
    split,
    transform,
    unhex,
)

from auditframe.functions.values import first_matching_label
from auditframe.llm.documents import DOC_KEY, select_keyed_texts
from auditframe.llm.expressions import expand_struct_once
from auditframe.llm.known_licenses import CATEGORIES, DIGESTS, iter_known_texts
from auditframe.llm.license_forms import canonical_digests
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.sources.scratch import write_through
from auditframe.sources.tables import inline_table

# In a published license, this line precedes the "how to apply" appendix, which copies may omit.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return common licenses as a ``license_id`` with either ``text`` or ``canonical_sha256``."""
    rows = [
        {"license_id": license_id, "text": text}
        for license_id, text in iter_known_texts()
    ]
    rows += [
        {"license_id": name, "canonical_sha256": digest}
        for digest, name in DIGESTS.items()
    ]
    return inline_table(
        spark, rows, "license_id string, text string, canonical_sha256 string"
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Build a license catalog from files named ``<license_id>`` or ``<license_id>.txt``.

    Returns each ``license_id`` with its ``canonical_sha256``. A license with an appendix gets a
    second row whose digest excludes it.
    """
    license_id = regexp_replace(col("_metadata.file_name"), r"\.txt$", "").alias(
        "license_id"
    )
    terms = split("value", f"(?<={_END_OF_TERMS})", 2)[0]
    files = spark.read.text(folder, wholetext=True)
    digests = _get_license_digests(
        files.select(license_id, explode(array("value", terms)).alias("text"))
    )
    return digests.select(
        "license_id", lower(F.hex("digest")).alias("canonical_sha256")
    )


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Match each full text and each full line against ``known`` (``license_id``, ``text``).

    Both sides are normalized to ignore case, whitespace, punctuation, list numbering, spelling
    variants, copyright statements and holder names in license templates. A copyright statement
    stops at the end of its line or sentence, or at the first license term word. Any other change,
    even a single word, prevents a match, so a license with an added clause is not reported as the
    original. Lines are matched too because a notice such as "Released under the MIT License"
    appears on its own line in a longer text. Instead of ``text``, a row of ``known`` may provide
    the ``canonical_sha256`` reported by :func:`read_licenses` or an earlier scan.

    Returns one row per input row with its key, ``canonical_sha256``, the sorted ``licenses`` found,
    ``is_license_text`` (the full text matched), ``claims_copyright`` (it has a copyright statement)
    and ``category``. The category is that of the most restrictive license (``other`` for an
    uncategorized one), or ``reserved`` or ``unknown`` if no license matched.

    Null and empty texts never match, on either side, and long texts are not truncated. Each row is
    evaluated on its own text, with or without an id, and duplicate rows get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    known = builtin_licenses(docs.sparkSession) if known is None else known
    license_digests = write_through(_get_license_digests(known))
    license_digests = broadcast_if_small(license_digests, license_digests.count())
    digest_fields = expand_struct_once(canonical_digests(col("text")))
    doc_digests = write_through(
        select_keyed_texts(docs).select(*DOC_KEY, digest_fields)
    )

    # Passage 0 is the full text; the remaining passages are its lines.
    passages = posexplode(array_prepend("lines", col("digest"))).alias(
        "passage", "digest"
    )
    matches = doc_digests.select(*DOC_KEY, passages).join(license_digests, "digest")
    matches_by_doc = matches.groupBy(*DOC_KEY).agg(
        sort_array(collect_set("license_id")).alias("ids"),
        F.min("passage").alias("first"),
    )
    return lookup(
        doc_digests, matches_by_doc, DOC_KEY, "left", null_is_key=True
    ).select(
        *DOC_KEY,
        lower(F.hex("digest")).alias("canonical_sha256"),
        coalesce("ids", array()).alias("licenses"),
        col("first").eqNullSafe(0).alias("is_license_text"),
        "claims_copyright",
        _category(col("ids"), col("claims_copyright")).alias("category"),
    )


def _get_license_digests(known: DataFrame) -> DataFrame:
    """Return a catalog's distinct (``license_id``, ``digest``) pairs, excluding blank texts."""
    text, provided_digest = (
        col(name) if name in known.columns else lit(None).cast("string")
        for name in ("text", "canonical_sha256")
    )
    digest_fields = expand_struct_once(canonical_digests(text))
    hashed_licenses = known.select(
        "license_id", provided_digest.alias("stated"), digest_fields
    )
    digests = hashed_licenses.select(
        "license_id", coalesce(unhex("stated"), "digest").alias("digest")
    )
    empty_digest = unhex(sha2(lit(""), 256))
    return digests.filter(
        isnotnull("license_id") & (col("digest") != empty_digest)
    ).distinct()


def _category(license_ids: Column, claims_copyright: Column) -> Column:
    def categorize_license(license_id: Column) -> Column:
        conditions = {
            name: license_id.rlike(f"^({'|'.join(CATEGORIES[name])})")
            for name in strictest_first
        }
        return coalesce(first_matching_label(conditions), lit("other"))

    strictest_first = list(reversed(CATEGORIES))
    categories = transform(license_ids, categorize_license)
    has_category = {
        name: array_contains(categories, name) for name in ["other", *strictest_first]
    }
    return first_matching_label(
        has_category | {"reserved": claims_copyright, "unknown": lit(True)}
    )
