"""A web capture index sorted by URL key and timestamp, built with an external merge sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substring_index,
    unix_micros,
    when,
)

from auditframe.llm.expressions import or_empty
from auditframe.llm.external_merge import rank_keys
from auditframe.operators.joins import lookup
from auditframe.sources.scratch import write_through

# Capture groups: scheme, user, host, port, path and query.
_URL_PATTERN = (
    r"^([a-z][a-z0-9+.-]*)://([^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"
)


def url_key(url: Column | str) -> Column:
    """Canonicalize a URL to a key that sorts by domain, such as ``org,example)/a?x=1``.

    Case, scheme, user, ``www``, default ports, trailing slashes, query parameter order and the
    fragment are ignored. A value that is not a URL with a host is used as its own key, and null
    becomes an empty string.
    """
    normalized = regexp_replace(lower(or_empty(url)), r"[\x00-\x20]", "%20")
    parts = (regexp_extract(normalized, _URL_PATTERN, group) for group in range(1, 7))
    scheme, _, host, port, path, query = parts
    host_labels = reverse(split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\."))
    sorted_query = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    key = concat(
        array_join(host_labels, ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")/"),
        btrim(path, lit("/")),
    )
    return when(scheme == "", normalized).otherwise(
        concat_ws("?", key, nullif(sorted_query, lit("")))
    )


def build_capture_index(
    records: DataFrame, shard_rows: int = 50_000, fan_in: int = 128
) -> DataFrame:
    """Rank captures by the ``url_key`` of their ``url``, then by ``captured_at``.

    Adds ``capture_no``, a global 1-based row number, and ``visit_no``, the row number within each
    URL key. Ties are broken by ``record_id``, ``path`` and ``offset``, and duplicate rows get
    consecutive numbers, so even a single URL can span many shards. Only the sort keys are merged,
    regardless of record size; see :func:`rank_keys` for ``shard_rows`` and ``fan_in``. Nulls sort
    first. Other columns are passed through unless an output column has the same name. Empty input
    produces an empty result.
    """
    records = records.drop("capture_no", "visit_no").withColumn(
        "url_key", url_key("url")
    )
    # Add an offset so that pre-1970 timestamps also sort correctly as strings.
    time_key = lpad((unix_micros("captured_at") + 10**18).cast("string"), 19, "0")
    fields = (
        "url_key",
        time_key,
        "record_id",
        "path",
        lpad(col("offset").cast("string"), 19, "0"),
    )
    sort_key = concat_ws(" ", *map(or_empty, fields), monotonically_increasing_id())
    captures = write_through(
        records.select(sort_key.alias("key"), struct("*").alias("record"))
    )

    row_id = substring_index("key", " ", -1).cast("bigint").alias("row")
    ranks = write_through(
        rank_keys(captures, shard_rows, fan_in).select(
            row_id, substring_index("key", " ", 1).alias("url_key"), "rank"
        )
    )
    min_ranks = ranks.groupBy("url_key").agg(F.min("rank").alias("first"))
    ranked = captures.select(row_id, "record").join(
        lookup(ranks, min_ranks, "url_key"), "row"
    )
    return ranked.selectExpr(
        "record.*", "rank AS capture_no", "rank - first + 1 AS visit_no"
    )
