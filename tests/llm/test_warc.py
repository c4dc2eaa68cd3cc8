"""Test WARC round trips, and the capture index against an in-memory sort."""

import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, size

from auditframe.llm import external_merge
from auditframe.llm.capture_index import build_capture_index, url_key
from auditframe.llm.chunks import map_groups
from auditframe.llm.external_merge import merge_runs
from auditframe.llm.warc import list_archives, read_warc, resolve_revisits, write_warc
from tests.llm.corpus import (
    preserves_conflicting_columns,
    make_prose,
    with_conflicting_columns,
)
from tests.support import create_df, sort_rows, rows_of

NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURES_SCHEMA = (
    "url string, captured_at timestamp, record_id string, path string, offset bigint"
)

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
PAGE_ROWS = [
    (7, "https://example.org/a", "é" * 50),
    (3, "https://example.org/b", "é" * 50),
    (3, "https://example.org/b", "é" * 50),
    (None, "https://example.org/c", "é" * 50),
    (9, None, "é" * 50),
    (4, "https://example.org/d", "x" * 99),
    (5, "https://example.org/d", "x" * 99),
    (6, "", None),
    (-8, "https://example.org/ł \r\nWARC-Type: revisit", ""),
    (
        10,
        "https://example.org/e",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ),
    (11, "https://example.org/long", make_prose(11, 200_000)),
]


def test_pages_round_trip_and_revisits_refer_to_smallest_id(spark, tmp_path):
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, PAGE_ROWS).coalesce(2), "digest", "payload"
    )
    archives = write_warc(pages, str(tmp_path), NOON, archive_bytes=900)
    assert archives.count() > 2 and sum(
        n for (n,) in rows_of(archives, "records")
    ) == len(PAGE_ROWS)

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 3, b"") if page_id in (7, 9) else ("response", None, payload)
        )
        return (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *record_fields,
        )

    records = resolve_revisits(read_warc(list_archives(spark, str(tmp_path))))
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert rows_of(records, *columns) == sort_rows(
        build_expected_row(n, html) for n, _, html in PAGE_ROWS
    )

    for record in records.drop("payload").collect():
        file_bytes = Path(record.path.removeprefix("file:")).read_bytes()
        record_bytes = gzip.decompress(file_bytes[record.offset :][: record.length])
        assert record_bytes.startswith(
            b"WARC/1.1\r\nWARC-Type: " + record.record_type.encode()
        )
        assert record.stated_digest == f"sha256:{record.payload_digest}"
        assert (
            record.captured_at.astimezone(timezone.utc) == NOON
            and " " not in record.url
        )


def test_truncated_archive_raises(spark, tmp_path):
    archives = write_warc(
        create_df(spark, PAGES_SCHEMA, PAGE_ROWS[:1]), str(tmp_path), NOON
    )
    [file] = tmp_path.iterdir()
    file.write_bytes(file.read_bytes()[:-20])
    with pytest.raises(Exception, match="ends inside the record at 0"):
        read_warc(archives).collect()


def test_empty_input_produces_no_archives_and_empty_index(spark, tmp_path):
    archives = write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path), NOON)
    assert build_capture_index(resolve_revisits(read_warc(archives))).collect() == []
    assert not list(tmp_path.iterdir())


def test_equivalent_urls_share_canonical_key(spark):
    expected_keys = {
        "https://user@WWW.Example.org:443/A/?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "http://example.org./a?x=1&&y=2": "org,example)/a?x=1&y=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "not a URL": "not%20a%20url",
        None: "",
    }
    urls = create_df(spark, "url string", [(url,) for url in expected_keys])
    assert dict(rows_of(urls, "url", url_key("url"))) == expected_keys


def test_captures_are_numbered_in_global_order_with_skewed_urls(spark):
    rng = random.Random(1)
    urls = (
        ["http://hot.example/"] * 30
        + [f"http://example.org/{n}" for n in range(60)]
        + [None]
    )
    timestamps = [None, *(NOON - timedelta(days=700 * n) for n in range(40))]
    rows = [
        (rng.choice(urls), rng.choice(timestamps), "id", "file", n) for n in range(1500)
    ]
    records = with_conflicting_columns(
        create_df(spark, CAPTURES_SCHEMA, rows), "key", "shard", "visit_no"
    )
    index = build_capture_index(records, shard_rows=100, fan_in=5)

    index_rows = rows_of(
        index, "capture_no", "visit_no", "url_key", "captured_at", "offset"
    )
    assert [row[0] for row in index_rows] == list(range(1, 1501))
    assert [row[2:] for row in index_rows] == sort_rows(row[2:] for row in index_rows)
    visits = Counter()
    for _, visit_no, key, *_ in index_rows:
        visits[key] += 1
        assert visit_no == visits[key]
    assert preserves_conflicting_columns(index, "key", "shard")


def test_thousands_of_shards_stay_bounded_without_driver_collect(spark, monkeypatch):
    def fail_on_collect(*_):
        raise AssertionError("rows were collected")

    def map_groups_spy(groups, *args):
        pass_stats.append(groups.agg(count_distinct("source"), F.sum(size("keys"))))
        return map_groups(groups, *args)

    # A third of the captures are duplicates of one row.
    rng, pass_stats = random.Random(1), []
    urls = [f"http://example.org/{rng.randrange(2000):04}" for _ in range(6000)]
    rows = [(url, NOON, "id", "file", 0) for url in urls + urls[:1] * 3000]
    records = create_df(spark, CAPTURES_SCHEMA, rows)
    with monkeypatch.context() as patch:
        patch.setattr(external_merge, "map_groups", map_groups_spy)
        for action in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(records), action, fail_on_collect)
        index = build_capture_index(records, shard_rows=4, fan_in=16)

    assert rows_of(index, "capture_no", "url") == list(
        enumerate(sorted(r[0] for r in rows), 1)
    )
    assert len(pass_stats) == 3
    for shards in map(rows_of, pass_stats):
        assert len(shards) > 2000 and all(
            runs <= 16 and keys <= 20 for *_, runs, keys in shards
        )


@given(st.lists(st.lists(st.integers(0, 9)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)
