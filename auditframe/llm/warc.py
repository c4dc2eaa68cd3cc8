"""Read and write WARC 1.1 archives of web pages, with revisit records for duplicate payloads.

Tasks stream archives through Arrow file systems (local, HDFS, S3, GCS). Each record is a separate
gzip member, so a task processes one record at a time and records can be fetched by offset.
"""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from io import BytesIO
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    sha2,
    try_to_timestamp,
    unix_seconds,
)

from auditframe.llm.chunks import CHUNK_BYTES, as_arrow_schema
from auditframe.llm.expressions import or_empty
from auditframe.operators.joins import broadcast_if_small, lookup
from auditframe.sources.scratch import write_through

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = zlib.MAX_WBITS | 16
_READ_BYTES = 1 << 15

_ARCHIVE_SCHEMA = "path string, records bigint, bytes bigint"
_RECORD_SCHEMA = (
    "path string, offset bigint, length bigint, record_id string, record_type string, url string, "
    "captured_at string, page_id bigint, refers_to_record string, stated_digest string, "
    "payload_bytes bigint, payload_digest string"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: Column | datetime,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) and return an archive manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the rest as revisits. Duplicate rows produce identical records. A page with a null id is
    always a response, a missing URL defaults to ``about:blank``, and a null timestamp defaults to
    the epoch. Other columns are ignored, and empty input writes nothing.

    Each task attempt writes its own archives. Read the returned ``path`` values rather than the
    folder, which may also contain orphaned files from failed attempts.
    """
    epoch_seconds = coalesce(unix_seconds(lit(captured_at).cast("timestamp")), lit(0))
    payload = or_empty("html").cast("binary")
    captures = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        coalesce(nullif("url", lit("")), lit("about:blank")).alias("url"),
        epoch_seconds.alias("time"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    originals = write_through(
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        .filter("original < last")
        .drop("last")
    )
    records = captures.join(
        broadcast_if_small(originals, originals.count()), "digest", "left"
    )
    write_partition = partial(
        _write_archives, folder.rstrip("/"), archive_bytes, compression_level
    )
    return write_through(records.mapInArrow(write_partition, _ARCHIVE_SCHEMA))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file under a folder."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.option("pathGlobFilter", "*.warc.gz").load(folder).select("path")


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the records from each archive in ``path``. Archives must use per-record compression.

    Returns each record's location, its main headers, and the size and SHA-256 of the payload stored
    in that record, excluding HTTP headers. A truncated or corrupt archive raises an error.
    """
    schema = _RECORD_SCHEMA + (", payload binary" if with_payload else "")
    paths = archives.select("path").repartition(max(archives.count(), 1))
    records = paths.mapInArrow(partial(_read_archives, as_arrow_schema(schema)), schema)
    return records.withColumn("captured_at", try_to_timestamp("captured_at"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their responses to get the payload size, digest and page id (``refers_to``).

    All three are null if the referenced response is missing from ``records``.
    """
    responses = records.filter("record_type = 'response'").select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    resolved = lookup(revisits, responses.distinct(), "refers_to_record", "left")
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _write_archives(
    folder: str, archive_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (
        _compress_record(_serialise_record(**page), level) for page in _rows(batches)
    )
    for first_member in members:
        uri = f"{folder}/{uuid4().hex}.warc.gz"
        fs, path = pyarrow.fs.FileSystem.from_uri(uri)
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(f"{path}.open", None, _READ_BYTES) as archive:
            n_records = n_bytes = 0
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + archive.write(member)
                if n_bytes >= archive_bytes:
                    break
        fs.move(f"{path}.open", path)
        yield pa.record_batch(
            {"path": [uri], "records": [n_records], "bytes": [n_bytes]}
        )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            yield from batch.slice(start, 256).to_pylist()


def _compress_record(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _serialise_record(
    page_id: int | None,
    url: str,
    time: int,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(page_key: int | str) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{page_key}:{digest}').urn}>"

    is_revisit = None not in (page_id, original) and page_id != original
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(url if page_id is None else page_id),
        "WARC-Date": f"{datetime.fromtimestamp(time, timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url, _URL_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _read_archives(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive in _rows(batches):
        fs, path = pyarrow.fs.FileSystem.from_uri(archive["path"])
        with fs.open_input_stream(path, None, CHUNK_BYTES) as stream:
            buffer, buffered_bytes = [], 0
            for offset, length, content in _iter_gzip_members(stream, path):
                location = archive | {"offset": offset, "length": length}
                buffer += [
                    location | fields
                    for fields in _parse_records(content, f"{path} at {offset}")
                ]
                if (buffered_bytes := buffered_bytes + len(content)) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _iter_gzip_members(stream: BinaryIO, path: str) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"{path} ends inside the record at {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _parse_records(content: bytes, location: str) -> Iterator[dict]:
    stream = BytesIO(content)
    for version in filter(bytes.strip, stream):
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(size := int(headers.get("content-length", -1)))
        if not version.startswith(b"WARC/") or len(block) != size:
            raise ValueError(f"no whole WARC record in {location}")
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(b"\r\n\r\n")[2] if is_http else block
        page_id = headers.get("warc-page-id", "")
        yield {
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "url": headers.get("warc-target-uri", "").strip("<>") or None,
            "captured_at": headers.get("warc-date"),
            "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            "refers_to_record": headers.get("warc-refers-to"),
            "stated_digest": headers.get("warc-payload-digest"),
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
            "payload": payload,
        }
