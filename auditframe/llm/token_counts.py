"""Token counting with a cache keyed by text digest and tokenizer version.

Encoding is a hundred times as expensive as hashing, so every text is hashed and the digests are
joined to the cached counts. Only distinct cache misses are encoded, and their counts are appended.
"""

import base64
import hashlib
import os
import re
from collections.abc import Callable
from functools import partial
from importlib import metadata
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
)
from pyspark.sql.types import StructType

from auditframe.llm.bloom import bloom_filter_rows, split_by_bloom_filter
from auditframe.llm.chunks import map_chunks
from auditframe.llm.documents import DOC_KEY, select_keyed_texts
from auditframe.llm.expressions import or_empty
from auditframe.operators.grouping import count_by_group
from auditframe.operators.joins import lookup
from auditframe.sources.files import Folder
from auditframe.sources.scratch import new_scratch_path, write_through
from auditframe.sources.tables import empty_table

_LIBRARY_BY_SUFFIX = {
    ".json": "tokenizers",
    ".model": "sentencepiece",
    ".tiktoken": "tiktoken",
}
_COUNT_SCHEMA = "digest binary, n_tokens bigint"

# Approximate segment length. Encoding needs on the order of 100 bytes of memory per character.
_STRETCH_CHARS = 1 << 14
# Matches the last character of a word or sentence.
_WORD_END = re.compile(r"[\w.。](?=[ \n])")
# Matches a SentencePiece token that spans the end of a word. The library encodes a space as ▁.
_SPANNING_PIECE = re.compile("[^▁\n][▁\n]")


class Tokenizer(NamedTuple):
    """A vocabulary file's contents, serialised with each task so executors don't need the file."""

    library: str
    model: bytes
    pattern: str = ""

    @classmethod
    def load(
        cls, file: str, folder: str | None = None, pattern: str = ""
    ) -> "Tokenizer":
        """Load ``file`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

        The extension determines the library. A ``.tiktoken`` file also needs its split ``pattern``.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{file} ends in none of {', '.join(_LIBRARY_BY_SUFFIX)}")
        if bool(pattern) != (path.suffix == ".tiktoken"):
            raise ValueError(
                "give a split pattern for a .tiktoken file, and for no other"
            )
        return cls(_LIBRARY_BY_SUFFIX[path.suffix], path.read_bytes(), pattern)

    def version(self) -> str:
        """Return a digest of everything that affects counts: vocabulary, pattern and library."""
        header = f"{self.library} {metadata.version(self.library)} {self.pattern!r}\n"
        return hashlib.sha256(header.encode() + self.model).hexdigest()

    def encoder(self) -> Callable[[str], list[int]]:
        """Build a function that encodes a text without truncation, padding or special tokens.

        Libraries are imported lazily, so only the one in use needs to be installed.
        """
        if self.library == "sentencepiece":
            return self._pieces().encode
        if self.library == "tokenizers":
            import tokenizers

            model = tokenizers.Tokenizer.from_buffer(self.model)
            model.no_truncation()
            model.no_padding()
            return lambda text: model.encode(text, add_special_tokens=False).ids
        import tiktoken

        entries = map(bytes.split, filter(None, self.model.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        return tiktoken.Encoding(
            "counted", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def parts_words(self) -> bool:
        """Return whether the vocabulary guarantees that words are encoded independently.

        This holds for a SentencePiece BPE model, which merges by rank and so has integer scores, if
        none of its pieces spans the end of a word. A unigram model accumulates rounded scores over
        the whole text, and the other libraries can split on arbitrary patterns.
        """
        if self.library != "sentencepiece":
            return False
        processor = self._pieces()
        return all(
            processor.get_score(i).is_integer()
            and not _SPANNING_PIECE.search(processor.id_to_piece(i))
            for i in range(len(processor))
        )

    def _pieces(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(
            model_proto=self.model, add_bos=False, add_eos=False
        )


class TokenCache:
    """Token counts keyed by text ``digest``, in a Parquet table partitioned by ``tokenizer`` version.

    The table is append-only and each row is valid on its own, so neither partial writes nor jobs
    that store the same count can corrupt it. If no folder is given, a new scratch cache is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, folder or new_scratch_path(spark, "token-counts"))

    def read(self, tokenizer: Tokenizer) -> DataFrame:
        """Return the cached ``digest`` and ``n_tokens`` without listing other versions' files."""
        if not self._folder.exists(partition := f"tokenizer={tokenizer.version()}"):
            return empty_table(self._spark, StructType.fromDDL(_COUNT_SCHEMA))
        return self._spark.read.schema(_COUNT_SCHEMA).parquet(
            f"{self._folder.path}/{partition}"
        )

    def append(self, tokenizer: Tokenizer, counts: DataFrame) -> None:
        """Append counts to the cache, rebalancing them into reasonably sized files."""
        path = f"{self._folder.path}/tokenizer={tokenizer.version()}"
        counts.hint("rebalance").write.parquet(path, "append")


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache: TokenCache | None = None,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Count the tokens in each text, encoding only the texts missing from ``cache``.

    Texts are normalised before hashing and counting: null becomes an empty string, and invalid
    UTF-8 becomes U+FFFD. ``normalise`` can add further steps, such as unifying line endings. The
    digest is computed afterwards, so jobs that normalise differently can share a cache.

    Returns each row's key, the ``n_bytes`` and ``n_tokens`` of its normalised text, and a
    ``was_cached`` flag. Each row is counted from its own text, even if its id is null, and duplicate
    rows get the same result. Very long texts are not truncated. If :meth:`~Tokenizer.parts_words`
    is true, they are counted in segments split at word boundaries; otherwise the library can need
    on the order of 100 times the text's size in memory. Other columns are ignored, and empty input
    gives empty output.
    """
    cache = cache or TokenCache(docs.sparkSession)
    normalised_text = make_valid_utf8(
        or_empty(normalise(col("text")) if normalise else "text")
    )
    texts = select_keyed_texts(docs).withColumn("text", normalised_text)
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")
    digests = write_through(texts.select(*DOC_KEY, n_bytes, "digest"))

    digest_frequencies = count_by_group(digests, ["digest"], "copies")
    cached_counts = bloom_filter_rows(
        cache.read(tokenizer), digests, ["digest"]
    ).dropDuplicates(["digest"])
    distinct = write_through(digest_frequencies.join(cached_counts, "digest", "left"))
    misses = _get_distinct_cache_misses(texts.select("digest", "text"), distinct)
    count_fn = partial(
        _count_chunk_tokens,
        tokenizer,
        _STRETCH_CHARS if tokenizer.parts_words() else None,
    )
    new_counts = write_through(map_chunks(misses, count_fn, _COUNT_SCHEMA))
    if not new_counts.isEmpty():
        cache.append(tokenizer, new_counts)

    hits = distinct.dropna().selectExpr("digest", "n_tokens", "true AS was_cached")
    counts = hits.union(new_counts.withColumn("was_cached", lit(False)))
    return lookup(digests, counts, "digest").drop("digest")


def _get_distinct_cache_misses(texts: DataFrame, distinct: DataFrame) -> DataFrame:
    """Return one row per uncached text, using two Bloom filters to minimise the shuffle.

    Definite unique misses are kept and definite hits are dropped without a shuffle. The remaining
    texts are deduplicated within each task and then shuffled.
    """
    is_miss = isnull("n_tokens")
    misses = distinct.filter(is_miss)
    candidates, unique_misses = split_by_bloom_filter(
        texts, distinct.filter(~is_miss | (col("copies") > 1)), ["digest"]
    )
    candidates = bloom_filter_rows(candidates, misses, ["digest"]).dropDuplicates(
        ["digest"]
    )
    return unique_misses.union(
        candidates.join(misses.hint("merge"), "digest", "left_semi")
    )


def _count_chunk_tokens(
    tokenizer: Tokenizer, stretch: int | None, chunk: pa.RecordBatch
) -> dict:
    encode = tokenizer.encoder()
    counts = [
        _count_text_tokens(encode, text.as_py(), stretch) for text in chunk["text"]
    ]
    return {"digest": chunk["digest"], "n_tokens": counts}


def _count_text_tokens(
    encode: Callable[[str], list[int]], text: str, stretch: int | None
) -> int:
    """Count tokens in segments, splitting at the first word end after every ``stretch`` characters.

    Adjacent segments overlap by that word's last character, whose token count is subtracted. This
    cancels out anything the library adds to or trims from the start of a text.
    """
    total = start = 0
    while stretch and (word_end := _WORD_END.search(text, start + stretch)):
        total += len(encode(text[start : word_end.end()])) - len(encode(word_end[0]))
        start = word_end.start()
    return total + len(encode(text[start:]))
