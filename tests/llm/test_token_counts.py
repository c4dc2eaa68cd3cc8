"""Test token counts against the tokenizer libraries, and cache reuse across runs."""

import base64
import os
import random
from pathlib import Path

import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql.functions import lit, replace

from auditframe.llm import bloom, token_counts
from auditframe.llm.token_counts import TokenCache, Tokenizer, count_tokens
from tests.llm.corpus import documents, make_prose, with_conflicting_columns
from tests.support import sort_rows, rows_of

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"


def vocabulary(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=str(vocabulary(name))
        ).encode
    if name.endswith(".json"):
        model = tokenizers.Tokenizer.from_file(str(vocabulary(name)))
        return lambda text: model.encode(text, add_special_tokens=False)
    entries = map(bytes.split, vocabulary(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        name, pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    "name", [SENTENCEPIECE_MODEL, "word_bpe_49k.json", "byte_bpe_50k.tiktoken"]
)
def test_edge_case_counts_match_reference_tokenizer(spark, odd_rows, name):
    rows = odd_rows + [(20, "<s>special</s> strings <|endoftext|> <unk>")]
    tokenizer = Tokenizer.load(
        name, pattern=PRETOKENIZE_PATTERN * name.endswith(".tiktoken")
    )
    counts = count_tokens(
        with_conflicting_columns(documents(spark, rows), "digest", "n_tokens"),
        tokenizer,
    )
    encode = load_reference_encoder(name)
    assert rows_of(counts, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    )


@pytest.mark.parametrize("stretch", [1, 17])
def test_chunked_count_matches_full_text_count(spark, monkeypatch, stretch):
    monkeypatch.setattr(token_counts, "_STRETCH_CHARS", stretch)
    rng = random.Random(1)
    tokenizer = Tokenizer.load(SENTENCEPIECE_MODEL)
    encode = load_reference_encoder(SENTENCEPIECE_MODEL)
    parts = [
        *"   \n\n\r\t\xa0▁._7。語😀é",
        *"the ing A e\u0301 ﬁ <s> </s> ;".split(),
        " " * 19,
    ]
    rows = [(n, "".join(rng.choices(parts, k=n % 90))) for n in range(3000)]
    counts = count_tokens(documents(spark, rows), tokenizer)
    assert tokenizer.parts_words()
    assert rows_of(counts, "doc_id", "n_tokens") == [
        (n, len(encode(text))) for n, text in rows
    ]


def test_long_text_is_encoded_in_small_chunks():
    text = make_prose(1, 50_000)
    encode = load_reference_encoder(SENTENCEPIECE_MODEL)
    lengths = []

    def encode_spy(chunk: str) -> list[int]:
        lengths.append(len(chunk))
        return encode(chunk)

    assert token_counts._count_text_tokens(encode_spy, text, 1000) == len(encode(text))
    assert max(lengths) < 1100 and sum(lengths) < 1.01 * len(text)


def test_vocabulary_with_multiword_token_disables_chunking(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "_STRETCH_CHARS", 1)
    # The synthetic token "▁of▁the" replaces a token of the same byte length.
    original = Tokenizer.load(SENTENCEPIECE_MODEL)
    replacement = ("\n\v▁question".encode(), "\n\v▁of▁the".encode())
    multiword = original._replace(model=original.model.replace(*replacement))
    text = "one of the two"
    assert len(multiword.encoder()(text)) == 3 and not multiword.parts_words()
    assert rows_of(
        count_tokens(documents(spark, [(1, text)]), multiword), "n_tokens"
    ) == [(3,)]


@pytest.mark.parametrize("filter_bits", [20, 1])
def test_each_distinct_text_is_encoded_once_across_runs(
    spark, tmp_path, monkeypatch, filter_bits
):
    monkeypatch.setattr(bloom, "_BLOCK_BITS", filter_bits)
    tokenizer = Tokenizer.load(SENTENCEPIECE_MODEL)
    encode = load_reference_encoder(SENTENCEPIECE_MODEL)
    cache, seen = TokenCache(spark, str(tmp_path)), set()
    for seeds in (range(300), range(200, 500)):
        rows = list(
            enumerate(
                make_prose(n, 12) for n in [*seeds, *seeds[::7], *[seeds[-1]] * 200]
            )
        )
        counts = count_tokens(documents(spark, rows), tokenizer, cache)
        expected = [(doc_id, len(encode(text)), text in seen) for doc_id, text in rows]
        assert rows_of(counts, "doc_id", "n_tokens", "was_cached") == expected
        seen |= {text for _, text in rows}
        assert cache.read(tokenizer).count() == len(seen)


def test_cached_counts_are_reused_only_for_same_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.load(SENTENCEPIECE_MODEL)
    other_tokenizer = Tokenizer.load("byte_bpe_50k.json")
    docs = documents(spark, [(1, "one")])
    cache = TokenCache(spark, str(tmp_path))
    # An incorrect count makes cache hits detectable. Store it twice to simulate writes by two jobs.
    fake_entry = docs.selectExpr("unhex(sha2(text, 256)) AS digest", "99L AS n_tokens")
    cache.append(tokenizer, fake_entry.union(fake_entry))
    assert rows_of(count_tokens(docs, tokenizer, cache), "n_tokens", "was_cached") == [
        (99, True)
    ]
    assert rows_of(
        count_tokens(docs, other_tokenizer, cache), "n_tokens", "was_cached"
    ) == [(1, False)]


def test_texts_equal_after_normalisation_share_cache_entry(spark):
    tokenizer = Tokenizer.load(SENTENCEPIECE_MODEL)
    cache = TokenCache(spark)
    # Deliberately malformed input: the byte 0xFF is invalid UTF-8.
    malformed_df = spark.sql("SELECT 3L, CAST(X'610AFF' AS string)")
    docs = documents(spark, [(1, "a\r\n�"), (2, "a\n�")]).union(malformed_df)
    counts = count_tokens(docs, tokenizer, cache, lambda text: replace(text, lit("\r")))
    expected = (5, len(load_reference_encoder(SENTENCEPIECE_MODEL)("a\n�")))
    assert rows_of(counts, "n_bytes", "n_tokens") == [expected] * 3
    assert cache.read(tokenizer).count() == 1


def test_truncation_and_padding_settings_change_version_but_not_encoding(tmp_path):
    model = tokenizers.Tokenizer.from_file(str(vocabulary("byte_bpe_50k.json")))
    model.enable_truncation(4)
    model.enable_padding(length=4)
    model.save(str(tmp_path / "byte_bpe_50k.json"))
    original, modified = (
        Tokenizer.load("byte_bpe_50k.json", path) for path in (None, str(tmp_path))
    )
    assert original.version() != modified.version()
    assert all(
        modified.encoder()(text) == original.encoder()(text)
        for text in ("a", make_prose(1, 50))
    )


@pytest.mark.parametrize("name", ["vocabulary.txt", "byte_bpe_50k.tiktoken"])
def test_load_rejects_unsupported_format_or_missing_pattern(name):
    with pytest.raises(ValueError, match="tiktoken"):
        Tokenizer.load(name)


def test_empty_input_returns_no_rows(no_docs):
    assert count_tokens(no_docs, Tokenizer.load(SENTENCEPIECE_MODEL)).collect() == []
