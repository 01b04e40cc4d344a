import hashlib
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, repeat

from orderlake.llm import byte_pairs, queries
from orderlake.llm.arrays import BATCH_BYTES, bounded_slices
from orderlake.llm.byte_pairs import (
    SPLIT_PATTERN,
    TreeEncoder,
    decode_ids,
    encode_texts,
    read_ranks,
)
from orderlake.llm.token_cache import TokenCache, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    generate_words,
)


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(queries.BYTE_PAIR_RANKS)


def build_tiktoken_encoding(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"(?s).+"])
def test_token_ids_match_tiktoken_and_round_trip(spark, path, pattern):
    adversarial_texts = [
        "a" * 20_001,
        " " * 3000,
        "ab" * 4000,
        "<|endoftext|>",
        "".join(generate_words(1, 3000)),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *adversarial_texts, generate_text(2, 20_000)]),
        (None, "same"),
        (None, "same"),
    ]
    docs = create_documents_df(spark, rows, ids=7, decoded=8, other="kept")
    actual = decode_ids(encode_texts(docs, path, pattern), path).collect()

    reference = build_tiktoken_encoding(read_ranks(path), pattern)
    assert len(actual) == len(rows)
    for row in actual:
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(
            row.text or ""
        )
        assert (row.decoded, row.other) == ((row.text or "").encode(), "kept")


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    st.lists(st.text("abc", max_size=40), min_size=3, max_size=3),
)
def test_join_is_associative_and_matches_direct_merge_for_any_ranks(
    merged_tokens, parts
):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder, text = TreeEncoder(ranks), "".join(parts)
    a, b, c = (encoder.encode(part.encode()) for part in parts)
    joined = encoder.join(encoder.join(a, b), c)
    assert joined == encoder.join(a, encoder.join(b, c)) == encoder.merge(text.encode())
    if text.encode() not in ranks:
        assert list(joined) == build_tiktoken_encoding(ranks).encode_ordinary(text)


def test_recent_unicode_letters_and_digits_split_like_tiktoken(path):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = [
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    texts = [f"é{char}'s\n" for char in (*recent_chars, *alphanumerics[::50])]
    ranks = read_ranks(path)
    encoded = TreeEncoder(ranks).encode_all(pa.array(texts, pa.binary())).to_pylist()

    reference = build_tiktoken_encoding(ranks)
    for text, ids in zip(texts, encoded, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)


def test_token_ids_are_unchanged_when_cache_is_full():
    cache = TokenCache(lambda values: values, max_bytes=400)
    for seed in (1, 2, 1, 3, 2):
        words = generate_words(seed, 50)
        encoded = cache.encode(
            pa.array(words).dictionary_encode(), np.array([0, 0, 50])
        )
        assert encoded.to_pylist() == [b"", "".join(words).encode()]


def test_arrow_batch_size_is_bounded_for_long_texts(spark, tmp_path, monkeypatch):
    def checked_slices(values: pa.Array) -> list[slice]:
        if values.nbytes > 2 * BATCH_BYTES:
            raise MemoryError(f"a batch of {values.nbytes} bytes")
        return bounded_slices(values)

    monkeypatch.setattr(byte_pairs, "bounded_slices", checked_slices)
    text = repeat(lit(" word"), 20_000).alias("text")
    docs = spark.range(0, 150, numPartitions=1).select(col("id").alias("doc_id"), text)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.byte_pair_round_trip(spark, str(tmp_path)).collect()
    digest = hashlib.sha256(b" word" * 20_000).hexdigest()
    assert [row.decoded_sha256 for row in actual] == [digest] * 150


def test_empty_table(spark, path):
    assert (
        decode_ids(encode_texts(create_documents_df(spark, []), path), path).collect()
        == []
    )


def test_query_digests_match_tiktoken(spark, sample_dir, path):
    encoding = build_tiktoken_encoding(read_ranks(path))
    expected = set()
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        ids = np.array(encoding.encode_ordinary(row.text), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids, row.text.encode())
        )
        expected.add((row.doc_id, len(ids), *digests))
    assert (
        set(map(tuple, queries.byte_pair_round_trip(spark, sample_dir).collect()))
        == expected
    )
