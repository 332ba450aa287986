"""Tests that byte-level BPE matches tiktoken regardless of chunking and decodes losslessly."""

from dataclasses import replace

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS_SCHEMA, documents, random_text
from tests.rows import table, values
from tickloom.llm.bpe import (
    SPLIT_PATTERN,
    decode_tokens,
    encode_and_decode,
    encode_texts,
)


@pytest.fixture(scope="module")
def plain(tokenizer):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )


def test_chunking_at_safe_boundaries_preserves_token_ids(tokenizer, plain):
    chunked_tokenizers = [replace(tokenizer, piece_chars=size) for size in (1, 6)]

    @settings(deadline=None, max_examples=300)
    @given(st.text("ast'lré漢1٣ \t\n\r\x1c\xa0 .,!/。_😀", max_size=40))
    def assert_matches_tiktoken(text):
        for chunked_tokenizer in chunked_tokenizers:
            assert chunked_tokenizer.encode(pa.array([text])).to_pylist() == [
                plain.encode_ordinary(text)
            ]

    assert_matches_tiktoken()


def test_long_unicode_texts_without_whitespace_match_tiktoken(tokenizer, plain):
    all_chars = [chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    used_plane_chars = all_chars[:0x33000] + all_chars[0xDF800:0xDFA00]
    non_whitespace = [
        char for char in used_plane_chars + all_chars[::97] if not char.isspace()
    ]
    texts = [
        "'s".join(non_whitespace),
        "".join(non_whitespace),
        "x1" * 20_000 + "a\u0558's",
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(plain.encode_ordinary, texts)
    )


def test_long_whitespace_runs_match_tiktoken_and_do_not_crash(tokenizer, plain):
    runs = [
        whitespace * 20_000
        for whitespace in ("  ", "\xa0\xa0", "\n\u3000", " \x1c", "\u2028 ")
    ]
    texts = [
        f"{prefix}{run}{suffix}"
        for run in runs
        for prefix, suffix in [("", "a"), ("a", ""), "1!"]
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(plain.encode_ordinary, texts)
    )
    oversized_run = pa.array(["\xa0" * 1_100_000])
    assert tokenizer.decode(tokenizer.encode_each(oversized_run)) == oversized_run.cast(
        pa.binary()
    )


def test_short_strings_are_encoded_independently(tokenizer, plain):
    strings = [
        " a\xa0",
        " \xa0b",
        "",
        "\r",
        "<|endoftext|>",
        " it's ",
        "a\xa0\xa0b",
        " 12",
    ]
    expected = [plain.encode_ordinary(string) for string in strings]
    assert tokenizer.encode_each(pa.array(strings)).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, tokenizer, plain):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "a\0b",
        random_text(60_000, 1, "cc"),
        " " * 40_000 + "z" * 40_000,
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = table(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "token_ids", F.lit("clashes")
    )
    encoded = encode_and_decode(docs, tokenizer).collect()
    assert len(encoded) == len(rows)
    for row in encoded:
        assert row.token_ids == plain.encode_ordinary(row.text or "")
        assert row.n_tokens == len(row.token_ids)
        assert row.decoded == (row.text or "").encode()


def test_decoding_partial_character_returns_raw_bytes(spark, tokenizer):
    encoded = encode_texts(documents(spark, ["𓀀", None]), tokenizer)
    first_token = F.when(F.col("n_tokens") > 0, F.slice("token_ids", 1, 1))
    decoded = decode_tokens(encoded.withColumn("token_ids", first_token), tokenizer)
    assert values(decoded, "decoded", "doc_id") == [b"\xf0", None]


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert encode_and_decode(documents(spark, []), tokenizer).collect() == []
