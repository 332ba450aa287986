"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.errors import InvalidConfig
from tickloom.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    map_texts,
    to_struct_array,
    sanitise_text,
)
from tickloom.llm.tables import with_struct_fields

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern used to build the rank files. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Unicode whitespace, listed explicitly because the character classes in Python and tiktoken may be
# based on different Unicode versions.
_WHITESPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Boundaries that no SPLIT_PATTERN match or lookahead crosses: before whitespace that follows
# non-whitespace, before punctuation that follows a letter or digit, and between letters and digits.
_SAFE_SPLIT_PATTERN = re.compile(
    f"(?<=[^{_WHITESPACE}])[{_WHITESPACE}]|(?<=[0-9A-Za-zぁ-ゖァ-ヺ一-龥])[.,;:!?/、。，]"
    "|(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"
)

# What SPLIT_PATTERN matches in a long whitespace run, which can overflow tiktoken's stack.
_LONG_WHITESPACE_PATTERN = re.compile(
    f"((?<![{_WHITESPACE}])[{_WHITESPACE}]{{1024,}}(?![^{_WHITESPACE}]))"
)

# Without consecutive whitespace, the pattern needs no lookahead and so no backtracking stack.
_TWO_BLANKS = f"[{_WHITESPACE}]{{2}}"
_NO_LOOK_AHEAD = SPLIT_PATTERN.replace(r"\s+(?!\S)|\s+", r"\s")


@dataclass
class Tokenizer:
    """BPE tokenizer. The vocabulary is serialised with tasks, so only the driver needs the file.

    Long texts are encoded in pieces of about ``piece_chars`` characters without affecting the ids.
    """

    ranks: dict[bytes, int]
    piece_chars: int = 16_384

    @classmethod
    def load(
        cls, directory: str | None = None, filename: str = DEFAULT_RANK_FILE
    ) -> "Tokenizer":
        """Load a rank file from ``directory``, defaulting to ``$TOKENIZER_DIR``."""
        directory = directory or os.environ.get("TOKENIZER_DIR")
        if not directory:
            raise InvalidConfig(
                f"set TOKENIZER_DIR to the folder that holds {filename}"
            )
        fields = Path(directory, filename).read_bytes().split()
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "piece_chars": self.piece_chars}

    @cached_property
    def size(self) -> int:
        """Vocabulary size: the largest token id plus one."""
        return max(self.ranks.values()) + 1

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, treating special-token strings as ordinary text."""
        encoded = [
            np.concatenate(list(self._encode_pieces(text)))
            for text in texts.to_pylist()
        ]
        sizes = np.array([len(ids) for ids in encoded])
        return to_list_array(
            np.concatenate(encoded).astype(np.int32), sizes_to_offsets(sizes)
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, which may not end on a character boundary."""
        decode = self._by_pattern.decode_bytes
        rows = (ids.values for ids in token_ids)
        decoded = [
            None if ids is None else decode(ids.to_numpy().tolist()) for ids in rows
        ]
        return pa.array(decoded, pa.binary())

    def encode_each(self, strings: pa.Array) -> pa.ListArray:
        """Like ``encode``, but faster for many short strings. They must not contain line feeds."""
        is_fast_path = ~np.asarray(pc.match_substring_regex(strings, _TWO_BLANKS))
        lines = "\n".join(
            [*strings.filter(is_fast_path).to_numpy(zero_copy_only=False), ""]
        )
        ids = self._plain.encode_to_numpy(lines, disallowed_special=())
        newline_indices = np.flatnonzero(ids == self.ranks[b"\n"])
        offsets = np.concatenate(
            [[0], newline_indices - np.arange(len(newline_indices))]
        )
        encoded = to_list_array(
            np.delete(ids, newline_indices).astype(np.int32), offsets
        )
        if is_fast_path.all():
            return encoded
        combined = pa.concat_arrays(
            [self.encode(strings.filter(~is_fast_path)), encoded]
        )
        return combined.take(np.argsort(np.argsort(is_fast_path, kind="stable")))

    def _encode_pieces(self, text: str) -> Iterator[np.ndarray]:
        for piece in split_at_safe_boundaries(text, self.piece_chars):
            # Only oversized pieces can overflow the stack, so skip the regex search for the rest.
            parts = (
                _LONG_WHITESPACE_PATTERN.split(piece)
                if len(piece) > 2 * self.piece_chars
                else [piece]
            )
            for i, part in enumerate(parts):
                encoding = self._unsplit if i % 2 else self._by_pattern
                yield encoding.encode_to_numpy(part, disallowed_special=())

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )

    @cached_property
    def _by_pattern(self) -> tiktoken.Encoding:
        return self._encoding(SPLIT_PATTERN)

    @cached_property
    def _plain(self) -> tiktoken.Encoding:
        return self._encoding(_NO_LOOK_AHEAD)

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")


def split_at_safe_boundaries(text: str, piece_chars: int) -> Iterator[str]:
    """Split ``text`` at the first safe boundary after every ``piece_chars`` characters."""
    start = 0
    while match := _SAFE_SPLIT_PATTERN.search(text, start + piece_chars):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def encode_texts(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for the full text; null or empty text has no tokens."""
    token_ids = map_texts(sanitise_text(), tokenizer.encode, "array<int>")
    encoded = docs.withColumn("token_ids", token_ids)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_tokens(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the raw bytes of ``token_ids``. Preserves nulls; raises on unknown ids."""

    def decode(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and the ``decoded`` bytes of those ids in a single pass.

    Texts are never truncated, and null or empty text produces no tokens or bytes. Rows are
    processed independently without a shuffle, so duplicate rows and null ids are preserved.
    """

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        n_tokens = ids.value_lengths().cast(pa.int64())
        return to_struct_array(
            token_ids=ids, n_tokens=n_tokens, decoded=tokenizer.decode(ids)
        )

    schema = "token_ids array<int>, n_tokens long, decoded binary"
    return with_struct_fields(docs, map_texts(sanitise_text(), round_trip, schema))
