"""A pretrained byte-pair encoding (BPE) tokenizer exposed as column expressions."""

import base64
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import tiktoken
from pyspark.sql import Column

from ridgepole.llm.texts import map_texts

FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer built from a rank file, which has one Base64-encoded token and its ID per line.

    The instance holds the file's contents, so executors do not need the file. `end_token` is appended to every text,
    so a null or empty text has one token. Special-token strings in the input are encoded as ordinary text.
    """

    ranks: bytes = field(repr=False)

    @classmethod
    def from_file(cls, path: str | None = None) -> Self:
        """Load a local rank file, defaulting to the multilingual one in the `TOKENIZER_DIR` directory."""
        return cls(
            Path(path or Path(os.environ[FOLDER_VARIABLE], DEFAULT_RANKS)).read_bytes()
        )

    @property
    def end_token(self) -> int:
        """The end-of-text token ID, one past the highest ID in the vocabulary."""
        return max(map(int, self.ranks.split()[1::2])) + 1

    def encoding(self) -> tiktoken.Encoding:
        """Build a tiktoken encoding for use in the current process."""
        entries = self.ranks.split()
        ranks = dict(zip(map(base64.b64decode, entries[::2]), map(int, entries[1::2])))
        # With no special tokens registered, the special-token scan would stop at every character.
        special_tokens = {"<|endoftext|>": self.end_token}
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )

    def tokens(self, text: Column | str) -> Column:
        """Encode the full text as an array of token IDs."""
        return map_texts(text, self._encoder, "array<int>")

    def count(self, text: Column | str) -> Column:
        """Count a text's `tokens` without transferring them out of the Python worker."""

        def make_counter() -> Callable[[str], int]:
            encode = self._encoder()
            return lambda value: len(encode(value))

        return map_texts(text, make_counter, "bigint")

    def _encoder(self) -> Callable[[str], np.ndarray]:
        encoding = self.encoding()
        end_token = np.array([self.end_token], np.uint32)

        def encode_chunks(text: str) -> list[np.ndarray]:
            try:
                return [encoding.encode_to_numpy(text, disallowed_special=())]
            except ValueError:
                # The split regex fails on about a million consecutive spaces, so encode each half separately.
                return encode_chunks(text[: len(text) // 2]) + encode_chunks(
                    text[len(text) // 2 :]
                )

        return lambda text: np.concatenate([*encode_chunks(text), end_token]).view(
            np.int32
        )
