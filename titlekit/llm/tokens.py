"""Text tokenization with a published byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization regex used with the published rank files.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Long text is encoded in chunks, split between a word and the following space, which is always a token boundary.
# A chunk with no such boundary is split at the size limit, which may change its tokens but loses no text.
_MAX_CHUNK_CHARACTERS = 20_000
_CHUNK_PATTERN = re.compile(
    rf".{{1,{_MAX_CHUNK_CHARACTERS}}}(?:\Z|(?<=\S)(?= ))|.{{{_MAX_CHUNK_CHARACTERS}}}",
    re.DOTALL,
)


@dataclass(frozen=True)
class Tokenizer:
    """BPE tokenizer. The rank file's contents are serialized with each task, so executors do not need the file."""

    ranks: bytes

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a ``.tiktoken`` rank file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .strip()
        )

    @cached_property
    def end_id(self) -> int:
        """The end-of-document token id. This is the first unused id, so no text encodes to it."""
        return self.ranks.count(b"\n") + 1

    @cached_property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return np.dtype("<u2" if self.end_id < 1 << 16 else "<u4")

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text as token ids and append ``end_id``."""
        encoded_chunks = [
            self._encoding.encode_to_numpy(chunk, disallowed_special=())
            for chunk in _CHUNK_PATTERN.findall(text)
        ]
        return np.concatenate(
            [*encoded_chunks, [self.end_id]], dtype=self.dtype, casting="unsafe"
        )

    def decode(self, token_ids: np.ndarray) -> str:
        """Decode token ids back to text, skipping ``end_id``."""
        return self._encoding.decode(token_ids[token_ids != self.end_id].tolist())

    def __getstate__(self) -> dict[str, bytes]:
        return {"ranks": self.ranks}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.ranks.splitlines())
        }
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
