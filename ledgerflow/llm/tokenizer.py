"""Byte-level BPE encoding of texts with a public vocabulary of ranks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken

# The usual split of text for byte-level vocabularies: contractions, words,
# numbers, other characters and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str | None = None) -> bytes:
    """A vocabulary file of base64 tokens and ranks; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


class TextEncoder:
    """Encodes texts to int32 token ids.

    Ids from ``size`` on are free for reserved tokens; text never encodes to
    them. Only the vocabulary travels to the workers.
    """

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        tokens = [line.split() for line in ranks.splitlines() if line]
        known = {base64.b64decode(token): int(rank) for token, rank in tokens}
        self.size = max(known.values()) + 1
        self.coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})

    def __reduce__(self) -> tuple:
        return _encoder, (self.ranks,)

    def encode(self, text: str | None) -> np.ndarray:
        return np.array(self.coder.encode_ordinary(text or ""), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return self.coder.decode_bytes(ids.tolist()).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> TextEncoder:
    # A worker builds the coder once, however many broadcasts bring it the same vocabulary.
    return TextEncoder(ranks)
