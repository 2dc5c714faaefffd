"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_TEXT, END = "<|endoftext|>", 50256


def rank_file(folder: str | None = None) -> bytes:
    """Content of the vocabulary's file in ``folder``, by default the one that
    TOKENIZER_DIR names. Read by the driver and sent to the tasks: 0.8 MB."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> Callable[[str], array]:
    """The function from a text to its ids, made once for each worker process.
    The end-of-text string becomes its own id."""
    import tiktoken
    table = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
    plain = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary

    def encode(text: str) -> array:
        first, *rest = text.split(END_TEXT)
        ids = array("I", plain(first))
        for part in rest:
            ids.append(END)
            ids.extend(plain(part))
        return ids

    return encode
