"""Byte-level BPE token ids on the executors, from a tokenizer's JSON file.

The file's vocabulary is loaded as ranks into a fast encoder, which gives the
same ids as the tokenizer the file belongs to.  The driver reads the file and
sends its text along, so executors need no copy of it.
"""

from __future__ import annotations

import json
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, checked to hold a byte-level BPE."""
    text = Path(path).read_text(encoding="utf-8")
    encoder(text)
    return text


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> tiktoken.Encoding:
    """An encoder for the tokenizer given as JSON text.

    Raises ``ValueError`` unless it is a byte-level BPE whose token ids follow
    the order of its merges.
    """
    spec = json.loads(tokenizer)
    model, special = spec["model"], {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    if model.get("type") != "BPE" or "ByteLevel" not in json.dumps(spec.get("pre_tokenizer")) or spec.get("normalizer"):
        raise ValueError("a byte-level BPE without normalizer is needed")
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model["merges"]]
    order = [model["vocab"][token] for token in merged]
    if order != sorted(order):
        raise ValueError("token ids must follow the order of merges")
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(tokenizer: str, text: str | None) -> np.ndarray:
    """Token ids of a text; a null text has none.  Names of special tokens in the text become those tokens."""
    return encoder(tokenizer).encode_to_numpy(text or "", allowed_special="all")
