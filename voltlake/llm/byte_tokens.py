"""Byte-level BPE files as ``tiktoken`` encodings, which give the same ids several
times faster than the library that the files are written for."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable ones for themselves, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


def encoding_of(model: dict, name: str = "model") -> tuple[tiktoken.Encoding, list[bytes]]:
    """The encoding of a byte-level BPE ``model``, as ``tokenizers`` writes it, without
    its special tokens, and the bytes of every id. Fails if ids are not in merge
    order, because ``tiktoken`` merges the pair with the smallest id first."""
    merged = [pair.replace(" ", "") if isinstance(pair, str) else "".join(pair)
              for pair in model["merges"]]
    ids = [model["vocab"][text] for text in merged]
    if any(a >= b for a, b in zip(ids, ids[1:], strict=False)):
        raise ValueError(f"{name}: token ids are not in the order of the merges")
    letter = _letters()
    tokens = {text: bytes(letter[c] for c in text) for text in {*letter, *merged}}
    ranks = {token: model["vocab"][text] for text, token in tokens.items()}
    table = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        table[k] = token
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), table


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """As ``encoding_of``, for the model in a byte-level ``tokenizers`` file."""
    with open(path, encoding="utf-8") as file:
        return encoding_of(json.load(file)["model"], path)
