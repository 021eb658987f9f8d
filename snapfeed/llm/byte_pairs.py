"""Byte-level vocabularies: the bytes of each token, and a fast encoder with the vocabulary's own results."""

from __future__ import annotations

import json
from functools import lru_cache

import tiktoken

#: How a byte-level vocabulary cuts text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def token_bytes(tokenizer_json: str) -> dict[bytes, int]:
    """The bytes of each ordinary token of a ``tokenizers`` file, with its id."""
    # The file writes each byte as a printable character: itself, or one from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    byte_of = {chr(b if b in shown else next(hidden)): b for b in range(256)}
    file = json.loads(tokenizer_json)
    added = {t["content"] for t in file["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in added}


@lru_cache(maxsize=1)
def byte_encoder(tokenizer_json: str) -> tiktoken.Encoding:
    """An encoder with the ids that the ``tokenizers`` library gives for this file, at several times its speed.

    ``encode_ordinary`` takes the strings of special tokens as plain text;
    ``encode(text, allowed_special="all")`` gives them their own ids. Ids must
    follow the order of the merges, as they do in byte-level vocabularies. A
    Python worker keeps the last encoder for its next tasks.
    """
    added = {t["content"]: t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=token_bytes(tokenizer_json), special_tokens=added)
