"""Byte-level BPE vocabularies, read from a tokenizer's JSON file."""

from __future__ import annotations

import json
from functools import lru_cache

# Cuts a text into contractions, words, numbers, runs of signs and white space, each with a leading space if there is one.
PRE_TOKENS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable ones for themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """(id of each piece, id of each special string)."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"] if t["special"]}
    letters = _byte_letters()
    pieces = {bytes(map(letters.__getitem__, p)): i for p, i in content["model"]["vocab"].items() if p not in special}
    return pieces, special
