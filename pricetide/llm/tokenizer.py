"""Token ids of whole texts, exactly as the `tokenizers` library gives them.

Byte-level BPE vocabularies whose merges rank by id describe the same encoding
that `tiktoken` runs several times faster. Texts that both libraries split
alike (Latin characters) take that path; every other text and every other kind
of tokenizer is encoded by `tokenizers` itself.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

_PIECES = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
_SPACE_RUN = re.compile(r"\s\s")
_NOT_LATIN = re.compile("[^\x00-ͯ]")


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _ranked(spec: dict) -> tiktoken.Encoding | None:
    """The faster encoder, where ``spec`` is one it can stand for."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
    if model.get("type") != "BPE" or not plain or spec.get("normalizer") or model.get("ignore_merges"):
        return None
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])):
        return None
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    symbols = _byte_of_symbol()
    ranks = {bytes(symbols[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("ranked", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes texts without begin, end or other added tokens; special strings
    inside a text become their own ids, as is the library's default."""

    def __init__(self, spec: str):
        self._exact = Tokenizer.from_str(spec)
        self._exact.no_truncation()
        self._exact.no_padding()
        self._fast = _ranked(json.loads(spec))

    def ids(self, text: str | None) -> np.ndarray:
        """Ids as little-endian unsigned 32-bit integers; NULL is empty."""
        if not text:
            return np.empty(0, "<u4")
        if self._fast and not _SPACE_RUN.search(text) and (text.isascii() or not _NOT_LATIN.search(text)):
            return self._fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)
        return np.array(self._exact.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@functools.lru_cache(maxsize=4)
def encoder(spec: str) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    return Encoder(spec)


def read_spec(path: str) -> str:
    """The content of a tokenizer .json file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
