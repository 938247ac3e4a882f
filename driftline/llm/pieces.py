"""Byte-level BPE tokens of whole texts, encoding each distinct word once.

The vocabulary comes from a tokenizer's JSON file. Its pattern never joins words
across white space, so a word with the space before it, and the white space
between two words, are units whose tokens don't depend on their neighbours: they
are computed once and looked up afterwards. Special strings in a text are their
special tokens, as is the default of the tokenizer file's own library.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern of byte-level BPE files that leave it to the default.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Distinct words that a process remembers; further ones are encoded each time.
REMEMBERED, LONGEST = 700_000, 100


def _bytes_of_letters() -> dict[str, int]:
    """The file writes each byte as a letter: printable ones as themselves, the
    others as the letters from U+0100 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def encoder(path: str) -> tuple[Callable[[str], list[int]], tuple[str, ...]]:
    """A function from a unit to its token ids under the JSON file at ``path``,
    and the file's special strings.

    Raises ValueError for a file of another kind, whose ids it couldn't give."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if model.get("type", "BPE") != "BPE" or not plain or spec.get("normalizer") or merged != sorted(merged):
        raise ValueError(f"{path} is no byte-level BPE file with ids in merge order")
    letters = _bytes_of_letters()
    ranks = {bytes(letters[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
    made = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    # The pattern looks ahead from every place of a run of white space, which takes too much memory for a long one.
    gaps = tiktoken.Encoding("gaps", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
    encode = lambda unit: gaps.encode_ordinary(unit) if _GAP.fullmatch(unit) else made.encode(unit, allowed_special="all")
    return encode, tuple(special)


# White space as the pattern has it.
_GAP = re.compile("([\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+)")


def units(text: str, special: tuple[str, ...]) -> Iterator[str]:
    """The units of a text, in order: words, with the space before them if any,
    and the other white space. ``special`` strings never take a space."""
    parts = _GAP.split(text)
    if parts[0]:
        yield parts[0]
    for gap, word in zip(parts[1::2], parts[2::2]):
        if not word or word.startswith(special):
            yield gap
            if word:
                yield word
            continue
        if len(gap) > 1:
            yield gap[:-1]
        if gap[-1] == " ":
            yield " " + word
        else:
            yield gap[-1]
            yield word


def _single_gaps(text: str) -> bool:
    """Whether all white space is single spaces and line breaks between words."""
    return text.replace("\n", " ").split(" ") == text.split()


class Counter(dict):
    """Number of tokens by word, counted when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.encode, self.special = encoder(path)
        self.line_break = len(self.encode("\n"))

    def __missing__(self, word: str) -> int:
        n = len(self.encode(word))
        if len(self) < REMEMBERED and len(word) <= LONGEST:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        if not _single_gaps(text):
            return sum(map(self.__getitem__, units(text, self.special)))
        lines = text.split("\n")
        total = self.line_break * (len(lines) - 1)
        for line in lines:
            first, *rest = line.split(" ")
            total += self[first] + sum(map(self.__getitem__, map(" ".__add__, rest)))
        return total


class Ids(dict):
    """Token ids by word, as little-endian 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.encode, self.special = encoder(path)
        self.line_break = self._packed("\n")

    def _packed(self, text: str) -> bytes:
        return np.array(self.encode(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        packed = self._packed(word)
        if len(self) < REMEMBERED and len(word) <= LONGEST:
            self[word] = packed
        return packed

    def of(self, text: str) -> bytes:
        if not _single_gaps(text):
            return b"".join(map(self.__getitem__, units(text, self.special)))
        out = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            out.append(b"".join([self[first], *map(self.__getitem__, map(" ".__add__, rest))]))
        return self.line_break.join(out)


@lru_cache(maxsize=2)
def counter(path: str) -> Counter:
    return Counter(path)


@lru_cache(maxsize=2)
def ids(path: str) -> Ids:
    return Ids(path)
