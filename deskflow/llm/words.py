"""Splitting text into words that BPE tokenizers encode independently."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import chain

import regex

# A single space before a visible character starts a new word; byte-level
# tokenizers split there whatever stands around it.
UNEVEN = re.compile(r" \s| \Z")
BREAK = re.compile(r" (?=\S)")

# The split pattern of the byte-level vocabularies: contractions, then letters,
# digits or other characters with the space before them, then white space.
BYTE_LEVEL = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def split_words(text: str) -> list[str]:
    """``text`` cut at spaces before visible characters, without those spaces.

    Joining the words with one space gives the text back.
    """
    return BREAK.split(text) if UNEVEN.search(text) else text.split(" ")


def byte_level_parts(word: str) -> list[str]:
    """The parts of a word, its leading space included, that merge separately."""
    return [word] if word[1:].isalpha() and word[0] == " " else BYTE_LEVEL.findall(word)


class Recent(dict):
    """A table of about ``entries`` keys that forgets those not used for longest.

    When it is full, a new generation starts; keys of the one before are taken over
    when they are used again, and the rest is dropped with the next generation.
    """

    def __init__(self, entries: int):
        super().__init__()
        self.entries, self.before = entries, {}

    def missing(self, keys: set) -> set:
        """The keys that are not held; the others stay for this generation."""
        if len(self) > self.entries // 2:
            self.before = dict(self)
            self.clear()
        new = keys - self.keys()
        known = new & self.before.keys()
        self.update(zip(known, map(self.before.__getitem__, known)))
        return new - known


class WordTable(Recent):
    """Results per word, computed for all new words of a batch at once.

    ``parts_of`` splits a word into parts, ``encode`` gives one result per part
    and ``join`` makes a word's result of several. About ``entries`` words, and as
    many parts, are kept between batches, so memory follows that bound or the words
    of one batch.
    """

    def __init__(self, parts_of: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable],
                 join: Callable[[Iterable], object], entries: int = 500_000):
        super().__init__(entries)
        self.parts_of, self.encode, self.join = parts_of, encode, join
        self.parts = Recent(entries)

    def learn(self, words: set[str]) -> None:
        new = list(self.missing(words))
        split = list(map(self.parts_of, new))
        parts = list(self.parts.missing(set(chain.from_iterable(split))))
        if parts:
            self.parts.update(zip(parts, self.encode(parts), strict=True))
        known, join = self.parts.__getitem__, self.join
        for word, own in zip(new, split, strict=True):
            self[word] = known(own[0]) if len(own) == 1 else join(map(known, own))
