"""Token counts of whole texts under a byte-level BPE tokenizer.

Rank-synchronous array merging: the distinct words of a batch lie end to end in
one numpy array. Each step finds every word's lowest-ranked pair of neighbours
and merges it in all words at once; when no word has a pair left, the symbols
that survive are its tokens. Text is never passed through a tokenizer library.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deskflow.llm.words import WordTable, byte_level_parts, split_words
from deskflow.llm.workers import id_and_text, map_batches, shared_model, slices, tokenizer_file

NO_RANK = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(byte if byte in plain else next(others)) for byte in range(256)]


class RaggedMerger:
    """The merges of a ``tokenizers`` BPE file, applied to many words at once."""

    def __init__(self, file: bytes):
        model = json.loads(file)["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(vocab.values()) + 1
        self.first = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.last = np.array([vocab[c + suffix] for c in byte_symbols()], np.int64)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        # Pairs in hashed slots: a few probes per lookup instead of a binary search.
        self.shift, self.probes = 64 - 18, 0
        self.keys = np.full(1 << 18, -1, np.int64)
        self.ranks = np.full(1 << 18, NO_RANK, np.int32)
        self.made = np.zeros(1 << 18, np.int64)
        rank, slot = np.arange(len(keys), dtype=np.int32), self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            _, winners = np.unique(np.where(free, slot, -1), return_index=True)
            winners = winners[free[winners]]
            self.keys[slot[winners]], self.ranks[slot[winners]] = keys[winners], rank[winners]
            self.made[slot[winners]] = made[winners]
            left = np.ones(len(keys), bool)
            left[winners] = False
            keys, made, rank = keys[left], made[left], rank[left]
            slot = (slot[left] + 1) & (len(self.keys) - 1)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(self.shift)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each pair; a slot of rank NO_RANK if it never merges."""
        slot = self._slot(keys)
        seeking = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(seeking):
            slot[seeking] = (slot[seeking] + 1) & (len(self.keys) - 1)
            held = self.keys[slot[seeking]]
            seeking = seeking[(held != keys[seeking]) & (held != -1)]
        return slot

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words end to end, and the number of ids of each word.
        Words are not empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(lengths) - 1
        symbols = self.first[data]
        symbols[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_symbols, done_words = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            inside = np.append(word[1:] == word[:-1], False)
            slot = self._find(symbols * self.size + np.append(symbols[1:], 0))
            rank = np.where(inside, self.ranks[slot], NO_RANK)
            lowest = np.minimum.reduceat(rank, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            active = np.repeat(lowest < NO_RANK, sizes)
            if not active.all():
                done_symbols.append(symbols[~active])
                done_words.append(word[~active])
            chosen = active & (rank == np.repeat(lowest, sizes))
            # In a run such as "aaa" pairs overlap: take every other one.
            at = np.flatnonzero(chosen)
            run_start = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            place = np.arange(len(at)) - np.repeat(run_start, np.diff(np.append(run_start, len(at))))
            at = at[place % 2 == 0]
            symbols[at] = self.made[slot[at]]
            active[at + 1] = False
            symbols, word = symbols[active], word[active]
        symbols = np.concatenate(done_symbols) if done_symbols else symbols
        word = np.concatenate(done_words) if done_words else word
        order = np.argsort(word, kind="stable")
        return symbols[order], np.bincount(word, minlength=len(words))


class TokenCounter:
    """Counts the tokens of texts; special strings count as one token each."""

    def __init__(self, file: bytes):
        merger = RaggedMerger(file)
        self.specials = [token["content"] for token in json.loads(file)["added_tokens"]]
        self.words = WordTable(byte_level_parts,
                               lambda parts: merger.merge([p.encode() for p in parts])[1].tolist(), sum)

    def count(self, texts: list[str]) -> list[int]:
        pieces, owners = [], []
        for i, text in enumerate(texts):
            for piece in self._around_specials(text):
                pieces.append(piece)
                owners.append(i)
        totals = [-1] * len(texts)  # one special string between two pieces
        split = []
        needed: set[str] = set()
        for piece in pieces:
            first, *rest = split_words(piece)
            words = [" " + word for word in rest]
            if first:
                words.append(first)
            needed.update(words)
            split.append(words)
        self.words.learn(needed)
        for i, words in zip(owners, split, strict=True):
            totals[i] += 1 + sum(map(self.words.__getitem__, words))
        return totals

    def _around_specials(self, text: str) -> list[str]:
        pieces = [text]
        for special in self.specials:
            if special in text:
                pieces = [part for piece in pieces for part in piece.split(special)]
        return pieces


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                 tokenizer: str = "byte_bpe_50k.json", tokenizer_dir: str | None = None) -> DataFrame:
    """The UTF-8 bytes and tokens of every text: (id, n_bytes, n_tokens).

    Counts equal those of the ``tokenizers`` library without truncation or added
    tokens. One row per input row, repeated rows included; a null or empty text
    has 0 bytes and 0 tokens, and a null id stays null.
    """
    model = shared_model(docs.sparkSession, tokenizer_file(tokenizer, tokenizer_dir), TokenCounter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = model()
        for batch in batches:
            texts = batch.column(1).to_pylist()
            tokens = [n for a, b in slices(texts) for n in counter.count(texts[a:b])]
            sizes = [len(text.encode()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64())],
                names=[id_col, "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(id_and_text(docs, id_col, text_col), run,
                       f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint")
