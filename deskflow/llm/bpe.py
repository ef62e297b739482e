"""Byte-level BPE encoding and decoding of whole texts.

Two tiers resolve a pre-token. A minimal perfect hash over the vocabulary finds
those that are a token themselves. The others start as single bytes linked in
text order, and a heap yields the lowest-ranked pair of neighbours to merge next.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.words import WordTable, byte_level_parts, split_words
from deskflow.llm.workers import id_and_text, map_batches, shared_model, slices, tokenizer_file


def read_ranks(file: bytes) -> list[bytes]:
    """Tokens by rank from a rank file: base64 of the bytes and the rank per line."""
    pairs = (line.split() for line in file.splitlines() if line)
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    return [token for _, token in ranked]


class PerfectHash:
    """Minimal perfect hash from each of ``keys`` to its index.

    Keys fall into small buckets; each bucket stores the seed that sends all its
    keys to free slots. Large buckets choose first; a bucket of one key stores
    the slot itself, as ``-1 - slot``. There are as many slots as keys.
    """

    def __init__(self, keys: list[bytes], per_bucket: int = 2):
        self.keys, size = keys, len(keys)
        self.seeds = [0] * (size // per_bucket + 1)
        self.slots = [-1] * size
        buckets: list[list[int]] = [[] for _ in self.seeds]
        for i, key in enumerate(keys):
            buckets[xxhash.xxh3_64_intdigest(key) % len(buckets)].append(i)
        for b in sorted(range(len(buckets)), key=lambda b: -len(buckets[b])):
            if len(buckets[b]) < 2:
                break
            seed = 1
            while True:
                places = [xxhash.xxh3_64_intdigest(keys[i], seed) % size for i in buckets[b]]
                if len({*places}) == len(places) and all(self.slots[p] < 0 for p in places):
                    break
                seed += 1
            self.seeds[b] = seed
            for i, place in zip(buckets[b], places, strict=True):
                self.slots[place] = i
        free = (slot for slot, held in enumerate(self.slots) if held < 0)
        singles = [(b, bucket[0]) for b, bucket in enumerate(buckets) if len(bucket) == 1]
        for (b, i), slot in zip(singles, list(free)):
            self.seeds[b], self.slots[slot] = -1 - slot, i

    def find(self, key: bytes) -> int:
        """Index of ``key``, or -1 if it is not one of the keys."""
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % len(self.seeds)]
        slot = -1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % len(self.slots)
        index = self.slots[slot]
        return index if self.keys[index] == key else -1


class BytePairCoder:
    """Encodes texts to token ids and back, as the ``tiktoken`` library does for
    ordinary text. A token's id is its rank."""

    def __init__(self, file: bytes):
        self.tokens = read_ranks(file)
        self.whole = PerfectHash(self.tokens)
        self.rank = {token: rank for rank, token in enumerate(self.tokens)}
        self.singles = [self.rank[bytes([byte])] for byte in range(256)]
        self.pairs = {(*token,): rank for rank, token in enumerate(self.tokens) if len(token) == 2}
        self.words = WordTable(byte_level_parts, lambda parts: [self.encode_part(p) for p in parts], b"".join,
                               entries=250_000)

    def encode_part(self, part: str) -> bytes:
        data = part.encode()
        index = self.whole.find(data)
        ids = [index] if index >= 0 else self.merge(data)
        return np.array(ids, "<u4").tobytes()

    def merge(self, data: bytes) -> list[int]:
        rank, size = self.rank.get, len(data)
        bits = size.bit_length()             # a heap entry is one number: rank, start, stop
        place = (1 << bits) - 1
        ids = [self.singles[byte] for byte in data]
        end = list(range(1, size + 1))       # where the piece that starts here ends
        before = list(range(-1, size))       # where the piece before it starts
        heap = [((r << bits) + start << bits) + start + 2
                for start, r in enumerate(map(self.pairs.get, zip(data, data[1:]))) if r is not None]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            stop, start = entry & place, entry >> bits & place
            middle = end[start]
            if not start < middle < stop or end[middle] != stop:
                continue                     # one of the two pieces has merged since
            ids[start], end[start], end[middle], before[stop] = entry >> 2 * bits, stop, 0, start
            if stop < size and (r := rank(data[start:end[stop]])) is not None:
                heappush(heap, ((r << bits) + start << bits) + end[stop])
            if start and (r := rank(data[before[start]:stop])) is not None:
                heappush(heap, ((r << bits) + before[start] << bits) + stop)
        return [own for own, stop in zip(ids, end) if stop]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text, as little-endian 32-bit bytes."""
        split, needed = [], set()
        for text in texts:
            first, *rest = split_words(text)
            words = [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]
            needed.update(words)
            split.append(words)
        self.words.learn(needed)
        for words in split:
            yield b"".join(map(self.words.__getitem__, words))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
           ranks: str = "byte_bpe_50k.tiktoken", tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every text: (id, ids array<int>).

    One row per input row, repeated rows included. A null or empty text has no
    ids; a null id column value stays null. Special tokens are ordinary text.
    """
    model = shared_model(docs.sparkSession, tokenizer_file(ranks, tokenizer_dir), BytePairCoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = model()
        for batch in batches:
            texts, done = batch.column(1).to_pylist(), 0
            for a, b in slices(texts, 1_000_000):
                data = list(coder.encode(texts[a:b]))
                ends = np.cumsum([0, *[len(ids) // 4 for ids in data]]).astype(np.int32)
                values = np.frombuffer(b"".join(data), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, b - a), pa.ListArray.from_arrays(ends, values)],
                    names=[id_col, "ids"])
                done = b

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(id_and_text(docs, id_col, text_col), run, f"`{id_col}` {kind}, ids array<int>")


def decode(encoded: DataFrame, id_col: str = "doc_id", ids_col: str = "ids", *,
           ranks: str = "byte_bpe_50k.tiktoken", tokenizer_dir: str | None = None) -> DataFrame:
    """The bytes that each list of ids stands for: (id, ids, data binary).
    A null list decodes to no bytes."""
    model = shared_model(encoded.sparkSession, tokenizer_file(ranks, tokenizer_dir), read_ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = model()
        for batch in batches:
            data = [b"".join(map(tokens.__getitem__, ids.values.to_numpy(zero_copy_only=False).tolist()))
                    if ids.is_valid else b"" for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())],
                                             names=[id_col, ids_col, "data"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return map_batches(encoded.select(F.col(id_col), F.col(ids_col).cast("array<int>")), run,
                       f"`{id_col}` {kind}, `{ids_col}` array<int>, data binary")
