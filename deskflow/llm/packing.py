"""Packing tokenised documents into training sequences of fixed length.

Harmonic packing: a piece of ``n`` tokens belongs to class ``capacity // n``,
and a sequence of class ``k`` takes exactly ``k`` pieces. Every task fills the
sequences of its own documents, so no row is shuffled. A piece that would fill
its class's sequences badly is first cut at ``capacity / k`` for the smallest
``k`` that fits, which leaves a small rest. What remains in unfinished sequences
at the end of a task is laid end to end, so a task pads one sequence at most
beyond the small gaps of full classes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from deskflow.llm.token_counts import RaggedMerger
from deskflow.llm.words import WordTable
from deskflow.llm.workers import id_and_text, map_batches, shared_model, slices, tokenizer_file

ITEM = 4  # bytes of a token id
SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
# str.split() takes these control characters for white space, the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
WORDS = re.compile(r"[^ \t\n\r\f\v]+")
# How the tokenizer splits lower-cased text without characters from BEYOND:
# contractions, runs of letters, single digits, runs of anything else.
BEYOND = re.compile("[^\0-\u017f]")
WHOLE = "\uffff"  # marks a word for the whole tokenizer; no text holds this code point
LATIN = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f]+|[0-9\xb2\xb3\xb9\xbc-\xbe]"
                   "|[^ \\t\\n\\r\\f\\v\x85\xa00-9\xb2\xb3\xb9\xbc-\xbea-z\xaa\xb5\xba\xdf-\xf6\xf8-\u017f]+")


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit bytes.

    For tokenizers that lower-case, drop white space and split as ``LATIN``
    does, so that words encode independently. Words with letters beyond Latin,
    or that may hold a special token, go through the tokenizer itself.
    """

    def __init__(self, file: bytes):
        self.tokenizer, merger = Tokenizer.from_buffer(file), RaggedMerger(file)

        def encode(parts: list[str]) -> list[bytes]:
            plain = [part for part in parts if not part.startswith(WHOLE)]
            ids, counts = merger.merge([part.encode() for part in plain])
            data, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * ITEM).tolist()
            pieces = [data[a:b] for a, b in zip([0, *ends], ends)]
            if len(plain) == len(parts):
                return pieces
            found = dict(zip(plain, pieces, strict=True))
            return [found[part] if part in found else self.whole(part[1:]) for part in parts]

        self.words = WordTable(self.parts_of, encode, b"".join, entries=800_000)

    @staticmethod
    def parts_of(word: str) -> list[str]:
        if "<|" in word or not word.isascii() and BEYOND.search(word):
            return [WHOLE + word]
        return LATIN.findall(word.lower())

    def whole(self, word: str) -> bytes:
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [WORDS.findall(text) if SEPARATORS.search(text) else text.split() for text in texts]
        self.words.learn(set().union(*split))
        for words in split:
            yield b"".join(map(self.words.__getitem__, words))


def piece_lengths(tokens: int, capacity: int, slack: float) -> Iterator[int]:
    """Lengths to cut a document into: whole sequences first, then pieces whose
    class fills at least ``1 - slack`` of a sequence."""
    while tokens > 0:
        if tokens <= capacity and capacity // tokens * tokens >= capacity * (1 - slack):
            piece = tokens
        elif tokens > capacity:
            piece = capacity
        else:
            piece = capacity // -(-capacity // tokens)
        yield piece
        tokens -= piece


def fill(documents: Iterator[tuple[int, bytes]], capacity: int, slack: float,
         first_id: int) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` for one task's documents, sequence by sequence."""
    waiting: dict[int, list] = defaultdict(list)
    sequence = first_id

    def placed(pieces):
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids) // ITEM, ids, total, sequence, offset
            offset += len(ids) // ITEM

    for doc, ids in documents:
        total, start = len(ids) // ITEM, 0
        for length in piece_lengths(total, capacity, slack):
            kind = capacity // length
            waiting[kind].append((doc, start, ids[start * ITEM:(start + length) * ITEM], total))
            start += length
            if len(waiting[kind]) == kind:
                yield from placed(waiting.pop(kind))
                sequence += 1
    room, row = capacity, []
    for doc, start, ids, total in (piece for kind in sorted(waiting) for piece in waiting[kind]):
        while ids:
            part = ids[:room * ITEM]
            row.append((doc, start, part, total))
            ids, start, room = ids[len(part):], start + len(part) // ITEM, room - len(part) // ITEM
            if not room:
                yield from placed(row)
                sequence, room, row = sequence + 1, capacity, []
    yield from placed(row)


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
         tokenizer: str = "word_bpe_49k.json", tokenizer_dir: str | None = None,
         end_id: int = 1, capacity: int = 2048, slack: float = 1 / 32) -> DataFrame:
    """Encode every text, add ``end_id`` and pack the ids into sequences.

    One row per piece: its document, the document's ids before it, its length,
    its ids (little-endian unsigned 32-bit), the document's length, and its
    sequence and offset there. Every id lies in exactly one piece. A null or
    empty text is the end id alone; a repeated row is packed once per row; a row
    without an id keeps its null id. An empty table gives no rows.

    ``slack`` is the share of a sequence that a full class may leave unused.
    Sequence ids join the task's partition number and a running number, so a
    task that runs again gives the same ids.
    """
    model = shared_model(docs.sparkSession, tokenizer_file(tokenizer, tokenizer_dir), WordEncoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = model()
        end = np.array([end_id], "<u4").tobytes()

        def documents() -> Iterator[tuple[int, bytes]]:
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
                for a, b in slices(texts):
                    for doc, data in zip(ids[a:b], encoder.encode(texts[a:b]), strict=True):
                        yield doc, data + end

        first = TaskContext.get().partitionId() << 40
        yield from to_batches(fill(documents(), capacity, slack, first))

    return map_batches(id_and_text(docs, id_col, text_col), run, SCHEMA)


PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])


def to_batches(rows: Iterator[tuple], size: int = 4096) -> Iterator[pa.RecordBatch]:
    kept = []
    for row in rows:
        kept.append(row)
        if len(kept) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), PIECES)],
                                             schema=PIECES)
            kept = []
    if kept:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*kept), PIECES)],
                                         schema=PIECES)
