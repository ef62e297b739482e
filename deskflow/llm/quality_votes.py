"""Text quality from rules that vote, without labels.

Each rule looks at one trait of a text and votes for good, for bad, or abstains.
No rule has the last word: expectation-maximisation estimates from their
agreement how accurate each one is, and a text is judged by the probability that
all votes together give. The estimate only needs the number of texts per
combination of votes, of which there are few at any table size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.llm.shingle_join import ODD, mixed, word_hashes
from deskflow.llm.workers import id_and_text, map_batches, slices
from deskflow.sources.runs import written

WHITE = " \t\n\r\v\f"
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
TRAITS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_letters", "n_capitals",
          "n_marked", "n_wordlike", "n_echoes")


def in_table(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    known = np.zeros(256, bool)
    known[table] = True
    return known[values]


def traits(texts: list[str]) -> np.ndarray:
    """One row of ``TRAITS`` per text.

    Words are runs of characters other than ASCII white space, and ``word_chars``
    counts their code points. ``n_repeat_words`` counts the words that lie in a
    window of three found twice or more in the text. ``n_dup_lines`` counts lines
    with a word that equal an earlier line, of ``n_lines`` with a word. Letters
    and capitals are those of ASCII. ``n_marked`` counts words that end in an ASCII
    character other than a letter or digit, ``n_wordlike`` words that hold a letter
    of any alphabet, and ``n_echoes`` words that equal the word before.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b"\n".join(encoded), np.uint8)
    ends = np.cumsum([len(own) + 1 for own in encoded])
    hashes, starts = word_hashes(data.tobytes())
    text_of = np.searchsorted(ends, starts, side="right")
    inside = (data != 32) & ((data < 9) | (data > 13))

    def per_text(chosen: np.ndarray) -> np.ndarray:
        """Bytes of each text for which ``chosen`` holds."""
        total = np.concatenate([[0], np.cumsum(chosen)])
        return np.diff(total[np.minimum(ends, len(chosen))], prepend=0)

    def words_per_text(chosen: np.ndarray) -> np.ndarray:
        return np.bincount(text_of[chosen], minlength=len(texts))

    last = np.flatnonzero(inside & ~np.append(inside[1:], False))
    capital, letter = (data >= 65) & (data <= 90), ((data | 32) >= 97) & ((data | 32) <= 122)
    mark = inside & ~letter & (data < 0x80) & ((data < 48) | (data > 57))
    letters_before = np.concatenate([[0], np.cumsum(letter | (data >= 0x80))])

    windows = np.flatnonzero(text_of[2:] == text_of[:-2])
    rolled = text_of.astype(np.uint64)[windows] * ODD
    for i in range(3):
        rolled = mixed(rolled + hashes[windows + i])
    _, which, count = np.unique(rolled, return_inverse=True, return_counts=True)
    again = windows[count[which] > 1]
    repeated = np.zeros(len(hashes), bool)
    for i in range(3):
        repeated[again + i] = True

    lines = [[line for line in text.split("\n") if line.strip(WHITE)] for text in texts]
    n_lines = np.array([len(own) for own in lines])
    return np.stack([
        np.bincount(text_of, minlength=len(texts)), per_text(inside & ((data & 0xC0) != 0x80)),
        per_text(in_table(data, SYMBOLS)), n_lines, n_lines - [len(set(own)) for own in lines],
        words_per_text(repeated), per_text(letter), per_text(capital), words_per_text(mark[last]),
        words_per_text(letters_before[last + 1] > letters_before[starts]),
        words_per_text(np.append(False, (hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1]))[:len(hashes)])], 1)


@dataclass(frozen=True)
class Rule:
    """Votes for good where ``value`` is at most ``good``, for bad where it is at
    least ``bad``, and abstains between the two or where it is null."""

    name: str
    value: Column
    good: float
    bad: float

    def vote(self) -> Column:
        return F.when(self.value <= self.good, 1).when(self.value >= self.bad, -1).otherwise(0).alias(self.name)


def share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part), F.col(whole))


def rules() -> list[Rule]:
    """Traits that tell prose from lists, templates, shouting and noise in any language."""
    return [
        Rule("symbols", share("n_symbols", "n_words"), 0.02, 0.1),
        Rule("marks", share("n_marked", "n_words"), 0.3, 0.45),
        Rule("odd_words", 1 - share("n_wordlike", "n_words"), 0.05, 0.2),
        Rule("capitals", share("n_capitals", "n_letters"), 0.15, 0.4),
        Rule("repeats", share("n_repeat_words", "n_words"), 0.1, 0.4),
        Rule("echoes", share("n_echoes", "n_words"), 0.03, 0.2),
        Rule("lines", F.when(F.col("n_lines") > 2, share("n_dup_lines", "n_lines")), 0.3, 0.6),
    ]


@dataclass(frozen=True)
class Judge:
    """How often each rule votes right on good and on bad texts, and the share of good texts."""

    on_good: np.ndarray
    on_bad: np.ndarray
    good: float

    def weights(self) -> tuple[np.ndarray, np.ndarray, float]:
        """What a vote for good, one for bad, and no vote at all say for a good text, as log-odds."""
        return (np.log(self.on_good / (1 - self.on_bad)), np.log((1 - self.on_good) / self.on_bad),
                float(np.log(self.good / (1 - self.good))))

    def probability(self, votes: list[Column]) -> Column:
        """That a text is good, given its votes of 1, -1 and 0."""
        up, down, start = self.weights()
        margin = reduce(lambda total, own: total + F.when(own[0] > 0, own[1]).when(own[0] < 0, own[2]).otherwise(0.0),
                        zip(votes, up.tolist(), down.tolist()), F.lit(start))
        return 1 / (1 + F.exp(-margin))


def estimate(votes: np.ndarray, texts: np.ndarray, *, rounds: int = 100, belief: float = 20.0) -> Judge:
    """Fit a judge to combinations of votes and the number of texts with each.

    At the start, rules hardly ever blame a good text and find a bad one by chance,
    as a bad text need not show every fault. That start is worth ``belief`` texts, so
    a rule that hardly votes stays near it. No rule becomes certain, and a vote for
    bad never speaks for a text.
    """
    judge = start = Judge(np.full(votes.shape[1], 0.995), np.full(votes.shape[1], 0.3), 0.8)
    for _ in range(rounds):
        up, down, prior = judge.weights()
        chance = 1 / (1 + np.exp(-((votes > 0) @ up + (votes < 0) @ down + prior)))

        def right(vote: np.ndarray, weight: np.ndarray, before: np.ndarray) -> np.ndarray:
            return (weight @ vote + belief * before) / (weight @ (votes != 0) + belief)

        on_good = np.clip(right(votes > 0, texts * chance, start.on_good), 0.55, 0.999)
        on_bad = np.clip(right(votes < 0, texts * (1 - chance), start.on_bad), 1.001 - on_good, 0.999)
        judge = Judge(on_good, on_bad, float((texts @ chance + belief * start.good) / (texts.sum() + belief)))
    return judge


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, threshold: float = 0.5) -> DataFrame:
    """How good every text is: (id, ``TRAITS``, a vote per rule, quality, good).

    One row per input row, repeated rows included. ``quality`` is the probability
    that the text is good and ``good`` whether it reaches ``threshold``. A null text
    is empty; without words, every rule abstains and the share of good texts
    decides. An empty table gives no rows.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = np.concatenate([np.zeros((0, len(TRAITS)), np.int64),
                                    *[traits(texts[a:b]) for a, b in slices(texts)]])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(found[:, i], pa.int64()) for i in range(len(TRAITS))]], names=["id", *TRAITS])

    kind = docs.schema[id_col].dataType.simpleString()
    measured = map_batches(id_and_text(docs, id_col, text_col), measure,
                           f"id {kind}, " + ", ".join(f"{name} bigint" for name in TRAITS))
    names = [rule.name for rule in rules()]
    voted = written(measured.select("*", *[rule.vote() for rule in rules()]), "quality-votes")
    counts = voted.groupBy(*names).count().collect()  # at most three votes to the power of the rules
    found = np.array([tuple(row) for row in counts], float).reshape(-1, len(names) + 1)
    judged = estimate(found[:, :-1], found[:, -1]).probability([F.col(name) for name in names])
    return voted.withColumnRenamed("id", id_col).withColumn("quality", judged).withColumn(
        "good", F.col("quality") >= threshold)
