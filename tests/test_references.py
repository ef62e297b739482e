"""Reference answers against all pairs, and article versions against a plain pick, on made-up rows."""

from __future__ import annotations

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deskflow.operators import references

COMMON = ["i", "my", "order", "to", "please"]
RARE = [f"thing{i}" for i in range(30)]


def words(text: str) -> frozenset:
    return frozenset(re.findall(r"[^\W_]+", text.lower()))


@pytest.fixture(scope="module")
def messages():
    rng = random.Random(3)

    def message() -> str:
        own = rng.sample(COMMON, rng.randint(1, 5)) + rng.sample(RARE, rng.choice([0, 0, 1, 3, 8]))
        return " ".join(rng.sample(own, len(own)))

    dialogs = [(i, message(), f"Answer {i} {{{{Name}}}}" if i % 9 else None, rng.choice("ab")) for i in range(300)]
    tickets = []
    for i in range(400):
        text = dialogs[rng.randrange(300)][1] if i % 2 else message()
        changed = text.upper().replace(" ", ", ") + "!" if i % 3 else f"{text} {text} extra{i % 5}"
        tickets.append((f"INQ-{i}", rng.choice("ab"), changed))
    tickets += [("INQ-empty", "a", "?!"), ("INQ-long", "a", " ".join(RARE * 200)), ("INQ-other", "c", "my order")]
    return dialogs, tickets


@pytest.mark.parametrize("least", [80, 60, 100])
def test_best_match_equals_all_pairs(spark, messages, least):
    dialogs, tickets = messages
    expected = {}
    for ticket, category, text in tickets:
        own, found = words(text), []
        for row, question, answer, intent in dialogs:
            other = words(question)
            if own and answer and intent == category and 100 * len(own & other) >= least * len(own | other):
                found.append((-100.0 * len(own & other) / len(own | other), row))
        if found:
            pct, row = min(found)
            expected[ticket] = (category, row, -pct, f"Answer {row}")
    got = references.suggest_answers(
        spark.createDataFrame(tickets, "inquiry_id string, category_id string, topic_text string"),
        spark.createDataFrame(dialogs, "row_seq bigint, instruction string, response string, intent string"), least)
    assert len(expected) > 30
    assert {r.inquiry_id: tuple(r)[1:] for r in got.collect()} == expected


def test_common_words_are_not_indexed(spark):
    texts = [(i, f"please help with my order thing{i} thing{i + 1} and more") for i in range(200)]
    sets = references.with_set(spark.createDataFrame(texts, "row_seq bigint, text string")
                               .withColumn("category_id", F.lit("a")), "category_id", "text")
    frequency = sets.select("category_id", F.explode("words").alias("word")).groupBy("category_id", "word").agg(
        F.count("*").alias("sets"))
    indexed = references.rarest_words(sets, frequency, 80).groupBy("word").count()
    assert indexed.filter("word LIKE 'thing%'").count() == 201
    assert not {"please", "my", "order", "with"} & {r.word for r in indexed.collect()} - {"and"}


def test_texts_that_differ_in_unknown_words_are_one_question(spark):
    def sets(texts):
        rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("category_id", F.lit("a"))
        return references.with_set(rows, "category_id", "text")

    frequency = sets(["where is my order"]).select("category_id", F.explode("words").alias("word"), F.lit(1).alias("sets"))
    asked = sets([f"Where is my order {i}" for i in range(50)] + ["where is my order", "where is my parcel now"])
    questions = references.known_words(asked, frequency).groupBy("question_id").count().collect()
    assert sorted(row["count"] for row in questions) == [1, 1, 50]


START = datetime(2026, 5, 1)
