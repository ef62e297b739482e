"""Reference answers: the corpus dialog whose question is most like a ticket's text.

Texts count as sets of words. Two sets can only be similar if they share one of
their rarest words: a set of ten words that must share eight with its partner
shares one of any three. So only the rarest few words of each set are indexed,
per category, and common words never bring rows together. Sets that differ only in
words of no dialog, such as order numbers, are looked up once, however many tickets
have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.text import clean_template_text, word_set
from deskflow.sources.runs import written

MIN_MATCH = 80


def with_set(rows: DataFrame, category: str, text: str) -> DataFrame:
    """Add the text's ``words``, their number ``size``, and ``set_id``, which names the
    category and its set of words. Rows without words are left out."""
    words = F.array_sort(word_set(F.col(text)))
    name = F.sha2(F.concat_ws("\n", F.col(category), F.array_join("words", " ")), 256)
    return (rows.withColumn("words", words).withColumn("size", F.size("words")).filter("size > 0")
            .withColumn("set_id", F.unhex(name)))


def known_words(sets: DataFrame, frequency: DataFrame) -> DataFrame:
    """``sets`` with only the words that known sets of the category hold, and the
    ``size`` they had. ``question_id`` names what is left, as all that decides a match."""
    each = sets.select("category_id", "set_id", F.size("words").alias("size"), F.explode("words").alias("word"))
    left = (each.join(frequency, ["category_id", "word"], "left_semi").groupBy("category_id", "set_id", "size")
            .agg(F.array_sort(F.collect_list("word")).alias("words")))
    name = F.concat_ws("\n", "category_id", F.col("size").cast("string"), F.array_join("words", " "))
    return left.withColumn("question_id", F.unhex(F.sha2(name, 256)))


def rarest_words(sets: DataFrame, frequency: DataFrame, min_match: int) -> DataFrame:
    """The words of which similar sets share one: ``sets`` with a row per such ``word``.

    Words are ranked by how many known sets of the category hold them. A partner
    shares at least ``min_match`` per cent of a set's words, so it lacks too few to
    lack all of these. Words that no known set holds come first in the ranking, but
    are left out of ``words`` and need no index entry.
    """
    each = sets.select("category_id", "set_id", "size", (F.col("size") - F.size("words")).alias("unknown"),
                       F.explode("words").alias("word"))
    rank = F.row_number().over(Window.partitionBy("set_id").orderBy("sets", "word"))
    least_shared = F.expr(f"(size * {min_match} + 99) div 100")
    chosen = (each.join(frequency, ["category_id", "word"]).withColumn("rank", rank + F.col("unknown"))
              .filter(F.col("rank") <= F.col("size") - least_shared + 1).select("set_id", "word"))
    return sets.join(chosen, "set_id")


def match_pct(a: str, b: str) -> Column:
    """100 times the words in both sets over the words in either, for rows ``a`` and ``b``."""
    shared = F.size(F.array_intersect(f"{a}.words", f"{b}.words"))
    return F.lit(100.0) * shared / (F.col(f"{a}.size") + F.col(f"{b}.size") - shared)


def best_matches(asked: DataFrame, known: DataFrame, min_match: int = MIN_MATCH) -> DataFrame:
    """For every set in ``asked``, the most similar one in ``known`` of its category.

    Both have one row per set: category_id, set_id and words; ``known`` also has
    row_seq, the lowest of which wins among equals. Returns (set_id, row_seq,
    match_pct); sets without a partner at ``min_match`` or more get no row.
    """
    frequency = (known.select("category_id", F.explode("words").alias("word"))
                 .groupBy("category_id", "word").agg(F.count(F.lit(1)).alias("sets")))
    reduced = written(known_words(asked, frequency), "known-words")
    questions = reduced.groupBy("category_id", F.col("question_id").alias("set_id"), "size").agg(
        F.first("words").alias("words"))
    left = rarest_words(questions, frequency, min_match).alias("a")
    right = rarest_words(known.withColumn("size", F.size("words")), frequency, min_match).alias("k")
    near = F.expr(f"a.size * {min_match} <= k.size * 100 AND k.size * {min_match} <= a.size * 100")
    # Pairs are many, so each is judged where it is found: only the first row per match goes on.
    scored = (left.join(right, F.expr("a.category_id = k.category_id AND a.word = k.word") & near)
              .select(F.col("a.set_id").alias("question_id"), match_pct("a", "k").alias("match_pct"), "row_seq")
              .filter(F.col("match_pct") >= min_match)
              .groupBy("question_id", "match_pct").agg(F.min("row_seq").alias("row_seq")))
    best = F.max(F.struct("match_pct", (-F.col("row_seq")).alias("order"))).alias("best")
    return reduced.select("set_id", "question_id").join(scored.groupBy("question_id").agg(best), "question_id").select(
        "set_id", (-F.col("best.order")).alias("row_seq"), "best.match_pct")


def suggest_answers(tickets: DataFrame, dialogs: DataFrame, min_match: int = MIN_MATCH) -> DataFrame:
    """The cleaned answer of the dialog most like each ticket, where one is alike.

    ``tickets`` has inquiry_id, category_id and topic_text; ``dialogs`` are corpus
    rows, of which those of the ticket's category with an answer count.
    """
    asked = written(with_set(tickets, "category_id", "topic_text")
                    .select("inquiry_id", "category_id", "set_id", "words"), "ticket-words")
    answered = dialogs.filter(F.col("response").isNotNull()).withColumn("category_id", F.col("intent"))
    known = written(with_set(answered, "category_id", "instruction").groupBy("category_id", "set_id").agg(
        F.first("words").alias("words"), F.min("row_seq").alias("row_seq")), "dialog-words")
    sets = asked.groupBy("category_id", "set_id").agg(F.first("words").alias("words"))
    answers = dialogs.select("row_seq", clean_template_text(F.col("response")).alias("reference_answer"))
    found = written(best_matches(sets, known, min_match), "best-matches").join(answers, "row_seq")
    return asked.join(found, "set_id").select(
        "inquiry_id", "category_id", "row_seq", "match_pct", "reference_answer")
