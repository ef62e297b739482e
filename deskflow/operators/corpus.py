"""The dialog corpus: blocklist filter, labels, cleaned answers, ids, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.text import (clean_template_text, format_id, humanize,
                                     matches_blocklist)
from deskflow.operators.tables import SEQ_BUCKET, global_ordinal

SAMPLE_PER_INTENT = 200
BACKLOG_SAMPLE_SIZE = 90
# The broad intents that late backlog tickets are drawn from.
BACKLOG_INTENTS = ["request_callback", "escalate_case"]
TICKET_PREFIX, TICKET_WIDTH = "INQ-", 5
BACKLOG_TICKET_PREFIX, BACKLOG_TICKET_WIDTH = "INQ-UNCAT-", 4


def filter_blocked(dialogs: DataFrame, pattern: str | None = None) -> DataFrame:
    """Rows whose message and answer are both free of blocked words."""
    return dialogs.filter(~matches_blocklist(F.col("instruction"), pattern)
                          & ~matches_blocklist(F.col("response"), pattern))


def humanize_labels(dialogs: DataFrame) -> DataFrame:
    return dialogs.select("intent").distinct().select("intent",
                                                      humanize(F.col("intent")).alias("label"))


def cleaned_answers(dialogs: DataFrame) -> DataFrame:
    return dialogs.select("row_seq", clean_template_text(F.col("response")).alias("cleaned"))


def ticket_ids(dialogs: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Numbers rows 1, 2, 3 ... by row_seq and formats both ticket ids."""
    numbered = global_ordinal(dialogs.select("row_seq"), "row_seq", bucket)
    return numbered.select(
        "row_seq", F.col("ordinal").cast("long").alias("seq_no"),
        format_id(F.col("ordinal"), TICKET_PREFIX, TICKET_WIDTH).alias("inquiry_id"),
        format_id(F.col("ordinal"), BACKLOG_TICKET_PREFIX, BACKLOG_TICKET_WIDTH).alias("backlog_id"))


def seeded_order(seed: int) -> Column:
    """A reproducible pseudo-random order that depends only on seed and row_seq."""
    return F.xxhash64(F.lit(seed).cast("long"), F.col("row_seq"))


def stratified_sample(clean: DataFrame, n: int = SAMPLE_PER_INTENT, seed: int = 42) -> DataFrame:
    """Up to ``n`` distinct rows per intent, chosen by the seeded order.

    A window holding only ``row_number`` with a ``<= n`` filter: Spark keeps
    the best ``n`` per intent inside each task before the shuffle, so a large
    intent never travels whole.
    """
    w = Window.partitionBy("intent").orderBy(seeded_order(seed), F.col("row_seq"))
    return (clean.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
            .select("row_seq", "intent", "instruction", "response"))


def sample_exact(clean: DataFrame, intents: list[str] = BACKLOG_INTENTS,
                 n: int = BACKLOG_SAMPLE_SIZE, seed: int = 42) -> DataFrame:
    """Exactly min(n, available) rows of the chosen intents, by seeded order."""
    return (clean.filter(F.col("intent").isin(*intents))
            .orderBy(seeded_order(seed), F.col("row_seq")).limit(n)
            .select("row_seq", "intent", "instruction"))
