"""Capture staging and canonical tickets.

Captures arrive 1-3 times per ticket and may be redelivered whole. Staging
keeps every distinct capture; the canonical table keeps one row per ticket,
from its latest capture, and never replaces a ticket once loaded.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.operators.tables import insert_if_absent, latest_per_key

CAPTURE_COLUMNS = ["snapshot_id", "inquiry_id", "client_name", "topic_text",
                   "category_hint", "agent_id", "captured_at"]
REQUIRED_CAPTURE_FIELDS = ["snapshot_id", "inquiry_id", "client_name", "topic_text",
                           "captured_at"]
CANONICAL_COLUMNS = ["inquiry_id", "client_name", "topic_text", "agent_id", "opened_at"]
BACKLOG_PREFIX = "INQ-UNCAT-"
BACKLOG_HINT = "uncategorized"


def missing_field_reason(required: list[str] = REQUIRED_CAPTURE_FIELDS):
    """Column naming the first required field that is NULL, else NULL."""
    reason = F.lit(None).cast("string")
    for name in reversed(required):
        reason = F.when(F.col(name).isNull(), F.lit(f"missing {name}")).otherwise(reason)
    return reason


def split_valid(captures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid captures, quarantined captures with a ``reason`` column)."""
    tagged = captures.withColumn("reason", missing_field_reason())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return valid, quarantine


def of_same_days(staged: DataFrame, captures: DataFrame) -> DataFrame:
    """The staged captures from the days on which ``captures`` were taken.

    Copies of a capture share its time, so a batch is compared with these alone.
    Its days become ranges of ``captured_at`` that the scan can skip files and row
    groups by; days are few, however many captures there are.
    """
    days = sorted(row.day for row in captures.select(F.to_date("captured_at").alias("day")).distinct().collect())
    starts = [day for i, day in enumerate(days) if not i or day - days[i - 1] > timedelta(days=1)]
    ends = [day for i, day in enumerate(days) if day == days[-1] or days[i + 1] - day > timedelta(days=1)]
    at = F.col("captured_at")
    ranges = [(at >= F.lit(str(a)).cast("timestamp_ntz")) & (at < F.lit(str(b + timedelta(days=1))).cast("timestamp_ntz"))
              for a, b in zip(starts, ends, strict=True)]
    return staged.filter(reduce(or_, ranges, F.lit(False)))


def new_captures(captures: DataFrame, staged: DataFrame) -> DataFrame:
    """Distinct valid captures whose snapshot_id is not staged yet.

    Redelivered rows repeat the whole capture, its ticket too, so captures are
    compared within their ticket: one row per snapshot_id is kept, and reruns and
    overlapping batches add nothing. The result is partitioned by ticket, as the
    warehouse stores it, so each capture is shuffled once. Rows are sorted by time,
    so later batches can skip most of them.
    """
    valid, _ = split_valid(captures)
    known = of_same_days(staged, valid).groupBy("inquiry_id").agg(F.collect_set("snapshot_id").alias("_staged"))
    return (valid.repartition("inquiry_id").join(known, "inquiry_id", "left")
            .filter(F.col("_staged").isNull() | ~F.array_contains("_staged", F.col("snapshot_id")))
            .dropDuplicates(["inquiry_id", "snapshot_id"]).select(*captures.columns)
            .sortWithinPartitions("captured_at"))


def ticket_summary(captures: DataFrame, allowed: DataFrame, label: Column | None = None,
                   rule: Column | None = None) -> DataFrame:
    """One row per exact inquiry_id: its canonical columns and its hint label.

    The canonical columns come from the latest capture (latest captured_at,
    then highest snapshot_id), ``opened_at`` being its captured_at.
    ``hint_category_id`` is the hint of the newest capture whose hint is an
    allowed category id exactly, NULL when no capture qualifies.

    ``rule`` gives a category for a capture's text; the latest capture's is
    returned as ``rule_category_id`` for tickets without a hint label. It is
    computed before the shuffle, so the text itself only moves where a query
    returns it, and only for captures whose own hint gives no label.

    ``allowed`` holds one column ``category_id``. ``label`` may replace the source hint by any
    Column (for instance a model's prediction); the closed-set check still
    applies to it.

    Both picks share one window, so the captures are shuffled once by ticket.
    A ticket has a handful of captures, so no window group is large.
    Redelivered captures are exact copies, so they tie in the window and
    need no separate deduplication (and no second shuffle).
    """
    src = captures
    if label is not None:
        src = src.withColumn("category_hint", label)
    ok = allowed.select(F.col("category_id").alias("_ok_id"))
    tagged = src.join(ok, src["category_hint"] == ok["_ok_id"], "left").withColumn(
        "rule_category_id", F.lit(None).cast("string") if rule is None
        else F.when(F.col("_ok_id").isNull(), rule))
    w = Window.partitionBy("inquiry_id").orderBy(F.col("captured_at").desc(),
                                                F.col("snapshot_id").desc())
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (tagged
            .withColumn("_rn", F.row_number().over(w))
            .withColumn("hint_category_id", F.first("_ok_id", ignorenulls=True).over(whole))
            .filter(F.col("_rn") == 1)
            .select("inquiry_id", "client_name", "topic_text", "agent_id",
                    F.col("captured_at").alias("opened_at"), "hint_category_id",
                    "rule_category_id"))


def canonical_candidates(captures: DataFrame) -> DataFrame:
    """One row per exact inquiry_id from its latest capture.

    Latest captured_at wins; equal timestamps go to the highest snapshot_id.
    Redelivered captures are exact copies, so any of them will do.
    """
    latest = latest_per_key(captures, "inquiry_id",
                            [F.col("captured_at").desc(), F.col("snapshot_id").desc()])
    return latest.select("inquiry_id", "client_name", "topic_text", "agent_id",
                         F.col("captured_at").alias("opened_at"))


def load_canonical(captures: DataFrame, inquiries: DataFrame) -> DataFrame:
    """Canonical rows to insert: tickets not yet in ``inquiries``. Captures of stored
    tickets are dropped before the others are ranked."""
    return canonical_candidates(insert_if_absent(inquiries, captures, ["inquiry_id"]))


def backlog_captures(captures: DataFrame) -> DataFrame:
    """Late backlog captures, hint forced to 'uncategorized', repeats once."""
    return (captures.filter(F.col("inquiry_id").startswith(BACKLOG_PREFIX))
            .dropDuplicates(["snapshot_id"])
            .withColumn("category_hint", F.lit(BACKLOG_HINT))
            .select(*CAPTURE_COLUMNS))


def ingest_backlog(captures: DataFrame, staged: DataFrame, inquiries: DataFrame
                   ) -> tuple[DataFrame, DataFrame]:
    """(captures to stage, canonical rows to insert) for the backlog.

    Both come from the same capture rows, so staging and canonical agree.
    """
    backlog = backlog_captures(captures)
    to_stage = insert_if_absent(staged, backlog, ["snapshot_id"])
    to_insert = load_canonical(backlog, inquiries)
    return to_stage, to_insert


def ticket_periods(captures: DataFrame) -> DataFrame:
    """Who handled each ticket, for which client and under which label, and when.

    Captures in a row that agree on these form one period; a value that returns
    later starts a new one. Of captures at one moment the highest snapshot_id
    counts. All windows share one shuffle by ticket, and texts stay behind.
    """
    values = ["client_name", "agent_id", "category_hint"]
    valid, _ = split_valid(captures)
    ticket = Window.partitionBy("inquiry_id")
    by_time = ticket.orderBy("captured_at")
    moments = (valid.select("inquiry_id", "captured_at", "snapshot_id", *values)
               .withColumn("_next", F.lead("captured_at").over(ticket.orderBy("captured_at", "snapshot_id")))
               .filter("_next IS NULL OR _next > captured_at"))
    state = F.struct(*values)
    starts = (moments.withColumn("_before", F.lag(state).over(by_time))
              .filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(state)))
    return starts.select("inquiry_id", F.col("captured_at").alias("valid_from"),
                         F.lead("captured_at").over(by_time).alias("valid_to"), *values)


def snapshot_inflation(captures: DataFrame) -> DataFrame:
    """Stored rows, distinct captures, distinct tickets and their ratio."""
    return captures.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_distinct("snapshot_id").alias("snapshots"),
        F.count_distinct("inquiry_id").alias("tickets"),
    ).withColumn("inflation", F.try_divide(F.col("snapshots").cast("double"), F.col("tickets")))


def approx_daily_inflation(captures: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per capture day: exact distinct captures, HyperLogLog++ ticket estimate.

    With ``rsd`` = 1% relative standard error, the estimate stays within 5%
    of the exact count with overwhelming probability. The exact count is an
    aggregate of its own: beside it, Spark would keep one sketch per capture.
    """
    day = F.to_date("captured_at").alias("day")
    exact = captures.groupBy(day).agg(F.count_distinct("snapshot_id").alias("snapshots"))
    rough = captures.groupBy(day).agg(
        F.approx_count_distinct("inquiry_id", rsd).alias("approx_tickets"))
    return (exact.join(rough, "day")
            .withColumn("inflation",
                        F.try_divide(F.col("snapshots").cast("double"), F.col("approx_tickets"))))
