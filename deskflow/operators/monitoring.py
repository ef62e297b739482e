"""What a support lead watches: clients who come back, sudden volume, labels that
sources mix up, and agents beside their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.numeric import from_tenths, half_up_div, tenths
from deskflow.operators.classify import closed_set_hints
from deskflow.operators.tables import sequence_context
from deskflow.sources.runs import written

MIN_SAMPLE = 15
HOUR = 3_600_000_000  # microseconds


def repeat_contacts(classified: DataFrame, window: int = 7, min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Tickets per agent and category, and those after which the client opened
    another one in the category within ``window`` days.

    A ticket is judged by the next moment at which its client had one in the
    category. Tickets of one moment are counted first, and moments are lined up by
    the hour, so that a client with a large share of all tickets is split.
    """
    issue = ["client_name", "category_id"]
    counted = written(classified.groupBy(*issue, "opened_at", "agent_id").agg(F.count(F.lit(1)).alias("n")), "contacts")
    moments = (counted.groupBy(F.struct(*issue).alias("issue"), "opened_at")
               .agg(F.collect_list(F.struct("agent_id", "n")).alias("agents"))
               .withColumn("back", -F.unix_micros(F.col("opened_at").cast("timestamp"))))
    none = moments.select("issue", F.lit(None).cast("timestamp_ntz").alias("later")).limit(0)
    latest = counted.agg(F.max("opened_at")).scalar()
    span = F.make_dt_interval(F.lit(window))
    judged = (sequence_context(moments, "issue", "back", "opened_at", none, "later", HOUR)
              .filter(F.col("opened_at") + span <= latest)
              .select("issue.category_id", F.coalesce(F.col("prev_value") <= F.col("opened_at") + span, F.lit(False))
                      .alias("came_back"), F.inline("agents")))
    return (judged.filter(F.col("agent_id").isNotNull()).groupBy("agent_id", "category_id")
            .agg(F.sum("n").alias("tickets"), F.sum(F.when(F.col("came_back"), F.col("n")).otherwise(0)).alias("repeated"))
            .withColumn("_settled", 1000 * (F.col("tickets") - F.col("repeated")))
            .select("agent_id", "category_id", "tickets", "repeated",
                    F.when(F.col("tickets") >= min_sample, from_tenths(half_up_div("_settled", "tickets")))
                    .alias("resolved_pct")))


def daily_volume_alerts(classified: DataFrame, before: int = 28, deviations: int = 3,
                        min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Tickets per category and day beside the mean of the ``before`` days, and
    whether they exceed it by more than ``deviations`` standard deviations.

    The comparison is made in whole numbers: with the sum S and the sum of squares Q
    of the earlier days, it is (before * tickets - S)^2 > deviations^2 * (before * Q - S^2).
    """
    daily = written(classified.groupBy("category_id", F.to_date("opened_at").alias("day"))
                    .agg(F.count(F.lit(1)).alias("tickets")), "daily-tickets")
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    grid = (daily.select("category_id").distinct()
            .withColumn("first", span.select("first").scalar()).withColumn("last", span.select("last").scalar())
            .select("category_id", "first", F.explode(F.sequence("first", "last")).alias("day")))
    earlier = Window.partitionBy("category_id").orderBy("day").rowsBetween(-before, -1)
    exact = F.col("tickets").cast("decimal(18,0)")
    excess = before * exact - F.col("_sum")
    spread = before * F.col("_squares") - F.col("_sum") * F.col("_sum")
    return (grid.join(daily, ["category_id", "day"], "left")
            .withColumn("tickets", F.coalesce("tickets", F.lit(0)))
            .withColumn("_sum", F.sum(exact).over(earlier).cast("decimal(18,0)"))
            .withColumn("_squares", F.sum(exact * exact).over(earlier))
            .filter(F.col("day") >= F.date_add("first", before))
            .select("category_id", "day", "tickets", (F.col("_sum").cast("double") / before).alias("usual"),
                    ((F.col("tickets") >= min_sample) & (excess > 0)
                     & (excess * excess > deviations ** 2 * spread)).alias("is_spike")))


def confused_categories(captures: DataFrame, categories: DataFrame) -> DataFrame:
    """Pairs of categories that the source labels of one ticket name, and which of
    the two such tickets are given in the end (the newest allowed label).

    Tickets are counted per set of labels first; pairs are formed from those sets.
    """
    per_ticket = closed_set_hints(captures, categories).groupBy("inquiry_id").agg(
        F.collect_set("category_hint").alias("labels"),
        F.max_by("category_hint", F.struct("captured_at", "snapshot_id")).alias("given"))
    sets = written(per_ticket.groupBy(F.sort_array("labels").alias("labels"), "given")
                   .agg(F.count(F.lit(1)).alias("n")), "label-sets")
    carried = sets.select(F.explode("labels").alias("label"), "n").groupBy("label").agg(F.sum("n").alias("all"))
    pairs = (sets.select("*", F.explode("labels").alias("category_a"))
             .select("*", F.explode(F.filter("labels", lambda label: label > F.col("category_a"))).alias("category_b"))
             .groupBy("category_a", "category_b").agg(F.sum("n").alias("tickets"), *[
                 F.sum(F.when(F.col("given") == F.col(f"category_{side}"), F.col("n")).otherwise(0)).alias(f"labelled_{side}")
                 for side in "ab"]))
    for side in "ab":
        pairs = pairs.join(carried.select(F.col("label").alias(f"category_{side}"), F.col("all").alias(f"all_{side}")),
                           f"category_{side}")
    return pairs.select("category_a", "category_b", "tickets",
                        (F.col("all_a") + F.col("all_b") - F.col("tickets")).alias("either"), "labelled_a", "labelled_b")


def compare_with_peers(gated: DataFrame) -> DataFrame:
    """Each agent's weighted score beside what the other agents reach in the same
    categories. Cells that no other agent has a usable score for are left out."""
    category = Window.partitionBy("category_id")  # one row per agent
    cells = (gated.filter(F.col("usable_score").isNotNull())
             .select("agent_id", "n", (tenths(F.col("usable_score")) * F.col("n")).alias("points"),
                     F.sum("n").over(category).alias("all_n"),
                     F.sum(tenths(F.col("usable_score")) * F.col("n")).over(category).alias("all_points"))
             .filter("all_n > n")
             .withColumn("peers", (F.col("all_points") - F.col("points")) / (F.col("all_n") - F.col("n"))))
    below = F.col("points") * (F.col("all_n") - F.col("n")) < (F.col("all_points") - F.col("points")) * F.col("n")
    return (cells.groupBy("agent_id")
            .agg(F.count(F.lit(1)).alias("categories"), F.sum("n").alias("scored_n"),
                 (F.sum("points") / F.sum("n") / 10).alias("score"),
                 (F.sum(F.col("peers") * F.col("n")) / F.sum("n") / 10).alias("peer_score"),
                 F.count_if(below).alias("below_peers")))
