"""Client profiles, per-category example tickets and busiest clients.

The busiest account holds about a tenth of all tickets, so every per-client
figure is a partial + final hash aggregate; the only ranking windows run on
per-(client, category) counts, which are bounded by the category list, or use
a top-k window that Spark trims on the map side before the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.numeric import wall_clock

TOP_CATEGORIES = 3
EXAMPLES_PER_CATEGORY = 6
TOP_CLIENTS = 5


def client_top_categories(classified: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Per client, up to ``k`` category names by ticket count.

    Ties go to the smaller name in binary order. Names are counted, not ids,
    so two ids sharing a name add up.
    """
    counts = (classified.groupBy("client_name", "category_name")
              .agg(F.count(F.lit(1)).alias("tickets")))
    w = Window.partitionBy("client_name").orderBy(F.col("tickets").desc(),
                                                  F.col("category_name").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("client_name", F.col("rank").cast("int"), "category_name", "tickets"))


def client_profile(inquiries: DataFrame, top: DataFrame) -> DataFrame:
    """One row per exact client name: all tickets, top names, latest contact."""
    totals = inquiries.groupBy("client_name").agg(
        F.count(F.lit(1)).alias("total_inquiries"),
        F.max("opened_at").alias("last_contact"))
    names = (top.groupBy("client_name")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "category_name"))).alias("_r"))
             .select("client_name", F.col("_r.category_name").alias("top_categories")))
    return (totals.join(names, "client_name", "left")
            .select("client_name", F.col("total_inquiries").cast("long"),
                    F.coalesce("top_categories", F.array().cast("array<string>"))
                    .alias("top_categories"),
                    "last_contact"))


def client_profile_from_tickets(labelled: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """The client profile from every ticket in one pass.

    ``labelled`` holds every canonical ticket with ``category_name`` (NULL when
    unclassified). One aggregate per (client, category name) - small: clients
    times categories - feeds both the totals and the top names, so the ticket
    table is read and shuffled once.
    """
    per = (labelled.groupBy("client_name", "category_name")
           .agg(F.count(F.lit(1)).alias("tickets"), F.max("opened_at").alias("_last")))
    totals = per.groupBy("client_name").agg(F.sum("tickets").alias("total_inquiries"),
                                            F.max("_last").alias("last_contact"))
    w = Window.partitionBy("client_name").orderBy(F.col("tickets").desc(),
                                                  F.col("category_name").asc())
    top = (per.filter(F.col("category_name").isNotNull())
           .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
           .groupBy("client_name")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "category_name"))).alias("_r"))
           .select("client_name", F.col("_r.category_name").alias("top_categories")))
    return (totals.join(top, "client_name", "left")
            .select("client_name", F.col("total_inquiries").cast("long"),
                    F.coalesce("top_categories", F.array().cast("array<string>"))
                    .alias("top_categories"),
                    "last_contact"))


def top_clients(profile: DataFrame, k: int = TOP_CLIENTS) -> DataFrame:
    """The ``k`` busiest clients; ties by ascending name. A global top-k
    (each task keeps its own best ``k`` before one small merge)."""
    best = profile.orderBy(F.col("total_inquiries").desc(), F.col("client_name").asc()).limit(k)
    w = Window.orderBy(F.col("total_inquiries").desc(), F.col("client_name").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "client_name",
                       "total_inquiries", "top_categories")


def category_counts(classifications: DataFrame) -> DataFrame:
    return classifications.groupBy("category_id").agg(F.count(F.lit(1)).alias("traffic"))


def recent_examples(classified: DataFrame, k: int = EXAMPLES_PER_CATEGORY) -> DataFrame:
    """Newest ``k`` tickets per category (ties by ascending id), with traffic.

    The window holds only ``row_number``, so Spark keeps the best ``k`` per
    category inside each map task before shuffling: a category holding a
    third of all tickets still sends at most ``k`` rows per task.
    """
    w = Window.partitionBy("category_id").orderBy(F.col("opened_at").desc(),
                                                  F.col("inquiry_id").asc())
    ranked = (classified.withColumn("rank", F.row_number().over(w))
              .filter(F.col("rank") <= k))
    traffic = category_counts(classified)
    return (ranked.join(traffic, "category_id", "inner")
            .select("category_id", F.col("rank").cast("int"), "inquiry_id", "client_name",
                    "topic_text", "agent_id", "opened_at", F.col("traffic").cast("long")))


def category_traffic(categories: DataFrame, articles: DataFrame,
                     classifications: DataFrame) -> DataFrame:
    """Classified tickets per category that has an article; 0 when none."""
    cats = categories.join(articles.select("category_id"), "category_id", "left_semi")
    return (cats.join(category_counts(classifications), "category_id", "left")
            .select("category_id", "class_id", "class_name", "category_name",
                    F.coalesce("traffic", F.lit(0)).cast("long").alias("traffic")))


def catalog_documents(traffic: DataFrame) -> DataFrame:
    """One nested record per class: its categories ordered by name, then id."""
    entry = F.struct("category_name", "category_id", "traffic")
    return (traffic.groupBy("class_id", "class_name")
            .agg(F.sort_array(F.collect_list(entry)).alias("_c"))
            .select("class_id", "class_name",
                    F.transform("_c", lambda e: F.struct(
                        e["category_id"].alias("category_id"),
                        e["category_name"].alias("category_name"),
                        e["traffic"].alias("traffic"))).alias("categories")))


def flatten_catalog(catalog: DataFrame) -> DataFrame:
    """The inverse of ``catalog_documents``: one row per listed category."""
    return (catalog.select("class_id", "class_name", F.inline("categories"))
            .select("class_id", "class_name", "category_id", "category_name", "traffic"))


def backlog_aging(backlog: DataFrame, as_of: datetime, bounds: tuple[int, int, int] = (7, 30, 90)
                  ) -> DataFrame:
    """Uncategorized tickets per client by age in days at ``as_of``.

    Each age class starts at exactly its lower bound. Tickets opened after
    ``as_of`` count as youngest.
    """
    first, second, third = bounds
    opened = F.col("opened_at")

    def before(days: int) -> Column:
        """Whether the ticket is at least ``days`` old."""
        return opened <= wall_clock(as_of - timedelta(days=days))

    return backlog.groupBy("client_name").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(~before(first)).alias(f"under_{first}_days"),
        F.count_if(before(first) & ~before(second)).alias(f"days_{first}_to_{second}"),
        F.count_if(before(second) & ~before(third)).alias(f"days_{second}_to_{third}"),
        F.count_if(before(third)).alias(f"over_{third}_days"),
        F.min(opened).alias("oldest_opened_at"))
