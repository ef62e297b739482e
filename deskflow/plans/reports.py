"""What the warehouse steps did, as (report, item, value) rows.

Each function summarises the tables that one step wrote in small aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.operators import profiles, scoring, taxonomy
from deskflow.schemas import PENDING_BODY, PENDING_PROMOTED_BODY
from deskflow.sources.tables import InputTables


def union(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def rows(df: DataFrame, report: str, item: str, value: str | Column) -> DataFrame:
    """One report row per row of ``df``."""
    value = F.col(value) if isinstance(value, str) else value
    return df.select(F.lit(report).alias("report"), F.col(item).cast("string").alias("item"),
                     value.cast("long").alias("value"))


def totals(df: DataFrame, report: str, items: dict[str, Column]) -> DataFrame:
    """One aggregate of ``df`` turned into one report row per item."""
    agg = df.agg(*[expr.alias(f"_{i}") for i, expr in enumerate(items.values())])
    pairs = F.array(*[F.struct(F.lit(name).alias("item"), F.col(f"_{i}").cast("long").alias("value"))
                      for i, name in enumerate(items)])
    return agg.select(F.lit(report).alias("report"), F.inline(pairs))


def seeding(t: InputTables, seeded: DataFrame) -> DataFrame:
    """Intents with an unknown class code, and categories per class."""
    return union(
        rows(taxonomy.taxonomy_errors(t.dialogs, t.class_codes), "unknown_class_code", "category_id", F.lit(1)),
        rows(taxonomy.categories_per_class(seeded), "categories_per_class", "class_name", "category_count"))


def staging(staged: DataFrame) -> DataFrame:
    return totals(staged, "staged", {"snapshots": F.count("*"), "tickets": F.count_distinct("inquiry_id")})


def labelling(new: DataFrame, categories: DataFrame, rules: DataFrame) -> DataFrame:
    """Labels inserted: in all, per class, and per promotion rule."""
    counts = (new.groupBy("category_id").agg(F.count("*").alias("n"))
              .join(categories.select("category_id", "class_name"), "category_id", "left")
              .join(rules.select("category_id", F.lit(True).alias("_rule")), "category_id", "left"))
    return union(
        totals(counts, "inserted", {"classifications": F.coalesce(F.sum("n"), F.lit(0))}),
        rows(counts.groupBy("class_name").agg(F.sum("n").alias("n")), "inserted_per_class", "class_name", "n"),
        rows(counts.filter("_rule"), "promoted_per_rule", "category_id", "n"))


def backlog(remaining: DataFrame) -> DataFrame:
    return totals(remaining, "backlog", {"still_uncategorized": F.count("*")})


def filling(articles: DataFrame) -> DataFrame:
    pending = F.col("body").isin(PENDING_BODY, PENDING_PROMOTED_BODY)
    return totals(articles, "articles", {"filled": F.count_if(~pending), "pending": F.count_if(pending)})


def scores(cells: DataFrame) -> DataFrame:
    coverage = scoring.agent_coverage(cells)
    return union(rows(coverage, "categories_covered", "agent_id", "categories_covered"),
                 rows(coverage, "autofails", "agent_id", "autofails"))


def clients(profile: DataFrame) -> DataFrame:
    return union(totals(profile, "profiles", {"clients": F.count("*")}),
                 rows(profiles.top_clients(profile), "busiest_clients", "client_name", "total_inquiries"))
