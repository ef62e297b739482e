"""Classification: source hints against the closed taxonomy, then rule-based
promotion of the remaining backlog."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.numeric import wall_clock
from deskflow.functions.text import unicode_pattern
from deskflow.operators.tables import insert_if_absent

def closed_set_hints(captures: DataFrame, categories: DataFrame) -> DataFrame:
    """Captures whose hint equals an allowed category id exactly.

    A left semi join against the category list: NULL, 'uncategorized' and
    mis-cased or padded labels drop out.
    """
    allowed = categories.select(F.col("category_id").alias("category_hint"))
    return captures.join(allowed, "category_hint", "left_semi")


def classify_pending(summary: DataFrame, inquiries: DataFrame, classifications: DataFrame,
                     as_of: datetime) -> DataFrame:
    """Classification rows to insert for canonical tickets still unclassified.

    ``summary`` is ``ticket_summary`` over the staged captures. A ticket that
    is already classified keeps its label: the anti join runs first, so only
    new tickets are labelled. Tickets without a qualifying hint get no row.
    """
    pending = inquiries.select("inquiry_id").join(
        classifications.select("inquiry_id"), "inquiry_id", "left_anti")
    return (summary.filter(F.col("hint_category_id").isNotNull())
            .join(pending, "inquiry_id", "left_semi")
            .select("inquiry_id", F.col("hint_category_id").alias("category_id"),
                    wall_clock(as_of).alias("classified_at")))


def unclassified(inquiries: DataFrame, classifications: DataFrame) -> DataFrame:
    """Canonical tickets with no classification."""
    return inquiries.join(classifications.select("inquiry_id"), "inquiry_id", "left_anti")


def pending_labels(summary: DataFrame, inquiries: DataFrame, classifications: DataFrame,
                   rules: DataFrame, as_of: datetime) -> DataFrame:
    """Classification rows for tickets still unclassified, hints and promotion at once.

    A ticket gets its hint label from ``summary``, else the category of the first
    promotion rule that matches its text, else no row.
    """
    ordered = ordered_rules(rules, ["category_id"])
    rule = (first_match(F.col("topic_text"), ordered, ["category_id"]).getField("category_id") if ordered
            else F.lit(None).cast("string"))
    return (unclassified(inquiries, classifications)
            .join(summary.select("inquiry_id", "hint_category_id"), "inquiry_id", "left")
            .select("inquiry_id", F.coalesce(F.col("hint_category_id"), rule).alias("category_id"),
                    wall_clock(as_of).alias("classified_at"))
            .filter(F.col("category_id").isNotNull()))


def ordered_rules(rules: DataFrame, label_cols: list[str]) -> list[dict]:
    """The rule rows in ascending priority. Rule tables are parameters of a job,
    written by hand; they become one ordered CASE expression."""
    return [r.asDict() for r in rules.select("priority", "pattern", *label_cols)
            .orderBy("priority").collect()]


def first_match(text: Column, rules: list[dict], value_cols: list[str]) -> Column:
    """Struct of the first rule (ascending priority) whose pattern matches, or NULL.

    One CASE chain evaluated inside the scan's code-generated stage: no join,
    no shuffle, and the remaining patterns are skipped after the first match.
    """
    out = F.lit(None)
    for rule in reversed(rules):
        value = F.struct(F.lit(rule["priority"]).cast("int").alias("priority"),
                         *[F.lit(rule[c]).alias(c) for c in value_cols])
        out = F.when(F.coalesce(text.rlike(unicode_pattern(rule["pattern"])), F.lit(False)),
                     value).otherwise(out)
    return out


def match_rules(backlog: DataFrame, rules: DataFrame) -> DataFrame:
    """Every backlog ticket with its first matching promotion rule, if any."""
    ordered = ordered_rules(rules, ["category_id"])
    hit = first_match(F.col("topic_text"), ordered, ["category_id"]) if ordered else \
        F.lit(None).cast("struct<priority:int,category_id:string>")
    return backlog.select("inquiry_id", hit.alias("_hit")).select(
        "inquiry_id", F.col("_hit.priority").alias("matched_priority"),
        F.col("_hit.category_id").alias("matched_category_id"))


def promoted_labels(backlog: DataFrame, rules: DataFrame, as_of: datetime) -> DataFrame:
    """Classification rows for backlog tickets that match a rule."""
    return (match_rules(backlog, rules)
            .filter(F.col("matched_category_id").isNotNull())
            .select("inquiry_id", F.col("matched_category_id").alias("category_id"),
                    wall_clock(as_of).alias("classified_at")))


def promotion_summary(matched: DataFrame, rules: DataFrame) -> DataFrame:
    """Tickets per rule (zeros kept) plus a 'still_uncategorized' remainder."""
    counts = matched.groupBy("matched_category_id").agg(F.count(F.lit(1)).alias("tickets"))
    per_rule = (rules.select(F.col("category_id").alias("bucket"), "priority")
                .join(counts.withColumnRenamed("matched_category_id", "bucket"), "bucket", "left")
                .select("bucket", "priority", F.coalesce("tickets", F.lit(0)).alias("tickets")))
    rest = (matched.filter(F.col("matched_category_id").isNull())
            .agg(F.count(F.lit(1)).alias("tickets"))
            .select(F.lit("still_uncategorized").alias("bucket"),
                    F.lit(None).cast("int").alias("priority"), "tickets"))
    return per_rule.unionByName(rest)


def backlog_digest(backlog: DataFrame, themes: DataFrame) -> DataFrame:
    """Backlog tickets per first matching theme, an 'other' bucket and a 'total'.

    The backlog is tagged and counted once; the theme rows, 'other' and
    'total' all come from that one small count table.
    """
    ordered = ordered_rules(themes, ["theme"])
    hit = first_match(F.col("topic_text"), ordered, ["theme"]) if ordered else \
        F.lit(None).cast("struct<priority:int,theme:string>")
    counts = (backlog.select(hit.getField("theme").alias("theme"))
              .groupBy("theme").agg(F.count(F.lit(1)).alias("tickets")))
    per_theme = (themes.select("theme", "priority")
                 .join(counts.filter(F.col("theme").isNotNull()), "theme", "left")
                 .select("theme", "priority", F.coalesce("tickets", F.lit(0)).alias("tickets")))
    no_priority = F.lit(None).cast("int").alias("priority")
    other = counts.agg(F.coalesce(F.sum(F.when(F.col("theme").isNull(), F.col("tickets"))),
                                  F.lit(0)).cast("long").alias("tickets")) \
        .select(F.lit("other").alias("theme"), no_priority, "tickets")
    total = counts.agg(F.coalesce(F.sum("tickets"), F.lit(0)).cast("long").alias("tickets")) \
        .select(F.lit("total").alias("theme"), no_priority, "tickets")
    return per_theme.unionByName(other).unionByName(total)


def add_rule_rows(routes: DataFrame, articles: DataFrame, rules: DataFrame, as_of: datetime,
                  body: str) -> tuple[DataFrame, DataFrame]:
    """(routes to insert, articles to insert) for every promotion rule."""
    rule_routes = rules.select("category_id",
                               F.concat(F.lit("draft_"), "category_id").alias("prompt_key"),
                               F.lit(True).alias("copilot_only"))
    rule_articles = rules.select("category_id", F.col("category_name").alias("title"),
                                 F.lit(body).alias("body"),
                                 wall_clock(as_of).alias("updated_at"),
                                 F.lit("finalize_new_categories").alias("updated_by"))
    return (insert_if_absent(routes, rule_routes, ["category_id"]),
            insert_if_absent(articles, rule_articles, ["category_id"]))
