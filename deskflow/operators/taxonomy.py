"""The closed two-level taxonomy: classes and their categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.text import humanize
from deskflow.operators.tables import insert_if_absent, latest_per_key

CATEGORY_COLUMNS = ["category_id", "class_id", "class_name", "category_name", "active"]


def _deciding_rows(corpus: DataFrame) -> DataFrame:
    """Per intent, the corpus row with the highest row_seq."""
    return latest_per_key(corpus.select("row_seq", "intent", "category"), "intent",
                          [F.col("row_seq").desc()])


def seed_taxonomy(corpus: DataFrame, class_codes: DataFrame) -> DataFrame:
    """One category per intent of the whole, unfiltered corpus.

    The intent's last row (highest row_seq) decides its class code; class_id
    is that code in lower case and class_name comes from ``class_codes``.
    An intent whose code is unknown gets no row (see ``taxonomy_errors``).
    """
    deciding = _deciding_rows(corpus)
    return (deciding.join(class_codes, deciding.category == class_codes.code, "inner")
            .select(F.col("intent").alias("category_id"),
                    F.lower("category").alias("class_id"),
                    "class_name",
                    humanize(F.col("intent")).alias("category_name"),
                    F.lit(True).alias("active")))


def taxonomy_errors(corpus: DataFrame, class_codes: DataFrame) -> DataFrame:
    """Intents whose deciding class code is missing from ``class_codes``."""
    deciding = _deciding_rows(corpus)
    return (deciding.join(class_codes, deciding.category == class_codes.code, "left_anti")
            .select(F.col("intent").alias("category_id"), F.col("category").alias("code"),
                    F.lit("unknown class code").alias("error")))


def merge_categories(existing: DataFrame, seeded: DataFrame) -> DataFrame:
    """Upsert of seeded categories: an existing category changes only its name."""
    from deskflow.operators.tables import upsert
    return upsert(existing.select(*CATEGORY_COLUMNS), seeded.select(*CATEGORY_COLUMNS),
                  ["category_id"], ["category_name"])


def rule_categories(rules: DataFrame) -> DataFrame:
    """Category rows of the promotion rules."""
    return rules.select("category_id", "class_id", "class_name", "category_name",
                        F.lit(True).alias("active"))


def with_rule_categories(categories: DataFrame, rules: DataFrame) -> DataFrame:
    """Categories plus the promotion rules' categories that are absent."""
    return categories.select(*CATEGORY_COLUMNS).unionByName(
        insert_if_absent(categories, rule_categories(rules), ["category_id"]))


def categories_per_class(categories: DataFrame) -> DataFrame:
    return categories.groupBy("class_name").agg(F.count(F.lit(1)).alias("category_count"))


def route_prompts(categories: DataFrame, routes: DataFrame) -> DataFrame:
    """Prompt routes to insert: 'draft_<category_id>', agent-facing only."""
    wanted = categories.select("category_id",
                               F.concat(F.lit("draft_"), "category_id").alias("prompt_key"),
                               F.lit(True).alias("copilot_only"))
    return insert_if_absent(routes, wanted, ["category_id"])


def with_taxonomy(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner join adding class and category names on exact category_id.

    The category list is a dimension (one row per intent); Spark broadcasts it
    when its measured size is under the broadcast threshold and falls back to
    a shuffle join otherwise.
    """
    return df.join(categories.select("category_id", "category_name", "class_id", "class_name"),
                   "category_id", "inner")
