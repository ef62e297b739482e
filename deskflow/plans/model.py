"""The warehouse built from one set of inputs on an empty warehouse.

``DeskModel`` exposes every warehouse table and derived view as a lazy
DataFrame, in the order the warehouse job builds them. Nothing is computed
until a result is asked for, and Catalyst prunes what a query does not use.

The capture table is the only large input. It is shuffled once, by ticket,
into ``tickets`` (canonical columns plus the hint label); every later step
works on that one-row-per-ticket table or on small dimensions.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.numeric import wall_clock
from deskflow.functions.text import matches_blocklist
from deskflow.operators import classify, ingest, knowledge, profiles, scoring, taxonomy
from deskflow.sources.runs import written
from deskflow.sources.tables import InputTables

# Wall clock of a run, written into audit columns; an argument of every job
# so that a rerun with the same inputs and as_of reproduces its tables.
DEFAULT_AS_OF = datetime(2026, 9, 1, 0, 0, 0)


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


class DeskModel:
    """Lazy warehouse tables for the inputs under ``base_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 label: Column | None = None, captures: DataFrame | None = None):
        self.spark = spark
        self.inputs = InputTables(spark, base_dir)
        self.as_of = as_of
        self.label = label
        self._captures = captures

    # ---- corpus and taxonomy -------------------------------------------

    @cached_property
    def captures(self) -> DataFrame:
        return self._captures if self._captures is not None else self.inputs.snapshots

    @cached_property
    def clean_dialogs(self) -> DataFrame:
        d = self.inputs.dialogs
        return d.filter(~matches_blocklist(F.col("instruction"))
                        & ~matches_blocklist(F.col("response")))

    @cached_property
    def seeded(self) -> DataFrame:
        """Categories of the corpus, before any promotion."""
        return written(taxonomy.seed_taxonomy(self.inputs.dialogs, self.inputs.class_codes), "seeded")

    @cached_property
    def allowed(self) -> DataFrame:
        """The closed label set."""
        return self.seeded.select("category_id")

    @cached_property
    def categories(self) -> DataFrame:
        """Seeded categories plus the promotion rules' categories."""
        return written(taxonomy.with_rule_categories(self.seeded, self.inputs.rules), "categories")

    @cached_property
    def routes(self) -> DataFrame:
        empty_routes = empty(self.spark, "category_id string, prompt_key string, copilot_only boolean")
        seeded = taxonomy.route_prompts(self.seeded, empty_routes)
        rule_routes, _ = classify.add_rule_rows(seeded, self._articles_before_promotion,
                                                self.inputs.rules, self.as_of,
                                                knowledge.PENDING_PROMOTED_BODY)
        return seeded.unionByName(rule_routes)

    # ---- articles ------------------------------------------------------

    @cached_property
    def slots(self) -> DataFrame:
        none = empty(self.spark, "category_id string, title string, body string, "
                                 "updated_at timestamp_ntz, updated_by string")
        return knowledge.article_slots(self.seeded, none, self.as_of)

    @cached_property
    def _fill(self) -> tuple[DataFrame, DataFrame]:
        answers = knowledge.first_clean_answers(self.clean_dialogs, self.seeded)
        return knowledge.fill_articles(self.slots, answers, self.as_of)

    @property
    def filled(self) -> DataFrame:
        """Rows written by the body fill."""
        return self._fill[0]

    @property
    def _articles_before_promotion(self) -> DataFrame:
        return self._fill[1]

    @cached_property
    def articles(self) -> DataFrame:
        """One article per category, written once: every knowledge-base query
        joins it several times."""
        before = self._articles_before_promotion
        return written(before.unionByName(
            knowledge.promoted_articles(self.inputs.rules, before, self.as_of)), "articles")

    # ---- tickets and classifications ------------------------------------

    @cached_property
    def tickets(self) -> DataFrame:
        """One row per ticket: canonical columns, the hint label and the first
        promotion rule that matches its text."""
        return ingest.ticket_summary(self.captures, self.allowed, self.label, self._first_rule)

    @cached_property
    def inquiries(self) -> DataFrame:
        return self.tickets.select(*ingest.CANONICAL_COLUMNS)

    @cached_property
    def hint_classifications(self) -> DataFrame:
        return (self.tickets.filter(F.col("hint_category_id").isNotNull())
                .select("inquiry_id", F.col("hint_category_id").alias("category_id"),
                        wall_clock(self.as_of).alias("classified_at")))

    @cached_property
    def backlog(self) -> DataFrame:
        """Canonical tickets without a hint label."""
        return self.tickets.filter(F.col("hint_category_id").isNull()).select(
            *ingest.CANONICAL_COLUMNS)

    @cached_property
    def matches(self) -> DataFrame:
        return classify.match_rules(self.backlog, self.inputs.rules)

    @cached_property
    def remaining_backlog(self) -> DataFrame:
        """Backlog tickets that no promotion rule matches."""
        return (self.tickets.filter(F.col("hint_category_id").isNull() & F.col("rule_category_id").isNull())
                .select(*ingest.CANONICAL_COLUMNS))

    @cached_property
    def promoted(self) -> DataFrame:
        return (self.matches.filter(F.col("matched_category_id").isNotNull())
                .select("inquiry_id", F.col("matched_category_id").alias("category_id"),
                        wall_clock(self.as_of).alias("classified_at")))

    @cached_property
    def _rules(self) -> list[dict]:
        return classify.ordered_rules(self.inputs.rules, ["category_id"])

    @property
    def _first_rule(self) -> Column:
        """The category of the first promotion rule matching a capture's text."""
        return (classify.first_match(F.col("topic_text"), self._rules, ["category_id"])
                .getField("category_id") if self._rules else F.lit(None).cast("string"))

    @property
    def _label(self) -> Column:
        """A ticket's final label: its hint, else the first matching rule."""
        return F.coalesce(F.col("hint_category_id"), F.col("rule_category_id"))

    @cached_property
    def classifications(self) -> DataFrame:
        """Hint labels, then promoted labels, one row per classified ticket.

        Computed from ``tickets`` in one pass: a ticket's label is its hint,
        else the first promotion rule that matches its text.
        """
        return (self.tickets.select("inquiry_id", self._label.alias("category_id"))
                .filter(F.col("category_id").isNotNull())
                .select("inquiry_id", "category_id",
                        wall_clock(self.as_of).alias("classified_at")))

    @cached_property
    def ticket_labels(self) -> DataFrame:
        """Every ticket with its time and final label, NULL without one; written
        once, without texts, for queries that join tickets several times."""
        return written(self.tickets.select("inquiry_id", "opened_at", self._label.alias("category_id")),
                       "ticket-labels")

    @cached_property
    def classified(self) -> DataFrame:
        """Every classified ticket with its canonical and taxonomy columns."""
        labelled = (self.tickets.withColumn("category_id", self._label)
                    .filter(F.col("category_id").isNotNull()))
        return taxonomy.with_taxonomy(labelled, self.categories).select(
            "inquiry_id", "client_name", "topic_text", "agent_id", "opened_at",
            "category_id", "category_name", "class_id", "class_name")

    # ---- scores ----------------------------------------------------------

    @cached_property
    def cells(self) -> DataFrame:
        """Score cells, one per (agent, category): written once per query,
        since every scoring view reads them."""
        return written(scoring.score_cells(self.classified, self.inputs.assessments), "cells")

    @cached_property
    def hint_cells(self) -> DataFrame:
        """Score cells counting hint labels only, before any promotion."""
        tickets = (self.tickets.filter(F.col("hint_category_id").isNotNull())
                   .select("agent_id", F.col("hint_category_id").alias("category_id")))
        return written(scoring.score_cells(tickets, self.inputs.assessments), "cells")

    @cached_property
    def gated(self) -> DataFrame:
        return scoring.gate_scores(self.cells)

    @cached_property
    def class_rollup(self) -> DataFrame:
        return scoring.class_score_rollup(self.gated, self.categories)

    @cached_property
    def overall_rollup(self) -> DataFrame:
        return scoring.overall_score_rollup(self.class_rollup)

    @cached_property
    def accuracy(self) -> DataFrame:
        return scoring.agent_accuracy(self.cells, self.inputs.agents)

    @cached_property
    def compliance(self) -> DataFrame:
        return scoring.instruction_compliance(self.cells, self.accuracy)

    @cached_property
    def resolved(self) -> DataFrame:
        return scoring.resolve_criteria(self.inputs.agents, self.categories, self.cells,
                                        self.accuracy, self.compliance, self.inputs.marks)

    @cached_property
    def agent_categories(self) -> DataFrame:
        return scoring.agents_for_category(self.cells, self.inputs.agents)

    @cached_property
    def composite_overall(self) -> DataFrame:
        return scoring.composite_overall(self.accuracy, self.compliance, self.inputs.marks)

    # ---- profiles --------------------------------------------------------

    @cached_property
    def top_categories(self) -> DataFrame:
        return profiles.client_top_categories(self.classified)

    @cached_property
    def client_profile(self) -> DataFrame:
        names = self.categories.select("category_id", "category_name")
        labelled = (self.tickets.select("client_name", "opened_at",
                                        self._label.alias("category_id"))
                    .join(names, "category_id", "left"))
        return profiles.client_profile_from_tickets(labelled)

    @cached_property
    def traffic(self) -> DataFrame:
        return profiles.category_traffic(self.categories, self.articles, self.classifications)

    @cached_property
    def examples(self) -> DataFrame:
        """Newest tickets per category; ranked and counted from one written
        ticket table, so the captures are read once."""
        return profiles.recent_examples(written(self.classified, "classified"))

    # ---- knowledge base ----------------------------------------------------

    @cached_property
    def enriched(self) -> DataFrame:
        return written(knowledge.enrich_articles(self.articles, self.inputs.kb_content), "enriched")

    @cached_property
    def valid_events(self) -> DataFrame:
        return knowledge.valid_events(self.inputs.kb_events, self.articles)

    @cached_property
    def publish_steps(self) -> DataFrame:
        return knowledge.publish_steps(self.valid_events, self.enriched)

    @cached_property
    def article_state(self) -> DataFrame:
        return knowledge.article_state(self.enriched, self.valid_events)

    @cached_property
    def article_history(self) -> DataFrame:
        return knowledge.article_history(self.enriched, self.publish_steps)

    @cached_property
    def review_state(self) -> DataFrame:
        return knowledge.review_state(self.enriched, self.valid_events, self.publish_steps)

    @cached_property
    def review_status(self) -> DataFrame:
        return knowledge.review_status(self.article_state, self.review_state)
