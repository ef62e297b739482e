"""The steps of the warehouse build, each run alone on the stored tables.

A step reads what earlier steps stored, writes its own table and reports what it
did. Stored tickets, labels, routes and article slots are never changed, so a
step can be repeated at any time: it only adds what is missing.

The query functions take a warehouse folder. Without one they start a new
warehouse and run the earlier steps that theirs reads from.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.numeric import wall_clock
from deskflow.operators import classify, corpus, ingest, knowledge, profiles, scoring, taxonomy
from deskflow.operators.tables import insert_if_absent
from deskflow.plans import exports, reports
from deskflow.plans.model import DEFAULT_AS_OF, DeskModel
from deskflow.plans.warehouse import REPORT_TABLE, WarehouseStore, run_warehouse, stage_feed
from deskflow.schemas import WAREHOUSE_KEYS
from deskflow.session import run_folder
from deskflow.sources.runs import written
from deskflow.sources.tables import InputTables


class WarehouseSteps:
    """Every step as a method that writes its table and returns its report."""

    def __init__(self, spark: SparkSession, base_dir: str, root: str, as_of: datetime = DEFAULT_AS_OF):
        self.base_dir, self.inputs = base_dir, InputTables(spark, base_dir)
        self.store = WarehouseStore(spark, root)
        self.as_of = as_of

    def seeded(self) -> DataFrame:
        return taxonomy.seed_taxonomy(self.inputs.dialogs, self.inputs.class_codes)

    def labelled(self) -> DataFrame:
        """Stored tickets with their stored label."""
        labels = self.store.current("classifications").select("inquiry_id", "category_id")
        return self.store.current("inquiries").join(labels, "inquiry_id")

    def seed_taxonomy(self) -> DataFrame:
        seeded = written(self.seeded(), "seeded")
        self.store.write("categories", taxonomy.merge_categories(self.store.current("categories"), seeded))
        return reports.seeding(self.inputs, seeded)

    def route_draft_prompts(self) -> DataFrame:
        self.store.append("category_prompt_map", taxonomy.route_prompts(
            self.seeded(), self.store.current("category_prompt_map")))
        return reports.totals(self.store.added("category_prompt_map"), "inserted", {"routes": F.count(F.lit(1))})

    def ingest_ticket_snapshots(self) -> DataFrame:
        return reports.staging(stage_feed(self.store.spark, self.store, self.inputs.snapshots))

    def load_canonical_inquiries(self) -> DataFrame:
        self.store.append("inquiries", ingest.load_canonical(
            self.store.current("raw_inquiry_snapshots"), self.store.current("inquiries")))
        return reports.totals(self.store.added("inquiries"), "inserted", {"tickets": F.count(F.lit(1))})

    def classify_inquiries_incremental(self) -> DataFrame:
        seeded = written(self.seeded(), "seeded")
        inquiries, labels = self.store.current("inquiries"), self.store.current("classifications")
        pending = classify.unclassified(inquiries, labels).select("inquiry_id")
        captures = self.store.current("raw_inquiry_snapshots").join(pending, "inquiry_id", "left_semi")
        self.store.append("classifications", classify.classify_pending(
            ingest.ticket_summary(captures, seeded.select("category_id")), inquiries, labels, self.as_of))
        return reports.labelling(self.store.added("classifications"), seeded, self.inputs.rules)

    def create_article_slots(self) -> DataFrame:
        self.store.append("articles", knowledge.article_slots(
            self.seeded(), self.store.current("articles"), self.as_of))
        return reports.filling(self.store.current("articles"))

    def fill_article_bodies(self) -> DataFrame:
        answers = knowledge.first_clean_answers(corpus.filter_blocked(self.inputs.dialogs), self.seeded())
        _, merged = knowledge.fill_articles(self.store.current("articles"), answers, self.as_of)
        return reports.filling(self.store.write("articles", merged))

    def promote_backlog_categories(self) -> DataFrame:
        store, rules = self.store, self.inputs.rules
        routes, articles = classify.add_rule_rows(
            store.current("category_prompt_map"), store.current("articles"), rules, self.as_of,
            knowledge.PENDING_PROMOTED_BODY)
        categories = store.append("categories", insert_if_absent(
            store.current("categories"), taxonomy.rule_categories(rules), ["category_id"]))
        store.append("category_prompt_map", routes)
        store.append("articles", articles)
        backlog = classify.unclassified(store.current("inquiries"), store.current("classifications"))
        labels = store.append("classifications", classify.promoted_labels(backlog, rules, self.as_of))
        return reports.union(reports.labelling(store.added("classifications"), categories, rules),
                             reports.backlog(classify.unclassified(store.current("inquiries"), labels)))

    def score_agents(self) -> DataFrame:
        return reports.scores(self.store.write("agent_category_scores", scoring.score_cells(
            self.labelled(), self.inputs.assessments)))

    def build_client_profiles(self) -> DataFrame:
        top = profiles.client_top_categories(taxonomy.with_taxonomy(
            self.labelled(), self.store.current("categories")))
        return reports.clients(self.store.write("client_profile", profiles.client_profile(
            self.store.current("inquiries"), top)))

    def fill_new_warehouse(self) -> None:
        """Store categories, tickets and labels, promoted ones included, from one pass
        over the captures. This is what the ticket steps and the promotion leave in an
        empty warehouse, where nothing stored has to be kept."""
        model = DeskModel(self.store.spark, self.base_dir, self.as_of)
        model.tickets = written(model.tickets, "ticket-summary")
        for table, rows in {"categories": model.categories, "inquiries": model.inquiries,
                            "classifications": model.classifications}.items():
            self.store.write(table, rows)

    def run(self, step: str) -> DataFrame:
        """Run one step, store its report, and return one row on its table:
        (step, table_name, inserted, changed, total)."""
        table = STEPS[step]
        before = self.store.current(table), self.store.current_paths(table)
        self.store.write(REPORT_TABLE, getattr(self, step)())
        return changes(self.store, table, *before).select(
            F.lit(step).alias("step"), F.lit(table).alias("table_name"), "inserted", "changed", "total")


# The steps in order, each with the table it maintains.
STEPS = {
    "seed_taxonomy": "categories",
    "route_draft_prompts": "category_prompt_map",
    "ingest_ticket_snapshots": "raw_inquiry_snapshots",
    "load_canonical_inquiries": "inquiries",
    "classify_inquiries_incremental": "classifications",
    "create_article_slots": "articles",
    "fill_article_bodies": "articles",
    "promote_backlog_categories": "classifications",
    "score_agents": "agent_category_scores",
    "build_client_profiles": "client_profile",
}
TICKET_STEPS = ["ingest_ticket_snapshots", "load_canonical_inquiries", "classify_inquiries_incremental"]


def changes(store: WarehouseStore, table: str, before: DataFrame, paths: list[str]) -> DataFrame:
    """Keys inserted, keys whose other values differ (``updated_at`` aside), and
    the rows now there. Where a step only added files, only those are counted;
    a rewritten table is compared with its earlier version by key."""
    now, one = store.current_paths(table), F.lit(1)
    if now[:len(paths)] == paths:
        added = store.spark.read.schema(before.schema).parquet(*now[len(paths):])
        parts = added.select(one.alias("new")).unionAll(before.select(F.lit(0).alias("new")))
        return parts.agg(F.coalesce(F.sum("new"), F.lit(0)).alias("inserted"),
                         F.lit(0).cast("bigint").alias("changed"), F.count(one).alias("total"))
    keys = WAREHOUSE_KEYS[table]
    values = F.struct(*[name for name in before.columns if name not in [*keys, "updated_at"]])
    joined = store.current(table).select(*keys, values.alias("new")).join(
        before.select(*keys, values.alias("old"), F.lit(True).alias("known")), keys, "left")
    return joined.agg(F.count_if(F.col("known").isNull()).alias("inserted"),
                      F.count_if(F.col("known") & ~F.col("new").eqNullSafe(F.col("old"))).alias("changed"),
                      F.count(one).alias("total"))


def update_existing_warehouse(spark: SparkSession, base_dir: str, cutoff: datetime = datetime(2026, 6, 1),
                              root: str | None = None, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build a warehouse from the captures before ``cutoff``, then bring it up to
    date step by step with all of them and export it. One row per step."""
    root = root or run_folder(spark, "warehouse")
    early = InputTables(spark, base_dir).snapshots.filter(F.col("captured_at") < wall_clock(cutoff))
    run_warehouse(spark, base_dir, root, as_of, early)
    steps = WarehouseSteps(spark, base_dir, root, as_of)
    done = reports.union(*[steps.run(step) for step in STEPS])
    tables = {name: steps.store.current(name) for name in STEPS.values()}
    classified = taxonomy.with_taxonomy(steps.labelled(), tables["categories"])
    exports.write_dashboard_files(spark, {**tables, "classified": classified}, f"{steps.store.root}/_exports")
    return done


def _run_alone(spark: SparkSession, base_dir: str, root: str | None, step: str, earlier: list[str]) -> DataFrame:
    """The rows that ``step`` wrote. Reports are lazy, so those of the earlier steps cost nothing."""
    steps = WarehouseSteps(spark, base_dir, root or run_folder(spark, "warehouse"))
    for name in [] if root else earlier:
        getattr(steps, name)()
    steps.run(step)
    return steps.store.added(STEPS[step])


def seed_taxonomy(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the categories of the dialog corpus; returns the category table."""
    return _run_alone(spark, base_dir, root, "seed_taxonomy", [])


def route_draft_prompts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Insert the prompt routes that categories lack; returns those inserted."""
    return _run_alone(spark, base_dir, root, "route_draft_prompts", [])


def load_canonical_inquiries(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Insert staged tickets not loaded yet, each from its latest capture; returns those inserted."""
    return _run_alone(spark, base_dir, root, "load_canonical_inquiries", TICKET_STEPS[:1])


def classify_inquiries_incremental(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Label stored tickets without a label from their captures' hints; returns the new labels."""
    return _run_alone(spark, base_dir, root, "classify_inquiries_incremental", TICKET_STEPS[:2])


def create_article_slots(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Insert a placeholder article for each category without one; returns those inserted."""
    return _run_alone(spark, base_dir, root, "create_article_slots", [])


def fill_article_bodies(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Fill article bodies from the first clean answers; returns the filled articles."""
    articles = _run_alone(spark, base_dir, root, "fill_article_bodies", ["create_article_slots"])
    return articles.filter(F.col("updated_by") == knowledge.FILL_AUTHOR)


def promote_backlog_categories(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Add the rules' categories, routes and articles, and label backlog tickets
    that match a rule; returns the new labels."""
    return _run_alone(spark, base_dir, root, "promote_backlog_categories", TICKET_STEPS)


def score_agents(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the score table from the stored labels; returns it."""
    return _run_alone(spark, base_dir, root, "score_agents", ["fill_new_warehouse"])


def build_client_profiles(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Replace the client profiles from the stored tickets and labels; returns them."""
    return _run_alone(spark, base_dir, root, "build_client_profiles", ["fill_new_warehouse"])
