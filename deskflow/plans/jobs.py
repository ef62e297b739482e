"""Query functions: each takes (spark, folder of input tables) and returns a
DataFrame. They run on an empty warehouse built by ``DeskModel``; the
incremental and streaming jobs live in ``warehouse`` and ``streaming``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskflow.functions.numeric import band, wall_clock
from deskflow.functions.text import jaccard_pct, word_set
from deskflow.operators import (classify, corpus, ingest, knowledge, monitoring, profiles, quality,
                                references, scoring, taxonomy, versions)
from deskflow.plans.model import DEFAULT_AS_OF, DeskModel
from deskflow.sources.runs import written
from deskflow.sources.tables import InputTables

DIVERGENCE_THRESHOLD = 80


def model(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DeskModel:
    return DeskModel(spark, base_dir, as_of)


# ---- ingest -----------------------------------------------------------------

def snapshot_inflation(spark, base_dir):
    return ingest.snapshot_inflation(InputTables(spark, base_dir).snapshots)


def approx_snapshot_inflation(spark, base_dir):
    return ingest.approx_daily_inflation(InputTables(spark, base_dir).snapshots)


def ticket_history(spark, base_dir):
    """Who handled each ticket, for whom and under which label, from when to when."""
    return ingest.ticket_periods(InputTables(spark, base_dir).snapshots)


def load_canonical_inquiries(spark, base_dir):
    return model(spark, base_dir).inquiries


def closed_set_hints(spark, base_dir):
    m = model(spark, base_dir)
    return (classify.closed_set_hints(m.captures.dropDuplicates(["snapshot_id"]), m.allowed)
            .select("snapshot_id", "inquiry_id", "category_hint", "captured_at"))


def classify_inquiries_incremental(spark, base_dir):
    return model(spark, base_dir).hint_classifications


def unclassified_backlog(spark, base_dir):
    return model(spark, base_dir).backlog


def classified_inquiries(spark, base_dir):
    return model(spark, base_dir).classified


# ---- taxonomy and promotion ---------------------------------------------------

def seed_taxonomy(spark, base_dir):
    return model(spark, base_dir).seeded


def categories_per_class(spark, base_dir):
    return taxonomy.categories_per_class(model(spark, base_dir).seeded)


def volume_by_class(spark, base_dir):
    m = model(spark, base_dir)
    return (taxonomy.with_taxonomy(m.hint_classifications, m.seeded)
            .groupBy("class_name").agg(F.count(F.lit(1)).alias("tickets")))


def route_draft_prompts(spark, base_dir):
    m = model(spark, base_dir)
    return m.routes.join(m.seeded.select("category_id"), "category_id", "left_semi")


def create_article_slots(spark, base_dir):
    return model(spark, base_dir).slots


def fill_article_bodies(spark, base_dir):
    return model(spark, base_dir).filled


def match_promotion_rules(spark, base_dir):
    return model(spark, base_dir).matches


def promote_backlog_categories(spark, base_dir):
    return model(spark, base_dir).promoted


def promotion_summary(spark, base_dir):
    m = model(spark, base_dir)
    return classify.promotion_summary(m.matches, m.inputs.rules)


def backlog_digest(spark, base_dir):
    m = model(spark, base_dir)
    return classify.backlog_digest(m.remaining_backlog, m.inputs.themes)


def backlog_aging(spark, base_dir):
    """Uncategorized tickets per client by age, to prioritise the backlog."""
    m = model(spark, base_dir)
    return profiles.backlog_aging(m.remaining_backlog, m.as_of)


def agent_score_trend(spark, base_dir):
    """Monthly volume and score per agent and category, as judged by then."""
    m = model(spark, base_dir)
    return scoring.score_trend(m.classified, m.inputs.assessment_log)


def category_traffic(spark, base_dir):
    return model(spark, base_dir).traffic


def catalog_documents(spark, base_dir):
    from deskflow.plans.exports import write_catalog
    return write_catalog(spark, profiles.catalog_documents(model(spark, base_dir).traffic))


def flatten_catalog(spark, base_dir):
    return profiles.flatten_catalog(catalog_documents(spark, base_dir))


# ---- scores -------------------------------------------------------------------

def score_agents(spark, base_dir):
    return model(spark, base_dir).cells


def gate_agent_scores(spark, base_dir):
    return model(spark, base_dir).gated


def class_score_rollup(spark, base_dir):
    return model(spark, base_dir).class_rollup


def overall_score_rollup(spark, base_dir):
    return model(spark, base_dir).overall_rollup


def agent_overall_from_snapshots(spark, base_dir):
    """Gated overall score per agent, counting hint labels only."""
    m = model(spark, base_dir)
    gated = scoring.gate_scores(m.hint_cells)
    return scoring.overall_score_rollup(scoring.class_score_rollup(gated, m.categories))


def agent_accuracy_ungated(spark, base_dir):
    return model(spark, base_dir).accuracy


def agent_coverage(spark, base_dir):
    return scoring.agent_coverage(model(spark, base_dir).cells)


def band_score_cells(spark, base_dir):
    return scoring.band_cells(model(spark, base_dir).cells)


def derive_instruction_compliance(spark, base_dir):
    return model(spark, base_dir).compliance


def agents_for_category(spark, base_dir):
    return model(spark, base_dir).agent_categories


def resolve_agent_criteria(spark, base_dir):
    return model(spark, base_dir).resolved


def composite_score_overall(spark, base_dir):
    return model(spark, base_dir).composite_overall


def composite_score_by_category(spark, base_dir):
    m = model(spark, base_dir)
    return scoring.composite_by_category(m.agent_categories, m.resolved, m.cells)


def instruction_alerts(spark, base_dir):
    return scoring.instruction_alerts(model(spark, base_dir).cells)


def agent_scorecard_summary(spark, base_dir):
    m = model(spark, base_dir)
    return (m.inputs.agents.select("agent_id", "name")
            .join(m.overall_rollup.select("agent_id", "overall_score", "total_scored_n"),
                  "agent_id", "left")
            .join(m.accuracy.select("agent_id", "accuracy", "total_n", "autofail"),
                  "agent_id", "left")
            .join(m.composite_overall.select("agent_id", F.col("score").alias("composite")),
                  "agent_id", "left")
            .select("agent_id", "name", "overall_score", "total_scored_n", "accuracy",
                    "total_n", "autofail", "composite",
                    band(F.col("composite")).alias("band")))


def scorecard_documents(spark, base_dir):
    from deskflow.plans.exports import write_scorecards
    m = model(spark, base_dir)
    docs = scoring.scorecard_documents(m.inputs.agents, m.cells, m.accuracy, m.compliance,
                                       m.inputs.marks, m.examples)
    return write_scorecards(spark, docs)


# ---- profiles -----------------------------------------------------------------

def build_client_profiles(spark, base_dir):
    return model(spark, base_dir).client_profile


def client_top_categories(spark, base_dir):
    return model(spark, base_dir).top_categories


def top_clients(spark, base_dir):
    return profiles.top_clients(model(spark, base_dir).client_profile)


def recent_examples_per_category(spark, base_dir):
    return model(spark, base_dir).examples


# ---- knowledge base -------------------------------------------------------------

def enrich_articles(spark, base_dir):
    return model(spark, base_dir).enriched


def article_state(spark, base_dir):
    return model(spark, base_dir).article_state


def article_history(spark, base_dir):
    return model(spark, base_dir).article_history


def review_state(spark, base_dir):
    return model(spark, base_dir).review_state


def review_status(spark, base_dir):
    return model(spark, base_dir).review_status


def resolve_shared_blocks(spark, base_dir):
    t = InputTables(spark, base_dir)
    return knowledge.resolve_shared_blocks(t.kb_content, t.shared_blocks)


def content_coverage(spark, base_dir):
    m = model(spark, base_dir)
    return knowledge.content_coverage(m.routes, m.articles, m.inputs.kb_content)


def kb_review_dashboard(spark, base_dir):
    m = model(spark, base_dir)
    versions = knowledge.version_counts(m.enriched, m.publish_steps)
    return (m.articles.select("category_id")
            .join(m.categories.select("category_id", "class_name", "category_name"),
                  "category_id", "inner")
            .join(m.article_state.select("category_id", "published_text", "draft_pending"),
                  "category_id", "left")
            .join(versions, "category_id", "left")
            .join(m.review_status, "category_id", "left")
            .join(m.traffic.select("category_id", "traffic"), "category_id", "left")
            .select("category_id", "class_name", "category_name", "published_text",
                    "draft_pending", F.col("versions").cast("long"), "law_status",
                    "generalized_status", "reference_status",
                    F.coalesce("traffic", F.lit(0)).cast("long").alias("traffic")))


def kb_review_dashboard_history(spark, base_dir):
    """Edits and approvals per article and week, for trend lines."""
    m = model(spark, base_dir)
    return knowledge.weekly_edits(m.enriched, m.valid_events, m.publish_steps)


def article_version_impact(spark, base_dir):
    """Whether editing an article helped: what happened under each of its versions."""
    m = model(spark, base_dir)
    tickets = m.ticket_labels
    judged = m.inputs.assessment_log.dropDuplicates(["assessment_id"]).filter(
        ~F.col("autofail") & F.col("accuracy_pct").isNotNull())
    drafts = (answer_overlap(spark, base_dir).withColumn("diverges", diverges())
              .join(tickets.select("inquiry_id", "opened_at"), "inquiry_id"))
    periods = written(versions.version_periods(m.enriched, m.publish_steps), "article-versions")
    return versions.version_impact(periods, tickets.filter(F.col("category_id").isNotNull()), judged, drafts)


def revision_diff(spark, base_dir):
    m = model(spark, base_dir)
    return knowledge.revision_diff(knowledge.history_entries(m.publish_steps), m.article_state)


def scan_text_leaks(spark, base_dir):
    t = InputTables(spark, base_dir)
    return knowledge.scan_leaks(t.kb_content, t.kb_events)


def answer_overlap(spark, base_dir):
    drafts = InputTables(spark, base_dir).reply_drafts.dropDuplicates(["draft_id"])
    return drafts.select("draft_id", "inquiry_id", "category_id",
                         jaccard_pct(word_set(F.col("draft")),
                                     word_set(F.col("reference_answer"))).alias("match_pct"))


def flag_reply_divergence(spark, base_dir, threshold: float = DIVERGENCE_THRESHOLD):
    overlap = answer_overlap(spark, base_dir)
    return overlap.select("draft_id", "match_pct", diverges(threshold).alias("diverges"))


def diverges(threshold: float = DIVERGENCE_THRESHOLD) -> Column:
    """Whether a known overlap is below the threshold."""
    return F.coalesce(F.col("match_pct") < F.lit(threshold), F.lit(False))


def suggest_reference_answers(spark, base_dir, min_match: int = references.MIN_MATCH):
    """An answer from the corpus for every ticket that a corpus question resembles."""
    m = model(spark, base_dir)
    return references.suggest_answers(m.classified, m.clean_dialogs, min_match)


# ---- monitoring ----------------------------------------------------------------

def repeat_contacts(spark, base_dir):
    """How many tickets settled the matter, per agent and category."""
    return monitoring.repeat_contacts(model(spark, base_dir).classified)


def daily_volume_alerts(spark, base_dir):
    """Days on which a category had unusually many tickets."""
    return monitoring.daily_volume_alerts(model(spark, base_dir).classified)


def confused_categories(spark, base_dir):
    """Categories that source labels mix up for the same ticket."""
    m = model(spark, base_dir)
    return monitoring.confused_categories(m.captures, m.allowed)


def compare_agents_with_peers(spark, base_dir):
    """Each agent's score against other agents' on the same mix of categories."""
    return monitoring.compare_with_peers(model(spark, base_dir).gated)


# ---- corpus -------------------------------------------------------------------

def read_source_dialogs(spark, base_dir):
    return InputTables(spark, base_dir).dialogs


def filter_blocked_dialogs(spark, base_dir):
    return corpus.filter_blocked(InputTables(spark, base_dir).dialogs)


def humanize_labels(spark, base_dir):
    return corpus.humanize_labels(InputTables(spark, base_dir).dialogs)


def clean_template_text(spark, base_dir):
    return corpus.cleaned_answers(InputTables(spark, base_dir).dialogs)


def format_ticket_ids(spark, base_dir):
    return corpus.ticket_ids(InputTables(spark, base_dir).dialogs)


def stratified_dialog_sample(spark, base_dir, n: int = corpus.SAMPLE_PER_INTENT, seed: int = 42):
    return corpus.stratified_sample(filter_blocked_dialogs(spark, base_dir), n, seed)


def backlog_sample_exact(spark, base_dir, n: int = corpus.BACKLOG_SAMPLE_SIZE, seed: int = 42):
    return corpus.sample_exact(filter_blocked_dialogs(spark, base_dir), corpus.BACKLOG_INTENTS,
                               n, seed)


# ---- input checks -----------------------------------------------------------------

def check_warehouse_constraints(spark, base_dir):
    m = model(spark, base_dir)
    t = m.inputs
    return quality.warehouse_violations(t.snapshots, t.assessments, t.marks, t.agents,
                                        t.kb_events, m.categories)


def conform_warehouse_tables(spark, base_dir, as_of: datetime = DEFAULT_AS_OF):
    t = InputTables(spark, base_dir)
    ts = wall_clock(as_of)
    snaps = t.snapshots
    frames = {
        "raw_inquiry_snapshots": (snaps, {}),
        "inquiries": (snaps.withColumnRenamed("captured_at", "opened_at"), {}),
        "articles": (t.kb_content, {"updated_at": ts, "updated_by": F.lit("kb_content")}),
        "agent_category_scores": (t.assessments.distinct(), {"n": F.lit(0)}),
        "categories": (t.kb_content.select("category_id"), {"active": F.lit(True)}),
        "category_prompt_map": (t.kb_content.select("category_id"),
                                {"prompt_key": F.concat(F.lit("draft_"), F.col("category_id")),
                                 "copilot_only": F.lit(True)}),
        "classifications": (snaps.select("inquiry_id",
                                         F.col("category_hint").alias("category_id")),
                            {"classified_at": ts}),
        "client_profile": (snaps.select("client_name"),
                           {"total_inquiries": F.lit(0),
                            "top_categories": F.array().cast("array<string>")}),
    }
    return quality.conform_tables(frames)


# ---- exports ----------------------------------------------------------------------

def _warehouse_tables(m: DeskModel) -> dict[str, DataFrame]:
    return {"articles": m.articles, "categories": m.categories,
            "classifications": m.classifications, "agent_category_scores": m.cells,
            "client_profile": m.client_profile, "classified": m.classified}


def _export_one(spark, rows: DataFrame, name: str) -> DataFrame:
    from deskflow.plans import exports
    from deskflow.session import run_folder
    from deskflow.sources.exports import write_single_csv
    folder = run_folder(spark, "export-" + name.split(".")[0])
    write_single_csv(rows, f"{folder}/{name}")
    return exports.read_file(spark, folder, name)


def export_articles_csv(spark, base_dir):
    from deskflow.plans import exports
    m = model(spark, base_dir)
    return _export_one(spark, exports.articles_rows(m.articles, m.categories),
                       exports.ARTICLES_FILE)


def export_classifications_csv(spark, base_dir):
    from deskflow.plans import exports
    m = model(spark, base_dir)
    return _export_one(spark, exports.classification_rows(m.classifications),
                       exports.CLASSIFICATION_FILE)


def export_agent_scores_csv(spark, base_dir):
    from deskflow.plans import exports
    return _export_one(spark, exports.score_rows(model(spark, base_dir).cells),
                       exports.SCORES_FILE)


def export_client_profiles_csv(spark, base_dir):
    from deskflow.plans import exports
    return _export_one(spark, exports.profile_rows(model(spark, base_dir).client_profile),
                       exports.PROFILE_FILE)


def export_example_tickets_csv(spark, base_dir):
    from deskflow.plans import exports
    return _export_one(spark, exports.example_rows(model(spark, base_dir).classified),
                       exports.EXAMPLES_FILE)


def export_dashboard_files(spark, base_dir, out_root: str | None = None):
    from deskflow.plans import exports
    folder = exports.write_dashboard_files(spark, _warehouse_tables(model(spark, base_dir)),
                                           out_root)
    return exports.read_back(spark, folder)


def read_back_exports(spark, base_dir):
    return export_dashboard_files(spark, base_dir)


# ---- text models --------------------------------------------------------------------

def cluster_backlog_topics(spark, base_dir):
    from deskflow.operators import topics
    m = model(spark, base_dir)
    return topics.cluster_backlog(m.remaining_backlog)


def learned_topic_classifier(spark, base_dir):
    """Backlog tickets labelled by a classifier trained on the corpus."""
    from deskflow.operators import topics
    m = model(spark, base_dir)
    fitted = topics.train_topic_classifier(
        topics.corpus_training_rows(m.clean_dialogs, m.seeded))
    return (topics.predict_categories(fitted, m.backlog)
            .select("inquiry_id", F.col("predicted_category_id").alias("category_id"),
                    "confidence"))
