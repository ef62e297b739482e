"""Knowledge-base articles: slots, bodies, authored content and review state.

Articles change through an append-only event log. Its replay is written as
aggregates and bounded windows rather than a sequential fold per article:

* the final published text and draft are "last event wins" aggregates
  (``max_by`` over ``seq``), combined map-side per article;
* whether a publish changes the text needs the text published just before
  it. ``tables.sequence_context`` finds it with a two-level scan, so one
  busy article is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskflow.functions.numeric import wall_clock
from deskflow.functions.text import clean_template_text, has_leak, humanize, leak_evidence
from deskflow.operators.tables import (SEQ_BUCKET, insert_if_absent, latest_per_key,
                                       sequence_context, upsert)
from deskflow.schemas import PENDING_BODY, PENDING_PROMOTED_BODY

ARTICLE_COLUMNS = ["category_id", "title", "body", "updated_at", "updated_by"]
SEED_AUTHOR = "seed"
FILL_AUTHOR = "fill_client_articles_text"
PROMOTE_AUTHOR = "finalize_new_categories"
BASELINE_ACTOR = "Knowledge base import"

# The seven editing and review actions; anything else in the log is ignored.
ACTIONS = ["save_draft", "publish", "discard_draft", "restore", "confirm_generalization",
           "confirm_legal", "toggle_reference"]
TEXT_ACTIONS = ["save_draft", "publish", "restore"]


def _ts(as_of: datetime) -> Column:
    return wall_clock(as_of)


# ---- article rows -----------------------------------------------------------

def article_slots(categories: DataFrame, articles: DataFrame, as_of: datetime) -> DataFrame:
    """Placeholder articles to insert for categories that have none."""
    wanted = categories.select("category_id", F.col("category_name").alias("title"),
                               F.lit(PENDING_BODY).alias("body"),
                               _ts(as_of).alias("updated_at"),
                               F.lit(SEED_AUTHOR).alias("updated_by"))
    return insert_if_absent(articles, wanted, ["category_id"])


def first_clean_answers(clean: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category, the cleaned answer of its intent's lowest-row_seq clean row."""
    rows = clean.filter(F.col("response").isNotNull()).join(
        categories.select(F.col("category_id").alias("intent")), "intent", "left_semi")
    first = latest_per_key(rows.select("row_seq", "intent", "response"), "intent",
                           [F.col("row_seq").asc()])
    return first.select(F.col("intent").alias("category_id"),
                        humanize(F.col("intent")).alias("title"),
                        clean_template_text(F.col("response")).alias("body"))


def fill_articles(articles: DataFrame, answers: DataFrame, as_of: datetime
                  ) -> tuple[DataFrame, DataFrame]:
    """(rows written, merged articles). Existing titles are kept."""
    source = answers.select("category_id", "title", "body", _ts(as_of).alias("updated_at"),
                            F.lit(FILL_AUTHOR).alias("updated_by"))
    merged = upsert(articles.select(*ARTICLE_COLUMNS), source, ["category_id"],
                    ["body", "updated_at", "updated_by"])
    written = merged.join(source.select("category_id"), "category_id", "left_semi")
    return written, merged


def promoted_articles(rules: DataFrame, articles: DataFrame, as_of: datetime) -> DataFrame:
    """Placeholder articles to insert for promoted categories."""
    wanted = rules.select("category_id", F.col("category_name").alias("title"),
                          F.lit(PENDING_PROMOTED_BODY).alias("body"),
                          _ts(as_of).alias("updated_at"), F.lit(PROMOTE_AUTHOR).alias("updated_by"))
    return insert_if_absent(articles, wanted, ["category_id"])


def content_coverage(routes: DataFrame, articles: DataFrame, content: DataFrame) -> DataFrame:
    """One row: routed categories, slots, filled articles, sources by type."""
    r = routes.agg(F.count_if(F.col("copilot_only")).alias("routed_categories"))
    a = articles.agg(
        F.count(F.lit(1)).alias("article_slots"),
        F.count_if(~F.col("body").isin(PENDING_BODY, PENDING_PROMOTED_BODY)).alias("filled_articles"))
    c = content.agg(F.count_if(F.col("source_type") == "external").alias("external_sources"),
                    F.count_if(F.col("source_type") == "internal").alias("internal_sources"))
    return r.crossJoin(a).crossJoin(c).select(
        *[F.col(n).cast("long").alias(n) for n in
          ["routed_categories", "article_slots", "filled_articles", "external_sources",
           "internal_sources"]])


# ---- authored content -------------------------------------------------------

def enrich_articles(articles: DataFrame, content: DataFrame) -> DataFrame:
    """Authored text and initial review state for every article."""
    kb = content.select("category_id", F.col("body").alias("_kb_body"), "source_type",
                        "legal_statement", F.lit(True).alias("_has_kb"))
    statement = F.struct(F.col("legal_statement").alias("statement"),
                         F.when(F.col("source_type") == "external", "confirmed")
                         .otherwise("internal").alias("verdict"))
    return (articles.select("category_id", "body").join(kb, "category_id", "left")
            .select("category_id",
                    F.coalesce("_kb_body", "body").alias("text"),
                    F.coalesce("source_type", F.lit("internal")).alias("source_type"),
                    F.when(F.col("_has_kb"), F.array(statement))
                    .otherwise(F.array().cast("array<struct<statement:string,verdict:string>>"))
                    .alias("statements"),
                    F.lit(True).alias("generalization_confirmed"),
                    F.lit(True).alias("reference_confirmed"),
                    F.lit(1).alias("history_count")))


def resolve_shared_blocks(content: DataFrame, blocks: DataFrame) -> DataFrame:
    """Latest block text and the other users of the block, per using article."""
    users = content.filter(F.col("shared_block_id").isNotNull()).select(
        "category_id", "shared_block_id")
    latest = latest_per_key(blocks.dropDuplicates(["block_id", "version"]), "block_id",
                            [F.col("version").desc()])
    by_block = users.groupBy("shared_block_id").agg(
        F.collect_set("category_id").alias("_users"))
    return (users.join(latest.select(F.col("block_id").alias("shared_block_id"),
                                     F.col("version").alias("block_version"),
                                     F.col("text").alias("block_text")),
                       "shared_block_id", "left")
            .join(by_block, "shared_block_id", "inner")
            .select("category_id", "shared_block_id", "block_version", "block_text",
                    F.sort_array(F.array_remove("_users", F.col("category_id")))
                    .alias("other_users")))


# ---- event log --------------------------------------------------------------

def valid_events(events: DataFrame, articles: DataFrame) -> DataFrame:
    """Events that take part in the replay, one row per seq.

    Dropped: repeats, unknown articles, actions outside ``ACTIONS`` (exact
    case) and text actions without text.
    """
    ev = events.dropDuplicates(["seq"])
    ok = (F.col("action").isin(*ACTIONS)
          & ~(F.col("action").isin(*TEXT_ACTIONS) & F.col("text").isNull()))
    return ev.filter(ok).join(articles.select("category_id"), "category_id", "left_semi")


def publish_steps(valid: DataFrame, enriched: DataFrame, bucket: int = SEQ_BUCKET) -> DataFrame:
    """Publish and restore events with the text they replace and ``changed``."""
    steps = valid.filter(F.col("action").isin("publish", "restore")).select(
        "category_id", "seq", "action", "actor", "ts", "text")
    ctx = sequence_context(steps, "category_id", "seq", "text", enriched, "text", bucket)
    return ctx.withColumn("changed", F.col("text") != F.col("prev_value"))


def article_state(enriched: DataFrame, valid: DataFrame) -> DataFrame:
    """Published text, draft and pending flag after the whole log."""
    is_pub = F.col("action").isin("publish", "restore")
    is_draft_step = F.col("action").isin("save_draft", "discard_draft", "publish", "restore")
    per = valid.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("events_applied"),
        F.max_by(F.when(is_pub, F.col("text")), F.when(is_pub, F.col("seq"))).alias("_pub"),
        F.max_by(F.when(F.col("action") == "save_draft", F.col("text")),
                 F.when(is_draft_step, F.col("seq"))).alias("_draft"))
    published = F.coalesce("_pub", "text")
    return (enriched.select("category_id", "text").join(per, "category_id", "left")
            .select("category_id", published.alias("published_text"),
                    F.col("_draft").alias("draft_text"),
                    F.coalesce(F.col("_draft").isNotNull() & (F.col("_draft") != published),
                               F.lit(False)).alias("draft_pending"),
                    F.coalesce("events_applied", F.lit(0)).cast("long").alias("events_applied")))


def history_entries(steps: DataFrame) -> DataFrame:
    """Every restore and every publish that changed the text, with the text it
    replaced (without positions)."""
    return steps.filter((F.col("action") == "restore") | F.col("changed")).select(
        "category_id", F.col("seq").alias("history_seq"), F.col("action").alias("kind"),
        "actor", "ts", F.col("prev_value").alias("text"))


def version_counts(enriched: DataFrame, steps: DataFrame) -> DataFrame:
    """History rows per article, the baseline included."""
    counts = history_entries(steps).groupBy("category_id").agg(F.count(F.lit(1)).alias("_n"))
    return (enriched.select("category_id").join(counts, "category_id", "left")
            .select("category_id", (F.coalesce("_n", F.lit(0)) + 1).cast("long").alias("versions")))


def article_history(enriched: DataFrame, steps: DataFrame, bucket: int = SEQ_BUCKET
                    ) -> DataFrame:
    """Replaced versions, newest first, then one baseline row per article."""
    entries = history_entries(steps)
    ranked = sequence_context(entries.withColumn("_one", F.lit(1)), "category_id",
                              "history_seq", "_one", enriched.withColumn("_one", F.lit(1)),
                              "_one", bucket)
    totals = entries.groupBy("category_id").agg(F.count(F.lit(1)).alias("_total"))
    listed = (ranked.join(totals, "category_id", "inner")
              .select("category_id", "history_seq",
                      (F.col("_total") - F.col("ordinal") + 1).cast("long").alias("position"),
                      "kind", "actor", "ts", "text"))
    baseline = (enriched.select("category_id").join(totals, "category_id", "left")
                .select("category_id", F.lit(0).cast("long").alias("history_seq"),
                        (F.coalesce("_total", F.lit(0)) + 1).cast("long").alias("position"),
                        F.lit("baseline").alias("kind"), F.lit(BASELINE_ACTOR).alias("actor"),
                        F.lit(None).cast("timestamp_ntz").alias("ts"),
                        F.lit(None).cast("string").alias("text")))
    return listed.unionByName(baseline)


def review_state(enriched: DataFrame, valid: DataFrame, steps: DataFrame) -> DataFrame:
    """Approvals after invalidations and confirmations, per article."""
    # Only a publish of new text invalidates approvals; restores never do.
    changed = steps.filter(F.col("changed") & (F.col("action") == "publish")).select(
        "category_id", "seq")
    gen_events = (changed.select("category_id", "seq", F.lit(False).alias("flag"))
                  .unionByName(valid.filter(F.col("action") == "confirm_generalization")
                               .select("category_id", "seq", F.lit(True).alias("flag"))))
    gen = gen_events.groupBy("category_id").agg(F.max_by("flag", "seq").alias("_gen"))
    resets = changed.groupBy("category_id").agg(F.max("seq").alias("_reset_seq"))
    toggles = valid.groupBy("category_id").agg(
        F.count_if(F.col("action") == "toggle_reference").alias("_toggles"))
    confirms = (valid.filter((F.col("action") == "confirm_legal")
                             & F.col("statement_idx").isNotNull())
                .groupBy("category_id", F.col("statement_idx").alias("pos"))
                .agg(F.max("seq").alias("_confirm_seq")))
    stmts = enriched.select("category_id", "source_type",
                            F.posexplode("statements").alias("pos", "st"))
    # Changed text resets the verdicts of external articles only.
    reset = F.when(F.col("source_type") == "external", F.col("_reset_seq"))
    verdict = (F.when(F.col("_confirm_seq").isNotNull()
                      & (reset.isNull() | (F.col("_confirm_seq") > reset)), F.lit("confirmed"))
               .when(reset.isNotNull(), F.lit("unverified"))
               .otherwise(F.col("st.verdict")))
    verdicts = (stmts.join(resets, "category_id", "left")
                .join(confirms, ["category_id", "pos"], "left")
                .groupBy("category_id")
                .agg(F.sort_array(F.collect_list(F.struct("pos", verdict.alias("v"))))
                     .alias("_v"))
                .select("category_id", F.col("_v.v").alias("verdicts")))
    return (enriched.select("category_id").join(gen, "category_id", "left")
            .join(toggles, "category_id", "left").join(verdicts, "category_id", "left")
            .select("category_id",
                    F.coalesce("_gen", F.lit(True)).alias("generalization_confirmed"),
                    F.coalesce("verdicts", F.array().cast("array<string>")).alias("verdicts"),
                    (F.coalesce("_toggles", F.lit(0)) % 2 == 0).alias("reference_confirmed")))


def weekly_edits(enriched: DataFrame, valid: DataFrame, steps: DataFrame,
                 bucket: int = SEQ_BUCKET) -> DataFrame:
    """Versions published, drafts discarded and approvals restored per article
    and week (by its Monday). An event counts only if it changed something: new
    text, a draft that was there, an approval that was missing."""
    def with_previous(events: DataFrame, value: str, base: DataFrame, base_value: str,
                      key: str = "category_id") -> DataFrame:
        return sequence_context(events, key, "seq", value, base, base_value, bucket)

    def took(*actions: str) -> DataFrame:
        return valid.filter(F.col("action").isin(*actions)).select("category_id", "seq", "ts", "action")

    published = steps.filter(F.col("changed") & (F.col("action") == "publish")).select("category_id", "seq", "ts")
    no_draft = enriched.select("category_id", F.lit("none").alias("draft"))
    discarded = with_previous(took(*TEXT_ACTIONS, "discard_draft"), "action", no_draft, "draft").filter(
        (F.col("action") == "discard_draft") & (F.col("prev_value") == "save_draft"))

    general = took("confirm_generalization").drop("action").withColumn("flag", F.lit(True)).unionByName(
        published.withColumn("flag", F.lit(False)))
    confirmed = with_previous(general, "flag", enriched, "generalization_confirmed").filter("flag AND NOT prev_value")
    referenced = with_previous(took("toggle_reference"), "action", no_draft, "draft").filter("ordinal % 2 = 0")

    # Each legal statement has a verdict of its own; new text resets those of external articles.
    slot = F.struct("category_id", "pos").alias("slot")
    statements = enriched.select("category_id", "source_type", F.posexplode("statements").alias("pos", "st"))
    confirms = (valid.filter(F.col("action") == "confirm_legal")
                .select("category_id", "seq", "ts", F.col("statement_idx").alias("pos"), F.lit("confirmed").alias("verdict")))
    resets = published.join(statements.filter("source_type = 'external'").select("category_id", "pos"), "category_id")
    verdicts = (confirms.join(statements.select("category_id", "pos"), ["category_id", "pos"], "left_semi")
                .unionByName(resets.withColumn("verdict", F.lit("unverified"))).withColumn("slot", slot))
    legal = with_previous(verdicts, "verdict", statements.select(slot, F.col("st.verdict").alias("first")), "first",
                          "slot").filter("verdict = 'confirmed' AND prev_value = 'unverified'")

    counted = [("versions_published", [published]), ("drafts_discarded", [discarded]),
               ("approvals_restored", [confirmed, referenced, legal])]
    events = [part.select("category_id", "ts", F.lit(name).alias("kind")) for name, parts in counted for part in parts]
    return (reduce(DataFrame.unionByName, events)
            .groupBy("category_id", F.to_date(F.date_trunc("week", "ts")).alias("week_start"))
            .agg(*[F.count_if(F.col("kind") == name).alias(name) for name, _ in counted]))


def review_status(state: DataFrame, review: DataFrame) -> DataFrame:
    """The three review chips per article."""
    v = F.col("verdicts")
    law = (F.when(F.size(v) == 0, "unknown")
           .when(F.exists(v, lambda x: x == "disputed"), "bad")
           .when(F.exists(v, lambda x: x == "unverified"), "warning")
           .otherwise("ok"))
    gen = (F.when(has_leak(F.col("published_text")), "warn")
           .when(F.col("generalization_confirmed"), "ok").otherwise("unk"))
    return (state.select("category_id", "published_text").join(review, "category_id", "inner")
            .select("category_id", law.alias("law_status"), gen.alias("generalized_status"),
                    F.when(F.col("reference_confirmed"), "ok").otherwise("unk")
                    .alias("reference_status")))


def scan_leaks(content: DataFrame, events: DataFrame) -> DataFrame:
    """Leak flag and evidence for every authored body and every logged text."""
    texts = (content.select(F.lit("kb_content").alias("source"),
                            F.col("category_id").alias("ref"), F.col("body").alias("text"))
             .unionByName(events.dropDuplicates(["seq"]).filter(F.col("text").isNotNull())
                          .select(F.lit("kb_events").alias("source"),
                                  F.col("seq").cast("string").alias("ref"), "text")))
    return texts.select("source", "ref", has_leak(F.col("text")).alias("leak"),
                        leak_evidence(F.col("text")).alias("evidence"))


DIFF_SCHEMA = "category_id string, history_seq bigint, pos int, op string, token string"


DIFF_ROWS = 10_000  # rows per output batch


def _diff_batches(batches):
    import pandas as pd

    from deskflow.functions.diff import diff_tokens

    def frame(rows):
        columns = ["category_id", "history_seq", "pos", "op", "token"]
        return pd.DataFrame(rows, columns=columns).astype({"history_seq": "int64", "pos": "int32"})

    rows = []
    for pdf in batches:
        for cat, seq, old, new in pdf[["category_id", "history_seq", "old", "new"]].itertuples(index=False):
            old, new = (None if pd.isna(text) else text for text in (old, new))
            for pos, (op, token) in enumerate(diff_tokens(old, new), start=1):
                rows.append((cat, seq, pos, op, token))
                if len(rows) == DIFF_ROWS:
                    yield frame(rows)
                    rows = []
    if rows:
        yield frame(rows)


def revision_diff(history: DataFrame, state: DataFrame) -> DataFrame:
    """Word-level diff of every stored version against the published text.

    Pairs are independent, so they are spread over tasks by (article,
    version) and diffed in Arrow batches; one output row per step.
    """
    from deskflow.session import ship_package
    ship_package(history.sparkSession)
    pairs = (history.filter(F.col("text").isNotNull())
             .select("category_id", "history_seq", F.col("text").alias("old"))
             .join(state.select("category_id", F.col("published_text").alias("new")),
                   "category_id", "inner")
             .repartition("category_id", "history_seq"))
    return pairs.mapInPandas(_diff_batches, DIFF_SCHEMA)
