"""Declared schemas of the input tables and of the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
TS = T.TimestampNTZType()
PCT = T.DecimalType(4, 1)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# ---- inputs -----------------------------------------------------------------

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "inquiry_snapshots": _schema(
        ("snapshot_id", L), ("inquiry_id", S), ("client_name", S), ("topic_text", S),
        ("category_hint", S), ("agent_id", S), ("captured_at", TS)),
    "source_dialogs": _schema(
        ("row_seq", L), ("instruction", S), ("response", S), ("intent", S), ("category", S)),
    "class_codes": _schema(("code", S), ("class_name", S)),
    "promotion_rules": _schema(
        ("priority", I), ("category_id", S), ("class_id", S), ("class_name", S),
        ("category_name", S), ("pattern", S)),
    "backlog_themes": _schema(("priority", I), ("theme", S), ("pattern", S)),
    "support_agents": _schema(("agent_id", S), ("name", S), ("role", S), ("team", S)),
    "qa_assessments": _schema(
        ("agent_id", S), ("category_id", S), ("accuracy_pct", PCT), ("autofail", B),
        ("assessed_at", TS)),
    "criterion_marks": _schema(("agent_id", S), ("criterion", S), ("pct", PCT)),
    "kb_content": _schema(
        ("category_id", S), ("title", S), ("body", S), ("source_type", S),
        ("legal_statement", S), ("shared_block_id", S)),
    "shared_blocks": _schema(("block_id", S), ("version", L), ("text", S), ("edited_at", TS)),
    "kb_events": _schema(
        ("seq", L), ("category_id", S), ("ts", TS), ("actor", S), ("action", S),
        ("text", S), ("statement_idx", I)),
    "reply_drafts": _schema(
        ("draft_id", L), ("inquiry_id", S), ("category_id", S), ("question", S),
        ("draft", S), ("agent_reply", S), ("reference_answer", S)),
    "qa_assessment_log": _schema(
        ("assessment_id", L), ("agent_id", S), ("category_id", S), ("accuracy_pct", PCT),
        ("autofail", B), ("assessed_at", TS)),
}

# ---- warehouse --------------------------------------------------------------

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "raw_inquiry_snapshots": INPUT_SCHEMAS["inquiry_snapshots"],
    "categories": _schema(
        ("category_id", S), ("class_id", S), ("class_name", S), ("category_name", S),
        ("active", B)),
    "category_prompt_map": _schema(("category_id", S), ("prompt_key", S), ("copilot_only", B)),
    "articles": _schema(
        ("category_id", S), ("title", S), ("body", S), ("updated_at", TS), ("updated_by", S)),
    "inquiries": _schema(
        ("inquiry_id", S), ("client_name", S), ("topic_text", S), ("agent_id", S),
        ("opened_at", TS)),
    "classifications": _schema(("inquiry_id", S), ("category_id", S), ("classified_at", TS)),
    "agent_category_scores": _schema(
        ("agent_id", S), ("category_id", S), ("accuracy_pct", PCT), ("n", L), ("autofail", B)),
    "client_profile": _schema(
        ("client_name", S), ("total_inquiries", L), ("top_categories", T.ArrayType(S)),
        ("last_contact", TS)),
}

# Primary keys of the warehouse tables.
WAREHOUSE_KEYS: dict[str, list[str]] = {
    "raw_inquiry_snapshots": ["snapshot_id"],
    "categories": ["category_id"],
    "category_prompt_map": ["category_id"],
    "articles": ["category_id"],
    "inquiries": ["inquiry_id"],
    "classifications": ["inquiry_id"],
    "agent_category_scores": ["agent_id", "category_id"],
    "client_profile": ["client_name"],
}

# Build order of the warehouse tables; referenced tables come first.
WAREHOUSE_ORDER = [
    "categories", "category_prompt_map", "raw_inquiry_snapshots", "inquiries",
    "classifications", "articles", "agent_category_scores", "client_profile",
]

# Bodies of articles that have no authored text yet: the slot made for a
# seeded category, and the slot made for a promoted one.
PENDING_BODY = "(pending content)"
PENDING_PROMOTED_BODY = "(pending content -- newly promoted, not yet written)"
