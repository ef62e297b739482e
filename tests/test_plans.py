"""Plan checks: built-in expressions only (Python runs in the diff alone), and
no exchange into one partition on the paths that carry ticket-sized data."""

from __future__ import annotations

import contextlib
import io

import pytest

from deskflow.plans import jobs

TICKET_SIZED = [
    "load_canonical_inquiries", "classify_inquiries_incremental", "classified_inquiries",
    "unclassified_backlog", "match_promotion_rules", "score_agents", "class_score_rollup",
    "overall_score_rollup", "build_client_profiles", "client_top_categories",
    "recent_examples_per_category", "category_traffic", "article_state", "review_state",
    "answer_overlap", "stratified_dialog_sample", "check_warehouse_constraints",
    "agent_overall_from_snapshots", "snapshot_inflation",
]


def plan_text(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def single_partition_feeds(text: str) -> list[str]:
    """The operator under each exchange into one partition."""
    lines = text.splitlines()
    return [lines[i + 1].strip() for i, line in enumerate(lines)
            if "Exchange SinglePartition" in line and i + 1 < len(lines)]


@pytest.mark.parametrize("name", TICKET_SIZED)
def test_no_python_and_no_single_partition(spark, small, name):
    df = getattr(jobs, name)(spark, small)
    text = plan_text(df, "extended")
    for marker in ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]:
        assert marker not in text, marker
    # One partition may only receive one partial aggregate row or k rows per task.
    for feed in single_partition_feeds(plan_text(df, "simple")):
        assert ("HashAggregate" in feed and "partial_" in feed) or "Limit" in feed, feed


def test_scans_read_only_needed_columns(spark, small):
    text = plan_text(jobs.classify_inquiries_incremental(spark, small), "simple")
    scans = [line for line in text.splitlines()
             if "FileScan parquet" in line and "inquiry_snapshots" in line]
    assert scans
    for line in scans:
        read = line.split("ReadSchema:")[1]
        assert "topic_text" not in read and "client_name" not in read


@pytest.mark.parametrize("name", ["classified_inquiries", "classify_inquiries_incremental",
                                  "load_canonical_inquiries", "unclassified_backlog"])
def test_captures_shuffle_once(spark, small, name):
    """The capture table is hash-partitioned by ticket once; every other join
    in these plans is a broadcast of a checked dimension."""
    text = plan_text(getattr(jobs, name)(spark, small), "simple")
    shuffles = [line for line in text.splitlines()
                if "Exchange" in line and "BroadcastExchange" not in line]
    assert len(shuffles) == 1, shuffles
    assert "hashpartitioning(inquiry_id" in shuffles[0]
