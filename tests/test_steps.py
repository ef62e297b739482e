"""Warehouse steps run alone: stored rows survive, and repeating a step adds nothing."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deskflow.operators import ingest
from deskflow.plans import jobs, steps, warehouse
from deskflow.session import run_folder


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("name", [
    "seed_taxonomy", "route_draft_prompts", "load_canonical_inquiries", "classify_inquiries_incremental",
    "create_article_slots", "fill_article_bodies", "promote_backlog_categories", "score_agents",
    "build_client_profiles"])
def test_step_on_a_new_warehouse(spark, odd, name):
    assert same(getattr(steps, name)(spark, odd), getattr(jobs, name)(spark, odd))


def test_steps_update_a_stored_warehouse(spark, small):
    root = run_folder(spark, "steps-test")
    early = jobs.InputTables(spark, small).snapshots.filter(F.col("captured_at") < datetime(2026, 6, 1))
    warehouse.run_warehouse(spark, small, root, captures=early)
    store = warehouse.WarehouseStore(spark, root)
    tickets, labels = store.current("inquiries"), store.current("classifications")
    runner = steps.WarehouseSteps(spark, small, root)
    first = {row.step: row for row in [runner.run(step).first() for step in steps.STEPS]}
    again = [runner.run(step).first() for step in steps.STEPS]

    assert tickets.exceptAll(store.current("inquiries")).isEmpty()
    assert labels.exceptAll(store.current("classifications")).isEmpty()
    assert 0 < first["load_canonical_inquiries"].inserted == store.current("inquiries").count() - tickets.count()
    assert (first["classify_inquiries_incremental"].inserted + first["promote_backlog_categories"].inserted
            == store.current("classifications").count() - labels.count())
    assert first["build_client_profiles"].changed > 0
    assert [(row.inserted, row.changed) for row in again] == [(0, 0)] * len(steps.STEPS)
    for row in again:
        assert row.total == store.current(row.table_name).count()


def test_staging_reads_only_the_days_of_a_batch(spark, small):
    store = warehouse.WarehouseStore(spark, run_folder(spark, "staging-test"))
    feed = jobs.InputTables(spark, small).snapshots
    day = F.to_date("captured_at")
    for month in (4, 5, 6):
        warehouse.stage_feed(spark, store, feed.filter(F.month("captured_at") == month))
    batch = feed.filter(day.isin(datetime(2026, 5, 3).date(), datetime(2026, 5, 9).date()))
    staged = store.current("raw_inquiry_snapshots")
    read = ingest.of_same_days(staged, batch)
    assert {str(row[0]) for row in read.select(day).distinct().collect()} == {"2026-05-03", "2026-05-09"}
    pushed = read._jdf.queryExecution().executedPlan().toString().split("PushedFilters: ")[1]
    assert "GreaterThanOrEqual(captured_at,2026-05-03" in pushed
    before = staged.count()
    assert warehouse.stage_feed(spark, store, batch.unionByName(batch)).count() == before
    assert ingest.of_same_days(staged, batch.limit(0)).count() == 0


def test_ingest_jobs_report_what_they_hold(spark, small):
    for job, report in ((warehouse.ingest_ticket_snapshots, "staged"), (warehouse.ingest_uncategorized_backlog, "backlog")):
        root = run_folder(spark, "report-test")
        rows = job(spark, small, root)
        found = {r.item: r.value for r in warehouse.WarehouseStore(spark, root).current("run_report").collect() if r.report == report}
        tickets = rows.select("inquiry_id").distinct().count()
        assert found == ({"snapshots": rows.count(), "tickets": tickets} if report == "staged" else {"still_uncategorized": tickets})
