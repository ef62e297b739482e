"""Warehouse runs, exports and streams: reruns, restarts and round trips."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from deskflow.plans import jobs, warehouse
from deskflow.schemas import WAREHOUSE_ORDER


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_warehouse_rerun_changes_nothing(spark, scratch_root, small):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch_root)
    first = {r.table_name: r.rows for r in warehouse.warehouse_refresh_run(spark, small, root).collect()}
    store = warehouse.WarehouseStore(spark, root)
    before = {t: store.current(t) for t in WAREHOUSE_ORDER}
    second = {r.table_name: r.rows for r in warehouse.warehouse_refresh_run(spark, small, root).collect()}
    assert first == second
    for t in WAREHOUSE_ORDER:
        assert same(before[t], store.current(t)), t
    m = jobs.model(spark, small)
    assert first["inquiries"] == m.inquiries.count()
    assert first["classifications"] == m.classifications.count()
    assert same(store.current("agent_category_scores"), m.cells)
    assert same(store.current("client_profile"), m.client_profile)
    assert spark.sql("select count(*) c from overall_score_rollup").first().c == \
        m.overall_rollup.count()


def test_incremental_refresh_keeps_first_run_rows(spark, scratch_root, small):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch_root)
    snaps = jobs.InputTables(spark, small).snapshots
    cutoff = datetime(2026, 6, 1)
    warehouse.run_warehouse(spark, small, root, captures=snaps.filter(F.col("captured_at") < cutoff))
    store = warehouse.WarehouseStore(spark, root)
    first_inq = store.current("inquiries")
    first_cls = store.current("classifications")
    profile = warehouse.refresh_client_profiles_incremental(spark, small, cutoff, root)
    inq = store.current("inquiries")
    assert first_inq.exceptAll(inq).count() == 0
    assert first_cls.exceptAll(store.current("classifications")).count() == 0
    assert profile.agg(F.sum("total_inquiries")).first()[0] == inq.count()
    assert profile.count() == inq.select("client_name").distinct().count()


def test_approx_inflation_within_bound(spark, medium):
    got = jobs.approx_snapshot_inflation(spark, medium)
    exact = (jobs.InputTables(spark, medium).snapshots
             .groupBy(F.to_date("captured_at").alias("day"))
             .agg(F.count_distinct("inquiry_id").alias("exact")))
    rows = got.join(exact, "day").collect()
    assert len(rows) == got.count() == exact.count()
    assert all(abs(r.approx_tickets - r.exact) <= 0.05 * r.exact for r in rows)


def test_run_report(spark, scratch_root, small):
    root = tempfile.mkdtemp(prefix="wh-", dir=scratch_root)
    warehouse.run_warehouse(spark, small, root)
    store = warehouse.WarehouseStore(spark, root)
    report = store.current(warehouse.REPORT_TABLE).collect()
    got = {(r.report, r.item): r.value for r in report}
    m = jobs.model(spark, small)
    assert got[("inserted", "classifications")] == m.classifications.count()
    assert got[("staged", "tickets")] == m.inquiries.count()
    assert got[("articles", "filled")] + got[("articles", "pending")] == m.articles.count()
    assert sum(v for (r, _), v in got.items() if r == "categories_per_class") == m.seeded.count()
    assert len([k for k in got if k[0] == "busiest_clients"]) == min(5, m.client_profile.count())
    warehouse.run_warehouse(spark, small, root)
    again = {(r.report, r.item): r.value for r in store.current(warehouse.REPORT_TABLE).collect()}
    assert again[("inserted", "classifications")] == 0
