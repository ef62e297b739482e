"""Distinct counts from merged daily summaries against exact counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from deskflow.operators import activity
from deskflow.plans import warehouse
from deskflow.session import run_folder
from deskflow.sources.tables import InputTables


def close(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= 0.05 * exact


def test_spans_in_batches_are_near_the_exact_counts(spark, medium):
    captures = InputTables(spark, medium).snapshots
    root = run_folder(spark, "activity-test")
    # Batches cut across days, so each brings late captures; the last repeats the first.
    batches = [captures.filter(F.col("snapshot_id") % 3 == i) for i in (0, 1, 2, 0)]
    for batch in batches:
        summaries = warehouse.summarise_days(spark, batch, root)
    clients = {}
    for row in captures.select(F.to_date("captured_at").alias("day"), "client_name").distinct().collect():
        clients.setdefault(row.day, set()).add(row.client_name)
    got = activity.active_clients(summaries).orderBy("day").collect()
    first, last = min(clients), max(clients)
    assert [row.day for row in got] == [first + timedelta(days=i) for i in range((last - first).days + 1)]
    for row in got:
        for span in (1, 7, 30):
            exact = set().union(*[clients.get(row.day - timedelta(days=i), set()) for i in range(span)])
            assert close(row[f"clients_{span}d"], len(exact)), (row, len(exact))

    months = {row.period_start: row for row in activity.inflation_by(summaries).collect()}
    exact = captures.groupBy(F.to_date(F.date_trunc("month", "captured_at")).alias("month")).agg(
        F.count_distinct("snapshot_id").alias("snapshots"), F.count_distinct("inquiry_id").alias("tickets")).collect()
    assert len(months) == len(exact)
    for row in exact:
        assert close(months[row.month].snapshots, row.snapshots) and close(months[row.month].tickets, row.tickets)


def test_days_without_captures_and_empty_names(spark):
    captures = spark.sql("""
        SELECT id AS snapshot_id, concat('INQ-', id) AS inquiry_id, IF(id = 1, '', 'Client A') AS client_name, 'text' AS topic_text,
               timestamp_ntz'2026-03-01 23:59:59' + make_dt_interval(int(id) * 20) AS captured_at FROM range(1, 4)""")
    got = activity.active_clients(activity.daily_summaries(captures)).orderBy("day").collect()
    assert len(got) == 41
    assert [tuple(got[i])[1:] for i in (0, 1, 7, 20, 29, 30, 40)] == [
        (1, 1, 1), (0, 1, 1), (0, 0, 1), (1, 1, 2), (0, 0, 2), (0, 0, 1), (1, 1, 1)]
    assert activity.active_clients(activity.daily_summaries(captures.limit(0))).count() == 0


def test_a_later_batch_reads_no_earlier_captures(spark, small):
    root = run_folder(spark, "activity-test")
    captures = InputTables(spark, small).snapshots
    warehouse.summarise_days(spark, captures, root)
    late = captures.limit(1).select("*").withColumn("client_name", F.lit("Client new to the test"))
    summaries = warehouse.summarise_days(spark, late, root)
    assert all("daily_summaries" in path for path in summaries.inputFiles())
    store = warehouse.WarehouseStore(spark, root)
    assert not store.current_paths("raw_inquiry_snapshots")  # nothing but summaries is kept
    assert summaries.count() == summaries.select("day").distinct().count()
