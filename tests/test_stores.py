"""Stored tables keep what they hold, and CSV keeps empty text apart from NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from deskflow.operators.quality import conform_tables
from deskflow.operators.tables import insert_if_absent
from deskflow.plans import warehouse
from deskflow.schemas import INPUT_SCHEMAS, WAREHOUSE_SCHEMAS
from deskflow.session import run_folder
from deskflow.sources.exports import READ_OPTIONS, read_csv, write_single_csv
from deskflow.sources.tables import read_declared


def test_staging_appends_and_keeps_quarantined_rows(spark):
    at = dt.datetime(2026, 3, 1)
    feed = spark.createDataFrame(
        [(1, "INQ-1", "c", "t", None, None, at), (2, None, "c", "t", None, None, at), (2, None, "c", "t", None, None, at)],
        INPUT_SCHEMAS["inquiry_snapshots"])
    store = warehouse.WarehouseStore(spark, run_folder(spark, "store-test"))
    warehouse.stage_feed(spark, store, feed)
    staged = warehouse.stage_feed(spark, store, feed.withColumn("snapshot_id", F.col("snapshot_id") + 2).unionByName(feed))
    assert sorted(row.snapshot_id for row in staged.collect()) == [1, 3]
    assert sorted(row.snapshot_id for row in store.current(warehouse.QUARANTINE_TABLE).collect()) == [2, 4]
    added = spark.read.parquet(store.current_paths("raw_inquiry_snapshots")[-1])
    assert [row.snapshot_id for row in added.collect()] == [3]


def test_new_rows_of_an_empty_table_are_not_shuffled(spark):
    stored = warehouse.WarehouseStore(spark, run_folder(spark, "store-test")).current("inquiries")
    assert stored.schema == WAREHOUSE_SCHEMAS["inquiries"] and stored.count() == 0
    tickets = spark.range(10).select(F.col("id").cast("string").alias("inquiry_id"))
    new = insert_if_absent(stored, tickets, ["inquiry_id"])
    assert new.count() == 10
    assert "Exchange" not in new._jdf.queryExecution().executedPlan().toString()


def test_ticket_tables_are_joined_by_ticket_without_a_shuffle(spark):
    # The folder name is made up to need quoting.
    store = warehouse.WarehouseStore(spark, run_folder(spark, "store's test"))
    at = F.lit(dt.datetime(2026, 3, 1))
    tickets = spark.range(60).select(F.concat(F.lit("INQ-"), "id").alias("inquiry_id"), F.lit("c").alias("client_name"),
                                     F.lit("t").alias("topic_text"), F.lit(None).alias("agent_id"), at.alias("opened_at"))
    labels = tickets.select("inquiry_id", F.lit("late_parcel").alias("category_id"), at.alias("classified_at"))
    late = F.col("inquiry_id") >= "INQ-3"
    for part in (late, ~late):
        store.append("inquiries", tickets.filter(part))
        store.append("classifications", labels.filter(part))
    stored = store.current("inquiries")
    assert stored.exceptAll(tickets).isEmpty() and stored.count() == 60
    joined = stored.hint("merge").join(store.current("classifications"), "inquiry_id")
    assert joined.count() == 60
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()


def test_a_warehouse_without_buckets_stays_usable(spark):
    root = run_folder(spark, "store-test")
    labels = spark.createDataFrame([("INQ-1", "late_parcel", dt.datetime(2026, 3, 1))], WAREHOUSE_SCHEMAS["classifications"])
    labels.write.parquet(f"{root}/classifications/a00000001")
    store = warehouse.WarehouseStore(spark, root)
    store.append("classifications", labels.withColumn("inquiry_id", F.lit("INQ-2")))
    assert sorted(row.inquiry_id for row in store.current("classifications").collect()) == ["INQ-1", "INQ-2"]


def test_part_files_kept_beside_an_export_are_compressed(spark):
    frame = spark.range(5000).select("id", F.lit("the same words again").alias("text")).orderBy("id")
    folder = run_folder(spark, "csv-test")
    path = write_single_csv(frame, f"{folder}/texts.csv")
    files = spark.read.format("binaryFile")
    whole, parts = (files.load(place).agg(F.sum("length")).first()[0] for place in (path, f"{folder}/_parts/texts.csv"))
    assert parts < whole / 3
    assert read_csv(spark, path, frame.schema).collect() == frame.collect()


def test_csv_keeps_empty_null_and_quotes_apart(spark):
    rows = [(1, ""), (2, None), (3, '""'), (4, "a\n\"b\"")]
    frame = spark.createDataFrame(rows, "id bigint, text string").orderBy("id")
    path = write_single_csv(frame, f"{run_folder(spark, 'csv-test')}/texts.csv")
    assert [tuple(row) for row in read_csv(spark, path, frame.schema).collect()] == rows


def test_an_export_is_read_back_by_several_tasks_in_file_order(spark):
    frame = spark.range(1000).select("id", F.concat(F.lit("line\n"), F.col("id")).alias("text")).repartitionByRange(
        4, F.col("id").desc()).sortWithinPartitions(F.col("id").desc())
    path = write_single_csv(frame, f"{run_folder(spark, 'csv-test')}/texts.csv")
    rows = read_csv(spark, path, frame.schema)
    assert [tuple(row) for row in rows.collect()] == [(i, f"line\n{i}") for i in reversed(range(1000))]
    assert len({name.rpartition("/")[2] for name in rows.inputFiles()}) == 4
    one_file = spark.read.options(**READ_OPTIONS).schema(frame.schema).csv(path)
    assert one_file.collect() == rows.collect()


def test_conformed_tables_are_written_with_typed_values(spark):
    # Made-up scores, one of them no number.
    raw = spark.createDataFrame([("a1", "late_parcel", "91.5", "true"), ("a2", "late_parcel", "n/a", None)],
                                "agent_id string, category_id string, accuracy_pct string, autofail string")
    row = conform_tables({"agent_category_scores": (raw, {"n": F.lit(0)})}).first()
    assert (row.rows, row.defaulted) == (2, ["n"])
    assert [tuple(failed) for failed in row.unconverted] == [("accuracy_pct", 1)]
    stored = read_declared(spark, row.path, WAREHOUSE_SCHEMAS["agent_category_scores"])
    assert sorted(map(tuple, stored.collect())) == [("a1", "late_parcel", Decimal("91.5"), 0, True),
                                                    ("a2", "late_parcel", None, 0, None)]
