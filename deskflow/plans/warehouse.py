"""The warehouse job: every table built in order and stored as Parquet.

Each table is a folder of versions. Captures, quarantined rows, tickets and
labels only gain rows, so a run adds a folder with the new ones; the other tables
are written whole as a new version. A folder is complete when Spark's committer
has written its ``_SUCCESS`` marker, and readers take complete folders only. A run that stops midway leaves at most an incomplete
version behind, which readers skip, and a rerun completes the job: every
step is insert-if-absent or a deterministic replace, so the rerun reaches the
same tables.

Captures, tickets and labels are stored in buckets by ticket. Steps join and group
them by ticket all the time, which then moves none of them.

Writing each table and reading it back also cuts the lineage between steps:
a lost executor re-runs one step, not the whole chain from the raw captures.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskflow.functions.numeric import wall_clock
from deskflow.operators import activity, classify, corpus, ingest, knowledge, profiles, scoring, taxonomy
from deskflow.operators.tables import no_rows
from deskflow.plans import exports, reports
from deskflow.plans.model import DEFAULT_AS_OF
from deskflow.schemas import INPUT_SCHEMAS, WAREHOUSE_ORDER, WAREHOUSE_SCHEMAS
from deskflow.session import run_folder
from deskflow.sources.exports import _fs
from deskflow.sources.runs import written
from deskflow.sources.tables import InputTables

QUARANTINE_TABLE = "raw_inquiry_quarantine"
QUARANTINE_SCHEMA = T.StructType(INPUT_SCHEMAS["inquiry_snapshots"].fields
                                 + [T.StructField("reason", T.StringType(), True)])
TABLE_SCHEMAS = {**WAREHOUSE_SCHEMAS, QUARANTINE_TABLE: QUARANTINE_SCHEMA}
REPORT_TABLE = "run_report"
REPORT_SCHEMA = T.StructType([T.StructField("report", T.StringType(), True),
                              T.StructField("item", T.StringType(), True),
                              T.StructField("value", T.LongType(), True)])
TABLE_SCHEMAS[REPORT_TABLE] = REPORT_SCHEMA
SUMMARY_TABLE = "daily_summaries"
TABLE_SCHEMAS[SUMMARY_TABLE] = activity.SUMMARY_SCHEMA
# Tables stored in buckets by ticket, each with the column that sorts its buckets.
TICKET_TABLES = {"raw_inquiry_snapshots": "captured_at", "inquiries": "inquiry_id", "classifications": "inquiry_id"}
# Tables whose rows refer to each table by key.
REFERENCES = {
    "categories": ["category_prompt_map", "articles", "classifications", "agent_category_scores"],
    "inquiries": ["classifications"],
}


class WarehouseStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self, table: str) -> list[tuple[int, str, bool]]:
        """(number, folder name, complete) of every write; a name starts with
        ``v`` for a whole table and with ``a`` for appended rows."""
        fs, path, jvm = _fs(self.spark, f"{self.root}/{table}")
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if status.isDirectory() and name[0] in "va" and name[1:].isdigit():
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                out.append((int(name[1:]), name, done))
        return sorted(out)

    def current_paths(self, table: str) -> list[str]:
        """The newest whole version and what was appended since, complete writes only."""
        done = [name for _, name, ok in self._versions(table) if ok]
        whole = max((i for i, name in enumerate(done) if name[0] == "v"), default=0)
        return [f"{self.root}/{table}/{name}" for name in done[whole:]]

    def current(self, table: str) -> DataFrame:
        """The table as the last complete write left it; empty before the first."""
        schema = TABLE_SCHEMAS[table]
        paths = self.current_paths(table)
        if not paths:
            return no_rows(self.spark, schema)
        if table in TICKET_TABLES and self.buckets():
            return self._bucketed(schema, paths)
        return self.spark.read.schema(schema).parquet(*paths)

    def buckets(self) -> int:
        """Number of buckets of the ticket tables: the session's shuffle partitions when
        the first of them was written, noted in the warehouse. 0 where they were
        stored without buckets."""
        fs, path, jvm = _fs(self.spark, f"{self.root}/_ticket_buckets")
        if fs.exists(path):
            return min(int(status.getPath().getName()) for status in fs.listStatus(path))
        if any(self._versions(table) for table in TICKET_TABLES):
            return 0
        count = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        fs.create(jvm.org.apache.hadoop.fs.Path(path, str(count)), False).close()
        return count

    def _absolute(self, path: str) -> str:
        """``path`` in full: the catalog would look for a relative one in its own folder."""
        fs, hpath, _ = _fs(self.spark, path)
        return fs.makeQualified(hpath).toString()

    def _bucketed(self, schema: T.StructType, paths: list[str]) -> DataFrame:
        """The rows under ``paths`` as one table whose buckets Spark knows. Only tables
        of the catalog have buckets, so each folder becomes a partition of one."""
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema.fields)
        places = ["'" + self._absolute(path).replace("\\", "\\\\").replace("'", "\\'") + "'" for path in paths]
        layout = (f"({columns}, `_write` INT) USING parquet PARTITIONED BY (`_write`) "
                  f"CLUSTERED BY (inquiry_id) INTO {self.buckets()} BUCKETS LOCATION {places[0]}")
        name = f"deskflow_{hashlib.sha256(' '.join([layout, *places]).encode()).hexdigest()[:32]}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} {layout}")
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(
            f"PARTITION (`_write` = {i}) LOCATION {place}" for i, place in enumerate(places)))
        return self.spark.table(name).drop("_write")

    def _write(self, table: str, df: DataFrame, kind: str) -> str:
        versions = self._versions(table)
        path = f"{self.root}/{table}/{kind}{versions[-1][0] + 1 if versions else 1:08d}"
        schema = TABLE_SCHEMAS.get(table)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        buckets = self.buckets() if table in TICKET_TABLES else 0
        if buckets:
            name = f"deskflow_{uuid.uuid4().hex}"
            (df.repartition(buckets, "inquiry_id").write.format("parquet").bucketBy(buckets, "inquiry_id")
             .sortBy(TICKET_TABLES[table]).option("path", self._absolute(path)).saveAsTable(name))
            self.spark.sql(f"DROP TABLE {name}")  # the files stay
        else:
            df.write.parquet(path)
        return path

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the whole table and return it read back."""
        path, schema = self._write(table, df, "v"), TABLE_SCHEMAS.get(table)
        if table in TICKET_TABLES:
            return self.current(table)
        return (self.spark.read if schema is None else self.spark.read.schema(schema)).parquet(path)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` without rewriting stored ones; returns the whole table."""
        self._write(table, rows, "a")
        return self.current(table)

    def added(self, table: str) -> DataFrame:
        """The rows of the last complete write."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.current_paths(table)[-1])

    def refresh(self, table: str, df: DataFrame, cascade: bool = False) -> DataFrame:
        """Replace ``table`` with ``df``. With ``cascade``, the tables whose rows
        refer to it get a new, empty version too (reseeding the taxonomy from
        scratch, for instance, empties routes, articles, labels and scores)."""
        out = self.write(table, df)
        if cascade:
            for child in REFERENCES.get(table, []):
                self.refresh(child, self.spark.createDataFrame([], TABLE_SCHEMAS[child]), True)
        return out

    def register_views(self) -> None:
        """Expose the current tables and both score rollups to SQL."""
        for table in WAREHOUSE_ORDER:
            self.current(table).createOrReplaceTempView(table)
        scores = self.current("agent_category_scores")
        classes = scoring.class_score_rollup(scoring.gate_scores(scores),
                                             self.current("categories"))
        classes.createOrReplaceTempView("class_score_rollup")
        scoring.overall_score_rollup(classes).createOrReplaceTempView("overall_score_rollup")


def run_warehouse(spark: SparkSession, base_dir: str, root: str,
                  as_of: datetime = DEFAULT_AS_OF, captures: DataFrame | None = None,
                  export_root: str | None = None) -> DataFrame:
    """Build every warehouse table from the inputs, in order, then export.

    ``captures`` replaces the capture feed (for instance one batch of it).
    Returns one row per warehouse table with its row count after the run.
    """
    t = InputTables(spark, base_dir)
    store = WarehouseStore(spark, root)
    feed = captures if captures is not None else t.snapshots
    cur = {name: store.current(name) for name in WAREHOUSE_ORDER}

    seeded = written(taxonomy.seed_taxonomy(t.dialogs, t.class_codes), "seeded")
    allowed = seeded.select("category_id")

    # Taxonomy: seeded categories upserted (only names change), then rules.
    merged = taxonomy.merge_categories(cur["categories"], seeded)
    categories = store.write("categories", taxonomy.with_rule_categories(merged, t.rules))

    # Prompt routes for seeded categories, then for the rules.
    routes = cur["category_prompt_map"]
    routes = routes.unionByName(taxonomy.route_prompts(seeded, routes))
    rule_routes, _ = classify.add_rule_rows(routes, cur["articles"], t.rules, as_of,
                                            knowledge.PENDING_PROMOTED_BODY)
    store.write("category_prompt_map", routes.unionByName(rule_routes))

    # Staging: every new valid capture once; invalid rows quarantined.
    staged = stage_feed(spark, store, feed)

    # Canonical tickets: insert-if-absent from the latest capture.
    inquiries = store.append("inquiries", ingest.load_canonical(staged, cur["inquiries"]))

    # Classifications: hints for pending tickets, promotion for the rest.
    classifications = store.append("classifications", classify.pending_labels(
        ingest.ticket_summary(staged, allowed), inquiries, cur["classifications"], t.rules, as_of))

    # Articles: slots, bodies from the corpus, then promoted placeholders.
    arts = cur["articles"]
    arts = arts.unionByName(knowledge.article_slots(seeded, arts, as_of))
    answers = knowledge.first_clean_answers(corpus.filter_blocked(t.dialogs), seeded)
    _, arts = knowledge.fill_articles(arts, answers, as_of)
    arts = arts.unionByName(knowledge.promoted_articles(t.rules, arts, as_of))
    articles = store.write("articles", arts)

    # Scores and profiles are replaced whole.
    classified = taxonomy.with_taxonomy(
        inquiries.join(classifications.select("inquiry_id", "category_id"), "inquiry_id"),
        categories)
    scores = store.write("agent_category_scores",
                         scoring.score_cells(classified, t.assessments))
    top = profiles.client_top_categories(classified)
    profile = store.write("client_profile", profiles.client_profile(inquiries, top))

    new_labels = classifications.join(cur["classifications"].select("inquiry_id"), "inquiry_id", "left_anti")
    store.write(REPORT_TABLE, reports.union(
        reports.seeding(t, seeded), reports.staging(staged),
        reports.labelling(new_labels, categories, t.rules),
        reports.backlog(classify.unclassified(inquiries, classifications)),
        reports.filling(articles), reports.scores(scores), reports.clients(profile)))
    store.register_views()
    exports.write_dashboard_files(
        spark, {"articles": articles, "categories": categories,
                "classifications": classifications, "agent_category_scores": scores,
                "client_profile": profile, "classified": classified},
        export_root or f"{store.root}/_exports")
    counts = [(name, store.current(name).count()) for name in WAREHOUSE_ORDER]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def warehouse_refresh_run(spark: SparkSession, base_dir: str, root: str | None = None,
                          as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The full job on an empty warehouse (a new folder unless ``root`` is given)."""
    return run_warehouse(spark, base_dir, root or run_folder(spark, "warehouse"), as_of)


def refresh_client_profiles_incremental(spark: SparkSession, base_dir: str,
                                        cutoff: datetime = datetime(2026, 6, 1),
                                        root: str | None = None,
                                        as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run on the captures before ``cutoff``, then on all captures; return
    the client profile table as the second run left it."""
    root = root or run_folder(spark, "warehouse")
    snaps = InputTables(spark, base_dir).snapshots
    run_warehouse(spark, base_dir, root, as_of, snaps.filter(F.col("captured_at") < wall_clock(cutoff)))
    run_warehouse(spark, base_dir, root, as_of, snaps)
    return WarehouseStore(spark, root).current("client_profile")


def stage_feed(spark: SparkSession, store: WarehouseStore, feed: DataFrame) -> DataFrame:
    """Append each new valid capture of ``feed`` to staging once; quarantine
    the invalid rows. Returns the staging table after the write."""
    _, quarantine = ingest.split_valid(feed)
    store.append(QUARANTINE_TABLE, quarantine.subtract(store.current(QUARANTINE_TABLE)))
    return store.append("raw_inquiry_snapshots", ingest.new_captures(feed, store.current("raw_inquiry_snapshots")))


def ingest_ticket_snapshots(spark: SparkSession, base_dir: str, root: str | None = None
                            ) -> DataFrame:
    """Stage the capture feed into a (new, unless given) warehouse folder, and
    report how many captures and tickets staging holds then."""
    store = WarehouseStore(spark, root or run_folder(spark, "warehouse"))
    staged = stage_feed(spark, store, InputTables(spark, base_dir).snapshots)
    store.write(REPORT_TABLE, reports.staging(staged))
    return staged


def ingest_uncategorized_backlog(spark: SparkSession, base_dir: str, root: str | None = None
                                 ) -> DataFrame:
    """Stage backlog captures with hint 'uncategorized' and insert absent
    backlog tickets into the canonical table, both from the same rows. Reports
    how many stored tickets have no category then.
    Returns the canonical rows inserted, with the hint they were staged with."""
    store = WarehouseStore(spark, root or run_folder(spark, "warehouse"))
    staged_now = store.current("raw_inquiry_snapshots")
    known = store.current("inquiries")
    to_stage, to_insert = ingest.ingest_backlog(InputTables(spark, base_dir).snapshots,
                                                staged_now, known)
    store.append("raw_inquiry_snapshots", to_stage)
    inserted = written(to_insert, "backlog-tickets")
    tickets = store.append("inquiries", inserted)
    store.write(REPORT_TABLE, reports.backlog(classify.unclassified(tickets, store.current("classifications"))))
    return inserted.withColumn("category_hint", F.lit(ingest.BACKLOG_HINT))


def summarise_days(spark: SparkSession, captures: DataFrame, root: str | None = None) -> DataFrame:
    """Merge ``captures`` into the stored summary of each day; returns all summaries.

    Only these captures and the stored summaries are read. Captures that were
    merged before change nothing, so a job that was stopped can simply run again.
    """
    store = WarehouseStore(spark, root or run_folder(spark, "warehouse"))
    return store.write(SUMMARY_TABLE, activity.merge_summaries(
        store.current(SUMMARY_TABLE), activity.daily_summaries(captures)))


def active_clients(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Estimated number of different clients per day, week and month up to each day."""
    return activity.active_clients(summarise_days(spark, InputTables(spark, base_dir).snapshots, root))


def monthly_capture_inflation(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Estimated captures per ticket and month, from the stored daily summaries."""
    return activity.inflation_by(summarise_days(spark, InputTables(spark, base_dir).snapshots, root))
