"""Agent scoring: score cells, sample-size gates, weighted rollups, composites.

Only ``score_cells`` touches ticket-sized data (a partial + final hash
aggregate, so the agent holding 40% of tickets is absorbed map-side); every
other operator works on cells, one row per agent and category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskflow.functions.numeric import (band, from_tenths, half_up_int_from_tenths,
                                        half_up_tenths_mean, tenths)

MIN_SAMPLE = 15

# The five scorecard criteria: name, weight, whether a category figure exists,
# whether it can autofail.
CRITERIA = [
    ("accuracy", 35, True, True),
    ("instruction", 25, True, False),
    ("communication", 20, False, False),
    ("speed", 10, False, False),
    ("dataQuality", 10, False, False),
]
MARK_CRITERIA = [name for name, _, scoped, _ in CRITERIA if not scoped]


def criteria_table(spark) -> DataFrame:
    return spark.createDataFrame(
        [(name, weight, scoped, can_fail, i) for i, (name, weight, scoped, can_fail)
         in enumerate(CRITERIA)],
        "criterion string, weight int, scoped boolean, can_autofail boolean, ord int")


def score_cells(classified: DataFrame, assessments: DataFrame) -> DataFrame:
    """Real ticket volume per (agent, category) with the reviewers' judgment.

    ``classified`` holds one row per classified ticket with agent_id and
    category_id. Autofail makes the accuracy NULL; unassessed pairs get NULL
    accuracy and autofail false.
    """
    counts = (classified.filter(F.col("agent_id").isNotNull())
              .groupBy("agent_id", "category_id").agg(F.count(F.lit(1)).alias("n")))
    judged = assessments.select("agent_id", "category_id", "accuracy_pct", "autofail").distinct()
    return (counts.join(judged, ["agent_id", "category_id"], "left")
            .select("agent_id", "category_id",
                    F.when(F.coalesce("autofail", F.lit(False)), F.lit(None))
                    .otherwise(F.col("accuracy_pct")).cast("decimal(4,1)").alias("accuracy_pct"),
                    "n",
                    F.coalesce("autofail", F.lit(False)).alias("autofail")))


def gate_scores(cells: DataFrame, min_sample: int = MIN_SAMPLE) -> DataFrame:
    """``usable_score``: accuracy when n >= min_sample and no autofail."""
    return cells.withColumn(
        "usable_score",
        F.when((F.col("n") >= min_sample) & ~F.col("autofail"), F.col("accuracy_pct"))
        .cast("decimal(4,1)"))


def class_score_rollup(gated: DataFrame, categories: DataFrame) -> DataFrame:
    """n-weighted mean of usable scores per agent and class, half up to 0.1."""
    usable_n = F.when(F.col("usable_score").isNotNull(), F.col("n"))
    return (gated.join(categories.select("category_id", "class_id", "class_name"),
                       "category_id", "inner")
            .groupBy("agent_id", "class_id", "class_name")
            .agg(F.count(F.lit(1)).alias("category_count"),
                 F.count_if("autofail").alias("autofail_count"),
                 F.sum(usable_n).alias("scored_n"),
                 F.sum(tenths(F.col("usable_score")) * F.col("n")).alias("_stn"))
            .withColumn("class_score", half_up_tenths_mean("_stn", "scored_n"))
            .drop("_stn"))


def overall_score_rollup(class_rollup: DataFrame) -> DataFrame:
    """scored_n-weighted mean of the rounded class scores, with totals."""
    scored = F.col("class_score").isNotNull()
    return (class_rollup.groupBy("agent_id")
            .agg(F.sum(F.when(scored, tenths(F.col("class_score")) * F.col("scored_n")))
                 .alias("_stn"),
                 F.sum(F.when(scored, F.col("scored_n"))).alias("_sn"),
                 F.sum("autofail_count").alias("total_autofails"),
                 F.sum("scored_n").alias("total_scored_n"))
            .select("agent_id", half_up_tenths_mean("_stn", "_sn").alias("overall_score"),
                    F.col("total_autofails").cast("long"), F.col("total_scored_n").cast("long")))


def agent_accuracy(cells: DataFrame, agents: DataFrame) -> DataFrame:
    """Per roster agent: ungated weighted accuracy, total n, autofail categories."""
    judged = F.col("accuracy_pct").isNotNull()
    per_agent = (cells.groupBy("agent_id")
                 .agg(F.sum("n").alias("total_n"),
                      F.sum(F.when(judged, tenths(F.col("accuracy_pct")) * F.col("n"))).alias("_stn"),
                      F.sum(F.when(judged, F.col("n"))).alias("_sn"),
                      F.bool_or("autofail").alias("autofail"),
                      F.sort_array(F.collect_list(F.when(F.col("autofail"), F.col("category_id"))))
                      .alias("autofail_categories")))
    return (agents.select("agent_id", "name", "role")
            .join(per_agent, "agent_id", "left")
            .select("agent_id", "name", "role",
                    F.coalesce("total_n", F.lit(0)).cast("long").alias("total_n"),
                    half_up_tenths_mean("_stn", "_sn").alias("accuracy"),
                    F.coalesce("autofail", F.lit(False)).alias("autofail"),
                    F.coalesce("autofail_categories", F.array().cast("array<string>"))
                    .alias("autofail_categories")))


def agent_coverage(cells: DataFrame) -> DataFrame:
    return cells.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("categories_covered"),
        F.count_if("autofail").alias("autofails"),
        F.sum("n").alias("total_n"))


def band_cells(cells: DataFrame) -> DataFrame:
    return cells.select("agent_id", "category_id", "accuracy_pct",
                        band(F.col("accuracy_pct")).alias("band"))


def instruction_compliance(cells: DataFrame, accuracy: DataFrame) -> DataFrame:
    """Derived instruction-compliance proxy, per category and overall.

    Category rows: max(45.0, accuracy - 8.0). Overall rows (category NULL):
    max(50, trunc(accuracy) - 8). NULL stays NULL.
    """
    per_cat = cells.select(
        "agent_id", "category_id",
        F.when(F.col("accuracy_pct").isNotNull(),
               F.greatest(F.lit(450), tenths(F.col("accuracy_pct")) - 80)).alias("_t"),
        "n")
    overall = accuracy.select(
        "agent_id", F.lit(None).cast("string").alias("category_id"),
        F.when(F.col("accuracy").isNotNull(),
               F.greatest(F.lit(50), F.col("accuracy").cast("long") - 8) * 10).alias("_t"),
        F.col("total_n").alias("n"))
    return (per_cat.unionByName(overall)
            .select("agent_id", "category_id", from_tenths(F.col("_t")).alias("pct"),
                    F.col("n").cast("long"), F.lit(True).alias("is_derived")))


def agents_for_category(cells: DataFrame, agents: DataFrame) -> DataFrame:
    return (cells.select("category_id", "agent_id")
            .join(agents.select("agent_id", "name"), "agent_id", "inner")
            .select("category_id", "agent_id", "name"))


def _marks(marks: DataFrame) -> DataFrame:
    return marks.select("agent_id", "criterion", "pct").distinct()


def resolve_criteria(agents: DataFrame, categories: DataFrame, cells: DataFrame,
                     accuracy: DataFrame, compliance: DataFrame, marks: DataFrame,
                     min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Per roster agent, category and criterion: the category figure if it
    exists, else the inherited overall figure, with flags.

    Rows = roster x category list x five criteria; both sides are dimension
    tables, so the category ids are attached to each agent as one array and
    exploded (no pairwise join of growing tables).
    """
    cat_ids = categories.agg(F.collect_set("category_id").alias("_cats"))
    grid = (agents.select("agent_id").crossJoin(cat_ids)
            .select("agent_id", F.explode("_cats").alias("category_id")))
    acc = accuracy.select("agent_id", F.col("accuracy").alias("o_pct"),
                          F.col("total_n").alias("o_n"), F.col("autofail").alias("o_fail"))
    cell = cells.select("agent_id", "category_id", F.col("accuracy_pct").alias("c_pct"),
                        F.col("n").alias("c_n"), F.col("autofail").alias("c_fail"),
                        F.lit(True).alias("has_cell"))
    comp_cat = compliance.filter(F.col("category_id").isNotNull()).select(
        "agent_id", "category_id", F.col("pct").alias("i_pct"), F.col("n").alias("i_n"),
        F.lit(True).alias("has_icell"))
    comp_all = compliance.filter(F.col("category_id").isNull()).select(
        "agent_id", F.col("pct").alias("io_pct"), F.col("n").alias("io_n"))
    base = (grid.join(cell, ["agent_id", "category_id"], "left")
            .join(comp_cat, ["agent_id", "category_id"], "left")
            .join(acc, "agent_id", "left")
            .join(comp_all, "agent_id", "left"))
    has_cell = F.coalesce("has_cell", F.lit(False))
    has_icell = F.coalesce("has_icell", F.lit(False))
    rows = [
        F.struct(F.lit("accuracy").alias("criterion"),
                 F.when(has_cell, F.col("c_pct")).otherwise(F.col("o_pct")).alias("pct"),
                 F.when(has_cell, F.col("c_n")).otherwise(F.col("o_n")).alias("n"),
                 (~has_cell).alias("is_inherited"),
                 F.coalesce(F.when(has_cell, F.col("c_fail")).otherwise(F.col("o_fail")),
                            F.lit(False)).alias("autofail")),
        F.struct(F.lit("instruction").alias("criterion"),
                 F.when(has_icell, F.col("i_pct")).otherwise(F.col("io_pct")).alias("pct"),
                 F.when(has_icell, F.col("i_n")).otherwise(F.col("io_n")).alias("n"),
                 (~has_icell).alias("is_inherited"),
                 F.lit(False).alias("autofail")),
    ]
    mark_wide = (_marks(marks).groupBy("agent_id").pivot("criterion", MARK_CRITERIA)
                 .agg(F.first("pct")))
    base = base.join(mark_wide, "agent_id", "left")
    for name in MARK_CRITERIA:
        rows.append(F.struct(F.lit(name).alias("criterion"),
                             F.col(f"`{name}`").cast("decimal(4,1)").alias("pct"),
                             F.col("o_n").alias("n"),
                             F.lit(False).alias("is_inherited"),
                             F.lit(False).alias("autofail")))
    out = base.select("agent_id", "category_id", F.explode(F.array(*rows)).alias("r"))
    return out.select(
        "agent_id", "category_id", "r.criterion",
        F.col("r.pct").cast("decimal(4,1)").alias("pct"),
        F.col("r.n").cast("long").alias("n"), "r.is_inherited",
        (F.col("r.pct").isNotNull() & F.coalesce(F.col("r.n") >= min_sample, F.lit(False)))
        .alias("is_sufficient"),
        "r.autofail")


def _weights_column(criterion_col: str = "criterion"):
    expr = F.lit(None).cast("int")
    for name, weight, _, _ in reversed(CRITERIA):
        expr = F.when(F.col(criterion_col) == name, F.lit(weight)).otherwise(expr)
    return expr


def composite(resolved: DataFrame, keys: list[str], min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Weighted composite over criteria with a value and n >= min_sample.

    Renormalised over the remaining weights, rounded half up to an integer;
    NULL when no criterion remains.
    """
    keep = F.col("pct").isNotNull() & (F.col("n") >= min_sample)
    w = _weights_column()
    return (resolved.groupBy(*keys)
            .agg(F.sum(F.when(keep, tenths(F.col("pct")) * w)).alias("_stw"),
                 F.sum(F.when(keep, w)).alias("_sw"))
            .select(*keys, half_up_int_from_tenths("_stw", "_sw").alias("score")))


def composite_by_category(pairs: DataFrame, resolved: DataFrame, cells: DataFrame,
                          min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Composite per (category, agent) pair; the pair's autofail blocks it."""
    scored = composite(resolved.join(pairs.select("category_id", "agent_id"),
                                     ["category_id", "agent_id"], "left_semi"),
                       ["category_id", "agent_id"], min_sample)
    fails = cells.select("category_id", "agent_id", "autofail")
    return (pairs.select("category_id", "agent_id")
            .join(fails, ["category_id", "agent_id"], "left")
            .join(scored, ["category_id", "agent_id"], "left")
            .select("category_id", "agent_id",
                    F.coalesce("autofail", F.lit(False)).alias("autofail"),
                    F.when(F.coalesce("autofail", F.lit(False)), F.lit(None).cast("int"))
                    .otherwise(F.col("score")).alias("score")))


def overall_criteria(accuracy: DataFrame, compliance: DataFrame, marks: DataFrame) -> DataFrame:
    """Per roster agent, the five overall figures, all with n = total_n."""
    comp_all = compliance.filter(F.col("category_id").isNull()).select(
        "agent_id", F.col("pct").alias("i_pct"))
    mark_wide = (_marks(marks).groupBy("agent_id").pivot("criterion", MARK_CRITERIA)
                 .agg(F.first("pct")))
    base = (accuracy.select("agent_id", "accuracy", "total_n")
            .join(comp_all, "agent_id", "left").join(mark_wide, "agent_id", "left"))
    rows = [F.struct(F.lit("accuracy").alias("criterion"),
                     F.col("accuracy").cast("decimal(4,1)").alias("pct")),
            F.struct(F.lit("instruction").alias("criterion"),
                     F.col("i_pct").cast("decimal(4,1)").alias("pct"))]
    rows += [F.struct(F.lit(name).alias("criterion"),
                      F.col(f"`{name}`").cast("decimal(4,1)").alias("pct"))
             for name in MARK_CRITERIA]
    return base.select("agent_id", F.col("total_n").alias("n"),
                       F.explode(F.array(*rows)).alias("r")) \
        .select("agent_id", "r.criterion", "r.pct", "n")


def composite_overall(accuracy: DataFrame, compliance: DataFrame, marks: DataFrame,
                      min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Overall composite per roster agent; any autofail blocks it."""
    scored = composite(overall_criteria(accuracy, compliance, marks), ["agent_id"], min_sample)
    return (accuracy.select("agent_id", "autofail")
            .join(scored, "agent_id", "left")
            .select("agent_id", "autofail",
                    F.when(F.col("autofail"), F.lit(None).cast("int"))
                    .otherwise(F.col("score")).alias("score")))


def instruction_alerts(cells: DataFrame, threshold: float = 60, min_agents: int = 2,
                       min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Categories where at least ``min_agents`` sufficient cells score under
    ``threshold``: a signal about the article, not the people."""
    low = cells.filter((F.col("n") >= min_sample) & F.col("accuracy_pct").isNotNull()
                       & (F.col("accuracy_pct") < F.lit(threshold)))
    return (low.groupBy("category_id")
            .agg(F.count(F.lit(1)).alias("agent_count"),
                 F.sort_array(F.collect_list("agent_id")).alias("agents"))
            .filter(F.col("agent_count") >= min_agents))


def scorecard_documents(agents: DataFrame, cells: DataFrame, accuracy: DataFrame,
                        compliance: DataFrame, marks: DataFrame, examples: DataFrame
                        ) -> DataFrame:
    """One nested scorecard per roster agent.

    Criteria come in weight order; accuracy and instruction list their
    per-category figures (by category id) with the category's newest example
    ticket ids. Every nested array is bounded by the category list.
    """
    ex = (examples.groupBy("category_id")
          .agg(F.sort_array(F.collect_list(F.struct("rank", "inquiry_id"))).alias("_e"))
          .select("category_id", F.col("_e.inquiry_id").alias("examples")))
    no_examples = F.array().cast("array<string>")

    def by_category(rows: DataFrame, pct: str, alias: str) -> DataFrame:
        entry = F.struct("category_id", F.col(pct).cast("decimal(4,1)").alias("pct"),
                         F.col("n").cast("long").alias("n"),
                         F.coalesce("examples", no_examples).alias("examples"))
        return (rows.join(ex, "category_id", "left").groupBy("agent_id")
                .agg(F.sort_array(F.collect_list(entry)).alias(alias)))

    acc_cat = by_category(cells, "accuracy_pct", "_acc_cat")
    ins_cat = by_category(compliance.filter(F.col("category_id").isNotNull()), "pct", "_ins_cat")
    ins_all = compliance.filter(F.col("category_id").isNull()).select(
        "agent_id", F.col("pct").alias("_ins_pct"), F.col("n").alias("_ins_n"))
    mark_wide = (_marks(marks).groupBy("agent_id").pivot("criterion", MARK_CRITERIA)
                 .agg(F.first("pct")))
    entry_type = "array<struct<category_id:string,pct:decimal(4,1),n:bigint,examples:array<string>>>"
    empty_cats = F.array().cast(entry_type)

    def criterion(name, pct, n, autofail, cats):
        return F.struct(F.lit(name).alias("criterion"), pct.cast("decimal(4,1)").alias("pct"),
                        n.cast("long").alias("n"), autofail.alias("autofail"),
                        F.coalesce(cats, empty_cats).alias("by_category"))

    base = (agents.select("agent_id", "name", "role")
            .join(accuracy.select("agent_id", "accuracy", "total_n", "autofail",
                                  "autofail_categories"), "agent_id", "left")
            .join(acc_cat, "agent_id", "left").join(ins_cat, "agent_id", "left")
            .join(ins_all, "agent_id", "left").join(mark_wide, "agent_id", "left"))
    crit = [criterion("accuracy", F.col("accuracy"), F.col("total_n"), F.col("autofail"),
                      F.col("_acc_cat")),
            criterion("instruction", F.col("_ins_pct"), F.col("_ins_n"), F.lit(False),
                      F.col("_ins_cat"))]
    crit += [criterion(m, F.col(f"`{m}`"), F.col("total_n"), F.lit(False), F.lit(None))
             for m in MARK_CRITERIA]
    return base.select("agent_id", "name", "role", F.col("total_n").alias("sample_total"),
                       "autofail_categories", F.array(*crit).alias("criteria"))


def score_trend(classified: DataFrame, log: DataFrame, min_sample: int = MIN_SAMPLE) -> DataFrame:
    """Tickets and gated score per agent, category and month of ``opened_at``.

    The judgment in force in a month is the latest one made before the month
    ends, from a log of dated judgments. The log is first reduced to the latest
    per month, so the running pick sees one row per pair and month.
    """
    pair = ["agent_id", "category_id", "month"]

    def month(column: str) -> Column:
        return F.trunc(F.to_date(column), "month").alias("month")

    cells = (classified.filter(F.col("agent_id").isNotNull())
             .groupBy("agent_id", "category_id", month("opened_at")).agg(F.count(F.lit(1)).alias("n")))
    judged = log.groupBy("agent_id", "category_id", month("assessed_at")).agg(
        F.max_by(F.struct("accuracy_pct", "autofail"), F.struct("assessed_at", "assessment_id"))
        .alias("judgment"))
    until = Window.partitionBy("agent_id", "category_id").orderBy("month")
    in_force = F.last("judgment", ignorenulls=True).over(until)
    autofail = F.coalesce(F.col("in_force.autofail"), F.lit(False))
    usable = F.when((F.col("n") >= min_sample) & ~autofail, F.col("in_force.accuracy_pct"))
    return (cells.join(judged, pair, "full_outer").withColumn("in_force", in_force)
            .filter(F.col("n").isNotNull())
            .select(*pair, "n", autofail.alias("autofail"), usable.alias("usable_score")))
