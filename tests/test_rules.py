"""Text, rounding and rule examples on small rows built here, odd ones included."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from deskflow.functions.text import (clean_template_text, has_leak, humanize, leak_evidence,
                                     matches_blocklist)
from deskflow.operators import classify, corpus, profiles, scoring
from deskflow.plans import jobs

T0 = datetime(2026, 5, 1)


def one_col(spark, values, name="t"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_blocklist_examples(spark):
    df = one_col(spark, ["goddamn", "scrapped order", "class pass", "assess my case", "you ass",
                         "YOU ASS!", None, "", "Ass.", "glass_ass"])
    got = [r.b for r in df.select(matches_blocklist(F.col("t")).alias("b")).collect()]
    assert got == [True, True, False, False, True, True, False, False, True, False]


def test_humanize_and_clean_text(spark):
    df = one_col(spark, ["check_REFUND_policy", "pair_device", "x", "", None])
    assert [r.h for r in df.select(humanize(F.col("t")).alias("h")).collect()] == [
        "Check refund policy", "Pair device", "X", "", None]
    texts = one_col(spark, ["See {{Order Number}}  {{Other}} now ", "{{}} stays",
                            "a  b\n{{Invoice Number}}", None, "{{order number}}"])
    got = [r.c for r in texts.select(clean_template_text(F.col("t")).alias("c")).collect()]
    assert got == ["See ORD-48213 now", "{{}} stays", "a b INV-77042", None, ""]


def test_leak_examples(spark):
    df = one_col(spark, ["#12", "#123", "{{}}", None, "", "a {{x}} and #4567 {{y}}}"])
    rows = df.select(has_leak(F.col("t")).alias("l"), leak_evidence(F.col("t")).alias("e")).collect()
    assert [r.l for r in rows] == [False, True, False, False, False, True]
    assert [list(r.e) for r in rows][-1] == ["{{x}}", "#4567", "{{y}}"]


def test_ticket_ids_are_padded_not_cut(spark):
    from deskflow.operators.corpus import ticket_ids
    df = spark.createDataFrame([(s,) for s in [5, 17, 40, 41, 99]], "row_seq long")
    got = ticket_ids(df, bucket=2).orderBy("row_seq").collect()
    assert [r.seq_no for r in got] == [1, 2, 3, 4, 5]
    assert got[0].inquiry_id == "INQ-00001" and got[0].backlog_id == "INQ-UNCAT-0001"
    wide = spark.createDataFrame([(123456,)], "n long").select(
        F.format_string("INQ-%05d", F.col("n")).alias("i")).first().i
    assert wide == "INQ-123456"


def cells(spark, rows):
    return spark.createDataFrame(
        rows, "agent_id string, category_id string, accuracy_pct decimal(4,1), n long, "
              "autofail boolean")


def cats(spark, ids, cls="c1"):
    return spark.createDataFrame([(i, cls, cls.upper(), i) for i in ids],
                                 "category_id string, class_id string, class_name string, "
                                 "category_name string")


def test_class_rollup_examples(spark):
    c = cells(spark, [("a", "x1", Decimal("90.0"), 15, False), ("a", "x2", Decimal("60.0"), 45, False),
                      ("a", "x3", Decimal("10.0"), 14, False), ("a", "x4", None, 50, True),
                      ("b", "x1", Decimal("76.0"), 500001, False),
                      ("b", "x2", Decimal("76.1"), 500000, False)])
    got = {r.agent_id: r for r in scoring.class_score_rollup(
        scoring.gate_scores(c), cats(spark, ["x1", "x2", "x3", "x4"])).collect()}
    assert got["a"].class_score == Decimal("67.5") and got["a"].scored_n == 60
    assert got["a"].category_count == 4 and got["a"].autofail_count == 1
    assert got["b"].class_score == Decimal("76.0")


def test_overall_uses_rounded_class_scores(spark):
    c = cells(spark, [("a", "x1", Decimal("70.0"), 15, False), ("a", "x2", Decimal("70.1"), 15, False),
                      ("a", "y1", Decimal("70.0"), 30, False), ("z", "x1", Decimal("50.0"), 3, False)])
    categories = cats(spark, ["x1", "x2"], "cx").unionByName(cats(spark, ["y1"], "cy"))
    classes = scoring.class_score_rollup(scoring.gate_scores(c), categories)
    got = {r.agent_id: r for r in scoring.overall_score_rollup(classes).collect()}
    assert got["a"].overall_score == Decimal("70.1")
    assert got["z"].overall_score is None and got["z"].total_scored_n is None


def test_composite_examples(spark):
    resolved = spark.createDataFrame(
        [("a", "k", "accuracy", Decimal("55.6"), 20), ("a", "k", "instruction", Decimal("47.6"), 20),
         ("a", "k", "communication", Decimal("94.0"), 20), ("a", "k", "speed", Decimal("51.0"), 20),
         ("a", "k", "dataQuality", Decimal("72.0"), 20),
         ("b", "k", "accuracy", Decimal("99.0"), 9), ("b", "k", "instruction", Decimal("91.0"), 9),
         ("b", "k", "communication", Decimal("95.0"), 20), ("b", "k", "speed", Decimal("38.0"), 20),
         ("b", "k", "dataQuality", Decimal("60.0"), 20),
         ("c", "k", "accuracy", None, 20)],
        "agent_id string, category_id string, criterion string, pct decimal(4,1), n long")
    got = {r.agent_id: r.score for r in scoring.composite(resolved, ["agent_id"]).collect()}
    assert got == {"a": 62, "b": 72, "c": None}


def test_alerts_examples(spark):
    c = cells(spark, [("a", "k", Decimal("59.9"), 15, False), ("b", "k", Decimal("59.9"), 15, False),
                      ("a", "m", Decimal("59.9"), 15, False), ("b", "m", Decimal("60.0"), 15, False),
                      ("a", "n", Decimal("59.9"), 15, False), ("b", "n", Decimal("10.0"), 14, False),
                      ("c", "n", None, 40, True)])
    got = scoring.instruction_alerts(c).collect()
    assert [(r.category_id, r.agent_count, list(r.agents)) for r in got] == [("k", 2, ["a", "b"])]


def test_promotion_rule_examples(spark):
    rules = spark.createDataFrame(
        [(1, "support_hours_inquiry", r"(?i)\b(hours?|time)\b.{0,25}\b(call|reach|contact|speak)\b"),
         (2, "formal_complaint_filing", r"(?i)\b(lodge|file|filing)\b.{0,20}\b(complaint|claim|reclamation)\b")],
        "priority int, category_id string, pattern string")
    backlog = spark.createDataFrame(
        [("t1", "no time to call, so I will file a claim"), ("t2", "profile a claim"),
         ("t3", "FILE A CLAIM"), ("t4", "time\nto call"), ("t5", None)],
        "inquiry_id string, topic_text string")
    got = {r.inquiry_id: r.matched_category_id
           for r in classify.match_rules(backlog, rules).collect()}
    assert got == {"t1": "support_hours_inquiry", "t2": None, "t3": "formal_complaint_filing",
                   "t4": None, "t5": None}


def test_top_categories_ties_and_names(spark):
    rows = [("Acme", "Billing")] * 2 + [("Acme", "Alpha")] * 2 + [("Acme", "Zed")] * 3 + \
           [("Acme", "Beta")] + [("acme ", "Beta")]
    df = spark.createDataFrame(rows, "client_name string, category_name string")
    got = [(r.client_name, r.rank, r.category_name, r.tickets)
           for r in profiles.client_top_categories(df).orderBy("client_name", "rank").collect()]
    assert got == [("Acme", 1, "Zed", 3), ("Acme", 2, "Alpha", 2), ("Acme", 3, "Billing", 2),
                   ("acme ", 1, "Beta", 1)]


def test_stratified_sample_sizes_and_reproducible(spark, medium):
    clean = jobs.filter_blocked_dialogs(spark, medium)
    counts = {r.intent: r["count"] for r in clean.groupBy("intent").count().collect()}
    a = corpus.stratified_sample(clean, n=20, seed=3)
    b = corpus.stratified_sample(clean.repartition(7), n=20, seed=3)
    per = {r.intent: r["count"] for r in a.groupBy("intent").count().collect()}
    assert per == {k: min(20, v) for k, v in counts.items()}
    assert a.select("row_seq").distinct().count() == a.count()
    assert sorted(r.row_seq for r in a.collect()) == sorted(r.row_seq for r in b.collect())
    exact = corpus.sample_exact(clean, n=90, seed=3)
    avail = clean.filter(F.col("intent").isin(*corpus.BACKLOG_INTENTS)).count()
    assert exact.count() == min(90, avail)
    again = corpus.sample_exact(clean.repartition(5), n=90, seed=3)
    assert sorted(r.row_seq for r in exact.collect()) == sorted(r.row_seq for r in again.collect())


def test_answer_overlap_laws(spark):
    from deskflow.functions.text import jaccard_pct, word_set
    df = spark.createDataFrame(
        [(1, "Hello, World!", "world hello hello"), (2, "a b", "b c"), (3, "", "..."),
         (4, None, "x"), (5, "Ünïcode 42", "ünïcode")],
        "id long, a string, b string")
    got = {r.id: (r.ab, r.ba) for r in df.select(
        "id", jaccard_pct(word_set(F.col("a")), word_set(F.col("b"))).alias("ab"),
        jaccard_pct(word_set(F.col("b")), word_set(F.col("a"))).alias("ba")).collect()}
    assert got[1] == (100.0, 100.0)
    assert abs(got[2][0] - 100 / 3) < 1e-9 and got[2][0] == got[2][1]
    assert got[3] == (100.0, 100.0) and got[4] == (None, None) and got[5] == (50.0, 50.0)


def test_scorecards_nest_the_agents_figures(spark, small):
    m = jobs.model(spark, small)
    cells, newest = {}, {}
    for row in m.cells.collect():
        cells.setdefault(row.agent_id, {})[row.category_id] = (row.accuracy_pct, row.n)
    for row in m.examples.orderBy("rank").collect():
        newest.setdefault(row.category_id, []).append(row.inquiry_id)
    cards = jobs.scorecard_documents(spark, small).collect()
    assert {card.agent_id for card in cards} == {row.agent_id for row in m.inputs.agents.collect()}
    for card in cards:
        assert [c.criterion for c in card.criteria] == ["accuracy", "instruction", *scoring.MARK_CRITERIA]
        listed = card.criteria[0].by_category
        assert {c.category_id: (c.pct, c.n) for c in listed} == cells.get(card.agent_id, {})
        assert all(c.examples == newest.get(c.category_id, []) for c in listed)
        assert sum(c.n for c in listed) == (card.sample_total or 0)
