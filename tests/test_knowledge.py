"""Article replay, history, review state and diff against a sequential fold."""

from __future__ import annotations

import random
import tracemalloc
from datetime import timedelta

import pytest

from deskflow.functions.diff import diff_tokens, tokens
from deskflow.operators import knowledge
from deskflow.plans import jobs

ACTIONS = set(knowledge.ACTIONS)


def fold(enriched, events):
    """The log applied one event at a time, per article, in seq order."""
    state = {}
    for e in enriched:
        state[e.category_id] = {
            "pub": e.text, "draft": None, "applied": 0, "gen": True,
            "verdicts": [s.verdict for s in e.statements], "external": e.source_type == "external",
            "ref": True, "history": [], "weeks": {}}
    seen = set()
    for ev in sorted(events, key=lambda r: r.seq):
        if ev.seq in seen:
            continue
        seen.add(ev.seq)
        s = state.get(ev.category_id)
        if s is None or ev.action not in ACTIONS:
            continue
        if ev.action in ("save_draft", "publish", "restore") and ev.text is None:
            continue
        s["applied"] += 1

        def count(place):
            day = ev.ts.date()
            s["weeks"].setdefault(day - timedelta(days=day.weekday()), [0, 0, 0])[place] += 1

        if ev.action == "save_draft":
            s["draft"] = ev.text
        elif ev.action == "discard_draft":
            if s["draft"] is not None:
                count(1)
            s["draft"] = None
        elif ev.action == "publish":
            if ev.text != s["pub"]:
                count(0)
                s["history"].append((ev.seq, "publish", ev.actor, ev.ts, s["pub"]))
                s["gen"] = False
                if s["external"]:
                    s["verdicts"] = ["unverified"] * len(s["verdicts"])
            s["pub"], s["draft"] = ev.text, None
        elif ev.action == "restore":
            s["history"].append((ev.seq, "restore", ev.actor, ev.ts, s["pub"]))
            s["pub"], s["draft"] = ev.text, None
        elif ev.action == "confirm_generalization":
            if not s["gen"]:
                count(2)
            s["gen"] = True
        elif ev.action == "confirm_legal":
            i = ev.statement_idx
            if i is not None and 0 <= i < len(s["verdicts"]):
                if s["verdicts"][i] == "unverified":
                    count(2)
                s["verdicts"][i] = "confirmed"
        elif ev.action == "toggle_reference":
            s["ref"] = not s["ref"]
            if s["ref"]:
                count(2)
    return state


def _expected(spark, base):
    m = jobs.model(spark, base)
    return m, fold(m.enriched.collect(), m.inputs.kb_events.collect())


@pytest.mark.parametrize("scale,bucket", [("medium", knowledge.SEQ_BUCKET), ("medium", 25),
                                          ("odd", knowledge.SEQ_BUCKET), ("odd", 7)])
def test_state_history_review_match_fold(spark, scale, bucket, request):
    m, want = _expected(spark, request.getfixturevalue(scale))
    valid = m.valid_events
    steps = knowledge.publish_steps(valid, m.enriched, bucket)
    state = {r.category_id: r for r in knowledge.article_state(m.enriched, valid).collect()}
    review = {r.category_id: r for r in knowledge.review_state(m.enriched, valid, steps).collect()}
    history = knowledge.article_history(m.enriched, steps, bucket).collect()
    assert set(state) == set(want)
    for cat, s in want.items():
        got = state[cat]
        assert got.published_text == s["pub"], cat
        assert got.draft_text == s["draft"], cat
        assert got.draft_pending == (s["draft"] is not None and s["draft"] != s["pub"]), cat
        assert got.events_applied == s["applied"], cat
        assert review[cat].generalization_confirmed == s["gen"], cat
        assert list(review[cat].verdicts) == s["verdicts"], cat
        assert review[cat].reference_confirmed == s["ref"], cat
    by_cat = {}
    for h in history:
        by_cat.setdefault(h.category_id, []).append(h)
    for cat, s in want.items():
        rows = sorted(by_cat[cat], key=lambda r: r.position)
        entries = [(r.history_seq, r.kind, r.actor, r.ts, r.text) for r in rows[:-1]]
        assert entries == list(reversed(s["history"])), cat
        assert rows[-1].kind == "baseline" and rows[-1].history_seq == 0
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("scale,bucket", [("medium", 25), ("odd", knowledge.SEQ_BUCKET)])
def test_weekly_edits_match_fold(spark, scale, bucket, request):
    m, want = _expected(spark, request.getfixturevalue(scale))
    edits = knowledge.weekly_edits(m.enriched, m.valid_events, m.publish_steps, bucket)
    assert {tuple(row) for row in edits.collect()} == {
        (category, week, *counts) for category, s in want.items() for week, counts in s["weeks"].items()}
    assert edits.count() > 0


def _lcs(a, b):
    n, m = len(a), len(b)
    t = [[0] * (m + 1) for _ in range(n + 1)]
    for i in range(n - 1, -1, -1):
        for j in range(m - 1, -1, -1):
            t[i][j] = t[i + 1][j + 1] + 1 if a[i] == b[j] else max(t[i + 1][j], t[i][j + 1])
    return t


def brute_diff(old, new):
    a, b = tokens(old), tokens(new)
    t = _lcs(a, b)
    i = j = 0
    out = []
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            out.append(("keep", a[i]))
            i, j = i + 1, j + 1
        elif t[i + 1][j] >= t[i][j + 1]:
            out.append(("delete", a[i]))
            i += 1
        else:
            out.append(("insert", b[j]))
            j += 1
    out += [("delete", x) for x in a[i:]] + [("insert", x) for x in b[j:]]
    return out


def test_diff_matches_brute_force_and_rebuilds_texts():
    rng = random.Random(7)
    words = ["a", "b", "c", "{{x}}", "é", " ", "  ", "\n"]
    for _ in range(400):
        old = "".join(rng.choice(words) for _ in range(rng.randint(0, 12)))
        new = "".join(rng.choice(words) for _ in range(rng.randint(0, 12)))
        steps = diff_tokens(old, new)
        assert steps == brute_diff(old, new)
        assert "".join(t for op, t in steps if op != "insert") == old
        assert "".join(t for op, t in steps if op != "delete") == new
    assert diff_tokens("a b", "a c") == [("keep", "a"), ("keep", " "), ("delete", "b"),
                                         ("insert", "c")]
    assert diff_tokens(None, "x") == [("insert", "x")]


def test_diff_of_long_texts_needs_little_memory():
    rng = random.Random(8)
    old, new = (" ".join(f"w{rng.randint(0, 50)}" for _ in range(5_000)) for _ in range(2))
    tracemalloc.start()
    steps = diff_tokens(old, new)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000  # the whole table would take ten times as much
    assert "".join(t for op, t in steps if op != "insert") == old
    assert "".join(t for op, t in steps if op != "delete") == new


def test_revision_diff_rebuilds_both_texts(spark, small):
    rows = jobs.revision_diff(spark, small).collect()
    m = jobs.model(spark, small)
    pub = {r.category_id: r.published_text for r in m.article_state.collect()}
    old = {(r.category_id, r.history_seq): r.text for r in m.article_history.collect()
           if r.text is not None}
    steps = {}
    for r in rows:
        steps.setdefault((r.category_id, r.history_seq), []).append(r)
    assert set(steps) == set(old)
    for key, rs in steps.items():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(1, len(rs) + 1))
        assert "".join(r.token for r in rs if r.op != "insert") == old[key]
        assert "".join(r.token for r in rs if r.op != "delete") == pub[key[0]]


def test_review_status_rules(spark):
    state = spark.createDataFrame(
        [("a", "clean text"), ("b", "see {{Order}}"), ("c", "case #1234"), ("d", "x")],
        "category_id string, published_text string")
    review = spark.createDataFrame(
        [("a", True, [], True), ("b", True, ["confirmed", "disputed"], False),
         ("c", False, ["internal", "unverified"], True), ("d", False, ["confirmed"], False)],
        "category_id string, generalization_confirmed boolean, verdicts array<string>, "
        "reference_confirmed boolean")
    got = {r.category_id: (r.law_status, r.generalized_status, r.reference_status)
           for r in knowledge.review_status(state, review).collect()}
    assert got == {"a": ("unknown", "ok", "ok"), "b": ("bad", "warn", "unk"),
                   "c": ("warning", "warn", "ok"), "d": ("ok", "unk", "unk")}
