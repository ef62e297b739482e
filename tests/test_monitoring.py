"""Monitoring rules on small tables made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from deskflow.operators import monitoring

TICKETS = "inquiry_id string, client_name string, category_id string, agent_id string, opened_at timestamp_ntz"
START = datetime(2026, 3, 1, 9)


def tickets(spark, rows):
    return spark.createDataFrame([(f"T{i}", *row) for i, row in enumerate(rows)], TICKETS)


def test_a_return_is_later_within_a_week_and_of_the_same_issue(spark):
    week, end = timedelta(days=7), START + timedelta(days=60)
    got = monitoring.repeat_contacts(tickets(spark, [
        ("A", "x", "one", START), ("A", "x", "two", START),            # one moment: neither repeats the other
        ("A", "x", None, START + week),                                # exactly a week later counts for both
        ("A", "y", "one", START), ("B", "y", "one", START + week / 2),  # another client
        ("B", "x", "one", START), ("B", "x", "one", START + week + timedelta(microseconds=1)),
        ("C", "x", "late", end), ("C", "x", "late", end - week / 7),   # too recent to be judged
    ]), min_sample=2)
    assert {tuple(row) for row in got.collect()} == {
        ("one", "x", 3, 1, Decimal("66.7")), ("two", "x", 1, 1, None), ("one", "y", 2, 0, Decimal("100.0"))}


def test_a_client_with_most_tickets_is_judged_like_others(spark):
    rows = [("Hot", "x", "one", START + timedelta(hours=5 * i)) for i in range(300)]
    row = monitoring.repeat_contacts(tickets(spark, rows)).first()
    judged = sum(at <= rows[-1][3] - timedelta(days=7) for *_, at in rows)
    assert (row.tickets, row.repeated, row.resolved_pct) == (judged, judged, Decimal("0.0"))


def test_spikes_need_volume_and_three_deviations(spark):
    def days(category, counts):
        return [("A", category, "one", START + timedelta(days=day)) for day, n in enumerate(counts) for _ in range(n)]

    steady = days("steady", [10] * 28 + [15, 10])
    wide = days("wide", [0, 20] * 14 + [40, 41])  # mean 10, deviation 10: 40 is not above three of them
    few = days("few", [0] * 28 + [14, 0])
    got = {(row.category_id, row.day): (row.tickets, row.usual, row.is_spike)
           for row in monitoring.daily_volume_alerts(tickets(spark, steady + wide + few)).collect()}
    first, second = date(2026, 3, 29), date(2026, 3, 30)
    assert len(got) == 6
    assert got["steady", first] == (15, 10, True) and not got["steady", second][2]
    assert got["wide", first] == (40, 10, False)
    assert got["few", first] == (14, 0, False) and got["few", second] == (0, 0.5, False)


def test_labels_of_one_ticket_are_paired_once(spark):
    captures = spark.createDataFrame([
        (1, "T1", "b", START), (2, "T1", "a", START), (2, "T1", "a", START), (3, "T1", "c", START - timedelta(1)),
        (4, "T2", "a", START), (5, "T2", "unknown", START), (6, "T3", "b", START), (7, "T3", "a", START - timedelta(1))],
        "snapshot_id long, inquiry_id string, category_hint string, captured_at timestamp_ntz")
    categories = spark.createDataFrame([("a",), ("b",), ("c",)], "category_id string")
    got = {tuple(row) for row in monitoring.confused_categories(captures, categories).collect()}
    assert got == {("a", "b", 2, 3, 1, 1), ("a", "c", 1, 3, 1, 0), ("b", "c", 1, 2, 0, 0)}


def test_peers_are_the_others_in_the_category(spark):
    cells = spark.createDataFrame([
        ("A", "x", 20, Decimal("60.0")), ("B", "x", 15, Decimal("50.0")), ("C", "x", 30, Decimal("56.0")),
        ("A", "alone", 40, Decimal("10.0")), ("D", "x", 99, None), ("E", "y", 15, Decimal("70.0")), ("F", "y", 20, Decimal("70.0"))],
        "agent_id string, category_id string, n long, usable_score decimal(4,1)")
    got = {row.agent_id: tuple(row)[1:] for row in monitoring.compare_with_peers(cells).collect()}
    assert got["A"] == (1, 20, 60.0, 54.0, 0)
    assert got["B"][4] == 1 and got["E"] == (1, 15, 70.0, 70.0, 0)
    assert set(got) == {"A", "B", "C", "E", "F"}
