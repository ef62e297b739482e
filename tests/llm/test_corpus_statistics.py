"""Manifests, clusters and quality votes against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from deskflow.llm import merkle_manifest, quality_votes, sharded_kmeans


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root over all leaves and each leaf's siblings, level by level."""
    siblings: list[list[str]] = [[] for _ in leaves]
    nodes = [(own, [i]) for i, own in enumerate(leaves)]
    while len(nodes) > 1:
        rest, nodes = iter(nodes), []
        while run := list(islice(rest, 2)):
            for i in run[0][1]:
                siblings[i] += [run[1][0]] if len(run) > 1 else []
            for i in run[-1][1] if len(run) > 1 else []:
                siblings[i].append(run[0][0])
            nodes.append((sha("".join(own for own, _ in run)), [i for _, held in run for i in held]))
    return nodes[0][0], siblings


@pytest.mark.parametrize("bits", [1, 3, 12])
def test_manifest_equals_a_tree_built_at_once(spark, monkeypatch, bits):
    monkeypatch.setattr(merkle_manifest, "BITS", bits)
    langs = [None, "", "de", "en", "é"]
    rows = [(i, langs[4 if i < 25 else i % 4], None if i % 5 == 0 else "tëxt" * (i % 7), "old") for i in range(60)]
    rows += [(100, "alone", "", "old"), (101, "twice", "x", "old"), (101, "twice", "x", "old"), (None, "de", None, "old")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, root string").repartition(5)
    leaves = docs.withColumn("leaf", merkle_manifest.digest("doc_id", "lang", "text"))
    found = merkle_manifest.verify(merkle_manifest.build(leaves, "lang", "doc_id"), "leaf").withColumn(
        "proof", merkle_manifest.proof("witness")).collect()

    names = sorted({row[1] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = []
    for lang in names:
        own = sorted((row for row in rows if row[1] == lang), key=lambda row: (row[0] is not None, row[0] or 0))
        trees.append((own, *tree([record(*row[:3]) for row in own])))
    root, above = tree([subroot for _, subroot, _ in trees])
    expected = [(row[0], lang, record(*row[:3]), subroot, root, sha("".join(siblings + upper)))
                for lang, (own, subroot, below), upper in zip(names, trees, above) for row, siblings in zip(own, below)]
    got = [(r.doc_id, r.lang, r.leaf, r.subroot, r.root, r.proof) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))
    assert all(r.verified for r in found)


def test_manifest_shows_changed_records(spark):
    docs = spark.createDataFrame([(i, "a") for i in range(9)], "doc_id bigint, text string")
    changed = F.when(F.col("doc_id") == 4, "b").otherwise(F.col("text"))
    leaves = docs.select("doc_id", F.lit("en").alias("lang"), merkle_manifest.digest("doc_id", "text").alias("leaf"),
                         merkle_manifest.digest("doc_id", changed).alias("found"))
    rows = merkle_manifest.verify(merkle_manifest.build(leaves, "lang", "doc_id"), "found").collect()
    assert {r.doc_id for r in rows if not r.verified} == {4}
    assert merkle_manifest.build(leaves.limit(0), "lang", "doc_id").count() == 0


def lloyd(vectors: dict[int, list[int]], clusters: int, rounds: int):
    centroids = [vectors[i] for i in sorted(vectors, key=lambda i: sha(f"1:{i}"))[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        held = {i: nearest(v)[1] for i, v in vectors.items()}
        for number in range(len(centroids)):
            own = [vectors[i] for i in held if held[i] == number]
            centroids[number] = [sum(column) // len(own) for column in zip(*own)] if own else centroids[number]
    return {i: nearest(v)[::-1] for i, v in vectors.items()}, centroids


@pytest.mark.parametrize("columns", [6, 4, 1])
def test_clusters_equal_plain_lloyd(spark, columns):
    rng = np.random.default_rng(2)
    good = {i: (rng.normal(size=6) * 3 + i % 5).tolist() for i in range(120)} | {200: [1e5] * 6, 201: [-1e5] * 6}
    good |= {300 + i: good[0] for i in range(30)}
    bad = [None, [], [1.0] * 5, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6, [1e200] * 6]
    rows = [*good.items(), *[(900 + i, v) for i, v in enumerate(bad)], (None, [1.0] * 6)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(3)
    found = sharded_kmeans.cluster(frame, width=6, clusters=7, columns=columns)
    expected, centroids = lloyd({i: [int(np.floor(64 * x)) for x in v] for i, v in good.items()}, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.assigned.collect()} == expected
    assert found.centroids == centroids


def test_no_vectors_make_no_clusters(spark):
    found = sharded_kmeans.cluster(spark.createDataFrame([(1, None)], "vec_id bigint, embedding array<float>"))
    assert found.assigned.count() == 0 and found.centroids == []


def plain_traits(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}), len(again))


def test_quality_of_prose_and_noise(spark):
    rng = np.random.default_rng(4)
    words = ["river", "stone", "cloud", "paper", "the", "early", "table", "été", "weiß", "of"]
    prose = [" ".join(rng.choice(words, 80)).capitalize() + ".\nEnd." for _ in range(60)]
    noise = [" ".join(f"{w}$$" for w in rng.choice(words, 60)) for _ in range(10)]
    noise += [("BUY!! NOW!! " * 30 + "\n") * 3 for _ in range(10)]
    texts = [*prose, *noise, None, "", " \n\t", "one", "a b", "a b c", "a a a a", "x" * 9000, "a\x85b c \x1c d", "🙂 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in quality_votes.judge(docs).collect()}
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_traits(text)
    assert [found[i].good for i in range(80)] == [True] * 60 + [False] * 20
    assert quality_votes.judge(docs.limit(0)).count() == 0


def test_votes_estimate_accuracies():
    rng = np.random.default_rng(6)
    good, on_good, on_bad = rng.random(50_000) < 0.8, [0.99, 0.98, 0.97, 0.95], [0.7, 0.6, 0.8, 0.5]
    right = [rng.random(len(good)) < np.where(good, a, b) for a, b in zip(on_good, on_bad)]
    votes = np.array([np.where(own, good, ~good) * 2 - 1 for own in right]).T
    votes[rng.random(votes.shape) < 0.1] = 0
    patterns, texts = np.unique(votes, axis=0, return_counts=True)
    found = quality_votes.estimate(patterns, texts)
    assert np.allclose(found.on_good, on_good, atol=0.02) and np.allclose(found.on_bad, on_bad, atol=0.05)
    assert abs(found.good - 0.8) < 0.02
