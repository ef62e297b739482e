"""Similarity joins against all pairs, on small made-up rows."""

from __future__ import annotations

import re

import numpy as np
import pytest

from deskflow.llm import embedding_dedup, shingle_join
from deskflow.llm.components import connected_components


def components(ids, linked):
    """Smallest id reachable from each id, by repeated minima over all pairs."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def edited_texts():
    rng = np.random.default_rng(7)
    texts = [None, "", " \t ", "one", "ONE", "É two", "é two", "w" * 9000]
    passage = [f"p{i}" for i in range(30)]
    for group in range(12):
        base = [f"w{rng.integers(500)}" for _ in range(int(rng.integers(6, 150)))] + passage * (group % 2)
        for copy in range(8):
            words = list(base)
            for _ in range(copy // 2):
                words[rng.integers(len(words))] = f"n{rng.integers(9999)}"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("words,percent,members,volume", [(3, 90, 5000, 10**6), (5, 80, 5000, 10**6), (5, 80, 4, 300)])
def test_documents_link_as_all_pairs_do(spark, words, percent, members, volume):
    texts = edited_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [shingles(text, words) for text in texts]
    linked = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    least = components(range(len(sets)), linked)
    found = shingle_join.link_documents(docs, words=words, percent=percent, members=members, shingles=volume)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {
        i: (len(own), least[i]) for i, own in enumerate(sets)}


@pytest.mark.parametrize("documents", [1, 10**5, 10**9, 10**14])
def test_every_index_scheme_finds_similar_sets(documents):
    rng = np.random.default_rng(5)
    for size in (9, 14, 40, 130):
        base = rng.integers(0, 2**63, size, dtype=np.uint64)
        apart = shingle_join.most_apart(size, 90)
        other = np.unique(np.concatenate([base, rng.integers(0, 2**63, apart, dtype=np.uint64)]))
        schemes = {band: shingle_join.allocate(band, documents, 90) for band in range(1, 12)}
        keys, of = shingle_join.index_entries([np.unique(base), other], schemes, 90)
        assert {*keys[of == 0].tolist()} & {*keys[of == 1].tolist()}


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_without_common_shingles_share_no_index_entry(percent):
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 2**63, rng.integers(5, 120), dtype=np.uint64)) for _ in range(3_000)]
    schemes = {band: shingle_join.allocate(band, 1_000, percent) for band in range(1, 20)}
    keys, of = shingle_join.index_entries(sets, schemes, percent)
    assert len(np.unique(keys)) == len(np.unique(np.stack([keys.astype(np.int64), of], 1), axis=0))


def test_vectors_link_as_all_pairs_do(spark):
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(12, 8))
    vectors = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(150)]
    vectors += [vectors[0], vectors[0], None, [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [], [1.0, 2.0]]
    rows = [(i, v, None if i == 5 else i % 12 % 2) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    usable = [i for i, v, label in rows if label is not None and v and None not in v and any(v) and not np.isnan(v).any()]

    def cosine(a, b):
        a, b = np.array(vectors[a]), np.array(vectors[b])
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b) if len(a) == len(b) else 0

    linked = [(a, b) for a in usable for b in usable if b < a and rows[a][2] == rows[b][2] and cosine(a, b) >= 0.93]
    least = components(range(len(rows)), linked)
    degree = {i: sum(i in pair for pair in linked) for i in range(len(rows))}
    assert len(linked) > 100
    for block in (2000, 7):
        found = embedding_dedup.link_vectors(frame, pivots=5, block=block).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (degree[i], least[i]) for i in degree}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_space_is_divided_only_where_that_saves_comparisons():
    rng = np.random.default_rng(7)
    spread = embedding_dedup.unit(rng.normal(size=(500, 64)))
    centres = np.eye(64)[np.arange(500) % 8]
    clustered = embedding_dedup.unit(centres + rng.normal(size=(500, 64)) * 0.01)
    assert len(embedding_dedup.useful_pivots(spread, 16, 0.37)) == 1
    assert len(embedding_dedup.useful_pivots(clustered, 16, 0.37)) == 16
