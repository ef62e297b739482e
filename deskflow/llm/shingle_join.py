"""Groups of documents whose word shingles overlap, by an exact Jaccard join.

Similar sets differ in few shingles. For each band of set sizes, a hash deals all
shingles into segments, so many that nearly every set fills more of them than there
can be differences. Similar sets then agree in a whole segment that is not empty. The
few sets that fill too few segments are also indexed by each shingle. No entry stands
for an empty segment, so sets without a common shingle never meet, however many there are.

Documents that share a segment are compared by shingle counts per bucket, which
can only rule out pairs that differ too much. What remains is verified on the
shingles themselves. Within a group each document is compared only with those
not linked yet, so large groups of copies cost little more than their size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.llm.components import connected_components, in_blocks, sorted_groups, spanning_links
from deskflow.sources.runs import written
from deskflow.llm.workers import id_and_text, map_batches, slices

ODD = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)
BAND = 1.3                 # ratio of a size band's bounds


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    values = (values ^ (values >> HALF)) * ODD
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> HALF)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of ``text`` and where it starts. Words are runs of
    bytes other than ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    hashes = ends - starts
    hashes = hashes.astype(np.uint64)
    for i in range(int((ends - starts).max(initial=0))):
        long = np.flatnonzero(ends - starts > i) if i else np.arange(len(starts))
        if i >= 64:  # rare long words go one by one
            for w in long:
                digest = hashlib.blake2b(text[starts[w]:ends[w]], digest_size=8).digest()
                hashes[w] = int.from_bytes(digest, "little")
            break
        hashes[long] = (hashes[long] ^ data[starts[long] + i]) * ODD
        hashes[long] ^= hashes[long] >> HALF
    return hashes, starts


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes. A text of fewer words
    is one shingle; a text without words has none."""
    data = [text.encode().lower() for text in texts]  # bytes: only A-Z change
    hashes, starts = word_hashes(b"\n".join(data))
    bounds = np.searchsorted(starts, np.cumsum([0, *[len(own) + 1 for own in data]]))
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        rolled = mixed(rolled + hashes[i:i + len(rolled)])
    sets = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for own in hashes[a:b]:
                whole = mixed(whole + own)
            sets.append(whole)
    return sets


@dataclass(frozen=True)
class Scheme:
    """How sets of one size band are indexed: the number of segments, and in how
    many shingles a set of the band and a larger similar one can be ``apart``."""

    band: int
    segments: int
    apart: int


def most_apart(size: int, percent: int) -> int:
    """In how many shingles a set of ``size`` and a larger similar one can differ."""
    return size * (100 - percent) // percent


def band_of(size, percent: int):
    """The size band of a set; sets in band 0 are only similar to equal ones."""
    least = -(-percent // (100 - percent))  # smallest size that allows one difference
    return np.where(size < least, 0, 1 + np.floor(np.log(np.maximum(size, least) / least) / np.log(BAND) + 1e-9)).astype(int)


def allocate(band: int, documents: int, percent: int) -> Scheme:
    """The fewest segments of which nearly all sets of a band fill more than ``apart``.

    The share of sets that don't falls with the root of ``documents``, so pairs of
    such sets grow no faster than the documents.
    """
    least = -(-percent // (100 - percent))
    smallest, largest = np.ceil(least * BAND ** (band - 1)), np.ceil(least * BAND ** band)
    apart = most_apart(int(largest), percent)
    segments = np.unique(np.geomspace(apart + 1, smallest * smallest + apart + 1, 500).astype(int))
    empty = np.exp(-smallest / segments)
    filled = segments * (1 - empty)
    spread = np.sqrt(segments * np.maximum(0, empty - (1 + smallest / segments) * empty ** 2))
    margin = spread * np.sqrt(np.log(documents + 1))
    enough = np.append(np.flatnonzero(filled - margin > apart), len(segments) - 1)
    return Scheme(band, int(segments[enough[0]]), apart)


def signatures(shingles: np.ndarray, owner: np.ndarray, sets: int, scheme: Scheme) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of many sets under one scheme: (signature, set number).

    A filled segment's signature is the sum of its shingles' hashes. If either of two
    similar sets fills more segments than they have differences, one of these is the
    same in both; if neither does, both are indexed by their shingles, too.
    """
    segment = ((shingles >> HALF) * np.uint64(scheme.segments) >> HALF).astype(np.int64)
    value = mixed(shingles + np.uint64(scheme.band))
    place = owner * scheme.segments + segment
    total = np.zeros(sets * scheme.segments, np.uint64)
    np.add.at(total, place, value)
    filled = np.flatnonzero(np.bincount(place, minlength=len(total)))
    of = filled // scheme.segments
    names = mixed((filled % scheme.segments).astype(np.uint64) + np.uint64(scheme.band << 32))
    alone = np.flatnonzero((np.bincount(of, minlength=sets) <= scheme.apart)[owner])
    return np.concatenate([mixed(total[filled] + names), mixed(value[alone])]), np.concatenate([of, owner[alone]])


def index_entries(sets: list[np.ndarray], schemes: dict[int, Scheme], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All index entries of ``sets``: under its own band's scheme, and under those
    of smaller sets it may be similar to."""
    sizes = np.array([len(own) for own in sets])
    top, bottom = band_of(sizes, percent), band_of(-(-sizes * percent // 100), percent)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for band, scheme in schemes.items():
        chosen = np.flatnonzero((bottom <= band) & (band <= top))
        if len(chosen) and band:
            owner = np.repeat(np.arange(len(chosen)), sizes[chosen])
            keys, of = signatures(np.concatenate([sets[i] for i in chosen]), owner, len(chosen), scheme)
            found.append((keys, chosen[of]))
    return np.concatenate([keys for keys, _ in found]), np.concatenate([of for _, of in found])


def profile(shingles: np.ndarray) -> bytes:
    """Shingles per hash bucket, up to 255; about one bucket per eight shingles."""
    buckets = 1 << max(5, int(len(shingles) - 1).bit_length() - 3)
    counts = np.bincount((shingles & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def may_link(profiles: list[bytes], sizes: np.ndarray, percent: int):
    """For ``spanning_links``: which pairs the profiles do not rule out."""
    width = min(map(len, profiles))
    counts = np.stack([np.frombuffer(own, np.uint8).reshape(-1, width).sum(0, dtype=np.int32) for own in profiles])

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        apart = np.abs(counts[others] - counts[i]).sum(1)
        return apart * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[i])

    return linked


def truly_link(sets: list[np.ndarray], percent: int):
    """For ``spanning_links``: which pairs are similar, on all their shingles."""
    sizes = np.array([len(own) for own in sets])
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    held = np.zeros(len(names), np.int64)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        held[codes[ends[i] - sizes[i]:ends[i]]] = 1
        lengths = sizes[others]
        first = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(ends[others] - lengths - first, lengths)
        common = np.add.reduceat(held[codes[at]], first)
        held[codes[ends[i] - sizes[i]:ends[i]]] = 0
        return 100 * common >= percent * (lengths + sizes[i] - common)

    return linked


def telling_entries(entries: DataFrame) -> DataFrame:
    """The index entries worth comparing, of rows (entry, id): those of several ids,
    and only one of all that hold the same ids, as similar sets agree in many."""
    names = [F.bit_xor(F.xxhash64("id", F.lit(seed))).alias(f"name_{seed}") for seed in (1, 2)]
    held = entries.groupBy("entry").agg(F.count("*").alias("ids"), F.min("id").alias("least"), *names).where("ids > 1")
    return held.groupBy("ids", "least", "name_1", "name_2").agg(F.min("entry").alias("entry")).select("entry")


def between_blocks(linked, block: np.ndarray, split: bool):
    """Only pairs from different blocks, where a group is split."""
    return (lambda i, others: linked(i, others) & (block[others] != block[i])) if split else linked


def edges(ids: np.ndarray, found: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = ids[np.array(found, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = 5,
                   percent: int = 80, members: int = 5_000, shingles: int = 1_000_000) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent.

    Returns (id, n_shingles, component_id) for every row: the size of its set and
    the smallest id that links reach. Texts are lower-cased in A-Z and split at
    ASCII white space. A text with fewer words is one shingle; a null text, or one
    without words, has none and links with nothing. An id names one text; rows
    repeated with it are returned as often. A row without an id joins the group
    of its exact copies, if any, and no other.

    ``members`` and ``shingles`` bound what one task compares at once: larger
    groups are split into pairs of blocks.
    """
    everything = id_and_text(docs, id_col, text_col)
    texts = everything.where("id IS NOT NULL")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).to_pylist()
            found = [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None, profile(s))
                     for a, b in slices(own) for s in shingle_sets(own[a:b], words)]
            sizes, keys, profiles = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                                              pa.array(profiles, pa.binary())], names=["id", "size", "key", "profile"])

    rows = written(map_batches(everything, measure, "id bigint, size bigint, key binary, profile binary"), "shingle-sets")
    least = -(-percent // (100 - percent))
    distinct = written(rows.where("key IS NOT NULL AND id IS NOT NULL").groupBy("key").agg(
        F.min("id").alias("id"), F.first("size").alias("size"), F.first("profile").alias("profile")), "distinct-sets")
    band = F.floor(F.log(F.col("size") / least) / float(np.log(BAND)) + 1e-9).cast("int") + 1
    counted = rows.where(F.col("size") >= least).groupBy(band.alias("band")).count().collect()
    bands = {row.band: row["count"] for row in counted}
    schemes = {b: allocate(b, bands[b], percent) for b in sorted(bands)}
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(1).to_pylist()
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for a, b in slices(own):
                sets = shingle_sets(own[a:b], words)
                # Copies have the same entries; one of each set in the slice is enough.
                first = list({s.tobytes(): i for i, s in enumerate(sets)}.values())
                keys, of = index_entries([sets[i] for i in first], schemes, percent)
                owner = ids[a:b][first][of]
                bucket = (keys >> HALF) * np.uint64(buckets) >> HALF
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                some = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_pydict({
                    "bucket": some,
                    "keys": [keys[order[cuts[i]:cuts[i + 1]]].tobytes() for i in some],
                    "ids": [owner[order[cuts[i]:cuts[i + 1]]].tobytes() for i in some]})

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            keys = np.frombuffer(b"".join(group.column("keys").to_pylist()), np.int64)
            ids = np.frombuffer(b"".join(group.column("ids").to_pylist()), np.int64)
            order = np.argsort(keys, kind="stable")
            keys, ids = keys[order], ids[order]
            same = keys[1:] == keys[:-1]
            shared = np.append(same, False) | np.append(False, same)
            yield pa.RecordBatch.from_arrays([pa.array(keys[shared]), pa.array(ids[shared])], names=["entry", "id"])

    packed = map_batches(texts, index, "bucket bigint, keys binary, ids binary")
    shared = written(packed.repartition("bucket").sortWithinPartitions("bucket")
                     .mapInArrow(meet, "entry bigint, id bigint"), "shared-entries")

    def compare_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            if group.num_rows < 2:
                continue
            linked = may_link(group.column("profile").to_pylist(), group.column("size").to_numpy(), percent)
            split = group.column("block_a")[0] != group.column("block_b")[0]
            yield edges(group.column("id").to_numpy(),
                        spanning_links(group.num_rows, between_blocks(linked, group.column("block").to_numpy(), split)))

    # One id stands for all copies of a set.
    first = rows.select("id", "key").join(distinct.select("key", F.col("id").alias("first")), "key")
    entries = written(shared.join(first.select("id", "first").distinct(), "id")
                      .select("entry", F.col("first").alias("id")).distinct(), "index-entries")
    keys = ["entry", "block_a", "block_b"]
    blocks = in_blocks(entries.join(telling_entries(entries), "entry").withColumn("one", F.lit(1)), ["entry"], "one", members)
    near = (blocks.join(distinct.select("id", "size", "profile"), "id").select(*keys, "block", "id", "size", "profile")
            .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare_profiles, "a bigint, b bigint").distinct())
    groups = connected_components(near)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            linked = truly_link(shingle_sets(group.column("text").to_pylist(), words), percent)
            split = group.column("block_a")[0] != group.column("block_b")[0]
            yield edges(group.column("id").to_numpy(),
                        spanning_links(group.num_rows, between_blocks(linked, group.column("block").to_numpy(), split)))

    keys = ["component", "block_a", "block_b"]
    sized = in_blocks(groups.join(rows.select("id", "size").distinct(), "id"), ["component"], "size", shingles)
    links = (texts.join(sized, "id").select(*keys, "block", "id", "text").repartition(*keys)
             .sortWithinPartitions(*keys).mapInArrow(verify, "a bigint, b bigint"))
    parts = connected_components(links)
    return (rows.select("id", "size", "key").join(distinct.select("key", F.col("id").alias("first")), "key", "left")
            .join(parts.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "first", "id").alias("component_id")))


def keep_representatives(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, words: int = 5,
                         percent: int = 80) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest
    id, with all its columns. Documents that link with nothing stay."""
    linked = link_documents(docs, id_col, text_col, words=words, percent=percent)
    dropped = linked.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
