"""The operators on the stored tables, with production settings.

Each function takes (spark, folder of input tables) and returns one row per row
of its table, with digests of the operator's output where that is large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskflow.llm import (bpe, embedding_dedup, exact_dedup, html_text, packing, quality_votes, secret_scan,
                          sharded_kmeans, shingle_join, token_counts, toxicity)
from deskflow.session import run_folder

TOKEN_LIMIT = 1024
NEAR_COSINE = 0.93


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def find_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every document."""
    found = secret_scan.scan(table(spark, sf_dir, "documents"), run_folder(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    spans = F.array_join(F.transform("findings", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(rule.kind) for rule in secret_scan.RULES],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a row belongs to the fifth that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is toxic, from a model trained on four fifths of the labels."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = toxicity.train(docs, labels.where(~held_out()))
    return toxicity.score(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def deduplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    found = exact_dedup.deduplicate(table(spark, sf_dir, "documents"), exact_dedup.DigestIndex.temporary(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, and the text they decode to."""
    coded = bpe.decode(bpe.encode(table(spark, sf_dir, "documents")))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("data", 256).alias("decoded_sha256"))


def link_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of one label that nearly coincide."""
    found = embedding_dedup.link_vectors(table(spark, sf_dir, "embeddings"), cosine=NEAR_COSINE)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def count_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens per document, and which documents exceed a context of 1,024."""
    counts = token_counts.count_tokens(table(spark, sf_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, sf_dir, "pages")
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return html_text.extract(keyed, "page").select(
        "page.page_id", "page.url", "text", F.length("text").cast("bigint").alias("n_chars"))


def link_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.link_documents(table(spark, sf_dir, "documents"), words=3, percent=90)


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token ids, packed into sequences of 2,048."""
    return packing.pack(table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def cluster_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings, with the inertia of each and of all."""
    found = sharded_kmeans.cluster(table(spark, sf_dir, "embeddings"))
    digests = spark.createDataFrame([(number, ",".join(map(str, centroid))) for number, centroid in enumerate(found.centroids)],
                                    "cluster int, centroid string")
    inertia = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # a row per cluster
    return found.assigned.join(F.broadcast(inertia.join(digests, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are long enough, not repetitive, and good by the votes of all rules."""
    found = quality_votes.judge(table(spark, sf_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (F.col("good") & ~failed).alias("kept"), "quality")
