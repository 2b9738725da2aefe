"""The corpus jobs over a tables folder: each reads its tables, applies an operator and shapes the result."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointstream.llm.centroid_clusters import assign_clusters, fit_centroids
from pointstream.llm.chat_format import render_chats
from pointstream.llm.decontamination import benchmark_matches
from pointstream.llm.embedding_dedup import near_duplicate_vectors
from pointstream.llm.integer_vectors import first_vectors, integer_vectors
from pointstream.llm.line_dedup import dedup_lines, new_line_index
from pointstream.llm.packing import default_tokenizer, pack_documents
from pointstream.llm.piece_tokenizer import default_model, encode_documents
from pointstream.llm.quality import KEEP_SCORE, fit_quality_model, quality_score
from pointstream.llm.secret_scan import scan_versions
from pointstream.llm.simhash_dedup import near_duplicate_groups
from pointstream.llm.substring_dedup import repeated_passages
from pointstream.llm.tables import stored
from pointstream.llm.url_filter import judge_urls
from pointstream.llm.vector_codes import compress_vectors
from pointstream.session import run_dir

# Batches in which a whole table enters an empty line index.
LINE_BATCHES = 4
# Embedding components are rounded down to multiples of one over the scale.
CODE_SCALE = 4096
CLUSTER_SCALE = 256
CLUSTER_LENGTH = 64
CLUSTERS = 40
CLUSTER_ROUNDS = 5


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of documents, by a hash of their id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def training_labels(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "labels").where(~held_out())


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, with a digest of their places for audits.

    Per document: how many of each kind, the SHA-256 of the comma-joined
    ``kind:start:end`` spans, and the spans themselves.
    """
    versions = table(spark, tables, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(versions, run_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        F.col("path").alias("doc_id"), *map(count, ("assign", "access", "hex")), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans")
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document, from a model that never saw the held-out quarter."""
    docs = table(spark, tables, "documents")
    score = quality_score(fit_quality_model(docs, training_labels(spark, tables)))
    scored = docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document loses to documents of smaller id, and the SHA-256 of the text left."""
    done = dedup_lines(table(spark, tables, "documents"), new_line_index(spark), LINE_BATCHES)
    return done.select("row.doc_id", "deduped.n_lines", "deduped.n_dropped", F.sha2("deduped.text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat benchmark items, with the most similar place."""
    return benchmark_matches(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(table(spark, tables, "documents"), shingle=3, radius=2)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the packed training sequences."""
    return pack_documents(table(spark, tables, "documents"), default_tokenizer(), with_ids=False)


# Top-level domains and language paths whose pages are wanted or not.
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to keep by their URL, with the rule that decided."""
    return judge_urls(table(spark, tables, "pages"), URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def chat_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every complete conversation as one training text."""
    return render_chats(table(spark, tables, "conversations"))


def repeated_document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that documents repeat from others, with their places in the original texts."""
    return repeated_passages(table(spark, tables, "documents")).drop("text_hash")


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every embedding, whatever its label."""
    return near_duplicate_vectors(table(spark, tables, "embeddings"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How every document encodes into pieces, with digests of its ids and of the text decoded from them."""
    coded = encode_documents(table(spark, tables, "documents"), default_model())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def numbers_sha256(numbers: np.ndarray) -> str:
    """The SHA-256 of all numbers in order, comma-joined."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """A short code for every embedding, with its error, that of its label, and a digest of the codebooks."""
    points = integer_vectors(table(spark, tables, "embeddings"), "embedding", CODE_SCALE)
    coded, books = compress_vectors(points, F.col("row.vec_id"))
    coded = stored(coded.select("row.vec_id", "row.label", "codes", "error"), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(numbers_sha256(books)).alias("codebooks_sha256")
    )


def embedding_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """The cluster of every embedding, with how tight the clusters are and a digest of each centroid."""
    points = integer_vectors(table(spark, tables, "embeddings"), "embedding", CLUSTER_SCALE, CLUSTER_LENGTH)
    points = stored(points.select(F.struct("row.vec_id").alias("row"), "vector"), "cluster-points")
    order = F.sha2(F.concat(F.lit("2:"), F.col("row.vec_id").cast("string")), 256)
    centroids = fit_centroids(points, first_vectors(points, CLUSTERS, CLUSTER_LENGTH, order), CLUSTER_ROUNDS)
    placed = stored(assign_clusters(points, centroids).select("row.vec_id", "cluster", "distance"), "clustered-vectors")
    inertia = {r.cluster: r.inertia for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = [(n, own, sum(inertia.values()), numbers_sha256(centroids[n])) for n, own in inertia.items()]
    clusters = spark.createDataFrame(clusters, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
