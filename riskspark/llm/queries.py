"""Jobs over whole tables of documents and web pages, one function of (spark, data_dir) each.

Each job applies one operator of this subpackage with production settings and derives a
flat table from its result.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import (bm25, centroids, decontaminate, manifest, pieces, pii, ppm, sharding, shinglejoin, tokenfiles, toxicity,
                           urlfilter, warc)
from riskspark.session import job_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> F.Column:
    """Stable fold number of a row from the CRC-32 of its key's text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the plain kinds' spans."""
    found = pii.detect(_table(spark, data_dir, "documents"))
    plain = pii.KINDS[:4]
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = f"filter(spans, s -> s.kind IN {plain})"
    return found.select(
        "doc_id",
        *(F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}") for k in plain),
        F.expr(f"sha2({listed.format(base)}, 256) AS base_sha256"),
        F.expr(f"{listed.format('spans')} AS spans"),
        F.expr("array_max(spans.score) AS top_score"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of nearly equal bytes, equal texts together."""
    return sharding.assign_shards(_table(spark, data_dir, "documents"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


TOXIC_FROM = 0.7


def train_toxicity(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """Toxicity model from the labelled documents outside the held-out third."""
    labels = _table(spark, data_dir, "labels")
    return toxicity.train(_table(spark, data_dir, "documents"), labels.where(_fold("doc_id", 3) != 1))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the held-out third of the labels marked."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, train_toxicity(spark, data_dir), name="score")
    return scored.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def piece_vocabulary(folder: str | None = None) -> pieces.Vocabulary:
    """The 32,000-piece vocabulary in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return pieces.load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as subword piece ids, and whether they decode to the same text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = piece_vocabulary()
    decoded = pieces.decode(pieces.encode(docs, vocabulary), vocabulary, name="decoded")
    # the marker character itself comes back as a blank
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces",
                          (F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "▁", " ")).alias("restored"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return shinglejoin.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row for each document and item."""
    return decontaminate.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


URL_RULES = [
    urlfilter.Rule("allow", "com", "/"), urlfilter.Rule("block", "example.com", "/en/"),
    urlfilter.Rule("allow", "www.example.com", "/en/"), urlfilter.Rule("block", "net", "/es/"),
    urlfilter.Rule("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the URL rules, or else of the URL classifier, for every page."""
    pages = _table(spark, data_dir, "pages")
    return urlfilter.judge(pages, URL_RULES, urlfilter.word_counts(pages, "html"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives and read back through the capture index."""
    folder = job_dir(spark, "archives", uuid.uuid4().hex)
    directory = warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_records(warc.captures(directory)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from the four fifths that are not held out."""
    return ppm.score(_table(spark, data_dir, "documents"), "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 1")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every fiftieth document."""
    docs = _table(spark, data_dir, "documents")
    return bm25.top_k(docs, docs.where("doc_id % 50 = 0"), k=10)


END_OF_DOCUMENT = 1


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as files of token ids and read back: each one's place, length and checksum."""
    folder = job_dir(spark, "token_files", uuid.uuid4().hex)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = tokenfiles.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer, END_OF_DOCUMENT,
                                         drops_blanks=True, plain_words=True)
    return tokenfiles.read_token_files(files).select(
        "doc_id", "start", F.expr("CAST(octet_length(ids) / 4 AS BIGINT) AS n_tokens"), F.crc32("ids").alias("ids_crc32"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's cluster and distance, with the spread of its cluster and a digest of its centroid."""
    found = centroids.cluster(_table(spark, data_dir, "embeddings"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(found.centroids)]
    spread = {r.cluster: r.total for r in found.assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    total = sum(spread.values())
    about = spark.createDataFrame([(i, spread.get(i, 0), total, digest) for i, digest in digests],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against a copy in which some character counts are off by one."""
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    digest = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    root, proofs = manifest.prove(_table(spark, data_dir, "documents"), "doc_id", "lang", digest(F.col("n_chars")),
                                  F.when(changed, digest(F.col("n_chars") + 1)))
    return proofs.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", F.lit(root).alias("root"), F.sha2("siblings", 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.lit(root)).alias("verified"))
