"""The corpus operations over the tables of one folder, each with its production settings.

Every job takes ``(spark, root)`` and reads the Parquet tables it needs from ``root``. Results are
small digests (counts, hashes, spans) of what the operators return, so that two runs are easy to
compare; use the operators themselves for the texts.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import alignment, decontaminate, domain_fit, lines, mixing, passages, quality, resampling, secrets, shards, simhash, topk, warc
from matchday.session import shared_folder

#: Labelled texts that the quality network is trained on, at most.
TRAINING_ROWS = 2000


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def fit_to_good_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much more like the texts labelled good it reads than like all others."""
    good = _read(spark, root, "labels").where("quality = 1").select("doc_id")
    return domain_fit.domain_fit(_read(spark, root, "documents"), good)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by inner product of components in 256ths."""
    vectors = _read(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    vectors = vectors.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return topk.top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many secrets of each kind its text holds, and where they are."""
    kinds = [r.kind for r in secrets.RULES]
    found = secrets.find_secrets(_read(spark, root, "documents")).withColumn("spans", secrets.span_list(kinds))
    counts = [F.size(k).cast("long").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"), "spans")


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed as part of 20 that stand earlier too, and a hash of the rest."""
    kept = passages.without_repeated_passages(_read(spark, root, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def common_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, those removed as found in ten documents or more, and a hash of the rest."""
    kept = lines.without_common_lines(_read(spark, root, "documents"), common=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def shuffled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight evenly filled shards of randomly ordered documents."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shards.shuffled_shards(docs, 8).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for measuring the quality network."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_network(spark: SparkSession, root: str) -> quality.ByteNetwork:
    """The quality network, trained on labelled documents that are not held out."""
    labels = _read(spark, root, "labels").where(~held_out(F.col("doc_id")))
    return quality.train(*quality.training_rows(_read(spark, root, "documents"), labels, TRAINING_ROWS))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the probability that its text is of good quality, and the verdict."""
    scored = quality.score_quality(_read(spark, root, "documents"), quality_network(spark, root))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words a mix of all sources at target weights takes."""
    return mixing.Mix(_read(spark, root, "documents")).taken()


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint and the group of documents that fingerprints link it to."""
    groups = simhash.near_duplicates(_read(spark, root, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, in its own or in other words."""
    return decontaminate.contaminated(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how its byte-level tokens and its pieces line up, and how usual their links are.

    ``tokenizers`` is the folder with both vocabularies, on every worker; ``TOKENIZER_DIR`` if not given.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return alignment.align(_read(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per page: what an archive of all pages, with equal payloads kept once, gives back for it."""
    pages = _read(spark, root, "pages").select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    captures = warc.refer_to_equal(pages, "page_id")

    def name(page: str) -> Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), "digest")

    def page(name: str) -> Column:
        return F.regexp_extract(name, "^urn:page:(-?[0-9]*):", 1).try_cast("long")

    folder = f"{shared_folder(spark)}/archive-{uuid4().hex}"
    refers_to = F.when(F.col("refers_to").isNotNull(), name("refers_to")).alias("refers_to")
    warc.write_archive(captures.select(name("page_id").alias("record_id"), "url", "payload", "digest", refers_to), folder)
    found = warc.read_archive(spark, folder)
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much it reads like the benchmark, and its place among the tenth drawn by that."""
    return resampling.resample(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
