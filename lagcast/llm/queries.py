"""Queries that run each corpus operator with production settings, given a SparkSession and a table directory."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm import personal_data, secret_scan
from lagcast.llm.embedding_dedup import dedup_embeddings
from lagcast.llm.jaccard_join import cluster_similar_documents
from lagcast.llm.line_dedup import dedup_lines
from lagcast.llm.mixing import (
    assign_schedules_round_robin,
    plan_mix,
    build_training_order,
)
from lagcast.llm.packing import pack_chunks
from lagcast.llm.spans import Rule, count_kind, describe
from lagcast.llm.substring_dedup import dedup_substrings
from lagcast.llm.tokens import tokenize_and_chunk
from lagcast.llm.top_k import build_index, quantise, search_index
from lagcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from lagcast.sources.tables import get_table_path

TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label links at cosine similarity >= 0.93, its component, and whether it is kept."""
    return dedup_embeddings(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93, within="label"
    )


def curriculum_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word contribution to a corpus-sized mix, ordered by first use with unused documents last.

    Sources are assigned mean weights of 1, 2 and 3 round-robin, and each is capped at three epochs.
    """
    documents = read_table(spark, sf_dir, "documents")
    plan = plan_mix(
        documents, assign_schedules_round_robin(documents), keep=["doc_id", "source"]
    )
    first_uses = build_training_order(plan, keep_unused=True).filter(
        F.coalesce("epoch", F.lit(0)) == 0
    )
    return first_uses.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "source",
        F.size("positions").alias("n_uses"),
        F.col("position").alias("first_position"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line windows from each document and report how much was removed."""
    return dedup_lines(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect credentials in each document using rules and Markov models fitted to corpus samples."""
    documents = read_table(spark, sf_dir, "documents")
    model = secret_scan.train_secret_model(secret_scan.samples_from_corpus(documents))
    return _build_span_report(
        secret_scan.scan_secrets(documents, model), secret_scan.RULES
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect personal data in each document using rules and bootstrapped context patterns."""
    result = personal_data.find_personal_data(read_table(spark, sf_dir, "documents"))
    return _build_span_report(result.spans, personal_data.RULES)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, fit_toxicity_model(spark, sf_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_toxic_clauses",
        "worst_clause",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the placement of each document chunk in sequences of 1,024 tokens."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every fiftieth vector id, return the top five other vectors by inner product after quantisation."""
    vectors = quantise(read_table(spark, sf_dir, "embeddings"), scale=256)
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 400-byte substrings across the corpus; return per-document stats and a hash of the retained bytes."""
    deduped_df = dedup_substrings(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), length=400
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking at Jaccard similarity >= 0.9 on three-word shingles."""
    return cluster_similar_documents(
        read_table(spark, sf_dir, "documents"), width=3, threshold=0.9
    ).drop("digest")


def fit_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and labels in ``sf_dir``, excluding held-out labels."""
    labels = read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(read_table(spark, sf_dir, "documents"), labels)


def build_packing_manifest(
    documents: DataFrame, tokenizer_path: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return packed chunks with token ids replaced by a checksum. The default tokenizer is in ``TOKENIZER_DIR``."""
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    chunks = tokenize_and_chunk(documents, tokenizer_path, keep=keep)
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _build_span_report(scanned_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Report each document's span count per rule, a hash of those spans, and all spans formatted as text."""
    spans = F.col("spans")
    kinds = [rule.kind for rule in rules]
    return scanned_df.select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(
            describe(F.filter(spans, lambda span: span["kind"].isin(kinds))), 256
        ).alias("base_sha256"),
        describe(spans).alias("spans"),
    )
