"""Pipeline that turns raw documents into packed training sequences.

The stages are toxicity filtering, line deduplication, near-duplicate removal, curriculum-based source mixing and
sequence packing in training order. Each stage writes its output to Parquet, and the next stage reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagcast.llm.jaccard_join import drop_near_duplicates
from lagcast.llm.line_dedup import dedup_lines
from lagcast.llm.mixing import (
    assign_schedules_round_robin,
    plan_mix,
    build_training_order,
)
from lagcast.llm.numbering import storage_order_key
from lagcast.llm.packing import reorder_packed_chunks
from lagcast.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    read_table,
    fit_toxicity_model,
)
from lagcast.llm.toxicity import score_toxicity
from lagcast.session import new_output_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    scored_df = score_toxicity(
        docs.select(*DOCUMENT_COLUMNS), fit_toxicity_model(spark, sf_dir)
    )
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and update ``n_chars`` for modified documents.

    Documents that become blank are dropped. Those whose text was already null or blank are kept.
    """
    is_modified = F.col("n_removed") > 0
    deduped_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS)).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Documents with no words are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, repeated according to the mix plan. Documents with no words are excluded."""
    plan = plan_mix(docs, assign_schedules_round_robin(docs), keep=DOCUMENT_COLUMNS)
    return build_training_order(plan).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position. A null text is a single EOS token.

    The whole mix is packed at once to minimise the number of sequences. Sequences are numbered in the input's
    storage order.
    """
    packed_df = build_packing_manifest(
        docs.select("doc_id", "text", storage_order_key().alias("turn")), keep=["turn"]
    )
    return reorder_packed_chunks(packed_df, ["turn", "piece"]).drop("turn")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to its own subdirectory of ``output_dir``, which defaults to a new directory under
    ``spark.checkpoint.dir``. Stages ignore columns outside ``DOCUMENT_COLUMNS``, leave the handling of duplicate rows
    and null IDs to the underlying operators, and return empty output for empty input.
    """
    output_dir = output_dir or new_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
