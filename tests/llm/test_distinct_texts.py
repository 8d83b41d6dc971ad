"""Tests that heavily duplicated texts are collapsed before the shuffle without losing any distinct text."""

from collections import Counter

from pyspark.sql import functions as F

from lagcast.llm.distinct_texts import (
    partition_distinct_texts,
    text_digest,
    collapse_hot_keys,
)
from tests.compare import collect_column
from tests.llm.corpora import documents


def test_collapses_hot_keys_regardless_of_doc_id(spark):
    rows = (
        [(doc_id, "own ids") for doc_id in (None, *range(200))]
        + [(7, "one id")] * 200
        + [(None, "no id")] * 200
    )
    docs = documents(
        spark, [*rows, (1, "pair"), (2, "pair"), (None, "alone"), (3, None)]
    )
    expected = {"own ids": 1, "one id": 1, "no id": 1, "pair": 2, "alone": 1, "": 1}
    digests_df = docs.select("doc_id", text_digest(), F.lit(1).alias("size"))
    assert (
        Counter(
            collect_column(collapse_hot_keys(docs, digests_df, max_surplus=10), "text")
        )
        == expected
    )
    assert collect_column(
        partition_distinct_texts(docs, block_bytes=10_000).blocks, "text", "text"
    ) == sorted(expected)
