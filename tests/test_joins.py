"""Tests that broadcast and shuffle joins return the same rows, and that shuffle joins salt hot keys."""

import random

import pytest
from pyspark.sql import functions as F

from lagcast.operators.joins import as_of_join, join_dimension, salt_hot_keys
from tests.compare import get_executed_plan


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are exact duplicates and a sixth have a null join key."""
    key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN concat('k', id % 499) END"
    )
    return spark.range(90_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.createDataFrame(
        [("hot", 1), (None, 2), ("k7", 3), ("unused", 4)], "key string, value int"
    )


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("limit, is_shuffled", [("10MB", False), ("50b", True)])
def test_join_dimension_broadcasts_only_within_threshold(
    facts, dimension, session_setting, limit, is_shuffled, match_nulls
):
    session_setting("spark.sql.autoBroadcastJoinThreshold", limit)
    joined_df = join_dimension(
        facts, dimension, ["key"], defaults={"value": 0}, match_nulls=match_nulls
    )

    values_by_key = {"hot": 1, None: 2 if match_nulls else 0, "k7": 3}
    expected = {
        (key, values_by_key.get(key, 0), count)
        for key, count in facts.groupBy("key").count().collect()
    }
    assert joined_df.columns == ["key", "value"]
    assert (
        set(map(tuple, joined_df.groupBy("key", "value").count().collect())) == expected
    )
    assert ("Exchange hashpartitioning" in get_executed_plan(joined_df)) == is_shuffled


def test_hot_keys_are_split_into_salt_buckets(facts, dimension):
    salted_df, replicated_df = salt_hot_keys(facts, dimension, ["key"])
    bucket_counts_df = salted_df.groupBy("key", "_lane").count()
    assert bucket_counts_df.agg(F.max("count")).first()[0] < 90_000 / 8
    assert replicated_df.filter("key = 'k7'").count() == 1
    assert (
        replicated_df.filter("key = 'hot'").count()
        == bucket_counts_df.filter("key = 'hot'").count()
    )


@pytest.mark.parametrize("skewed", [False, True])
def test_as_of_join_uses_latest_version_including_null_values(spark, skewed):
    rng = random.Random(3)
    keys = ["hot"] * 5 + [None, "a", "without steps"]
    fact_rows = [
        (row_id, rng.choice(keys), rng.randrange(40)) for row_id in range(3000)
    ]
    versions = [
        (key, time, rng.choice([None, time]))
        for key in ("hot", None, "a")
        for time in rng.sample(range(5, 40), 8)
    ]
    joined_df = as_of_join(
        spark.createDataFrame(fact_rows, "id int, key string, time int"),
        spark.createDataFrame(versions, "key string, time int, value int"),
        ["key"],
        "time",
        skewed,
    )

    def get_value_as_of(key, time):
        candidates = [
            version for version in versions if version[0] == key and version[1] <= time
        ]
        return (
            max(candidates, key=lambda version: version[1])[2] if candidates else None
        )

    assert sorted(map(tuple, joined_df.collect())) == [
        (*fact, get_value_as_of(*fact[1:])) for fact in fact_rows
    ]
