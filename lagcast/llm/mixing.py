"""Mix sources into a single training order with time-varying proportions.

Training progress is a position from 0 to 1. A source's schedule defines its weight at evenly spaced positions, with
linear interpolation between them. The integral of the schedule is the source's demand. Total demand determines how
many words the source contributes, and each document is placed where cumulative demand reaches the cumulative word
count at the document's midpoint.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.llm.numbering import RunningTotals, with_row_number
from lagcast.llm.rows import (
    ROW,
    WORD_PATTERN,
    struct_to_row,
    text_or_empty,
    row_to_struct,
)
from lagcast.llm.spans import evaluate_once, prefix_scan
from lagcast.session import materialize

# Schedules with mean weights of 1, 2 and 3 that start close together and diverge over training.
SHARPENING_SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]] = SHARPENING_SCHEDULES
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_number(
        documents.select("source").distinct(), F.col("source").asc_nulls_last()
    )
    schedule_array = F.array(
        *(F.lit([float(weight) for weight in weights]) for weights in schedules)
    )
    return sources.select(
        "source",
        schedule_array[(F.col("number") % len(schedules)).cast("int")].alias("weights"),
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    keep: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many times each document is used in training, and at which positions.

    ``schedules`` has one row per ``source`` with its ``weights``; a single weight means a constant schedule. The word
    budget is ``share`` times the corpus word count, allocated to sources by mean weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others by weight. Each source is cycled
    through in a pseudorandom order determined by ``seed``. Documents are never split, so a source misses its target
    by at most half a document.

    Returns every input row with the ``keep`` columns plus ``size`` (word count), ``source_size``, ``target`` and
    ``positions`` (one per use, ascending), which replace input columns of the same names. Null or empty texts have
    size 0 and are never used, nor are sources without a schedule. Null sources, null ids and duplicate rows get no
    special treatment. Empty input produces an empty plan.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    size, words_before, source_size, target = map(
        F.col, ("size", "before", "source_size", "target")
    )
    sized_df = documents.select(
        row_to_struct(keep),
        _source_key(),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    running_totals = RunningTotals(sized_df, "source_key", size, "draw")
    sources = running_totals.totals().withColumnRenamed("total", "source_size")
    targets = _with_targets(
        materialize(
            sources.join(_integrate_schedules(schedules), "source_key", "left")
        ),
        share,
        max_epochs,
    )

    midpoint = words_before + size / 2
    n_uses = F.when(
        (size > 0) & (midpoint < target), F.ceil((target - midpoint) / source_size)
    ).otherwise(0)
    positions = F.transform(
        F.array_repeat(midpoint, n_uses.cast("int")),
        lambda word_offset, epoch: _position_at_demand_fraction(
            (word_offset + epoch * source_size) / target
        ),
    )
    return struct_to_row(
        running_totals.rows(targets),
        size=size,
        source_size=source_size,
        target=target,
        positions=positions,
    )


def build_training_order(plan: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Return one row per document use, with its zero-based ``epoch`` and ``position``, range-sorted by position.

    Ties are broken by ascending id. With ``keep_unused``, unused documents come last with both values null.
    """
    explode = F.posexplode_outer if keep_unused else F.posexplode
    exploded_df = plan.select(row_to_struct(), "positions").select(
        ROW, explode("positions").alias("epoch", "position")
    )
    return struct_to_row(exploded_df, epoch="epoch", position="position").orderBy(
        F.col("position").asc_nulls_last(), "doc_id"
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").alias("name")).alias("source_key")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate each source's ``weights`` and compute its cumulative ``demand`` at each schedule point."""
    raw_weights = F.col("given")
    weights = F.col("weights")
    is_valid = F.forall(
        raw_weights, lambda weight: (weight >= 0) & (weight < float("inf"))
    )
    validated_weights = (
        F.when(
            (F.col("schedules") == 1) & is_valid & (F.size(raw_weights) > 1),
            raw_weights,
        )
        .when(
            (F.col("schedules") == 1) & is_valid & (F.size(raw_weights) == 1),
            F.concat(raw_weights, raw_weights),
        )
        .otherwise(
            F.raise_error(
                "a source takes one schedule of finite weights that are not negative"
            )
        )
    )
    segment_areas = F.transform(
        weights,
        lambda weight, i: F.coalesce(
            (F.get(weights, i - 1) + weight) / 2 / (F.size(weights) - 1), F.lit(0.0)
        ),
    )
    return (
        schedules.groupBy(_source_key())
        .agg(
            F.first(weights.cast("array<double>")).alias("given"),
            F.count("*").alias("schedules"),
        )
        .select("source_key", validated_weights.alias("weights"))
        .withColumn("demand", prefix_scan(segment_areas, operator.add))
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the words per unit weight until no new source is capped."""
    weight = F.coalesce(F.try_element_at("demand", F.lit(-1)), F.lit(0.0))
    max_words = F.col("source_size") * max_epochs
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        # Sum weights as decimals so that rounding does not depend on row order.
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, weight).cast("decimal(38,18)")),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words.cast("double"))
            )
        words_per_weight = max(
            words_per_weight,
            (share * total_words - capped_words) / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def _position_at_demand_fraction(fraction: Column) -> Column:
    """Return the position at which a source reaches ``fraction`` of its total demand, for a fraction in (0, 1]."""
    weights = F.col("weights")
    demand = F.col("demand")
    n_segments = F.size(weights) - 1

    def solve_position(target_demand: Column, segment: Column) -> Column:
        start = weights[segment]
        slope = weights[segment + 1] - weights[segment]
        remaining = (target_demand - demand[segment]) * n_segments
        # Solve start * x + slope * x^2 / 2 = remaining, using the form that also holds for a slope of 0.
        return (
            segment
            + 2
            * remaining
            / (
                start
                + F.sqrt(F.greatest(start * start + 2 * slope * remaining, F.lit(0.0)))
            )
        ) / n_segments

    return evaluate_once(
        F.least(fraction, F.lit(1.0)) * demand[n_segments],
        lambda target: evaluate_once(
            F.size(F.filter(demand, lambda x: x < target)) - 1,
            lambda segment: solve_position(target, segment),
        ),
    )
