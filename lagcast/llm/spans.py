"""Extract text spans using only native column expressions.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code points, and ``end`` is exclusive. No
operation here is quadratic in the text length or the number of matches.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """Rule for one span kind: the leftmost non-overlapping ``pattern`` matches, optionally filtered by ``accepts``."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None

    def find(self, text: Column) -> Column:
        """Return matches as spans with their ``value`` and the text ``before`` and ``after``, up to adjacent matches."""

        def build_matches(values: Column, gaps: Column) -> Column:
            end_deltas = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return F.transform(
                prefix_scan(end_deltas, operator.add),
                lambda end, i: F.struct(
                    F.lit(self.kind).alias("kind"),
                    (end - F.length(values[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                    gaps[i].alias("before"),
                    gaps[i + 1].alias("after"),
                ),
            )

        matches = evaluate_once(
            F.regexp_extract_all(text, F.lit(self.pattern), 0),
            lambda values: evaluate_once(
                F.when(F.size(values) > 0, F.split(text, self.pattern)),
                lambda gaps: build_matches(values, gaps),
            ),
        )
        return (
            F.filter(matches, lambda match: self.accepts(match["value"]))
            if self.accepts
            else matches
        )


def find_all(text: Column, rules: Iterable[Rule]) -> Column:
    """Return the matches of all ``rules``, ordered by rule and then by start offset."""
    return F.concat(*(rule.find(text) for rule in rules))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` with ``value`` evaluated once; Spark would otherwise recompute it per array element."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan of an array (e.g. running sum or max) in O(log n) passes with doubling strides."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    return evaluate_once(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), _log2(F.size(arr))), arr, scan_step
        ),
    )


def span_of(match: Column) -> Column:
    """Convert a match to a span by dropping its text fields."""
    return F.struct(*(match[field].alias(field) for field in ("kind", "start", "end")))


def sort_by_start(spans: Column) -> Column:
    """Sort spans or matches by start offset. The sort is stable."""
    keyed = F.transform(
        spans,
        lambda span, i: F.struct(
            span["start"].alias("start"), i.alias("i"), span.alias("span")
        ),
    )
    return F.sort_array(keyed)["span"]


def filter_uncovered_spans(
    candidates: Column, known_spans: Column, kind: str
) -> Column:
    """Return the ``candidates`` not fully contained in any of ``known_spans``. All candidates must be of ``kind``."""

    def drop_covered(sorted_spans: Column) -> Column:
        known_ends = F.transform(
            sorted_spans,
            lambda span: F.when(span["kind"] != kind, span["end"]).otherwise(0),
        )
        return evaluate_once(
            prefix_scan(known_ends, F.greatest),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span["end"] > max_ends[i]
            ),
        )

    return evaluate_once(sort_by_start(F.concat(known_spans, candidates)), drop_covered)


def count_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def describe(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _log2(count: Column) -> Column:
    return F.floor(F.log2(F.greatest(count, F.lit(1)))).cast("int")
