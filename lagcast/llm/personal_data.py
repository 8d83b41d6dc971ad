"""Detect personal data (PII) by bootstrapping context patterns, using only DataFrame functions.

Rules match addresses and numbers that can be validated. These seeds are used to score the context patterns around
them, such as "reach me at _". A pattern that mostly occurs with trusted values propagates trust to the other
identifiers it occurs with, which in turn support further patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.llm.rows import text_or_empty
from lagcast.llm.spans import (
    SPANS_TYPE,
    Rule,
    sort_by_start,
    find_all,
    evaluate_once,
    span_of,
    filter_uncovered_spans,
)
from lagcast.session import materialize

IDENTIFIER = "identifier"

_CONTEXT_CHARACTERS = 60
# Trust decays with each hop from the seeds to limit semantic drift.
_DAMPING = 0.95


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike("^0*+(1?[0-9]?[0-9]?|2[0-4][0-9]|25[0-5])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching time linear and avoid
# stack overflows on very long runs.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
)

# Candidate identifiers: six or more grouped digits, or a token of six or more characters with a marker character.
_MARKER_CHARACTERS = "[0-9@_]"
_GROUPED_DIGITS = r"[+(]?[0-9](?:[\x20().-]{0,2}+[0-9]){5,24}+(?![\p{L}0-9@_])"
_TOKEN_CHARACTER = r"(?:[\p{L}0-9@_]|[./+-](?=[\p{L}0-9]))"
_MARKED_TOKEN = rf"(?=[\p{{L}}./+-]{{0,64}}+{_MARKER_CHARACTERS})[\p{{L}}0-9@]{_TOKEN_CHARACTER}{{5,}}+"
_CANDIDATE_RULE = Rule(
    IDENTIFIER, rf"(?<![\p{{L}}0-9@_])(?:{_GROUPED_DIGITS}|{_MARKED_TOKEN})"
)


@dataclass(frozen=True)
class PersonalDataResult:
    """The detected ``spans`` by ``doc_id``, and the accepted context ``patterns``."""

    spans: DataFrame
    patterns: DataFrame


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    iterations: int = 3,
    min_support: int = 3,
    min_confidence: float = 0.6,
) -> PersonalDataResult:
    """Detect personal data in the full text of each document.

    ``seeds`` may supply additional known identifiers in a ``value`` column. A pattern is the two or three tokens before
    a value, or one token on each side. Its confidence is the mean trust of its distinct values, smoothed by adding one
    untrusted value. A pattern is accepted if it reaches ``min_confidence`` and has at least ``min_support`` trusted
    values. Accepted patterns propagate their confidence to their values, which are then reported wherever they occur.
    Each iteration runs one propagation step.

    ``spans`` has one row per input row, with its ``doc_id`` and ``spans``. Rule matches come first, in ``RULES`` order
    and then by start, followed by ``identifier`` spans. Null or empty texts have no spans. Duplicate rows and null ids
    pass through, and duplicate texts add no support. Other columns are ignored, and empty input produces empty results.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    # Assign row ids after materializing so that they are stable across task retries.
    scanned_df = materialize(
        documents.select("doc_id", _extract_mentions().alias("mentions"))
    ).withColumn("row_number", F.monotonically_increasing_id())
    mentions = scanned_df.select("row_number", F.inline("mentions"))
    is_candidate = F.col("kind") == IDENTIFIER
    edges = materialize(
        mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    )
    seed_values = mentions.filter(~is_candidate).select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select(F.lower("value")))
    trust_scores = seed_scores = materialize(
        seed_values.distinct().withColumn("trust", F.lit(1.0))
    )
    for _ in range(iterations):
        patterns = materialize(
            edges.join(trust_scores, "value", "left")
            .groupBy("pattern")
            .agg(
                F.count("trust").alias("support"),
                (_exact_sum("trust") / (F.count("*") + 1)).alias("confidence"),
            )
            .filter(
                (F.col("support") >= min_support)
                & (F.col("confidence") >= min_confidence)
            )
        )
        propagated_scores = edges.join(patterns, "pattern").select(
            "value", (_DAMPING * F.col("confidence")).alias("trust")
        )
        trust_scores = materialize(
            seed_scores.union(propagated_scores)
            .groupBy("value")
            .agg(F.max("trust").alias("trust"))
        )

    discovered_df = (
        mentions.filter(is_candidate)
        .join(trust_scores, "value", "left_semi")
        .groupBy("row_number")
        .agg(
            sort_by_start(F.collect_list(F.struct("kind", "start", "end"))).alias(
                "discovered"
            )
        )
    )
    rule_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"] != IDENTIFIER), span_of
    )
    spans = F.concat(rule_spans, F.coalesce("discovered", F.array().cast(SPANS_TYPE)))
    return PersonalDataResult(
        scanned_df.join(discovered_df, "row_number", "left").select(
            "doc_id", spans.alias("spans")
        ),
        patterns,
    )


def _exact_sum(column: str) -> Column:
    """Sum as decimals so that the result is independent of row order and reruns accept the same patterns."""
    return F.sum(F.col(column).cast("decimal(20,9)")).cast("double")


def _extract_mentions() -> Column:
    """Extract the seeds and candidates from a text, each with its lowercased value and context patterns."""

    def to_mention(match: Column) -> Column:
        return (
            span_of(match)
            .withField("value", F.lower(match["value"]))
            .withField("patterns", _context_patterns(match))
        )

    def find_matches(text: Column) -> Column:
        return evaluate_once(
            find_all(text, RULES),
            lambda rule_matches: F.concat(
                rule_matches,
                filter_uncovered_spans(
                    _CANDIDATE_RULE.find(text), rule_matches, IDENTIFIER
                ),
            ),
        )

    # Every mention contains a marker character, so this one regex search rules out most texts.
    prefiltered_text = F.when(
        text_or_empty().rlike(_MARKER_CHARACTERS), F.col("text")
    ).otherwise("")
    return F.transform(evaluate_once(prefiltered_text, find_matches), to_mention)


def _context_patterns(match: Column) -> Column:
    """Return the context patterns around a match, with an underscore as its placeholder."""

    def tokenize(context: Column) -> Column:
        return F.regexp_extract_all(F.lower(context), F.lit(r"\p{L}+|[^\p{L}\s]+"), 0)

    def build_patterns(preceding_tokens: Column) -> Column:
        prev3, prev2, prev1 = (
            F.try_element_at(preceding_tokens, F.lit(-distance))
            for distance in (3, 2, 1)
        )
        next_token = F.get(
            tokenize(F.left(match["after"], F.lit(_CONTEXT_CHARACTERS))), 0
        )
        space, placeholder = F.lit(" "), F.lit(" _")
        return F.array_compact(
            F.array(
                F.concat(prev2, space, prev1, placeholder),
                F.concat(prev3, space, prev2, space, prev1, placeholder),
                F.concat(prev1, placeholder, space, next_token),
            )
        )

    return evaluate_once(
        tokenize(F.right(match["before"], F.lit(_CONTEXT_CHARACTERS))), build_patterns
    )
