"""Detect credentials in text using only DataFrame functions.

Rules match secrets with a known format. Other long tokens are scored by two character-level Markov models, one for
random strings and one for ordinary identifiers, and are reported if they are much more likely under the first.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.llm.rows import text_or_empty
from lagcast.llm.spans import (
    Rule,
    sort_by_start,
    find_all,
    evaluate_once,
    span_of,
    filter_uncovered_spans,
)

RANDOM = "random"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)

# Token characters grouped by class. The space is the start-of-token symbol.
_CHARACTER_CLASSES = (
    " ",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = r"[\w+/-]"
# Interpolation weight of the class-level transition estimate, so that unseen words are not classified as random.
_CLASS_SHARE = 0.3


@dataclass(frozen=True)
class SecretModel:
    """Log ratios of transition probabilities, random strings over identifiers, for each character bigram."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio of ``token``, in nats, under the random-string vs. identifier model."""
        return evaluate_once(
            F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>"),
            lambda lookup: F.aggregate(
                _transition_indices(token),
                F.lit(0.0),
                lambda acc, index: acc + lookup[index],
            ),
        )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Fit both Markov models to rows of ``token`` and boolean ``is_secret``.

    Rows with a null are ignored, and duplicate rows are each counted. If either class has no samples, all log ratios
    are zero and the model detects nothing. Only bigram counts, at most 2 x 67 x 67, are collected to the driver.
    """
    counts = {True: Counter(), False: Counter()}
    bigrams = samples.filter(F.col("is_secret").isNotNull()).select(
        "is_secret", F.explode(_transition_indices(F.col("token")))
    )
    for is_secret, bigram_index, count in (
        bigrams.groupBy(*bigrams.columns).count().collect()
    ):
        prev_code, next_code = divmod(bigram_index, len(_ALPHABET))
        counts[is_secret][_ALPHABET[prev_code], _ALPHABET[next_code]] = count
    if not all(counts.values()):
        return SecretModel((0.0,) * len(_ALPHABET) ** 2)
    probabilities = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return SecretModel(
        tuple(
            round(math.log(p_random / p_identifier), 4)
            for p_random, p_identifier in probabilities
        )
    )


def samples_from_corpus(
    documents: DataFrame, max_documents: int = 2000, max_word_pairs: int = 20_000
) -> DataFrame:
    """Generate synthetic labelled samples from at most ``max_word_pairs`` word pairs in an unlabelled corpus.

    Each pair yields identifiers in common naming conventions, and its hash yields keys in common encodings. The pairs
    come from about ``max_documents`` documents. Documents and pairs are sampled by hash, so the result is deterministic.
    """
    sample_modulus = max(1, math.ceil(documents.count() / max_documents))
    word_pairs = (
        documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0)
        .select(
            F.explode(
                F.regexp_extract_all(
                    "text", F.lit("[A-Za-z]{3,40}+ [A-Za-z]{3,40}+"), 0
                )
            ).alias("pair")
        )
        .distinct()
        .orderBy(F.xxhash64("pair"), "pair")
        .limit(max_word_pairs)
    )
    words = F.lower("pair")
    digest = F.sha2("pair", 256)
    camel_case = F.replace(F.initcap(words), F.lit(" "))
    identifiers = [
        *(F.translate(words, " ", separator) for separator in "_-/"),
        F.upper(F.translate(words, " ", "_")),
        camel_case,
        F.concat(camel_case, F.pmod(F.xxhash64("pair"), F.lit(3000))),
    ]
    base64 = F.base64(F.unhex(digest))
    base36 = F.conv(F.substring(digest, 1, 15), 16, 36)
    keys = [
        F.substring(digest, 1, 16),
        base64,
        F.translate(base64, "+/", "-_"),
        base36,
        F.lower(base36),
    ]
    labelled_samples = [
        F.struct(token.alias("token"), F.lit(is_secret).alias("is_secret"))
        for is_secret, tokens in ((False, identifiers), (True, keys))
        for token in tokens
    ]
    return word_pairs.select(F.inline(F.array(*labelled_samples)))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Add ``spans``, the secrets detected in each text, sorted by start and then in ``RULES`` order.

    A token is reported as ``random`` if it has at least ``min_length`` characters, contains a letter, has a
    log-likelihood ratio of at least ``min_log_ratio``, and is not already covered by a rule's span. An ``assign`` span
    includes the variable name.

    Each row is scanned in full and independently, without a shuffle, so duplicate rows and null ids pass through and
    empty input produces empty output. Null or empty texts have no spans. An existing ``spans`` column is replaced.
    """

    def is_likely_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (
            model.log_likelihood_ratio(token) >= min_log_ratio
        )

    text = text_or_empty()
    random_token_rule = Rule(
        RANDOM,
        f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_length},}}={{0,2}}",
        is_likely_random,
    )
    matches = evaluate_once(
        find_all(text, RULES),
        lambda rule_matches: F.concat(
            rule_matches,
            filter_uncovered_spans(random_token_rule.find(text), rule_matches, RANDOM),
        ),
    )
    return documents.withColumn("spans", sort_by_start(F.transform(matches, span_of)))


def _transition_indices(token: Column) -> Column:
    """Return the index of each character bigram, including the start transition. Non-token characters are skipped."""
    characters = F.regexp_extract_all(token, F.lit(_TOKEN_CHARACTER), 0)
    codes = F.transform(
        characters, lambda character: F.position(character, F.lit(_ALPHABET)) - 1
    )
    return evaluate_once(
        codes,
        lambda all_codes: F.transform(
            all_codes,
            lambda code, i: F.coalesce(F.get(all_codes, i - 1), F.lit(0))
            * len(_ALPHABET)
            + code,
        ),
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Estimate character transition probabilities, interpolated with class-level transition probabilities."""
    probabilities = []
    for prev_class in _CHARACTER_CLASSES:
        class_counts = [
            1
            + sum(
                counts[prev_char, next_char]
                for prev_char in prev_class
                for next_char in next_class
            )
            for next_class in _CHARACTER_CLASSES
        ]
        priors = [
            count / sum(class_counts) / len(next_class)
            for count, next_class in zip(class_counts, _CHARACTER_CLASSES)
            for _ in next_class
        ]
        for prev_char in prev_class:
            total_count = sum(counts[prev_char, next_char] for next_char in _ALPHABET)
            probabilities += [
                _CLASS_SHARE * prior
                + (1 - _CLASS_SHARE)
                * (counts[prev_char, next_char] + prior)
                / (total_count + 1)
                for next_char, prior in zip(_ALPHABET, priors)
            ]
    return probabilities
