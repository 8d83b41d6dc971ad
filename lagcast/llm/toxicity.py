"""Clause-based toxicity scoring for documents.

Training learns two things from the labels: a lexicon of insulting words and stems, in any language, and a mapping from
a document's clause scores to a probability. The clauses themselves are scored by the grammar in ``clause_grammar``.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagcast.llm.clause_grammar import (
    CLASS_WORDS,
    END,
    INSULT,
    OTHER,
    VIOLENCE,
    ClauseGrammar,
)
from lagcast.llm.rows import struct_to_row, text_or_empty, row_to_struct
from lagcast.session import materialize

# Common English insults that seed the lexicon before training.
SEED_INSULTS = frozenset(
    "asshole bastard bitch cretin dumb dumbass idiot idiotic idiots imbecile jerk loser losers moron morons pathetic "
    "scum scumbag stupid worthless".split()
)

_TOKEN = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;,\n“”«»"]""")
_OPENING_QUOTE = re.compile(r'"(?=\w)')
_STEM_LENGTHS = range(4, 9)
# Prior pseudo-counts: clean texts for every term, plus toxic texts for seed terms.
_PRIOR_CLEAN, _PRIOR_TOXIC = 2.0, 6.0
_SEED_STRENGTH = _PRIOR_TOXIC / (_PRIOR_TOXIC + _PRIOR_CLEAN)
_MIN_TOXIC_TEXTS, _MIN_STRENGTH = 2, 0.03
_TEXT_BATCH_SIZE = 1000
_EVIDENCE_SCHEMA = "n_tokens long, n_clauses long, weight double, worst double"


@dataclass(frozen=True)
class ToxicityModel:
    """The strength of each insulting word or ``stem*``, the clause grammar and the logistic regression coefficients."""

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS, _SEED_STRENGTH)
    )
    grammar: ClauseGrammar = field(default_factory=ClauseGrammar)
    coefficients: Sequence[float] = (-4.0, 2.0, 2.5)

    def evidence(self, text: Column) -> Column:
        """Return a struct of token and matched clause counts, and total (``weight``) and max (``worst``) scores."""

        @F.arrow_udf(_EVIDENCE_SCHEMA)
        def extract_evidence(texts: pa.Array) -> pa.Array:
            scanner = _ClauseScanner(self)
            return pa.array([scanner(text.as_py()) for text in texts])

        # Mark as nondeterministic to block predicate pushdown on the score, which would run the UDF twice per text.
        return extract_evidence.asNondeterministic()(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` from 0 to 1, ``n_toxic_clauses`` and ``worst_clause``, the highest clause score.

    Scoring uses only the text, without truncation or a shuffle. A null or empty text has no clauses and gets the lowest
    score. Null ids and duplicate rows are preserved, existing columns with the output names are overwritten, and empty
    input produces empty output.
    """
    evidence_df = documents.select(
        row_to_struct(), model.evidence(text_or_empty()).alias("evidence")
    )
    log_odds = sum(
        weight * feature
        for weight, feature in zip(
            model.coefficients, _build_features(F.col("evidence"))
        )
    )
    return struct_to_row(
        evidence_df,
        score=1 / (1 + F.exp(-log_odds)),
        n_toxic_clauses="evidence.n_clauses",
        worst_clause="evidence.worst",
    )


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    max_terms: int = 5000,
) -> ToxicityModel:
    """Train on at most ``max_labelled`` documents whose ``toxic`` label is 0 or 1, sampled by a hash of the id.

    Words and stems are counted by label in Spark to select the ``max_terms`` most discriminative candidates. Labels
    are deduplicated by keeping the highest per id, and null labels and ids are ignored. Duplicate texts count once.
    Returns the untrained model unless both classes are present.
    """
    sampled_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    examples = materialize(
        documents.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    bytes_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    if len(bytes_by_label) < 2:
        return ToxicityModel()
    terms = sorted(
        SEED_INSULTS
        | _select_discriminative_terms(
            examples, bytes_by_label[True] / sum(bytes_by_label.values()), max_terms
        )
    )
    model = ToxicityModel(_fit_term_strengths(examples, terms))
    evidence_df = examples.select(
        "toxic", model.evidence(F.col("text")).alias("evidence")
    )
    training_data = np.array(
        sorted(
            evidence_df.select(
                F.col("toxic").cast("double"), *_build_features(F.col("evidence"))
            ).collect()
        )
    )
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            training_data[:, 1:], training_data[:, 0], np.array(model.coefficients)
        ),
    )


class _ClauseScanner:
    """Scores a text's clauses with the grammar. Clauses with no insult or violence term cannot match and are skipped."""

    def __init__(self, model: ToxicityModel):
        symbol_by_word = {
            word: symbol
            for symbol, words in CLASS_WORDS.items()
            for word in words.split(" ")
        }
        insult_prefixes = {term[: _STEM_LENGTHS[0]] for term in model.insults}

        @lru_cache(1 << 17)
        def classify_word(word: str) -> tuple[int, float]:
            if word in symbol_by_word:
                return symbol_by_word[word], 1.0
            if word[: _STEM_LENGTHS[0]] in insult_prefixes:
                if strength := 1 - math.prod(
                    1 - model.insults.get(term, 0.0) for term in _expand_to_terms(word)
                ):
                    return INSULT, strength
            return OTHER, 0.0

        self._grammar = model.grammar
        self._look_up = classify_word

    def __call__(self, text: str) -> dict[str, float]:
        tagged_tokens = list(map(self._look_up, _tokenize(text)))
        scores, start, has_trigger = [], 0, False
        for i, (symbol, _) in enumerate(chain(tagged_tokens, [(END, 0.0)])):
            if symbol == END:
                if has_trigger and (
                    score := self._grammar.score(tagged_tokens[start:i])
                ):
                    scores.append(score)
                start, has_trigger = i + 1, False
            elif symbol:
                has_trigger = has_trigger or symbol in (INSULT, VIOLENCE)
        total_score = math.fsum(scores)
        max_score = max(scores, default=0.0)
        return {
            "n_tokens": len(tagged_tokens),
            "n_clauses": len(scores),
            "weight": total_score,
            "worst": max_score,
        }


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(_OPENING_QUOTE.sub("“", text.lower().replace("’", "'")))


def _expand_to_terms(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _build_features(evidence: Column) -> list[Column]:
    """Return the intercept and the log-scaled total score and score per 100 tokens, smoothed for short texts."""
    return [
        F.lit(1.0),
        F.log1p(evidence["weight"]),
        F.log1p(100 * evidence["weight"] / (evidence["n_tokens"] + 30)),
    ]


def _select_discriminative_terms(
    examples: DataFrame, toxic_share: float, max_terms: int
) -> set[str]:
    """Select the terms most associated with toxic texts, using the ``toxic_share`` of all text as the base rate."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expand_cached = lru_cache(1 << 16)(_expand_to_terms)
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXT_BATCH_SIZE):
                counts_by_label = {True: Counter(), False: Counter()}
                for row in batch.slice(start, _TEXT_BATCH_SIZE).to_pylist():
                    counts_by_label[row["toxic"]].update(
                        set(
                            chain.from_iterable(
                                map(expand_cached, set(_tokenize(row["text"])))
                            )
                        )
                    )
                for is_toxic, counts in counts_by_label.items():
                    if counts:
                        terms, frequencies = zip(*counts.items())
                        yield pa.record_batch(
                            {
                                "term": terms,
                                "toxic": [is_toxic] * len(terms),
                                "n": frequencies,
                            }
                        )

    n_toxic = F.col("n_toxic")
    n_clean = F.col("n_clean")
    precision = n_toxic / (n_toxic + n_clean)
    log_likelihood_ratio = n_toxic * F.log(
        precision / toxic_share
    ) + n_clean * F.zeroifnull(F.log((1 - precision) / (1 - toxic_share)))
    ranked_terms = (
        examples.mapInArrow(count_doc_frequencies, "term string, toxic boolean, n long")
        .groupBy("term")
        .agg(
            F.expr("sum(if(toxic, n, 0)) AS n_toxic"),
            F.expr("sum(if(toxic, 0, n)) AS n_clean"),
        )
        .filter(
            (n_toxic >= _MIN_TOXIC_TEXTS) & (precision >= (1 + 2 * toxic_share) / 3)
        )
        .orderBy(log_likelihood_ratio.desc(), "term")
    )
    return {row.term for row in ranked_terms.take(max_terms)}


def _fit_term_strengths(
    examples: DataFrame, terms: list[str], n_iterations: int = 40
) -> dict[str, float]:
    """Estimate the probability that each occurrence of a term makes a text toxic.

    Fits a noisy-OR model by expectation maximisation, so terms that only co-occur with real insults are explained away.
    """
    id_by_term = {term: i for i, term in enumerate(terms)}

    @F.arrow_udf("array<int>")
    def extract_term_ids(texts: pa.Array) -> pa.Array:
        get_term_ids = lru_cache(1 << 18)(
            lambda word: [
                id_by_term[term]
                for term in _expand_to_terms(word)
                if term in id_by_term
            ]
        )
        ids_per_text = [
            list(chain.from_iterable(map(get_term_ids, _tokenize(text.as_py()))))
            for text in texts
        ]
        return pa.array(ids_per_text, pa.list_(pa.int32()))

    term_frequencies = (
        examples.select(
            F.xxhash64("text").alias("text"),
            "toxic",
            F.explode_outer(extract_term_ids("text")).alias("term"),
        )
        .groupBy("text", "toxic", "term")
        .count()
        .toArrow()
        .drop_null()
        .sort_by([("text", "ascending"), ("term", "ascending")])
    )
    text_ids = np.unique(term_frequencies["text"].to_numpy(), return_inverse=True)[1]
    is_toxic, term_ids, counts = (
        term_frequencies[column].to_numpy() for column in ("toxic", "term", "count")
    )
    prior = np.array([_PRIOR_TOXIC * (term in SEED_INSULTS) for term in terms])
    trials = np.bincount(term_ids, counts, len(terms)) + prior + _PRIOR_CLEAN
    strengths = np.full(len(terms), 0.5)
    for _ in range(n_iterations):
        toxic_probs = -np.expm1(
            np.bincount(text_ids, counts * np.log1p(-strengths[term_ids])) - 0.01
        )
        strengths = (
            np.bincount(
                term_ids,
                is_toxic * counts * strengths[term_ids] / toxic_probs[text_ids],
                len(terms),
            )
            + prior
        ) / trials
    return {
        term: float(strength)
        for term, strength in zip(terms, strengths)
        if strength >= _MIN_STRENGTH
    }


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, l2_penalty: float = 0.5
) -> tuple[float, ...]:
    """Fit logistic regression by Newton's method, L2-regularised towards ``prior`` so separable data has an optimum."""
    weights = np.zeros_like(prior)
    for _ in range(50):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + l2_penalty * (weights - prior)
        )
    return tuple(weights.tolist())
