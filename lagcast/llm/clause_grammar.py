"""A weighted finite-state grammar for scoring abusive clauses.

Five transducers process a clause as a sequence of word classes, each feeding its output to the next: insults and
threats become matches, a target boosts the clause's weight, and negation and reported speech downweight the matches
in their scope. They are composed into a single transducer. A clause's score is the sum of its match weights.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

SYMBOLS = range(13)
(
    OTHER,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    OPEN_QUOTE,
    CLOSE_QUOTE,
    PAUSE,
    END,
    MATCH,
    THREAT,
) = SYMBOLS

# English lexicon for the closed word classes. Insults are an open class and are learned from data.
CLASS_WORDS = {
    VIOLENCE: "attack beat burn choke destroy hang harm hurt kill murder punch shoot slap stab strangle",
    INTENT: "going gonna i'd i'll ll must shall should wanna want we'll will",
    TARGET: "he's her him she she's them they they're u ya you you're your yourself yourselves",
    NEGATION: "ain't aren't can't cannot didn't doesn't don't hardly isn't neither never nobody nor not wasn't weren't "
    "won't wouldn't",
    REPORT: "according alleged called calls claimed claims quoted reported said says shouted told tweeted wrote",
    OPEN_QUOTE: "“ «",
    CLOSE_QUOTE: '” » "',
    PAUSE: ",",
    END: ". ! ? ; \n but",
}

Step = Callable[[Hashable, int], tuple[Hashable, int, float]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer: ``step`` maps a state and a symbol to the next state, output and weight."""

    start: Hashable
    step: Step
    final: Callable[[Hashable], float] = lambda _: 1.0

    def then(self, other: Transducer) -> Transducer:
        """Compose with ``other``, which consumes this transducer's output. Their weights are multiplied."""

        def step(state: Hashable, symbol: int) -> tuple[Hashable, int, float]:
            first_state, first_output, first_weight = self.step(state[0], symbol)
            second_state, output, second_weight = other.step(state[1], first_output)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer(
            (self.start, other.start),
            step,
            lambda state: self.final(state[0]) * other.final(state[1]),
        )


def insults(consecutive_weight: float = 1.25) -> Transducer:
    """Build a transducer that rewrites insults as matches, boosting those that directly follow another insult."""

    def step(after_insult: bool, symbol: int):
        if symbol == INSULT:
            return True, MATCH, consecutive_weight if after_insult else 1.0
        return False, symbol, 1.0

    return Transducer(False, step)


def build_threat_transducer(
    intent_weight: float = 2.0, base_weight: float = 1.0, window_size: int = 3
) -> Transducer:
    """Build a transducer that rewrites the target of a violent verb as a threat, boosted after an intent word."""

    def step(state: tuple[int, float], symbol: int):
        intent_remaining, pending_weight = state
        if symbol == TARGET and pending_weight:
            return (0, 0.0), THREAT, pending_weight
        if symbol == VIOLENCE:
            return (0, intent_weight if intent_remaining else base_weight), symbol, 1.0
        return (
            (window_size if symbol == INTENT else max(intent_remaining - 1, 0), 0.0),
            symbol,
            1.0,
        )

    return Transducer((0, 0.0), step)


def build_target_transducer(target_weight: float = 1.5) -> Transducer:
    """Build a transducer that boosts clauses containing a target in any position, and rewrites threats as matches."""

    def step(has_target: bool, symbol: int):
        return (
            has_target or symbol in (TARGET, THREAT),
            MATCH if symbol == THREAT else symbol,
            1.0,
        )

    return Transducer(
        False, step, lambda has_target: target_weight if has_target else 1.0
    )


def build_negation_transducer(
    negated_weight: float = 0.1, window_size: int = 5
) -> Transducer:
    """Build a transducer that downweights matches in the ``window_size`` tokens after a negation, up to a comma."""

    def step(tokens_remaining: int, symbol: int):
        next_state = {NEGATION: window_size, PAUSE: 0}.get(
            symbol, max(tokens_remaining - 1, 0)
        )
        return (
            next_state,
            symbol,
            negated_weight if symbol == MATCH and tokens_remaining else 1.0,
        )

    return Transducer(0, step)


def build_reported_speech_transducer(reported_weight: float = 0.2) -> Transducer:
    """Build a transducer that downweights matches inside quotation marks or after a reporting verb."""

    def step(in_scope: bool, symbol: int):
        next_state = symbol in (REPORT, OPEN_QUOTE) or (
            in_scope and symbol != CLOSE_QUOTE
        )
        return (
            next_state,
            symbol,
            reported_weight if symbol == MATCH and in_scope else 1.0,
        )

    return Transducer(False, step)


class ClauseGrammar:
    """A composition of transducers, compiled into a transition table over its reachable states."""

    def __init__(self, transducers: Iterable[Transducer] | None = None):
        composed = reduce(
            Transducer.then,
            transducers
            or (
                insults(),
                build_threat_transducer(),
                build_target_transducer(),
                build_negation_transducer(),
                build_reported_speech_transducer(),
            ),
        )
        states, self._arcs = [composed.start], []
        for state in states:
            arcs = []
            for symbol in SYMBOLS:
                next_state, output, weight = composed.step(state, symbol)
                if next_state not in states:
                    states.append(next_state)
                arcs.append(
                    (states.index(next_state), weight if output == MATCH else 0.0)
                )
            self._arcs.append(arcs)
        self._finals = [composed.final(state) for state in states]

    def score(self, clause: Iterable[tuple[int, float]]) -> float:
        """Score a clause given as one (word class, strength) pair per token."""
        state, total = 0, 0.0
        for symbol, strength in clause:
            state, weight = self._arcs[state][symbol]
            total += weight * strength
        return total * self._finals[state]
