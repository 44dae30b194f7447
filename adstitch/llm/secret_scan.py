"""Detect credentials in text using only DataFrame operations.

Regular expressions match secrets with a known format. Other secrets are detected with two character-level
Markov models, one of random strings and one of ordinary words and identifiers: a long token is reported if it
is far more likely under the first. The models are estimated from labelled samples. They have a fixed size
and are embedded in the query plan as a literal, so scanning is one pass without a join or a shuffle.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.llm.expressions import characters, let, matches
from adstitch.llm.joins import unique_column_name


class SecretPattern(NamedTuple):
    """A known secret format. A match is valid if its capture `group` has at least `min_length` characters."""

    pattern: str
    group: int
    min_length: int


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": SecretPattern(r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"

ALPHABET = string.ascii_letters + string.digits + "+/_-"
# State 0 is the start of a token, followed by one state per character of the alphabet.
_NUM_STATES = len(ALPHABET) + 1
_SAMPLE_LENGTH = 10
# Weight of the uniform component in the random-string model, since samples cover only a few key alphabets.
_UNIFORM_WEIGHT = 0.5


class RandomnessModel(NamedTuple):
    """The log-likelihood ratio (random vs. ordinary) of each state transition."""

    log_ratios: list[float]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in nats: positive if it looks random, negative if ordinary."""
        lookup = F.from_json(
            F.lit(str([round(ratio, 4) for ratio in self.log_ratios])), "array<double>"
        )
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + F.get(lookup, transition),
        )


def _token_pattern(min_length: int) -> str:
    return f"[{re.escape(ALPHABET)}]{{{min_length},}}"


def _encode_transitions(token: Column) -> Column:
    """Encode each state transition of a token as an integer. Characters outside `ALPHABET` reset to the start state."""

    def to_transition_ids(states: Column) -> Column:
        prev_states = F.slice(F.array_prepend(states, 0), 1, F.size(states))
        return F.zip_with(
            prev_states,
            states,
            lambda state, next_state: state * _NUM_STATES + next_state,
        )

    return let(
        F.transform(
            characters(token), lambda character: F.instr(F.lit(ALPHABET), character)
        ),
        to_transition_ids,
    )


def build_weakly_labelled_samples(documents: DataFrame) -> DataFrame:
    """Extract weakly labelled samples (`token`, `is_random`) from every `text` of an unlabelled corpus.

    Access keys and long hexadecimal numbers are labelled random. Long tokens made of words, in lower,
    upper, camel or snake case, are labelled ordinary.
    """
    tokens = documents.select(
        F.explode(matches(F.col("text"), _token_pattern(_SAMPLE_LENGTH))).alias("token")
    )
    is_random = F.col("token").rlike(
        f"^(?:{SECRET_PATTERNS['access'].pattern}|{SECRET_PATTERNS['hex'].pattern})$"
    )
    is_ordinary = ~F.col("token").rlike(r"\d[A-Za-z]|\+|[a-z][A-Z].?[A-Z]")
    return tokens.filter(is_random | is_ordinary).withColumn("is_random", is_random)


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models from the transition counts of all `samples` (`token`, `is_random`).

    Samples are deduplicated, and rows with a null are dropped. Without random samples the random-string
    model is uniform. Without ordinary samples all log ratios are zero, so no token is reported as random.
    """
    tokens = (
        samples.select("token", "is_random")
        .dropna()
        .filter(F.length("token") > 0)
        .distinct()
    )
    transitions = tokens.select(
        "is_random", F.explode(_encode_transitions(F.col("token"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] = count
    if not counts[False]:
        return RandomnessModel([0.0] * _NUM_STATES**2)
    random_probs = [
        (1 - _UNIFORM_WEIGHT) * p + _UNIFORM_WEIGHT / _NUM_STATES
        for p in _transition_probabilities(counts[True])
    ]
    return RandomnessModel(
        [
            math.log(p / q)
            for p, q in zip(random_probs, _transition_probabilities(counts[False]))
        ]
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return P(next state | state) for each transition, smoothed towards the next state's overall frequency."""
    outgoing, incoming = Counter(), Counter()
    for transition, count in counts.items():
        outgoing[transition // _NUM_STATES] += count
        incoming[transition % _NUM_STATES] += count
    priors = [
        (incoming[state] + 1) / (counts.total() + _NUM_STATES)
        for state in range(_NUM_STATES)
    ]
    return [
        (counts[state * _NUM_STATES + next_state] + _NUM_STATES * priors[next_state])
        / (outgoing[state] + _NUM_STATES)
        for state in range(_NUM_STATES)
        for next_state in range(_NUM_STATES)
    ]


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    min_ratio: float = 1.0,
) -> DataFrame:
    """Scan each full `text` and add a `secrets` array of (`kind`, `start`, `end`) spans.

    Offsets are zero-based, end-exclusive and measured in code points. Each kind in `SECRET_PATTERNS` reports
    its leftmost non-overlapping matches. The kind `random` reports tokens of at least `min_length` characters
    that overlap none of those matches and have a log-likelihood ratio of at least `min_ratio` per character.
    Spans are sorted by start, then by kind in `SECRET_PATTERNS` order.

    Null or empty text yields an empty array. All rows and columns are preserved, except that an existing
    `secrets` column is overwritten.
    """
    text = F.coalesce("text", F.lit(""))
    known_column = unique_column_name(documents, "known")

    def make_length_check(rule: SecretPattern) -> Callable[[Column], Column]:
        return (
            lambda match: F.length(F.regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_length
        )

    def looks_random(token: Column) -> Column:
        return model.log_likelihood_ratio(token) >= min_ratio * F.length(token)

    def has_no_overlap(span: Column) -> Column:
        return ~F.exists(
            known_column,
            lambda other: (other["start"] < span["end"])
            & (span["start"] < other["end"]),
        )

    def resolve_kind_name(span: Column) -> Column:
        kind = F.get(F.lit([*SECRET_PATTERNS, RANDOM_KIND]), span["kind"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    pattern_spans = [
        _find_match_spans(text, rule.pattern, kind, make_length_check(rule))
        for kind, rule in enumerate(SECRET_PATTERNS.values())
    ]
    random_spans = F.filter(
        _find_match_spans(
            text, _token_pattern(min_length), len(SECRET_PATTERNS), looks_random
        ),
        has_no_overlap,
    )
    secrets = F.transform(
        F.sort_array(F.concat(known_column, random_spans)), resolve_kind_name
    )
    return (
        documents.withColumn(known_column, F.concat(*pattern_spans))
        .withColumn("secrets", secrets)
        .drop(known_column)
    )


def _find_match_spans(
    text: Column, pattern: str, kind: int, predicate: Callable[[Column], Column]
) -> Column:
    """Return (`start`, `kind`, `end`) for each match that satisfies `predicate`.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def accumulate_span(acc: Column, part: Column) -> Column:
        start = acc["end"] + part["gap"]
        end = start + F.length(part["match"])
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")
        )
        spans = F.when(
            predicate(part["match"]), F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    def build_spans(all_matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(all_matches))
        parts = F.zip_with(
            gaps,
            all_matches,
            lambda gap, match: F.struct(
                F.length(gap).alias("gap"), match.alias("match")
            ),
        )
        result = F.aggregate(
            parts,
            F.struct(F.lit(0).alias("end"), empty_spans.alias("spans")),
            accumulate_span,
        )
        return F.when(F.exists(all_matches, predicate), result["spans"]).otherwise(
            empty_spans
        )

    empty_spans = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return let(matches(text, pattern), build_spans)
