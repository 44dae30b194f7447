"""Test known secret patterns against Python regexes, and the Markov models on held-out strings.

All credentials in this module are synthetic.
"""

import math
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from adstitch.llm.secret_scan import (
    scan_secrets,
    train_randomness_model,
    build_weakly_labelled_samples,
)
from tests.llm.support import (
    documents,
    generate_words,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def random_string(pick: random.Random) -> str:
    alphabet = pick.choice(
        [string.ascii_letters + string.digits, string.ascii_uppercase + string.digits]
    )
    return "".join(pick.choices(alphabet, k=pick.randrange(20, 45)))


def identifier(pick: random.Random) -> str:
    words = generate_words(pick, pick.randrange(4, 7))
    return pick.choice(
        [
            "_".join(words),
            "_".join(words).upper(),
            "".join(map(str.title, words)),
            "/".join(words),
        ]
    )


def make_samples_df(spark, rows):
    return spark.createDataFrame(rows, "token string, is_random boolean")


def collect_secrets(spark, model, texts) -> list[list[tuple]]:
    scanned_rows = (
        scan_secrets(documents(spark, enumerate(texts)), model)
        .select("doc_id", "secrets")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in sorted(scanned_rows)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (generate(rng), generate is random_string)
        for generate in (random_string, identifier)
        for _ in range(500)
    ]
    return train_randomness_model(
        make_samples_df(
            spark, [*rows, (None, True), ("", False), ("é!", False), ("a", None)]
        )
    )


def test_known_secret_patterns_match_python_regexes(spark):
    rng = random.Random(2)
    parts = [
        "password",
        "Secret",
        "API_key",
        "toKen",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "AKIA",
        "ABCDEF12",
        "x",
    ]
    texts = [
        "".join(rng.choices([*parts, *["0123456789abcdef"] * 4, "=", "="], k=40))
        for _ in range(400)
    ]
    texts += [
        "token: secret : abcdefghij",
        "AKIA" + "A" * 11,
        "AKIA" + "A" * 12,
        "f" * 31,
        "f" * 32,
        "passwd=1234567",
    ]

    def find_expected_spans(text: str) -> list[tuple]:
        matches = [
            (match.start(), pattern_index, kind, match.end())
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_PATTERNS
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        return [(kind, start, end) for start, _, kind, end in sorted(matches)]

    assert {kind for text in texts for kind, _, _ in find_expected_spans(text)} == {
        "assign",
        "access",
        "hex",
    }
    assert collect_secrets(
        spark, train_randomness_model(make_samples_df(spark, [])), texts
    ) == list(map(find_expected_spans, texts))


def test_flags_held_out_random_strings_but_not_identifiers(spark, model):
    rng = random.Random(3)
    keys, names = (
        [generate(rng) for _ in range(200)] for generate in (random_string, identifier)
    )
    detected_spans = collect_secrets(
        spark, model, [f"é {key} {name}." for key, name in zip(keys, names)]
    )
    assert (
        sum(
            spans == [("random", 2, 2 + len(key))]
            for key, spans in zip(keys, detected_spans)
        )
        >= 196
    )


def test_log_likelihood_ratio_matches_smoothed_probabilities(spark):
    tiny_model = train_randomness_model(
        make_samples_df(spark, [("aa", False), ("aa", False), ("ab", True)])
    )
    ordinary_likelihood = (1 + 67 * 3 / 69) / 68 * (0 + 67 * 1 / 69) / 68
    random_transition_prob = 0.5 * (1 + 67 * 2 / 69) / 68 + 0.5 / 67
    ratio = (
        spark.range(1).select(tiny_model.log_likelihood_ratio(F.lit("ab"))).first()[0]
    )
    assert ratio == pytest.approx(
        math.log(random_transition_prob**2 / ordinary_likelihood), abs=1e-3
    )


def test_builds_weakly_labelled_samples_from_corpus(spark):
    docs_df = documents(
        spark, [(1, f"short ordinary_name AKIA{'Z7' * 8} q8Xz0PLm3kT9"), (2, None)]
    )
    assert_same_rows(
        build_weakly_labelled_samples(docs_df),
        [("ordinary_name", False), (f"AKIA{'Z7' * 8}", True)],
    )


def test_reports_known_secrets_once_and_scans_long_texts_fully(spark, model):
    key = random_string(random.Random(4))
    filler = "anbe " * 200_000
    spans = collect_secrets(spark, model, [f"token={key}", filler + key, key * 3000])
    end = len(filler) + len(key)
    assert spans == [
        [("assign", 0, 6 + len(key))],
        [("random", len(filler), end)],
        [("random", 0, 3000 * len(key))],
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, None), (1, ""), (1, "")]), "known", "secrets"
    )
    scanned_df = scan_secrets(docs_df, model)
    assert_same_rows(
        scanned_df,
        [(None, None, "known", []), (1, "", "known", []), (1, "", "known", [])],
    )
    assert (
        not uses_python_udf(scanned_df)
        and scan_secrets(docs_df.limit(0), model).count() == 0
    )
