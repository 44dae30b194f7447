"""Test deobfuscation against an exhaustive search, and toxicity scoring on held-out documents."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from adstitch.llm import deobfuscation
from adstitch.llm.deobfuscation import deobfuscate, train_character_model
from adstitch.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import collect_tuples

# Synthetic test data: insults and their obfuscated variants.
OBFUSCATIONS = {
    "idiot": ["1d10t", "i d i o t", "idiooooot", "!d!ot", "i.d.i.o.t"],
    "moron": ["m0r0n", "m-o-r-o-n", "mooorooon", "m*ron"],
    "worthless": ["w0rthle$$", "wor7h1e55", "worthlessssss"],
}
# Synthetic variants with doubled letters and irregular separators.
IRREGULAR_OBFUSCATIONS = {
    "idiot": [
        "iddiot",
        "id iot",
        "i. d. i. o. t",
        "i.d-i.o-t",
        "i  d  i  o  t",
        "1. d. 1. 0. t",
        "i.d.i-o-t",
    ],
    "moron": ["morron", "mmoronn", "mo.ron", "mo r on", "m/o/r/o/n", "morr on"],
    "worthless": ["woorthless", "worth_less", "wor - thle - ss", "worthles s"],
}


def corpus(count: int, seed: int, insults: list[str]) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_words(rng, rng.randrange(20, 300))
        is_toxic = doc_id % 5 == 0
        for _ in range(is_toxic * max(2, len(words) // 50)):
            words.insert(rng.randrange(len(words)), f"{rng.choice(insults)},")
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


def train(spark, rows):
    training_df = spark.createDataFrame(
        rows, "doc_id long, text string, label int"
    ).coalesce(2)
    return train_toxicity_model(training_df, training_df.select("doc_id", "label"))


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (
            1000 + n,
            f"harmless words in a text that an idiot copied over and over {n}",
            1,
        )
        for n in range(30)
    ]
    return train(
        spark,
        [
            *corpus(400, 1, list(OBFUSCATIONS)),
            *near_duplicates,
            (None, None, None),
            (2000, None, 0),
        ],
    )


@pytest.mark.parametrize(
    "word, disguise",
    [
        (word, variant)
        for word, variants in OBFUSCATIONS.items()
        for variant in variants
    ],
)
def test_restores_obfuscated_word(model, word, disguise):
    assert model.characters.restore(pa.array([f"Ne {disguise}, te."])).to_pylist() == [
        f"Ne {word}, te."
    ]


@pytest.mark.parametrize(
    "word, disguise",
    [
        (word, variant)
        for word, variants in IRREGULAR_OBFUSCATIONS.items()
        for variant in variants
    ],
)
def test_irregular_obfuscation_is_restored_and_scores_as_plain_word(
    model, word, disguise
):
    texts = pa.array([f"Ne {disguise}, te.", f"Ne {word}, te."])
    assert model.characters.restore(texts).to_pylist() == [f"Ne {word}, te."] * 2
    obfuscated_score, plain_score = model.probabilities(texts)
    assert obfuscated_score == plain_score > 0.5


def test_merges_fragments_throughout_a_text_but_not_across_texts(model):
    texts = ["ne i. d-i. o.t " * 100, "id", "", "iot", "..."]
    assert model.characters.restore(pa.array(texts)).to_pylist() == [
        "ne idiot " * 100,
        *texts[1:],
    ]


def test_does_not_merge_plain_words_that_resemble_syllables(model):
    text = " ".join(generate_words(random.Random(7), 5000))
    assert model.characters.restore(pa.array([text])).to_pylist() == [text]


def test_does_not_merge_two_words_into_a_rarer_word(spark):
    char_model = train_character_model(
        documents(spark, [(1, "ne " * 20_000 + "worth less " * 20 + "worthless " * 10)])
    )
    assert char_model.restore(pa.array(["worth less", "wor thless"])).to_pylist() == [
        "worth less",
        "worthless",
    ]


def test_deobfuscation_preserves_common_words_and_rare_insults(spark):
    # Synthetic texts in which the insult is a common word with one letter doubled.
    plain_text = "but to " * 40 + "too good to be in to a book, into it"
    rows = [
        (n, f"{plain_text} " * 100 + " ".join(generate_words(random.Random(n), 200)), 0)
        for n in range(40)
    ]
    model = train(spark, [*rows, *((100 + n, f"{n} butt {n}", 1) for n in range(10))])
    assert model.characters.restore(pa.array([plain_text])).to_pylist() == [plain_text]
    assert (model.probabilities(pa.array(["butt", "but"])) > 0.5).tolist() == [
        True,
        False,
    ]


def test_preserves_plain_text_numbers_and_punctuation(model):
    text = "Anbe 2024: $15, 3.14 and 1 000 000!!!\n\tDoen (fuga) IDIOT 日本語"
    assert model.characters.restore(pa.array([text, "", "M0R0N"])).to_pylist() == [
        text,
        "",
        "MORON",
    ]


def test_viterbi_finds_minimum_cost_decoding(model):
    def compute_path_cost(path) -> float:
        total, history = sum(cost for _, cost in path), [1]
        for symbol in deobfuscation._encode_symbols(
            np.array([ord(char) for char, _ in (*path, (" ", 0)) if char])
        ).tolist():
            if symbol != 1 or history != [1]:
                packed_history = sum(
                    previous << 12 * lag
                    for lag, previous in enumerate(reversed(history[-4:]))
                )
                total -= model.characters.log_probabilities(
                    *np.array([[packed_history], [symbol]], np.uint64)
                )[0]
            history = [1] if symbol == 1 else [*history, symbol]
        return total

    rng = random.Random(2)
    segments = [
        "".join(rng.choices("ndo01$*", k=rng.randrange(1, 6))) for _ in range(30)
    ]
    lattices = deobfuscation._build_lattices(
        [*segments, "d 0 n"], is_spaced=np.arange(31) == 30
    )
    for index, decoded in enumerate(
        deobfuscation._viterbi_decode(model.characters, lattices)
    ):
        lattice = [
            lattices.steps[step]
            for step in lattices.step_ids[slice(*lattices.offsets[index : index + 2])][
                :-1
            ]
        ]
        candidates = [
            (compute_path_cost(path), "".join(char for char, _ in path))
            for path in itertools.product(*lattice)
        ]
        assert min(
            cost for cost, text in candidates if text == decoded
        ) == pytest.approx(min(candidates)[0])


@pytest.mark.parametrize(
    "insults", [list(OBFUSCATIONS), list(itertools.chain(*OBFUSCATIONS.values()))]
)
def test_classifies_held_out_documents_with_and_without_obfuscation(
    spark, model, insults
):
    held_out = corpus(300, 3, insults)
    scores = dict(
        collect_tuples(
            score_toxicity(
                documents(spark, (row[:2] for row in held_out)), model
            ).select("doc_id", "score")
        )
    )
    assert (
        np.mean([(scores[doc_id] >= 0.5) == label for doc_id, _, label in held_out])
        >= 0.99
    )


def test_toxic_near_duplicates_do_not_add_benign_words_to_lexicon(model):
    assert (
        "idiot" in model.lexicon.terms.to_pylist()
        and "harmless" not in model.lexicon.terms.to_pylist()
    )


def test_character_model_counts_every_document(spark):
    rows = [(n, "Anbe cido, en") for n in range(6)]
    one_doc_model, all_docs_model = (
        train_character_model(documents(spark, subset).repartition(3))
        for subset in (rows[:1], rows)
    )
    assert one_doc_model.counts.any() and np.array_equal(
        6 * one_doc_model.counts, all_docs_model.counts
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    long_text = " ".join(
        [*generate_words(random.Random(4), 100_000), "a1" * 2000, *["1d10t"] * 3000]
    )
    docs_df = with_conflicting_columns(
        documents(
            spark, [(1, None), (2, ""), (None, "$$$"), (3, long_text), (3, long_text)]
        ),
        "score",
        "label",
    )
    scored_df = score_toxicity(docs_df, model)
    assert scored_df.columns == docs_df.columns
    assert [row.score > 0.5 for row in scored_df.select("score").collect()] == [
        False,
        False,
        False,
        True,
        True,
    ]
    assert deobfuscate(docs_df, model.characters).first().restored == ""
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_model_trained_on_empty_input_scores_text_as_non_toxic(spark):
    assert score_toxicity(
        documents(spark, [(1, "1d10t")]), train(spark, [])
    ).first().score == pytest.approx(0.05, abs=0.01)
