"""Test the subword quality classifier, including its accuracy on held-out documents."""

import random

import numpy as np
import pytest

from adstitch.llm.quality import QualitySettings, score_quality, train_quality_model
from adstitch.llm.training import sample_labelled_documents
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import collect_tuples

SETTINGS = QualitySettings(max_updates=4000)
# Deliberately corrupt the text to produce low-quality test examples.
JUNK_GENERATORS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(words[:1] * len(words)),
]


def corpus(n_docs: int, seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    formatters = [*JUNK_GENERATORS, *[" ".join] * 5]
    return [
        (
            n,
            formatters[n % 8](generate_words(rng, rng.randrange(15, 200))),
            int(n % 8 >= len(JUNK_GENERATORS)),
        )
        for n in range(n_docs)
    ]


def train(spark, rows, partitions: int = 2, settings: QualitySettings = SETTINGS):
    df = spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(
        partitions
    )
    return train_quality_model(df, df.select("doc_id", "label"), settings)


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, corpus(240, seed=1))


def test_classifies_held_out_documents_accurately(spark, model):
    held_out = corpus(400, seed=2)
    scores = dict(
        collect_tuples(
            score_quality(
                documents(spark, (row[:2] for row in held_out)), model
            ).select("doc_id", "score")
        )
    )
    assert (
        np.mean([(scores[doc_id] >= 0.7) == label for doc_id, _, label in held_out])
        > 0.98
    )


def test_model_is_unaffected_by_partitioning_duplicates_or_invalid_rows(spark, model):
    rows = corpus(240, seed=1)
    retrained_model = train(
        spark,
        [*reversed(rows), *rows[:9], (None, "x", 0), (999, "x", None)],
        partitions=5,
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_scoring_does_not_truncate_long_text(spark, model):
    words = generate_words(random.Random(3), 200_000)
    texts = [
        " ".join(words),
        " ".join(words[:20_000]) + JUNK_GENERATORS[0](words[20_000:]),
    ]
    clean, corrupted = (
        score_quality(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .select("score")
        .collect()
    )
    assert clean.score > 0.7 > corrupted.score


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    df = documents(spark, [(1, None), (2, ""), (None, " \n"), (3, "é😀"), (3, "é😀")])
    scored_df = score_quality(with_conflicting_columns(df, "score", "label"), model)
    assert scored_df.columns == ["doc_id", "text", "score", "label"]
    scores = [row.score for row in scored_df.collect()]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[3] == scores[4]
    )
    assert score_quality(df.limit(0), model).count() == 0


def test_model_without_training_data_accepts_all_documents(spark):
    assert score_quality(
        documents(spark, [(1, "a")]), train(spark, [])
    ).first().score == pytest.approx(0.88, abs=0.01)


def test_sample_is_bounded_and_contains_only_existing_documents(spark):
    labels_df = spark.range(100).selectExpr("id AS doc_id", "1 AS label")
    sample_df = sample_labelled_documents(
        documents(spark, [(n, None) for n in range(90, 200)]), labels_df, max_examples=7
    )
    assert [
        (row.doc_id in range(90, 100), row.text) for row in sample_df.collect()
    ] == [(True, "")] * 7
