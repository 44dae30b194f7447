"""Test the pivot index against brute-force nearest-neighbour search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from adstitch.llm import neighbours
from adstitch.llm.neighbours import build_index, plan_probes, quantize, search
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_tuples


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def as_queries(vectors_df):
    return vectors_df.withColumnRenamed("vec_id", "query_id")


def brute_force(rows, queries, k: int) -> list[tuple]:
    expected = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return expected


def clustered(random) -> np.ndarray:
    return random.normal(0, 200, (12, 8))[
        random.integers(12, size=600)
    ] + random.normal(0, 6, (600, 8))


VECTOR_GENERATORS = {
    "clustered": clustered,
    "any length": lambda random: random.normal(0, 1, (600, 16))
    * random.lognormal(3, 1, (600, 1)),
    "ties and a flood of copies": lambda random: np.vstack(
        [random.integers(-1, 2, (400, 3)), np.ones((200, 3))]
    ),
}


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_search_matches_brute_force(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 40)
    rows = list(
        enumerate(
            VECTOR_GENERATORS[shape](np.random.default_rng(1)).astype(int).tolist()
        )
    )
    index = build_index(
        table(spark, rows), n_pivots=6, sample_rows=100, annulus_rows=25
    )
    assert index.annuli.agg(F.sum(F.size("ids")), F.max(F.size("ids"))).first() == (
        600,
        25,
    )
    assert_same_rows(
        search(index, as_queries(table(spark, rows[::10])), k=7),
        brute_force(rows, rows[::10], 7),
    )


def test_bounds_prune_most_annuli_for_clustered_vectors(spark):
    rows = list(enumerate(clustered(np.random.default_rng(2)).astype(int).tolist()))
    index = build_index(table(spark, rows), n_pivots=12, annulus_rows=25)
    thresholds = {
        query_id: score
        for query_id, rank, _, score in brute_force(rows, rows[:30], 5)
        if rank == 5
    }
    query_rows = [
        (query_id, vector, thresholds[query_id]) for query_id, vector in rows[:30]
    ]
    probes_df = plan_probes(
        index,
        spark.createDataFrame(
            query_rows, "query_id long, vector array<long>, threshold long"
        ),
    )
    assert 30 <= probes_df.count() < 0.2 * 30 * index.annuli.count()


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (1, [2**31, 1]),
        (2, [2**31, 3]),
        (2, [2**31, 3]),
        (3, []),
        (-4, [-1, 0, 9]),
    ]
    df = table(spark, [*valid_rows, (None, [1]), (5, None), (6, [1, None])])
    df = with_conflicting_columns(df, "pivot", "distance", "key", "score")
    index = build_index(df)
    assert_same_rows(
        search(index, as_queries(df)),
        brute_force(valid_rows, dict(valid_rows).items(), 5),
    )
    assert search(index, as_queries(df.limit(0))).count() == 0
    assert search(build_index(df.limit(0)), as_queries(df)).count() == 0


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [
        [0.5, -0.001, 0.0],
        [],
        None,
        [None],
        [float("nan")],
        [1.0, float("-inf")],
    ]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert collect_tuples(df.select(quantize(F.col("embedding")))) == [
        ([128, -1, 0],),
        ([],),
        *[(None,)] * 4,
    ]
