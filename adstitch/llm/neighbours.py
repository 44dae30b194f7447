"""Exact top-k inner product search over integer vectors, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot (Jagadish et al., "iDistance", 2005).
Vectors are sorted by this key and split into annuli of bounded size, even when many are identical. By the
triangle inequality, a query's distance to a pivot bounds its score against every vector in an annulus. A query
starts at its nearest pivot, probes annuli by descending bound in rounds of increasing size, and stops
once the next bound is below its k-th score. Pivot selection affects performance but never the result.

Unclustered high-dimensional vectors give loose bounds. The search then degrades to a blocked matrix
product, but each task still holds only one annulus and one block of queries at a time.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstitch.llm.batches import concat_ranges
from adstitch.llm.joins import broadcast_if_small
from adstitch.operators.keyed import union_all
from adstitch.sources.outputs import materialize

_LLOYD_ITERATIONS = 8
_WAVE_GROWTH_FACTOR = 8
_QUERIES_PER_BLOCK = 4096
_QUERIES_PER_PRODUCT = 256
# Bounds are computed in doubles. Add this relative tolerance so rounding error never prunes a tie.
_BOUND_TOLERANCE = 1e-6

_ANNULUS_SCHEMA = "pivot int, inner double, outer double, max_norm double, ids array<long>, vectors array<array<long>>"
_QUERY_PIVOT_SCHEMA = "query_id long, threshold long, pivot int, norm double, distance double, product double"
_HIT_SCHEMA = "query_id long, vec_id long, score long"


class PivotIndex(NamedTuple):
    """Pivot vectors and a materialized DataFrame with one row per `annulus`."""

    pivots: np.ndarray
    annuli: DataFrame


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Return floor(scale * x) for each component, or null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame,
    *,
    n_pivots: int = 32,
    sample_rows: int = 10_000,
    annulus_rows: int = 2048,
) -> PivotIndex:
    """Index rows (`vec_id`, `vector`), skipping those with a null id, vector or component.

    Pivots are k-means centroids fitted on at most `sample_rows` rows. Shorter vectors are zero-padded.
    Rows are not deduplicated.
    """
    vectors = _filter_valid_vectors(vectors, "vec_id")
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"), "vector")
        .limit(sample_rows)
        .toArrow()["vector"]
    )
    pivots = _choose_pivots(_to_padded_matrix(sample.combine_chunks()), n_pivots)

    def compute_index_keys(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(_to_padded_matrix(vectors), pivots)
        nearest = distances.argmin(axis=1).astype(np.int32)
        return pa.StructArray.from_arrays(
            [nearest, distances.min(axis=1)], ["pivot", "distance"]
        )

    keyed = vectors.withColumn(
        "key", F.arrow_udf(compute_index_keys, "pivot int, distance double")("vector")
    )
    # Materialize so the sampling pass of repartitionByRange does not compute the keys a second time.
    keyed = materialize(keyed.select("key.*", "vec_id", "vector"))
    sort_cols = ["pivot", "distance", "vec_id"]
    annuli = keyed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    annuli = annuli.mapInArrow(
        lambda batches: _pack_annuli(batches, annulus_rows), _ANNULUS_SCHEMA
    )
    return PivotIndex(
        pivots,
        materialize(annuli.withColumn("annulus", F.monotonically_increasing_id())),
    )


def search(
    index: PivotIndex, queries: DataFrame, k: int = 5, *, exclude_own_id: bool = True
) -> DataFrame:
    """Return the top `k` inner products (`query_id`, `rank`, `vec_id`, `score`) per query (`query_id`, `vector`).

    Ties are broken by ascending `vec_id`, and a query with fewer than `k` candidates returns them all. Queries
    with a null id, vector or component are skipped. For duplicate query ids, the lexicographically smallest
    vector is used. Scores are clamped to the signed 64-bit range.
    """
    queries = (
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries = materialize(queries)
    num_blocks = queries.count() // _QUERIES_PER_BLOCK + 1
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def run_probes(
        current_probes: DataFrame, *previous_hits: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Run the probes and return the updated top-k hits and the queries with their new score thresholds."""
        hits = union_all(
            [
                _search_annuli(
                    index.annuli, current_probes, num_blocks, k, exclude_own_id
                ),
                *previous_hits,
            ]
        )
        top_hits = materialize(
            hits.withColumn("rank", F.row_number().over(score_window)).filter(
                F.col("rank") <= k
            )
        )
        thresholds = top_hits.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("threshold")
        )
        return top_hits, queries.join(thresholds, "query_id", "left")

    query_state = queries.withColumn("threshold", F.lit(None).cast("long"))
    initial_probes = plan_probes(index, query_state, nearest_pivot_only=True).filter(
        "turn = 1"
    )
    initial_probes = materialize(initial_probes.select("query_id", "annulus"))
    top_hits, query_state = run_probes(initial_probes.join(query_state, "query_id"))
    probes = materialize(
        plan_probes(index, query_state).join(
            initial_probes, initial_probes.columns, "left_anti"
        )
    )
    for wave in count(1):
        current_probes = (
            probes.filter(F.col("turn") <= _WAVE_GROWTH_FACTOR**wave)
            .join(query_state, "query_id")
            .filter(_can_reach_threshold())
        )
        if current_probes.isEmpty():
            return top_hits.select("query_id", "rank", "vec_id", "score")
        top_hits, query_state = run_probes(current_probes, top_hits)
        probes = probes.filter(F.col("turn") > _WAVE_GROWTH_FACTOR**wave)


def plan_probes(
    index: PivotIndex, queries: DataFrame, *, nearest_pivot_only: bool = False
) -> DataFrame:
    """Return (`query_id`, `annulus`) pairs whose `bound` meets the query's `threshold`, with the probe order in `turn`.

    Whole pivot cells are pruned first, so a query is never joined to the annuli of distant pivots.
    """
    pivots = index.pivots

    def compute_pivot_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_padded_matrix(batch["vector"], pivots.shape[1]).astype(
                np.float64
            )
            distances = _pairwise_distances(points, pivots)
            cells = (
                distances.argmin(axis=1)[:, None]
                if nearest_pivot_only
                else np.arange(len(pivots))
            )
            rows, cells = (
                indices.reshape(-1)
                for indices in np.broadcast_arrays(
                    np.arange(len(points))[:, None], cells
                )
            )
            columns = {
                "query_id": batch["query_id"].take(rows),
                "threshold": batch["threshold"].take(rows),
                "pivot": cells.astype(np.int32),
                "norm": np.linalg.norm(points, axis=1)[rows],
                "distance": distances[rows, cells],
                "product": (points[:, : pivots.shape[1]] @ pivots.T)[rows, cells],
            }
            yield pa.record_batch(columns)

    annulus_extents = index.annuli.drop("ids", "vectors")
    cell_extents = annulus_extents.groupBy("pivot").agg(
        F.min("inner").alias("inner"),
        F.max("outer").alias("outer"),
        F.max("max_norm").alias("max_norm"),
    )
    candidate_cells = queries.mapInArrow(
        compute_pivot_metrics, _QUERY_PIVOT_SCHEMA
    ).join(F.broadcast(cell_extents), "pivot")
    candidate_cells = candidate_cells.withColumn("bound", _score_upper_bound()).filter(
        _can_reach_threshold()
    )
    probes = candidate_cells.drop("inner", "outer", "max_norm").join(
        broadcast_if_small(annulus_extents), "pivot"
    )
    probes = probes.withColumn("bound", _score_upper_bound()).filter(
        _can_reach_threshold()
    )
    probe_rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("bound"), "distance", "annulus")
    )
    return probes.select("query_id", "annulus", "bound", probe_rank.alias("turn"))


def _score_upper_bound() -> Column:
    """Return an upper bound on a query's score for vectors whose pivot distance is between `inner` and `outer`."""
    norm, distance, outer, max_norm = map(
        F.col, ["norm", "distance", "outer", "max_norm"]
    )
    # Lower bound on |q - x|, which bounds the score because 2 q.x = |q|^2 + |x|^2 - |q - x|^2.
    min_distance = F.greatest(distance - outer, F.col("inner") - distance, F.lit(0.0))
    bound = F.least(
        (norm**2 + max_norm**2 - min_distance**2) / 2,
        F.col("product") + norm * outer,
        norm * max_norm,
    )
    return bound + _BOUND_TOLERANCE * (1 + norm + max_norm + distance + outer) ** 2


def _can_reach_threshold() -> Column:
    return F.col("threshold").isNull() | (F.col("bound") >= F.col("threshold"))


def _filter_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    df = df.select(F.col(id_column).cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(
        F.col(id_column).isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _to_padded_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to a common width."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), np.int64)
    matrix.reshape(-1)[
        concat_ranges(np.arange(len(vectors)) * matrix.shape[1], lengths)
    ] = vectors.flatten().to_numpy()
    return matrix


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    points, width = points.astype(np.float64), min(points.shape[1], pivots.shape[1])
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points[:, :width] @ pivots[:, :width].T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Choose pivots using Lloyd's k-means with farthest-first initialization."""
    if not len(sample):
        return np.zeros((1, 1))
    pivots = sample[:1].astype(np.float64)
    min_distances = np.full(len(sample), np.inf)
    while (
        len(pivots) < n_pivots
        and (
            min_distances := np.minimum(
                min_distances, _pairwise_distances(sample, pivots[-1:])[:, 0]
            )
        ).any()
    ):
        pivots = np.vstack([pivots, sample[min_distances.argmax()]])
    for _ in range(_LLOYD_ITERATIONS):
        labels = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return pivots


def _pack_annuli(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted rows into single-pivot chunks of at most `max_rows` and yield one annulus row per chunk."""
    for batch in batches:
        pivots, offsets, sizes = np.unique(
            batch["pivot"].to_numpy(), return_index=True, return_counts=True
        )
        for pivot, offset, size in zip(pivots, offsets, sizes):
            for start in range(offset, offset + size, max_rows):
                chunk = batch.slice(start, min(max_rows, offset + size - start))
                list_offsets = pa.array([0, len(chunk)], pa.int32())
                columns = {
                    "pivot": pa.array([pivot], pa.int32()),
                    "inner": chunk["distance"][:1],
                    "outer": chunk["distance"][-1:],
                    "max_norm": [
                        np.linalg.norm(_to_padded_matrix(chunk["vector"]), axis=1).max()
                    ],
                    "ids": pa.ListArray.from_arrays(list_offsets, chunk["vec_id"]),
                    "vectors": pa.ListArray.from_arrays(list_offsets, chunk["vector"]),
                }
                yield pa.record_batch(columns)


def _search_annuli(
    annuli: DataFrame, probes: DataFrame, num_blocks: int, k: int, exclude_own_id: bool
) -> DataFrame:
    """Score each annulus against the queries probing it, one query block at a time, and return top-k candidates."""

    def score_block(annulus: pa.Table, queries: pa.Table) -> pa.Table:
        ids = annulus["ids"].combine_chunks().flatten().to_numpy()
        id_order = np.argsort(ids)
        ids = ids[id_order]
        points = _to_padded_matrix(annulus["vectors"].combine_chunks().flatten())[
            id_order
        ]
        hits = []
        for batch in queries.to_batches(_QUERIES_PER_PRODUCT):
            query_ids = batch["query_id"].to_numpy()
            scores = _inner_products(_to_padded_matrix(batch["vector"]), points)
            eligible = (
                scores
                >= batch["threshold"]
                .fill_null(np.iinfo(np.int64).min)
                .to_numpy()[:, None]
            )
            if exclude_own_id:
                eligible &= query_ids[:, None] != ids
            rows, columns = np.nonzero(_top_k_mask(scores, eligible, k))
            hits.append(
                pa.table(
                    {
                        "query_id": query_ids[rows],
                        "vec_id": ids[columns],
                        "score": scores[rows, columns],
                    }
                )
            )
        return pa.concat_tables(hits)

    block = F.pmod(F.xxhash64("query_id"), F.lit(num_blocks)).alias("block")
    queries = probes.select("annulus", block, "query_id", "vector", "threshold")
    group_keys = queries.select(
        F.col("annulus").alias("wanted"), F.col("block").alias("copy")
    ).distinct()
    replicated_annuli = annuli.select(
        F.col("annulus").alias("wanted"), "ids", "vectors"
    ).join(group_keys, "wanted")
    cogrouped = replicated_annuli.groupBy("wanted", "copy").cogroup(
        queries.groupBy("annulus", "block")
    )
    return cogrouped.applyInArrow(score_block, _HIT_SCHEMA)


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using doubles if all sums stay below 2^53 and Python integers otherwise."""
    width = min(queries.shape[1], points.shape[1])
    left = queries[:, :width].astype(np.float64)
    right = points[:, :width].astype(np.float64)
    if np.abs(left).max() * np.abs(right).max() * width < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = queries[:, :width].astype(object) @ points[:, :width].astype(object).T
    return exact.clip(-(2**63), 2**63 - 1).astype(np.int64)


def _top_k_mask(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest eligible scores in each row, breaking ties by lowest column index."""
    if scores.shape[1] <= k:
        return eligible
    kth_score = np.partition(
        np.where(eligible, scores, np.iinfo(np.int64).min), -k, axis=1
    )[:, -k, None]
    above = eligible & (scores > kth_score)
    tied = eligible & (scores == kth_score)
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
