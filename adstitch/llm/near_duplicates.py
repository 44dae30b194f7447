"""Cluster near-duplicate documents using SuperMinHash LSH banding, exact verification and union-find.

1. Compute each document's band keys and shingle-set fingerprint in one pass. Identical sets are
   deduplicated to one representative, so exact duplicates add no further work.
2. Verify each representative against the pivot (smallest id) of each of its buckets. For a true cluster
   of near duplicates of any size, this takes linear time and resolves nearly every bucket.
3. In buckets that still span multiple components, verify every cross-component pair. Bucket size is not
   capped: large buckets are split into tiles, and documents that provably cannot match are pruned.

Each tile compares full shingle sets with a matrix product and returns only a spanning forest of its edges,
so pairs are never materialized as rows. Text is shuffled only for documents that share a bucket. Forests
are merged per task, so no single process holds them all.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstitch.llm.batches import lengths_to_offsets, apply_text_udf
from adstitch.llm.joins import broadcast_if_small, salted_join, unique_column_name
from adstitch.llm.superminhash import (
    ShingleSets,
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from adstitch.operators.components import connected_components
from adstitch.sources.outputs import materialize

# Minimum document weight in shingles, which also bounds the number of documents per block.
_DOCUMENT_OVERHEAD_SHINGLES = 400
_COLUMNS_PER_PRODUCT = 4096
_EDGES_PER_FOREST = 500_000
_EDGE_SCHEMA = "node long, parent long"


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Similarity threshold and candidate generation settings for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `similarity_percent`. A pair with similarity s shares no band with probability
    (1 - s^band_slots)^bands: with the defaults, 6e-5 at 0.8 and 3e-7 at 0.85. Buckets are split into
    blocks of about `block_shingles` shingles, which affects memory per task but never the result.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    bands: int = 32
    band_slots: int = 6
    block_shingles: int = 400_000


def group_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row (`doc_id`, `text`).

    `component_id` is the smallest id in the document's connected component, and the document with that id is
    marked `kept`. Text that is null or has no words has no shingles and matches nothing. Rows with a null id
    also match nothing; they have no component and are kept. Rows sharing an id count as one document: each
    gets an output row, they share a component, and their lexicographically greatest text is verified.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(
        documents.select("doc_id", _compute_sketch(settings).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    valid_sketches = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    exact_edges = materialize(_link_exact_duplicates(valid_sketches))
    representatives = valid_sketches.join(
        exact_edges.select(F.col("node").alias("doc_id")), "doc_id", "left_anti"
    )
    members = materialize(_find_candidate_buckets(representatives, settings))
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    texts = materialize(
        documents.join(candidate_ids, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )

    pivot_edges = _merge_components(
        _verify_candidates(_build_pivot_tiles(members), texts, settings)
    )
    unresolved = materialize(
        _filter_unresolved_members(_with_component_id(members, pivot_edges))
    )
    pair_edges = _verify_candidates(
        _build_pair_tiles(
            _prune_dissimilar_members(unresolved, texts, settings), settings
        ),
        texts,
        settings,
    )

    edges = _merge_components(
        exact_edges.unionByName(pivot_edges).unionByName(pair_edges)
    )
    components = _with_component_id(sketches.select("doc_id", "n_shingles"), edges)
    return components.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate cluster, preserving all columns.

    Documents with no words or a null id are kept. For duplicate ids, the lexicographically greatest text is kept.
    """
    components = group_near_duplicates(documents, settings).filter(
        F.col("doc_id").isNotNull()
    )
    id_counts = components.groupBy("doc_id", "kept").count()
    ids_to_dedupe = materialize(id_counts.filter(~F.col("kept") | (F.col("count") > 1)))
    unique_docs = documents.join(
        broadcast_if_small(ids_to_dedupe.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_id_docs = documents.join(
        broadcast_if_small(ids_to_dedupe.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    row_col = unique_column_name(documents, "row")
    deduped_docs = (
        duplicate_id_docs.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.struct("text")).alias(row_col))
        .select(f"{row_col}.*")
    )
    return documents.limit(0).unionByName(unique_docs).unionByName(deduped_docs)


def _compute_sketch(settings: NearDuplicateSettings) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, settings.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets, settings.bands * settings.band_slots),
            settings.bands,
        )
        buckets = pa.FixedSizeListArray.from_arrays(
            band_keys.reshape(-1), settings.bands
        ).cast(pa.list_(pa.int64()))
        fingerprints = pa.array(
            [fingerprint.tobytes() for fingerprint in shingle_sets.fingerprints()],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [shingle_sets.sizes, fingerprints, buckets],
            ["n_shingles", "fingerprint", "buckets"],
        )

    return apply_text_udf(
        sketch_batch,
        "n_shingles long, fingerprint binary, buckets array<long>",
        F.col("text"),
    )


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Return an edge from each duplicate to the smallest `doc_id` with the same shingle set."""
    canonical_ids = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("parent"), F.count("*").alias("copies")
    )
    joined = salted_join(
        sketches.select("doc_id", "fingerprint"),
        canonical_ids.filter("copies > 1"),
        "fingerprint",
        "doc_id",
    )
    return joined.select(F.col("doc_id").alias("node"), "parent").filter(
        "parent < node"
    )


def _group_weight() -> Column:
    """Return an aggregate that sums a group's shingle counts, applying the per-document minimum."""
    return F.sum(F.greatest("n_shingles", F.lit(_DOCUMENT_OVERHEAD_SHINGLES)))


def _find_candidate_buckets(
    sketches: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the members of each multi-document bucket, with the bucket's `pivot` and number of `blocks`."""
    members = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    # A document can be the pivot of one bucket per band, so each bucket gets 1/bands of a block's capacity.
    num_blocks = F.ceil(
        _group_weight() * settings.bands / settings.block_shingles
    ).alias("blocks")
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), num_blocks, F.count("*").alias("size")
    )
    # Materialize the buckets so Spark can either broadcast them or split skewed partitions in the shuffle join.
    return members.join(
        broadcast_if_small(materialize(buckets.filter("size > 1").drop("size"))),
        "bucket",
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each compare a pivot with one block of the documents in its buckets."""
    pairs = (
        members.filter("doc_id != pivot")
        .groupBy("pivot", "doc_id")
        .agg(F.max("blocks").alias("blocks"))
    )
    tile = F.struct("pivot", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
    candidates = pairs.select(
        tile.alias("tile"), "doc_id", F.lit(False).alias("is_probe")
    )
    pivots = (
        candidates.select("tile")
        .distinct()
        .select("tile", F.col("tile.pivot").alias("doc_id"), F.lit(True))
    )
    return candidates.union(pivots)


def _with_component_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = df.join(
        edges.select(F.col("node").alias("doc_id"), "parent"), "doc_id", "left"
    )
    return joined.withColumn("component_id", F.coalesce("parent", "doc_id")).drop(
        "parent"
    )


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the non-pivot members of buckets where those members span multiple components."""
    members = members.filter("doc_id != pivot").select(
        "bucket", "doc_id", "n_shingles", "component_id"
    )
    buckets = members.groupBy("bucket").agg(
        (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    )
    return salted_join(
        members, buckets.filter("is_mixed").select("bucket"), "bucket", "doc_id"
    )


def _prune_dissimilar_members(
    members: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Drop documents with too many unshared shingles to reach the similarity threshold with any other member.

    This eliminates large buckets of documents that share boilerplate and little else.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, settings.shingle_words)
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(shingle_sets.sizes), pa.int32()),
            shingle_sets.elements.view(np.int64),
        )

    member_texts = texts.join(
        broadcast_if_small(members.select("doc_id").distinct()), "doc_id"
    )
    doc_shingles = member_texts.select(
        "doc_id",
        F.explode(apply_text_udf(extract_shingles, "array<long>", F.col("text"))).alias(
            "shingle"
        ),
    )
    doc_freqs = doc_shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unshared_counts = (
        doc_freqs.filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )
    max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    can_match = 100 * max_overlap >= settings.similarity_percent * F.col("n_shingles")
    return materialize(
        members.join(unshared_counts, "doc_id", "left")
        .filter(can_match)
        .drop("private")
    )


def _build_pair_tiles(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Build tiles that cover every cross-component pair within each bucket.

    A bucket's largest component gets dedicated blocks, numbered last. These are never compared with each
    other, so a few outliers among a million near duplicates take linear time. They are also sized at only
    twice the weight of the outliers replicated to each block, which keeps that work parallel.
    """
    minority_weight = F.sum("weight") - F.max("weight")
    target_block_weight = F.greatest(
        2 * minority_weight, F.lit(settings.block_shingles / settings.bands)
    )
    layout = (
        members.groupBy("bucket", "component_id")
        .agg(_group_weight().alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component_id"))["component_id"].alias("largest"),
            F.ceil(
                F.max("weight")
                / F.least(target_block_weight, F.lit(settings.block_shingles))
            ).alias("major"),
            F.ceil(minority_weight / settings.block_shingles).alias("minor"),
        )
    )
    major_blocks = F.col("major")
    minor_blocks = F.col("minor")
    block = F.col("block")
    in_largest = F.col("component_id") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    assignments = salted_join(
        members, layout.filter(minor_blocks > 0), "bucket", "doc_id"
    )
    assignments = assignments.withColumn(
        "block",
        F.when(in_largest, minor_blocks + F.pmod(doc_hash, major_blocks)).otherwise(
            F.pmod(doc_hash, minor_blocks)
        ),
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, minor_blocks).otherwise(minor_blocks + major_blocks) - 1,
    )
    tile = F.struct(
        "bucket",
        F.least(block, "partner").alias("low"),
        F.greatest(block, "partner").alias("high"),
    )
    paired = assignments.withColumn("partner", F.explode(partner_blocks))
    return paired.select(
        tile.alias("tile"), "doc_id", (block <= F.col("partner")).alias("is_probe")
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compare each tile's probes with all its documents by exact Jaccard similarity. Return edges (`node`, `parent`)."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        probes = np.flatnonzero(tile["is_probe"].to_numpy())
        shingle_sets = build_shingle_sets(
            tile["text"].combine_chunks(), settings.shingle_words
        )

        def find_similar_ids(probe: int, intersection_sizes: np.ndarray) -> list[int]:
            union_sizes = (
                shingle_sets.sizes[probe] + shingle_sets.sizes - intersection_sizes
            )
            return ids[
                100 * intersection_sizes.astype(np.int64)
                >= settings.similarity_percent * union_sizes
            ].tolist()

        return pa.table(
            _union_find(
                map(find_similar_ids, probes, _intersection_sizes(shingle_sets, probes))
            )
        )

    return (
        tiles.join(texts, "doc_id")
        .groupBy("tile")
        .applyInArrow(verify_tile, _EDGE_SCHEMA)
    )


def _merge_components(edges: DataFrame) -> DataFrame:
    """Map each document to the smallest id in its connected component.

    Each task first runs union-find on its own edges, leaving only trees that span tasks to merge globally.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
        while chunk := list(islice(pairs, _EDGES_PER_FOREST)):
            yield _union_find(chunk)

    return connected_components(
        edges.hint("rebalance", "node").mapInArrow(build_forests, _EDGE_SCHEMA)
    )


def _intersection_sizes(shingle_sets: ShingleSets, probes: np.ndarray) -> np.ndarray:
    """Return the intersection size of each probe with each shingle set."""
    order = np.argsort(shingle_sets.elements)
    _, doc_freqs = np.unique(shingle_sets.elements, return_counts=True)
    doc_indices = shingle_sets.owners()[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    offsets = lengths_to_offsets(doc_freqs)
    sizes = np.zeros((len(probes), len(shingle_sets.sizes)), np.int32)
    for start in range(0, len(doc_freqs), _COLUMNS_PER_PRODUCT):
        end = min(start + _COLUMNS_PER_PRODUCT, len(doc_freqs))
        incidence = np.zeros((len(shingle_sets.sizes), end - start), np.float32)
        entries = slice(offsets[start], offsets[end])
        incidence[doc_indices[entries], columns[entries] - start] = 1
        sizes += (incidence[probes] @ incidence.T).astype(np.int32)
    sizes[np.arange(len(probes)), probes] = shingle_sets.sizes[probes]
    return sizes


def _union_find(groups: Iterable[Iterable[int]]) -> pa.RecordBatch:
    """Union the ids in each group and return an edge from every non-root id to its component's smallest id."""
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        root = node
        while root in parents:
            root = parents[root]
        while node != root:
            parents[node], node = root, parents[node]
        return root

    for group in groups:
        min_root, *other_roots = sorted(set(map(find, group)))
        parents.update(dict.fromkeys(other_roots, min_root))
    nodes = list(parents)
    return pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "parent": pa.array(map(find, nodes), pa.int64()),
        }
    )
