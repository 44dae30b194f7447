"""Find pairs of similar sets without an all-pairs comparison.

Identical sets are deduplicated first. MinHash LSH then generates candidate pairs, and the exact
overlap of each is computed. Sets are stored as one row per member throughout, so no task has to
hold a whole set in memory, and members common to most sets add no extra cost.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.sources.outputs import materialize

_HASHES_PER_BAND = 5
# False negative rate for a pair right at the similarity threshold.
_MISS_RATE = 0.01
_TILE_SETS = 500


def find_similar_sets(members: DataFrame, min_percent: int, min_size: int) -> DataFrame:
    """Find owners `a < b` in (`owner`, `member`) rows whose sets have a Jaccard similarity of at least `min_percent`.

    Returns `a`, `b`, the number of `shared` members and the `similarity`.
    """
    members = materialize(members.distinct())
    signatures = materialize(
        _compute_minhash_signatures(members, min_percent / 100).filter(
            F.col("size") >= min_size
        )
    )
    distinct_sets = signatures.groupBy("fingerprint", "size").agg(
        F.min("owner").alias("owner"),
        F.first("buckets").alias("buckets"),
        F.count("*").alias("copies"),
    )
    overlaps = _compute_overlaps(
        _find_candidate_pairs(distinct_sets, min_percent), members
    )
    similar_pairs = overlaps.filter(
        100 * F.col("shared") >= min_percent * F.col("either")
    )
    identical_pairs = distinct_sets.filter("copies > 1").selectExpr(
        "fingerprint AS set_a",
        "fingerprint AS set_b",
        "size AS shared",
        "size AS either",
    )

    pairs = similar_pairs.unionByName(identical_pairs)
    for side in "ab":
        pairs = _salted_join(
            pairs,
            signatures.selectExpr(f"fingerprint AS set_{side}", f"owner AS {side}"),
            f"set_{side}",
        )
    return pairs.filter("set_a != set_b OR a < b").selectExpr(
        "least(a, b) AS a",
        "greatest(a, b) AS b",
        "shared",
        "shared / either AS similarity",
    )


def _compute_minhash_signatures(members: DataFrame, min_similarity: float) -> DataFrame:
    """Compute each owner's set `size`, 128-bit `fingerprint` and LSH `buckets` (one per MinHash band)."""
    band_miss_rate = max(1 - min_similarity**_HASHES_PER_BAND, _MISS_RATE)
    bands = range(math.ceil(math.log(_MISS_RATE) / math.log(band_miss_rate)))
    minhash_exprs = [
        ", ".join(f"min(xxhash64(code, {band}, {n}))" for n in range(_HASHES_PER_BAND))
        for band in bands
    ]
    return (
        members.withColumn("code", F.xxhash64("member"))
        .groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            F.expr(
                "concat(bit_xor(code), ':', bit_xor(xxhash64(1, member))) AS fingerprint"
            ),
            F.expr(
                f"array({', '.join(f'xxhash64({band})' for band in minhash_exprs)}) AS buckets"
            ),
        )
    )


def _find_candidate_pairs(signatures: DataFrame, min_percent: int) -> DataFrame:
    """Return (`small`, `large`) set pairs of compatible size, emitting each only for its first shared LSH bucket."""
    entries = signatures.selectExpr(
        "struct(size, owner, fingerprint, buckets) AS small",
        "explode(buckets) AS bucket",
    )
    pairs = _salted_join(entries, entries.withColumnRenamed("small", "large"), "bucket")
    pairs = pairs.filter(
        f"small < large AND 100 * small.size >= {min_percent} * large.size"
    )
    return pairs.filter(
        "bucket = get(array_intersect(small.buckets, large.buckets), 0)"
    ).drop("bucket")


def _compute_overlaps(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the intersection size (`shared`) and union size (`either`) of each pair of sets."""
    pairs = pairs.selectExpr(
        "small.owner AS small",
        "large.owner AS large",
        "small.fingerprint AS set_a",
        "large.fingerprint AS set_b",
        "small.size + large.size AS sizes",
    )
    return (
        _salted_join(pairs, members.withColumnRenamed("owner", "small"), "small")
        .join(
            members.withColumnRenamed("owner", "large"),
            ["large", "member"],
            "left_semi",
        )
        .groupBy("set_a", "set_b", "sizes")
        .count()
        .selectExpr("set_a", "set_b", "count AS shared", "sizes - count AS either")
    )


def _salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join with salting, so that a key with many `right` rows is split across several tasks."""
    salt_counts = right.groupBy(key).agg(
        F.ceil(F.count("*") / _TILE_SETS).alias("tiles")
    )
    left = left.join(salt_counts, key).withColumn(
        "tile", F.expr("explode(sequence(0, tiles - 1))")
    )
    right = right.join(salt_counts, key).withColumn(
        "tile", F.pmod(F.xxhash64(*right.columns), F.col("tiles"))
    )
    return (
        left.drop("tiles")
        .join(right.drop("tiles").hint("merge"), [key, "tile"])
        .drop("tile")
    )
