"""Test SuperMinHash signatures against a reference implementation, and grouping against all-pairs comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from adstitch.llm.batches import HASH_MULTIPLIER, mix64
from adstitch.llm.joins import BROADCAST_BYTES_CONF
from adstitch.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from adstitch.llm.superminhash import (
    ShingleSets,
    build_shingle_sets,
    compute_signatures,
)
from adstitch.session import configured
from tests.llm.support import documents, generate_words, with_conflicting_columns
from tests.support import assert_same_rows


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in itertools.combinations(sets, 2):
        if (
            sets[a]
            and b not in groups[a]
            and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [
        (doc_id, len(sets[doc_id]), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id in sets
    ]


def test_early_termination_matches_full_shuffle_signature():
    def compute_reference_signature(elements: np.ndarray, n_slots: int) -> list[int]:
        signature = [2**64 - 1] * n_slots
        for element in elements.tolist():
            permutation = list(range(n_slots))
            for rank in range(n_slots):
                hash_value = int(
                    mix64(
                        np.array(
                            [(element + (rank + 1) * int(HASH_MULTIPLIER)) % 2**64],
                            np.uint64,
                        )
                    )[0]
                )
                swap_index = rank + hash_value % (n_slots - rank)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], rank << 48 | hash_value >> 16
                )
        return signature

    sets = build_shingle_sets(
        pa.array(
            [
                " ".join(generate_words(random.Random(size), size))
                for size in (0, 1, 2, 9, 300)
            ]
        ),
        1,
    )
    assert compute_signatures(sets, 24).tolist() == [
        compute_reference_signature(sets.elements[sets.owners() == n], 24)
        for n in range(5)
    ]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = mix64(np.arange(1, 2000 * 40 + 1, dtype=np.uint64)).reshape(2000, 40)
    left, right = (
        compute_signatures(ShingleSets(part.ravel(), np.full(2000, 30)), 128)
        for part in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / 128


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with exact duplicates and near-duplicates on both sides of the threshold.

    Also includes a chain of overlapping texts and short texts that share a passage.
    """
    rng = random.Random(1)

    def replace_random_words(words: list[str], n_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(words)), n_edits))
        return [
            f"x{rng.random()}" if position in positions else word
            for position, word in enumerate(words)
        ]

    base, other_base, chain, passage = (
        generate_words(rng, size) for size in (120, 120, 400, 60)
    )
    texts = [
        *[base] * 60,
        *(replace_random_words(base, rng.randrange(1, 10)) for _ in range(80)),
        *(replace_random_words(other_base, rng.randrange(1, 7)) for _ in range(60)),
        *(chain[start : start + 100] for start in range(0, 300, 8)),
        *(passage + generate_words(rng, rng.randrange(4, 30)) for _ in range(80)),
        *(generate_words(rng, rng.randrange(1, 200)) for _ in range(50)),
    ]
    return list(zip(rng.sample(range(-50, 10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "size, block_shingles, broadcast_bytes", [(2, 400_000, 10**7), (5, 3000, 0)]
)
def test_groups_match_all_pairs_comparison(
    spark, size, block_shingles, broadcast_bytes
):
    rows = make_near_duplicate_corpus()
    settings = NearDuplicateSettings(shingle_words=size, block_shingles=block_shingles)
    with configured(spark, {BROADCAST_BYTES_CONF: str(broadcast_bytes)}):
        assert_same_rows(
            group_near_duplicates(documents(spark, rows), settings),
            brute_force(rows, size),
        )


def test_handles_tokenization_casing_short_texts_and_threshold_boundary(spark):
    words = generate_words(random.Random(2), 150_000)
    texts = [
        None,
        "",
        " \t",
        "A",
        "a\n",
        "É",
        "é",
        "a\xa0b",
        "a\x0bb",
        "a b",
        "a b a b",
        "b a",
        "a\x1cb",
    ]
    texts += ["1 2 3 4 5", "1 2 3 4 5 6", "7 8 9 0", "7 8 9 0 1"]
    texts += [" ".join(words), " ".join(words[9000:]), " ".join(words[:90_000])]
    rows = list(enumerate(texts))
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), NearDuplicateSettings(2)),
        brute_force(rows, 2),
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, "a b"),
        (2, "A  b"),
        (2, "A  b"),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, "c"),
        (6, "d"),
    ]
    names = ["kept", "count", "row", "sketch", "component_id", "odd.name"]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), *names)
    )
    assert_same_rows(
        deduplicated_df,
        [
            (*row, *names)
            for row in [(2, "A  b"), (None, "a b"), (4, None), (5, None), (6, "d")]
        ],
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
