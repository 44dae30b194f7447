"""Shingle sets and their SuperMinHash signatures, for a batch of texts inside a task.

In SuperMinHash (Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity
Estimation", 2017) each element permutes the signature slots and generates a candidate value of j plus a
random fraction for its j-th slot. A single element therefore supplies the minimum for few slots, which lowers
the variance of the estimate. A set can stop early once all its slots are filled, as later candidates are larger.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adstitch.llm.batches import (
    HASH_MULTIPLIER,
    hash_strings,
    mix64,
    lengths_to_offsets,
    split_words,
)

_EMPTY_SLOT = np.iinfo(np.uint64).max
_FRACTION_BITS = np.uint64(48)


class ShingleSets(NamedTuple):
    """A batch of sets, stored as a flat array of 64-bit element hashes and the size of each set."""

    elements: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the set that each element belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def fingerprints(self) -> np.ndarray:
        """Return two 64-bit hash sums per set. Equal sets have equal fingerprints."""
        hashes = mix64(self.elements)
        prefix_sums = np.zeros((len(hashes) + 1, 2), np.uint64)
        np.cumsum(np.column_stack([hashes, mix64(hashes)]), axis=0, out=prefix_sums[1:])
        return np.diff(prefix_sums[lengths_to_offsets(self.sizes)], axis=0)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Return each text's distinct shingles of `shingle_words` words. A shorter text yields one if it has any words.

    Words are separated by ASCII whitespace, and only A to Z are lowercased.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.ids]
    text_ids = words.text_numbers()
    positions = np.arange(len(hashes))
    remaining_words = words.offsets[1:][text_ids] - positions
    shingles = np.zeros(len(hashes), np.uint64)
    for shift in range(shingle_words):
        shingles = np.where(
            remaining_words > shift, mix64(shingles + np.roll(hashes, -shift)), shingles
        )
    is_start = (remaining_words >= shingle_words) | (
        positions == words.offsets[text_ids]
    )
    shingles = shingles[is_start]
    text_ids = text_ids[is_start]
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts))).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return ShingleSets(
        shingles[is_first], np.bincount(text_ids[is_first], minlength=len(texts))
    )


def compute_signatures(sets: ShingleSets, slots: int) -> np.ndarray:
    """Compute a signature of `slots` values per set. The per-slot collision probability is the Jaccard similarity."""
    signatures = np.full((len(sets.sizes), slots), _EMPTY_SLOT)
    rng_states, set_ids = sets.elements, sets.owners()
    # Each element's partial Fisher-Yates shuffle. A cell holds its slot XOR its index, so zero means unmoved.
    permutations = np.zeros(len(rng_states) * slots, np.min_scalar_type(slots))
    offsets = np.arange(len(rng_states)) * slots
    for rank in range(slots):
        if not len(rng_states):
            break
        rng_states = rng_states + HASH_MULTIPLIER
        random_bits = mix64(rng_states)
        swap_index = rank + (random_bits % np.uint64(slots - rank)).astype(np.int64)
        slot = swap_index ^ permutations[offsets + swap_index] if rank else swap_index
        candidate = np.uint64(rank) << _FRACTION_BITS | random_bits >> (
            np.uint64(64) - _FRACTION_BITS
        )
        np.minimum.at(signatures.reshape(-1), set_ids * slots + slot, candidate)
        active = (signatures.max(axis=1) == _EMPTY_SLOT)[set_ids]
        rng_states = rng_states[active]
        set_ids = set_ids[active]
        offsets = offsets[active]
        swap_index = swap_index[active]
        permutations[offsets + swap_index] = (
            permutations[offsets + rank] ^ rank ^ swap_index
        )
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one signed 64-bit LSH key per band of consecutive slots, salted so that keys differ across bands."""
    salted = mix64(
        signatures + mix64(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))
    )
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
