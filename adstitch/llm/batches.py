"""Arrow and NumPy helpers for operators that process batches of whole texts on executors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Limit how much text a task processes at once, since intermediate arrays are tens of times larger than the input.
SLICE_BYTES = 2**19

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group rows into contiguous slices of roughly `target_size` each, without splitting any row."""
    slice_ids = (np.cumsum(sizes + 1) - 1) // target_size
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if start < end
    )


def apply_text_udf(
    func: Callable[..., pa.Array], return_type: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `func(texts, *extra_cols)` to Arrow slices of bounded size.

    Null text is passed as an empty string, and invalid UTF-8 is replaced with U+FFFD. PySpark broadcasts
    the function's closure, so captured objects must be bounded in size, as this package's models are.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in slice_by_size(pc.binary_length(columns[0]).to_numpy()):
                yield func(*(column[row_slice] for column in columns))

    text = F.make_valid_utf8(F.coalesce(text, F.lit("")))
    inputs = [
        column.alias(f"_{index}") for index, column in enumerate([text, *extra_cols])
    ]
    # Mark the UDF nondeterministic so a filter on its result does not make Spark evaluate it twice.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        F.struct(*inputs)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all code points and the offset of each text within it."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


class TokenizedTexts(NamedTuple):
    """A dictionary-encoded batch of texts. The words of text `i` are `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word only needs processing once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    token_offsets = lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_offsets],
    )
