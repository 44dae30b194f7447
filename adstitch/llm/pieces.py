"""SentencePiece encoding with seeded BPE-dropout, and decoding.

A BPE model encodes using a priority queue of adjacent symbol pairs: the highest-scoring piece is merged
first, with ties broken by leftmost position. With dropout, each candidate popped from the queue is skipped
with some probability (Provilkov et al., "BPE-Dropout", 2020). Here the decision is a hash of the seed, the
row key and the candidate's position and piece id, so task retries produce the same pieces.

A merge never spans two characters that are not adjacent in any piece. These boundaries split the text into
segments with independent queues, so a task can process thousands of segments in each vectorised step.
"""

import heapq
import os

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.llm.batches import (
    HASH_MULTIPLIER,
    to_code_points,
    mix64,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from adstitch.llm.joins import with_struct_fields

MODEL_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_NUM_CODE_POINTS = 0x110000
_UNKNOWN, _ABSORBED = -1, -2
_NO_MERGE = np.iinfo(np.int32).max

# A queue entry packs a piece's priority (high bits) and position in the segment (low bits). Longer segments use a heap.
_POSITION_BITS = 6
_SEGMENT_WIDTHS = (2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 16, 24, 2**_POSITION_BITS)


class PieceModel:
    """The vocabulary and merges of a SentencePiece BPE model with byte fallback and no normalisation.

    The model file is read on the driver. It defaults to `piece_bpe_32k.model` in the directory given by
    the TOKENIZER_DIR environment variable.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ[MODEL_DIR_ENV_VAR], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = "  ﬁ\t\U0010fffd "
        if model.decode(model.encode(probe)) != probe:
            raise ValueError(
                f"{path} normalises text or has no byte fallback, so it cannot decode losslessly"
            )
        self.size = model.vocab_size()
        self.prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARKER) else ""
        )
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(self.size)
            if not any(check(piece) for check in special_checks)
        ]
        vocab = {
            model.id_to_piece(piece).replace(_SPACE_MARKER, " "): piece
            for piece in normal_ids
        }
        piece_bytes = {piece: text.encode() for text, piece in vocab.items()}
        piece_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece, b"") for piece in range(self.size)]
        )
        self.character_ids = np.full(_NUM_CODE_POINTS, _UNKNOWN, np.int32)
        merges, adjacent_pairs = {}, set()
        for text, piece in vocab.items():
            if len(text) == 1:
                self.character_ids[ord(text)] = piece
            for split in range(1, len(text)):
                if text[:split] in vocab and text[split:] in vocab:
                    merges[vocab[text[:split]] << 32 | vocab[text[split:]]] = piece
                    adjacent_pairs.add(
                        vocab[text[split - 1]] << 32 | vocab[text[split]]
                    )
        pairs = sorted(merges.keys() | adjacent_pairs)
        self.pairs = pd.Index(pairs)
        # Both lookup tables end with a "no merge" sentinel, which index -1 selects.
        self.merged = np.array(
            [*(merges.get(pair, -1) for pair in pairs), -1], np.int32
        )
        _, ranks = np.unique(
            [-model.get_score(piece) for piece in range(self.size)], return_inverse=True
        )
        self.priorities = np.append(ranks << _POSITION_BITS, _NO_MERGE).astype(np.int32)

    def find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's index in `merged`, or -1 if it is neither a merge nor adjacent characters of a piece."""
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right)

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text as piece ids, given one unsigned 64-bit dropout key per text."""
        code_points, offsets = to_code_points(
            [text and self.prefix + text for text in texts.to_pylist()]
        )
        symbols = _BpeMerger(self, code_points, offsets, keys, dropout).run()
        positions = np.flatnonzero(symbols != _ABSORBED)
        ids = symbols[positions]
        offsets = np.searchsorted(positions, offsets)
        if (unknown := np.flatnonzero(ids == _UNKNOWN)).size:
            oov_code_points = code_points[positions[unknown]]
            counts = np.ones(len(ids), np.int64)
            counts[unknown] += np.searchsorted(
                [0x80, 0x800, 0x10000], oov_code_points, side="right"
            )
            starts = lengths_to_offsets(counts)
            ids = np.repeat(ids, counts)
            utf8 = np.frombuffer(
                oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[concat_ranges(starts[unknown], counts[unknown])] = self.byte_ids[utf8]
            offsets = starts[offsets]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. Null, control and unknown ids are skipped."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        piece_bytes = self.spellings.take(
            pa.array(flat, mask=(flat < 0) | (flat >= self.size))
        ).fill_null(b"")
        offsets = pa.array(
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            pa.int32(),
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, piece_bytes), b"")
        unprefixed = pc.binary_replace_slice(joined, 0, len(self.prefix), b"")
        return pc.if_else(pc.starts_with(joined, self.prefix), unprefixed, joined)


class _BpeMerger:
    """Applies BPE merges to a batch of texts. Each symbol is stored at the position of its first character."""

    def __init__(
        self,
        model: PieceModel,
        code_points: np.ndarray,
        offsets: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ):
        self.model = model
        self.symbols = model.character_ids[code_points]
        positions = np.arange(len(code_points) + 1, dtype=np.int32)
        self.next = positions + 1
        self.previous = positions - 1
        pair_indices = model.find_pairs(self.symbols[:-1], self.symbols[1:])
        self.is_cut = np.ones(len(positions), bool)
        self.is_cut[1:-1] = pair_indices < 0
        self.is_cut[offsets] = True
        self.candidates = np.append(
            np.where(self.is_cut[1:-1], -1, model.merged[pair_indices]), np.int32(-1)
        )
        self.keys = np.repeat(
            keys - offsets[:-1].astype(np.uint64), np.diff(offsets)
        ) + positions[:-1].astype(np.uint64)
        self.skip_below = np.uint64(dropout * 2**53)

    def run(self) -> np.ndarray:
        boundaries = np.flatnonzero(self.is_cut)
        starts = boundaries[:-1]
        lengths = np.diff(boundaries)
        for prev_width, width in zip((1, *_SEGMENT_WIDTHS), _SEGMENT_WIDTHS):
            if (
                segments := np.flatnonzero((lengths > prev_width) & (lengths <= width))
            ).size:
                self._merge_together(starts[segments], lengths[segments], width)
        for long_segment in np.flatnonzero(lengths > _SEGMENT_WIDTHS[-1]):
            self._merge_alone(boundaries[long_segment], boundaries[long_segment + 1])
        return self.symbols

    def _is_kept(self, positions: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return a mask of the merge candidates, given by position and piece id, that dropout does not skip."""
        return (
            mix64(self.keys[positions] + np.uint64(pieces) * HASH_MULTIPLIER)
            >> np.uint64(11)
            >= self.skip_below
        )

    def _merge(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge per segment. Return the positions whose candidates changed and the merge index for each."""
        symbols = self.symbols
        candidates = self.candidates
        absorbed = self.next[positions]
        next_positions = self.next[absorbed]
        symbols[positions], symbols[absorbed] = candidates[positions], _ABSORBED
        self.next[positions], self.previous[next_positions] = next_positions, positions
        candidates[positions] = candidates[absorbed] = -1
        merges_with_prev = np.flatnonzero(~self.is_cut[positions])
        prev_positions = self.previous[positions[merges_with_prev]]
        left = np.concatenate([prev_positions, positions[~self.is_cut[next_positions]]])
        candidates[left] = self.model.merged[
            self.model.find_pairs(symbols[left], symbols[self.next[left]])
        ]
        merges = np.arange(len(positions))
        return np.concatenate([positions, absorbed, prev_positions]), np.concatenate(
            [merges, merges, merges_with_prev]
        )

    def _merge_together(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        """Apply merges to a batch of short segments, storing each priority queue as a column of one matrix."""
        rows = np.arange(width, dtype=np.int32)[:, None]
        queues = (
            self.model.priorities[
                self.candidates[starts + np.minimum(rows, lengths - 1)]
            ]
            | rows
        )
        entries = queues.reshape(-1)
        while (
            segments := np.flatnonzero((best := queues.min(axis=0)) != _NO_MERGE)
        ).size:
            rows = (best[segments] & (2**_POSITION_BITS - 1)).astype(np.int64)
            entries[rows * len(starts) + segments] = _NO_MERGE
            positions = starts[segments] + rows
            keep_mask = self._is_kept(positions, self.candidates[positions])
            changed, merges = self._merge(positions[keep_mask])
            segments = segments[keep_mask][merges]
            rows = changed - starts[segments]
            entries[rows * len(starts) + segments] = (
                self.model.priorities[self.candidates[changed]] | rows
            )

    def _merge_alone(self, start: int, end: int) -> None:
        """Apply merges to one long segment using a heap. An entry is stale once either symbol has changed."""
        model, heap = self.model, []
        symbols = [_UNKNOWN, *self.symbols[start:end].tolist(), _UNKNOWN]
        prev_positions = list(range(-1, len(symbols)))
        next_positions = list(range(1, len(symbols) + 1))

        def push_candidate(left: int) -> None:
            if (
                pair := symbols[left] << 32 | symbols[next_positions[left]]
            ) in model.pairs:
                if (piece := int(model.merged[model.pairs.get_loc(pair)])) >= 0:
                    heapq.heappush(
                        heap, (int(model.priorities[piece]), left, piece, pair)
                    )

        for left in range(1, len(symbols) - 2):
            push_candidate(left)
        with np.errstate(over="ignore"):
            while heap:
                _, left, piece, pair = heapq.heappop(heap)
                right = next_positions[left]
                if symbols[left] << 32 | symbols[right] == pair and self._is_kept(
                    start + left - 1, piece
                ):
                    symbols[left], symbols[right] = piece, _ABSORBED
                    next_positions[left], prev_positions[next_positions[right]] = (
                        next_positions[right],
                        left,
                    )
                    push_candidate(prev_positions[left])
                    push_candidate(left)
        self.symbols[start:end] = symbols[1:-1]


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    *,
    dropout: float = 0.1,
    seed: int = 0,
    key_column: str = "doc_id",
) -> DataFrame:
    """Tokenize each full `text`, adding `piece_ids`, their count `n_pieces` and a `lossless` round-trip flag.

    Changing the `seed` (e.g. per epoch) or the key gives a different segmentation. Without dropout the
    ids match SentencePiece's own, except that a literal U+2581 is encoded with byte fallback so that it
    does not decode to a space.

    Null or empty text yields no pieces, and a null key is treated like any other key. Duplicate rows get
    identical pieces. All rows and columns are preserved, except that existing output columns are overwritten.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability")

    def encode(texts: pa.Array, keys: pa.Array) -> pa.Array:
        ids = model.encode(texts, keys.to_numpy().view(np.uint64), dropout)
        lossless = pc.equal(model.decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays(
            [ids, ids.value_lengths(), lossless], ["piece_ids", "n_pieces", "lossless"]
        )

    dropout_key = F.xxhash64(F.lit(seed).cast("long"), key_column)
    encoded = apply_text_udf(
        encode,
        "piece_ids array<int>, n_pieces int, lossless boolean",
        F.col("text"),
        dropout_key,
    )
    return with_struct_fields(documents, encoded, "piece_ids", "n_pieces", "lossless")


def decode_pieces(
    encoded: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Decode each row's `piece_ids` into `text_column`.

    A null list decodes to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """

    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded.withColumn(
        text_column,
        F.make_valid_utf8(F.arrow_udf(decode, "binary")("piece_ids").cast("string")),
    )
