"""Deobfuscate words (`1d10t`, `i d i o t`, `idiooot`) with a noisy-channel model.

The channel model maps each observed character to weighted candidates: a lookalike letter, a deletion if it
is only a separator or a repeat, or the character itself. The candidates form a lattice, and Viterbi decoding
finds the best path under a character language model trained on the corpus. Only spans that look obfuscated
are decoded. Within each batch, they are deduplicated and decoded together with vectorized operations.

A second pass repairs words with a doubled letter or arbitrary separators (`stuupid`, `id iot`, `i. d-i. o.t`).
Normal text has those too, so this pass penalizes edits and only accepts words that occur in the corpus.

N-gram and word counts for the whole corpus are stored in fixed-size hash tables.
"""

import re
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain, compress, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstitch.llm.batches import (
    HASH_MULTIPLIER,
    SLICE_BYTES,
    TokenizedTexts,
    to_code_points,
    mix64,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    slice_by_size,
    split_words,
)

# Leetspeak digits and symbols, mapped to the letters they can replace. An asterisk masks any vowel.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " ._*-"

# Channel costs, in nats. Keeping a character unchanged costs most where obfuscation is most likely.
_LOOKALIKE_COST = 1.5
_LITERAL_INSIDE_COST = 4.0
_GAP_KEPT_COST = 2.0
_REPEAT_DROPPED_COST = 0.5
_REPEAT_KEPT_COST = 1.0
_MERGE_COST = 2.0

_NGRAM_ORDER = 5
_SYMBOL_BITS = 12
_TABLE_BITS = 22
_BOUNDARY_SYMBOL = 1
# A context needs about this many observations to outweigh its lower-order backoff.
_PRIOR_COUNT = 4.0
_UNSEEN_PROBABILITY = 1 / 256
# Relative frequency at which a spelling counts as a distinct word rather than a variant, e.g. `too` vs. `to`.
_COMMON_WORD_FREQUENCY = 1e-4
# Minimum likelihood ratio of a repaired word to the original text, per deleted letter and per deleted gap.
_DOUBLED_ODDS, _GAP_ODDS = 8.0, 100.0
# Word counts are stored after the n-gram counts, as a count-min sketch with one bucket per salt. Each word is
# counted by its spelling, its skeleton (repeated letters collapsed) and every prefix of that skeleton.
_NUM_BUCKETS = 2 * 2**_TABLE_BITS
_SPELLING = (1, 2, 3)
_SKELETON = (4, 5, 6)
_BEGINNING = (7,)

_LETTER_PATTERN = r"[^\W\d_]"
_LOOKALIKE_PUNCTUATION = re.escape(
    "".join(char for char in LOOKALIKES if not char.isdigit())
)
_GLYPH_PATTERN = rf"[\w{_LOOKALIKE_PUNCTUATION}]"
# Longer spans are decoded in chunks to bound the number of Viterbi steps per batch.
_CHUNK_LENGTH = 256
_SPACED_PATTERN = rf"{_GLYPH_PATTERN}(?P<gap>[{SEPARATORS}]){_GLYPH_PATTERN}(?:(?P=gap){_GLYPH_PATTERN})+(?!\w)"
# Match words with a lookalike before a letter, a lookalike (except common punctuation) after one, or a tripled letter.
_LEADING = rf"[\d{_LOOKALIKE_PUNCTUATION}]"
_TRAILING = r"[\d$@+]"
_GARBLED_PATTERN = rf"{_GLYPH_PATTERN}*?(?:{_LEADING}{_LETTER_PATTERN}|(?P<letter>{_LETTER_PATTERN})(?:{_TRAILING}|(?P=letter){{2}})){_GLYPH_PATTERN}*"
_OBFUSCATION_RE = re.compile(f"{_SPACED_PATTERN}|{_GARBLED_PATTERN}")
_MATCH_SPACED = re.compile(_SPACED_PATTERN).fullmatch
# A fragment is a run of these characters. Everything between two fragments counts as a single gap.
_MATCH_FRAGMENT_CHAR = re.compile(r"[^\W_]|[$@]").match
# The repair pass adds this much context on each side of a chunk, so words crossing a boundary are decoded whole.
_MARGIN = 64


def _map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Apply `func` to each character, calling it once per distinct code point."""
    lookup = np.zeros(int(code_points.max(initial=0)) + 1, dtype)
    lookup[code_points] = 1
    for code_point in np.flatnonzero(lookup).tolist():
        lookup[code_point] = func(chr(code_point))
    return lookup.take(code_points)


def _encode_symbols(code_points: np.ndarray) -> np.ndarray:
    """Encode code points as case-insensitive model symbols. All non-letters map to the boundary symbol."""

    def encode_char(char: str) -> int:
        return (
            2 + ord(char.lower()[0]) % (2**_SYMBOL_BITS - 2)
            if char.isalpha()
            else _BOUNDARY_SYMBOL
        )

    return _map_code_points(code_points, encode_char, np.uint64)


def _find_obfuscated_spans(texts: list[str]) -> list[list[re.Match]]:
    """Find spans that look obfuscated in each text. A vectorized prefilter limits the regex to candidate words."""
    char_classes = [
        re.compile(pattern)
        for pattern in (
            _GLYPH_PATTERN,
            _LETTER_PATTERN,
            _LEADING,
            _TRAILING,
            f"[{SEPARATORS}]",
        )
    ]
    code_points, offsets = to_code_points([f"{text}\n" for text in texts])
    flags = _map_code_points(
        code_points,
        lambda c: sum(
            1 << bit for bit, regex in enumerate(char_classes) if regex.match(c)
        ),
        np.uint8,
    )
    is_glyph, is_letter, is_leading, is_trailing, is_separator = (
        (flags & 1 << bit) > 0 for bit in range(len(char_classes))
    )
    equals_two_ahead = code_points == np.roll(code_points, -2)
    is_start = is_glyph & ~np.roll(is_glyph, 1)
    is_spaced = is_start & np.roll(is_separator & equals_two_ahead, -1)
    is_tripled = equals_two_ahead & (code_points == np.roll(code_points, -1))
    is_garbled = (is_leading & np.roll(is_letter, -1)) | (
        is_letter & (np.roll(is_trailing, -1) | is_tripled)
    )
    starts = np.flatnonzero(is_start)
    starts = starts[
        np.unique(
            np.searchsorted(
                starts, np.flatnonzero(is_spaced | is_garbled), side="right"
            )
            - 1
        )
    ]
    text_ids = np.searchsorted(offsets, starts, side="right") - 1

    matches_by_text = [[] for _ in texts]
    for text_id, start in zip(text_ids.tolist(), (starts - offsets[text_ids]).tolist()):
        is_disjoint = (
            not matches_by_text[text_id] or matches_by_text[text_id][-1].end() <= start
        )
        if is_disjoint and (match := _OBFUSCATION_RE.match(texts[text_id], start)):
            matches_by_text[text_id].append(match)
    return matches_by_text


def _last(history: np.ndarray, num_symbols: int) -> np.ndarray:
    return history & np.uint64(2 ** (_SYMBOL_BITS * num_symbols) - 1)


def _ngram_buckets(
    history: np.ndarray, symbols: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each context (the last `order - 1` history symbols) and of its full n-gram."""
    context = _last(history, order - 1) << np.uint64(_SYMBOL_BITS) | np.uint64(
        order << _SYMBOL_BITS * _NGRAM_ORDER
    )
    return tuple(
        (mix64(key) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        for key in (context, context | symbols)
    )


class Spellings(NamedTuple):
    """Encoded words as a ragged array. Word `i` is `symbols[offsets[i]:offsets[i + 1]]` and must be non-empty."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: list[str]) -> "Spellings":
        code_points, offsets = to_code_points(words)
        return cls(_encode_symbols(code_points), offsets)

    def skeletons(self) -> "Spellings":
        is_run_start = self.symbols != np.roll(self.symbols, 1)
        is_run_start[self.offsets[:-1]] = True
        return Spellings(
            self.symbols[is_run_start], lengths_to_offsets(is_run_start)[self.offsets]
        )

    def beginnings(self) -> np.ndarray:
        """Hash every prefix of each word. The hash is polynomial, so fragment hashes can be combined."""
        word_starts = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        terms = self.symbols * HASH_MULTIPLIER ** (
            np.arange(len(word_starts)) - word_starts
        ).astype(np.uint64)
        prefix_sums = np.cumsum(terms)
        return prefix_sums - (prefix_sums - terms)[word_starts]

    def keys(self) -> np.ndarray:
        return self.beginnings()[self.offsets[1:] - 1]


def _word_buckets(keys: np.ndarray, salt: int) -> np.ndarray:
    return (mix64(keys ^ np.uint64(salt << 56)) >> np.uint64(64 - _TABLE_BITS)).astype(
        np.int64
    ) + 2**_TABLE_BITS


class CharacterModel(NamedTuple):
    """Hashed word and character n-gram counts. A history bit-packs the preceding symbols of the current word."""

    counts: np.ndarray

    def log_probabilities(self, history: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        probabilities = np.full(len(symbols), _UNSEEN_PROBABILITY)
        for order in range(1, _NGRAM_ORDER + 1):
            context_counts, ngram_counts = (
                self.counts[buckets]
                for buckets in _ngram_buckets(history, symbols, order)
            )
            probabilities = (
                np.minimum(ngram_counts, context_counts) + _PRIOR_COUNT * probabilities
            ) / (context_counts + _PRIOR_COUNT)
        return np.log(probabilities)

    def frequencies(self, keys: np.ndarray, salts: tuple[int, ...]) -> np.ndarray:
        """Estimate the corpus count of each key. Hash collisions can only inflate the estimate."""
        return reduce(
            np.minimum, (self.counts[_word_buckets(keys, salt)] for salt in salts)
        )

    def word_count(self) -> float:
        boundary = np.array([_BOUNDARY_SYMBOL], np.uint64)
        return max(1.0, self.counts[_ngram_buckets(boundary, boundary, 2)[0]].item())

    def least_frequency(self) -> float:
        """Return the minimum count needed to distinguish a word from hash collision noise."""
        return _PRIOR_COUNT + float(np.quantile(self.counts[-(2**14) :], 0.8))

    def restore(self, texts: pa.Array) -> pa.Array:
        """Replace each obfuscated span with its most likely decoding."""
        return self.mend(self.decipher(texts))

    def mend(self, texts: pa.Array) -> pa.Array:
        """Merge split words and collapse doubled letters where the result is more likely than the original."""
        texts = texts.to_pylist()
        code_points, offsets = to_code_points([f"{text}\n" for text in texts])
        in_fragment = _map_code_points(
            code_points, lambda char: bool(_MATCH_FRAGMENT_CHAR(char)), bool
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_fragment, prepend=False)).reshape(-1, 2).T
        )
        masked_text = (
            np.where(in_fragment, code_points, np.uint32(ord(" ")))
            .tobytes()
            .decode("utf-32-le")
        )
        fragments = pa.array(
            [masked_text[start:end] for start, end in zip(offsets, offsets[1:])],
            pa.string(),
        )
        spans = (
            _find_fragmented_spans(self, split_words(fragments)) if len(starts) else {}
        )
        repairs = _merge_fragments(self, list(set(spans.values()))) if spans else {}

        parts = [[] for _ in texts]
        cursors = [0] * len(texts)
        for fragment_idx, span in spans.items():
            for first, last, word in repairs.get(span, ()):
                text_id = offsets.searchsorted(starts[fragment_idx], side="right") - 1
                parts[text_id] += [
                    texts[text_id][
                        cursors[text_id] : starts[fragment_idx + first]
                        - offsets[text_id]
                    ],
                    word,
                ]
                cursors[text_id] = ends[fragment_idx + last] - offsets[text_id]
        return pa.array(
            [
                "".join(text_parts) + text[end:]
                for text_parts, text, end in zip(parts, texts, cursors)
            ],
            pa.string(),
        )

    def decipher(self, texts: pa.Array) -> pa.Array:
        """Decode patterns that do not occur in normal words: lookalikes, tripled letters and evenly spaced letters."""
        texts = texts.to_pylist()
        matches_by_text = _find_obfuscated_spans(texts)
        decoded_spans = self._readings(
            list({match[0] for matches in matches_by_text for match in matches})
        )

        def replace_spans(text: str, matches: list[re.Match]) -> str:
            ends = [0, *(match.end() for match in matches)]
            parts = (
                text[end : match.start()] + decoded_spans[match[0]]
                for end, match in zip(ends, matches)
            )
            return "".join(parts) + text[ends[-1] :]

        return pa.array(map(replace_spans, texts, matches_by_text), pa.string())

    def _readings(self, spans: list[str]) -> dict[str, str]:
        chunk_starts = {span: range(0, len(span), _CHUNK_LENGTH) for span in spans}
        chunks = [
            span[offset : offset + _CHUNK_LENGTH]
            for span in spans
            for offset in chunk_starts[span]
        ]
        is_spaced = np.repeat(
            [bool(_MATCH_SPACED(span)) for span in spans],
            list(map(len, chunk_starts.values())),
        )
        decoded_chunks = iter(
            _viterbi_decode(self, _build_lattices(chunks, is_spaced)) if chunks else []
        )
        return {
            span: "".join(islice(decoded_chunks, len(chunk_starts[span])))
            for span in spans
        }


# The (output character, cost) candidates for one observed character. An empty output is a deletion.
LatticeStep = list[tuple[str, float]]


class Lattices(NamedTuple):
    """A batch of lattices. Lattice `i` has steps `step_ids[offsets[i]:offsets[i + 1]]` and ends in a word boundary."""

    steps: list[LatticeStep]
    step_ids: np.ndarray
    offsets: np.ndarray


def _channel_candidates(
    written: str, is_gap: bool, is_inside: bool, is_repeat: bool, is_shouted: bool
) -> LatticeStep:
    """Return the candidates for an observed character. `is_inside` means its run has other characters on both sides."""
    if is_gap:
        candidates = [("", 0.0), (written, _GAP_KEPT_COST)]
    elif letters := LOOKALIKES.get(written):
        candidates = [
            (written, _LITERAL_INSIDE_COST if is_inside or written.isdigit() else 0.0)
        ]
        candidates += [
            (letter, _LOOKALIKE_COST)
            for letter in (letters.upper() if is_shouted else letters)
        ]
    else:
        candidates = [(written, 0.0)]
    if is_repeat:
        candidates = [
            (output, cost + _REPEAT_KEPT_COST * output.isalnum())
            for output, cost in candidates
        ]
        candidates.append(("", _REPEAT_DROPPED_COST))
    return candidates


def _build_lattices(spans: list[str], is_spaced: np.ndarray) -> Lattices:
    code_points, offsets = to_code_points([f"{span}\n" for span in spans])
    span_ids = np.repeat(np.arange(len(spans)), np.diff(offsets))
    positions = np.arange(len(code_points))
    first_pos = offsets[span_ids]
    last_pos = offsets[span_ids + 1] - 2
    lowercased = _map_code_points(
        code_points, lambda char: ord(char.lower()[0]), np.uint32
    )
    is_repeat = lowercased == np.roll(lowercased, 1)
    run_ids = np.cumsum(~is_repeat)
    features = [
        is_spaced[span_ids]
        & ((positions - first_pos) % 2 == 1)
        & (positions <= last_pos),
        (run_ids > run_ids[first_pos]) & (run_ids < run_ids[last_pos]),
        is_repeat,
        np.fromiter(map(str.isupper, spans), bool)[span_ids],
    ]
    return _assemble_lattices(_channel_candidates, code_points, features, offsets)


def _assemble_lattices(
    channel: Callable[..., LatticeStep],
    code_points: np.ndarray,
    features: list,
    offsets: np.ndarray,
) -> Lattices:
    keys = reduce(lambda acc, feature: acc << 1 | feature, features, code_points)
    _, unique_indices, step_ids = np.unique(
        keys, return_index=True, return_inverse=True
    )
    return Lattices(
        [
            channel(chr(code_points[i]), *(feature[i] for feature in features))
            for i in unique_indices
        ],
        step_ids,
        offsets,
    )


def _viterbi_decode(model: CharacterModel, lattices: Lattices) -> list[str]:
    """Return the lowest-cost decoding of each lattice."""
    return list(map("".join, _find_best_paths(model, lattices)))


def _find_best_paths(model: CharacterModel, lattices: Lattices) -> list[list[str]]:
    """Return the per-step outputs of each lattice's Viterbi path. Each step keeps only the best path per history."""
    arc_outputs, costs = zip(*(arc for step in lattices.steps for arc in step))
    arc_costs = np.array(costs)
    arc_counts = np.fromiter(map(len, lattices.steps), np.int64)
    is_deletion = np.array([not char for char in arc_outputs])
    arc_symbols = _encode_symbols(
        to_code_points([char or " " for char in arc_outputs])[0]
    )
    arc_offsets = lengths_to_offsets(arc_counts)
    step_offsets = lattices.offsets
    lengths = np.diff(lattices.offsets)

    lattice_ids = np.arange(len(lengths))
    path_costs = np.zeros(len(lengths))
    histories = np.full(len(lengths), _BOUNDARY_SYMBOL, np.uint64)
    backpointers = []
    for pos in range(lengths.max()):
        active = np.flatnonzero(lengths[lattice_ids] > pos)
        step_ids = lattices.step_ids[step_offsets[lattice_ids[active]] + pos]
        arcs = concat_ranges(arc_offsets[step_ids], arc_counts[step_ids])
        parents = np.repeat(active, arc_counts[step_ids])
        lattice_ids = lattice_ids[parents]
        prev_histories = histories[parents]
        symbols = arc_symbols[arcs]
        ends_word = symbols == _BOUNDARY_SYMBOL
        skip_scoring = is_deletion[arcs] | (
            ends_word & (prev_histories == _BOUNDARY_SYMBOL)
        )
        path_costs = (
            path_costs[parents]
            + arc_costs[arcs]
            - np.where(
                skip_scoring, 0, model.log_probabilities(prev_histories, symbols)
            )
        )
        next_histories = np.where(
            ends_word,
            symbols,
            _last(
                prev_histories << np.uint64(_SYMBOL_BITS) | symbols, _NGRAM_ORDER - 1
            ),
        )
        histories = np.where(skip_scoring, prev_histories, next_histories)
        order = np.lexsort((path_costs, histories, lattice_ids))
        best = order[
            np.append(
                True,
                (np.diff(lattice_ids[order]) != 0) | (np.diff(histories[order]) != 0),
            )
        ]
        lattice_ids = lattice_ids[best]
        path_costs = path_costs[best]
        histories = histories[best]
        backpointers.append((lattice_ids, arcs[best], parents[best]))

    best_arcs = np.zeros(step_offsets[-1], np.int64)
    paths = np.zeros(0, np.int64)
    for pos, (lattice_ids, arcs, parents) in reversed(list(enumerate(backpointers))):
        paths = np.append(paths, np.flatnonzero(lengths[lattice_ids] == pos + 1))
        best_arcs[step_offsets[lattice_ids[paths]] + pos] = arcs[paths]
        paths = parents[paths]
    decoded = [arc_outputs[arc] for arc in best_arcs.tolist()]
    bounds = step_offsets.tolist()
    return [decoded[start : end - 1] for start, end in zip(bounds, bounds[1:])]


def _find_fragmented_spans(
    model: CharacterModel, fragments: TokenizedTexts
) -> dict[int, str]:
    """Return candidate spans for repair as space-joined fragments, keyed by the index of their first fragment.

    Candidates are rare words that usually occur in the corpus with different letter repetition, runs of
    three or more single characters, and runs of fragments that may form a single corpus word.
    """
    words = fragments.vocabulary.to_numpy(zero_copy_only=False)
    token_ids = fragments.ids
    spellings = Spellings.of(words)
    skeletons = spellings.skeletons()
    lengths = np.diff(spellings.offsets)
    frequencies = np.maximum(model.frequencies(spellings.keys(), _SPELLING), 1)
    word_probs = frequencies.astype(float) / model.word_count()
    is_word = np.logical_and.reduceat(
        spellings.symbols != _BOUNDARY_SYMBOL, spellings.offsets[:-1]
    )
    is_variant = (
        model.frequencies(skeletons.keys(), _SKELETON) >= _DOUBLED_ODDS * frequencies
    )
    is_rare = (word_probs < _COMMON_WORD_FREQUENCY) | (frequencies < _PRIOR_COUNT)
    is_doubled = (
        is_word & is_variant & is_rare & (np.diff(skeletons.offsets) < lengths)
    )[token_ids]
    is_word = is_word[token_ids]
    is_single = (lengths == 1)[token_ids]

    has_next = np.ones(len(token_ids), bool)
    has_next[fragments.offsets[1:] - 1] = False
    is_single_pair = has_next & is_single & np.roll(is_single, -1)
    starts_run = (
        is_single_pair
        & np.roll(is_single_pair, -1)
        & (is_word | np.roll(is_word, -1) | np.roll(is_word, -2))
    )
    joins_next = starts_run | np.roll(starts_run, 1)
    joins_next |= _find_mergeable_gaps(
        model,
        skeletons,
        word_probs,
        token_ids,
        has_next & is_word & np.roll(is_word, -1),
    )

    is_candidate = is_doubled | joins_next | np.roll(joins_next, 1)
    first_idx, last_idx = (
        np.flatnonzero(is_candidate & ~is_joined).tolist()
        for is_joined in (np.roll(joins_next, 1), joins_next)
    )
    return {
        first: " ".join(words[token_ids[first : last + 1]])
        for first, last in zip(first_idx, last_idx)
    }


def _find_mergeable_gaps(
    model: CharacterModel,
    skeletons: Spellings,
    word_probs: np.ndarray,
    token_ids: np.ndarray,
    has_next: np.ndarray,
) -> np.ndarray:
    """Flag each fragment whose following gap is inside a run that is more likely one word than several.

    A run is extended from each fragment for as long as it matches the prefix of a corpus word.
    """
    fragment_keys = skeletons.keys()[token_ids]
    fragment_lengths = np.diff(skeletons.offsets)[token_ids]
    word_probs = word_probs[token_ids]
    first_symbols = skeletons.symbols[skeletons.offsets[:-1]][token_ids]
    last_symbols = skeletons.symbols[skeletons.offsets[1:] - 1][token_ids]
    overlaps = first_symbols == np.roll(last_symbols, 1)
    is_repeat_only = overlaps & (fragment_lengths == 1) & np.roll(has_next, 1)
    min_frequency = model.least_frequency()
    is_mergeable = np.zeros(len(token_ids), bool)
    # When consecutive fragments repeat one letter, starting runs at the first and last covers the rest.
    first_idx = last_idx = np.flatnonzero(
        has_next & ~(is_repeat_only & np.roll(is_repeat_only, -1))
    )
    keys, lengths, log_thresholds = (
        fragment_keys[first_idx],
        fragment_lengths[first_idx],
        np.log(word_probs[first_idx] * model.word_count()),
    )
    while len(first_idx):
        last_idx = last_idx + 1
        lengths = lengths - overlaps[last_idx]
        keys = keys + HASH_MULTIPLIER ** lengths.astype(np.uint64) * (
            fragment_keys[last_idx] - first_symbols[last_idx] * overlaps[last_idx]
        )
        lengths, log_thresholds = lengths + fragment_lengths[
            last_idx
        ], log_thresholds + np.log(_GAP_ODDS * word_probs[last_idx])
        prefix_hits = np.flatnonzero(
            model.frequencies(keys, _BEGINNING) >= min_frequency
        )
        frequencies = model.frequencies(keys[prefix_hits], _SKELETON)
        word_hits = prefix_hits[
            (frequencies >= min_frequency)
            & (np.log1p(frequencies) >= log_thresholds[prefix_hits])
        ]
        is_mergeable[
            concat_ranges(
                first_idx[word_hits], last_idx[word_hits] - first_idx[word_hits]
            )
        ] = True
        active = prefix_hits[has_next[last_idx[prefix_hits]]]
        first_idx, last_idx, keys, lengths, log_thresholds = (
            arr[active] for arr in (first_idx, last_idx, keys, lengths, log_thresholds)
        )
    return is_mergeable


def _merge_channel_candidates(
    written: str, is_spelled_out: bool, is_repeat: bool, is_shouted: bool
) -> LatticeStep:
    """Return the candidates for a fragment character or gap. `is_spelled_out` marks runs of single characters and their gaps."""
    if is_spelled_out:
        return _channel_candidates(written, written == " ", False, False, is_shouted)
    if written == " " or (is_repeat and written.isalpha()):
        return [(written, 0.0), ("", _MERGE_COST)]
    return [(written, 0.0)]


def _build_merge_lattices(spans: list[str]) -> Lattices:
    code_points, offsets = to_code_points([f"{span}\n" for span in spans])
    symbols = _encode_symbols(code_points)
    is_gap = code_points == ord(" ")
    is_whitespace = is_gap | (code_points == ord("\n"))
    is_single = ~is_whitespace & np.roll(is_whitespace, 1) & np.roll(is_whitespace, -1)
    is_spacing_gap = is_gap & np.roll(is_single, 1) & np.roll(is_single, -1)
    features = [
        is_spacing_gap | np.roll(is_spacing_gap, 1) | np.roll(is_spacing_gap, -1),
        symbols == np.roll(symbols, 1),
        np.repeat(np.fromiter(map(str.isupper, spans), bool), np.diff(offsets)),
    ]
    return _assemble_lattices(_merge_channel_candidates, code_points, features, offsets)


def _merge_fragments(
    model: CharacterModel, spans: list[str]
) -> dict[str, list[tuple[int, int, str]]]:
    """Map each repairable span to its repairs, as (first fragment index, last fragment index, word) tuples."""
    chunk_starts = {span: range(0, len(span), _CHUNK_LENGTH) for span in spans}
    chunks = [
        text[max(0, offset - _MARGIN) : offset + _CHUNK_LENGTH + _MARGIN]
        for text in spans
        for offset in chunk_starts[text]
    ]
    paths = iter(_find_best_paths(model, _build_merge_lattices(chunks)))
    candidates = []
    for span in spans:
        path = list(
            chain.from_iterable(
                next(paths)[min(offset, _MARGIN) :][:_CHUNK_LENGTH]
                for offset in chunk_starts[span]
            )
        )
        if "" not in path:
            continue
        start = first = 0
        for end in (pos for pos, output in enumerate([*path, " "]) if output == " "):
            original = span[start:end]
            word = "".join(path[start:end])
            last = first + original.count(" ")
            if (
                len(word) < len(original)
                and word.isalpha()
                and any(map(str.isalpha, original))
            ):
                candidates.append((span, original, (first, last, word)))
            start, first = end + 1, last + 1

    repairs = {}
    if candidates:
        is_plausible = _is_plausible_merge(
            model,
            [repair[2] for *_, repair in candidates],
            [text.split() for _, text, _ in candidates],
        )
        for span, _, repair in compress(candidates, is_plausible):
            repairs.setdefault(span, []).append(repair)
    return repairs


def _is_plausible_merge(
    model: CharacterModel, words: list[str], written: list[list[str]]
) -> np.ndarray:
    """Check that each word is in the corpus and, unless spelled out, far more likely than its fragments co-occurring."""
    fragment_counts = np.fromiter(map(len, written), np.int64)
    fragments = Spellings.of(list(chain.from_iterable(written)))
    word_starts = lengths_to_offsets(fragment_counts)[:-1]
    total_words = model.word_count()
    fragment_log_probs = np.log(
        np.maximum(model.frequencies(fragments.keys(), _SPELLING), 1) / total_words
    )
    merged = Spellings.of(words)
    original_lengths = np.add.reduceat(np.diff(fragments.offsets), word_starts)
    log_odds = (original_lengths - np.diff(merged.offsets)) * np.log(_DOUBLED_ODDS) + (
        fragment_counts - 1
    ) * np.log(_GAP_ODDS)
    is_spelled_out = (fragment_counts >= 3) & (original_lengths == fragment_counts)
    frequencies = model.frequencies(merged.keys(), _SPELLING)
    word_log_probs = np.log(np.maximum(frequencies, 1) / total_words)
    is_more_likely = (
        word_log_probs >= np.add.reduceat(fragment_log_probs, word_starts) + log_odds
    )
    # Words of the same language co-occur far more often than chance, so only merge a pair into a word that is
    # more frequent than its rarer fragment.
    is_more_likely &= (fragment_counts != 2) | (
        word_log_probs > np.minimum.reduceat(fragment_log_probs, word_starts)
    )
    return (frequencies >= model.least_frequency()) & (is_spelled_out | is_more_likely)


def train_character_model(documents: DataFrame) -> CharacterModel:
    """Train a model by counting words and their character n-grams in the `text` column, skipping nulls.

    Counts are pre-aggregated per partition, so at most one table per task is shuffled and only one is collected.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), 8 * SLICE_BYTES
            ):
                tokens = split_words(batch["text"][row_slice])
                _add_ngram_counts(counts, tokens)
                _add_word_counts(counts, tokens)
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": buckets.astype(np.int32), "count": counts[buckets]}
        )

    partial_counts_df = (
        documents.select("text")
        .dropna()
        .mapInArrow(count_ngrams, "cell int, count long")
    )
    totals = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counts = np.zeros(_NUM_BUCKETS, np.float32)
    counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return CharacterModel(counts)


def _add_word_counts(counts: np.ndarray, tokens: TokenizedTexts) -> None:
    words = split_words(pc.replace_substring_regex(tokens.vocabulary, r"\P{L}+", " "))
    weights = np.bincount(
        words.ids, np.bincount(tokens.ids)[words.text_numbers()]
    ).astype(np.int64)
    spellings = Spellings.of(words.vocabulary.to_numpy(zero_copy_only=False))
    skeletons = spellings.skeletons()
    for keys, salts, increments in (
        (spellings.keys(), _SPELLING, weights),
        (skeletons.keys(), _SKELETON, weights),
        (
            skeletons.beginnings(),
            _BEGINNING,
            np.repeat(weights, np.diff(skeletons.offsets)),
        ),
    ):
        for salt in salts:
            np.add.at(counts, _word_buckets(keys, salt), increments)


def _add_ngram_counts(counts: np.ndarray, tokens: TokenizedTexts) -> None:
    code_points, offsets = to_code_points(
        [f"{word} " for word in tokens.vocabulary.to_numpy(zero_copy_only=False)]
    )
    symbols = _encode_symbols(code_points)
    weights = np.repeat(np.bincount(tokens.ids), np.diff(offsets))
    histories = np.zeros(len(symbols), np.uint64)
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, _NGRAM_ORDER):
        lagged_symbols = np.roll(symbols, lag)
        histories |= lagged_symbols * in_word << np.uint64(_SYMBOL_BITS * (lag - 1))
        in_word &= lagged_symbols != _BOUNDARY_SYMBOL
    should_count = (symbols != _BOUNDARY_SYMBOL) | (histories != _BOUNDARY_SYMBOL)
    ngrams = pa.array(
        histories << np.uint64(_SYMBOL_BITS) | symbols
    ).dictionary_encode()
    weights = np.bincount(ngrams.indices.to_numpy(), weights * should_count).astype(
        np.int64
    )
    histories, symbols = np.divmod(
        ngrams.dictionary.to_numpy(), np.uint64(2**_SYMBOL_BITS)
    )
    for order in range(1, _NGRAM_ORDER + 1):
        for buckets in _ngram_buckets(histories, symbols, order):
            np.add.at(counts, buckets, weights)


def deobfuscate(
    documents: DataFrame, model: CharacterModel, restored_column: str = "restored"
) -> DataFrame:
    """Add a column containing the full `text` with obfuscated words restored. Null text yields an empty string.

    All rows and columns are preserved, except that an existing `restored_column` is overwritten.
    """
    restored = apply_text_udf(
        lambda texts: model.restore(texts), "string", F.col("text")
    )
    return documents.withColumn(restored_column, restored)
