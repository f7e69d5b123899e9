"""Restore obfuscated words (``st00pid``, ``i d i o t``, ``looooser``) with a noisy channel model.

Each potentially obfuscated character can be kept, replaced with a lookalike letter, or deleted.
These candidates form a lattice, and the Viterbi algorithm finds the most likely path given a
character language model of the corpus and a cost for each edit. All paths converge after three
consecutive unambiguous characters, so the segments between them are decoded independently in
vectorised batches, and plain text adds almost no overhead.
"""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    portions,
    concat_ranges,
    find_runs,
)
from tillroll.llm.frames import slice_batches
from tillroll.llm.texts import Texts

# The letters that digits and special characters commonly stand for.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Separators inserted between letters to split a word, and the maximum number per gap.
SEPARATORS = " .-_*"
MAX_GAP_WIDTH = 3
# Invisible separators: the soft hyphen and zero-width characters.
INVISIBLE_CHARACTERS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Single-letter words that can legitimately precede a spelled-out word.
ONE_LETTER_WORDS = "a"

# Edit costs are the log-odds that the character is intended as written. Within a spelled-out word,
# a gap is more likely than not to be an inserted separator.
SUBSTITUTION_COST = 2.0
SEPARATOR_COST = -2.0
WORD_GAP_COST = 3.0
INNER_PUNCTUATION_COST = 3.0
DOUBLING_COST = 8.0
ELONGATION_COST = 0.2

# The vocabulary is a to z plus one symbol for each of these character classes. Accents are ignored.
_LETTER, _DIGIT, _SPACE, _STOP, _EXCLAMATION, _SIGN = range(26, 32)
# Approximate number of characters that share each class's probability mass.
_CHARACTER_CLASS_SIZES = {_DIGIT: 10, _STOP: 2, _EXCLAMATION: 2, _SIGN: 10}
# Reserve probability mass for unseen symbols, however frequent the context.
_MIN_BACKOFF_WEIGHT = 0.1
_BITS, _ORDER = 5, 4
_CONTEXT_LENGTH = _ORDER - 1
_NUM_STATES = 1 << _BITS * _CONTEXT_LENGTH
_EMPTY_SYMBOL = -1
_MAX_CONSECUTIVE_SIGNS = 6

# Decode in segments of at most this many characters to bound lattice memory usage.
_SEGMENT_LENGTH = 256
_CHARACTERS_PER_BATCH = 1 << 15
_COST_STEPS = 1 << 16
# Sentinel outside the Unicode range, used to delimit concatenated texts.
_BOUNDARY_CODE_POINT = 0x110000


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram language model.

    ``costs[ngram]`` is the negative log-probability of the last symbol given the previous three.
    """

    symbol_of: np.ndarray
    costs: np.ndarray

    def restore(self, texts: Texts) -> Texts:
        """Return the most likely deobfuscated form of each text, lowercased."""
        code_points = _to_code_points(texts)
        symbols = self.symbol_of[code_points]
        lattice = _Lattice.of(code_points, symbols)
        starts, lengths = lattice.stretches()
        for batch in portions(lengths, _CHARACTERS_PER_BATCH):
            positions, replacements = _viterbi(
                self.costs, symbols, lattice, starts[batch], lengths[batch]
            )
            code_points[positions] = np.where(
                replacements == _EMPTY_SYMBOL, _EMPTY_SYMBOL, replacements + ord("a")
            )
        return _from_code_points(code_points[code_points != _EMPTY_SYMBOL])


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a language model from the character 4-gram counts of all texts.

    The vocabulary has 32 symbols, so the driver collects at most about a million counts.
    """
    symbol_table = _build_symbol_table()

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_STATES << _BITS, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                _encode_ngrams(symbol_table[_to_code_points(Texts.of(batch["text"]))]),
                1,
            )
        ngrams = np.flatnonzero(counts)
        yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})

    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        count_ngrams, "gram long, count long"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("count")).toArrow()
    counts = np.bincount(
        *(column.to_numpy() for column in totals.columns), _NUM_STATES << _BITS
    )
    return CharacterModel(symbol_table, _compute_witten_bell_costs(counts))


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    bigrams = symbols[:-1].astype(np.int32) << _BITS | symbols[1:]
    return bigrams[:-2] << 2 * _BITS | bigrams[2:]


def _compute_witten_bell_costs(counts: np.ndarray) -> np.ndarray:
    """Compute negative log-probabilities with interpolated Witten-Bell smoothing."""
    # Discount counts by one so that a one-off obfuscation cannot raise its own probability.
    counts = np.maximum(counts - 1, 0).reshape((1 << _BITS,) * _ORDER)
    probs = np.full(1 << _BITS, 1 / (1 << _BITS))
    for n_dropped in range(_CONTEXT_LENGTH, -1, -1):
        ngram_counts = counts.sum(axis=tuple(range(n_dropped)))
        total = ngram_counts.sum(axis=-1, keepdims=True)
        n_distinct = (ngram_counts > 0).sum(axis=-1, keepdims=True)
        backoff_weight = np.maximum(n_distinct, 1) + _MIN_BACKOFF_WEIGHT * total
        probs = (ngram_counts + backoff_weight * probs) / (total + backoff_weight)
    for symbol, class_size in _CHARACTER_CLASS_SIZES.items():
        probs[..., symbol] /= class_size
    return -np.log(probs).astype(np.float32).ravel()


@dataclass(frozen=True)
class _Lattice:
    """Candidate edits and costs per ambiguous position: up to two substitutions and a deletion."""

    places: np.ndarray
    readings: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray, symbols: np.ndarray) -> _Lattice:
        ascii_codes = np.minimum(code_points, 127).astype(np.uint8)
        is_letter = symbols <= _LETTER
        is_homoglyph = _is_in_charset(ascii_codes, "".join(HOMOGLYPHS))
        in_word = is_letter | is_homoglyph
        is_separator = _is_in_charset(ascii_codes, SEPARATORS)

        isolated = np.flatnonzero(in_word & ~_shift(-1, in_word) & ~_shift(1, in_word))
        is_gap, follows_word = _find_spelling_gaps(
            ascii_codes, isolated, is_letter, is_separator
        )
        is_inner_punct = (
            is_separator
            & (symbols != _SPACE)
            & _shift(-1, is_letter)
            & _shift(1, is_letter)
        )
        is_double = in_word & (code_points == _shift(-1, code_points))
        # Double letters are common, but triple letters and three consecutive doubles are rare.
        between_doubles = is_double & _shift(-2, is_double) & _shift(2, is_double)
        is_elongated = is_double & (_shift(-1, is_double) | _shift(1, is_double))
        is_elongated |= (
            between_doubles | _shift(-2, between_doubles) | _shift(2, between_doubles)
        )

        # Preserve standalone numbers and trailing exclamation marks.
        letter_behind = is_letter.copy()
        letter_ahead = is_letter.copy()
        for _ in range(_MAX_CONSECUTIVE_SIGNS):
            letter_behind |= is_homoglyph & _shift(-1, letter_behind)
            letter_ahead |= is_homoglyph & _shift(1, letter_ahead)
        continues_word = in_word & (symbols != _EXCLAMATION)
        is_candidate = letter_ahead | letter_behind & (
            continues_word | _shift(1, continues_word)
        )
        is_candidate |= _shift(-1, is_gap) | _shift(1, is_gap)

        positions = np.flatnonzero(
            is_candidate & (is_homoglyph | is_double) | is_gap | is_inner_punct
        )
        substitutions = np.full((128, 3), _EMPTY_SYMBOL, np.int8)
        for glyph, letters in HOMOGLYPHS.items():
            substitutions[ord(glyph), : len(letters)] = [
                ord(char) - ord("a") for char in letters
            ]
        replacements = substitutions[ascii_codes[positions]]
        costs = np.where(
            replacements == _EMPTY_SYMBOL, np.inf, SUBSTITUTION_COST
        ).astype(np.float32)
        deletion_masks = (is_elongated, follows_word, is_gap, is_inner_punct, is_double)
        costs[:, -1] = np.select(
            [mask[positions] for mask in deletion_masks],
            [
                ELONGATION_COST,
                WORD_GAP_COST,
                SEPARATOR_COST,
                INNER_PUNCTUATION_COST,
                DOUBLING_COST,
            ],
            np.inf,
        )
        return cls(positions, replacements, costs)

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each segment in which paths can diverge."""
        first_indices, ends = merge_spans(
            self.places, self.places + _CONTEXT_LENGTH, np.zeros(len(self.places))
        )
        starts = self.places[first_indices]
        n_segments = (ends - starts) // _SEGMENT_LENGTH + 1
        starts = (
            np.repeat(starts, n_segments)
            + concat_ranges(0, n_segments) * _SEGMENT_LENGTH
        )
        return starts, np.minimum(
            np.repeat(ends, n_segments) - starts + 1, _SEGMENT_LENGTH
        )


def _find_spelling_gaps(
    ascii_codes: np.ndarray,
    isolated: np.ndarray,
    is_letter: np.ndarray,
    is_separator: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the separators between the ``isolated`` characters of spelled-out words.

    Also returns a mask of the subset that may instead follow a single-letter word.
    """
    width = _shift(1, isolated) - isolated - 1
    is_gap = (width > 0) & (width <= MAX_GAP_WIDTH)
    gap_pattern = np.zeros(len(isolated), np.int64)
    for step in range(1, MAX_GAP_WIDTH + 1):
        is_gap &= is_separator[isolated + step] | (width < step)
        gap_pattern = np.where(
            width < step, gap_pattern, gap_pattern << 8 | ascii_codes[isolated + step]
        )
    # Require a nearby letter at the same spacing so that digit sequences are not treated as words.
    neighbours = (
        (_shift(i, isolated), isolated + i * (width + 1)) for i in range(-3, 5)
    )
    is_gap &= np.any(
        [is_letter[pos] & (pos == expected) for pos, expected in neighbours], axis=0
    )
    # A single gap between short words is normal, so require two consecutive identical gaps.
    is_continuation = (
        is_gap & _shift(-1, is_gap) & (gap_pattern == _shift(-1, gap_pattern))
    )
    is_first_gap = _shift(1, is_continuation) & ~is_continuation

    def build_mask(gaps: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(ascii_codes), bool)
        mask[concat_ranges(isolated[gaps] + 1, width[gaps])] = True
        return mask

    return build_mask(is_first_gap | is_continuation), build_mask(
        is_first_gap & _is_in_charset(ascii_codes[isolated], ONE_LETTER_WORDS)
    )


def _is_in_charset(ascii_codes: np.ndarray, charset: str) -> np.ndarray:
    table = bytes(chr(code) in charset for code in range(256))
    return np.frombuffer(ascii_codes.tobytes().translate(table), bool)


def _shift(offset: int, values: np.ndarray) -> np.ndarray:
    """Return the value ``offset`` positions ahead of each element, wrapping around."""
    return np.roll(values, -offset)


def _viterbi(
    ngram_costs: np.ndarray,
    symbols: np.ndarray,
    lattice: _Lattice,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit positions and replacement symbols on each segment's lowest-cost path.

    Each path tracks its segment, its last three symbols, its cost, and a backpointer into a shared
    edit log, in which each entry points to the previous edit.
    """
    segment, state = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for lag in range(_CONTEXT_LENGTH, 0, -1):
        state = state << _BITS | symbols[starts - lag]
    cost, backpointer = np.zeros(len(starts), np.float32), np.full(len(starts), -1)
    cursor = np.searchsorted(lattice.places, starts)
    edit_log = [np.empty((3, 0), np.int64)]
    n_edits = 0
    final_pointers = []

    for step in range(int(lengths.max())):
        position = starts[segment] + step
        is_ambiguous = (
            lattice.places[np.minimum(cursor, len(lattice.places) - 1)] == starts + step
        )
        branching = np.flatnonzero(is_ambiguous[segment])
        branch, arc = np.nonzero(np.isfinite(lattice.costs[cursor[segment[branching]]]))
        branch = branching[branch]
        n_unchanged = len(segment)
        parent = np.concatenate([np.arange(n_unchanged), branch])
        symbol = np.concatenate(
            [symbols[position], lattice.readings[cursor[segment[branch]], arc]]
        )
        cost = np.concatenate(
            [cost, cost[branch] + lattice.costs[cursor[segment[branch]], arc]]
        )
        cursor += is_ambiguous

        segment, state, backpointer = (
            segment[parent],
            state[parent],
            backpointer[parent],
        )
        ngram = state << _BITS | np.maximum(symbol, 0)
        cost += np.where(symbol == _EMPTY_SYMBOL, 0, ngram_costs[ngram])
        state = np.where(symbol == _EMPTY_SYMBOL, state, ngram % _NUM_STATES)

        # Keep the lowest-cost path per segment and state, or per segment at its final step.
        is_done = lengths[segment] == step + 1
        group_key = segment * _NUM_STATES + np.where(is_done, 0, state)
        order = np.argsort(
            (group_key << 32) + (cost * _COST_STEPS).astype(np.int64), kind="stable"
        )
        best = order[find_runs(group_key[order])[0]]
        edited = best[best >= n_unchanged]
        edit_log.append(
            np.stack([backpointer[edited], position[parent[edited]], symbol[edited]])
        )
        backpointer[edited] = n_edits + np.arange(len(edited))
        n_edits += len(edited)
        final_pointers.append(backpointer[best[is_done[best]]])
        segment, state, cost, backpointer = (
            array[best[~is_done[best]]] for array in (segment, state, cost, backpointer)
        )

    predecessors, positions, replacements = np.concatenate(edit_log, axis=1)
    on_best_path = np.zeros(n_edits, bool)
    entries = np.concatenate(final_pointers)
    while len(entries := entries[entries >= 0]):
        on_best_path[entries], entries = True, predecessors[entries]
    return positions[on_best_path], replacements[on_best_path]


def _build_symbol_table() -> np.ndarray:
    """Build a lookup table from code points to model symbols."""
    table = np.full(_BOUNDARY_CODE_POINT + 1, _SIGN, np.int8)
    for code_point in range(1 << 16):
        character = chr(code_point)
        if character.isalpha():
            base = string.ascii_lowercase.find(
                unicodedata.normalize("NFKD", character)[0].lower()
            )
            table[code_point] = _LETTER if base < 0 else base
        elif character.isdigit() or character.isspace():
            table[code_point] = _DIGIT if character.isdigit() else _SPACE
    table[list(b".,;:")], table[list(b"!?")], table[_BOUNDARY_CODE_POINT] = (
        _STOP,
        _EXCLAMATION,
        _SPACE,
    )
    return table


def _to_code_points(texts: Texts) -> np.ndarray:
    """Encode visible text as lowercase code points, with context-length padding around each text."""
    padding = _BOUNDARY_CODE_POINT.to_bytes(4, "little") * _CONTEXT_LENGTH
    spans = pairwise(texts.offsets.tolist())
    encoded = [
        _extract_visible_text(texts.data[start:end]).lower().encode("utf-32-le")
        for start, end in spans
    ]
    return np.frombuffer(bytearray(padding).join([b"", *encoded, b""]), "<i4")


def _extract_visible_text(data: bytes) -> str:
    text = data.decode(errors="replace")
    for character in INVISIBLE_CHARACTERS:
        text = text.replace(character, "")
    return text


def _from_code_points(code_points: np.ndarray) -> Texts:
    boundaries = np.flatnonzero(code_points == _BOUNDARY_CODE_POINT)[
        ::_CONTEXT_LENGTH
    ].tolist()
    encoded = [
        str(code_points[start + _CONTEXT_LENGTH : end].data, "utf-32-le").encode()
        for start, end in pairwise(boundaries)
    ]
    return Texts(
        b"".join(encoded),
        lengths_to_offsets(np.array([len(text) for text in encoded], np.int64)),
    )
