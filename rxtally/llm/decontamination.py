"""Detect exact and approximate matches of benchmark items in documents.

Every word of a document starts an item-sized window. The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016)
encodes a window with a random walk: each step emits the current character, and a random bit determined by the step
and the character decides whether to advance. Walks over similar strings resynchronise after an edit, so a small
edit distance gives a small Hamming distance. Each hash samples some steps of one walk. Hash tables, one per walk,
are added until edited copies of the items are found at the target recall. Each window that collides with an item
and passes an n-gram filter is verified by exact edit distance.

As in EmbedJoin (Zhang and Zhang, 2017), walks are truncated and each item is also hashed from every later word.
This lets one walk handle items of any length, samples every part of an item, and makes an edit at the start no more
harmful than one elsewhere. An item that shares a prompt with many others is matched on the rest of its text.

A document may contain only part of an item, for example after line deduplication. When the full item does not
match, its passages around each collision are verified in the same way.
"""

import logging
import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain
from os.path import commonprefix
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, pmod, xxhash64, zeroifnull

from rxtally.frames import union_all
from rxtally.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    take_unchecked,
    concat_ranges,
    run_offsets,
)
from rxtally.llm.edit_distance import find_closest_substring, edit_distance_lower_bound
from rxtally.llm.frames import unique_column_name
from rxtally.llm.texts import CharacterTable, Words, map_texts, sanitized_text
from rxtally.storage.scratch import materialize

log = logging.getLogger(__name__)

BLOCK_CHARACTERS = 1_000_000
SAMPLES_PER_HASH = 10
# Passages use shorter walks because they fit few full windows, and a single edit invalidates most of those.
SAMPLES_PER_PASSAGE_HASH = 7

_MAX_HASH_TABLES = 100
# After this many samples, few windows still match an indexed prefix hash, so the rest are pruned.
_EARLY_SAMPLES = 5
# A walk advances about three characters per sample, so budgeting this many leaves short items with several windows.
_CHARACTERS_PER_SAMPLE = 5
_CALIBRATION_COPIES = 2000
_MAX_RARE_HASH_ITEMS = 8
_NGRAM_FILTER_LENGTH = 50
# Shared prompts are detected using substrings as long as a passage walk.
_PROMPT_LENGTH = 3 * SAMPLES_PER_PASSAGE_HASH
# Scripts from Thai on are often written without spaces, so each of their characters starts a window.
_UNSPACED_SCRIPTS_START = 0x0E00
_SLICE_BYTES = 2**18
_LEAKS_TYPE = "array<struct<item_id:long,edits:long,start:long,end:long>>"

_NORMALIZATION_TABLE = CharacterTable(
    lambda char: ord(char.lower()[0] if char.isalnum() else " ")
)

# The start of a colliding window, and the min and max offsets of the item windows it collides with.
_Hit = tuple[int, int, int]
# Edit distance, start offset and end offset.
_Match = tuple[int, int, int]


class MatchTolerance(NamedTuple):
    """Thresholds that determine whether a match counts as a leak.

    Texts are compared as lower-case words, without punctuation. An item leaks if its edit distance to a substring
    of a document is at most ``edit_share`` times its length. ``recall`` is the target detection rate for copies
    with the maximum allowed number of random edits.

    Items under ``min_length`` characters require an exact, whole-word match. If they also have fewer than
    ``min_words`` words, such as "yes", a match is not evidence of a leak, so they are skipped and counted in a
    warning. For this check, two characters count as one word in scripts without spaces.

    An item also leaks if one of its passages does, at the same ``edit_share`` and ``recall``. A passage may start at
    any word, and has at least ``passage_words`` distinct words and ``passage_length`` characters. A prompt (text
    shared by many items that makes up the smaller part of each) counts towards neither minimum.
    """

    edit_share: float = 0.1
    min_length: int = 20
    recall: float = 0.99
    passage_words: int = 8
    passage_length: int = 50
    min_words: int = 2


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_characters: int = BLOCK_CHARACTERS,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``edits``, ``start`` and ``end`` for each item's best match in each document.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Exact matches that start at a word boundary are always
    found, and matches outside the tolerance are never reported. Offsets are in code points of the original text,
    and ``end`` is exclusive. For a partial leak, the row describes the best-matching passage, extended in both
    directions while the texts agree.

    Null and empty texts never match. Rows of both tables are processed independently, even if their ids are
    duplicated or null. Documents are not shuffled: the benchmark is indexed in blocks of about
    ``block_characters`` characters, and the documents are scanned once per block.
    """
    items_df = benchmark.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    num_blocks = max(
        math.ceil(
            items_df.agg(zeroifnull(F.sum(length("text")))).first()[0]
            / block_characters
        ),
        1,
    )
    leak_dfs = []
    for block in range(num_blocks):
        rows = items_df.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block
        ).collect()
        index = ItemIndex(
            sorted(map(tuple, rows), key=lambda item: item[1]), tolerance, seed
        )
        leak_dfs.append(
            materialize(
                documents.select("doc_id", inline(_leaks_column(index))), "leaks"
            )
        )
    return union_all(leak_dfs)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Drop every row whose ``doc_id`` is reported by ``find_leaks``. Null ids are treated as equal."""
    leak_id_col = unique_column_name(documents, "leaking_id")
    leaks_df = find_leaks(documents, benchmark, tolerance).select(
        col("doc_id").alias(leak_id_col)
    )
    return documents.join(
        leaks_df, col("doc_id").eqNullSafe(col(leak_id_col)), "left_anti"
    )


class Tape(NamedTuple):
    """Texts encoded for CGK walks: a hash byte per character, and a lookahead byte with one bit for each of eight."""

    symbols: np.ndarray
    ahead: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "Tape":
        code_points = words.points
        char_hashes = np.pad(code_points, (0, 8 * SAMPLES_PER_HASH + 8)) * np.uint32(
            GOLDEN_GAMMA >> 32
        )
        lookahead = (char_hashes >> 31).astype(np.uint8)
        for num_bits in (1, 2, 4):
            lookahead = lookahead[:-num_bits] + lookahead[num_bits:] * np.uint8(
                2**num_bits
            )
        is_space = code_points == ord(" ")
        starts = np.flatnonzero(
            (np.roll(is_space, 1) & ~is_space)
            | (code_points >= _UNSPACED_SCRIPTS_START)
        )
        return cls((char_hashes >> 24).astype(np.uint8), lookahead, starts)


class Walk(NamedTuple):
    """A CGK random walk and its sampled steps.

    Each step depends on one bit of the current character, and samples are at most eight steps apart. ``strides``
    precomputes the distance between consecutive samples for all 256 bit patterns, so intermediate steps are skipped.
    """

    strides: np.ndarray

    @classmethod
    def of(cls, advance_bits: np.ndarray, sampled_steps: np.ndarray) -> "Walk":
        """Build a walk that advances past a character with a given bit when ``advance_bits[step, bit]`` is 1."""
        strides = np.zeros((len(sampled_steps), 256), np.intp)
        for stride, segment in zip(strides, np.split(advance_bits, sampled_steps)):
            for step_bits in segment:
                stride += step_bits[np.arange(256) >> stride & 1]
        return cls(strides)

    @classmethod
    def random(
        cls, rng: np.random.Generator, num_samples: int = SAMPLES_PER_HASH
    ) -> "Walk":
        steps = np.cumsum(rng.integers(4, 9, num_samples)) - 4
        return cls.of(rng.integers(2, size=(steps[-1], 2)), steps)

    def hashes(self, tape: Tape) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the running hash and position of every window after each sample. Both arrays are reused."""
        positions = tape.starts.copy()
        hashes = np.ones(len(tape.starts), np.uint64)
        for stride in self.strides:
            _hash_next_sample(tape, stride, hashes, positions)
            yield hashes, positions


class _HashTable:
    """Hash index of all item windows for one walk. Short items use only the first samples.

    Windows of an item with equal hashes, as in a run of zeros, collapse into one entry with their min and max offset.
    """

    def __init__(self, walk: Walk, items: Words, tape: Tape):
        hashes, positions = map(
            np.array,
            zip(
                *[
                    (hashes.copy(), positions.copy())
                    for hashes, positions in walk.hashes(tape)
                ]
            ),
        )
        item_idx = items.rows_at(tape.starts)
        max_samples = -(-np.diff(items.offsets)[item_idx] // _CHARACTERS_PER_SAMPLE)
        sample_counts = np.minimum(
            (positions < items.offsets[item_idx + 1]).sum(axis=0), max_samples
        )
        windows = np.flatnonzero(
            (sample_counts == sample_counts[np.searchsorted(item_idx, item_idx)])
            & (sample_counts > 0)
        )
        windows = windows[
            np.argsort(hashes[sample_counts[windows] - 1, windows], kind="stable")
        ]
        prefix_hashes = hashes[:_EARLY_SAMPLES][-1, windows]
        hashes, item_idx = (
            hashes[sample_counts[windows] - 1, windows],
            item_idx[windows],
        )
        window_offsets = (tape.starts[windows] - items.offsets[item_idx] - 1).astype(
            np.int32
        )
        run_bounds = np.union1d(run_offsets(hashes), run_offsets(item_idx))
        distinctive_mask = _is_distinctive(
            hashes[run_bounds[:-1]], item_idx[run_bounds[:-1]]
        )
        first_idx = run_bounds[:-1][distinctive_mask]
        last_idx = run_bounds[1:][distinctive_mask] - 1
        self._walk = walk
        self._sample_counts = set(sample_counts[windows].tolist())
        self._hashes = hashes[first_idx]
        self._items = item_idx[first_idx].astype(np.int32)
        self._shifts = np.column_stack(
            [window_offsets[first_idx], window_offsets[last_idx]]
        )
        # A bitmap over the leading hash bits rejects nearly all windows before the binary search.
        self._spare_bits = 64 - max(8 * len(windows), 2**17).bit_length()
        self._occupied = np.zeros(2 ** (64 - self._spare_bits), dtype=bool)
        self._occupied[np.append(self._hashes, prefix_hashes) >> self._spare_bits] = (
            True
        )

    def collisions(self, tape: Tape) -> np.ndarray:
        """Return one row per collision: item index, window start, and min and max offset within the item."""
        batches = [np.empty((0, 4), np.int64)]
        starts, positions, hashes = (
            tape.starts,
            tape.starts.copy(),
            np.ones(len(tape.starts), np.uint64),
        )
        for num_samples, stride in enumerate(self._walk.strides, 1):
            _hash_next_sample(tape, stride, hashes, positions)
            if num_samples in self._sample_counts:
                windows = self._maybe_indexed(hashes)
                lo, hi = (
                    np.searchsorted(self._hashes, hashes[windows], side)
                    for side in ("left", "right")
                )
                entries = concat_ranges(lo, hi - lo)
                hit_starts = np.repeat(starts[windows], hi - lo)
                batches.append(
                    np.column_stack(
                        [self._items[entries], hit_starts, self._shifts[entries]]
                    )
                )
            if num_samples == _EARLY_SAMPLES:
                windows = self._maybe_indexed(hashes)
                starts, positions, hashes = (
                    take_unchecked(values, windows)
                    for values in (starts, positions, hashes)
                )
        return np.concatenate(batches)

    def _maybe_indexed(self, hashes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            take_unchecked(self._occupied, (hashes >> self._spare_bits).view(np.int64))
        )


class _NgramFilter:
    """Filters out false positives by counting the 4-grams that the text and item share around each collision.

    An edit changes at most four 4-grams, and shifts the others by at most one position.
    """

    def __init__(self, items: Words, tape: Tape, tolerance: MatchTolerance):
        lengths = np.minimum(
            np.diff(items.offsets) - 2,
            min(_NGRAM_FILTER_LENGTH, tolerance.passage_length),
        )
        max_edits = (tolerance.edit_share * lengths).astype(int) + 1
        self._needed = lengths - 3 - 4 * max_edits
        self._drift = int(max_edits.max())
        self._symbols = np.pad(tape.symbols, _NGRAM_FILTER_LENGTH)
        self._firsts = items.offsets + 1

    def __call__(self, tape: Tape, collisions: np.ndarray) -> np.ndarray:
        """Return the collisions to verify. Those with multiple offsets in their item always pass."""
        item_idx, start, min_offset, max_offset = collisions.T
        width = 2 * _NGRAM_FILTER_LENGTH
        margin = _NGRAM_FILTER_LENGTH + self._drift
        item_windows = sliding_window_view(self._symbols, width)[
            self._firsts[item_idx] + min_offset
        ].T.copy()
        text_windows = sliding_window_view(np.pad(tape.symbols, margin), 2 * margin)[
            start
        ].T.copy()
        shared_ngrams = np.zeros((width - 3, len(item_idx)), dtype=bool)
        for shift in range(2 * self._drift + 1):
            char_matches = item_windows == text_windows[shift : shift + width]
            bigram_matches = char_matches[:-1] & char_matches[1:]
            shared_ngrams |= bigram_matches[:-2] & bigram_matches[2:]
        cumulative_counts = shared_ngrams.cumsum(axis=0, dtype=np.uint8)
        max_shared = (
            cumulative_counts[_NGRAM_FILTER_LENGTH - 3 :]
            - cumulative_counts[: 3 - _NGRAM_FILTER_LENGTH]
        ).max(axis=0)
        return collisions[
            (max_shared >= self._needed[item_idx]) | (min_offset != max_offset)
        ]


class _Passages:
    """Enumerates the passages of one item as (start, end, max edits) rows.

    If a passage within the tolerance can be split into two, one of them is also within it, so only unsplittable
    passages are listed. For each start word, the index of the last word is in ``[_earliest, _latest)``.
    """

    def __init__(self, text: str, word_spans: np.ndarray, tolerance: MatchTolerance):
        self._starts, self._ends, next_starts = word_spans.T.copy()
        self._before = lengths_to_offsets(next_starts - self._starts)[:-1]
        self._through = self._before + self._ends - self._starts
        self._edit_share = tolerance.edit_share
        words = [text[start:end] for start, end, _ in word_spans.tolist()]
        min_last_idx = np.searchsorted(
            self._through, self._before + tolerance.passage_length
        ).tolist()
        earliest_ends, word_counts = [], Counter()
        for last_idx, word in enumerate(words):
            word_counts[word] += 1
            while (
                len(word_counts) >= max(tolerance.passage_words, 1)
                and last_idx >= min_last_idx[len(earliest_ends)]
            ):
                evicted_word = words[len(earliest_ends)]
                earliest_ends.append(last_idx)
                word_counts[evicted_word] -= 1
                if not word_counts[evicted_word]:
                    del word_counts[evicted_word]
        self._earliest = np.array(earliest_ends, np.intp)
        self._latest = np.append(self._earliest, len(words)).take(
            self._earliest + 1, mode="clip"
        )
        self._reach = self._ends[self._latest - 1]

    def shortest(self) -> np.ndarray:
        """Return the shortest passage starting at each word."""
        return self._rows(np.arange(len(self._earliest)), self._earliest)

    def around(self, least: int, greatest: int) -> np.ndarray:
        """Return all passages of each start word that has a passage overlapping offsets ``[least, greatest]``."""
        stop = min(self._starts.searchsorted(greatest, "right"), len(self._earliest))
        first_idx = np.arange(self._reach.searchsorted(least, "right"), stop)
        counts = self._latest[first_idx] - self._earliest[first_idx]
        return self._rows(
            first_idx.repeat(counts), concat_ranges(self._earliest[first_idx], counts)
        )

    def _rows(self, first_idx: np.ndarray, last_idx: np.ndarray) -> np.ndarray:
        max_edits = (
            self._edit_share * (self._through[last_idx] - self._before[first_idx])
        ).astype(np.int64)
        return np.array([self._starts[first_idx], self._ends[last_idx], max_edits]).T


class _RecallCalibration:
    """Estimates recall on maximally edited copies sampled from ``parts``, each item's (start, end, max edits) rows."""

    def __init__(
        self, texts: list[str], parts: list[np.ndarray], rng: np.random.Generator
    ):
        item_indices = np.repeat(np.arange(len(texts)), list(map(len, parts)))
        sample_indices = np.resize(
            rng.permutation(len(item_indices)), _CALIBRATION_COPIES
        )
        self._originals = np.column_stack([item_indices, np.concatenate(parts)])[
            sample_indices
        ]
        self._copies = _words(
            [
                _apply_random_edits(texts[item_idx][start:end], edits, rng)
                for item_idx, start, end, edits in self._originals.tolist()
            ]
        )
        self._tape = Tape.of(self._copies)
        self.found = np.zeros(len(sample_indices), dtype=bool)

    def search(self, table: _HashTable, ngram_filter: _NgramFilter) -> None:
        """Mark a copy as found if the table and filter return its source as a candidate."""
        item_idx, start, min_offset, max_offset = ngram_filter(
            self._tape, table.collisions(self._tape)
        ).T
        copy_idx = self._copies.rows_at(start)
        source_idx, source_start, source_end, _ = self._originals[copy_idx].T
        self.found[
            copy_idx[
                (source_idx == item_idx)
                & (source_start <= max_offset)
                & (min_offset < source_end)
            ]
        ] = True

    def assured_recall(self) -> float:
        """Return recall minus two standard errors, so sampling noise does not end calibration early."""
        return self.found.mean() - 2 * self.found.std() / math.sqrt(len(self.found))


class _ShortItemMatcher:
    """Exact matcher for items too short for fuzzy matching. Each task builds its own Aho-Corasick automaton."""

    def __init__(self, ids: dict[str, list[int]]):
        self._ids = ids

    def copies(self, words: Words) -> Iterator[tuple[int, list[int], _Match]]:
        """Yield (row, item ids, match) for the first whole-word occurrence of each item in each text."""
        seen = set()
        for last_idx, text in self._automaton.iter(words.joined) if self._ids else ():
            start = last_idx + 1 - len(text)
            end = last_idx + 1
            if _is_word_boundary(words.joined, start) and _is_word_boundary(
                words.joined, end
            ):
                row = int(words.rows_at(start))
                if (row, text) not in seen:
                    seen.add((row, text))
                    yield row, self._ids[text], (0, start, end)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for text in self._ids:
            automaton.add_word(text, text)
        automaton.make_automaton()
        return automaton


class ItemIndex:
    """Hash tables for one block of benchmark items. ``recall`` is their measured recall on edited copies."""

    def __init__(
        self, items: Sequence[tuple[int, str]], tolerance: MatchTolerance, seed: int = 0
    ):
        ids_by_text = defaultdict(list)
        short_ids_by_text = defaultdict(list)
        num_skipped = 0
        for (item_id, raw_text), normalized_text in zip(
            items, _words([text for _, text in items]).texts()
        ):
            if len(normalized_text) >= max(tolerance.min_length, 1):
                ids_by_text[normalized_text].append(item_id)
            elif _word_count(raw_text) >= max(tolerance.min_words, 1):
                short_ids_by_text[normalized_text].append(item_id)
            else:
                num_skipped += 1
        if num_skipped:
            log.warning(
                "%d of %d benchmark items have too few words to be looked for",
                num_skipped,
                len(items),
            )
        self._short_items = _ShortItemMatcher(short_ids_by_text)
        self._texts = list(ids_by_text)
        self._ids = list(ids_by_text.values())
        self._max_edits = [
            int(tolerance.edit_share * len(text)) for text in self._texts
        ]
        self.tables, self.recall = [], 1.0
        if self._texts:
            item_words = _words(self._texts)
            tape = Tape.of(item_words)
            self._passages = [
                _Passages(text, spans, tolerance)
                for text, spans in zip(
                    self._texts, _non_prompt_word_spans(item_words, tape.starts)
                )
            ]
            self._screen = _NgramFilter(item_words, tape, tolerance)
            self._add_tables(
                item_words, tape, tolerance.recall, np.random.default_rng(seed)
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks in each text."""
        words = _words(texts.to_pylist())
        leaks = [[] for _ in range(len(texts))]
        for row, ids, (edits, start, end) in chain(
            self._copies(words), self._short_items.copies(words)
        ):
            span = (words.origin(row, start), words.origin(row, end - 1) + 1)
            leaks[row] += [(item_id, edits, *span) for item_id in ids]
        return pa.array(
            leaks,
            pa.list_(
                pa.struct(
                    dict.fromkeys(["item_id", "edits", "start", "end"], pa.int64())
                )
            ),
        )

    def _add_tables(
        self, items: Words, tape: Tape, recall: float, rng: np.random.Generator
    ) -> None:
        full_spans = [
            np.array([[0, len(text), edits]])
            for text, edits in zip(self._texts, self._max_edits)
        ]
        spans = {
            SAMPLES_PER_PASSAGE_HASH: [
                passages.shortest() for passages in self._passages
            ],
            SAMPLES_PER_HASH: full_spans,
        }
        calibrations = {
            num_samples: _RecallCalibration(self._texts, rows, rng)
            for num_samples, rows in spans.items()
            if any(map(len, rows))
        }
        for num_samples, current_calibration in calibrations.items():
            while not self.tables or current_calibration.assured_recall() < recall:
                if len(self.tables) == _MAX_HASH_TABLES:
                    log.warning(
                        "%d walks reach a recall of only %.3f at this many edits",
                        _MAX_HASH_TABLES,
                        self.recall,
                    )
                    return
                self.tables.append(
                    _HashTable(Walk.random(rng, num_samples), items, tape)
                )
                for calibration in calibrations.values():
                    calibration.search(self.tables[-1], self._screen)
                self.recall = min(
                    float(calibration.found.mean())
                    for calibration in calibrations.values()
                )

    def _copies(self, words: Words) -> Iterator[tuple[int, list[int], _Match]]:
        for (row, item_idx), hits in self._candidates(words).items():
            if match := self._whole_copy(
                words, row, item_idx, hits
            ) or self._partial_copy(words, row, item_idx, hits):
                yield row, self._ids[item_idx], match

    def _candidates(self, words: Words) -> dict[tuple[int, int], set[_Hit]]:
        """Return the hits that pass the n-gram filter, grouped by (row, item index)."""
        tape = Tape.of(words)
        candidates = defaultdict(set)
        for table in self.tables:
            collisions = self._screen(tape, table.collisions(tape))
            for row, (item_idx, start, min_offset, max_offset) in zip(
                words.rows_at(collisions[:, 1]).tolist(), collisions.tolist()
            ):
                candidates[row, item_idx].add((start, min_offset, max_offset))
        return candidates

    def _whole_copy(
        self, words: Words, row: int, item_idx: int, hits: set[_Hit]
    ) -> _Match | None:
        start_ranges = {
            (start - max_offset, start - min_offset)
            for start, min_offset, max_offset in hits
        }
        return min(self._matches(words, row, item_idx, start_ranges), default=None)

    def _partial_copy(
        self, words: Words, row: int, item_idx: int, hits: set[_Hit]
    ) -> _Match | None:
        if not (
            match := min(
                self._closer_passages(words, row, item_idx, hits), default=None
            )
        ):
            return None
        text, (edits, start, end, passage_start, passage_end) = (
            self._texts[item_idx],
            match,
        )
        before = words.joined[max(start - passage_start, words.offsets[row]) : start]
        after = words.joined[
            end : min(end + len(text) - passage_end, words.offsets[row + 1])
        ]
        return (
            edits,
            start - _common_prefix_length(text[:passage_start][::-1], before[::-1]),
            end + _common_prefix_length(text[passage_end:], after),
        )

    def _closer_passages(
        self, words: Words, row: int, item_idx: int, hits: set[_Hit]
    ) -> Iterator[tuple[int, ...]]:
        """Yield successively better passage matches near the hits, each with its start and end in the item."""
        text = self._texts[item_idx]
        best_distance = math.inf
        seen = set()
        for start, min_offset, max_offset in sorted(hits):
            passages = self._passages[item_idx].around(min_offset, max_offset)
            passage_starts, passage_ends, edit_limits = passages.T
            radius = (passage_ends - passage_starts + edit_limits).max(initial=0)
            window_start = max(start - radius, words.offsets[row] + 1)
            window = words.joined[
                window_start : min(start + radius, words.offsets[row + 1] - 1)
            ]
            if not window or (window, min_offset, max_offset) in seen:
                continue
            seen.add((window, min_offset, max_offset))
            lower_bounds = edit_distance_lower_bound(
                text, window, passage_starts, passage_ends
            )
            candidates = np.column_stack([lower_bounds, passages])[
                lower_bounds <= edit_limits
            ]
            for lower_bound, passage_start, passage_end, max_edits in sorted(
                candidates.tolist()
            ):
                max_edits = min(max_edits, best_distance - 1)
                if lower_bound <= max_edits and (
                    match := find_closest_substring(
                        text[passage_start:passage_end], window, max_edits
                    )
                ):
                    best_distance = match[0]
                    yield best_distance, window_start + match[1], window_start + match[
                        2
                    ], passage_start, passage_end
            if best_distance == 0:
                return

    def _matches(
        self, words: Words, row: int, item_idx: int, start_ranges: set[tuple[int, int]]
    ) -> Iterator[_Match]:
        """Verify the item-sized windows at ``start_ranges``, padded by the edit limit and merged where they overlap."""
        text = self._texts[item_idx]
        max_edits = self._max_edits[item_idx]
        windows = []
        for min_start, max_start in sorted(start_ranges):
            start = max(min_start - max_edits, words.offsets[row] + 1)
            end = min(max_start + len(text) + max_edits, words.offsets[row + 1] - 1)
            if windows and start <= windows[-1][1]:
                windows[-1][1] = max(windows[-1][1], end)
            else:
                windows.append([start, end])
        for start, end in windows:
            if match := find_closest_substring(
                text, words.joined[start:end], max_edits
            ):
                yield match[0], start + match[1], start + match[2]


def _hash_next_sample(
    tape: Tape, stride: np.ndarray, hashes: np.ndarray, places: np.ndarray
) -> None:
    """Advance ``places`` to the next sample and mix the sampled symbols into ``hashes``, both in place."""
    places += take_unchecked(stride, take_unchecked(tape.ahead, places))
    hashes += take_unchecked(tape.symbols, places)
    hashes *= GOLDEN_GAMMA


def _is_distinctive(hashes: np.ndarray, item_indices: np.ndarray) -> np.ndarray:
    """Flag hashes that occur in few items or are in the rarer half of their item's hashes. Requires sorted hashes."""
    frequencies = np.diff(run_offsets(hashes))
    frequencies = np.repeat(frequencies, frequencies)
    order = np.lexsort((frequencies, item_indices))
    lo, hi = (
        np.searchsorted(item_indices[order], item_indices, side)
        for side in ("left", "right")
    )
    return frequencies <= np.maximum(
        frequencies[order][(lo + hi) // 2], _MAX_RARE_HASH_ITEMS
    )


def _in_prompt(items: Words, starts: np.ndarray) -> np.ndarray:
    """Flag words that start inside a shared prompt, i.e. a substring whose hash is not distinctive."""
    window_starts = starts[
        starts + _PROMPT_LENGTH <= items.offsets[items.rows_at(starts) + 1]
    ]
    hashes = np.ones(len(window_starts), np.uint64)
    for offset in range(_PROMPT_LENGTH):
        hashes = (hashes + items.points[window_starts + offset]) * GOLDEN_GAMMA
    hash_item_pairs = np.column_stack(
        [hashes.view(np.int64), items.rows_at(window_starts)]
    )
    unique_pairs, inverse = np.unique(hash_item_pairs, axis=0, return_inverse=True)
    prompt_starts = window_starts[~_is_distinctive(*unique_pairs.T)[inverse.ravel()]]
    return np.searchsorted(prompt_starts, starts, "right") > np.searchsorted(
        prompt_starts, starts - _PROMPT_LENGTH, "right"
    )


def _non_prompt_word_spans(items: Words, starts: np.ndarray) -> list[np.ndarray]:
    """Return each item's non-prompt words as (start, end, end including any trailing space) rows."""
    item_idx = items.rows_at(starts)
    next_starts = np.minimum(
        np.append(starts[1:], len(items.points)), items.offsets[item_idx + 1]
    )
    ends = next_starts - (items.points[next_starts - 1] == ord(" "))
    spans = (
        np.column_stack([starts, ends, next_starts]) - items.offsets[item_idx, None] - 1
    )
    non_prompt_mask = ~_in_prompt(items, starts)
    return np.split(
        spans[non_prompt_mask],
        np.searchsorted(starts[non_prompt_mask], items.offsets[1:-1]),
    )


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the common prefix, excluding trailing whitespace."""
    return len(commonprefix([left, right]).rstrip())


def _word_count(text: str) -> int:
    """Count whitespace-separated words, so "don't" is one. In scripts without spaces, two characters count as one."""
    words = filter(
        None, ([ord(char) for char in word if char.isalnum()] for word in text.split())
    )
    return sum(
        max(sum(code_point >= _UNSPACED_SCRIPTS_START for code_point in word) // 2, 1)
        for word in words
    )


def _is_word_boundary(words: str, place: int) -> bool:
    return any(
        char == " " or ord(char) >= _UNSPACED_SCRIPTS_START
        for char in words[place - 1 : place + 1]
    )


def _leaks_column(index: ItemIndex) -> Column:
    return map_texts(index, _LEAKS_TYPE, size=_SLICE_BYTES)


def _words(texts: list[str]) -> Words:
    return Words.of(texts, _NORMALIZATION_TABLE)


def _apply_random_edits(text: str, edits: int, rng: np.random.Generator) -> str:
    """Return a copy of ``text`` with random insertions, substitutions and deletions."""
    chars = list(text)
    positions = rng.permutation(len(text))[:edits].tolist()
    source_positions = rng.integers(len(text), size=edits).tolist()
    for pos, source_pos, edit_type in zip(
        positions, source_positions, rng.integers(3, size=edits).tolist()
    ):
        chars[pos] = (text[source_pos] + text[pos], text[source_pos], "")[edit_type]
    return "".join(chars)
