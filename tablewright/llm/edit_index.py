"""Approximate substring search by word-level edit distance: CGK embeddings, bit-sampling LSH, and exact verification.

At each step, a CGK random walk (Chakraborty, Goldenberg and Koucky 2016) emits the current word and uses a random bit,
derived from the step and the word, to decide whether to advance. Walks over two strings resynchronize after an edit, so
a small edit distance maps to a small Hamming distance. Each hash table samples a few coordinates of one walk (Indyk and
Motwani 1998; Zhang and Zhang 2017), and tables are added until the measured recall reaches its target.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    random_odd_multipliers,
    concat_ranges,
    run_start_mask,
)
from tablewright.llm.texts import Words, code_points_per_text, case_folding_table

# Items of similar length share a window width. Items longer than the maximum width are split into multiple windows.
WINDOW_WIDTHS = np.array([1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 18, 22, 27, 33, 41, 51, 64])
SAMPLED_COORDINATES = 4
TABLES_AT_ONCE, MAX_TABLES = 8, 1024
RECALL_SAMPLE_SIZE = 400
WINDOW_BATCH_SIZE = 2048
PREFILTER_SLOTS_PER_WORD = 16
PAIR_MULTIPLIERS = random_odd_multipliers(2, 2)


class EditIndex:
    """Fuzzy search index that allows up to ``floor(max_edit_ratio * word count)`` edits per item."""

    def __init__(self, items: pa.Array, max_edit_ratio: float, recall: float):
        self.folding = case_folding_table()
        self.items = Words.of(code_points_per_text(items), self.folding).hashes
        lengths = self.items.lengths
        self.allowed = np.floor(lengths * max_edit_ratio + 1e-9).astype(np.int64)

        self.screen_bits = (
            PREFILTER_SLOTS_PER_WORD * len(self.items.values) + 1
        ).bit_length()
        self.is_item_pair = np.zeros(2**self.screen_bits, bool)
        self.is_item_pair[self._pair_slots(self.items.values)] = True

        num_segments = np.maximum(1, -(-lengths // WINDOW_WIDTHS[-1]))
        widths = np.append(0, WINDOW_WIDTHS)[
            np.searchsorted(WINDOW_WIDTHS, lengths // num_segments, "right")
        ]
        self.tables = [
            WalkHashTables(
                self.items,
                np.flatnonzero(widths == width),
                self.allowed,
                int(width),
                recall,
            )
            for width in np.unique(widths[widths > 0])
        ]

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Return (text index, item index, minimum edit distance) for each item found in a text."""
        words = Words.of(code_points_per_text(texts), self.folding).hashes
        cumulative_hits = lengths_to_offsets(
            np.pad(
                self.is_item_pair[self._pair_slots(words.values)],
                (0, WINDOW_WIDTHS[-1]),
            )
        )
        min_edits, distance_cache = {}, {}
        for tables in self.tables:
            # Each edit breaks at most two bigrams, so skip windows with more unmatched bigrams than the edit limit allows.
            bigram_hits = (
                cumulative_hits[tables.width - 1 :][: len(words.values)]
                - cumulative_hits[: len(words.values)]
            )
            starts = np.flatnonzero(bigram_hits >= tables.width - 1 - 2 * tables.edits)
            for text_idx, item_idx, start, end in self._regions(
                words, *tables.collisions(words, starts)
            ):
                cache_key = item_idx, words.values[start:end].tobytes()
                if cache_key not in distance_cache:
                    distance_cache[cache_key] = substring_edit_distance(
                        self.items.row(item_idx).tolist(),
                        words.values[start:end].tolist(),
                    )
                if distance_cache[cache_key] <= min_edits.get(
                    (text_idx, item_idx), self.allowed[item_idx]
                ):
                    min_edits[text_idx, item_idx] = distance_cache[cache_key]
        return (
            (text_idx, item_idx, edits)
            for (text_idx, item_idx), edits in min_edits.items()
        )

    def _pair_slots(self, words: np.ndarray) -> np.ndarray:
        bigram_hashes = (
            words[:-1] * PAIR_MULTIPLIERS[0] + words[1:] * PAIR_MULTIPLIERS[1]
        )
        return (bigram_hashes >> np.uint64(64 - self.screen_bits)).view(np.int64)

    def _regions(
        self,
        words: Ragged,
        text_indices: np.ndarray,
        item_indices: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple]:
        """Return the text spans around candidate matches, merging overlapping spans for the same text and item."""
        order = np.lexsort([starts, item_indices, text_indices])
        text_indices = text_indices[order]
        item_indices = item_indices[order]
        starts = starts[order]
        margins = 2 * self.allowed[item_indices] + 2
        span_starts = np.maximum(starts - margins, words.offsets[text_indices])
        span_ends = np.minimum(
            starts + self.items.lengths[item_indices] + margins,
            words.offsets[text_indices + 1],
        )
        is_new_span = run_start_mask(text_indices, item_indices)
        is_new_span[1:] |= span_starts[1:] > span_ends[:-1]
        columns = (
            text_indices[is_new_span],
            item_indices[is_new_span],
            span_starts[is_new_span],
            span_ends[np.roll(is_new_span, -1)],
        )
        return zip(*(values.tolist() for values in columns))


class WalkHashTables:
    """LSH tables for a single window width. Each item is indexed by windows that together cover all its words."""

    def __init__(
        self,
        items: Ragged,
        item_indices: np.ndarray,
        max_edits: np.ndarray,
        width: int,
        recall: float,
    ):
        lengths = items.lengths[item_indices]
        self.width = width
        # Pigeonhole principle: at least one of an item's n disjoint windows has at most 1/n of the edits.
        self.edits = int((max_edits[item_indices] // (lengths // width)).max())
        self.coins, self.samples = _calibrate_hash_tables(width, self.edits, recall)

        window_counts = -(-lengths // width)
        self.item = np.repeat(item_indices, window_counts)
        self.offset = np.minimum(
            concat_ranges(0, window_counts) * width,
            np.repeat(lengths - width, window_counts),
        )
        windows = sliding_window_view(items.values, width)[
            items.offsets[self.item] + self.offset
        ]
        keys = compute_lsh_keys(windows, self.coins, self.samples).ravel()
        order = np.argsort(keys)
        self.keys, self.window = keys[order], (order // self.coins.shape[1]).astype(
            np.int32
        )

    def collisions(self, words: Ragged, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return text indices, item indices and implied item starts for text and item windows that share a bucket."""
        batch_results = [(starts[:0],) * 3]
        for batch_offset in range(0, len(starts), WINDOW_BATCH_SIZE):
            batch_starts = starts[batch_offset : batch_offset + WINDOW_BATCH_SIZE]
            text_indices = words.rows_at(batch_starts)
            positions = batch_starts[:, None] + np.arange(self.width)
            windows = words.values.take(positions, mode="clip") * (
                positions < words.offsets[text_indices + 1, None]
            )
            unique_windows, inverse = Ragged(
                windows.ravel(), np.arange(len(batch_starts) + 1) * self.width
            ).distinct()
            candidates = self._partners(
                unique_windows.values.reshape(-1, self.width)
            ).take(inverse)
            rows = np.repeat(np.arange(len(batch_starts)), candidates.lengths)
            batch_results.append(
                (
                    text_indices[rows],
                    self.item[candidates.values],
                    batch_starts[rows] - self.offset[candidates.values],
                )
            )
        return tuple(map(np.concatenate, zip(*batch_results)))

    def _partners(self, windows: np.ndarray) -> Ragged:
        keys = compute_lsh_keys(windows, self.coins, self.samples).ravel()
        bucket_starts = np.searchsorted(self.keys, keys)
        hits = np.flatnonzero(self.keys.take(bucket_starts, mode="clip") == keys)
        bucket_sizes = (
            np.searchsorted(self.keys, keys[hits], "right") - bucket_starts[hits]
        )
        pairs = (
            np.repeat(hits // self.coins.shape[1], bucket_sizes) * len(self.item)
            + self.window[concat_ranges(bucket_starts[hits], bucket_sizes)]
        )
        rows, candidates = np.divmod(np.unique(pairs), len(self.item))
        return Ragged(candidates, np.searchsorted(rows, np.arange(len(windows) + 1)))


def compute_lsh_keys(
    windows: np.ndarray, walk_multipliers: np.ndarray, sample_multipliers: np.ndarray
) -> np.ndarray:
    """Compute one LSH key per window and table by hashing the sampled coordinates of the window's CGK embedding.

    Both multiplier arrays have one entry per step and table; ``sample_multipliers`` is zero for unsampled steps. Each
    window is padded with a zero sentinel, which the pointer never advances past.
    """
    padded = np.pad(windows, ((0, 0), (0, 1)))
    pointers = np.repeat(
        np.arange(len(padded))[:, None] * padded.shape[1],
        walk_multipliers.shape[1],
        axis=1,
    )
    keys = np.zeros(pointers.shape, np.uint64)
    for walk_multiplier, sample_multiplier in zip(walk_multipliers, sample_multipliers):
        word_hashes = padded.take(pointers)
        keys += word_hashes * sample_multiplier
        word_hashes *= walk_multiplier
        pointers += word_hashes.view(np.int64) < 0
    return keys


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text`` (bit-parallel; Myers, 1999)."""
    match_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = distance
    for word in text:
        match_mask = match_masks[word]
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> high_bit) - (horiz_neg >> high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _calibrate_hash_tables(
    width: int, max_edits: int, recall: float
) -> tuple[np.ndarray, np.ndarray]:
    """Add hash tables until they reach the target ``recall`` on random windows with ``max_edits`` edits applied."""
    rng = np.random.default_rng([width, max_edits])
    originals = rng.integers(1, 2**64, (RECALL_SAMPLE_SIZE, width), np.uint64)
    sample_windows = np.vstack(
        [
            originals,
            [_apply_random_edits(window, max_edits, rng) for window in originals],
        ]
    )
    is_matched = np.zeros(RECALL_SAMPLE_SIZE, bool)
    table_batches = []
    while is_matched.mean() < recall:
        if len(table_batches) * TABLES_AT_ONCE >= MAX_TABLES:
            raise ValueError(
                f"{MAX_TABLES} tables do not reach a recall of {recall} at {max_edits} edits in {width} words"
            )
        walk_multipliers, sample_multipliers = random_odd_multipliers(
            [width, len(table_batches)], (2, 2 * width, TABLES_AT_ONCE)
        )
        sample_multipliers *= (
            rng.random(sample_multipliers.shape).argsort(axis=0) < SAMPLED_COORDINATES
        )
        is_matched |= np.equal(
            *np.split(
                compute_lsh_keys(sample_windows, walk_multipliers, sample_multipliers),
                2,
            )
        ).any(axis=1)
        table_batches.append((walk_multipliers, sample_multipliers))
    return tuple(map(np.hstack, zip(*table_batches)))


def _apply_random_edits(
    window: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random substitutions, insertions and deletions, then truncate or pad the window to its original width."""
    words = window.tolist()
    random_words = rng.integers(1, 2**64, 2 * num_edits, np.uint64).tolist()
    positions = sorted(rng.choice(len(window), num_edits, replace=False), reverse=True)
    for position, edit_type in zip(positions, rng.integers(3, size=num_edits)):
        new_word = random_words.pop()
        words[position : position + 1] = ([new_word], [words[position], new_word], [])[
            edit_type
        ]
    return np.array((words + random_words)[: len(window)], np.uint64)
