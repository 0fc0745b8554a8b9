"""Run-length Burrows-Wheeler transform (BWT) index for computing matching statistics against a shard of passages.

The index stores the BWT runs and samples the suffix array only at the two ends of each run (Gagie, Navarro and
Prezza 2018). Queries are processed right to left. While the next symbol matches the current run, the match is
extended by one LF step. On a mismatch, the best new match is at the nearest run end above or run start below with
that symbol, and those are exactly the sampled rows (Bannai, Gagie and I 2020).
"""

from math import isqrt

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tablewright.llm.ragged import Ragged, lengths_to_offsets, run_start_mask, find_runs

# Byte values are offset past three sentinels. Queries use their own separator, so no match crosses a passage boundary.
END, TEXT_SEPARATOR, QUERY_SEPARATOR, FIRST_BYTE = range(4)
# Suffix sorting packs two ranks and a position into one int64.
MAX_SYMBOLS = 2**21 - 1


class RunLengthIndex:
    """Finds the longest match in the indexed passages starting at each query byte, capped at ``limit`` bytes."""

    def __init__(self, passages: Ragged, limit: int):
        text = np.append(_encode_passages(passages, TEXT_SEPARATOR), np.uint16(END))
        self.limit = limit
        self.passage_starts = passages.offsets + np.arange(len(passages) + 1)
        self.text_windows = sliding_window_view(np.pad(text, (0, limit)), limit)

        # BWT row i holds the symbol preceding the i-th sorted suffix; these are the text positions of those symbols.
        positions = suffix_array(text) - 1
        positions[positions < 0] = len(text) - 1
        bwt = text[positions]
        starts, lengths = find_runs(bwt)
        self.symbol = bwt[starts]
        is_start = np.zeros(len(text) + -len(text) % 64, bool)
        is_start[starts] = True
        self.start_bits = np.packbits(is_start, bitorder="little").view("<u8")
        self.runs_before = lengths_to_offsets(np.bitwise_count(self.start_bits))

        # A stable sort by symbol puts the runs in the order of their LF-mapped rows.
        by_symbol = np.argsort(self.symbol, kind="stable")
        starts = starts[by_symbol]
        lengths = lengths[by_symbol]
        self.sorted_runs = (
            self.symbol[by_symbol].astype(np.int64) * len(starts) + by_symbol
        )
        self.target_rows = lengths_to_offsets(lengths)
        self.first_sample = positions[starts]
        self.last_sample = positions[starts + lengths - 1]
        self.lf_shift = np.empty_like(starts)
        self.lf_shift[by_symbol] = self.target_rows[:-1] - starts

    def matching_statistics(self, queries: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match at each query byte and one text position where it occurs.

        The queries are split into overlapping lanes that are processed in lockstep.
        """
        stream = _encode_passages(queries, QUERY_SEPARATOR)
        width = isqrt(len(stream)) // 2 + 1
        lane_starts = np.arange(0, len(stream), width)
        padded = np.pad(
            stream, (0, width + 2 * self.limit), constant_values=QUERY_SEPARATOR
        )
        windows = sliding_window_view(padded, self.limit)

        rows, lengths = np.zeros((2, len(lane_starts)), np.int64)
        pointers = np.full(len(lane_starts), self.passage_starts[-1])
        statistics = np.empty((2, width, len(lane_starts)), np.int32)
        for step in reversed(range(width + self.limit - 1)):
            current_runs = self._run_of(rows)
            mismatched = np.flatnonzero(
                self.symbol[current_runs] != padded[lane_starts + step]
            )
            rows += self.lf_shift[current_runs]
            pointers -= 1
            lengths += 1
            if len(mismatched):
                resumed = self._resume(
                    current_runs[mismatched], windows[lane_starts[mismatched] + step]
                )
                rows[mismatched], pointers[mismatched], lengths[mismatched] = resumed
            if step < width:
                statistics[0, step], statistics[1, step] = (
                    np.minimum(lengths, self.limit),
                    pointers,
                )
        is_byte = stream != QUERY_SEPARATOR
        return tuple(values.T.ravel()[: len(stream)][is_byte] for values in statistics)

    def passages_at(self, pointers: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.passage_starts, pointers, "right") - 1

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_idx = rows >> 6
        prefix_bits = self.start_bits[word_idx] << (~rows & 63).view(np.uint64)
        return self.runs_before[word_idx] + np.bitwise_count(prefix_bits) - 1

    def _resume(
        self, current_runs: np.ndarray, patterns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, position and length of the best match in the nearest runs of each pattern's first symbol."""
        next_runs = np.searchsorted(
            self.sorted_runs,
            patterns[:, 0].astype(np.int64) * len(self.symbol) + current_runs,
        )
        above = next_runs - 1
        below = np.minimum(next_runs, len(self.symbol) - 1)
        upper = self.last_sample[above]
        lower = self.first_sample[below]
        upper_length = self._common_length(upper, patterns)
        lower_length = self._common_length(lower, patterns)
        use_upper = upper_length >= lower_length
        rows = np.where(
            use_upper, self.target_rows[above + 1] - 1, self.target_rows[below]
        )
        return (
            rows,
            np.where(use_upper, upper, lower),
            np.maximum(upper_length, lower_length),
        )

    def _common_length(self, pointers: np.ndarray, patterns: np.ndarray) -> np.ndarray:
        is_mismatch = np.ones((len(pointers), self.limit + 1), bool)
        np.not_equal(self.text_windows[pointers], patterns, out=is_mismatch[:, :-1])
        return is_mismatch.argmax(axis=1)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only ties. ``text`` must end with a unique ``END``."""
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"One index holds at most {MAX_SYMBOLS:,} symbols")
    alphabet = np.cumsum(np.bincount(text) > 0) - 1
    position_bits = len(text).bit_length()
    symbol_bits = max(1, int(alphabet[-1]).bit_length())
    prefix_length = (63 - position_bits) // symbol_bits
    codes = np.pad(alphabet[text], (0, prefix_length))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= codes[offset : offset + len(text)]

    order, rank = np.empty((2, len(text)), np.int64)
    slots = suffixes = np.arange(len(text))
    while len(slots):
        keys = np.sort(keys << position_bits | suffixes)
        order[slots] = suffixes = keys & (2**position_bits - 1)
        is_start = run_start_mask(keys >> position_bits)
        rank[suffixes] = ranks = np.maximum.accumulate(slots * is_start)
        tied = np.flatnonzero(~(is_start & np.append(is_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[tied] << position_bits | rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def _encode_passages(passages: Ragged, separator: int) -> np.ndarray:
    return np.insert(
        passages.values + np.uint16(FIRST_BYTE), passages.offsets[1:], separator
    )
