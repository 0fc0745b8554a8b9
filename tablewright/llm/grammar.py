"""Re-Pair grammar compression (Larsson and Moffat 2000) for token sequences, with random-access decoding."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tablewright.llm.ragged import byte_width, lengths_to_offsets, pack_uints, unpack

# Storing a rule takes two symbols and a length, so it breaks even at three uses.
MIN_USES = 3
# Compression stops when a pass shortens the sequence by less than this fraction.
MIN_GAIN = 0.005


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``alphabet`` are token ids, and ``alphabet + i`` expands to the pair ``rules[i]``."""

    alphabet: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray) -> "Grammar":
        """Build a grammar by repeatedly replacing frequent pairs with new symbols.

        Re-Pair replaces the most frequent pair first. An occurrence that is more frequent than both pairs overlapping
        it is therefore replaced before them, so each pass replaces all such occurrences at once.
        """
        sequence = token_ids.astype(np.int64)
        alphabet_size = int(sequence.max(initial=0)) + 1
        rules = np.empty((0, 2), np.int64)
        lengths = np.ones(alphabet_size, np.int64)
        positions = np.arange(max(0, len(sequence) - 1))
        while len(positions):
            encoded = pa.array(
                sequence[positions] << 32 | sequence[positions + 1]
            ).dictionary_encode()
            pairs = encoded.dictionary.to_numpy()
            pair_ids = encoded.indices.to_numpy().astype(np.int64)
            counts = np.bincount(pair_ids)
            # Drop the positions of rare pairs permanently: no later pair across the same boundary can be more frequent.
            frequent = np.flatnonzero((counts >= MIN_USES)[pair_ids])
            positions = positions[frequent]
            pair_ids = pair_ids[frequent]

            selected = _non_overlapping_mask(
                positions, _pair_priorities(pairs, counts)[pair_ids]
            )
            meets_min_uses = (
                np.bincount(pair_ids[selected], minlength=len(pairs)) >= MIN_USES
            )
            selected = selected[meets_min_uses[pair_ids[selected]]]
            sequence[positions[selected]] = (
                len(lengths) - 1 + np.cumsum(meets_min_uses)
            )[pair_ids[selected]]
            new_rules = np.stack(np.divmod(pairs[meets_min_uses], 2**32), axis=1)
            rules = np.vstack([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1))

            sequence = np.delete(sequence, positions[selected] + 1)
            is_replaced = np.zeros(len(positions), bool)
            is_replaced[selected] = True
            positions = (positions - np.cumsum(is_replaced))[~is_replaced]
            if len(selected) <= MIN_GAIN * len(sequence):
                break
        return cls(alphabet_size, rules, lengths[alphabet_size:], sequence)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using expansion lengths to skip symbols outside that range."""
        lengths = np.concatenate([np.ones(self.alphabet, np.int64), self.rule_lengths])
        token_ids = np.empty(stop - start, "<u4")
        symbols = self.sequence
        positions = lengths_to_offsets(lengths[self.sequence])[:-1] - start
        while len(symbols):
            overlaps = (positions < len(token_ids)) & (positions + lengths[symbols] > 0)
            is_terminal = symbols < self.alphabet
            terminals = np.flatnonzero(overlaps & is_terminal)
            nonterminals = np.flatnonzero(overlaps > is_terminal)
            token_ids[positions[terminals]] = symbols[terminals]
            left, right = self.rules[symbols[nonterminals] - self.alphabet].T
            symbols = np.append(left, right)
            positions = np.append(
                positions[nonterminals], positions[nonterminals] + lengths[left]
            )
        return token_ids

    def to_columns(self) -> dict[str, int | bytes]:
        """Serialise the grammar to column values, packing its arrays as little-endian integers of ``width`` bytes."""
        width = byte_width(
            max(self.alphabet + len(self.rules), self.rule_lengths.max(initial=0))
        )
        arrays = {
            "rules": self.rules.ravel(),
            "rule_lengths": self.rule_lengths,
            "sequence": self.sequence,
        }
        return {"alphabet": self.alphabet, "width": width} | {
            k: pack_uints(v, width).tobytes() for k, v in arrays.items()
        }

    @classmethod
    def from_columns(cls, columns: dict) -> "Grammar":
        def read_array(name: str) -> np.ndarray:
            return unpack(
                np.frombuffer(columns[name], np.uint8).reshape(-1, columns["width"])
            )

        return cls(
            columns["alphabet"],
            read_array("rules").reshape(-1, 2),
            read_array("rule_lengths"),
            read_array("sequence"),
        )


def _pair_priorities(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rank pairs by frequency, breaking ties by hash so that a long repeat is compressed at many positions per pass."""
    return (
        counts << 32
        | (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).view(
            np.int64
        )
        << 1
    )


def _non_overlapping_mask(positions: np.ndarray, priorities: np.ndarray) -> np.ndarray:
    """Return the indices of the occurrences that have a higher priority than all those overlapping them.

    In a run of identical symbols, every other occurrence is selected.
    """
    priorities = priorities | positions & 1
    is_disjoint = np.diff(positions) > 1
    is_local_max = np.ones(len(positions), bool)
    is_local_max[1:] &= is_disjoint | (priorities[1:] > priorities[:-1])
    is_local_max[:-1] &= is_disjoint | (priorities[:-1] > priorities[1:])
    return np.flatnonzero(is_local_max)
