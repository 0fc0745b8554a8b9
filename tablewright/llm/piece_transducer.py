"""A SentencePiece model as a cascade of weighted finite-state transducers over the tropical semiring.

``Normaliser`` is sequential: it rewrites by longest match and normalises spaces. The lexicon is the closure of a trie
that maps bytes to pieces, with a fallback arc for each out-of-vocabulary character. Composing a text with both gives
an acyclic lattice whose states are byte positions, and the encoding is its shortest path.

In a unigram model, a piece's weight is its negative log probability. A BPE model has no such weights, but its encodings
form a regular language: exactly the sequences in which no merge crosses a token boundary (Berglund and van der
Merwe 2023; Cognetta and Okazaki 2024). ``MergeAcceptor`` gives all other pairs infinite weight, so the shortest path
matches the SentencePiece library's output for BPE as well.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from tablewright.llm.ragged import (
    Ragged,
    bounded_slices,
    lengths_to_offsets,
    run_start_mask,
)
from tablewright.llm.texts import split_at_spaces
from tablewright.llm.trie import DEAD, ROOT, ByteTrie

UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
# A fallback arc costs this much more than the rarest piece.
FALLBACK_PENALTY = 10
LATTICE_BYTES = 2**17
# Arc relaxation is vectorised across segments for this many leading bytes; beyond that, a scalar loop is faster.
LOCKSTEP_BYTES = 96
START = -1
PAIR_CACHE_SIZE = 524_287


class PieceTransducer:
    """Batch encoder and decoder. Rejects models with user-defined or unused pieces, or with whitespace as a suffix."""

    def __init__(self, model: PieceModel):
        kinds_supported = set(model.kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or model.space_ends_words
            or not kinds_supported
        ):
            raise ValueError(
                "Only unigram and BPE models of ordinary, control and byte pieces are supported"
            )
        self.normaliser = Normaliser(model)
        self.unknown = model.ids_of(UNKNOWN)[0]
        self.byte_ids = np.array(
            sorted(model.ids_of(BYTE), key=model.pieces.__getitem__), np.int32
        )
        pieces = {
            model.pieces[piece_id].replace(SPACE_MARK, " "): piece_id
            for piece_id in model.ids_of(NORMAL)
        }
        self.lexicon = ByteTrie([piece.encode() for piece in pieces])
        self.ids = np.array(list(pieces.values()), np.int32)
        self.words_are_apart = not any(" " in piece.lstrip(" ") for piece in pieces)

        self.merges = (
            MergeAcceptor(pieces, model.scores) if model.algorithm == BPE else None
        )
        if self.merges:
            self.weights = np.where(self.merges.is_reachable, 1.0, np.inf)
        else:
            self.weights = -np.array(model.scores)
            self.weights[self.unknown] = self.weights[self.ids].max() + FALLBACK_PENALTY

        surfaces = {piece_id: piece.encode() for piece, piece_id in pieces.items()}
        self.opens_with_space = np.array(
            [
                surfaces.get(piece_id, b"")[:1] == b" "
                for piece_id in range(len(model.kinds))
            ]
        )
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        surfaces[self.unknown] = UNKNOWN_SURFACE.encode()
        self.surfaces = Ragged.from_bytes(
            [surfaces.get(piece_id, b"") for piece_id in range(len(model.kinds))]
        )

    def encode(self, texts: pa.Array) -> Ragged:
        normalised = self.normaliser.apply(texts)
        if self.words_are_apart:
            words, occurrences = split_at_spaces(normalised)
        else:
            words, occurrences = normalised, Ragged(
                np.arange(len(texts)), np.arange(len(texts) + 1)
            )
        encoded_chunks = [
            self._encode_words(words[chunk]).to_binary()
            for chunk in bounded_slices(words.lengths, LATTICE_BYTES)
        ]
        ids_per_word = Ragged.from_arrow(
            pa.chunked_array(encoded_chunks, pa.large_binary()), np.int32
        )
        ids = ids_per_word.take(occurrences.values).merge(occurrences.offsets)
        return ids if len(self.byte_ids) else self._without_repeated_unknowns(ids)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode token ids to text, dropping control pieces and replacing each invalid UTF-8 byte with U+FFFD."""
        surfaces = self.surfaces.take(ids.values)
        starts = surfaces.offsets[ids.offsets]
        # Split at control pieces so the bytes on either side are not decoded as one character.
        boundaries = np.union1d(starts, surfaces.offsets[:-1][surfaces.lengths == 0])
        parts = [
            _decode_utf8(part)
            for part in Ragged(surfaces.values, boundaries).to_bytes()
        ]
        texts = [
            "".join(parts[start:end])
            for start, end in pairwise(np.searchsorted(boundaries, starts).tolist())
        ]
        if self.normaliser.adds_leading_space or self.normaliser.squeezes_spaces:
            non_empty = np.flatnonzero(np.diff(starts))
            for row in non_empty[
                self.opens_with_space[ids.values[surfaces.rows_at(starts[non_empty])]]
            ].tolist():
                texts[row] = texts[row][1:]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: Ragged) -> Ragged:
        starts, ends, pieces = self._shortest_path(
            len(words.values), *self._compose(words)
        )
        if not len(self.byte_ids):
            return Ragged(pieces, np.searchsorted(starts, words.offsets))
        # Fallback arcs emit one id per byte; other arcs emit a single id at their first byte.
        emit_mask = np.repeat(pieces == self.unknown, ends - starts)
        ids = np.where(
            emit_mask, self.byte_ids[words.values], np.repeat(pieces, ends - starts)
        )
        emit_mask[starts] = True
        return _filter_ragged(Ragged(ids, words.offsets), emit_mask)

    def _compose(self, words: Ragged) -> tuple[np.ndarray, ...]:
        """Build the word lattices and return the start, end and piece id of every arc."""
        char_starts = np.flatnonzero((words.values & 0xC0) != 0x80)
        char_ends = np.zeros(len(words.values), np.int64)
        char_ends[char_starts] = np.append(char_starts[1:], len(words.values))
        word_ends = np.repeat(words.offsets[1:], words.lengths)[char_starts]
        starts, ends, keys = self.lexicon.matches(words.values, char_starts, word_ends)
        char_ends[starts[ends == char_ends[starts]]] = 0
        fallback_starts = np.flatnonzero(char_ends)
        pieces = np.append(
            self.ids[keys], np.full(len(fallback_starts), self.unknown, np.int32)
        )
        return (
            np.append(starts, fallback_starts),
            np.append(ends, char_ends[fallback_starts]),
            pieces,
        )

    def _shortest_path(
        self, num_bytes: int, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the arcs of the shortest path.

        Every path visits the positions that no arc spans, so the segments between them are solved independently.
        """
        spanning_counts = np.cumsum(
            np.bincount(starts + 1, minlength=num_bytes + 1)
            - np.bincount(ends, minlength=num_bytes + 1)
        )
        boundaries = np.flatnonzero(spanning_counts == 0)
        depths = np.minimum(
            np.arange(num_bytes) - np.repeat(boundaries[:-1], np.diff(boundaries)),
            LOCKSTEP_BYTES,
        ).astype(np.uint8)
        order = np.argsort(depths[starts], kind="stable")
        depth_offsets = lengths_to_offsets(
            np.bincount(depths[starts], minlength=LOCKSTEP_BYTES + 1)
        )

        # Track each state's distance, predecessor and best incoming piece. State 0 is the start of every segment.
        distance = np.full(num_bytes + 1, np.inf)
        predecessor = np.zeros(num_bytes + 1, np.int64)
        last_piece = np.full(num_bytes + 1, START)
        distance[0] = 0
        for depth, (low, high) in enumerate(pairwise(depth_offsets[:-1].tolist())):
            arcs = order[low:high]
            if len(arcs):
                source = starts[arcs] * bool(depth)
                target = ends[arcs]
                piece = pieces[arcs]
                cost = distance[source] + self.weights[piece]
                improved = np.flatnonzero(cost < distance[target])
                if depth and self.merges:
                    improved = improved[
                        self.merges.accepts(
                            last_piece[source[improved]], piece[improved]
                        )
                    ]
                target = target[improved]
                distance[target], predecessor[target], last_piece[target] = (
                    cost[improved],
                    source[improved],
                    piece[improved],
                )
        tail_arcs = order[depth_offsets[-2] :]
        tail_arcs = tail_arcs[np.argsort(starts[tail_arcs], kind="stable")]
        self._relax_in_turn(
            *map(
                memoryview,
                (
                    starts[tail_arcs],
                    ends[tail_arcs],
                    pieces[tail_arcs],
                    distance,
                    predecessor,
                    last_piece,
                ),
            )
        )

        on_path = np.zeros(num_bytes + 1, bool)
        states = boundaries
        while len(states):
            on_path[states] = True
            states = predecessor[states]
            states = states[states > 0]
        states = np.flatnonzero(on_path)
        return states[:-1], states[1:], last_piece[states[1:]].astype(np.int32)

    def _relax_in_turn(self, *buffers: memoryview) -> None:
        *arcs, distance, predecessor, last_piece = buffers
        weights = memoryview(self.weights)
        accepts_cache = {}
        for source, target, piece in zip(*arcs):
            cost = distance[source] + weights[piece]
            pair = (last_piece[source], piece)
            if cost < distance[target]:
                if self.merges and pair not in accepts_cache:
                    accepts_cache[pair] = self.merges.accepts(*np.array(pair)[:, None])[
                        0
                    ]
                if accepts_cache.get(pair, True):
                    distance[target], predecessor[target], last_piece[target] = (
                        cost,
                        source,
                        piece,
                    )

    def _without_repeated_unknowns(self, ids: Ragged) -> Ragged:
        keep_mask = run_start_mask(ids.values) | (ids.values != self.unknown)
        keep_mask[ids.offsets[:-1][ids.lengths > 0]] = True
        return _filter_ragged(ids, keep_mask)


class Normaliser:
    """Applies the model's rewrite rules and whitespace handling. ``SPACE_MARK`` in the input is treated as a space."""

    def __init__(self, model: PieceModel):
        rules = {SPACE_MARK: " "} | model.rules
        self.rules = ByteTrie([source.encode() for source in rules])
        self.replacements = Ragged.from_bytes(
            [target.encode() for target in rules.values()]
        )
        self.opens_rule = self.rules.step(np.full(256, ROOT), np.arange(256)) != DEAD
        self.adds_leading_space = model.adds_leading_space
        self.squeezes_spaces = model.squeezes_spaces

    def apply(self, texts: pa.Array) -> Ragged:
        texts = self._rewrite(Ragged.from_arrow(texts)).to_binary().cast(pa.string())
        if self.squeezes_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, " {2,}", " "), " ")
        if self.adds_leading_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        return Ragged.from_arrow(texts)

    def _rewrite(self, texts: Ragged) -> Ragged:
        candidate_starts = np.flatnonzero(self.opens_rule[texts.values])
        matches = self.rules.matches(
            texts.values,
            candidate_starts,
            texts.offsets[texts.rows_at(candidate_starts) + 1],
        )
        longest_matches = {
            start: (end, rule)
            for start, end, rule in zip(*(values.tolist() for values in matches))
        }
        parts = []
        applied_starts = []
        length_deltas = []
        cursor = 0
        for start, (end, rule) in sorted(longest_matches.items()):
            if start >= cursor:
                parts += [texts.values[cursor:start], self.replacements.row(rule)]
                applied_starts.append(start)
                length_deltas.append(len(parts[-1]) - (end - start))
                cursor = end
        offsets = (
            texts.offsets
            + lengths_to_offsets(length_deltas)[
                np.searchsorted(applied_starts, texts.offsets)
            ]
        )
        return Ragged(np.concatenate([*parts, texts.values[cursor:]]), offsets)


class MergeAcceptor:
    """Accepts two adjacent pieces if BPE encodes their concatenation as that same pair. Arcs are computed lazily.

    Only one accepted path reaches any position, so the composition still has one state per position.
    """

    def __init__(self, pieces: dict[str, int], scores: list[float]):
        if any(character not in pieces for character in set("".join(pieces))):
            raise ValueError(
                "Every character of a byte-pair model's pieces must be a piece itself"
            )
        self.size = len(scores)
        ranks = {piece: -scores[piece_id] for piece, piece_id in pieces.items()}
        traces = [[(np.inf, piece_id, piece_id)] for piece_id in range(self.size)]
        merges = {self.size**2: np.inf}
        for piece, piece_id in pieces.items():
            traces[piece_id] = [
                (rank, pieces[first], pieces[final])
                for rank, first, final in _trace_merges(piece, ranks)
            ]
            splits = [(piece[:index], piece[index:]) for index in range(1, len(piece))]
            merges |= {
                pieces[a] * self.size + pieces[b]: ranks[piece]
                for a, b in splits
                if a in ranks and b in ranks
            }

        self.trace_starts = lengths_to_offsets([len(trace) for trace in traces])
        self.next_rank, self.first, self.final = map(
            np.array, zip(*(step for trace in traces for step in trace))
        )
        self.is_reachable = self.first[self.trace_starts[1:] - 1] == np.arange(
            self.size
        )
        self.merge_keys, self.merge_ranks = map(np.array, zip(*sorted(merges.items())))
        self.remembered = None

    def accepts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        if self.remembered is None:
            self.remembered = np.full(PAIR_CACHE_SIZE, -1)
        pair_keys = left * self.size + right
        entries = self.remembered[pair_keys % PAIR_CACHE_SIZE]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._stay_apart(
                *np.divmod(new_keys, self.size)
            )
            self.remembered[new_keys % PAIR_CACHE_SIZE], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge crosses each pair's boundary by replaying both pieces' merges by rank, leftmost first."""
        is_accepted = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left = self.trace_starts[left]
        right = self.trace_starts[right]
        while len(pending):
            keys = self.final[left] * self.size + self.first[right]
            indices = np.searchsorted(self.merge_keys, keys)
            boundary_rank = np.where(
                self.merge_keys[indices] == keys, self.merge_ranks[indices], np.inf
            )
            left_rank = self.next_rank[left]
            right_rank = self.next_rank[right]
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            finished = np.isinf(left_rank) & np.isinf(right_rank)
            is_accepted[pending[finished & ~crosses_boundary]] = True
            active = ~(crosses_boundary | finished)
            advance_left = left_rank <= right_rank
            pending = pending[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_accepted


def _trace_merges(piece: str, ranks: dict[str, float]) -> list[tuple[float, str, str]]:
    """Return ``(next merge rank, first symbol, last symbol)`` before each merge in a piece and after the final one."""
    symbols, trace = list(piece), []
    while True:
        pair_ranks = [
            ranks.get(left + right, np.inf) for left, right in pairwise(symbols)
        ]
        rank = min(pair_ranks, default=np.inf)
        trace.append((rank, symbols[0], symbols[-1]))
        if rank == np.inf:
            return trace
        index = pair_ranks.index(rank)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _filter_ragged(rows: Ragged, keep_mask: np.ndarray) -> Ragged:
    return Ragged(rows.values[keep_mask], lengths_to_offsets(keep_mask)[rows.offsets])


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            r"[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            content.decode(errors="surrogateescape"),
        )
