"""Linear-time WordPiece token counting without materialising the tokens.

Greedy longest-match tokenization normally backtracks. Here the vocabulary is a trie in which each node stores a
failure link to follow when the next byte does not match, and the number of tokens emitted by following it (Song et al.
2021, "Fast WordPiece Tokenization"). The token count is the sum of those numbers.
"""

import json
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.piece_model import NORMAL, SPACE_MARK, PieceModel
from tablewright.llm.ragged import Ragged
from tablewright.llm.texts import (
    SPACE,
    annotate,
    character_class_mask,
    code_points,
    split_at_spaces,
)
from tablewright.llm.trie import DEAD, ROOT, ByteTrie

CONTINUATION_PREFIX = "##"
# Words up to this many bytes are matched in vectorised steps. The few longer ones are faster to match individually.
LOCKSTEP_BYTES = 128
CHUNK_BYTES = 2**21


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_tokens``, ``n_words`` and ``n_unknown`` using a WordPiece vocabulary with continuation prefix ``##``.

    Words are split on whitespace, and each punctuation mark is a word. Case is preserved. Words of any length are
    tokenized by greedy longest match; a word that cannot be tokenized counts as one unknown token. Null and empty
    texts have no tokens. Rows are counted independently, so duplicate rows get the same counts.
    """
    counter = LongestMatchCounter(vocabulary)
    return annotate(
        docs,
        counter.count_texts,
        "n_tokens long, n_words long, n_unknown long",
        CHUNK_BYTES,
    )


def read_word_pieces(path: str) -> list[str]:
    """The vocabulary in a ``vocab.txt``, a WordPiece ``tokenizer.json`` or a SentencePiece ``.model``.

    SentencePiece pieces with a leading space begin a word and the others continue one. Single characters do both.
    """
    if path.endswith(".model"):
        model = PieceModel.read(path)
        pieces = [model.pieces[piece_id] for piece_id in model.ids_of(NORMAL)]
        continuations = [piece for piece in pieces if SPACE_MARK not in piece]
        initial_pieces = [
            piece[1:]
            for piece in pieces
            if piece.rfind(SPACE_MARK) == 0 and piece != SPACE_MARK
        ]
        single_chars = [piece for piece in continuations if len(piece) == 1]
        return sorted(
            {
                *initial_pieces,
                *single_chars,
                *(CONTINUATION_PREFIX + piece for piece in continuations),
            }
        )
    content = Path(path).read_text(encoding="utf-8")
    if not path.endswith(".json"):
        return content.split()
    model = json.loads(content)["model"]
    if model.get("continuing_subword_prefix") != CONTINUATION_PREFIX:
        raise ValueError(f"{path} is not a word-piece vocabulary")
    return list(model["vocab"])


class LongestMatchCounter:
    """Token-counting automaton. Word-initial pieces are stored with a leading space, so a space also ends a word."""

    def __init__(self, vocabulary: Iterable[str]):
        pieces = {
            piece
            for piece in vocabulary
            if piece not in ("", CONTINUATION_PREFIX) and " " not in piece
        }
        keys = [
            (
                piece.removeprefix(CONTINUATION_PREFIX)
                if piece.startswith(CONTINUATION_PREFIX)
                else f" {piece}"
            )
            for piece in pieces
        ]
        self.trie = trie = ByteTrie([b" ", *map(str.encode, keys)])
        self.word_start = trie.step(ROOT, SPACE)
        self.is_space = character_class_mask(r"\p{White_Space}")
        self.is_punctuation = character_class_mask(r"[\p{P}$+<=>^`|~]")

        is_piece = trie.key > 0
        self.failure = np.where(is_piece, ROOT, DEAD)
        self.pops = is_piece.astype(np.int64)
        for depth in range(1, trie.depth.max() + 1):
            nodes = np.flatnonzero((trie.depth == depth) & ~is_piece)
            parents = trie.parent[nodes]
            self.failure[nodes], n_emitted = self._advance(
                self.failure[parents], trie.label[nodes]
            )
            self.pops[nodes] = self.pops[parents] + n_emitted

    def count_texts(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token, word and unknown-word counts for each text."""
        segments, segment_indices = split_at_spaces(Ragged.from_arrow(texts))
        starts, ends = self._words(segments)
        piece_counts = self._count_words(segments.values, starts, ends)
        word_offsets = np.searchsorted(starts, segments.offsets)
        return [
            Ragged(
                Ragged(per_word, word_offsets).sums()[segment_indices.values],
                segment_indices.offsets,
            ).sums()
            for per_word in (
                np.maximum(piece_counts, 1),
                np.ones_like(piece_counts),
                piece_counts == 0,
            )
        ]

    def _words(self, segments: Ragged) -> tuple[np.ndarray, np.ndarray]:
        codes = code_points(segments)
        byte_offsets = np.append(
            np.flatnonzero((segments.values & 0xC0) != 0x80), len(segments.values)
        )
        in_word = ~self.is_space[codes]
        joinable = in_word > self.is_punctuation[codes]
        continues_word = np.zeros(len(byte_offsets), bool)
        continues_word[1:-1] = joinable[1:] & joinable[:-1]
        continues_word[np.searchsorted(byte_offsets, segments.offsets)] = False
        return (
            byte_offsets[:-1][in_word > continues_word[:-1]],
            byte_offsets[1:][in_word > continues_word[1:]],
        )

    def _count_words(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the number of pieces in each word, or zero if the vocabulary does not cover it."""
        nodes = np.full(len(starts), self.word_start)
        piece_counts = np.zeros(len(starts), np.int64)
        is_long = ends - starts > LOCKSTEP_BYTES
        for index in np.flatnonzero(is_long):
            nodes[index], piece_counts[index] = self._walk(
                data[starts[index] : ends[index]].tobytes()
            )
        active = np.flatnonzero(~is_long)
        positions = starts[active]
        while len(active):
            nodes[active], n_emitted = self._advance(nodes[active], data[positions])
            piece_counts[active] += n_emitted
            positions += 1
            unfinished = positions < ends[active]
            active = active[unfinished]
            positions = positions[unfinished]
        nodes, n_emitted = self._advance(nodes, np.full(len(nodes), SPACE))
        return np.where(nodes == DEAD, 0, piece_counts + n_emitted)

    def _advance(
        self, nodes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one byte at each node. Return the next nodes and the token counts emitted along failure links."""
        next_nodes = self.trie.step(nodes, labels)
        n_emitted = np.zeros(len(nodes), np.int64)
        unmatched = np.flatnonzero(next_nodes == DEAD)
        nodes = nodes[unmatched]
        while len(unmatched):
            n_emitted[unmatched] += self.pops[nodes]
            nodes = self.failure[nodes]
            next_nodes[unmatched] = children = self.trie.step(nodes, labels[unmatched])
            should_retry = (children == DEAD) & (nodes != DEAD)
            unmatched = unmatched[should_retry]
            nodes = nodes[should_retry]
        return next_nodes, n_emitted

    def _walk(self, word: bytes) -> tuple[int, int]:
        tables = (
            self.trie.base,
            self.trie.owner,
            self.trie.child,
            self.failure,
            self.pops,
        )
        base, owner, child, failure, pops = map(memoryview, tables)
        node, n_emitted = int(self.word_start), 0
        for label in word:
            while node != DEAD and owner[base[node] + label] != node:
                node, n_emitted = failure[node], n_emitted + pops[node]
            node = child[base[node] + label]
        return node, n_emitted
