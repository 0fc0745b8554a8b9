"""Tag names, street addresses and document numbers with a skip-chain conditional random field (CRF).

The graph nodes are candidate entity words: those that start with an uppercase letter or a digit, and those in the local
part of an email address. All other words have the fixed label ``outside`` and only provide context.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from math import prod

import numpy as np
import pyarrow as pa

from tablewright.llm.entity_examples import CUE_WORDS, Span, generate_synthetic_examples
from tablewright.llm.ragged import Ragged, lengths_to_offsets, run_start_mask
from tablewright.llm.skip_chain import Graph, RandomField
from tablewright.llm.texts import (
    POSITION_MULTIPLIERS,
    Words,
    code_points_per_text,
    character_class_mask,
    case_folding_table,
)
from tablewright.llm.written_formats import find_pattern_spans

LABELS = ("outside", "name", "address", "identifier")
SHAPES = PLAIN, TITLE, CAPITALS, INITIAL, SHORT_NUMBER, LONG_NUMBER, CODE, MAILBOX = (
    range(8)
)
# Types of separator between two words, classified by the first character unless the separator ends with a newline.
GAPS = SPACE, HYPHEN, STOP, COMMA, COLON, OTHER, LINE = range(7)
GAP_MARKS = " -.,:"
NUM_ROLES = len(CUE_WORDS) + 1
# These roles apply only to capitalised words, since lowercase "miss" or "dear" does not introduce a name.
CAPITALISED_ROLES = [list(CUE_WORDS).index(role) + 1 for role in ("title", "greeting")]
# A neighbour's class is its role if it is a cue word and its shape otherwise. Text boundaries have their own class.
NUM_NEIGHBOUR_CLASSES = len(SHAPES) + NUM_ROLES
FEATURE_TEMPLATES = (
    (len(SHAPES), NUM_ROLES, 2),
    (len(SHAPES), NUM_NEIGHBOUR_CLASSES, len(GAPS)),
    (len(SHAPES), NUM_NEIGHBOUR_CLASSES, len(GAPS)),
    (len(SHAPES), NUM_NEIGHBOUR_CLASSES, NUM_NEIGHBOUR_CLASSES),
    (len(SHAPES), NUM_ROLES),
    (len(SHAPES), NUM_ROLES),
)
FEATURE_OFFSETS = lengths_to_offsets([prod(sizes) for sizes in FEATURE_TEMPLATES])
MIN_LINKED_WORD_LENGTH = 3
NUM_TRAINING_EXAMPLES = 600


@dataclass(frozen=True)
class CandidateGraph:
    """The CRF graph of a batch, with each node's text index, offsets, span continuation flag and first mention."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    continues: np.ndarray
    first_mentions: np.ndarray
    graph: Graph


class EntityTagger:
    """A CRF tagger trained on ``examples``, a bounded list of texts with labelled entity spans.

    Entities are rarer in a real corpus than in the training data, and cycles in the graph double-count weak evidence.
    A span is therefore reported only if one of its words reaches ``confidence`` and that word is also tagged as an
    entity from local context alone somewhere in the text.
    """

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], confidence: float = 0.8
    ):
        self.confidence = confidence
        self.folding = case_folding_table()
        self.is_capital = character_class_mask(r"[\p{Lu}\p{Lt}]")
        cue_hashes = Words.of(
            code_points_per_text(
                pa.array([" ".join(words) for words in CUE_WORDS.values()])
            ),
            self.folding,
        ).hashes
        order = np.argsort(cue_hashes.values)
        self.cues = cue_hashes.values[order]
        self.cue_roles = cue_hashes.rows_at(order) + 1

        texts = [text for text, _ in examples]
        nodes = self.candidates(
            pa.array(texts), [find_pattern_spans(text) for text in texts]
        )
        labels = np.zeros(len(nodes.texts), np.int64)
        for text_idx, (_, spans) in enumerate(examples):
            text_nodes = np.flatnonzero(nodes.texts == text_idx)
            for label, start, end in spans:
                labels[
                    text_nodes[
                        (nodes.starts[text_nodes] >= start)
                        & (nodes.ends[text_nodes] <= end)
                    ]
                ] = LABELS.index(label)
        self.field = RandomField.fit(nodes.graph, labels, FEATURE_OFFSETS[-1])

    def tag(
        self, texts: pa.Array, pattern_spans: Sequence[Sequence[Span]]
    ) -> Iterator[tuple[int, Span]]:
        """Yield the text index and span of each entity that does not overlap that text's ``pattern_spans``."""
        nodes = self.candidates(texts, pattern_spans)
        marginals = self.field.marginals(nodes.graph)
        labels = marginals.argmax(axis=0)
        is_span_start = run_start_mask(labels) | ~nodes.continues
        first_nodes = np.flatnonzero(is_span_start)
        last_nodes = np.flatnonzero(np.roll(is_span_start, -1))
        local_labels = self.field.marginals(replace(nodes.graph, skips=[])).argmax(
            axis=0
        )
        has_local_evidence = np.bincount(nodes.first_mentions, local_labels) > 0
        is_confident = has_local_evidence[nodes.first_mentions] & (
            marginals.max(axis=0) >= self.confidence
        )
        is_entity = (labels[first_nodes] > 0) & np.logical_or.reduceat(
            is_confident, first_nodes
        )
        first_nodes = first_nodes[is_entity]
        last_nodes = last_nodes[is_entity]
        columns = (
            nodes.texts[first_nodes],
            labels[first_nodes],
            nodes.starts[first_nodes],
            nodes.ends[last_nodes],
        )
        for text_idx, label, start, end in zip(
            *(values.tolist() for values in columns)
        ):
            if not any(
                span_start < end and start < span_end
                for _, span_start, span_end in pattern_spans[text_idx]
            ):
                yield text_idx, (LABELS[label], start, end)

    def candidates(
        self, texts: pa.Array, pattern_spans: Sequence[Sequence[Span]]
    ) -> CandidateGraph:
        code_points = code_points_per_text(texts)
        words = Words.of(code_points, self.folding)
        shapes = self._shapes(code_points, words, pattern_spans)
        nodes = np.flatnonzero(shapes)
        text_idx = words.hashes.rows_at(nodes)
        shape = shapes[nodes]
        role = self._roles(words.hashes.values[nodes])

        def get_neighbours(step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Return the index, role and class of the word ``step`` positions from each node.

            If that position is outside the text, the index is that of the node itself.
            """
            in_bounds = (nodes + step >= words.hashes.offsets[text_idx]) & (
                nodes + step < words.hashes.offsets[text_idx + 1]
            )
            neighbours = nodes + step * in_bounds
            roles = self._roles(words.hashes.values[neighbours]) * in_bounds
            roles[(shapes[neighbours] == PLAIN) & np.isin(roles, CAPITALISED_ROLES)] = 0
            return (
                neighbours,
                roles,
                np.where(
                    (roles > 0) | ~in_bounds, len(SHAPES) + roles, shapes[neighbours]
                ),
            )

        (prev_idx, _, prev_class), (next_idx, _, next_class) = get_neighbours(
            -1
        ), get_neighbours(1)
        gap_before = _classify_gaps(code_points, words, prev_idx, nodes)
        gap_after = _classify_gaps(code_points, words, nodes, next_idx)
        adjacent = np.diff(nodes, prepend=-2) == 1
        after_initial = (gap_before == STOP) & (shapes[prev_idx] == INITIAL)
        chain_masks = [
            adjacent & (gap_before == SPACE),
            adjacent & (gap_before == HYPHEN),
            adjacent & after_initial,
        ]
        chain_edges = [(dst - 1, dst) for dst in map(np.flatnonzero, chain_masks)]

        skip_edges = self._skip_edges(code_points, words, nodes, text_idx, role)
        first_mentions = np.arange(len(nodes))
        for src, dst in skip_edges:
            first_mentions[dst] = src
        feature_values = (
            (shape, role, first_mentions < np.arange(len(nodes))),
            (shape, prev_class, gap_before),
            (shape, next_class, gap_after),
            (shape, prev_class, get_neighbours(-2)[2]),
            (shape, get_neighbours(-3)[1]),
            (shape, get_neighbours(2)[1]),
        )
        features = np.array(
            [
                np.ravel_multi_index(*pair)
                for pair in zip(feature_values, FEATURE_TEMPLATES)
            ]
        )
        graph = Graph(features + FEATURE_OFFSETS[:-1, None], chain_edges, skip_edges)
        starts, ends = (
            positions[nodes] - code_points.offsets[text_idx]
            for positions in (words.starts, words.ends)
        )
        return CandidateGraph(
            text_idx, starts, ends, np.any(chain_masks, axis=0), first_mentions, graph
        )

    def _shapes(
        self, code_points: Ragged, words: Words, pattern_spans: Sequence[Sequence[Span]]
    ) -> np.ndarray:
        shapes = np.zeros(len(words.starts), np.int64)
        first = code_points.values[words.starts]
        candidates = np.flatnonzero(self.is_capital[first] | _is_digit(first))
        first = first[candidates]
        last = code_points.values[words.ends[candidates] - 1]
        lengths = (words.ends - words.starts)[candidates]
        is_number = _is_digit(first) & _is_digit(last)
        is_code = _is_digit(first) | _is_digit(last)
        conditions = [
            is_number & (lengths <= 4),
            is_number,
            is_code,
            lengths == 1,
            self.is_capital[last],
        ]
        shapes[candidates] = np.select(
            conditions, [SHORT_NUMBER, LONG_NUMBER, CODE, INITIAL, CAPITALS], TITLE
        )
        for offset, spans in zip(code_points.offsets.tolist(), pattern_spans):
            for label, start, end in spans:
                shapes[
                    slice(
                        *np.searchsorted(words.starts, [offset + start, offset + end])
                    )
                ] = PLAIN
                if label == "email":
                    at_sign_pos = (
                        offset
                        + start
                        + np.argmax(
                            code_points.values[offset + start : offset + end]
                            == ord("@")
                        )
                    )
                    shapes[
                        slice(
                            *np.searchsorted(
                                words.starts, [offset + start, at_sign_pos]
                            )
                        )
                    ] = MAILBOX
        return shapes

    def _roles(self, hashes: np.ndarray) -> np.ndarray:
        cue_idx = np.minimum(np.searchsorted(self.cues, hashes), len(self.cues) - 1)
        return self.cue_roles[cue_idx] * (self.cues[cue_idx] == hashes)

    def _skip_edges(
        self,
        code_points: Ragged,
        words: Words,
        nodes: np.ndarray,
        text_idx: np.ndarray,
        roles: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Link each mention to the previous and first mentions of that word in its text, ignoring case and a final "s".

        This keeps any two mentions at most two edges apart without adding an edge for every pair.
        """
        lengths = words.ends[nodes] - words.starts[nodes]
        ends_in_s = self.folding[code_points.values[words.ends[nodes] - 1]] == ord("s")
        suffix_hashes = (
            POSITION_MULTIPLIERS.take(lengths - 1, mode="wrap")
            * np.uint64(ord("s"))
            * ends_in_s
        )
        stem_hashes = words.hashes.values[nodes] - suffix_hashes
        mentions = np.flatnonzero((roles == 0) & (lengths >= MIN_LINKED_WORD_LENGTH))
        mentions = mentions[np.argsort(stem_hashes[mentions], kind="stable")]
        positions = np.arange(len(mentions))
        group_starts = np.maximum.accumulate(
            positions * run_start_mask(stem_hashes[mentions], text_idx[mentions])
        )
        repeats = np.flatnonzero(positions > group_starts)
        later_repeats = np.flatnonzero(positions > group_starts + 1)
        return [
            (mentions[repeats - 1], mentions[repeats]),
            (mentions[group_starts[later_repeats]], mentions[later_repeats]),
        ]


@cache
def default_tagger() -> EntityTagger:
    """Return a tagger trained on synthetic examples, since no real labelled data is available."""
    return EntityTagger(generate_synthetic_examples(NUM_TRAINING_EXAMPLES))


def _is_digit(code_points: np.ndarray) -> np.ndarray:
    return code_points - np.uint32(ord("0")) < 10


def _classify_gaps(
    code_points: Ragged, words: Words, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    start = words.ends[left_idx]
    end = words.starts[right_idx]
    first = code_points.values.take(start, mode="clip")
    last = code_points.values[end - 1]
    conditions = [
        (first == ord(char)) & (end - start <= 1 + (gap >= STOP))
        for gap, char in enumerate(GAP_MARKS)
    ]
    return np.select(
        [(left_idx == right_idx) | (last == ord("\n")), *conditions],
        [LINE, *GAPS[: len(conditions)]],
        OTHER,
    )
