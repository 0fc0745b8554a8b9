"""A trie of byte strings, stored in flat arrays for vectorised traversal."""

from collections.abc import Sequence

import numpy as np

from tablewright.llm.ragged import lengths_to_offsets, find_runs

DEAD, ROOT = 0, 1


class ByteTrie:
    """Byte trie with nodes numbered breadth-first from ``ROOT``. Missing edges lead to the sink node ``DEAD``.

    Edges are stored at ``base[node] + byte`` in a shared transition table; ``owner`` records which node owns each slot.
    """

    def __init__(self, keys: Sequence[bytes]):
        prefixes = sorted(
            sorted({key[:end] for key in keys for end in range(1, len(key) + 1)}),
            key=len,
        )
        node_by_prefix = {
            prefix: node for node, prefix in enumerate([b"", *prefixes], ROOT)
        }
        self.depth = np.array([0, 0, *map(len, prefixes)])
        self.parent = np.array(
            [DEAD, DEAD, *(node_by_prefix[prefix[:-1]] for prefix in prefixes)],
            np.int32,
        )
        self.label = np.array([0, 0, *(prefix[-1] for prefix in prefixes)], np.uint8)
        # Index into ``keys`` of the key that ends at each node, or -1 for non-terminal nodes.
        self.key = np.full(len(self.parent), -1, np.int32)
        self.key[[node_by_prefix[key] for key in keys]] = np.arange(len(keys))

        children = np.arange(ROOT + 1, len(self.parent))
        parents = self.parent[children]
        labels = self.label[children].astype(np.int64)
        run_starts, run_lengths = find_runs(parents)
        slot_offsets = 256 + lengths_to_offsets(
            labels[run_starts + run_lengths - 1] - labels[run_starts] + 1
        )
        self.base = np.zeros(len(self.parent), np.int64)
        self.base[parents[run_starts]] = slot_offsets[:-1] - labels[run_starts]
        self.owner, self.child = np.zeros((2, slot_offsets[-1] + 256), np.int32)
        slots = self.base[parents] + labels
        self.owner[slots], self.child[slots] = parents, children

    def step(self, nodes: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Follow one edge from each node. Also accepts scalars."""
        slots = self.base[nodes] + labels
        return self.child[slots] * (self.owner[slots] == nodes)

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start, end and key index of each match at ``starts`` that ends by its limit, shortest first."""
        results = [(starts[:0], starts[:0], self.key[:0])]
        nodes, length = np.full(len(starts), ROOT), 0
        while len(starts):
            nodes = self.step(nodes, data[starts + length])
            length += 1
            key_indices = self.key[nodes]
            matched = np.flatnonzero(key_indices >= 0)
            results.append(
                (starts[matched], starts[matched] + length, key_indices[matched])
            )
            active = np.flatnonzero((nodes != DEAD) & (starts + length < limits))
            starts = starts[active]
            limits = limits[active]
            nodes = nodes[active]
        return tuple(map(np.concatenate, zip(*results)))
