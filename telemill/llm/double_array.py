"""Double-array tries over integer sequences, with vectorized construction and traversal.

State `s` has a child for the byte `b` if `check[base[s] + b] == s`, and that index is the child. Each
symbol is encoded as a fixed number of bytes, which keeps the children of a state close together
regardless of the alphabet size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from telemill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)

ROOT = 0

# A state with at least this many children gets a dedicated slot range, so the arrays have at most 16 slots per state.
_HIGH_FANOUT_THRESHOLD = 16


@dataclass(frozen=True)
class DoubleArray:
    base: np.ndarray
    check: np.ndarray
    symbol_bytes: int

    @classmethod
    def build(
        cls, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[DoubleArray, np.ndarray]:
        """Return the trie of the sequences concatenated in `symbols`, and the final state of each sequence."""
        symbol_bytes = max(1, (int(symbols.max(initial=0)).bit_length() + 7) // 8)
        starts = lengths_to_offsets(lengths)[:-1]
        current_nodes = np.zeros(len(lengths), np.int64)
        # Nodes are numbered breadth-first. Edge `n`, encoded as `parent * 256 + byte`, leads to node `n + 1`.
        edges, num_nodes = [np.zeros(0, np.int64)], 1
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            for byte in _iter_symbol_bytes(
                symbols[starts[active] + depth], symbol_bytes
            ):
                level_edges, edge_indices = np.unique(
                    current_nodes[active] << 8 | byte, return_inverse=True
                )
                current_nodes[active], num_nodes = (
                    num_nodes + edge_indices,
                    num_nodes + len(level_edges),
                )
                edges.append(level_edges)
        parents, labels = np.divmod(np.concatenate(edges), 256)

        node_states = np.concatenate([[ROOT], _assign_slots(parents, labels)])
        base = np.zeros(node_states.max() + 2, np.int32)
        check = np.full(node_states.max() + 2, -1, np.int32)
        base[node_states[parents]], check[node_states[1:]] = (
            node_states[1:] - labels,
            node_states[parents],
        )
        return cls(base, check, symbol_bytes), node_states[current_nodes]

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one symbol, returning the indices with a valid transition and their next states."""
        is_valid = (symbols >= 0) & (symbols < 256**self.symbol_bytes)
        for byte in _iter_symbol_bytes(symbols, self.symbol_bytes):
            # The first and last slots never hold a child, so a clipped out-of-bounds index fails the check.
            next_states = self.base.take(states, mode="clip") + byte
            is_valid &= self.check.take(next_states, mode="clip") == states
            states = next_states
        matched = np.flatnonzero(is_valid)
        return matched, states[matched]


def _iter_symbol_bytes(symbols: np.ndarray, num_bytes: int):
    return (
        symbols >> (8 * byte_index) & 255 for byte_index in reversed(range(num_bytes))
    )


def _assign_slots(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Assign each edge a slot above 0, such that the slots of sibling edges differ by the same amount as their labels."""
    first_edge, fanout = find_runs(parents)
    label_offsets = labels - np.repeat(labels[first_edge], fanout)
    slots = np.zeros(len(labels), np.int64)

    high_fanout = np.flatnonzero(fanout >= _HIGH_FANOUT_THRESHOLD)
    range_offsets = 1 + lengths_to_offsets(
        label_offsets[first_edge[high_fanout] + fanout[high_fanout] - 1] + 1
    )
    edges = concat_ranges(first_edge[high_fanout], fanout[high_fanout])
    slots[edges] = (
        np.repeat(range_offsets[:-1], fanout[high_fanout]) + label_offsets[edges]
    )

    # Place small sibling groups by vectorized random probing, in a region whose load factor stays below 25%.
    pending = np.flatnonzero((fanout > 1) & (fanout < _HIGH_FANOUT_THRESHOLD))
    region_size = 4 * int(fanout[pending].sum()) + 256
    rng = np.random.default_rng(0)
    occupied = np.zeros(range_offsets[-1] + region_size + 256 + len(labels), bool)
    occupied[ROOT] = occupied[slots] = True
    slot_owners = np.empty(len(occupied), np.int32)
    while len(pending):
        edges = concat_ranges(first_edge[pending], fanout[pending])
        group_ids = parent_indices(fanout[pending])
        candidate_slots = (
            range_offsets[-1]
            + rng.integers(region_size, size=len(pending))[group_ids]
            + label_offsets[edges]
        )
        slot_owners[candidate_slots] = group_ids
        collided = np.zeros(len(pending), bool)
        collided[
            group_ids[
                occupied[candidate_slots] | (slot_owners[candidate_slots] != group_ids)
            ]
        ] = True
        placed = ~collided[group_ids]
        slots[edges[placed]], occupied[candidate_slots[placed]], pending = (
            candidate_slots[placed],
            True,
            pending[collided],
        )

    single_child_edges = first_edge[fanout == 1]
    slots[single_child_edges] = np.flatnonzero(~occupied)[: len(single_child_edges)]
    return slots
