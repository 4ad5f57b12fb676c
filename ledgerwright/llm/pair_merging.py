"""The byte-pair encoding (BPE) merge loop, in O(n log n) for n bytes.

A segment tree over the byte positions finds the leftmost pair with the lowest rank. Each leaf stores
``rank * size + position``, so taking the minimum breaks ties by position. A merge updates three leaves: those of the
removed right token, the merged token and the preceding active token.

Short strings are merged in vectorized NumPy batches, with one tree per string. A long string does not benefit from
batching, and is faster with the same tree in pure Python.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerwright.llm.words import to_byte_buffer

NO_RANK = 2**31 - 1


class PairTree:
    """Min segment tree for one string, built from the rank of the pair that starts at each position."""

    def __init__(self, ranks: Sequence[int]):
        self._size = size = len(ranks)
        self._nodes = nodes = [0] * size + [
            rank * size + position for position, rank in enumerate(ranks)
        ]
        for node in range(size - 1, 0, -1):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    def best(self) -> tuple[int, int]:
        """Return the rank and position of the next pair to merge."""
        return divmod(self._nodes[1], self._size)

    def update(self, position: int, rank: int) -> None:
        """Set the rank of the pair that starts at ``position`` and propagate the minimum toward the root."""
        nodes = self._nodes
        node = self._size + position
        min_value = rank * self._size + position
        while node and nodes[node] != min_value:
            nodes[node] = min_value
            min_value = min(min_value, nodes[node ^ 1])
            node >>= 1


class PairForest:
    """Vectorized :class:`PairTree` with one tree per row of a rank matrix, whose width must be a power of two."""

    def __init__(self, ranks: np.ndarray):
        self._size = level = ranks.shape[1]
        nodes = np.hstack([ranks, ranks * level + np.arange(level)])
        while level := level // 2:
            children = nodes[:, 2 * level : 4 * level]
            nodes[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self._nodes = nodes.ravel()

    def best(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.divmod(self._nodes[2 * self._size * rows + 1], self._size)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        tree_offset = 2 * self._size * rows
        node = self._size + positions
        min_value = ranks * self._size + positions
        for _ in range(self._size.bit_length()):
            self._nodes[index := tree_offset + node] = min_value
            min_value = np.minimum(min_value, self._nodes[index ^ 1])
            node >>= 1


class PairMerger:
    """Merges bytes into BPE tokens. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merged = {
            ranks[token[:split]] << 31 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs, self._pair_ranks = pd.Index(list(self._merged)), np.array(
            [*self._merged.values(), NO_RANK]
        )

    def _rank(self, left: int, right: int) -> int:
        return self._merged.get(left << 31 | right, NO_RANK)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 31 | right)]

    def merge_one(self, data: bytes) -> list[int]:
        """Encode a single byte string of any length into token ids."""
        tokens = [*self._byte_ids[np.frombuffer(data, np.uint8)].tolist(), NO_RANK]
        next_pos = list(range(1, len(tokens)))
        prev_pos = list(range(-1, len(data)))
        tree = PairTree(list(map(self._rank, tokens, tokens[1:])))
        while True:
            rank, start = tree.best()
            if rank == NO_RANK:
                return [token for token in tokens if token != NO_RANK]
            right, previous = next_pos[start], prev_pos[start]
            end = next_pos[start] = next_pos[right]
            tokens[start], tokens[right], prev_pos[end] = rank, NO_RANK, start
            tree.update(right, NO_RANK)
            tree.update(start, self._rank(rank, tokens[end]))
            if start:
                tree.update(previous, self._rank(tokens[previous], rank))

    def merge_many(self, strings: pa.Array, width: int) -> pa.ListArray:
        """Encode strings shorter than ``width``, a power of two. Each iteration merges one pair per string."""
        data, offsets = to_byte_buffer(strings)
        byte_positions = np.flatnonzero(np.arange(width) < np.diff(offsets)[:, None])
        tokens, ranks = np.full((2, len(strings) * width), NO_RANK)
        tokens[byte_positions] = self._byte_ids[data]
        ranks[byte_positions] = self._ranks(
            tokens[byte_positions], tokens[byte_positions + 1]
        )
        next_pos, prev_pos = np.arange(len(tokens)) + [[1], [-1]]
        forest, rows = PairForest(ranks.reshape(-1, width)), np.arange(len(strings))
        while len(rows):
            rank, position = forest.best(rows)
            rows, rank, position = (
                values[rank != NO_RANK] for values in (rows, rank, position)
            )
            start = rows * width + position
            has_previous = position > 0
            right = next_pos[start]
            previous = prev_pos[start[has_previous]]
            end = next_pos[start] = next_pos[right]
            tokens[start], tokens[right], prev_pos[end] = rank, NO_RANK, start
            forest.update(rows, right % width, NO_RANK)
            forest.update(rows, position, self._ranks(rank, tokens[end]))
            forest.update(
                rows[has_previous],
                previous % width,
                self._ranks(tokens[previous], rank[has_previous]),
            )
        token_positions = np.flatnonzero(tokens != NO_RANK)
        token_offsets = np.searchsorted(
            token_positions, np.arange(len(strings) + 1) * width
        )
        return pa.ListArray.from_arrays(
            token_offsets, tokens[token_positions].astype(np.int32)
        )
