"""Byte-pair merging, with a segment tree over the byte positions of each piece.

Each leaf packs the rank of the pair starting at its position (high bits) with that position (low
bits). Each internal node holds the minimum of its children, so the root is the leftmost pair of
lowest rank. A merge updates three leaves (the left token, the right token and the preceding
active token), so a piece of n bytes takes O(n log n) steps.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adfunnel.llm.kernels.ragged import (
    build_list_array,
    lengths_to_offsets,
    slice_by_size,
)

NO_RANK = (1 << 30) - 1
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_PAIR = NO_RANK << POSITION_BITS
# Vectorization pays off from about this many pieces; their trees should fit in a core's cache.
MIN_VECTORIZED_PIECES = 32
VECTORIZED_LEAVES = 1 << 15


class BPEMerger:
    """Encodes pieces of text as token ids. ``tokens[rank]`` is the token's bytes, or None."""

    def __init__(self, tokens: list[bytes | None]):
        self.tokens = pa.array(tokens, pa.binary())
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.byte_ranks = np.array([self.ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (self.ranks[token[:split]] * len(tokens) + self.ranks[token[split:]], rank)
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        )
        self.pair_keys, self.pair_ranks = np.array(
            [*pairs, (len(tokens) ** 2, NO_RANK)]
        ).T.copy()

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each non-empty piece. Pieces in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        indices = [np.flatnonzero(vocab_ids >= 0)]
        ids = [build_list_array(vocab_ids[indices[0]], np.ones_like(indices[0]))]
        depths = np.ceil(np.log2(pc.binary_length(pieces).to_numpy())).astype(np.int64)
        for depth in np.unique(depths[vocab_ids < 0]).tolist():
            bucket = np.flatnonzero((depths == depth) & (vocab_ids < 0))
            for batch in slice_by_size(
                np.full(len(bucket), 1 << depth), VECTORIZED_LEAVES
            ):
                indices.append(bucket[batch])
                ids.append(
                    self._merge_all(pieces.take(bucket[batch]).to_pylist(), depth)
                )
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(indices)))

    def _merge_all(self, pieces: list[bytes], depth: int) -> pa.ListArray:
        if len(pieces) >= MIN_VECTORIZED_PIECES:
            return self.merge_in_lockstep(pieces, depth)
        return pa.array([self.merge(piece) for piece in pieces], pa.list_(pa.int32()))

    def merge(self, piece: bytes) -> list[int]:
        """Apply BPE merges to one piece and return its token ids."""
        size = len(piece)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [NO_PAIR] * (2 * size)

        def update(position: int, pair: bytes) -> None:
            node = size + position
            tree[node] = self.ranks.get(pair, NO_RANK) << POSITION_BITS | position
            while node > 1 and tree[node >> 1] != (
                min_key := min(tree[node], tree[node ^ 1])
            ):
                node >>= 1
                tree[node] = min_key

        def get_pair(position: int) -> bytes:
            return (
                piece[position : next_pos[next_pos[position]]]
                if next_pos[position] < size
                else b""
            )

        for position in range(size):
            update(position, get_pair(position))
        while tree[1] < NO_PAIR:
            left = tree[1] & POSITION_MASK
            right = next_pos[left]
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            next_pos[right] = 0
            update(right, b"")
            update(left, get_pair(left))
            if left:
                update(prev_pos[left], get_pair(prev_pos[left]))
        return [
            self.ranks[piece[start : next_pos[start]]]
            for start in range(size)
            if next_pos[start]
        ]

    def merge_in_lockstep(self, pieces: list[bytes], depth: int) -> pa.ListArray:
        """Run a vectorized ``merge`` over pieces of at most 2**depth bytes.

        Each step applies one merge to every unfinished piece. A piece's tree occupies a contiguous
        slice of the arrays, indexed by node, with its leaves in the upper half.
        """
        n_leaves, tree_size = 1 << depth, 2 << depth
        sizes = np.fromiter(map(len, pieces), np.int64)
        bases = np.arange(len(pieces)) * tree_size
        leaves = np.arange(sizes.sum()) + np.repeat(
            bases + n_leaves - lengths_to_offsets(sizes)[:-1], sizes
        )
        tokens = np.full(len(pieces) * tree_size + 1, -1)
        tokens[leaves] = self.byte_ranks[np.frombuffer(b"".join(pieces), np.uint8)]
        next_pos = np.arange(len(tokens)) + 1
        prev_pos = np.arange(len(tokens)) - 1

        def pack_keys(positions: np.ndarray) -> np.ndarray:
            return (
                self._ranks_of(tokens[positions], tokens[next_pos[positions]])
                << POSITION_BITS
                | positions
            )

        tree = np.full(len(pieces) * tree_size, NO_PAIR)
        tree[leaves] = pack_keys(leaves)
        nodes = tree.reshape(len(pieces), tree_size)
        for level in reversed(range(depth)):
            children = nodes[:, 2 << level : 4 << level]
            nodes[:, 1 << level : 2 << level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        while len(bases := bases[tree[bases + 1] < NO_PAIR]):
            left = tree[bases + 1] & POSITION_MASK
            right = next_pos[left]
            tokens[left], tokens[right] = tree[bases + 1] >> POSITION_BITS, -1
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            previous = np.maximum(prev_pos[left], bases + n_leaves)
            tree[previous], tree[left], tree[right] = (
                pack_keys(previous),
                pack_keys(left),
                NO_PAIR,
            )
            changed = np.stack([previous, left, right])
            for _ in range(depth):
                parents = (changed + bases) >> 1
                tree[parents] = np.minimum(tree[changed], tree[changed ^ 1])
                changed = parents
        active = tokens[:-1] >= 0
        return build_list_array(
            tokens[:-1][active].astype(np.int32),
            active.reshape(nodes.shape).sum(axis=1),
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * len(self.tokens) + right
        indices = self.pair_keys.searchsorted(keys)
        found = (self.pair_keys[indices] == keys) & (right >= 0)
        return np.where(found, self.pair_ranks[indices], NO_RANK)
