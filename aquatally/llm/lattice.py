"""Subword segmentation lattices and the forward-backward algorithm, vectorized over batches of words."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from aquatally.llm import arrays

# The forward algorithm takes one step per byte, so very long words are split into chunks of this size and processed
# together. No bytes are dropped; only pieces that would cross a chunk boundary are excluded.
CHUNK_BYTES = 4_096


class PieceTrie:
    """A vocabulary stored as a double-array trie. A child's index is its parent's base plus the next byte."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError(
                "The vocabulary must hold every single byte, so that any text can be spelt"
            )
        transitions: dict[bytes, set[int]] = {}
        for piece in pieces:
            for length, byte in enumerate(piece):
                transitions.setdefault(piece[:length], set()).add(byte)
        capacity = 512 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
        )
        self.size = len(pieces)
        self._base, self._parent, self._piece = (
            np.full(capacity, fill, np.int32) for fill in (0, -1, -1)
        )
        nodes, next_free = {b"": 0}, 256
        for prefix, next_bytes in transitions.items():
            node = nodes[prefix]
            base = next_free - min(next_bytes)
            self._base[node], next_free = base, base + max(next_bytes) + 1
            for byte in next_bytes:
                nodes[prefix + bytes([byte])], self._parent[base + byte] = (
                    base + byte,
                    node,
                )
        self._piece[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def matches(
        self, data: np.ndarray, word_ends: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, piece IDs) for each match length.

        ``word_ends`` gives the maximum end offset (exclusive) for a match starting at each byte.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        length = 0
        while len(starts):
            children = self._base.take(nodes) + data.take(starts + length)
            has_child = self._parent.take(children) == nodes
            length = length + 1
            piece_ids = self._piece.take(children)
            matched = np.flatnonzero(has_child & (piece_ids >= 0))
            yield length, starts.take(matched), piece_ids.take(matched)
            active = np.flatnonzero(
                has_child & (starts + length < word_ends.take(starts))
            )
            starts = starts.take(active)
            nodes = children.take(active)


class Lattice:
    """A segmentation graph for a batch of words, with a node per byte boundary and an edge per matching piece.

    The graph splits into independent segments at boundaries that no piece crosses. Edges with the same length and
    offset within their segments are processed together, which vectorizes each step across all words. Weights are
    log probabilities with shape (pieces, models).
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        data, offsets = arrays.to_byte_buffer(words)
        word_ids = arrays.segment_ids(np.diff(offsets))
        chunk_ends = (
            offsets[word_ids]
            + (arrays.concat_ranges(0, np.diff(offsets)) // CHUNK_BYTES + 1)
            * CHUNK_BYTES
        )
        matches = list(
            trie.matches(data, np.minimum(offsets[1:][word_ids], chunk_ends))
        )
        max_ends = np.zeros(len(data) + 1, np.int64)
        for length, starts, _ in matches:
            max_ends[starts + 1] = starts + length
        splits = np.flatnonzero(
            np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        )
        segment_ids = arrays.segment_ids(np.diff(splits))
        depths = arrays.concat_ranges(0, np.diff(splits))

        # Each split point has two nodes: the end of one segment and the start of the next.
        segments = np.arange(len(splits) - 1)
        self._firsts = splits[:-1] + segments
        self._lasts = splits[1:] + segments
        self._nodes = len(data) + len(segments)
        self._word_of_part = word_ids[splits[:-1]]
        self._words = len(words)
        lengths = np.repeat(
            [length for length, _, _ in matches],
            [len(starts) for _, starts, _ in matches],
        )
        starts, piece_ids = (
            np.concatenate(column) for column in list(zip(*matches, strict=True))[1:]
        )
        step_keys = depths[starts] * (len(matches) + 1) + lengths
        order = np.argsort(
            step_keys.astype(np.min_scalar_type(step_keys.max())), kind="stable"
        )
        self._parts = segment_ids[starts[order]]
        self._pieces = piece_ids[order]
        self._sources = starts[order] + self._parts
        self._targets = self._sources + lengths[order]
        self._steps = np.append(
            np.flatnonzero(arrays.changes(step_keys[order])), len(order)
        )

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return each word's log likelihood under each model, marginalized over all segmentations."""
        segment_scores = self._forward(weights)[self._lasts]
        return np.stack(
            [
                np.bincount(self._word_of_part, column, self._words)
                for column in segment_scores.T
            ],
            axis=1,
        )

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighted by ``word_counts``."""
        forward = self._forward(weights)
        backward = self._sweep(
            weights,
            self._lasts,
            self._targets,
            self._sources,
            range(len(self._steps) - 1)[::-1],
        )
        edge_scores = (
            forward[self._sources] + weights[self._pieces] + backward[self._targets]
        )
        posteriors = np.exp(edge_scores - forward[self._lasts][self._parts])
        return np.bincount(
            self._pieces,
            posteriors * word_counts[self._word_of_part][self._parts],
            len(weights),
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(
            weights,
            self._firsts,
            self._sources,
            self._targets,
            range(len(self._steps) - 1),
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: range,
    ) -> np.ndarray:
        log_probs = np.full((self._nodes, *weights.shape[1:]), -np.inf)
        log_probs[start_nodes] = 0.0
        for step in steps:
            edges = slice(self._steps[step], self._steps[step + 1])
            incoming = log_probs.take(sources[edges], axis=0) + weights.take(
                self._pieces[edges], axis=0
            )
            log_probs[targets[edges]] = np.logaddexp(
                log_probs.take(targets[edges], axis=0), incoming
            )
        return log_probs
