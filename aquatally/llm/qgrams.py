"""Approximate passage matching within a single task, using q-gram filtering and banded alignment.

By the q-gram lemma, a passage of m characters that is within k edits of some text shares m + 1 - q(k + 1) of its
q-grams with it, and these lie on k + 1 adjacent diagonals. Shared q-grams are therefore counted in overlapping bands
of diagonals, and only bands that reach that threshold are aligned. No match within k edits is missed. See Rasmussen,
Stoye and Myers, "Efficient q-Gram Filters for Finding All ε-Matches over a Given Length" (2006).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from aquatally.llm import arrays

LONGEST_GRAM = 8

# These limits bound memory use per batch. Larger inputs are split into several batches.
_SPAN_CHARS = 1 << 18
_SPAN_HITS = 1 << 20
_ALIGNED_AT_ONCE = 1 << 12

# Alignments that exceed their edit budget are pruned after each block of this many characters.
_ROWS_AT_ONCE = 12

# Whitespace is normalized to single spaces, so this padding character never matches.
_FILLER = "\n"


class PassageIndex:
    """A q-gram index of passages, with an edit budget for each passage."""

    def __init__(self, passages: Sequence[str], error_rate: float) -> None:
        self._lengths = np.array([len(passage) for passage in passages], np.int64)
        self._budgets = np.floor(self._lengths * error_rate + 1e-9).astype(np.int64)
        max_length = int(self._lengths.max(initial=1))
        self._slack = int(self._budgets.max(initial=0))
        self._chars = _code_points(
            "".join(passage.ljust(max_length) for passage in passages)
        ).reshape(-1, max_length)
        # A band spans two cells of diagonals, and an alignment can extend past either side by the edit budget.
        self._cell = self._slack + 1
        self._diagonals = 2 * self._cell + 2 * self._slack
        self._reach = max_length + self._diagonals
        # Use a smaller q for short passages, so that the allowed edits leave at least one q-gram intact.
        q_sizes = np.minimum(LONGEST_GRAM, self._lengths // (self._budgets + 1))
        self._needed = self._lengths + 1 - q_sizes * (self._budgets + 1)
        self._tables = [
            _GramTable(self._chars, np.where(q_sizes == q, self._lengths, 0), q)
            for q in np.unique(q_sizes)
        ]

    def search(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, passage indices and minimum edit distances of all matching text-passage pairs."""
        padding = _FILLER * self._reach
        chars = _code_points(padding.join(["", *texts, ""]))
        text_ends = np.cumsum([len(padding) + len(text) for text in texts])
        results = [np.empty((3, 0), np.int64)]
        for passage_ids, starts in self._candidates(chars):
            distances = self._align(chars, passage_ids, starts)
            matches = np.stack(
                [
                    np.searchsorted(text_ends, starts, side="right"),
                    passage_ids,
                    distances,
                ]
            )
            results.append(
                _keep_best_matches(matches[:, distances <= self._budgets[passage_ids]])
            )
        return tuple(_keep_best_matches(np.hstack(results)))

    def _candidates(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of candidate regions to align, as passage indices and starting diagonals."""
        pending = np.empty((2, 0), np.int64)
        for table in self._tables:
            for bands in self._full_bands(table, chars, 0, len(chars)):
                pending = np.hstack([pending, bands])
                while pending.shape[1] >= _ALIGNED_AT_ONCE:
                    yield pending[:, :_ALIGNED_AT_ONCE]
                    pending = pending[:, _ALIGNED_AT_ONCE:]
        if pending.size:
            yield pending

    def _full_bands(
        self, table: "_GramTable", chars: np.ndarray, start: int, stop: int
    ) -> Iterator[np.ndarray]:
        """Yield bands that meet the q-gram threshold, splitting long or repetitive spans into overlapping halves."""
        can_split = stop - start > 3 * self._reach
        hits = (
            None
            if can_split and stop - start > _SPAN_CHARS
            else table.hits(chars[start:stop], can_split)
        )
        if hits is None:
            middle = (start + stop - self._reach) // 2
            yield from self._full_bands(table, chars, start, middle + self._reach)
            yield from self._full_bands(table, chars, middle, stop)
            return
        passage_ids, diagonals = hits
        cells, counts = np.unique(
            passage_ids << 32 | (diagonals + self._reach) // self._cell,
            return_counts=True,
        )
        counts[:-1] += counts[1:] * (np.diff(cells) == 1)
        candidates = cells[counts >= self._needed[cells >> 32]]
        yield np.stack(
            [
                candidates >> 32,
                start
                + (candidates & 0xFFFFFFFF) * self._cell
                - self._reach
                - self._slack,
            ]
        )

    def _align(
        self, chars: np.ndarray, passage_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Compute each passage's edit distance to the closest substring in the band at its starting diagonal.

        Distances above a passage's edit budget are not exact; they are only guaranteed to exceed the budget.
        """
        distances = np.full(len(starts), self._slack + 1)
        active = np.arange(len(starts))
        costs = np.zeros(
            (self._diagonals, len(starts)), np.min_scalar_type(self._reach)
        )
        for offset in range(0, self._lengths[passage_ids].max(), _ROWS_AT_ONCE):
            positions = (
                starts[active]
                + offset
                + np.arange(_ROWS_AT_ONCE + self._diagonals)[:, None]
            )
            regions = chars.take(positions, mode="clip")
            lengths = self._lengths[passage_ids[active]] - offset
            for row, expected in enumerate(
                self._chars[
                    passage_ids[active], offset : offset + _ROWS_AT_ONCE
                ].T.copy()
            ):
                deletion_costs = costs[1:] + 1
                costs += regions[row : row + self._diagonals] != expected
                np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
                # Each insertion shifts by one diagonal. Power-of-two steps cover any insertion count in the budget.
                for step in (1 << bit for bit in range(self._slack.bit_length())):
                    np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
                if (done := lengths == row + 1).any():
                    distances[active[done]] = costs[:, done].min(axis=0)
            # Pruning is safe because the minimum cost never decreases in later rows.
            keep_mask = (lengths > _ROWS_AT_ONCE) & (
                costs.min(axis=0) <= self._budgets[passage_ids[active]]
            )
            if not keep_mask.any():
                break
            active = active[keep_mask]
            costs = costs.compress(keep_mask, axis=1)
        return distances


class _GramTable:
    """A hash table from q-grams to their positions in passages. Collisions can only cause false positives."""

    def __init__(self, chars: np.ndarray, lengths: np.ndarray, q: int) -> None:
        counts = np.maximum(lengths - q + 1, 0)
        passage_ids = arrays.segment_ids(counts)
        offsets = arrays.concat_ranges(0, counts)
        self._q = int(q)
        self._bits = int(np.clip(len(passage_ids).bit_length() + 5, 10, 22))
        slots = self._slots(chars.ravel())[passage_ids * chars.shape[1] + offsets]
        order = np.argsort(slots)
        self._passages = passage_ids[order].astype(np.int32)
        self._offsets = offsets[order].astype(np.int32)
        self._starts = arrays.sizes_to_offsets(
            np.bincount(slots, minlength=1 << self._bits)
        ).astype(np.int32)
        self._used = np.diff(self._starts) > 0

    def hits(
        self, chars: np.ndarray, enforce_limit: bool
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Return each shared q-gram's passage index and diagonal, or None if the hit limit is enforced and exceeded."""
        slots = self._slots(chars)
        positions = np.flatnonzero(self._used.take(slots))
        slot_starts = self._starts.take(slots[positions])
        counts = self._starts.take(slots[positions] + 1) - slot_starts
        if enforce_limit and counts.sum() > _SPAN_HITS:
            return None
        entries = arrays.concat_ranges(slot_starts, counts)
        return (
            self._passages[entries].astype(np.int64),
            np.repeat(positions, counts) - self._offsets[entries],
        )

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(chars) - self._q + 1, np.uint32)
        for offset in range(self._q):
            hashes += chars[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> np.uint32(32 - self._bits)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _keep_best_matches(matches: np.ndarray) -> np.ndarray:
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, arrays.changes(matches[0], matches[1])]
