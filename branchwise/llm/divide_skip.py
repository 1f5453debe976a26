"""T-occurrence search: find the sets that appear in at least T of a query's posting lists.

DivideSkip (Li, Lu and Lu, 2008) separates out the L longest lists. A match must appear in at least
T - L of the short lists, which are merged with a heap that skips sets unable to reach that count.
Only the remaining candidates are looked up in the long lists, by binary search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

from branchwise.llm.batches import offsets_to_segment_ids, concat_ranges, run_start_mask

# Coefficient from the paper that balances merge cost against probe cost.
_MU = 0.0085
# Number of consecutive set ids counted in each merge step.
_WINDOW = 512
_PROBE_BATCH_SIZE = 1 << 20


class InvertedIndex:
    """Maps each token to a posting list: the sorted ids of the sets that contain it.

    Posting lists are concatenated into one sorted array, with entries encoded as
    ``list_id * stride + set_id``, so one vectorized binary search covers many lists.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self._tokens, list_ids = np.unique(tokens, return_inverse=True)
        self._stride = len(offsets)
        self._entries = np.sort(
            list_ids * self._stride + offsets_to_segment_ids(offsets)
        )
        # Near-duplicates are adjacent in most of their lists, so those compress to a few runs.
        run_starts = np.flatnonzero(
            run_start_mask(self._entries - np.arange(len(tokens)))
        )
        self._run_firsts = self._entries[run_starts]
        self._run_ends = self._run_firsts + np.diff(run_starts, append=len(tokens))

    def search(self, query: np.ndarray, first: int, required: np.ndarray) -> np.ndarray:
        """Return the ids ``first + i`` of sets containing at least ``required[i]`` query tokens."""
        empty = np.zeros(0, np.int64)
        if not required.size:
            return empty
        list_ids = np.minimum(
            np.searchsorted(self._tokens, query), len(self._tokens) - 1
        )
        bases = list_ids[self._tokens[list_ids] == query] * self._stride
        starts = np.searchsorted(self._entries, bases + first)
        ends = np.searchsorted(self._entries, bases + first + len(required))
        lengths = ends - starts
        min_overlap = int(required.min())
        if np.count_nonzero(lengths) < min_overlap:
            return empty

        longest_first = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        num_long = min(
            min_overlap - 1, int(min_overlap / (_MU * math.log2(lengths.max()) + 1))
        )
        long_lists = longest_first[:num_long]
        short_lists = longest_first[num_long:]
        matches = [empty]
        for candidates, counts in self._merge_skip(
            starts[short_lists], ends[short_lists], min_overlap - num_long
        ):
            matches.append(
                candidates[
                    counts + self._probe(bases[long_lists], candidates)
                    >= required[candidates - first]
                ]
            )
        return np.concatenate(matches)

    def _merge_skip(
        self, starts: np.ndarray, ends: np.ndarray, min_count: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per window, the ids and counts of sets found in at least ``min_count`` lists.

        The given posting lists must be non-empty.
        """
        heap = self._heads(starts, ends)
        heapq.heapify(heap)
        while len(heap) >= min_count:
            popped = [heapq.heappop(heap) for _ in range(min_count)]
            # Any smaller set id appears in fewer than min_count lists and can be skipped.
            window_start = popped[-1][0]
            window_end = min(window_start + _WINDOW, self._stride)
            while heap and heap[0][0] < window_end:
                popped.append(heapq.heappop(heap))

            heads, positions, ends = np.array(popped).T
            bases = self._entries[positions] - heads
            bounds = np.searchsorted(
                self._entries, [bases + window_start, bases + window_end]
            )
            read_starts, read_ends = np.minimum(bounds, ends)
            window_entries = self._entries[concat_ranges(read_starts, read_ends)]
            counts = np.bincount(
                window_entries
                - np.repeat(bases + window_start, read_ends - read_starts)
            )
            if (match_offsets := np.flatnonzero(counts >= min_count)).size:
                yield match_offsets + window_start, counts[match_offsets]
            for head in self._heads(
                read_ends[read_ends < ends], ends[read_ends < ends]
            ):
                heapq.heappush(heap, head)

    def _heads(self, at: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
        return list(
            zip((self._entries[at] % self._stride).tolist(), at.tolist(), ends.tolist())
        )

    def _probe(self, bases: np.ndarray, sets: np.ndarray) -> np.ndarray:
        """Count how many of the given posting lists contain each id in the sorted ``sets``.

        Either looks up every set in every list, or looks up the lists' run boundaries in ``sets``,
        whichever takes fewer binary searches.
        """
        first_runs = np.searchsorted(self._run_ends, bases + sets[0], side="right")
        last_runs = np.searchsorted(self._run_firsts, bases + sets[-1], side="right")
        if 2 * (last_runs - first_runs).sum() < len(bases) * len(sets):
            runs = concat_ranges(first_runs, last_runs)
            run_bases = np.repeat(bases, last_runs - first_runs)
            start_counts, end_counts = (
                np.bincount(
                    np.searchsorted(sets, boundaries[runs] - run_bases),
                    minlength=len(sets) + 1,
                )
                for boundaries in (self._run_firsts, self._run_ends)
            )
            return np.cumsum(start_counts - end_counts)[:-1]

        counts = np.zeros(len(sets), np.int64)
        lists_per_batch = _PROBE_BATCH_SIZE // len(sets)
        for start in range(0, len(bases), lists_per_batch):
            probe_keys = bases[start : start + lists_per_batch, None] + sets
            found_keys = self._entries.take(
                np.searchsorted(self._entries, probe_keys), mode="clip"
            )
            counts += (found_keys == probe_keys).sum(axis=0)
        return counts
