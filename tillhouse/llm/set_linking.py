"""Grouped prefix-filter similarity join within a bounded tile: filter group pairs, then verify their member pairs."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import flatten, lengths_to_offsets, concat_ranges

_POSITION_SENTINEL = 1 << 40


def link_sets(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Label each set in ``tile`` with the ``root`` of its connected component, using the pivot if it contains one.

    Each row holds the set's ``size``, its ``shared`` shingles in ascending frequency order and its ``prefix_size``.
    Two sets are compared only if at least one has ``probes`` set and they are not already connected.
    """
    tile = tile.sort_by([("probes", "ascending"), ("is_pivot", "descending")])
    sets = _TileSets(tile, threshold)
    roots = np.arange(len(tile))
    candidate_groups: dict[int, np.ndarray] = {}
    for member in np.flatnonzero(tile["probes"].to_numpy()[1:]) + 1:
        group = sets.group[member]
        if group not in candidate_groups:
            candidate_groups[group] = sets.groups_that_may_match(group)
        candidates = np.flatnonzero(candidate_groups[group][sets.group[:member]])
        # Try one candidate per component first. For near duplicates it almost always matches, so the rest are skipped.
        for batch in (
            candidates[np.unique(roots[candidates], return_index=True)[1]],
            candidates,
        ):
            batch = batch[roots[batch] != roots[member]]
            if len(batch):
                is_matched_root = np.zeros(len(roots), bool)
                is_matched_root[roots[sets.matches(member, batch)]] = True
                roots[is_matched_root[roots]] = roots[member]
    for pivot in np.flatnonzero(tile["is_pivot"].to_numpy()):
        roots[roots == roots[pivot]] = pivot
    return tile.select(["home", "set_id"]).append_column(
        "root", tile["set_id"].take(roots)
    )


class _TileSets:
    """The sets in a tile, grouped by size and prefix, with shingles encoded as dense ids starting at 0."""

    def __init__(self, tile: pa.Table, threshold: Fraction):
        data, offsets = flatten(tile["shared"])
        vocabulary, self._shingles = np.unique(data.view(np.int64), return_inverse=True)
        self._starts = offsets[:-1] // 8
        self._counts = np.diff(offsets) // 8
        self._sizes = tile["size"].to_numpy()
        self._threshold = threshold
        self._place = np.full(len(vocabulary), _POSITION_SENTINEL)

        prefix_sizes = tile["prefix_size"].to_numpy()
        leader_by_key: dict[tuple[int, bytes], int] = {}
        leaders = [
            leader_by_key.setdefault(
                (size, self._shingles[start : start + count].tobytes()), member
            )
            for member, (size, start, count) in enumerate(
                zip(self._sizes, self._starts, prefix_sizes)
            )
        ]
        self._leaders, self.group = np.unique(leaders, return_inverse=True)
        counts = prefix_sizes[self._leaders]
        self._prefixes = self._shingles[
            concat_ranges(self._starts[self._leaders], counts)
        ]
        self._prefix_places = concat_ranges(np.zeros_like(counts), counts)
        self._prefix_offsets = lengths_to_offsets(counts)

    def groups_that_may_match(self, group: int) -> np.ndarray:
        """Return a mask of the groups that pass the prefix, length and positional filters for ``group``.

        One overlap bound covers all three filters, since nothing before the first common shingle can match.
        """
        prefix = self._prefixes[
            self._prefix_offsets[group] : self._prefix_offsets[group + 1]
        ]
        probe_positions = self._places_in(prefix, self._prefixes)
        candidate_positions = np.where(
            probe_positions < _POSITION_SENTINEL,
            self._prefix_places,
            _POSITION_SENTINEL,
        )
        counts = self._counts[self._leaders]
        sizes = self._sizes[self._leaders]
        starts = self._prefix_offsets[:-1]
        probe_remaining = counts[group] - np.minimum.reduceat(probe_positions, starts)
        candidate_remaining = counts - np.minimum.reduceat(candidate_positions, starts)
        return self._is_enough(
            np.minimum(probe_remaining, candidate_remaining).clip(0),
            sizes + sizes[group],
        )

    def matches(self, member: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``member`` meets the threshold."""
        probe_shingles = self._shingles[self._starts[member] :][: self._counts[member]]
        counts = self._counts[candidates]
        is_common = (
            self._places_in(
                probe_shingles,
                self._shingles[concat_ranges(self._starts[candidates], counts)],
            )
            < _POSITION_SENTINEL
        )
        overlaps = np.add.reduceat(
            is_common, lengths_to_offsets(counts)[:-1], dtype=np.int64
        )
        return candidates[
            self._is_enough(overlaps, self._sizes[candidates] + self._sizes[member])
        ]

    def _places_in(
        self, probe_shingles: np.ndarray, shingles: np.ndarray
    ) -> np.ndarray:
        self._place[probe_shingles] = np.arange(len(probe_shingles))
        positions = self._place[shingles]
        self._place[probe_shingles] = _POSITION_SENTINEL
        return positions

    def _is_enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * self._threshold.denominator
            >= (size_sum - overlap) * self._threshold.numerator
        )
