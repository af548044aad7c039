"""Build the Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Based on Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing datasets"
(2012). A *row* is a suffix of one of the strings; rows are sorted, with ties broken by string order. Construction
runs column by column: each step extends every string's current suffix by one symbol and merges those suffixes into
both arrays in one sequential pass. Suffixes are never compared directly. The cost is the number of rows times the
maximum string length, so the method suits many short strings.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CollectionIndex:
    """``transform`` is the BWT, the symbol preceding each row: 0 for a whole string, else the byte's 1-based rank in
    ``alphabet``. ``common`` is the LCP array, the length of the prefix each row shares with the previous row.
    """

    transform: np.ndarray
    common: np.ndarray
    alphabet: np.ndarray
    offsets: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the inverse suffix array (the row of the suffix starting at each byte) using the LF mapping."""
        lengths = np.diff(self.offsets)
        ends = self.offsets[1:]
        lf_mapping = np.empty(len(self.transform), np.intp)
        lf_mapping[np.argsort(self.transform, kind="stable")] = np.arange(
            len(lf_mapping)
        )
        suffix_rows = np.empty(self.offsets[-1], np.intp)
        string_ids = current_rows = np.arange(len(lengths))
        for column in range(1, lengths.max(initial=0) + 1):
            is_active = lengths[string_ids] >= column
            string_ids = string_ids[is_active]
            current_rows = lf_mapping[current_rows[is_active]]
            suffix_rows[ends[string_ids] - column] = current_rows
        return suffix_rows


def build_index(data: np.ndarray, offsets: np.ndarray) -> CollectionIndex:
    """Index the strings ``data[offsets[i]:offsets[i + 1]]``."""
    lengths, ends = np.diff(offsets), offsets[1:]
    max_length = int(lengths.max(initial=0))
    in_alphabet = np.bincount(data, minlength=256) > 0
    encoded = np.cumsum(in_alphabet).astype(np.min_scalar_type(in_alphabet.sum()))[data]
    # Prepend a 0 sentinel to each string so the symbol preceding a suffix can be read without a bounds check.
    symbols = np.insert(encoded, offsets[:-1], 0)
    last_positions = ends + np.arange(len(ends))

    string_ids = current_rows = np.arange(len(lengths))
    # The LCP array ends with a 0 sentinel, representing an extra final row with no common prefix.
    bwt = symbols[last_positions]
    lcp = np.zeros(len(lengths) + 1, np.min_scalar_type(max_length + 1))
    for column in range(1, max_length + 1):
        prev_symbols = bwt[current_rows]
        string_ids = string_ids[
            np.argsort(prev_symbols, kind="stable")[
                len(prev_symbols) - np.count_nonzero(prev_symbols) :
            ]
        ]
        is_active = np.zeros(len(bwt), bool)
        is_active[current_rows] = prev_symbols > 0
        # A stable sort of small integers is a counting sort. It orders the rows by their extended suffixes.
        sorted_rows = np.argsort(bwt, kind="stable")
        ranks = np.flatnonzero(is_active.take(sorted_rows))
        prev_rows, active_rows, next_rows = (
            sorted_rows.take(ranks + shift, mode="clip") for shift in (-1, 0, 1)
        )
        prev_lcp = _extend_lcp(bwt, lcp, prev_rows, active_rows)
        next_lcp = _extend_lcp(bwt, lcp, active_rows, next_rows)

        # Empty suffixes sort first. Those of finished strings are already counted through their 0 sentinel.
        current_rows = ranks + len(string_ids)
        is_existing = np.ones(len(lcp) + len(string_ids), bool)
        is_existing[current_rows] = False
        bwt = _merge_arrays(
            bwt,
            is_existing[:-1],
            current_rows,
            symbols[last_positions[string_ids] - column],
        )
        lcp = _merge_arrays(lcp, is_existing, current_rows, prev_lcp)
        lcp[current_rows + 1] = next_lcp
    return CollectionIndex(
        bwt, lcp[:-1], np.flatnonzero(in_alphabet).astype(np.uint8), offsets
    )


def _extend_lcp(
    bwt: np.ndarray, lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each pair of start and end rows after prepending each row's BWT symbol."""
    pairs = np.flatnonzero((start_rows < end_rows) & (bwt[start_rows] == bwt[end_rows]))
    # Sort in descending order so the ranges between pairs, which reduceat also visits, are empty.
    pairs = pairs[np.argsort(start_rows[pairs], kind="stable")[::-1]]
    bounds = np.column_stack([start_rows[pairs], end_rows[pairs]]).ravel()
    extended_lcp = np.zeros(len(start_rows), lcp.dtype)
    extended_lcp[pairs] = np.minimum.reduceat(lcp[1:], bounds)[0::2] + 1
    return extended_lcp


def _merge_arrays(
    existing_values: np.ndarray,
    is_existing: np.ndarray,
    new_indices: np.ndarray,
    new_values: np.ndarray,
) -> np.ndarray:
    merged = np.empty(len(is_existing), existing_values.dtype)
    merged[is_existing] = existing_values
    merged[new_indices] = new_values
    return merged
