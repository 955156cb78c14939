"""Set similarity join within one bounded tile, using an inverted index of prefix shingles."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from hashmark.llm.batches import count_by_segment, lengths_to_offsets, concat_ranges

LINKS_SCHEMA = "set_a bigint, set_b bigint, jaccard double"
SUFFIX_PARTS = 16


def _flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), lengths_to_offsets(
        combined.value_lengths().to_numpy()
    )


class PrefixIndex:
    """A prefix index over a tile's ordered sets. Positions refer to one flattened array of them."""

    def __init__(self, tile: pa.Table, threshold: Fraction) -> None:
        self.threshold = threshold
        self.sizes = tile["n_shingles"].to_numpy()
        shingles, offsets = _flatten(tile["shared"])
        self.starts, self.ends = offsets[:-1], offsets[1:]
        self.owners = np.repeat(np.arange(len(tile)), np.diff(offsets))
        vocabulary, self.ranks = np.unique(shingles, return_inverse=True)
        self.marks = np.zeros(len(vocabulary), bool)
        self.sort_keys = self.owners * len(vocabulary) + self.ranks

        positions, self.prefix_bounds = _flatten(tile["positions"])
        self.prefixes = positions + np.repeat(self.starts, np.diff(self.prefix_bounds))
        local_prefixes = self.prefixes[
            ~tile["visiting"].to_numpy()[self.owners[self.prefixes]]
        ]
        self.postings = local_prefixes[
            np.argsort(self.ranks[local_prefixes], kind="stable")
        ]
        self.posted_ranks = self.ranks[self.postings]
        self.posted_owners = self.owners[self.postings]

    def _candidates(self, probe: int, eligible: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return eligible sets sharing a prefix shingle with `probe`, and its position in both."""
        probe_prefix = self.prefixes[
            self.prefix_bounds[probe] : self.prefix_bounds[probe + 1]
        ]
        low = np.searchsorted(self.posted_ranks, self.ranks[probe_prefix], "left")
        high = np.searchsorted(self.posted_ranks, self.ranks[probe_prefix], "right")
        hits = concat_ranges(low, high)
        eligible_hits = np.flatnonzero(eligible[self.posted_owners[hits]])
        candidates, first_idx = np.unique(
            self.posted_owners[hits[eligible_hits]], return_index=True
        )
        first_hits = eligible_hits[first_idx]
        return (
            candidates,
            np.repeat(probe_prefix, high - low)[first_hits],
            self.postings[hits[first_hits]],
        )

    def _suffix_bound(
        self,
        probe: int,
        candidates: np.ndarray,
        probe_pos: np.ndarray,
        candidate_pos: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on each candidate's suffix overlap with `probe`.

        Both suffixes are split at the same pivot shingles, and each pair of segments can overlap
        by at most the length of the shorter one.
        """
        start, end = self.starts[probe], self.ends[probe]
        pivots = start + (end - start) * np.arange(1, SUFFIX_PARTS) // SUFFIX_PARTS
        search_keys = candidates[:, None] * len(self.marks) + self.ranks[pivots]
        candidate_pivots = np.maximum(
            np.searchsorted(self.sort_keys, search_keys), candidate_pos[:, None]
        )
        probe_splits = np.maximum(
            np.concatenate([[start], pivots, [end]]), probe_pos[:, None]
        )
        candidate_splits = np.column_stack(
            [candidate_pos, candidate_pivots, self.ends[candidates]]
        )
        return np.minimum(np.diff(probe_splits), np.diff(candidate_splits)).sum(axis=1)

    def _shared_with(
        self, probe: int, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Count the shingles in each position range that also occur in `probe`."""
        probe_ranks = self.ranks[self.starts[probe] : self.ends[probe]]
        self.marks[probe_ranks] = True
        is_shared = self.marks[self.ranks[concat_ranges(starts, stops)]]
        self.marks[probe_ranks] = False
        return count_by_segment(is_shared, lengths_to_offsets(stops - starts))

    def matches(
        self, probe: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return eligible sets that meet the Jaccard threshold with `probe`, and their scores."""
        candidates, probe_pos, candidate_pos = self._candidates(probe, eligible)
        numerator, denominator = self.threshold.as_integer_ratio()
        probe_size = self.sizes[probe]
        sizes = self.sizes[candidates]
        min_overlap = -(-numerator * (probe_size + sizes) // (numerator + denominator))
        length_mask = (
            np.minimum(probe_size, sizes) * denominator
            >= np.maximum(probe_size, sizes) * numerator
        )
        position_mask = (
            np.minimum(
                self.ends[probe] - probe_pos, self.ends[candidates] - candidate_pos
            )
            >= min_overlap
        )
        remaining = np.flatnonzero(length_mask & position_mask)
        if len(remaining):
            max_overlap = self._suffix_bound(
                probe,
                candidates[remaining],
                probe_pos[remaining],
                candidate_pos[remaining],
            )
            remaining = remaining[max_overlap >= min_overlap[remaining]]
        # A pair that shares an earlier shingle is verified in that shingle's tile.
        remaining = remaining[
            self._shared_with(
                probe, self.starts[candidates[remaining]], candidate_pos[remaining]
            )
            == 0
        ]
        overlaps = self._shared_with(
            probe, candidate_pos[remaining], self.ends[candidates[remaining]]
        )
        is_match = overlaps >= min_overlap[remaining]
        return (
            candidates[remaining][is_match],
            (overlaps / (probe_size + sizes[remaining] - overlaps))[is_match],
        )


def find_tile_links(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Return links between the tile's probe sets (`probes`) and indexed sets (not `visiting`).

    Sets in the same `group` are not compared. With `spanning`, each link merges two groups, so a
    thousand near-duplicates cost about a thousand comparisons and links instead of half a million.
    """
    tile = tile.sort_by([("n_unique", "ascending"), ("set_no", "ascending")])
    index = PrefixIndex(tile, threshold)
    set_ids = tile["set_no"].to_numpy()
    is_probe_only = tile["visiting"].to_numpy()
    is_local_only = ~tile["travels"].to_numpy()
    _, groups = np.unique(tile["group"].to_numpy(), return_inverse=True)
    links = [(set_ids[:0], set_ids[:0], np.empty(0))]
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        # If a pair occurs twice, probe only from the earlier set to avoid a duplicate comparison.
        eligible = (np.arange(len(tile)) > probe) | (
            is_probe_only[probe] & is_local_only
        )
        eligible &= ~is_probe_only & (groups != groups[probe])
        if not eligible.any():
            continue
        matches, similarities = index.matches(probe, eligible)
        if spanning:
            matched_groups, first_idx = np.unique(groups[matches], return_index=True)
            matches = matches[first_idx]
            similarities = similarities[first_idx]
            groups[np.isin(groups, matched_groups)] = groups[probe]
        links.append(
            (np.full(len(matches), set_ids[probe]), set_ids[matches], similarities)
        )
    return pa.table(
        list(map(np.concatenate, zip(*links))), ["set_a", "set_b", "jaccard"]
    )
