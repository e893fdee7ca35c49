"""Deep-shallow suffix sorting, vectorised across all groups in each phase.

Multikey quicksort orders the suffixes by their first `SHALLOW_DEPTH` bytes, which fully sorts most
of them. It would be slow on the remaining groups, whose members share long prefixes, so each of
those is sorted with a blind trie, which compares suffixes only at the depths where they branch.
"""

from typing import NamedTuple

import numpy as np

from starlane.llm import arrays

# A key packs seven suffix bytes followed by the count of valid bytes, so shorter suffixes sort first.
KEY_BYTES = 7
SHALLOW_DEPTH = 3 * KEY_BYTES

_KEY_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * n) for n in range(KEY_BYTES + 1)], np.uint64
)


class SuffixArray(NamedTuple):
    """Suffix indices in sorted order, with a flag for each suffix that equals its predecessor."""

    order: np.ndarray
    repeats: np.ndarray


class _Groups(NamedTuple):
    """Unsorted suffix groups, with common prefix lengths `depths` and output offsets `slots`."""

    members: np.ndarray
    sizes: np.ndarray
    slots: np.ndarray
    depths: np.ndarray

    def where(self, mask: np.ndarray) -> "_Groups":
        members = self.members[np.repeat(mask, self.sizes)]
        return _Groups(members, self.sizes[mask], self.slots[mask], self.depths[mask])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> SuffixArray:
    """Sort the suffixes of `data` at `starts`, each compared up to its length."""
    sorter = _SuffixSorter(data, starts, lengths)
    if len(starts) > 1:
        initial_group = _Groups(
            np.arange(len(starts)), *np.array([[len(starts)], [0], [0]])
        )
        sorter.order_by_blind_tries(sorter.multikey_quicksort(initial_group))
    return sorter.result


class _SuffixSorter:
    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        padded = np.append(data, np.zeros(8, np.uint8))
        self._words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
        self._starts = starts
        self._ends = starts + lengths
        self._random = np.random.default_rng(0)
        self.result = SuffixArray(np.arange(len(starts)), np.zeros(len(starts), bool))

    def multikey_quicksort(self, groups: _Groups) -> _Groups:
        """Sort by three-way partitioning and return the groups still tied at `SHALLOW_DEPTH`."""
        deep_groups = []
        while len(groups.sizes):
            group_indices = arrays.lengths_to_parent_indices(groups.sizes)
            keys = self._keys(groups.members, groups.depths[group_indices])
            pivots = keys[self._pick(groups)][group_indices]
            buckets = (keys >= pivots).view(np.uint8) + (keys > pivots)
            sizes = (
                np.bincount(
                    3 * group_indices + buckets, minlength=3 * len(groups.sizes)
                )
                .reshape(-1, 3)
                .T
            )
            partitions = _Groups(
                groups.members[np.argsort(buckets, kind="stable")],
                sizes.ravel(),
                (groups.slots + sizes.cumsum(axis=0) - sizes).ravel(),
                (groups.depths + np.array([[0], [KEY_BYTES], [0]])).ravel(),
            )
            singletons = partitions.where(partitions.sizes == 1)
            self.result.order[singletons.slots] = singletons.members
            deep_groups.append(
                partitions.where(
                    (partitions.sizes > 1) & (partitions.depths >= SHALLOW_DEPTH)
                )
            )
            groups = partitions.where(
                (partitions.sizes > 1) & (partitions.depths < SHALLOW_DEPTH)
            )
        return _Groups(*map(np.concatenate, zip(*deep_groups, strict=True)))

    def order_by_blind_tries(self, groups: _Groups) -> None:
        """Expand each group's blind trie one path at a time and emit its leaves in sorted order.

        A node is represented by its depth, and a branch by the key at that depth. The path to one
        member's leaf has a node wherever other members diverge from it. Branches with smaller keys
        sort before the leaf, shallowest first, and those with larger keys after it, deepest first.
        Each branch is a subtrie to process in the next iteration.
        """
        while len(groups.sizes):
            group_indices = arrays.lengths_to_parent_indices(groups.sizes)
            leaves = groups.members[self._pick(groups)][group_indices]
            depths = self._branching_depths(
                groups.members, leaves, groups.depths[group_indices]
            )
            keys = self._keys(groups.members, depths)
            leaf_keys = self._keys(leaves, depths)
            comparison = (keys > leaf_keys).astype(np.int64) - (keys < leaf_keys)
            nodes = (group_indices << 33) + comparison * (2**31 - depths)
            sort_order = np.lexsort((keys, nodes))
            members = groups.members[sort_order]
            depths = depths[sort_order]
            comparison = comparison[sort_order]
            offsets = arrays.run_offsets(nodes[sort_order], keys[sort_order])

            slots = arrays.concat_ranges(groups.slots, groups.sizes)
            branch_starts = offsets[:-1]
            self.result.order[slots] = members
            self.result.repeats[slots] = comparison == 0
            self.result.repeats[slots[branch_starts]] = False
            branches = _Groups(
                members, np.diff(offsets), slots[branch_starts], depths[branch_starts]
            )
            groups = branches.where(
                (branches.sizes > 1) & (comparison[branch_starts] != 0)
            )

    def _branching_depths(
        self, a: np.ndarray, b: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Return the depth at which each suffix pair first differs or ends, starting at `depths`."""
        pending = np.flatnonzero(a != b)
        while len(pending):
            keys = self._keys(a[pending], depths[pending])
            pending = pending[
                (keys == self._keys(b[pending], depths[pending])) & (keys > 0)
            ]
            depths[pending] += KEY_BYTES
        return np.where(a == b, self._ends[a] - self._starts[a], depths)

    def _keys(self, suffixes: np.ndarray, depths: np.ndarray) -> np.ndarray:
        ends = self._ends[suffixes]
        positions = np.minimum(self._starts[suffixes] + depths, ends)
        n_valid_bytes = np.minimum(ends - positions, KEY_BYTES)
        return self._words[positions] & _KEY_MASKS[n_valid_bytes] | n_valid_bytes.view(
            np.uint64
        )

    def _pick(self, groups: _Groups) -> np.ndarray:
        """Return the position of a random member of each group."""
        return arrays.lengths_to_offsets(groups.sizes)[:-1] + self._random.integers(
            groups.sizes
        )
