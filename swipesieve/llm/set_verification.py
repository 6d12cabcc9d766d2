"""Exact Jaccard verification of near-duplicate candidates on full shingle sets, one bounded tile at a time."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np


def find_spanning_edges(
    sets: Sequence[np.ndarray],
    buckets: Sequence[Sequence[int]],
    components: Sequence[int],
    threshold_percent: int,
) -> Iterator[tuple[int, int]]:
    """Yield index pairs that form a spanning forest of the verified candidate pairs.

    Two sets are candidates if they share a bucket, and match if their Jaccard similarity is at least
    ``threshold_percent``. A pair is skipped if it is already connected, through ``components`` or earlier
    edges, or if either side shares too few elements with other sets to reach the threshold. A cluster of
    near-duplicates therefore costs about one comparison per member.
    """
    sizes = np.array(list(map(len, sets)))
    _, codes, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = [
        set_codes[frequencies[set_codes] > 1]
        for set_codes in np.split(codes, np.cumsum(sizes)[:-1])
    ]
    n_shared = np.array(list(map(len, shared)))
    members = _members_by_bucket(buckets)
    labels = np.array(components)
    visited = np.zeros(len(sets), bool)
    in_current = np.zeros(len(frequencies), bool)

    def meets_threshold(
        overlaps: np.ndarray, current: int, others: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= threshold_percent * (
            sizes[current] + sizes[others] - overlaps
        )

    # Sets with the fewest unique elements are the most likely to match, so compare them first.
    order = np.argsort(sizes - n_shared, kind="stable")
    for current in order:
        shares_bucket = np.zeros(len(sets), bool)
        shares_bucket[
            np.concatenate([members[bucket] for bucket in buckets[current]])
        ] = True
        pending = order[(shares_bucket & visited & (labels != labels[current]))[order]]
        pending = pending[
            meets_threshold(
                np.minimum(n_shared[pending], n_shared[current]), current, pending
            )
        ]
        visited[current], in_current[shared[current]], batch_size = True, True, 1
        while len(pending):
            batch, pending = pending[:batch_size], pending[batch_size:]
            hits = in_current[np.concatenate([shared[other] for other in batch])]
            overlaps = np.add.reduceat(
                hits, np.cumsum(n_shared[batch]) - n_shared[batch], dtype=np.int64
            )
            for other in batch[meets_threshold(overlaps, current, batch)]:
                if labels[other] != labels[current]:
                    labels[labels == labels[current]] = labels[other]
                    yield int(current), int(other)
            pending = pending[labels[pending] != labels[current]]
            batch_size = batch_size * 8
        in_current[shared[current]] = False


def _members_by_bucket(buckets: Sequence[Sequence[int]]) -> dict[int, np.ndarray]:
    members = defaultdict(list)
    for set_index, set_buckets in enumerate(buckets):
        for bucket in set_buckets:
            members[bucket].append(set_index)
    return {bucket: np.array(set_indices) for bucket, set_indices in members.items()}
