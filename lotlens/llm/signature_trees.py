"""Signature trees over shingle sets, with dual-tree traversal within a single task.

Each node stores the bitwise OR of its sets' bitmaps and their minimum and maximum size. This gives
an upper bound on the overlap between sets in two subtrees, so entire node pairs can be pruned.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lotlens.llm.batches import lengths_to_offsets

# Bitmap width. Matches Spark's ``bitmap_or_agg``, which builds the tree levels above the tasks.
BITMAP_BITS = 1 << 15
# Within a task, bitmaps are folded to about this many bits per shingle of an average-sized set.
_BITS_PER_SHINGLE = 6
_PAIR_BATCH_SIZE = 2_048
_SHINGLE_BATCH_SIZE = 1 << 18


class Signatures(NamedTuple):
    """Signatures of the nodes at one tree level.

    ``reach`` is the maximum number of shingles that a set in the subtree can share with another set.
    ``slack`` is the maximum number of shingles that any of its sets lost to bit collisions.
    """

    bitmap: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    reach: np.ndarray
    slack: np.ndarray

    def take(self, indices: np.ndarray) -> "Signatures":
        """Return the signatures of the nodes at ``indices``."""
        return Signatures(*(field[indices] for field in self))

    def parents(self, child_offsets: np.ndarray) -> "Signatures":
        """Build the parent level by merging the range of nodes that starts at each of ``child_offsets``."""
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return Signatures(
            *(
                reducer.reduceat(field, child_offsets)
                for reducer, field in zip(reducers, self)
            )
        )


def leaf_signatures(members: pa.RecordBatch, n_bits: int = BITMAP_BITS) -> Signatures:
    """Build one leaf node per row from its ``shingles``, ``size`` and ``reach``."""
    lengths = members["shingles"].value_lengths().to_numpy()
    bits = (
        np.repeat(np.arange(len(members)) * n_bits, lengths)
        + members["shingles"].flatten().to_numpy() % n_bits
    )
    bitmap = np.zeros(len(members) * n_bits // 64, np.uint64)
    np.bitwise_or.at(bitmap, bits >> 6, np.uint64(1) << (bits & 63).view(np.uint64))
    bitmap = bitmap.reshape(len(members), -1)
    sizes = members["size"].to_numpy()
    slack = lengths - np.bitwise_count(bitmap).sum(axis=1, dtype=np.int64)
    return Signatures(bitmap, sizes, sizes, members["reach"].to_numpy(), slack)


def _bitmap_width(n_shingles: float) -> int:
    return min(
        1 << max(int(_BITS_PER_SHINGLE * n_shingles).bit_length(), 6), BITMAP_BITS
    )


def build_compact_bitmaps(sets: pa.Array) -> pa.Array:
    """Build a bitmap for each set, sized to the set so that it uses about one seventh as many bytes."""

    def build_bitmap(shingles: np.ndarray) -> bytes:
        bits = np.zeros(_bitmap_width(len(shingles)), bool)
        bits[shingles % len(bits)] = True
        return np.packbits(bits, bitorder="little").tobytes()

    return pa.array(map(build_bitmap, sets.to_numpy(zero_copy_only=False)), pa.binary())


def _resize_bitmaps(
    bitmaps: Sequence[bytes], n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fold or tile ``bitmaps`` to ``n_words`` words, and return them with their popcounts before tiling."""
    word_arrays = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    folded = [
        np.bitwise_or.reduce(words.reshape(-1, min(len(words), n_words)))
        for words in word_arrays
    ]
    popcounts = np.array([np.bitwise_count(words).sum() for words in folded], np.int64)
    return (
        np.array([np.tile(words, n_words // len(words)) for words in folded]),
        popcounts,
    )


def _build_leaves(members: pa.RecordBatch) -> Signatures:
    """Build one leaf per row from ``shingles``, or else ``n_shared`` and a :func:`build_compact_bitmaps` ``bitmap``."""
    if "shingles" in members.schema.names:
        return leaf_signatures(
            members,
            _bitmap_width(members["shingles"].value_lengths().to_numpy().mean()),
        )
    lengths, sizes, max_overlaps = (
        members[name].to_numpy() for name in ("n_shared", "size", "reach")
    )
    bitmaps, popcounts = _resize_bitmaps(
        members["bitmap"].to_pylist(), _bitmap_width(lengths.mean()) // 64
    )
    return Signatures(bitmaps, sizes, sizes, max_overlaps, lengths - popcounts)


def may_be_similar(left: Signatures, right: Signatures, percent: int) -> np.ndarray:
    """Return a mask of the node pairs whose overlap upper bound allows a Jaccard similarity of ``percent``."""
    common_bits = np.bitwise_count(left.bitmap & right.bitmap).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        common_bits + np.minimum(left.slack, right.slack),
        np.minimum(left.reach, right.reach),
    )
    sizes_compatible = 100 * np.minimum(
        left.largest, right.largest
    ) >= percent * np.maximum(left.smallest, right.smallest)
    return sizes_compatible & (
        100 * max_overlap >= percent * (left.smallest + right.smallest - max_overlap)
    )


def _prune_pairs(nodes: Signatures, pairs: np.ndarray, percent: int) -> np.ndarray:
    chunks = np.array_split(pairs, len(pairs) // _PAIR_BATCH_SIZE + 1)
    return np.concatenate(
        [
            chunk[
                may_be_similar(
                    nodes.take(chunk[:, 0]), nodes.take(chunk[:, 1]), percent
                )
            ]
            for chunk in chunks
        ]
    )


def _filter_unmerged_pairs(
    pairs: np.ndarray, row_offsets: np.ndarray, components: np.ndarray
) -> np.ndarray:
    """Keep the node pairs whose sets are not yet all in the same connected component."""
    min_labels = np.minimum.reduceat(components, row_offsets)
    max_labels = np.maximum.reduceat(components, row_offsets)
    return pairs[min_labels[pairs].min(axis=1) < max_labels[pairs].max(axis=1)]


def generate_candidate_pairs(
    members: pa.RecordBatch, percent: int, components: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of candidate row pairs that the signature trees cannot prune.

    ``members`` must be sorted by ``task`` and ``side``; each side forms a binary tree. Side 0 is
    self-joined, and side 1 is joined with side 2. Small subtrees are compared first, and the first rows
    of each node pair are checked before descending. The caller may merge ``components`` between batches.
    Pairs in the same component are then skipped, so n near-duplicates need only about n comparisons.
    """
    tasks = np.unique(members["task"].to_numpy(), return_inverse=True)[1]
    sides = members["side"].to_numpy()
    tree_ids = 2 * tasks + (sides == 2)
    ranks = np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)
    depth = int(ranks.max()).bit_length()
    paths = (tree_ids << depth) + ranks

    row_offsets = [
        np.unique(paths >> level, return_index=True)[1] for level in range(depth + 1)
    ]
    levels = [_build_leaves(members)]
    children = [None]
    for child_starts, parent_starts in zip(row_offsets, row_offsets[1:]):
        children.append(
            np.append(np.searchsorted(child_starts, parent_starts), len(child_starts))
        )
        levels.append(levels[-1].parents(children[-1][:-1]))

    for top_level in range(depth + 1):
        are_siblings = np.diff(paths[row_offsets[top_level]] >> (top_level + 1)) == 0
        pairs = np.flatnonzero(
            are_siblings
            & ((sides[row_offsets[top_level][1:]] == 0) | (top_level == depth))
        )[:, None] + [0, 1]
        for level in range(top_level, 0, -1):
            pairs = _prune_pairs(
                levels[level],
                _filter_unmerged_pairs(pairs, row_offsets[level], components),
                percent,
            )
            yield _prune_pairs(levels[0], row_offsets[level][pairs], percent)
            pairs = _filter_unmerged_pairs(pairs, row_offsets[level], components)[
                :, None
            ]
            child_pairs = children[level][pairs] + [[0, 0], [0, 1], [1, 0], [1, 1]]
            pairs = child_pairs[(child_pairs < children[level][pairs + 1]).all(axis=2)]
        yield _prune_pairs(
            levels[0],
            _filter_unmerged_pairs(pairs, row_offsets[0], components),
            percent,
        )


def rebatch_by_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``task`` into small batches that never split a task."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch]) if pending else batch
        task_starts = np.unique(rows["task"].to_numpy(), return_index=True)[1]
        batch_ids = (
            lengths_to_offsets(rows["n_shared"].to_numpy())[task_starts]
            // _SHINGLE_BATCH_SIZE
        )
        boundaries = task_starts[np.unique(batch_ids, return_index=True)[1]].tolist()
        yield from (rows[start:end] for start, end in pairwise(boundaries))
        pending = [rows[boundaries[-1] :]]
    yield from pending


def filter_members_with_candidates(
    members: pa.RecordBatch, percent: int
) -> pa.RecordBatch:
    """Keep the ``members`` with a candidate match by bitmap, skipping pairs where both rows already have one."""
    components = np.unique(members["component"].to_numpy(), return_inverse=True)[1]
    for pairs in generate_candidate_pairs(members, percent, components):
        components[pairs] = -1
    return members.filter(components == -1).drop_columns(["size", "n_shared", "bitmap"])


def _make_jaccard_verifier(members: pa.RecordBatch, percent: int):
    """Return a function that computes the Jaccard similarity of two rows, or None if it is below ``percent``."""
    sets = members["shingles"].to_numpy(zero_copy_only=False)
    sizes = members["size"].to_pylist()

    def verify_pair(left: int, right: int) -> float | None:
        overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
        union = sizes[left] + sizes[right] - overlap
        return overlap / union if 100 * overlap >= percent * union else None

    return verify_pair


def merge_components(members: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Merge the components of similar ``members`` using union-find.

    Return each ``component`` that is connected to one with a smaller id, and the smallest such id as ``reaches``.
    """
    component_ids, row_labels = np.unique(
        members["component"].to_numpy(), return_inverse=True
    )
    parents = np.arange(len(component_ids))
    components = row_labels.copy()
    verify_pair = _make_jaccard_verifier(members, percent)

    def find_root(label: int) -> int:
        while parents[label] != label:
            parents[label] = parents[parents[label]]
            label = parents[label]
        return label

    for pairs in generate_candidate_pairs(members, percent, components):
        for left, right in pairs.tolist():
            min_root, max_root = sorted(
                (find_root(components[left]), find_root(components[right]))
            )
            if min_root != max_root and verify_pair(left, right):
                parents[max_root] = min_root
        while (parents[parents] != parents).any():
            parents[:] = parents[parents]
        components[:] = parents[row_labels]
    is_merged = parents != np.arange(len(component_ids))
    return pa.record_batch(
        {
            "component": component_ids[is_merged],
            "reaches": component_ids[parents[is_merged]],
        }
    )


def list_similar_pairs(members: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Return the ``component`` ids and Jaccard similarity of every pair of ``members`` that meets ``percent``."""
    components = members["component"].to_numpy()
    verify_pair = _make_jaccard_verifier(members, percent)
    pairs = np.unique(
        np.concatenate(list(generate_candidate_pairs(members, percent, components))),
        axis=0,
    )
    jaccard = pa.array(
        [verify_pair(left, right) for left, right in pairs.tolist()], pa.float64()
    )
    min_ids, max_ids = np.sort(components[pairs], axis=1).T
    return pa.record_batch(
        {"one": min_ids, "other": max_ids, "jaccard": jaccard}
    ).drop_null()
