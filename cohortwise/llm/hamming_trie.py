"""Link 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

The search traverses pairs of trie nodes and counts the bits in which their paths differ. A pair is
pruned as soon as that count exceeds the error budget for its depth.

For a distance d, the bits are split into d + 1 blocks, with one trie per rotation of the blocks.
By the cycle lemma, two fingerprints within d bits have a rotation in which their first j blocks
differ in fewer than j bits, for every j (Qin and Xiao, "Pigeonring", 2018). The budget can
therefore start at zero and grow by one per block without missing a match. Since the first block
must match exactly, the subtries below it are independent and are partitioned across tasks. A
subtrie too large for one task is recursively rotated and split on its remaining bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.llm.components import LINK_SCHEMA, DisjointSets
from cohortwise.storage import materialize

BITS = 64
MAX_LEAVES = 1_000_000
_PAIR_BATCH_SIZE = 1 << 16
_SUBTRIE_KEYS = ["trie", "prefix"]


@dataclass(frozen=True)
class BlockLayout:
    """Layout of a path's lowest ``free_bits`` as ``max_distance + 1`` equal-width blocks."""

    free_bits: int
    max_distance: int

    @property
    def width(self) -> int:
        """Number of bits per block. Leftover bits stay at the end of the path."""
        return self.free_bits // (self.max_distance + 1)

    @property
    def height(self) -> int:
        """Number of bits below the first block."""
        return self.free_bits - self.width

    def budget(self, bit: int) -> int:
        """Return the number of mismatches allowed from the root through ``bit``, inclusive."""
        return min(self.max_distance, (self.free_bits - 1 - bit) // self.width)

    def rotated(self, path: Column, rotation: int) -> Column:
        """Rotate the path's blocks left by ``rotation`` positions."""
        n_blocks = self.max_distance + 1
        mask = (1 << self.width) - 1
        shifts = [self.height - block * self.width for block in range(n_blocks)]
        result = path
        for block, shift in enumerate(shifts):
            source_bits = F.shiftrightunsigned(
                path, shifts[(block + rotation) % n_blocks]
            )
            diff_bits = source_bits.bitwiseXOR(
                F.shiftrightunsigned(path, shift)
            ).bitwiseAND(mask)
            result = result.bitwiseXOR(F.shiftleft(diff_bits, shift))
        return result


def _split_node(
    paths: np.ndarray, start: np.ndarray, stop: np.ndarray, bit: int
) -> tuple:
    """Split each node, a range of the sorted paths, into child ranges where ``bit`` is 0 and 1."""
    middle = np.searchsorted(paths, (paths[start] >> bit | 1) << bit)
    return (start, middle), (middle, stop)


def _expand_node_pairs(
    paths: np.ndarray, pairs: np.ndarray, bit: int, budget: int
) -> np.ndarray:
    """Return the non-empty child pairs within the error budget, without symmetric duplicates."""
    left = _split_node(paths, *pairs[:2], bit)
    right = _split_node(paths, *pairs[2:4], bit)
    errors, child_pairs = pairs[4], []
    for left_bit, (left_start, left_stop) in enumerate(left):
        for right_bit, (right_start, right_stop) in enumerate(right):
            child_errors = errors + (left_bit != right_bit)
            non_empty = (left_start < left_stop) & (right_start < right_stop)
            is_candidate = (
                non_empty & (child_errors <= budget) & (left_start < right_stop - 1)
            )
            children = np.stack(
                [left_start, left_stop, right_start, right_stop, child_errors]
            )
            child_pairs.append(children[:, is_candidate])
    return np.concatenate(child_pairs, axis=1)


def find_close_leaf_pairs(
    paths: np.ndarray, blocks: BlockLayout
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of this trie's matches within ``blocks.max_distance``, in bounded batches.

    ``paths`` must be sorted and distinct.
    """
    _, starts, sizes = np.unique(
        paths >> blocks.height, return_index=True, return_counts=True
    )
    stops = starts + sizes
    roots = np.stack([starts, stops, starts, stops, np.zeros_like(starts)])[
        :, sizes > 1
    ]
    stack = [(blocks.height - 1, roots)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack.extend((bit, half) for half in np.array_split(pairs, 2, axis=1))
            continue
        pairs = _expand_node_pairs(paths, pairs, bit, blocks.budget(bit))
        # Single-leaf nodes cannot branch further, so compare their remaining bits in one step.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        within_distance = (
            np.bitwise_count(paths[left] ^ paths[right]) <= blocks.max_distance
        )
        yield left[within_distance], right[within_distance]
        if not is_leaf_pair.all():
            stack.append((bit - 1, pairs[:, ~is_leaf_pair]))


def _rebatch_by_subtrie(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted ``(trie, prefix, ...)`` rows so each batch has whole subtries of one trie."""
    carryover = np.empty((4, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [carryover, np.stack([column.to_numpy() for column in batch.columns])]
        )
        last_subtrie_start = np.argmax((rows[:2] == rows[:2, -1:]).all(axis=0))
        complete = rows[:, :last_subtrie_start]
        carryover = rows[:, last_subtrie_start:]
        yield from np.split(complete, np.flatnonzero(np.diff(complete[0])) + 1, axis=1)
    yield carryover


def _join_subtries(
    blocks: BlockLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, _, paths, fingerprints in _rebatch_by_subtrie(batches):
        order = np.argsort(paths.view(np.uint64))
        sets = DisjointSets(len(paths))
        for left, right in find_close_leaf_pairs(paths[order].view(np.uint64), blocks):
            sets.union(left, right)
        yield sets.links(fingerprints[order])


def _explode_rotations(leaves_df: DataFrame, blocks: BlockLayout) -> DataFrame:
    n_blocks = blocks.max_distance + 1
    paths = F.array(
        *(blocks.rotated(F.col("path"), rotation) for rotation in range(n_blocks))
    )
    return leaves_df.select(
        "trie", "fingerprint", F.posexplode(paths).alias("turns", "path")
    ).select(
        F.xxhash64("trie", "turns").alias("trie"),
        F.shiftrightunsigned("path", blocks.height).alias("prefix"),
        "path",
        "fingerprint",
    )


def _link_within_subtries(leaves_df: DataFrame, blocks: BlockLayout) -> DataFrame:
    partitioned_df = leaves_df.repartition(*_SUBTRIE_KEYS).sortWithinPartitions(
        *_SUBTRIE_KEYS
    )
    return partitioned_df.mapInArrow(partial(_join_subtries, blocks), LINK_SCHEMA)


def link_close_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = MAX_LEAVES
) -> DataFrame:
    """Return ``(node, parent)`` edges connecting fingerprints within ``max_distance`` bits.

    The result has the same connected components as the graph of all such pairs. ``fingerprints``
    must have a distinct, non-null ``fingerprint`` column. Each task processes subtries of at most
    ``max_leaves`` leaves and emits a spanning forest of the pairs it finds.
    """
    if not 0 <= max_distance < BITS // 4:
        raise InvalidInputError(f"max_distance must be from 0 to {BITS // 4 - 1}")
    if max_distance == 0:
        return fingerprints.sparkSession.createDataFrame([], LINK_SCHEMA)
    blocks = BlockLayout(BITS, max_distance)
    link_dfs = []
    leaves_df = fingerprints.withColumns(
        {"trie": F.lit(0), "path": F.col("fingerprint")}
    )
    while True:
        leaves_df = _explode_rotations(leaves_df, blocks)
        subtrie_sizes = leaves_df.groupBy(*_SUBTRIE_KEYS).count()
        oversized_keys = materialize(
            subtrie_sizes.filter(F.col("count") > max_leaves).drop("count"), "subtries"
        )
        next_blocks = replace(blocks, free_bits=blocks.height)
        if next_blocks.width == 0 or oversized_keys.isEmpty():
            return reduce(
                DataFrame.union, link_dfs, _link_within_subtries(leaves_df, blocks)
            )
        bounded_df = materialize(
            leaves_df.join(oversized_keys, _SUBTRIE_KEYS, "left_anti"), "small-subtries"
        )
        link_dfs.append(_link_within_subtries(bounded_df, blocks))
        leaves_df = materialize(
            leaves_df.join(oversized_keys, _SUBTRIE_KEYS, "left_semi"), "large-subtries"
        )
        blocks = next_blocks
