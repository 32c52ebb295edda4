"""Sharding on a consistent-hash ring with bounded loads.

Each shard owns many virtual nodes on a ring of 64-bit hashes. A key maps to the next node
clockwise, skipping nodes whose shards are full (Mirrokni, Thorup and Zadimoghaddam,
"Consistent hashing with bounded loads", 2018). No shard can exceed its capacity, and changing
the number of shards moves close to the minimum number of rows.

Keys in the same arc (the range between adjacent nodes) probe the same nodes, so overflow is
computed from per-arc row counts alone. The number of arcs depends on the ring, not on the data.
Each row's shard is then looked up by its rank on the ring.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.errors import InvalidInputError
from cohortwise.llm.batches import unique_column_name, sizes_to_offsets, expand_struct
from cohortwise.llm.places import with_group_row_index
from cohortwise.sources.files import overwrite_writer
from cohortwise.storage import input_paths, materialize, require_no_input_overlap

# Rows are ranked within 2 ** _CELL_BITS equal cells of the ring, so no task sorts a whole shard.
_CELL_BITS = 16
# Only a hot key pushes a cell to this multiple of the mean size. At most 1,024 cells can reach it.
_SKEW_FACTOR = 64
MAX_CELL_ROWS = 100_000


@dataclass(frozen=True)
class HashRing:
    """A consistent-hash ring of ``n_shards`` shards with ``virtual_nodes`` nodes each.

    A shard holds at most ``1 + slack`` times the mean row count, rounded up. With zero slack, row
    counts differ by at most one; with positive slack, fewer rows move when the data or the ring
    changes.
    """

    n_shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.n_shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise InvalidInputError(
                f"need a shard, a virtual node and no negative slack: {self}"
            )

    def points(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the virtual node positions in clockwise order, and the shard that owns each."""
        shards, nodes = np.divmod(
            np.arange(self.n_shards * self.virtual_nodes), self.virtual_nodes
        )
        names = (f"{shard}/{node}" for shard, node in zip(shards, nodes, strict=True))
        positions = np.frombuffer(
            b"".join(xxhash.xxh64_digest(n.encode()) for n in names), "<i8"
        )
        order = np.argsort(positions, kind="stable")
        return positions[order], shards[order]

    def capacities(self, n_rows: int) -> list[int]:
        """Return the maximum row count for each shard."""
        if self.slack:
            return [
                math.ceil((1 + self.slack) * n_rows / self.n_shards)
            ] * self.n_shards
        rows_per_shard, remainder = divmod(n_rows, self.n_shards)
        return [rows_per_shard + (shard < remainder) for shard in range(self.n_shards)]

    def place(self, arc_sizes: np.ndarray) -> np.ndarray:
        """Assign rank ranges to shards, returning sorted ``(first rank, shard, first slot)`` rows.

        ``arc_sizes`` holds the row count of the arc before each virtual node, followed by the count
        after the last node. Every arc tries its own node first, then overflow advances one node
        per round.
        """
        node_shards = self.points()[1].tolist()
        bounds = sizes_to_offsets(arc_sizes).tolist()
        capacities = self.capacities(bounds[-1])
        loads = [0] * self.n_shards
        pending = [
            (arc, bounds[arc], bounds[arc + 1]) for arc in np.flatnonzero(arc_sizes)
        ]
        assignments = []
        while pending:
            overflow = []
            for node, start, stop in pending:
                shard = node_shards[node % len(node_shards)]
                n_assigned = min(stop - start, capacities[shard] - loads[shard])
                if n_assigned:
                    assignments.append((start, shard, loads[shard]))
                    loads[shard] += n_assigned
                if start + n_assigned < stop:
                    overflow.append((node + 1, start + n_assigned, stop))
            pending = overflow
        return np.array(sorted(assignments), np.int64).reshape(-1, 3)


def _cell_index(position: Column) -> Column:
    return F.shiftright(position, 64 - _CELL_BITS) + (1 << _CELL_BITS - 1)


def _count_rows(
    df: DataFrame, position: Column, ring: HashRing
) -> tuple[np.ndarray, np.ndarray]:
    """Count the rows in each cell and in each arc of the ring."""
    node_positions, _ = ring.points()

    @F.arrow_udf("long")
    def find_arc(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_positions, positions.to_numpy()))

    grouped = (
        df.select(_cell_index(position), find_arc(position))
        .toDF("cell", "arc")
        .groupBy("cell", "arc")
    )
    cells, arcs, sizes = (
        column.to_numpy() for column in grouped.count().toArrow().columns
    )
    cell_sizes = np.bincount(cells, sizes, 1 << _CELL_BITS).astype(np.int64)
    return cell_sizes, np.bincount(arcs, sizes, len(node_positions) + 1).astype(
        np.int64
    )


def _with_cell_row_index(
    df: DataFrame,
    position: Column,
    tiebreaker: Column,
    skewed_cells: list[int],
    output_col: str,
) -> DataFrame:
    cell = _cell_index(position)
    row_index = (
        F.row_number()
        .over(Window.partitionBy(cell).orderBy(position, tiebreaker))
        .cast("long")
        - 1
    )
    if not skewed_cells:
        return df.withColumn(output_col, row_index)
    is_skewed = cell.isin(skewed_cells)
    skewed_df = with_group_row_index(
        df.filter(is_skewed), cell, [position, tiebreaker], output_col
    )
    return df.filter(~is_skewed).withColumn(output_col, row_index).union(skewed_df)


def assign_shards(
    df: DataFrame,
    ring: HashRing,
    key: str = "doc_id",
    max_cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    The result is independent of input partitioning. ``df`` is read twice, so materialize it first
    if it is expensive to compute. ``key`` should be unique, so that common sources and duplicate
    texts are still distributed evenly. Rows with the same key get distinct slots, ordered by
    content hash, and rows with a null key are assigned by that hash. Existing ``shard`` and
    ``slot`` columns are replaced.

    A hot key that skews its cell beyond ``max_cell_rows`` is ranked across multiple tasks, with the
    same result, and overflows into as many shards as needed.
    """
    content_hash = F.xxhash64(F.struct("*").cast("string"))
    hash_col, tiebreak_col, index_col = (
        unique_column_name(df, name) for name in ("position", "tie", "place")
    )
    key_hash = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(content_hash)
    df = df.select("*", key_hash.alias(hash_col), content_hash.alias(tiebreak_col))

    cell_sizes, arc_sizes = _count_rows(df, F.col(hash_col), ring)
    cell_offsets = sizes_to_offsets(cell_sizes)
    first_ranks, shards, first_slots = ring.place(arc_sizes).T

    @F.arrow_udf("shard int, slot long")
    def find_slot(cells: pa.Array, row_indices: pa.Array) -> pa.Array:
        ranks = cell_offsets[cells.to_numpy()] + row_indices.to_numpy()
        range_ids = np.searchsorted(first_ranks, ranks, side="right") - 1
        slots = first_slots[range_ids] + ranks - first_ranks[range_ids]
        return pa.StructArray.from_arrays(
            [shards[range_ids].astype(np.int32), slots], ["shard", "slot"]
        )

    skewed_cells = np.flatnonzero(
        cell_sizes > max(max_cell_rows, _SKEW_FACTOR * cell_sizes.mean())
    )
    ranked = _with_cell_row_index(
        df, F.col(hash_col), F.col(tiebreak_col), skewed_cells.tolist(), index_col
    )
    return expand_struct(
        ranked, find_slot(_cell_index(F.col(hash_col)), index_col)
    ).drop(hash_col, tiebreak_col, index_col)


def write_shards(df: DataFrame, ring: HashRing, path: str, key: str = "doc_id") -> None:
    """Overwrite ``path`` with Parquet partitioned by shard, each file holding a range of slots."""
    require_no_input_overlap(df.sparkSession, path, input_paths(df))
    sharded = materialize(assign_shards(df, ring, key), "placed-rows")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    overwrite_writer(ordered, path).partitionBy("shard").parquet(path)
