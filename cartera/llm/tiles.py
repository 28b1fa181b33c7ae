"""Pairwise comparison within hash buckets of any size.

A large bucket is split into blocks, and each pair of blocks forms a tile that fits in one task.
Pairs exist only as indices within that task and are never materialized as DataFrame rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, explode, greatest, least, lit, sequence

from cartera.llm.arrays import (
    iter_bounded_slices,
    expand_group_indices,
    find_run_offsets,
)
from cartera.operators.skew import num_shuffle_partitions

TILE_KEYS = ("bucket", "low_block", "high_block")
_PAIRS_PER_CHUNK = 2**16


def block_count(row_count: Column, rows_per_block: int) -> Column:
    return ceil(row_count / rows_per_block).cast("int")


def assign_to_tiles(
    df: DataFrame, block: Column, num_partner_blocks: Column
) -> DataFrame:
    """Replicate each row to one tile for each of its bucket's first ``num_partner_blocks`` blocks."""
    partner_block = explode(sequence(lit(0), num_partner_blocks - 1))
    replicated_df = df.withColumn("block", block).withColumn("partner", partner_block)
    tiled_df = replicated_df.withColumns(
        {
            "low_block": least("block", "partner"),
            "high_block": greatest("block", "partner"),
        }
    )
    return gather_tiles(tiled_df.drop("partner"))


def gather_tiles(tiled_df: DataFrame) -> DataFrame:
    """Repartition by tile, and sort each partition by tile and ``block``."""
    return tiled_df.repartition(
        num_shuffle_partitions(tiled_df), *TILE_KEYS
    ).sortWithinPartitions(*TILE_KEYS, "block")


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles. The rows of tile ``t`` are ``offsets[t]:offsets[t + 1]``.

    The tile's second block starts at ``middles[t]``. For a diagonal tile (a block paired with
    itself), that is the start of the tile.
    """

    rows: pa.RecordBatch
    offsets: np.ndarray
    middles: np.ndarray
    diagonal: np.ndarray

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator["Tiles"]:
        """Rebatch a partition from :func:`gather_tiles` so that no tile spans two batches."""
        remainder = None
        for batch in batches:
            rows = batch if remainder is None else pa.concat_batches([remainder, batch])
            last_start = cls._offsets(rows)[-2]
            if last_start:
                yield cls._whole(rows[:last_start])
            remainder = rows[last_start:]
        if remainder is not None:
            yield cls._whole(remainder)

    def sides(self) -> Iterator[tuple[slice, slice]]:
        """Yield the two block slices of each tile that has both. They are equal on the diagonal."""
        bounds = zip(self.offsets[:-1], self.middles, self.offsets[1:], self.diagonal)
        for start, middle, end, is_diagonal in bounds:
            if is_diagonal:
                yield slice(start, end), slice(start, end)
            elif start < middle < end:
                yield slice(start, middle), slice(middle, end)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of every pair to compare exactly once, in bounded chunks."""
        tile, _ = expand_group_indices(np.diff(self.offsets))
        row = np.arange(len(tile))
        middle = self.middles[tile]
        end = self.offsets[1:][tile]
        first_partner = np.where(
            self.diagonal[tile], row + 1, np.where(row < middle, middle, end)
        )
        partner_counts = end - first_partner
        for chunk in iter_bounded_slices(partner_counts, _PAIRS_PER_CHUNK):
            left, partner_offset = expand_group_indices(partner_counts[chunk])
            yield row[chunk][left], first_partner[chunk][left] + partner_offset

    @staticmethod
    def _offsets(rows: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*(rows[name].to_numpy() for name in TILE_KEYS))

    @classmethod
    def _whole(cls, rows: pa.RecordBatch) -> "Tiles":
        offsets = cls._offsets(rows)
        starts = offsets[:-1]
        block, low, high = (
            rows[name].to_numpy() for name in ("block", "low_block", "high_block")
        )
        middles = starts + np.add.reduceat(block < high, starts, dtype=np.int64)
        return cls(rows, offsets, middles, (low == high)[starts])
