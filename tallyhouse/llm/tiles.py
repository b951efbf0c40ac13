"""Partition buckets into tiles for pairwise comparison, keeping tile size bounded even for skewed buckets.

An oversized bucket is split into slices by a hash of ``node``. There is one tile per pair of slices, and one for each
slice paired with itself, so every pair of rows is compared in exactly one tile. Row pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.frames import alias_exprs
from tallyhouse.llm.runtime import find_run_offsets, stage_narrow

_TILE_KEY_COLUMNS = ("bucket", "low_slice", "high_slice")


def partition_into_tiles(
    df: DataFrame, estimated_rows: int, rows_per_slice: int, clique_sql: str = "-1"
) -> DataFrame:
    """Shuffle rows with ``bucket`` and ``node`` columns into tiles, to be read with :func:`rebatch_by_tile`.

    Adds ``slice``, ``low_slice`` and ``high_slice``. Where the last two differ, only rows from different slices should
    be compared. Each tile is sorted by slice. Rows with the same ``clique_sql`` value, other than -1, need no
    comparison: in an oversized bucket they get dedicated slices that are never paired with each other.
    """
    num_slices_sql = f"CAST(ceil(count / {rows_per_slice}) AS INT)"
    layout_cols = alias_exprs(
        _rows="sum(count) OVER (PARTITION BY bucket)",
        _own=num_slices_sql,
        _first=f"CAST(sum({num_slices_sql}) OVER (PARTITION BY bucket ORDER BY _clique) AS INT) - {num_slices_sql}",
        _all=f"CAST(sum({num_slices_sql}) OVER (PARTITION BY bucket) AS INT)",
    )
    sizes_df = (
        df.groupBy("bucket", *alias_exprs(_clique=clique_sql))
        .count()
        .select("bucket", "_clique", *layout_cols)
    )
    oversized_buckets = stage_narrow(
        sizes_df.filter(f"_rows > {rows_per_slice}"), estimated_rows
    )
    if oversized_buckets.row_count:
        peers_sql = "filter(sequence(0, _all - 1), it -> _clique < 0 OR it < _first OR it >= _first + _own)"
        keyed_df = df.select("*", *alias_exprs(_clique=clique_sql))
        sliced_df = keyed_df.join(
            oversized_buckets.rows, ["bucket", "_clique"], "left"
        ).select(
            *df.columns,
            *alias_exprs(
                slice="nvl(_first + pmod(hash(node), _own), 0)",
                other=f"explode(nvl({peers_sql}, array(0)))",
            ),
        )
    else:
        sliced_df = df.selectExpr("*", "0 AS slice", "0 AS other")
    tiled_df = sliced_df.select(
        "*",
        *alias_exprs(
            low_slice="least(slice, other)", high_slice="greatest(slice, other)"
        ),
    )
    return (
        tiled_df.drop("other")
        .repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "slice")
    )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align a partition's batches to tile boundaries and yield each batch with its tile offsets."""
    pending_tile = None
    for batch in batches:
        batch = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        offsets = find_run_offsets(
            *(batch[name].to_numpy() for name in _TILE_KEY_COLUMNS)
        )[:-1]
        pending_tile = batch.slice(offsets[-1])
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
    if pending_tile is not None:
        yield pending_tile, np.array([0, pending_tile.num_rows])
