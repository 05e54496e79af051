"""All-pairs similarity search within groups of vectors, tiled to bound task size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotelake.functions import named_columns
from quotelake.operators.skew import skew_join

TILE_ROWS = 1024


def search_tiles(
    vectors: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Apply ``search_fn`` to tiles of each group, covering every pair of its rows exactly once.

    A group is hashed on ``id_col`` into tiles of about ``tile_rows`` rows. Most groups fit in one
    tile, which is passed as both arguments; a large group is split into one call per pair of tiles.
    ``search_fn`` scores its tiles by matrix multiplication and returns only the matches, so
    non-matching pairs never become rows. ``vectors`` is read twice and should be materialized.
    """
    tile_counts = vectors.groupBy(*group_cols).agg(
        *named_columns(_tiles=f"ceil(count(*) / {tile_rows})")
    )
    tiled = (
        skew_join(vectors, tile_counts, group_cols)
        .selectExpr(
            "*",
            f"pmod(xxhash64({id_col}), _tiles) AS _tile",
            "explode(sequence(0, _tiles - 1)) AS _other",
        )
        .select(
            *vectors.columns,
            "_tile",
            *named_columns(
                _low="least(_tile, _other)", _high="greatest(_tile, _other)"
            ),
        )
    )

    def search_tile_pair(table: pa.Table) -> pa.Table:
        if table["_low"][0] == table["_high"][0]:
            return search_fn(table, table)
        is_low_tile = pc.equal(table["_tile"], table["_low"])
        return search_fn(
            table.filter(is_low_tile), table.filter(pc.invert(is_low_tile))
        )

    return tiled.groupBy(*group_cols, "_low", "_high").applyInArrow(
        search_tile_pair, schema
    )
