"""Assign each series without a model the best-performing model of a related (donor) series.

Every series must be scored against every model in its group. This cross join is split into tiles of
a few holdout blocks by a few models, so a group of any size is distributed across the cluster, and
tasks emit only one error total per block and model.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from coilcast.folders import materialize
from coilcast.functions.text import comma_join
from coilcast.operators.blocks import (
    HOLDOUT_RANGE,
    build_weighted_census,
    get_packed_block_size,
    pack_blocks,
)
from coilcast.operators.grouping import aggregate, keep_max_row
from coilcast.operators.models import NETWORK_COLUMNS, load_network
from coilcast.operators.panel import Panel, filter_ready
from coilcast.operators.scoring import BLOCK_COLUMNS, get_scaled_window_values
from coilcast.operators.tasks import Columns, Record, map_records

# Expected number of blocks, and of models, per tile.
_TILE_SIDE = 16


def assign_donor_models(
    panel: Panel, models: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Assign each trainable series the best of the ``models`` that match it on the ``within`` keys.

    ``models`` must hold usable saved models, at most one per series. The model with the lowest
    scaled MSE on the series' holdout is selected, with ties broken by the highest ``model_id``.
    Returns ``panel.series`` with that model's network, ``model_id``, remaining keys as
    ``donor_<key>``, ``holdout_mse`` and ``n_candidates``. Series without candidates are dropped.
    """
    key_renames = {key: f"donor_{key}" for key in panel.keys if key not in within}
    donor_keys = ["model_id", *key_renames.values()]
    donors = models.withColumnsRenamed(key_renames).selectExpr(
        *within, *donor_keys, *NETWORK_COLUMNS
    )
    series = materialize(filter_ready(panel.series))
    pair_keys = [*panel.keys, *donor_keys]
    errors = map_records(
        pair_blocks_with_donors(panel, series, donors, within),
        _block_error,
        [*BLOCK_COLUMNS, *NETWORK_COLUMNS],
        pair_keys,
        "n_samples BIGINT, total DOUBLE",
    )
    # Decimal sums are order-independent, so models with identical weights tie exactly.
    mse = "double(sum(CAST(total AS DECIMAL(38, 24)))) / sum(n_samples) AS holdout_mse"
    losses = aggregate(errors, pair_keys, mse)
    order_by = ["-holdout_mse", "model_id"]
    best_donors = materialize(
        keep_max_row(losses, panel.keys, order_by, "count(*) AS n_candidates")
    )
    donor_counts = aggregate(best_donors, [*within, *donor_keys], "count(*) AS n")
    return build_weighted_census(donor_counts, [*within, *donor_keys]).join(
        series.join(best_donors, panel.keys), donors
    )


def pair_blocks_with_donors(
    panel: Panel, series: DataFrame, donors: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Cross join the holdout blocks of ``series`` with the ``donors`` within each group."""
    n_blocks = (
        f"sum(ceil((n - split) / {get_packed_block_size(panel.spark)})) AS n_blocks"
    )
    grids = materialize(
        aggregate(series, within, n_blocks)
        .join(aggregate(donors, within, "count(*) AS n_donors"), list(within), "full")
        .selectExpr(
            *within,
            "nvl(n_blocks, 1) * nvl(n_donors, 1) AS n",
            f"ceil(n_blocks / {_TILE_SIDE}) AS _rows",
            f"ceil(n_donors / {_TILE_SIDE}) AS _columns",
        )
    )
    # A group missing one side of the join has no tiles, but its other side may still be large.
    key_stats = build_weighted_census(grids, within)
    grid_sizes = grids.dropna().drop("n")

    def assign_tiles(
        df: DataFrame, hash_axis: str, hash_keys: Sequence[str], replica_axis: str
    ) -> DataFrame:
        tiled = key_stats.join(df, grid_sizes).selectExpr(
            *df.columns,
            f"pmod(xxhash64({comma_join(hash_keys)}), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0L, {replica_axis}s - 1)) AS {replica_axis}",
        )
        return tiled.repartition(key_stats.tasks, *within, "_row", "_column")

    blocks = assign_tiles(
        pack_blocks(panel, series, HOLDOUT_RANGE),
        "_row",
        [*panel.keys, "block"],
        "_column",
    )
    networks = assign_tiles(donors, "_column", ["model_id"], "_row")
    return blocks.join(networks.hint("merge"), [*within, "_row", "_column"])


def _block_error(block: Record) -> Columns:
    _, scaled = get_scaled_window_values(block)
    predicted = load_network(block, len(scaled)).predict(scaled, block.in_window)
    row_mse = np.square(predicted - scaled[:, block.in_window :]).mean(axis=0)
    return {"n_samples": [len(row_mse)], "total": [row_mse.sum()]}
