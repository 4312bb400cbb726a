"""Split training samples into shards of bounded size, and sum vectors over a model's shards.

A series with few enough samples forms a single shard. A longer one is split into batch-sized
blocks that are assigned to its shards round-robin, so every shard covers the full history evenly
and every sample belongs to exactly one shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.functions.text import comma_join
from coilcast.operators.blocks import RowRange, assign_overlapping_blocks
from coilcast.operators.grouping import aggregate, sum_vectors
from coilcast.operators.panel import Panel
from coilcast.operators.scaling import scale_rows
from coilcast.operators.skew import MAX_LANES
from coilcast.operators.tasks import Record, map_records
from coilcast.settings import ForecastConfig

TRAINING_LABEL_RANGE = RowRange("in_window", "split")

# A training stage uses _TASKS_PER_CORE tasks per core, or more if each would exceed _SAMPLES_PER_TASK.
_TASKS_PER_CORE = 6
_SAMPLES_PER_TASK = 32_768
MAX_TASKS = 200_000

# Shards have equal cost, so one task per core is enough until a task would exceed this many shards.
_SHARDS_PER_TASK = 16

# Target number of series per window partition when ranking by cost for task assignment.
_SERIES_PER_RANKING = 100_000

# Fixed overhead per batch and cost of one epoch of a series, both measured in samples.
BATCH_OVERHEAD = 12
EPOCH_COST = f"(n_samples + {BATCH_OVERHEAD} * n_batches)"


def with_sample_counts(panel: Panel, series_df: DataFrame) -> DataFrame:
    """Add each series' ``n_samples`` and ``n_batches`` per epoch, and a per-series ``seed``."""
    return series_df.selectExpr(
        "*",
        "split - in_window AS n_samples",
        f"ceil((split - in_window) / {panel.config.batch_size}) AS n_batches",
        f"xxhash64({panel.config.seed}L, {comma_join(panel.keys)}) AS seed",
    )


def assign_balanced_tasks(
    series_df: DataFrame,
    keys: Sequence[str],
    cost_expr: str,
    n_series: int,
    n_samples: int,
    n_cohorts: int = 1,
    in_all_cohorts: str = "false",
) -> DataFrame:
    """Distribute ``series_df`` across cost-balanced cohorts, adding ``_cohort`` and ``task``.

    Training time scales with the number of samples, so hash partitioning would cause skew. Series
    are instead ranked by ``cost_expr`` and split into progressively smaller tasks, so long tasks
    start first and short ones fill in at the end. Series matching the ``in_all_cohorts`` predicate
    get cohort -1 and are scheduled first.

    ``keys`` uniquely identify a series. Each ranking runs in a single task, so it includes only the
    keys and the cost; weights and other wide columns are joined back afterwards.
    """
    n_rankings, n_slots = _compute_task_grid(
        series_df, n_series, n_samples // n_cohorts
    )
    largest_first = f"ORDER BY _in_all DESC, _cost DESC, {comma_join(keys)}"
    by_ranking = "PARTITION BY _ranking"
    by_cohort = "PARTITION BY _ranking, _cohort"
    preceding_cost = f"sum(_cost) OVER ({by_cohort} {largest_first}) - _cost"
    remaining_fraction = (
        f"greatest(1 - ({preceding_cost}) / sum(_cost) OVER ({by_cohort}), 0)"
    )
    slot_rank = f"dense_rank() OVER ({by_cohort} ORDER BY _slot) - 1"
    assignments_df = (
        series_df.selectExpr(
            *keys,
            f"pmod(seed, {n_rankings}) AS _ranking",
            f"{cost_expr} AS _cost",
            f"{in_all_cohorts} AS _in_all",
        )
        .selectExpr(
            "*",
            f"row_number() OVER ({by_ranking} {largest_first}) - 1 AS _rank",
            f"count_if(_in_all) OVER ({by_ranking}) AS _n_first",
        )
        .selectExpr(
            "*", f"if(_in_all, -1, (_rank - _n_first) % {n_cohorts}) AS _cohort"
        )
        .selectExpr(
            "*", f"floor({n_slots} * (1 - sqrt({remaining_fraction}))) AS _slot"
        )
        .selectExpr(
            "*", f"{slot_rank} + if(_in_all, 0, least(_n_first, {n_slots})) AS _turn"
        )
        .selectExpr(*keys, "_cohort", f"int(_turn * {n_rankings} + _ranking) AS task")
    )
    return series_df.join(assignments_df.hint("merge"), list(keys)).select(
        *series_df.columns, "_cohort", "task"
    )


def _compute_task_grid(
    series_df: DataFrame, n_series: int, n_samples: int
) -> tuple[int, int]:
    """Return the number of hash partitions used for ranking and the number of tasks for each."""
    n_cores = series_df.sparkSession.sparkContext.defaultParallelism
    target_tasks = min(
        max(_TASKS_PER_CORE * n_cores, n_samples // _SAMPLES_PER_TASK), MAX_TASKS
    )
    n_rankings = n_series // _SERIES_PER_RANKING + 1
    return n_rankings, math.ceil(target_tasks / n_rankings)


def shard_count_sql(n_batches: str, config: ForecastConfig) -> str:
    return f"ceil({n_batches} / {math.ceil(config.shard_samples / config.batch_size)})"


def pack_shards(
    panel: Panel, block_rows_df: DataFrame, model_keys: Sequence[str], shard_expr: str
) -> DataFrame:
    """Collect each shard into one row, with channel-major ``values`` and a ``labelled`` mask."""
    sort_cols = [*(key for key in panel.keys if key not in model_keys), "block", "pos"]
    packed_expr = f"sort_array(collect_list(struct({comma_join([*sort_cols, 'own', *panel.values])}))) AS packed"
    return aggregate(
        block_rows_df, [*model_keys, f"{shard_expr} AS shard"], packed_expr
    ).selectExpr(
        *model_keys,
        "shard",
        "packed.own AS labelled",
        f"array({comma_join(f'packed.{value}' for value in panel.values)}) AS values",
    )


@dataclass(frozen=True)
class TrainingWorkload:
    """The models to train, one row each in ``models``, split into single-shard and multi-shard."""

    panel: Panel
    models: DataFrame
    n_whole: int
    whole_samples: int
    n_shards: int

    @classmethod
    def of(cls, panel: Panel, series_df: DataFrame) -> TrainingWorkload:
        """Build a workload from one row per series and ``in_window``, with ``split`` and a scaler."""
        config = panel.config
        is_unsharded = f"n_samples <= {config.unsharded_samples}"
        n_shards_expr = f"if({is_unsharded}, 1, {shard_count_sql('n_batches', config)})"
        sample_counts_df = with_sample_counts(panel, series_df)
        models_df = materialize(
            sample_counts_df.selectExpr("*", f"{n_shards_expr} AS n_shards")
        )
        totals = models_df.selectExpr(
            "count_if(n_shards = 1)",
            "coalesce(sum(n_samples) FILTER (WHERE n_shards = 1), 0)",
            "coalesce(sum(n_shards) FILTER (WHERE n_shards > 1), 0)",
        ).first()
        return cls(panel, models_df, *totals)

    @property
    def keys(self) -> list[str]:
        return [*self.panel.keys, "in_window"]

    @property
    def divided_models(self) -> DataFrame:
        return self.models.filter("n_shards > 1")

    def divided_shards(self) -> DataFrame:
        """Return the shards of ``divided_models``, materialized because every update reads them."""
        return materialize(
            self._shards(self.divided_models, self.panel.config.batch_size)
        )

    def whole_series(self) -> DataFrame:
        """Return the single-shard models joined to their samples, in cost-balanced partitions."""
        models_df = self.models.filter("n_shards = 1")
        counts = (self.n_whole, self.whole_samples)
        assigned_df = assign_balanced_tasks(
            models_df, self.keys, EPOCH_COST, *counts
        ).drop("_cohort")
        joined_df = self._shards(models_df, "n").join(
            assigned_df.hint("merge"), self.keys
        )
        n_tasks = min(
            math.prod(_compute_task_grid(models_df, *counts)), self.n_whole or 1
        )
        return joined_df.repartitionById(n_tasks, F.col("task"))

    def _shards(self, models_df: DataFrame, block_size: int | str) -> DataFrame:
        scaled_df = scale_rows(self.panel, models_df, "in_window", "n_shards")
        block_rows_df = assign_overlapping_blocks(
            scaled_df, block_size, "in_window", TRAINING_LABEL_RANGE
        )
        return pack_shards(self.panel, block_rows_df, self.keys, "block % n_shards")


def sum_over_shards(
    shards_df: DataFrame,
    models_df: DataFrame,
    keys: Sequence[str],
    n_shards: int,
    shard_fn: Callable[[Record], np.ndarray],
    input_cols: Sequence[str],
) -> DataFrame:
    """Add ``total`` to ``models_df``: the sum of the vectors ``shard_fn`` returns for a model's shards.

    Each model is replicated once per salt value (``lane``) and joined to its shards, which are then
    distributed round-robin across tasks.
    """
    n_cores = shards_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        n_shards,
        n_cores * math.ceil(n_shards / (n_cores * _SHARDS_PER_TASK)),
        MAX_TASKS,
    )
    n_salts = min(n_tasks, MAX_LANES)
    salted_models_df = models_df.selectExpr(
        "*", f"explode(sequence(0L, least(n_shards, {n_salts}) - 1)) AS lane"
    )
    partition_expr = (
        f"int((pmod(xxhash64({comma_join(keys)}), {n_tasks}) + shard) % {n_tasks})"
    )
    partitioned_df = (
        shards_df.selectExpr("*", f"shard % {n_salts} AS lane")
        .join(salted_models_df.hint("merge"), [*keys, "lane"])
        .repartitionById(n_tasks, F.expr(partition_expr))
    )
    vectors_df = map_records(
        partitioned_df,
        lambda record: {"part": [shard_fn(record)]},
        ["shard", "labelled", "values", *input_cols],
        keys,
        "part ARRAY<DOUBLE>",
    )
    return models_df.hint("merge").join(
        sum_vectors(vectors_df, keys, "part"), list(keys)
    )
