"""Reports on the run log: best runs, hyperparameter comparisons and training convergence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coilcast.functions.numbers import is_finite
from coilcast.functions.text import comma_join
from coilcast.operators.cleaning import keys_not_null
from coilcast.operators.grouping import aggregate
from coilcast.operators.skew import KeyStats

# Logged hyperparameters used to compare training runs.
HYPERPARAMETERS = (
    "in_window",
    "learning_rate",
    "epochs",
    "batch_size",
    "hidden_size",
    "n_layers",
)

_IS_VALID = f"coalesce({is_finite('metric_value')}, false)"

# Deduplicate a metric point by keeping its latest finite value, breaking ties by the largest value.
_FINAL_VALUE = (
    f"max_by(metric_value, struct(logged_at, metric_value)) FILTER (WHERE {_IS_VALID})"
)


def get_run_losses(metrics: DataFrame) -> DataFrame:
    """Return the holdout ``loss`` of each run that logged a finite value."""
    eval_losses = metrics.filter(f"metric_name = 'eval_loss' AND {_IS_VALID}")
    return aggregate(eval_losses, ["run_id"], f"{_FINAL_VALUE} AS loss")


def get_best_and_latest_runs(
    runs: DataFrame, metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each series' lowest-loss and most recently started finished runs."""
    finished_runs = runs.filter(f"ended_at IS NOT NULL AND {keys_not_null(keys)}")
    return aggregate(
        finished_runs.join(get_run_losses(metrics), "run_id"),
        keys,
        "count(*) AS n_runs",
        "max_by(struct(run_id, loss, in_window), struct(-loss, run_id)) AS best",
        "max_by(struct(run_id, loss), struct(started_at, run_id)) AS latest",
    ).selectExpr(
        *keys,
        "n_runs",
        "best.run_id AS best_run_id",
        "best.loss AS best_loss",
        "best.in_window AS best_window",
        "latest.run_id AS latest_run_id",
        "latest.loss AS latest_loss",
    )


def compare_hyperparameters(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count unfinished runs and summarise finished runs' losses per hyperparameter combination.

    Most runs use the defaults, which skews the groups, so the exact median is selected by rank
    instead of collecting each group's losses into a list.
    """
    training_runs = runs.filter("run_mode = 'train'").selectExpr(
        "run_id",
        "ended_at IS NULL AS unfinished",
        f"struct({comma_join(HYPERPARAMETERS)}) AS settings",
    )
    outcomes = training_runs.join(get_run_losses(metrics), "run_id", "left").selectExpr(
        "settings",
        "unfinished",
        "loss",
        "NOT unfinished AND loss IS NOT NULL AS scored",
    )
    ranked = KeyStats.take(outcomes, ["settings", "scored"]).number(outcomes, ["loss"])
    agg_exprs = {
        "n_runs": "count(*)",
        "n_unfinished": "count_if(unfinished)",
        "n_scored": "count_if(scored)",
        "mean_loss": "avg(loss) FILTER (WHERE scored)",
        "median_loss": "avg(loss) FILTER (WHERE scored AND pos IN ((n - 1) DIV 2, n DIV 2))",
    }
    summary = aggregate(
        ranked, ["settings"], *[f"{expr} AS {name}" for name, expr in agg_exprs.items()]
    )
    return summary.selectExpr("settings.*", *agg_exprs)


def summarise_loss_curves(
    runs: DataFrame, metrics: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the first, last and best loss of each logged training curve, and whether it diverged."""
    step_losses = aggregate(
        metrics.filter("metric_name = 'loss'"),
        ["run_id", "step"],
        f"{_FINAL_VALUE} AS loss",
        f"any(NOT {_IS_VALID}) AS diverged",
    )
    not_null_filter = "FILTER (WHERE loss IS NOT NULL)"
    agg_exprs = {
        "diverged": "any(diverged)",
        "n_points": "count(loss)",
        "first_loss": f"min_by(loss, step) {not_null_filter}",
        "last_loss": f"max_by(loss, step) {not_null_filter}",
        "best_loss": "min(loss)",
        "best_step": f"min_by(step, struct(loss, step)) {not_null_filter}",
    }
    curves = aggregate(
        step_losses,
        ["run_id"],
        *[f"{expr} AS {name}" for name, expr in agg_exprs.items()],
    )
    with_keys = curves.join(runs.selectExpr("run_id", *keys), "run_id", "left")
    return with_keys.selectExpr("run_id", *keys, *agg_exprs)
