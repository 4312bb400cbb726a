"""Read the latest row per key from a wide Parquet table without shuffling the wide rows.

Deduplication runs on the narrow columns and records the selected row positions as one 64-bit mask
per 64 rows of each file. The full scan is then filtered map-side with those bitmasks (late
materialisation: Abadi et al., 2007).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coilcast.folders import materialize
from coilcast.functions.text import comma_join, literal, quoted
from coilcast.operators.grouping import aggregate, keep_max_row

# Maximum number of bitmasks to broadcast: about 150 MB, covering up to 128 million rows.
MAX_BROADCAST_MASKS = 2_000_000

# Maximum number of directories in the IN filter that prunes the scan.
_MAX_LISTED_FOLDERS = 10_000

_FOLDER_EXPR = "regexp_extract(_metadata.file_path, '(.*)/')"
_ROW_LOCATION_EXPRS = (
    "unhex(md5(_metadata.file_path)) AS _file",
    "_metadata.row_index DIV 64 AS _word",
    "int(_metadata.row_index % 64) AS _bit",
)


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    exclude_df: DataFrame | None = None,
) -> DataFrame:
    """Return the last row per key in ``order_by`` order. ``df`` must be a direct Parquet scan.

    Ties resolve to exactly one row. A key is dropped if its latest row matches a row of
    ``exclude_df`` on all of that DataFrame's columns. Directories with no selected rows have only
    their narrow columns read. If there are too many bitmasks to broadcast, the remaining
    directories are shuffled for a sort-merge join.
    """
    match_cols = [] if exclude_df is None else exclude_df.columns
    narrow_cols = dict.fromkeys([*keys, *order_by, *match_cols])
    narrow_df = df.selectExpr(
        *narrow_cols, *_ROW_LOCATION_EXPRS, f"{_FOLDER_EXPR} AS _folder"
    )
    latest_df = keep_max_row(narrow_df, keys, [*order_by, "_file", "_word", "_bit"])
    if exclude_df is not None:
        join_condition = [
            latest_df[name].eqNullSafe(exclude_df[name]) for name in match_cols
        ]
        latest_df = latest_df.join(exclude_df, join_condition, "left_anti")
    mask_expr = "bit_or(shiftleft(1L, _bit)) AS _mask"
    masks_df = materialize(
        aggregate(latest_df, ["_folder", "_file", "_word"], mask_expr)
    )

    folders = masks_df.groupBy("_folder").count().take(_MAX_LISTED_FOLDERS + 1)
    if not folders:
        return df.limit(0)
    if len(folders) <= _MAX_LISTED_FOLDERS:
        df = df.filter(
            f"{_FOLDER_EXPR} IN ({comma_join(literal(name) for name, _ in folders)})"
        )
        n_masks = sum(count for _, count in folders)
    else:
        n_masks = masks_df.count()
    masks_df = (
        F.broadcast(masks_df)
        if n_masks <= MAX_BROADCAST_MASKS
        else masks_df.hint("merge")
    )
    joined_df = df.selectExpr("*", *_ROW_LOCATION_EXPRS).join(
        masks_df, ["_file", "_word"]
    )
    return joined_df.filter("getbit(_mask, _bit) = 1").selectExpr(
        *map(quoted, df.columns)
    )
