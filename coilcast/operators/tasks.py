"""Use Arrow to apply NumPy functions to rows that each hold a bounded block of data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# An input row with its array columns as NumPy arrays, and the output columns computed from it.
Record = SimpleNamespace
Columns = dict[str, Any]
TaskResult = tuple[Record, Columns]

# Row and byte thresholds at which a task flushes its buffered output to Spark.
_HELD_ROWS, _HELD_BYTES = 16_384, 16 * 2**20


def map_records(
    df: DataFrame,
    func: Callable[[Record], Columns],
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Map each input row to zero or more output rows.

    ``func`` receives the columns in ``input_cols`` and returns equal-length columns matching the
    schema in ``result_ddl``; a matrix becomes an array column. The columns in ``passthrough_cols``
    are copied to every output row.
    """
    return map_record_stream(
        df,
        lambda records: ((r, func(r)) for r in records),
        input_cols,
        passthrough_cols,
        result_ddl,
    )


def map_record_stream(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterable[TaskResult]],
    input_cols: Sequence[str],
    passthrough_cols: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Like ``map_records``, but ``func`` receives an iterator over a partition's records.

    It may yield any number of result chunks per record, including none. Chunks are flushed as they
    accumulate, so the output for one record does not need to fit in memory.
    """
    input_df = df.selectExpr(*dict.fromkeys([*passthrough_cols, *input_cols]))
    result_schema = StructType.fromDDL(result_ddl)
    output_schema = StructType(
        [input_df.schema[name] for name in passthrough_cols] + result_schema.fields
    )
    result_fields = list(to_arrow_schema(result_schema))
    output_cols = output_schema.names

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
        for batch in batches:
            for index, row in enumerate(
                zip(*(_list_column_to_numpy(batch.column(name)) for name in input_cols))
            ):
                yield Record(
                    **dict(zip(input_cols, row)), source_batch=batch, source_row=index
                )

    def build_batch(task_results: list[TaskResult]) -> pa.RecordBatch:
        records, results = zip(*task_results)
        counts = [len(result[result_fields[0].name]) for result in results]
        source_indices = pa.array(
            np.repeat([record.source_row for record in records], counts)
        )
        passthrough_arrays = [
            records[0].source_batch.column(name).take(source_indices)
            for name in passthrough_cols
        ]
        result_arrays = [
            _column([r[f.name] for r in results], f.type) for f in result_fields
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + result_arrays, names=output_cols
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_rows, n_bytes = [], 0, 0
        for record, result in func(iter_records(batches)):
            is_full = n_rows >= _HELD_ROWS or n_bytes >= _HELD_BYTES
            if buffer and (
                is_full or record.source_batch is not buffer[0][0].source_batch
            ):
                yield build_batch(buffer)
                buffer, n_rows, n_bytes = [], 0, 0
            buffer.append((record, result))
            n_rows += len(result[result_fields[0].name])
            n_bytes += sum(
                np.asarray(result[field.name]).nbytes for field in result_fields
            )
        if buffer:
            yield build_batch(buffer)

    return input_df.mapInArrow(process_partition, output_schema)


def _list_column_to_numpy(column: pa.Array) -> list[Any]:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    return [_to_numpy(cell.values) if cell.is_valid else None for cell in column]


def _to_numpy(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return _to_numpy(values.flatten()).reshape(len(values), -1)
    return values.to_numpy(zero_copy_only=False)


def _column(chunks: list[Any], arrow_type: pa.DataType) -> pa.Array:
    if not pa.types.is_list(arrow_type):
        return pa.array(np.concatenate(chunks), arrow_type)
    matrices = [np.asarray(chunk) for chunk in chunks]
    widths = np.repeat([m.shape[1] for m in matrices], [len(m) for m in matrices])
    offsets = pa.array(np.concatenate([[0], np.cumsum(widths)]), pa.int32())
    flat_values = pa.array(np.concatenate(matrices, axis=None), arrow_type.value_type)
    return pa.ListArray.from_arrays(offsets, flat_values)
