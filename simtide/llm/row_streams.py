"""Plain Python generators over the rows of a partition, for steps without a column expression.

Rows come as tuples, in order, across Arrow batches; results go back in batches of some
megabytes, so neither side is held whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_ROWS, BATCH_SIZE = 5000, 4 << 20


def stream_rows(rows: DataFrame, function: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Give each partition's rows to ``function`` as one iterator; its tuples are the rows of ``schema``."""
    found = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*held), found)], schema=found)

        held, size = [], 0
        for row in function(row for b in batches for row in zip(*(column.to_pylist() for column in b.columns))):
            held.append(row)
            size += sum(len(value) for value in row if isinstance(value, (str, bytes, list)))
            if len(held) == BATCH_ROWS or size > BATCH_SIZE:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    return rows.mapInArrow(run, schema)


def map_rows(rows: DataFrame, function: Callable[..., tuple], schema: str) -> DataFrame:
    """One row of ``schema`` for every row: ``function`` of its columns."""
    return stream_rows(rows, lambda found: (function(*row) for row in found), schema)
