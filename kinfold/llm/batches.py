"""Apply NumPy functions to a DataFrame's text column in batches of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES = 1 << 20
# With Spark's default, each task can hold several 64 MB off-heap buffers in both the JVM and the Python worker.
TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 << 20


def annotate(
    docs: DataFrame,
    batch_fn: Callable[..., Sequence],
    schema: str,
    extra_columns: Sequence[str] = (),
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in `schema` without a shuffle, overwriting any with the same names.

    `batch_fn` receives a list of complete UTF-8 texts, with nulls replaced by empty values, and one list
    per column in `extra_columns`. It returns one sequence per output column. Each batch holds about
    `batch_bytes` of text plus at most one longer document, which bounds per-task memory. For the same
    reason, `TRANSFER_SETTING` is lowered on the session unless it is already set.
    """
    if docs.sparkSession.conf.get(TRANSFER_SETTING, None) is None:
        docs.sparkSession.conf.set(TRANSFER_SETTING, TRANSFER_BYTES)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_by_size(batch, batch_bytes):
                results = batch_fn(*(column.to_pylist() for column in chunk.flatten()))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Marked non-deterministic only so that a filter on the result does not evaluate the UDF twice.
    udf = F.arrow_udf(process_batches, output_schema).asNondeterministic()
    inputs = F.struct(
        F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), *extra_columns
    )
    temp_column = "_" + max(docs.columns + output_schema.names, key=len)
    return (
        docs.withColumn(temp_column, udf(inputs))
        .withColumns(
            {name: F.col(f"`{temp_column}`")[name] for name in output_schema.names}
        )
        .drop(temp_column)
    )


def _split_by_size(batch: pa.StructArray, batch_bytes: int) -> Iterator[pa.StructArray]:
    sizes = pc.binary_length(batch.field(0)).to_numpy().astype(np.int64)
    _, starts, counts = np.unique(
        (sizes.cumsum() - sizes) // batch_bytes, return_index=True, return_counts=True
    )
    for start, count in zip(starts, counts):
        yield batch.slice(start, count)


def decode(text: bytes) -> str:
    """Decode UTF-8 bytes, substituting the replacement character for each malformed sequence."""
    return text.decode(errors="replace")
