"""Apply vectorised functions to documents in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cartloom.llm.arrays import lengths_to_offsets, is_run_start
from cartloom.llm.columns import make_temp_column_name, flatten_struct

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set an Arrow batch size suited to documents, unless already configured. Spark's default suits short rows."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(4 << 20))


def iter_batch_slices(
    row_sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, stop) ranges of consecutive rows totalling about ``target_size``. Rows are never split."""
    return pairwise(
        [
            *np.flatnonzero(
                is_run_start(lengths_to_offsets(row_sizes)[:-1] // target_size)
            ).tolist(),
            len(row_sizes),
        ]
    )


def with_computed(
    docs: DataFrame,
    compute: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    slice_size: int = 1 << 19,
) -> DataFrame:
    """Apply ``compute`` to the input columns as Arrow arrays and add its results as the columns in ``schema``.

    ``compute`` is broadcast along with any model it captures. It receives row slices in which the first input, a
    string or list column, totals about ``slice_size`` bytes or elements. No shuffle is needed, and the other columns
    never leave the JVM.
    """
    configure_arrow_batch_size(docs.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))
    broadcast_fn = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(compute))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_fn = None
        for batch in batches:
            compute_fn = compute_fn or cloudpickle.loads(broadcast_fn.value)
            for start, stop in iter_batch_slices(
                _estimate_row_sizes(batch.field(0)), slice_size
            ):
                results = zip(
                    compute_fn(*batch[start:stop].flatten()), fields, strict=True
                )
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    # Wrapping the UDF in explode stops the optimiser from duplicating the call into each filter on its result.
    udf_result = explode(array(arrow_udf(process_batches, result_type)(input_struct)))
    result_column = make_temp_column_name()
    return flatten_struct(docs.withColumn(result_column, udf_result), result_column)


def _estimate_row_sizes(column: pa.Array) -> np.ndarray:
    """Return each row's length plus a fixed overhead that caps the number of short rows in a slice."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return pc.fill_null(lengths, 0).to_numpy() + 256
