"""Group the rows of a micro-batch into arrays without a stateful streaming aggregation."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, struct

MAX_BUFFER_BYTES = 32 * 2**20
MAX_BUNDLE_ROWS = 1024


def bundle_rows(
    df: DataFrame, keys: Sequence[str], max_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Group rows by ``keys``, which must be non-null integers, collecting the other columns into a ``bundle`` array.

    Every row is in exactly one bundle. A task sorts ``max_bytes`` at a time and a bundle has at most
    ``MAX_BUNDLE_ROWS`` rows, so the rows for a key may span several bundles.
    """

    def build_bundles(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        sorted_batch = pa.concat_batches(batches).sort_by(
            [(key, "ascending") for key in keys]
        )
        is_bundle_start = np.arange(len(sorted_batch)) % MAX_BUNDLE_ROWS == 0
        for key_values in (sorted_batch[key].to_numpy() for key in keys):
            is_bundle_start[1:] |= key_values[1:] != key_values[:-1]
        offsets = np.append(np.flatnonzero(is_bundle_start), len(sorted_batch))
        bundles = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), sorted_batch["row"]
        )
        return (
            sorted_batch.select(keys)
            .filter(is_bundle_start)
            .append_column("bundle", bundles)
        )

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= max_bytes:
                yield build_bundles(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield build_bundles(buffer)

    keyed_df = df.repartition(*keys).select(
        *keys, struct(*df.drop(*keys).columns).alias("row")
    )
    return keyed_df.mapInArrow(
        bundle_partition,
        keyed_df.select(*keys, array("row").alias("bundle")).schema.toNullable(),
    )
