"""Deduplicate a stream, regardless of how often or how late rows are redelivered."""

from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key over the lifetime of the stream. Only the keys are stored as state.

    Streaming deduplication has no map-side step, so a producer that keeps resending one row would
    skew the shuffle onto a single task. Each Arrow batch is therefore deduplicated first.
    """

    def deduplicate_batches(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            indexed_keys = pa.table(
                {"_row": np.arange(len(batch))} | {key: batch[key] for key in keys}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)
