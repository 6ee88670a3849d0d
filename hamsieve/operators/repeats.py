"""Deduplication for sources with at-least-once delivery."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with equal keys are identical.

    Streaming state is kept indefinitely because duplicates can arrive arbitrarily late. Unlike a
    batch query, a stream would shuffle every duplicate, so each Arrow batch is deduplicated first.
    """
    if not df.isStreaming:
        return df.distinct()
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(keys)
