"""Arrow batches in slices of bounded size, as a batch counts rows and texts can be long."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def bounded(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
            ) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose ``column`` (text or binary) holds ``size`` bytes or
    one row more."""
    for batch in batches:
        at = batch.schema.get_field_index(column)
        lengths = pc.fill_null(pc.binary_length(batch.column(at)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(int(np.searchsorted(ends, before + size)) + 1, batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
