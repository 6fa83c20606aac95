"""Arrow batches taken a few values at a time, so that a worker's memory does not grow with long texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Values that a worker holds as Python objects at a time; Spark hands over thousands in one batch.
VALUES_AT_ONCE = 256


def in_slices(batches: Iterator[pa.Array]) -> Iterator[list]:
    """The values of Arrow batches in lists of bounded length."""
    for batch in batches:
        for start in range(0, len(batch), VALUES_AT_ONCE):
            yield batch.slice(start, VALUES_AT_ONCE).to_pylist()
