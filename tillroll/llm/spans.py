"""Character spans found in texts: kinds, positions and their digests."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# (kind, start, end): code points, end exclusive.
Span = tuple[str, int, int]

SPAN_TYPE = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def joined(spans: Iterable[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    """SHA-256 of the joined spans in lower-case hexadecimal."""
    return hashlib.sha256(joined(spans).encode()).hexdigest()


def map_texts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, rows: Callable[..., dict]
) -> Iterator[pa.RecordBatch]:
    """One output row per input row, made by ``rows(*values)`` as a dictionary."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 1000):
            columns = [c.to_pylist() for c in batch.slice(lo, 1000).columns]
            yield pa.RecordBatch.from_pylist([rows(*values) for values in zip(*columns)], schema)
