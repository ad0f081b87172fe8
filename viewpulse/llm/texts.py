"""Small helpers shared by the operators that work on texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def text_slices(column: pa.Array, max_bytes: int = 2_000_000) -> Iterator[list[str | None]]:
    """Cut an Arrow column of texts into consecutive lists of about ``max_bytes`` each, so that the
    Python objects made for one list stay small. A longer text forms a list of its own."""
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > max_bytes:
            yield column.slice(start, i - start).to_pylist()
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield column.slice(start).to_pylist()
