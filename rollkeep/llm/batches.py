"""Arrow batches of texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """The texts in order as UTF-8 bytes (null as empty), in lists of about ``most_bytes``.

    Python objects and arrays made from one slice stay small however many
    long texts a batch holds. A single longer text is a slice of its own.
    """
    texts = pc.fill_null(texts, "")
    large = pa.types.is_large_string(texts.type)
    data = texts.cast(pa.large_binary() if large else pa.binary())
    ends = np.cumsum(pc.binary_length(data).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(data):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield data.slice(start, stop - start).to_pylist()
        start = stop


def struct_array(columns: dict[str, pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
