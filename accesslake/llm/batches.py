"""Arrow batches of texts in parts of bounded size, so that a worker holds little at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 2_000_000


def text_parts(texts: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of about `part_bytes`; a longer text is one slice."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + part_bytes, "right")), first + 1)
        yield texts.slice(first, last - first)
        first = last
