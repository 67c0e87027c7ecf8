"""Document fingerprints whose size follows the document, so that parts can be found in wholes.

A fingerprint holds every shingle hash below a fixed threshold, about one in ``SCALE``. The
fingerprint of several texts together is the union of theirs, and the share of a small document's
hashes that a large one also holds estimates how much of it the large one contains.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.llm.words import INVERSE, byte_values, mixed, powers, prefix_sums, slices

SHINGLE_BYTES = 16
SCALE = 32


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text, as a string; equal texts have equal ones.

    Shingles are runs of 16 UTF-8 bytes, and a shorter text is one shingle. A text none of whose
    hashes is low enough keeps its lowest, which a longer text's fingerprint may lack: from about 150
    bytes on, estimates of how much of a text another holds are reliable. An empty or null text has the
    empty fingerprint.
    """
    return F.arrow_udf(_fingerprints, "string")(text)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Estimated share of the smaller document that both hold, from 0 to 1.

    Two empty fingerprints are alike (1), an empty and a filled one are not (0).
    """
    return F.arrow_udf(_likeness, "double")(one, other)


def _fingerprints(texts: pa.Array) -> pa.Array:
    values, found = byte_values(fold_case=False), []
    for _, data, offsets in slices(texts):
        sums, inverse = prefix_sums(values[data]), powers(INVERSE, len(data) + 1)
        end = np.minimum(np.arange(len(data)) + SHINGLE_BYTES, len(data))
        hashes = mixed((sums[end] - sums[:-1]) * inverse[:-1])
        low = np.flatnonzero(hashes < np.uint64((1 << 64) // SCALE))
        first, last = np.searchsorted(low, offsets[:-1]), np.searchsorted(
            low, np.maximum(offsets[1:] - SHINGLE_BYTES + 1, offsets[:-1]))
        for i, (begin, stop) in enumerate(zip(offsets[:-1], offsets[1:])):
            kept = np.unique(hashes[low[first[i]:last[i]]])
            if not len(kept) and stop - begin >= SHINGLE_BYTES:
                kept = hashes[begin:stop - SHINGLE_BYTES + 1].min(keepdims=True)
            elif not len(kept) and stop > begin:
                kept = mixed((sums[stop] - sums[begin:begin + 1]) * inverse[begin])
            found.append(base64.b64encode(kept.tobytes()).decode())
    return pa.array(found, pa.string())


def _likeness(ones: pa.Array, others: pa.Array) -> pa.Array:
    def likeness_of(one: str | None, other: str | None) -> float:
        if one == other or not one or not other:
            return float((one or "") == (other or ""))
        one, other = (np.frombuffer(base64.b64decode(x), np.uint64) for x in (one, other))
        common = len(np.intersect1d(one, other, assume_unique=True))
        return common / min(len(one), len(other))

    return pa.array(map(likeness_of, ones.to_pylist(), others.to_pylist()), pa.float64())
