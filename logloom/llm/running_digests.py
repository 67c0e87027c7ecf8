"""SHA-256 of many texts joined in order, read as a stream."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(ordered: DataFrame, key: str, text: str, separator: str) -> DataFrame:
    """``<key>, sha256``: lowercase digest of each key's texts, joined by ``separator``.

    The rows of a key must lie in one partition, one after the other in the order wanted. They pass
    by one at a time, so a key may have any number of them. Keys are not null; a null text is empty.
    """
    gap = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type, current, digest = None, None, None
        for batch in batches:
            key_type = batch.schema.field(0).type
            keys, digests = [], []
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and name == current:
                    digest.update(gap)
                else:
                    if digest is not None:
                        keys.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = name, hashlib.sha256()
                digest.update((value or "").encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type), pa.array(digests, pa.string())], [key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([current], key_type), pa.array([digest.hexdigest()])], [key, "sha256"])

    return ordered.select(key, text).mapInArrow(
        run, f"{key} {ordered.schema[key].dataType.simpleString()}, sha256 string")
